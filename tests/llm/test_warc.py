"""Tests for the WARC reader and writer. All pages and archive corruption are synthetic."""

import base64
import gzip
import hashlib
from itertools import accumulate

import duckdb
import pytest
from pyspark.sql import functions as F

from jobstrata import crosscheck
from jobstrata.llm import queries
from jobstrata.llm.tables import SCHEMAS
from jobstrata.llm.warc_reader import read_warc
from jobstrata.llm.warc_writer import write_warc
from jobstrata.operators import joins
from tests.builders import bag, collect_dicts, make_dataframe, rows


def record(payload):
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n%b\r\n\r\n"
        % (len(payload), payload)
    )


@pytest.mark.parametrize("compress", [bytes, lambda data: gzip.compress(data, 0)])
@pytest.mark.parametrize("split_bytes", [97, 2**20])
def test_read_warc_ignores_records_nested_in_payloads(
    spark, tmp_path, compress, split_bytes
):
    nested_record = record(b"quoted")
    payloads = [
        b"",
        nested_record * 8,
        nested_record[:-4],
        b"WARC/1.0\r\n" * 30,
        gzip.compress(nested_record) * 3,
        bytes(range(256)),
        b"end",
    ]
    serialized_records = [compress(record(payload)) for payload in payloads]
    (tmp_path / "an archive.warc").write_bytes(b"".join(serialized_records))
    offsets = accumulate(map(len, serialized_records), initial=0)
    assert bag(
        read_warc(spark, str(tmp_path), split_bytes), "offset", "payload"
    ) == list(zip(offsets, payloads))


def test_read_warc_reports_corruption_at_first_unreadable_offset(spark, tmp_path):
    valid_record = record(b"x" * 90)
    gzip_record = gzip.compress(record(b"y"))
    archives = {
        "a": valid_record * 2 + valid_record[:-9],
        "b": valid_record + b"junk" + valid_record,
        "c": b"junk",
        "d": gzip_record + gzip_record[:-3],
    }
    (tmp_path / "empty").touch()
    for name, content in archives.items():
        (tmp_path / name).write_bytes(content)
    records_df = read_warc(spark, str(tmp_path), 120).withColumn(
        "file", F.right("file", F.lit(1))
    )
    assert bag(records_df, "file", "offset", "record_type") == [
        *[
            ("a", 0, "resource"),
            ("a", len(valid_record), "resource"),
            ("a", 2 * len(valid_record), "unreadable"),
        ],
        *[
            ("b", 0, "resource"),
            ("b", len(valid_record), "unreadable"),
            ("c", 0, "unreadable"),
        ],
        *[("d", 0, "resource"), ("d", len(gzip_record), "unreadable")],
    ]


@pytest.mark.parametrize("min_bytes, broadcast_rows", [(0, 1_000), (5, 0)])
def test_round_trip_with_revisit_records_and_edge_cases(
    spark, tmp_path, monkeypatch, min_bytes, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    bodies = [
        None,
        "",
        "é🚀\x00\r\n\r\n",
        record(b"x").decode(),
        "long " * 300_000,
        "tiny",
        "tiny",
    ]
    bodies += ["<p>hot</p>"] * 30
    urls = [
        None,
        "",
        "http://example.org/a b\r\nContent-Length: 1",
        "http://example.org/é",
    ]
    pages = [(n - 3, urls[n % 4], html) for n, html in enumerate(bodies)]
    pages += [pages[-1], pages[-2], (None, None, "<p>hot</p>")]
    pages_df = make_dataframe(spark, SCHEMAS["pages"], pages).withColumns(
        dict.fromkeys(["payload", "key"], F.lit(0))
    )
    write_warc(pages_df, str(tmp_path / "out"), min_bytes)
    warc_records = [
        row | dict(row["headers"])
        for row in collect_dicts(read_warc(spark, str(tmp_path / "out"), 2**19))
    ]

    payloads = {str(page_id): (html or "").encode() for page_id, _, html in pages}
    records_by_id = {row["warc-record-id"]: row for row in warc_records}
    assert sorted(str(row.get("page-id")) for row in warc_records) == sorted(
        str(page_id) for page_id, *_ in pages
    )
    for row in warc_records:
        payload = payloads[str(row.get("page-id"))]
        canonical_id = str(
            max(
                page_id
                for page_id, *_ in pages
                if page_id is not None and payloads[str(page_id)] == payload
            )
        )
        assert (
            row["warc-payload-digest"]
            == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        assert row["file"].endswith(".warc")
        if row.get("page-id") in (canonical_id, None) or len(payload) < min_bytes:
            assert (row["record_type"], row["payload"]) == ("response", payload)
        else:
            assert (row["record_type"], row["payload"], row["refers-to-page-id"]) == (
                "revisit",
                b"",
                canonical_id,
            )
            assert records_by_id[row["warc-refers-to"]]["payload"] == payload


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(make_dataframe(spark, SCHEMAS["pages"], []), str(tmp_path / "out"))
    assert rows(read_warc(spark, str(tmp_path / "out"))) == []


def test_archived_pages_query_matches_duckdb(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS SELECT * FROM '{sample_dir}/pages.parquet'"
        )
        expected = connection.execute(crosscheck.statement("archived_pages")).fetchall()
    assert bag(queries.archived_pages(spark, sample_dir)) == sorted(expected)
