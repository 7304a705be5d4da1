"""Tests for feed selection, fetching and normalization. All boards, URLs and responses are synthetic."""

import gzip
import html
import io
import json
import re
import urllib.error
from collections import Counter

import pytest

from jobstrata.feeds import fetch, queries, registry
from jobstrata.feeds.formats import FEEDS
from jobstrata.feeds.normalize import normalize_postings
from jobstrata.feeds.transport import HttpTransport, SavedResponses
from jobstrata.plans import landing
from jobstrata.plans.queries import land_bronze
from tests.builders import (
    NOON,
    bag,
    boards,
    collect_dicts,
    feed_pages,
    read_table,
    rows,
    run_duckdb_statement,
)

FIELDS = "board_token source_job_id company title location remote description apply_url posted_at".split()


@pytest.mark.parametrize(
    ("source", "posting", "expected"),
    [
        (
            "greenhouse",
            {
                "id": 101.0,
                "title": " Data Engineer",
                "company_name": "Acme, Inc.",
                "location": {"name": "Not Remote"},
                "content": "&lt;p&gt;Build&lt;/p&gt;",
                "absolute_url": "https://a.example/101",
                "updated_at": "",
                "first_published": "2024-02-01T09:00Z",
            },
            ("acme", "101", "Acme, Inc.", " Data Engineer", "Not Remote", True)
            + ("Build", "https://a.example/101", "2024-02-01T09:00:00+00:00"),
        ),
        (
            "greenhouse",
            {
                "id": 0,
                "title": 5,
                "location": "Remote",
                "updated_at": "soon",
                "first_published": "2024-02-01",
            },
            ("acme", "0", "Hint", "", None, False, "", "", None),
        ),
        (
            "lever",
            {
                "id": "abc",
                "text": "SRE",
                "company_name": "Ignored",
                "categories": {"location": "", "commitment": "Full-time, REMOTE"},
                "descriptionPlain": "",
                "description": "<p>On call</p>",
                "hostedUrl": "",
                "applyUrl": "https://a.example/abc",
                "createdAt": 1709287200123,
            },
            ("acme", "abc", "Hint", "SRE", "", True)
            + ("On call", "https://a.example/abc", "2024-03-01T10:00:00.123000+00:00"),
        ),
        (
            "ashby",
            {
                "id": "x",
                "location": "Remote",
                "isRemote": "true",
                "descriptionPlain": "a  <b>",
                "descriptionHtml": "c",
            },
            ("acme", "x", "Hint", "", "Remote", False, "a  <b>", "", None),
        ),
        (
            "arbeitnow",
            {
                "slug": "s",
                "id": "other",
                "remote": True,
                "description": "On&nbsp;call",
                "created_at": 1709287200,
            },
            (
                "arbeitnow",
                "s",
                "arbeitnow",
                "",
                None,
                True,
                "On call",
                "",
                "2024-03-01T10:00:00+00:00",
            ),
        ),
    ],
)
def test_normalize_postings_flattens_each_feed_format(spark, source, posting, expected):
    entries = [None, {"title": "no id"}, posting]
    payload = json.dumps(
        entries if source == "lever" else {"jobs": entries, "data": entries}
    )
    (record,) = collect_dicts(
        normalize_postings(
            feed_pages(spark, {"source": source, "company": "Hint", "payload": payload})
        )
    )
    assert tuple(record[field] for field in FIELDS) == expected
    assert (record["position"], json.loads(record["raw_json"])) == (2, posting)


@pytest.mark.parametrize(
    ("source", "array", "plain", "markup", "links"),
    [
        ("greenhouse", "jobs", None, "content", ["absolute_url"]),
        ("lever", None, "descriptionPlain", "description", ["hostedUrl", "applyUrl"]),
        (
            "ashby",
            "jobs",
            "descriptionPlain",
            "descriptionHtml",
            ["jobUrl", "applyUrl"],
        ),
        ("arbeitnow", "data", None, "description", ["url"]),
    ],
)
def test_description_and_apply_url_match_python_reference(
    spark, data_dir, source, array, plain, markup, links
):
    payloads = {
        (page["fetch_id"], page["page"]): page["payload"]
        for page in read_table(data_dir, "feed_pages")
    }
    records = collect_dicts(getattr(queries, f"normalize_{source}")(spark, data_dir))
    assert (
        len(records)
        == queries.feed_posted_times(spark, data_dir)
        .filter(f"source = '{source}'")
        .count()
        > 0
    )
    for record in records:
        body = json.loads(payloads[record["fetch_id"], record["page"]])
        posting = (body[array] if array else body)[record["position"]]
        string_fields = {
            key: value
            for key, value in posting.items()
            if value and isinstance(value, str)
        }
        words = re.split(r"<[^>]+>|\s", html.unescape(string_fields.get(markup, "")))
        assert record["description"] == string_fields.get(
            plain, " ".join(filter(None, words))
        )
        assert record["apply_url"] == next(
            (
                string_fields[url_field]
                for url_field in links
                if url_field in string_fields
            ),
            "",
        )


def test_html_to_text_query_extracts_full_page_text(spark, data_dir):
    expected = [
        (
            page["page_id"],
            " ".join(
                filter(None, re.split(r"<[^>]+>|\s", html.unescape(page["html"] or "")))
            ),
        )
        for page in read_table(data_dir, "pages")
    ]
    assert bag(queries.html_to_text(spark, data_dir)) == sorted(expected)


def test_bronze_records_match_duckdb_and_preserve_raw_json(spark, data_dir):
    bronze_df = land_bronze(spark, data_dir).withColumnRenamed("remote", "is_remote")
    comparison_columns = [
        "landing_date",
        "source",
        "board_token",
        "source_job_id",
        "company",
        "title",
        "location",
        "is_remote",
    ]
    columns, expected = run_duckdb_statement("landed_records", data_dir)
    expected = [
        tuple(row[columns.index(name)] for name in comparison_columns)
        for row in expected
    ]
    assert Counter(rows(bronze_df, *comparison_columns)) == Counter(expected)

    columns, entries = run_duckdb_statement("feed_entries", data_dir)
    raw_postings = [
        json.loads(entry[columns.index("posting")] or "null") for entry in entries
    ]
    assert all(
        json.loads(raw_json) in raw_postings
        for (raw_json,) in rows(bronze_df, "raw_json")
    )


def test_registry_preserves_order_and_applies_limit_before_filtering(
    spark, tmp_path, caplog
):
    entries = [
        {"source": "Talentquay", "token": "t"},
        {"source": " Arbeitnow\t"},
        {"source": "arbeitnow", "token": "again"},
        {"source": "LEVER", "token": "a b", "company": "A"},
        {"source": "ashby", "token": "late"},
    ]
    (tmp_path / "boards.json").write_text(json.dumps({"boards": entries}, indent=2))
    boards_df = registry.read_boards(spark, str(tmp_path / "boards.json"))
    assert bag(registry.select_boards(boards_df, limit=4)) == [
        (1, "arbeitnow", "", None, ""),
        (3, "lever", "a b", "A", "a%20b"),
    ]
    assert registry.select_boards(boards_df, limit=0).count() == 3
    registry.log_unknown_sources(boards_df)
    assert "talentquay" in caplog.text
    assert bag(queries.select_boards(spark, str(tmp_path)), "pos") == [(1,), (3,), (4,)]


@pytest.fixture
def web(tmp_path):
    """Return a stub HTTP transport that serves canned responses, and the path to its request log."""
    first_page_url = FEEDS["arbeitnow"].address
    log_path = tmp_path / "requests.log"
    responses = {
        FEEDS["lever"].address.format(token="a%2Fb"): '[{"id": "1"}]',
        FEEDS["lever"].address.format(token="cut"): '[{"id"',
        first_page_url: '{"data": [{"slug": "p1"}], "links": {"next": "https://feed.example/2"}}',
        "https://feed.example/2": '{"data": [{"slug": "p2"}], "links": {"next": "file:///etc/hostname"}}',
    }

    def open_url(request, timeout):
        with log_path.open("a") as log_file:
            log_file.write(f"{request.full_url} {timeout}\n")
        if "slow" in request.full_url:
            raise TimeoutError("timed out")
        if request.full_url not in responses:
            raise urllib.error.HTTPError(request.full_url, 404, "Not Found", None, None)
        return io.BytesIO(responses[request.full_url].encode())

    return HttpTransport(connections=2, open_url=open_url), log_path


def test_fetch_isolates_board_failures_and_sends_no_duplicate_requests(spark, web):
    transport, log_path = web
    selected_boards_df = registry.select_boards(
        boards(spark, *(("lever", token) for token in ("a/b", "cut", "gone", "slow")))
    )
    responses_df = fetch.fetch_first_pages(selected_boards_df, transport, timeout=5)
    expected = [
        (0, "ok", '[{"id": "1"}]'),
        (1, "failed", None),
        (2, "failed", None),
        (3, "unreachable", None),
    ]
    assert (
        bag(responses_df, "pos", "status", "payload")
        == bag(responses_df, "pos", "status", "payload")
        == expected
    )
    assert [line.split()[1] for line in log_path.read_text().splitlines()] == ["5"] * 4


@pytest.mark.parametrize(
    ("max_pages", "expected"),
    [
        (1, [None]),
        (2, [None, None]),
        (9, [None, None, "ValueError: not an HTTP address"]),
    ],
)
def test_pagination_respects_max_pages_and_rejects_non_http_links(
    spark, web, max_pages, expected
):
    selected_boards_df = registry.select_boards(boards(spark, ("arbeitnow", None)))
    pages_df = fetch.fetch_pages(selected_boards_df, web[0], max_pages)
    assert bag(pages_df, "page", "error") == list(enumerate(expected, start=1))
    assert len(set(rows(pages_df, "fetch_id", "fetched_at"))) == 1


@pytest.mark.parametrize(
    ("last_link", "max_pages", "landed", "logged"),
    [
        (None, None, 5, ""),
        (None, 5, 5, ""),
        (None, 2, 2, "past the cap of 2"),
        (3, None, 5, "link back"),
    ],
)
def test_ingests_paginated_gzip_feed_and_warns_on_truncation_or_cycle(
    spark, lake, caplog, last_link, max_pages, landed, logged
):
    def open_url(request, timeout):
        assert request.get_header("Accept-encoding") == "gzip"
        page = int(request.full_url.partition("feed.example/")[2] or 1)
        next_page = page + 1 if page < 5 else last_link
        body = {
            "data": [{"slug": f"p{page}"}],
            "links": {"next": next_page and f"https://feed.example/{next_page}"},
        }
        return io.BytesIO(gzip.compress(json.dumps(body).encode()))

    boards_df = registry.default_boards(spark)
    pages_df = fetch.fetch_pages(
        registry.select_boards(boards_df), HttpTransport(1, open_url), max_pages
    )
    landing.land_bronze(lake, boards_df, pages_df)
    assert lake.bronze.read().count() == landed
    assert logged in caplog.text and bool(logged) == ("WARNING" in caplog.text)


def test_saved_responses_never_mix_fetches(spark):
    linked_page = {
        "source": "arbeitnow",
        "payload": '{"links": {"next": "https://feed.example/2"}}',
    }
    saved_pages_df = feed_pages(
        spark,
        linked_page | {"fetch_id": 1},
        linked_page | {"fetch_id": 1, "page": 2},
        linked_page | {"fetch_id": 2},
    )
    selected_boards_df = registry.select_boards(boards(spark, ("arbeitnow", "any")))
    pages_df = fetch.fetch_pages(
        selected_boards_df, SavedResponses(saved_pages_df), fetched_at=NOON
    )
    assert bag(pages_df, "page", "error", "fetched_at") == [
        (1, None, NOON),
        (2, "no answer", NOON),
    ]
