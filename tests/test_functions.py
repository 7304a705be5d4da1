"""Edge case tests for column functions. The malformed dates, HTML and JSON are synthetic."""

from datetime import UTC, date, datetime
from types import SimpleNamespace
from urllib.parse import quote

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobstrata.analytics.market import percentage
from jobstrata.functions import json_values, keys, text, times
from tests.builders import apply, bronze, make_dataframe, rows, sha256


def check(spark, column_fn, cases, sql_type="string"):
    assert dict(zip(cases, apply(spark, column_fn, cases, sql_type))) == cases


def with_parsed_json(accessor):
    return lambda value: accessor(json_values.parse_json(value))


def test_html_to_text(spark):
    cases = {
        None: "",
        "  \n": "",
        "&lt;p&gt;Hi&lt;/p&gt;": "Hi",
        "a<br\n>b&nbsp;　c": "a b c",
        "R&amp;amp;D": "R&amp;D",
        "a &lt; b &gt; c": "a c",
        "1 <> 2 < 3": "1 <> 2 < 3",
        "<style>p{margin:0}</style>X": "p{margin:0} X",
        "&#150; &#x1F680; &copy 2025 &apos; &nope; &#0;": "– 🚀 © 2025 ' &nope; �",
        f"&#{'0' * 5000}65; &#{'9' * 5000};": "A �",
        "<" * 200_000: "<" * 200_000,
    }
    check(spark, text.html_to_text, cases)


def test_html_to_text_bounds_memory_usage_on_large_batches(spark, monkeypatch):
    monkeypatch.setattr(
        text,
        "html",
        SimpleNamespace(unescape=lambda _: str(pa.total_allocated_bytes())),
    )
    html_col = F.concat(
        F.col("id").cast("string"), F.repeat(F.lit("<p>ab</p> "), 1_000)
    )
    allocated_bytes = rows(
        spark.range(4_000, numPartitions=1).select(
            text.html_to_text(html_col).cast("bigint")
        )
    )
    assert len(allocated_bytes) == 4_000 and max(allocated_bytes)[0] < 20_000_000


def test_html_to_text_preserves_values_and_order_across_slices(spark, monkeypatch):
    monkeypatch.setattr(text, "_SLICE_BYTES", 50)
    cases = {
        f"<b>é{n}</b>" * (n % 20): " ".join([f"é{n}"] * (n % 20)) for n in range(60)
    }
    check(spark, text.html_to_text, cases | {None: ""})


def test_strip_space_preserves_long_internal_whitespace(spark):
    spaced_text = "x" + " " * 200_000 + "y"
    check(
        spark,
        text.strip_space,
        {"\t a b\u00a0\n": "a b", " ": "", None: None, f" {spaced_text} ": spaced_text},
    )


def test_key_normalization(spark):
    cases = {
        "Acme, Inc.": "acme inc",
        "München": "m nchen",
        "C++ Dev": "c dev",
        "東京": "",
        None: "",
    }
    check(spark, text.key_form, cases)
    check(
        spark,
        text.unicode_key_form,
        {" MÜNCHEN / 東京_2": "münchen 東京 2", "C++": "c", None: ""},
    )


def test_word_ngrams_overlap_and_are_distinct(spark):
    cases = {"a b": [], "a bb c d": ["a bb c", "bb c d"], "a a a a": ["a a a"], "": []}
    check(spark, lambda value: text.word_ngrams(value, 3), cases)


def test_first_non_empty_preserves_whitespace(spark):
    check(
        spark,
        lambda value: text.first_non_empty(value, F.lit("b")),
        {None: "b", "": "b", " ": " "},
    )


def test_looks_remote(spark):
    check(
        spark,
        text.looks_remote,
        {"REMOTE - EU": True, "Not remote": True, "Berlin": False, None: False},
    )


def test_percent_encode_matches_stdlib(spark):
    tokens = ["".join(map(chr, range(128))), "%7E", "münz 🚀", ""]
    check(
        spark, text.percent_encode, {token: quote(token, safe="") for token in tokens}
    )


VALID_TIMESTAMPS = [
    "2024-03-01",
    "2024-02-29 10:00",
    "2024-03-01T10:00Z",
    "2024-03-01T10:00:00.000Z",
    "2024-03-01T10:00:00.123-05:00",
    "2024-03-01T10:00:00.1234569+23:59",
    "2024-03-01T10:00:00.0000001",
    "2024-03-01T00:10-00:30",
    "2025-03-09T02:30:00",
    "1582-10-10T00:00:00",
    "0001-01-01",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024",
    "10:00:00",
    "2023-02-29",
    "0000-01-01",
    "2024-3-1",
    "2024-03-01Z",
    "2024-03-01T10",
    "2024-03-01T24:00:00",
    "2024-03-01T10:00:60",
    "2024-03-01T10:00+24:00",
    "2024-03-01T10:00+ab:cd",
    " 2024-03-01",
    "2024-03-01\n",
]


def test_iso_timestamp_parsing_matches_stdlib(spark):
    parsed = {raw: datetime.fromisoformat(raw) for raw in VALID_TIMESTAMPS}
    invalid = dict.fromkeys(INVALID_TIMESTAMPS)
    check(
        spark,
        times.normalize_iso,
        {raw: value.isoformat() for raw, value in parsed.items()} | invalid,
    )
    aware_timestamps = {
        raw: value.replace(tzinfo=value.tzinfo or UTC) for raw, value in parsed.items()
    }
    check(spark, times.parse_timestamp, aware_timestamps | invalid)


def test_short_utc_offsets_are_parsed_but_not_normalized(spark):
    raw_timestamps = [
        "2024-03-01T10:00+01",
        "2024-03-01 10:00:00.5-0530",
        "2024-03-01T10:00:00-00",
    ]
    check(
        spark,
        times.parse_timestamp,
        {raw: datetime.fromisoformat(raw) for raw in raw_timestamps},
    )
    check(spark, times.normalize_iso, dict.fromkeys(raw_timestamps))


def test_epoch_conversion_returns_null_when_out_of_range(spark):
    cases = {
        0: "1970-01-01T00:00:00+00:00",
        -1: "1969-12-31T23:59:59.999000+00:00",
        -62135596800000: "0001-01-01T00:00:00+00:00",
        253402300799999: "9999-12-31T23:59:59.999000+00:00",
        -62135596800001: None,
        253402300800000: None,
        2**63 - 1: None,
    }
    check(
        spark,
        lambda millis: times.normalize_iso(times.epoch_to_text(millis, 1000)),
        cases,
        "bigint",
    )


def test_utc_date_before_epoch(spark):
    check(
        spark,
        times.utc_date,
        {datetime(1969, 12, 31, 23, 59, 59, 5, UTC): date(1969, 12, 31)},
        "timestamp",
    )


def test_parse_json_requires_single_complete_value(spark):
    valid = ["null", " 7 ", '"a"', '{"a": 1, "a": 2}', "[]\n"]
    invalid = [
        None,
        "",
        "{} x",
        "{}{}",
        "{}]",
        "1, 2",
        '"a": 1',
        "[1,]",
        "NaN",
        '{"a": ',
        '"open',
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    check(spark, with_parsed_json(lambda value: value.isNotNull()), expected)


@pytest.mark.parametrize(
    ("accessor", "cases"),
    [
        (
            json_values.json_string,
            {'"a"': "a", '""': "", "12": None, "true": None, "{}": None, "null": None},
        ),
        (
            json_values.json_true,
            {"true": True, '"true"': False, "1": False, "null": False, None: False},
        ),
        (
            json_values.json_integer,
            {"5": 5, "5.0": None, "5e0": None, '"5"': None, "true": None},
        ),
        (
            json_values.json_number,
            {"5": 5.0, "5.5": 5.5, "1e2": 100.0, '"5"': None, "true": None},
        ),
        (
            json_values.json_id,
            {
                "12.0": "12",
                "1e3": "1000",
                "0": "0",
                "-0e0": "0",
                "12.50": "12.5",
                '" "': " ",
            },
        ),
        (
            json_values.json_id,
            {"4.0010719885e9": "4001071988.5", "1" * 30: "1" * 30, "1e22": str(10**22)},
        ),
        (
            json_values.json_id,
            {"1e-30": f"0.{'0' * 29}1", "-1.25e-3": "-0.00125", "1e300": str(10**300)},
        ),
        (
            json_values.json_id,
            dict.fromkeys(['""', "true", "null", "[1]", '{"a": 1}', "1e999", None]),
        ),
    ],
)
def test_json_accessors_do_not_coerce_types(spark, accessor, cases):
    check(spark, with_parsed_json(accessor), cases)


def test_hash_keys(spark):
    postings_df = bronze(
        spark,
        {
            "source_job_id": "abc",
            "company": "Acme, Inc.",
            "title": "Data-Engineer",
            "location": "Remote - US",
        },
        {"source_job_id": " ", "company": None},
    )
    assert rows(
        postings_df.select(keys.job_id(), keys.dedup_hash(), keys.company_key())
    ) == [
        (
            sha256("lever|abc"),
            sha256("acme inc|data engineer|remote us").upper(),
            "239243225851bd196c4c2deab0a06d1a",
        ),
        (sha256("lever| "), sha256("||").upper(), "d41d8cd98f00b204e9800998ecf8427e"),
    ]


def test_percentage_rounds_half_up(spark):
    counts_df = make_dataframe(
        spark,
        "part bigint, total bigint",
        [(1, 16), (23, 2000), (1, 3), (10**15, 10**15)],
    )
    assert rows(counts_df.select(percentage(counts_df.part, counts_df.total))) == [
        (6.3,),
        (1.2,),
        (33.3,),
        (100.0,),
    ]
