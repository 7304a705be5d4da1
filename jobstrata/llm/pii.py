"""Detect and redact personally identifiable information (PII).

A conditional random field over word shapes detects context-dependent PII, such as secrets, names after a
title, and phone numbers without a country code. Patterns with validation detect the kinds that have a fixed format.
"""

from bisect import bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstrata.llm.batches import Columns, with_kernel_columns, kernel_column
from jobstrata.llm.pii_patterns import pattern_spans
from jobstrata.llm.span_tagger import Span, SpanTagger
from jobstrata.llm.texts import to_strings

MAX_TRAINING_CHARS = 2_000_000
_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


def fit_tagger(labelled: DataFrame, max_rows: int = 5_000) -> SpanTagger:
    """Train on a small table of `text` and `spans` (kind, start, end), such as `pii_examples.synthetic_examples`.

    Samples at most `max_rows` rows by hash, and raises ValueError if together they exceed `MAX_TRAINING_CHARS`.
    Null texts and spans with a null field are ignored, and a null list is treated as empty. Without spans the
    tagger learns nothing.
    """
    non_null = labelled.select("text", "spans").filter(F.col("text").isNotNull())
    sample = non_null.orderBy(F.xxhash64("text"), "text", "spans").limit(max_rows)
    if (sample.agg(F.sum(F.length("text"))).first()[0] or 0) > MAX_TRAINING_CHARS:
        raise ValueError(
            f"the labelled rows hold over {MAX_TRAINING_CHARS} characters; use fewer or shorter ones"
        )
    examples = sample.collect()
    spans = [
        [Span(*span) for span in row.spans or () if span and None not in tuple(span)]
        for row in examples
    ]
    return SpanTagger.fit([row.text for row in examples], spans)


def find_pii(docs: DataFrame, tagger: SpanTagger, text: str = "text") -> DataFrame:
    """Add or replace two array columns of (kind, start, end) spans, with end-exclusive code point offsets.

    - `pattern_spans`: emails, then IP addresses, cards and phones, each from left to right. Kinds may overlap.
    - `tagged_spans`: the tagger's spans, sorted by kind and start, excluding those contained in a pattern span.

    Texts are never truncated. Null and empty texts have no spans. Rows are processed independently, so duplicates
    get the same result. Empty input gives empty output.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(tagger)
    schema = f"pattern_spans {_SPANS_TYPE}, tagged_spans {_SPANS_TYPE}"
    return with_kernel_columns(
        docs,
        lambda texts: _detect_spans(broadcast.value, to_strings(texts)),
        schema,
        text,
    )


def redact_pii(docs: DataFrame, tagger: SpanTagger, text: str = "text") -> DataFrame:
    """Replace each span that `find_pii` detects with a placeholder such as `<EMAIL>`, leaving the rest unchanged.

    Overlapping spans merge into one placeholder, named after the earliest span (longest on ties). Null stays null.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(tagger)

    def redact(texts: pa.Array) -> Columns:
        values = to_strings(texts)
        detections = zip(values, *_detect_spans(broadcast.value, values))
        return [
            [
                _redact_spans(value, matched + tagged) if matched or tagged else None
                for value, matched, tagged in detections
            ]
        ]

    return docs.withColumn(
        text,
        F.coalesce(
            kernel_column(docs.sparkSession, redact, "masked string", text)["masked"],
            text,
        ),
    )


def _detect_spans(
    tagger: SpanTagger, texts: list[str]
) -> tuple[list[list[Span]], list[list[Span]]]:
    matched = list(map(pattern_spans, texts))
    return matched, list(map(_drop_covered_spans, tagger.find(texts), matched))


def _drop_covered_spans(spans: list[Span], covers: list[Span]) -> list[Span]:
    sorted_covers = sorted(covers, key=lambda cover: cover.start)
    starts = [cover.start for cover in sorted_covers]
    max_ends = [0, *accumulate((cover.end for cover in sorted_covers), max)]
    return sorted(
        span for span in spans if max_ends[bisect_right(starts, span.start)] < span.end
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
