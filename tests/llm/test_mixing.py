"""Test source mixing: target proportions, Poisson-distributed copy counts, shuffling and edge cases."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobstrata.llm.mixing import mix_sources, repetition_rates
from tests.builders import bag, make_dataframe, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="module")
def skewed(spark):
    source = (
        F.when(F.col("id") < 24_000, "hot")
        .when(F.col("id") < 28_000, "rare")
        .when(F.col("id") < 29_000, "other")
    )
    return spark.range(30_000).select(
        F.col("id").alias("doc_id"), source.alias("source")
    )


def test_proportions_match_weights_and_copy_counts_are_poisson(skewed):
    mixed_rows = rows(
        mix_sources(skewed, {"hot": 2, "rare": 2, None: 1, "absent": 9}),
        "source",
        "doc_id",
        "copy",
    )
    assert Counter(row[0] for row in mixed_rows) == pytest.approx(
        {"hot": 12_000, "rare": 12_000, None: 6_000}, rel=0.04
    )
    assert len(set(mixed_rows)) == len(mixed_rows)
    histogram = Counter(
        Counter(doc_id for source, doc_id, _ in mixed_rows if source == "rare").values()
    )
    for copies in range(1, 7):
        assert histogram[copies] / 4_000 == pytest.approx(
            math.exp(-3) * 3**copies / math.factorial(copies), abs=0.02
        )
    assert Counter(row[0] for row in mixed_rows[:2_000])["rare"] == pytest.approx(
        800, rel=0.12
    )


def test_rows_and_order_depend_on_seed_not_partitioning(skewed):
    baseline = rows(mix_sources(skewed))
    assert (
        baseline
        == rows(mix_sources(skewed.repartition(7)))
        != rows(mix_sources(skewed, seed=1))
    )


def test_default_proportions_scale_with_square_root_of_size(spark):
    docs_df = make_dataframe(
        spark,
        "source string, n_chars bigint",
        [("a", 900), ("a", None), ("a", -5), (None, 100), ("b", None)],
    )
    assert bag(repetition_rates(docs_df, size=F.col("n_chars"))) == [
        ("a", 900, pytest.approx(0.75), pytest.approx(750 / 900)),
        (None, 100, pytest.approx(0.25), pytest.approx(2.5)),
    ]


def test_copy_count_matches_rate_large_enough_to_underflow_exp(spark):
    copies = [
        n
        for (n,) in rows(
            mix_sources(documents(spark, [{"doc_id": 1}]), epochs=50_000), "copy"
        )
    ]
    assert sorted(copies) == list(range(len(copies))) and len(copies) == pytest.approx(
        50_000, rel=0.02
    )


def test_preserves_edge_case_rows_and_conflicting_columns(spark):
    records = [
        (n, text, None, "mine", "old")
        for n, text in enumerate([*EDGE_CASE_TEXTS, "long " * 200_000])
    ]
    records += [
        (None, "no id", None, None, None),
        (99, "twin", None, "a", None),
        (99, "twin", None, "b", None),
    ]
    docs_df = make_dataframe(
        spark,
        "doc_id bigint, text string, source string, row string, copy string",
        records,
    )
    mixed_df = mix_sources(docs_df, epochs=20)
    counts = Counter(rows(mixed_df, "doc_id", "text", "source", "row"))
    assert mixed_df.columns == [*docs_df.columns, "shuffle_key"] and set(counts) == {
        record[:4] for record in records
    }
    assert counts[99, "twin", None, "a"] == counts[99, "twin", None, "b"]


def test_empty_input_or_zero_weight_returns_no_rows_and_negative_weight_raises(
    spark, skewed
):
    assert (
        rows(mix_sources(documents(spark, [])))
        == rows(mix_sources(skewed, {"hot": 0}))
        == []
    )
    with pytest.raises(ValueError):
        mix_sources(skewed, {"hot": -1})
