"""Test importance resampling: held-out accuracy, the sampling distribution and edge cases."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobstrata.llm import totals
from jobstrata.llm.quality import ImportanceModel, fit_importance, resample
from jobstrata.llm.stems import learn_blocked_stems
from jobstrata.llm.tables import good_documents, load, toxic_documents
from tests.builders import bag, make_dataframe, read_table, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, make_texts_df


def test_separates_held_out_documents_by_quality(spark, large_sample_dir):
    docs_df = load(spark, large_sample_dir, "documents")
    model = fit_importance(
        docs_df, good_documents(spark, large_sample_dir).filter("doc_id % 2 = 0")
    )
    selected = dict(rows(resample(docs_df, model), "doc_id", "selected"))
    held_out = [
        row for row in read_table(large_sample_dir, "labels") if row["doc_id"] % 2
    ]
    low_quality, high_quality = (
        [selected[row["doc_id"]] for row in held_out if row["quality"] == quality]
        for quality in (0, 1)
    )
    assert np.mean(high_quality) > 0.98 and np.mean(low_quality) < 0.1


def test_drops_toxic_and_keeps_clean_held_out_documents(spark, large_sample_dir):
    docs_df = load(spark, large_sample_dir, "documents")
    train_dfs = (
        loader(spark, large_sample_dir).filter("doc_id % 2 = 0")
        for loader in (good_documents, toxic_documents)
    )
    selected = dict(
        rows(
            resample(docs_df, fit_importance(docs_df, *train_dfs)), "doc_id", "selected"
        )
    )
    labels = [row for row in read_table(large_sample_dir, "labels") if row["quality"]]
    clean_ids, toxic_ids = (
        {row["doc_id"] for row in labels if row["toxic"] == label} for label in (0, 1)
    )
    words = {
        row["doc_id"]: set((row["text"] or "").split())
        for row in read_table(large_sample_dir, "documents")
    }
    toxic_doc_freq = Counter(
        word for doc_id in toxic_ids if doc_id % 2 == 0 for word in words[doc_id]
    )
    toxic_words = {
        word for word, count in toxic_doc_freq.items() if count >= 20
    }.difference(*(words[doc_id] for doc_id in clean_ids))

    def compute_held_out_retention(ids):
        return np.mean([selected[doc_id] for doc_id in ids if doc_id % 2])

    assert (
        compute_held_out_retention(clean_ids) > 0.995
        and compute_held_out_retention(toxic_ids) < 0.4
    )
    assert (
        compute_held_out_retention(
            doc_id for doc_id in toxic_ids if words[doc_id] & toxic_words
        )
        < 0.05
    )


def test_single_blocked_word_rejects_document_but_cooccurring_words_are_allowed(spark):
    # Both words are synthetic: "zorblat" represents a toxic word and "quuxify" a rare, harmless one.
    clean_texts = [generate_text(n, 80) for n in range(200)]
    toxic_texts = [
        f"{generate_text(n, 40)} zorblat{suffix}"
        for n, suffix in enumerate(["", "s", "ed", "ing"] * 5)
    ]
    near_duplicates = [f"{generate_text(0, 40)} quuxify zorblat {n}" for n in range(30)]
    held_out = [
        f'{generate_text(1, 50_000)} "ZORBLATTERY!"',
        "zorblats",
        f"{generate_text(2, 80)} quuxify",
    ]
    docs_df = make_texts_df(
        spark, [*clean_texts, *toxic_texts, *near_duplicates, None, "", *held_out]
    ).withColumn("role", F.lit("mine"))
    model = fit_importance(
        docs_df,
        docs_df.filter("doc_id < 205"),
        docs_df.filter("doc_id BETWEEN 200 AND 251"),
    )
    resampled_df = resample(docs_df.withColumn("ruled_out_words", F.lit("mine")), model)
    assert bag(resampled_df.filter("selected"), "doc_id", "role") == [
        (n, "mine") for n in [*range(200), 254]
    ]
    assert bag(
        resampled_df.filter("doc_id >= 250"), "doc_id", "ruled_out_words"
    ) == list(enumerate([0, 0, 1, 1, 0], 250))


def test_blocks_no_stems_without_both_clean_and_toxic_examples(spark):
    docs_df = make_texts_df(spark, EDGE_CASE_TEXTS * 30)
    empty_df = make_texts_df(spark, [])
    assert (
        len(learn_blocked_stems(docs_df, empty_df))
        == len(learn_blocked_stems(empty_df, docs_df))
        == 0
    )
    assert (
        len(learn_blocked_stems(docs_df, make_texts_df(spark, EDGE_CASE_TEXTS[:4])))
        == 0
    )


def test_samples_documents_in_proportion_to_weights(spark):
    doubling_per_word = ImportanceModel(np.full(64, math.log(2) / 4))
    resampled_df = resample(
        make_texts_df(spark, ["a", "a b c"] * 40_000), doubling_per_word, k=2_000
    )
    counts = dict(rows(resampled_df.filter("selected").groupBy("text").count()))
    assert sum(counts.values()) == 2_000 and counts["a b c"] / counts[
        "a"
    ] == pytest.approx(4, rel=0.2)


def test_retains_clean_corpus(spark):
    docs_df = make_texts_df(spark, [generate_text(n, 150) for n in range(2_000)])
    resampled_df = resample(
        docs_df, fit_importance(docs_df, docs_df.filter("doc_id < 1000"))
    )
    assert resampled_df.filter("selected").count() > 0.98 * 2_000


def test_retains_short_clean_texts_despite_noise(spark):
    # Corrupt clean text to simulate low-quality documents.
    texts = [generate_text(n, 80 if n % 2 else 2) for n in range(600)] + [
        generate_text(n, 80).replace(" ", "## ") for n in range(50)
    ]
    docs_df = make_texts_df(spark, texts)
    resampled_df = resample(
        docs_df, fit_importance(docs_df, docs_df.filter("doc_id < 300"))
    )
    assert bag(resampled_df.filter("selected"), "doc_id") == [(n,) for n in range(600)]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    # Corrupt clean text to simulate low-quality documents.
    corrupted_texts = [
        generate_text(n, 80).upper().replace(" ", "!! ") for n in range(60)
    ]
    records = list(
        enumerate(
            [
                *(generate_text(n, 80) for n in range(200)),
                *corrupted_texts,
                *EDGE_CASE_TEXTS[:4],
            ]
        )
    )
    records += [
        records[0],
        records[200],
        (None, generate_text(7, 80)),
        (900, f"{generate_text(0, 500)} {corrupted_texts[0] * 300}"),
    ]
    docs_df = make_dataframe(spark, "doc_id bigint, text string", records).withColumns(
        {"selected": F.lit(3), "key": F.lit("mine")}
    )
    good_ids_df = make_dataframe(
        spark, "doc_id bigint", [(n,) for n in [*range(100), 5, None, -1]]
    )
    resampled_df = resample(docs_df, fit_importance(docs_df, good_ids_df))
    assert bag(resampled_df.filter("selected"), "doc_id", "key") == [
        (n, "mine") for n in [0, *range(200), None]
    ]
    assert resampled_df.count() == len(records)


def test_keeps_non_blank_texts_without_labels_and_handles_empty_input(spark):
    docs_df = make_texts_df(spark, EDGE_CASE_TEXTS)
    empty_df = make_texts_df(spark, [])
    resampled_df = resample(docs_df, fit_importance(docs_df, empty_df))
    assert bag(resampled_df.filter("NOT selected"), "doc_id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    assert rows(resample(empty_df, fit_importance(empty_df, docs_df))) == []


@pytest.mark.parametrize("k", [1, 777, 5_000, 9_000])
def test_kth_largest_is_exact_with_ties(spark, monkeypatch, k):
    monkeypatch.setattr(totals, "SORTED_AT_ONCE", 10)
    values = np.append(np.random.default_rng(0).normal(size=6_000), np.zeros(3_000))
    assert (
        totals.kth_largest(
            make_dataframe(spark, "value double", zip(values)), "value", k
        )
        == np.sort(values)[-k]
    )
