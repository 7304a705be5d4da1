"""Test language identification: probability estimates, held-out accuracy, rejection and edge cases."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobstrata.llm import language, queries
from jobstrata.llm.language import (
    DISCOUNT,
    NGRAM_ORDER,
    character_ngrams,
    fit_languages,
)
from tests.builders import bag, collect_dicts, read_table, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, make_texts_df

# Syllables for three synthetic languages.
NORTH = ("sk", "ør", "en", "va", "ik")
SOUTH = ("ci", "ón", "la", "en", "do")
EAST = ("xu", "qi", "zh", "ao", "en")


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [(generate_text(n, 40, NORTH), "north") for n in range(400)] + [
        (generate_text(n, 40, SOUTH), "south") for n in range(400)
    ]
    texts += [(None, "mute"), ("123", "mute"), (generate_text(0, 40, EAST), None)]
    return documents(spark, [{"text": text, "lang": lang} for text, lang in texts])


def test_probabilities_match_reference_kneser_ney(spark):
    texts = ["the theme then", "there he is", "he"]
    query_text = "then his zoo"

    def extract_ngrams(text):
        padded = f"{' ' * (NGRAM_ORDER - 1)}{text} "
        return [padded[start : start + NGRAM_ORDER] for start in range(len(text) + 1)]

    counts = Counter(gram for text in texts for gram in extract_ngrams(text))
    for order in range(NGRAM_ORDER, 1, -1):
        counts.update([gram[1:] for gram in counts if len(gram) == order])

    def compute_probability(gram):
        lower_order_prob = compute_probability(gram[1:]) if gram[1:] else 2**-16
        context_counts = [
            count for other, count in counts.items() if other[:-1] == gram[:-1]
        ]
        if not context_counts:
            return lower_order_prob
        return (
            max(counts[gram] - DISCOUNT, 0)
            + DISCOUNT * len(context_counts) * lower_order_prob
        ) / sum(context_counts)

    identifier = fit_languages(
        documents(spark, [{"text": text, "lang": "x"} for text in texts])
    )
    (bits,) = identifier.bits(character_ngrams(["..Then,  HIS 7 zoo!"])[0])
    assert bits == pytest.approx(
        [-math.log2(compute_probability(gram)) for gram in extract_ngrams(query_text)]
    )


def test_probabilities_sum_to_one(labelled):
    identifier = fit_languages(labelled)
    for gram in character_ngrams(["sken la"])[0]:
        for bits in identifier.bits(
            gram >> 16 << 16 | np.arange(2**16, dtype=np.uint64)
        ):
            assert np.exp2(-bits).sum() == pytest.approx(1)


def test_stored_model_matches_broadcast_model_on_imbalanced_languages(
    spark, monkeypatch
):
    monkeypatch.setattr(language, "BLOCK_BYTES", 2_000, raising=False)
    texts = [(generate_text(n, 40, NORTH), "north") for n in range(400)] + [
        (generate_text(n, 10, SOUTH), "south") for n in range(3)
    ]
    train_df = documents(
        spark,
        [
            {"text": text, "lang": lang}
            for text, lang in [*texts, ("한국어 글자", "south")]
        ],
    )
    query_texts = [
        generate_text(1_000 + n, 20, syllables)
        for syllables in (NORTH, SOUTH, EAST)
        for n in range(20)
    ]
    docs_df = make_texts_df(
        spark, [*query_texts, *EDGE_CASE_TEXTS, "한국어 글"] * 2
    ).withColumn("score", F.lit("x"))
    docs_df = docs_df.withColumnRenamed("text", "body")

    stored_model = fit_languages(train_df, 150)
    stored_df = stored_model.identify(docs_df, 0.2, "body")
    broadcast_df = fit_languages(train_df).identify(docs_df, 0.2, "body")
    assert stored_df.dtypes == broadcast_df.dtypes and sorted(
        rows(stored_df)
    ) == sorted(rows(broadcast_df))
    assert [
        lang for _, lang in sorted(rows(stored_df, "doc_id", "lang_pred"))[:40]
    ] == ["north"] * 20 + ["south"] * 20
    assert isinstance(stored_model, language.StoredLanguageIdentifier)


def test_accepts_known_languages_and_rejects_unknown(spark, labelled):
    texts = [
        generate_text(1_000 + n, 40, syllables)
        for syllables in (NORTH, SOUTH, EAST)
        for n in range(100)
    ]
    predictions = rows(
        fit_languages(labelled).identify(make_texts_df(spark, texts)),
        "lang_pred",
        "rejected",
    )
    assert [lang for lang, _ in predictions[:200]] == ["north"] * 100 + ["south"] * 100
    assert sum(rejected for _, rejected in predictions[:200]) < 20 and all(
        rejected for _, rejected in predictions[200:]
    )


def test_handles_edge_cases_and_long_mixed_language_text(spark, labelled):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(0, 5_000, NORTH) + generate_text(0, 500_000, SOUTH),
    ]
    docs_df = make_texts_df(spark, texts).withColumns(
        {"score": F.lit("x"), "lang": F.lit("north")}
    )
    predictions = rows(
        fit_languages(labelled).identify(docs_df), "lang_pred", "score", "cross_entropy"
    )
    assert [lang == "und" for lang, *_ in predictions] == [
        not any(map(str.isalpha, text or "")) for text in texts
    ]
    assert (
        predictions[: len(EDGE_CASE_TEXTS)] == predictions[len(EDGE_CASE_TEXTS) : -1]
        and predictions[-1][0] == "south"
    )
    assert all(0 <= score <= 1 and lang != "mute" for lang, score, _ in predictions)


@pytest.mark.parametrize("broadcast_ngrams", [0, 1_000])
def test_handles_ties_and_empty_tables(spark, broadcast_ngrams):
    tied_model = fit_languages(
        documents(spark, [{"text": "same", "lang": lang} for lang in "ba"]),
        broadcast_ngrams,
    )
    assert bag(
        tied_model.identify(make_texts_df(spark, [None])), "lang_pred", "rejected"
    ) == [("und", True)]
    assert bag(
        tied_model.identify(make_texts_df(spark, ["some"])), "lang_pred", "score"
    ) == [("a", 0.5)]
    assert rows(tied_model.identify(make_texts_df(spark, []))) == []
    untrained_model = fit_languages(documents(spark, []), broadcast_ngrams)
    assert bag(
        untrained_model.identify(make_texts_df(spark, ["some"])),
        "lang_pred",
        "rejected",
    ) == [("und", True)]


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_table(sample_dir, "documents")}
    predictions = collect_dicts(queries.document_languages(spark, sample_dir))
    assert {row["doc_id"]: row["held_out"] for row in predictions} == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in labels
    }
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        > 0.97
    )
