"""Test the shingle similarity join against brute force and check that its two skipping optimizations save work."""

import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobstrata.llm import queries, shingle_join
from jobstrata.llm.shingle_join import drop_near_duplicates, jaccard_components
from jobstrata.llm.shingles import Jaccard, OverlapIndex, iter_candidate_blocks
from jobstrata.operators import joins
from tests.builders import bag, make_dataframe, read_table, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    make_texts_df,
    words,
)


def hash_shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        hash(tuple(tokens[n : n + width]))
        for n in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_similarity_join(records, width, threshold):
    ids = [doc_id for doc_id, _ in records]
    shingle_sets = [hash_shingles(text, width) for _, text in records]
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()

    def is_similar(a, b):
        small, large = sorted((shingle_sets[a], shingle_sets[b]), key=len)
        passes_length_filter = small and denominator * len(small) >= numerator * len(
            large
        )
        return passes_length_filter and denominator * len(
            small & large
        ) >= numerator * len(small | large)

    components = brute_force_components(ids, is_similar)
    return Counter(
        (doc_id, len(shingles), min_id, degree)
        for doc_id, shingles, (degree, min_id) in zip(ids, shingle_sets, components)
    )


def make_edge_case_corpus():
    """Build a corpus with near-threshold edits, transitive matches, a dense cluster, boilerplate and edge cases."""
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "two words", "ÉCOLE x y", "école x y"]
    for length in (4, 6, 9, 11, 12, 20, 21, 40, 90, 300):
        base_words = words(length, length)
        texts += [
            " ".join(base_words[: length - num_removed])
            for num_removed in range(0, length // 3 + 2, 1 + length // 30)
        ]
    cluster_words = words("crowd", 120)
    for _ in range(70):
        texts.append(
            " ".join(
                f"x{rng.randrange(30)}" if rng.random() < 0.015 else word
                for word in cluster_words
            )
        )
    texts += [" ".join(cluster_words)] * 90
    texts += [
        " ".join(words("chain", 200)[start : start + 80]) for start in range(0, 100, 4)
    ]
    texts += [" ".join(words("boilerplate", 70) + words(n, n % 9)) for n in range(40)]
    texts += [" ".join(words(n, 25, vocabulary=2)) for n in range(30)]
    texts += [
        " ".join(words("long", 60_000)),
        " ".join(words("long", 60_000)[:58_000]),
        " ".join(words("long", 900)),
    ]
    rng.shuffle(texts)
    records = list(enumerate(texts, -20))
    return [
        *records,
        *records[:15],
        (None, " ".join(cluster_words)),
        (None, "no id and no partner"),
        (3, "an id taken twice"),
    ]


@pytest.mark.parametrize(
    "width, threshold, cramped", [(3, 0.9, False), (5, 0.8, True), (1, 0.5, False)]
)
def test_components_and_link_counts_match_brute_force(
    spark, monkeypatch, width, threshold, cramped
):
    if cramped:
        monkeypatch.setattr(shingle_join, "LIST_ENTRIES", 25)
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    records = make_edge_case_corpus()
    docs_df = make_dataframe(spark, "doc_id bigint, text string", records).withColumns(
        dict.fromkeys(["size", "id"], F.lit("x"))
    )
    result_df = jaccard_components(
        docs_df.repartition(3), width, threshold, unit_sets=8 if cramped else 1_024
    )
    assert Counter(rows(result_df)) == brute_force_similarity_join(
        records, width, threshold
    )


def drop_links(row_counts):
    return Counter(row[:-1] for row in row_counts.elements())


def test_components_match_brute_force_when_pruning_dense_clusters(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    base_words = words("story", 300)
    # Only the windows at offsets 15 and 35 connect the first two clusters, and only the one at 65 matches the one at 85.
    texts = [
        " ".join([*base_words[start : start + 200], f"own{n}"])
        for start in (0, 50)
        for n in range(30)
    ]
    texts += [" ".join(base_words[start : start + 200]) for start in (15, 35, 65, 85)]
    texts += [
        " ".join([*base_words[:175], *words("apart", 25), f"own{n}"]) for n in range(30)
    ]
    # Each text starting at offset 40 matches exactly one member of the first cluster: the one with the same suffix.
    texts += [
        " ".join(base_words[start:200] + words(f"tail{n}", 15))
        for start in (0, 40)
        for n in range(6)
    ]
    records = [*make_edge_case_corpus(), *enumerate(texts, 1_000)]
    result_df = jaccard_components(
        make_dataframe(spark, "doc_id bigint, text string", records),
        unit_sets=8,
        count_links=False,
    )
    assert Counter(rows(result_df)) == drop_links(
        brute_force_similarity_join(records, 5, 0.8)
    )


def test_deduplicating_dense_cluster_compares_few_unit_pairs(spark, monkeypatch):
    original_seat_units = shingle_join._seat_units
    pair_counts = []

    def record_pair_count(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_seat_units(pairs_df, *args)

    monkeypatch.setattr(shingle_join, "_seat_units", record_pair_count)
    base_words, num_units = words("crowd", 200), 200
    texts = [
        " ".join([*base_words[: n % 200], f"own{n}", *base_words[n % 200 + 1 :]])
        for n in range(num_units * 8)
    ]
    assert bag(
        drop_near_duplicates(make_texts_df(spark, texts), unit_sets=8), "doc_id"
    ) == [(0,)]
    assert sum(pair_counts) < 10 * num_units


def test_query_matches_brute_force(spark, sample_dir):
    records = [
        (row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")
    ]
    assert Counter(
        rows(queries.shingle_duplicates(spark, sample_dir))
    ) == brute_force_similarity_join(records, 3, 0.9)


def test_empty_input_returns_no_rows(spark):
    assert rows(jaccard_components(make_texts_df(spark, []))) == []


def test_keeps_one_complete_row_per_duplicate_group(spark):
    text = " ".join(words(1, 60))
    other_text = " ".join(words(2, 60))
    records = [
        (5, text, "a"),
        (2, f"{text} more", "b"),
        (None, text, "c"),
        (7, other_text, "d"),
        (7, other_text, "d"),
    ]
    records += [
        (5, "same id other text", "e"),
        (8, None, "f"),
        (8, None, "f"),
        (9, "", "g"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_dataframe(spark, "doc_id bigint, text string, row string", records)
    )
    assert bag(deduplicated_df, "doc_id", "row") == [
        (2, "b"),
        (5, "e"),
        (7, "d"),
        (8, "f"),
        (8, "f"),
        (9, "g"),
    ]


def test_positional_filter_skips_rest_of_block_after_first_failure():
    sizes = np.array([50, 100, 100, 100, 100, 101])
    positions = np.array([0, 0, 6, 7, 11, 0])
    blocks = iter_candidate_blocks(
        np.zeros(6, np.int64), sizes, positions, Jaccard.at_least(0.9)
    )
    pairs = {
        (int(probe), int(entry))
        for probes, entries in blocks
        for probe, entry in zip(probes, entries)
    }
    assert pairs == {(2, 1), (3, 1), (3, 2), (5, 1), (5, 2)}


def test_overlap_index_probes_only_differing_tokens_for_near_duplicates():
    token_sets = [np.arange(shift, shift + 500, dtype=np.uint64) for shift in range(20)]
    index = OverlapIndex(token_sets)
    for shift, tokens in enumerate(token_sets):
        assert index.overlaps(tokens).tolist() == [
            500 - abs(shift - other_shift) for other_shift in range(20)
        ]
    assert index.tokens_probed == 500 + 19 * 2
