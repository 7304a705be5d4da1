"""Test embedding deduplication and nearest-neighbour search against brute-force results."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobstrata.llm import queries
from jobstrata.llm.embedding_dedup import CollisionCounter, near_duplicate_vectors
from jobstrata.llm.prefix_forest import PrefixForest, nearest_neighbours
from jobstrata.llm.vectors import sign_bits
from tests.builders import bag, read_table, rows
from tests.llm.corpora import brute_force_components, make_vectors_df

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 16,
    [math.nan] + [1.0] * 15,
    [-math.inf] + [1.0] * 15,
    [None] + [1.0] * 15,
]


def normalize_vectors(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def cosine_similarity(a, b):
    if a in INVALID_VECTORS or b in INVALID_VECTORS or len(a) != len(b):
        return -math.inf
    return normalize_vectors(np.divide(a, max(map(abs, a)))) @ normalize_vectors(
        np.divide(b, max(map(abs, b)))
    )


@pytest.mark.parametrize("cell_rows", [16, 1_024])
def test_near_duplicates_match_brute_force(spark, cell_rows):
    rng = np.random.default_rng(0)
    centroids = normalize_vectors(rng.normal(size=(30, 16)))
    vectors = (
        centroids[rng.integers(30, size=90)] + rng.normal(scale=0.055, size=(90, 16))
    ).tolist()
    vectors += (centroids[0] + rng.normal(scale=0.04, size=(70, 16))).tolist() + [
        centroids[1].tolist()
    ] * 60
    vectors += [[math.cos(step / 4), math.sin(step / 4)] for step in range(12)]
    vectors += [
        (centroids[2] * 1e300).tolist(),
        (centroids[2] * 1e-300).tolist(),
        *INVALID_VECTORS,
        *INVALID_VECTORS,
    ]
    records = [*enumerate(vectors), (4, vectors[4]), (None, vectors[100])]
    ids = [vec_id for vec_id, _ in records]
    expected = brute_force_components(
        ids, lambda a, b: cosine_similarity(records[a][1], records[b][1]) >= 0.95
    )

    vectors_df = make_vectors_df(spark, records).withColumns(
        dict.fromkeys(["id", "vector", "kept"], F.lit("x"))
    )
    result_df = near_duplicate_vectors(vectors_df, recall=0.99999, cell_rows=cell_rows)
    assert Counter(rows(result_df)) == Counter(
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, (degree, min_id) in zip(ids, expected)
    )


def test_pairs_at_threshold_meet_calibrated_recall():
    rng = np.random.default_rng(1)
    true_positives = false_positives = 0
    for seed in range(20):
        counter = CollisionCounter.calibrated(
            5_000, threshold=0.95, recall=0.95, projections=32, seed=seed
        )
        a, noise = normalize_vectors(rng.normal(size=(2, 200, 256)))
        b = 0.95 * a + math.sqrt(1 - 0.95**2) * normalize_vectors(
            noise - (noise * a).sum(axis=1, keepdims=True) * a
        )
        hash_rounds = range(1, counter.deals + 1)
        same_bucket = np.any(
            [
                np.equal(
                    *(sign_bits(v, counter.cell_bits, seed, round_id) for v in (a, b))
                )
                for round_id in hash_rounds
            ],
            0,
        )
        passes_filter = (
            counter.count(counter.project(a), counter.project(b)) >= counter.collisions
        )
        true_positives += (same_bucket & passes_filter.diagonal()).sum()
        false_positives += passes_filter.sum() - passes_filter.trace()
    assert true_positives / 4_000 >= 0.95 and false_positives < 20


def test_neighbour_query_meets_target_recall_with_exact_scores(spark, large_sample_dir):
    records = sorted(
        read_table(large_sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    ids = [row["vec_id"] for row in records]
    vectors = dict(
        zip(ids, normalize_vectors(np.array([row["embedding"] for row in records])))
    )
    expected = {
        (query_id, vec_id)
        for query_id in ids
        if query_id % 50 == 0
        for vec_id in sorted(
            set(ids) - {query_id},
            key=lambda vec_id: -vectors[query_id] @ vectors[vec_id],
        )[:5]
    }
    actual = rows(queries.embedding_neighbours(spark, large_sample_dir))
    assert len(actual) == len(expected) and len(
        expected & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.9 * len(expected)
    assert [score for *_, score in actual] == pytest.approx(
        [vectors[q] @ vectors[v] for q, _, v, _ in actual], abs=1e-14
    )
    assert (
        actual
        == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
        == sorted(actual)
    )


def test_sharded_search_handles_ties_few_candidates_and_invalid_rows(spark):
    records = [(n, [1.0, 2.0, 3.0]) for n in range(40, 0, -1)] + [
        (3, [1.0, 2.0, 3.0]),
        (None, [1.0, 2.0, 3.0]),
    ]
    records += [
        (50, [1.0, 0.0]),
        (51, [-1.0, 0.0]),
        (52, [0.0, 5.0]),
        (60, [7.0]),
        *enumerate(INVALID_VECTORS, 70),
    ]
    vectors_df = make_vectors_df(spark, records).withColumns(
        dict.fromkeys(["id", "score", "rank"], F.lit("x"))
    )
    queries_df = vectors_df.filter(
        F.col("vec_id").isin(3, 50, 60, *range(70, 80)) | F.col("vec_id").isNull()
    )
    result_df = nearest_neighbours(
        vectors_df, queries_df, shard_rows=8, block_queries=2
    )
    assert bag(result_df, "query_id", "rank", "vec_id") == [
        *((3, rank, vec_id) for rank, vec_id in enumerate([1, 2, 4, 5, 6], 1)),
        (50, 1, 52),
        (50, 2, 51),
    ]


def test_search_visits_few_candidates_on_clustered_data():
    rng = np.random.default_rng(2)
    matrix = normalize_vectors(
        np.repeat(rng.normal(size=(500, 32)), 10, axis=0)
        + rng.normal(scale=0.2, size=(5_000, 32))
    )
    forest = PrefixForest(matrix, trees=32)
    visited = np.arange(5_000) == 0
    neighbours, _ = forest.search(
        matrix[0], forest.labels(matrix[:1])[0], 5, 0.99, visited
    )
    assert (
        neighbours.tolist() == np.argsort(-matrix @ matrix[0])[1:6].tolist()
        and visited.sum() < 100
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    assert (
        rows(near_duplicate_vectors(empty_df))
        == rows(nearest_neighbours(empty_df, empty_df))
        == []
    )
