"""Approximate cosine nearest-neighbour search with an LSH Forest (Bawa, Condie and Ganesan, WWW 2005).

Each tree is a sorted array of long sign-bit hashes. A search starts at the longest prefix matched in any tree,
then shortens the prefix in all trees together and scores the new candidates. It stops once any vector closer than
the current k-th best would have been found with the requested recall (Aumüller et al., ESA 2019). It therefore
scans few candidates on clustered data and as many as the recall requires on uniformly distributed data.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from jobstrata.llm.arrays import differs_from_previous, concat_ranges
from jobstrata.llm.vectors import (
    is_finite_nonzero,
    same_sign_probability,
    sign_bits,
    normalize_vectors,
)
from jobstrata.operators.ranking import top_per_key
from jobstrata.shipping import ship_package
from jobstrata.sources.scratch import materialize

HASH_BITS = 48
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.95,
    trees: int = 64,
    shard_rows: int = 32_768,
    block_queries: int = 32_768,
    seed: int = 0,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's `k` nearest neighbours, excluding itself, as `query_id`, `rank`, integer `key` and `score`.

    The score is the exact cosine similarity, and ties are broken by the smaller key. Each true neighbour is found
    with probability at least `recall`. The whole corpus is indexed in shards of about `shard_rows` rows, and queries
    run sequentially in blocks of about `block_queries`. Sharding by key hash keeps duplicate vectors from causing skew.

    Rows are dropped if the key is null or the vector is null, empty, zero or has null or non-finite components. Only
    vectors of equal dimension are compared. Duplicate keys are deduplicated to their smallest vector. A query with
    fewer than `k` candidates returns all of them. Other columns are ignored, and empty input gives empty output.
    """
    ship_package(corpus.sparkSession)
    corpus, queries = (
        materialize(_valid_vectors(df, key, vector)) for df in (corpus, queries)
    )
    n_shards = math.ceil(corpus.count() / shard_rows) or 1
    n_blocks = math.ceil(queries.count() / block_queries) or 1

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(shard, query_block, k, recall, trees, seed)

    def run_query_block(block_id: int) -> DataFrame:
        shards = corpus.withColumn("shard", _hash_bucket(n_shards)).groupBy(
            "dimensions", "shard"
        )
        replicated_queries = queries.where(
            _hash_bucket(n_blocks) == block_id
        ).withColumn("shard", _explode_buckets(n_shards))
        candidates = shards.cogroup(
            replicated_queries.groupBy("dimensions", "shard")
        ).applyInArrow(search, from_arrow_schema(_RESULT_SCHEMA))
        return materialize(
            top_per_key(candidates, ["query_id"], [F.desc("score"), "id"], k, "rank")
        )

    neighbours = reduce(
        lambda acc, df: acc.union(df), map(run_query_block, range(n_blocks))
    )
    return neighbours.select("query_id", "rank", F.col("id").alias(key), "score")


class PrefixForest:
    """An LSH Forest index of unit vectors. All trees share one sorted array, with hashes prefixed by tree index."""

    def __init__(self, unit_vectors: np.ndarray, trees: int, seed: int = 0):
        self._units = unit_vectors
        self._trees = trees
        self._seed = seed
        hashes = self.labels(unit_vectors).ravel()
        order = np.argsort(hashes)
        self._labels = hashes[order]
        self._rows = order // trees

    def labels(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's hash in every tree."""
        hashes = [
            tree << HASH_BITS | sign_bits(unit_vectors, HASH_BITS, self._seed, tree)
            for tree in range(self._trees)
        ]
        return np.column_stack(hashes)

    def search(
        self,
        query: np.ndarray,
        query_hashes: np.ndarray,
        k: int,
        recall: float,
        seen: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k row indices and their cosine similarities.

        Rows marked in `seen` are skipped, and every scored row is marked in place.
        """
        low = high = self._labels.searchsorted(query_hashes)
        adjacent_hashes = self._labels.take([low - 1, low], mode="clip")
        max_depth = max(
            HASH_BITS - int((adjacent_hashes ^ query_hashes).min()).bit_length(), 0
        )
        top_indices = np.zeros(0, np.intp)
        scores = np.zeros(0)
        for depth in range(max_depth, -1, -1):
            span = 1 << (HASH_BITS - depth)
            next_low, next_high = self._labels.searchsorted(
                [query_hashes & -span, (query_hashes & -span) + span]
            )
            candidates = self._rows[
                concat_ranges(np.append(next_low, high), np.append(low, next_high))
            ]
            low, high = next_low, next_high
            candidates = np.sort(candidates[~seen[candidates]])
            candidates = candidates[differs_from_previous(candidates)]
            seen[candidates] = True
            similarities = np.einsum("ij,j->i", self._units[candidates], query)
            top_indices, scores = _top_k(
                np.append(top_indices, candidates), np.append(scores, similarities), k
            )
            if (
                len(top_indices) == k
                and (1 - same_sign_probability(scores[-1]) ** depth) ** self._trees
                <= 1 - recall
            ):
                break
        return top_indices, scores


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, recall: float, trees: int, seed: int
) -> pa.Table:
    results = []
    if len(shard) and len(query_block):
        shard = shard.sort_by("id")
        forest = PrefixForest(normalize_vectors(shard["vector"]), trees, seed)
        ids = shard["id"].to_numpy()
        queries = normalize_vectors(query_block["vector"])
        for query_id, query, query_hashes in zip(
            query_block["id"].to_pylist(), queries, forest.labels(queries)
        ):
            top_indices, scores = forest.search(
                query, query_hashes, k, recall, seen=ids == query_id
            )
            results += [
                (query_id, row_id, score)
                for row_id, score in zip(ids[top_indices], scores)
            ]
    return pa.Table.from_struct_array(pa.array(results, pa.struct(_RESULT_SCHEMA)))


def _top_k(
    indices: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(indices) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        indices = indices[meets_cutoff]
        scores = scores[meets_cutoff]
    order = np.lexsort((indices, -scores))[:k]
    return indices[order], scores[order]


def _valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    valid_rows = df.where(F.col(key).isNotNull() & is_finite_nonzero(F.col(vector)))
    deduplicated = valid_rows.groupBy(F.col(key).cast("long").alias("id")).agg(
        F.min(vector).alias("vector")
    )
    return deduplicated.withColumn("dimensions", F.size("vector"))


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
