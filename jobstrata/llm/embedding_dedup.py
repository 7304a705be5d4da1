"""Near-duplicate embedding detection by collision counting (query-aware LSH: Huang et al., VLDB 2015).

Vectors are sorted along many random projections. Two vectors collide on a projection if one falls in a window
centered on the other, and cosine similarity is computed only for pairs with enough collisions.

A window covers a fixed fraction of the sorted vectors, so counting over the whole corpus would be quadratic.
Vectors are therefore hashed into buckets (`cell`) by the signs of additional projections, over several hash rounds
(`deal`), and each bucket is counted independently. The number of rounds and the collision threshold are both
derived from the target recall. Counting shuffles one byte per projection; full vectors are shuffled only to the
buckets where they have a candidate pair to verify.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstrata.llm.batches import Columns, with_kernel_columns
from jobstrata.llm.links import TALLY_SCHEMA, LinkTally, with_components
from jobstrata.llm.tiles import replicate_to_tiles, split_large_groups
from jobstrata.llm.vectors import (
    directions,
    is_finite_nonzero,
    same_sign_probability,
    sign_bits,
    normalize_vectors,
)
from jobstrata.operators.joins import sparse_join
from jobstrata.sources.scratch import materialize

# Window half-width, in standard deviations of the projected difference for a pair exactly at the threshold.
WINDOW_DEVIATIONS = 1.5
_STEPS_PER_UNIT = 32
_CELL_KEYS = ["dimensions", "deal", "cell"]
_TILE_KEYS = [*_CELL_KEYS, "low", "high"]
_TALLY_ARROW_SCHEMA = pa.schema(
    {"fingerprint": pa.binary(), "connected_to": pa.binary(), "links": pa.int64()}
)


def near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    projections: int = 32,
    cell_rows: int = 1_024,
    seed: int = 0,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Group vectors into connected components, linking pairs with cosine similarity of at least `threshold`.

    Returns one row per input row with `key_col`, `n_links` (number of directly linked rows), `component_id` (the
    smallest key in the component) and `kept` (whether that is the row's own key). There are no false positives. A
    pair exactly at the threshold is found with probability `recall` at any corpus size, and closer pairs with higher
    probability. Buckets hold `cell_rows` distinct vectors on average; oversized buckets are split into tiles.

    Vectors that are null, empty, zero or contain null or non-finite values are never linked, nor are vectors of
    different lengths. Duplicate rows are preserved and link to each other. A null key is never the ID of a
    component that has a non-null key. Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie strictly between 0 and 1")
    fingerprint = F.when(
        is_finite_nonzero(F.col(vector_col)),
        F.unhex(F.md5(F.col(vector_col).cast("string"))),
    )
    vectors_df = df.select(
        F.col(key_col).alias("id"),
        fingerprint.alias("fingerprint"),
        F.col(vector_col).alias("vector"),
    )
    distinct_df = materialize(
        vectors_df.filter(is_finite_nonzero(F.col("vector")))
        .groupBy("fingerprint")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    counter = CollisionCounter.calibrated(
        distinct_df.count() / cell_rows, threshold, recall, projections, seed
    )

    projected_df = with_kernel_columns(
        distinct_df, counter.deal, "cells array<bigint>, points binary", "vector"
    )
    hashed_df = materialize(
        projected_df.select(
            "fingerprint", F.size("vector").alias("dimensions"), "cells", "points"
        )
    )
    bucketed_df = hashed_df.select(
        "fingerprint",
        "dimensions",
        "points",
        F.posexplode("cells").alias("deal", "cell"),
    )
    tiles_df = replicate_to_tiles(
        split_large_groups(bucketed_df, _CELL_KEYS, "fingerprint", 2 * cell_rows)
    ).drop("parts")
    candidates_df = tiles_df.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: counter.suspects(tile), tiles_df.schema
    )

    assignments_df = candidates_df.groupBy("fingerprint").agg(
        F.collect_list(F.struct(*_TILE_KEYS, "part")).alias("seats")
    )
    candidate_hashes_df = hashed_df.drop("dimensions").join(
        assignments_df.hint("merge"), "fingerprint"
    )
    candidate_vectors_df = sparse_join(
        distinct_df, candidate_hashes_df, ["fingerprint"], ["fingerprint"]
    ).select("*", F.inline("seats"))
    link_counts_df = (
        candidate_vectors_df.drop("id", "seats")
        .groupBy(*_TILE_KEYS)
        .applyInArrow(lambda tile: counter.verify(tile), TALLY_SCHEMA)
    )

    is_canonical = F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    return with_components(vectors_df, distinct_df, link_counts_df).select(
        F.col("id").alias(key_col), "n_links", "component_id", is_canonical
    )


@dataclass(frozen=True)
class CollisionCounter:
    """LSH parameters and kernels for bucketing vectors, counting collisions and verifying candidate pairs."""

    threshold: float
    projections: int
    collisions: int
    cell_bits: int
    deals: int
    seed: int

    @classmethod
    def calibrated(
        cls,
        num_buckets: float,
        threshold: float,
        recall: float,
        projections: int,
        seed: int,
    ) -> "CollisionCounter":
        """Calibrate for `recall`, splitting the false-negative budget evenly between bucketing and collision counting."""
        miss_budget = (1 - recall) / 2
        bucket_bits = math.ceil(math.log2(max(num_buckets, 2)))
        num_rounds = math.ceil(
            math.log(miss_budget)
            / math.log1p(-(same_sign_probability(threshold) ** bucket_bits))
        )
        p_collision = math.erf(WINDOW_DEVIATIONS / math.sqrt(2))
        pmf = [
            math.comb(projections, n)
            * p_collision**n
            * (1 - p_collision) ** (projections - n)
            for n in range(projections)
        ]
        return cls(
            threshold,
            projections,
            int((np.cumsum(pmf) <= miss_budget).sum()),
            bucket_bits,
            num_rounds,
            seed,
        )

    def deal(self, vectors: pa.Array) -> Columns:
        """Return each vector's bucket for every hash round, and its quantized projections."""
        lengths = vectors.value_lengths().to_numpy()
        buckets = np.empty((len(vectors), self.deals), np.int64)
        points = np.empty((len(vectors), self.projections), np.int8)
        for length in np.unique(lengths):
            length_mask = lengths == length
            unit_vectors = normalize_vectors(vectors.filter(length_mask))
            points[length_mask] = self.project(unit_vectors)
            for round_index in range(self.deals):
                buckets[length_mask, round_index] = sign_bits(
                    unit_vectors, self.cell_bits, self.seed, round_index + 1
                )
        return [
            pa.FixedSizeListArray.from_arrays(buckets.ravel(), self.deals),
            [row.tobytes() for row in points],
        ]

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute random projections quantized to int8. Window widths are rounded up, so no collisions are lost."""
        projected = unit_vectors @ directions(
            unit_vectors.shape[1], self.projections, self.seed, 0
        )
        return np.floor(projected * _STEPS_PER_UNIT).clip(-128, 127).astype(np.int8)

    def count(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Count, for each (query, target) pair, the projections where the target falls in the query's window."""
        radius = math.ceil(
            _STEPS_PER_UNIT * WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.threshold)
        )
        rank_type = np.min_scalar_type(len(targets))
        counts = np.zeros(
            (len(queries), len(targets)), np.min_scalar_type(self.projections)
        )
        for centers, points in zip(
            queries.T.astype(np.int16), targets.T.astype(np.int16)
        ):
            order = np.argsort(points, kind="stable")
            ranks = np.empty(len(points), rank_type)
            ranks[order] = np.arange(len(points))
            start, end = (
                points[order]
                .searchsorted([centers - radius, centers + radius + 1])
                .astype(rank_type)[..., None]
            )
            # Ranks are unsigned, so those below the window start wrap around and fail the same comparison.
            counts += (ranks - start < end - start).view(np.uint8)
        return counts

    def suspects(self, tile: pa.Table) -> pa.Table:
        """Return a tile's candidate rows: those that meet the collision threshold with any other row."""
        query_idx, target_idx, pair_mask = self._passing(tile)
        return tile.take(
            np.union1d(
                query_idx[pair_mask.any(axis=1)], target_idx[pair_mask.any(axis=0)]
            )
        )

    def verify(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's candidate pairs by cosine similarity and return their link counts.

        Pairs that shared a bucket in an earlier hash round are skipped, since they were counted in that round.
        """
        query_idx, target_idx, pair_mask = self._passing(tile)
        buckets = (
            tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        for prev_buckets in buckets.T[: tile["deal"][0].as_py()]:
            pair_mask &= prev_buckets[query_idx, None] != prev_buckets[target_idx]
        unit_vectors = normalize_vectors(tile["vector"])
        pair_mask &= (
            unit_vectors[query_idx] @ unit_vectors[target_idx].T >= self.threshold
        )

        fingerprints = tile["fingerprint"].to_numpy()
        copies = tile["copies"].to_numpy()
        tally = LinkTally(fingerprints[target_idx], copies[target_idx])
        query_links = [
            tally.link(fingerprints[i], copies[i], np.flatnonzero(row))
            for i, row in zip(query_idx, pair_mask)
            if row.any()
        ]
        return pa.Table.from_struct_array(
            pa.array(query_links + tally.of_hosts(), pa.struct(_TALLY_ARROW_SCHEMA))
        )

    def _passing(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices of a tile's two parts and a mask of the pairs that meet the collision threshold."""
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        query_idx, target_idx = (
            np.flatnonzero(tile["part"].to_numpy() == part) for part in (low, high)
        )
        points = np.frombuffer(b"".join(tile["points"].to_numpy()), np.int8).reshape(
            len(tile), -1
        )
        pair_mask = self.count(points[query_idx], points[target_idx]) >= self.collisions
        return (
            query_idx,
            target_idx,
            np.triu(pair_mask, 1) if low == high else pair_mask,
        )
