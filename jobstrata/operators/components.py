"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration assigns new pseudo-random ranks and maps every node to the lowest-ranked node it is known to be
connected to. The graph shrinks by a constant factor per iteration regardless of topology, and fully contracted
components are dropped, so long paths converge in a logarithmic number of progressively cheaper iterations.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstrata.operators.joins import salted_join
from jobstrata.sources.scratch import materialize

CHUNK_EDGES = 500_000


def group_by_shared_keys(df: DataFrame, item_col: str, key_col: str) -> DataFrame:
    """Assign the same `group` to items that share a key, directly or transitively. Both columns must be strings."""
    edges = df.select(
        F.concat(F.lit("i"), item_col).alias("a"),
        F.concat(F.lit("k"), key_col).alias("b"),
    )
    item_nodes = connected_components(edges).filter(F.col("node").startswith("i"))
    return item_nodes.select(
        F.substr("node", F.lit(2)).alias(item_col), F.col("component").alias("group")
    )


def connected_components(edges: DataFrame, chunk_size: int = CHUNK_EDGES) -> DataFrame:
    """Map each `node` in the edge list (a, b) to an arbitrary representative node of its `component`.

    Contraction stops once the remaining edges fit in one chunk, at which point each star is a full component.
    """
    remaining_edges = materialize(edges.dropna())
    mappings = []
    while remaining_edges.count() > chunk_size:
        star_edges = materialize(
            _build_star_edges(remaining_edges, len(mappings), chunk_size)
        )
        min_rank_root = F.min(F.struct("rank", "centre"))["centre"]
        mappings.append(
            materialize(
                star_edges.groupBy("node").agg(min_rank_root.alias("component"))
            )
        )
        remaining_edges = materialize(_contract_edges(star_edges, mappings[-1]))
    final_mapping = _build_star_edges(
        remaining_edges.coalesce(1), len(mappings), chunk_size
    ).select("node", F.col("centre").alias("component"))
    return reduce(_compose_mappings, reversed(mappings), materialize(final_mapping))


def _build_star_edges(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    """Rewrite each chunk of edges as star graphs rooted at their lowest-ranked nodes, preserving connectivity.

    This acts as a map-side combine: each node is emitted once per chunk regardless of its degree,
    so high-degree nodes cannot skew downstream joins.
    """

    def build_chunk_stars(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            chunk["a"].chunks + chunk["b"].chunks
        ).dictionary_encode()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[endpoints.indices] = np.concatenate([chunk["rank_a"], chunk["rank_b"]])
        rank_order = np.argsort(ranks)
        a, b = np.split(np.argsort(rank_order)[endpoints.indices], 2)
        parent = np.arange(len(rank_order))
        while (parent[a] != parent[b]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[a], parent[b]),
                np.minimum(parent[a], parent[b]),
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
        nodes = endpoints.dictionary.take(rank_order)
        return pa.record_batch(
            {
                "node": nodes,
                "centre": nodes.take(parent),
                "rank": ranks[rank_order][parent],
            }
        )

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                buffer.append(batch.slice(start, chunk_size))
                if sum(map(len, buffer)) >= chunk_size:
                    yield build_chunk_stars(pa.Table.from_batches(buffer))
                    buffer = []
        if buffer:
            yield build_chunk_stars(pa.Table.from_batches(buffer))

    ranked_edges = edges.select(
        "a",
        "b",
        *(
            F.xxhash64(F.lit(seed), endpoint).alias(f"rank_{endpoint}")
            for endpoint in "ab"
        ),
    )
    node_type = edges.schema["a"].dataType.simpleString()
    return ranked_edges.mapInArrow(
        combine_partition, f"node {node_type}, centre {node_type}, rank bigint"
    )


def _contract_edges(star_edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map both endpoints of each star edge to their components, dropping self-loops and duplicate edges."""
    partially_mapped = star_edges.join(mapping, "node").select(
        F.col("component").alias("a"), F.col("centre").alias("node")
    )
    contracted = (
        partially_mapped.distinct()
        .join(mapping, "node")
        .select("a", F.col("component").alias("b"))
    )
    return contracted.filter(F.col("a") != F.col("b")).distinct()


def _compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Resolve each node in the `earlier` mapping to its final component using the `later` mapping."""
    joined = salted_join(
        earlier,
        later.toDF("component", "final"),
        ["component"],
        spread_by=["node"],
        how="left",
    )
    return joined.select("node", F.coalesce("final", "component").alias("component"))
