"""Aggregate the links found in each tile into one row per item, without materializing the full edge list.

Items with identical content share a `fingerprint` and are compared once. A tile emits one tally per linked
fingerprint: the number of items it links to in that tile, and one fingerprint that it is connected to.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstrata.operators.components import connected_components
from jobstrata.operators.joins import lookup_join
from jobstrata.sources.scratch import materialize

TALLY_SCHEMA = "fingerprint binary, connected_to binary, links bigint"


class LinkTally:
    """Tracks link counts and connectivity between a tile's indexed items (hosts) and any number of probe items."""

    def __init__(self, fingerprints: Sequence[bytes], copies: Sequence[int]):
        self._fingerprints = fingerprints
        self._copies = np.asarray(copies)
        self._roots = np.arange(len(fingerprints))
        self._links = np.zeros(len(fingerprints), np.int64)

    def link(
        self, probe_fingerprint: bytes, copies: int, match_indices: np.ndarray
    ) -> tuple[bytes, bytes, int]:
        """Link a probe item to the indexed items at `match_indices` (must be non-empty) and return its tally."""
        roots = self._roots[match_indices]
        if (roots != roots[0]).any():
            self._roots[np.isin(self._roots, roots)] = roots[0]
        self._links[match_indices] += copies
        return (
            probe_fingerprint,
            self._fingerprints[roots[0]],
            int(self._copies[match_indices].sum()),
        )

    def of_hosts(self) -> list[tuple[bytes, bytes, int]]:
        """Return the tallies of the indexed items that have at least one link."""
        fingerprints = self._fingerprints
        return [
            (fingerprints[i], fingerprints[self._roots[i]], int(self._links[i]))
            for i in np.flatnonzero(self._links)
        ]


def component_labels(tallies: DataFrame) -> DataFrame:
    """Return each `fingerprint` in the tallies with the `label` of its connected component."""
    edges = tallies.select("fingerprint", "connected_to").toDF("a", "b")
    return connected_components(edges).toDF("fingerprint", "label")


def with_components(
    items: DataFrame, contents: DataFrame, tallies: DataFrame
) -> DataFrame:
    """Add `n_links`, `component_id` and, for linked items, the component's `label` to `items` (id, fingerprint).

    `contents` has one row per fingerprint with the smallest `id` and the number of `copies`. Exact duplicates are
    linked to each other, and an item with a null fingerprint has no links.
    """
    tallies = materialize(tallies)
    degrees = tallies.groupBy("fingerprint").agg(F.sum("links").alias("links"))
    linked = materialize(
        contents.join(
            degrees.join(component_labels(tallies), "fingerprint"),
            "fingerprint",
            "left",
        )
        .select(
            "fingerprint",
            "id",
            F.coalesce("label", "fingerprint").alias("label"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    component_ids = linked.groupBy("label").agg(F.min("id").alias("component_id"))
    component_lookup = lookup_join(
        linked, component_ids, ["label"], ["fingerprint"]
    ).drop("id")
    return lookup_join(
        items, component_lookup, ["fingerprint"], ["id"], "left"
    ).withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": F.coalesce("component_id", "id"),
        }
    )
