"""An exact Jaccard self-join of word shingles with set-relation skipping (Wang et al., VLDB 2017).

1. Order the shingles by hashed corpus frequency, rarest first.
2. Deduplicate identical sets, and pack sets that are likely to be similar into *units* of bounded size.
3. Build an inverted index over each set's prefix. Apply length and positional filtering to its posting lists to
   find candidate pairs of units.
4. Co-locate the texts of candidate units in tiles and verify them, computing each set's overlaps incrementally
   from those of the preceding similar set.

The ordering and the unit assignment affect only performance: any choice produces the same links.

Counting the links in a large near-duplicate cluster requires comparing all pairs, but finding its connected component
does not. When only components are needed, each unit of a large cluster is first compared with just the adjacent unit.
The resulting large components are marked `settled`: they skip further internal comparisons, and each goes through
step 3 as a single unit.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstrata.llm.arrays import differs_from_previous
from jobstrata.llm.batches import Columns, map_batches, slice_batches, rebatch_by_key
from jobstrata.llm.links import (
    TALLY_SCHEMA,
    LinkTally,
    component_labels,
    with_components,
)
from jobstrata.llm.shingles import (
    Jaccard,
    OverlapIndex,
    iter_token_sets,
    iter_candidate_blocks,
    hash_shingles,
)
from jobstrata.llm.tiles import (
    repartition_and_sort,
    replicate_to_tiles,
    split_large_groups,
)
from jobstrata.llm.totals import sum_counters
from jobstrata.operators.joins import lookup_join, sparse_join
from jobstrata.operators.ranking import first_per_key
from jobstrata.sources.scratch import materialize

ORDER_BITS = 22
LIST_ENTRIES = 100_000
# Minimum weight of a set, in shingles, so that one limit bounds both a unit's set count and its size in bytes.
SET_WEIGHT = 2_048
HOST, HOST_AND_GUEST, GUEST = range(3)
_LOW_BITS = 64 - ORDER_BITS
_LOW_MASK = (1 << _LOW_BITS) - 1


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    unit_sets: int = 1_024,
    key: str = "doc_id",
    text: str = "text",
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Returns, per input row, its `key`, `n_shingles`, `component_id` (the smallest key in its connected component) and
    `n_links` (the number of other rows linked directly). No link is missed, barring 64-bit hash collisions.
    A task indexes about `unit_sets` distinct sets at a time, or fewer if they are large. If `count_links` is false,
    `n_links` is omitted and a large near-duplicate cluster takes linear instead of quadratic work.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text of fewer than `width` words is
    one shingle; long texts are not truncated. Null and blank texts have no shingles and no links. Duplicate rows
    are preserved and link to each other. A null key is never the `component_id` of a component that has a
    non-null key. Other columns are ignored, and empty input gives empty output.
    """
    clustered = _cluster_documents(
        docs, width, Jaccard.at_least(threshold), unit_sets, key, text, count_links
    )
    count_cols = ["n_links"] if count_links else []
    return clustered.select(
        F.col("id").alias(key),
        F.col("size").alias("n_shingles"),
        "component_id",
        *count_cols,
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    unit_sets: int = 1_024,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest key in each of the `jaccard_components`.

    Ties on the key are broken by a hash of the row's content. Rows without links are all retained.
    """
    clustered = _cluster_documents(
        docs,
        width,
        Jaccard.at_least(threshold),
        unit_sets,
        key,
        text,
        count_links=False,
    )
    members = materialize(clustered.where("n_links > 0").select("label", "identity"))
    canonical_ids = first_per_key(
        members, ["label"], [F.asc_nulls_last("identity.id"), "identity"]
    ).select("identity")

    rows = docs.select(_row_identity_key(key, text), F.struct("*").alias("row"))
    rows = rows.withColumn("content", F.xxhash64(F.to_json("row")))
    singletons = sparse_join(
        rows,
        members.select("identity").distinct(),
        ["identity"],
        ["content"],
        "left_anti",
    )
    canonical_rows = first_per_key(
        sparse_join(rows, canonical_ids, ["identity"], ["content"]),
        ["identity"],
        ["content"],
    )
    return singletons.unionByName(canonical_rows).select("row.*")


def _row_identity_key(key: str, text: str) -> Column:
    """Build a composite join key that identifies a row even if its key is null or shared with a different text."""
    return F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("text_hash")).alias(
        "identity"
    )


def _cluster_documents(
    docs: DataFrame,
    width: int,
    jaccard: Jaccard,
    unit_sets: int,
    key: str,
    text: str,
    count_links: bool,
) -> DataFrame:
    """Assign rows to connected components. Without `count_links`, `n_links` only shows whether a row has any links."""
    unit_weight = unit_sets * SET_WEIGHT
    texts = docs.select(_row_identity_key(key, text), F.col(text).alias("text"))
    signatures = materialize(_compute_set_signatures(texts, width, jaccard)).withColumn(
        "id", F.col("identity.id")
    )
    distinct_sets = materialize(
        signatures.where("size > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.min("identity").alias("identity"),
        )
    )

    def verify_pairs(packed: DataFrame, pairs: DataFrame) -> DataFrame:
        unit_assignments = packed.select(
            "fingerprint", "unit", "weight", "settled"
        ).distinct()
        members = materialize(unit_assignments.join(distinct_sets, "fingerprint"))
        tile_assignments = _seat_units(pairs, members, unit_weight)
        candidates = members.join(tile_assignments, "unit").select(
            "identity", "fingerprint", "unit", "copies", "seats"
        )
        candidate_texts = sparse_join(
            texts, candidates, ["identity"], spread_by=["identity"]
        ).dropDuplicates(["fingerprint"])
        tiled = candidate_texts.select(
            F.inline("seats"), "unit", "fingerprint", "copies", "text"
        )
        kernel = partial(_compare_tiles, width=width, jaccard=jaccard)
        return map_batches(
            repartition_and_sort(tiled, "tile", "role", "unit"), kernel, TALLY_SCHEMA
        )

    weighted_sets = signatures.where(F.col("family").isNotNull()).withColumn(
        "weight", F.greatest("size", F.lit(SET_WEIGHT))
    )
    packed = _pack_into_units(
        weighted_sets.withColumn("settled", F.lit(False)), unit_weight
    )
    split_families = packed.where("parts > 1")
    if count_links or split_families.isEmpty():
        return with_components(
            signatures,
            distinct_sets,
            verify_pairs(
                packed,
                _find_candidate_unit_pairs(_explode_prefix_tokens(packed), jaccard),
            ),
        )

    adjacent_links = materialize(
        verify_pairs(split_families, _pair_adjacent_units(split_families, jaccard))
    )
    repacked = materialize(
        _pack_into_units(
            _mark_large_components(weighted_sets, adjacent_links, unit_sets),
            unit_weight,
        ).drop("identity", "id")
    )
    return with_components(
        signatures,
        distinct_sets,
        adjacent_links.union(
            verify_pairs(repacked, _find_unresolved_pairs(repacked, jaccard))
        ),
    )


def _compute_set_signatures(
    texts: DataFrame, width: int, jaccard: Jaccard
) -> DataFrame:
    """Compute each row's set `size` and `fingerprint`, plus `family` and `prefix` once per distinct set in a batch.

    A token's high bits index its frequency counter and are replaced by that counter's rank. The mapping is
    one-to-one, and makes a numeric sort order the tokens rarest first.
    """

    def count_shingles(batch: pa.RecordBatch, counters: np.ndarray) -> None:
        np.add.at(
            counters,
            (hash_shingles(batch["text"], width)[0] >> _LOW_BITS).view(np.int64),
            1,
        )

    frequencies = sum_counters(texts.select("text"), count_shingles, 1 << ORDER_BITS)
    ranks = np.empty(len(frequencies), np.uint32)
    ranks[np.argsort(frequencies, kind="stable")] = np.arange(len(ranks))
    broadcast_ranks = texts.sparkSession.sparkContext.broadcast(ranks)

    def compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            seen: set[bytes] = set()
            for chunk in slice_batches([batch]):
                tokens, offsets = hash_shingles(chunk["text"], width)
                ranked_tokens = (
                    broadcast_ranks.value[tokens >> _LOW_BITS].astype(np.uint64)
                    << _LOW_BITS
                    | tokens & _LOW_MASK
                )
                signatures = (
                    _compute_set_signature(token_set, jaccard, seen)
                    for token_set in iter_token_sets(ranked_tokens, offsets)
                )
                yield [chunk["identity"], *zip(*signatures)]

    identity_ddl = f"identity {texts.schema['identity'].dataType.simpleString()}"
    return map_batches(
        texts,
        compute_signatures,
        f"{identity_ddl}, size long, fingerprint binary, family long, prefix array<long>",
    )


def _compute_set_signature(
    tokens: np.ndarray, jaccard: Jaccard, seen: set[bytes]
) -> tuple:
    """Return a set's (size, fingerprint, family, prefix).

    The family is a MinHash of the mid-frequency tokens, which skips both a near duplicate's own edits (rarer) and
    boilerplate (more common).
    """
    size = len(tokens)
    fingerprint = xxhash.xxh3_128_digest(tokens) if size else None
    if fingerprint in seen or not jaccard.allows_others(size):
        return size, fingerprint, None, None
    seen.add(fingerprint)
    family = int((tokens[size // 5 : size // 2 + 1] & _LOW_MASK).min())
    return (
        size,
        fingerprint,
        family,
        tokens[: jaccard.prefix_length(size)].view(np.int64),
    )


def _pack_into_units(weighted_sets: DataFrame, unit_weight: int) -> DataFrame:
    """Split each family into `parts` of about `unit_weight`, and assign each `part` a `unit` id."""
    packed = split_large_groups(
        weighted_sets, ["family"], "fingerprint", unit_weight, F.col("weight")
    )
    return packed.withColumn("unit", F.xxhash64("family", "part"))


def _pair_adjacent_units(split_families: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Pair each unit with the previous one in its family. Cross-family candidates use only each family's first unit."""
    adjacent_pairs = (
        split_families.where("part > 0")
        .select(F.xxhash64("family", F.col("part") - 1), "unit")
        .distinct()
    )
    return _find_candidate_unit_pairs(
        _explode_prefix_tokens(split_families.where("part = 0")), jaccard
    ).union(adjacent_pairs)


def _mark_large_components(
    weighted_sets: DataFrame, tallies: DataFrame, unit_sets: int
) -> DataFrame:
    """Mark each connected component of more than `unit_sets` sets as `settled`, and assign it its own family."""
    labels = component_labels(tallies).select(
        "fingerprint", F.xxhash64("label").alias("crowd")
    )
    large_components = (
        labels.groupBy("crowd")
        .count()
        .where(F.col("count") > unit_sets)
        .select("crowd")
    )
    members = lookup_join(labels, large_components, ["crowd"], ["fingerprint"])
    marked = lookup_join(weighted_sets, members, ["fingerprint"], ["identity"], "left")
    return marked.withColumns(
        {"family": F.coalesce("crowd", "family"), "settled": F.col("crowd").isNotNull()}
    )


def _find_unresolved_pairs(packed: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Return the candidate unit pairs (a, b), excluding pairs within the same settled component.

    A settled component has one posting per token and set size, at the minimum position, which passes every probe
    that a later position would. Each match is then paired with all of its units, so no external link is missed.
    """
    settled_sets = packed.where("settled").withColumn("unit", F.col("family"))
    merged_postings = materialize(
        _explode_prefix_tokens(settled_sets)
        .groupBy("unit", "size", "token")
        .agg(F.min("position").alias("position"))
    )
    pairs = materialize(
        _find_candidate_unit_pairs(
            _explode_prefix_tokens(packed.where("NOT settled")).unionByName(
                merged_postings
            ),
            jaccard,
        )
    )
    part_counts = settled_sets.select("unit", "parts").distinct()
    for side in "ab":
        joined = lookup_join(
            pairs, part_counts.toDF(side, "parts"), [side], ["a", "b"], "left"
        )
        exploded = joined.repartition("a", "b").withColumn(
            "part", F.explode_outer(F.sequence(F.lit(0), F.col("parts") - 1))
        )
        unit = F.when(F.col("part").isNull(), F.col(side)).otherwise(
            F.xxhash64(side, "part")
        )
        pairs = exploded.withColumn(side, unit).select("a", "b")
    return pairs


def _explode_prefix_tokens(packed: DataFrame) -> DataFrame:
    return packed.select(
        "unit", "size", F.posexplode("prefix").alias("position", "token")
    )


def _find_candidate_unit_pairs(postings: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Return the pairs (a, b) of distinct units with at least `jaccard.witnesses` matches in the posting lists."""
    tiled = replicate_to_tiles(
        split_large_groups(
            postings, ["token"], "unit", LIST_ENTRIES, estimate_from=100 / LIST_ENTRIES
        )
    )
    sort_key = F.shiftleft("size", 32) + F.col("position")
    posting_lists = tiled.select(
        F.xxhash64("token", "low", "high").alias("list"),
        sort_key.alias("place"),
        "unit",
    )
    match_counts = map_batches(
        repartition_and_sort(posting_lists, "list", "place"),
        partial(_probe_inverted_lists, jaccard=jaccard),
        "a long, b long, n long",
    )
    return (
        match_counts.groupBy("a", "b")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= jaccard.witnesses)
        .drop("n")
    )


def _probe_inverted_lists(
    batches: Iterator[pa.RecordBatch], jaccard: Jaccard
) -> Iterator[Columns]:
    for table in rebatch_by_key(batches, "list"):
        is_list_start = differs_from_previous(table["list"].to_numpy())
        postings = (
            table.filter(~(is_list_start & np.roll(is_list_start, -1)))
            .to_pandas()
            .drop_duplicates()
        )
        list_ids, sort_keys, units = (
            postings[name].to_numpy() for name in ("list", "place", "unit")
        )
        for probes, candidates in iter_candidate_blocks(
            list_ids, sort_keys >> 32, sort_keys & 0xFFFFFFFF, jaccard
        ):
            a = np.minimum(units[probes], units[candidates])
            b = np.maximum(units[probes], units[candidates])
            matches = pd.DataFrame({"list": list_ids[probes], "a": a, "b": b})[
                a != b
            ].drop_duplicates()
            if len(matches):
                yield matches.groupby(
                    ["a", "b"], sort=False
                ).size().reset_index().to_numpy().T


def _seat_units(pairs: DataFrame, members: DataFrame, unit_weight: int) -> DataFrame:
    """Assign units to tiles, returning each `unit` with its (tile, role) assignments in `seats`.

    The larger unit of a pair by weight is the build side (`host`) and the other is the probe side (`guest`). A unit
    with multiple unsettled sets is also paired with itself. Each tile groups probe units up to a total of about
    `unit_weight`, so the build side is not replicated for every small probe unit.
    """
    n_unsettled = F.count_if(~F.col("settled"))
    units = materialize(
        members.groupBy("unit").agg(
            F.sum("weight").alias("weight"), n_unsettled.alias("sets")
        )
    )
    for side in "ab":
        pairs = pairs.join(
            units.select("unit", "weight").toDF(side, f"weight_{side}").hint("merge"),
            side,
        )
    a_is_build_side = F.col("weight_a") >= F.col("weight_b")
    comparisons = pairs.select(
        F.when(a_is_build_side, F.col("a")).otherwise(F.col("b")).alias("host"),
        F.when(a_is_build_side, F.col("b")).otherwise(F.col("a")).alias("guest"),
        F.least("weight_a", "weight_b").alias("weight"),
    ).union(units.where("sets > 1").select("unit", "unit", "weight"))
    tiled = split_large_groups(
        materialize(comparisons), ["host"], "guest", unit_weight, F.col("weight")
    )
    tiled = tiled.withColumn("tile", F.concat_ws("/", "host", "part"))

    is_self_pair = F.col("host") == F.col("guest")
    build_units = tiled.groupBy("host", "tile").agg(
        F.max(F.when(is_self_pair, HOST_AND_GUEST).otherwise(HOST))
    )
    tile_assignments = build_units.union(
        tiled.where(~is_self_pair).select("guest", "tile", F.lit(GUEST))
    ).toDF("unit", "tile", "role")
    return tile_assignments.groupBy("unit").agg(
        F.collect_list(F.struct("tile", "role")).alias("seats")
    )


class _TileEntry(NamedTuple):
    tile: str
    role: int
    fingerprint: bytes
    copies: int
    tokens: np.ndarray


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], width: int, jaccard: Jaccard
) -> Iterator[Columns]:
    def iter_entries() -> Iterator[_TileEntry]:
        for chunk in slice_batches(batches):
            metadata_cols = (
                chunk[name].to_pylist() for name in _TileEntry._fields[:-1]
            )
            yield from map(
                _TileEntry,
                *metadata_cols,
                iter_token_sets(*hash_shingles(chunk["text"], width)),
            )

    tiles = groupby(iter_entries(), attrgetter("tile"))
    tallies = (
        tally for _, tile in tiles for tally in _compare_tile(list(tile), jaccard)
    )
    while output_rows := list(islice(tallies, 10_000)):
        yield list(zip(*output_rows))


def _compare_tile(
    entries: list[_TileEntry], jaccard: Jaccard
) -> Iterator[tuple[bytes, bytes, int]]:
    """Yield the link tallies for one tile.

    Build-side entries must come first. Each set links only to earlier build-side entries, so every pair counts once.
    """
    build_entries = [entry for entry in entries if entry.role != GUEST]
    index = OverlapIndex([entry.tokens for entry in build_entries])
    tally = LinkTally(
        [entry.fingerprint for entry in build_entries],
        [entry.copies for entry in build_entries],
    )
    for position, entry in enumerate(entries):
        if position and entry.role != HOST:
            is_similar = index.overlaps(entry.tokens) >= jaccard.least_overlap(
                len(entry.tokens), index.sizes
            )
            if is_similar[:position].any():
                yield tally.link(
                    entry.fingerprint,
                    entry.copies,
                    np.flatnonzero(is_similar[:position]),
                )
    yield from tally.of_hosts()
