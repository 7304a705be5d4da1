"""Filters that prune pairs of sets that cannot reach a Jaccard similarity threshold, with no false negatives.

A set is an array with one hash per member. Its bitmap sketch toggles one bit per member, so shared members cancel
out and the Hamming distance between two sketches is at most the size of the sets' symmetric difference
(Sandes, Teodoro and Melo, 2020). Sketch width is a power of two that grows with the set size. When two widths
differ, the wider sketch is XOR-folded to match the narrower one.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstrata.functions.evaluation import evaluate_once
from jobstrata.operators.joins import sparse_join
from jobstrata.shipping import ship_package
from jobstrata.sources.scratch import materialize

PART_ENTRIES = 2**16
_MEMBERS_PER_WORD = 48
_MAX_WORDS = 1_024
_COUNTERS = 2**20


def sketch(members: Column | str) -> Column:
    """Return a set's bitmap sketch as a struct of `size` and `bits`."""

    def build_bitmap(hashes: np.ndarray) -> np.ndarray:
        width = 64 * min(
            2 ** max(len(hashes) // _MEMBERS_PER_WORD, 1).bit_length(), _MAX_WORDS
        )
        return np.packbits(np.bincount(hashes % width, minlength=width) & 1).view(
            np.int64
        )

    return F.struct(
        F.size(members).alias("size"),
        _apply_set_udf(build_bitmap, members).alias("bits"),
    )


def may_reach_similarity(left: Column, right: Column, least: Fraction) -> Column:
    """Check from their sketches whether two sets could meet the similarity threshold `least`."""
    width = F.least(F.size(left["bits"]), F.size(right["bits"]))

    def count_bits(words: Column) -> Column:
        def add_bit_count(total: Column, offset: Column) -> Column:
            indices = F.sequence(offset, F.size(words) - 1, width)
            folded = F.aggregate(
                indices,
                F.lit(0).cast("bigint"),
                lambda acc, i: acc.bitwiseXOR(words[i]),
            )
            return total + F.bit_count(folded)

        return F.aggregate(F.sequence(F.lit(0), width - 1), F.lit(0), add_bit_count)

    hamming_distance = evaluate_once(F.concat(left["bits"], right["bits"]), count_bits)
    return _meets_similarity_threshold(
        hamming_distance, left["size"] + right["size"], least
    )


def find_prefix_pairs(sets: DataFrame, least: Fraction) -> DataFrame:
    """Return candidate pairs (a, b) covering every pair with similarity >= `least` and different `chain` values.

    `sets` has a unique `id`, a `chain` and non-empty `members`, and is read twice. The result may contain duplicates.
    Each set is added to an inverted index under its rarest members. When even those are frequent, a posting list
    has far too many pairs to store, so the task that holds the list filters them by sketch before emitting rows.
    """
    ship_package(sets.sparkSession)
    prefix = _rarest_member_prefix(sets, least).alias("prefix")
    materialized = materialize(
        sets.select("id", "chain", sketch("members").alias("sketch"), prefix)
    )
    entries = materialized.select(
        "id", "chain", "sketch.*", F.posexplode("prefix").alias("position", "member")
    )
    tiles = (
        _assign_tiles(entries)
        .repartition("tile")
        .sortWithinPartitions("tile", "is_guest", "size")
    )
    id_type = sets.schema["id"].dataType.simpleString()
    return tiles.mapInArrow(
        partial(_compare_tiles, least=least), f"a {id_type}, b {id_type}"
    )


def _apply_set_udf(
    func: Callable[[np.ndarray], np.ndarray], members: Column | str
) -> Column:
    @F.arrow_udf("array<bigint>")
    def apply_per_set(batch: pa.Array) -> pa.Array:
        values = batch.values.to_numpy()
        bounds = pairwise(batch.offsets.to_pylist())
        return pa.array(
            [func(values[start:stop]) for start, stop in bounds], pa.list_(pa.int64())
        )

    return apply_per_set(members)


def _meets_similarity_threshold(
    distance: Column | np.ndarray, total_size: Column | np.ndarray, least: Fraction
) -> Column | np.ndarray:
    """Check whether two sets with combined size `total_size` can differ in `distance` members and still be similar."""
    return distance * (least.denominator + least.numerator) <= total_size * (
        least.denominator - least.numerator
    )


def _rarest_member_prefix(sets: DataFrame, least: Fraction) -> Column:
    """Return each set's prefix, rarest member first, long enough to share a member with every similar set.

    Frequencies are estimated with a fixed number of hashed counters. Any consistent global order gives the same pairs.
    """
    slots = sets.select(F.explode("members").alias("member")).groupBy(
        F.pmod("member", F.lit(_COUNTERS)).alias("slot")
    )
    slot_counts = slots.count().toArrow()
    counts = np.zeros(_COUNTERS, np.float32)
    counts[slot_counts["slot"].to_numpy()] = slot_counts["count"].to_numpy()
    broadcast_counts = sets.sparkSession.sparkContext.broadcast(counts)
    numerator, denominator = (1 - least).as_integer_ratio()

    def select_prefix(hashes: np.ndarray) -> np.ndarray:
        order = np.lexsort((hashes, broadcast_counts.value[hashes % _COUNTERS]))
        return hashes[order[: len(hashes) * numerator // denominator + 1]]

    return _apply_set_udf(select_prefix, "members")


def _assign_tiles(entries: DataFrame) -> DataFrame:
    """Split each posting list into tiles, each pairing a host block of about `PART_ENTRIES` rows with a guest block.

    In any cross-chain pair, at least one set is outside the list's largest chain, so the host side needs only those
    sets. The guest side holds the largest chain's sets and the other chains' sets from later blocks. Each block is
    self-joined in exactly one tile, flagged by `is_home`.
    """
    other_chains_size = F.sum("count") - F.max("count")
    largest_chain_size = F.max("count")
    list_stats = (
        entries.groupBy("member", "chain")
        .count()
        .groupBy("member")
        .agg(
            F.max_by("chain", "count").alias("largest"),
            F.ceil(other_chains_size / PART_ENTRIES).alias("host_parts"),
            F.ceil(
                F.greatest(other_chains_size, largest_chain_size) / PART_ENTRIES
            ).alias("guest_parts"),
        )
    )
    joined = sparse_join(
        entries, list_stats.filter("host_parts > 0"), ["member"], spread_by=["id"]
    )

    def build_assignments(
        count: Column,
        block_pair: Callable[[Column], tuple[Column, Column]],
        is_guest: bool,
    ) -> Column:
        def build_assignment(other: Column) -> Column:
            tile = F.xxhash64("member", *block_pair(other)).alias("tile")
            is_home = (other == F.col("part")) & F.lit(not is_guest)
            return F.struct(
                tile, F.lit(is_guest).alias("is_guest"), is_home.alias("is_home")
            )

        return F.transform(
            F.slice(F.sequence(F.lit(0), count), 1, count.cast("int")), build_assignment
        )

    in_largest_chain = F.col("chain") == F.col("largest")
    part = F.col("part")
    host_parts = F.col("host_parts")
    guest_parts = F.col("guest_parts")
    host_tiles = build_assignments(
        F.when(in_largest_chain, 0).otherwise(guest_parts),
        lambda other: (part, other),
        is_guest=False,
    )
    guest_tiles = build_assignments(
        F.when(in_largest_chain, host_parts).otherwise(part),
        lambda other: (other, part),
        is_guest=True,
    )
    blocked = joined.withColumn(
        "part",
        F.pmod(
            F.xxhash64("id"),
            F.when(in_largest_chain, guest_parts).otherwise(host_parts),
        ),
    )
    return blocked.select(
        "id",
        "chain",
        "size",
        "bits",
        "position",
        F.inline(F.concat(host_tiles, guest_tiles)),
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], least: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        widths = batch["bits"].value_lengths().to_numpy()
        for width in np.unique(widths):
            eligible = batch.filter(widths >= width)
            for a, b in _iter_candidate_pairs(eligible, width, least):
                yield pa.record_batch(
                    {"a": eligible["id"].take(a), "b": eligible["id"].take(b)}
                )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about `PART_ENTRIES` without splitting a tile across batches."""
    buffer = []
    for batch in batches:
        tile_starts = np.flatnonzero(np.diff(batch["tile"].to_numpy())) + 1
        if len(tile_starts) and sum(map(len, buffer)) >= PART_ENTRIES:
            yield pa.concat_batches([*buffer, batch[: tile_starts[0]]])
            buffer, batch = [], batch[tile_starts[0] :]
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _iter_candidate_pairs(
    batch: pa.RecordBatch, width: int, least: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs that pass the positional and bitmap filters, probing with sketches of `width` words.

    The overlap of two sets is bounded by either one's suffix from their first common member, which gives each
    entry a maximum candidate size (PPJoin, Xiao et al. 2008). The scan over candidates is vectorized across all
    probes, and compares sketches XOR-folded to a single word before comparing the full sketches.
    """
    numerator, denominator = least.as_integer_ratio()
    sizes = batch["size"].to_numpy().astype(np.int64)
    fold_factors = batch["bits"].value_lengths().to_numpy() // width
    max_sizes = (sizes - batch["position"].to_numpy()) * (
        denominator + numerator
    ) // numerator - sizes
    chains = batch["chain"].dictionary_encode().indices.to_numpy()
    words = batch["bits"].flatten().to_numpy().view(np.uint64)
    bits = np.bitwise_xor.reduceat(
        words.reshape(-1, width), np.cumsum(fold_factors) - fold_factors
    )
    folded = np.bitwise_xor.reduce(bits, axis=1)

    probes, starts, lengths = _candidate_ranges(
        batch, sizes, np.where(fold_factors == 1, max_sizes, 0)
    )
    probe_words = folded[probes]
    max_distances = np.minimum(
        (sizes + max_sizes)[probes]
        * (denominator - numerator)
        // (denominator + numerator),
        64,
    ).astype(np.uint8)
    for step, num_active in enumerate(len(probes) - np.cumsum(np.bincount(lengths))):
        distances = np.bitwise_count(
            probe_words[:num_active] ^ folded[step:].take(starts[:num_active])
        )
        hits = np.flatnonzero(distances <= max_distances[:num_active])
        a, b = probes[hits], starts[hits] + step
        distances = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1, dtype=np.int64)
        is_candidate = (
            _meets_similarity_threshold(distances, sizes[a] + sizes[b], least)
            & (sizes[a] <= max_sizes[b])
            & (chains[a] != chains[b])
        )
        if is_candidate.any():
            yield a[is_candidate], b[is_candidate]


def _candidate_ranges(
    batch: pa.RecordBatch, sizes: np.ndarray, max_sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return probe row indices with the start and length of each candidate range, longest range first.

    A range contains only sets at least as large as the probe's.
    """
    tiles, is_guest, is_home = (
        batch[name].to_numpy(False) for name in ("tile", "is_guest", "is_home")
    )
    side_ids = 2 * np.cumsum(tiles != np.roll(tiles, 1)) + is_guest
    sort_keys = side_ids << 32 | sizes
    opposite_keys = (side_ids ^ 1) << 32
    home_rows = np.flatnonzero(is_home)
    probes = np.concatenate([np.arange(len(batch)), home_rows])
    starts = np.concatenate(
        [sort_keys.searchsorted(opposite_keys + sizes + is_guest), home_rows + 1]
    )
    stops = sort_keys.searchsorted(
        np.concatenate([opposite_keys, side_ids[home_rows] << 32]) + max_sizes[probes],
        side="right",
    )
    order = np.argsort(starts - stops, kind="stable")[
        : np.count_nonzero(starts < stops)
    ]
    return probes[order], starts[order], (stops - starts)[order]
