"""Linear-time approximate nearest neighbours by Jaccard similarity, for sets such as the skills of postings.

Each distinct set is hashed into a bounded number of buckets: one per member, one for the full set, and one per MinHash
sketch (its first few members under each of several random permutations). Short sketches find distant neighbours in
sparse data and long ones find near neighbours in dense data. Each bucket keeps a shortlist of its smallest sets, as
those have the fewest members outside the shared subset. A set is then scored exactly against its buckets' shortlists.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstrata.functions.evaluation import evaluate_once
from jobstrata.functions.sets import jaccard
from jobstrata.operators.joins import salted_join
from jobstrata.operators.ranking import top_per_key
from jobstrata.sources.scratch import materialize

NUM_PERMUTATIONS = 32
SKETCH_LENGTHS = (2, 3, 4, 5, 6, 8, 11, 16)


def find_nearest_sets(
    items: DataFrame, k: int, orders: int = NUM_PERMUTATIONS
) -> DataFrame:
    """Return up to `k` nearest neighbours per item, among items with a different owner and a shared member.

    `items` has a unique `item`, a non-null `owner` and sorted, distinct `members`. The result has `item`, `place`,
    `neighbour` and the exact `similarity`. If fewer than `k` items qualify, all are returned. The search is
    approximate; increasing `orders`, the number of permutations, improves recall.
    """
    items = materialize(items.select("item", "owner", "members")).filter(
        F.size("members") > 0
    )
    scored = candidates(items, k, orders).withColumn(
        "distance", -jaccard("members", "offered")
    )
    nearest = (
        _prune_candidates(
            scored.drop("offered"), ["members"], ["distance", "neighbour"], k
        )
        .groupBy("members")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("distance", "neighbour", "owner"))
            ).alias("nearest")
        )
    )
    top_neighbours = F.slice(
        F.filter("nearest", lambda neighbour: neighbour["owner"] != F.col("owner")),
        1,
        k,
    )
    return (
        salted_join(items, nearest, ["members"], spread_by=["item"])
        .select("item", F.posexplode(top_neighbours).alias("index", "found"))
        .select(
            "item",
            (F.col("index") + 1).alias("place"),
            "found.neighbour",
            (-F.col("found.distance")).alias("similarity"),
        )
    )


def candidates(items: DataFrame, k: int, orders: int = NUM_PERMUTATIONS) -> DataFrame:
    """Pair each distinct `members` set with every `neighbour` shortlisted in its buckets.

    Each row includes the neighbour's `owner` and its set, in `offered`. Buckets store only numeric row ids;
    the sets are joined back after the pairs are deduplicated.
    """
    representatives = _prune_candidates(items, ["members"], ["item"], k)
    representatives = materialize(
        representatives.withColumn("number", F.monotonically_increasing_id())
    )
    hashed = representatives.withColumns(
        {name: F.xxhash64(name) for name in ("item", "owner")}
        | {"size": F.size("members")}
    )
    entries = materialize(
        hashed.withColumn("bucket", F.explode(_sketch_buckets(orders))).drop("members")
    )
    shortlists = _prune_candidates(
        entries, ["bucket"], ["size", F.xxhash64("bucket", "item")], k
    )
    shortlists = shortlists.groupBy("bucket").agg(
        F.collect_list("number").alias("listed")
    )

    matches = salted_join(
        entries.filter("place = 1").select("bucket", "number"),
        shortlists,
        ["bucket"],
        spread_by=["number"],
    )
    candidate_ids = matches.groupBy("number").agg(
        F.array_distinct(F.flatten(F.collect_list("listed"))).alias("offers")
    )
    pairs = candidate_ids.join(representatives.hint("merge"), "number").select(
        "members", F.explode("offers").alias("number")
    )
    neighbours = representatives.selectExpr(
        "number", "item AS neighbour", "owner", "members AS offered"
    )
    return salted_join(
        materialize(pairs), neighbours, ["number"], spread_by=["members"]
    ).drop("number")


def _prune_candidates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Keep the rows that could rank in the top `k` for their key after any single owner is excluded."""
    return top_per_key(
        top_per_key(df, [*keys, "owner"], order_by, k), keys, order_by, 2 * k
    )


def _sketch_buckets(orders: int) -> Column:
    """Return a set's bucket ids. Ids depend only on the subset, not the permutation, so small sets have few buckets."""

    def hash_sketches(seed: Column) -> Column:
        hashed = F.transform(
            "members",
            lambda member: F.struct(F.xxhash64(seed, member), member.alias("member")),
        )
        lengths = F.filter(
            F.lit(list(SKETCH_LENGTHS)), lambda length: length < F.size("members")
        )
        return evaluate_once(
            F.sort_array(hashed)["member"],
            lambda permuted: F.transform(
                lengths,
                lambda length: F.xxhash64(F.sort_array(F.slice(permuted, 1, length))),
            ),
        )

    member_buckets = F.transform("members", lambda member: F.xxhash64(F.array(member)))
    minhash_buckets = F.flatten(
        F.transform(F.sequence(F.lit(1), F.lit(orders)), hash_sketches)
    )
    return F.array_distinct(
        F.concat(member_buckets, minhash_buckets, F.array(F.xxhash64("members")))
    )
