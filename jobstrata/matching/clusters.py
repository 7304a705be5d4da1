"""Cluster transitively linked postings and company names under a canonical ID or name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstrata.feeds.formats import AGGREGATOR
from jobstrata.functions.text import key_form
from jobstrata.operators.components import group_by_shared_keys
from jobstrata.operators.joins import salted_join
from jobstrata.sources.scratch import materialize


def duplicate_clusters(silver: DataFrame) -> DataFrame:
    """Cluster postings that ever shared a content hash or apply URL, using the smallest job ID as the cluster ID.

    Unlike single-snapshot deduplication, this tracks a job across edits and reposts.
    """
    postings = materialize(
        silver.groupBy("job_id").agg(
            F.collect_set("source").alias("listed_on"),
            F.collect_set(F.concat(F.lit("hash "), "dedup_hash")).alias("hashes"),
            F.collect_set(
                F.concat(F.lit("link "), F.nullif("apply_url", F.lit("")))
            ).alias("links"),
        )
    )
    match_keys = postings.select(
        "job_id", F.explode(F.concat("hashes", "links")).alias("key")
    )
    members = materialize(
        postings.select("job_id", "listed_on").join(
            group_by_shared_keys(match_keys, "job_id", "key"), "job_id"
        )
    )
    clusters = members.groupBy("group").agg(
        F.min("job_id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.size(F.array_distinct(F.flatten(F.collect_set("listed_on"))))
        .cast("bigint")
        .alias("sources"),
    )
    return salted_join(
        members.drop("listed_on"), clusters, ["group"], spread_by=["job_id"]
    ).drop("group")


def company_clusters(bronze: DataFrame) -> DataFrame:
    """Map each company name to the most frequent name among its spelling variants and renames.

    Variants match on normalized name and renames match on company board. Aggregator boards are not used as match
    keys because they list unrelated companies.
    """
    is_company_board = (F.col("source") != AGGREGATOR) & (F.col("board_token") != "")
    board_key = F.when(is_company_board, F.to_json(F.array("source", "board_token")))
    board_counts = materialize(
        bronze.filter(F.col("company") != "")
        .groupBy("company", board_key.alias("board"))
        .count()
    )

    # Fall back to the raw name when the normalized name is empty, so that it still forms a cluster.
    name_key = F.coalesce(
        F.nullif(key_form("company"), F.lit("")), F.concat(F.lit("="), "company")
    )
    match_keys = board_counts.select(
        "company", F.explode(F.array(name_key, "board")).alias("key")
    )
    name_counts = board_counts.groupBy("company").agg(F.sum("count").alias("records"))
    members = materialize(
        name_counts.join(group_by_shared_keys(match_keys, "company", "key"), "company")
    )
    clusters = members.groupBy("group").agg(
        F.min_by("company", F.struct(-F.col("records"), "company")).alias(
            "canonical_name"
        ),
        F.count("*").alias("cluster_size"),
    )
    return salted_join(members, clusters, ["group"], spread_by=["company"]).drop(
        "group"
    )
