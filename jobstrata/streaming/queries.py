"""Named queries that replay a full table through a streaming job and return the job's output."""

from pyspark.sql import DataFrame, SparkSession

from jobstrata.layers.roles import role_taxonomy
from jobstrata.plans.inventory import bronze_inventory
from jobstrata.sources.lake import Lake
from jobstrata.sources.tables import load_table
from jobstrata.streaming import layers, monitors, sightings
from jobstrata.streaming.replay import replay


def stream_land_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream feed pages into Bronze and return its inventory per board."""
    lake = Lake.temporary(spark)
    replay(
        load_table(spark, sf_dir, "feed_pages"),
        lambda pages: layers.land_pages(lake, pages),
    )
    return bronze_inventory(lake)


def stream_silver_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert streamed Bronze records into Silver and return the resulting table."""
    lake = Lake.temporary(spark)
    replay(
        _load_narrow_bronze(spark, sf_dir),
        lambda bronze: layers.maintain_silver(lake, bronze),
    )
    return layers.live_silver_table(lake).read()


def stream_gold_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the deduplicated fact table incrementally from streamed Silver rows."""
    lake = Lake.temporary(spark)
    postings = load_table(spark, sf_dir, "silver_jobs").drop("description", "apply_url")
    replay(postings, lambda silver: layers.maintain_fact(lake, silver))
    return layers.live_fact_table(lake).read()


def stream_fetch_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hourly volume and failure rate of each feed."""
    lake = Lake.temporary(spark)
    replay(
        load_table(spark, sf_dir, "feed_pages"),
        lambda pages: monitors.monitor_fetches(lake, pages),
    )
    return monitors.fetch_health(lake).read()


def stream_role_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one alert per role and new job, deduplicated across batches and boards."""
    lake = Lake.temporary(spark)
    roles = role_taxonomy(load_table(spark, sf_dir, "role_patterns"))
    replay(
        _load_narrow_bronze(spark, sf_dir),
        lambda bronze: monitors.raise_role_alerts(lake, bronze, roles),
    )
    return monitors.role_alerts(lake).drop("arrived_at", "batch")


def stream_role_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rolling seven-day demand per role."""
    lake = Lake.temporary(spark)
    roles = role_taxonomy(load_table(spark, sf_dir, "role_patterns"))
    replay(
        _load_narrow_bronze(spark, sf_dir),
        lambda bronze: monitors.maintain_rolling_demand(lake, bronze, roles),
    )
    return monitors.rolling_demand(lake).read()


def stream_listing_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each posting's active periods (spells), split on gaps of more than seven days."""
    lake = Lake.temporary(spark)
    replay(
        _load_narrow_bronze(spark, sf_dir),
        lambda bronze: sightings.track_spells(lake, bronze),
    )
    return sightings.listing_spells(lake)


def stream_aggregator_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return jobs seen on both the aggregator and a company board within three days."""
    lake = Lake.temporary(spark)
    replay(
        _load_narrow_bronze(spark, sf_dir),
        lambda bronze: sightings.match_aggregator(lake, bronze),
    )
    return sightings.aggregator_matches(lake)


def _load_narrow_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load Bronze without the large text columns, which these jobs do not use."""
    return load_table(spark, sf_dir, "bronze_postings").drop(
        "description", "apply_url", "raw_json"
    )
