"""Named queries over the board registry, saved feed pages and stored raw postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstrata.feeds import fetch, normalize, originals, pages, registry
from jobstrata.feeds.transport import SavedResponses
from jobstrata.functions import text
from jobstrata.sources.scratch import materialize
from jobstrata.sources.tables import ensure_min_partitions, load_table


def select_boards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the registry entries to fetch, with URL-encoded tokens. Unknown sources are logged."""
    boards = registry.load_boards(spark, sf_dir)
    registry.log_unknown_sources(boards)
    return registry.select_boards(boards)


def fetch_board_feeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each selected board's fetch status and payload, using saved responses instead of network calls."""
    selected_boards = registry.select_boards(registry.load_boards(spark, sf_dir))
    return fetch.fetch_first_pages(
        selected_boards, SavedResponses(load_table(spark, sf_dir, "feed_pages"))
    )


def follow_feed_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the number of pages read and the pagination stop reason for each aggregator fetch."""
    return fetch.follow_pages(load_table(spark, sf_dir, "feed_pages"))


def failed_fetches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each dropped fetch with its failure reason and whether a later fetch succeeded that day."""
    return pages.failed_fetches(_load_page_outcomes(spark, sf_dir))


def landing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count postings for each landing date by board, by source and overall."""
    return pages.landing_report(
        pages.successful_outcomes(_load_page_outcomes(spark, sf_dir))
    )


def explode_feed_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode successfully parsed pages into one row per posting, with a null id where it is missing."""
    postings = pages.explode_postings(load_table(spark, sf_dir, "feed_pages"))
    return postings.select(
        *normalize.LINEAGE_COLUMNS, "source", "token", "source_job_id"
    )


def normalize_greenhouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize Greenhouse postings into Bronze records."""
    return _normalize_source(spark, sf_dir, "greenhouse")


def normalize_lever(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize Lever postings into Bronze records."""
    return _normalize_source(spark, sf_dir, "lever")


def normalize_ashby(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize Ashby postings into Bronze records."""
    return _normalize_source(spark, sf_dir, "ashby")


def normalize_arbeitnow(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize Arbeitnow (aggregator) postings into Bronze records."""
    return _normalize_source(spark, sf_dir, "arbeitnow")


def feed_posted_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the date fields of all four feeds and normalize them to an ISO string and a timestamp."""
    return normalize.posted_times(load_table(spark, sf_dir, "feed_pages"))


def html_to_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert full HTML pages to plain text with the same cleaning used for posting descriptions."""
    web_pages = ensure_min_partitions(load_table(spark, sf_dir, "pages"))
    return web_pages.select("page_id", text.html_to_text("html").alias("text"))


def replay_raw_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each posting's department and employment type from its stored raw JSON."""
    return originals.extract_raw_fields(load_table(spark, sf_dir, "bronze_postings"))


def salary_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate and annualize the advertised salary ranges."""
    ranges = originals.salary_ranges(load_table(spark, sf_dir, "bronze_postings"))
    return ranges.select(
        "source_job_id",
        "position",
        "title",
        "currency",
        "valid",
        "yearly_min",
        "yearly_max",
    )


def _load_page_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return materialize(pages.page_outcomes(load_table(spark, sf_dir, "feed_pages")))


def _normalize_source(spark: SparkSession, sf_dir: str, source: str) -> DataFrame:
    feed_pages = load_table(spark, sf_dir, "feed_pages").filter(
        F.col("source") == source
    )
    return normalize.normalize_postings(feed_pages).drop("raw_json", "landing_date")
