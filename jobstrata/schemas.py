"""Explicit schemas for the input tables and the Bronze, Silver and Gold layers. Schema inference is not used."""

from pyspark.sql.types import StructType

BOARDS = "pos bigint, source string, token string, company string"

FEED_PAGES = """
    fetch_id bigint, page int, source string, token string, company string,
    fetched_at timestamp, payload string, error string"""

BRONZE_LINES = "file_path string, line_no bigint, line string"

# Bronze record fields, in serialization order.
RECORD_FIELDS = (
    "source",
    "board_token",
    "source_job_id",
    "company",
    "title",
    "location",
    "remote",
    "description",
    "apply_url",
    "posted_at",
    "raw_json",
)

# Read all fields as strings first, so a type mismatch in one field does not affect the others.
RECORD_AS_TEXT = ", ".join(f"{field} string" for field in RECORD_FIELDS)

RECORD = """
    source string, board_token string, source_job_id string, company string, title string,
    location string, remote boolean, description string, apply_url string, posted_at string,
    raw_json string"""

BRONZE = f"{RECORD}, landing_date date"

SILVER = """
    job_id string, source string, source_job_id string, board_token string, company string,
    title string, location string, is_remote boolean, apply_url string, posted_at timestamp,
    dedup_hash string, first_seen_at timestamp, last_seen_at timestamp, is_active boolean,
    description string, snapshot_date date"""

FACT = """
    job_id string, dedup_hash string, company_key string, posted_date_key date,
    first_seen_date_key date, source string, board_token string, company string, title string,
    title_lower string, location string, is_remote boolean, apply_url string, posted_at timestamp,
    first_seen_at timestamp, last_seen_at timestamp, posting_count int, snapshot_date date"""

DEMAND = "role string, job_count bigint, snapshot_date date"

ROLE_PATTERNS = "role string, pattern string"

INPUT_TABLES = {
    "boards": BOARDS,
    "feed_pages": FEED_PAGES,
    "bronze_lines": BRONZE_LINES,
    "bronze_postings": BRONZE,
    "silver_jobs": SILVER,
    "role_patterns": ROLE_PATTERNS,
    "skill_terms": "term string, skill string",
    "role_labels": "job_id string, role string, labeled_at timestamp",
    "pair_labels": "pair_id bigint, job_id_a string, job_id_b string, same_job boolean",
    "posting_locations": "job_id string, location string",
    "place_names": "name_id bigint, name string, town string, region string, population bigint",
    "pages": "page_id bigint, url string, html string",
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema, in order."""
    return StructType.fromDDL(schema).fieldNames()
