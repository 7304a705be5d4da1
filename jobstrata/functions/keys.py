"""Keys and hashes that identify a posting, its content and its company."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobstrata.functions.text import key_form, null_to_empty

# The natural key of a posting in Bronze.
POSTING_KEY = ("source", "source_job_id")


def has_id() -> Column:
    """Return whether a record has a non-empty ID; never null. Placeholders such as '0' and ' ' count as IDs."""
    source_job_id = F.col("source_job_id")
    return source_job_id.isNotNull() & (source_job_id != "")


def job_id() -> Column:
    """Return the lowercase SHA-256 hex digest of source and ID, which is stable while the posting is listed."""
    return F.sha2(F.concat_ws("|", *POSTING_KEY), 256)


def dedup_hash() -> Column:
    """Return the deduplication key: the uppercase SHA-256 hex digest of normalized company, title and location."""
    return F.upper(
        F.sha2(F.concat_ws("|", *map(key_form, ("company", "title", "location"))), 256)
    )


def company_key() -> Column:
    """Return the MD5 hex digest of the unnormalized company name, treating null as ''."""
    return F.md5(null_to_empty("company"))
