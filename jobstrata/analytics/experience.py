"""Required years of experience, extracted from job descriptions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobstrata.analytics.market import count_by
from jobstrata.layers.gold import dedup_by_content
from jobstrata.layers.roles import match_roles
from jobstrata.operators.lexicon import Lexicon

# Matches '3 years', '3+ years' or '3-5 years', but not the trailing digits of a longer or decimal number.
_EXPERIENCE_YEARS_PATTERN = r"(?<![0-9.])([0-9]{1,2})(?:\+|-[0-9]{1,2})? year"


def required_years(description: Column | str) -> Column:
    """Extract the maximum required years from a description, using a range's lower bound; null if none is stated."""
    return F.array_max(
        F.regexp_extract_all(
            F.lower(description), F.lit(_EXPERIENCE_YEARS_PATTERN), 1
        ).cast("array<int>")
    )


def experience_requirements(silver: DataFrame, roles: Lexicon) -> DataFrame:
    """Count jobs per snapshot, role and required `years`, which is null for jobs with no stated requirement.

    `open_share` is the share of the role's jobs with a stated requirement that need at most `years`. Years are
    extracted before content deduplication to avoid shuffling descriptions. A window partition has at most 101 rows.
    """
    jobs = dedup_by_content(silver.withColumn("years", required_years("description")))
    counts = count_by(match_roles(jobs, roles), "snapshot_date", "role", "years")
    window = Window.partitionBy("snapshot_date", "role")
    stated_count = F.when(F.col("years").isNotNull(), F.col("postings"))
    cumulative_count = F.sum(stated_count).over(
        window.orderBy(F.asc_nulls_first("years"))
    )
    return counts.withColumn(
        "open_share", cumulative_count / F.sum(stated_count).over(window)
    )
