"""Role classification of postings by job title."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstrata.operators.lexicon import Lexicon

# Default role families and the lowercase title substrings that identify them.
BUILT_IN_ROLES = Lexicon.of(
    {
        "Backend Engineer": [
            "backend engineer",
            "back-end engineer",
            "backend developer",
            "backend software engineer",
        ],
        "Frontend Engineer": [
            "frontend engineer",
            "front-end engineer",
            "frontend developer",
            "ui engineer",
        ],
        "Full Stack Engineer": ["full stack", "fullstack", "full-stack engineer"],
        "Data Engineer": ["data engineer", "etl engineer", "analytics engineer"],
        "Data Scientist": ["data scientist", "machine learning scientist"],
        "Machine Learning Engineer": [
            "machine learning engineer",
            "ml engineer",
            "ai engineer",
        ],
        "DevOps Engineer": [
            "devops",
            "site reliability",
            "sre",
            "platform engineer",
            "infrastructure engineer",
        ],
        "Mobile Engineer": [
            "mobile engineer",
            "ios engineer",
            "android engineer",
            "mobile developer",
        ],
    }
)


def role_taxonomy(patterns_df: DataFrame) -> Lexicon:
    """Build a custom taxonomy from (role, pattern) rows. Patterns match literally and need no word boundary."""
    return Lexicon.from_table(patterns_df, label="role", phrase="pattern")


def match_roles(postings_df: DataFrame, roles: Lexicon = BUILT_IN_ROLES) -> DataFrame:
    """Return one row per posting and matching `role`. A posting may match several; unmatched postings are dropped."""
    return roles.per_label(postings_df, "title", "role")


def posting_role_bridge(
    fact_df: DataFrame, roles: Lexicon = BUILT_IN_ROLES
) -> DataFrame:
    """Build the many-to-many job-role bridge, with the number of matched patterns and the first in sort order."""

    def summarize_matches(role: Column) -> Column:
        patterns = F.filter("matches", lambda match: match["label"] == role)["phrase"]
        return F.struct(
            role.alias("role"),
            F.size(patterns).cast("bigint").alias("patterns_matched"),
            F.array_min(patterns).alias("first_pattern"),
        )

    role_summaries = F.transform(F.array_distinct("matches.label"), summarize_matches)
    return roles.with_matches(fact_df, "title", "matches").select(
        "snapshot_date", "job_id", F.inline(role_summaries)
    )
