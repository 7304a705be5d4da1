"""Salary statistics by role."""

from pyspark.sql import DataFrame

from jobstrata.functions.keys import POSTING_KEY
from jobstrata.layers.roles import match_roles
from jobstrata.operators.lexicon import Lexicon
from jobstrata.operators.quantiles import exact_quantiles
from jobstrata.operators.ranking import first_per_key

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}


def salary_by_role(salary_ranges: DataFrame, roles: Lexicon) -> DataFrame:
    """Compute exact annual salary quartiles by role and currency, using each posting's first valid range per currency."""
    first_ranges = first_per_key(
        salary_ranges.filter("valid"), [*POSTING_KEY, "currency"], ["position"]
    )
    with_roles = match_roles(
        first_ranges.select(*POSTING_KEY, "title", "currency", "pay"), roles
    )
    return exact_quantiles(
        with_roles, ["role", "currency"], "pay", QUARTILES
    ).withColumnRenamed("count", "postings")
