"""Named queries that train a model and score every row, including the holdout set."""

from pyspark.sql import DataFrame, SparkSession

from jobstrata.feeds.originals import salary_ranges
from jobstrata.models.closing import predict_early_close
from jobstrata.models.duplicates import match_duplicates
from jobstrata.models.features import get_latest_labels
from jobstrata.models.pay import predict_pay
from jobstrata.models.roles import classify_roles, discover_families
from jobstrata.sources.tables import load_table


def role_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each posting's role with a classifier trained on manual labels."""
    return classify_roles(
        load_table(spark, sf_dir, "silver_jobs"),
        load_table(spark, sf_dir, "role_labels"),
    )


def discover_role_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster postings into 20 role families using only their text, and join manual labels for evaluation."""
    families = discover_families(load_table(spark, sf_dir, "silver_jobs"))
    return families.join(
        get_latest_labels(load_table(spark, sf_dir, "role_labels")), "job_id", "left"
    )


def duplicate_matcher(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict whether the postings in each labeled pair advertise the same job."""
    return match_duplicates(
        load_table(spark, sf_dir, "silver_jobs"),
        load_table(spark, sf_dir, "pair_labels"),
    )


def salary_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return advertised and predicted pay to identify postings above or below the market rate."""
    return predict_pay(salary_ranges(load_table(spark, sf_dir, "bronze_postings")))


def early_close_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the risk that each new posting closes within two weeks."""
    return predict_early_close(load_table(spark, sf_dir, "bronze_postings"))
