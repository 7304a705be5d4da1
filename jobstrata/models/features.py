"""Feature engineering helpers shared across models."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstrata.functions.text import UNICODE_ALPHANUMERIC, unicode_key_form, words
from jobstrata.operators.ranking import first_per_key


def get_latest_postings(silver: DataFrame) -> DataFrame:
    """Return the latest snapshot record for each posting."""
    return first_per_key(silver, ["job_id"], [F.desc("snapshot_date")])


def get_latest_labels(role_labels: DataFrame) -> DataFrame:
    """Return the latest role for each labeled posting as `label`, breaking ties by role name."""
    latest_labels = first_per_key(
        role_labels, ["job_id"], [F.desc("labeled_at"), "role"]
    )
    return latest_labels.select("job_id", F.col("role").alias("label"))


def is_held_out(job_id: Column | str) -> Column:
    """Check whether an ID is in the 25% holdout set shared by all models. The split is deterministic."""
    return F.substring(job_id, -1, 1).isin("0", "1", "2", "3")


def word_tokens(column: str) -> Column:
    """Tokenize a column into distinct Unicode words, each prefixed with the column name."""
    return F.transform(
        F.array_distinct(words(column, UNICODE_ALPHANUMERIC)),
        lambda word: F.concat(F.lit(f"{column}:"), word),
    )


def value_tokens(*columns: str) -> Column:
    """Build one categorical `name=value` token per column, normalizing case and punctuation."""
    return F.array(
        *(
            F.concat(F.lit(f"{name}="), unicode_key_form(F.col(name).cast("string")))
            for name in columns
        )
    )


def with_hashed_features(df: DataFrame, tokens: Column, width: int) -> DataFrame:
    """Hash tokens into a `features` vector of size `width`, so that model size does not grow with the data."""
    hashing_tf = HashingTF(inputCol="_tokens", outputCol="features", numFeatures=width)
    return hashing_tf.transform(df.withColumn("_tokens", tokens)).drop("_tokens")
