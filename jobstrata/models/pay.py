"""Predict a job's market pay from advertised salary ranges."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstrata.feeds.formats import feed_field
from jobstrata.functions.json_values import json_string
from jobstrata.functions.keys import POSTING_KEY, job_id
from jobstrata.models.features import (
    is_held_out,
    value_tokens,
    with_hashed_features,
    word_tokens,
)
from jobstrata.operators.ranking import first_per_key
from jobstrata.sources.scratch import materialize


def predict_pay(salary_ranges: DataFrame, width: int = 2**15) -> DataFrame:
    """Return each posting's advertised `pay` and its `predicted_pay` in the same currency.

    Fits a ridge regression on log pay, so role, level, location, employer and currency have multiplicative effects.
    Training uses the first valid range of each posting that is not `held_out`. Tokens are hashed into `width`
    features, which should be a few times the number of distinct boards and title words.
    """
    postings = first_per_key(
        salary_ranges.filter("valid"), POSTING_KEY, ["position"]
    ).withColumns(
        {
            field: json_string(feed_field("posting", field))
            for field in ("location", "department", "employment_type")
        }
    )
    tokens = F.concat(
        word_tokens("title"),
        word_tokens("location"),
        value_tokens("currency", "department", "employment_type", "board_token"),
    )
    examples = with_hashed_features(postings, tokens, width).withColumn(
        "held_out", is_held_out(job_id())
    )
    output_cols = ("source_job_id", "currency", "pay", "held_out")
    examples = materialize(examples.select(*output_cols, "features"))

    training = examples.filter(~F.col("held_out")).select(
        "features", F.ln("pay").alias("label")
    )
    prediction = F.lit(None).cast("double")
    if not training.isEmpty():
        estimator = LinearRegression(
            regParam=0.001, standardization=False, maxIter=30, tol=1e-4
        )
        examples = estimator.fit(training).transform(examples)
        prediction = F.exp("prediction")
    return examples.select(*output_cols, prediction.alias("predicted_pay"))
