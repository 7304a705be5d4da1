"""Train a binary classifier on rows outside the holdout set."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstrata.sources.scratch import materialize


def with_probability(
    examples: DataFrame, label: str, name: str, regularization: float
) -> DataFrame:
    """Fit a logistic regression on the boolean `label` and replace `features` with the probability column `name`.

    Rows with a null label are scored but excluded from training. If the training set does not contain both
    classes, every row gets the Laplace-smoothed base rate instead.
    """
    dataset = materialize(examples)
    labeled = dataset.filter(~F.col("held_out") & F.col(label).isNotNull())
    training = labeled.select("features", F.col(label).cast("double").alias("label"))
    num_rows, num_positives = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    probability = F.lit((num_positives + 1) / (num_rows + 2))
    if 0 < num_positives < num_rows:
        estimator = LogisticRegression(
            regParam=regularization, standardization=False, maxIter=25, tol=1e-4
        )
        dataset = _strip_training_summary(
            estimator.fit(training), dataset.sparkSession
        ).transform(dataset)
        probability = vector_to_array("probability")[1]
    return dataset.select(*examples.drop("features").columns, probability.alias(name))


def _strip_training_summary(
    model: LogisticRegressionModel, spark: SparkSession
) -> LogisticRegressionModel:
    """Remove the training summary so that the model can be sent to executors.

    The summary references the session, which Spark 4.1 cannot serialize once `observe` has been used.
    """
    model._java_obj.setSummary(spark._jvm.scala.Option.empty())
    return model
