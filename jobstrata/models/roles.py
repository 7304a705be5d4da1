"""Supervised role classification and unsupervised role clustering based on posting text."""

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IDF,
    CountVectorizer,
    ElementwiseProduct,
    Normalizer,
    StringIndexer,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstrata.functions.text import UNICODE_ALPHANUMERIC, words
from jobstrata.models.features import (
    is_held_out,
    get_latest_labels,
    get_latest_postings,
    word_tokens,
)
from jobstrata.sources.scratch import materialize

# Upweight title tokens: descriptions are mostly about the employer and would otherwise dominate the features.
TITLE_WEIGHT = 3
NUM_FEATURES = 2**18


def classify_roles(
    silver: DataFrame, role_labels: DataFrame, width: int = NUM_FEATURES
) -> DataFrame:
    """Return a `predicted_role` and manual `label` for every posting, including those matching no title pattern.

    Multinomial naive Bayes trains in a single aggregation and tolerates some label noise. Training uses
    labeled postings that are not `held_out`; if there are none, predictions are null. All words are
    used, hashed into `width` buckets.
    """
    labeled = _hash_posting_words(silver, width).join(
        get_latest_labels(role_labels), "job_id", "left"
    )
    postings = materialize(labeled.withColumn("held_out", is_held_out("job_id")))
    training = postings.filter(F.col("label").isNotNull() & ~F.col("held_out"))
    prediction = F.lit(None).cast("string")
    if not training.isEmpty():
        stages = [
            StringIndexer(
                inputCol="label", outputCol="role_number", handleInvalid="keep"
            ),
            _build_count_vectorizer("features", width),
            NaiveBayes(labelCol="role_number", smoothing=0.2),
        ]
        model = Pipeline(stages=stages).fit(training)
        postings = model.transform(postings)
        prediction = F.get(
            F.lit(model.stages[0].labels), F.col("prediction").cast("int")
        )
    return postings.select(
        "job_id", "label", "held_out", prediction.alias("predicted_role")
    )


def discover_families(
    silver: DataFrame, num_families: int = 20, seed: int = 7, width: int = NUM_FEATURES
) -> DataFrame:
    """Assign each posting a `family` cluster ID by running k-means on the text features from `build_word_vectors`."""
    if silver.isEmpty():
        return silver.select("job_id", F.lit(0).alias("family"))
    postings = build_word_vectors(silver, width)
    model = KMeans(predictionCol="family", k=num_families, maxIter=10, seed=seed).fit(
        postings
    )
    return model.transform(postings).select("job_id", "family")


def build_word_vectors(silver: DataFrame, width: int = NUM_FEATURES) -> DataFrame:
    """Hash all words in each posting into `width` buckets and build a weighted, L2-normalized `features` vector.

    Each term is weighted by its IDF times its log document frequency. This downweights both very common words and
    one-off terms such as product names, and gives the most weight to words specific to a rare role.
    """
    postings = materialize(_hash_posting_words(silver, width))
    term_counts = (
        _build_count_vectorizer("counts", width).fit(postings).transform(postings)
    )
    idf_model = IDF(inputCol="counts", outputCol="weighted").fit(term_counts)
    idf = idf_model.idf.toArray()
    weights = Vectors.dense(idf * (math.log(idf_model.numDocs + 1) - idf))
    weighted = ElementwiseProduct(
        scalingVec=weights, inputCol="counts", outputCol="weighted"
    ).transform(term_counts)
    return (
        Normalizer(inputCol="weighted", outputCol="features")
        .transform(weighted)
        .select("job_id", "features")
    )


def _hash_posting_words(silver: DataFrame, width: int) -> DataFrame:
    """Hash each posting's words into `buckets`. A constant token guarantees at least one feature."""
    title_tokens = F.flatten(F.array_repeat(word_tokens("title"), TITLE_WEIGHT))
    tokens = F.concat(
        title_tokens,
        F.array_distinct(words("description", UNICODE_ALPHANUMERIC)),
        F.lit(["posting:"]),
    )
    buckets = F.transform(
        tokens, lambda token: F.pmod(F.xxhash64(token), F.lit(width)).cast("string")
    )
    return get_latest_postings(silver).select("job_id", buckets.alias("buckets"))


def _build_count_vectorizer(output_col: str, width: int) -> CountVectorizer:
    """Build a vectorizer with one feature per observed bucket, since empty buckets would dilute the smoothing."""
    return CountVectorizer(inputCol="buckets", outputCol=output_col, vocabSize=width)
