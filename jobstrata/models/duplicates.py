"""Train a classifier on labeled pairs to predict whether two postings advertise the same job."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstrata.functions.sets import jaccard
from jobstrata.functions.text import word_ngrams, unicode_key_form
from jobstrata.models.features import is_held_out, get_latest_postings
from jobstrata.models.training import with_probability
from jobstrata.operators.joins import salted_join


def match_duplicates(silver: DataFrame, pair_labels: DataFrame) -> DataFrame:
    """Predict a match `score` in [0, 1] for each pair in `pair_labels` whose postings both exist in `silver`.

    The model is trained on labeled pairs that are not `held_out`. To score new candidates, such as near duplicates,
    add them to `pair_labels` with a null `same_job`.
    """
    posting_struct = F.struct(
        "source",
        "company",
        "title",
        "location",
        "description",
        "apply_url",
        "is_remote",
    )
    postings = get_latest_postings(silver).select(
        "job_id", posting_struct.alias("posting")
    )
    pair_members = pair_labels.select(
        "pair_id",
        "same_job",
        F.explode(F.array("job_id_a", "job_id_b")).alias("job_id"),
    )
    pairs = (
        salted_join(pair_members, postings, ["job_id"], spread_by=["pair_id"])
        .groupBy("pair_id", "same_job")
        .agg(
            F.collect_list("posting").alias("both"),
            is_held_out(F.min("job_id")).alias("held_out"),
        )
        .filter(F.size("both") == 2)
    )
    features = _similarity_features(F.col("both")[0], F.col("both")[1])
    examples = pairs.select(
        "pair_id",
        "same_job",
        "held_out",
        array_to_vector(F.array(*features)).alias("features"),
    )
    scored = with_probability(
        examples, label="same_job", name="score", regularization=0.001
    )
    return scored.withColumn("predicted", F.col("score") >= 0.5)


def _similarity_features(a: Column, b: Column) -> list[Column]:
    """Build symmetric, non-null similarity features in [0, 1] for two postings."""

    def ngram_jaccard(field: str, n: int) -> Column:
        return jaccard(
            *(word_ngrams(unicode_key_form(posting[field]), n) for posting in (a, b))
        )

    def to_indicator(condition: Column) -> Column:
        return condition.eqNullSafe(True).cast("double")

    return [
        ngram_jaccard("company", 1),
        ngram_jaccard("title", 1),
        ngram_jaccard("location", 1),
        ngram_jaccard("description", 1),
        ngram_jaccard("description", 3),
        to_indicator((a["apply_url"] == b["apply_url"]) & (a["apply_url"] != "")),
        to_indicator(a["source"] == b["source"]),
        to_indicator(a["is_remote"] == b["is_remote"]),
    ]
