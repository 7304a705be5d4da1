"""Predict the risk that a new posting closes early."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstrata.feeds.formats import feed_field
from jobstrata.functions.json_values import json_string, parse_json
from jobstrata.functions.keys import POSTING_KEY, has_id, job_id
from jobstrata.models.features import (
    is_held_out,
    value_tokens,
    with_hashed_features,
    word_tokens,
)
from jobstrata.models.training import with_probability


def predict_early_close(
    bronze: DataFrame, days: int = 14, with_recent: bool = False, width: int = 2**15
) -> DataFrame:
    """Predict the `risk` that a posting is last seen less than `days` days after it first appears.

    Features come only from each posting's earliest record. Training uses postings with a known outcome: those first
    seen after the earliest landing date and at least `days` days before the latest. Set `with_recent` to also score
    newer postings, whose `closed_early` is null. Tokens are hashed into `width` features, which should be a few
    times the number of distinct boards and title words.
    """
    records = bronze.filter(has_id())
    record_struct = F.struct(
        F.col("landing_date").alias("first_seen"),
        "title",
        "board_token",
        "remote",
        "raw_json",
    )
    postings = records.groupBy(*POSTING_KEY).agg(
        F.min(record_struct).alias("first"), F.max("landing_date").alias("last_seen")
    )

    first_seen = F.col("first_seen")
    min_landing_date, max_landing_date = records.agg(
        F.min("landing_date"), F.max("landing_date")
    ).first()
    is_new = first_seen > F.lit(min_landing_date)
    has_outcome = F.datediff(F.lit(max_landing_date), first_seen) >= days
    eligible = postings.select(*POSTING_KEY, "first.*", "last_seen").filter(
        is_new & (has_outcome | with_recent)
    )
    enriched = eligible.withColumn("posting", parse_json("raw_json")).withColumns(
        {
            "closed_early": F.when(
                has_outcome, F.datediff("last_seen", first_seen) < days
            ),
            "held_out": is_held_out(job_id()),
            "department": json_string(feed_field("posting", "department")),
            "employment_type": json_string(feed_field("posting", "employment_type")),
        }
    )
    tokens = F.concat(
        word_tokens("title"),
        value_tokens(
            "source", "board_token", "remote", "department", "employment_type"
        ),
    )
    examples = with_hashed_features(enriched, tokens, width)
    examples = examples.select(
        *POSTING_KEY, "first_seen", "closed_early", "held_out", "features"
    )
    return with_probability(
        examples, label="closed_early", name="risk", regularization=0.001
    )
