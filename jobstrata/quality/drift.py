"""Schema drift detection for feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstrata.functions.json_values import json_type, parse_json
from jobstrata.operators.joins import lookup_join
from jobstrata.sources.scratch import materialize


def detect_schema_drift(bronze: DataFrame) -> DataFrame:
    """Profile `raw_json`, returning the record count and date range per source, top-level field and JSON type.

    `share` is relative to the source's valid raw payloads. A field that is added, removed or changes type
    shows up as a row whose date range covers only part of the history.
    """
    entries = F.map_entries(
        F.try_variant_get(parse_json("raw_json"), "$", "map<string, variant>")
    )

    # Append a null sentinel entry to each payload so the same pass also counts the payloads.
    fields = bronze.select(
        "source", "landing_date", F.inline(F.array_append(entries, None))
    )
    counts = materialize(
        fields.groupBy(
            "source", F.col("key").alias("field"), json_type("value").alias("json_type")
        ).agg(
            F.count("*").alias("records"),
            F.min("landing_date").alias("first_landed"),
            F.max("landing_date").alias("last_landed"),
        )
    )
    is_field = F.col("field").isNotNull()
    payload_counts = counts.filter(~is_field).select(
        "source", F.col("records").alias("originals")
    )
    profile = lookup_join(
        counts.filter(is_field), payload_counts, ["source"], spread_by=["field"]
    )
    return profile.select(
        *counts.columns, (F.col("records") / F.col("originals")).alias("share")
    )
