"""Extract additional fields from the raw postings stored in `raw_json`, without refetching them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstrata.feeds.formats import feed_field, sources_with_field
from jobstrata.functions.json_values import (
    variant_at_path,
    elements,
    is_object,
    json_number,
    json_string,
    parse_json,
)
from jobstrata.functions.keys import POSTING_KEY, has_id
from jobstrata.operators.ranking import first_per_key

# Annualization factor for each pay interval; 2,080 hours = 52 weeks * 40 hours.
INTERVALS_PER_YEAR = {"year": 1, "month": 12, "hour": 2_080}


def latest_raw_postings(bronze: DataFrame) -> DataFrame:
    """Return each posting's most recently landed `raw_json` that is a valid JSON object, parsed into `posting`.

    Each task reduces its input to one record per posting before the single shuffle.
    """
    flagged = bronze.filter(has_id()).withColumn(
        "is_intact", is_object(parse_json("raw_json"))
    )
    order_by = [
        F.desc("is_intact"),
        F.desc("landing_date"),
        "raw_json",
        F.asc_nulls_last("board_token"),
    ]
    latest = first_per_key(flagged, POSTING_KEY, order_by).filter("is_intact")
    return latest.select(
        *POSTING_KEY,
        "board_token",
        "landing_date",
        F.try_parse_json("raw_json").alias("posting"),
    )


def extract_raw_fields(
    bronze: DataFrame, fields: tuple[str, ...] = ("department", "employment_type")
) -> DataFrame:
    """Extract each posting's text fields omitted at ingestion. Empty and non-string JSON values become null."""
    columns = (
        F.nullif(json_string(feed_field("posting", field)), F.lit("")).alias(field)
        for field in fields
    )
    return latest_raw_postings(bronze).select(*POSTING_KEY, "landing_date", *columns)


def salary_ranges(bronze: DataFrame) -> DataFrame:
    """Return one row per advertised salary component, with the posting's `latest_raw_postings` columns.

    A range is `valid` if it has a currency, a known interval and numeric bounds with 0 < min <= max. Valid ranges
    are annualized to `yearly_min` and `yearly_max`, and `pay` is their midpoint. Currencies are not converted.
    """
    raw_postings = latest_raw_postings(
        bronze.filter(F.col("source").isin(sources_with_field("pay_components")))
    )
    components = F.posexplode(elements(feed_field("posting", "pay_components"))).alias(
        "position", "component"
    )
    salaries = (
        raw_postings.select("*", components)
        .filter(json_string(variant_at_path("component", "$.kind")) == "salary")
        .withColumns(
            {
                "currency": json_string(variant_at_path("component", "$.currency")),
                "interval": json_string(variant_at_path("component", "$.interval")),
                "low": json_number(variant_at_path("component", "$.min")),
                "high": json_number(variant_at_path("component", "$.max")),
            }
        )
    )
    annual_factors = F.map_from_arrays(
        F.lit(list(INTERVALS_PER_YEAR)), F.lit(list(INTERVALS_PER_YEAR.values()))
    )
    annual_factor = F.try_element_at(annual_factors, "interval")
    low = F.col("low")
    high = F.col("high")
    is_valid = (
        (F.col("currency") != "")
        & annual_factor.isNotNull()
        & (low > 0)
        & (low <= high)
    ).eqNullSafe(True)
    return salaries.select(
        *raw_postings.columns,
        "position",
        json_string(feed_field("posting", "title")).alias("title"),
        "currency",
        is_valid.alias("valid"),
        F.when(is_valid, low * annual_factor).alias("yearly_min"),
        F.when(is_valid, high * annual_factor).alias("yearly_max"),
    ).withColumn("pay", (F.col("yearly_min") + F.col("yearly_max")) / 2)
