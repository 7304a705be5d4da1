"""Location parsing and job demand by location."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobstrata.functions.text import null_to_empty, unicode_key_form
from jobstrata.operators.joins import lookup_join
from jobstrata.sources.scratch import materialize

# Patterns for phrases that indicate a work mode or an unrestricted location rather than a place.
_ON_SITE = r"(?:not|no|non)[\s-]+remote|on[\s-]?site|in[\s-]office"
_HYBRID = "hybrid"
_WORLDWIDE = "anywhere|worldwide|global"
_REMOTE = rf"(?:100\s?%\s*|fully\s+)?remote(?:[\s-](?:first|only))?|home[\s-]?office|work from home|{_WORLDWIDE}"

# Delimiters between places in a list, and between the names within one place. Uppercase 'OR' is a region code.
_LIST_SEPARATOR = r"(?U)[/|;•·&\r\n]|\s(?:or|and)\s"
_NAME_SEPARATOR = r"(?U)[,:()\[\]]|(?<!\w)[-–—]|[-–—](?!\w)"


def location_demand(fact: DataFrame) -> DataFrame:
    """Count jobs, remote jobs and hiring companies per snapshot and location, normalizing case and punctuation."""
    return _aggregate_demand(
        fact.withColumn("location_key", unicode_key_form("location")), "location_key"
    )


def resolve_locations(postings: DataFrame) -> DataFrame:
    """Return one row per location (null as '') and `place`, with `town`, `region`, `remote_scope` and `postings`.

    Places are numbered from 1; a location with none gets one row with null place fields. No gazetteer is needed:
    regions and town-to-region mappings are inferred from 'Town, Region' entries. A town is paired with a region in the
    next list entry only if that pair also occurs as 'Town, Region'. Each name uses its most frequent spelling.
    `remote_scope` is 'onsite', 'hybrid', 'unknown' or, for remote jobs, 'town', 'region' or 'anywhere'.
    """
    locations = postings.groupBy(null_to_empty("location").alias("location")).agg(
        F.count_distinct("job_id").alias("postings")
    )
    locations = materialize(
        locations.withColumn("text_id", F.monotonically_increasing_id())
    )
    mentions = materialize(_extract_mentions(locations))
    names, town_region_pairs = _infer_place_names(mentions)
    enriched = lookup_join(mentions, names, ["key"], spread_by=["text_id", "entry"])
    enriched = lookup_join(
        enriched,
        town_region_pairs,
        ["key", "next_key"],
        spread_by=["text_id", "entry"],
        how="left",
    )
    name_struct = F.struct(
        "entry",
        "position",
        "key",
        "spelling",
        "is_region",
        "usual_region",
        "lies_in_next",
    )
    names_by_text = enriched.groupBy("text_id").agg(
        F.sort_array(F.collect_list(name_struct)).alias("names")
    )
    resolved = locations.join(names_by_text, "text_id", "left").select(
        "location",
        "postings",
        F.posexplode_outer(_places("names")).alias("index", "found"),
    )
    resolved = resolved.select(
        "location", (F.col("index") + 1).alias("place"), "found.*", "postings"
    )
    return resolved.select(
        "location",
        "place",
        "town",
        "region",
        _remote_scope().alias("remote_scope"),
        "postings",
    )


def region_demand(fact: DataFrame, resolved_locations: DataFrame) -> DataFrame:
    """Count jobs, remote jobs and hiring companies per snapshot and resolved region.

    A job counts once in each of its regions. Jobs with no region are grouped under null.
    """
    jobs = fact.select(
        "snapshot_date",
        "job_id",
        "company",
        "is_remote",
        null_to_empty("location").alias("location"),
    )
    regions = resolved_locations.groupBy("location").agg(
        F.collect_set("region").alias("regions")
    )
    jobs_with_regions = lookup_join(
        jobs, regions, ["location"], spread_by=["job_id"], how="left"
    )
    return _aggregate_demand(
        jobs_with_regions.withColumn("region", F.explode_outer("regions")), "region"
    )


def _aggregate_demand(fact: DataFrame, location_col: str) -> DataFrame:
    return fact.groupBy("snapshot_date", location_col).agg(
        F.count("*").alias("postings"),
        F.count_if("is_remote").alias("remote_postings"),
        F.count_distinct("company").alias("companies"),
    )


def _extract_mentions(locations: DataFrame) -> DataFrame:
    """Strip work mode phrases and explode each location into one row per list `entry` and `name`.

    `next_key` is the key of the location's next name. `in_comma_form` is true for both names of a plain 'A, B' entry.
    """
    work_mode_pattern = rf"(?iU)\b(?:(?:or|and)\s+)?(?:{_ON_SITE}|{_HYBRID}|{_REMOTE})\b(?:\s+(?:in|within|from|or|and)\s)?"

    def split_names(entry: Column, separator: str) -> Column:
        parts = F.split(F.regexp_replace(entry, r"(?U)\s+", " "), separator)
        return F.filter(
            F.transform(parts, lambda part: F.trim(part)),
            lambda part: part.rlike(r"\p{L}"),
        )

    raw_entries = F.split(
        F.regexp_replace("location", work_mode_pattern, ":"), _LIST_SEPARATOR
    )
    entries = locations.select(
        "text_id", "postings", F.posexplode(raw_entries).alias("entry", "words")
    )
    entries = entries.withColumn("names", split_names(F.col("words"), _NAME_SEPARATOR))
    in_comma_form = (F.size("names") == 2) & (
        F.size(split_names(F.col("words"), ",")) == 2
    )
    exploded_names = F.posexplode("names").alias("position", "name")
    mentions = entries.select(
        "text_id",
        "postings",
        "entry",
        in_comma_form.alias("in_comma_form"),
        exploded_names,
    )
    next_key = F.lead("key").over(
        Window.partitionBy("text_id").orderBy("entry", "position")
    )
    return mentions.withColumn("key", unicode_key_form("name")).withColumn(
        "next_key", next_key
    )


def _infer_place_names(mentions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each `key`'s most frequent `spelling`, `is_region` and `usual_region`, plus observed town-region pairs.

    `is_region` is a vote weighted by postings: appearing second in an 'A, B' entry counts for, appearing first against.
    """
    vote = F.when(
        F.col("in_comma_form"), (2 * F.col("position") - 1) * F.col("postings")
    ).otherwise(0)
    spelling_counts = mentions.groupBy("key", "name").agg(
        F.sum("postings").alias("uses"), F.sum(vote).alias("votes")
    )
    names = materialize(
        spelling_counts.groupBy("key").agg(
            _most_frequent("name").alias("spelling"),
            (F.sum("votes") > 0).alias("is_region"),
        )
    )
    regions = names.filter("is_region").selectExpr(
        "key AS next_key", "spelling AS region"
    )
    by_pair = mentions.filter("in_comma_form AND position = 0").groupBy(
        "key", "next_key"
    )
    pairs = lookup_join(
        by_pair.agg(F.sum("postings").alias("uses")),
        regions,
        ["next_key"],
        spread_by=["key"],
    )
    default_regions = pairs.groupBy("key").agg(
        _most_frequent("region").alias("usual_region")
    )
    return names.join(default_regions, "key", "left"), pairs.select(
        "key", "next_key", F.lit(True).alias("lies_in_next")
    )


def _most_frequent(column: str) -> Column:
    return F.min_by(column, F.struct(-F.col("uses"), column))


def _places(names_col: str) -> Column:
    """Build a location's distinct (town, region) structs. A region paired with a town is not emitted separately."""

    def pairs_with_next(index: Column) -> Column:
        town = F.get(names_col, index)
        region = F.get(names_col, index + 1)
        is_linked = (town["entry"] == region["entry"]) | town["lies_in_next"]
        return (~town["is_region"] & region["is_region"] & is_linked).eqNullSafe(True)

    def build_place(name: Column, index: Column) -> Column:
        region = F.when(
            pairs_with_next(index), F.get(names_col, index + 1)["spelling"]
        ).otherwise(name["usual_region"])
        town_struct = F.struct(name["spelling"].alias("town"), region.alias("region"))
        region_struct = F.struct(
            F.lit(None).cast("string").alias("town"), name["spelling"].alias("region")
        )
        return F.when(~name["is_region"], town_struct).when(
            ~pairs_with_next(index - 1), region_struct
        )

    return F.array_distinct(F.array_compact(F.transform(names_col, build_place)))


def _remote_scope() -> Column:
    def location_matches(pattern: str) -> Column:
        return F.col("location").rlike(rf"(?iU)\b(?:{pattern})\b")

    place_level = F.when(F.col("town").isNotNull(), "town").when(
        F.col("region").isNotNull(), "region"
    )
    return (
        F.when(location_matches(_HYBRID), "hybrid")
        .when(location_matches(_ON_SITE), "onsite")
        .when(location_matches(_REMOTE), F.coalesce(place_level, F.lit("anywhere")))
        .when(place_level.isNotNull(), "onsite")
        .otherwise("unknown")
    )
