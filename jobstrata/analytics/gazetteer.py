"""Match posting locations against a gazetteer of towns, regions and their alternate spellings."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstrata.functions.text import UNICODE_ALPHANUMERIC
from jobstrata.operators.joins import lookup_join, salted_join
from jobstrata.operators.ranking import first_per_key
from jobstrata.sources.scratch import materialize

# Allowing one edit on shorter names produces too many false positives.
MIN_FUZZY_MATCH_CHARS = 6
_PLACES_TYPE = "array<struct<town: string, region: string, population: bigint>>"


def posting_places(
    jobs: DataFrame, extra_locations: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Return one row per snapshot, job and place mentioned in the job's `location` or its `extra_locations`.

    A place is a `town` with its `region` and `population`; the town is null for a region-level match.
    """
    jobs = materialize(jobs.select("snapshot_date", "job_id", "location"))
    snapshots = jobs.groupBy("job_id").agg(
        F.collect_set("snapshot_date").alias("snapshots")
    )
    with_snapshots = salted_join(
        extra_locations.select("job_id", "location"),
        snapshots,
        ["job_id"],
        spread_by=["location"],
    )
    locations = jobs.union(
        with_snapshots.select(F.explode("snapshots"), "job_id", "location")
    )
    place_lookup = find_places(
        jobs.select("location").union(extra_locations.select("location")), gazetteer
    )
    matched = lookup_join(locations, place_lookup, ["location"], spread_by=["job_id"])
    return matched.select("snapshot_date", "job_id", F.inline("places")).distinct()


def place_demand(places: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Count jobs per snapshot in each town and region, in total and per 100,000 inhabitants.

    Region rows have a null town. A job counts once per region, even if it mentions several towns in it.
    """
    with_region = places.withColumn("town", F.explode(F.array("town", F.lit(None))))
    counts = with_region.groupBy(
        "snapshot_date", F.struct("region", "town").alias("place")
    ).agg(F.count_distinct("job_id").alias("postings"))
    with_population = lookup_join(
        counts,
        _population_by_place(gazetteer),
        ["place"],
        spread_by=["snapshot_date"],
        how="left",
    )
    postings_per_100k = F.try_divide(F.col("postings") * 100_000, "population")
    return with_population.select(
        "snapshot_date",
        "place.*",
        "postings",
        postings_per_100k.alias("postings_per_100k"),
    )


def find_places(locations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return each distinct `location` that matches the gazetteer, with its distinct `places` in order of appearance.

    Case, accents and hyphens are ignored. Overlaps resolve to the leftmost-longest match, so 'New Carrow' does not
    match 'Carrow'. One substitution, deletion, insertion or transposition is allowed. A town name followed by a region
    containing such a town resolves to that town; any other name resolves to its most populous candidate.
    """
    name_index = materialize(_build_name_index(gazetteer))
    max_words = name_index.agg(F.max(F.size(F.split("name", " ")))).first()[0] or 1
    locations = locations.select("location").dropna().distinct()
    locations = materialize(
        locations.withColumns(
            {
                "text_id": F.monotonically_increasing_id(),
                "folded": _normalize_place_text("location"),
            }
        )
    )
    phrases = locations.select("text_id", F.split("folded", " ").alias("words"))
    phrases = materialize(
        phrases.select("text_id", F.inline(_candidate_phrases("words", max_words)))
    )

    matches = lookup_join(
        phrases,
        _fuzzy_match_names(phrases, name_index),
        ["phrase"],
        spread_by=["text_id", "start"],
    )
    sorted_matches = F.sort_array(
        F.collect_list(
            F.struct("start", (-F.col("end")).alias("shortness"), "end", "readings")
        )
    )
    matches_by_text = matches.groupBy("text_id").agg(sorted_matches.alias("matches"))
    return locations.join(matches_by_text, "text_id").select(
        "location", _disambiguate_matches("matches").alias("places")
    )


def _normalize_place_text(text_col: str) -> Column:
    """Lowercase the text, strip accents and replace delimiters that a name cannot span with a '|' token."""

    @F.arrow_udf("string")
    def normalize_nfkd(batch: pa.Array) -> pa.Array:
        return pc.utf8_normalize(batch, "NFKD")

    unaccented = F.regexp_replace(F.lower(normalize_nfkd(text_col)), r"\p{M}+", "")
    delimited = F.regexp_replace(unaccented, r"[,;|/:()•·\r\n]", " | ")
    return F.trim(F.regexp_replace(delimited, f"[^{UNICODE_ALPHANUMERIC}|]+", " "))


def _population_by_place(gazetteer: DataFrame) -> DataFrame:
    return gazetteer.groupBy(F.struct("region", "town").alias("place")).agg(
        F.max("population").alias("population")
    )


def _build_name_index(gazetteer: DataFrame) -> DataFrame:
    """Map each normalized `name` to its candidate places (`readings`), sorted by descending population."""
    spellings = gazetteer.select(
        _normalize_place_text("name").alias("name"),
        F.struct("region", "town").alias("place"),
    )
    candidate = F.struct("place.town", "place.region", "population").alias("reading")
    sortable_candidate = F.struct(-F.coalesce("population", F.lit(0)), candidate)
    by_name = (
        spellings.filter("name != ''")
        .join(_population_by_place(gazetteer), "place")
        .groupBy("name")
    )
    return by_name.agg(
        F.sort_array(F.collect_set(sortable_candidate))["reading"].alias("readings")
    )


def _candidate_phrases(words_col: str, max_words: int) -> Column:
    def build_ngrams(_: Column, start: Column) -> Column:
        def build_span(end: Column) -> Column:
            phrase = F.array_join(F.slice(words_col, start + 1, end - start), " ")
            return F.struct(
                start.alias("start"), end.alias("end"), phrase.alias("phrase")
            )

        return F.transform(
            F.sequence(start + 1, F.least(start + max_words, F.size(words_col))),
            build_span,
        )

    return F.filter(
        F.flatten(F.transform(words_col, build_ngrams)),
        lambda ngram: ~ngram["phrase"].contains("|"),
    )


def _fuzzy_match_names(phrases: DataFrame, name_index: DataFrame) -> DataFrame:
    """Match each `phrase` to the best name within one edit, using an equi-join on single-character deletion variants."""

    def explode_deletions(text_col: str) -> Column:
        def delete_char(position: Column) -> Column:
            return F.overlay(text_col, F.lit(""), position, F.lit(1))

        variants = F.array_distinct(
            F.transform(F.sequence(F.lit(1), F.length(text_col) + 1), delete_char)
        )
        return F.explode(
            F.when(F.length(text_col) >= MIN_FUZZY_MATCH_CHARS, variants).otherwise(
                F.array(text_col)
            )
        )

    eligible_phrases = phrases.filter(
        F.length("phrase") <= name_index.agg(F.max(F.length("name")) + 1).scalar()
    )
    phrase_variants = (
        eligible_phrases.select("phrase")
        .distinct()
        .withColumn("remnant", explode_deletions("phrase"))
    )
    pairs = lookup_join(
        phrase_variants,
        name_index.withColumn("remnant", explode_deletions("name")),
        ["remnant"],
        spread_by=["phrase"],
    )
    edit_distance = F.levenshtein("phrase", "name")
    is_anagram = F.sort_array(F.split("phrase", "")) == F.sort_array(
        F.split("name", "")
    )
    order_by = [edit_distance, F.desc(F.col("readings")[0]["population"]), "name"]
    return first_per_key(
        pairs.filter((edit_distance <= 1) | is_anagram), ["phrase"], order_by
    ).select("phrase", "readings")


def _disambiguate_matches(matches_col: str) -> Column:
    """Resolve matches to places left to right, deferring each choice in case the next match is that name's region."""
    empty_places = F.array().cast(_PLACES_TYPE)

    def make_state(end: Column, places: Column, pending: Column) -> Column:
        return F.struct(end.alias("end"), places.alias("places"), pending.alias("open"))

    def append_best(acc: Column, candidates: Column) -> Column:
        return F.concat(acc["places"], F.slice(candidates, 1, 1))

    def merge_match(acc: Column, match: Column) -> Column:
        regions = F.filter(match["readings"], lambda place: place["town"].isNull())[
            "region"
        ]
        towns = F.filter(acc["open"], lambda place: place["town"].isNotNull())
        towns_in_region = F.filter(
            towns, lambda town: F.array_contains(regions, town["region"])
        )
        return (
            F.when(match["start"] < acc["end"], acc)
            .when(
                F.size(towns_in_region) > 0,
                make_state(
                    match["end"], append_best(acc, towns_in_region), empty_places
                ),
            )
            .otherwise(
                make_state(
                    match["end"], append_best(acc, acc["open"]), match["readings"]
                )
            )
        )

    initial_state = make_state(F.lit(0), empty_places, empty_places)
    return F.aggregate(
        matches_col,
        initial_state,
        merge_match,
        lambda acc: F.array_distinct(append_best(acc, acc["open"])),
    )
