"""Named queries on the job market."""

from pyspark.sql import DataFrame, SparkSession

from jobstrata.analytics import (
    companies,
    demand,
    estimates,
    experience,
    gazetteer,
    locations,
    market,
    salaries,
    search,
    skills,
)
from jobstrata.feeds.originals import salary_ranges
from jobstrata.layers.gold import build_demand, dedup_by_content, latest_active
from jobstrata.layers.roles import match_roles, role_taxonomy
from jobstrata.operators.lexicon import Lexicon
from jobstrata.operators.ranking import latest_snapshot
from jobstrata.sources.csv_results import export_result, read_result
from jobstrata.sources.lake import Lake
from jobstrata.sources.tables import load_table


def role_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the built-in roles by demand in the latest snapshot that has a job matching any of them."""
    latest_jobs = _load_latest_jobs(spark, sf_dir)
    if match_roles(latest_jobs).isEmpty():
        return market.role_leaderboard(
            latest_snapshot(build_demand(_load_jobs(spark, sf_dir)))
        )
    return market.role_leaderboard(build_demand(latest_jobs))


def remote_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare remote and on-site job counts in the latest snapshot."""
    return market.remote_split(_load_latest_jobs(spark, sf_dir))


def top_companies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 companies with the most jobs in the latest snapshot."""
    return market.top_companies(_load_latest_jobs(spark, sf_dir))


def source_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count jobs per source in the latest snapshot."""
    return market.source_volume(_load_latest_jobs(spark, sf_dir))


def remote_by_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and percentage of remote jobs per source in the latest snapshot."""
    return market.remote_by_source(_load_latest_jobs(spark, sf_dir))


def demand_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return demand for the built-in roles in every snapshot, newest first."""
    return market.demand_trend(build_demand(_load_jobs(spark, sf_dir)))


def search_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first fifty live jobs, by company, whose title holds 'data engineer'."""
    return market.search_postings(_load_latest_jobs(spark, sf_dir))


def export_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the latest snapshot's jobs to a results directory as CSV and read them back."""
    columns = (
        "job_id",
        "source",
        "company",
        "title",
        "location",
        "is_remote",
        "apply_url",
        "posted_at",
    )
    postings = _load_latest_jobs(spark, sf_dir).select(*columns)
    path = Lake.temporary(spark).path("results/postings")
    export_result(postings, path)
    return read_result(spark, path, postings.schema)


def ranked_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fifty live jobs most relevant to 'data engineer python stream'."""
    return search.ranked_search(latest_active(load_table(spark, sf_dir, "silver_jobs")))


def unmatched_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return active job titles that match no role in the user's taxonomy, with job and company counts."""
    return demand.unmatched_titles(
        _load_latest_jobs(spark, sf_dir), _load_taxonomy(spark, sf_dir)
    )


def demand_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each role's demand rank, and its delta and growth between consecutive snapshots."""
    return demand.demand_change(_demand_history(spark, sf_dir))


def demand_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each role's demand one to four weeks ahead from its linear trend."""
    return demand.demand_forecast(_demand_history(spark, sf_dir))


def demand_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate demand by role, source and work mode with all subtotals, for dashboards."""
    return demand.demand_cube(_load_jobs(spark, sf_dir), _load_taxonomy(spark, sf_dir))


def top_companies_per_role(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five hiring companies per role and snapshot."""
    return companies.top_companies_per_role(
        _load_jobs(spark, sf_dir), _load_taxonomy(spark, sf_dir)
    )


def company_momentum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each company's current job count with its count two weeks earlier."""
    return companies.company_momentum(load_table(spark, sf_dir, "silver_jobs"))


def location_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count jobs, remote jobs and hiring companies per location and snapshot."""
    return locations.location_demand(_load_jobs(spark, sf_dir))


def resolve_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve the places in each Silver location string to town, region and remote scope."""
    return locations.resolve_locations(load_table(spark, sf_dir, "silver_jobs"))


def region_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count jobs, remote jobs and hiring companies per resolved region and snapshot."""
    return locations.region_demand(
        _load_jobs(spark, sf_dir), resolve_locations(spark, sf_dir)
    )


def posting_places(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match all of each job's location strings to towns and regions in the user's gazetteer, per snapshot."""
    extra_locations, place_names = (
        load_table(spark, sf_dir, table)
        for table in ("posting_locations", "place_names")
    )
    return gazetteer.posting_places(
        _load_jobs(spark, sf_dir), extra_locations, place_names
    )


def place_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count jobs per snapshot in each gazetteer town and region, in total and per 100,000 inhabitants."""
    return gazetteer.place_demand(
        posting_places(spark, sf_dir), load_table(spark, sf_dir, "place_names")
    )


def skill_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return demand for the skills mentioned in job descriptions, per role and snapshot."""
    silver = load_table(spark, sf_dir, "silver_jobs")
    return skills.skill_demand(
        silver, _load_taxonomy(spark, sf_dir), _load_skill_lexicon(spark, sf_dir)
    )


def skill_bundles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find sets of skills that co-occur in at least 1% of active jobs."""
    snapshot = latest_active(load_table(spark, sf_dir, "silver_jobs"))
    return skills.skill_bundles(
        skills.jobs_with_skills(snapshot, _load_skill_lexicon(spark, sf_dir))
    )


def experience_requirements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return job counts and cumulative shares by required years of experience, per role and snapshot."""
    return experience.experience_requirements(
        load_table(spark, sf_dir, "silver_jobs"), _load_taxonomy(spark, sf_dir)
    )


def salary_by_role(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact quartiles of advertised annual salary per role and currency."""
    ranges = salary_ranges(load_table(spark, sf_dir, "bronze_postings"))
    return salaries.salary_by_role(ranges, _load_taxonomy(spark, sf_dir))


def approx_rolling_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct postings over the trailing 30 days using only the stored daily sketches."""
    sketches = estimates.store_daily_sketches(
        Lake.temporary(spark), load_table(spark, sf_dir, "bronze_postings")
    )
    return estimates.rolling_postings(sketches)


def approx_posting_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 posting age per snapshot and source."""
    return estimates.posting_age(load_table(spark, sf_dir, "silver_jobs"))


def approx_frequent_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most frequent titles in Bronze, with estimated counts."""
    return estimates.frequent_titles(load_table(spark, sf_dir, "bronze_postings"))


def _load_jobs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dedup_by_content(load_table(spark, sf_dir, "silver_jobs"))


def _load_latest_jobs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dedup_by_content(latest_active(load_table(spark, sf_dir, "silver_jobs")))


def _demand_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return demand.demand_history(
        load_table(spark, sf_dir, "silver_jobs"),
        load_table(spark, sf_dir, "role_patterns"),
    )


def _load_taxonomy(spark: SparkSession, sf_dir: str) -> Lexicon:
    return role_taxonomy(load_table(spark, sf_dir, "role_patterns"))


def _load_skill_lexicon(spark: SparkSession, sf_dir: str) -> Lexicon:
    return skills.skill_lexicon(load_table(spark, sf_dir, "skill_terms"))
