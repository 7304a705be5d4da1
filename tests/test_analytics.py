"""Validate approximate aggregates against exact counts, and test queries with no SQL equivalent."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from jobstrata.analytics import demand, estimates, locations, queries
from jobstrata.analytics.companies import company_momentum
from jobstrata.analytics.experience import required_years
from tests import brute_force
from tests.builders import (
    apply,
    bag,
    bronze,
    day,
    make_dataframe,
    read_table,
    rows,
    run_duckdb_statement,
    silver,
)


def test_rolling_postings_are_within_five_percent(spark, data_dir):
    records = [
        row for row in read_table(data_dir, "bronze_postings") if row["source_job_id"]
    ]
    actual = rows(queries.approx_rolling_postings(spark, data_dir))
    groups = {
        (row["landing_date"], source)
        for row in records
        for source in (row["source"], "ALL")
    }
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for date, source, count, estimate in actual:
        window_keys = [
            (row["source"], row["source_job_id"])
            for row in records
            if source in ("ALL", row["source"])
            and 0 <= (date - row["landing_date"]).days < 30
        ]
        assert count == len(window_keys)
        assert estimate == pytest.approx(len(set(window_keys)), rel=0.05, abs=2)


def test_sketches_persist_without_bronze_and_ignore_duplicates_and_order(spark, lake):
    def make_postings(date):
        columns = F.lit("lever"), F.col("id").cast("string"), F.lit(date)
        return (
            spark.range(60_000, numPartitions=1)
            .select(*columns)
            .toDF("source", "source_job_id", "landing_date")
        )

    estimates.store_daily_sketches(lake, make_postings(day(1)))
    shuffled_df = make_postings(day(50)).union(make_postings(day(50))).repartition(5)
    sketches_df = estimates.store_daily_sketches(lake, shuffled_df)
    first, second = bag(
        estimates.rolling_postings(sketches_df).filter("source = 'ALL'")
    )
    assert (first[2], second[2]) == (60_000, 120_000)
    assert first[3] == second[3] == pytest.approx(60_000, rel=0.03)


def test_storing_sketches_preserves_other_sources(spark, lake):
    for source in ("lever", "ashby", ""):
        sketches_df = estimates.store_daily_sketches(
            lake, bronze(spark, {"source": source, "source_job_id": "1"})
        )
    record_counts = bag(estimates.rolling_postings(sketches_df), "source", "records")
    assert record_counts == [("", 1), ("ALL", 3), ("ashby", 1), ("lever", 1)]


def test_required_years(spark):
    cases = {
        "3-5 Years": 3,
        "2+ years, better 10 years": 10,
        "1-2-7 years": 2,
        "07 yearly": 7,
        "0 year": 0,
    }
    cases |= dict.fromkeys(
        [None, "", "100 years", "1.5 years", "3  years", "3\u00a0years", "٣ years"]
    )
    assert apply(spark, required_years, cases) == list(cases.values())


def test_age_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = defaultdict(list)
    for row in read_table(data_dir, "silver_jobs"):
        if (
            row["is_active"]
            and row["posted_at"]
            and row["posted_at"] <= row["last_seen_at"]
        ):
            age = row["last_seen_at"].date() - row["posted_at"].date()
            groups[row["snapshot_date"], row["source"]].append(age.days)
    actual = rows(queries.approx_posting_age(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(ages)) for key, ages in groups.items()
    )
    for date, source, count, *quantiles in actual:
        ranked_ages = list(enumerate(sorted(groups[date, source]), start=1))
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert any(
                age == estimate and abs(rank - probability * count) <= 0.005 * count + 1
                for rank, age in ranked_ages
            )


def assert_frequency_estimates(actual, titles):
    counts = Counter(filter(None, map(brute_force.key_form, titles)))
    total = counts.total()
    assert {title for title, count in counts.items() if count >= 0.005 * total} <= {
        row[0] for row in actual
    }
    for title, estimate, record_count in actual:
        assert record_count == total and counts[title] >= 0.004 * total
        assert abs(estimate - counts[title]) <= 0.001 * total + 1


def test_frequent_titles(spark, data_dir):
    titles = [row["title"] for row in read_table(data_dir, "bronze_postings")]
    assert_frequency_estimates(
        rows(queries.approx_frequent_titles(spark, data_dir)), titles
    )


def test_frequent_titles_when_cardinality_exceeds_sketch_capacity(spark):
    titles = [f"Title {n % 200 if n % 200 < 3 else n + 3}" for n in range(200_000)]
    assert_frequency_estimates(
        rows(
            estimates.frequent_titles(
                make_dataframe(spark, "title string", zip(titles))
            )
        ),
        titles,
    )


def test_resolve_locations_infers_missing_fields_from_other_postings(spark):
    expected = {
        "Port Aldery, Westmark": ("Port Aldery", "Westmark", "onsite"),
        "port aldery": ("Port Aldery", "Westmark", "onsite"),
        "Port Aldery, Eastmark": ("Port Aldery", "Eastmark", "onsite"),
        "Port Aldery / Eastmark": ("Port Aldery", "Eastmark", "onsite"),
        "Port  Aldery (not remote)": ("Port Aldery", "Westmark", "onsite"),
        "Port Aldery or Remote": ("Port Aldery", "Westmark", "town"),
        "Hybrid - Saint-Orvél, Valdoré": ("Saint-Orvél", "Valdoré", "hybrid"),
        "remote (westmark)": (None, "Westmark", "region"),
        "Remote-Westmark": (None, "Westmark", "region"),
        "100% Remote in Valdoré": (None, "Valdoré", "region"),
        "REMOTE, 北霧市": ("北霧市", None, "town"),
        "Remoteville": ("Remoteville", None, "onsite"),
        "Anywhere": (None, None, "anywhere"),
        "": (None, None, "unknown"),
    }
    texts = [*expected, "Port Aldery, Westmark", None]
    postings_df = silver(
        spark, *({"job_id": str(n), "location": text} for n, text in enumerate(texts))
    )
    resolved = rows(locations.resolve_locations(postings_df))
    assert {row[0]: row[2:5] for row in resolved} == expected
    assert sum(row[5] for row in resolved) == len(texts)


def test_resolve_locations_splits_lists_without_misclassifying_towns_as_regions(spark):
    expected = {
        "New York, NY | San Francisco, CA": [
            ("New York", "NY"),
            ("San Francisco", "CA"),
        ],
        "San Francisco, CA, New York, NY, Paris": [
            ("San Francisco", "CA"),
            ("New York", "NY"),
            ("Paris", None),
        ],
        "Portland, OR or CA\nnew york (Remote)": [
            ("Portland", "OR"),
            (None, "CA"),
            ("New York", "NY"),
        ],
        "Berlin / Munich / berlin": [("Berlin", None), ("Munich", None)],
        "London; Paris; Madrid": [("London", None), ("Paris", None), ("Madrid", None)],
        "London, Paris, Madrid": [("London", None), ("Paris", None), ("Madrid", None)],
    }
    postings_df = silver(
        spark, *({"job_id": text, "location": text} for text in expected)
    )
    assert bag(
        locations.resolve_locations(postings_df), "location", "place", "town", "region"
    ) == [
        (text, position, *place)
        for text in sorted(expected)
        for position, place in enumerate(expected[text], 1)
    ]


def test_region_demand_counts_jobs_by_resolved_region(spark, data_dir):
    regions_by_location = defaultdict(set)
    for text, region in rows(
        queries.resolve_locations(spark, data_dir).dropna(subset="region"),
        "location",
        "region",
    ):
        regions_by_location[text].add(region)
    columns, fact_rows = run_duckdb_statement("fact_rows", data_dir)
    groups = defaultdict(list)
    for job in (dict(zip(columns, row)) for row in fact_rows):
        for region in regions_by_location[job["location"]] or [None]:
            groups[job["snapshot_date"], region].append(job)
    assert Counter(rows(queries.region_demand(spark, data_dir))) == Counter(
        (
            *key,
            len(jobs),
            sum(job["is_remote"] for job in jobs),
            len({job["company"] for job in jobs} - {None}),
        )
        for key, jobs in groups.items()
    )


def test_leaderboards_use_latest_snapshot_with_results(spark, tmp_path):
    silver(
        spark,
        {"job_id": "a", "title": "HTML Engineer"},
        {
            "job_id": "a",
            "title": "Full-Stack Developer",
            "snapshot_date": day(2),
            "company": "Second",
        },
        {"job_id": "a", "title": "SRE", "snapshot_date": day(3), "is_active": False},
    ).write.parquet(str(tmp_path / "silver_jobs.parquet"))
    assert rows(queries.role_leaderboard(spark, str(tmp_path))) == [
        ("Machine Learning Engineer", 1)
    ]
    assert rows(queries.top_companies(spark, str(tmp_path))) == [("Second", 1)]


def test_single_snapshot_produces_flat_forecast_and_only_new_jobs(spark):
    postings_df = silver(spark, {"job_id": "a", "title": "SRE", "company": "Acme"})
    history_df = demand.demand_history(
        postings_df,
        make_dataframe(spark, "role string, pattern string", [("Ops", "sre")]),
    )
    assert rows(demand.demand_forecast(history_df, [7])) == [("Ops", day(8), 0.0, 1.0)]
    assert rows(company_momentum(postings_df)) == [("acme", 1, 0, 1, 0)]
