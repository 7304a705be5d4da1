"""Compare named queries with their DuckDB reference SQL on sample and edge-case tables, and test empty input."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pytest

from jobstrata import crosscheck
from jobstrata.named_queries import named_queries
from jobstrata.operators import joins, lexicon
from jobstrata.plans.landing import NothingToLand
from tests.builders import rows, run_duckdb_statement

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if crosscheck.has_statement(name)]
QUERIES_REQUIRING_POSTINGS = {"land_bronze", "fetch_and_land", "feeds_to_marts"}
ORDERED_QUERIES = {
    "role_leaderboard",
    "remote_split",
    "top_companies",
    "source_volume",
    "remote_by_source",
    "demand_trend",
    "search_postings",
    "ranked_search",
}


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield futures for the selected queries. Planning dominates on small tables, so they run concurrently."""

    def run_query(name, data_dir):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.columns, rows(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def comparable(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def comparable_row(row):
    return tuple(map(comparable, row))


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_duckdb_reference(request, outcomes, name, tables):
    columns, actual = outcomes[name, tables].result()
    expected_columns, expected = run_duckdb_statement(
        name, request.getfixturevalue(tables)
    )
    collection_type = list if name in ORDERED_QUERIES else Counter
    assert columns == expected_columns
    assert expected
    assert collection_type(map(comparable_row, actual)) == collection_type(
        map(comparable_row, expected)
    )


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(outcomes, name, tables):
    if name in QUERIES_REQUIRING_POSTINGS:
        assert isinstance(outcomes[name, tables].exception(), NothingToLand)
    else:
        assert outcomes[name, tables].result()[1] == []


@pytest.mark.parametrize(
    "name",
    [
        "reland_same_day",
        "posting_lifecycle",
        "feed_schema_drift",
        "demand_cube",
        "skill_demand",
    ],
)
def test_query_matches_duckdb_reference_above_broadcast_threshold(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(lexicon, "INLINE_ENTRIES", 0)
    actual = rows(QUERIES[name](spark, awkward_dir))
    expected = run_duckdb_statement(name, awkward_dir)[1]
    assert Counter(map(comparable_row, actual)) == Counter(
        map(comparable_row, expected)
    )
