"""Test gazetteer-based place matching. All towns and regions are fictional."""

import pytest

from jobstrata import schemas
from jobstrata.analytics import gazetteer, queries
from tests.builders import bag, day, make_dataframe, read_table, rows, silver

PLACE_NAMES = [
    ("Carrow", "Carrow", "Eastmark", 5_000),
    ("Carrow", "Carrow", "Westmark", 9_000),
    ("Carrow", "Carrow", "Westmark", None),
    ("New Carrow", "New Carrow", "Eastmark", None),
    ("Saint-Orvél", "Saint-Orvél", "Valdoré", 100),
    ("St. Orvel", "Saint-Orvél", "Valdoré", 100),
    ("Valdoré", "Valdoré", "Valdoré", 700),
    ("Valdoré", None, "Valdoré", 4_000),
    ("Eastmark", None, "Eastmark", 50_000),
    ("EST", None, "Eastmark", 50_000),
    ("北霧市", "北霧市", "霧星県", 0),
    ("--", "Nameless", "Eastmark", 1),
]
EAST = ("Carrow", "Eastmark")
WEST = ("Carrow", "Westmark")
NEW = ("New Carrow", "Eastmark")
ORVEL = ("Saint-Orvél", "Valdoré")


@pytest.fixture(scope="module")
def names(spark):
    return make_dataframe(
        spark,
        schemas.INPUT_TABLES["place_names"],
        ((n, *entry) for n, entry in enumerate(PLACE_NAMES)),
    )


def test_finds_all_places_in_text(spark, names):
    expected = {
        "carrow": [WEST],
        "Carrow (EST) or NEW CARROW and Carrow": [EAST, NEW, WEST],
        "New, Carrow": [WEST],
        "Carrow, Eastmark, Eastmark": [EAST, (None, "Eastmark")],
        "Office 2 • saint orvél\nSt Orvel / 北霧市 (Remote)": [
            ORVEL,
            ("北霧市", "霧星県"),
        ],
        "Valdore": [(None, "Valdoré")],
        "Valdoré, Valdoré": [("Valdoré", "Valdoré")],
        "New Carrows; Sanit-Orvél; Carrow, Estmark": [NEW, ORVEL, EAST],
        "Nowhere; " * 500 + "Carrow": [WEST],
    }
    locations_df = make_dataframe(
        spark,
        "location string",
        zip([*expected, *expected, None, "", "Remote", "BEST", "Carrowfield"]),
    )
    matches = rows(gazetteer.find_places(locations_df, names))
    actual = [
        (text, [(place["town"], place["region"]) for place in places])
        for text, places in matches
    ]
    assert sorted(actual) == sorted(expected.items())


def test_extra_locations_apply_to_all_snapshots_and_jobs_count_once_per_region(
    spark, names
):
    jobs_df = silver(
        spark,
        {"job_id": "a", "location": "Carrow, EST"},
        {"job_id": "a", "snapshot_date": day(2)},
    )
    extra_locations_df = make_dataframe(
        spark,
        "job_id string, location string",
        [("a", "New Carrow")] * 2 + [("a", None), ("x", "Carrow")],
    )
    assert bag(
        gazetteer.place_demand(
            gazetteer.posting_places(jobs_df, extra_locations_df, names), names
        )
    ) == [
        (day(1), "Eastmark", "Carrow", 1, 20.0),
        (day(1), "Eastmark", "New Carrow", 1, None),
        (day(1), "Eastmark", None, 1, 2.0),
        (day(2), "Eastmark", "New Carrow", 1, None),
        (day(2), "Eastmark", None, 1, 2.0),
    ]


def test_posting_places_returns_known_places_without_duplicates(spark, sample_dir):
    actual = rows(
        queries.posting_places(spark, sample_dir),
        "snapshot_date",
        "job_id",
        "town",
        "region",
    )
    assert len(actual) == len(set(actual)) > 1_000
    assert {row[2:] for row in actual} <= {
        (row["town"], row["region"]) for row in read_table(sample_dir, "place_names")
    }
