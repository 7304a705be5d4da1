"""Compare matching queries that have no SQL equivalent with brute-force reference results."""

import math

from jobstrata.matching import queries
from tests import brute_force
from tests.builders import bag, expected_live_jobs, read_table, rows


def test_near_duplicates_have_no_false_positives_and_high_recall(spark, data_dir):
    expected = brute_force.similar_pairs(
        {job["job_id"]: job["description"] for job in expected_live_jobs(data_dir)}
    )
    actual = rows(queries.near_duplicate_postings(spark, data_dir))
    false_negatives = expected - set(actual)
    assert actual and len(actual) == len(expected.intersection(actual))
    assert len(false_negatives) <= math.floor(0.01 * len(expected))
    assert all(similarity < 1 for *_, similarity in false_negatives)

    components = brute_force.components(pair[:2] for pair in expected)
    members = sorted(
        (job_id, min(component), len(component))
        for component in components
        for job_id in component
    )
    assert bag(queries.near_duplicate_groups(spark, data_dir)) == members


def test_similar_postings_approximate_exact_nearest_neighbors(spark, data_dir):
    terms = [term for term in read_table(data_dir, "skill_terms") if term["term"]]

    def extract_skills(job):
        return {
            term["skill"]
            for term in terms
            if brute_force.contains_phrase(job["description"], term["term"])
        }

    items = [
        (job["job_id"], job["company"] or "", extract_skills(job))
        for job in expected_live_jobs(data_dir)
    ]
    brute_force.assert_nearest(
        rows(queries.similar_postings(spark, data_dir)), items, 5, share=0.99
    )
