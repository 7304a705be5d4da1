"""Test model accuracy on held-out data and check for label leakage."""

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from jobstrata.feeds.originals import salary_ranges
from jobstrata.functions.keys import job_id
from jobstrata.models import queries
from jobstrata.models.closing import predict_early_close
from jobstrata.models.duplicates import match_duplicates
from jobstrata.models.features import is_held_out
from jobstrata.models.pay import predict_pay
from jobstrata.models.roles import classify_roles, discover_families, build_word_vectors
from jobstrata.sources.tables import load_table
from tests.builders import NOON, bag, make_dataframe, rows, run_duckdb_statement, silver


@pytest.mark.parametrize(
    ("tables", "accuracy"), [("sample_dir", 0.7), ("large_sample_dir", 0.88)]
)
def test_role_classifier_meets_holdout_accuracy_threshold(
    request, spark, tables, accuracy
):
    postings = queries.role_classifier(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    labeled_holdout = postings[postings.held_out].dropna(subset="label")
    assert (labeled_holdout.label == labeled_holdout.predicted_role).mean() >= accuracy


def test_role_family_purity_beats_majority_baseline(spark, sample_dir):
    labeled = queries.discover_role_families(spark, sample_dir).toPandas().dropna()
    majority_label_count = (
        labeled.groupby("family")
        .label.agg(lambda labels: labels.value_counts().max())
        .sum()
    )
    assert (majority_label_count - labeled.label.value_counts().max()) / len(
        labeled
    ) >= 0.2


def test_roles_under_one_percent_stay_in_vocabulary_and_form_clusters(spark):
    titles = ["Sales Manager", "Sales Lead"] * 300 + [
        "MLOps Engineer",
        "Android Engineer",
    ] * 3
    postings_df = silver(
        spark,
        *({"job_id": f"{title} {n}", "title": title} for n, title in enumerate(titles)),
    )
    assert {
        row.features.numNonzeros() for row in build_word_vectors(postings_df).collect()
    } == {2}
    families = {
        (name.rsplit(" ", 1)[0], family)
        for name, family in rows(discover_families(postings_df))
    }
    assert len(families) == len({family for _, family in families}) == 4


def test_duplicate_matcher_meets_holdout_f1_threshold(spark, large_sample_dir):
    pairs = (
        queries.duplicate_matcher(spark, large_sample_dir).where("held_out").toPandas()
    )
    assert (
        2
        * (pairs.same_job & pairs.predicted).sum()
        / (pairs.same_job.sum() + pairs.predicted.sum())
        >= 0.87
    )


@pytest.mark.parametrize(
    ("tables", "ratio"), [("sample_dir", 0.8), ("large_sample_dir", 0.6)]
)
def test_salary_model_beats_currency_median_baseline(request, spark, tables, ratio):
    offers = queries.salary_model(spark, request.getfixturevalue(tables)).toPandas()
    holdout = offers[offers.held_out]
    training = offers[~offers.held_out]
    median = holdout.currency.map(training.groupby("currency").pay.median()).fillna(
        training.pay.median()
    )
    assert (
        np.log(holdout.predicted_pay / holdout.pay).abs().mean()
        <= ratio * np.log(median / holdout.pay).abs().mean()
    )


def test_early_close_model_meets_holdout_auc_threshold(spark, large_sample_dir):
    holdout = (
        queries.early_close_model(spark, large_sample_dir).where("held_out").toPandas()
    )
    early = holdout.risk[holdout.closed_early].to_numpy()
    late = holdout.risk[~holdout.closed_early].to_numpy()
    assert (np.sign(early[:, None] - late).mean() + 1) / 2 >= 0.6


def test_holdout_role_labels_do_not_affect_predictions(spark, awkward_dir):
    postings_df, labels_df = (
        load_table(spark, awkward_dir, name) for name in ("silver_jobs", "role_labels")
    )
    modified_df = labels_df.withColumn(
        "role", F.when(is_held_out("job_id"), "Changed").otherwise(F.col("role"))
    )
    before, after = (
        bag(classify_roles(postings_df, df), "job_id", "predicted_role")
        for df in (labels_df, modified_df)
    )
    assert (
        before == after
        and len(before) == postings_df.select("job_id").distinct().count()
    )
    assert {role for _, role in before} == {"Data", "Other"}


def test_holdout_labels_and_order_within_pair_do_not_affect_scores(spark, awkward_dir):
    postings_df, pairs_df = (
        load_table(spark, awkward_dir, name) for name in ("silver_jobs", "pair_labels")
    )
    spark.range(1).observe(Observation(), F.count("*")).collect()
    flipped = F.col("same_job") != is_held_out(F.least("job_id_a", "job_id_b"))
    modified_df = pairs_df.withColumns(
        {
            "job_id_a": pairs_df.job_id_b,
            "job_id_b": pairs_df.job_id_a,
            "same_job": flipped,
        }
    )
    before, after = (
        dict(rows(match_duplicates(postings_df, df), "pair_id", "score"))
        for df in (pairs_df, modified_df)
    )
    assert before == pytest.approx(after)
    assert (
        len(before) == pairs_df.where("'unknown' NOT IN (job_id_a, job_id_b)").count()
    )


def test_holdout_pay_does_not_affect_predictions(spark, awkward_dir):
    ranges_df = salary_ranges(load_table(spark, awkward_dir, "bronze_postings"))
    modified_df = ranges_df.withColumn(
        "pay", F.when(is_held_out(job_id()), 1.0).otherwise(F.col("pay"))
    )
    before, after = (
        dict(rows(predict_pay(df), "source_job_id", "predicted_pay"))
        for df in (ranges_df, modified_df)
    )
    assert before == pytest.approx(after) and min(before.values()) > 0


def test_every_posting_with_known_outcome_gets_risk_score(spark, awkward_dir):
    lifecycle = [
        row[:4] for row in run_duckdb_statement("posting_lifecycle", awkward_dir)[1]
    ]
    start = min(row[2] for row in lifecycle)
    end = max(row[3] for row in lifecycle)
    expected = [
        (*posting_key, first_seen, (last_seen - first_seen).days < 14)
        for *posting_key, first_seen, last_seen in lifecycle
        if first_seen > start and (end - first_seen).days >= 14
    ]
    risks = bag(predict_early_close(load_table(spark, awkward_dir, "bronze_postings")))
    assert [row[:4] for row in risks] == sorted(expected)
    assert all(0 <= row[-1] <= 1 for row in risks)


def test_unlabeled_rows_are_scored_but_excluded_from_training(spark, awkward_dir):
    bronze_df = load_table(spark, awkward_dir, "bronze_postings")
    risks_df = predict_early_close(bronze_df, with_recent=True)
    labeled_risks = [row[-1] for row in bag(risks_df.where("closed_early IS NOT NULL"))]
    assert labeled_risks == pytest.approx(
        [row[-1] for row in bag(predict_early_close(bronze_df))]
    )
    assert risks_df.where("closed_early IS NULL AND risk BETWEEN 0 AND 1").count() > 0

    postings_df, pairs_df = (
        load_table(spark, awkward_dir, name) for name in ("silver_jobs", "pair_labels")
    )
    unlabeled_df = pairs_df.withColumns(
        {"pair_id": -1 - pairs_df.pair_id, "same_job": F.lit(None)}
    )
    scores = dict(
        rows(
            match_duplicates(postings_df, pairs_df.union(unlabeled_df)),
            "pair_id",
            "score",
        )
    )
    assert all(score == scores[-1 - pair_id] for pair_id, score in scores.items())


def test_models_handle_minimal_training_data(spark, awkward_dir):
    blank_df = silver(spark, {"job_id": "a0"}, {"job_id": "af"})
    labels_df = make_dataframe(
        spark,
        "job_id string, role string, labeled_at timestamp",
        [("a0", "X", NOON), ("af", "Y", NOON)],
    )
    assert rows(classify_roles(blank_df, labels_df), "predicted_role") == [("Y",)] * 2
    assert (
        rows(classify_roles(blank_df, labels_df.where("role = 'X'")), "predicted_role")
        == [(None,)] * 2
    )
    assert rows(discover_families(blank_df), "family") == [(0,)] * 2

    pair_df = make_dataframe(
        spark,
        "pair_id bigint, job_id_a string, job_id_b string, same_job boolean",
        [(1, "af", "a0", False)],
    )
    assert rows(match_duplicates(blank_df, pair_df)) == [(1, False, True, 0.5, True)]

    ranges_df = salary_ranges(load_table(spark, awkward_dir, "bronze_postings"))
    one_row_df = (
        ranges_df.where(F.col("valid") & ~is_held_out(job_id()))
        .orderBy("source_job_id", "position")
        .limit(1)
    )
    ((pay, predicted),) = rows(predict_pay(one_row_df), "pay", "predicted_pay")
    assert predicted == pytest.approx(pay)
