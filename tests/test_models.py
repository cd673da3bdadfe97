"""The models meet their optimality conditions or perform well on held-out payments."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, when

from remitlens.errors import ConvergenceWarning
from remitlens.models.anomalies import score_account_day_anomalies
from remitlens.models.scores import (
    LaunderingModel,
    area_under_roc,
    train_and_score_payments,
)
from remitlens.models.segments import segment_accounts
from remitlens.queries import models as queries
from remitlens.queries import sql_parts as sql
from remitlens.sources.datasets import read_payments
from tests.builders import at, make_df, payment, payments, collect_sorted
from tests.comparison import run_sql


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("query", [queries.cohort_odds_model])
def test_odds_model_maximises_penalised_likelihood(outcome):
    statement = f"""
        SELECT 1, (amount_type = 'large')::INT, (frequency_type <> 'other')::INT, is_laundering
        FROM {sql.payments_with_cohort(sql.IS_MAIN)} p JOIN {sql.account_days_with_cohort(sql.IS_MAIN)} d
          ON {sql.ACCOUNT_DAY_JOIN_CONDITION}
        WHERE is_laundering IN (0, 1)"""
    *features, labels = (
        column.to_numpy() for column in run_sql(statement, outcome.data_dir).columns
    )
    terms, odds_ratios, counts = zip(*outcome.rows)
    assert terms == ("intercept", "large", "high_frequency")
    assert set(counts) == {len(labels)}
    coefficients = np.log(odds_ratios)
    features = np.array(features)
    gradient = features @ (
        labels - 1 / (1 + np.exp(-coefficients @ features))
    ) - coefficients * [0, 1, 1]
    assert gradient == pytest.approx([0, 0, 0], abs=1e-8)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize(
    "query",
    [
        queries.cohort_odds_model,
        queries.laundering_scores,
        queries.account_segments,
        queries.account_day_anomalies,
    ],
)
def test_empty_input_returns_no_rows(outcome):
    assert outcome.rows == []


@pytest.mark.parametrize(("tables", "least_area"), [("sf0.01", 0.72), ("odd", 0.0)])
@pytest.mark.parametrize("query", [queries.laundering_scores])
def test_scores_all_held_out_payments_and_meets_minimum_auc(outcome, least_area):
    labels = {
        row["transaction_id"]: row["is_laundering"]
        for row in outcome.payments
        if row["transaction_time"] and row["transaction_time"] >= datetime(2022, 9, 8)
    }
    assert sorted(transaction_id for transaction_id, _ in outcome.rows) == sorted(
        labels
    )
    assert all(0 <= score <= 1 for _, score in outcome.rows)
    positive_scores, negative_scores = (
        [s for n, s in outcome.rows if labels[n] == label] for label in (1, 0)
    )
    assert (
        np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
    ) / 2 >= least_area


def test_scores_have_no_label_leakage_and_match_reloaded_model(
    spark, data_dirs, tmp_path
):
    payments_df = read_payments(spark, data_dirs["sf0.001"])
    is_held_out = expr("transaction_time >= timestamp_ntz'2022-09-08'")
    label = col("is_laundering")
    flipped_df = payments_df.withColumn(
        "is_laundering", when(is_held_out, 1 - label).otherwise(label)
    )
    scores_df, auc = train_and_score_payments(payments_df, str(tmp_path / "true"))
    _, flipped_auc = train_and_score_payments(
        flipped_df.repartition(3), str(tmp_path / "flipped")
    )
    rescored_df = LaunderingModel.load(spark, str(tmp_path / "flipped")).score(
        payments_df.filter(is_held_out)
    )
    assert collect_sorted(rescored_df, "transaction_id", "score") == collect_sorted(
        scores_df
    )
    assert flipped_auc == pytest.approx(1 - auc)


def test_auc_counts_ties_as_half(spark):
    rows = [(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0), (1.0, 2), (0.0, None)]
    scored_df = make_df(spark, {"score": "double", "is_laundering": "tinyint"}, rows)
    assert area_under_roc(scored_df) == 3.5 / 4


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query", [queries.account_segments])
def test_segments_are_compact_and_accounts_are_assigned_to_nearest_centroid(outcome):
    statement = f"""
        SELECT from_bank, from_account, count(*), count(DISTINCT transaction_time::DATE),
               count(DISTINCT (to_bank, to_account)) FILTER ({sql.HAS_ACCOUNTS})
        FROM bank_transactions WHERE {sql.HAS_PAYER} GROUP BY 1, 2"""
    expected_features = [
        tuple(row.values()) for row in run_sql(statement, outcome.data_dir).to_pylist()
    ]
    assert sorted(row[:5] for row in outcome.rows) == sorted(expected_features)
    points = np.log1p([row[2:5] for row in outcome.rows])
    segments = np.array([row[5] for row in outcome.rows])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(6)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.9
    assert ((points - centroids[segments]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 4
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


def test_handles_fewer_distinct_feature_vectors_than_segments(spark):
    payments_df = payments(
        spark, payment(1, "A"), payment(2, "B"), payment(3, "C"), payment(4, "C")
    )
    assert collect_sorted(segment_accounts(payments_df), "from_account", "segment") == [
        ("A", 0),
        ("B", 0),
        ("C", 1),
    ]


def test_deviation_from_baseline_scores_higher_than_consistently_high_volume(spark):
    baseline = [
        (f"A{n}", at(day), 10 + (n + day) % 4)
        for n in range(20)
        for day in range(1, 11)
    ]
    high_volume = [("busy", at(day), 12) for day in range(1, 11)] * 30
    anomalies = [("A3", at(4), 12)] * 30 + [("A7", at(9), 90_000)]
    indexed_rows = enumerate(baseline + high_volume + anomalies)
    payments_df = payments(
        spark,
        *(
            payment(n, account, time=timestamp, amount=amount)
            for n, (account, timestamp, amount) in indexed_rows
        ),
    )
    top_anomalies_df = (
        score_account_day_anomalies(payments_df).orderBy(desc("anomaly_score")).limit(2)
    )
    assert collect_sorted(
        top_anomalies_df, "from_account", "transaction_date", "main_trait"
    ) == [
        ("A3", at(4).date(), "payments"),
        ("A7", at(9).date(), "largest_amount"),
    ]


@pytest.mark.parametrize("tables", ["odd"])
@pytest.mark.parametrize("query", [queries.account_day_anomalies])
def test_every_account_day_gets_a_finite_score(outcome):
    account_days = run_sql(
        f"FROM {sql.account_days(f'{sql.HAS_TIME} AND {sql.HAS_PAYER}')}",
        outcome.data_dir,
    )
    assert sorted(row[:4] for row in outcome.rows) == sorted(
        tuple(row.values())[:4] for row in account_days.to_pylist()
    )
    assert all(math.isfinite(row[4]) and row[4] >= 0 for row in outcome.rows)


def test_warns_when_fit_reaches_iteration_limit(spark, data_dirs, tmp_path):
    payments_df = read_payments(spark, data_dirs["odd"])
    with pytest.warns(ConvergenceWarning, match="k-means"):
        segment_accounts(payments_df, starts=1, max_iterations=1)
    with pytest.warns(ConvergenceWarning, match="regression"):
        LaunderingModel.train(payments_df, str(tmp_path), max_steps=1)
