"""Counterparty counts are exact, and task size stays bounded as the table grows."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from remitlens.operators.skew import ROWS_PER_TASK_SETTING
from remitlens.plans import cohorts
from tests.builders import payment, payments, collect_sorted


@pytest.mark.parametrize("count", [300, 900])
def test_task_size_stays_bounded_as_account_count_grows(spark, count):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, 100)
    pairs = [(payer, f"B{n}") for n in range(count) for payer in (f"A{n}", "hub")]
    pairs += [("hub", "B0")] * count
    payments_df = payments(
        session, *(payment(n, *pair) for n, pair in enumerate(pairs))
    )
    with patch.object(
        cohorts, "sum_by_band", wraps=cohorts.sum_by_band
    ) as sum_by_band_spy:
        result_df = cohorts.compute_counterparty_fan_risk(payments_df)
    (fan_counts_df,) = (
        call.args[0]
        for call in sum_by_band_spy.mock_calls
        if call.args[0].sparkSession is session
    )
    task_sizes_df = fan_counts_df.groupBy("_metadata.file_path").count()
    assert task_sizes_df.agg(F.max("count")).first()[0] <= 100

    top_count = count // 100
    assert collect_sorted(
        result_df, "direction", "cohort", "account_day_count", "transaction_count"
    ) == [
        ("fan_in", "other", count - top_count, 2 * (count - top_count)),
        ("fan_in", "wide", top_count, count + 2 * top_count),
        ("fan_out", "other", count - top_count, count - top_count),
        ("fan_out", "wide", top_count + 1, 2 * count + top_count),
    ]
