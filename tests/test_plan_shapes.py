"""Test physical plans for column pruning, predicate pushdown and minimal shuffles."""

import re

import pytest
from pyspark.sql.functions import col

from remitlens.defaults import CUTOFF
from remitlens.operators.graphs import Adjacency
from remitlens.plans import accounts, cleaning, cohorts
from remitlens.plans.account_days import summarise
from remitlens.plans.changes import get_latest_changes
from remitlens.sources.datasets import read_table
from remitlens.sources.scratch import materialize
from tests.builders import get_executed_plan


@pytest.fixture
def table(spark, data_dirs):
    return lambda name: read_table(spark, data_dirs["sf0.001"], name)


def get_scanned_columns(plan):
    return [
        re.findall(r"(\w+)#", scan)
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]


def test_summary_scans_four_columns_and_aggregates_before_single_shuffle(table):
    plan = get_executed_plan(summarise(table("bank_transactions"), CUTOFF))
    (columns,) = get_scanned_columns(plan)
    assert columns == ["transaction_time", "from_bank", "from_account", "is_laundering"]
    assert plan.count("Exchange") == 1 and "partial_sum" in plan


def test_sample_filter_is_pushed_down_and_window_reads_only_boundary_buckets(table):
    sample_df = cohorts.select_development_sample(table("bank_transactions"))
    below_window = get_executed_plan(
        cohorts.compute_large_transaction_risk(sample_df)
    ).partition("Window")[2]
    assert "LessThanOrEqual(transaction_id,1000000)" in below_window
    assert "BroadcastHashJoin" in below_window
    assert len(get_scanned_columns(below_window)[0]) == 4


def test_line_parsing_evaluates_split_and_regex_once(table):
    plan = get_executed_plan(cleaning.parse_valid_lines(table("payment_lines")))
    assert plan.count("split(") == 1
    assert "Exchange" not in plan and "RLIKE" not in plan.partition("Generate")[0]


def test_changes_are_deduplicated_before_shuffle(table):
    below_shuffle = get_executed_plan(
        get_latest_changes(table("transaction_changes"))
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in below_shuffle


def test_rolling_velocity_uses_single_shuffle_without_payer_skew(table):
    assert (
        get_executed_plan(
            accounts.compute_rolling_velocity(table("bank_transactions"))
        ).count("Exchange")
        == 1
    )


def test_graph_iteration_shuffles_vertex_values_but_not_edges(cramped):
    edges_df = cramped.range(100).select(
        col("id").alias("src"), (col("id") + 1).alias("dst")
    )
    with Adjacency(edges_df) as adjacency:
        first_iteration_df = materialize(
            adjacency.send(cramped.range(100).toDF("vertex"))
        )
        plan = get_executed_plan(adjacency.send(first_iteration_df))
    above_edges, cache_scan, _ = plan.partition("InMemoryTableScan")
    assert cache_scan and "Exchange" not in above_edges
