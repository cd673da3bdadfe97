"""Test that skew-resistant operators match native Spark windows and distribute hot keys."""

import random
from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lit,
    ntile,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from remitlens.operators import joins, ranking, running, selection
from remitlens.operators.graphs import Adjacency
from remitlens.operators.slicing import SLICE, split_into_slices
from tests.builders import make_df, get_executed_plan, collect_sorted

VALUE_RANKING = selection.RankingSpec(["kind"], "value", ["id"])
GROUP_SIZES = {"a": 1, "b": 7, "c": 99, "d": 100, "e": 101, None: 250, "tied": 600}


@pytest.fixture(scope="module", params=["spark", "cramped"])
def rows(request):
    rng = random.Random(3)
    kinds = [kind for kind, size in GROUP_SIZES.items() for _ in range(size)]
    rng.shuffle(kinds)
    values = [None, -(10**15), -3, 0, 1, 2, 1000, 1001, 10**17, 10**17 + 1]
    records = [
        (n, kind, 5 if kind == "tied" else rng.choice(values))
        for n, kind in enumerate(kinds)
    ]
    schema = {"id": "bigint", "kind": "string", "value": "bigint"}
    return make_df(request.getfixturevalue(request.param), schema, records)


def reference_window():
    return Window.partitionBy("kind").orderBy(desc("value"), "id")


@pytest.mark.parametrize("tiles", [1, 7, 100])
def test_with_ntile_matches_native_ntile(rows, tiles):
    tiled_df = ranking.with_ntile(rows, ["kind"], VALUE_RANKING.order, tiles, "tile")
    assert collect_sorted(tiled_df) == collect_sorted(
        rows.withColumn("tile", ntile(tiles).over(reference_window()))
    )


@pytest.mark.parametrize("limit", [3, 1100])
def test_top_n_numbers_rows_in_sort_order(rows, limit):
    top_df = ranking.top_n_per_group(rows, [], ["id"], limit, "place")
    assert collect_sorted(top_df, "id", "place") == [(n, n + 1) for n in range(limit)]


def test_top_percentile_rounds_size_up_and_breaks_ties_by_lowest_key(rows):
    top_rows = collect_sorted(
        selection.select_top_tile(rows, VALUE_RANKING, 100),
        "kind",
        "rank",
        "id",
        "group_size",
    )
    tile_sizes = {"a": 1, "b": 1, "c": 1, "d": 1, "e": 2, None: 3, "tied": 6}
    ranked_rows = collect_sorted(
        rows.select("kind", row_number().over(reference_window()), "id")
    )
    assert top_rows == [
        (*row, GROUP_SIZES[row[0]])
        for row in ranked_rows
        if row[1] <= tile_sizes[row[0]]
    ]


def test_sum_by_band_matches_sum_by_ntile(rows):
    totals_df = selection.sum_by_band(
        rows,
        VALUE_RANKING,
        partial(ranking.tile_of, tiles=3),
        {"ids": col("id")},
        ["kind"],
    )
    tiled_df = rows.withColumn("tile", ntile(3).over(reference_window()))
    assert collect_sorted(totals_df) == collect_sorted(
        tiled_df.groupBy("kind", "tile").sum("id")
    )


def test_running_aggregates_match_native_window_frames(rows):
    value = col("value") % 1000
    window = Window.partitionBy("kind").orderBy("id")
    actual_df = running.with_running_aggregates(
        rows,
        ["kind"],
        ["id"],
        total=running.running_sum(value),
        highest=running.running_max(value),
        previous=running.running_max_exclusive(col("id")),
        lowest_ahead=running.reverse_running_min(value),
    )
    expected_df = rows.select(
        "*",
        coalesce(F.sum(value).over(window), lit(0)),
        F.max(value).over(window),
        lag("id").over(window),
        F.min(value).over(
            window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        ),
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)


@pytest.mark.parametrize(
    ("strictly_earlier", "at_five"), [(False, "revised"), (True, "early")]
)
def test_as_of_join_selects_latest_match_with_highest_tiebreaker(
    cramped, strictly_earlier, at_five
):
    key_schema = {"kind": "string", "time": "bigint"}
    left_df = make_df(cramped, key_schema, [("a", 0), ("a", 5), ("a", 99), ("b", 99)])
    quotes = [("a", 1, 9, "early"), ("a", 5, 2, "revised"), ("a", 5, 1, "first")]
    right_df = make_df(
        cramped, {**key_schema, "id": "bigint", "note": "string"}, quotes
    )
    joined_df = running.as_of_join(
        left_df, right_df, ["kind"], "time", "id", strictly_earlier
    )
    assert [row[2] for row in collect_sorted(joined_df, *key_schema, "match.note")] == [
        None,
        at_five,
        "revised",
        None,
    ]


def test_skewed_group_is_split_into_balanced_slices(spark):
    kind = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    slices = split_into_slices(
        spark.range(300_000).withColumn("kind", kind), ["kind"], ["id"]
    )
    sizes = dict(slices.rows.groupBy(SLICE).count().collect())
    assert len(sizes) >= 16
    assert max(sizes.values()) < 2.5 * 300_000 / len(sizes)
    assert slices.totals(count("*")).count() <= 2 * len(sizes)


def test_hub_sends_one_message_per_edge_across_multiple_partitions(cramped):
    edges_df = cramped.range(400).select(
        (col("id") % 2 * col("id")).alias("src"), col("id").alias("dst")
    )
    with Adjacency(edges_df) as adjacency:
        messages_df = adjacency.send(cramped.range(1).toDF("vertex"))
        messages = collect_sorted(messages_df.select("vertex", spark_partition_id()))
    assert [vertex for vertex, _ in messages] == list(range(0, 400, 2))
    assert len({partition_id for _, partition_id in messages}) > 1


@pytest.mark.parametrize("limit", ["BROADCAST_MAX_ROWS", "BROADCAST_MAX_BYTES"])
def test_lookup_is_broadcast_only_within_size_limits(cramped, monkeypatch, limit):
    def get_join_plan():
        return get_executed_plan(
            cramped.range(1000).join(joins.materialize_lookup(cramped.range(100)), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan()
    monkeypatch.setattr(joins, limit, 99)
    assert "Broadcast" not in get_join_plan()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_too_large_to_broadcast_uses_skew_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.shuffle.partitions", 64)
    join_key = when(col("id") % 3 != 0, col("id") % 5000).alias("key")
    df = session.range(90_000, numPartitions=8).select(
        join_key, xxhash64("id").alias("load")
    )
    joined_df = joins.join_null_safe(
        df, joins.materialize_lookup(df.groupBy("key").count()), ["key"], how
    )
    totals_df = joined_df.agg(count("count"), F.max("load"))
    assert totals_df.collect()[0][0] == 90_000
    assert "skew=true" in get_executed_plan(totals_df)


def test_select_top_tile_rejects_zero_tiles(rows):
    with pytest.raises(ValueError, match="at least 1"):
        selection.select_top_tile(rows, VALUE_RANKING, 0)
