"""Exact top-quantile selection for groups of any size, in two scans and without sorting most rows.

The first scan counts rows per group and bucket (a narrow range of the measure). This small
histogram gives each bucket's rank range. The second scan ranks only the relevant buckets, such as
the one containing the top 1% boundary. If ties make such a bucket too large, it is ranked in slices.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    log1p,
    row_number,
    signum,
    struct,
    when,
)

from remitlens.functions.arithmetic import coalesce_zero
from remitlens.operators.frames import named, sum_columns
from remitlens.operators.joins import (
    materialize_lookup,
    broadcast_if_small,
    join_null_safe,
)
from remitlens.operators.ranking import GROUP_SIZE, RANK, top_tile_size, with_rank
from remitlens.operators.skew import task_limit
from remitlens.operators.slicing import Order, hashed_window
from remitlens.sources import scratch

_BUCKET = "_level"
_FIRST_RANK = "_first_rank"
_LAST_RANK = "_last_rank"
_IS_RANKED = "_is_ranked"

# Buckets are under 1% wide on a log scale, so a group has a few thousand at most.
_BUCKETS_PER_LOG_UNIT = 128


@dataclass(frozen=True)
class RankingSpec:
    """A per-`group` ranking by `measure` descending, nulls last, with unique `key` as tiebreaker."""

    group: Sequence[str]
    measure: str
    key: Sequence[str]

    @property
    def order(self) -> Order:
        """Ascending sort keys. A double resolves most comparisons faster than a wide decimal."""
        approx_key = coalesce(-col(self.measure).cast("double"), lit(math.inf))
        return [approx_key, -col(self.measure), *self.key]

    @property
    def level(self) -> Column:
        """The integer histogram bucket, which is non-decreasing in sort order."""
        value = col(self.measure).cast("double")
        bucket = floor(-signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
        return coalesce(bucket, lit(2**62))


def select_top_tile(rows: DataFrame, ranking: RankingSpec, tiles: int) -> DataFrame:
    """Return the rows in each group's top tile, with their `rank` and `group_size`."""
    boundary_rank = top_tile_size(col(GROUP_SIZE), tiles)
    _, ranked = _rank_selected_buckets(rows, ranking, col(_FIRST_RANK) <= boundary_rank)
    return ranked.filter(col(RANK) <= boundary_rank)


def select_top_tile_boundary(
    rows: DataFrame, ranking: RankingSpec, tiles: int
) -> DataFrame:
    """Return the last row of each group's top tile."""
    boundary_rank = top_tile_size(col(GROUP_SIZE), tiles)
    contains_boundary = boundary_rank.between(col(_FIRST_RANK), col(_LAST_RANK))
    _, ranked = _rank_selected_buckets(rows, ranking, contains_boundary)
    return ranked.filter(col(RANK) == boundary_rank)


def with_top_tile_flag(
    rows: DataFrame, ranking: RankingSpec, tiles: int, flag_col: str
) -> DataFrame:
    """Add `flag_col`, marking rows in their group's top tile by comparison with the boundary row."""
    sort_key = struct(*ranking.order)
    boundaries = select_top_tile_boundary(rows, ranking, tiles).select(
        *ranking.group, sort_key.alias("_edge")
    )
    joined = join_null_safe(rows, materialize_lookup(boundaries), ranking.group)
    return joined.select(*rows.columns, (sort_key <= col("_edge")).alias(flag_col))


def sum_by_band(
    rows: DataFrame,
    ranking: RankingSpec,
    band: Callable[[Column, Column], Column],
    figures: Mapping[str, Column],
    per: Sequence[str] = (),
) -> DataFrame:
    """Sum `figures` by `band(rank, group size)`, rolling groups up to the columns in `per`.

    A band is a contiguous range of ranks, such as a tile. A bucket that falls within one band is
    summed in the histogram, so its rows are never shuffled.
    """
    first_rank = col(_FIRST_RANK)
    last_rank = col(_LAST_RANK)
    group_size = col(GROUP_SIZE)
    spans_bands = ~band(first_rank, group_size).eqNullSafe(band(last_rank, group_size))
    projected = rows.select(
        *ranking.group, ranking.measure, *ranking.key, *named(figures)
    )
    unranked_buckets, ranked = _rank_selected_buckets(
        projected, ranking, spans_bands, list(figures)
    )
    columns = [*per, RANK, GROUP_SIZE, *figures]
    bucket_totals = unranked_buckets.withColumn(RANK, first_rank).select(*columns)
    return (
        bucket_totals.unionByName(ranked.select(*columns))
        .groupBy(*per, band(col(RANK), group_size).alias("band"))
        .agg(*sum_columns(*figures))
    )


def _rank_selected_buckets(
    rows: DataFrame,
    ranking: RankingSpec,
    bucket_filter: Column,
    sum_cols: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return the histogram of buckets failing `bucket_filter` and ranked rows of those passing it."""
    bucket_keys = [*ranking.group, _BUCKET]
    bucketed = rows.withColumn(_BUCKET, ranking.level)
    group_window = Window.partitionBy(*ranking.group)
    bucket_size = col("_members")
    last_rank = F.sum(bucket_size).over(group_window.orderBy(_BUCKET))
    rank_exprs = {
        _FIRST_RANK: last_rank - bucket_size + 1,
        _LAST_RANK: last_rank,
        GROUP_SIZE: F.sum(bucket_size).over(group_window),
    }
    histogram = scratch.save(
        bucketed.groupBy(*bucket_keys)
        .agg(count("*").alias("_members"), *sum_columns(*sum_cols))
        .withColumns(rank_exprs)
        .withColumn(_IS_RANKED, bucket_filter),
        largest=coalesce_zero(F.max(when(col(_IS_RANKED), bucket_size))),
        total=coalesce_zero(F.sum(bucket_size)),
    )

    selected_buckets = (
        broadcast_if_small(histogram)
        .filter(_IS_RANKED)
        .select(*bucket_keys, _FIRST_RANK, GROUP_SIZE)
    )
    selected_rows = join_null_safe(bucketed, selected_buckets, bucket_keys)
    if histogram.figures["largest"] <= task_limit(
        rows.sparkSession, histogram.figures["total"]
    ):
        bucket_window = hashed_window(*bucket_keys).orderBy(*ranking.order)
        numbered = selected_rows.withColumn(RANK, row_number().over(bucket_window))
    else:
        numbered = with_rank(
            scratch.materialize(selected_rows), bucket_keys, ranking.order, RANK
        )
    rank = (col(_FIRST_RANK) + col(RANK) - 1).alias(RANK)
    ranked = numbered.select(*rows.columns, rank, GROUP_SIZE)
    return histogram.rows.filter(~col(_IS_RANKED)), ranked
