"""Exact ranks and NTILE buckets within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, row_number, when

from remitlens.functions.arithmetic import ceil_divide, coalesce_zero, integer_divide
from remitlens.operators.slicing import Order, Slices, split_into_slices

RANK = "rank"
GROUP_SIZE = "group_size"

_SLICE_ROWS = "_slice_rows"
_ROWS_BEFORE = "_rows_before"
_GROUP_ROWS = "_group_rows"


def _validate_tile_count(tiles: int) -> None:
    if tiles < 1:
        raise ValueError(f"tiles must be at least 1, not {tiles}")


def top_tile_size(size: Column, tiles: int) -> Column:
    """Return the first tile's row count for a group of `size` rows; at least 1 if non-empty."""
    _validate_tile_count(tiles)
    return ceil_divide(size, tiles)


def tile_of(rank: Column, size: Column, tiles: int) -> Column:
    """Compute SQL NTILE from a rank. The first `size % tiles` tiles each hold one extra row."""
    _validate_tile_count(tiles)
    base_tile_size = integer_divide(size, tiles)
    num_large_tiles = size % tiles
    in_large_tile = rank <= num_large_tiles * (base_tile_size + 1)
    tile = when(in_large_tile, ceil_divide(rank, base_tile_size + 1))
    return tile.otherwise(ceil_divide(rank - num_large_tiles, base_tile_size)).cast(
        "int"
    )


def with_rank(
    df: DataFrame, group_by: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add `output_col` with the consecutive, 1-based row number within each group."""
    slices = split_into_slices(df, group_by, order_by)
    numbered = slices.rows.withColumn(output_col, row_number().over(slices.within()))
    with_offsets = slices.attach(numbered, _compute_slice_offsets(slices))
    return with_offsets.select(
        *df.columns, (coalesce_zero(_ROWS_BEFORE) + col(output_col)).alias(output_col)
    )


def with_ntile(
    df: DataFrame, group_by: Sequence[str], order_by: Order, tiles: int, output_col: str
) -> DataFrame:
    """Add `output_col` with the value of NTILE(tiles) over each group."""
    slices = split_into_slices(df, group_by, order_by)
    slice_window = slices.within()
    numbered = slices.rows.withColumns(
        {
            RANK: row_number().over(slice_window),
            GROUP_SIZE: count("*").over(_unbounded_frame(slice_window)),
        }
    )
    ranked = slices.attach(numbered, _compute_slice_offsets(slices)).withColumns(
        {
            RANK: coalesce_zero(_ROWS_BEFORE) + col(RANK),
            GROUP_SIZE: coalesce(_GROUP_ROWS, GROUP_SIZE),
        }
    )
    return ranked.select(
        *df.columns, tile_of(col(RANK), col(GROUP_SIZE), tiles).alias(output_col)
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, limit: int, output_col: str
) -> DataFrame:
    """Return the first `limit` rows of each group, with their rank in `output_col`.

    Spark applies a small limit in every task before the shuffle. For a larger limit, slices that
    start beyond it are filtered out before ranking.
    """
    pushdown_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit <= pushdown_threshold:
        rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
        top_rows = df.withColumn(output_col, rank).filter(col(output_col) <= limit)
        return top_rows.withColumn(output_col, col(output_col).cast("bigint"))
    slices = split_into_slices(df, group_by, order_by)
    candidates = slices.attach(slices.rows, _compute_slice_offsets(slices)).filter(
        coalesce_zero(_ROWS_BEFORE) < limit
    )
    rank = coalesce_zero(_ROWS_BEFORE) + row_number().over(slices.within())
    return candidates.select(*df.columns, rank.alias(output_col)).filter(
        col(output_col) <= limit
    )


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _compute_slice_offsets(slices: Slices) -> DataFrame:
    """Compute the starting row offset and total group size for each slice of a split group."""
    cumulative_rows = F.sum(_SLICE_ROWS).over(slices.across())
    return slices.totals(count("*").alias(_SLICE_ROWS)).withColumns(
        {
            _ROWS_BEFORE: cumulative_rows - col(_SLICE_ROWS),
            _GROUP_ROWS: F.sum(_SLICE_ROWS).over(_unbounded_frame(slices.across())),
        }
    )
