"""Running aggregates and as-of joins within groups of any size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, least, struct

from remitlens.functions.arithmetic import coalesce_zero
from remitlens.operators.slicing import Order, split_into_slices


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of `value`, with a function to combine two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    reverse: bool = False
    include_current: bool = True


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum through the current row, or 0 if there are no non-null values."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce_zero(left) + coalesce_zero(right)
    )


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum that includes the current row."""
    return RunningAggregate(value, F.max, greatest)


def running_max_exclusive(value: Column) -> RunningAggregate:
    """Define a running maximum that excludes the current row. On the sort key, this is a lag."""
    return RunningAggregate(value, F.max, greatest, include_current=False)


def reverse_running_min(value: Column) -> RunningAggregate:
    """Define a running minimum from the current row to the end of the group."""
    return RunningAggregate(value, F.min, least, reverse=True)


def with_running_aggregates(
    df: DataFrame, group: Sequence[str], order: Order, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over each group, shuffling the rows only once."""
    slices = split_into_slices(df, group, order)
    local_exprs = {}
    total_exprs = []
    carry_exprs = {}
    combined_exprs = []
    for name, spec in aggregates.items():
        carry_col = f"_carried_{name}"
        frame_end = Window.currentRow if spec.include_current else -1
        local_window = slices.within(spec.reverse).rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        carry_window = slices.across(spec.reverse).rowsBetween(
            Window.unboundedPreceding, -1
        )
        local_exprs[name] = spec.aggregate(spec.value).over(local_window)
        total_exprs.append(spec.aggregate(spec.value).alias(carry_col))
        carry_exprs[carry_col] = spec.aggregate(col(carry_col)).over(carry_window)
        combined_exprs.append(spec.combine(col(carry_col), col(name)).alias(name))
    carry_df = slices.totals(*total_exprs).withColumns(carry_exprs)
    return slices.attach(slices.rows.withColumns(local_exprs), carry_df).select(
        *df.columns, *combined_exprs
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    strictly_earlier: bool = False,
) -> DataFrame:
    """Add `match` to each left row: the latest right row with the same keys as of its time, or null.

    Both sides must have `join_keys` and a non-null `time_col`. Among right rows with the same time,
    the highest `tiebreak_col` is selected; if left rows have this column, it also helps distribute
    them. The sides are unioned into a single timeline to avoid generating row pairs.
    """
    payload_cols = [
        name
        for name in right.columns
        if name not in (*join_keys, time_col, tiebreak_col)
    ]
    candidates = right.select(
        *join_keys,
        time_col,
        tiebreak_col,
        struct(time_col, tiebreak_col, *payload_cols).alias("_candidate"),
    )
    timeline = left.unionByName(candidates, allowMissingColumns=True)
    is_right = isnotnull("_candidate")
    order = [time_col, is_right if strictly_earlier else ~is_right, tiebreak_col]
    matched = with_running_aggregates(
        timeline, join_keys, order, match=running_max(col("_candidate"))
    )
    return matched.filter(~is_right).select(*left.columns, "match")
