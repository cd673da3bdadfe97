"""Range-partition ordered groups into slices to parallelize windows over very large groups.

Spark evaluates each window partition in one task, and one currency, day or account can make up a
third of a table. Sampled range bounds assign each row a slice number that is non-decreasing in its
group's sort order. An operator evaluates its window within each slice, then adjusts the result
using a small table of per-slice totals.

Sampling only affects how balanced the slices are: results are exact for any bounds. The bounds are
literals in the query plan, so a retried task assigns the same slice numbers.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    from_json,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from remitlens.operators.joins import join_null_safe
from remitlens.operators.skew import task_limit

# Sort keys, each ascending with nulls first. Rows that tie on all of them share a slice, so the
# last key should be unique.
Order = Sequence[Column | str]

SLICE = "_slice"
_KEY = "_sort_key"
_GROUP_HASH = "_group_hash"

_SAMPLES_PER_SLICE = 20
# Limits the sample size and the number of range bounds and per-slice totals.
MAX_SLICES_SETTING = "spark.remitlens.maxSlices"


def hashed_window(*partition_cols: str) -> WindowSpec:
    """Build a window with a leading hash key, so its sort mostly compares numbers, not strings."""
    return Window.partitionBy(xxhash64(*partition_cols), *partition_cols)


@dataclass(frozen=True)
class Slices:
    """Rows with a slice number, and the windows that operators build on them."""

    rows: DataFrame
    group: Sequence[str]
    order: Sequence[Column]
    is_cut: Column

    def within(self, reverse: bool = False) -> WindowSpec:
        """Return an ordered window partitioned by slice and group."""
        order = [key.desc() for key in self.order] if reverse else self.order
        return hashed_window(SLICE, *self.group).orderBy(*order)

    def across(self, reverse: bool = False) -> WindowSpec:
        """Return a window over `totals`, partitioned by group and ordered by slice."""
        return Window.partitionBy(*self.group).orderBy(
            desc(SLICE) if reverse else SLICE
        )

    def totals(self, *aggregates: Column) -> DataFrame:
        """Aggregate each slice of groups containing a range bound; others need no adjustment."""
        return (
            self.rows.filter(self.is_cut).groupBy(SLICE, *self.group).agg(*aggregates)
        )

    def attach(self, df: DataFrame, totals: DataFrame) -> DataFrame:
        """Left-join `totals` to `df`, yielding nulls for groups without a range bound.

        There are at most two totals per range bound, regardless of the number of rows and groups.
        """
        return join_null_safe(df, broadcast(totals), [SLICE, *self.group], "left")


def split_into_slices(df: DataFrame, group: Sequence[str], order: Order) -> Slices:
    """Assign a slice number to each row. If `group` is empty, all rows form a single group.

    This eagerly counts and samples `df`, and operators scan it twice more, so anything more
    expensive than a scan should be materialized first.
    """
    order = [col(key) if isinstance(key, str) else key for key in order]
    group_hash = xxhash64(*group) if group else lit(0)
    sort_keys = (key.alias(f"key_{index}") for index, key in enumerate(order))
    keyed = df.withColumn(_GROUP_HASH, group_hash).withColumns(
        {_KEY: struct(_GROUP_HASH, *sort_keys), SLICE: lit(0)}
    )
    bounds = _sample_range_bounds(keyed.select(_KEY))

    # Binary search with one projection per tree level, to stay within whole-stage code generation.
    level_type = ArrayType(keyed.schema[_KEY].dataType)
    for level in _build_search_tree_levels(bounds):
        bound = get(from_json(lit(f"[{','.join(level)}]"), level_type), SLICE)
        branch_bit = when(col(_KEY) >= bound, 1).otherwise(0)
        keyed = keyed.withColumn(SLICE, col(SLICE) * 2 + branch_bit)

    split_group_hashes = {
        str(json.loads(bound_json)[_GROUP_HASH]) for bound_json in bounds
    }
    is_split = expr(
        f"{_GROUP_HASH} IN ({', '.join(sorted(split_group_hashes)) or 'NULL'})"
    )
    return Slices(keyed.drop(_KEY), group, order, is_split)


def _sample_range_bounds(keys_df: DataFrame) -> list[str]:
    """Return 2 ** depth - 1 sorted, evenly spaced sort keys as JSON, or none for a small input."""
    row_count = keys_df.count()
    required_tasks = row_count / task_limit(keys_df.sparkSession, row_count)
    if required_tasks <= 1:
        return []
    # Slices are hash-partitioned and may collide, so size each at about half the task limit.
    max_slices = int(keys_df.sparkSession.conf.get(MAX_SLICES_SETTING, "65536"))
    slice_count = 2 ** min(
        round(math.log2(required_tasks)) + 1, max(max_slices.bit_length() - 1, 1)
    )
    fraction = min(1.0, slice_count * _SAMPLES_PER_SLICE / row_count)
    sample = keys_df.sample(fraction, seed=0).agg(
        sort_array(collect_list(_KEY)).alias("keys")
    )
    bounds = transform(
        sequence(lit(1), lit(slice_count - 1)),
        lambda index: to_json(
            get("keys", (index / slice_count * size("keys")).cast("int"))
        ),
    )
    return sample.select(bounds).first()[0]


def _build_search_tree_levels(bounds: list[str]) -> list[list[str]]:
    """Arrange sorted range bounds as the levels of a balanced search tree, root first."""
    levels = []
    while bounds:
        levels.append(bounds[::2])
        bounds = bounds[1::2]
    return levels[::-1]
