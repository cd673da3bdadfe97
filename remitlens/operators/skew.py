"""Data skew handling for keys with too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, xxhash64

from remitlens.functions.arithmetic import ceil_divide
from remitlens.operators.frames import sum_columns, union_all
from remitlens.operators.joins import broadcast_if_small
from remitlens.sources import scratch

ROWS_PER_TASK_SETTING = "spark.remitlens.rowsPerTask"
_ROWS_PER_TASK_DEFAULT = "1000000"
_SAMPLES_PER_TASK = 200


def task_limit(spark: SparkSession, total_rows: int) -> int:
    """Return the maximum number of rows a task should process for a single key.

    The limit is half of `total_rows` per core, clamped between 1% and 100% of the configured value.
    Below that minimum, splitting costs more than it saves.
    """
    max_rows = int(spark.conf.get(ROWS_PER_TASK_SETTING, _ROWS_PER_TASK_DEFAULT))
    half_rows_per_core = total_rows // (2 * spark.sparkContext.defaultParallelism)
    return min(max_rows, max(half_rows_per_core, max_rows // 100, 1))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], total_rows: int
) -> DataFrame | None:
    """Return a lookup of keys over the task limit and the `shards` they need, or None if empty."""
    limit = task_limit(df.sparkSession, total_rows)
    if total_rows <= limit:
        return None
    shard_counts = df.groupBy(*keys).agg(ceil_divide(count("*"), limit).alias("shards"))
    hot_keys = scratch.save(shard_counts.filter(col("shards") > 1))
    return broadcast_if_small(hot_keys) if hot_keys.row_count else None


def sum_per_key(
    df: DataFrame, keys: Sequence[str], sum_cols: Sequence[str], total_rows: int
) -> DataFrame:
    """Sum `sum_cols` by high-cardinality (nearly unique) keys while bounding task size.

    A plain aggregation would hold all keys of a file split or shuffle partition in memory. Here the
    task count scales with `total_rows`, and only hot keys are pre-aggregated before the shuffle.
    Hot keys are detected by sampling, but the sums are exact regardless of the sample. `df` is
    scanned up to three times.
    """
    limit = task_limit(df.sparkSession, total_rows)
    subsets = [df]
    if total_rows > limit:
        key_hash = xxhash64(*keys)
        fraction = min(1.0, _SAMPLES_PER_TASK / limit)
        sample_counts = (
            df.sample(fraction, seed=0).groupBy(key_hash.alias("hash")).count()
        )
        # This collects at most about two hashes per task.
        hot_hashes = [
            row.hash
            for row in sample_counts.filter(
                col("count") > fraction * limit / 2
            ).collect()
        ]
        subsets = [
            df.filter(~key_hash.isin(hot_hashes)).repartition(
                total_rows // limit + 1, *keys
            )
        ]
        if hot_hashes:
            subsets.append(df.filter(key_hash.isin(hot_hashes)))
    return union_all(
        *(subset.groupBy(*keys).agg(*sum_columns(*sum_cols)) for subset in subsets)
    )
