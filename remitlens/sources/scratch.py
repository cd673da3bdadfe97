"""Intermediate results, kept as Parquet in the shared folder named by `spark.checkpoint.dir`.

A written result outlives any executor, cuts the lineage, and can be read again column by column.
Each lies in a new folder of its own, which is removed when its scope or the application ends.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from remitlens.sources.filesystem import TemporaryFolder

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "folders", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="remitlens-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty scratch folder accessible to all executors."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark), "remitlens")
    if (folders := _scoped_folders.get()) is not None:
        folders.append(folder)
    return folder


@contextmanager
def scope() -> Iterator[list[TemporaryFolder]]:
    """Track the scratch folders created inside the block and delete them on exit."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield folders
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


@dataclass(frozen=True)
class Saved:
    """A materialized DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    row_count: int
    figures: dict[str, Any]
    folder: TemporaryFolder

    def replace(self, df: DataFrame, **metrics: Column) -> "Saved":
        """Save the next iteration's result, then delete this one's files."""
        next_result = save(df, **metrics)
        self.folder.remove()
        return next_result


def save(df: DataFrame, **metrics: Column) -> Saved:
    """Write `df` to scratch storage, computing the aggregate `metrics` in the same pass."""
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    path = f"{folder}/rows"
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    df.observe(observation, count("*").alias("_rows"), *metric_cols).write.parquet(path)
    observed_metrics = observation.get
    saved_df = spark.read.schema(df.schema).parquet(path)
    return Saved(saved_df, observed_metrics.pop("_rows"), observed_metrics, folder)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` so that a plan can reuse it without recomputation."""
    return save(df).rows


def materialize_partitioned(
    df: DataFrame, partition_col: str, *sort_cols: str
) -> DataFrame:
    """Materialize `df` without a shuffle, as one sorted file per task and partition value.

    Filters on `partition_col` benefit from partition pruning.
    """
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    writer = df.sortWithinPartitions(partition_col, *sort_cols).write.partitionBy(
        partition_col
    )
    writer.option("maxRecordsPerFile", 0).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
