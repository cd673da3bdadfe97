"""Versioned Parquet tables. A piece is the directory holding one write's data for one partition."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit

from remitlens.operators.frames import conform_to_schema, empty_frame
from remitlens.schema import Schema, to_ddl
from remitlens.sources.filesystem import literal_path
from remitlens.sources.scratch import materialize
from remitlens.sources.versions import WRITE_ID, VersionedFolder

# The directory name Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ParquetTable:
    """A table that commits each change atomically, together with its properties.

    Subclasses define `schema`, and may set a partition column and a sort order.
    """

    schema: Schema
    partition_column: str | None = None
    partition_type = "date"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)

    def complete(self, df: DataFrame) -> DataFrame:
        """Add any schema columns that writers may omit."""
        return df

    def partition_value(self) -> Column:
        """Return the partition expression. Override for a derived partition column."""
        return col(self.partition_column)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Distribute rows across files. The default rebalances, splitting large partitions."""
        return (
            df.hint("rebalance", self.partition_column) if self.partition_column else df
        )

    @property
    def exists(self) -> bool:
        return self.folder.version > 0

    @property
    def properties(self) -> dict[str, Any]:
        return self.folder.properties

    def pieces(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the live pieces, oldest first, optionally limited to `partitions`."""
        live = self.folder.live
        return [
            piece
            for piece in live
            if partitions is None or partition_of(piece) in partitions
        ]

    def partitions(self) -> set[str]:
        """Return the stored partition values as strings."""
        return set(map(partition_of, self.pieces()))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in `df`."""
        value = coalesce(self.partition_value().cast("string"), lit(NULL_PARTITION))
        return set(df.agg(collect_set(value)).first()[0])

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only `partitions`. Files in other partitions are never listed."""
        return self.scan(self.pieces(partitions))

    def scan(self, pieces: Sequence[str]) -> DataFrame:
        """Read the given pieces as written, whether or not they are in the current version."""
        if not pieces:
            return empty_frame(self.spark, self.schema)
        read_schema = {**self.schema, WRITE_ID: "string"}
        if self.partition_column:
            read_schema[self.partition_column] = self.partition_type
        reader = self.spark.read.schema(to_ddl(read_schema)).option(
            "basePath", str(self.folder.root)
        )
        return reader.parquet(*self._paths(pieces)).select(*self.schema)

    def _paths(self, pieces: Iterable[str]) -> list[str]:
        root = str(self.folder.root)
        return [literal_path(f"{root}/{piece}") for piece in pieces]

    def _write(self, df: DataFrame) -> list[str]:
        df = conform_to_schema(self.complete(df), self.schema)
        if self.partition_column:
            df = df.withColumn(self.partition_column, self.partition_value())
        return self._write_arranged(self.arrange(df))

    def _write_arranged(self, df: DataFrame) -> list[str]:
        subfolder = self.folder.new_subfolder()
        target = self.folder.root / subfolder
        if not self.partition_column:
            df.write.parquet(str(target))
            return [subfolder]
        df.write.partitionBy(self.partition_column).parquet(str(target))
        return [f"{subfolder}/{name}" for name in target.names() if "=" in name]


class StoredTable(ParquetTable):
    """A table that supports appends and overwrites."""

    def append(self, df: DataFrame, **properties: Any) -> None:
        """Append `df` to the table."""
        self._commit([*self.pieces(), *self._write(df)], properties)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        **properties: Any,
    ) -> None:
        """Overwrite the whole table, or only `partitions`, with `df`."""
        retained = (
            []
            if partitions is None
            else self.pieces(self.partitions() - set(partitions))
        )
        self._commit([*retained, *self._write(df)], properties)

    def compact(self) -> None:
        """Rewrite partitions that are fragmented across multiple pieces."""
        grouped = group_by_partition(self.pieces())
        if fragmented := {
            partition for partition, pieces in grouped.items() if len(pieces) > 1
        }:
            self.replace(self.read(fragmented), fragmented)

    def _commit(self, pieces: list[str], properties: dict[str, Any]) -> None:
        self.folder.commit(pieces, **properties)


class AdditiveTable(StoredTable):
    """A merge-on-read aggregate that appends deltas, so write cost scales with delta size.

    Reads merge each partition's pieces. Above `max_pieces`, the newest pieces are compacted. An
    older piece is included only once the newer ones total at least its size, so each row is
    rewritten a logarithmic number of times.
    """

    max_pieces = 8

    def combine(self, df: DataFrame) -> DataFrame:
        """Merge partial aggregates. Implementations must be associative and commutative."""
        raise NotImplementedError

    def read(
        self, partitions: Collection[str] | None = None, reused: bool = False
    ) -> DataFrame:
        """Read the merged rows. Set `reused` to materialize the merge so it runs only once."""
        compacted, fragmented = [], []
        for pieces in group_by_partition(self.pieces(partitions)).values():
            (fragmented if len(pieces) > 1 else compacted).extend(pieces)
        compacted_df = self.scan(compacted)
        if not fragmented:
            return compacted_df
        merged_df = self._combined(fragmented)
        return compacted_df.union(materialize(merged_df) if reused else merged_df)

    def add(self, delta_df: DataFrame, **properties: Any) -> None:
        """Append partial aggregates and compact if needed, in a single commit."""
        pieces = [*self.pieces(), *self._write(self.combine(delta_df))]
        to_merge = {
            piece
            for group in group_by_partition(pieces).values()
            for piece in self._due(group)
        }
        merged = self._write(self._combined(sorted(to_merge))) if to_merge else []
        self._commit(
            [*(piece for piece in pieces if piece not in to_merge), *merged], properties
        )

    def _combined(self, pieces: Sequence[str]) -> DataFrame:
        return conform_to_schema(self.combine(self.scan(pieces)), self.schema)

    def _due(self, pieces: list[str]) -> list[str]:
        """Select the pieces of one partition that are due for compaction."""
        if len(pieces) <= self.max_pieces:
            return []
        sizes = [(self.folder.root / piece).size() for piece in pieces]
        start_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return pieces[next(start_indices, -2) :]


def partition_of(piece: str) -> str:
    """Parse the partition value, if any, from e.g. `write_id=v1-ab/transaction_date=2022-09-01`."""
    return piece.partition("/")[2].rpartition("=")[2]


def group_by_partition(pieces: Iterable[str]) -> dict[str, list[str]]:
    """Group pieces by partition value, preserving their order."""
    grouped = defaultdict(list)
    for piece in pieces:
        grouped[partition_of(piece)].append(piece)
    return grouped


def range_partition_and_sort(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Range-partition and sort by `sort_cols` to enable data skipping via Parquet statistics."""
    return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
