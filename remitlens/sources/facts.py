"""The append-only payments fact table, partitioned by date.

Payments are never updated in place. A correction records a retraction in a journal and appends the
updated row. It therefore writes only the affected rows, and downstream tables can refresh
incrementally from the changes since the last version they processed.
"""

import math
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from remitlens.errors import DataCheckError
from remitlens.functions.arithmetic import checksum
from remitlens.functions.times import payment_date
from remitlens.operators.frames import conform_to_schema, empty_frame
from remitlens.operators.joins import BROADCAST_MAX_ROWS
from remitlens.schema import LINE_POSITION_SCHEMA, PAYMENTS_SCHEMA, Schema, to_ddl
from remitlens.sources import catalog
from remitlens.sources.tables import ParquetTable, group_by_partition
from remitlens.sources.versions import version_of

# The source file and line of a payment, if any. Preserved across corrections.
LINEAGE_SCHEMA: Schema = {"file_id": "bigint", **LINE_POSITION_SCHEMA}

_ROW_KEY = ["transaction_id", "stored_in"]
_JOURNAL_PARTITION_PREFIX = "/journal="


class PaymentStore(Protocol):
    """A batch load target with atomic appends: a FactTable or a CatalogTable."""

    def read(self) -> DataFrame: ...

    def append(self, df: DataFrame) -> None: ...

    def highest_id(self) -> int: ...


@dataclass(frozen=True, eq=False)
class Journal:
    """A log committed with the payments it describes. `recorded_in` is the commit version."""

    name: str
    fields: Schema

    @property
    def schema(self) -> Schema:
        return {**self.fields, "recorded_in": "bigint"}


class FactTable(ParquetTable):
    """Payments with their lineage, latest change id and commit version (`stored_in`).

    If `name` is given, the current payments are also exposed as a catalog view. The name is
    persisted in the table properties, so every later commit updates the view.
    """

    schema = {
        **PAYMENTS_SCHEMA,
        **LINEAGE_SCHEMA,
        "change_id": "bigint",
        "stored_in": "bigint",
        "transaction_date": "date",
    }
    partition_column = "transaction_date"
    _retracted = Journal("retracted", schema)

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        super().__init__(spark, path)
        self.name = name or self.properties.get("name")

    @property
    def version(self) -> int:
        return self.folder.version

    @property
    def is_shuffled_on_read(self) -> bool:
        """Whether retractions exceed the broadcast threshold, forcing a shuffle on each read."""
        return self._retracted_rows > BROADCAST_MAX_ROWS

    def highest_id(self) -> int:
        """Return the highest id ever stored, or 0, without a scan. Deleted ids aren't reused."""
        return self.properties.get("highest_id") or 0

    def arrange(self, df: DataFrame) -> DataFrame:
        # Loads are roughly time-ordered, so each task has few dates and no shuffle is needed.
        return df.sortWithinPartitions(self.partition_column, "transaction_id")

    def complete(self, df: DataFrame) -> DataFrame:
        missing_cols = {
            name: lit(None)
            for name in (*LINEAGE_SCHEMA, "change_id")
            if name not in df.columns
        }
        derived_cols = {
            "stored_in": lit(self.version + 1),
            "transaction_date": payment_date(),
        }
        return df.withColumns(missing_cols | derived_cols)

    def pieces(self, partitions: Collection[str] | None = None) -> list[str]:
        return [
            subdir
            for subdir in super().pieces(partitions)
            if _JOURNAL_PARTITION_PREFIX not in subdir
        ]

    def read(
        self, partitions: Collection[str] | None = None, after_version: int = 0
    ) -> DataFrame:
        """Read current payments, optionally only from some partitions or stored after a version."""
        return self._current(self._stored_after(after_version, partitions))

    def records(self, journal: Journal) -> DataFrame:
        """Read all records in a journal."""
        return self._read_journal(journal, self._journal_pieces().get(journal.name))

    def changes_since(self, version: int | None) -> DataFrame | None:
        """Return the payments inserted (`copies` = 1) and retracted (-1) after a version.

        Return None if that history is unavailable, e.g. because compaction has dropped retractions.
        """
        if (
            version is None
            or not self.properties.get("history_from", 0) <= version <= self.version
        ):
            return None
        retracted_df = self.records(self._retracted).filter(
            col("recorded_in") > version
        )
        inserted_df = self._stored_after(version).withColumn("copies", lit(1))
        return inserted_df.unionByName(
            retracted_df.drop("recorded_in").withColumn("copies", lit(-1))
        )

    def append(
        self,
        df: DataFrame | None,
        retracted: DataFrame | None = None,
        records: Mapping[Journal, DataFrame] | None = None,
        check: Callable[[DataFrame], object] | None = None,
        **properties: Any,
    ) -> None:
        """Append `df`, retract rows returned by `read` and write journal records in one commit.

        `check` receives the new rows as written and can abort the commit by raising.
        """
        written_dirs = []
        if df is not None:
            observation = Observation()
            written_dirs += self._write(
                df.observe(observation, F.max("transaction_id").alias("id"))
            )
            max_ids = {observation.get["id"], self.properties.get("highest_id")} - {
                None
            }
            properties["highest_id"] = max(max_ids, default=None)
            if check:
                check(self.scan(written_dirs))
        if retracted is not None:
            retraction_dirs = self._record(self._retracted, retracted)
            retracted_count = self._read_journal(
                self._retracted, retraction_dirs
            ).count()
            properties["retracted_rows"] = self._retracted_rows + retracted_count
            written_dirs += retraction_dirs
        for journal, records_df in (records or {}).items():
            written_dirs += self._record(journal, records_df)
        self._commit([*self.folder.live, *written_dirs], properties)

    def compact(self, target_file_bytes: int) -> None:
        """Merge files smaller than half of `target_file_bytes` and purge retracted rows.

        Nothing is committed unless the rewritten payments match the checksum of the originals.
        """
        journal_dirs = self._journal_pieces()
        retraction_dirs = journal_dirs.pop(self._retracted.name, [])
        stale_partitions = (
            self.partitions_of(self.records(self._retracted))
            if retraction_dirs
            else set()
        )
        dirs_to_compact = [
            subdir
            for partition, subdirs in group_by_partition(self.pieces()).items()
            for subdir in (
                subdirs
                if partition in stale_partitions
                else self._fragmented(subdirs, target_file_bytes)
            )
        ]
        written_dirs = (
            self._rewrite(dirs_to_compact, target_file_bytes) if dirs_to_compact else []
        )
        for name, subdirs in journal_dirs.items():
            if len(subdirs) > 1:
                dirs_to_compact += subdirs
                written_dirs += self._write_journal(
                    name, self.spark.read.parquet(*self._paths(subdirs))
                )
        if obsolete_dirs := {*dirs_to_compact, *retraction_dirs}:
            last_dropped_version = max(map(version_of, retraction_dirs), default=0)
            history_from = max(
                last_dropped_version, self.properties.get("history_from", 0)
            )
            retained_dirs = [
                subdir for subdir in self.folder.live if subdir not in obsolete_dirs
            ]
            self._commit(
                [*retained_dirs, *written_dirs],
                {"retracted_rows": 0, "history_from": history_from},
            )

    def rows_on_disk(self) -> DataFrame:
        """Read the payment rows from all data files on disk, whether current or not."""
        partition_prefix = f"/{self.partition_column}="
        return self.scan(
            [subdir for subdir in self.folder.on_disk() if partition_prefix in subdir]
        )

    def update_catalog(self) -> None:
        """Point the table's catalog view, if it has one, at the current version."""
        if not self.name:
            return
        if self.name != self.properties.get("name"):
            # Committing the name also defines the view.
            self._commit(self.folder.live, {})
            return
        query = catalog.build_empty_query(PAYMENTS_SCHEMA)
        if subdirs := self.pieces():
            query = f"SELECT {', '.join(PAYMENTS_SCHEMA)} FROM {catalog.build_files_relation(self, subdirs)} stored"
            if retraction_dirs := self._journal_pieces().get(self._retracted.name):
                retracted_sql = catalog.build_files_relation(self, retraction_dirs)
                query += f" LEFT ANTI JOIN {retracted_sql} retracted USING ({', '.join(_ROW_KEY)})"
        catalog.create_or_replace_view(self, self.name, query)

    @property
    def _retracted_rows(self) -> int:
        return self.properties.get("retracted_rows", 0)

    def _stored_after(
        self, version: int, partitions: Collection[str] | None = None
    ) -> DataFrame:
        df = self.scan(
            [
                subdir
                for subdir in self.pieces(partitions)
                if version_of(subdir) > version
            ]
        )
        return df.filter(col("stored_in") > version) if version else df

    def _current(self, df: DataFrame) -> DataFrame:
        if not self._retracted_rows:
            return df
        retracted_df = self.records(self._retracted).select(*_ROW_KEY)
        retracted_df = (
            retracted_df if self.is_shuffled_on_read else broadcast(retracted_df)
        )
        return df.join(retracted_df, _ROW_KEY, "left_anti").select(*self.schema)

    def _journal_pieces(self) -> dict[str, list[str]]:
        return group_by_partition(
            subdir for subdir in self.folder.live if _JOURNAL_PARTITION_PREFIX in subdir
        )

    def _read_journal(self, journal: Journal, subdirs: list[str] | None) -> DataFrame:
        if not subdirs:
            return empty_frame(self.spark, journal.schema)
        return self.spark.read.schema(to_ddl(journal.schema)).parquet(
            *self._paths(subdirs)
        )

    def _record(self, journal: Journal, records_df: DataFrame) -> list[str]:
        versioned_df = records_df.withColumn("recorded_in", lit(self.version + 1))
        return self._write_journal(
            journal.name, conform_to_schema(versioned_df, journal.schema)
        )

    def _write_journal(self, name: str, records_df: DataFrame) -> list[str]:
        subdir = f"{self.folder.new_subfolder()}{_JOURNAL_PARTITION_PREFIX}{name}"
        records_df.hint("rebalance").write.parquet(f"{self.folder.root}/{subdir}")
        return [subdir]

    def _fragmented(self, subdirs: list[str], target_file_bytes: int) -> list[str]:
        """Return a partition's small-file directories if together they hold more than one file."""
        sizes_by_dir = {
            subdir: [file.size for file in (self.folder.root / subdir).files()]
            for subdir in subdirs
        }
        small_file_dirs = [
            subdir
            for subdir, sizes in sizes_by_dir.items()
            if 2 * sum(sizes) < len(sizes) * target_file_bytes
        ]
        return (
            small_file_dirs
            if sum(len(sizes_by_dir[subdir]) for subdir in small_file_dirs) > 1
            else []
        )

    def _rewrite(self, subdirs: list[str], target_file_bytes: int) -> list[str]:
        df = self._current(self.scan(subdirs))
        range_cols = (self.partition_column, "transaction_id")
        num_files = math.ceil(
            sum((self.folder.root / subdir).size() for subdir in subdirs)
            / target_file_bytes
        )
        written_dirs = self._write_arranged(
            self.arrange(df.repartitionByRange(num_files, *range_cols))
        )
        metrics = count("*"), checksum(self.schema, lit(1))
        if (
            self.scan(written_dirs).select(*metrics).first()
            != df.select(*metrics).first()
        ):
            raise DataCheckError(
                f"compacting {self.folder.root} would have changed its payments"
            )
        return written_dirs

    def _commit(self, live_dirs: list[str], properties: dict[str, Any]) -> None:
        if self.name:
            catalog.check_name_ownership(self, self.name)
        self.folder.commit(live_dirs, **properties, name=self.name)
        self.update_catalog()
