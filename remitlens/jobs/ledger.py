"""File ingestion ledger shared by all loaders, committed together with the ingested rows.

Files are identified by full path. A file is not reread if its size and modification time match
its ledger entry.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, substr

from remitlens.errors import DataCheckError
from remitlens.jobs.delivery import Delivery, Verdict
from remitlens.operators.frames import local_frame
from remitlens.sources.delivery import InputFile
from remitlens.sources.facts import FactTable, Journal
from remitlens.sources.filesystem import Location

LOADING = "loading"
LOADED = "loaded"
REFUSED = "refused"
UNDONE = "undone"
SKIP_REASON_HIDDEN = "its name starts with _ or . and can't be read; rename it"
SKIP_REASON_CHANGED = "it was loaded before with other content; undo that load first"
SKIP_REASON_UNFINISHED = "its chunked load was stopped; run that again to finish it"

FILES_JOURNAL = Journal(
    "files",
    {
        "file_id": "bigint",
        "path": "string",
        "file_name": "string",
        "size": "bigint",
        "modified": "bigint",
        "in_parts": "boolean",
        "fingerprint": "bigint",
        "status": "string",
        "valid_count": "bigint",
        "invalid_count": "bigint",
        "first_invalid_line_no": "bigint",
        "first_reason": "string",
        "removed_count": "bigint",
    },
)

_log = logging.getLogger(__name__)


@dataclass
class IngestionPlan:
    """Files to load, skipped files with reasons, and entries that only need a timestamp update."""

    new: list[InputFile] = field(default_factory=list)
    skipped: dict[str, str] = field(default_factory=dict)
    touched: list[Verdict] = field(default_factory=list)
    # Names of files in `new` whose previous load was rolled back.
    repaired: list[str] = field(default_factory=list)

    def require_complete(self) -> None:
        """Raise DataCheckError if any file was skipped."""
        if self.skipped:
            name, reason = min(self.skipped.items())
            raise DataCheckError(
                f"{len(self.skipped)} files weren't loaded, first {name}: {reason}"
            )


def get_latest_entries(facts: FactTable, as_of: int | None = None) -> DataFrame:
    """Return the latest ledger entry for each file, optionally as of a table version."""
    journal_df = facts.records(FILES_JOURNAL)
    journal_df = (
        journal_df if as_of is None else journal_df.filter(col("recorded_in") <= as_of)
    )
    row_num = row_number().over(
        Window.partitionBy("file_id").orderBy(desc("recorded_in"))
    )
    return journal_df.withColumn("age", row_num).filter("age = 1").drop("age")


def to_journal_records(
    spark: SparkSession, entries: Iterable[Verdict]
) -> dict[Journal, DataFrame]:
    """Convert ledger entries to journal records for a fact table commit."""
    return {FILES_JOURNAL: local_frame(spark, FILES_JOURNAL.fields, entries)}


def filter_by_files(df: DataFrame, files: Iterable[Verdict]) -> DataFrame:
    """Return the rows whose `file_id` matches one of `files`."""
    return df.join(
        local_frame(df.sparkSession, {"file_id": "bigint"}, files), "file_id", "semi"
    )


def read_payments_for_files(facts: FactTable, files: Sequence[Verdict]) -> DataFrame:
    """Read the current payments for `files`, skipping versions before their first ledger entry."""
    min_version = (
        filter_by_files(facts.records(FILES_JOURNAL), files)
        .agg(F.min("recorded_in"))
        .first()[0]
    )
    return filter_by_files(
        facts.read(after_version=min_version - 1 if min_version else facts.version),
        files,
    )


def plan_ingestion(
    files: Sequence[InputFile],
    folder: str,
    facts: FactTable | None,
    in_parts: bool = False,
    as_of: int | None = None,
) -> IngestionPlan:
    """Classify files against the ledger and log a warning for each skipped file.

    Rejected files are always retried; rolled-back files are reloaded only if their content changed.
    The chunked loader resumes its own files, so it sets `as_of` to the version it started from.
    """
    entries_by_path = {}
    if facts and facts.exists:
        ledger_df = get_latest_entries(facts, as_of).filter(col("status") != REFUSED)
        entries_by_path = {
            entry.path: entry
            for entry in filter_by_files(ledger_df, map(asdict, files)).collect()
        }
        if any(file.in_parts or "/" in file.file_name for file in files):
            _require_same_read_mode(ledger_df, folder, in_parts)
    same_size_files = [
        file
        for file in files
        if file.path in entries_by_path and entries_by_path[file.path].size == file.size
    ]
    unchanged_paths = {
        file.path
        for file in same_size_files
        if entries_by_path[file.path].modified == file.modified
    }

    plan = IngestionPlan()
    if files_to_verify := [
        file for file in same_size_files if file.path not in unchanged_paths
    ]:
        for file in Delivery(
            facts.spark, folder, files_to_verify, in_parts=in_parts
        ).verdicts:
            if (entry := entries_by_path[file["path"]]).fingerprint == file[
                "fingerprint"
            ]:
                unchanged_paths.add(entry.path)
                plan.touched.append(entry.asDict() | {"modified": file["modified"]})
    for file in files:
        if file.is_hidden:
            plan.skipped[file.file_name] = SKIP_REASON_HIDDEN
        elif file.path not in entries_by_path:
            plan.new.append(file)
        elif file.path in unchanged_paths:
            if entries_by_path[file.path].status == LOADING and as_of is None:
                plan.skipped[file.file_name] = SKIP_REASON_UNFINISHED
        elif entries_by_path[file.path].status == UNDONE:
            plan.new.append(file)
            plan.repaired.append(file.file_name)
        else:
            plan.skipped[file.file_name] = SKIP_REASON_CHANGED
    for name, reason in plan.skipped.items():
        _log.warning("Skipped %s in %s: %s", name, folder, reason)
    return plan


def _require_same_read_mode(ledger_df: DataFrame, folder: str, in_parts: bool) -> None:
    """Raise DataCheckError if `in_parts` conflicts with an earlier load of this folder.

    A subfolder loaded as one multipart file would look new when read part by part, and vice versa.
    """
    root = f"{Location(ledger_df.sparkSession, folder)}/"
    path = col("path")
    is_in_subfolder = substr(path, lit(len(root) + 1)).contains("/")
    is_mode_mismatch = is_in_subfolder if in_parts else col("in_parts")
    if entry := ledger_df.filter(
        path.startswith(root) & is_mode_mismatch & (col("status") != UNDONE)
    ).first():
        raise DataCheckError(f"{entry.path} was loaded with in_parts={not in_parts}")
