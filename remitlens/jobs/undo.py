"""Roll back individual file loads without reloading the rest of the warehouse."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, isnotnull

from remitlens.errors import TableStateError
from remitlens.jobs import ledger
from remitlens.jobs.delivery import Verdict
from remitlens.jobs.summary import update_summary
from remitlens.jobs.warehouse import Warehouse
from remitlens.operators.frames import local_frame
from remitlens.plans.repeats import find_redelivered_files
from remitlens.sources import scratch
from remitlens.sources.facts import FactTable

_log = logging.getLogger(__name__)


@scratch.scope()
def undo_files(warehouse: Warehouse, files: Collection[str]) -> None:
    """Retract the payments loaded from `files`, identified by name or by full ledger path.

    Other rows keep their IDs. The ledger records the number of rows removed per file, and a file
    can be reloaded once its content changes. Rerunning resumes an interrupted rollback and is
    otherwise a no-op.
    """
    facts = warehouse.facts()
    summary = warehouse.summary()
    if loaded_entries := [
        entry
        for entry in _get_ledger_entries(facts, files)
        if entry["status"] == ledger.LOADED
    ]:
        retractions = scratch.save(
            ledger.read_payments_for_files(facts, loaded_entries)
        )
        counts_by_file = dict(retractions.rows.groupBy("file_id").count().collect())
        rollback_entries = (
            entry
            | {
                "status": ledger.UNDONE,
                "removed_count": counts_by_file.get(entry["file_id"], 0),
            }
            for entry in loaded_entries
        )
        facts.append(
            None,
            retracted=retractions.rows,
            records=ledger.to_journal_records(facts.spark, rollback_entries),
        )
        _log.info(
            "Removed %d payments of %d files",
            retractions.row_count,
            len(loaded_entries),
        )
    facts.update_catalog()
    if summary.exists:
        update_summary(summary, facts)


def find_partial_or_duplicate_files(facts: FactTable, lines_df: DataFrame) -> list[str]:
    """Return the names of partially loaded or duplicate files among the given numbered lines."""
    is_partial = (col("status") == ledger.LOADED) & (col("invalid_count") > 0)
    partial_df = (
        ledger.get_latest_entries(facts)
        .filter(is_partial)
        .select("file_name", "invalid_count")
    )
    file_status_df = find_redelivered_files(lines_df).join(
        partial_df, "file_name", "left"
    )
    flagged_df = file_status_df.filter(col("is_repeat") | isnotnull("invalid_count"))
    return sorted({row.file_name for row in flagged_df.select("file_name").collect()})


def _get_ledger_entries(facts: FactTable, files: Collection[str]) -> list[Verdict]:
    requested_df = local_frame(
        facts.spark, {"given": "string"}, ({"given": file} for file in set(files))
    )
    lookup_df = ledger.get_latest_entries(facts).withColumn(
        "given", explode(array("file_name", "path"))
    )
    matches = {}
    for entry in lookup_df.join(requested_df, "given").collect():
        if entry.given in matches:
            raise TableStateError(
                f"several files are named {entry.given}, such as {entry.path}"
            )
        if entry.status == ledger.LOADING:
            raise TableStateError(
                f"finish the chunked load of {entry.path} before undoing it"
            )
        matches[entry.given] = entry
    if unknown_files := sorted(set(files) - set(matches)):
        raise TableStateError(f"no file {unknown_files[0]} has been loaded")
    return list({entry.path: entry.asDict() for entry in matches.values()}.values())
