"""Batch ingestion of delivered CSV files into the fact table.

Only files that are new according to the ledger are loaded. Every field is validated before the
commit. New IDs continue from the table's highest ID, ordered by file name and line number.
"""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr

from remitlens.jobs import ledger
from remitlens.jobs.delivery import Delivery
from remitlens.operators.frames import local_frame
from remitlens.operators.ranking import with_rank
from remitlens.operators.slicing import Order
from remitlens.plans.cleaning import clean_payments, parse_valid_lines
from remitlens.plans.reconciliation import reconcile, require_passed
from remitlens.plans.repeats import find_missing_payments
from remitlens.schema import FIELDS, LINE_POSITION_SCHEMA, LINES_SCHEMA
from remitlens.sources import scratch
from remitlens.sources.delivery import list_files
from remitlens.sources.facts import FactTable, Journal, PaymentStore
from remitlens.sources.tables import StoredTable

FILE_ORDER = list(LINE_POSITION_SCHEMA)

_QUARANTINE_JOURNAL = Journal(
    "quarantine", {"file_id": "bigint", **LINES_SCHEMA, "reason": "string"}
)
_REJECTION_COLUMNS = (
    "file_name",
    "invalid_count",
    "first_invalid_line_no",
    "first_reason",
)

_log = logging.getLogger(__name__)


class AuditTable(StoredTable):
    """Per-chunk audit log of line counts, commit status and cumulative rows written per file."""

    schema = {
        "file_name": "string",
        "chunk_no": "bigint",
        "first_line_no": "bigint",
        "last_line_no": "bigint",
        "line_count": "bigint",
        "invalid_count": "bigint",
        "status": "string",
        "rows_written": "bigint",
    }


@dataclass(frozen=True)
class BatchLoadResult:
    """Batch load result. IDs start at `first_id`, and `refused` has one row per rejected file."""

    first_id: int
    refused: DataFrame
    intake: ledger.IngestionPlan


@dataclass(frozen=True)
class ResumedLoadResult:
    """Rows appended by a resumed load, with counts of appended, already stored and invalid rows."""

    appended: DataFrame
    appended_count: int
    stored_count: int
    invalid_count: int


def assign_transaction_ids(df: DataFrame, order: Order, first_id: int = 1) -> DataFrame:
    """Add a consecutive `transaction_id` in the given `order`, starting at `first_id`."""
    ranked_df = with_rank(df, [], order, "transaction_id")
    return ranked_df.withColumn(
        "transaction_id", col("transaction_id") + (first_id - 1)
    )


@scratch.scope()
def load_batch(
    spark: SparkSession, input_folder: str, target: PaymentStore, in_parts: bool = False
) -> BatchLoadResult:
    """Append a folder's new files in one commit, rejecting any file that has an invalid line.

    Only a FactTable has a ledger; other targets treat every file as new.
    """
    facts = target if isinstance(target, FactTable) else None
    plan, delivery = _discover_new_files(spark, input_folder, facts, in_parts)
    accepted, rejected = [], []
    for file in delivery.verdicts if delivery else []:
        if file["invalid_count"]:
            rejected.append(file | {"status": ledger.REFUSED})
        else:
            accepted.append(file | {"status": ledger.LOADED})

    first_id = target.highest_id() + 1
    payments_df = delivery.payments(accepted, first_id) if accepted else None
    if facts and (plan.new or plan.touched):
        facts.append(
            payments_df,
            records=ledger.to_journal_records(
                spark, accepted + rejected + plan.touched
            ),
        )
    elif accepted:
        target.append(payments_df)
    if rejected:
        _log.warning(
            "Refused %d files in %s that hold invalid lines",
            len(rejected),
            input_folder,
        )
    schema = {name: ledger.FILES_JOURNAL.fields[name] for name in _REJECTION_COLUMNS}
    return BatchLoadResult(first_id, local_frame(spark, schema, rejected), plan)


@scratch.scope()
def load_with_quarantine(
    input_folder: str, facts: FactTable, in_parts: bool = False
) -> ledger.IngestionPlan:
    """Load valid lines from a folder's new files and quarantine invalid lines for repair.

    Written rows are read back and reconciled against the source before the single commit.
    """
    plan, delivery = _discover_new_files(facts.spark, input_folder, facts, in_parts)
    if delivery:
        loaded_entries = [
            file | {"status": ledger.LOADED} for file in delivery.verdicts
        ]
        records = ledger.to_journal_records(facts.spark, loaded_entries + plan.touched)
        if any(file["invalid_count"] for file in loaded_entries):
            records[_QUARANTINE_JOURNAL] = delivery.with_file_ids(delivery.invalid)
        facts.append(
            delivery.payments(loaded_entries, facts.highest_id() + 1),
            records=records,
            check=lambda stored_df: require_passed(
                reconcile(_build_file_listing(delivery), delivery.valid, stored_df)
            ),
        )
    elif plan.touched or not facts.exists:
        facts.append(None, records=ledger.to_journal_records(facts.spark, plan.touched))
    return plan


@scratch.scope()
def load_lines(lines: DataFrame, target: PaymentStore) -> None:
    """Parse numbered `lines` and append the valid rows. Not idempotent: reruns add duplicates."""
    valid_df = scratch.materialize(parse_valid_lines(lines))
    target.append(assign_transaction_ids(valid_df, FILE_ORDER, target.highest_id() + 1))


def read_quarantined_lines(facts: FactTable) -> DataFrame:
    """Return raw quarantined lines with their position and `reason`, except rolled-back loads."""
    rollbacks_df = facts.records(ledger.FILES_JOURNAL).filter(
        col("status") == ledger.UNDONE
    )
    rollbacks_df = rollbacks_df.select("file_id", "recorded_in").toDF(
        "undone_file", "undone_in"
    )
    is_rolled_back = expr("file_id = undone_file AND recorded_in < undone_in")
    return (
        facts.records(_QUARANTINE_JOURNAL)
        .join(rollbacks_df, is_rolled_back, "left_anti")
        .select(*LINES_SCHEMA, "reason")
    )


def reconcile_load(
    delivery: Delivery, facts: FactTable, strict: bool = False
) -> DataFrame:
    """Reconcile the stored rows of each delivered file against all of its data lines.

    With `strict`, raise DataCheckError unless every check passes.
    """
    stored_df = ledger.read_payments_for_files(
        facts, [*map(asdict, delivery.files)]
    ).drop("file_name")
    files_df = _build_file_listing(delivery)
    checks_df = reconcile(
        files_df, delivery.data_lines, stored_df.join(files_df, "file_id")
    )
    return require_passed(checks_df) if strict else checks_df


def resume_partial_load(raw_df: DataFrame, target: PaymentStore) -> ResumedLoadResult:
    """Resume a load that has no checkpoint by appending the rows missing from `target`.

    `raw_df` has a `row_id` ordering column and the 11 fields as strings. Reruns append nothing.
    """
    cleaned = scratch.save(
        clean_payments(raw_df, keep=["row_id"]), valid=count_if("is_valid")
    )
    valid_df = cleaned.rows.filter("is_valid").drop("is_valid")
    missing = scratch.save(find_missing_payments(valid_df, target.read()))
    appended_df = scratch.materialize(
        assign_transaction_ids(missing.rows, ["row_id"], target.highest_id() + 1)
    )
    target.append(appended_df)
    result = ResumedLoadResult(
        appended_df.select("row_id", "transaction_id", *FIELDS),
        appended_count=missing.row_count,
        stored_count=cleaned.figures["valid"] - missing.row_count,
        invalid_count=cleaned.row_count - cleaned.figures["valid"],
    )
    _log.info(
        "Appended %d rows; skipped %d as already stored and %d as invalid",
        result.appended_count,
        result.stored_count,
        result.invalid_count,
    )
    return result


def _discover_new_files(
    spark: SparkSession, folder: str, facts: FactTable | None, in_parts: bool
) -> tuple[ledger.IngestionPlan, Delivery | None]:
    plan = ledger.plan_ingestion(
        list_files(spark, folder, in_parts), folder, facts, in_parts
    )
    return plan, (
        Delivery(spark, folder, plan.new, in_parts=in_parts) if plan.new else None
    )


def _build_file_listing(delivery: Delivery) -> DataFrame:
    schema = {"file_id": "bigint", "file_name": "string", "is_hidden": "boolean"}
    return local_frame(delivery.spark, schema, map(asdict, delivery.files))
