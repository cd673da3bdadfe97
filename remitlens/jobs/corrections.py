"""Apply correction logs to the fact table and summary, idempotently and in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, isnull, lit, struct, when

from remitlens.functions.arithmetic import coalesce_zero
from remitlens.jobs.summary import SummaryTable, update_summary
from remitlens.operators.frames import union_all
from remitlens.operators.joins import materialize_lookup, join_null_safe
from remitlens.plans.account_days import compute_summary_delta
from remitlens.plans.changes import (
    get_latest_changes,
    get_upsert_rows,
    get_superseded_rows,
)
from remitlens.schema import ACCOUNT_DAY_KEY, CHANGES_SCHEMA
from remitlens.sources import scratch
from remitlens.sources.facts import LINEAGE_SCHEMA, FactTable, Journal
from remitlens.sources.tables import partition_of

_CHANGE_ORDER_COLUMNS = ("changed_at", "change_id")

# Every applied change, including deletes. Lineage is kept in case a deleted payment is reinserted.
APPLIED_CHANGES_JOURNAL = Journal(
    "changes",
    {name: CHANGES_SCHEMA[name] for name in ("transaction_id", *_CHANGE_ORDER_COLUMNS)}
    | LINEAGE_SCHEMA,
)


@scratch.scope()
def apply_changes(facts: FactTable, changes: DataFrame) -> None:
    """Apply, in one commit, each payment's latest change if it is newer than any applied before."""
    latest_changes = scratch.materialize(
        get_latest_changes(changes.select(*CHANGES_SCHEMA))
    )
    applied_changes = get_latest_changes(
        get_superseded_rows(facts.records(APPLIED_CHANGES_JOURNAL), latest_changes)
    ).select(
        "transaction_id",
        struct(*_CHANGE_ORDER_COLUMNS).alias("applied"),
        struct(*LINEAGE_SCHEMA).alias("kept"),
    )
    is_newer = isnull("applied") | (struct(*_CHANGE_ORDER_COLUMNS) > col("applied"))
    new_changes = scratch.save(
        latest_changes.join(applied_changes, "transaction_id", "left").filter(is_newer),
        ids=array(F.min("transaction_id"), F.max("transaction_id")),
    )
    if not new_changes.row_count:
        return
    facts_in_range = facts.read().filter(
        col("transaction_id").between(*new_changes.figures["ids"])
    )
    superseded_rows = scratch.materialize(
        get_superseded_rows(facts_in_range, new_changes.rows)
    )
    stored_lineage = superseded_rows.select(
        "transaction_id", struct(*LINEAGE_SCHEMA).alias("stored")
    )
    changes_with_lineage = new_changes.rows.join(
        stored_lineage, "transaction_id", "left"
    ).select(
        *CHANGES_SCHEMA,
        *(coalesce("stored", "kept")[name].alias(name) for name in LINEAGE_SCHEMA),
    )
    facts.append(
        get_upsert_rows(changes_with_lineage),
        retracted=superseded_rows,
        records={APPLIED_CHANGES_JOURNAL: changes_with_lineage},
    )


def correct(facts: FactTable, summary: SummaryTable, changes: DataFrame) -> DataFrame:
    """Correct the fact table, update the summary, and return the changed account-days.

    Rerunning after an interruption completes the remaining work.
    """
    old_summary = SummaryTable(summary.spark, summary.folder.root)
    apply_changes(facts, changes)
    update_summary(summary, facts)
    changed_dates = set(
        map(partition_of, set(old_summary.pieces()) ^ set(summary.pieces()))
    )
    return _compute_account_day_deltas(
        old_summary.read(changed_dates), summary.read(changed_dates)
    )


def apply_summary_corrections(
    summary: SummaryTable, payments: DataFrame, changes: DataFrame, log_name: str
) -> DataFrame:
    """Apply `changes` to the summary of `payments`, once per `log_name`.

    Use this for payments stored outside a fact table. The old rows are subtracted and the new
    ones added, so only changed payments are aggregated. Returns the account-days that this run
    changed.
    """
    latest_changes = scratch.materialize(get_latest_changes(changes))
    payment_delta = union_all(
        get_superseded_rows(payments, latest_changes).withColumn("copies", lit(-1)),
        get_upsert_rows(latest_changes).withColumn("copies", lit(1)),
    )
    summary_delta = scratch.materialize(
        compute_summary_delta(payment_delta, summary.cutoff)
    )
    dates = summary.partitions_of(summary_delta)
    affected_keys = materialize_lookup(summary_delta.select(*ACCOUNT_DAY_KEY))
    before_df = join_null_safe(summary.read(dates), affected_keys, ACCOUNT_DAY_KEY)
    summary.add_once(summary_delta, f"changes {log_name}")
    return _compute_account_day_deltas(
        before_df, join_null_safe(summary.read(dates), affected_keys, ACCOUNT_DAY_KEY)
    )


def _compute_account_day_deltas(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    combined_df = union_all(
        before_df.withColumn("side", lit("old")),
        after_df.withColumn("side", lit("new")),
    )
    aggregates = []
    for side in ("old", "new"):
        transaction_count, laundering_count = (
            F.max(when(col("side") == side, col(name)))
            for name in ("daily_transaction_count", "daily_laundering_count")
        )
        aggregates.append(
            coalesce_zero(transaction_count).alias(f"{side}_transaction_count")
        )
        aggregates.append(laundering_count.alias(f"{side}_laundering_count"))
    same_transaction_count = col("old_transaction_count") == col(
        "new_transaction_count"
    )
    same_laundering_count = col("old_laundering_count").eqNullSafe(
        col("new_laundering_count")
    )
    return (
        combined_df.groupBy(*ACCOUNT_DAY_KEY)
        .agg(*aggregates)
        .filter(~(same_transaction_count & same_laundering_count))
    )
