"""Pre-aggregated account-day summary that lets frequency analyses avoid scanning payments."""

from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when

from remitlens.defaults import CUTOFF, TILES
from remitlens.errors import TableStateError
from remitlens.functions.times import partition_date
from remitlens.operators.joins import join_null_safe
from remitlens.operators.ranking import top_n_per_group
from remitlens.plans import account_days, cohorts
from remitlens.schema import ACCOUNT_DAY_KEY, ACCOUNT_DAYS_SCHEMA, PAYER_KEY
from remitlens.sources import scratch
from remitlens.sources.catalog import register_external_table, sync_external_table
from remitlens.sources.facts import FactTable
from remitlens.sources.tables import (
    AdditiveTable,
    StoredTable,
    range_partition_and_sort,
)


class SummaryTable(AdditiveTable):
    """Account-day aggregates, partitioned by date and sorted by descending transaction count.

    The build cutoff is stored as a table property. With `name`, the current version is also
    registered in the catalog. The name is persisted, so later changes are synced to the catalog
    too. A catalog table needs one directory per partition, so changes then rewrite the affected
    partitions instead of being appended.
    """

    # The label count distinguishes a sum of 0 from having no labels when payments are retracted.
    schema = {**ACCOUNT_DAYS_SCHEMA, "daily_label_count": "bigint"}
    partition_column = "transaction_date"

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        super().__init__(spark, path)
        self.name = name or self.properties.get("name")

    @property
    def cutoff(self) -> date | None:
        """The summary's exclusive end date, or None if it covers all dates."""
        if "cutoff" not in self.properties:
            raise TableStateError(f"no summary has been built at {self.folder.root}")
        return self.properties["cutoff"] and date.fromisoformat(
            self.properties["cutoff"]
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        return range_partition_and_sort(
            df, "transaction_date", desc("daily_transaction_count"), *PAYER_KEY
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return account_days.total(df)

    def add_once(self, account_days_df: DataFrame, source: str) -> None:
        """Merge account-days from outside a fact table, once per `source` since the last build."""
        merged_sources = self.properties.get("merged", [])
        if source not in merged_sources:
            self.add(
                account_days_df, merged=[*merged_sources, source], fact_version=None
            )
        else:
            self.update_catalog()

    def update_catalog(self) -> None:
        """Point the catalog table at the current version, if the summary has a catalog name."""
        if self.name:
            self.compact()
            register_external_table(self, self.name)
            sync_external_table(self, self.name, cutoff=str(self.cutoff or "none"))

    def busiest(self, limit: int) -> DataFrame:
        """Return each date's top `limit` accounts by transaction count, with `frequency_rank`."""
        account_days_df = self.read().select(*ACCOUNT_DAYS_SCHEMA)
        top_df = top_n_per_group(
            account_days_df,
            cohorts.DATE,
            cohorts.BY_FREQUENCY.order,
            limit,
            "frequency_rank",
        )
        return top_df.withColumn("frequency_rank", col("frequency_rank").cast("int"))

    def _due(self, segments: list[str]) -> list[str]:
        return segments if self.name and len(segments) > 1 else super()._due(segments)

    def _commit(self, segments: list[str], properties: dict[str, Any]) -> None:
        if self.name:
            # Fail on a catalog name conflict before committing anything.
            register_external_table(self, self.name)
        super()._commit(segments, {**properties, "name": self.name})
        self.update_catalog()


class AccountSketchTable(StoredTable):
    """Daily sketches of paying accounts, used to estimate distinct counts over any date range."""

    schema = {
        "transaction_date": "date",
        "transaction_count": "bigint",
        "accounts": "binary",
    }


def build_summary(
    payments_df: DataFrame,
    summary: SummaryTable,
    cutoff: date | None = CUTOFF,
    rebuild: bool = False,
    fact_version: int | None = None,
) -> None:
    """Summarise the payments before `cutoff`. Overwriting an existing summary requires `rebuild`.

    `fact_version` is the fact table version that the payments were read from, if any.
    """
    if summary.exists and not rebuild:
        raise TableStateError(
            f"{summary.folder.root} holds a summary; ask for a rebuild to replace it"
        )
    account_days_df = account_days.summarise(payments_df, cutoff)
    summary.replace(
        account_days_df,
        cutoff=cutoff and str(cutoff),
        merged=[],
        fact_version=fact_version,
    )


@scratch.scope()
def update_summary(
    summary: SummaryTable, facts: FactTable, cutoff: date | None = None
) -> None:
    """Incrementally update the summary to match a full rebuild from the fact table.

    The existing cutoff is kept unless `cutoff` is given. Only payments added or retracted since the
    last processed version are read. Falls back to a full rebuild if the summary doesn't exist, the
    cutoff changes, or the fact table has no change history from that version.
    """
    processed_version = summary.properties.get("fact_version")
    cutoff = cutoff or (summary.cutoff if summary.exists else CUTOFF)
    changes = facts.changes_since(processed_version)
    if changes is None or cutoff != summary.cutoff:
        build_summary(
            facts.read(), summary, cutoff, rebuild=True, fact_version=facts.version
        )
    elif processed_version != facts.version:
        delta_df = scratch.materialize(
            account_days.compute_summary_delta(changes, cutoff)
        )
        summary.add(delta_df, fact_version=facts.version)
    else:
        summary.update_catalog()


def refresh_summary(
    summary: SummaryTable, new_payments_df: DataFrame, delivery_name: str
) -> DataFrame:
    """Idempotently merge a delivery's payments into the summary without reading older payments.

    Intended for payments stored outside a fact table; otherwise use `update_summary`.
    Returns the full summary, with `merge_action` marking rows as inserted, updated or unchanged.
    """
    new_days_df = account_days.materialise_summary(new_payments_df, summary.cutoff)
    summary.add_once(new_days_df, f"delivery {delivery_name}")
    total_count = col("daily_transaction_count")
    new_count = col("new_count")
    action = (
        when(new_count == total_count, "inserted")
        .when(new_count < total_count, "updated")
        .otherwise("unchanged")
    )
    new_counts_df = new_days_df.select(*ACCOUNT_DAY_KEY, total_count.alias("new_count"))
    merged_df = join_null_safe(summary.read(), new_counts_df, ACCOUNT_DAY_KEY, "left")
    return merged_df.select(*ACCOUNT_DAYS_SCHEMA, action.alias("merge_action"))


def sync_summary(summary: SummaryTable, payments_df: DataFrame) -> DataFrame:
    """Detect drift between the summary and the payments, and rebuild only the stale partitions.

    Use this after fact table changes that no log records. Returns the summarised and current
    payment totals for each date, and whether that date was stale.
    """
    drift_df = scratch.materialize(
        account_days.detect_drift(summary.read(), payments_df, summary.cutoff)
    )
    if stale_partitions := summary.partitions_of(drift_df.filter("is_stale")):
        is_stale_date = partition_date(payments_df).isin(
            *map(date.fromisoformat, stale_partitions)
        )
        account_days_df = account_days.summarise(payments_df.filter(is_stale_date))
        summary.replace(account_days_df, stale_partitions, fact_version=None)
    return drift_df


def tail_sensitivity(
    summary: SummaryTable,
    payments_df: DataFrame,
    tiles: int = TILES,
    account_days_df: DataFrame | None = None,
) -> DataFrame:
    """Run the high-frequency comparison on the summary plus payments on or after its cutoff.

    Pass `account_days_df` to reuse summary rows that have already been read.
    """
    account_days_df = (
        summary.read(reused=True) if account_days_df is None else account_days_df
    )
    if summary.cutoff:
        account_days_df = account_days.append_tail_summary(
            account_days_df, payments_df, summary.cutoff
        )
    return cohorts.compute_high_frequency_risk(account_days_df, tiles)
