"""Access to the standard tables and exports under a warehouse root folder."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from remitlens.errors import TableStateError
from remitlens.functions.times import filter_from_date
from remitlens.jobs.layouts import AmountLayout, SenderLayout, TimeLayout
from remitlens.jobs.load import AuditTable, read_quarantined_lines
from remitlens.jobs.summary import AccountSketchTable, SummaryTable
from remitlens.plans.inquiries import build_account_statements
from remitlens.schema import PAYMENTS_SCHEMA
from remitlens.sources.datasets import FACT_TABLE
from remitlens.sources.exports import SUPERSEDED_MARKER
from remitlens.sources.facts import FactTable
from remitlens.sources.filesystem import Location
from remitlens.sources.scratch import materialize, create_scratch_folder
from remitlens.sources.tables import StoredTable
from remitlens.sources.versions import VersionedFolder


@dataclass(frozen=True)
class Warehouse:
    """Opens tables at their latest version.

    If `database` is set, the fact and summary tables are registered in that catalog database.
    """

    spark: SparkSession
    root: str
    database: str | None = None

    @classmethod
    def temporary(cls, spark: SparkSession, database: str | None = None) -> "Warehouse":
        """Create an empty warehouse in shared scratch space, scoped to the Spark application."""
        return cls(spark, str(create_scratch_folder(spark)), database)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def export_folder(self, name: str) -> str:
        return self.path(f"exports/{name}")

    def facts(self) -> FactTable:
        return FactTable(
            self.spark, self.path(FACT_TABLE), self._catalog_name(FACT_TABLE)
        )

    def loaded_facts(self) -> FactTable:
        """Return the fact table, raising TableStateError if it doesn't exist."""
        if not (facts := self.facts()).exists:
            raise TableStateError(f"nothing has been loaded into {self.root}")
        return facts

    def payments(self) -> DataFrame:
        return self.loaded_facts().read().select(*PAYMENTS_SCHEMA)

    def load_audit(self) -> AuditTable:
        return AuditTable(self.spark, self.path("load_audit"))

    def quarantine(self) -> DataFrame:
        return read_quarantined_lines(self.facts())

    def summary(self) -> SummaryTable:
        name = "daily_account_stats"
        return SummaryTable(self.spark, self.path(name), self._catalog_name(name))

    def account_sketches(self) -> AccountSketchTable:
        return AccountSketchTable(self.spark, self.path("daily_account_sketches"))

    def by_time(self) -> TimeLayout:
        return TimeLayout(self.spark, self.path("by_time"))

    def by_sender(self) -> SenderLayout:
        return SenderLayout(self.spark, self.path("by_sender"))

    def by_currency_amount(self) -> AmountLayout:
        return AmountLayout(self.spark, self.path("by_currency_amount"))

    def amounts(self, reused: bool = False) -> DataFrame:
        """Read the columns needed for amount analyses, using the amount layout if it is current.

        With `reused`, a read that requires a shuffle is materialized to scratch so it runs once.
        """
        layout = self.by_currency_amount()
        if self._is_current(layout):
            return layout.read()
        amounts_df = self.payments().select(*layout.schema)
        return (
            materialize(amounts_df)
            if reused and self.facts().is_shuffled_on_read
            else amounts_df
        )

    def payments_since(self, start: date | None) -> DataFrame:
        """Read the payments on or after `start`, pruning files for earlier dates."""
        return filter_from_date(self.loaded_facts().read(), start or date.min).select(
            *PAYMENTS_SCHEMA
        )

    def payments_near(self, payers_df: DataFrame) -> DataFrame:
        """Read a superset of the payers' payments, pruned by the sender layout if it is current."""
        layout = self.by_sender()
        return (
            layout.payments(payers_df) if self._is_current(layout) else self.payments()
        )

    def statements(self, inquiries_df: DataFrame) -> DataFrame:
        """Refresh the sender layout and use it to build account statements for the inquiries."""
        layout = self.by_sender()
        layout.follow(self.loaded_facts())
        return build_account_statements(inquiries_df, layout.payments(inquiries_df))

    def unused_folders(self) -> list[str]:
        """List folders of superseded, failed and in-progress writes for age-based cleanup."""
        root = Location(self.spark, self.root)
        exports = Location(self.spark, self.path("exports"))
        tables = (
            VersionedFolder(self.spark, f"{root}/{name}") for name in root.names()
        )
        archives = (exports / f"{name}/{SUPERSEDED_MARKER}" for name in exports.names())
        return [path for table in tables for path in table.unused()] + [
            f"{archive}/{name}" for archive in archives for name in archive.names()
        ]

    def _catalog_name(self, table: str) -> str | None:
        return self.database and f"{self.database}.{table}"

    def _is_current(self, layout: StoredTable) -> bool:
        return layout.properties.get("fact_version") == self.facts().folder.version
