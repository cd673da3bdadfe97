"""Export analyses as CSV, either from a loaded warehouse or end to end from delivered files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from remitlens.defaults import CUTOFF, TILES
from remitlens.jobs.corrections import apply_changes
from remitlens.jobs.load import load_with_quarantine
from remitlens.jobs.summary import tail_sensitivity, update_summary
from remitlens.jobs.warehouse import Warehouse
from remitlens.operators.frames import local_frame
from remitlens.plans import cohorts, reports
from remitlens.plans.currencies import currency_summary
from remitlens.sources import scratch
from remitlens.sources.exports import export_csv, export_report, read_export


def run_report_pipeline(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    cutoff: date = CUTOFF,
    tiles: int = TILES,
    in_parts: bool = False,
) -> DataFrame:
    """Load, validate, summarise, analyse and export payments, and return the three comparisons.

    Every step is idempotent, so rerunning resumes an interrupted run. If a file can't be loaded,
    the others are still loaded and DataCheckError is raised before any analysis runs.
    """
    warehouse = Warehouse(spark, output_folder)
    facts = warehouse.facts()
    load_with_quarantine(input_folder, facts, in_parts).require_complete()
    update_summary(warehouse.summary(), facts, cutoff)
    return export_analyses(warehouse, tiles)


def update_warehouse(
    warehouse: Warehouse,
    input_folder: str,
    changes: DataFrame | None = None,
    tiles: int = TILES,
    in_parts: bool = False,
) -> DataFrame:
    """Load new files, apply corrections, update the summary, then overwrite and return the report.

    Rerunning with the same input resumes an interrupted run and otherwise changes no tables. Files
    that can't be loaded are logged and listed in the `skipped_files` export.
    """
    facts = warehouse.facts()
    facts.update_catalog()
    skipped = load_with_quarantine(input_folder, facts, in_parts).skipped
    rows = ({"file_name": name, "reason": reason} for name, reason in skipped.items())
    skipped_df = local_frame(
        warehouse.spark, {"file_name": "string", "reason": "string"}, rows
    )
    export_csv(skipped_df, warehouse.export_folder("skipped_files"))
    if changes is not None:
        apply_changes(facts, changes)
    return export_risk_report(export_analyses(warehouse, tiles), warehouse)


@scratch.scope()
def export_analyses(
    warehouse: Warehouse, tiles: int = TILES, max_id: int | None = None
) -> DataFrame:
    """Export the currency summary and the three comparisons, and return the comparisons.

    A stale account-day summary is refreshed from the fact table first. With `max_id`, the
    large-transaction comparison is limited to that development sample.
    """
    amounts_df = warehouse.amounts(reused=True)
    summary = warehouse.summary()
    update_summary(summary, warehouse.facts())
    account_days_df = summary.read(reused=True)
    tail_df = warehouse.payments_since(summary.cutoff)
    export_report(
        currency_summary(amounts_df), warehouse.export_folder("currency_summary")
    )
    population_df = (
        amounts_df
        if max_id is None
        else cohorts.select_development_sample(amounts_df, max_id)
    )
    results = {
        "large_transaction": cohorts.compute_large_transaction_risk(
            population_df, tiles
        ),
        "high_frequency": cohorts.compute_high_frequency_risk(account_days_df, tiles),
        "tail_sensitivity": tail_sensitivity(summary, tail_df, tiles, account_days_df),
    }
    return reports.union_comparisons(
        {
            name: export_report(df, warehouse.export_folder(name))
            for name, df in results.items()
        }
    )


def export_risk_report(comparisons_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Export and return the dashboard metrics for the given comparisons."""
    return export_report(
        reports.risk_report(comparisons_df), warehouse.export_folder("risk_report")
    )


def build_report_from_exports(warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Return both cohorts of each exported comparison in report order, using schema inference."""
    folders = {name: warehouse.export_folder(name) for name in reports.ANALYSES}
    results = {
        name: read_export(warehouse.spark, folder) for name, folder in folders.items()
    }
    return reports.select_report_cohorts(results, strict)
