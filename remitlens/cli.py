"""Load, validate and analyse labelled bank payments."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from remitlens import defaults
from remitlens.jobs import corrections, ledger, reporting
from remitlens.jobs.analytics_layer import build_analytics_layer
from remitlens.jobs.compaction import compact_facts
from remitlens.jobs.database_load import files_to_database
from remitlens.jobs.delivery import Delivery
from remitlens.jobs.load import load_batch, load_with_quarantine, reconcile_load
from remitlens.jobs.sample import read_first_files, write_sample
from remitlens.jobs.summary import sync_summary, update_summary
from remitlens.jobs.undo import undo_files
from remitlens.jobs.warehouse import Warehouse
from remitlens.plans.cleaning import format_as_source_text
from remitlens.plans.inquiries import create_single_inquiry
from remitlens.plans.profiles import compute_label_distribution, load_profile
from remitlens.plans.reconciliation import require_passed
from remitlens.queries import all_queries
from remitlens.session import build_session
from remitlens.sources.database import URL_VARIABLE, Database, DatabaseTable
from remitlens.sources.exports import export_csv
from remitlens.sources.scratch import materialize
from remitlens.streaming.launch import JOBS, start_job
from remitlens.streaming.load import load_incremental

_PREVIEW_ROWS = 50


def run(
    spark: SparkSession,
    source: str,
    warehouse: str,
    cutoff: date,
    tiles: int,
    in_parts: bool,
) -> None:
    """Run the full pipeline on a CSV folder: load, validate, summarise, analyse and export."""
    _show_preview(
        reporting.run_report_pipeline(spark, source, warehouse, cutoff, tiles, in_parts)
    )


def update(
    spark: SparkSession,
    source: str,
    warehouse: str,
    log: str | None,
    tiles: int,
    in_parts: bool,
) -> None:
    """Load new files, apply corrections, update the summary and replace the report."""
    tables = Warehouse(spark, warehouse)
    changes = spark.read.parquet(log) if log else None
    _show_preview(reporting.update_warehouse(tables, source, changes, tiles, in_parts))


def sample(spark: SparkSession, source: str, output: str, size: int) -> None:
    """Copy the first data lines of a folder of CSV files to a development sample."""
    write_sample(read_first_files(spark, source, size), output, size)


def load(spark: SparkSession, source: str, warehouse: str, in_parts: bool) -> None:
    """Load the valid lines from new files, and quarantine the invalid ones."""
    tables = Warehouse(spark, warehouse)
    result = load_with_quarantine(source, tables.facts(), in_parts)
    _export_and_preview(tables.quarantine(), tables.export_folder("quarantine"))
    result.require_complete()


def load_files(
    spark: SparkSession, source: str, warehouse: str, in_parts: bool
) -> None:
    """Append new files in one commit, rejecting any file that contains an invalid line."""
    tables = Warehouse(spark, warehouse)
    result = load_batch(spark, source, tables.facts(), in_parts)
    _export_and_preview(result.refused, tables.export_folder("refused_files"))
    result.intake.require_complete()


def load_chunks(
    spark: SparkSession,
    source: str,
    warehouse: str,
    chunk_size: int,
    every: str | None,
    in_parts: bool,
) -> None:
    """Load files incrementally, rejecting any chunk that contains an invalid line."""
    tables = Warehouse(spark, warehouse)
    facts, audit = tables.facts(), tables.load_audit()
    load_incremental(
        spark, source, facts, audit, chunk_size, every=every, in_parts=in_parts
    ).awaitTermination()
    _show_preview(
        audit.read().groupBy("status").agg(F.sum("line_count").alias("lines"))
    )


def load_database(
    spark: SparkSession,
    source: str,
    table: str,
    output: str,
    chunk_size: int,
    connections: int,
    in_parts: bool,
) -> None:
    """Load files into the configured database in chunks, and export each chunk's status."""
    target = _open_database_table(spark, table, connections)
    _export_and_preview(files_to_database(source, target, chunk_size, in_parts), output)


def files(spark: SparkSession, warehouse: str) -> None:
    """Export the ledger of loaded, rejected and rolled-back files."""
    tables = Warehouse(spark, warehouse)
    _export_and_preview(
        ledger.get_latest_entries(tables.loaded_facts()), tables.export_folder("files")
    )


def undo(spark: SparkSession, warehouse: str, file: list[str]) -> None:
    """Roll back the given files, removing their payments from the fact table and the summary."""
    undo_files(Warehouse(spark, warehouse), file)


def watch(
    spark: SparkSession, job: str, data: str, state: str, every: str | None
) -> None:
    """Run a streaming job that updates its result from new Parquet files in a data folder."""
    start_job(spark, job, data, state, every).awaitTermination()


def validate(spark: SparkSession, warehouse: str) -> None:
    """Show the fact table's row count, label distribution and time range."""
    payments = Warehouse(spark, warehouse).payments()
    _show_preview(load_profile(payments))
    _show_preview(compute_label_distribution(payments))


def reconcile(
    spark: SparkSession, source: str, warehouse: str, strict: bool, in_parts: bool
) -> None:
    """Compare each source file with its stored rows; export all checks and show the failed ones."""
    tables = Warehouse(spark, warehouse)
    delivery = Delivery(spark, source, in_parts=in_parts)
    checks = materialize(reconcile_load(delivery, tables.facts()))
    print(export_csv(checks, tables.export_folder("reconciliation")))
    _show_preview(checks.filter(~col("passed")))
    if strict:
        require_passed(checks)


def build(
    spark: SparkSession, warehouse: str, cutoff: date, database: str | None
) -> None:
    """Build the account-day summary and the layouts from the fact table."""
    tables = Warehouse(spark, warehouse, database)
    facts = tables.loaded_facts()
    facts.update_catalog()
    _show_preview(build_analytics_layer(facts.read(), tables, cutoff, facts.version))


def refresh(spark: SparkSession, warehouse: str) -> None:
    """Update the summary with all loads, corrections and rollbacks since its last refresh."""
    tables = Warehouse(spark, warehouse)
    update_summary(tables.summary(), tables.loaded_facts())


def correct(spark: SparkSession, changes: str, warehouse: str) -> None:
    """Apply a log of corrections to the fact table and the summary."""
    tables = Warehouse(spark, warehouse)
    change_log = spark.read.parquet(changes)
    changed_account_days = corrections.correct(
        tables.loaded_facts(), tables.summary(), change_log
    )
    _export_and_preview(
        changed_account_days, tables.export_folder("changed_account_days")
    )


def sync(spark: SparkSession, warehouse: str) -> None:
    """Compare the summary with the fact table by checksums, and rebuild the dates that differ."""
    tables = Warehouse(spark, warehouse)
    drift = sync_summary(tables.summary(), tables.loaded_facts().read())
    _export_and_preview(drift.filter("is_stale"), tables.export_folder("stale_dates"))


def statement(
    spark: SparkSession,
    warehouse: str,
    bank: str,
    account: str,
    start: datetime | None,
    end: datetime | None,
    output: str,
) -> None:
    """Export one account's payments in a period, in time order with running totals."""
    inquiry = create_single_inquiry(spark, bank, account, start, end)
    _export_and_preview(
        Warehouse(spark, warehouse).statements(inquiry).orderBy("statement_line"),
        output,
    )


def statements(
    spark: SparkSession, warehouse: str, inquiries: str, output: str
) -> None:
    """Export the statements of all the accounts and periods in a table of inquiries."""
    _export_and_preview(
        Warehouse(spark, warehouse).statements(spark.read.parquet(inquiries)), output
    )


def analyse(
    spark: SparkSession, warehouse: str, tiles: int, max_id: int | None
) -> None:
    """Export the currency summary, the three comparisons and the risk report."""
    tables = Warehouse(spark, warehouse)
    comparisons = reporting.export_analyses(tables, tiles, max_id)
    _show_preview(reporting.export_risk_report(comparisons, tables))


def report(spark: SparkSession, warehouse: str, strict: bool) -> None:
    """Show the exported comparisons in report order."""
    _show_preview(
        reporting.build_report_from_exports(Warehouse(spark, warehouse), strict)
    )


def export(spark: SparkSession, warehouse: str, output: str) -> None:
    """Export the fact table as CSV in the source format."""
    print(
        export_csv(
            format_as_source_text(Warehouse(spark, warehouse).payments()), output
        )
    )


def send(
    spark: SparkSession, warehouse: str, table: str, chunk_size: int, connections: int
) -> None:
    """Insert missing payments into the configured database, one transaction per chunk."""
    target = _open_database_table(spark, table, connections)
    target.create()
    target.append(Warehouse(spark, warehouse).payments(), chunk_size)


def compact(spark: SparkSession, warehouse: str, file_bytes: int) -> None:
    """Compact the small files left by loads and corrections. Stop any running load first."""
    tables = Warehouse(spark, warehouse)
    facts = tables.loaded_facts()
    summary = tables.summary()
    by_sender = tables.by_sender()
    # Refresh these tables first, since compaction drops the retractions they need to catch up.
    if summary.exists:
        update_summary(summary, facts)
    if by_sender.exists:
        by_sender.follow(facts)
    compact_facts(facts, file_bytes)
    for table in (summary, by_sender, tables.load_audit()):
        table.compact()


def unused(spark: SparkSession, warehouse: str) -> None:
    """List the folders not referenced by any current table or export. Nothing is deleted."""
    for path in Warehouse(spark, warehouse).unused_folders():
        print(path)


def query(
    spark: SparkSession,
    query_name: str,
    data: str,
    save_to: str | None,
    cutoff: date,
    tiles: int,
) -> None:
    """Run a predefined query on a warehouse or on a folder of Parquet tables."""
    query_fn = all_queries()[query_name]
    overrides = {"cutoff": cutoff, "tiles": tiles}
    overrides = {
        name: value
        for name, value in overrides.items()
        if value != _OPTIONS[name]["default"]
    }
    if unsupported := overrides.keys() - inspect.signature(query_fn).parameters.keys():
        raise SystemExit(f"{query_name} takes no --{min(unsupported)}.")
    result = query_fn(spark, data, **overrides)
    if save_to:
        result.write.parquet(save_to)
    else:
        _show_preview(result)


_COMMANDS = (
    run,
    update,
    sample,
    load,
    load_files,
    load_chunks,
    load_database,
    files,
    undo,
    watch,
    validate,
    reconcile,
    build,
    refresh,
    correct,
    sync,
    statement,
    statements,
    analyse,
    report,
    export,
    send,
    compact,
    unused,
    query,
)

# Each command's options are looked up here by its parameter names.
_OPTIONS = {
    "source": {"required": True, "help": "folder of delivered CSV files"},
    "warehouse": {
        "required": True,
        "help": "root folder of the stored tables and exports",
    },
    "output": {"required": True, "help": "folder to publish the files in"},
    "data": {
        "required": True,
        "help": "a warehouse, or a folder of <table>.parquet files",
    },
    "job": {"required": True, "choices": JOBS, "help": "the result to keep"},
    "state": {
        "required": True,
        "help": "folder for the results and checkpoints of all jobs",
    },
    "changes": {"required": True, "help": "Parquet log of corrections"},
    "log": {"help": "Parquet log of corrections"},
    "file": {
        "required": True,
        "action": "append",
        "help": "a file's name or path in the ledger",
    },
    "inquiries": {"required": True, "help": "Parquet table of accounts and periods"},
    "bank": {"required": True, "help": "the payer's bank"},
    "account": {"required": True, "help": "the payer's account"},
    "start": {"type": datetime.fromisoformat, "help": "first time of the period"},
    "end": {"type": datetime.fromisoformat, "help": "first time after the period"},
    "in_parts": {
        "action": "store_true",
        "help": "each subfolder is one file in ordered parts",
    },
    "table": {"required": True, "help": "name of the table in the database"},
    "database": {
        "help": "catalog database in which to name the fact table and summary"
    },
    "save_to": {"help": "new folder to write the result to as Parquet"},
    "every": {"help": "keep running at this interval, such as '1 minute'"},
    "strict": {"action": "store_true", "help": "fail instead of reporting a problem"},
    "cutoff": {
        "type": date.fromisoformat,
        "default": defaults.CUTOFF,
        "help": "first tail date",
    },
    "tiles": {
        "type": int,
        "default": defaults.TILES,
        "help": "100 compares the top 1%%",
    },
    "size": {
        "type": int,
        "default": defaults.SAMPLE_SIZE,
        "help": "data lines in the sample",
    },
    "chunk_size": {
        "type": int,
        "default": defaults.CHUNK_SIZE,
        "help": "data lines per chunk",
    },
    "connections": {
        "type": int,
        "default": defaults.CONNECTIONS,
        "help": "used at a time",
    },
    "file_bytes": {
        "type": int,
        "default": defaults.TARGET_FILE_BYTES,
        "help": "size of file to aim at",
    },
    "max_id": {
        "type": int,
        "help": "compare large payments only among the ids up to this",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so any failure gives a non-zero exit status."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("remitlens").setLevel(logging.INFO)
    args.pop("command")(build_session(), **args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="remitlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in _COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters)[1:]:
            if parameter == "query_name":
                _add_query_name_argument(subparser)
            else:
                subparser.add_argument(
                    f"--{parameter.replace('_', '-')}", **_OPTIONS[parameter]
                )
    return parser


def _add_query_name_argument(parser: argparse.ArgumentParser) -> None:
    queries = dict(sorted(all_queries().items()))
    parser.add_argument(
        "query_name", choices=queries, metavar="NAME", help="a query listed below"
    )
    parser.epilog = "\n".join(
        f"{name}\n    {query_fn.__doc__}" for name, query_fn in queries.items()
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter


def _open_database_table(
    spark: SparkSession, name: str, connections: int
) -> DatabaseTable:
    if not (database := Database.from_environment()):
        raise SystemExit(f"Set {URL_VARIABLE} to the database's JDBC address.")
    return DatabaseTable(spark, database, name, max_connections=connections)


def _export_and_preview(df: DataFrame, folder: str) -> None:
    """Export a DataFrame as CSV, then print the output path and a preview."""
    print(export_csv(df, folder))
    _show_preview(df)


def _show_preview(df: DataFrame) -> None:
    df.show(_PREVIEW_ROWS, truncate=False)
