"""Build the analytics tables after a load, and validate them against the fact table."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from remitlens.defaults import CUTOFF
from remitlens.errors import DataCheckError
from remitlens.functions.arithmetic import checksum, coalesce_zero
from remitlens.functions.times import in_main_period, payment_date
from remitlens.jobs.summary import build_summary
from remitlens.jobs.warehouse import Warehouse
from remitlens.operators.frames import explode_variants, union_all
from remitlens.schema import ACCOUNT_DAY_KEY
from remitlens.sources.scratch import materialize
from remitlens.sources.tables import StoredTable

_SUMMARY_PATH = "by_daily_frequency"


def build_analytics_layer(
    payments: DataFrame,
    warehouse: Warehouse,
    cutoff: date = CUTOFF,
    fact_version: int | None = None,
) -> DataFrame:
    """Write the three layouts and the summary, and return one row of metrics per access path.

    Each table is replaced in one commit, so rerunning after an interruption leaves one complete
    layer. Raises DataCheckError if a table's counts or checksum differ from those of `payments`.

    `fact_version` is the version of the warehouse's fact table that `payments` were read from.
    Analyses use the layouts for as long as that version is the latest.
    """
    layouts = {
        "by_time": warehouse.by_time(),
        "by_sender": warehouse.by_sender(),
        "by_currency_amount": warehouse.by_currency_amount(),
    }
    summary = warehouse.summary()
    for layout in layouts.values():
        layout.replace(payments, fact_version=fact_version)
    build_summary(payments, summary, cutoff, rebuild=True, fact_version=fact_version)

    actual = materialize(_compute_actual_metrics(layouts, summary))
    expected = _compute_expected_metrics(layouts, payments, cutoff)
    if mismatches := set(actual.drop("row_count").collect()) - set(expected.collect()):
        paths = ", ".join(sorted(row.access_path for row in mismatches))
        raise DataCheckError(f"these access paths don't match the fact table: {paths}")
    return actual.select(
        "access_path", "row_count", "transaction_count", "laundering_count"
    )


def _compute_actual_metrics(
    layouts: Mapping[str, StoredTable], summary: StoredTable
) -> DataFrame:
    """Compute metrics from the rows stored in each table."""
    metrics = _build_layout_aggregates(layouts)
    count_columns = map(col, ("daily_transaction_count", "daily_laundering_count"))
    metrics[_SUMMARY_PATH] = _build_metric_aggregates(
        _SUMMARY_PATH, ACCOUNT_DAY_KEY, *count_columns
    )
    metric_dfs = (
        table.read().select(
            explode_variants({**metrics[path], "row_count": count("*")})
        )
        for path, table in {**layouts, _SUMMARY_PATH: summary}.items()
    )
    return union_all(*metric_dfs)


def _compute_expected_metrics(
    layouts: Mapping[str, StoredTable], payments: DataFrame, cutoff: date
) -> DataFrame:
    """Compute each table's expected metrics in a single pass over the payments."""
    metrics = _build_layout_aggregates(layouts)
    in_main = in_main_period(cutoff)
    metrics[_SUMMARY_PATH] = _build_metric_aggregates(
        _SUMMARY_PATH,
        ACCOUNT_DAY_KEY,
        when(in_main, 1),
        when(in_main, col("is_laundering")),
    )
    dated_payments = payments.withColumn("transaction_date", payment_date())
    return dated_payments.select(explode_variants(*metrics.values()))


def _build_layout_aggregates(
    layouts: Mapping[str, StoredTable],
) -> dict[str, dict[str, Column]]:
    payment_count = lit(1)
    label = col("is_laundering")
    return {
        path: _build_metric_aggregates(
            path,
            [name for name in table.schema if name != "copies"],
            payment_count,
            label,
        )
        for path, table in layouts.items()
    }


def _build_metric_aggregates(
    path: str, columns: Collection[str], payment_count: Column, laundering_count: Column
) -> dict[str, Column]:
    """Build aggregates over rows that each represent `payment_count` payments sharing `columns`."""
    return {
        "access_path": lit(path),
        "transaction_count": coalesce_zero(F.sum(payment_count)),
        "laundering_count": F.sum(laundering_count),
        "checksum": checksum(columns, payment_count),
    }
