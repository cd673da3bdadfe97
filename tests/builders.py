"""Test data builders and helpers. All banks, accounts and payments are synthetic."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from itertools import product
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from remitlens.schema import CHANGES_SCHEMA, PAYMENTS_SCHEMA, Schema, to_ddl
from remitlens.sources.tables import ParquetTable

CSV_HEADER = (
    "time,bank,account,bank,account,received,currency,paid,currency,format,label"
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "tinyint": pa.int8(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(20,2)": pa.decimal128(20, 2),
    "decimal(16,8)": pa.decimal128(16, 8),
}


def make_arrow_table(schema: Schema, rows: list) -> pa.Table:
    """Build an Arrow table from tuples in schema order, or dicts where missing columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema({n: _ARROW_TYPES[t] for n, t in schema.items()})
    )


def make_df(spark: SparkSession, schema: Schema, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def at(day: int, hour: int = 12, minute: int = 0) -> datetime:
    """Return a timestamp in September 2022."""
    return datetime(2022, 9, day, hour, minute)


def payment(
    transaction_id: int, payer="A", payee="B", time=at(1), amount="10", label=0, **more
):
    decimal_amount = amount and Decimal(amount)
    values = (
        transaction_id,
        time,
        "01",
        payer,
        "01",
        payee,
        decimal_amount,
        "Mark",
        decimal_amount,
        "Mark",
        "Giro",
    )
    return {**dict(zip(PAYMENTS_SCHEMA, (*values, label))), **more}


def payments(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, PAYMENTS_SCHEMA, list(rows))


def make_change_log(spark: SparkSession, *changes: tuple[int, dict | int]) -> DataFrame:
    """Build a change log from `(day, payment)` upserts and `(day, transaction_id)` deletes."""
    rows = [
        {"change_id": day, "changed_at": at(day), "is_deleted": isinstance(change, int)}
        | ({"transaction_id": change} if isinstance(change, int) else change)
        for day, change in changes
    ]
    return make_df(spark, CHANGES_SCHEMA, rows)


def make_csv_line(
    payer: str = "A", day: int = 1, amount: str = "10.00", label: str = "0"
) -> str:
    """Build one line of an input CSV file."""
    return f"2022/09/{day:02d} 12:00,01,{payer},01,B,{amount},Mark,{amount},Mark,Giro,{label}"


def generate_strings(alphabet: str, max_length: int) -> list[str]:
    """Generate all strings of 1 to `max_length` characters from `alphabet`."""
    lengths = range(1, max_length + 1)
    return [
        "".join(chars)
        for length in lengths
        for chars in product(alphabet, repeat=length)
    ]


def write_input_csv(folder: Path, name: str, *lines: str) -> str:
    """Write a CSV file with a header row and return its folder."""
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(
        "".join(f"{line}\n" for line in (CSV_HEADER, *lines)).encode()
    )
    return str(folder)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only `columns`."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=nulls_first)


def nulls_first(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_result_and_scan_rows(df: DataFrame) -> tuple[int, int]:
    """Return the row counts of `df` and its first scan. Adaptive execution must be disabled."""
    result_count = len(df.collect())
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return result_count, scan.metrics().apply("numOutputRows").value()


def inject_failure(df: DataFrame, transaction_id: int) -> DataFrame:
    """Return a DataFrame that raises an error when the given transaction is evaluated."""
    return df.filter(
        f"assert_true(transaction_id <> {transaction_id}, 'made-up failure') IS NULL"
    )


@contextmanager
def stopping(table: ParquetTable, after_commits: int = 0) -> Iterator[None]:
    """Simulate a failure between write and commit on `table`, and assert that the block raises."""
    last_version = table.folder.version + after_commits
    original_commit = table.folder.commit

    def commit_or_fail(*args, **properties):
        if table.folder.version == last_version:
            raise OSError("made-up failure")
        original_commit(*args, **properties)

    with patch.object(table.folder, "commit", commit_or_fail):
        with pytest.raises(Exception, match="made-up failure"):
            yield
