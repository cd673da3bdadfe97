"""Compare Spark results against reference SQL run in DuckDB."""

import re

import duckdb
import pyarrow as pa
import pytest

from remitlens.sources.datasets import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match, including row order if `sql` ends with ORDER BY."""
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(expected)
    is_sorted = re.search(r"(\n|\) )ORDER BY [^\n]*\Z", sql) is not None
    actual_rows, expected_rows = (
        _rows(table, is_sorted) for table in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == tuple(
            pytest.approx(v) if isinstance(v, float) else v for v in expected_row
        ), f"{actual_row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _rows(table: pa.Table, preserve_order: bool) -> list[tuple]:
    if not preserve_order:
        table = table.sort_by([(name, "ascending") for name in table.column_names])
    return list(zip(*(column.to_pylist() for column in table.columns)))
