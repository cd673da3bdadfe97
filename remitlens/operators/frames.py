"""Helpers for creating and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema

from remitlens.schema import Schema


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    columns = (
        lit(None).cast(data_type).alias(name) for name, data_type in schema.items()
    )
    return spark.range(1).select(*columns).limit(0)


def constant_frame(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a DataFrame of literals, such as a report's analysis names, from equal-length lists."""
    rows = (dict(zip(columns, map(lit, values))) for values in zip(*columns.values()))
    return spark.range(1, numPartitions=1).select(explode_variants(*rows))


def local_frame(
    spark: SparkSession, schema: Schema, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from in-memory rows, such as a file listing. Missing values become null."""
    empty_df = empty_frame(spark, schema)
    rows = list(rows)
    if not rows:
        return empty_df
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(empty_df.schema))
    )


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the columns of `schema` in order and cast them to its types."""
    return df.selectExpr(
        *(
            f"cast({name} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        )
    )


def explode_variants(*variants: Mapping[str, Column | str]) -> Column:
    """Build a generator column that expands each row into one row per variant in a single scan."""
    return inline(array(*(struct(*named(variant)) for variant in variants)))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sort_report(report: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a small, fixed-size report in one partition to avoid range sampling and a shuffle."""
    return report.coalesce(1).orderBy(*order_by)


def named(columns: Mapping[str, Column | str]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [_to_column(value).alias(name) for name, value in columns.items()]


def sum_columns(*names: str) -> list[Column]:
    """Build a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
