"""Reconcile loaded data against its source files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, struct, when

from remitlens.errors import DataCheckError
from remitlens.functions.arithmetic import coalesce_zero
from remitlens.operators.frames import explode_variants, union_all


def reconcile(files: DataFrame, source: DataFrame, target: DataFrame) -> DataFrame:
    """Run six checks per file in `files`: row count, label sum, 0/1 counts and min/max timestamp.

    `source` and `target` have one row per line, with `file_name` and the parsed timestamp and label
    (null if invalid). Files flagged `is_hidden` couldn't be read and fail every check.
    """
    columns = ("file_name", "transaction_time", "is_laundering")
    combined = union_all(
        files.select("file_name", "is_hidden", lit("file").alias("side")),
        source.select(*columns, lit("expected").alias("side")),
        target.select(*columns, lit("actual").alias("side")),
    )
    expected, actual = _reconciliation_metrics("expected"), _reconciliation_metrics(
        "actual"
    )
    unreadable_marker = when(bool_or("is_hidden"), "unreadable name")
    expected = {
        name: coalesce(unreadable_marker, metric) for name, metric in expected.items()
    }
    file_metrics = combined.groupBy("file_name").agg(
        bool_or(col("side") == "file").alias("is_delivered"),
        struct(*(metric.alias(name) for name, metric in expected.items())).alias(
            "source"
        ),
        struct(*(metric.alias(name) for name, metric in actual.items())).alias("table"),
    )
    check_variants = (
        {
            "check_name": lit(name),
            "expected": f"source.{name}",
            "actual": f"table.{name}",
        }
        for name in expected
    )
    return (
        file_metrics.filter("is_delivered")
        .select("file_name", explode_variants(*check_variants))
        .withColumn("passed", col("expected").eqNullSafe(col("actual")))
    )


def require_passed(checks: DataFrame) -> DataFrame:
    """Return `checks` if all passed; otherwise raise DataCheckError."""
    if failed := checks.filter(~col("passed")).first():
        raise DataCheckError(
            f"{failed.file_name}: {failed.check_name} is {failed.actual},"
            f" expected {failed.expected}"
        )
    return checks


def _reconciliation_metrics(side: str) -> dict[str, Column]:
    matches_side = col("side") == side
    label, time = (
        when(matches_side, col(name)) for name in ("is_laundering", "transaction_time")
    )
    metrics = {
        "transaction_count": count_if(matches_side),
        "laundering_count": coalesce_zero(F.sum(label)),
        "label_0_count": count_if(label == 0),
        "label_1_count": count_if(label == 1),
        "earliest_time": F.min(time),
        "latest_time": F.max(time),
    }
    return {name: metric.cast("string") for name, metric in metrics.items()}
