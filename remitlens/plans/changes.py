"""Payment corrections from a change log that may contain duplicate and out-of-order records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from remitlens.operators.joins import materialize_lookup


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each payment, breaking ties by the highest `change_id`.

    Spark also applies the one-row-per-id limit before the shuffle, so hot ids don't cause skew.
    """
    latest_first_window = Window.partitionBy("transaction_id").orderBy(
        desc("changed_at"), desc("change_id")
    )
    ranked = changes.withColumn("_age", row_number().over(latest_first_window))
    return ranked.filter(col("_age") == 1).drop("_age")


def get_upsert_rows(latest_changes: DataFrame) -> DataFrame:
    """Return the payments to insert or update, with their `change_id`."""
    return latest_changes.filter(~col("is_deleted")).drop("changed_at", "is_deleted")


def get_superseded_rows(payments: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return the rows for payments that `latest_changes` updates or deletes."""
    return payments.join(
        materialize_lookup(latest_changes.select("transaction_id")),
        "transaction_id",
        "left_semi",
    )
