"""Detect duplicate payments and redelivered files.

Identical payments can be legitimate, so these plans report duplicates but never remove them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    lit,
    sha2,
    substring,
    xxhash64,
)

from remitlens.functions.arithmetic import coalesce_zero
from remitlens.operators.frames import named, union_all
from remitlens.operators.joins import materialize_lookup
from remitlens.operators.ranking import with_rank
from remitlens.operators.running import (
    running_max_exclusive,
    running_sum,
    with_running_aggregates,
)
from remitlens.plans.cleaning import is_data_line
from remitlens.schema import FIELDS, PAYMENTS_SCHEMA
from remitlens.sources.scratch import materialize


def find_duplicate_payments(payments: DataFrame) -> DataFrame:
    """Return one row per duplicated payment, with its copy count and id range."""
    agg_exprs = {
        "first_id": F.min("transaction_id"),
        "last_id": F.max("transaction_id"),
        "copy_count": count("*"),
    }
    copy_counts = payments.groupBy(*FIELDS).agg(*named(agg_exprs))
    return copy_counts.filter(col("copy_count") > 1).select(*agg_exprs, *FIELDS)


def find_reloaded_runs(payments: DataFrame, min_rows: int = 5) -> DataFrame:
    """Find runs of consecutive ids that duplicate earlier rows at a constant id offset.

    Such runs indicate a load that ran twice; legitimate duplicates are scattered.
    """
    row_id = col("transaction_id")
    with_previous_id = with_running_aggregates(
        payments.select(*PAYMENTS_SCHEMA),
        FIELDS,
        [row_id],
        twin_id=running_max_exclusive(row_id),
    )
    duplicates = with_previous_id.select(
        row_id, (row_id - col("twin_id")).alias("id_offset")
    ).dropna()
    # Gaps and islands: within an offset, id minus rank is constant across consecutive ids.
    return (
        with_rank(materialize(duplicates), ["id_offset"], [row_id], "place")
        .groupBy("id_offset", row_id - col("place"))
        .agg(
            F.min(row_id).alias("first_id"),
            F.max(row_id).alias("last_id"),
            count("*").alias("row_count"),
        )
        .filter(col("row_count") >= min_rows)
        .select("first_id", "last_id", "row_count", "id_offset")
    )


def find_redelivered_files(lines: DataFrame) -> DataFrame:
    """Map each file to the first file, by name, with the same data lines in the same order.

    A file's fingerprint is the sum of the SHA-256 digests of its numbered data lines. The sums can
    be computed in parallel and avoid pairwise file comparisons.
    """
    numbered = with_rank(
        lines.filter(is_data_line()), ["file_name"], ["line_no"], "place"
    )
    digests = numbered.withColumn(
        "digest", sha2(concat_ws(":", "place", "line_text"), 256)
    )
    digest_chunks = (
        conv(substring("digest", start, 16), 16, 10) for start in (1, 17, 33, 49)
    )
    fingerprint = array(
        *(F.sum(chunk.cast("decimal(28,0)")) for chunk in digest_chunks)
    )
    file_stats = materialize(
        digests.groupBy("file_name").agg(
            count("*").alias("line_count"), fingerprint.alias("fingerprint")
        )
    )
    originals = file_stats.groupBy("fingerprint").agg(
        F.min("file_name").alias("original_file")
    )
    original_file = coalesce("original_file", "file_name")
    return (
        lines.select("file_name")
        .distinct()
        .join(
            file_stats.join(materialize_lookup(originals), "fingerprint"),
            "file_name",
            "left",
        )
        .select(
            "file_name",
            coalesce_zero("line_count").alias("line_count"),
            original_file.alias("original_file"),
            (original_file != col("file_name")).alias("is_repeat"),
        )
    )


def find_missing_payments(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the delivered payments missing from `stored`, as a multiset difference.

    If a payment is stored m times, its m delivered copies with the lowest `row_id` are excluded.
    """
    # Prefilter by hash to discard most stored payments; the rest are compared on all fields.
    payment_hash = xxhash64(*FIELDS)
    hashes = materialize_lookup(
        delivered.select(payment_hash.alias("delivered_hash")).distinct()
    )
    negated_counts = (
        stored.join(hashes, payment_hash == col("delivered_hash"), "left_semi")
        .groupBy(*FIELDS)
        .agg((-count("*")).alias("copies"))
    )
    # Each payment's running sum starts at minus its stored count; each delivered copy adds one.
    deltas = union_all(
        materialize(negated_counts), delivered.withColumn("copies", lit(1))
    )
    running_counts = with_running_aggregates(
        deltas, FIELDS, ["row_id"], balance=running_sum(col("copies"))
    )
    return running_counts.filter(col("balance") > 0).select(*delivered.columns)
