"""Shard a corpus using best-fit-decreasing bin packing, co-locating documents in the same group.

Spark aggregates and sorts the groups. Only the histogram of group sizes is collected to the driver.
A corpus of B bytes has at most sqrt(2 B) distinct sizes: 14 million for 100 TB in the worst case.
Shard assignments are broadcast as runs of sorted groups, a few per shard.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, xxhash64

from remitlens.llm import documents
from remitlens.llm.packing import Histogram, Packing, best_fit_decreasing, pack_evenly
from remitlens.operators.ranking import with_rank
from remitlens.operators.running import running_sum, with_running_aggregates
from remitlens.sources import scratch
from remitlens.sources.tables import range_partition_and_sort

# Per-record storage overhead in a shard, such as a length prefix.
RECORD_OVERHEAD_BYTES = 8


def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shard_count: int | None = None,
    group_by: str = "text",
) -> DataFrame:
    """Add `size` in bytes, a zero-based `shard`, and a contiguous zero-based `slot` within the shard.

    Pass either `capacity` in bytes, to use as few shards as the heuristic allows, or `shard_count`,
    to balance the shards by finding the smallest capacity that fits within that count. Rows with
    the same `group_by` value share a shard; a group larger than the capacity gets its own.

    Null text counts as zero bytes, and nulls in `group_by` form one group. Groups of equal size are
    ordered by hash, so the result is deterministic. Duplicate rows and rows with null ids each get
    a slot. Existing `size`, `shard` and `slot` columns are overwritten, and all others are passed
    through. Long texts count in full, and empty input returns no rows.
    """
    if (capacity is None) == (shard_count is None) or (
        capacity or shard_count or 0
    ) < 1:
        raise ValueError("Give either a positive capacity or a positive shard_count.")
    if capacity:
        pack = partial(best_fit_decreasing, capacity=capacity)
    else:
        pack = partial(pack_evenly, bin_count=shard_count)

    group_column, assignment_column = (
        documents.make_unique_column_name(docs, base_name)
        for base_name in ("group_hash", "place")
    )
    with_sizes = docs.withColumns(
        {group_column: xxhash64(group_by), "size": _record_size()}
    )
    members = with_sizes.groupBy(col(group_column).alias("group"), "doc_id").agg(
        count("*").alias("rows"), F.sum("size").alias("bytes")
    )
    assignments = _assign_shard_slots(
        scratch.materialize(members), pack
    ).withColumnRenamed("group", group_column)
    assigned = documents.join_decisions(
        with_sizes, assignments, assignment_column, keys=(group_column, "doc_id")
    )
    slot = col(assignment_column)["first_slot"] + col(assignment_column)["repeat"]
    return assigned.withColumns(
        {"shard": col(assignment_column)["shard"], "slot": slot}
    ).drop(group_column, assignment_column)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new Parquet directory, partitioned by shard in slot order."""
    range_partition_and_sort(sharded, "shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _record_size() -> Column:
    return (
        octet_length(documents.text_or_empty()).cast("bigint") + RECORD_OVERHEAD_BYTES
    )


def _assign_shard_slots(
    members: DataFrame, pack: Callable[[Histogram], Packing]
) -> DataFrame:
    """Return the shard and first slot for each (`group`, `doc_id`) pair."""
    group_sizes = scratch.materialize(
        members.groupBy("group").agg(F.sum("bytes").alias("bytes"))
    )
    with_shards = scratch.materialize(
        members.join(_assign_groups_to_shards(group_sizes, pack), "group")
    )
    running_counts = with_running_aggregates(
        with_shards, ["shard"], ["group", "doc_id"], end=running_sum(col("rows"))
    )
    first_slot = col("end") - col("rows")
    return running_counts.select(
        "group", "doc_id", "rows", "shard", first_slot.alias("first_slot")
    )


def _assign_groups_to_shards(
    group_sizes: DataFrame, pack: Callable[[Histogram], Packing]
) -> DataFrame:
    histogram = (
        group_sizes.groupBy("bytes")
        .count()
        .toArrow()
        .sort_by([("bytes", "descending")])
    )
    packing = pack(np.column_stack([column.to_numpy() for column in histogram.columns]))
    sc = group_sizes.sparkSession.sparkContext
    broadcast_runs = sc.broadcast(
        (np.array(packing.firsts), np.array(packing.bins, np.int32))
    )

    def look_up_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_starts, shards = broadcast_runs.value
        for batch in batches:
            run_indices = (
                np.searchsorted(run_starts, batch["rank"].to_numpy() - 1, side="right")
                - 1
            )
            yield pa.record_batch(
                {"group": batch["group"], "shard": shards[run_indices]}
            )

    ranked = with_rank(group_sizes, [], [-col("bytes"), "group"], "rank")
    return scratch.materialize(
        ranked.mapInArrow(look_up_shards, "group bigint, shard int")
    )
