"""Exactly-once writes from a stream into stored tables.

Spark may replay a micro-batch after a restart. To make writes idempotent, each table commits the
stream ID and position together with the data. State is stored in the tables and no watermark is
used, so late data is never dropped.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from remitlens.errors import TableStateError
from remitlens.sources import scratch
from remitlens.sources.tables import AdditiveTable, ParquetTable

# With a value of N, a running stream vacuums its superseded writes every N batches, and retains
# the previous N versions for concurrent readers.
RETAINED_VERSIONS_KEY = "spark.remitlens.keptVersions"


@dataclass(frozen=True)
class StreamPosition:
    """A position in a stream: a batch ID, plus a step for batches that span multiple commits."""

    stream_id: str
    batch_id: int
    step: int = 0

    def is_new_to(self, table: ParquetTable) -> bool:
        """Return whether this position is after the last one committed to `table`."""
        if table.properties.get("stream_id", self.stream_id) != self.stream_id:
            raise TableStateError(
                f"{table.folder.root} was filled from another checkpoint, so rows would be repeated"
            )
        return [self.batch_id, self.step] > table.properties.get("stream_position", [])

    @property
    def properties(self) -> dict[str, Any]:
        """The table properties that record this position in a commit."""
        return {
            "stream_id": self.stream_id,
            "stream_position": [self.batch_id, self.step],
        }


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Set a processing-time trigger such as '1 minute', or `availableNow` if none is given."""
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    table: ParquetTable,
    batch_handler: Callable[[DataFrame, StreamPosition], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a `foreachBatch` query, checkpointing in `table`'s folder to keep the two together."""
    checkpoint = table.folder.root / "_checkpoint"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads((checkpoint / "metadata").read_text())["id"]
        with scratch.scope():
            batch_handler(batch_df, StreamPosition(stream_id, batch_id))
        vacuum_old_writes(table, batch_id)

    writer = stream_df.writeStream.option(
        "checkpointLocation", str(checkpoint)
    ).foreachBatch(process_batch)
    return with_trigger(writer, interval).start()


def vacuum_old_writes(table: ParquetTable, batch_id: int) -> None:
    """Periodically delete this stream's writes that no retained table version references."""
    retained_versions = max(int(table.spark.conf.get(RETAINED_VERSIONS_KEY, "100")), 1)
    if (batch_id + 1) % retained_versions == 0:
        table.folder.expire(retained_versions)


def add_once(table: AdditiveTable, change: DataFrame, position: StreamPosition) -> None:
    """Append a batch's partial aggregates, skipping batches that are already committed."""
    if position.is_new_to(table):
        table.add(change, **position.properties)
