"""Maintain the latest change for each payment from a change data capture (CDC) stream."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from remitlens.plans.changes import get_latest_changes
from remitlens.schema import CHANGES_SCHEMA
from remitlens.sources.tables import AdditiveTable
from remitlens.streaming.batches import add_once, start_foreach_batch


class LatestChangeTable(AdditiveTable):
    """The latest change per payment. Tombstones are kept so older changes can't undo a delete."""

    schema = CHANGES_SCHEMA

    def combine(self, df: DataFrame) -> DataFrame:
        return get_latest_changes(df)


def maintain_latest_changes(
    changes: DataFrame, table: LatestChangeTable, every: str | None = None
) -> StreamingQuery:
    """Upsert each batch of changes, tolerating out-of-order and duplicate events."""
    return start_foreach_batch(
        changes.select(*CHANGES_SCHEMA), table, partial(add_once, table), every
    )
