"""Helpers for null-safe joins and size-checked broadcasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from remitlens.sources import scratch

BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 32 * 1024 * 1024


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if it is within the size limits."""
    return broadcast_if_small(scratch.save(df))


def broadcast_if_small(saved: scratch.Saved) -> DataFrame:
    """Return the saved DataFrame, with a broadcast hint if it is within the row and byte limits.

    Larger DataFrames fall back to shuffling both sides of the join, which lets adaptive query
    execution split a skewed key across tasks.
    """
    is_small = (
        saved.row_count <= BROADCAST_MAX_ROWS
        and saved.folder.size() <= BROADCAST_MAX_BYTES
    )
    return broadcast(saved.rows) if is_small else saved.rows


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on the shared `keys` using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
