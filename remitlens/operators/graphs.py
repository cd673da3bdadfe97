"""Directed graphs as DataFrames: vertex ids and edge partitioning for iterative algorithms.

A vertex is identified by a non-negative bigint `vertex`, and an edge runs from `src` to `dst`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from remitlens.operators.skew import find_hot_keys, task_limit

# The low bits of a vertex id are reserved for resolving hash collisions.
_COLLISION_BITS = 10


def with_vertex_ids(keys: DataFrame) -> DataFrame:
    """Add a unique, deterministic, pseudo-randomly ordered `vertex` id to distinct keys."""
    hashed = keys.withColumn("_hash", hashed_id(*keys.columns))
    collision_idx = (
        row_number().over(Window.partitionBy("_hash").orderBy(*keys.columns)) - 1
    )
    return hashed.select(*keys.columns, (col("_hash") + collision_idx).alias("vertex"))


def hashed_id(*key: str) -> Column:
    """Hash a key. The result equals its `vertex` id unless a lower key has the same hash."""
    return shiftleft(
        shiftrightunsigned(xxhash64(*key), _COLLISION_BITS + 1), _COLLISION_BITS
    )


def join_vertex_attributes(
    edges: DataFrame, values: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Inner join `values` on both endpoints, adding `columns` as `src_<name>` and `dst_<name>`."""
    for endpoint in ("src", "dst"):
        prefixed_cols = (col(name).alias(f"{endpoint}_{name}") for name in columns)
        edges = edges.join(
            values.select(col("vertex").alias(endpoint), *prefixed_cols), endpoint
        )
    return edges


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap `src` and `dst` on every edge."""
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


class Adjacency:
    """Edges partitioned by source once, so that each iteration shuffles only its messages.

    A hub's edges are salted across several shards and its value is replicated to each. The edges
    should be materialized, as cached partitions are recomputed from them after an executor is lost.
    """

    def __init__(self, edges: DataFrame):
        edge_count = edges.count()
        max_partitions = int(
            edges.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_partitions = min(
            edge_count // task_limit(edges.sparkSession, edge_count) + 1, max_partitions
        )
        self._hubs = find_hot_keys(edges, ["src"], edge_count)
        self._key = ["src"]
        if self._hubs is not None:
            self._key.append("_shard")
            shard = pmod(xxhash64(*edges.columns), "shards")
            edges = (
                self._with_shard_count(edges).withColumn("_shard", shard).drop("shards")
            )
        self._edges = edges.repartition(
            num_partitions, *self._key
        ).sortWithinPartitions(*self._key)

    def __enter__(self) -> "Adjacency":
        self._edges.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._edges.unpersist()

    def send(self, values: DataFrame) -> DataFrame:
        """Join `values` to their outgoing edges, returning each edge's destination as `vertex`."""
        senders = values.withColumnRenamed("vertex", "src")
        if self._hubs is not None:
            all_shards = explode(sequence(lit(0), col("shards") - 1))
            senders = self._with_shard_count(senders).withColumn("_shard", all_shards)
        messages = self._edges.join(senders, self._key).drop(*self._key, "shards")
        return messages.withColumnRenamed("dst", "vertex")

    def _with_shard_count(self, df: DataFrame) -> DataFrame:
        return df.join(self._hubs, "src", "left").fillna({"shards": 1})
