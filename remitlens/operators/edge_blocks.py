"""A block-partitioned, weighted, undirected graph for iterative community detection.

Edges are shuffled once, to the block of their source vertex. In each iteration, a block receives one
packed message from each adjacent block, holding the communities of its neighbours there. Both blocks
can derive those vertices from their own edges, so messages carry no vertex ids or edge weights.

A hub is a vertex with too many edges for one block. Each of its edges is stored in the block of the
other endpoint, and the hub is replicated to every block.
"""

import sys
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from remitlens.operators.skew import task_limit
from remitlens.sources import scratch

# Pickle this module by value, so executors need its dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_SCHEMA = "block bigint, members binary, edges binary, routes binary"
_MESSAGE_SCHEMA = "block bigint, sender bigint, values binary"
_CANDIDATE_SCHEMA = "vertex bigint, strength double, community bigint, volume double, weight double, is_own boolean"
_SCORED_CANDIDATE_TYPE = (
    "struct<gain double, is_own boolean, volume double, community bigint>"
)


class EdgeBlocks:
    """Edges partitioned into blocks.

    The input must contain each edge in both directions. It is read twice, so materialize it first.
    `strengths` holds the weighted degree of each `vertex`, and `total` is their sum.
    """

    def __init__(self, edges: DataFrame):
        spark = edges.sparkSession
        edges = edges.withColumn("weight", col("weight").cast("double"))
        vertices = scratch.save(
            edges.groupBy(col("src").alias("vertex")).agg(
                F.sum("weight").alias("strength"), count("*").alias("degree")
            ),
            total=F.sum("strength"),
            edge_count=F.sum("degree"),
        )
        self.strengths = vertices.rows.drop("degree")
        self.total = vertices.figures["total"] or 1
        edge_count = vertices.figures["edge_count"] or 0
        edges_per_task = task_limit(spark, edge_count)
        self._block_count = edge_count // edges_per_task + 1
        # Safe to collect: there are fewer hubs than blocks.
        hub_strengths = dict(
            vertices.rows.filter(col("degree") > edges_per_task)
            .drop("degree")
            .collect()
        )
        self.hubs = list(hub_strengths)

        block = when(self._is_hub("src"), self._home("dst")).otherwise(
            self._home("src")
        )
        dst_block = when(self._is_hub("dst"), block).otherwise(self._home("dst"))
        assigned_edges = edges.select(
            "src", "dst", "weight", block.alias("block"), dst_block.alias("far")
        )
        indexed_blocks = assigned_edges.groupBy("block").applyInArrow(
            lambda block_edges: _build_block_index(block_edges, hub_strengths),
            _BLOCK_SCHEMA,
        )
        self._stored = scratch.save(indexed_blocks)
        self._tasks = min(
            self._block_count, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self._blocks = self._stored.rows.repartition(self._tasks, "block")
        self._news: DataFrame | None = None

    def __enter__(self) -> "EdgeBlocks":
        self._blocks.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._forget_news()
        self._blocks.unpersist()
        self._stored.folder.remove()

    def announce(self, membership: DataFrame) -> DataFrame:
        """Build the messages for each block from every `vertex`, its `community` and `volume`."""
        all_blocks = sequence(lit(0), lit(self._block_count - 1))
        vertex_blocks = when(self._is_hub("vertex"), all_blocks).otherwise(
            array(self._home("vertex"))
        )
        members = membership.select(
            "vertex", "community", "volume", explode(vertex_blocks).alias("block")
        )
        routes = self._blocks.select("block", "routes").groupBy("block")
        messages = routes.cogroup(members.groupBy("block")).applyInArrow(
            _build_messages, _MESSAGE_SCHEMA
        )
        if self.hubs:
            # `hub_offers` also reads the messages, so cache them to avoid a second shuffle.
            self._forget_news()
            messages = self._news = messages.repartition(self._tasks, "block").persist()
        return messages

    def best_offers(self, messages: DataFrame) -> DataFrame:
        """Return the current (`own`) and `best` candidate community of each non-hub vertex."""
        schema = f"vertex bigint, strength double, best {_SCORED_CANDIDATE_TYPE}, own {_SCORED_CANDIDATE_TYPE}"
        return self._visit(
            messages, partial(_select_best_candidates, self.total), schema
        )

    def hub_offers(self, messages: DataFrame) -> DataFrame:
        """Return the per-block `weight` from each hub to its own and neighbouring communities."""
        return self._visit(messages, _compute_hub_candidates, _CANDIDATE_SCHEMA)

    def between_communities(self, messages: DataFrame) -> DataFrame:
        """Return community-to-community edges, with weights summed within each block."""
        return self._visit(
            messages,
            _aggregate_community_edges,
            "src bigint, dst bigint, weight double",
        )

    def _visit(self, messages: DataFrame, func: Callable, schema: str) -> DataFrame:
        cogrouped = (
            self._blocks.drop("routes")
            .groupBy("block")
            .cogroup(messages.groupBy("block"))
        )
        return cogrouped.applyInArrow(
            lambda stored, block_messages: func(_open(stored, block_messages)), schema
        )

    def _forget_news(self) -> None:
        if self._news is not None:
            self._news.unpersist()

    def _home(self, vertex_col: str) -> Column:
        return pmod(xxhash64(col(vertex_col).cast("bigint")), self._block_count)

    def _is_hub(self, vertex_col: str) -> Column:
        return col(vertex_col).isin(self.hubs)


class _Block(NamedTuple):
    """A deserialized block: its member vertices, edges and community assignments.

    `near` and `far` are each edge's source and destination indices into `community` and `volume`,
    which list the block's own members first.
    """

    vertex: np.ndarray
    strength: np.ndarray
    is_hub: np.ndarray
    near: np.ndarray
    far: np.ndarray
    weight: np.ndarray
    community: np.ndarray
    volume: np.ndarray


def _build_block_index(edges: pa.Table, hub_strengths: dict[int, float]) -> pa.Table:
    block = edges["block"][0].as_py()
    src, dst, weight, dst_block = (
        edges[name].to_numpy() for name in ("src", "dst", "weight", "far")
    )
    hub_ids = np.array(list(hub_strengths), np.int64)
    members = np.union1d(src, hub_ids)
    src_idx = np.searchsorted(members, src)
    dst_idx = np.searchsorted(members, dst)
    strength = np.bincount(src_idx, weight, len(members))
    strength[np.searchsorted(members, hub_ids)] = list(hub_strengths.values())

    is_remote = dst_block != block
    dst_idx[is_remote] = (
        len(members) + _factorize_pairs(dst_block[is_remote], dst[is_remote])[1]
    )
    route_idx = np.flatnonzero(is_remote)[
        _factorize_pairs(dst_block[is_remote], src_idx[is_remote])[0]
    ]
    unique_idx, inverse_idx = _factorize_pairs(src_idx, dst_idx)
    packed = {
        "members": _pack(members, strength, np.isin(members, hub_ids).astype(np.int64)),
        "edges": _pack(
            src_idx[unique_idx], dst_idx[unique_idx], np.bincount(inverse_idx, weight)
        ),
        "routes": _pack(dst_block[route_idx], src_idx[route_idx]),
    }
    return pa.Table.from_pylist([{"block": block, **packed}])


def _build_messages(stored: pa.Table, members: pa.Table) -> pa.Table:
    if not stored.num_rows:
        return pa.table({})
    block = stored["block"][0].as_py()
    sorted_members = members.sort_by("vertex")
    community = sorted_members["community"].to_numpy()
    volume = sorted_members["volume"].to_numpy()
    dst_block, src_idx = _unpack(stored["routes"][0], "qq")
    receivers, offsets = np.unique(dst_block, return_index=True)
    routes = {
        block: slice(None),
        **dict(zip(receivers.tolist(), np.split(src_idx, offsets[1:]))),
    }
    payloads = [
        _pack(community[member_idx], volume[member_idx])
        for member_idx in routes.values()
    ]
    return pa.table(
        {"block": list(routes), "sender": [block] * len(routes), "values": payloads}
    )


def _open(stored: pa.Table, messages: pa.Table) -> _Block:
    senders = messages["sender"].to_numpy()
    local_first_order = np.lexsort((senders, senders != stored["block"][0].as_py()))
    membership = zip(
        *(_unpack(messages["values"][row], "qd") for row in local_first_order.tolist())
    )
    vertex, strength, is_hub = _unpack(stored["members"][0], "qdq")
    edges = _unpack(stored["edges"][0], "qqd")
    return _Block(
        vertex, strength, is_hub == 1, *edges, *map(np.concatenate, membership)
    )


def _compute_candidates(
    block: _Block, member_mask: np.ndarray
) -> dict[str, np.ndarray]:
    """Sum the edge weights from each selected member to its own and neighbouring communities.

    The result is sorted by vertex, then community.
    """
    members = np.flatnonzero(member_mask)
    edge_mask = member_mask[block.near] & (block.near != block.far)
    src_idx = np.r_[members, block.near[edge_mask]]
    dst_idx = np.r_[members, block.far[edge_mask]]
    weight = np.r_[np.zeros(len(members)), block.weight[edge_mask]]
    unique_idx, inverse_idx = _factorize_pairs(src_idx, block.community[dst_idx])
    src_idx = src_idx[unique_idx]
    dst_idx = dst_idx[unique_idx]
    return {
        "vertex": block.vertex[src_idx],
        "strength": block.strength[src_idx],
        "community": block.community[dst_idx],
        "volume": block.volume[dst_idx],
        "weight": np.bincount(inverse_idx, weight).astype(np.float64),
        "is_own": block.community[dst_idx] == block.community[src_idx],
    }


def _compute_hub_candidates(block: _Block) -> pa.Table:
    return pa.table(_compute_candidates(block, block.is_hub))


def _select_best_candidates(total: float, block: _Block) -> pa.Table:
    vertex, strength, community, volume, weight, is_own = _compute_candidates(
        block, ~block.is_hub
    ).values()
    gain = weight - strength / total * np.where(is_own, volume - strength, volume)
    criteria = {
        "gain": gain,
        "is_own": is_own,
        "volume": volume,
        "community": community,
    }
    best_idx = np.arange(len(vertex))
    for criterion in criteria.values():
        _, offsets, inverse_idx = np.unique(
            vertex[best_idx], return_index=True, return_inverse=True
        )
        best_idx = best_idx[
            criterion[best_idx]
            == np.maximum.reduceat(criterion[best_idx], offsets)[inverse_idx]
        ]
    candidates = pa.StructArray.from_arrays(list(criteria.values()), list(criteria))
    selected = {"best": candidates.take(best_idx), "own": candidates.filter(is_own)}
    return pa.table(
        {"vertex": vertex[best_idx], "strength": strength[best_idx], **selected}
    )


def _aggregate_community_edges(block: _Block) -> pa.Table:
    src = block.community[block.near]
    dst = block.community[block.far]
    unique_idx, inverse_idx = _factorize_pairs(src, dst)
    weight = np.bincount(inverse_idx, block.weight)
    return pa.table({"src": src[unique_idx], "dst": dst[unique_idx], "weight": weight})


def _factorize_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one input index per distinct pair, in sorted pair order, and the inverse indices."""
    major_codes, minor_codes = (
        np.unique(keys, return_inverse=True)[1] for keys in (major, minor)
    )
    pairs, inverse_idx = np.unique(
        major_codes * len(minor_codes) + minor_codes, return_inverse=True
    )
    unique_idx = np.empty(len(pairs), np.int64)
    unique_idx[inverse_idx] = np.arange(len(inverse_idx))
    return unique_idx, inverse_idx


def _pack(*columns: np.ndarray) -> bytes:
    """Compress columns of 8-byte numbers, byte-shuffling first because most bytes are zero."""
    byte_matrix = np.concatenate([column.view(np.uint8) for column in columns]).reshape(
        -1, 8
    )
    return byte_matrix.size.to_bytes(8) + pa.compress(
        byte_matrix.T.tobytes(), "zstd", asbytes=True
    )


def _unpack(value: pa.BinaryScalar, dtypes: str) -> list[np.ndarray]:
    """Decode the columns written by `_pack`, given one NumPy type code per column."""
    packed = value.as_py()
    decompressed = pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd")
    raw_bytes = np.frombuffer(decompressed, np.uint8).reshape(8, -1).T.flatten()
    return [
        column.view(dtype)
        for column, dtype in zip(np.split(raw_bytes, len(dtypes)), dtypes)
    ]
