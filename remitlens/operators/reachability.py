"""Graph reachability algorithms. They iterate to convergence, so path length is unbounded.

Components are found by propagating the minimum vertex id. Edge propagation alone would take one
iteration per hop, so each iteration adds two shortcuts: a vertex adopts its parent's label (pointer
jumping) and sends its new label to its previous parent (hooking). A cycle or bidirectional chain of
100,000 vertices then converges in a few dozen iterations. The iteration count can still grow with
length only for strongly connected components that are long chains of directed cycles.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from remitlens.functions.times import epoch_micros
from remitlens.operators.frames import empty_frame, explode_variants, union_all
from remitlens.operators.graphs import Adjacency, join_vertex_attributes, reverse_edges
from remitlens.operators.running import as_of_join
from remitlens.sources import scratch

# Keep trimming while each pass retains at most this fraction of the edges.
_TRIM_RATIO_THRESHOLD = 0.9
# A temporal search that hasn't converged after this many single hops is traversing long chains.
_SINGLE_HOPS_PER_ROUND = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each vertex in `edges`, treating the graph as undirected."""
    directed_edges = edges.select("src", "dst")
    bidirectional_edges = directed_edges.unionByName(reverse_edges(directed_edges))
    with Adjacency(bidirectional_edges) as adjacency:

        def build_messages(state: DataFrame, lowered: DataFrame) -> DataFrame:
            return union_all(
                adjacency.send(lowered.select("vertex", "component")),
                _lookup_parent_values(state, "component"),
                lowered.select(col("former.component").alias("vertex"), "component"),
            )

        initial_messages = bidirectional_edges.select("dst", least("src", "dst")).toDF(
            "vertex", "component"
        )
        return _propagate_min_until_converged(
            initial_messages, build_messages
        ).rows.drop("former")


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each vertex's strongly connected `component`. Singletons may be omitted.

    If a vertex's minimum ancestor is also its minimum descendant, it belongs to that ancestor's
    component. Vertices within any other component also share both labels, so only edges whose
    endpoints have matching labels are kept for the next pass.
    """
    component_dfs = [
        empty_frame(edges.sparkSession, {"vertex": "bigint", "component": "bigint"})
    ]
    non_loop_edges = edges.select("src", "dst").filter(col("src") != col("dst"))
    remaining = _trim_acyclic_edges(scratch.save(non_loop_edges))
    while remaining.row_count:
        min_labels = _find_min_ancestor_and_descendant(remaining.rows)
        is_resolved = col("ancestor") == col("descendant")
        component_dfs.append(
            min_labels.filter(is_resolved)
            .drop("descendant")
            .toDF("vertex", "component")
        )
        unresolved = min_labels.filter(~is_resolved).withColumn(
            "part", struct("ancestor", "descendant")
        )
        labels_match = col("src_part") == col("dst_part")
        internal_edges = join_vertex_attributes(
            remaining.rows, unresolved, ["part"]
        ).filter(labels_match)
        remaining = _trim_acyclic_edges(
            remaining.replace(internal_edges.select("src", "dst"))
        )
    return union_all(*component_dfs)


def compute_earliest_arrivals(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each vertex's earliest arrival time from `sources` as `reached_at`.

    Both inputs have a `time` column, and times must strictly increase along a path. Each round runs
    a few single hops, prunes edges that can no longer improve an arrival time, and traverses chains
    of the remaining edges by pointer jumping.
    """
    edges = edges.select("src", "dst", "time")
    arrivals = _as_arrivals(sources)
    while True:
        with Adjacency(edges) as adjacency:
            state = _propagate_min_until_converged(
                arrivals, partial(_expand_frontier, adjacency), _SINGLE_HOPS_PER_ROUND
            )
        arrivals = state.rows.drop("former")
        if not state.figures["lowered"]:
            return arrivals
        edges_with_arrivals = edges.join(
            arrivals.withColumnRenamed("vertex", "dst"), "dst", "left"
        )
        can_improve = isnull("reached_at") | (col("time") < col("reached_at"))
        edges = scratch.materialize(
            edges_with_arrivals.filter(can_improve).select("src", "dst", "time")
        )
        arrivals = _apply_pointer_jumping(edges, arrivals)


def _as_arrivals(df: DataFrame) -> DataFrame:
    return df.select("vertex", col("time").alias("reached_at"))


def _expand_frontier(
    adjacency: Adjacency, _: DataFrame, lowered: DataFrame
) -> DataFrame:
    messages = adjacency.send(lowered.select("vertex", "reached_at"))
    return _as_arrivals(messages.filter(col("time") > col("reached_at")))


def _apply_pointer_jumping(edges: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Update `arrivals` by pointer jumping. Each jump is a valid path from edge `first` to `last`."""
    jumps = scratch.save(_find_successor_edges(edges))
    state = scratch.save(arrivals)
    endpoints = [
        {"vertex": f"{edge}.dst", "reached_at": f"{edge}.time"}
        for edge in ("first", "last")
    ]
    while jumps.row_count:
        is_reachable = expr("first.src = vertex AND first.time > reached_at")
        candidates = jumps.rows.join(state.rows, is_reachable, "left_semi").select(
            explode_variants(*endpoints)
        )
        earliest = F.min("reached_at").alias("reached_at")
        state = state.replace(
            union_all(state.rows, candidates).groupBy("vertex").agg(earliest)
        )
        joined = jumps.rows.toDF("first", "via").join(
            jumps.rows.toDF("via", "last"), "via"
        )
        jumps = jumps.replace(joined.drop("via"))
    return state.rows


def _find_successor_edges(edges: DataFrame) -> DataFrame:
    """Pair each edge (`first`) with its earliest successor (`last`), excluding dead-end edges."""
    last_departures = edges.groupBy(col("src").alias("dst")).agg(
        F.max("time").alias("last_out")
    )
    extendable_edges = edges.join(scratch.materialize(last_departures), "dst").filter(
        "time < last_out"
    )
    edge = struct("src", "dst", "time")
    timed_edges = scratch.materialize(
        extendable_edges.select(
            edge.alias("edge"), (-epoch_micros(col("time"))).alias("countdown")
        )
    )
    incoming = timed_edges.selectExpr(
        "edge.dst AS at", "countdown", "edge.src AS other", "edge AS first"
    )
    outgoing = timed_edges.selectExpr(
        "edge.src AS at", "countdown", "edge.dst AS other", "edge"
    )
    matched = as_of_join(
        incoming, outgoing, ["at"], "countdown", "other", strictly_earlier=True
    )
    return matched.select("first", col("match.edge").alias("last")).filter(
        isnotnull("last")
    )


def _propagate_min_until_converged(
    initial_messages: DataFrame,
    build_messages: Callable[[DataFrame, DataFrame], DataFrame],
    max_iterations: float = math.inf,
) -> scratch.Saved:
    """Propagate messages, keeping the minimum that each `vertex` receives in every other column.

    `build_messages` takes all vertices and those whose values just decreased. The latter carry
    their previous values in the `former` struct. If `max_iterations` is reached, a nonzero
    `lowered` metric tells the caller that the state has not converged.
    """
    value_cols = initial_messages.drop("vertex").columns
    is_updated = ~struct(*value_cols).eqNullSafe(col("former"))

    def aggregate_min(candidates: DataFrame) -> DataFrame:
        previous_values = (
            F.min(when(col("is_held"), col(name))).alias(name) for name in value_cols
        )
        return (
            candidates.dropna(subset="vertex")
            .groupBy("vertex")
            .agg(
                *(F.min(name).alias(name) for name in value_cols),
                struct(*previous_values).alias("former"),
            )
        )

    initial_state = aggregate_min(initial_messages.withColumn("is_held", lit(False)))
    state = scratch.save(initial_state, lowered=count_if(is_updated))
    while state.figures["lowered"] and max_iterations:
        max_iterations -= 1
        current_values = state.rows.drop("former")
        messages = build_messages(current_values, state.rows.filter(is_updated))
        candidates = union_all(
            current_values.withColumn("is_held", lit(True)), messages
        )
        state = state.replace(aggregate_min(candidates), lowered=count_if(is_updated))
    return state


def _lookup_parent_values(state: DataFrame, label_col: str) -> DataFrame:
    """Treat `label_col` as a parent pointer and return the parent's label for each vertex."""
    pointers = state.select("vertex", label_col)
    return (
        pointers.toDF("vertex", "via")
        .join(pointers.toDF("via", label_col), "via")
        .drop("via")
    )


def _find_min_ancestor_and_descendant(edges: DataFrame) -> DataFrame:
    """Return each vertex's minimum `ancestor` and `descendant`, including the vertex itself."""
    bidirectional_edges = union_all(
        edges.withColumn("is_forward", lit(True)),
        reverse_edges(edges).withColumn("is_forward", lit(False)),
    )
    is_forward = col("is_forward")
    with Adjacency(bidirectional_edges) as adjacency:

        def build_messages(state: DataFrame, lowered: DataFrame) -> DataFrame:
            edge_messages = adjacency.send(lowered.drop("former")).select(
                "vertex",
                when(is_forward, col("ancestor")).alias("ancestor"),
                when(~is_forward, col("descendant")).alias("descendant"),
            )
            # By transitivity, a vertex passes its ancestor to its descendants, and vice versa.
            hooking_messages = explode_variants(
                {
                    "vertex": "former.descendant",
                    "ancestor": "ancestor",
                    "descendant": lit(None),
                },
                {
                    "vertex": "former.ancestor",
                    "ancestor": lit(None),
                    "descendant": "descendant",
                },
            )
            parent_labels = (
                _lookup_parent_values(state, name)
                for name in ("ancestor", "descendant")
            )
            return union_all(
                edge_messages, lowered.select(hooking_messages), *parent_labels
            )

        min_endpoint = least("src", "dst")
        initial_labels = explode_variants(
            {"vertex": "src", "ancestor": "src", "descendant": min_endpoint},
            {"vertex": "dst", "ancestor": min_endpoint, "descendant": "dst"},
        )
        return _propagate_min_until_converged(
            edges.select(initial_labels), build_messages
        ).rows.drop("former")


def _trim_acyclic_edges(remaining: scratch.Saved) -> scratch.Saved:
    """Prune edges with no predecessor or no successor, since they cannot be part of a cycle."""
    while previous_count := remaining.row_count:
        sources, targets = (
            remaining.rows.select(endpoint).distinct() for endpoint in ("src", "dst")
        )
        internal_vertices = scratch.materialize(
            sources.intersect(targets).toDF("vertex")
        )
        remaining = remaining.replace(
            join_vertex_attributes(remaining.rows, internal_vertices, [])
        )
        if remaining.row_count > _TRIM_RATIO_THRESHOLD * previous_count:
            break
    return remaining
