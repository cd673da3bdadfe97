"""Community detection by greedy modularity optimization (Louvain with parallel vertex moves).

Modularity penalizes large communities. Plain label propagation doesn't, so one hub can merge most
of a graph into a single community.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from remitlens.operators.edge_blocks import EdgeBlocks
from remitlens.operators.frames import sum_columns
from remitlens.operators.graphs import reverse_edges
from remitlens.operators.joins import materialize_lookup
from remitlens.sources import scratch

# Each iteration skips one in this many vertices, so neighbours don't swap communities forever.
_SKIP_MOVE_ONE_IN = 4
# Parallel moves can cancel out once, so a level ends after this many iterations without a gain.
_EARLY_STOPPING_PATIENCE = 2


def detect_communities(edges: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Assign a `community` to each vertex in `edges`, using edge `weight` and ignoring direction.

    In each level, vertices move to their neighbours' communities, and the communities then become
    the vertices of the next level. Iterations and levels continue while modularity improves by more
    than `tolerance`. The edges are read more than once, so they should be materialized.
    """
    membership, coarsened_edges = _level(
        edges.unionByName(reverse_edges(edges)), tolerance
    )
    while coarsened_edges is not None:
        level_membership, coarsened_edges = _level(coarsened_edges, tolerance)
        remapped = membership.toDF("vertex", "part").join(
            level_membership.toDF("part", "community"), "part"
        )
        membership = scratch.materialize(remapped.select("vertex", "community"))
    return membership


def _level(edges: DataFrame, tolerance: float) -> tuple[DataFrame, DataFrame | None]:
    """Run one Louvain level; return the membership and the coarsened edges (None if converged)."""
    with EdgeBlocks(edges) as graph:
        membership, gain = _move_vertices(graph, tolerance)
        if gain <= tolerance:
            return membership, None
        messages = graph.announce(membership.withColumn("volume", lit(0.0)))
        return membership, scratch.materialize(graph.between_communities(messages))


def _move_vertices(graph: EdgeBlocks, tolerance: float) -> tuple[DataFrame, float]:
    """Run local moves from singleton communities; return the best membership and modularity gain."""
    # Use small community ids, assigned in seed vertex order, because they compress much better.
    sorted_vertices = graph.strengths.orderBy("vertex")
    singletons = scratch.save(
        sorted_vertices.withColumn("community", monotonically_increasing_id())
    )
    best, state, scores = singletons, singletons, []
    while _is_improving(scores, tolerance):
        # Choosing the next moves also scores the membership before those moves.
        assignments = _choose_communities(graph, state.rows, len(scores))
        next_state = scratch.save(
            assignments, score=F.sum("own_gain"), restless=count_if("is_restless")
        )
        scores.append((next_state.figures["score"] or 0) / graph.total)
        better, worse = (state, best) if scores[-1] == max(scores) else (best, state)
        if worse is not singletons:
            worse.folder.remove()
        best, state = better, next_state
        if not next_state.figures["restless"]:
            break
    seed_vertices = singletons.rows.select("community", col("vertex").alias("founder"))
    membership = best.rows.join(seed_vertices, "community").select("vertex", "founder")
    return (
        scratch.materialize(membership.toDF("vertex", "community")),
        max(scores) - scores[0],
    )


def _is_improving(scores: list[float], tolerance: float) -> bool:
    return (
        len(scores) <= _EARLY_STOPPING_PATIENCE
        or max(scores) > max(scores[:-_EARLY_STOPPING_PATIENCE]) + tolerance
    )


def _choose_communities(
    graph: EdgeBlocks, state: DataFrame, iteration: int
) -> DataFrame:
    """Assign each vertex to the current or neighbouring community with the best modularity gain."""
    if iteration == 0:
        members = state.withColumn("volume", col("strength"))
    else:
        volumes = state.groupBy("community").agg(F.sum("strength").alias("volume"))
        members = state.join(materialize_lookup(volumes), "community")
    messages = graph.announce(members)
    candidates = graph.best_offers(messages)
    if graph.hubs:
        candidates = candidates.unionByName(
            _select_best_hub_candidates(graph.hub_offers(messages), graph.total)
        )
    if iteration == 0:
        # Break symmetry between singletons: only move to a higher (volume, community).
        can_move = array("own.volume", "own.community") < array(
            "best.volume", "best.community"
        )
    else:
        can_move = pmod(xxhash64("vertex", lit(iteration)), _SKIP_MOVE_ONE_IN) != 0
    return candidates.select(
        "vertex",
        "strength",
        when(can_move, col("best"))
        .otherwise(col("own"))["community"]
        .alias("community"),
        (~col("best.is_own")).alias("is_restless"),
        col("own.gain").alias("own_gain"),
    )


def _select_best_hub_candidates(
    candidates: DataFrame, total_weight: float
) -> DataFrame:
    """Compute the equivalent of `EdgeBlocks.best_offers` for hubs, whose candidates span blocks."""
    strength = col("strength")
    volume = col("volume")
    is_own = col("is_own")
    gain = col("weight") - strength / total_weight * when(
        is_own, volume - strength
    ).otherwise(volume)
    scored_candidate = struct(gain.alias("gain"), "is_own", "volume", "community")
    return (
        candidates.groupBy("vertex", "strength", "community", "volume", "is_own")
        .agg(*sum_columns("weight"))
        .groupBy("vertex", "strength")
        .agg(
            F.max(scored_candidate).alias("best"),
            F.max(when(is_own, scored_candidate)).alias("own"),
        )
    )
