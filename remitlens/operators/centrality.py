"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from remitlens.operators.frames import sum_columns
from remitlens.operators.graphs import Adjacency
from remitlens.operators.joins import materialize_lookup
from remitlens.sources import scratch


def page_rank(
    vertices: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each vertex's PageRank `score` in a fixed number of iterations, using edge `weight`.

    Rank that isn't propagated along an edge is redistributed uniformly. That share is a scalar
    collected while each iteration is written, so dangling vertices need no extra pass.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    normalized_edges = edges.join(materialize_lookup(out_weights), "src").select(
        "src", "dst", (col("weight") / col("total")).alias("share")
    )
    zero_contributions = vertices.select("vertex", lit(0.0).alias("passed"))

    def compute_scores(state: scratch.Saved) -> DataFrame:
        vertex_count = state.row_count
        propagated_rank = state.figures["passed"]
        base_score = (
            (1 - damping * propagated_rank) / vertex_count if vertex_count else 0.0
        )
        return state.rows.select(
            "vertex", (base_score + damping * col("passed")).alias("score")
        )

    state = scratch.save(zero_contributions, passed=F.sum("passed"))
    with Adjacency(scratch.materialize(normalized_edges)) as adjacency:
        for _ in range(iterations):
            messages = adjacency.send(compute_scores(state))
            contributions = messages.select(
                "vertex", (col("score") * col("share")).alias("passed")
            )
            incoming_rank = (
                contributions.unionByName(zero_contributions)
                .groupBy("vertex")
                .agg(*sum_columns("passed"))
            )
            state = state.replace(incoming_rank, passed=F.sum("passed"))
    return compute_scores(state)
