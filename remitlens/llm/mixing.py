"""Mix sources to target weights using pivotal dependent rounding.

Each document in a source should appear `target / source_size` times, which is rarely an integer.
Rounding independently would add sampling error to the source total. Instead, documents are paired
and their residual words are randomly reallocated until one of the two has a full extra copy or
none. This preserves the pair's word count and each document's inclusion probability. The unresolved
document is paired again in a tree reduction until one remains per source. Tree nodes stay small
regardless of source size.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from remitlens.functions.arithmetic import ceil_divide
from remitlens.llm import documents
from remitlens.llm.documents import DOCUMENT_KEY, WORD_PATTERN
from remitlens.operators.frames import union_all
from remitlens.operators.joins import broadcast_if_small, join_null_safe
from remitlens.operators.ranking import with_rank
from remitlens.operators.running import running_sum, with_running_aggregates
from remitlens.sources import scratch

# A mapping from source to weight, or a DataFrame with `source` and `weight` columns.
Weights = Mapping[str | None, float] | DataFrame


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign `weight_cycle` to sources round-robin, in code point order with nulls last."""
    sources = scratch.materialize(docs.select("source").distinct())
    ranked = with_rank(sources, [], [isnull("source"), "source"], "place")
    weight_index = ((col("place") - 1) % len(weight_cycle)).cast("int")
    return ranked.select(
        "source", get(lit([*map(float, weight_cycle)]), weight_index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 1024,
) -> DataFrame:
    """Compute how many `copies` of each row to include in the mix.

    The budget is `budget_share` times the corpus word count, split across sources by weight. Each
    source is capped at `max_copies` times its own word count, and the excess is redistributed to
    the others. Each source's sampled word count is within half a document of its target. `fan_in`
    is the mean number of documents per node of the reduction tree.

    The result also includes `doc_id`, `text_hash`, `source`, `size` (the row's word count), the
    source's `source_size` and `target`, and `taken` (words sampled). It depends on the seed but not
    on partitioning.

    Null is treated as a regular source. Sources without a positive weight and texts without words
    get zero copies. Duplicate rows and rows with null ids each count as a document. Long texts are
    not truncated, other columns are ignored, and empty input returns no rows.
    """
    if budget_share < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError("budget_share must be at least 0, max_copies 1 and fan_in 2.")
    word_count = (
        regexp_count(documents.text_or_empty(), lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = scratch.materialize(
        docs.select("doc_id", documents.text_hash(), "source", word_count)
    )
    targets = scratch.save(
        _compute_source_targets(doc_sizes, weights, budget_share, max_copies),
        most_rows=F.max("source_rows"),
    )
    sampling_rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(
        0
    )
    candidates = join_null_safe(
        doc_sizes, broadcast_if_small(targets), ["source"]
    ).withColumns(
        {
            "copies": floor(sampling_rate),
            "held_words": (sampling_rate - floor(sampling_rate)) * col("size"),
            "draw": shiftrightunsigned(xxhash64(lit(seed), *DOCUMENT_KEY), 1),
        }
    )
    rounded = _round_hierarchically(
        candidates, targets.figures["most_rows"] or 0, fan_in
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return rounded.select(
        *DOCUMENT_KEY,
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        sampled_words,
    )


def mix_documents(docs: DataFrame, weights: Weights, **options: float) -> DataFrame:
    """Resample `docs` using the copy counts from `plan_mix`. Copies keep their `doc_id`."""
    join_keys = (*DOCUMENT_KEY, "source")
    grouped_plan = plan_mix(docs, weights, **options).groupBy(*join_keys)
    copy_counts = grouped_plan.agg(
        count("*").alias("rows"), F.sum("copies").alias("copies")
    )
    return documents.resample_documents(docs, copy_counts, join_keys)


def pivotal_round(
    residuals: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> int:
    """Round all but one of `residuals` to 0 or the document's size, in place.

    Returns the index of the unresolved document. The total and all expected values are preserved.
    """
    unresolved = np.arange(len(residuals))
    while (pair_count := len(unresolved) // 2) > 0:
        left = unresolved[:pair_count]
        right = unresolved[pair_count : 2 * pair_count]
        total = residuals[left] + residuals[right]
        upper = np.minimum(total, sizes[left])
        lower = np.maximum(total - sizes[right], 0)
        left_receives = (
            rng.random(pair_count) * (upper - lower) < residuals[left] - lower
        )
        receiver = np.where(left_receives, left, right)
        donor = np.where(left_receives, right, left)
        residuals[receiver] = np.minimum(total, sizes[receiver])
        residuals[donor] = total - residuals[receiver]
        carried_over = np.where(total >= sizes[receiver], donor, receiver)
        unresolved = np.concatenate([unresolved[2 * pair_count :], carried_over])
    return int(unresolved[0])


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, budget_share: float, max_copies: int
) -> DataFrame:
    """Compute each source's target word count as `min(cap, scale * weight)`, with a shared scale."""
    if not isinstance(weights, DataFrame):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = doc_sizes.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
    sizes_and_weights = union_all(
        doc_sizes.select("source", "size"), weights.select("source", "weight")
    )
    sources = scratch.save(
        sizes_and_weights.groupBy("source").agg(
            count("size").alias("source_rows"),
            coalesce(F.sum("size"), lit(0)).alias("source_size"),
            greatest(F.max("weight"), lit(0.0)).alias("weight"),
        ),
        words=F.sum("source_size"),
        weight=F.sum("weight"),
    )
    cap = max_copies * col("source_size")
    weight = col("weight")
    running_totals = with_running_aggregates(
        sources.rows.filter(weight > 0),
        [],
        [cap / weight, "source"],
        caps=running_sum(cap),
        weights=running_sum(weight),
    )
    # Capping any prefix of the sources gives a lower bound on the scale; the largest bound is exact.
    remaining_budget = budget_share * (sources.figures["words"] or 0) - (
        col("caps") - cap
    )
    remaining_weight = (sources.figures["weight"] or 0) - col("weights") + weight
    scale = (
        running_totals.agg(
            F.max(try_divide(remaining_budget, remaining_weight))
        ).first()[0]
        or 0.0
    )
    return sources.rows.withColumn("target", least(cap, scale * weight)).drop("weight")


def _round_hierarchically(
    candidates: DataFrame, max_source_rows: int, fan_in: int
) -> DataFrame:
    """Round residuals into extra `copies` with a tree reduction, using one shuffle per level."""
    resolved_levels, rows_per_node = [], 1
    while rows_per_node < max_source_rows:
        rows_per_node *= fan_in
        rehashed = candidates.withColumn(
            "draw", shiftrightunsigned(xxhash64("draw"), 1)
        )
        node_id = col("draw") % ceil_divide(col("source_rows"), rows_per_node)
        with_nodes = rehashed.withColumns({"node": node_id, "goes_on": lit(False)})
        rounded = with_nodes.groupBy("source", "node").applyInArrow(
            _round_tree_node, with_nodes.schema
        )
        rounded = scratch.materialize(rounded)
        resolved_levels.append(rounded.filter(~col("goes_on")))
        candidates = rounded.filter("goes_on")
    # Round each source's last unresolved document to the nearest whole copy.
    extra_copy = (2 * col("held_words") > col("size")).cast("int")
    return union_all(*resolved_levels, candidates).withColumn(
        "copies", col("copies") + extra_copy
    )


def _round_tree_node(node: pa.Table) -> pa.Table:
    node = node.sort_by([("draw", "ascending"), ("doc_id", "ascending")])
    residuals = node["held_words"].to_numpy().copy()
    rng = np.random.default_rng(node["draw"][0].as_py())
    unresolved_index = pivotal_round(residuals, node["size"].to_numpy(), rng)
    updated_columns = {
        "held_words": residuals,
        "goes_on": np.arange(len(residuals)) == unresolved_index,
    }
    return pa.table(dict(zip(node.column_names, node.columns)) | updated_columns)
