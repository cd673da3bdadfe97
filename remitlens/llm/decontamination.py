"""Detect benchmark contamination in a corpus with a prefix-filtered set join.

The first scan counts the corpus-wide frequency of each benchmark shingle. The second joins every
document with the rarest shingles of each benchmark window and verifies the few candidates. The
benchmark is broadcast in blocks of bounded size, so no corpus text is shuffled, and even a passage
shared by a third of the documents causes no task skew.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    flatten,
    greatest,
    lit,
    octet_length,
    size,
    sort_array,
    try_element_at,
    when,
    xxhash64,
)

from remitlens.llm import documents
from remitlens.llm.batches import pieces
from remitlens.llm.documents import DOCUMENT_KEY
from remitlens.llm.sharing import broadcast
from remitlens.llm.window_index import WindowIndex
from remitlens.operators.frames import union_all
from remitlens.operators.joins import join_null_safe
from remitlens.operators.running import running_sum, with_running_aggregates
from remitlens.sources import scratch

_BATCH_BYTES = 1 << 21
_SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"
_ARROW_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
_SCAN_SCHEMA = f"doc_id bigint, text_hash bigint, n_words bigint, item_ids array<string>, spans {_SPANS_TYPE}"


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    min_containment: float = 1.0,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row per input row describing its overlap with `benchmark` (`item_id`, `text`).

    A window is any `window_words` consecutive words of an item, or the whole item if it is shorter.
    Matching ignores ASCII case and ASCII punctuation. By default a window must match exactly; with
    a lower `min_containment`, only that fraction of its three-word shingles must match at the same
    relative positions. Each `block_bytes` of benchmark text costs two corpus scans; the block size
    doesn't affect the result.

    The output contains `doc_id`, `text_hash`, `n_words`, `item_ids` (sorted strings), `spans`
    (matched word ranges, zero-based with exclusive `stop`), `n_hit` (total span length) and
    `contaminated`.

    Null and empty texts have no words and never match. Items with the same ID count as one, and a
    null item ID becomes an empty string. Duplicate documents and null IDs are reported as usual.
    Long texts aren't truncated, other columns are ignored, and empty input produces no rows.
    """
    if window_words < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "window_words must be positive, and min_containment in (0, 1]."
        )
    texts_df = docs.select(col("doc_id").cast("bigint"), documents.text_hash(), "text")
    overlaps_df, *remaining_dfs = (
        _scan_overlaps(texts_df, WindowIndex(items, window_words, min_containment))
        for items in _blocks(benchmark, block_bytes)
    )
    if remaining_dfs:
        overlaps_df = _combined(overlaps_df, union_all(*remaining_dfs))
    n_hit = aggregate(
        "spans", lit(0).cast("bigint"), lambda acc, span: acc + span.stop - span.start
    )
    return overlaps_df.withColumns({"n_hit": n_hit, "contaminated": size("spans") > 0})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the documents flagged by `find_overlaps`, preserving duplicates among the rest."""
    return documents.without(
        docs, find_overlaps(docs, benchmark, **options).filter("contaminated")
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the items in one or more blocks, each exceeding `block_bytes` by at most one item."""
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    item_bytes = octet_length("item_id") + octet_length("text") + 1
    items = scratch.save(
        benchmark.select(item_id, "text").dropna().distinct(), bytes=F.sum(item_bytes)
    )
    if (items.figures["bytes"] or 0) <= block_bytes:
        yield items.rows.toArrow()
        return
    offsets_df = with_running_aggregates(
        items.rows, [], ["item_id", xxhash64("text")], end=running_sum(item_bytes)
    )
    blocks_df = scratch.materialize(
        offsets_df.withColumn("block", expr(f"end div {block_bytes}"))
    )
    for block_id in blocks_df.agg(collect_set("block")).first()[0]:
        yield blocks_df.filter(col("block") == block_id).toArrow()


def _scan_overlaps(texts_df: DataFrame, index: WindowIndex) -> DataFrame:
    index.choose_prefixes(_count_shingle_frequencies(texts_df, index))
    broadcast_index = broadcast(texts_df.sparkSession, index)

    def match_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, limit=_BATCH_BYTES):
            words = broadcast_index.value.read(batch["text"])
            item_ids, spans = zip(*broadcast_index.value.overlaps(words))
            overlap_columns = {
                "n_words": np.diff(words.bounds),
                "item_ids": pa.array(item_ids, pa.list_(pa.string())),
                "spans": pa.array(spans, _ARROW_SPANS_TYPE),
            }
            yield pa.record_batch(
                {name: batch[name] for name in DOCUMENT_KEY} | overlap_columns
            )

    overlaps_df = scratch.materialize(
        texts_df.mapInArrow(match_partition, _SCAN_SCHEMA)
    )
    broadcast_index.unpersist()
    return overlaps_df


def _count_shingle_frequencies(texts_df: DataFrame, index: WindowIndex) -> np.ndarray:
    broadcast_index = broadcast(texts_df.sparkSession, index)

    def count_partition_shingles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(broadcast_index.value.shingle_count, np.int64)
        for batch in pieces(batches, limit=_BATCH_BYTES):
            broadcast_index.value.count_shingles(
                broadcast_index.value.read(batch["text"]), counts
            )
        yield pa.record_batch(
            {"shingle": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_partition_shingles, "shingle bigint, n bigint"
    )
    totals = partial_counts_df.groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
    broadcast_index.unpersist()
    frequencies = np.zeros(index.shingle_count, np.int64)
    frequencies[totals["shingle"].to_numpy()] = totals["n"].to_numpy()
    return frequencies


def _combined(first_df: DataFrame, remaining_df: DataFrame) -> DataFrame:
    """Merge the overlaps from the remaining benchmark blocks into the first block's results."""
    extra_matches = remaining_df.filter(size("spans") > 0).groupBy(*DOCUMENT_KEY)
    extra_matches = extra_matches.agg(
        *(collect_set(name).alias(f"more_{name}") for name in ("item_ids", "spans"))
    )

    def merge_arrays(name: str) -> Column:
        extra_values = coalesce(flatten(f"more_{name}"), array())
        return sort_array(concat(name, extra_values))

    return join_null_safe(
        first_df, scratch.materialize(extra_matches), DOCUMENT_KEY, "left"
    ).select(
        *DOCUMENT_KEY,
        "n_words",
        array_distinct(merge_arrays("item_ids")).alias("item_ids"),
        aggregate(merge_arrays("spans"), array().cast(_SPANS_TYPE), _merge_span).alias(
            "spans"
        ),
    )


def _merge_span(spans: Column, span: Column) -> Column:
    """Merge `span` into the last span if they overlap or are adjacent; otherwise append it.

    Spans must be supplied in order of start position.
    """
    last_span = try_element_at(spans, lit(-1))
    extended_span = last_span.withField("stop", greatest(last_span.stop, span.stop))
    merged_spans = concat(F.slice(spans, 1, size(spans) - 1), array(extended_span))
    return when(span.start <= last_span.stop, merged_spans).otherwise(
        concat(spans, array(span))
    )
