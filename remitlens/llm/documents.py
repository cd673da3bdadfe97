"""Helpers for identifying corpus rows and applying operator decisions to them.

Operators compute decisions on narrow rows to avoid moving the text. Decisions are joined back on
the composite key (`doc_id`, `text_hash`), so null and duplicate ids are handled safely.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    to_json,
    transform,
    xxhash64,
)

from remitlens.functions.arithmetic import coalesce_zero, integer_divide
from remitlens.operators.joins import materialize_lookup, broadcast_if_small
from remitlens.operators.ranking import with_rank
from remitlens.operators.skew import task_limit
from remitlens.sources import scratch

DOCUMENT_KEY = ("doc_id", "text_hash")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_hash() -> Column:
    """Hash the `text` column. Null text gets a non-null hash, distinct from the empty string's."""
    return xxhash64("text").alias("text_hash")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def make_unique_column_name(docs: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of `docs`."""
    existing_names = {name.lower() for name in docs.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name


def without(
    docs: DataFrame, rejected: DataFrame, keys: Sequence[str] = DOCUMENT_KEY
) -> DataFrame:
    """Anti-join `docs` against `rejected` on `keys`, using null-safe equality."""
    key_col = make_unique_column_name(docs, "row_key")
    rejected_keys = materialize_lookup(rejected.select(struct(*keys).alias(key_col)))
    return (
        docs.withColumn(key_col, _row_key(keys))
        .join(rejected_keys, key_col, "left_anti")
        .drop(key_col)
    )


def join_decisions(
    docs: DataFrame,
    decisions: DataFrame,
    output_col: str,
    keys: Sequence[str],
    few: bool = False,
) -> DataFrame:
    """Left-join each row's decision as the struct `output_col`, which is null for unmatched rows.

    `decisions` must be unique on `keys`, with a `rows` column counting the documents that share
    each key. The struct's `repeat` field is a zero-based index over those documents. If `few` is
    set, the decisions are measured and broadcast when small enough, to avoid shuffling the text.
    """
    key_col = make_unique_column_name(docs, "row_key")
    decision_struct = struct(*decisions.drop(*keys).columns)
    keyed_decisions = decisions.select(
        struct(*keys).alias(key_col), decision_struct.alias(output_col)
    )
    row_count = coalesce(col(output_col)["rows"], lit(1))
    saved = scratch.save(
        keyed_decisions,
        most=coalesce_zero(F.max(row_count)),
        total=coalesce_zero(F.sum(row_count)),
    )
    # Match the stored key type so the join needs no cast and the window reuses its partitioning.
    keyed_docs = docs.withColumn(
        key_col, _row_key(keys).cast(saved.rows.schema[key_col].dataType)
    )
    joined = keyed_docs.join(
        broadcast_if_small(saved) if few else saved.rows, key_col, "left"
    )

    def with_repeat_index(df: DataFrame, repeat_index: Column) -> DataFrame:
        decision = col(output_col).withField("repeat", repeat_index.cast("bigint"))
        return df.withColumn(output_col, decision).drop(key_col)

    if saved.figures["most"] <= 1:
        return with_repeat_index(joined, lit(0))
    row_hash = xxhash64(to_json(struct(docs["*"])))
    window_index = row_number().over(Window.partitionBy(key_col).orderBy(row_hash)) - 1
    max_task_rows = task_limit(docs.sparkSession, saved.figures["total"])
    if saved.figures["most"] <= max_task_rows:
        return with_repeat_index(joined, window_index)

    # Splitting identical rows across tasks requires a unique id. Materialize it to keep it stable.
    row_id = monotonically_increasing_id()
    skewed = joined.filter(row_count > max_task_rows).select(
        key_col, row_hash, row_id, struct("*")
    )
    skewed = scratch.materialize(skewed.toDF("key", "content", "serial", "row"))
    ranked = with_rank(skewed, ["key"], ["content", "serial"], "rank")
    # Store the rank in the key column, the only name guaranteed not to collide.
    restored = ranked.select(inline(array(col("row").withField(key_col, col("rank")))))
    non_skewed = with_repeat_index(
        joined.filter(row_count <= max_task_rows), window_index
    )
    return non_skewed.union(with_repeat_index(restored, col(key_col) - 1))


def resample_documents(
    docs: DataFrame, target_counts: DataFrame, keys: Sequence[str] = DOCUMENT_KEY
) -> DataFrame:
    """Downsample or upsample documents so each key's row count goes from `rows` to `copies`."""
    decision_col = make_unique_column_name(docs, "decision")
    joined = join_decisions(
        docs, target_counts.filter("copies != rows"), decision_col, keys, few=True
    )
    row_count, target_count, repeat_index = (
        col(decision_col)[field] for field in ("rows", "copies", "repeat")
    )
    copies_per_row = coalesce(
        integer_divide(target_count + row_count - 1 - repeat_index, row_count), lit(1)
    )
    exploded_copies = explode(array_repeat(lit(0), copies_per_row.cast("int")))
    return joined.withColumn(decision_col, exploded_copies).drop(decision_col)


def _row_key(keys: Sequence[str]) -> Column:
    return struct(*(text_hash() if key == "text_hash" else col(key) for key in keys))
