"""`(spark, data_dir)` entry points that run the corpus operators with the standard settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from remitlens.llm import (
    decontamination,
    language,
    licenses,
    mixing,
    quality,
    sharding,
    simhash,
    site_templates,
    token_files,
)
from remitlens.llm.documents import read_table, text_or_empty
from remitlens.llm.token_encoder import TokenEncoder
from remitlens.sources import scratch

SHARD_COUNT = 24
SOURCE_WEIGHTS = (5, 2, 1)
MIX_OPTIONS = {"budget_share": 1.5, "max_copies": 2}
NEAR_DUPLICATE_OPTIONS = {"shingle_words": 3, "max_distance": 2}
BENCHMARK_WINDOW_WORDS = 10
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def build_shard_report(docs: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return each document's shard, slot and text checksum for 24 shards balanced by byte size.

    `law` names the balancing metric. `grown_shard` is null because adding a shard requires
    repacking.
    """
    with_checksum = docs.withColumn("text_crc32", crc32(text_or_empty().cast("binary")))
    return sharding.assign_shards(with_checksum, shard_count=SHARD_COUNT).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        *passthrough_columns,
    )


def packed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into shards, co-locating identical texts."""
    return build_shard_report(read_table(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. A quarter is held out to measure accuracy."""
    docs = read_table(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    predictions = language.detect_language(
        docs, language.train(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matching item ids."""
    docs = read_table(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_overlaps(
        docs, benchmark, BENCHMARK_WINDOW_WORDS
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i : i + width - 1], ' ')
            FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM split JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT d.id, b.id::VARCHAR AS item, unnest(range(d.place, d.place + d.width)) AS place
    FROM windows d JOIN windows b ON d.passage = b.passage WHERE b.is_item AND NOT d.is_item
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (id) WHERE NOT is_item
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count for a mix of 1.5 times the corpus size."""
    docs = read_table(spark, data_dir)
    mix_plan = mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS), **MIX_OPTIONS
    )
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = site_templates.extract_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "template_chars")


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back, and return each document's offset, length and checksum.

    The vocabulary is loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment
    variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output_dir = str(scratch.create_scratch_folder(spark))
    encoder = TokenEncoder(tokenizer_path, EOS_TOKEN_ID, word_level=True)
    token_files.write_tokens(read_table(spark, data_dir), output_dir, encoder)
    n_tokens = expr("length(ids) div 4 AS n_tokens")
    tokens = token_files.read_tokens(spark, output_dir, packed=True)
    return tokens.select("doc_id", "start", n_tokens, crc32("ids").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = quality.assess_quality(read_table(spark, data_dir))
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and the supporting sentences."""
    return licenses.scan_licenses(read_table(spark, data_dir)).drop("text_hash")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(
        read_table(spark, data_dir), **NEAR_DUPLICATE_OPTIONS
    )
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return clusters.select("doc_id", fingerprint, "component_id")
