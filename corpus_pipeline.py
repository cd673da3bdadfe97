"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and pack.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the folder of input tables. Its output
is written as Parquet and read back by the next stage, so losing an executor only reruns tasks in
the current stage.

Stages never truncate long texts, and return an empty DataFrame for empty input. All but the last
preserve their input columns, including arbitrary extra ones.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from remitlens.llm import decontamination, mixing, quality, queries, sharding, simhash
from remitlens.llm.documents import read_table
from remitlens.session import build_session
from remitlens.sources import scratch
from remitlens.sources.filesystem import Location


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Null ids, languages and sources are treated as ordinary values. Duplicate rows are kept or
    dropped together.
    """
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each group of near duplicates.

    Duplicate rows collapse to one. All null and empty texts form a single group.
    """
    return simhash.drop_near_duplicates(docs, **queries.NEAR_DUPLICATE_OPTIONS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with a `benchmark` item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together, and a null id is
    treated as an ordinary value.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(
        docs, benchmark, window_words=queries.BENCHMARK_WINDOW_WORDS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Copies keep their `doc_id`.

    The null source sorts last. Texts without words are excluded. Duplicate rows count separately.
    """
    weights = mixing.assign_round_robin_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix_documents(docs, weights, **queries.MIX_OPTIONS)


def pack_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates and nulls, a position in a shard.

    Identical texts go to the same shard. The `text`, `lang`, `source` and `n_chars` columns are
    passed through if present.
    """
    passthrough_columns = [
        name for name in ("text", "lang", "source", "n_chars") if name in docs.columns
    ]
    return queries.build_shard_report(docs, *passthrough_columns)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", pack_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`. The result is valid until the Spark application ends."""
    docs = read_table(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        folder = scratch.create_scratch_folder(spark)
        with scratch.scope():
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.parquet(f"{folder}/{name}")
        previous_folder = folder
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Filter, deduplicate, decontaminate and mix a corpus, and write it as training shards."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of documents and benchmark.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the shard=N subfolders"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if Location(spark, args.output).exists():
        parser.error(f"{args.output} already exists")
    sharding.write_shards(run(spark, args.data), args.output)


if __name__ == "__main__":
    main()
