import os
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from remitlens.llm import queries
from tests.llm.corpus import (
    PAGES_SCHEMA,
    DOCUMENTS_SCHEMA,
    make_df,
    make_edge_case_rows,
    generate_prose,
    records,
    with_conflicting_columns,
)


def write_data_dir(spark, data_dir, rows):
    with_conflicting_columns(make_df(spark, rows)).write.parquet(
        str(data_dir / "documents.parquet")
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [generate_prose("exam", 30)]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    pq.write_table(PAGES_SCHEMA.empty_table(), data_dir / "pages.parquet")
    return write_data_dir(spark, data_dir, [])


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [(n, generate_prose(n, 300)) for n in range(60)]
    # Synthetic bad rows: corrupted text, an exact duplicate, a near duplicate and a benchmark leak.
    bad_rows = [
        (100, "### ".join(generate_prose(100).split())),
        (101, generate_prose(1, 300)),
        (102, generate_prose(2, 300).lower()),
        (103, f"{generate_prose(103)} {generate_prose('exam', 30)}"),
    ]
    actual = records(
        corpus_pipeline.run(
            spark,
            write_data_dir(
                spark, tmp_path, clean_rows + bad_rows + make_edge_case_rows()
            ),
        )
    )
    copy_counts = Counter((row["doc_id"], row["text"]) for row in actual)
    assert set(copy_counts) == {
        row[:2] for row in clean_rows + make_edge_case_rows() if len(row[1] or "") > 100
    }
    assert set(copy_counts.values()) == {1, 2}
    assert len({(row["shard"], row["slot"]) for row in actual}) == len(actual)
    assert len({(row["shard"], row["text"]) for row in actual}) == len(copy_counts)


def test_cli_writes_shards_and_rejects_existing_output_dir(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    rows = [(n, generate_prose(n)) for n in range(30)]
    output_dir = tmp_path / "shards"
    argv = [
        "--data",
        write_data_dir(spark, tmp_path, rows),
        "--output",
        str(output_dir),
    ]
    corpus_pipeline.main(argv)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)
    assert (output_dir / "shard=0").is_dir()
    assert (
        sorted(spark.read.parquet(str(output_dir)).select("doc_id", "text").collect())
        == rows
    )


@pytest.mark.parametrize(
    "name, row_count",
    [
        ("quality_rules", 9),
        ("near_dedup", 11),
        ("decontamination", 15),
        ("sharding", 15),
    ],
)
def test_single_stage_handles_edge_case_rows(spark, empty_folder, name, row_count):
    docs_df = with_conflicting_columns(make_df(spark, make_edge_case_rows()))
    assert (
        len(records(dict(corpus_pipeline.STAGES)[name](spark, docs_df, empty_folder)))
        == row_count
    )


def test_mixing_emits_each_non_blank_edge_case_row_once_or_twice(spark, empty_folder):
    docs_df = with_conflicting_columns(make_df(spark, make_edge_case_rows()))
    output_counts = Counter(
        row[:4]
        for row in corpus_pipeline.mix_sources(spark, docs_df, empty_folder).collect()
    )
    input_counts = Counter(
        row for row in make_edge_case_rows() if (row[1] or "").split()
    )
    assert input_counts <= output_counts <= input_counts + input_counts


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_empty_input(spark, empty_folder, name, stage):
    docs_df = spark.read.parquet(f"{empty_folder}/documents.parquet")
    result_df = stage(spark, docs_df, empty_folder)
    assert records(result_df) == []
    assert result_df.columns == docs_df.columns or (
        name == "sharding" and {*DOCUMENTS_SCHEMA.names} < {*result_df.columns}
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_shards,
        queries.predicted_languages,
        queries.benchmark_overlap,
        queries.source_mix,
        queries.page_texts,
        queries.stored_tokens,
        queries.quality_verdicts,
        queries.document_licenses,
        queries.near_duplicate_groups,
    ],
)
def test_queries_return_no_rows_for_empty_tables(spark, empty_folder, query):
    assert records(query(spark, empty_folder)) == []


def test_benchmark_overlap_matches_reference_sql(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    conn = duckdb.connect()
    for table in ("documents", "benchmark"):
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    actual = sorted(map(tuple, queries.benchmark_overlap(spark, data_dir).collect()))
    assert actual == sorted(conn.sql(queries.BENCHMARK_OVERLAP_SQL).fetchall())
    assert any(row[-1] for row in actual)
