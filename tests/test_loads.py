"""Tests for batch loads of CSV files on disk. Lines are synthetic, and some are deliberately malformed."""

import gzip
import os
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit

from remitlens.errors import DataCheckError
from remitlens.jobs import ledger, load
from remitlens.jobs.sample import read_first_files, read_sample, write_sample
from remitlens.schema import LINES_SCHEMA, RAW_PAYMENTS_SCHEMA
from remitlens.sources.catalog import CatalogTable
from remitlens.sources.delivery import read_lines
from remitlens.streaming.load import load_incremental
from tests.builders import (
    write_input_csv,
    make_df,
    make_csv_line,
    payment,
    payments,
    collect_sorted,
    generate_strings,
)


def test_line_numbers_are_preserved_across_splits_parts_and_compression(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 9000)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    session.conf.set("spark.sql.files.maxRecordsPerFile", 100)
    folder = tmp_path / "in [1]"
    (folder / "parts.csv").mkdir(parents=True)

    def make_numbered_lines(first, last, line_ending="\n"):
        return "".join(f"{n}{line_ending}" for n in range(first, last + 1)).encode()

    (folder / "a b+c%20.csv").write_bytes(make_numbered_lines(1, 20_000))
    (folder / "windows.csv").write_bytes(make_numbered_lines(1, 3000, "\r\n").rstrip())
    (folder / "packed.csv.gz").write_bytes(gzip.compress(make_numbered_lines(1, 50)))
    (folder / "parts.csv" / "part-1").write_bytes(make_numbered_lines(1, 10))
    (folder / "parts.csv" / "part-2").write_bytes(make_numbered_lines(11, 4000))
    line_counts = {
        "a b+c%20.csv": 20_000,
        "packed.csv.gz": 50,
        "parts.csv": 4000,
        "windows.csv": 3000,
    }
    is_odd = col("line_text").cast("int") % 2 == 1
    assert collect_sorted(
        read_lines(session, folder, is_row=is_odd, in_parts=True)
    ) == [
        (name, n, n // 2 if n % 2 and n > 1 else None, str(n))
        for name, line_count in line_counts.items()
        for n in range(1, line_count + 1)
    ]


def test_batch_load_is_atomic_per_file_and_continues_id_sequence(spark, tmp_path):
    write_input_csv(tmp_path, "b.csv", make_csv_line("B2"), "", make_csv_line("B2"))
    write_input_csv(
        tmp_path, "bad.csv", make_csv_line(), make_csv_line(label="yes"), "cut,short"
    )
    write_input_csv(tmp_path, "Z.csv", make_csv_line("Z2"))
    target = CatalogTable(spark, "batch_load", "transactions")
    target.create()
    target.append(payments(spark, payment(40, "old")))
    result = load.load_batch(spark, tmp_path, target)
    assert collect_sorted(target.read(), "transaction_id", "from_account") == [
        (40, "old"),
        (41, "Z2"),
        (42, "B2"),
        (43, "B2"),
    ]
    assert (result.first_id, collect_sorted(result.refused)) == (
        41,
        [("bad.csv", 2, 3, "is_laundering")],
    )


def by_file(warehouse, folder, **options):
    load.load_batch(
        warehouse.spark, folder, warehouse.facts(), **options
    ).intake.require_complete()


def by_line(warehouse, folder, **options):
    load.load_with_quarantine(folder, warehouse.facts(), **options).require_complete()


def by_chunk(warehouse, folder, **options):
    tables = warehouse.facts(), warehouse.load_audit()
    load_incremental(
        warehouse.spark, str(folder), *tables, **options
    ).awaitTermination()


def payers(warehouse):
    return "".join(
        row[1]
        for row in collect_sorted(
            warehouse.payments(), "transaction_id", "from_account"
        )
    )


def test_reload_ignores_mtime_change_but_rejects_content_change(warehouse, tmp_path):
    by_line(warehouse, write_input_csv(tmp_path / "in", "a.csv", make_csv_line("A")))
    os.utime(tmp_path / "in" / "a.csv", (0, 1000))
    by_file(warehouse, tmp_path / "in")
    write_input_csv(tmp_path / "in", "a.csv", make_csv_line("Z"))
    for loader in (by_file, by_line, by_chunk):
        with pytest.raises(DataCheckError, match="a.csv: it was loaded before"):
            loader(warehouse, tmp_path / "in")
    assert payers(warehouse) == "A"


def test_late_part_file_and_missing_in_parts_option_raise_errors(warehouse, tmp_path):
    write_input_csv(tmp_path / "in" / "big.csv", "part-1", make_csv_line("A"))
    by_chunk(warehouse, tmp_path / "in", in_parts=True)
    with pytest.raises(DataCheckError, match="in_parts=True"):
        by_line(warehouse, tmp_path / "in")
    (tmp_path / "in" / "big.csv" / "part-2").write_text(make_csv_line("B"))
    with pytest.raises(DataCheckError, match="big.csv"):
        by_chunk(warehouse, tmp_path / "in", in_parts=True)


def test_rejected_file_is_recorded_and_loads_once_fixed(warehouse, tmp_path):
    by_file(
        warehouse,
        write_input_csv(tmp_path / "in", "a.csv", make_csv_line(), "cut,short"),
    )
    assert collect_sorted(
        ledger.get_latest_entries(warehouse.facts()), "status", "first_reason"
    ) == [("refused", "structure")]
    by_file(
        warehouse,
        write_input_csv(tmp_path / "in", "a.csv", make_csv_line(), make_csv_line("B")),
    )
    assert payers(warehouse) == "AB"


def test_rows_that_differ_from_their_source_are_not_committed(warehouse, tmp_path):
    facts = warehouse.facts()
    with patch.object(
        facts,
        "arrange",
        lambda df: df.withColumn("is_laundering", lit(1).cast("tinyint")),
    ):
        with pytest.raises(DataCheckError, match="laundering_count is 1, expected 0"):
            load.load_with_quarantine(
                write_input_csv(tmp_path / "in", "a.csv", make_csv_line()), facts
            )
    assert not warehouse.facts().exists


def test_resumed_load_appends_only_missing_rows_and_is_idempotent(spark, warehouse):
    csv_lines = [
        make_csv_line(),
        make_csv_line("C"),
        make_csv_line(),
        make_csv_line(amount="x"),
        make_csv_line(),
    ]
    raw_df = make_df(
        spark,
        RAW_PAYMENTS_SCHEMA,
        [(n, *line.split(",")) for n, line in enumerate(csv_lines)],
    )
    facts = warehouse.facts()
    facts.append(payments(spark, payment(1), payment(9)))
    first_run = load.resume_partial_load(raw_df, facts)
    assert collect_sorted(first_run.appended, "row_id", "transaction_id") == [
        (1, 10),
        (4, 11),
    ]
    assert (
        first_run.appended_count,
        first_run.stored_count,
        first_run.invalid_count,
    ) == (2, 2, 1)
    assert load.resume_partial_load(raw_df, facts).appended_count == 0
    assert facts.read().count() == 4


def test_write_sample_overwrites_previous_sample_and_rejects_short_input(
    spark, tmp_path
):
    lines_df = read_lines(
        spark,
        write_input_csv(tmp_path / "in", "a.csv", ' "odd, #line ', "", make_csv_line()),
    )
    folder = tmp_path / "sample"
    with pytest.raises(DataCheckError, match="expected 3 rows, found 2"):
        write_sample(lines_df, folder, 3)
    assert not folder.exists()
    write_sample(lines_df, folder, 2)
    write_sample(lines_df, folder, 1)
    assert collect_sorted(read_sample(spark, folder)) == [(1, ' "odd, #line ')]
    assert spark.read.csv(str(folder), header=True).count() == 1


@pytest.mark.parametrize(("size", "files_read"), [(2, 1), (3, 2)])
def test_sampling_reads_only_required_files(spark, tmp_path, size, files_read):
    for name in ("a.csv", "b.csv"):
        write_input_csv(tmp_path, name, make_csv_line(), make_csv_line())
    assert (
        read_first_files(spark, tmp_path, size).select("file_name").distinct().count()
        == files_read
    )


def test_sample_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        text for text in generate_strings('a ,"\\\t\r#\0\ufeff', 3) if text.strip(" ")
    ]
    lines_df = make_df(
        spark, LINES_SCHEMA, [("a.csv", n, text) for n, text in enumerate(texts, 2)]
    )
    write_sample(lines_df, tmp_path, len(texts))
    assert collect_sorted(read_sample(spark, tmp_path)) == list(enumerate(texts, 1))
