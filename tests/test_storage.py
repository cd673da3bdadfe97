"""Test that writes to tables, exports, the catalog and the database are atomic."""

import csv
from pathlib import Path
from unittest.mock import Mock

import pytest

from remitlens.errors import TableStateError
from remitlens.jobs.layouts import TimeLayout
from remitlens.plans.profiles import load_profile
from remitlens.schema import PAYMENTS_SCHEMA
from remitlens.sources import scratch
from remitlens.sources.exports import export_csv, read_export
from remitlens.sources.facts import FactTable
from tests.builders import (
    at,
    inject_failure,
    make_df,
    payment,
    payments,
    collect_sorted,
    generate_strings,
    stopping,
)


def local(path) -> Path:
    return Path(str(path).removeprefix("file:"))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    facts = FactTable(spark, tmp_path / "odd name [1]*")
    facts.append(payments(spark, payment(1)))
    with pytest.raises(Exception, match="made-up failure"):
        facts.append(
            inject_failure(payments(spark, payment(2), payment(3)).repartition(2), 3)
        )
    with stopping(facts):
        facts.append(payments(spark, payment(4)))
    reopened = FactTable(spark, tmp_path / "odd name [1]*")
    assert collect_sorted(reopened.read(), "transaction_id") == [(1,)]
    assert reopened.highest_id() == 1


def test_second_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = FactTable(spark, tmp_path)
    second_writer = FactTable(spark, tmp_path)
    first_writer.append(payments(spark, payment(1)))
    with pytest.raises(TableStateError, match="another job"):
        second_writer.append(payments(spark, payment(1)))
    assert FactTable(spark, tmp_path).read().count() == 1


def test_partition_overwrite_preserves_other_partitions_and_old_files(spark, tmp_path):
    table = TimeLayout(spark, tmp_path)
    table.append(payments(spark, payment(1), payment(9, time=at(2))))
    snapshot_df, (replaced_partition, unchanged_partition) = (
        table.read(),
        table.folder.live,
    )
    table.replace(payments(spark, payment(2)), ["2022-09-01"])
    assert collect_sorted(table.read(), "transaction_id") == [(2,), (9,)]
    assert unchanged_partition in table.folder.live
    assert list(map(local, table.folder.unused())) == [tmp_path / replaced_partition]
    assert collect_sorted(snapshot_df, "transaction_id") == [(1,), (9,)]


def test_expire_deletes_only_superseded_writes_from_current_run(spark, tmp_path):
    table = TimeLayout(spark, tmp_path)
    write_dirs = [tmp_path / "write_id=v1-earlier_run"]
    write_dirs[0].mkdir()
    table.folder.commit([write_dirs[0].name])
    for transaction_id in range(3):
        table.replace(payments(spark, payment(transaction_id)))
        write_dirs.append(tmp_path / table.folder.live[0])
    table.folder.expire(kept_versions=1)
    assert [write_dir.exists() for write_dir in write_dirs] == [True, False, True, True]


def test_compaction_preserves_rows_and_properties(spark, tmp_path):
    table = TimeLayout(spark, tmp_path)
    table.append(payments(spark, payment(1), payment(9, time=at(2))))
    table.append(payments(spark, payment(2)), stream_position=[1, 0])
    before = collect_sorted(table.read()), table.properties
    table.compact()
    assert len(table.folder.live) == 2
    assert (collect_sorted(table.read()), table.properties) == before


def test_native_csv_reader_sees_only_latest_successful_export(spark, tmp_path):
    export_csv(spark.range(10, 20).toDF("transaction_id").repartition(4), tmp_path)
    export_csv(spark.range(3).toDF("transaction_id").coalesce(1), tmp_path)
    with pytest.raises(Exception, match="made-up failure"):
        export_csv(inject_failure(spark.range(9).toDF("transaction_id"), 5), tmp_path)
    assert collect_sorted(spark.read.csv(str(tmp_path), header=True)) == [
        ("0",),
        ("1",),
        ("2",),
    ]
    assert [path.name for path in tmp_path.rglob("*.csv")] == ["export-000000.csv"]

    (tmp_path / "notes.csv").write_text("someone else's")
    export_csv(spark.range(2), tmp_path)
    assert (tmp_path / "notes.csv").exists() and read_export(
        spark, tmp_path
    ).count() == 2


def test_export_escapes_quotes_and_overwrites_on_rerun(spark, tmp_path):
    export_csv(spark.range(3), tmp_path)
    df = make_df(spark, {"bank": "string", "note": "string"}, [("007", 'a "é",\\')])
    (part_file,) = local(export_csv(df.coalesce(1), tmp_path)).glob("*.csv")
    assert part_file.read_text(encoding="utf-8") == 'bank,note\n007,"a ""é"",\\"\n'
    assert collect_sorted(read_export(spark, tmp_path, df.schema)) == collect_sorted(df)


def test_export_round_trips_special_characters(spark, tmp_path):
    strings = generate_strings('a ,"\\\n\r#\0\ufeff', 3)
    records = [(str(n), text, text) for n, text in enumerate(strings)]
    df = make_df(spark, dict.fromkeys("xyz", "string"), records)
    (part_file,) = local(export_csv(df.coalesce(1), tmp_path)).glob("*.csv")
    with part_file.open(newline="", encoding="utf-8") as csv_file:
        assert list(map(tuple, csv.reader(csv_file)))[1:] == records
    assert collect_sorted(read_export(spark, tmp_path, df.schema)) == sorted(records)


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_writes(spark):
    unscoped = scratch.save(spark.range(2))
    with scratch.scope():
        scoped = scratch.save(spark.range(2))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert local(unscoped.folder).parent == local(checkpoint_dir)
    assert unscoped.folder.exists() and not scoped.folder.exists()


def test_scratch_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(cluster_session)
