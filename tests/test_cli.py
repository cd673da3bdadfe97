"""End-to-end CLI tests, from input file to report, checked against hand-calculated values."""

import re

import pyarrow.parquet as pq
import pytest

from remitlens.cli import main
from remitlens.errors import DataCheckError, TableStateError
from remitlens.jobs.summary import build_summary
from remitlens.plans.reports import select_report_cohorts
from remitlens.schema import CHANGES_SCHEMA
from remitlens.sources.exports import read_export
from remitlens.streaming.launch import JOBS
from tests.builders import (
    make_arrow_table,
    at,
    write_input_csv,
    payment,
    payments,
    collect_sorted,
)

# Synthetic payments: banks 001 and 1 are distinct, one row is a duplicate, and two are in the tail period.
SAMPLE_CSV_LINES = """\
2022/09/01 00:08,001,8000A,010,9000A,100.00,Mark,100.00,Mark,Wire,0
2022/09/01 09:30,001,8000A,010,9000B,900.00,Mark,900.00,Mark,Giro,1
2022/09/01 23:59,001,8000A,001,8000A,50.00,Peso,50.00,Peso,Cash,0
2022/09/01 12:00,1,8000A,010,9000A,20.00,Mark,20.00,Mark,Cheque,0
2022/09/01 12:00,1,8000A,010,9000A,20.00,Mark,20.00,Mark,Cheque,0
2022/9/2 0:05,002,80E10,010,9000A,0.004999,Token,0.004999,Token,Token,0
2022/09/02 08:00,003,8000C,010,9000A,0.005,Token,0.005,Token,Token,1
2022/09/10 23:59,002,80E10,010,9000B,82.50,Mark,75.00,Peso,Wire,0
2022/09/11 00:00,002,80E10,010,9000B,300.00,Mark,300.00,Mark,Giro,1
2022/09/17 15:28,003,8000C,010,9000A,10.00,Peso,10.00,Peso,Giro,0""".splitlines()


def read_exported_lines(warehouse, name):
    return [
        row.value
        for row in warehouse.spark.read.text(warehouse.export_folder(name)).collect()
    ]


def test_end_to_end_from_csv_to_risk_report(warehouse, tmp_path, capsys):
    source_args = [
        "--source",
        write_input_csv(tmp_path / "in", "ten.csv", *SAMPLE_CSV_LINES),
    ]
    target_args = ["--warehouse", warehouse.root]
    main(["load", *source_args, *target_args])
    main(["run", *source_args, *target_args])
    main(["reconcile", *source_args, *target_args, "--strict"])
    main(["build", *target_args])
    assert all(
        "/by_currency_amount/" in path for path in warehouse.amounts().inputFiles()
    )
    main(["analyse", *target_args, "--max-id", "1000000"])
    assert read_exported_lines(warehouse, "currency_summary")[1:] == [
        "Mark,5,1340.00,268.00,900.00,50.00",
        "Peso,3,135.00,45.00,75.00,30.00",
        "Token,2,0.01,0.01,0.01,20.00",
    ]
    assert read_exported_lines(warehouse, "risk_report") == [
        "analysis,cohort,transaction_count,laundering_count,laundering_rate_pct,rate_label,lift",
        "large_transaction,other,7,1,14.2857,14.286%,4.67",
        "large_transaction,large,3,2,66.6667,66.667%,4.67",
        "high_frequency,other,3,1,33.3333,33.3333%,0.60",
        "high_frequency,high_frequency,5,1,20.0000,20.0000%,0.60",
        "tail_sensitivity,other,3,1,33.3333,33.3333%,0.86",
        "tail_sensitivity,high_frequency,7,2,28.5714,28.5714%,0.86",
    ]

    capsys.readouterr()
    main(["query", "load_profile", "--data", warehouse.root])
    assert "2022-09-01 00:08:00|2022-09-17 15:28:00" in capsys.readouterr().out
    main(
        ["query", "period_profile", "--data", warehouse.root, "--cutoff", "2022-09-02"]
    )
    assert re.search(r"main +\|5 ", capsys.readouterr().out)
    with pytest.raises(SystemExit, match="takes no --tiles"):
        main(["query", "load_profile", "--data", warehouse.root, "--tiles", "10"])
    main(["unused", *target_args])
    superseded = capsys.readouterr().out.splitlines()
    assert (
        len(superseded) == 5
        and sum("/_superseded/" in path for path in superseded) == 4
    )

    warehouse.facts().append(payments(warehouse.spark, payment(11)))
    assert warehouse.amounts().count() == warehouse.payments_since(None).count() == 11


def test_summary_stays_current_after_incremental_load_and_correction(
    warehouse, tmp_path
):
    target_args = ["--warehouse", warehouse.root]
    changes_path = tmp_path / "changes.parquet"
    first_batch_args = [
        "--source",
        write_input_csv(tmp_path / "monday", "a.csv", *SAMPLE_CSV_LINES[:4]),
    ]
    second_batch_args = [
        "--source",
        write_input_csv(tmp_path / "tuesday", "b.csv", *SAMPLE_CSV_LINES[4:]),
    ]
    deletion = {
        "transaction_id": 2,
        "change_id": 1,
        "changed_at": at(20),
        "is_deleted": True,
    }
    pq.write_table(make_arrow_table(CHANGES_SCHEMA, [deletion]), changes_path)
    main(["load-chunks", *first_batch_args, *target_args, "--chunk-size", "3"])
    build_summary(warehouse.payments(), warehouse.summary())
    main(["load-files", *second_batch_args, *target_args])
    main(["refresh", *target_args])
    main(["compact", *target_args])
    main(["correct", "--changes", str(changes_path), *target_args])
    assert len(read_exported_lines(warehouse, "changed_account_days")) == 2

    version = warehouse.summary().folder.version
    main(["sync", *target_args])
    assert warehouse.summary().folder.version == version
    assert collect_sorted(warehouse.payments(), "transaction_id") == [
        (n,) for n in (1, *range(3, 11))
    ]


def test_missing_warehouse_raises_error(warehouse):
    with pytest.raises(TableStateError, match="nothing has been loaded"):
        main(["validate", "--warehouse", warehouse.root])


def test_manual_export_loads_and_missing_cohort_fails_in_strict_mode(spark, tmp_path):
    path = tmp_path / "by hand.csv"
    path.write_text(
        "frequency_type,交易总数,洗钱交易数,洗钱率%\r\nother,8,2,25.0\r\n",
        encoding="utf-8-sig",
    )
    results = {"high_frequency": read_export(spark, path)}
    assert collect_sorted(select_report_cohorts(results)) == [
        ("high_frequency", "high_frequency", 2, False, None, None, None),
        ("high_frequency", "other", 1, True, 8, 2, 25.0),
    ]
    with pytest.raises(DataCheckError, match="no cohort 'high_frequency'"):
        select_report_cohorts(results, strict=True)


@pytest.mark.parametrize("job", JOBS)
def test_streaming_job_starts_by_name(spark, data_dirs, tmp_path, job):
    main(
        [
            "watch",
            "--job",
            job,
            "--data",
            data_dirs["sf0.001"],
            "--state",
            str(tmp_path),
        ]
    )
    assert list((tmp_path / job).rglob("*.parquet"))
