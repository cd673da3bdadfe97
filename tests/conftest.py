"""Shared fixtures for Spark sessions, test datasets and concurrently computed query results."""

import os
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from remitlens.jobs.warehouse import Warehouse
from remitlens.operators.skew import ROWS_PER_TASK_SETTING
from remitlens.session import build_session
from tests import odd_tables
from tests.builders import get_executed_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        # The default cutoff falls in a daylight saving time gap in this time zone.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """A session with a low skew threshold and no auto-broadcast, to exercise large-input paths."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, 20)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


class _DataDirs(dict):
    """Resolve external datasets lazily, so only tests that use them require TEST_DATA_DIR."""

    def __missing__(self, name):
        return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Input data directories, keyed by dataset name."""
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    for name, table in odd_tables.build().items():
        pq.write_table(table, edge_case_dir / f"{name}.parquet")
        pq.write_table(table.slice(0, 0), empty_dir / f"{name}.parquet")
    return _DataDirs(odd=str(edge_case_dir), empty=str(empty_dir))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@dataclass(frozen=True)
class QueryOutcome:
    """A query's result on one dataset, with the physical plans of the result and all writes."""

    table: pa.Table
    plan: str
    data_dir: str

    @property
    def rows(self) -> list[tuple]:
        return [tuple(row.values()) for row in self.table.to_pylist()]

    @property
    def payments(self) -> list[dict]:
        return pq.read_table(f"{self.data_dir}/bank_transactions.parquet").to_pylist()


@pytest.fixture(scope="session", autouse=True)
def pending_outcomes(request):
    """Run all selected tests' queries concurrently; on small data each leaves most cores idle."""
    query_cases = dict.fromkeys(
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in request.session.items
        if "outcome" in item.fixturenames
    )
    if not query_cases:
        yield {}
        return
    spark, skew_spark, data_dirs = map(
        request.getfixturevalue, ("spark", "cramped", "data_dirs")
    )

    thread_state = threading.local()
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        if hasattr(thread_state, "plans"):
            thread_state.plans.append(get_executed_plan(df))
        original_init(writer, df)

    def run_query(query, tables):
        thread_state.plans = []
        result_df = query(skew_spark if tables == "odd" else spark, data_dirs[tables])
        plans = "".join([*thread_state.plans, get_executed_plan(result_df)])
        return QueryOutcome(result_df.toArrow(), plans, data_dirs[tables])

    pool = ThreadPoolExecutor(4)
    with patch.object(DataFrameWriter, "__init__", capture_plan):
        yield {key: pool.submit(run_query, *key) for key in query_cases}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(pending_outcomes, query, tables):
    """Wait for and return the outcome for a test parametrized by `query` and `tables`."""
    return pending_outcomes[query, tables].result()
