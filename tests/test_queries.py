"""Test queries against their reference SQL, if any, on sample, edge-case and empty tables."""

import pytest

from remitlens.queries import all_queries, get_reference_sql
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.mark.parametrize("query", QUERIES_WITH_SQL.values(), ids=QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sf0.001", "odd", "empty"])
def test_query_matches_reference_sql_without_python_udfs_or_cross_joins(query, outcome):
    assert_matches_sql(outcome.table, get_reference_sql(query), outcome.data_dir)
    for slow_operator in ("Python", "CartesianProduct", "NestedLoopJoin"):
        assert slow_operator not in outcome.plan


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in all_queries().values())
