"""Predefined queries over a data directory: each takes `(spark, data_dir)` and returns a DataFrame.

Queries use the library's default parameters; some allow overriding `cutoff` and `tiles`.
Queries that write data use a temporary warehouse and return the data read back from it.

For a query `name`, the constant `NAME_SQL` is a DuckDB reference implementation over the same
tables, not designed to scale. The tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every query in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        members = inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        )
        for name, function in members:
            is_public_definition = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if is_public_definition and [*inspect.signature(function).parameters][
                :2
            ] == ["spark", "data_dir"]:
                queries[name] = function
    return queries


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
