"""Entry points for every job and analysis, each a function of ``(spark, data_dir)``.

``data_dir`` is a directory of ``<name>.parquet`` tables or, for queries on the five stored tables,
a store. It is treated as read-only: queries that write work on a copy in the shared scratch
directory and return the data they read back. A sibling ``<module>_sql.py`` defines each module's
exact results as DuckDB reference SQL, which the tests compare against.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

from vulnspark.queries import analyses, feed, loads, models, quality, reports, streams

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (reports, feed, loads, quality, analyses, streams, models)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_sql_statements() -> dict[str, str]:
    """Return the reference SQL of each query with a matching constant in ``<module>_sql``."""
    statements = {}
    for name, query in get_all_queries().items():
        sql_module_name = f"{query.__module__}_sql"
        if find_spec(sql_module_name) and hasattr(
            import_module(sql_module_name), name.upper()
        ):
            statements[name] = getattr(import_module(sql_module_name), name.upper())
    return statements
