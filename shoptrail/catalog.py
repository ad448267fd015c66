"""Discover queries and jobs by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

from shoptrail import jobs, plans, streaming

Query = Callable[..., DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions in ``plans``, ``jobs`` and ``streaming`` that take ``(spark, source, ...)``."""
    queries = {}
    for package in (plans, jobs, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(import_module(module_info.name)).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    if list(inspect.signature(member).parameters)[:2] == [
                        "spark",
                        "source",
                    ]:
                        queries[name] = member
    return queries


def get_query_description(query: Query) -> str:
    """Return the first line of the query's docstring as plain text."""
    return inspect.getdoc(query).splitlines()[0].replace("``", "")


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for ``query`` with its default arguments, or None if it has no SQL equivalent."""
    sql_file = resources.files(query.__module__) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
