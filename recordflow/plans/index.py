"""Discover jobs by name and load the reference SQL that defines their expected results."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

DOMAINS = ("messaging", "topics", "payloads", "delivery", "readers", "metrics", "shop")

_INCLUDE_PATTERN = re.compile(r"\{\{ (\w+)(?: ([\w.]+))? \}\}")


def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in domain order."""
    modules = [import_module(f"{__package__}.{domain}.jobs") for domain in DOMAINS]
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def load_reference_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query over the input tables, or None if it has none.

    The query is read from ``<job name>.sql`` in the job's package. A ``{{ name column }}`` directive
    expands to ``shared_sql/name.sql``, with the column substituted for ``$input``.
    """
    package = job.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / f"{job.__name__}.sql" if package else None
    return (
        _expand_includes(sql_file.read_text(encoding="utf-8"))
        if sql_file and sql_file.is_file()
        else None
    )


def _expand_includes(sql: str) -> str:
    def render_include(match: re.Match[str]) -> str:
        name, column = match.groups(default="")
        sql_file = resources.files(__package__) / "shared_sql" / f"{name}.sql"
        return f"(\n{_expand_includes(sql_file.read_text(encoding='utf-8').replace('$input', column))})"

    return _INCLUDE_PATTERN.sub(render_include, sql)
