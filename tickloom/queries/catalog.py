"""Look up the built-in queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable, Mapping
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "ingestion",
    "marts",
    "steps",
    "warehouse",
    "serving",
    "quality",
    "ticks",
    "markets",
    "models",
    "streams",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of all query modules, keyed by name."""
    modules = [
        import_module(f"{__package__}.{module_name}") for module_name in QUERY_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


@cache
def _load_sql_statements() -> dict[str, str]:
    files = (
        file
        for module_name in QUERY_MODULES
        for file in resources.files(f"{__package__}.{module_name}").iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".sql")
    }


def has_sql(name: str) -> bool:
    return name in _load_sql_statements()


def sql_for(name: str, inputs: Mapping[str, str] | None = None) -> str:
    """Build a query's reference SQL as a single DuckDB statement over the six input tables.

    A ``-- uses: a, b`` line in a SQL file includes the named statements as CTEs. An entry such as
    ``c = a with d as raw_prices`` defines CTE ``c`` as statement ``a`` with ``d`` substituted for ``raw_prices``.
    ``inputs`` holds such substitutions for this statement, mapping each replaced name to its source.
    """
    ctes = {
        target: f"SELECT * FROM {source}\n" for target, source in (inputs or {}).items()
    }

    def add_cte(entry: str) -> None:
        alias, _, definition = entry.partition(" = ")
        if alias in ctes:
            return
        if definition:
            substitutions = {
                target: source
                for source, target in re.findall(r"(\w+) as (\w+)", definition)
            }
            sql, dependencies = (
                sql_for(definition.split()[0], substitutions),
                substitutions.values(),
            )
        else:
            sql = _load_sql_statements()[alias]
            dependencies = [
                dep
                for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE)
                for dep in line.split(", ")
            ]
        for dep in dependencies:
            add_cte(dep)
        ctes[alias] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}\n"
