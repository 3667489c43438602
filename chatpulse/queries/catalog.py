"""Look up queries and their SQL equivalents by name."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "collection",
    "directory",
    "topics",
    "scoring",
    "votes",
    "decisions",
    "audits",
    "arrival",
    "mood",
    "audience",
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    modules = [import_module(f"{__package__}.{name}") for name in _MODULES]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_of(query: Query) -> str | None:
    """Return the equivalent DuckDB statement, or None for approximate and randomised queries."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )
