"""Look up queries and their reference SQL by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries import (
    enrichment,
    estimates,
    incremental,
    kyc,
    legacy,
    loading,
    quality,
    rates,
    reports,
    staging,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    warehouse,
    loading,
    rates,
    staging,
    kyc,
    enrichment,
    reports,
    incremental,
    quality,
    streams,
    estimates,
    legacy,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name, in module order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
