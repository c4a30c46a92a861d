"""Look up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txnlens.plans import (
    datasets,
    evaluation,
    exports,
    gains,
    profiles,
    quantiles,
    stored_trees,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    exports,
    datasets,
    profiles,
    quantiles,
    gains,
    training,
    stored_trees,
    evaluation,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name, in typical workflow order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
