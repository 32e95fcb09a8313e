"""Discovery and lookup of the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linktime.queries import (
    errors,
    hourly,
    inputs,
    live,
    models,
    network,
    traffic,
    windows,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (inputs, windows, models, hourly, errors, traffic, network, live)


def all_queries() -> dict[str, Query]:
    """Return this package's public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if not name.startswith("_") and _is_query(function)
    }


def _is_query(candidate: object) -> bool:
    if not inspect.isfunction(candidate):
        return False
    signature = inspect.signature(candidate)
    has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_query_params and signature.return_annotation is DataFrame
