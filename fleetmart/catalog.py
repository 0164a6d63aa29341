"""Registry of built-in queries by name. Each takes a session and a directory of source tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetmart.plans.features import queries as features
from fleetmart.plans.prediction import queries as prediction
from fleetmart.plans.profiling import queries as profiling
from fleetmart.plans.telemetry import queries as telemetry
from fleetmart.plans.trips import queries as trips
from fleetmart.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def _is_query_function(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )


QUERIES: dict[str, Query] = {
    name: function
    for module in (telemetry, features, trips, profiling, prediction, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and _is_query_function(function)
}
