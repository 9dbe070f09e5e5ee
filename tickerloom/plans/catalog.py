"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickerloom.plans import (
    features,
    models,
    news,
    portfolios,
    prices,
    returns,
    signals,
    steps,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        prices,
        signals,
        news,
        features,
        models,
        portfolios,
        returns,
        streams,
        steps,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
