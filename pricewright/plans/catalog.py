"""Registry of predefined queries for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricewright.plans import (
    fitting,
    ingestion,
    preparation,
    profiling,
    scoring,
    streams,
    validation,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all functions in the query modules with the signature ``(spark, folder)``, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            preparation,
            profiling,
            fitting,
            validation,
            scoring,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "folder"]
    }
