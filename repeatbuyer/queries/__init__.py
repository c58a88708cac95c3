"""Expose every analysis and job as a ``(spark, data_dir)`` function that returns its result.

``data_dir`` holds the input tables as ``<name>.parquet``. Queries that run a job write to a new
directory under ``spark.checkpoint.dir``; call the job in ``plans`` or ``streaming`` directly to
choose the location.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from repeatbuyer.queries import (
    approximate,
    loading,
    maintenance,
    marketing,
    modelling,
    retention,
    scoring,
    segmentation,
    streams,
)

QUERY_MODULES = (
    loading,
    segmentation,
    retention,
    marketing,
    modelling,
    scoring,
    maintenance,
    streams,
    approximate,
)


def get_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module and not name.startswith("_")
    }
