"""Built-in queries: each takes a SparkSession and a directory of `<table>.parquet` tables, and returns a DataFrame.

The input directory is never modified. Queries that run a job use a scratch warehouse seeded from that directory and
located under the cluster's shared checkpoint directory. `sql/` contains independent DuckDB reference implementations.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fieldtally.queries import (
    analysis,
    dashboards,
    feeds,
    files,
    quality,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    return {
        name: function
        for module in (feeds, files, streams, quality, reports, dashboards, analysis)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
