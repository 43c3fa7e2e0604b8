"""End-to-end jobs and named queries, composed from the operators.

A query takes ``(spark, data_dir)``, where ``data_dir`` holds one ``<table>.parquet`` per table, and returns a
DataFrame. Queries that write data also take an ``output`` folder, which defaults to a new one in the shared
folder. Each ``*_sql`` module provides reference DuckDB SQL for the corresponding module, for use in tests.
"""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Query = TypeVar("Query", bound=Callable[..., DataFrame])

QUERIES: dict[str, Callable[..., DataFrame]] = {}


def query(function: Query) -> Query:
    """Register a function as a CLI query under its own name."""
    QUERIES[function.__name__] = function
    return function
