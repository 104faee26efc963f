"""Counting operators.

All of them are plain ``groupBy``/``agg`` plans, which Spark runs as a partial
aggregate before the shuffle and a final one after it. The partial step
collapses a hot key (one park can hold a tenth of all rows) to one row per
task before anything moves, so skewed keys cost no more than others.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def global_count(df: DataFrame, name: str = "n") -> DataFrame:
    """One row: the number of rows, repeated rows each counting; 0 when empty."""
    return df.agg(F.count(F.lit(1)).alias(name))


def group_count(df: DataFrame, *keys: str, name: str = "n") -> DataFrame:
    """Rows per distinct key; a null key forms its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_non_null_counts(df: DataFrame, key: str, columns: Iterable[str]) -> DataFrame:
    """For each key, the number of rows in which each column is not null.
    Each count keeps its column's name."""
    return df.groupBy(key).agg(*[F.count(F.col(c)).alias(c) for c in columns])


def distinct_values(df: DataFrame, *columns: str) -> DataFrame:
    """The distinct combinations of ``columns``."""
    return df.select(*columns).distinct()
