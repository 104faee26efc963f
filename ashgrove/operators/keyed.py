"""Filters on a key column: which rows have a key, and which values mean "none".

A record is *keyed* when its key is neither null nor the empty string. One
space, or a marker such as ``NA``, is an ordinary value unless the caller asks
for markers to count as missing. Values are never trimmed or case-folded.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_keyed(key: str) -> Column:
    """True when ``key`` holds a value other than the empty string."""
    return F.col(key).isNotNull() & (F.col(key) != F.lit(""))


def keyed(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is neither null nor empty. Both conditions reach the
    Parquet scan as pushed filters."""
    return df.where(is_keyed(key))


def drop_nulls(df: DataFrame, subset: Iterable[str]) -> DataFrame:
    """Rows with no null in the named columns; empty strings stay."""
    return df.dropna(how="any", subset=list(subset))


def empty_as_null(key: str) -> Column:
    """The key with the empty string turned into null; all other values kept."""
    return F.nullif(F.col(key), F.lit("")).alias(key)


def is_present(key: str, markers: Iterable[str]) -> Column:
    """True when the key is not null and equals none of ``markers`` exactly."""
    return F.col(key).isNotNull() & ~F.col(key).isin(list(markers))


def markers_as_null(df: DataFrame, key: str, markers: Iterable[str]) -> DataFrame:
    """The rows with any of ``markers`` in ``key`` replaced by null."""
    return df.withColumn(key, F.when(is_present(key, markers), F.col(key)))
