"""Rows that occur more than once, without moving those that don't.

Rows are counted by a hash of their columns, which moves eight bytes for each hash and
task. Only rows whose hash recurs, the copies and rare collisions, are then compared in
full. Where a few columns tell most rows apart, these are enough for the hash, and no
other column is read to count it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ashgrove.operators.aggregate import group_count
from ashgrove.operators.per_file import bounded
from ashgrove.workspace import run_dir, store

_HASH = "_row_hash"


def split_copies(rows: DataFrame, *by: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` that are certainly single, and those that may have copies, since they
    recur in the columns ``by`` (all if none are named)."""
    hashed = rows.withColumn(_HASH, F.xxhash64(*[F.col(f"`{c}`") for c in by or rows.columns]))
    recurring = bounded(group_count(hashed, _HASH, name="_n").where("_n > 1").select(_HASH))
    return tuple(hashed.join(recurring, _HASH, how).drop(_HASH) for how in ("left_anti", "left_semi"))


def without_copies(rows: DataFrame, *by: str) -> DataFrame:
    """Every different row once, for any number of reads: rows that had copies, found as
    :func:`split_copies` does, are stored."""
    single, others = split_copies(rows, *by)
    return single.unionByName(store(others.distinct(), run_dir(rows.sparkSession, "copies")))
