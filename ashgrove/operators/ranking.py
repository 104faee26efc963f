"""Positions in a total order, and the top rows of an order.

``with_position`` numbers every row of a sorted result without an
unpartitioned window, which would pull all rows into one task. The rows are
range-sorted across many tasks and each row gets an id whose high bits are
its task's partition. The sort's range bounds come from a sample, which can
differ from one evaluation to the next, so the rows and their ids are written
once as a table in the shared folder and every later read sees the same ids.
A running total of the per-partition row counts then turns ids into
positions. The only thing broadcast is that per-partition table, one row per
partition of the sort.

The top-k operators keep at most k rows per task before any row moves:
``limit`` after a sort becomes a take-ordered plan, and a ``row_number``
filter over a partitioned window gets a group limit below its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ashgrove.workspace import run_dir, store

# Spark's monotonically increasing id keeps the partition index above bit 33.
_PARTITION_SHIFT = 33
_ROW_MASK = (1 << _PARTITION_SHIFT) - 1


def with_position(df: DataFrame, *order: Column | str, name: str = "pos", home: str | None = None) -> DataFrame:
    """``df`` with ``name``, the 1-based position of each row in ``order``.

    ``order`` must be a total order of the rows (break ties in it), otherwise
    the numbering of tied rows is arbitrary. The sorted rows are stored in
    ``home``, a new folder that every executor reaches, or one of their own.
    """
    ordered = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    ordered = store(ordered, home or run_dir(df.sparkSession, "ordered_rows")).withColumn("_part", F.shiftright(F.col("_row_id"), _PARTITION_SHIFT))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    position = (F.col("_offset") + F.col("_row_id").bitwiseAND(F.lit(_ROW_MASK)) + 1).cast("bigint")
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, position)
        .drop("_part", "_row_id", "_offset")
    )


def top_k(df: DataFrame, k: int, *order: Column | str, name: str = "pos") -> DataFrame:
    """The first ``k`` rows in ``order`` (all rows if fewer), numbered 1..k.

    The window only ever sees the k rows the limit kept.
    """
    first = df.orderBy(*order).limit(k)
    return first.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_k_per_group(df: DataFrame, group: list[str], k: int, *order: Column | str, name: str = "pos") -> DataFrame:
    """For each group, its first ``k`` rows in ``order``, numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col(name) <= k)
