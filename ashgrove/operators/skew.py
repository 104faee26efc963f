"""An equi-join that spreads hot keys over many tasks.

When one key holds a large share of both inputs, a plain shuffle join sends
all of its rows, and all of its output pairs, to one task. ``grid_join``
splits such a key over a grid of tasks instead. A key with ``a`` rows on the
left and ``b`` on the right gets ``nl = ceil(a / rows_per_task)`` left cells
and ``nr = ceil(b / rows_per_task)`` right cells. Each left row goes to one
left cell by a hash of the row and is copied to every right cell; each right
row goes to one right cell and is copied to every left cell. Every pair then
meets in exactly one (left cell, right cell) task, and no task holds more
than about ``rows_per_task`` rows of either side. Keys below the threshold
keep one cell and join as usual.

The table of hot keys is broadcast. Its size is bounded by construction:
``rows_per_task`` is raised, if needed, until at most
:data:`~ashgrove.operators.per_file.MAX_BROADCAST_ROWS` keys can exceed it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ashgrove.operators.per_file import MAX_BROADCAST_ROWS

# Rows of one side of one key in a cell. Pairs take the time, not rows: a cell has up to
# the square of this, some seconds' work, while each copied row costs little beside its pairs.
DEFAULT_ROWS_PER_TASK = 2_000

# Rows of one key that may gather in a task to be sorted, and how many keys with more are looked for.
MAX_GATHERED_ROWS = 10_000
MAX_FREQUENT_KEYS = 1_000


def grid_join(left: DataFrame, right: DataFrame, key: str, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Inner join of ``left`` and ``right`` on ``key`` (null keys never
    match), with every pair of rows, hot keys spread over a grid of tasks."""
    total = left.count() + right.count()
    # A number given here keeps Spark from putting cells of few bytes but many pairs together again.
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_task = max(rows_per_task, math.ceil(total / MAX_BROADCAST_ROWS))

    def cells(side: DataFrame, name: str) -> DataFrame:
        counts = side.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
        return counts.select(key, F.ceil(F.col("_rows") / F.lit(per_task)).cast("int").alias(name))

    hot = (
        cells(left, "_nl")
        .join(cells(right, "_nr"), key, "full_outer")
        .select(key, F.coalesce("_nl", F.lit(1)).alias("_nl"), F.coalesce("_nr", F.lit(1)).alias("_nr"))
        .where((F.col("_nl") > 1) | (F.col("_nr") > 1))
    )
    hot = F.broadcast(hot)

    def place(side: DataFrame, own: str, other: str, own_cell: str, other_cell: str) -> DataFrame:
        marked = side.join(hot, key, "left")
        spread = F.pmod(F.xxhash64(*[F.col(c) for c in side.columns]), F.coalesce(F.col(own), F.lit(1)))
        copies = F.sequence(F.lit(0), F.coalesce(F.col(other), F.lit(1)) - 1)
        return (
            marked.withColumn(own_cell, spread.cast("int"))
            .withColumn(other_cell, F.explode(copies))
            .drop(own, other)
            .repartition(tasks, key, "_lcell", "_rcell")
        )

    left_placed = place(left, "_nl", "_nr", "_lcell", "_rcell")
    right_placed = place(right, "_nr", "_nl", "_rcell", "_lcell")
    return left_placed.join(right_placed, [key, "_lcell", "_rcell"], "inner").drop("_lcell", "_rcell")


def frequent_keys(rows: DataFrame, key: str, above: int = MAX_GATHERED_ROWS) -> list:
    """Keys with more than about ``above`` rows, at most ``MAX_FREQUENT_KEYS``; a small
    sketch for each task finds them, so no row is shuffled."""
    top = rows.where(F.col(key).isNotNull()).agg(F.expr(f"approx_top_k(`{key}`, {MAX_FREQUENT_KEYS})").alias("top")).first()["top"]
    return [t["item"] for t in top or [] if t["count"] > above]
