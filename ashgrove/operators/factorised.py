"""A many-to-many join that isn't multiplied out.

A key with a rows on one side and b on the other has a times b pairs, but only a
plus b rows. The factorised result keeps the rows, in blocks, with the number of
pairs beside them, so it grows with the input. Pairs are made on demand, for all
keys or a few. A key with very many rows has many blocks, so it is never gathered
in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ashgrove.operators.aggregate import group_count
from ashgrove.operators.per_file import join_bounded

DEFAULT_ROWS_PER_BLOCK = 10_000


def factorised_join(sides: dict[str, DataFrame], key: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """``key``, ``n_pairs``, ``side``, ``block`` and ``members`` (the side's other
    columns) for every key that all ``sides`` have. The sides share their columns."""
    sides = {name: rows.where(F.col(key).isNotNull()) for name, rows in sides.items()}
    counts = reduce(lambda a, b: a.join(b, key), [group_count(rows, key, name=f"_n_{name}") for name, rows in sides.items()])
    pairs = reduce(lambda a, b: a * b, [F.col(f"_n_{name}").cast("decimal(19,0)") for name in sides]).cast("decimal(38,0)")
    counts = counts.withColumn("n_pairs", pairs)
    members = []
    for name, rows in sides.items():
        placed = join_bounded(rows, counts.select(key, "n_pairs", F.col(f"_n_{name}").alias("_n")), [key])
        values = F.struct(*[c for c in rows.columns if c != key])
        block = F.pmod(F.xxhash64(values), F.ceil(F.col("_n") / rows_per_block)).cast("int")
        members.append(placed.select(key, "n_pairs", F.lit(name).alias("side"), block.alias("block"), values.alias("member")))
    return reduce(DataFrame.unionByName, members).groupBy(key, "n_pairs", "side", "block").agg(
        F.sort_array(F.collect_list("member")).alias("members")
    )


def expand_pairs(factorised: DataFrame, key: str, left: str, right: str) -> DataFrame:
    """Every pair of a ``left`` and a ``right`` member of a key, as structs named
    like the sides."""
    a, b = (factorised.where(F.col("side") == s).select(key, F.col("members").alias(s)) for s in (left, right))
    return a.join(b, key).withColumn(left, F.explode(left)).withColumn(right, F.explode(right))
