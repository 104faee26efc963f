"""Placement of documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose
size is prime. The shards take turns, each claiming the free slot it likes
best, until the table is full, so every shard holds the same number of slots
give or take one. A document's key hashes to a slot, and the slot names its
shard. When a shard is added or removed, few other documents move.

The table's size depends on the number of shards alone, never on the data: 100
slots for each. So it is filled before the job, in time that grows little faster
than the table, and is always broadcast. Documents are placed by Spark's own
functions.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashgrove.sources.tables import read_table

N_SHARDS = 64
SLOTS_PER_SHARD = 100


def table_size(n_shards: int, slots_per_shard: int = SLOTS_PER_SHARD) -> int:
    """The smallest prime that gives every shard ``slots_per_shard`` slots."""
    n = max(n_shards * slots_per_shard, 2)
    while any(n % d == 0 for d in range(2, int(n**0.5) + 1)):
        n += 1
    return n


def _take_turns(orders: list[tuple[int, int]], size: int) -> list[list[int]]:
    """The slots of each shard, given the (a, b) of its order of preference.

    The slot at the next place of an order lies a fixed step further on. Each
    shard goes on from the slot it claimed last, since all it likes better are taken.
    """
    steps = [pow(a, -1, size) for a, _ in orders]
    at = [-b * step % size for (_, b), step in zip(orders, steps)]
    taken = bytearray(size)
    owned: list[list[int]] = [[] for _ in orders]
    for turn in range(size):
        shard = turn % len(orders)
        slot, step = at[shard], steps[shard]
        while taken[slot]:
            slot = (slot + step) % size
        taken[slot] = 1
        at[shard] = slot
        owned[shard].append(slot)
    return owned


def lookup_table(spark: SparkSession, shards: list[str], slots_per_shard: int = SLOTS_PER_SHARD) -> DataFrame:
    """``slot``, ``shard``: who owns each slot. ``shards`` are distinct names.

    A shard's place for slot s in its order of preference is (a * s + b) mod
    size, with a and b from the shard's name; the size is prime, so this runs
    through all places once.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("distinct shard names are needed, one at least")
    size = table_size(len(shards), slots_per_shard)

    def listed(rows: list, schema: str) -> DataFrame:
        return spark.range(1, numPartitions=1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))

    a = F.pmod(F.xxhash64("shard", F.lit("step")), F.lit(size - 1)) + 1
    b = F.pmod(F.xxhash64("shard", F.lit("start")), F.lit(size))
    orders = {r.shard: (r.a, r.b) for r in listed([{"shard": s} for s in shards], "shard:string").select("shard", a.alias("a"), b.alias("b")).collect()}
    owned = _take_turns([orders[s] for s in shards], size)
    table = listed([{"shard": s, "slots": slots} for s, slots in zip(shards, owned)], "shard:string,slots:array<bigint>")
    return table.select(F.explode("slots").alias("slot"), "shard")


def with_shard(docs: DataFrame, key: str, shards: list[str], slots_per_shard: int = SLOTS_PER_SHARD) -> DataFrame:
    """``docs`` with ``shard``, the name of the shard its ``key`` belongs to;
    an earlier column ``shard`` is replaced.

    Equal keys share a shard; null keys share one of their own. Rows are not
    shuffled, so a source or key with many rows costs nothing extra.
    """
    table = lookup_table(docs.sparkSession, shards, slots_per_shard)
    table = table.select(F.col("slot").alias("__slot"), F.col("shard").alias("__shard"))
    slot = F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(table_size(len(shards), slots_per_shard)))
    placed = docs.withColumn("__slot", slot).join(F.broadcast(table), "__slot")
    return placed.withColumn("shard", F.col("__shard")).drop("__slot", "__shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``shard``: every document's place among 64 output shards."""
    shards = [f"shard-{i:05d}" for i in range(N_SHARDS)]
    return with_shard(read_table(spark, folder, "documents").select("doc_id"), "doc_id", shards)
