"""Sampling a corpus to target weights over a tree of groups.

The groups form a tree, by default length class, language, source. A token
budget enters at the root and is shared among the children of each node by
weight. A child that cannot use its share, because all its documents times the
allowed epochs hold fewer tokens, leaves the rest to its siblings; only what
all siblings together cannot use goes elsewhere, since a node never gets more
than it can hold.

Each leaf then goes through its documents in epochs, each in an order of its own
drawn from the seed: whole epochs first, then the documents at the start of the
next one until the leaf's tokens are reached. The last document may pass the
budget by its own length.

Documents without tokens are left out, groups without a value count as a group
of their own, and repeated rows are documents like any other. An empty corpus or
a budget of zero gives no rows. Columns that are not named stay as they are, but
for ``epoch``, which is replaced.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ashgrove.llm.joins import put_back, set_aside
from ashgrove.sources.tables import read_table
from ashgrove.workspace import run_dir

LEVELS = ("length", "lang", "source")
WEIGHTS: dict[str, dict[str, float]] = {
    "length": {"short": 0.1, "medium": 0.5, "long": 0.4},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
}
OTHER_WEIGHT = 0.05  # of values a level's weights do not name; levels without weights weigh all alike
MAX_EPOCHS = 2
SEED = 17

# Parts of a leaf's order that are summed before any row is compared with another.
_PARTS_BITS = 12
# Leaves up to which their plan is broadcast; a larger plan is joined by shuffle.
_BROADCAST_LEAVES = 100_000


def estimated_tokens(text: Column | str) -> Column:
    """Tokens of a text, taken as one for every four bytes begun; null has none."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("bigint")


def length_class(tokens: Column) -> Column:
    return F.when(tokens < 256, "short").when(tokens < 2048, "medium").otherwise("long")


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    named = weights.get(level)
    if not named:
        return F.lit(1.0)
    pairs = [F.lit(x) for item in named.items() for x in item]
    return F.coalesce(F.element_at(F.create_map(*pairs), F.col(level)), F.lit(OTHER_WEIGHT))


def share_budget(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: Column) -> DataFrame:
    """``leaves`` (the levels and ``capacity``) with ``budget``, their tokens.

    Among the children of a node, sorted by capacity for their weight, those
    that fill up come first; the others share what is left by weight.
    """
    out = leaves.withColumn("budget", budget)
    for depth in range(1, len(levels) + 1):
        path, level = list(levels[:depth]), levels[depth - 1]
        nodes = out.groupBy(*path).agg(F.sum("capacity").alias("node"), F.first("budget").alias("given"))
        nodes = nodes.withColumn("weight", _weight(level, weights)).withColumn("fills_at", F.col("node") / F.col("weight"))
        siblings = Window.partitionBy(*(path[:-1] or [F.lit(0)]))
        before = siblings.orderBy("fills_at", level).rowsBetween(Window.unboundedPreceding, -1)
        nodes = nodes.withColumn("used", F.coalesce(F.sum("node").over(before), F.lit(0))).withColumn(
            "weight_left", F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
        )
        full = F.col("fills_at") * F.col("weight_left") <= F.col("given") - F.col("used")
        nodes = nodes.withColumn("full", full)
        spent = F.sum(F.when(F.col("full"), F.col("node")).otherwise(0)).over(siblings)
        open_weight = F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(siblings)
        share = F.when(F.col("full"), F.col("node")).otherwise((F.col("given") - spent) * F.col("weight") / open_weight)
        nodes = nodes.select(*[F.col(p).alias(f"_{p}") for p in path], share.alias("_share"))
        same = [F.col(p).eqNullSafe(F.col(f"_{p}")) for p in path]
        out = out.join(nodes, same).withColumn("budget", F.col("_share")).select(*leaves.columns, "budget")
    return out


def mix(
    docs: DataFrame,
    levels: Sequence[str] = LEVELS,
    weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """The mixture of ``docs``, which have ``doc_id``, ``tokens`` and the levels:
    a row for each time a document is used, with its ``epoch`` from 1.

    The budget is ``budget_share`` of the corpus's tokens. Only sums for each
    leaf, and for 4,096 parts of each leaf's order, are shuffled; single rows are
    compared only within the one part where a leaf's budget ends. So a leaf with
    a third of all documents is spread over as many tasks as any other rows.
    """
    spark = docs.sparkSession
    home = run_dir(spark, "mixture")
    columns = [c for c in docs.columns if c != "epoch"]
    docs = set_aside(docs.select(*[F.col(f"`{c}`") for c in columns]), "doc_id", "tokens", *levels).where("tokens > 0")
    leaves = docs.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    total = leaves.agg(F.sum("tokens").alias("total"))
    leaves = leaves.crossJoin(F.broadcast(total)).withColumn("capacity", F.col("tokens") * max_epochs)
    leaves = share_budget(leaves, levels, weights, F.col("total") * budget_share).withColumn(
        "whole", F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int")
    )
    leaves = leaves.withColumn("rest", F.greatest(F.col("budget") - F.col("whole") * F.col("tokens"), F.lit(0.0)))
    renamed = [F.col(x).alias(f"_{x}") for x in levels]
    leaves.select(*renamed, "whole", "rest").write.parquet(f"{home}/leaves")
    plan = spark.read.parquet(f"{home}/leaves")
    n_leaves = plan.count()
    same = [F.col(x).eqNullSafe(F.col(f"_{x}")) for x in levels]

    def with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(plan) if n_leaves <= _BROADCAST_LEAVES else plan, same).drop(*[f"_{x}" for x in levels])

    order = F.xxhash64("doc_id", F.lit(seed), F.col("whole"))
    placed = with_plan(docs, plan).withColumn("_order", order)
    placed = placed.withColumn("_part", F.shiftrightunsigned("_order", 64 - _PARTS_BITS))
    parts = placed.groupBy(*levels, "_part").agg(F.sum("tokens").alias("n"), F.first("rest").alias("rest"))
    before = Window.partitionBy(*levels).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    ends = parts.where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("n") >= F.col("rest")))
    ends.select(*renamed, F.col("_part").alias("_end"), F.col("before").alias("_before")).write.parquet(f"{home}/ends")
    ends = spark.read.parquet(f"{home}/ends")
    # Leaves whose rest is zero end before their first part.
    ends = plan.select(*[f"_{x}" for x in levels]).join(
        ends.select(*[F.col(f"_{x}").alias(x) for x in levels], "_end", "_before"), same, "left"
    ).select(*[f"_{x}" for x in levels], F.coalesce("_end", F.lit(-1)).alias("_end"), F.coalesce("_before", F.lit(0)).alias("_before"))
    placed = with_plan(placed, ends)
    away = placed.where(F.col("_part") != F.col("_end")).withColumn("_in", F.col("_part") < F.col("_end"))
    running = Window.partitionBy(*levels).orderBy("_order", "doc_id", "tokens").rowsBetween(Window.unboundedPreceding, -1)
    edge = placed.where(F.col("_part") == F.col("_end")).withColumn(
        "_in", F.col("_before") + F.coalesce(F.sum("tokens").over(running), F.lit(0)) < F.col("rest")
    )
    chosen = away.unionByName(edge).withColumn("_times", F.col("whole") + F.col("_in").cast("int")).where("_times > 0")
    chosen = chosen.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    return put_back(chosen, [*columns, "epoch"])


def with_groups(docs: DataFrame) -> DataFrame:
    """``docs`` with ``tokens`` and ``length``, the class of its length; earlier
    columns of these names are replaced."""
    return docs.withColumn("tokens", estimated_tokens("text")).withColumn("length", length_class(F.col("tokens")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``length``, ``lang``, ``source``, ``tokens``, ``epoch``: the
    corpus mixed to the standard weights, half its tokens in all."""
    docs = with_groups(read_table(spark, folder, "documents")).select("doc_id", "tokens", *LEVELS)
    return mix(docs, budget_share=0.5)
