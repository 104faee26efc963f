"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into m segments, and every code is indexed under the value of each
segment. A search looks up all segment values that differ from the query's in no
bit, then in one bit, then in two, and checks the whole codes it finds. Two codes
that no lookup up to r bits brings together differ in at least m * (r + 1) bits.
So a query is complete once its k-th verified neighbour is nearer than that. Each
round looks up only what is new in it, and where a k-th neighbour is known, only
the segments that can still hide a nearer one. When a round looks up whole
segments, every code has been looked at.

Segments are short for few codes and long for many, so that a lookup meets a few
codes at any size. Lookups and index are joined by shuffles and never broadcast.

Rows with the same code are found as one code with its first members, so a
vector with very many copies costs no more than any other.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ashgrove.operators.ranking import top_k_per_group
from ashgrove.sources.tables import read_table
from ashgrove.workspace import run_dir

WORD_BITS = 64
# Up to 705,432 values differ from one of 22 bits in a given number of bits.
SHORTEST_SEGMENT, LONGEST_SEGMENT = 8, 22
NEIGHBOURS = 10
QUERY_EVERY = 50
RESULT_SCHEMA = "query_id bigint, rank int, neighbour_id bigint, distance int"


def sign_code(vector: Column | str) -> Column:
    """One bit for each of a vector's numbers, whether it is positive, in words
    of 64 bits; the last word is filled up with zeros.

    Null for a null vector; missing numbers and NaN count as not positive.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    bits = F.array_join(F.transform(vector, lambda x: F.when(x.between(1e-38, 3.5e38), F.lit("1")).otherwise(F.lit("0"))), "")
    last = F.greatest(F.ceil(F.size(vector) / WORD_BITS).cast("int") - 1, F.lit(0))
    bits = F.rpad(bits, (last + 1) * WORD_BITS, F.lit("0"))

    # conv gives an unsigned number; two halves make the signed 64-bit value.
    def half(start: Column) -> Column:
        return F.conv(F.substring(bits, start, F.lit(WORD_BITS // 2)), 2, 10).cast("bigint")

    def word(i: Column) -> Column:
        return F.shiftleft(half(i * WORD_BITS + 1), WORD_BITS // 2).bitwiseOR(half(i * WORD_BITS + WORD_BITS // 2 + 1))

    return F.when(vector.isNotNull(), F.transform(F.sequence(F.lit(0), last), word))


class _Segments:
    """How codes of ``words`` words are cut, given how many codes there are."""

    def __init__(self, words: int, n_codes: int) -> None:
        wanted = min(max(log2(max(n_codes, 1)) - 2, SHORTEST_SEGMENT), LONGEST_SEGMENT)
        per_word = max(round(WORD_BITS / wanted), ceil(WORD_BITS / LONGEST_SEGMENT))
        cuts = [WORD_BITS * s // per_word for s in range(per_word + 1)]
        self.places = [(w, a, b - a) for w in range(words) for a, b in zip(cuts, cuts[1:])]
        self.longest = max(width for _, _, width in self.places)
        self.words = words

    def __len__(self) -> int:
        return len(self.places)

    def values(self, code: str) -> list[Column]:
        """The value of each segment."""
        return [
            F.shiftrightunsigned(F.get(code, F.lit(w)), at).bitwiseAND(F.lit((1 << width) - 1)) for w, at, width in self.places
        ]

    def masks(self, bits: int) -> Column:
        """For each segment, all values with so many bits set."""

        def of(width: int) -> Column:
            values = ",".join(str(sum(1 << b for b in chosen)) for chosen in combinations(range(width), bits))
            return F.split(F.lit(values), ",").cast("array<bigint>") if values else F.array().cast("array<bigint>")

        by_width = {width: of(width) for _, _, width in self.places}
        return F.array(*[by_width[width] for _, _, width in self.places])

    def distance(self, a: str, b: str) -> Column:
        words = [F.bit_count(F.get(a, F.lit(w)).bitwiseXOR(F.get(b, F.lit(w)))) for w in range(self.words)]
        return reduce(Column.__add__, words)

    def first_met(self, a: str, b: str, bits: int) -> Column:
        """Whether ``segment`` is the first of those in which two codes differ
        least, by so many bits: each pair is met once over all rounds."""
        apart = [F.bit_count(x.bitwiseXOR(y)) for x, y in zip(self.values(a), self.values(b))]
        return reduce(Column.__and__, [d >= F.when(F.col("segment") > s, bits + 1).otherwise(bits) for s, d in enumerate(apart)])


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """For each row of ``queries`` the ``k`` nearest other rows of ``rows``.

    Both have ``id`` and ``code``, a 64-bit number or an array of them; shorter
    codes are filled up with zeros. Returns ``query_id``, ``rank``,
    ``neighbour_id``, ``distance``; equal distances go by smaller id. Rows
    without a code are left out, rows repeated with their id count once, and a
    query gets fewer than ``k`` rows only if there are no more.
    """
    spark = rows.sparkSession
    home = run_dir(spark, "binary_search")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{home}/{name}")
        return spark.read.parquet(f"{home}/{name}")

    def with_words(table: DataFrame) -> DataFrame:
        table = table.select("id", "code").where("id is not null and code is not null").distinct()
        return table.withColumn("code", F.array("code")) if table.schema["code"].dataType.typeName() == "long" else table

    rows, queries = stored(with_words(rows), "rows"), stored(with_words(queries), "queries")
    n_rows, words = rows.union(queries).agg(F.count(F.lit(1)), F.max(F.size("code"))).first()
    if not n_rows:
        return spark.createDataFrame([], RESULT_SCHEMA)
    filled = F.array(*[F.coalesce(F.get("code", F.lit(w)), F.lit(0).cast("bigint")) for w in range(max(words, 1))])
    rows, queries = rows.withColumn("code", filled), queries.withColumn("code", filled)
    members = top_k_per_group(rows, ["code"], k + 1, "id", name="nth").groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    codes = stored(members, "codes")
    cut = _Segments(max(words, 1), codes.count())
    index = codes.select(
        F.col("code").alias("near"),
        F.size("ids").alias("members"),
        F.get("ids", F.lit(0)).alias("first"),
        F.posexplode(F.array(*cut.values("code"))).alias("segment", "value"),
    )
    nearest_first = Window.partitionBy("code").orderBy("distance", "first")
    # ``kth`` is the distance within which a query has its k rows and itself; null while it has fewer.
    waiting = stored(queries.select("code", F.lit(None).cast("int").alias("kth")).distinct(), "open-0")
    best, complete = None, []
    for bits in range(cut.longest + 1):
        if waiting.isEmpty():
            break
        covered = len(cut) * bits
        probes = waiting.select("code", "kth", F.posexplode(F.array(*cut.values("code"))).alias("segment", "own"))
        probes = probes.where(F.col("kth").isNull() | (F.col("segment") <= F.col("kth") - covered))
        probes = probes.select("code", "kth", "segment", "own", F.explode(F.get(cut.masks(bits), F.col("segment"))).alias("mask"))
        probes = probes.select("code", "kth", "segment", F.col("own").bitwiseXOR(F.col("mask")).alias("value"))
        met = probes.hint("merge").join(index, ["segment", "value"]).withColumn("distance", cut.distance("code", "near"))
        met = met.where((F.col("kth").isNull() | (F.col("distance") <= F.col("kth"))) & cut.first_met("code", "near", bits))
        met = met.select("code", "near", "distance", "members", "first")
        if best is not None:
            met = met.unionByName(best.where(~done).select(met.columns))
        # The k + 1 best rows lie in the k + 1 best codes: at an equal distance, codes go by their first member.
        met = top_k_per_group(met, ["code"], k + 1, "distance", "first", name="nth").withColumn("held", F.sum("members").over(nearest_first))
        kth = F.min(F.when(F.col("held") > k, F.col("distance"))).over(Window.partitionBy("code"))
        best = stored(met.withColumn("kth", kth).drop("nth", "held"), f"best-{bits}")
        done = F.coalesce(F.col("kth") < covered + len(cut), F.lit(False)) if bits < cut.longest else F.lit(True)
        complete.append(best.where(done))
        known = best.select("code", "kth").distinct()
        waiting = stored(waiting.select("code").join(known, "code", "left").where(~done), f"open-{bits + 1}")
    if not complete:
        return spark.createDataFrame([], RESULT_SCHEMA)
    near = reduce(DataFrame.unionByName, complete).select("code", "near", "distance")
    near = near.join(codes.select(F.col("code").alias("near"), "ids"), "near").select("code", "distance", F.explode("ids").alias("neighbour_id"))
    near = top_k_per_group(near, ["code"], k + 1, "distance", "neighbour_id", name="nth")
    pairs = queries.withColumnRenamed("id", "query_id").join(near, "code").where("query_id != neighbour_id")
    ranked = top_k_per_group(pairs, ["query_id"], k, "distance", "neighbour_id", name="rank")
    return ranked.select("query_id", F.col("rank").cast("int"), "neighbour_id", F.col("distance").cast("int"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other embeddings, by sign code, of every embedding whose
    ``vec_id`` is divisible by 50, searched among all embeddings."""
    rows = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), sign_code("embedding").alias("code"))
    return nearest_codes(rows, rows.where(F.col("id") % QUERY_EVERY == 0))
