"""Groups of near-duplicate documents by an exact Jaccard join of word n-grams.

Two documents link when their sets of five-word n-grams have a Jaccard
similarity of 0.8 or more; documents that links connect form a component. Only
components are returned, and they are complete. The links are not: texts that
others already connect are not compared, so links can't be listed or counted.

How it works, on sets rather than documents (equal sets are one):

1. All n-grams have one global order, rare ones first. Linked sets must share
   one of their first ``n - ceil(0.8 n) + 1`` n-grams, so only these are indexed.
   At the first one they share, neither can have so many n-grams behind it that
   too few are left. Edits make rare n-grams, which come first, so this alone
   tells most heavily edited copies of a text apart.
2. For every indexed n-gram, the set with the fewest rare n-grams is the
   pivot: it is the least edited copy of a group. The others are compared with the
   pivot alone, and links to it already connect most copies.
3. Sets that a pivot does not link are compared with the other sets of that
   n-gram, unless both are connected by now or their distances from the pivot
   differ by more than 0.2: Jaccard distance is a metric, so they cannot link.
4. To compare, the global order is cut into fragments. Overlaps are counted for
   each fragment on its own and summed for each pair. After the first fragments,
   pairs that can no longer reach the similarity are given up; their distance
   is then known within bounds, which step 3 uses.

The order matters for speed only. N-grams count as frequent when many documents
of a task's share of the corpus hold them; the most frequent ones, up to a fixed
number, are broadcast, and all others are ordered by their hash.

Documents without words have no n-grams and link with nothing; with fewer than
five words, the whole sequence is the only n-gram. A null text has no words.
``doc_id`` names a document: a row repeated with its id counts as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ashgrove.llm.joins import join_few
from ashgrove.llm.polynomial import PartHashes, mixed
from ashgrove.operators.components import connected_components
from ashgrove.sources.tables import read_table
from ashgrove.workspace import RunTables, sparing

WORDS = 5
MIN_PERCENT = 80  # of the union, that the intersection must reach

# N-grams that come last in the global order, at most.
MAX_FREQUENT = 1 << 17
# N-grams a task counts together, and how many documents of them make one frequent.
_COUNTED_TOGETHER = 4_000_000
_FREQUENT_FROM = 3
FRAGMENTS = 8
# Fragments counted for every pair. Three of eight tell most unlike sets apart.
FIRST_FRAGMENTS = 3
_SLICE_BYTES = 250_000  # of text at once; the arrays made from it are many times larger

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def gram_sets(texts: list[str | None], n: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text."""
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = _LOWER[np.frombuffer(b"\n".join([*encoded, b""]), dtype=np.uint8)]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], _BLANK[data], [True])).astype(np.int8)))
    start, end = edge[::2], edge[1::2]
    words = PartHashes(data)(start, end)
    grams = np.zeros(len(words), dtype=np.uint64)
    for j in range(min(n, len(words))):
        grams[: len(words) - j] += words[j:] * np.uint64(pow(0xC2B2AE3D27D4EB4F, j + 1, 1 << 64))
    grams = mixed(grams).view(np.int64)
    bounds = np.searchsorted(start, np.cumsum([0] + [len(e) + 1 for e in encoded])).tolist()
    out = []
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= n:
            out.append(np.unique(grams[a : b - n + 1]))
        elif b > a:
            out.append(np.frombuffer(blake2b(words[a:b].tobytes(), digest_size=8).digest(), dtype=np.int64))
        else:
            out.append(grams[:0])
    return out


def _slices(docs: pd.DataFrame) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    ids, texts, size = [], [], 0
    for doc_id, text in zip(docs["doc_id"].tolist(), docs["text"]):
        ids.append(doc_id)
        texts.append(text)
        size += len(text or "")
        if size >= _SLICE_BYTES:
            yield ids, gram_sets(texts)
            ids, texts, size = [], [], 0
    if ids:
        yield ids, gram_sets(texts)


def frequent_grams(docs: DataFrame) -> np.ndarray:
    """The most frequent n-grams, rarest first, at most ``MAX_FREQUENT``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []

        def counted() -> pd.DataFrame:
            grams, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pd.DataFrame({"gram": grams[n >= _FREQUENT_FROM], "n": n[n >= _FREQUENT_FROM]})

        for docs in batches:
            for _, sets in _slices(docs):
                held += sets
                if sum(map(len, held)) >= _COUNTED_TOGETHER:
                    yield counted()
        if held:
            yield counted()

    counts = docs.select("doc_id", "text").mapInPandas(run, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    with sparing(docs.sparkSession):
        top = counts.orderBy(F.desc("n"), "gram").limit(MAX_FREQUENT).toPandas()
    return top["gram"].to_numpy(dtype=np.int64)[::-1]


def indexed_sets(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``doc_id``, ``n`` (n-grams), ``key`` (hash of the set), ``prefix``, the
    n-grams by which links are found, and ``own``, how many of these aren't frequent."""
    by_value = np.argsort(frequent)
    shared = docs.sparkSession.sparkContext.broadcast((frequent[by_value], by_value))

    def prefix(grams: np.ndarray, values: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, int]:
        size = len(grams) - -(-MIN_PERCENT * len(grams) // 100) + 1
        if not len(values) or not len(grams):
            return grams[:size], min(size, len(grams))
        at = np.minimum(np.searchsorted(values, grams), len(values) - 1)
        place = np.where(values[at] == grams, places[at], -1)
        first = np.argsort(place, kind="stable")[:size]
        return grams[first], int((place[first] < 0).sum())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values, places = shared.value
        for docs in batches:
            for ids, sets in _slices(docs):
                keys = [int.from_bytes(blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) for s in sets]
                prefixes, own = zip(*[prefix(s, values, places) for s in sets])
                yield pd.DataFrame({"doc_id": ids, "n": [len(s) for s in sets], "key": keys, "prefix": prefixes, "own": own})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, n bigint, key bigint, prefix array<bigint>, own int")


def _fragments(docs: DataFrame, fragments: range) -> DataFrame:
    """``key``, ``fragment``, ``grams``: these parts of each set, cut along the
    global order; a part may be empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cuts = np.linspace(-(2.0**63), 2.0**63, FRAGMENTS + 1)[1:-1].astype(np.int64)
        for docs in batches:
            for keys, sets in _slices(docs):
                parts = [(k, f, np.split(s, np.searchsorted(s, cuts))) for k, s in zip(keys, sets) for f in fragments]
                yield pd.DataFrame([(k, f, p[f]) for k, f, p in parts], columns=["key", "fragment", "grams"])

    return docs.select("doc_id", "text").mapInPandas(run, "key bigint, fragment int, grams array<bigint>")


def _common(pairs: DataFrame, texts: DataFrame, fragments: range) -> DataFrame:
    """``a``, ``b`` with ``common``, ``seen_a`` and ``seen_b``: the n-grams in these
    fragments that both sets, the first and the second hold."""

    def cut(side: str) -> DataFrame:
        parts = _fragments(join_few(texts, pairs.select(F.col(side).alias("doc_id")).distinct(), "inner"), fragments)
        return parts.select(F.col("key").alias(side), "fragment", F.col("grams").alias(f"grams_{side}"))

    # The second set of a pair goes to the first one, so n-grams are shuffled once.
    met = join_few(cut("b"), pairs.select("a", "b"), "inner", on="b").join(cut("a"), ["a", "fragment"])
    counts = {"common": F.size(F.array_intersect("grams_a", "grams_b")), "seen_a": F.size("grams_a"), "seen_b": F.size("grams_b")}
    partial = met.select("a", "b", "fragment", *[n.alias(name) for name, n in counts.items()])
    # A repeated row gives the same partial counts again.
    partial = partial.groupBy("a", "b", "fragment").agg(*[F.max(name).alias(name) for name in counts])
    return partial.groupBy("a", "b").agg(*[F.sum(name).alias(name) for name in counts])


def overlaps(pairs: DataFrame, docs: DataFrame, tables: RunTables) -> DataFrame:
    """``a``, ``b`` of ``pairs`` with the bounds of their Jaccard distance,
    ``least`` and ``most``, and whether they are ``linked``.

    The first fragments are counted for all pairs. The others are counted only
    for pairs that could still link if they agreed there; for these, both bounds
    are the distance itself. ``tables`` hold what the result is computed from.
    """
    pairs = tables.keep(pairs, "pairs")
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = tables.keep(join_few(docs.select("doc_id", "text"), wanted, "inner", tables=tables, name="wanted"), "texts")
    begun = pairs.join(_common(pairs, texts, range(FIRST_FRAGMENTS)), ["a", "b"])
    most_common = F.col("common") + F.least(F.col("n_a") - F.col("seen_a"), F.col("n_b") - F.col("seen_b"))
    begun = tables.keep(begun.select("a", "b", "n_a", "n_b", "common", most_common.alias("most_common")), "begun")

    def union(common: str) -> Column:
        return F.col("n_a") + F.col("n_b") - F.col(common)

    can_link = 100 * F.col("most_common") >= MIN_PERCENT * union("most_common")
    rest = _common(begun.where(can_link), texts, range(FIRST_FRAGMENTS, FRAGMENTS)).select("a", "b", F.col("common").alias("more"))
    counted = begun.join(rest, ["a", "b"], "left").withColumns(
        {
            "common": F.col("common") + F.coalesce("more", F.lit(0)),
            "most_common": F.when(F.col("more").isNull(), F.col("most_common")).otherwise(F.col("common") + F.col("more")),
        }
    )
    return counted.select(
        "a",
        "b",
        (1 - F.col("most_common") / union("most_common")).alias("least"),
        (1 - F.col("common") / union("common")).alias("most"),
        (100 * F.col("most_common") >= MIN_PERCENT * union("most_common")).alias("linked"),
    )


def shared_grams(index: DataFrame) -> DataFrame:
    """``gram``, ``set`` and ``pivot`` (each ``key``, ``n``, ``place``) for the n-grams that
    recur in ``index``. One shuffle by n-gram serves to find these and to choose the pivots."""
    same_gram = Window.partitionBy("gram")
    recurring = index.withColumn("times", F.count(F.lit(1)).over(same_gram)).where("times > 1").drop("times")
    pivot = F.min(F.struct("own", "key", "n", "place")).over(same_gram)
    set_and_pivot = [F.struct(*[f"{of}{c}" for c in ("key", "n", "place")]).alias(name) for name, of in (("set", ""), ("pivot", "pivot."))]
    return recurring.distinct().withColumn("pivot", pivot).select("gram", *set_and_pivot)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    that links reach, for every row of ``docs`` (``doc_id``, ``text``)."""
    tables = RunTables(docs.sparkSession, "ngram_join")
    sets = tables.keep(indexed_sets(docs, frequent_grams(docs)), "sets")
    # Each set is known by its first document; later copies of it stay out of the index.
    firsts = sets.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("first"))
    copies = sets.join(firsts, "key").where("doc_id != first").select("doc_id").distinct()
    index = join_few(sets.where("n > 0"), copies, "left_anti").select(
        F.posexplode("prefix").alias("place", "gram"), F.col("doc_id").alias("key"), F.col("n").cast("int").alias("n"), "own"
    )
    shared = tables.keep(shared_grams(index), "shared")

    def may_link(a: str, b: str) -> Column:
        # No n-gram before the first one they share is in both.
        left = F.least(F.col(f"{a}.n") - F.col(f"{a}.place"), F.col(f"{b}.n") - F.col(f"{b}.place"))
        return (100 + MIN_PERCENT) * left >= MIN_PERCENT * (F.col(f"{a}.n") + F.col(f"{b}.n"))

    def as_pairs(rows: DataFrame, a: str, b: str) -> DataFrame:
        flat = rows.where(may_link(a, b)).select(F.least(a, b).alias("x"), F.greatest(a, b).alias("y"))
        return flat.select(F.col("x.key").alias("a"), F.col("y.key").alias("b"), F.col("x.n").alias("n_a"), F.col("y.n").alias("n_b")).distinct()

    first = tables.keep(overlaps(as_pairs(shared.where("set.key != pivot.key"), "pivot", "set"), docs, tables), "first")
    tables.drop_all_but("sets", "shared", "first")
    links = first.where("linked").select("a", "b")
    groups = connected_components(links, tables.path("groups"))

    # Distance from the pivot; sets of too different a size were not compared and cannot link to it.
    to_pivot = [F.least("pivot.key", "set.key").alias("a"), F.greatest("pivot.key", "set.key").alias("b")]
    placed = shared.select("gram", "set", *to_pivot).join(first, ["a", "b"], "left")
    own = [F.when(F.col("a") == F.col("b"), 0.0).otherwise(F.col(d)).alias(d) for d in ("least", "most")]
    placed = placed.select("gram", "set", *own, ((F.col("a") == F.col("b")) | F.coalesce("linked", F.lit(False))).alias("linked"))
    placed = placed.join(groups.withColumnRenamed("node", "key"), F.col("set.key") == F.col("key"), "left")
    placed = placed.select("gram", "set", "least", "most", "linked", F.coalesce("component", "set.key").alias("component"))
    rest = placed.where("not linked").select("gram", *[F.col(c).alias(f"other_{c}") for c in ("set", "least", "most", "component")])
    apart = F.greatest(F.col("least") - F.col("other_most"), F.col("other_least") - F.col("most"))
    far = F.coalesce(apart > 1 - MIN_PERCENT / 100 + 1e-9, F.lit(False))
    more = rest.join(placed, "gram").where((F.col("component") != F.col("other_component")) & ~far & may_link("set", "other_set"))
    more = as_pairs(more, "set", "other_set").join(first, ["a", "b"], "left_anti")
    second = overlaps(more, docs, tables)
    links = tables.keep(links.unionByName(second.where("linked").select("a", "b")), "links")
    tables.drop_all_but("sets", "links")

    # A component's smallest set is known by its smallest document.
    groups = connected_components(links, tables.path("components")).withColumnRenamed("node", "first")
    named = sets.join(firsts, "key", "left").join(groups, "first", "left")
    return named.select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first", "doc_id").alias("component_id")
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of n-grams and its component of near duplicates."""
    return near_duplicates(read_table(spark, folder, "documents"))
