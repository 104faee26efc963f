"""Toxicity of texts, by their nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over terms that mark
the labels: words and four-letter word beginnings, the latter to catch other
endings. The examples lie in an inverted index whose postings are cut into
blocks. The largest weights of a block bound the similarity of everything in
it, so most blocks are never opened and the neighbours found are still the
exact ones. They vote with their similarity as weight.

The votes are smoothed with the share of toxic examples, which is also the
score of texts that no example resembles. Null and empty texts are such texts;
their score is the toxic share among examples that have none of the terms.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ashgrove.llm.joins import join_few
from ashgrove.sources.tables import read_table
from ashgrove.workspace import run_dir

# Labelled texts the index is fitted on, at most: those first in the order of a
# hash of their id.
MAX_EXAMPLES = 20_000
MAX_TERMS = 4_096
MIN_TEXTS = 5  # examples that must hold a term
MIN_CHI_SQUARE = 20.0
NEIGHBOURS = 15
BLOCK = 64
PRIOR_WEIGHT = 0.5

_WORDS = re.compile(r"\w+").findall


def _terms(text: str | None) -> Counter[str]:
    """Words of a text with their counts, and beginnings of longer words."""
    words = Counter(_WORDS((text or "").lower()))
    out = Counter(words)
    for word, n in words.items():
        if len(word) > 4:
            out[word[:4] + "-"] += n
    return out


class ExampleIndex:
    """Exact nearest examples by cosine, over blocks of an inverted index."""

    def __init__(self, idf: dict[str, float], examples: list[tuple[int, int, dict[str, int]]], no_term_share: float):
        """``examples``: id, label and term counts; ``no_term_share``: the toxic
        share among examples without any term."""
        self.idf, self.no_term_share = idf, no_term_share
        vectors = [(i, label, self.vector(counts)) for i, label, counts in examples]
        # Alike examples side by side make tight bounds.
        vectors = sorted((v for v in vectors if v[2]), key=lambda v: (max(v[2], key=lambda t: (v[2][t], t)), v[0]))
        self.ids = np.array([v[0] for v in vectors], dtype=np.int64)
        self.labels = np.array([v[1] for v in vectors], dtype=np.float64)
        self.share = float(self.labels.mean()) if len(vectors) else no_term_share
        postings: dict[str, list[tuple[int, float]]] = {}
        for at, (_, _, vector) in enumerate(vectors):
            for term, weight in vector.items():
                postings.setdefault(term, []).append((at, weight))
        self.n_blocks = -(-len(vectors) // BLOCK)
        self.blocks: dict[str, tuple[np.ndarray, np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]] = {}
        for term, posts in postings.items():
            at, weight = np.array([p for p, _ in posts]), np.array([w for _, w in posts])
            numbers, starts = np.unique(at // BLOCK, return_index=True)
            cut = dict(zip(numbers.tolist(), zip(np.split(at % BLOCK, starts[1:]), np.split(weight, starts[1:]))))
            self.blocks[term] = numbers, np.maximum.reduceat(weight, starts), cut

    def vector(self, counts: dict[str, int]) -> dict[str, float]:
        raw = {t: (1 + math.log(n)) * self.idf[t] for t, n in counts.items() if t in self.idf}
        norm = math.sqrt(sum(w * w for w in raw.values()))
        return {t: w / norm for t, w in raw.items()}

    def nearest(self, counts: dict[str, int], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Places and similarities of the k most similar examples; ties go to
        the example with the smaller id."""
        query = [(w, self.blocks[t]) for t, w in self.vector(counts).items() if t in self.blocks]
        bound = np.zeros(self.n_blocks)
        for weight, (numbers, most, _) in query:
            bound[numbers] += weight * most
        best_at, best = np.zeros(0, dtype=np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable").tolist():
            if bound[block] <= 0 or (len(best) == k and bound[block] < best[-1] - 1e-9):
                break
            scores = np.zeros(BLOCK)
            for weight, (_, _, cut) in query:
                if block in cut:
                    at, weights = cut[block]
                    scores[at] += weight * weights
            at = np.flatnonzero(scores)
            best_at, best = np.append(best_at, at + block * BLOCK), np.append(best, scores[at])
            order = np.lexsort((self.ids[best_at], -np.round(best, 9)))[:k]
            best_at, best = best_at[order], best[order]
        return best_at, best

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """The vote of the nearest examples, and their ids as evidence."""
        counts = {t: n for t, n in _terms(text).items() if t in self.idf}
        at, similarity = self.nearest(counts) if counts else (np.zeros(0, dtype=np.int64), np.zeros(0))
        if not len(at):
            return self.no_term_share, []
        votes = float(similarity @ self.labels[at]) + PRIOR_WEIGHT * self.share
        return votes / (float(similarity.sum()) + PRIOR_WEIGHT), self.ids[at].tolist()


def term_counts(text: Column | str) -> Column:
    """A text's terms with their counts, as a map."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([dict(_terms(t)) for t in texts], dtype=object)

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, "map<string,int>")(text)


# What an ExampleIndex is built from: plain data, which is what travels to tasks.
Examples = tuple[dict[str, float], list[tuple[int, int, dict[str, int]]], float]


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> Examples:
    """The examples among ``docs`` (``doc_id``, ``text``) that ``labels``
    (``doc_id``, ``label`` 0 or 1) marks.

    Equal texts count once, with the label of the smallest ``doc_id``. At most
    ``max_examples`` documents are used. They are chosen by id, so only their texts
    are moved, and of those only the counts of at most ``MAX_TERMS`` terms come to
    the Spark driver, so its memory is bounded.
    """
    spark = docs.sparkSession
    stored = run_dir(spark, "toxicity_examples")
    labels = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("doc_id is not null and label is not null")
    known = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_examples)
    texts = join_few(docs.select("doc_id", "text"), sample, "inner")
    first = texts.groupBy("text").agg(F.min(F.struct("doc_id", "label")).alias("first"))
    terms = first.select("first.*", term_counts("text").alias("terms"))
    terms.write.parquet(stored)
    examples = spark.read.parquet(stored)
    n, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not n:
        return {}, [], 0.0
    counts = examples.select("label", F.explode(F.map_keys("terms")).alias("term")).groupBy("term").agg(
        F.count("*").cast("double").alias("texts"), F.sum("label").cast("double").alias("marked")
    )
    expected = F.col("texts") * toxic / n
    chi_square = F.pow(F.col("marked") - expected, 2) * (1 / expected + 1 / (F.col("texts") - expected))
    if 0 < toxic < n:
        counts = counts.where(F.col("texts") >= MIN_TEXTS).withColumn("chi", chi_square).where(F.col("chi") >= MIN_CHI_SQUARE)
        chosen = counts.orderBy(F.desc("chi"), "term").limit(MAX_TERMS).collect()
    else:
        chosen = []
    idf = {r.term: math.log(1 + n / r.texts) for r in chosen}
    known = F.map_filter("terms", lambda term, _: term.isin(list(idf))) if idf else F.create_map().cast("map<string,int>")
    rows = examples.select("doc_id", "label", known.alias("terms")).where(F.size("terms") > 0).collect()
    without = n - len(rows)
    no_term_share = (toxic - sum(r.label for r in rows)) / without if without else toxic / n
    return idf, [(r.doc_id, r.label, r.terms) for r in rows], no_term_share


def scored(text: Column | str, examples: Examples) -> Column:
    """A struct of ``score`` (0 to 1) and ``evidence`` (ids of the examples)."""
    shared = SparkSession.active().sparkContext.broadcast(examples)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = ExampleIndex(*shared.value)
        for texts in batches:
            yield pd.DataFrame([index.score(t) for t in texts], columns=["score", "evidence"])

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(run, "score double, evidence array<bigint>")(text)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity. Every fifth document, by a checksum of its id,
    is held out: its label is never learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    examples = fit(docs, labels.where(~held_out))
    rows = docs.select("doc_id", held_out.alias("held_out"), scored("text", examples).alias("s"))
    return rows.select("doc_id", "held_out", F.col("s.score").alias("score"), (F.col("s.score") >= 0.5).cast("int").alias("predicted"))
