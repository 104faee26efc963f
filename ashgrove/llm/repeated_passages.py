"""Removal of passages that occur earlier in the corpus.

A byte goes when it lies in a string of 100 bytes that also starts earlier: in
a document with a smaller id, or further ahead in the same one. Strings are
compared as they stand in the input, and never reach across documents.

This is suffix sorting by a difference cover, cut off at the 100 bytes that
matter. A cover picks a sample of positions such that any two equal strings of
100 bytes hold a sampled position at the same place. Sampled positions are
named after their surroundings, names are compared first, and only what they
leave open is compared string by string:

1. Every string of 100 bytes is assigned its 20-byte gram of smallest hash.
   Neighbouring strings mostly share it, so about one position in 40 is sampled.
   Equal strings have equal grams there, whatever lies around them.
2. All neighbouring strings with the same sampled gram form one part of the
   text, named by its hash. Of equal parts, all but the first are repeats.
3. First parts whose gram also occurs in other parts may repeat those in some of
   their strings. They are cut into runs of eight strings, named after the 93
   bytes that all eight share; only runs whose name recurs can hold repeats.
   Their strings are named one by one, and of equal ones all but the first are
   repeats.

Equal names are counted before they are shuffled, and rows find the first of
their name by a join that Spark can split, so a passage found in a third of all
documents stays spread over many tasks.

Null texts are empty. Texts under 100 bytes keep every byte. ``doc_id`` names a
document: a row repeated with its id counts as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ashgrove.llm.joins import join_few
from ashgrove.llm.polynomial import PartHashes
from ashgrove.sources.tables import read_table
from ashgrove.workspace import RunTables

LENGTH = 100
_GRAM = 20
_RUN = 8
_PLACE_BITS = 26  # of a position in a piece of text
_SLICE_BYTES = 250_000  # of text at once; the arrays made from it are many times larger
_PIECE_STRINGS = 4_000_000  # that are sampled at once; only very long texts have more


def _slices(docs: pd.DataFrame, *columns: str) -> Iterator[tuple[np.ndarray, np.ndarray, list[tuple]]]:
    """Bytes of some documents end to end, where each starts, and their columns."""
    texts, rows, size = [], [], 0

    def joined() -> tuple[np.ndarray, np.ndarray, list[tuple]]:
        starts = np.cumsum([0] + [len(t) for t in texts])
        return np.frombuffer(b"".join(texts), dtype=np.uint8), starts, rows

    for text, *row in zip(docs["text"], *[docs[c] for c in columns]):
        texts.append((text or "").encode("utf-8", "surrogatepass"))
        rows.append(tuple(row))
        size += len(texts[-1])
        if size >= _SLICE_BYTES:
            yield joined()
            texts, rows, size = [], [], 0
    if texts:
        yield joined()


def _sampled(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Parts of the text: number of the document, start, number of strings,
    place of the sampled gram, hash of the part and of the gram."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
    hashes = PartHashes(data)
    grams = hashes(slice(0, len(data) - _GRAM + 1), slice(_GRAM, None))
    place = np.arange(len(grams), dtype=np.uint64)
    best = (grams >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | place
    width, span = 1, LENGTH - _GRAM + 1
    while 2 * width <= span:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    best = np.minimum(best[:n], best[span - width :][:n])
    sample = (best & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    inside = np.zeros(n, dtype=bool)
    for a, b in zip(starts.tolist(), starts[1:].tolist()):
        inside[a : max(a, b - LENGTH + 1)] = True
    heads = np.append(True, (sample[1:] != sample[:-1]) | (inside[1:] != inside[:-1]))
    heads[starts[starts < n]] = True
    first = np.flatnonzero(heads)
    size = np.diff(np.append(first, n))
    first, size = first[inside[first]], size[inside[first]]
    doc = np.searchsorted(starts, first, side="right") - 1
    part = hashes(first, first + size + LENGTH - 1).view(np.int64)
    return doc, first - starts[doc], size, sample[first] - starts[doc], part, grams[sample[first]].view(np.int64)


def _sampled_in_pieces(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """``_sampled`` of pieces that overlap by less than a string, so each string lies in one."""
    for at in range(0, max(len(data) - LENGTH + 1, 0), _PIECE_STRINGS):
        piece = data[at : at + _PIECE_STRINGS + LENGTH - 1]
        doc, start, n, sample, part, gram = _sampled(piece, np.clip(starts - at, 0, len(piece)))
        before = np.maximum(at - starts[doc], 0)
        yield doc, start + before, n, sample + before, part, gram


def sampled_parts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n`` (strings), ``sample`` (place of its gram),
    ``part`` and ``gram`` (hashes) of every part."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            for data, starts, rows in _slices(docs, "doc_id"):
                ids = np.array([r[0] for r in rows], dtype=np.int64)
                for doc, start, n, sample, part, gram in _sampled_in_pieces(data, starts):
                    yield pd.DataFrame({"doc_id": ids[doc], "start": start, "n": n, "sample": sample, "part": part, "gram": gram})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, start int, n int, sample int, part bigint, gram bigint")


def named_runs(docs: DataFrame, parts: DataFrame, width: int, tables: RunTables) -> DataFrame:
    """``parts`` cut into runs of up to ``width`` strings: ``doc_id``, ``start``,
    ``n``, ``sample`` and ``name``, the hash of the bytes common to such a run.

    Runs are counted from the sampled gram, so equal strings lie in runs of the
    same name. A run of one string has the string's own hash.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            for data, starts, rows in _slices(docs, "doc_id", "start", "n", "sample"):
                counts = [len(r[1]) for r in rows]
                start, n, sample = (np.concatenate([r[i] for r in rows]).astype(np.int64) for i in (1, 2, 3))
                base = np.repeat(starts[:-1], counts)
                owner = np.repeat(np.arange(len(n)), n)
                string = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + start[owner]
                nth = (sample[owner] - string) // width
                heads = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (nth[1:] != nth[:-1])))
                size, owner = np.diff(np.append(heads, len(nth))), owner[heads]
                last = base[owner] + sample[owner] - nth[heads] * width
                names = PartHashes(data)(last, last - width + 1 + LENGTH).view(np.int64)
                ids = np.repeat(np.array([r[0] for r in rows], dtype=np.int64), counts)[owner]
                yield pd.DataFrame({"doc_id": ids, "start": string[heads], "n": size, "sample": sample[owner], "name": names})

    gathered = parts.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "sample")).alias("p"))
    gathered = gathered.select("doc_id", "p.start", "p.n", "p.sample")
    return join_few(docs.select("doc_id", "text"), gathered, "inner", tables=tables, name=f"gathered-{width}").mapInPandas(
        run, "doc_id bigint, start int, n int, sample int, name bigint"
    )


def _merged(spans: DataFrame) -> DataFrame:
    """``doc_id``, ``spans``: overlapping and touching spans joined, as starts and ends in turn.

    A repeated text has nearly as many spans as bytes, so they are joined before a
    document's are gathered.
    """
    by_start = Window.partitionBy("doc_id").orderBy("start")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = spans.withColumn("apart", F.coalesce(F.col("start") > reached, F.lit(True)))
    numbered = apart.withColumn("nth", F.count_if("apart").over(by_start))
    joined = numbered.groupBy("doc_id", "nth").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    gathered = joined.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    return gathered.select("doc_id", F.flatten(F.transform("spans", lambda s: F.array(s["start"], s["end"]))).alias("spans"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``spans``: the byte ranges to remove, for documents that have any.

    Names are counted in a query of their own, so that what it shuffles is freed
    before the named rows are shuffled to join them.
    """
    tables = RunTables(docs.sparkSession, "repeated_passages")

    def recurring(rows: DataFrame, key: str, name: str) -> DataFrame:
        counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("times"))
        return tables.keep(counts.where("times > 1").select(key), name)

    sampled = sampled_parts(docs)  # read twice: sampling again costs less than keeping every part
    parts = tables.keep(sampled.join(recurring(sampled, "gram", "shared_grams"), "gram"), "parts")
    tables.drop_all_but("parts")

    place = F.struct("doc_id", "start", "n", "sample")
    firsts = tables.keep(parts.groupBy("gram", "part").agg(F.min(place).alias("first")), "firsts")
    later = parts.join(firsts, ["gram", "part"]).where(place != F.col("first"))
    later = tables.keep(later.select("doc_id", "start", (F.col("start") + F.col("n") + LENGTH - 1).alias("end")), "later")
    tables.drop_all_but("firsts", "later")

    open_parts = tables.keep(firsts.join(recurring(firsts, "gram", "mixed_grams"), "gram").select("first.*"), "open_parts")
    tables.drop_all_but("later", "open_parts")
    runs = tables.keep(named_runs(docs, open_parts, _RUN, tables), "runs")
    tables.drop_all_but("later", "runs")
    open_runs = tables.keep(runs.join(recurring(runs, "name", "run_names"), "name").drop("name"), "open_runs")
    tables.drop_all_but("later", "open_runs")
    strings = tables.keep(named_runs(docs, open_runs, 1, tables), "strings")
    tables.drop_all_but("later", "strings")
    strings = tables.keep(strings.join(recurring(strings, "name", "string_names"), "name"), "repeated_strings")
    tables.drop_all_but("later", "repeated_strings")
    repeated = tables.keep(strings.groupBy("name").agg(F.min(place).alias("first")), "first_strings")
    again = strings.join(repeated, "name").where(place != F.col("first"))
    spans = later.unionByName(again.select("doc_id", "start", (F.col("start") + LENGTH).alias("end")))
    merged = tables.keep(_merged(spans), "merged")
    tables.drop_all_but("merged")
    return merged


def _kept(data: bytes, spans: np.ndarray | None) -> bytes:
    edges = [0, *(spans if spans is not None else ()), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def kept_bytes(text: Column | str, spans: Column | str) -> Column:
    """A text's bytes without the spans, as binary."""

    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, removed in batches:
            kept = [_kept((t or "").encode("utf-8", "surrogatepass"), s) for t, s in zip(texts, removed)]
            yield pd.Series(kept, dtype=object)

    run.__annotations__ = {"batches": Iterator[tuple[pd.Series, pd.Series]], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, "binary")(text, spans)


def as_text(kept: Column | str) -> Column:
    """Kept bytes as text, without the halves of characters that a span cut; null for null."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for kept in batches:
            yield pd.Series([None if k is None else k.decode("utf-8", "ignore") for k in kept], dtype=object)

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, "string")(kept)


def has_left(text: Column | str, spans: Column | str) -> Column:
    """Whether any byte of a text lies outside its spans, which neither overlap nor touch."""
    spans = F.col(spans) if isinstance(spans, str) else spans
    return F.coalesce(F.octet_length(text), F.lit(0)) > F.when(spans[0] > 0, 0).otherwise(F.coalesce(spans[1], F.lit(0)))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``repeated_spans`` (starts and ends in turn; null: none) and
    ``kept``, the remaining bytes; a character cut in two leaves part of its bytes.
    Earlier columns of these names are replaced, others stay."""
    spans = repeated_spans(docs).withColumnRenamed("spans", "repeated_spans")
    joined = join_few(docs.drop("repeated_spans", "kept"), spans, "left")
    whole = F.coalesce("text", F.lit("")).cast("binary")
    cut = kept_bytes(F.when(F.col("repeated_spans").isNotNull(), F.col("text")), "repeated_spans")
    return joined.withColumn("kept", F.when(F.col("repeated_spans").isNull(), whole).otherwise(cut))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its bytes, how many are removed in how many runs, and
    the SHA-256 of what remains."""
    kept = without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return kept.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.coalesce(F.size("repeated_spans") / 2, F.lit(0)).cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
