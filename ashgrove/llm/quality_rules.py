"""Quality rules for documents, with boilerplate found across a host's documents.

Lines that many different documents of one host share are boilerplate: notices,
menus, licence lines. They are found by hashing each document's normalised
lines and counting, for every host and line, the documents it stands in. A
document is rejected when too little of it is left without such lines, when it
is very short, or when it mostly repeats itself.

Copies of one document must not make its own lines look like boilerplate. So
the documents of a host with the same text count once, whatever lines they hold.
Edited copies are different documents, and each counts.

Null and empty texts have no words and are rejected. Documents without a source
form one host. Each row is judged on its own: a repeated row gets the same verdict
as the first, and so do different texts under one ``doc_id`` as under two. Only the
three columns named below are read, whatever others there are. Counts are combined before every shuffle, so
neither a host with very many documents nor a very common line gathers in a task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ashgrove.sources.tables import read_table
from ashgrove.workspace import run_dir, store

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Different documents of a host from which a line is boilerplate.
LINE_LIMIT = 10
# Words that must be left without boilerplate, in percent.
MIN_LEFT_PERCENT = 30

_BLANKS = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
_MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
    " lines array<bigint>, line_words array<bigint>"
)


def _repeated_words(words: list[bytes]) -> int:
    """Words in three-word windows that the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    n = after = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            n += i + 3 - max(i, after)
            after = i + 3
    return n


def _line_hash(line: bytes) -> int:
    """Signed 64-bit hash of a line without case, extra blanks and digits; a line
    of nothing but numbers keeps them."""
    text = b" ".join(line.translate(None, b"0123456789").split()).decode("utf-8", "replace").lower()
    if not any(map(str.isalpha, text)):
        text = b" ".join(line.split()).decode("utf-8", "replace")
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _measure(text: str | None) -> tuple:
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()  # bytes split at ASCII blanks only
    lines = Counter(line for line in data.split(b"\n") if line.strip())
    blanks = len(data) - len(data.translate(None, _BLANKS))
    symbols = len(data) - len(data.translate(None, _SYMBOLS))
    line_words: dict[int, int] = {}
    for line, n in lines.items():
        key = _line_hash(line)
        line_words[key] = line_words.get(key, 0) + n * len(line.split())
    n_dup_lines = sum(lines.values()) - len(lines)
    repeated = _repeated_words(words)
    return len(words), len(text) - blanks, symbols, n_dup_lines, repeated, list(line_words), list(line_words.values())


def measures(text: Column | str) -> Column:
    """A text's word count, characters in words, symbols, repeated lines, words
    in repeated windows, and its different lines with their words, as a struct."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([_measure(t) for t in texts], columns=[m.split()[0] for m in _MEASURES.split(", ")])

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(run, _MEASURES)(text)


def document_lines(measured: DataFrame) -> DataFrame:
    """``host``, ``row``, ``line`` and its ``n_words`` in the document; one row
    per different line of a document."""
    exploded = measured.select("host", "row", F.explode(F.arrays_zip("lines", "line_words")).alias("at"))
    return exploded.select("host", "row", F.col("at.lines").alias("line"), F.col("at.line_words").alias("n_words"))


def boilerplate_lines(measured: DataFrame, limit: int = LINE_LIMIT) -> DataFrame:
    """``host``, ``line`` of the lines that more than ``limit`` different
    documents of the host share."""
    different = measured.select("host", "text_hash", "lines").dropDuplicates(["host", "text_hash"])
    counts = different.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > limit).select("host", "line")


def judge(docs: DataFrame, limit: int = LINE_LIMIT) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``, ``source``): ``doc_id``,
    ``text_hash`` (xxhash64), the measures, ``base_failed``, ``n_boilerplate_words``, ``boilerplate``
    (hashes of the lines to remove) and ``kept``.

    The texts are read once; measures and line hashes are kept as a table in
    the shared folder.
    """
    host = F.coalesce("source", F.lit("")).alias("host")
    hashed = docs.select("doc_id", host, F.xxhash64("text").alias("text_hash"), measures("text").alias("m"))
    stored = store(hashed.select("doc_id", "host", "text_hash", "m.*"), run_dir(docs.sparkSession, "quality_rules"))
    measured = stored.withColumn("row", F.struct("doc_id", "text_hash"))
    # A set, since a repeated row brings its lines again.
    removed = (
        document_lines(measured)
        .join(boilerplate_lines(measured, limit), ["host", "line"])
        .groupBy("row")
        .agg(F.collect_set(F.struct("line", "n_words")).alias("gone"))
        .select("row", F.aggregate("gone", F.lit(0).cast("bigint"), lambda n, x: n + x["n_words"]).alias("n_boilerplate_words"), F.col("gone.line").alias("boilerplate"))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.col("n_boilerplate_words")
    return (
        measured.drop("host", "lines", "line_words")
        .join(removed, "row", "left")
        .drop("row")
        .withColumn("n_boilerplate_words", F.coalesce("n_boilerplate_words", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (100 * left >= MIN_LEFT_PERCENT * F.col("n_words")))
    )


def without_lines(text: Column | str, lines: Column | str) -> Column:
    """A text without the lines whose hashes are in ``lines`` (null: none)."""

    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, removed in batches:
            out = []
            for t, gone in zip(texts, removed):
                if t is not None and gone is not None and len(gone):
                    hashes = set(gone)
                    t = "\n".join(x for x in t.split("\n") if not x.strip() or _line_hash(x.encode()) not in hashes)
                out.append(t)
            yield pd.Series(out, dtype=object)

    run.__annotations__ = {"batches": Iterator[tuple[pd.Series, pd.Series]], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, "string")(text, lines)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures and whether the rules keep it."""
    return judge(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_boilerplate_words"
    )
