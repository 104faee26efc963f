"""Personal data in texts, and the words that give it away.

Email addresses, IP addresses, card numbers and phone numbers are found by their
form. A word can reveal such a value as surely as the value itself: a name that
stands beside one phone number wherever it is used. How much it reveals is
estimated from the whole corpus. With p(v) the share of word places near a value v,
p(w) that of a word and p(v, w) that of the word near the value, the word gives away

    log(p(v, w) / (p(v) p(w)))  of the value's  -log p(v)

which is 1 for a word found nowhere else and 0 or less for one that says nothing. A
word that gives away 90 % or more is treated like personal data wherever it stands:
names and codes are generalised to what they are, other words removed.

That takes evidence. Copies of one text repeat the same words beside the same value,
so a word counts only if it was seen near the value in three different surroundings or
more. Surroundings are weighed by how often they occur: a thousand copies, some of
them edited, are still about one.

Null and empty texts hold nothing. Repeated rows are documents like any other, and
so are rows that share a ``doc_id``. All counts are combined before they are
shuffled, and a value brings no more than the words beside it, so neither a value
in very many documents nor a very long text gathers in one task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ashgrove.llm.joins import join_few
from ashgrove.sources.tables import read_table
from ashgrove.workspace import run_dir

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
NEAR_WORDS = 8  # on either side of a value
MIN_SURROUNDINGS = 3
MIN_REVEALED = 0.9

# Words up to which a set of them is sent to every task; more are joined by shuffle.
MAX_SENT_WORDS = 1_000_000
_COUNTED_TOGETHER = 500_000
_NEAR_CHARACTERS = 25 * NEAR_WORDS

_SPAN = "struct<kind:string,start:int,end:int>"
_FOUND = f"spans array<{_SPAN}>, near array<struct<value:bigint,term:string,surroundings:bigint>>, n_words bigint"

# Possessive, and begun only where a run of digits begins: long runs take linear time.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORDS = re.compile(r"\w+")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _passes_luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    parts = [p.lstrip("0") for p in text.split(".")]
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of the values found by their form, kind by kind."""
    spans, after = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > after and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            after = m.end()
            spans.append(("email", start, after))
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if _is_ip(m[0])]
    spans += [("card", *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and _passes_luhn(d)]
    return spans + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15] if "+" in text else spans


def _hash(*parts: str) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _words_beside(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[int, str, int]]:
    """For every value, the words around it: value, word and surroundings."""
    out = []
    places = sorted((start, end, kind) for kind, start, end in spans)
    ends_before = [0, *[end for _, end, _ in places]]
    starts_after = [*[start for start, _, _ in places[1:]], len(text)]
    for (start, end, kind), floor, ceiling in zip(places, ends_before, starts_after):
        # Up to the value before and the one after; a word cut by the reach is dropped.
        low, high = max(floor, start - _NEAR_CHARACTERS), min(ceiling, end + _NEAR_CHARACTERS)
        before = _WORDS.findall(text[low:start].lower())[low != floor :][-NEAR_WORDS:]
        after = _WORDS.findall(text[end:high].lower())
        after = after[: len(after) - (high != ceiling)][:NEAR_WORDS]
        value = text[start:end].lower() if kind in ("email", "ip") else _digits(text[start:end])
        # The words furthest from the value tell one text's surroundings from another's.
        surroundings = _hash(*before[:2], "", *after[-2:])
        out += [(_hash(kind, value), word, surroundings) for word in before + after]
    return out


def found(text: Column | str) -> Column:
    """A struct of a text's ``spans``, the words ``near`` them and ``n_words``."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for t in texts:
                spans = personal_spans(t or "")
                rows.append((spans, _words_beside(t, spans) if spans else [], len(_WORDS.findall(t or ""))))
            yield pd.DataFrame(rows, columns=["spans", "near", "n_words"])

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(run, _FOUND)(text)


def _sent(terms: DataFrame) -> frozenset[str] | None:
    """``terms`` as a set for every task, or None if there are too many."""
    rows = terms.limit(MAX_SENT_WORDS + 1).toPandas()
    return frozenset(rows["term"]) if len(rows) <= MAX_SENT_WORDS else None


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``term`` and ``n``, how often each of ``terms`` stands in the texts."""
    shared = docs.sparkSession.sparkContext.broadcast(_sent(terms))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted, counts = shared.value, Counter()
        for batch in batches:
            for text in batch["text"]:
                words = _WORDS.findall((text or "").lower())
                counts.update(words if wanted is None else filter(wanted.__contains__, words))
                if len(counts) > _COUNTED_TOGETHER:
                    yield pd.DataFrame(counts.items(), columns=["term", "n"])
                    counts.clear()
        yield pd.DataFrame(counts.items(), columns=["term", "n"])

    counts = docs.select("text").mapInPandas(run, "term string, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    return counts.join(terms, "term", "left_semi")


def revealing_terms(docs: DataFrame, near: DataFrame, n_words: int) -> DataFrame:
    """``term`` and ``revealed``, the most that it gives away of any value."""
    seen = near.groupBy("value", "term", "surroundings").agg(F.count(F.lit(1)).alias("n"))
    pairs = seen.groupBy("value", "term").agg(F.sum("n").alias("together"), (F.pow(F.sum("n"), F.lit(2)) / F.sum(F.col("n") * F.col("n"))).alias("different"))
    values = near.groupBy("value").agg(F.count(F.lit(1)).alias("places"))
    home = run_dir(docs.sparkSession, "revealing_terms")
    pairs.where(F.col("different") >= MIN_SURROUNDINGS).join(values, "value").write.parquet(home)
    pairs = docs.sparkSession.read.parquet(home)
    counts = term_counts(docs, pairs.select("term").distinct())
    information = F.log(F.greatest(F.lit(n_words) / F.col("places"), F.lit(1.0)))
    revealed = 1 - F.log(F.greatest(F.col("n") / F.col("together"), F.lit(1.0))) / information
    told = pairs.join(counts, "term").where(information > 0).groupBy("term").agg(F.max(revealed).alias("revealed"))
    return told.where(F.col("revealed") >= MIN_REVEALED)


def _places(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and the spans of ``terms`` in documents that hold any."""
    shared = docs.sparkSession.sparkContext.broadcast(_sent(terms))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = shared.value
        for batch in batches:
            rows = []
            for doc_id, text_hash, text in zip(batch["doc_id"], batch["text_hash"], batch["text"]):
                if wanted is None or not wanted.isdisjoint(_WORDS.findall((text or "").lower())):
                    words = ((m[0].lower(), m) for m in _WORDS.finditer(text or ""))
                    rows += [(doc_id, text_hash, w, *m.span()) for w, m in words if wanted is None or w in wanted]
            yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "term", "start", "end"])

    words = docs.mapInPandas(run, "doc_id bigint, text_hash bigint, term string, start int, end int").distinct()
    span = F.struct("start", "end")
    return words.join(terms, "term", "left_semi").groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list(span)).alias("terms"))


def disclosures(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``text_hash`` and
    ``spans`` (kind, start and end in code points), values kind by kind, then terms."""
    spark = docs.sparkSession
    home = run_dir(spark, "disclosures")
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    docs.select("doc_id", "text_hash", found("text").alias("found")).select("doc_id", "text_hash", "found.*").write.parquet(f"{home}/found")
    rows = spark.read.parquet(f"{home}/found")
    n_words = rows.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]
    near = rows.select(F.explode("near").alias("at")).select("at.*")
    revealing_terms(docs, near, n_words).select("term").write.parquet(f"{home}/terms")
    terms = spark.read.parquet(f"{home}/terms")
    if terms.isEmpty():
        return rows.select("doc_id", "text_hash", "spans")
    joined = rows.join(_places(docs, terms), ["doc_id", "text_hash"], "left")
    apart = F.filter(
        F.coalesce("terms", F.array().cast("array<struct<start:int,end:int>>")),
        lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])),
    )
    named = F.transform(apart, lambda t: F.struct(F.lit(TERM).alias("kind"), t["start"].alias("start"), t["end"].alias("end")))
    return joined.select("doc_id", "text_hash", F.concat("spans", named).alias("spans"))


def _redacted(text: str | None, spans: list[dict]) -> str | None:
    if text is None or spans is None or not len(spans):
        return text
    out, at = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] < at:  # inside a value found as another kind, too
            at = max(at, span["end"])
            continue
        word = text[span["start"] : span["end"]]
        kind = span["kind"]
        if kind == TERM:
            kind = "code" if any(map(str.isdigit, word)) else "name" if word[0].isupper() else ""
        out += [text[at : span["start"]], f"[{kind}]" if kind else ""]
        at = span["end"]
    return "".join([*out, text[at:]])


def redacted(text: Column | str, spans: Column | str) -> Column:
    """A text with values and terms replaced by their kind, and terms without one removed."""

    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, found in batches:
            yield pd.Series([_redacted(t, s) for t, s in zip(texts, found)], dtype=object)

    run.__annotations__ = {"batches": Iterator[tuple[pd.Series, pd.Series]], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, "string")(text, spans)


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with their texts redacted; other columns stay as they are."""
    spans = disclosures(docs).where(F.size("spans") > 0).distinct()
    spans = spans.select(F.struct("doc_id", "text_hash").alias("__row"), F.col("spans").alias("__spans"))
    row = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    joined = join_few(docs.withColumn("__row", row), spans, "left", on="__row")
    whole = F.col("__spans").isNull()
    return joined.withColumn("text", F.when(whole, F.col("text")).otherwise(redacted("text", "__spans"))).select(docs.columns)


def document_disclosures(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: values of each kind, and where they and the
    terms that give them away stand."""
    spans = disclosures(read_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    values = F.filter("spans", lambda s: s["kind"] != TERM)
    counts = [count(kind) for kind in KINDS]
    return spans.select("doc_id", *counts, F.sha2(listed(values), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
