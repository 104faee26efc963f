"""The manifest and its proofs against a plain tree built in Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from ashgrove.llm import merkle_manifest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, leaf string, place string"


def _h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row[:5]
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return _h(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def _climb(nodes: list[str], at: int, found: str) -> tuple[str, str, str]:
    """The tree's top, the siblings of the node at ``at``, and the top that ``found`` leads to."""
    siblings = ""
    while len(nodes) > 1:
        run, own = at // 8, at % 8
        children = nodes[8 * run : 8 * run + 8]
        siblings += "".join(children[:own] + children[own + 1 :])
        found = _h(*children[:own], found, *children[own + 1 :])
        nodes, at = [_h(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)], run
    return nodes[0], siblings, found


def _expected(rows: list[tuple]) -> set[tuple]:
    groups: dict[tuple, list] = {}
    for row in rows:
        text = row[1] if zlib.crc32(str(row[0]).encode()) % 3 or row[1] is None else "".join(c.lower() if "A" <= c <= "Z" else c for c in row[1])
        groups.setdefault((row[2] is not None, (row[2] or "").encode()), []).append((row[0], _leaf(row), _leaf((row[0], text, *row[2:]))))
    names = sorted(groups)
    tops = [_climb([leaf for _, leaf, _ in sorted(groups[g])], 0, "")[0] for g in names]
    out = set()
    for nth, g in enumerate(names):
        members = sorted(groups[g])
        for at, (doc_id, leaf, found) in enumerate(members):
            top, low, folded = _climb([m[1] for m in members], at, found)
            root, high, folded = _climb(tops, nth, folded)
            out.add((doc_id, leaf, top, root, _h(low, high), folded, folded == root))
    return out


def _documents(sizes: dict[str | None, int]) -> list[tuple]:
    """Made-up documents, some null, empty or without capitals, with columns that clash with the operator's own."""
    texts = ["Ash", "ash", None, "", "ÉLM Tree", "x" * 5000]
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    return [(i * 37 % 1009, texts[i % 6], lang, "S" if i % 4 else None, i if i % 5 else None, "own", "own") for i, lang in enumerate(langs)]


@pytest.mark.parametrize(
    "sizes",
    [{"en": 1}, {None: 9}, {"en": 70, "de": 1, None: 8, "": 2, "é": 9}, {f"l{i:02}": i % 4 + 1 for i in range(20)}],
    ids=["one", "one language", "uneven", "many languages"],
)
def test_proofs_match_a_plain_tree(spark, sizes):
    rows = _documents(sizes)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    got = merkle_manifest.prove(merkle_manifest.with_digests(docs, text)).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == _expected(rows)


def test_more_leaves_than_one_copy_of_a_node_serves(spark):
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.unhex(F.sha2(F.col("id").cast("string"), 256)).alias("leaf"))
    got = merkle_manifest.prove(docs.withColumn("found", F.when(F.col("doc_id") == 8999, F.unhex(F.lit("00"))).otherwise(F.col("leaf"))))
    leaves = [_h(str(i)) for i in range(9000)]
    top, siblings, _ = _climb(leaves, 4100, leaves[4100])
    row = got.where("doc_id = 4100").first()
    assert (row.root, row.proof_sha256, row.verified) == (top, _h(siblings), True)
    assert [r.doc_id for r in got.where("not verified").collect()] == [8999]


def test_repeated_rows_and_an_empty_corpus(spark):
    docs = spark.createDataFrame(_documents({"en": 5}) * 2, SCHEMA)
    got = merkle_manifest.prove(merkle_manifest.with_digests(docs, F.col("text")))
    assert got.count() == 10 and got.where("not verified").isEmpty()
    assert merkle_manifest.prove(merkle_manifest.with_digests(docs.limit(0), F.col("text"))).isEmpty()
