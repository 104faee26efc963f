"""Each stage of the pipeline on made-up documents with columns of their own."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from ashgrove.llm import repeated_passages

OWN = ("boilerplate", "text_hash", "rest", "epoch", "tokens", "length", "kept", "repeated_spans", "component_id")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"{c} string" for c in OWN)


def _body(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=7)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(11)
    notice, passage, copied = _body(rng, 12), _body(rng, 40), _body(rng, 90)
    texts: list[str | None] = [f"{_body(rng, 60)}\n{notice}\n{i} 5{i}" for i in range(12)]
    texts += [copied, copied, copied + " edit", f"{_body(rng, 60)}\n{passage}", f"{passage} {_body(rng, 60)}"]
    return texts + [None, "", "short"]


def test_stages(spark, texts):
    run = dict(corpus_pipeline.STAGES)
    docs = spark.createDataFrame([(i, t, "en", "h", 0, *["own"] * len(OWN)) for i, t in enumerate(texts)], SCHEMA).repartition(2)

    def stage(name: str, docs):
        kept = run[name](spark, docs, "").cache()
        assert kept.columns == docs.columns
        assert kept.where(" or ".join(f"{c} != 'own'" for c in OWN) + " or n_chars != char_length(text)").isEmpty()
        return kept, {r.doc_id: r.text for r in kept.collect()}

    docs, judged = stage("quality rules", docs)
    notice = texts[0].split("\n")[1]
    assert judged == {i: (t.replace(f"{notice}\n", "")) for i, t in enumerate(texts[:17])}
    docs, single = stage("n-gram Jaccard join", docs)
    assert single == {i: t for i, t in judged.items() if i not in (13, 14)}
    docs, cut = stage("suffix-array dedup", docs)
    assert {i: t for i, t in cut.items() if i != 16} == {i: t for i, t in single.items() if i != 16}
    assert len(cut[16]) < len(single[16]) - 250 and single[16].endswith(cut[16].strip())
    docs, mixed = stage("mixing sources", docs)
    assert mixed and all(cut[i] == t for i, t in mixed.items())
    coded = run["SentencePiece"](spark, docs, "").collect()
    assert len(coded) == docs.count() and all(r.decodes and len(r.token_ids) == 4 * r.n_tokens for r in coded)


def test_stages_on_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.isEmpty()


def test_passages_are_cut_in_one_python_worker_per_task(spark):
    shared = " ".join(f"tree{i}" for i in range(60))
    docs = spark.createDataFrame([(i, f"{shared} {i}", "en", "h", 0) for i in range(3)], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    cut = corpus_pipeline.drop_repeated_passages(spark, docs, "")
    assert cut._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert {r.doc_id: r.text for r in cut.collect()} == {0: f"{shared} 0", 1: "1", 2: "2"}


def test_documents_without_a_byte_outside_their_spans(spark):
    rows = [("é" * 60, [0, 120]), ("é" * 60, [0, 119]), ("é" * 60, [1, 120]), ("a" * 300, [0, 100, 150, 300]), ("", [0, 100]), ("", [5, 105]), (None, [0, 100])]
    spans = spark.createDataFrame(rows, "text string, spans array<int>")
    found = spans.select(repeated_passages.has_left("text", "spans"), F.octet_length(repeated_passages.kept_bytes("text", "spans")) > 0).collect()
    assert [tuple(r) for r in found] == [(x, x) for x in (False, True, True, True, False, False, False)]


def test_spans_are_joined_before_they_are_gathered(spark):
    rows = [(1, i, i + 100) for i in range(5000)] + [(1, 5100, 5200), (1, 5099, 5150), (1, 5300, 5400), (1, 5300, 5350)]
    rows += [(2, 40, 140), (2, 0, 300), (2, 300, 400), (2, 401, 501), (2, 401, 501)]
    merged = repeated_passages._merged(spark.createDataFrame(rows, "doc_id bigint, start int, end int").repartition(3))
    assert "EvalPython" not in merged._jdf.queryExecution().optimizedPlan().toString()
    assert {r.doc_id: r.spans for r in merged.collect()} == {1: [0, 5200, 5300, 5400], 2: [0, 400, 401, 501]}
    assert merged.schema["spans"].dataType.simpleString() == "array<int>"
