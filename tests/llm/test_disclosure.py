"""Personal data against plain patterns, and terms that give it away. All names,
numbers and addresses are made up."""

from __future__ import annotations

import random
import re

import pytest

from ashgrove.llm import disclosure

SCHEMA = "doc_id bigint, text string, spans string, text_hash int"


def _plain(text: str) -> list[tuple[str, int, int]]:
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, passes) in kinds.items() for m in re.finditer(pattern, text) if passes(m[0])]


def test_values_match_plain_patterns():
    known = ["a@b.co", "x@y@z.de.", "a@b.c_d@e.f", "é.34@mail7.example.com", "10.0.0.255", "1.2.3.256", "1.2.3.4.5.6.7.8", "4111 1111-1111 1111", "+1 (017) 555-7713 ", "+1", "@b.c", "0001.2.3.4"]
    rng = random.Random(2)
    texts = ["", *known, " ".join(known)]
    texts += ["".join(rng.choices([*"ab1234567890.@+- ()_%é", "41111111", "@a.b", ".1.2"], k=rng.randint(1, 60))) for _ in range(5000)]
    assert [disclosure.personal_spans(t) for t in texts] == [_plain(t) for t in texts]
    assert disclosure.personal_spans("7" * 200_000 + "a" * 200_000) == []


def _documents() -> list[str | None]:
    rng = random.Random(7)
    fill = lambda n: " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))
    phone = "+1 (017) 555-7713"
    texts: list[str | None] = [fill(60) for _ in range(40)] + [None, ""]
    texts += [f"{fill(20)} Quillon {fill(rng.randint(0, 3))} {phone} {fill(20)}" for _ in range(6)]
    copied = f"{fill(20)} Vexley {fill(9)} +44 20 5550 1234 {fill(20)}".split()
    for _ in range(30):  # copies with an edit each
        edited = list(copied)
        edited[rng.choice([i for i, w in enumerate(copied) if w.isalpha()])] = "edit"
        texts.append(" ".join(edited))
    return texts + [f"{fill(30)} quillon. {fill(5)}"]


@pytest.mark.parametrize("sent", [1_000_000, 0], ids=["few terms", "more terms than can be sent"])
def test_terms_that_reveal_a_value(spark, monkeypatch, sent):
    monkeypatch.setattr(disclosure, "MAX_SENT_WORDS", sent)
    texts = _documents()
    docs = spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in disclosure.disclosures(docs).collect()}
    for i, t in enumerate(texts):
        terms = [("term", *m.span()) for m in re.finditer("quillon", t or "", re.I)]
        assert got[i] == _plain(t or "") + terms, "copies prove nothing about their other words"
    clean = disclosure.sanitise(docs)
    assert clean.columns == docs.columns
    clean = {r.doc_id: r.text for r in clean.collect()}
    assert [clean[i] for i in range(42)] == texts[:42]
    assert "[name]" in clean[42] and "[phone]" in clean[42] and "Quillon" not in clean[42]
    assert "quillon" not in clean[len(texts) - 1]


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "me@here.org", "", 0)] * 2 + [(1, "other", "", 0)], SCHEMA)
    assert sorted(len(r.spans) for r in disclosure.disclosures(docs).collect()) == [0, 1, 1]
    assert sorted(r.text for r in disclosure.sanitise(docs).collect()) == ["[email]", "[email]", "other"]
    assert disclosure.disclosures(docs.limit(0)).isEmpty() and disclosure.sanitise(docs.limit(0)).isEmpty()


def test_digest_of_a_document(spark, scratch):
    import hashlib

    text = "é me@here.org, 10.0.0.1"
    spark.createDataFrame([(3, text), (4, None)], "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    listed = "email:2:13,ip:15:23"
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = {tuple(r) for r in disclosure.document_disclosures(spark, scratch).collect()}
    assert got == {(3, 1, 1, 0, 0, sha(listed), listed), (4, 0, 0, 0, 0, sha(""), "")}
