"""Corpus operators on small made-up texts, against libraries and brute force."""

from __future__ import annotations

import base64
import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ashgrove.llm import (
    binary_search,
    html_text,
    mixture,
    ngram_join,
    packing,
    quality_rules,
    repeated_passages,
    sentencepiece_codec,
    sharding,
    toxicity,
)
from ashgrove.operators.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _texts(seed: int = 5) -> list[str | None]:
    """Made-up texts: random words, copies, edited copies, shared passages, odd cases."""
    rng = random.Random(seed)
    words = ["ash", "Elm", "oak", "tree", "dose", "park", "über", "naïve", "the", "of", "😀", "12"]
    fresh = lambda n: " ".join(rng.choice(words) + str(rng.randint(0, 60)) for _ in range(n))
    passage, base = fresh(40), fresh(120)
    texts: list[str | None] = [fresh(rng.randint(5, 200)) for _ in range(25)]
    texts += [f"{fresh(20)}\n{passage}\n{fresh(30)}" for _ in range(6)] + [base] * 4
    for _ in range(8):
        edited = base.split(" ")
        for _ in range(rng.randint(1, 6)):
            edited[rng.randrange(len(edited))] = "new"
        texts.append(" ".join(edited))
    return texts + [None, "", " \t\n", "one", "ONE", "a b c", "A  b\nc", "x" * 99, "x" * 100, "ab" * 400, "é" * 150]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 101, t, None if i % 9 == 0 else "en", "s" if i % 3 else None, 0) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_tokens_are_those_of_the_library(docs, texts):
    import sentencepiece

    model = sentencepiece_codec.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = sentencepiece_codec.encode_documents(docs, model).withColumn("back", sentencepiece_codec.decoded("token_ids", model))
    rows = rows.withColumn("both", sentencepiece_codec.round_trip("text", model))
    for r in rows.collect():
        ids = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.back == library.decode(ids) and tuple(r.both) == (r.token_ids, r.back)


def test_texts_are_encoded_in_slices():
    import pyarrow as pa

    texts = pa.array(["tree " * 30_000, None, "oak"] * 4)
    slices = list(sentencepiece_codec._slices(texts))
    assert [t for part in slices for t in part] == [t or "" for t in texts.to_pylist()]
    assert len(slices) > 1 and all(sum(map(len, part[:-1])) < sentencepiece_codec.SLICE_CHARS for part in slices)


def test_encoder_on_runs_of_blanks_and_long_words():
    import sentencepiece

    from ashgrove.llm.piece_bpe import PieceModel

    model = sentencepiece_codec.read_model()
    library, pieces = sentencepiece.SentencePieceProcessor(model_proto=model), PieceModel(model)
    rng = random.Random(1)
    parts = ["the", "ing", " ", "  ", "a", "é", "漢", "\n", "\t", "=", "▁", "\x00"]
    odd = [" " * n + "a" * (n % 3) for n in range(1, 90)] + ["".join(rng.choices(parts, k=rng.randint(1, 80))) for _ in range(500)]
    odd.append("".join(rng.choices("thenigaosr", k=3000)))
    assert [np.frombuffer(x, "<u4").tolist() for x in pieces.encode(odd)] == library.encode(odd, add_bos=True, add_eos=True)


def _taking_turns(spark, names: list[str], slots: int) -> dict[int, str]:
    size = sharding.table_size(len(names), slots)
    h = {n: spark.range(1).select(F.xxhash64(F.lit(n), F.lit("step")), F.xxhash64(F.lit(n), F.lit("start"))).first() for n in names}
    owner: dict[int, str] = {}
    for name in itertools.islice(itertools.cycle(names), size):
        a, b = h[name][0] % (size - 1) + 1, h[name][1] % size
        owner[min((s for s in range(size) if s not in owner), key=lambda s: (a * s + b) % size)] = name
    return owner


def test_shards_take_turns(spark, docs):
    names = ["a", "b", "c"]
    table = {r.slot: r.shard for r in sharding.lookup_table(spark, names, 7).collect()}
    assert table == _taking_turns(spark, names, 7)
    placed = sharding.with_shard(docs, "doc_id", names, 7)
    assert placed.columns == [*docs.columns, "shard"] and placed.count() == docs.count()
    assert placed.where("shard is null").isEmpty()


def test_thousands_of_shards_own_equal_parts(spark):
    names = [f"shard {i}" for i in range(4096)]
    owned = sharding.lookup_table(spark, names).groupBy("shard").count()
    assert {(r["count"]) for r in owned.collect()} <= {100, 101} and owned.count() == 4096


def test_page_text_without_its_surroundings():
    page = """<body class="no-sidebar"><header><a href=/>Home</a></header><div id="cookie-notice">We use cookies, many, all day.</div>
    <div class="content"><h1>Title</h1><p>First, with commas, and long enough to be taken for text of the article, surely.<p>Second &amp; <b>short
    </b>.</p><div class="comments"><p>Great post, I liked it, really, a lot, more than any other that I read this year.</p></div></div>
    <script>var t="</p>";</script><footer>&copy; us</footer>"""
    first = "First, with commas, and long enough to be taken for text of the article, surely."
    assert html_text.main_text(page) == f"Title\n{first}\nSecond & short ."
    assert [html_text.main_text(x) for x in (None, "", "<p>a<p>b", "<nav>menu</nav>", "a <cut")] == ["", "", "a\nb", "", "a"]


def test_page_text_of_an_article_in_sections():
    long = "Words, with commas, that go on for as long as the text of an article does, or longer. " * 5
    sections = f"<div><h1>Title</h1></div><div><p>{long}</p><p>{long}</p></div><div><p>The end.</p></div>"
    page = f"<body><div><nav>Menu</nav><div>{sections}</div><div>About us</div><footer>us</footer></div></body>"
    assert html_text.main_text(page).split("\n") == ["Title", long.strip(), long.strip(), "The end."]


PARAGRAPH = "<p>" + "Words, with commas, that go on for as long as the text of an article does. " * 3 + "</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<article>{PARAGRAPH}<svg width=1/><svg-icon></svg-icon>{PARAGRAPH}</article>",
        f"<article>{PARAGRAPH}<title-card></title-card>{PARAGRAPH}</article>",
        f"<article>{PARAGRAPH}<script src=https://a.b/>var x=1;</script >{PARAGRAPH}</article>",
        f'<nav>Menu</nav><article class="post related">{PARAGRAPH}{PARAGRAPH}</article><footer>us</footer>',
        f"<body><form><header>Home</header><div>{PARAGRAPH}{PARAGRAPH}</div><footer>us</footer></form>",
        f'<article>{PARAGRAPH}{PARAGRAPH}</article><article class="comment">{PARAGRAPH * 9}</article>',
        "<div>" * 4000 + PARAGRAPH * 2,
    ],
    ids=["own tags", "own titles", "scripts", "article named like a list", "page in a form", "long comments", "deep"],
)
def test_page_text_keeps_the_article_alone(page):
    assert html_text.main_text(page).split("\n") == [PARAGRAPH[3:-5]] * 2


def _components(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    found = {i: i for i in sets}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return {i: (len(s), found[i]) for i, s in sets.items()}


def test_components_match_all_pairs(docs, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert got == _components(texts)


def test_shared_grams_are_found_in_one_shuffle(spark, capsys):
    rows = [(0, 7, 1, 10, 3), (1, 7, 2, 11, 2), (1, 7, 2, 11, 2), (0, 8, 2, 11, 2), (2, 9, 3, 12, 1), (2, 9, 3, 12, 1)]
    shared = ngram_join.shared_grams(spark.createDataFrame(rows, "place int, gram bigint, key bigint, n int, own int"))
    shared.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted((r.gram, tuple(r.set), tuple(r.pivot)) for r in shared.collect()) == [
        (7, (1, 10, 0), (2, 11, 1)),
        (7, (2, 11, 1), (2, 11, 1)),
        (9, (3, 12, 2), (3, 12, 2)),
    ]


def test_components_of_edited_copies_without_their_original(spark):
    rng = random.Random(3)
    base = [f"w{rng.randint(0, 500)}" for _ in range(150)]
    texts = {}
    for i in range(120):
        words = list(base)
        for _ in range(rng.randint(1, 7)):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 2)] = [rng.choice(["new", "old", f"x{i}"])] * rng.randint(0, 2)
        texts[i * 37 % 1009] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()) * 2, "doc_id bigint, text string")
    got = ngram_join.near_duplicates(docs).collect()
    assert len(got) == 2 * len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _components(texts)


def test_components_of_a_chain(spark, scratch):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (5, 5)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(edges, scratch).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 91: 90}


def test_quality_measures_and_boilerplate(spark):
    assert quality_rules._measure("a b c\n\na b c\n$# a b c")[:5] == (10, 11, 2, 1, 9)
    rng = random.Random(2)
    body = lambda n: " ".join("".join(rng.choices("abcdefgh", k=8)) for _ in range(n))
    notice = body(52)
    copy = f"{body(60)}\n{body(60)}"
    rows = [(i, f"{notice}\n{body(60)}", "h") for i in range(20)] + [(i, copy, "h") for i in range(20, 60)]
    rows += [(60, f"{notice}\n{body(3)}", "h"), (61, None, "h"), (62, "too short", None)]
    got = {r.doc_id: r for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert all(got[i].kept for i in range(60)), "neither documents with a notice nor copies are rejected"
    assert got[0].n_boilerplate_words == 52 and not got[20].n_boilerplate_words
    assert not got[60].kept and not got[60].base_failed
    assert got[61].base_failed and got[62].base_failed


def test_boilerplate_of_several_lines_and_in_copies(spark):
    """Made-up pages: some share five lines, others a notice that many copies hold too."""
    rng = random.Random(8)
    body = lambda n: " ".join("".join(rng.choices("abcdefgh", k=8)) for _ in range(n))
    menu, notice, own = [body(12) for _ in range(5)], body(20), body(60)
    rows = [(i, "\n".join([*menu, body(10)]), "h") for i in range(300)]
    rows += [(i, f"{notice}\n{body(60)}", "n") for i in range(300, 320)] + [(i, f"{notice}\n{own}", "n") for i in range(320, 420)]
    got = {r.doc_id: r for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert {(got[i].n_boilerplate_words, got[i].kept) for i in range(300)} == {(60, False)}
    assert {(got[i].n_boilerplate_words, got[i].kept) for i in range(300, 420)} == {(20, True)}


def test_repeated_rows_and_lines_of_numbers(spark):
    """Made-up documents of one host: a notice of 52 words, and a line of numbers each."""
    rng = random.Random(3)
    body = lambda n: " ".join("".join(rng.choices("abcdefgh", k=8)) for _ in range(n))
    notice = body(52)
    rows = [(i, f"{notice}\n{body(30)}\n{i} 77{i}", "h", "own") for i in range(20)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id bigint, text string, source string, boilerplate string")
    got = quality_rules.judge(docs).collect()
    assert {(r.kept, r.n_boilerplate_words, len(r.boilerplate)) for r in got} == {(True, 52, 1)} and len(got) == 21


def test_mixture_shares_the_budget(spark):
    rows = [(i, "x" if i < 900 else "y", "s", 10) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, source string, tokens bigint")
    weights = {"lang": {"x": 0.5, "y": 0.5}}
    got = mixture.mix(docs, ("lang", "source"), weights, budget_share=0.5, max_epochs=2).groupBy("lang").agg(F.sum("tokens").alias("t"))
    # Half of 5,000 tokens is more than the 2,000 that y can give in two epochs; x takes the rest.
    assert {r.lang: r.t for r in got.collect()} == {"x": 3000, "y": 2000}
    assert mixture.mix(docs.limit(0), ("lang", "source"), weights).isEmpty()
    clashing = docs.limit(9).withColumns({c: F.lit("own") for c in ("rest", "whole", "epoch", "_order", "__slot")})
    got = mixture.mix(clashing, ("lang", "source"), {}, max_epochs=1)
    assert sorted(got.columns) == sorted(clashing.columns) and got.where("rest = 'own' and _order = 'own' and epoch = 1").count() == 9


def test_toxicity_finds_the_exact_neighbours():
    rng = random.Random(3)
    idf = {f"t{i}": 1.0 + i / 10 for i in range(12)}
    some = lambda: {t: rng.randint(1, 3) for t in rng.sample(list(idf), rng.randint(1, 4))}
    examples = [(i, i % 2, some()) for i in range(400)]
    index = toxicity.ExampleIndex(idf, examples, 0.1)
    for _ in range(30):
        query = some()
        q = index.vector(query)
        scored = [(-round(sum(w * index.vector(c).get(t, 0) for t, w in q.items()), 9), i) for i, _, c in examples]
        at, _ = index.nearest(query)
        assert index.ids[at].tolist() == [i for s, i in sorted(scored)[:15] if s < 0]
    assert index.score(None) == index.score("") == (0.1, [])


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(4)
    text = lambda bad: " ".join([f"w{rng.randrange(400)}" for _ in range(30)] + (["rotten"] if bad else []))
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    data = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    examples = toxicity.fit(data.select("doc_id", "text"), data.where("doc_id < 300").select("doc_id", "label"))
    rest = data.where("doc_id >= 300").withColumn("s", toxicity.scored("text", examples)["score"])
    assert rest.where((F.col("s") >= 0.5) != (F.col("label") == 1)).count() <= 5


def test_nearest_codes_match_brute_force(spark):
    rng = random.Random(6)
    base = [rng.getrandbits(64) - 2**63 for _ in range(20)]
    codes = base + [rng.choice(base) ^ (1 << rng.randrange(63)) for _ in range(200)] + [base[0]] * 30 + [None]
    rows = spark.createDataFrame(list(enumerate(codes)), "id bigint, code bigint")
    got = binary_search.nearest_codes(rows, rows.where("id % 50 = 0"), 5).orderBy("query_id", "rank").collect()
    apart = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count()
    want = [
        (q, n + 1, i, d)
        for q in range(0, 251, 50)
        if codes[q] is not None
        for n, (d, i) in enumerate(sorted((apart(codes[q], c), i) for i, c in enumerate(codes) if i != q and c is not None)[:5])
    ]
    assert [tuple(r) for r in got] == want


def test_wide_codes_match_brute_force(spark):
    rng = random.Random(8)
    base = [[rng.uniform(-1, 1) for _ in range(768)] for _ in range(6)]
    flipped = lambda v, n: [-x if i in chosen else x for chosen in [set(rng.sample(range(768), n))] for i, x in enumerate(v)]
    vectors = base + [flipped(rng.choice(base), rng.randrange(90)) for _ in range(120)] + [base[0]] * 9
    vectors += [None, [], [None, float("nan"), 1.0], base[1][:70]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "id bigint, v array<float>").select("id", binary_search.sign_code("v").alias("code"))
    got = binary_search.nearest_codes(rows, rows.where("id % 10 = 0 or id > 134"), 4).orderBy("query_id", "rank").collect()
    signs = {i: {n for n, x in enumerate(v) if x and x > 0} for i, v in enumerate(vectors) if v is not None}
    want = []
    for q in (i for i in signs if i % 10 == 0 or i > 134):
        near = sorted((len(signs[q] ^ signs[i]), i) for i in signs if i != q)[:4]
        want += [(q, n + 1, i, d) for n, (d, i) in enumerate(near)]
    assert [tuple(r) for r in got] == want


def test_repeated_passages_match_brute_force(docs, texts):
    seen: set[bytes] = set()
    want = {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for p in range(len(data) - 99):
            part = data[p : p + 100]
            gone[p : p + 100] |= part in seen
            seen.add(part)
        want[i] = hashlib.sha256(bytes(np.frombuffer(data, np.uint8)[~gone])).hexdigest()
    got = repeated_passages.without_repeats(docs).select("doc_id", F.sha2("kept", 256).alias("sha")).collect()
    assert {r.doc_id: r.sha for r in got} == want


def test_samples_far_into_a_long_text():
    """A made-up text of 68 MB: its last passage is sampled as it is on its own."""
    data = np.random.default_rng(9).integers(97, 123, 68_000_000, dtype=np.uint8)
    far = len(data) - 5000
    _, *alone = repeated_passages._sampled(data[far:], np.array([0, 5000]))
    pieces = repeated_passages._sampled_in_pieces(data, np.array([0, 10, len(data)]))
    doc, start, n, sample, part, gram = (np.concatenate(c) for c in zip(*pieces))
    assert (doc == 1).all() and n.sum() == len(data) - 10 - 99
    last = start + 10 >= far
    found = set(zip(*(c[last].tolist() for c in (start + 10 - far, n, sample + 10 - far, part, gram))))
    assert set(list(zip(*(c.tolist() for c in alone)))[1:]) <= found


def test_packed_rows_give_the_documents_back(docs, texts):
    import tiktoken

    vocabulary = packing.read_vocabulary()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
    encoding = tiktoken.Encoding("t", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pieces: dict[int, list] = {}
    for r in packing.pack_documents(docs, vocabulary, 64).collect():
        ids = np.frombuffer(r.token_ids, "<u2")
        assert len(ids) == 64 and r.position_resets == r.cu_seqlens[:-1] and r.cu_seqlens[-1] == r.n_tokens
        for a, b, doc, at in zip(r.cu_seqlens, r.cu_seqlens[1:], r.doc_ids, r.doc_offsets):
            pieces.setdefault(doc, []).append((at, ids[a:b].tolist()))
    back = {d: encoding.decode([i for _, p in sorted(x) for i in p][:-1]) for d, x in pieces.items()}
    assert back == {d: t or "" for d, t in texts.items()}


def test_best_fit_decreasing_matches_a_plain_search():
    rng = random.Random(8)
    lengths, open_room = [rng.randint(1, 50) for _ in range(300)], [7, 50, 20]
    rows = packing.best_fit_decreasing(lengths, 50, open_room)
    room = list(open_room)
    for i in sorted(range(300), key=lambda i: (-lengths[i], i)):
        fits = [x for x in room if x >= lengths[i]]
        assert (rows[i] == len(room)) == (not fits)
        room += [] if fits else [50]
        assert room[rows[i]] == (min(fits) if fits else 50)
        room[rows[i]] -= lengths[i]


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert ngram_join.near_duplicates(none).isEmpty()
    assert repeated_passages.without_repeats(none).isEmpty()
    assert quality_rules.judge(none).isEmpty()
    assert packing.pack_documents(none, packing.read_vocabulary()).isEmpty()
    assert binary_search.nearest_codes(*[none.select(F.col("doc_id").alias("id"), F.col("doc_id").alias("code"))] * 2).isEmpty()
