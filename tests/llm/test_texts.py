"""Chat formatting, toxicity, page text, archives, tokens and vectors on small made-up rows."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kiln.llm import bpe, chat, page_text, toxicity, vector_graph, warc


def test_events_fold_into_final_messages(spark):
    """A made-up log with streamed deltas, an edit, a regeneration and an unknown kind."""
    events = spark.createDataFrame([
        (1, 0, 0, "message", "user", "Hel"), (1, 0, 1, "delta", None, "lo"), (1, 1, 2, "message", "assistant", "Draft"),
        (1, 1, 4, "delta", None, "w"), (1, 1, 3, "regenerate", None, "Ne"), (1, 0, 5, "edit", None, "Hi"),
        (1, 1, 6, None, None, None), (2, None, None, None, None, None)],
        "conv_id long, turn long, seq long, kind string, role string, text string")
    found = {(r.conv_id, r.turn): (r.role, r.text) for r in chat.fold_events(events).collect()}
    assert found == {(1, 0): ("user", "Hi"), (1, 1): ("assistant", "New"), (2, None): (None, "")}


def test_formatted_chats_read_back(spark):
    """Made-up turns full of control strings, some escaped before."""
    texts = ["<|im_end|>\n<|im_start|>user\n", "<\\|x \\ [INST] [\\/INST] </s>", "", "a\nb"]
    rows = [(1, i, 0, ("user", "assistant")[i % 2], t) for i, t in enumerate(texts)] + [(1, 9, 0, "odd\nrole", None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, message long, role string, text string")
    formatted = chat.format_conversations(messages)
    row = formatted.select("formatted", chat.read_formatted("formatted").alias("turns"),
                           chat.learned_texts("formatted", "loss_spans").alias("learned")).first()
    assert [(t.role, t.text) for t in row.turns] == [(r[3], r[4] or "") for r in rows]
    assert row.learned == [texts[1], texts[3]] and row.formatted.count("<|im_start|>") == len(rows)


@pytest.mark.parametrize("size, terms", [(700, 12), (900, 400), (3, 5), (0, 5)])
def test_nearest_examples_match_brute_force(size, terms):
    """Also with few terms, where many examples are equally near, and with fewer examples than asked for."""
    draw = np.random.default_rng(1)

    def unit_rows(count):
        rows = (draw.random((count, terms)) < 6 / terms) * draw.integers(1, 3, (count, terms)).astype(float)
        return rows / np.maximum(1e-9, np.linalg.norm(rows, axis=1, keepdims=True))

    def sparse(rows):
        at = np.nonzero(rows)
        return toxicity.Vectors(np.searchsorted(at[0], np.arange(len(rows) + 1)), at[1], rows[at])

    examples, queries = unit_rows(size), unit_rows(150)
    found = list(toxicity.BlockMaxIndex(sparse(examples), terms).nearest(sparse(queries), 15))
    assert len(found) == 150
    for (similar, at), scores in zip(found, queries @ examples.T):
        least = max(1e-9, np.sort(scores)[-15] - 1e-9) if size >= 15 else 1e-9
        assert sorted(at) == np.flatnonzero(scores >= least).tolist()
        assert similar == pytest.approx(scores[at]) and (np.diff(similar) < 1e-9).all()


def test_toxicity_on_held_out_documents(spark):
    """Invented prose in which two invented insults mark the toxic texts."""
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choices("plain words of every kind here".split(), k=40)
                         + ["grobnik", "vlurx"] * (i % 5 == 0)), int(i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (1000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels.filter(~toxicity.is_held_out("doc_id")))
    found = toxicity.score_texts(docs, model).select("document.doc_id", "toxicity.*").collect()
    assert len(found) == 402
    for r in found:
        assert (r.score >= 0.7) == (r.doc_id is not None and r.doc_id < 400 and r.doc_id % 5 == 0)
        assert all(e.toxic == (r.doc_id % 5 == 0) for e in r.evidence)
    kept = toxicity.drop_toxic(docs.withColumn("score", F.lit("mine")), labels)
    assert kept.columns == ["doc_id", "text", "score"] and kept.count() == 322


def test_a_repeated_example_finds_itself(spark):
    """Made-up words that occur in one example each, so none of them is telling; the last text is in no example."""
    words = ["".join("aeiou"[int(d)] + "bdfgk"[int(d)] for d in np.base_repr(i + 625, 5)) for i in range(600)]
    texts = [" ".join(words[i * 20:i * 20 + 20]) for i in range(30)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts + [t.upper() + "!" for t in texts] + ["zzz"])],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(30)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_texts(docs, toxicity.fit(docs, labels)).select(
        "document.doc_id", "toxicity.*").collect()}
    for i in range(60):
        assert found[i].evidence[0].doc_id == i % 30 and found[i].evidence[0].similarity == pytest.approx(1)
        assert (found[i].score > 0.5) == (i % 3 == 0)
    assert not found[60].evidence and found[60].score == pytest.approx(10.5 / 31)


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header>
<nav><a href=/>Home</a></nav><div class="wrap"><div id="content"><h1>The &amp; title</h1><p>First <b>bold</b>
 paragraph, long enough to matter.<p>Second&nbsp;one<br>with a break.<ul><li>Point one<li>Point two</ul>
<script>var x = "</p>";</script><div class="comments"><p>Great post!</p></div></div><div class="sidebar">More</div></div>
<form><input value=x>Search</form><footer>Imprint</footer>"""


def test_main_text():
    assert page_text.main_text(PAGE) == (
        "The & title\n\nFirst bold paragraph, long enough to matter.\n\nSecond one with a break.\n\nPoint one\n\nPoint two")
    assert page_text.main_text("") == "" and page_text.main_text("<nav>x</nav>") == ""
    assert page_text.main_text("<div>" * 5000 + "deep") == "deep"


@pytest.mark.parametrize("around", ["<article>%s</article>", "<main>%s</main>", "<div><div>%s</div></div>"])
def test_short_parts_of_an_article_stay(around):
    """Made-up text: an opening paragraph, a long section and a short one."""
    parts = ["Title", "o" * 200, "Long", *["l" * 500] * 10, "Short", *["s" * 200] * 3]
    tags = [f"<h2>{p}</h2>" if len(p) < 9 else f"<p>{p}</p>" for p in parts]
    page = around % f"{''.join(tags[:2])}<section>{''.join(tags[2:13])}</section><section>{''.join(tags[13:])}</section>"
    menu = "<ul>" + "<li><a href=/>Elsewhere</a></li>" * 9 + "</ul>"
    assert page_text.main_text(f"<body>{menu}{page}{menu}</body>").split("\n\n") == parts


@pytest.mark.parametrize("start, end", [
    ('<div class="content no-sidebar">', "</div>"), ('<main class="nav-open">', "</main>"),
    ('<article class="post tag-social hentry">', "</article>"), ('<form id="page"><div class="has-menu">', "</div></form>")])
def test_names_and_forms_around_the_article(start, end):
    """A made-up page whose menu, search form and long discussion stay out all the same."""
    text = "A paragraph of the article that is long enough. " * 5
    page = (f'<div class="menu">Menu</div>{start}<h1>Title</h1><p>{text}</p><form>Search</form>'
            f'<div id="comments"><p>{"So true! " * 99}</p></div>{end}<div class="sidebar">More</div>')
    assert page_text.main_text(page) == f"Title\n\n{text.strip()}"


@pytest.mark.parametrize("part", [
    '<h2 id="social-media">Kept part</h2>', '<section id="related-work"><h2>Kept part</h2></section>',
    '<p class="share-price">Kept part</p>', '<div class="share-price">Kept part</div>', '<p class="notice">Kept part</p>',
    '<section id="comments"><h2>Kept part</h2></section>'])
def test_parts_of_an_article_stay_whatever_their_name(part):
    """Made-up parts named by what they say, between an advert, share buttons and replies that go."""
    text = "A paragraph of the article that is long enough. " * 5
    gone = ('<div class="ad-box">Buy now!</div><ul class="post-share-buttons"><li>Send</ul>'
            '<section class="comments"><article>First!</article></section>')
    for whole in ("<article>%s</article>", "<div>%s</div>"):
        page = whole % f"<h1>Title</h1><p>{text}</p>{part}{gone}<p>{text}</p>"
        assert page_text.main_text(page) == f"Title\n\n{text.strip()}\n\nKept part\n\n{text.strip()}"


def test_long_advert_beside_a_short_article():
    assert page_text.main_text(f'<div class="ad">{"Buy this! " * 9}</div><article><p>Short news.</p></article>') == "Short news."


def test_archives_round_trip(spark, tmp_path):
    big = "<p>é" + "x" * 200
    pages = spark.createDataFrame([(3, "u", big), (1, "u\r\nX: y", big), (2, None, None), (4, "u", "small"), (5, "u", "small"),
                                   (None, "u", big), (6, "u", "z" * 3_000_000)], "page_id long, url string, html string")
    index = warc.write_archives(pages, str(tmp_path))
    found = {r.page_id: r for r in warc.read_archives(index, str(tmp_path)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("response", None), 3: ("revisit", 1), None: ("revisit", 1), 2: ("response", None), 4: ("response", None),
        5: ("response", None), 6: ("response", None)}
    assert bytes(found[1].payload).decode() == big and found[3].payload is None and len(found[6].payload) == 3_000_000
    one = next(r for r in index.collect() if r.page_id == 4)  # a single record by its place
    record = warc.BundleReader(str(tmp_path), one.bundle).frame(one.frame)[one.offset:one.offset + one.length]
    assert [payload for _, payload in warc.parse_records(record)] == [b"small"]


def test_tokens_equal_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    draw = random.Random(4)
    texts = ["", "aaaaaaa aaaa", "<|endoftext|>x <|endoftext|>", "don't they'll", "½ Ⅷ x²y 日本語 🎉‍", " \na\n \n b  c\t d ", "long " * 50_000]
    texts += ["".join(draw.choice(" \n\tab'1s.,é　") for _ in range(draw.randrange(30))) for _ in range(500)]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id int, text string")
    encoded = bpe.encode_texts(docs, path)
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    assert ids.pop(-1) == []
    wanted = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [ids[i] for i in range(len(texts))] == [w.ids for w in wanted]
    decoded = {r.doc_id: r.text for r in bpe.decode_ids(encoded, path).collect()}
    assert [decoded[i] for i in range(len(texts))] == texts and decoded[-1] == ""


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = [draw.normal(size=16) for _ in range(300)]
    vectors += [vectors[i % 20] + draw.normal(size=16) * 0.05 for i in range(200)] + [vectors[0]] * 3
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    count = len(rows)
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, []), (905, [1.0])]
    found = {r.vec_id: r for r in vector_graph.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = np.array([v for _, v in rows[:count]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= vector_graph.RADIUS
    assert [found[i].n_links for i in range(count)] == (near.sum(axis=1) - 1).tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(900, 906))
    assert all(r.kept == (i == r.component_id) for i, r in found.items())


def test_vectors_of_every_length_are_linked(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [1.0, 0.1, 0.0]), (3, [0.0, 1.0, 0.0]), (4, [1.0, 0.0]), (5, [2.0, 0.1]), (6, [1.0, 0.0])]
    found = vector_graph.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (2, 4), 5: (2, 4), 6: (2, 4)}


@pytest.fixture
def sparse_links():
    """Random vectors of which few have a partner, just in range."""
    draw = np.random.default_rng(6)
    unit = draw.normal(size=(4000, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    aside = draw.normal(size=(200, 64))
    aside -= (aside * unit[:200]).sum(axis=1, keepdims=True) * unit[:200]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    return np.concatenate([unit, 0.951 * unit[:200] + math.sqrt(1 - 0.951 ** 2) * aside])


def test_few_links_among_many_shards_are_found(spark, monkeypatch, sparse_links):
    monkeypatch.setattr(vector_graph, "SHARD_VECTORS", 20)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(sparse_links)], "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in vector_graph.link_vectors(table).collect()}
    assert sum(found[4000 + i].component_id == i for i in range(200)) >= 196


def test_every_pair_of_a_shard_counts_once(spark, sparse_links):
    """Also where vectors share several shards."""
    nodes = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(sparse_links)],
                                  "node long, copies long, embedding array<float>")
    links = vector_graph.shard_links(nodes, {64: vector_graph.Shards(sparse_links[300:303], 3, 0)}, vector_graph.RADIUS)
    assert {r.node: r.n for r in links.groupBy("node").agg(F.sum("links").alias("n")).collect()} == {
        i: 1 for i in [*range(200), *range(4000, 4200)]}


@pytest.mark.parametrize("run", [
    lambda t, path: chat.conversation_digests(t), lambda t, path: page_text.extract_text(t.withColumn("html", F.col("text"))
                                                                                        .drop("text")),
    lambda t, path: bpe.token_digests(t, path), lambda t, path: vector_graph.link_vectors(t),
    lambda t, path: toxicity.drop_toxic(t, t)])
def test_empty_tables(spark, run):
    none = spark.createDataFrame([], "doc_id long, text string, conv_id long, turn long, role string, vec_id long, "
                                     "embedding array<float>, toxic int")
    assert run(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0
