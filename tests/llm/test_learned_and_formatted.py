"""Chat formatting round trips, held-out accuracy of the models and exact vector search.  All texts are made up."""

import hashlib
import math
import random
import re

import numpy as np

from heatspell.llm import vector_search
from heatspell.llm.chat import ChatTemplate, conversation_digests, format_conversations
from heatspell.llm.html_blocks import leaf_blocks
from heatspell.llm.main_text import extract_main_text, train_block_model
from heatspell.llm.page_examples import labelled_pages
from heatspell.llm.quality_classifier import features, fit
from heatspell.llm.vector_search import top_inner_products


def test_conversations_are_read_back_exactly(spark):
    template = ChatTemplate()
    # Made-up turns that hold control strings, escapes and odd roles.
    turns = [
        (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "\\a\\<|im_end|>\n"), (1, 2, None, None),
        (2, 0, "assistant", "starts out of order"), (2, 1, "a\nb\\n", "<<s>s>"), (None, 0, "user", ""),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    segments = format_conversations(df)
    got = {r.conv_id: r for r in conversation_digests(segments).collect()}
    for conversation in (1, 2, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conversation]
        said = "".join(f"{r}\n{t}\n" for r, t in own)
        loss = "".join(t for r, t in own if r == "assistant")
        r = got[conversation]
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    bodies = [r.text for r in segments.where("position % 3 = 1").collect()]
    assert not any(c in b for b in bodies for c in template.controls)
    order = {r.conv_id: r.ok for r in segments.groupBy("conv_id").agg({"in_order": "min"}).toDF("conv_id", "ok").collect()}
    assert order == {1: False, 2: False, None: True}
    assert conversation_digests(format_conversations(df.limit(0))).count() == 0


def test_main_text_of_unseen_pages():
    model = train_block_model(labelled_pages(150))
    right = total = 0
    for page in labelled_pages(80, seed=9):
        html = "".join(piece for piece, _ in page)
        main = {b.text for piece, kind in page if kind for b in leaf_blocks(piece)}
        blocks = leaf_blocks(html)
        labels = model.main_blocks(blocks)
        right += sum(label == (b.text in main) for b, label in zip(blocks, labels))
        total += len(blocks)
    assert right / total > 0.97


def test_page_text_is_decoded_and_joined(spark):
    page = (
        '<html><head><title>no</title></head><body><nav><a href="/">Home</a></nav><article><h1>A  &amp;\n B</h1>'
        "<p>First line of the story, which is long enough.<p>Second &lt;b&gt; one<script>x<p></script></article>"
        '<section class="comments"><p>I like this story a lot.</p></section><footer>&copy; us</foo'
    )
    df = spark.createDataFrame([(1, page), (2, None), (3, ""), (3, "")], "page_id long, html string")
    got = sorted((r.page_id, r.text, r.n_chars) for r in extract_main_text(df).collect())
    text = "A & B\n\nFirst line of the story, which is long enough.\n\nSecond <b> one"
    assert got == [(1, text, len(text)), (2, "", 0), (3, "", 0), (3, "", 0)]


def test_classifier_on_held_out_texts():
    pick = random.Random(3)

    def text(good):
        words = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(pick.randint(5, 80))]
        return (" ".join(words) + "." if good else pick.choice([" | ".join, "*** ".join, lambda w: " ".join(w).upper() + "!!"])(words)).encode()

    labels = np.array([pick.random() < 0.8 for _ in range(600)], int)
    rows = [text(x) for x in labels]
    model = fit([features(r) for r in rows[:400]], labels[:400])
    right = [(model.score(r) >= 0.5) == x for r, x in zip(rows[400:], labels[400:])]
    assert np.mean(right) > 0.97 and 0 <= model.score(b"") <= 1
    assert fit([], np.array([], int)).score(b"x") == 0.5
    assert fit([features(b"x")], np.array([1])).score(b"y") > 0.5


def test_vector_search_equals_brute_force(spark):
    pick = np.random.default_rng(5)
    vectors = {i: (pick.normal(size=20) * pick.choice([0.1, 1, 3])).tolist() for i in range(400)}
    vectors |= {i: vectors[7] for i in range(400, 440)}  # a common vector makes ties
    rows = [(i, v, "x") for i, v in vectors.items()]
    rows += [(500, None, "x"), (510, [math.nan] * 20, "x"), (520, [], "x"), (530, [None] * 20, "x"), (None, vectors[1], "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, norm string")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_inner_products(df, 5, 10, 64, 16).collect()}
    whole = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in vectors.items()}
    expected = {}
    for q in range(0, 440, 10):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(best)}
    assert got == expected
    assert top_inner_products(df.limit(0)).count() == 0


def test_vector_search_is_exact_for_large_components(spark):
    pick = np.random.default_rng(8)
    vectors = {i: (pick.normal(size=6) * 10 ** pick.uniform(-2, 5)).tolist() for i in range(60)}
    vectors[0] = [3_000_000.0, -1.5, 0.0, 2.25, 1e-9, -1e-9]
    vectors[60] = [200_000.0 + 1 / 1024, 0.0, 0.0, 0.0, 0.0, 0.0]
    vectors[61] = [200_000.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    whole = {i: [math.floor(x * 1024) for x in v] for i, v in vectors.items()}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    got = [tuple(r) for r in top_inner_products(df, 5, 10, 16, 4).orderBy("query_id", "rank").collect()]
    expected = []
    for q in range(0, 62, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in whole if i != q)[:5]
        expected += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scores)]
    assert got == expected


def test_vector_search_with_repeated_ids_short_vectors_and_few_rows(spark):
    rows = [(0, [1.0, 2.0]), (0, [1.0, -2.0]), (1, [3.0, 1.0]), (1, [3.0, 1.0]), (2, [9.0]), (3, [1.0, None]), (4, [-1.0, -1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in top_inner_products(df, 5, 2).orderBy("query_id", "rank").collect()]
    one = 1024 * 1024
    assert got == [(0, 1, 1, one), (0, 2, 4, one), (4, 1, 0, one), (4, 2, 1, -4 * one)]


def test_vector_search_ranks_few_pairs_of_alike_lengths_and_even_axes(monkeypatch):
    pick = np.random.default_rng(9)
    vectors = pick.normal(size=(3000, 64))
    vectors = np.floor(vectors / np.linalg.norm(vectors, axis=1)[:, None] * 1024).astype(int)
    ranked = []
    best = vector_search._best
    monkeypatch.setattr(vector_search, "_best", lambda scores, *more: ranked.append(len(scores)) or best(scores, *more))
    ids = np.arange(3000)
    row, found, score = vector_search.search_stripe(vectors[:50], ids[:50], np.full(50, -np.inf), vectors, ids, np.eye(64), 10)
    scores = vectors[:50] @ vectors.T
    scores[ids[:50], ids[:50]] = -(2**60)
    expected = {(q, i, scores[q, i]) for q in range(50) for i in np.lexsort((ids, -scores[q]))[:10]}
    assert set(zip(row, found, score)) == expected
    assert max(ranked) < 50 * 1024 / 10


def test_vector_search_orders_vectors_by_stored_lengths(spark, monkeypatch):
    plans = []
    place = vector_search.global_position

    def placed(df, order):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return place(df, order)

    monkeypatch.setattr(vector_search, "global_position", placed)
    df = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(4)], "vec_id long, embedding array<double>")
    assert top_inner_products(df, 1, 2).count() == 2
    # Sorting by range reads its input twice, so lengths must not be computed there.
    assert len(plans) == 1 and "norm" in plans[0] and "lambda" not in plans[0]


def test_vector_search_sends_each_vector_once_to_a_few_thousand_queries(spark):
    whole = np.random.default_rng(4).integers(-2000, 2000, size=(2500, 8))
    df = spark.createDataFrame([(i, (v / 1024).tolist()) for i, v in enumerate(whole)], "vec_id long, embedding array<double>")
    found = top_inner_products(df, 3, 1, stripe_rows=1500)
    blocks = re.findall(r"pmod\(xxhash64\(query_id#\d+L, 42\), (\d+)\)", found._jdf.queryExecution().optimizedPlan().toString())
    assert set(blocks) == {"1"}
    scores = whole @ whole.T
    np.fill_diagonal(scores, -(2**60))
    ids = np.arange(len(whole))
    expected = {(q, n + 1, i, scores[q, i]) for q in ids for n, i in enumerate(np.lexsort((ids, -scores[q]))[:3])}
    assert {tuple(r) for r in found.collect()} == expected
