"""Text operators against plain implementations of what they promise.  All texts are made up."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from heatspell.llm import quality_rules, repeated_spans
from heatspell.llm.components import connected_components
from heatspell.llm.ngram_join import link_similar
from heatspell.llm.packing import pack_documents
from heatspell.llm.quality_rules import QualityRules, apply_quality_rules
from heatspell.llm.repeated_spans import remove_repeats, window_runs
from heatspell.llm.source_mixing import mix_documents, mix_sources, with_topics
from heatspell.llm.storage import stored
from heatspell.llm.token_counts import count_section_tokens, tokens_by_section

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: A column named like one that operators use inside must not disturb them.
DOCS = "doc_id long, text string, source string, row string, class string"


def _random_texts(seed, count, words=40):
    pick = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "naïve", " x", "*#", "I'll"]
    texts = [" ".join(pick.choices(vocabulary, k=pick.randint(0, words))) for _ in range(count)]
    for _ in range(count):
        parts = pick.choice(texts).split(" ")
        if pick.random() < 0.7 and len(parts) > 3:
            parts[pick.randrange(len(parts))] = "changed"
        texts.append(" ".join(parts) + pick.choice(["", "\n", " more"]))
    return texts


def _docs(spark, texts):
    rows = [(i, t, f"s{i % 2}" if i % 7 else None, "r", "c") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", " \n\t", "one", "one two three four five", "one two three four five", "x " * 3000]


@pytest.fixture(scope="module")
def texts():
    return ODD + _random_texts(1, 60)


@pytest.fixture(scope="module")
def docs(spark, texts):
    return _docs(spark, texts).repartition(3).cache()


def test_similar_documents_get_one_component(docs, texts):
    def shingles(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    root = list(range(len(sets)))
    for _ in root:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("length", [16, 13])
def test_repeated_bytes_are_removed(docs, texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    got = {r.doc_id: r for r in remove_repeats(docs, length).collect()}
    assert len(got) == len(data)
    for i, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - length + 1):
            if seen[d[k : k + length]] > 1:
                gone[k : k + length] = True
        spans = int(np.sum(np.diff(np.append(False, gone).astype(int)) == 1))
        kept = bytes(b for b, g in zip(d, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (
            len(d), int(gone.sum()), spans, kept,
        )


def test_a_passage_in_very_many_texts_is_not_left_to_one_task(spark):
    """Its runs have more bytes than a task may merge, and all of it still goes."""
    pick, passage = random.Random(3), " ".join(f"shared{i}" for i in range(60))
    texts = [f"{pick.randbytes(200).hex()} {passage} {pick.randbytes(200).hex()}" for _ in range(4000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    merged = []
    whole = repeated_spans._open_spans

    def noted(runs, length):
        sizes = runs.where("not large").groupBy("least").agg({"text": "count"})
        merged.extend(r[1] for r in sizes.collect())
        return whole(runs, length)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(repeated_spans, "_open_spans", noted)
        got = remove_repeats(docs).collect()
    assert max(merged, default=0) < 4000
    # The blanks around the passage, and hex digits that happen to be equal in two texts, are shared too.
    assert all(len(passage) + 2 <= r.n_removed < len(passage) + 20 and r.n_spans == 1 for r in got)
    assert len(got) == 4000


@pytest.mark.parametrize("length", [16, 13])
def test_counted_windows_equal_merged_ones(docs, length, monkeypatch):
    merged = sorted(remove_repeats(docs, length).collect())
    monkeypatch.setattr(repeated_spans, "_GROUP_BYTES", 0)
    assert sorted(remove_repeats(docs, length).collect()) == merged


def test_unrelated_runs_do_not_meet():
    """Random bytes share no passage, so no two runs of windows have the same least hash."""
    _, _, least, _, loops = window_runs(np.random.default_rng(5).bytes(8_000_000), 400)
    assert len(least) > 40_000
    assert len(np.unique(least)) == len(least)
    assert not loops.any()


def test_runs_alone_with_their_hash_are_left_out_early(spark):
    columns = "row long, start long, windows long, least long, content long, loops boolean"
    alone, looping, pair = (1, 0, 9, 5, 50, False), (1, 9, 9, 6, 60, True), [(1, 18, 9, 7, 70, False), (2, 0, 9, 7, 71, False)]
    runs = spark.createDataFrame([alone, looping, *pair], columns)
    kept = repeated_spans._shared_runs(runs).select(runs.columns)
    assert sorted(tuple(r) for r in kept.collect()) == sorted([looping, *pair])


def test_components_of_a_small_graph_take_few_tasks(spark):
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        # Two paths, of the even and of the odd numbers.
        found = connected_components(spark.range(100).selectExpr("id a", "id + 2 b"))
        assert found.rdd.getNumPartitions() < 64
        assert sorted(tuple(r) for r in found.collect()) == [(i, i % 2) for i in range(2, 102)]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_quality_statistics(docs, texts):
    got = {r.doc_id: r for r in apply_quality_rules(docs).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        expected = (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated),
        )
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_shared_lines_deplete_documents_but_copies_do_not(spark):
    notice = "this site uses cookies and other means to remember what you like to read " * 2
    own = [" ".join(f"own{i}x{k}" for k in range(30)) for i in range(6)]
    texts = [f"{notice}\n{' '.join(o.split()[:5])}" for o in own] + [own[0]] * 6
    got = {r.doc_id: r.kept for r in apply_quality_rules(
        spark.createDataFrame([(i, t, "host") for i, t in enumerate(texts)], "doc_id long, text string, source string"),
        QualityRules(max_documents=3),
    ).collect()}
    assert got == {i: i >= 6 for i in range(12)}


def _judged(spark, texts, **rules):
    rows = spark.createDataFrame([(i, t, "host") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    return {r.doc_id: r for r in apply_quality_rules(rows, QualityRules(**rules)).collect()}


def test_a_long_notice_counts_once_per_document(spark):
    """The notice is the longest line of each document and passes the rules by itself."""
    notice = " ".join(f"notice{k}" for k in range(40))
    got = _judged(spark, [f"{notice}\nonly{i} few{i} words{i}" for i in range(6)], max_documents=3)
    assert not any(r.base_failed for r in got.values())
    assert [(r.boilerplate_words, r.kept) for r in got.values()] == [(40, False)] * 6


def test_two_long_shared_lines_are_both_counted(spark):
    """Each document has a notice, a menu and few words of its own; one article in many copies keeps its lines."""
    notice, menu = (" ".join(f"{w}{k}" for k in range(n)) for w, n in (("notice", 40), ("menu", 30)))
    article = "\n".join(" ".join(f"line{i}x{k}" for k in range(12)) for i in range(5))
    got = _judged(spark, [f"{notice}\n{menu}\nonly{i} five{i} own{i} words{i} here{i}" for i in range(100)] + [article] * 50)
    assert [(got[i].boilerplate_words, got[i].kept) for i in range(100)] == [(70, False)] * 100
    assert [(got[i].boilerplate_words, got[i].kept) for i in range(100, 150)] == [(0, True)] * 50


def test_line_counts_equal_a_plain_count(spark):
    pick = random.Random(12)
    lines = [" ".join(pick.choices("ABcd", k=pick.randint(0, 3))) for _ in range(25)]
    rows = [(i, "\n".join(pick.choices(lines, k=pick.randint(0, 6))) or None, pick.choice(["h1", "h2", None])) for i in range(200)]
    rows += rows[:20]

    def normal(text):
        return [" ".join(line.split()).lower() for line in (text or "").split("\n")]

    holders = Counter((h, line) for h, t in {(h, t) for _, t, h in rows} for line in set(normal(t)) - {""})
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.boilerplate_words for r in apply_quality_rules(df, QualityRules(max_documents=12)).collect()}
    assert got == {i: sum(len(x.split()) for x in normal(t) if holders[h, x] > 12) for i, t, h in rows}
    assert any(got.values()) and not all(got.values())


def test_near_copies_count_once_if_asked(spark):
    article = [" ".join(f"line{i}x{k}" for k in range(12)) for i in range(9)]
    texts = ["\n".join([*article, f"reader {i}"]) for i in range(30)]
    rows = spark.createDataFrame([(i, t, "host") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    assert apply_quality_rules(rows).where("kept").count() == 0
    assert apply_quality_rules(rows, near_copies_count_once=True).where("kept").count() == 30


def test_own_text_has_no_boilerplate_lines(spark):
    own = [" ".join(f"own{i}x{k}" for k in range(30)) for i in range(6)]
    got = _judged(spark, [f"Home | News\n{o}\n\n home |  news\nend {o}" for o in own] + [own[0], None], max_documents=3)
    assert [got[i].own_text for i in range(8)] == [f"{o}\n\nend {o}" for o in own] + [own[0], None]


@pytest.mark.parametrize("sent, moved", [(1 << 19, 0), (1, 6), (0, 12)])
def test_only_texts_with_lines_too_many_to_send_are_moved(spark, monkeypatch, sent, moved):
    monkeypatch.setattr(quality_rules, "_SENT_LINES", sent)
    tables = []
    monkeypatch.setattr(quality_rules, "stored", lambda df, purpose: tables.append((purpose, stored(df, purpose))) or tables[-1][1])
    own = [" ".join(f"own{i}x{k}" for k in range(30)) for i in range(12)]
    # All texts share one line, and six of them another.
    got = _judged(spark, ["Home | News\n" + "Contact us\n" * (i < 6) + o for i, o in enumerate(own)], max_documents=3)
    assert [got[i].own_text for i in range(12)] == own
    # With room for one line, the one in most texts is sent.
    assert dict(tables)["documents-with-boilerplate"].count() == moved


def test_merges_hold_little_text_at_once(monkeypatch):
    merged, merge = [], repeated_spans.repeated_starts
    monkeypatch.setattr(repeated_spans, "repeated_starts", lambda texts, n: merged.append(sum(map(len, texts))) or merge(texts, n))
    pick = random.Random(5)
    # 60 pairs of 5,000 bytes each that share their first 1,000.
    pairs = [(start + b"a" + pick.randbytes(3999), start + b"b" + pick.randbytes(3999)) for start in (pick.randbytes(1000) for _ in range(60))]
    rows = [(i, k, text) for i, pair in enumerate(pairs) for k, text in enumerate(pair)]
    part = pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=["least", "content", "text"])
    found = [tuple(r.values()) for got in repeated_spans._merged(iter([part]), 400) for r in got.to_pylist()]
    assert found == [(i, k, 0, 600) for i in range(60) for k in range(2)]
    assert sum(merged) == 600_000 and max(merged) < 150_000


def test_packing_places_every_token_once(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_documents(docs, capacity=64).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [p.piece for p in pieces] == list(range(len(pieces)))
        assert sum(p.length for p in pieces) == len(ids) and all(p.length == 64 for p in pieces[1:])
        for p in pieces:
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    total = sum(r.length for r in rows)
    assert len(by_sequence) <= 1.05 * total / 64 + 1


def test_section_tokens_add_up(docs, texts):
    counts = Counter()
    for r in count_section_tokens(docs).collect():
        counts[r.doc_id] += r.n_tokens
    whole = {r.doc_id: r.n_tokens for r in count_section_tokens(docs, separator="\0").collect()}
    assert dict(counts) == whole and len(whole) == len(texts)


@pytest.mark.parametrize("rule, expected", [("start", [2, 1]), ("end", [1, 2]), ("most", [1, 2])])
def test_crossing_tokens_follow_the_rule(rule, expected):
    tokens, crossing = tokens_by_section(np.array([3, 4, 2]), np.array([0, 4]), rule)
    assert tokens.tolist() == expected and crossing.sum() == 1


def test_mixing_reaches_the_target_shares(spark):
    rows = [(i, "big" if i % 10 else "small", "en" if i % 3 else None, 10) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, tokens long")
    targets = {
        "source": spark.createDataFrame([("big", 0.5), ("small", 0.5)], "source string, share double"),
        "lang": spark.createDataFrame([("en", 0.8), (None, 0.2)], "lang string, share double"),
    }
    got = mix_sources(docs, ["source", "lang"], targets).toPandas()
    expected = got.assign(w=got.tokens * got.rate)
    total = expected.w.sum()
    assert abs(total / 60_000 - 1) < 0.001
    assert abs(expected.w[expected.source == "small"].sum() / total - 0.5) < 0.002
    assert abs(expected.w[expected.lang == "en"].sum() / total - 0.8) < 0.002
    assert len(got) == 6000 and abs(got.copies.sum() - got.rate.sum()) < 120
    assert set(got.copies - got.rate.astype(int)) == {0, 1}


def test_mixing_equals_plain_proportional_fitting(spark):
    pick = np.random.default_rng(5)
    source, topic = pick.choice(4, 3000, p=[0.7, 0.2, 0.09, 0.01]), pick.integers(0, 3, 3000)
    tokens = pick.integers(0, 50, 3000)
    rows = list(zip(range(3000), source.tolist(), topic.tolist(), tokens.tolist()))
    docs = spark.createDataFrame(rows, "doc_id long, source long, topic long, tokens long")
    got = mix_sources(docs, ["source", "topic"], power=0.5, size=0.4).toPandas().set_index("doc_id").sort_index()
    cells = np.zeros((4, 3))
    np.add.at(cells, (source, topic), tokens)
    weights = cells / cells.sum()
    for _ in range(200):
        for axis in (0, 1):
            target = np.sqrt(cells.sum(1 - axis))
            factor = target / target.sum() / weights.sum(1 - axis)
            weights *= factor[:, None] if axis == 0 else factor
    assert np.allclose(got.rate, (weights / cells * cells.sum() * 0.4)[source, topic], rtol=0.01)
    assert (got.copies[tokens == 0] == 0).all()


def test_a_rare_source_does_not_shrink_the_sample(spark):
    def kept(rare):
        rows = [(i, "rare" if i < rare else f"s{i % 3}", 10) for i in range(9000)]
        docs = spark.createDataFrame(rows, "doc_id long, source string, tokens long")
        return mix_sources(docs, ["source"]).where("copies > 0").count() / 9000

    assert abs(kept(1) - kept(900)) < 0.05 and kept(1) > 0.9


def test_topics_are_widespread_words_of_the_language(spark):
    texts = [("the same words everywhere " + ("River boats" if i % 8 == 0 else "music" if i % 8 == 1 else f"own{i}"), "en") for i in range(80)]
    texts += [("música para todos", None)] * 2 + [(None, "en"), ("", "xx")]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = [r.topic for r in with_topics(docs).orderBy("doc_id").collect()]
    assert got == [f"en: {({0: 'boats', 1: 'music'}).get(i % 8, 'other')}" for i in range(80)] + ["other"] * 2 + ["en: other", "xx: other"]


def test_documents_are_mixed_by_source_language_and_topic(spark):
    pick = random.Random(2)
    texts = [" ".join(pick.choices(["river", "music", "wheat", "stone", *(f"w{i}" for i in range(50))], k=30)) for _ in range(900)]
    rows = [(i, t, "en" if i % 5 else "fr", f"s{min(i % 7, 3)}") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, None, None, None)], "doc_id long, text string, lang string, source string")
    got = mix_documents(docs).toPandas()
    weight = (got.tokens * got.rate).groupby(got.lang).sum()
    tokens = got.tokens.groupby(got.lang).sum() ** 0.9
    assert np.allclose(weight / weight.sum(), tokens / tokens.sum(), rtol=0.01)
    assert abs(weight.sum() / got.tokens.sum() - 1) < 0.01


@pytest.mark.parametrize("blank", [" ", "\n"])
def test_two_million_blanks_in_a_row_are_encoded(spark, blank):
    text = f"before{blank * 2_000_000}after"
    docs = spark.createDataFrame([(1, text), (2, "short")], "doc_id long, text string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [0], np.uint32)
    pieces = sorted((r.start, r.length, r.ids_crc32) for r in pack_documents(docs).where("doc_id = 1").collect())
    assert pieces == [(s, n, zlib.crc32(ids[s : s + n].tobytes())) for s, n, _ in pieces]
    assert sum(n for _, n, _ in pieces) == len(ids)
    counted = count_section_tokens(docs, separator="\0").where("doc_id = 1").first()
    assert counted.n_tokens == len(ids) - 1


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.limit(0)
    for operator in (link_similar, remove_repeats, apply_quality_rules, pack_documents, count_section_tokens):
        assert operator(none).count() == 0
    assert mix_sources(none.selectExpr("doc_id", "source", "1 tokens"), ["source"]).count() == 0


def test_null_ids_are_kept(spark):
    rows = spark.createDataFrame([(None, "a b c d e f"), (None, None), (1, "a b c d e f")], "doc_id long, text string")
    rows = rows.selectExpr("*", "'h' source")
    for operator in (link_similar, remove_repeats, apply_quality_rules, pack_documents, count_section_tokens):
        assert sorted(r.doc_id or 0 for r in operator(rows).collect()) == [0, 0, 1]
