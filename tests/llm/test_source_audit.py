"""Word use of sources against counts made one word at a time."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from heatspell.llm.source_audit import document_source_divergence, sort_pointers, source_divergence, word_pointers
from tests.support import data_dir

WORD = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
SCHEMA = "doc_id long, text string, lang string, source string, n long, term string, rank int"


def expected_rows(documents, min_documents, top=50):
    counts, groups, found = defaultdict(Counter), set(), defaultdict(Counter)
    for text, lang, source in documents:
        text, lang, source = text or "", lang or "", source or ""
        groups.add((lang, source))
        words = ["".join(c.lower() if c.isascii() else c for c in w) for w in WORD.findall(text)]
        counts[lang, source].update(words)
        found[lang].update(set(words))
    rows = []
    for lang in {lang for lang, _ in groups}:
        kept = [t for t, n in found[lang].items() if n >= min_documents]
        sources = sorted(s for x, s in groups if x == lang)
        overall = sum((counts[lang, s] for s in sources), Counter())

        def shares(count):
            below = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // below for t in kept}

        of = {s: shares(counts[lang, s]) for s in sources}
        base = shares(overall)
        for s in sources:
            pairs = [(-sum(abs(of[s][t] - of[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(base[t] - of[s][t], t.encode()) for t in kept if counts[lang, s][t] and of[s][t] > base[t]]
            rows += [(lang, s, "pair", o, -v, i + 1) for i, (v, o) in enumerate(sorted(pairs))]
            rows += [(lang, s, "term", t.decode(), -v, i + 1) for i, (v, t) in enumerate(sorted(terms)[:top])]
    return sorted(rows)


def test_pointers_are_sorted_by_group_and_word():
    rng = random.Random(1)
    words = ["a", "ab", "abcdefgh", "abcdefghi", "abcdefghj", "abcdefgh" * 3, "é", "日本語日本語", "zz", "xabcdefg", "xabcdefgh"]
    documents = [" ".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(40)]
    encoded = [d.encode() for d in documents]
    offsets = np.cumsum([0, *map(len, encoded)])
    data = np.frombuffer(b"".join(encoded), np.uint8)
    starts, lengths, document = word_pointers(data, offsets)
    found = [bytes(data[s : s + n]).decode() for s, n in zip(starts, lengths)]
    assert found == [w for d in documents for w in d.split()]
    order, begins = sort_pointers(data, starts, lengths, document % 3)
    keyed = [(document[i] % 3, found[i].encode(), i) for i in order]
    assert keyed == sorted(keyed)
    assert list(begins) == [i for i in range(len(keyed)) if i == 0 or keyed[i][:2] != keyed[i - 1][:2]]


def test_odd_rows_equal_a_plain_count(spark):
    rng = random.Random(2)
    words = ["The", "the", "Éa", "éa", "l'eau", "x1y", "日本", "a-b", "word", "other", "\x00nul", "longer" * 9]
    documents = [
        (" ".join(rng.choices(words, k=rng.choice([0, 1, 5, 60]))), rng.choice(["en", "fr", None]), rng.choice(["s1", "s2", "", None]))
        for _ in range(120)
    ] + [(None, "en", "empty"), ("", "xx", "one"), ("rare", "xx", "two"), ("word " * 50_000, "en", "s1")] + [("copy of words", "en", "s2")] * 9
    rows = [(i, t, lang, s, 1, "clash", 0) for i, (t, lang, s) in enumerate(documents)]
    for least in (1, 8):
        got = source_divergence(spark.createDataFrame(rows, SCHEMA), min_documents=least, top=3)
        assert sorted(map(tuple, got.collect())) == expected_rows(documents, least, 3)


def test_no_documents_give_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_equal_a_plain_count(spark, folder):
    documents = spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("text", "lang", "source").collect()
    got = document_source_divergence(spark, data_dir(folder))
    assert sorted(map(tuple, got.collect())) == expected_rows(documents, 30)
