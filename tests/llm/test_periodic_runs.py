"""Periodic runs against a search of every period."""

import hashlib
import random

import numpy as np

from heatspell.llm.periodic_runs import collapse_periodic_runs, find_runs, periodic_run_digests


def all_runs(words, least=2):
    """Every run, by trying every period; a stretch counts with its smallest one."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j - i >= period:
                found.setdefault((i, j + period), period)
            i = max(i + 1, j)
    return sorted((s, e - s, p) for (s, e), p in found.items() if e - s >= least)


def made_up_sequences(rng):
    """Random words, repeated blocks, Fibonacci words and neighbouring regions with one small period."""
    for _ in range(250):
        n, letters = rng.randint(0, 200), rng.choice([1, 2, 3, 5])
        yield [rng.randrange(letters) for _ in range(n)]
        blocks = []
        while len(blocks) < n:
            blocks += [rng.randrange(letters) for _ in range(rng.randint(1, 6))] * rng.randint(1, 25)
            if rng.random() < 0.3:
                blocks *= 2
        yield blocks[:400]
        small = [rng.randrange(letters) for _ in range(rng.randint(1, 4))] * 60
        yield (small[: rng.randint(20, 60)] + [7] * rng.randint(0, 1) + small[rng.randint(0, 3) :][: rng.randint(20, 60)]) * 2
    shorter, longer = [0], [0, 1]
    while len(longer) < 400:
        shorter, longer = longer, longer + shorter
        yield longer


def test_runs_equal_a_search_of_every_period():
    for words in made_up_sequences(random.Random(4)):
        found = find_runs(np.array(words, np.int64))
        assert sorted(zip(*(column.tolist() for column in found))) == all_runs(words), words


def _expected(text):
    words = (text or "").encode().split()
    runs = all_runs(words, 12)
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    kept = b" ".join(w for i, w in enumerate(words) if i not in dropped)
    longest = min(((-n, s, p) for s, n, p in runs), default=None)
    told = (None,) * 4 if longest is None else (longest[1], -longest[0], longest[2], 1000 * -longest[0] // longest[2])
    lines = "".join(f"{s},{n},{p}\n" for s, n, p in sorted(runs, key=lambda r: (r[0], r[2])))
    return (len(runs), *told, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())


def test_digests_of_odd_texts(spark):
    rng = random.Random(6)
    texts = [None, "", " \n ", "one", "a b " * 6, "a b " * 5, "again " * 500, "x\ty\x0bz w\x1c q r " * 9]
    for _ in range(150):
        start = [rng.choice("abcdefgh") for _ in range(rng.randint(0, 40))]
        block = [rng.choice(["é", "b", "日", "D"]) for _ in range(rng.randint(1, 30))]
        texts.append(rng.choice([" ", "\n\n", "\t "]).join(start + block * rng.randint(1, 4) + start))
    texts += texts[-3:]
    rows = [(i, t, 1, "clash") for i, t in enumerate(texts)] + [(None, "no id", 2, "clash")]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs int, period string")
    got = {r[0]: tuple(r)[1:] for r in periodic_run_digests(df).collect()}
    assert got == {i: _expected(t) for i, t, *_ in rows}
    assert periodic_run_digests(df.limit(0)).count() == 0


def test_other_columns_are_kept(spark):
    df = spark.createDataFrame([(7, "la " * 12 + "end", [1, 2])], "doc_id int, text string, `odd name` array<int>")
    row = collapse_periodic_runs(df).first()
    assert tuple(row) == (7, "la end", [1, 2], [(0, 12, 1)])


def test_very_long_text_with_a_long_period(spark):
    rng = random.Random(9)
    block = [str(rng.randrange(10**9)) for _ in range(70_000)]
    df = spark.createDataFrame([(1, " ".join(block * 2 + block[:10]))], "doc_id long, text string")
    row = periodic_run_digests(df).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (1, 0, 140_010, 70_000, 2000)
    assert row.collapsed_sha256 == hashlib.sha256(" ".join(block).encode()).hexdigest()
