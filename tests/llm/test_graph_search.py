"""Approximate nearest neighbours against a comparison of all pairs."""

import numpy as np
import pytest

from heatspell.llm.graph_search import nearest_embeddings, nearest_neighbours
from tests.support import data_dir

SCHEMA = "vec_id long, embedding array<double>, rank int, id string"


def all_pairs(rows, k, every):
    """Exact answers: per query the best scores, and the ids with ties to the smaller."""
    ids = np.array(sorted(rows))
    matrix = np.array([rows[i] for i in ids], float)
    expected = {}
    for query in ids[ids % every == 0]:
        score = matrix @ np.array(rows[query], float)
        others = ids != query
        order = np.lexsort((ids[others], -score[others]))[:k]
        expected[int(query)] = list(zip(ids[others][order].tolist(), score[others][order].tolist()))
    return expected


def check(got, rows, k, every, least):
    expected, found = all_pairs(rows, k, every), {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
        assert r.score == pytest.approx(float(np.dot(rows[r.query_id], rows[r.vec_id])), abs=1e-9)
    assert {q: len(a) for q, a in found.items()} == {q: len(a) for q, a in expected.items() if a}
    for query, answers in found.items():
        assert query not in dict(answers)
        assert answers == sorted(answers, key=lambda a: (-a[1], a[0]))
    right = sum(len({i for i, _ in found.get(q, [])} & {i for i, _ in a}) for q, a in expected.items())
    assert right >= least * sum(map(len, expected.values()))


def test_clusters_copies_and_different_lengths(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    rows = {i: (centres[i % 40] + 0.3 * rng.normal(size=16)) * 10 ** rng.uniform(-1, 1) for i in range(5000)}
    # One vector held by very many rows.
    rows |= {i: rows[0] for i in range(5000, 6000)}
    odd = [(None, [1.0] * 16), (9001, None), (9020, [0.0] * 16), (9040, [1.0] * 15 + [None]),
           (9060, [float("nan")] * 16), (9080, [float("inf")] * 16), (9100, []), (9120, [1.0] * 15)]
    table = [(i, v.tolist(), 0, "clash") for i, v in rows.items()] + [(i, v, 0, "clash") for i, v in odd]
    got = nearest_neighbours(spark.createDataFrame(table, SCHEMA), k=20, every=20).collect()
    check(got, rows, 20, 20, 0.95)


def test_few_rows_return_all_candidates(spark):
    rows = {0: [1.0, 0.0], 20: [3_000_000.0, 1.0], 21: [1.0, 0.0], 40: [-1.0, 2.0]}
    table = [(i, v, 0, "") for i, v in rows.items()]
    check(nearest_neighbours(spark.createDataFrame(table, SCHEMA)).collect(), rows, 20, 20, 1.0)
    assert nearest_neighbours(spark.createDataFrame(table[:1], SCHEMA)).count() == 0
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_embeddings_are_found(spark, folder):
    table = spark.read.parquet(f"{data_dir(folder)}/embeddings.parquet").select("vec_id", "embedding").collect()
    rows = {r[0]: np.array(r[1], float) for r in table if r[0] is not None and r[1] and None not in r[1]}
    rows = {i: v for i, v in rows.items() if np.isfinite(v).all() and v.any()}
    check(nearest_embeddings(spark, data_dir(folder)).collect(), rows, 20, 20, 0.95)
