"""Stages of the corpus pipeline on small tables.  All texts are made up."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from heatspell.llm.storage import stored

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _words(seed, count):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(3, 8))) for _ in range(count))


def _after(spark, rows, stages):
    docs = spark.createDataFrame([(i, t, "en", "host", len(t)) for i, t in rows], DOCS).repartition(3)
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    try:
        for name, stage in corpus_pipeline.STAGES[:stages]:
            docs = stored(stage(spark, docs, ""), name.replace(" ", "-"))
        return docs.collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", before)


def test_rows_with_repeated_or_missing_ids_are_kept_once(spark):
    """Through near copies and repeated passages: neither all copies nor none."""
    same_id, no_id, mixed = (_words(i, 120) for i in range(3))
    rows = [(1, same_id)] * 3 + [(None, no_id)] * 3 + [(None, mixed), (7, mixed), (8, mixed)]
    rows += [(None, "too short"), (1, "too short")]
    got = _after(spark, rows, 3)
    assert sorted((r.doc_id or 0, r.text) for r in got) == sorted([(1, same_id), (0, no_id), (7, mixed)])


def test_boilerplate_lines_do_not_reach_later_stages(spark):
    own = [_words(100 + i, 60) for i in range(25)]
    got = _after(spark, [(i, f"Home News Contact\n{o}") for i, o in enumerate(own)], 3)
    assert sorted((r.doc_id, r.text, r.n_chars) for r in got) == [(i, o, len(o)) for i, o in enumerate(own)]


@pytest.mark.parametrize("seed", range(3))
def test_repeated_passages_of_51_words_go(spark, seed):
    passage, own = _words(200 + seed, 51), [_words(300 + 10 * seed + i, 150) for i in range(2)]
    assert len(passage) < 400
    got = _after(spark, [(i, f"{o} {passage}") for i, o in enumerate(own)], 3)
    assert sorted(r.text.rstrip() for r in got) == sorted(own)


def test_all_stages_pack_what_was_drawn(spark):
    """Every drawn copy of a document has its own place, and sources are evened out."""
    rows = [(i, _words(1000 + i, 40 + i % 50)) for i in range(150)]
    drawn, packed = Counter(r.doc_id for r in _after(spark, rows, 4)), _after(spark, rows, 5)
    assert len(drawn) > 100 and set(drawn) <= set(range(150))
    assert Counter(r.doc_id for r in packed if r.piece == 0) == drawn
    places = sorted((r.sequence_id, r.offset, r.length) for r in packed)
    for (sequence, offset, length), (following, start, _) in zip(places, places[1:]):
        assert start == (offset + length if following == sequence else 0)


def test_run_on_an_empty_table(spark, scratch):
    spark.createDataFrame([], DOCS).write.parquet(f"{scratch}/documents.parquet")
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    try:
        assert corpus_pipeline.run(spark, scratch).count() == 0
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", before)


def test_near_copies_keep_one_document_with_its_lines(spark):
    article = [_words(2000 + i, 12) for i in range(9)]
    got = _after(spark, [(i, "\n".join([*article, f"reader {i}"])) for i in range(30)], 2)
    assert [(r.doc_id, r.text) for r in got] == [(0, "\n".join([*article, "reader 0"]))]
