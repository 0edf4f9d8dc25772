"""How the sources of a language differ in the words they use.

Words are counted by sorting pointers to their first bytes: each task takes a
slice of texts as one byte buffer, points at every word start, and sorts the
pointers with a multikey quicksort that compares eight bytes at a time and
goes on only with pointers that are still equal.  Equal runs then give the
occurrences and documents of each word, so only distinct words per slice and
source leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatspell.llm.batches import text_slices
from heatspell.llm.storage import stored
from heatspell.sources.tables import read_table

PARTS_PER_BILLION = 1_000_000_000
SMOOTHING = 5
_SLICE_BYTES = 8 << 20

_BYTE = np.arange(256)
_UPPER = (_BYTE >= ord("A")) & (_BYTE <= ord("Z"))
#: Bytes of words: letters, and everything beyond ASCII.
_IN_WORD = _UPPER | ((_BYTE >= ord("a")) & (_BYTE <= ord("z"))) | (_BYTE >= 0x80)
_LOWER = np.where(_UPPER, _BYTE + 32, _BYTE).astype(np.uint8)
#: Keeps the first 0 to 8 bytes of a big-endian word.
_FIRST = np.array([0] + [(2**64 - 1) ^ (2 ** (64 - 8 * n) - 1) for n in range(1, 9)], np.uint64)


def word_pointers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and document of every word; documents lie between ``offsets`` in ``data``."""
    inside = _IN_WORD[data]
    before, after = np.r_[False, inside[:-1]], np.r_[inside[1:], False]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    lengths = np.flatnonzero(inside & ~after) + 1 - starts
    return starts, lengths, np.searchsorted(offsets, starts, "right") - 1


def sort_pointers(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Order of the pointers by group and word, and where each run of equal words begins.

    Pointers to equal words keep their order.
    """
    eight = np.lib.stride_tricks.sliding_window_view(np.r_[data, np.zeros(8, np.uint8)], 8)

    def key(pointers: np.ndarray, depth: int) -> np.ndarray:
        left = np.clip(lengths[pointers] - depth, 0, 8)
        at = np.minimum(starts[pointers] + depth, len(data))
        return eight[at].view(">u8").ravel().astype(np.uint64) & _FIRST[left]

    order = np.arange(len(starts))
    begins = np.zeros(len(starts), bool)
    begins[:1] = True
    # Places in the order whose pointers are not told apart yet, and the run each belongs to.
    places, runs, depth = order.copy(), groups, 0
    while len(places):
        pointers = order[places]
        keys = key(pointers, depth)
        sorted_places = np.lexsort((keys, runs))
        pointers, keys, runs = pointers[sorted_places], keys[sorted_places], runs[sorted_places]
        order[places] = pointers
        new = np.r_[True, (keys[1:] != keys[:-1]) | (runs[1:] != runs[:-1])]
        begins[places[new]] = True
        depth += 8
        runs = np.cumsum(new) - 1
        # Runs of several pointers, at least one of whose words goes on.
        open_runs = (np.bincount(runs) > 1) & (np.maximum.reduceat(lengths[pointers], np.flatnonzero(new)) > depth)
        still = open_runs[runs]
        places, runs = places[still], runs[still]
    return order, np.flatnonzero(begins)


def _gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The words at the given places as Arrow strings."""
    ends = np.cumsum(lengths)
    source = np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
    offsets = np.r_[0, ends].astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[source]))


def _count_words(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice, language and source: each word's occurrences and documents, and one row without a word."""
    for texts in text_slices(parts, _SLICE_BYTES):
        column = texts["text"]
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset :][: len(column) + 1].astype(np.int64)
        held = column.buffers()[2]
        raw = np.frombuffer(held, np.uint8)[offsets[0] : offsets[-1]] if held else np.empty(0, np.uint8)
        data, offsets = _LOWER[raw], offsets - offsets[0]
        langs, sources = texts["lang"].dictionary_encode(), texts["source"].dictionary_encode()
        pairs, group_of = np.unique(
            langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy(),
            return_inverse=True,
        )
        starts, lengths, document = word_pointers(data, offsets)
        order, begins = sort_pointers(data, starts, lengths, group_of[document])
        sizes = np.diff(np.r_[begins, len(order)])
        first = order[begins]
        documents = np.empty(0, np.int64)
        if len(order):
            sorted_documents = document[order]
            new = np.r_[True, sorted_documents[1:] != sorted_documents[:-1]]
            new[begins] = True
            documents = np.add.reduceat(new, begins, dtype=np.int64)
        words = _gather(data, starts[first], lengths[first])
        group = pairs[np.r_[group_of[document[first]], np.arange(len(pairs))]]
        nothing = np.zeros(len(pairs), np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                langs.dictionary.take(pa.array(group // len(sources.dictionary))),
                sources.dictionary.take(pa.array(group % len(sources.dictionary))),
                pa.concat_arrays([words, pa.nulls(len(pairs), pa.string())]),
                pa.array(np.r_[sizes, nothing].astype(np.int64)),
                pa.array(np.r_[documents, nothing]),
            ],
            names=["lang", "source", "term", "n", "documents"],
        )


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a word in parts per billion, in whole numbers.

    Decimals hold the product, which would not fit into a long for counts beyond nine billion.
    """
    def wide(x: Column) -> Column:
        return x.cast("decimal(20,0)")

    above = (wide(count) + SMOOTHING).cast("decimal(21,0)") * F.lit(PARTS_PER_BILLION).cast("decimal(10,0)")
    below = (wide(total) + wide(terms) * SMOOTHING).cast("decimal(22,0)")
    return F.call_function("div", above, below) + 1


def source_divergence(documents: DataFrame, min_documents: int = 30, top: int = 50) -> DataFrame:
    """Per language and source: how far each other source is, and the words it uses most beyond the language.

    Words are runs of letters and characters beyond ASCII, with A to Z in
    lower case; each language keeps those found in ``min_documents`` of its
    documents.  A word's share in a source or language is smoothed and in
    parts per billion.  Rows of part ``pair`` give the summed differences of
    all shares to each other source; rows of part ``term`` the ``top`` words
    whose share exceeds the language's the most.  ``rank`` runs from 1, by
    falling value, then by item.

    Missing texts, languages and sources count as empty ones.  A language
    without kept words still gets its pairs, with value 0; no documents give
    no rows.  Other columns are ignored.
    """
    texts = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = stored(
        texts.mapInArrow(_count_words, "lang string, source string, term string, n bigint, documents bigint")
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")),
        "word-counts",
    )
    # One row per kept word: its count in each source that uses it.
    kept = stored(
        counts.where("term IS NOT NULL").groupBy("lang", "term")
        .agg(
            F.sum("documents").alias("documents"), F.sum("n").alias("n"),
            F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by_source"),
        )
        .where(F.col("documents") >= min_documents),
        "kept-words",
    )
    totals = kept.select("lang", F.explode("by_source").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = (
        counts.where("term IS NULL").select("lang", "source").join(totals, ["lang", "source"], "left")
        .groupBy("lang")
        .agg(F.array_sort(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total")))).alias("sources"))
    )
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("total"))
    # One value with every language and its sources: the result has a row for each pair of these, so it stays small.
    # Words are looked up in it where they are, and a large language is not left to one task.
    known = sources.join(languages, "lang").agg(
        F.map_from_entries(F.collect_list(F.struct("lang", F.struct("terms", "total", "sources"))))
    )
    shares = (
        kept.withColumn("language", F.element_at(known.scalar(), F.col("lang")))
        .withColumn("overall", _share(F.col("n"), F.col("language.total"), F.col("language.terms")))
        .withColumn(
            "shares",
            F.transform("language.sources", lambda s: F.struct(
                s["source"].alias("source"),
                F.coalesce(F.element_at("by_source", s["source"]), F.lit(0)).alias("n"),
                _share(
                    F.coalesce(F.element_at("by_source", s["source"]), F.lit(0)), s["total"], F.col("language.terms")
                ).alias("share"),
            )),
        )
        .select("lang", "term", "overall", "shares")
    )
    differences = (
        shares.select("lang", "shares", F.explode("shares").alias("one"))
        .select("lang", "one", F.explode("shares").alias("other"))
        .where("one.source < other.source")
        .groupBy("lang", F.col("one.source").alias("source"), F.col("other.source").alias("item"))
        .agg(F.sum(F.abs(F.col("one.share") - F.col("other.share"))).alias("value"))
    )
    both = differences.unionByName(
        differences.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    )
    every_pair = (
        sources.select("lang", "sources", F.explode("sources.source").alias("source"))
        .select("lang", "source", F.explode("sources.source").alias("item")).where("source != item")
    )
    pairs = every_pair.join(both, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")
    )
    terms = (
        shares.select("lang", "term", "overall", F.explode("shares").alias("s"))
        .where((F.col("s.n") > 0) & (F.col("s.share") > F.col("overall")))
        .select(
            "lang", F.col("s.source").alias("source"), F.lit("term").alias("part"),
            F.col("term").alias("item"), (F.col("s.share") - F.col("overall")).alias("value"),
        )
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked_terms = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(ranked_terms)


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word use of every language and source of the documents compared."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
