"""Quality rules: per-document text statistics and cross-document line frequency.

Lines that many different documents of one host share (menus, notices,
licence lines) are boilerplate.  They are removed, and a document that keeps
too few words of its own is rejected.

Copies of one document must not make its own lines look like boilerplate, so
equal texts count as one document; near copies do too, if the caller asks for
it, which costs a similarity join.

The boilerplate lines that most documents share are few, and every task gets
their hashes, so texts are cleaned where they are read.  Only a text with one of
the others, if there are too many lines to send, is moved to meet its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatspell.llm.batches import slices
from heatspell.llm.ngram_join import link_similar
from heatspell.llm.prefilter import PartnerFilter
from heatspell.llm.storage import stored
from heatspell.sources.tables import read_table

_SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\r\x0b\x0c"
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Boilerplate lines whose hashes every task gets: 4 MB at most.
_SENT_LINES = 1 << 19


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules.

    min_words: a document with fewer words fails.
    max_repeat_percent: so much of a text, in words, may lie in repeated windows.
    window: words in a repeated window.
    max_documents: a line found in more documents of its host is boilerplate.
    min_own_percent: a document keeps at least this share of its words after
        boilerplate lines are removed, or it is rejected as depleted.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    window: int = 8
    max_documents: int = 20
    min_own_percent: int = 30


def repeated_words(words: list[bytes], width: int) -> int:
    """Words inside some ``width``-word window that occurs at least twice in ``words``."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + width - max(start, end)
            end = start + width
    return covered


def _hash(data: bytes, host: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(data, host % (1 << 64)) - (1 << 63)


def _normal(line: bytes) -> bytes:
    """What lines that count as the same have in common; empty for a blank one."""
    return b" ".join(line.split()).lower()


def distinct_lines(text: bytes, host: int) -> list[int]:
    """Hash of each distinct line that isn't blank; equal lines of two hosts differ."""
    return [_hash(line, host) for line in {_normal(line) for line in text.split(b"\n")} - {b""}]


def lines_among(texts: list[list[int]], known: np.ndarray) -> list[set[int]]:
    """For each text, given as hashes of its lines, those that the sorted ``known`` has."""
    if not len(known):
        return [set() for _ in texts]
    lines = np.array([line for text in texts for line in text], np.int64)
    found = known[np.minimum(np.searchsorted(known, lines), len(known) - 1)] == lines
    ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
    return [set(part[hit].tolist()) for part, hit in zip(np.split(lines, ends[:-1]), np.split(found, ends[:-1]))]


def text_statistics(text: bytes, width: int) -> list[int]:
    """Counts in the order of ``_COUNTS``."""
    words = text.split()
    space = sum(text.count(c) for c in (_SPACE[i : i + 1] for i in range(len(_SPACE))))
    continuation = len(text) - len(text.translate(None, bytes(range(0x80, 0xC0))))
    symbols = len(text) - len(text.translate(None, _SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip(_SPACE)]
    repeats = len(lines) - len(set(lines))
    return [len(words), len(text) - continuation - space, symbols, repeats, repeated_words(words, width)]


def without_lines(text: bytes, host: int, unwanted: set[int]) -> tuple[bytes, int]:
    """The text without the lines that have these hashes at its host, and the number of words in them."""
    kept, words = [], 0
    for line in text.split(b"\n"):
        if _hash(_normal(line), host) in unwanted:
            words += len(line.split())
        else:
            kept.append(line)
    return b"\n".join(kept), words


def _most_shared(lines: DataFrame, limit: int) -> tuple[np.ndarray, DataFrame]:
    """Sorted hashes of the lines in most documents, ``limit`` of them at most, and the rows of all other lines."""
    level = F.floor(F.log2("documents"))
    least, size = 0, 0
    for row in sorted(lines.groupBy(level.alias("level")).count().collect(), reverse=True):
        size += row["count"]
        if size > limit:
            least = row["level"] + 1
            break
    sent = lines.where(level >= least).select("line").toArrow()["line"].to_numpy()
    return np.sort(sent), lines.where(level < least)


def _boilerplate(docs: DataFrame, max_documents: int, near_copies_count_once: bool) -> tuple[np.ndarray, DataFrame]:
    """Sorted hashes of the most shared boilerplate lines, and rows (row, lines) with the others of each row that has any."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(parts):
            columns = [[], [], []]
            for row, host, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(2)):
                data = text.as_py() or b""
                found = distinct_lines(data, host)
                for column, values in zip(columns, ([row], [_hash(data)], found)):
                    column.extend(values if values is found else values * len(found))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["row", "document", "line"])

    lines = stored(
        docs.select("row", "host", "text").mapInArrow(batches, "row bigint, document bigint, line bigint"), "document-lines"
    )
    counted = lines
    if near_copies_count_once:
        linked = link_similar(docs, id_column="row").where("component_id != row")
        families = stored(linked.select("row", F.col("component_id").alias("family")).distinct(), "copy-families")
        counted = lines.join(families, "row", "left").withColumn("document", F.coalesce("family", "row"))
    # One row per line and document first: copies collapse before the line is counted.
    shared = (
        counted.groupBy("line", "document")
        .agg(F.lit(1).alias("one"))
        .groupBy("line")
        .agg(F.count("one").alias("documents"))
        .where(F.col("documents") > max_documents)
    )
    sent, others = _most_shared(stored(shared, "boilerplate-lines"), _SENT_LINES)
    return sent, stored(
        lines.join(others.select("line"), "line").groupBy("row").agg(F.collect_set("line").alias("lines")),
        "documents-with-boilerplate",
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    near_copies_count_once: bool = False,
) -> DataFrame:
    """Verdict on every row of ``docs``, and its text without boilerplate lines.

    Returns the id column, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, boilerplate_words, kept and own_text.  The
    counts are those of the whole text.  Other columns of ``docs`` are
    ignored.  Null and empty texts have no words and fail;
    rows with a null host form a host of their own; repeated rows and ids
    each get their own verdict; no rows give no rows.  With
    ``near_copies_count_once`` a group of near copies counts as one document
    in the frequency of its lines.
    """
    named = docs.select(
        F.col(id_column).alias("doc_id"), F.col(host_column).alias("host"), F.col(text_column).cast("binary").alias("text")
    )
    # Rows with the same key have the same lines, and so the same boilerplate.
    named = named.select(F.xxhash64("doc_id", "host", "text").alias("row"), "doc_id", F.xxhash64("host").alias("host"), "text")
    sent, boilerplate = _boilerplate(named, rules.max_documents, near_copies_count_once)
    touched = PartnerFilter(boilerplate, "row")

    def judge(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(parts):
            counts, removed, own = [], [], []
            hosts, texts = part.column(1).to_pylist(), part.column(2)
            found = [distinct_lines(text.as_py() or b"", host) for text, host in zip(texts, hosts)] if len(sent) else [[]] * len(part)
            for host, text, lines, unwanted in zip(hosts, texts, part.column(3), lines_among(found, sent)):
                data = text.as_py()
                unwanted.update(lines.as_py() or [])
                counts.append(text_statistics(data or b"", rules.window))
                data, words = without_lines(data, host, unwanted) if unwanted else (data, 0)
                removed.append(words)
                own.append(data)
            columns = list(zip(*counts)) or [[]] * len(_COUNTS)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.array(c, pa.int64()) for c in [*columns, removed]), pa.array(own, pa.binary())],
                names=["doc_id", *_COUNTS, "boilerplate_words", "own_text"],
            )

    def judge_untouched(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return judge(touched.select(part, False) for part in parts)

    schema = T.StructType(
        [named.schema["doc_id"]]
        + [T.StructField(c, T.LongType()) for c in [*_COUNTS, "boilerplate_words"]]
        + [T.StructField("own_text", T.BinaryType())]
    )
    unmarked = F.lit(None).cast(boilerplate.schema["lines"].dataType).alias("lines")
    whole = touched.slotted(named.select("*", unmarked)).select("doc_id", "host", "text", "lines", "_slot")
    partly = touched.rows(named, True).join(boilerplate, "row", "left")
    judged = whole.mapInArrow(judge_untouched, schema).unionByName(
        partly.select("doc_id", "host", "text", "lines").mapInArrow(judge, schema)
    )
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    own = F.col("n_words") - F.col("boilerplate_words")
    return judged.select(
        F.col("doc_id").alias(id_column),
        *_COUNTS,
        failed.alias("base_failed"),
        "boilerplate_words",
        (~failed & (100 * own >= rules.min_own_percent * F.col("n_words"))).alias("kept"),
        F.col("own_text").cast("string").alias("own_text"),
    )


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document, and a digest of its own text."""
    found = apply_quality_rules(read_table(spark, tables_dir, "documents"))
    return found.withColumn("own_sha256", F.sha2(F.col("own_text").cast("binary"), 256)).drop("own_text")
