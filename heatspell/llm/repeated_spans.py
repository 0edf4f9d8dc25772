"""Repeated passages: bytes covered by a string of fixed length that also occurs elsewhere.

Windows of ``length`` bytes are compared by merging suffix orders.  A suffix
is read as a row of blocks, and the merge refines the interleaving of all
suffixes pass by pass: each pass takes them in their present order and deals
each one's predecessor to the bucket of the block between the two.  After h
passes suffixes are in order by their first h blocks, and those that no pass
has parted share at least h blocks.  No suffix is ever compared with another.

Only windows that could be equal have to meet.  Equal windows have the same
least hash among their short substrings, so each run of windows with the same
least hash goes to the task of that hash.  Runs that are equal as a whole are
counted, and only runs that share a hash but differ are merged.  A passage that
very many texts share amid different text gives more runs than one task can
hold; their windows are counted by hash instead, in any number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatspell.llm.batches import slices
from heatspell.llm.ngram_sets import RollingHash, mix
from heatspell.llm.prefilter import PartnerFilter
from heatspell.llm.storage import stored
from heatspell.sources.tables import read_table

LENGTH = 400
#: Bytes of the short substrings whose least hash brings windows together.
_PROBE = 100
#: Blocks in a window; the passes of a merge.
_PASSES = 8
#: Bytes merged at once, if one hash alone doesn't have more.  A merge takes about a hundred times as much memory.
_MERGE_BYTES = 1 << 17
#: Bytes of runs with one least hash above which their windows are counted instead of merged.
_GROUP_BYTES = 1 << 21


#: Bits that hold a position beside a hash; no text may be longer than they can count.
_PLACE_BITS = 30


def window_runs(text: bytes, length: int) -> list[np.ndarray]:
    """Runs of windows with the same least hash, as columns.

    start, windows: the first window and their number; least: that hash;
    content: a hash of all bytes of the run; loops: whether the least hash
    occurs more than once in it, so that its own windows may repeat.
    """
    n = len(text) - length + 1
    if n < 1:
        return [np.empty(0, np.int64)] * 4 + [np.empty(0, bool)]
    rolling = RollingHash(text)
    probe = min(_PROBE, length)
    hashes, span = rolling.every(probe), 1
    least = hashes >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    wanted = length - probe + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[: len(least) - step], least[step:])
        span += step
    # The whole hash: what is left of it beside a position is too short to tell the runs of a large corpus apart.
    values = hashes[(least & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)].view(np.int64)
    starts = np.append(0, np.flatnonzero(values[1:] != values[:-1]) + 1)
    ends = np.append(starts[1:], n)
    content = rolling.between(starts, ends + length - 1).view(np.int64)
    return [starts, ends - starts, values[starts], content, least[starts] != least[ends - 1]]


def refine_interleaving(symbols: np.ndarray, has_block: np.ndarray, stride: int, passes: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order by their first ``passes`` blocks, and for each the number of its group of equals.

    ``symbols`` has a hash of the block that starts at each position of the
    joined strings, where ``has_block`` says that there is one; the suffix
    after it starts ``stride`` later.
    """
    n = len(symbols)
    bits = max(1, int(n).bit_length())
    high = symbols >> np.uint64(bits) << np.uint64(bits)
    ends = np.flatnonzero(~has_block)
    order, group = np.arange(n), np.zeros(n, np.int64)
    # Whether a block leads to the suffix at a position.
    led_to = np.zeros(n, bool)
    led_to[np.flatnonzero(has_block) + stride] = True
    for _ in range(passes):
        rank = np.flatnonzero(led_to[order])
        keys = np.sort(high[order[rank] - stride] | rank.astype(np.uint64))
        rank = (keys & np.uint64((1 << bits) - 1)).astype(np.int64)
        block, earlier = keys >> np.uint64(bits), group[rank]
        parted = np.append(True, (block[1:] != block[:-1]) | (earlier[1:] != earlier[:-1]))[: len(rank)]
        order = np.concatenate([ends, order[rank] - stride])
        group = np.concatenate([np.zeros(len(ends), np.int64), np.cumsum(parted)])
    return order, group


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, which of its windows of ``length`` bytes occur more than once in ``texts``."""
    passes = next(p for p in range(min(_PASSES, length), 0, -1) if length % p == 0)
    stride = length // passes
    # One more byte after each text, so that the suffix after a last block exists.
    joined = b"".join(t + b"\0" for t in texts)
    sizes = np.array([len(t) + 1 for t in texts])
    left = np.repeat(np.cumsum(sizes), sizes) - 1 - np.arange(len(joined))
    has_block = left >= stride
    symbols = np.zeros(len(joined), np.uint64)
    hashes = RollingHash(joined).every(stride)
    symbols[: len(hashes)] = hashes
    order, group = refine_interleaving(symbols, has_block, stride, passes)
    whole = left[order] >= length
    common = np.bincount(group[whole], minlength=1) > 1
    repeated = np.zeros(len(joined), bool)
    repeated[order[whole]] = common[group[whole]]
    return [r[: max(0, len(r) - length)] for r in np.split(repeated, np.cumsum(sizes)[:-1])]


def _spans(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last positions of the runs of true values."""
    edges = np.diff(np.concatenate([[0], marked.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """Rows (row, start, windows, least, content, loops) for every run of every text."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(parts):
            found = []
            for row, text in zip(part.column(0).to_pylist(), part.column(1)):
                columns = window_runs(text.as_py(), length)
                if len(columns[0]):
                    found.append((np.full(len(columns[0]), row, np.int64), *columns))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*found)],
                    names=["row", "start", "windows", "least", "content", "loops"],
                )

    columns = "row bigint, start bigint, windows bigint, least bigint, content bigint, loops boolean"
    return docs.select("row", "text").mapInArrow(batches, columns)


def _merged(parts: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Rows (least, content, first, last): repeated windows of each run, from rows (least, content, text) sorted by least."""

    def result(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        columns: list[list] = [[], [], [], []]
        for (least, content, _), marked in zip(rows, repeated_starts([t for *_, t in rows], length)):
            first, last = _spans(marked)
            for column, values in zip(columns, (np.full(len(first), least), np.full(len(first), content), first, last)):
                column.append(values)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([np.empty(0, np.int64), *c]).astype(np.int64)) for c in columns],
            names=["least", "content", "first", "last"],
        )

    rows: list[tuple[int, int, bytes]] = []
    size, current = 0, None
    for part in parts:
        for least, content, text in zip(*(part.column(i).to_pylist() for i in range(3))):
            if least != current and size > _MERGE_BYTES:
                yield result(rows)
                rows, size = [], 0
            current = least
            rows.append((least, content, text))
            size += len(text)
    if rows:
        yield result(rows)


def _counted(runs: DataFrame, length: int) -> DataFrame:
    """The same as ``_merged`` for runs in any order and number, found by counting the hashes of their windows."""

    def hashes(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(parts):
            for least, content, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(2)):
                found = RollingHash(text.as_py()).every(length).view(np.int64)
                columns = np.full(len(found), least), np.full(len(found), content), np.arange(len(found)), found
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["least", "content", "start", "window"])

    windows = runs.select("least", "content", "text").mapInArrow(
        hashes, "least bigint, content bigint, start bigint, window bigint"
    )
    repeated = stored(
        windows.groupBy("least", "window").agg(F.count("*").alias("copies")).where("copies > 1").select("least", "window"),
        "windows-of-large-groups",
    )
    # Neighbouring windows have the same distance to their rank.
    rank = F.row_number().over(Window.partitionBy("least", "content").orderBy("start"))
    return (
        windows.join(repeated, ["least", "window"])
        .select("least", "content", "start", (F.col("start") - rank).alias("distance"))
        .groupBy("least", "content", "distance")
        .agg(F.min("start").alias("first"), F.max("start").alias("last"))
        .drop("distance")
    )


def _shared_runs(runs: DataFrame) -> DataFrame:
    """The runs that may hold a repeated window: those with the least hash of another run, or with theirs more than once.

    Most runs are alone with their hash.  Only the hashes are sent to tell, not the runs.
    """
    shared = stored(
        runs.groupBy("least").agg(F.count("*").alias("runs"), F.max("loops").alias("loops")).where("runs > 1 or loops").select("least"),
        "shared-hashes",
    )
    return stored(runs.join(shared, "least", "left_semi"), "shared-runs")


def _open_runs(docs: DataFrame, contents: DataFrame, length: int) -> DataFrame:
    """Rows (least, content, large, text) for runs that share their least hash with other runs, or hold it twice.

    ``large`` tells the runs of hashes that have too many bytes for one task.
    """
    several = (
        contents.groupBy("least").agg(
            F.count("*").alias("kinds"), F.max("loops").alias("loops"), F.sum(F.col("place.windows") + length - 1).alias("size")
        )
        .where("kinds > 1 or loops").select("least", (F.col("size") > _GROUP_BYTES).alias("large"))
    )
    # One place to read each of them from.
    places = contents.join(several, "least").select("place.*", "least", "content", "large")
    wanted = stored(
        places.groupBy("row").agg(F.collect_list(F.struct("start", "windows", "least", "content", "large")).alias("runs")),
        "places-of-open-runs",
    )

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for text, runs in zip(part.column(0), part.column(1)):
                data, found = text.as_py(), runs.as_py()
                pieces = [data[r["start"] : r["start"] + r["windows"] + length - 1] for r in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([r["least"] for r in found], pa.int64()),
                        pa.array([r["content"] for r in found], pa.int64()),
                        pa.array([r["large"] for r in found], pa.bool_()),
                        pa.array(pieces, pa.binary()),
                    ],
                    names=["least", "content", "large", "text"],
                )

    # Rows with the same key have the same text; one of them is enough.
    texts = PartnerFilter(wanted, "row").rows(docs.select("row", "text"), True).dropDuplicates(["row"]).join(wanted, "row")
    return stored(
        texts.select("text", "runs").mapInArrow(cut, "least bigint, content bigint, large boolean, text binary"), "open-runs"
    )


def _open_spans(runs: DataFrame, length: int) -> DataFrame:
    """Rows (least, content, first, last): repeated windows of the runs that ``_open_runs`` gives."""
    merged = (
        runs.where("not large").select("least", "content", "text")
        .repartition("least").sortWithinPartitions("least", "content")
        .mapInArrow(lambda parts: _merged(parts, length), "least bigint, content bigint, first bigint, last bigint")
    )
    return merged.unionByName(_counted(runs.where("large"), length))


def remove_repeats(
    docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Removes every byte that a repeated string of ``length`` bytes covers.

    A string is repeated if it also starts anywhere else, in the same text or
    another; all of its occurrences go, and they may overlap.  Texts are
    UTF-8 bytes, and no string crosses from one text to the next.  Returns
    the id column, n_bytes, n_removed, n_spans (removed runs) and kept (the
    other bytes, joined).

    Null texts count as empty.  Repeated rows are repeats of each other.
    Null ids are kept; other columns are ignored; no rows give no rows.
    """
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    named = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"))
    named = named.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    runs = _shared_runs(stored(_runs(named, length), "window-runs"))
    contents = stored(
        runs.groupBy("least", "content").agg(
            F.count("*").alias("copies"), F.max("loops").alias("loops"), F.min(F.struct("row", "start", "windows")).alias("place")
        ),
        "distinct-runs",
    )
    copied = contents.where("copies > 1").select(
        "least", "content", F.lit(0).cast("bigint").alias("first"), (F.col("place.windows") - 1).alias("last")
    )
    spans = stored(copied.unionByName(_open_spans(_open_runs(named, contents, length), length)), "repeated-windows")
    removed = stored(
        runs.join(spans, ["least", "content"])
        .select("row", F.struct((F.col("start") + F.col("first")).alias("a"), (F.col("start") + F.col("last")).alias("b")).alias("span"))
        .distinct()
        .groupBy("row").agg(F.collect_list("span").alias("spans")),
        "removed-spans",
    )
    touched = PartnerFilter(removed, "row")

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(parts):
            counts, kept = [], []
            for text, spans in zip(part.column(1), part.column(2)):
                data = text.as_py()
                edges = np.zeros(len(data) + 1, np.int64)
                for span in spans.as_py() or []:
                    edges[span["a"]] += 1
                    edges[span["b"] + length] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                counts.append((len(data), int(gone.sum()), len(_spans(gone)[0])))
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
            columns = list(zip(*counts)) or [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.array(c, pa.int64()) for c in columns), pa.array(kept, pa.binary())],
                names=[id_column, "n_bytes", "n_removed", "n_spans", "kept"],
            )

    def cut_untouched(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return cut(touched.select(part, False) for part in parts)

    schema = T.StructType(
        [T.StructField(id_column, named.schema["doc_id"].dataType)]
        + [T.StructField(c, T.LongType()) for c in ["n_bytes", "n_removed", "n_spans"]]
        + [T.StructField("kept", T.BinaryType())]
    )
    unmarked = F.lit(None).cast(removed.schema["spans"].dataType).alias("spans")
    whole = touched.slotted(named.select("row", "doc_id", "text", unmarked)).select("doc_id", "text", "spans", "_slot")
    partly = touched.rows(named, True).join(removed, "row", "left").select("doc_id", "text", "spans")
    return whole.mapInArrow(cut_untouched, schema).unionByName(partly.mapInArrow(cut, schema))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document: counts, a digest and the text."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )
