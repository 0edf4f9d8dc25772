"""Best-fit packing of tokenized documents into sequences of a fixed capacity.

Only the number of pieces of each length matters for a packing plan, and
there are at most ``capacity`` lengths.  So the plan is made once from that
small histogram, whatever the size of the corpus, and every piece then looks
up its own place by its length and its rank among pieces of that length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatspell.llm.byte_pairs import encode, ranks_path
from heatspell.llm.storage import stored
from heatspell.sources.tables import read_table

CAPACITY = 2048
_TASK_BITS = 33


def exact_fill(gap: int, left: np.ndarray) -> list[int] | None:
    """One, two or three available lengths that sum to ``gap``, longest first; None if there are none.

    ``left[n]`` is the number of pieces of length n that are still to place.
    """
    if left[gap]:
        return [gap]
    have = left[: gap + 1] > 0
    lengths = np.flatnonzero(have)[::-1]
    pairs = lengths[have[gap - lengths]]
    for a in pairs:
        if a != gap - a or left[a] > 1:
            return [int(a), int(gap - a)]
    for a in lengths:
        rest = gap - a
        second = lengths[lengths <= min(a, rest)]
        for b in second[have[rest - second]]:
            found = [int(a), int(b), int(rest - b)]
            if all(left[n] >= k for n, k in Counter(found).items()):
                return found
    return None


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Contents of sequences (lengths) with the number of sequences of each kind.

    Each sequence opens with the longest piece left.  Its gap is filled
    exactly by up to three pieces where that is possible; otherwise the
    longest piece that fits goes in, and the smaller gap is tried again.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    plan = []
    longest = capacity
    while True:
        while longest and not left[longest]:
            longest -= 1
        if not longest:
            return plan
        kind, gap, free = [longest], capacity - longest, left.copy()
        free[longest] -= 1
        while gap:
            more = exact_fill(gap, free)
            if more is None:
                fits = np.flatnonzero(free[: gap + 1])
                if not len(fits):
                    break
                more = [int(fits[-1])]
            for length in more:
                free[length] -= 1
                gap -= length
            kind += more
        uses = Counter(kind)
        times = min(int(left[n]) // k for n, k in uses.items())
        for n, k in uses.items():
            left[n] -= k * times
        plan.append((kind, times))


def _places(plan: list[tuple[list[int], int]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: where runs of equally long pieces go."""
    ranks: Counter = Counter()
    rows, sequence = [], 0
    for kind, times in plan:
        offset = 0
        for length in kind:
            rows.append((length, ranks[length], sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _pieces(docs: DataFrame, capacity: int, end_id: int, ranks: str) -> DataFrame:
    """One row per piece; ``nth`` counts the earlier pieces of this length in the same task."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for part in parts:
            source, rows = [], []
            for row, text in enumerate(part.column(1)):
                ids = np.append(encode(ranks, text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                first = len(ids) % capacity or capacity
                starts = [0, *range(first, len(ids), capacity)]
                for k, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    source.append(row)
                    rows.append((k, start, end - start, zlib.crc32(ids[start:end].tobytes()), seen[end - start]))
                    seen[end - start] += 1
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(source, pa.int64())), *map(pa.array, columns, kinds)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "nth"],
            )

    schema = T.StructType(
        [docs.schema["doc_id"], T.StructField("piece", T.IntegerType())]
        + [T.StructField(c, T.LongType()) for c in ["start", "length", "ids_crc32", "nth"]]
    )
    return docs.mapInArrow(batches, schema)


def pack_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    end_id: int = 0,
    ranks: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Places every document's tokens, closed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Documents longer than a sequence are cut into full pieces, the first of
    which may be shorter.  Returns the id column, piece, start, length,
    ids_crc32 (of the unsigned little-endian ids), sequence_id and offset.
    Null and empty texts are one ``end_id``; repeated rows are packed as
    often as they occur; null ids are kept; other columns are ignored; no
    rows give no rows.
    """
    named = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    pieces = stored(
        _pieces(named, capacity, end_id, ranks_path(ranks)).withColumn(
            "task", F.shiftright(F.monotonically_increasing_id(), _TASK_BITS)
        ),
        "document-pieces",
    )
    per_task = pieces.groupBy("task", "length").agg(F.count("*").alias("count"))
    # At most one row per length, so the histogram is bounded by the capacity.
    counts = {r["length"]: r["count"] for r in per_task.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    places = _places(plan_packing(counts, capacity))

    def place(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Ranks within a length are below the number of pieces, so length and rank make one sorted key.
        most = max(counts.values(), default=0) + 1
        keys = places[:, 0] * most + places[:, 1]
        for part in parts:
            length, rank = part.column("length").to_numpy(), part.column("rank").to_numpy()
            row = places[np.searchsorted(keys, length * most + rank, side="right") - 1]
            kept = [part.column(c) for c in ["doc_id", "piece", "start", "length", "ids_crc32"]]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select(
        "task", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    )
    kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = T.StructType(
        [pieces.schema[c] for c in kept] + [T.StructField(c, T.LongType()) for c in ["sequence_id", "offset"]]
    )
    return (
        pieces.join(offsets, ["task", "length"])
        .select(*kept, (F.col("before") + F.col("nth")).alias("rank"))
        .mapInArrow(place, schema)
        .withColumnRenamed("doc_id", id_column)
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
