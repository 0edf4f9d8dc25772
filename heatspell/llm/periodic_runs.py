"""Periodic runs of words: stretches that repeat themselves at a fixed distance.

A run of period p is a longest stretch in which every word equals the one p
words on, at least two periods long.  Runs are found in three ways:

* Periods of up to ten words are compared directly.
* For longer ones, string synchronising sets choose positions by the least
  hash among the windows around them, at scales that double.  The choice
  depends on nearby words only, so a run's positions recur one period later
  with equal context: pairs of such positions propose the period.
* Highly periodic regions have no such positions.  A run whose period itself
  consists of a smaller repetition joins two such regions, already found at
  a smaller scale, and their distance in phase proposes its period.

Each proposal is then extended to both sides as far as the words agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatspell.llm.batches import text_slices

RUNS = "runs array<struct<start: bigint, length: bigint, period: bigint>>"
_SLICE_BYTES = 4 << 20
_DIRECT = 10
_MIX = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64(2**64 - 1)


class RepeatedWindows:
    """Numbers for the windows of 1, 2, 4, ... words that occur more than once; -1 for all others."""

    def __init__(self, words: np.ndarray):
        self.levels = [_numbered(words, np.arange(len(words)), len(words))]
        while self.levels[-1].max(initial=-1) >= 0:
            level, span = self.levels[-1], 1 << (len(self.levels) - 1)
            at = np.flatnonzero(level[: len(words) - span] >= 0) if span < len(words) else np.empty(0, np.int64)
            at = at[level[at + span] >= 0]
            pairs = level[at].astype(np.int64) * len(words) + level[at + span]
            self.levels.append(_numbered(pairs, at, len(words)))

    def _step(self, k: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        level = self.levels[k]
        inside = (left >= 0) & (right < len(level))
        number = level[np.where(inside, left, 0)]
        return inside & (number >= 0) & (number == level[np.where(inside, right, 0)])

    def equal_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many words from ``left`` on equal those from ``right`` on."""
        total = np.zeros(len(left), np.int64)
        for k in reversed(range(len(self.levels))):
            total += self._step(k, left + total, right + total).astype(np.int64) << k
        return total

    def equal_before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many words just before ``left`` equal those just before ``right``."""
        total = np.zeros(len(left), np.int64)
        for k in reversed(range(len(self.levels))):
            back = total + (1 << k)
            total += self._step(k, left - back, right - back).astype(np.int64) << k
        return total


def _numbered(keys: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """An array of ``size`` with equal numbers at the places ``at`` of equal keys, if there are several."""
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    group = np.cumsum(new) - 1
    several = np.bincount(group)[group] > 1 if len(keys) else new
    numbers = np.full(size, -1, np.int32)
    numbers[at[order[several]]] = group[several]
    return numbers


class _Runs:
    """Distinct runs as columns: start, end and smallest period."""

    def __init__(self) -> None:
        self.start, self.end, self.period = (np.empty(0, np.int64) for _ in range(3))

    def add(self, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> None:
        long = end - start >= 2 * period
        start, end, period = (
            np.concatenate([old, new[long]])
            for old, new in ((self.start, start), (self.end, end), (self.period, period))
        )
        # The same stretch also repeats at multiples of its period.
        order = np.lexsort((period, end, start))
        start, end, period = start[order], end[order], period[order]
        first = np.ones(len(start), bool)
        first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
        self.start, self.end, self.period = start[first], end[first], period[first]


def _synchronised(windows: RepeatedWindows, k: int, runs: _Runs) -> np.ndarray:
    """Positions chosen at scale 2**k among those whose context of twice that length recurs."""
    scale, size = 1 << k, len(windows.levels[0])
    recurs = windows.levels[k + 1] >= 0
    sums = np.r_[np.zeros(scale + 1, np.int64), np.cumsum(recurs)]
    near = np.flatnonzero(sums[scale + 1 :] > sums[:-scale - 1])
    hashes = (windows.levels[k][near].astype(np.uint64) + np.uint64(1)) * _MIX
    hashes ^= hashes >> np.uint64(29)
    regions = (3 * runs.period <= scale) & (runs.end - runs.start >= scale)
    marks = np.zeros(size + 1, np.int64)
    np.add.at(marks, runs.start[regions], 1)
    np.add.at(marks, runs.end[regions] - scale + 1, -1)
    hashes[np.cumsum(marks)[near] > 0] = _NONE
    least, span = hashes, 1
    while span < scale:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    # Windows of scale + 1 hashes.
    least = np.minimum(least[:-1], least[1:])
    at = np.flatnonzero(recurs[near])
    lowest = least[at]
    chosen = (lowest != _NONE) & ((lowest == hashes[at]) | (lowest == hashes[at + scale]))
    return near[at[chosen]]


def _equal_context_pairs(context: np.ndarray, at: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances of all pairs with equal context that are ``low`` to ``high`` - 1 apart."""
    order = np.argsort(context, kind="stable")
    context, at = context[order], at[order]
    found, lag = [(np.empty(0, np.int64),) * 2], 1
    while lag < len(at):
        distance = at[lag:] - at[:-lag]
        near = (context[lag:] == context[:-lag]) & (distance < high)
        if not near.any():
            break
        wanted = near & (distance >= low)
        found.append((at[:-lag][wanted], distance[wanted]))
        lag += 1
    return tuple(np.concatenate(column) for column in zip(*found))


def _joined_regions(windows: RepeatedWindows, runs: _Runs, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances proposed by neighbouring regions that repeat the same few words."""
    order = np.lexsort((runs.start, runs.period))
    order = order[(runs.end - runs.start >= low)[order] & (runs.period * 9 <= high)[order]]
    start, end, period = runs.start[order], runs.end[order], runs.period[order]
    size = len(windows.levels[0]) + 1
    after = np.searchsorted(period * size + start, period * size + end - period, "right")
    found = [(np.empty(0, np.int64),) * 2]
    for i, j in enumerate(after.tolist()):
        if j == len(order) or period[j] != period[i] or start[j] > end[i]:
            continue
        p, last = int(period[i]), int(end[i] - period[i])
        starts = start[j] + np.arange(p)
        phase = np.flatnonzero(windows.equal_after(np.full(p, last), starts) >= p)
        if len(phase):
            distance = int(starts[phase[0]]) - last
            distances = np.arange(distance + max(0, -(-(low - distance) // p)) * p, high, p)
            found.append((np.full(len(distances), last), distances))
    return tuple(np.concatenate(column) for column in zip(*found))


def find_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in a sequence of word numbers, by start."""
    windows, runs = RepeatedWindows(words), _Runs()
    single = windows.levels[0]
    for period in range(1, min(_DIRECT, len(words) - 1) + 1):
        same = np.flatnonzero((single[:-period] == single[period:]) & (single[period:] >= 0))
        if len(same):
            ends = np.r_[np.flatnonzero(np.diff(same) != 1), len(same) - 1]
            starts = np.r_[0, ends[:-1] + 1]
            runs.add(same[starts], same[ends] + period + 1, np.full(len(ends), period))
    # Scale s serves periods from 3 s - 1 on, until the next scale does.
    for k in range(2, len(windows.levels) - 1):
        low, high = 3 * (1 << k) - 1, 6 * (1 << k) - 1
        chosen = _synchronised(windows, k, runs)
        proposals = (
            _equal_context_pairs(windows.levels[k + 1][chosen], chosen, low, high),
            _joined_regions(windows, runs, low, high),
        )
        at, period = (np.concatenate(column) for column in zip(*proposals))
        runs.add(
            at - windows.equal_before(at, at + period),
            at + period + windows.equal_after(at, at + period), period,
        )
    order = np.lexsort((runs.period, runs.start))
    return runs.start[order], (runs.end - runs.start)[order], runs.period[order]


def _word_numbers(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """All words as numbers, equal only for equal words of one text, and where each text starts.

    A number of its own follows each text, so that no run reaches into the next.
    """
    sizes = np.array([len(words) for words in texts], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    codes = pa.array([w for words in texts for w in words], pa.binary()).dictionary_encode()
    owner = np.repeat(np.arange(len(texts)), sizes)
    numbers = np.empty(int(sizes.sum()) + len(texts), np.int64)
    numbers[np.arange(len(owner)) + owner] = owner * len(codes.dictionary) + codes.indices.to_numpy()
    numbers[starts + sizes] = -1 - np.arange(len(texts))
    return numbers, starts


def collapse_periodic_runs(documents: DataFrame, min_words: int = 12) -> DataFrame:
    """Every document's periodic runs of at least ``min_words`` words, and its text with each run told once.

    Words are separated by spaces, tabs and line ends.  ``runs`` lists
    start (in words from 0), length and smallest period, by start, then
    period.  ``text`` becomes the words joined by single spaces, without
    those that lie in a run after its first period.  All other columns are
    kept.  Missing and empty texts have no runs and give an empty text.
    """

    def collapse(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(parts, _SLICE_BYTES):
            texts = [text.split() for text in part["text"].cast(pa.binary()).to_pylist()]
            numbers, starts = _word_numbers(texts)
            start, length, period = find_runs(numbers)
            long = length >= min_words
            start, length, period = start[long], length[long], period[long]
            marks = np.zeros(len(numbers) + 1, np.int64)
            np.add.at(marks, start + period, 1)
            np.add.at(marks, start + length, -1)
            kept = np.cumsum(marks) == 0
            document = np.searchsorted(starts, start, "right") - 1
            changed = set(document.tolist())
            collapsed = [
                b" ".join(compress(words, kept[starts[i] : starts[i] + len(words)].tolist()) if i in changed else words)
                for i, words in enumerate(texts)
            ]
            runs = pa.StructArray.from_arrays(
                [pa.array(start - starts[document]), pa.array(length), pa.array(period)], ["start", "length", "period"]
            )
            bounds = np.searchsorted(document, np.arange(len(texts) + 1)).astype(np.int32)
            columns = [
                pa.array(collapsed, pa.binary()).view(pa.string()) if name == "text" else part[name]
                for name in part.schema.names
            ]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.ListArray.from_arrays(pa.array(bounds), runs)], names=[*part.schema.names, "runs"]
            )

    texts = documents.drop("runs").withColumn("text", F.coalesce("text", F.lit("")))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema]
    return texts.mapInArrow(collapse, ", ".join([*fields, RUNS]))


def periodic_run_digests(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of the smallest
    period; its columns are null where there is none.
    """
    found = collapse_periodic_runs(documents.select("doc_id", "text"))
    # The least of these comes first among the longest.
    rank = F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")
    ))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length = -F.col("longest.shorter")
    return found.withColumn("longest", F.array_min(rank)).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(length * 1000 / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
