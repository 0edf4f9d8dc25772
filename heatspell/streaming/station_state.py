"""The stateful step of the streaming jobs: one station's daily maxima and its hot runs.

Every batch merges its daily maxima into the station's series and looks for
runs again, so late rows extend, split, join or cancel runs as they would in
a batch job.  A series has one row per observed day (about 36,500 per
century), however many readings the station sends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from heatspell.params import EpisodeRule

#: Stands for "no such reading yet" among times in microseconds.
NEVER = 2**63 - 1

CHANGES = """
    station string, version bigint,
    days array<struct<day: int, max_temperature: double, warm_at: bigint, tropical_at: bigint>>,
    runs array<struct<first: int, last: int, duration: bigint, number_tropical_days: bigint,
                      max_temperature: double, closed: boolean, rule_met_on: int, alerted_at: bigint>>,
    files array<string>
"""
_PARTIAL = "station string, day int, max_temperature double, warm_at bigint, tropical_at bigint, file string"
_STATE = "version bigint, series binary"
_DAYS = np.dtype([("day", "i4"), ("max_temperature", "f8"), ("warm_at", "i8"), ("tropical_at", "i8")])


def observed(day: Column, temperature: Column, seen_at: Column, file: Column, rule: EpisodeRule) -> list[Column]:
    """The columns that ``station_changes`` reads, besides ``station``.

    ``seen_at`` is when a reading arrived, in microseconds, or null.
    """
    def since(threshold: float) -> Column:
        return F.coalesce(F.when(temperature >= threshold, seen_at), F.lit(NEVER))

    return [
        F.unix_date(day).alias("day"), temperature.cast("double").alias("max_temperature"),
        since(rule.warm).alias("warm_at"), since(rule.tropical).alias("tropical_at"),
        file.cast("string").alias("file"),
    ]


def _partial_maxima(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per station-day of each Arrow batch, so that a busy station sends few rows to its task.

    Adds one row without a station for every file.
    """
    for part in parts:
        table = pa.Table.from_batches([part])
        days = table.filter(pc.is_valid(table["station"])).group_by(["station", "day"]).aggregate(
            [("max_temperature", "max"), ("warm_at", "min"), ("tropical_at", "min")]
        )
        n = len(days)
        yield from pa.table(
            [days["station"], days["day"], days["max_temperature_max"], days["warm_at_min"],
             days["tropical_at_min"], pa.nulls(n, pa.string())],
            names=part.schema.names,
        ).to_batches()
        files = pc.unique(table["file"]).drop_null()
        if len(files):
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(files), field.type) for field in list(part.schema)[:-1]] + [files],
                names=part.schema.names,
            )


def merge_days(series: np.ndarray, arrived: np.ndarray) -> np.ndarray:
    """Both sets of days as one series: per day the highest maximum and the earliest times."""
    both = np.concatenate([series, arrived])
    both = both[np.argsort(both["day"], kind="stable")]
    starts = np.flatnonzero(np.r_[True, both["day"][1:] != both["day"][:-1]])
    merged = both[starts]
    merged["max_temperature"] = np.maximum.reduceat(both["max_temperature"], starts)
    for time in ("warm_at", "tropical_at"):
        merged[time] = np.minimum.reduceat(both[time], starts)
    return merged


def hot_runs(series: np.ndarray, rule: EpisodeRule) -> list[dict]:
    """Runs long and hot enough for a heatwave, ended or not, with the day and the time the rule was met."""
    warm = series["max_temperature"] >= rule.warm
    edges = np.flatnonzero(np.diff(np.r_[False, warm, False]))
    found = []
    for start, end in zip(edges[::2], edges[1::2]):
        days = series[start:end]
        tropical = np.flatnonzero(days["max_temperature"] >= rule.tropical)
        if len(days) < rule.min_days or len(tropical) < rule.min_tropical:
            continue
        met, alerted = 0, 0
        if rule.min_days > 0:
            met, alerted = rule.min_days - 1, np.sort(days["warm_at"])[rule.min_days - 1]
        if rule.min_tropical > 0:
            met = max(met, tropical[rule.min_tropical - 1])
            alerted = max(alerted, np.sort(days["tropical_at"])[rule.min_tropical - 1])
        found.append({
            "first": int(days["day"][0]), "last": int(days["day"][-1]), "duration": len(days),
            "number_tropical_days": len(tropical), "max_temperature": float(days["max_temperature"].max()),
            "closed": bool(start > 0 and end < len(series)),
            "rule_met_on": int(days["day"][met]), "alerted_at": int(alerted),
        })
    return found


def station_changes(observations: DataFrame, rule: EpisodeRule) -> DataFrame:
    """Per station and batch: the days that changed and, if they changed, all of its hot runs.

    ``observations`` streams ``station`` and the columns of ``observed``.
    Rows without a station only name the file they come from.  ``version``
    rises with each change of a station.
    """

    def update(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        arrived = pd.concat(parts)
        if key[0] is None:
            yield pd.DataFrame({
                "station": [None], "version": [0], "days": [None], "runs": [None],
                "files": [sorted(set(arrived["file"]))],
            })
            return
        version, stored = state.get if state.exists else (0, b"")
        before = np.frombuffer(bytes(stored), _DAYS)
        new = np.empty(len(arrived), _DAYS)
        for column in _DAYS.names:
            new[column] = arrived[column].to_numpy()
        after = merge_days(before, new)
        at = np.searchsorted(before["day"], after["day"])
        changed = np.ones(len(after), bool)
        known = at < len(before)
        changed[known] = before[at[known]] != after[known]
        if not changed.any():
            return
        state.update((version + 1, after.tobytes()))
        runs = hot_runs(after, rule)
        yield pd.DataFrame({
            "station": [key[0]], "version": [version + 1],
            "days": [[dict(zip(_DAYS.names, day.tolist())) for day in after[changed]]],
            "runs": [None if version and runs == hot_runs(before, rule) else runs],
            "files": [None],
        })

    return (
        observations.select("station", "day", "max_temperature", "warm_at", "tropical_at", "file")
        .mapInArrow(_partial_maxima, _PARTIAL)
        .groupBy("station")
        .applyInPandasWithState(update, CHANGES, _STATE, "append", GroupStateTimeout.NoTimeout)
    )
