"""Stations seen by where they stand: maxima that their neighbours contradict, and estimates on a grid.

Distances are great-circle distances.  A station's position is that of the
register row with exactly its code; a position outside the globe counts as
unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatspell.operators.runs import heatwave_records
from heatspell.operators.series import DAILY_COLUMNS
from heatspell.params import DEFAULT_RULE, EpisodeRule

EARTH_RADIUS_KM = 6371.0
T = "max_temperature"
#: Stations per block of the neighbour search.
BLOCK = 64


@dataclass(frozen=True)
class Grid:
    """Points at every tenth of a degree, bounds included, in tenths of a degree."""

    south: int = 507
    north: int = 535
    west: int = 33
    east: int = 72


def positioned(stations: DataFrame) -> DataFrame:
    """Station, latitude and longitude of the stations whose position is known."""
    return stations.select("station", "latitude", "longitude").where(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    )


def distance_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance between two positions in degrees."""
    north = F.sin(F.radians(other_latitude - latitude) / 2)
    east = F.sin(F.radians(other_longitude - longitude) / 2)
    h = north * north + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * east * east
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _blocks(points: np.ndarray, members: np.ndarray) -> Iterator[np.ndarray]:
    """Deals points to blocks of near ones, by halving along the longest side."""
    if len(members) <= BLOCK:
        yield members
        return
    side = np.argmax(np.ptp(points[members], axis=0))
    half = len(members) // 2
    order = np.argpartition(points[members, side], half)
    yield from _blocks(points, members[order[:half]])
    yield from _blocks(points, members[order[half:]])


def nearest(latitude: np.ndarray, longitude: np.ndarray, count: int) -> np.ndarray:
    """For each position the ``count`` nearest others, nearest first, equal distances by place in the input.

    Needs more than ``count`` positions.  Blocks further away than the last
    neighbour found in the nearest blocks are never looked at.
    """
    lat, lon = np.radians(latitude), np.radians(longitude)
    points = np.column_stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
    blocks = list(_blocks(points, np.arange(len(points))))
    low = np.array([points[b].min(axis=0) for b in blocks])
    high = np.array([points[b].max(axis=0) for b in blocks])
    sizes = np.array([len(b) for b in blocks])
    found = np.empty((len(points), count), dtype=np.int64)
    for n, block in enumerate(blocks):
        gaps = np.linalg.norm(np.maximum(0, np.maximum(low - high[n], low[n] - high)), axis=1)
        by_gap = np.argsort(gaps, kind="stable")
        few = by_gap[: np.searchsorted(np.cumsum(sizes[by_gap]), count + 1) + 1]
        reach = np.inf
        for chosen in (few, None):
            if chosen is None:
                chosen = np.flatnonzero(gaps <= reach)
            others = np.sort(np.concatenate([blocks[i] for i in chosen]))
            chords = np.linalg.norm(points[block, None] - points[None, others], axis=2)
            # To the millimetre, so that equal distances stay equal.
            km = np.round(2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chords / 2, 1)), 6)
            km[block[:, None] == others[None]] = np.inf
            order = np.argsort(km, axis=1, kind="stable")[:, :count]
            reach = np.take_along_axis(chords, order, axis=1).max() + 1e-9
        found[block] = others[order]
    return found


def with_expected(daily: DataFrame, stations: DataFrame, neighbours: int = 5) -> DataFrame:
    """Adds ``expected``: the median of the maxima that the nearest stations have on the same date.

    Neighbours are the stations nearest to this one among those with a
    maximum on that date; equal distances go by the order of their codes.
    Null where the position is unknown or the date has too few stations.
    One task handles one date at a time, which holds a row per station.
    """

    def expect(day: pa.Table) -> pa.Table:
        day = day.sort_by("station")
        maxima, latitude, longitude = (day[c].to_numpy() for c in (T, "latitude", "longitude"))
        expected = np.full(len(day), np.nan)
        placed = np.flatnonzero(~np.isnan(latitude))
        if len(placed) > neighbours:
            near = nearest(latitude[placed], longitude[placed], neighbours)
            expected[placed] = np.median(maxima[placed][near], axis=1)
        return day.select(DAILY_COLUMNS).append_column("expected", pa.array(expected, mask=np.isnan(expected)))

    schema = "station string, obs_date date, max_temperature double, expected double"
    located = daily.select(*DAILY_COLUMNS).join(positioned(stations), "station", "left")
    return located.groupBy("obs_date").applyInArrow(expect, schema)


def is_suspect(limit: float = 10.0) -> Column:
    """Whether a maximum differs from the expected one by more than ``limit``, to two decimals."""
    return F.coalesce(F.abs(F.round(F.col(T) - F.col("expected"), 2)) > limit, F.lit(False))


def gridded_heatwaves(
    daily: DataFrame, stations: DataFrame, grid: Grid = Grid(), reach_km: float = 50.0, rule: EpisodeRule = DEFAULT_RULE
) -> DataFrame:
    """Heatwave records at grid points, over maxima estimated from the stations within ``reach_km``.

    The estimate is the mean weighted by 1 / distance squared, distances
    below 1 km counting as 1, to three decimals.  Dates without a station in
    reach are skipped.  Each station knows its points beforehand, so stations
    and points are compared once and not per date; sums per point and date
    are taken before the shuffle.
    """
    degree_km = EARTH_RADIUS_KM * np.pi / 180
    rows = F.explode(F.sequence(F.lit(grid.south), F.lit(grid.north))).alias("lat_tenths")
    near_row = F.abs(F.col("lat_tenths") / 10 - F.col("latitude")) * degree_km <= reach_km + 1
    km = distance_km(F.col("latitude"), F.col("longitude"), F.col("lat_tenths") / 10, F.col("lon_tenths") / 10)
    weights = (
        positioned(stations).select("*", rows).where(near_row)
        .select("*", F.explode(F.sequence(F.lit(grid.west), F.lit(grid.east))).alias("lon_tenths"))
        .withColumn("km", km).where(F.col("km") <= reach_km)
        .select("station", "lat_tenths", "lon_tenths", (1 / F.pow(F.greatest("km", F.lit(1.0)), 2)).alias("weight"))
    )
    point = ("lat_tenths", "lon_tenths")
    estimates = (
        daily.join(weights, "station").groupBy(*point, "obs_date")
        .agg(F.round(F.sum(F.col(T) * F.col("weight")) / F.sum("weight"), 3).alias(T))
    )
    return heatwave_records(estimates, rule, keys=point)
