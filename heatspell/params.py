"""Parameters shared by the operators: the raw line layout and the episode rule."""

from __future__ import annotations

from dataclasses import asdict, dataclass


@dataclass(frozen=True)
class FixedWidthLayout:
    """Where the fields of one raw observation line sit (1-based start, width).

    The defaults describe the 10-minute observation files: a timestamp whose
    first ten characters are the date, the station code, and the air
    temperature in degrees C.  Lines starting with ``comment_prefix`` are
    headers.
    """

    date_start: int = 1
    date_width: int = 10
    station_start: int = 22
    station_width: int = 20
    temperature_start: int = 310
    temperature_width: int = 20
    comment_prefix: str = "#"


@dataclass(frozen=True)
class EpisodeRule:
    """What counts as an episode (a heatwave by default).

    A day is *warm* when its maximum is at least ``warm`` and *tropical* when
    it is at least ``tropical``.  An episode is a maximal run of consecutive
    observed warm days, bounded by an observed cooler day on both sides, with
    at least ``min_days`` days of which at least ``min_tropical`` are tropical.
    All thresholds are inclusive.
    """

    warm: float = 25.0
    tropical: float = 30.0
    min_days: int = 5
    min_tropical: int = 3

    def as_dict(self) -> dict:
        return asdict(self)


DEFAULT_RULE = EpisodeRule()
DEFAULT_LAYOUT = FixedWidthLayout()
