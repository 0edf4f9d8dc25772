"""Threshold-episode (heatwave) detection over weather time series, on Spark.

The library turns raw fixed-width observation files or a live reading feed
into daily maxima per station, finds runs of days that meet an episode rule
(by default at least 5 observed days at 25.0 or more, 3 of them at 30.0 or
more, bounded by cooler days on both sides), and keeps the results in a
Parquet archive that can be validated, queried by date range and exported.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark built-ins, so it composes with ``DataFrame.transform`` and runs on any
cluster size.  Nothing runs at import time.
"""

from heatspell.params import EpisodeRule, FixedWidthLayout

__all__ = ["EpisodeRule", "FixedWidthLayout"]
