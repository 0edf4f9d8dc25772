"""How the record archive changed with every monthly delivery of raw files.

A later delivery adds days to a series or raises their maxima; it never
lowers one.  So the archive after each delivery is told from one pass over
all lines, in which every station-day knows its maximum after each delivery.

Deliveries reach back a few weeks at most of a series that may span
decades, so a series is cut where that is safe: at a cool day that was
delivered no later than any day after it.  Whenever such a day is missing
from an archive, so is everything after it; no run ever crosses it.  Each
piece is then rebuilt only for the deliveries that touched it, and pieces
that never hold enough warm days are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatspell.operators.ingest import folder_month, parse_fixed_width
from heatspell.operators.runs import RECORD_COLUMNS, heatwave_records
from heatspell.operators.series import daily_max, series_window
from heatspell.params import DEFAULT_LAYOUT, DEFAULT_RULE, EpisodeRule, FixedWidthLayout

T = "max_temperature"
PIECE = ("station", "piece")


def _daily_versions(lines: DataFrame, layout: FixedWidthLayout) -> DataFrame:
    """One row per station-day with ``versions``: its maximum after each delivery that changed it."""
    observations = parse_fixed_width(lines, layout).withColumn("delivery_month", folder_month(F.col("file_path")))
    delivered = daily_max(observations.where("delivery_month IS NOT NULL"), ("station", "delivery_month"))
    earlier = Window.partitionBy("station", "obs_date").orderBy("delivery_month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        delivered.repartition("station").withColumn("before", F.max(T).over(earlier))
        .where(F.col("before").isNull() | (F.col(T) > F.col("before")))
        .groupBy("station", "obs_date")
        .agg(F.sort_array(F.collect_list(F.struct("delivery_month", T))).alias("versions"))
    )


def _pieces(versions: DataFrame, rule: EpisodeRule) -> DataFrame:
    """Station-days with the ``piece`` they belong to and the ``months`` that changed it."""
    first = F.col("versions")[0]["delivery_month"]
    later = series_window().rowsBetween(1, Window.unboundedFollowing)
    final = F.element_at("versions", -1)[T]
    cut = (final < rule.warm) & (first <= F.coalesce(F.min(first).over(later), first))
    cuts_before = F.count_if("cut").over(series_window().rowsBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy(*PIECE)
    # A cut closes one piece and opens the next, so it belongs to both.
    return (
        versions.withColumn("cut", cut).withColumn("piece", cuts_before)
        .withColumn("piece", F.explode(F.when(F.col("cut"), F.array("piece", F.col("piece") + 1)).otherwise(F.array("piece"))))
        .withColumn("warm_days", F.count_if(final >= rule.warm).over(whole))
        .withColumn("tropical_days", F.count_if(final >= rule.tropical).over(whole))
        .where((F.col("warm_days") >= rule.min_days) & (F.col("tropical_days") >= rule.min_tropical))
        .withColumn(
            "months",
            F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.col("versions.delivery_month")).over(whole)))),
        )
    )


def archive_changelog(
    lines: DataFrame, rule: EpisodeRule = DEFAULT_RULE, layout: FixedWidthLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Records added, changed or removed by each monthly delivery of raw files.

    ``delivery_month`` is the month named by a file's folder.  A record is
    told by station and first day.  ``removed`` rows hold the record as it
    was before, the others as it is after the delivery.  Applying all rows in
    order of delivery to an empty archive gives the archive of all files.
    """
    pieces = _pieces(_daily_versions(lines, layout), rule)
    known = F.filter("versions", lambda v: v["delivery_month"] <= F.col("delivery_month"))
    states = (
        pieces.select(*PIECE, "obs_date", "versions", "months", F.posexplode("months").alias("step", "delivery_month"))
        .withColumn("known", known).where(F.size("known") > 0)
        .select(*PIECE, "step", "months", "obs_date", F.element_at("known", -1)[T].alias(T))
    )
    keys = (*PIECE, "step", "months")
    found = heatwave_records(states, rule, keys)
    by_step = Window.partitionBy(*PIECE, "from_inclusive").orderBy("step")
    record = F.struct(*[c for c in RECORD_COLUMNS if c not in ("station", "from_inclusive")])
    followed = (
        found.withColumn("record", record)
        .withColumn("last_step", F.lag("step").over(by_step))
        .withColumn("last_record", F.lag("record").over(by_step))
        .withColumn("next_step", F.lead("step").over(by_step))
    )
    step = F.col("step")
    change = F.when(F.col("last_step").isNull() | (F.col("last_step") < step - 1), F.lit("added")).when(
        F.col("last_record") != F.col("record"), F.lit("changed")
    )
    # The next delivery that touched the piece no longer gives the record.
    gone = (step + 1 < F.size("months")) & (F.col("next_step").isNull() | (F.col("next_step") > step + 1))
    changes = F.array(
        F.struct(F.col("months")[step].alias("delivery_month"), change.alias("change")),
        F.struct(F.get("months", step + 1).alias("delivery_month"), F.when(gone, F.lit("removed")).alias("change")),
    )
    return (
        followed.select(*RECORD_COLUMNS, F.explode(changes).alias("entry")).where("entry.change IS NOT NULL")
        .select("entry.*", *RECORD_COLUMNS)
    )
