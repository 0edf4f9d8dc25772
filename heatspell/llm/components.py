"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatspell.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Maps every vertex of ``edges`` (a, b) but the smallest of each component to that smallest one.

    Alternating large-star and small-star rounds: each vertex hands its
    neighbours on to the smallest vertex it knows, so that paths shorten by
    half or more in every round and end as stars.  Returns columns a and b,
    with b the smallest vertex of a's component.

    Rounds are kept as tables: Spark knows their size then, so it reads a
    small graph in few tasks and joins it without shuffling its edges.
    """
    current = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, before = stored(current, "links"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current
        before = state
        both = current.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        nearest = both.groupBy("a").agg(F.min("b").alias("least"))
        large = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        passed = large.join(lowest, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        current = stored(passed.unionByName(lowest.withColumnRenamed("least", "b")).distinct(), "links")
