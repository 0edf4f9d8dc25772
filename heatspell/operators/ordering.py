"""A 1-based global rank computed across the cluster.

An unpartitioned window would funnel every row through one task.  Instead
the rows are range-partitioned on the ordering columns and sorted within
each partition; each row's position inside its partition comes from
``monotonically_increasing_id`` (whose low 33 bits count rows within the
partition, in iteration order), and each partition's offset is the running
total of the partition sizes, a table with one row per partition.  The
sorted data is checkpointed to the shared checkpoint folder first, so both
passes see exactly the same partitions even if executors are lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Adds ``name``: 1-based position of each row in ``order``.

    The ordering should be a total order (ties get distinct, arbitrary
    positions).
    """
    sorted_rows = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_row_id"), _ROW_BITS)
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    sizes = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a bounded table, so one task may order it.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    numbered = sorted_rows.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.select(
        *df.columns, (F.col("_offset") + local + 1).cast("bigint").alias(name)
    )
