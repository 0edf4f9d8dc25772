"""A filter of fixed size that keeps rows without a partner out of a shuffle.

Joining a few rows with a table of texts would send every text over the
network.  Each key is hashed to one of a fixed number of slots instead, and
texts whose slot no wanted key takes are dropped where they are read.  The
join itself stays exact; with very many keys all slots are taken, and all
texts are shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLOTS = 1 << 22
#: Bits in one of Spark's bitmaps.
_MAP_BITS = 1 << 15


class PartnerFilter:
    """Tells rows whose ``key`` is surely not in ``wanted`` from those that must be joined to tell.

    It has one bit for each slot: half a megabyte for any number of keys.
    Spark sets the bits where the keys are; only the bitmaps reach the driver.
    """

    def __init__(self, wanted: DataFrame, key: str) -> None:
        self._key = key
        slots = wanted.select(self._slot().alias("slot")).distinct()
        maps = slots.groupBy(F.floor(F.col("slot") / _MAP_BITS).alias("part")).agg(
            F.bitmap_construct_agg(F.col("slot") % _MAP_BITS).alias("bits")
        )
        self._bits = np.zeros(_SLOTS // 8, np.uint8)
        for part, bits in maps.collect():
            start = part * _MAP_BITS // 8
            self._bits[start : start + len(bits)] = np.frombuffer(bits, np.uint8)

    def _slot(self) -> Column:
        return F.xxhash64(self._key).bitwiseAND(F.lit(_SLOTS - 1))

    def slotted(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their slot as a last column, as ``select`` needs it."""
        return rows.withColumn("_slot", self._slot())

    def select(self, part: pa.RecordBatch, partner: bool) -> pa.RecordBatch:
        """Slotted rows that may have a partner, or those that surely have none; without their slots."""
        last = part.num_columns - 1
        slots = part.column(last).to_numpy()
        taken = (self._bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1
        return part.select(range(last)).filter(pa.array(taken == partner))

    def rows(self, rows: DataFrame, partner: bool) -> DataFrame:
        """The same for a whole table."""

        def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in parts:
                yield self.select(part, partner)

        return self.slotted(rows).mapInArrow(batches, rows.schema)


def without(rows: DataFrame, unwanted: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is not in ``unwanted``; rows with a null key stay."""
    known = PartnerFilter(unwanted, key)
    joined = known.rows(rows, True).join(unwanted.select(key).distinct(), key, "left_anti")
    return known.rows(rows, False).unionByName(joined)
