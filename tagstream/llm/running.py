"""Running totals in a given order that never bring a whole group into one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Each group is cut along its order into slots of about this many rows.
ROWS_PER_SLOT = 10_000


def shuffle_share(seed: int, *columns: str) -> Column:
    """A seeded pseudo-random number in [0, 1) for each row, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) / F.lit(float(1 << 52))


def running_total(df: DataFrame, group: str, share: str, ties: list[str], value: str, before: str, total: str) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of the group (``before``) and over the whole group (``total``).

    Rows are ordered by ``share``, a number from 0 to 1 that spreads evenly, and
    then by ``ties``.  ``group`` must not be null.  Slots of equal width in
    ``share`` are summed first; a row's value then needs only its own slot.
    """
    slots = max(1, math.ceil(df.count() / ROWS_PER_SLOT))
    placed = df.withColumn("_slot", F.least(F.floor(F.col(share) * slots), F.lit(slots - 1)))
    sums = placed.groupBy(group, "_slot").agg(F.sum(value).alias("_sum"))
    whole = Window.partitionBy(group)
    earlier_slots = whole.orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        group, "_slot", F.coalesce(F.sum("_sum").over(earlier_slots), F.lit(0)).alias("_offset"),
        F.sum("_sum").over(whole).alias(total),
    )
    earlier = Window.partitionBy(group, "_slot").orderBy(share, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.join(offsets, [group, "_slot"])
        .withColumn(before, F.col("_offset") + F.coalesce(F.sum(value).over(earlier), F.lit(0)))
        .drop("_slot", "_offset")
    )
