"""Running values in processing order that never sort a whole key in one task.

A running count per tag, or the stream time (the running maximum of record
time), is naturally a window function ordered by ``seq``.  Partitioned only by
tag, a tag used by a third of all posts would be sorted by one task, and the
stream time, with no partition at all, would be one task for the whole table.

Both are split by ``seq`` range instead: each range is numbered by a window
over (key, range), and the total of all earlier ranges comes from a small
aggregate with one row per (key, range).  Posts have distinct whole ``seq``
numbers, so a range of ``rows_per_range`` numbers never holds more posts than
that, however the numbers are spread, and ranges without posts cost nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_RANGE = 2_000_000

#: Ranges of a running sum end at some of so many quantiles.
QUANTILES = 200

_RANGE = "__seq_range"


def _range_col(order_col: str, lo: int, width: int) -> Column:
    return F.expr(f"(`{order_col}` - {lo}L) div {width}L")


def running_count(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    out_col: str,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    before: DataFrame | None = None,
) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row within its key in ``order_col`` order.

    ``before`` (``keys``, ``out_col``), one row per key, holds counts to go on from.
    """
    ranged = df.withColumn(_RANGE, _range_col(order_col, 0, rows_per_range))
    per_range = ranged.groupBy(*keys, _RANGE).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*keys).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(*keys, _RANGE, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__prior_ranges"))
    if before is not None:
        reached = before.select(*keys, F.col(out_col).alias("__before"))
        total = F.col("__prior_ranges") + F.coalesce("__before", F.lit(0))
        offsets = offsets.join(reached, keys, "left").select(*keys, _RANGE, total.alias("__prior_ranges"))
    inner = Window.partitionBy(*keys, _RANGE).orderBy(order_col)
    return (
        ranged.join(offsets, [*keys, _RANGE])
        .withColumn(out_col, (F.col("__prior_ranges") + F.row_number().over(inner)).cast("long"))
        .drop(_RANGE, "__prior_ranges")
    )


def running_max(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    inclusive: bool = True,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` over rows up to this one in ``order_col`` order.

    With ``inclusive=False`` only strictly earlier rows count, and the first
    row gets null.
    """
    frame_end = 0 if inclusive else -1
    ranged = df.withColumn(_RANGE, _range_col(order_col, 0, rows_per_range))
    inner = Window.partitionBy(_RANGE).orderBy(order_col).rowsBetween(Window.unboundedPreceding, frame_end)
    within = F.max(value_col).over(inner)
    per_range = ranged.groupBy(_RANGE).agg(F.max(value_col).alias("__m"))
    earlier = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_range.select(_RANGE, F.max("__m").over(earlier).alias("__prior_ranges"))
    return (
        ranged.join(prefix, _RANGE)
        .withColumn(out_col, F.greatest(F.col("__prior_ranges"), within))
        .drop(_RANGE, "__prior_ranges")
    )


def running_sum(
    df: DataFrame,
    order_cols: list[str],
    range_col: str,
    value_col: str,
    out_col: str,
    inclusive: bool = True,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over rows up to this one in ``order_cols`` order.

    ``range_col`` is a whole-number column that never decreases along
    ``order_cols`` (normally the first of them); rows are split at quantiles of it
    into ranges of about ``rows_per_range``, each summed by its own window, plus the
    total of all earlier ranges.  Rows with the same value stay together.  With ``inclusive=False`` only strictly earlier rows count (0 for the first).
    """
    frame_end = 0 if inclusive else -1
    grid = [F.lit(i / QUANTILES) for i in range(1, QUANTILES + 1)]
    found = df.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(range_col, F.array(*grid), 10 * QUANTILES).alias("values")).first()
    step = max(1, QUANTILES * rows_per_range // max(1, found["n"]))
    cuts = (found["values"] or [])[step - 1 :: step]
    # Rows up to the first cut are range 0, those up to the second range 1, and so on.
    limits = F.array(*(F.lit(int(cut)) for cut in sorted(set(cuts)))).cast("array<bigint>")
    ranged = df.withColumn(_RANGE, F.size(F.filter(limits, lambda cut: cut < F.col(range_col))))
    per_range = ranged.groupBy(_RANGE).agg(F.sum(value_col).alias("__s"))
    earlier = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_range.select(_RANGE, F.coalesce(F.sum("__s").over(earlier), F.lit(0)).alias("__prior_ranges"))
    inner = Window.partitionBy(_RANGE).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, frame_end)
    return (
        ranged.join(prefix, _RANGE)
        .withColumn(out_col, F.col("__prior_ranges") + F.coalesce(F.sum(value_col).over(inner), F.lit(0)))
        .drop(_RANGE, "__prior_ranges")
    )
