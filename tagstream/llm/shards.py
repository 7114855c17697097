"""Sharding by proportional stratified interleaving: every shard has the mixture of the whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.llm.running import running_total, shuffle_share


def interleaved_shards(rows: DataFrame, shards: int, source: str = "source", ids: tuple[str, ...] = ("doc_id",), seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (from 0 without gaps in each shard) to every row.

    The rows of each source are shuffled by a seeded hash of ``ids`` and ranked;
    row r of n gets the fractional rank (r - 1/2) / n.  Sorted by that rank,
    any stretch of the table holds each source in its overall share, and the
    table is cut into shards whose sizes differ by one row at most.

    A null source is a source of its own.  Rows that are equal in ``ids`` are
    placed in any order, which only equal rows can show.  An empty table stays
    empty.  Input columns named like the working columns (_share, _source, _rank,
    _of, _one, _all) are not allowed; an input ``shard`` or ``slot`` is replaced.
    """
    ranked = running_total(
        rows.withColumn("_source", F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")))
        .withColumn("_share", shuffle_share(seed, *ids)).withColumn("_one", F.lit(1).cast("long")),
        "_source", "_share", list(ids), "_one", "_rank", "_of",
    )
    placed = running_total(
        ranked.withColumn("_share", (F.col("_rank") + 0.5) / F.col("_of")).drop("_rank", "_of").withColumn("_all", F.lit(0)),
        "_all", "_share", ["_source", *ids], "_one", "_rank", "_of",
    )
    return (
        placed.withColumn("shard", F.expr(f"cast(_rank * {shards} div _of as int)"))
        .withColumn("slot", F.expr(f"_rank - (shard * _of + {shards - 1}) div {shards}"))
        .drop("_source", "_share", "_one", "_rank", "_of", "_all")
    )
