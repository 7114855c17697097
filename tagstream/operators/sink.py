"""The statistics sink: topic routing, changelog compaction and upserts by tag.

Records of every topic matching ``hashtag-stats-.*`` (as a whole,
case-sensitive) go to the table named after the topic; a missing table is
created, a field the records carry and the table lacks is added, nothing is
ever deleted, and per (table, tag) the record with the largest offset replaces
the row whole.  Updates carry absolute values, so applying a batch twice
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream.functions.timeparse import MINUTE_US
from tagstream.schemas import STATS_TOPIC_PATTERN

#: Columns of a changelog record that say where it came from; all others are fields of the served row.
RECORD_ORIGIN = ("topic", "topic_partition", "topic_offset", "record_ts", "key")


def topic_matches(topic: Column | str, pattern: str = STATS_TOPIC_PATTERN) -> Column:
    """True when the whole topic name matches ``pattern`` (case-sensitive)."""
    col = F.col(topic) if isinstance(topic, str) else topic
    return F.coalesce(col.rlike(rf"^(?:{pattern})\z"), F.lit(False))


def route_stats(changelog: DataFrame, pattern: str = STATS_TOPIC_PATTERN) -> DataFrame:
    """Per topic: whether the sink takes it, its target table and its distinct records."""
    return (
        changelog.groupBy("topic")
        .agg(F.countDistinct("topic_partition", "topic_offset").alias("records"))
        .select(
            "topic",
            topic_matches("topic", pattern).alias("routed"),
            F.when(topic_matches("topic", pattern), F.col("topic")).alias("target_table"),
            "records",
        )
    )


def _record(cols: list[str]) -> Column:
    return F.struct(*cols)


def compact_stats_changelog(changelog: DataFrame) -> DataFrame:
    """Latest record per (topic, key) by offset; keys whose latest record is a tombstone vanish."""
    fields = ["topic_partition", "topic_offset", "record_ts", "tag", "count", "last_tweet_time", "top_lang"]
    latest = changelog.groupBy("topic", "key").agg(
        F.max_by(_record(fields), F.struct("topic_offset", "topic_partition")).alias("r")
    )
    return latest.filter(F.col("r.tag").isNotNull()).select("topic", "key", *[F.col(f"r.{f}").alias(f) for f in fields])


def latest_updates(changelog: DataFrame, pattern: str = STATS_TOPIC_PATTERN) -> DataFrame:
    """(table_name, tag, and every field of the records): the winning record per routed (table, tag)."""
    values = [c for c in changelog.columns if c not in (*RECORD_ORIGIN, "tag")]
    routed = changelog.filter(topic_matches("topic", pattern) & F.col("tag").isNotNull())
    latest = routed.groupBy(F.col("topic").alias("table_name"), "tag").agg(
        F.max_by(_record(values), F.struct("topic_offset", "topic_partition")).alias("r")
    )
    return latest.select("table_name", "tag", *[F.col(f"r.{c}").alias(c) for c in values])


def apply_upserts(tables: DataFrame, updates: DataFrame) -> DataFrame:
    """Set the fields of ``updates`` in the rows of ``tables`` with the same (table_name, tag), or insert them.

    Each frame has at most one row per (table_name, tag).  Fields that the table
    lacks are added, null where no update sets them; fields that the updates lack
    keep their values.  Old and new rows meet in one aggregation, so both frames
    are computed once.
    """
    keys = ("table_name", "tag")
    new = [c for c in updates.columns if c not in keys]
    kept = [c for c in tables.columns if c not in (*keys, *new)]
    both = tables.withColumn("_new", F.lit(0)).unionByName(updates.withColumn("_new", F.lit(1)), allowMissingColumns=True)
    old_only = F.when(F.col("_new") == 0, 0)
    rows = both.groupBy(*keys).agg(
        F.max_by(F.struct(*new), "_new").alias("_set"), *[F.max_by(c, old_only).alias(c) for c in kept]
    )
    order = [c for c in tables.columns if c not in keys] + [c for c in new if c not in tables.columns]
    return rows.select(*keys, *[F.col(f"_set.{c}").alias(c) if c in new else F.col(c) for c in order])


def upsert_stats(serving: DataFrame, changelog: DataFrame, pattern: str = STATS_TOPIC_PATTERN) -> DataFrame:
    """The serving tables after applying the statistics changelog, over all tables."""
    return apply_upserts(serving, latest_updates(changelog, pattern))


def serving_history(
    serving: DataFrame, changelog: DataFrame, pattern: str = STATS_TOPIC_PATTERN, range_us: int = 10 * MINUTE_US
) -> DataFrame:
    """Every value the serving tables showed, from the moment ``valid_from`` until just before ``valid_to``.

    At any time a row shows the record with the largest offset among those that had
    come by then, so what it shows is a running maximum over record time.  A span
    begins where the shown fields change; ``version`` numbers the spans of a
    (table_name, tag).  Rows that were there before the first record have no
    ``valid_from``, rows still shown no ``valid_to``.

    Running values are taken within ranges of ``range_us`` of record time and carried
    over by one row per range, so the records of a busy tag are spread over many tasks.
    """
    keys = ["table_name", "tag"]
    values = [f for f in changelog.schema.fields if f.name not in (*RECORD_ORIGIN, "tag")]
    stored = [(F.col(f.name) if f.name in serving.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in values]
    records = changelog.filter(topic_matches("topic", pattern) & F.col("tag").isNotNull()).select(
        F.col("topic").alias("table_name"), "tag", F.col("record_ts").alias("valid_from"),
        F.struct(F.col("topic_offset").cast("long").alias("offset"), F.col("topic_partition").cast("long").alias("part"),
                 F.struct(*(f.name for f in values)).alias("row")).alias("shown"),
    )
    before_all = F.lit(-1).cast("long")
    first = serving.select(
        *keys, F.lit(None).cast("timestamp").alias("valid_from"),
        F.struct(before_all.alias("offset"), before_all.alias("part"), F.struct(*stored).alias("row")).alias("shown"),
    )
    span = F.coalesce(F.floor(F.unix_micros("valid_from") / F.lit(range_us)), before_all).alias("_range")
    moments = first.unionByName(records).groupBy(*keys, "valid_from", span).agg(F.max("shown").alias("shown"))

    ranges = Window.partitionBy(*keys).orderBy("_range")
    within = Window.partitionBy(*keys, "_range").orderBy("valid_from")
    earlier, later = (Window.unboundedPreceding, -1), (1, Window.unboundedFollowing)

    carried = moments.groupBy(*keys, "_range").agg(F.max("shown").alias("top"))
    carried = carried.select(*keys, "_range", F.max("top").over(ranges.rowsBetween(*earlier)).alias("carried"))
    until_now = F.greatest("carried", F.max("shown").over(within.rowsBetween(*earlier)))
    changes = (
        moments.join(carried, [*keys, "_range"])
        .withColumn("before", until_now)
        .withColumn("shown", F.greatest("before", "shown"))
        .where(F.col("before").isNull() | ~F.col("before.row").eqNullSafe(F.col("shown.row")))
        .select(*keys, "_range", "valid_from", "shown.row")
    )
    places = changes.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("n"), F.min("valid_from").alias("start"))
    places = places.select(
        *keys, "_range",
        F.coalesce(F.sum("n").over(ranges.rowsBetween(*earlier)), F.lit(0)).alias("versions_before"),
        F.min("start").over(ranges.rowsBetween(*later)).alias("next_start"),
    )
    return changes.join(places, [*keys, "_range"]).select(
        *keys,
        (F.col("versions_before") + F.row_number().over(within)).cast("int").alias("version"),
        "valid_from",
        F.coalesce(F.lead("valid_from").over(within), "next_start").alias("valid_to"),
        "row.*",
    )


def reconcile_stats(served: DataFrame, recount: DataFrame) -> DataFrame:
    """Tags whose served row (tag, count, last_tweet_time) differs from a recount, with the first problem that applies."""
    both = served.select("tag", F.col("count").alias("served_count"), F.col("last_tweet_time").alias("served_time"), F.lit(True).alias("served")).join(
        recount.select("tag", F.col("count").alias("post_count"), F.col("last_tweet_time").alias("post_time"), F.lit(True).alias("posted")),
        "tag", "full",
    )
    problem = (
        F.when(F.col("served").isNull(), "missing").when(F.col("posted").isNull(), "extra")
        .when(~F.col("served_count").eqNullSafe(F.col("post_count")), "count")
        .when(~F.col("served_time").eqNullSafe(F.col("post_time")), "time")
    )
    return both.withColumn("problem", problem).where("problem is not null").select(
        "tag", "problem", "served_count", "post_count", "served_time", "post_time"
    )


def evolve_serving_tables(serving: DataFrame, changelog: DataFrame, pattern: str = STATS_TOPIC_PATTERN) -> DataFrame:
    """Column layout of every serving table after creation of missing tables and column evolution.

    The layout is the existing table's columns, then every record value field
    the table lacks, in record order; types are Spark SQL type names.
    """
    layout: list[tuple[str, str]] = [
        (f.name, f.dataType.simpleString()) for f in serving.schema.fields if f.name != "table_name"
    ]
    known = {name for name, _ in layout}
    for f in changelog.schema.fields:
        if f.name not in RECORD_ORIGIN and f.name not in known:
            layout.append((f.name, f.dataType.simpleString()))
            known.add(f.name)
    tables = (
        serving.select("table_name")
        .unionByName(changelog.filter(topic_matches("topic", pattern)).select(F.col("topic").alias("table_name")))
        .distinct()
    )
    columns = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), F.lit(i + 1).alias("position"), F.lit(kind.lower()).alias("data_type"))
            for i, (name, kind) in enumerate(layout)
        ]
    )
    return tables.select("table_name", F.explode(columns).alias("c")).select(
        "table_name", "c.column_name", F.col("c.position").cast("int").alias("position"), "c.data_type"
    )
