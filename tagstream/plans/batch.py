"""Batch jobs over a folder of tables (``posts``, ``feed_lines``, ``word_list``,
``stats_changelog``, ``serving_stats``), one function per report.

Every function takes ``(spark, tables_dir)``, reads whole tables and returns a
lazy DataFrame; nothing is collected.  Parameters that a report fixes (the
clock reading of the recent statistics, the day of the daily reports) are
module constants and keyword arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream import schemas
from tagstream.operators import analytics, ingest, sanitize, sink, stats
from tagstream.session import apply_defaults, fresh_dir
from tagstream.sources.tables import (
    read_feed_lines_table,
    read_posts,
    read_serving_stats,
    read_stats_changelog,
    read_word_list,
)

# The clock reading at which the recent statistics are published.
RECENT_NOW = "2025-06-02T12:00:30Z"
# The UTC day covered by the daily reports.
REPORT_DAY = "2025-06-02"
# When the statistics records got their second new field.
SECOND_RELEASE = "2025-06-02T12:00:00Z"


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_defaults(spark)
    return read_posts(spark, tables_dir)


# ---- keys and parsing -------------------------------------------------------

def normalized_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.normalized_hashtags(_posts(spark, tables_dir))


def post_hashtag_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.post_hashtag_pairs(_posts(spark, tables_dir))


def parse_created_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tagstream.functions.timeparse import parse_created_at as parse

    return _posts(spark, tables_dir).select(
        "seq", "created_at", parse("created_at").alias("created_ts")
    ).withColumn("valid", F.col("created_ts").isNotNull())


def bad_created_at_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.bad_created_at_posts(_posts(spark, tables_dir))


def recent_posts(spark: SparkSession, tables_dir: str, now: str = RECENT_NOW) -> DataFrame:
    return stats.recent_posts(_posts(spark, tables_dir), now).select("seq", "ingest_ts", "created_ts")


# ---- the two published statistics and their variants ----------------------

def hashtag_stats_longterm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.hashtag_stats_longterm(_posts(spark, tables_dir))


def hashtag_stats_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.hashtag_stats_changelog(_posts(spark, tables_dir))


def hashtag_stats_hopping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.hashtag_stats_hopping(_posts(spark, tables_dir))


def hashtag_stats_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.hashtag_stats_tumbling(_posts(spark, tables_dir))


def hashtag_stats_hopping_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.hashtag_stats_hopping_late(_posts(spark, tables_dir))


def late_posts_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.late_posts_dropped(_posts(spark, tables_dir))


def hashtag_stats_recent(spark: SparkSession, tables_dir: str, now: str = RECENT_NOW) -> DataFrame:
    return stats.hashtag_stats_recent(_posts(spark, tables_dir), now)


def hashtag_stats_recent_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.hashtag_stats_recent_live(_posts(spark, tables_dir))


def stale_recent_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.stale_recent_tags(_posts(spark, tables_dir))


def recent_stats_series(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return stats.recent_stats_series(_posts(spark, tables_dir), day)


def observe_stream_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.stream_metrics(_posts(spark, tables_dir))


def mention_stats_longterm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.mention_stats_longterm(_posts(spark, tables_dir))


# ---- analytics ---------------------------------------------------------------

def top_hashtags_longterm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_hashtags_longterm(_posts(spark, tables_dir))


def top_hashtags_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_hashtags_per_window(_posts(spark, tables_dir))


def distinct_hashtags_per_window_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.distinct_hashtags_per_window_approx(_posts(spark, tables_dir))


def hashtag_heavy_hitters_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.hashtag_heavy_hitters_approx(_posts(spark, tables_dir))


def dedup_hashtag_stats_longterm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.dedup_hashtag_stats_longterm(_posts(spark, tables_dir))


def deduplicate_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.deduplicate_posts(_posts(spark, tables_dir))


def hashtag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.hashtag_cooccurrence(_posts(spark, tables_dir))


def hashtags_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.hashtags_by_lang(_posts(spark, tables_dir))


def ingest_lag_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.ingest_lag_quantiles_approx(_posts(spark, tables_dir))


def ingest_rate_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.ingest_rate_per_minute(_posts(spark, tables_dir))


def trending_hashtags(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return analytics.trending_hashtags(_posts(spark, tables_dir), day)


def new_hashtags_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.new_hashtags_per_hour(_posts(spark, tables_dir))


def tag_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.tag_spelling_variants(_posts(spark, tables_dir))


def tail_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unmasked text of every post; seq gives the print order."""
    return _posts(spark, tables_dir).select("seq", "text")


# ---- masking -----------------------------------------------------------------

def sanitize_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sanitize.sanitize_posts(_posts(spark, tables_dir), read_word_list(spark, tables_dir), sanitize.MODE_LAST)


def sanitize_posts_all_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sanitize.sanitize_posts(_posts(spark, tables_dir), read_word_list(spark, tables_dir), sanitize.MODE_ALL)


def usable_word_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_defaults(spark)
    return sanitize.usable_word_list(read_word_list(spark, tables_dir))


def post_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sanitize.post_tokens(_posts(spark, tables_dir))


def listed_word_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sanitize.listed_word_hits(_posts(spark, tables_dir), read_word_list(spark, tables_dir))


def listed_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sanitize.listed_word_counts(_posts(spark, tables_dir), read_word_list(spark, tables_dir))


def masked_posts_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sanitize.masked_posts_by_lang(_posts(spark, tables_dir), read_word_list(spark, tables_dir))


# ---- feed ingest -------------------------------------------------------------

def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_defaults(spark)
    return read_feed_lines_table(spark, tables_dir)


def read_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.read_feed_lines(_feed(spark, tables_dir))


def ingest_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_feed(_feed(spark, tables_dir))


def recover_incomplete_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.recover_incomplete_posts(_feed(spark, tables_dir))


def shared_link_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.shared_link_stats(_feed(spark, tables_dir))


def feed_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.feed_field_profile(_feed(spark, tables_dir))


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.feed_rejects(_feed(spark, tables_dir))


def feed_line_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.feed_line_verdicts(_feed(spark, tables_dir))


def feed_relanded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.feed_relanded_files(_feed(spark, tables_dir))


def feed_repeated_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.feed_repeated_posts(_feed(spark, tables_dir))


def publish_posts_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the accepted feed posts partitioned by lang, then report what each partition holds.

    The report reads the written table back, so it shows what other jobs will
    read.  The table goes to a fresh folder under ``spark.checkpoint.dir``.
    """
    out = f"{fresh_dir(spark, 'publish_posts_by_lang')}/posts"
    posts = ingest.ingest_feed(_feed(spark, tables_dir))
    posts.write.partitionBy("lang").parquet(out)
    written = spark.read.schema(
        "file_name string, line_no bigint, ingest_ts timestamp, id string, text string, created_at string, "
        "hashtags array<string>, mentions array<string>, urls array<string>, lang string"
    ).option("basePath", out).parquet(out)
    # An empty lang is written as the null partition; the post table keeps it as "".
    return ingest.publish_posts_report(written.withColumn("lang", F.coalesce(F.col("lang"), F.lit(""))))


def redact_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The posts without account names."""
    return sanitize.transform_values(_posts(spark, tables_dir), sanitize.without_accounts)


def related_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.related_hashtags(_posts(spark, tables_dir))


def hashtag_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.hashtag_topics(_posts(spark, tables_dir))


# ---- sink --------------------------------------------------------------------

def route_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_defaults(spark)
    return sink.route_stats(read_stats_changelog(spark, tables_dir))


def compact_stats_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_defaults(spark)
    return sink.compact_stats_changelog(read_stats_changelog(spark, tables_dir))


def upsert_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_defaults(spark)
    return sink.upsert_stats(read_serving_stats(spark, tables_dir), read_stats_changelog(spark, tables_dir))


def serving_stats_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the serving tables showed at every moment of the changelog."""
    apply_defaults(spark)
    return sink.serving_history(read_serving_stats(spark, tables_dir), read_stats_changelog(spark, tables_dir))


def reconcile_longterm_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags whose served all-time statistics differ from a recount of the posts."""
    served = upsert_stats(spark, tables_dir).filter(F.col("table_name") == schemas.LONGTERM_TABLE)
    return sink.reconcile_stats(served, stats.hashtag_stats_longterm(_posts(spark, tables_dir)))


def upsert_new_stats_fields(spark: SparkSession, tables_dir: str, second_release: str = SECOND_RELEASE) -> DataFrame:
    """The serving tables after two releases of the long-term statistics that each bring a new field.

    The first, over the posts before ``second_release``, adds ``langs``; the second, for
    tags used since then, adds ``first_tweet_time``.
    """
    pairs = stats.post_hashtag_pairs(_posts(spark, tables_dir), "lang")
    since = F.lit(second_release).cast("timestamp")
    fields = [
        F.lit(schemas.LONGTERM_TABLE).alias("table_name"), F.count(F.lit(1)).alias("count"),
        F.max_by("created_at", "seq").alias("last_tweet_time"), F.countDistinct("lang").alias("langs"),
    ]
    first = pairs.filter(F.col("ingest_ts") < since).groupBy("tag").agg(*fields)
    second = pairs.groupBy("tag").agg(
        *fields, F.min_by("created_at", "seq").alias("first_tweet_time"), F.max("ingest_ts").alias("used")
    ).filter(F.col("used") >= since).drop("used")
    return sink.apply_upserts(sink.apply_upserts(read_serving_stats(spark, tables_dir), first), second)


def evolve_serving_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_defaults(spark)
    return sink.evolve_serving_tables(read_serving_stats(spark, tables_dir), read_stats_changelog(spark, tables_dir))


def _upsert_both(serving: DataFrame, posts: DataFrame) -> DataFrame:
    longterm = stats.hashtag_stats_longterm(posts).withColumn("table_name", F.lit(schemas.LONGTERM_TABLE))
    recent = stats.hashtag_stats_recent_live(posts).withColumn("table_name", F.lit(schemas.RECENT_TABLE))
    updates = longterm.unionByName(recent)
    return sink.apply_upserts(serving, updates).select("table_name", "tag", "count", "last_tweet_time")


def posts_to_serving_tables_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both statistics over the post table, upserted onto the serving tables (batch form)."""
    return _upsert_both(read_serving_stats(spark, tables_dir), _posts(spark, tables_dir))


def feed_to_serving_tables_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines -> posts -> sanitized posts -> both statistics -> serving tables (batch form)."""
    posts = ingest.feed_posts(_feed(spark, tables_dir))
    clean = sanitize.sanitize_posts(posts, read_word_list(spark, tables_dir))
    return _upsert_both(read_serving_stats(spark, tables_dir), clean)
