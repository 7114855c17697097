"""Withdrawal of deleted posts from everything that was published.

``notices`` has one column, ``id``: the posts whose authors deleted them.  A notice
holds for every delivery of a post, later ones included, so keep the notices and
filter each new batch with :func:`remaining_posts`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream import schemas
from tagstream.operators.sink import apply_upserts
from tagstream.operators.stats import minute_counts, post_hashtag_pairs, published_updates
from tagstream.session import work_root

UPDATE, DELETE = "update", "delete"


def remaining_posts(posts: DataFrame, notices: DataFrame) -> DataFrame:
    """The rows of ``posts``, or of any table with their ids, that no notice withdraws."""
    return posts.join(notices.select("id"), "id", "left_anti").select(posts.columns)


def serving_corrections(posts: DataFrame, notices: DataFrame) -> DataFrame:
    """(table_name, tag, action, count, last_tweet_time): what the withdrawal changes in both serving tables.

    ``posts`` still holds the withdrawn posts.  Only tags whose row changes are
    listed: with their new values, or with nulls and the action ``delete`` if no row
    is left.  Without withdrawn posts the result is empty.
    """
    gone = notices.select("id").distinct().withColumn("withdrawn", F.lit(True))
    marked = posts.join(gone, "id", "left").withColumn("withdrawn", F.coalesce("withdrawn", F.lit(False)))
    stays = ~F.col("withdrawn")
    longterm = (
        post_hashtag_pairs(marked, "withdrawn")
        .groupBy("tag")
        .agg(
            F.count_if("withdrawn").alias("lost"),
            F.count_if(stays).alias("count"),
            F.max_by("created_at", F.when(stays, F.col("seq"))).alias("last_tweet_time"),
        )
        .where("lost > 0")
        .select(F.lit(schemas.LONGTERM_TABLE).alias("table_name"), "tag", F.when(F.col("count") > 0, F.col("count")).alias("count"), "last_tweet_time")
    )
    # Four branches read these counts; the checkpoint computes them once.
    work_root(posts.sparkSession)
    minutes = minute_counts(marked, extra=("withdrawn",)).checkpoint()
    left = minutes.where(stays)
    before = published_updates(minutes, minutes).select("tag", F.struct("count", "last_tweet_time").alias("before"))
    after = published_updates(left, left).select("tag", F.struct("count", "last_tweet_time").alias("after"))
    recent = before.join(after, "tag", "left").where(~F.col("before").eqNullSafe(F.col("after")))
    changed = longterm.unionByName(recent.select(F.lit(schemas.RECENT_TABLE).alias("table_name"), "tag", "after.*"))
    action = F.when(F.col("count").isNull(), DELETE).otherwise(UPDATE)
    return changed.select("table_name", "tag", action.alias("action"), "count", "last_tweet_time")


def correct_serving_tables(tables: DataFrame, corrections: DataFrame) -> DataFrame:
    """The serving tables (table_name, tag, fields ...) after :func:`serving_corrections`; repeating it changes nothing."""
    deleted = corrections.where(F.col("action") == DELETE).select("table_name", "tag")
    updates = corrections.where(F.col("action") == UPDATE).drop("action")
    return apply_upserts(tables.join(deleted, ["table_name", "tag"], "left_anti"), updates)


def withdraw_posts(posts: DataFrame, sanitized: DataFrame, tables: DataFrame, notices: DataFrame, out: str) -> DataFrame:
    """Write the post table, the sanitized posts and the serving tables without the withdrawn posts to new folders under ``out``.

    Returns the corrections made to the serving tables, which are stored there too.
    """
    spark = posts.sparkSession
    remaining_posts(posts, notices).write.partitionBy("lang").parquet(f"{out}/posts")
    remaining_posts(sanitized, notices).write.partitionBy("lang").parquet(f"{out}/sanitized")
    serving_corrections(posts, notices).write.parquet(f"{out}/corrections")
    corrections = spark.read.parquet(f"{out}/corrections")
    correct_serving_tables(tables, corrections).write.parquet(f"{out}/serving")
    return corrections
