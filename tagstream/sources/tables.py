"""Batch readers for the Parquet tables in one folder.

Each reader projects the declared columns in their declared types, so Parquet
column pruning and filter pushdown apply to everything downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream import schemas


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``{folder}/{name}.parquet``; with a schema, cast to exactly its columns."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "posts", schemas.POSTS)


def read_feed_lines_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines", schemas.FEED_LINES)


def read_word_list(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "word_list", schemas.WORD_LIST)


def read_stats_changelog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stats_changelog", schemas.STATS_CHANGELOG)


def read_serving_stats(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "serving_stats", schemas.SERVING_STATS)
