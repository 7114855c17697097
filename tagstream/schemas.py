"""Declared schemas of every table the jobs read or write.

Nothing is inferred: readers apply these types, so a stream and a batch read of
the same folder see the same columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

STR = T.StringType()
STR_ARRAY = T.ArrayType(T.StringType())

# A typed post as the post topic holds it, with its arrival columns.
POSTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("id", STR),
        T.StructField("lang", STR),
        T.StructField("text", STR),
        T.StructField("created_at", STR),
        T.StructField("hashtags", STR_ARRAY),
        T.StructField("mentions", STR_ARRAY),
        T.StructField("urls", STR_ARRAY),
    ]
)

POST_COLUMNS = [f.name for f in POSTS.fields]

# One landed feed line.
FEED_LINES = T.StructType(
    [
        T.StructField("file_name", STR),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("value", STR),
    ]
)

# The masking word list, one entry per line of the list file.
WORD_LIST = T.StructType(
    [
        T.StructField("line_no", T.IntegerType()),
        T.StructField("word", STR),
    ]
)

# Records of the statistics topics as the sink reads them.
STATS_CHANGELOG = T.StructType(
    [
        T.StructField("topic", STR),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("key", STR),
        T.StructField("tag", STR),
        T.StructField("count", T.LongType()),
        T.StructField("last_tweet_time", STR),
        T.StructField("top_lang", STR),
    ]
)

# The serving tables, all in one frame keyed by (table_name, tag).
SERVING_STATS = T.StructType(
    [
        T.StructField("table_name", STR),
        T.StructField("tag", STR),
        T.StructField("count", T.LongType()),
        T.StructField("last_tweet_time", STR),
    ]
)

# Statistics topics that the sink subscribes to, and the names of its two tables.
STATS_TOPIC_PATTERN = "hashtag-stats-.*"
LONGTERM_TABLE = "hashtag-stats-longterm"
RECENT_TABLE = "hashtag-stats-recent"


def post_defaults() -> dict[str, object]:
    """Defaults of the post record: empty text for strings, empty lists for entity arrays."""
    return {"id": "", "lang": "", "text": "", "created_at": "", "hashtags": [], "mentions": [], "urls": []}
