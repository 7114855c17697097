"""Serving tables: repeated upserts, their order, and new fields."""

from __future__ import annotations

import tempfile

from conftest import rows_of
from tagstream.operators import sink
from tagstream.streaming import output

SCHEMA = "tag string, count bigint, last_tweet_time string"


def test_repeated_batches_change_nothing(spark):
    root = tempfile.mkdtemp(prefix="tagstream-serving-")
    output.seed_serving_tables(spark.createDataFrame([("t", "a", 5, "x"), ("t", "b", 1, "y")], "table_name string, " + SCHEMA), root)
    batch = spark.createDataFrame([("a", 6, "z"), ("c", 1, "w")], SCHEMA)
    output.write_upserts(batch, root, "t", 0)
    output.write_upserts(batch, root, "t", 0)
    assert rows_of(output.read_serving_table(spark, root, "t")) == [("t", "a", 6, "z"), ("t", "b", 1, "y"), ("t", "c", 1, "w")]
    output.write_upserts(spark.createDataFrame([("b", 2, "v")], SCHEMA), root, "t", 1)
    output.write_upserts(batch, root, "t", 0)
    assert rows_of(output.read_serving_table(spark, root, "t")) == [("t", "a", 6, "z"), ("t", "b", 2, "v"), ("t", "c", 1, "w")]


def test_updates_keep_the_fields_they_lack(spark):
    root = tempfile.mkdtemp(prefix="tagstream-serving-")
    output.write_upserts(spark.createDataFrame([("a", 1, "en"), ("b", 1, "de")], "tag string, count long, top_lang string"), root, "t", 0)
    output.write_upserts(spark.createDataFrame([("a", 2)], "tag string, count long"), root, "t", 1)
    output.write_upserts(spark.createDataFrame([("b", None)], "tag string, top_lang string"), root, "t", 2)
    got = output.read_serving_tables(spark, root, ["t"], ["tag", "count", "top_lang"])
    assert rows_of(got) == [("a", 2, "en"), ("b", 1, None)]


def test_upsert_stats_small_changelog(spark):
    serving = spark.createDataFrame(
        [("hashtag-stats-longterm", "a", 3, "t0"), ("hashtag-stats-longterm", "b", 9, "t0")],
        "table_name string, " + SCHEMA,
    )
    cols = "topic string, topic_partition int, topic_offset bigint, record_ts timestamp, key string, tag string, count bigint, last_tweet_time string, top_lang string"
    changelog = spark.createDataFrame(
        [
            ("hashtag-stats-longterm", 0, 1, None, "a", "a", 4, "t1", None),
            ("hashtag-stats-longterm", 0, 2, None, "a", "a", 5, "t2", "en"),
            ("hashtag-stats-longterm", 0, 2, None, "a", "a", 5, "t2", "en"),
            ("hashtag-stats-longterm", 0, 3, None, "a", None, None, None, None),
            ("hashtag-stats-hourly", 1, 0, None, "c", "c", 1, "t3", None),
            ("Hashtag-Stats-longterm", 0, 9, None, "b", "b", 100, "t9", None),
            ("hashtag-stats", 0, 9, None, "b", "b", 100, "t9", None),
        ],
        cols,
    )
    got = rows_of(sink.upsert_stats(serving, changelog))
    assert got == sorted(
        [
            ("hashtag-stats-longterm", "a", 5, "t2", "en"),
            ("hashtag-stats-longterm", "b", 9, "t0", None),
            ("hashtag-stats-hourly", "c", 1, "t3", None),
        ],
        key=repr,
    )
    again = sink.apply_upserts(
        sink.upsert_stats(serving, changelog).drop("top_lang"), sink.latest_updates(changelog).drop("top_lang")
    )
    assert rows_of(again) == rows_of(sink.upsert_stats(serving, changelog).drop("top_lang"))


def test_second_upsert_keeps_added_columns(spark):
    serving = spark.createDataFrame(
        [("hashtag-stats-longterm", "a", 1, "t", "en")], "table_name string, tag string, count bigint, last_tweet_time string, top_lang string"
    )
    none = spark.createDataFrame(
        [], "topic string, topic_partition int, topic_offset bigint, record_ts timestamp, key string, tag string, count bigint, last_tweet_time string, top_lang string"
    )
    assert [r.top_lang for r in sink.upsert_stats(serving, none).collect()] == ["en"]


def test_topic_with_a_line_break_does_not_match(spark):
    topics = spark.createDataFrame([("hashtag-stats-a",), ("hashtag-stats-a\n",)], "topic string")
    assert [r[0] for r in topics.select(sink.topic_matches("topic")).collect()] == [True, False]


def test_largest_offset_wins_across_batches(spark):
    root, ordered = tempfile.mkdtemp(prefix="tagstream-serving-"), SCHEMA + ", place bigint"
    output.write_upserts(spark.createDataFrame([("a", 10, "new", 10), ("a", 9, "older", 9), ("b", 1, "y", 1)], ordered), root, "t", 0, "place")
    output.write_upserts(spark.createDataFrame([("a", 5, "old", 5)], ordered), root, "t", 1, "place")
    assert rows_of(output.read_serving_table(spark, root, "t")) == [("t", "a", 10, "new"), ("t", "b", 1, "y")]


def test_upserts_add_new_fields_and_keep_others(spark):
    old = spark.createDataFrame([("t", "a", 1, "en"), ("t", "b", 2, "de")], "table_name string, tag string, count bigint, top_lang string")
    new = spark.createDataFrame([("t", "a", None, 7), ("t", "c", 3, 8)], "table_name string, tag string, count bigint, likes bigint")
    got = sink.apply_upserts(old, new)
    assert got.columns == ["table_name", "tag", "count", "top_lang", "likes"]
    assert rows_of(got) == [("t", "a", None, "en", 7), ("t", "b", 2, "de", None), ("t", "c", 3, None, 8)]
