"""Approximate reports checked against exact answers computed the plain way."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tagstream.operators import analytics, stats
from tagstream.functions.timeparse import parse_created_at
from tagstream.sources.tables import read_posts


def _folders():
    root = os.environ.get("TEST_DATA_DIR", "")
    return [os.path.join(root, d) for d in ("sf0.001", "sf0.01", "odd")]


@pytest.mark.parametrize("folder", _folders())
def test_distinct_tags_per_window(spark, folder):
    posts = read_posts(spark, folder)
    got = {r["window_start"]: (r["posts"], r["distinct_tags"]) for r in analytics.distinct_hashtags_per_window_approx(posts).collect()}
    pairs = stats.post_hashtag_pairs(posts)
    exact_tags = {
        r["w"]: r["n"]
        for r in pairs.groupBy(F.window("ingest_ts", "5 minutes").start.alias("w")).agg(F.countDistinct("tag").alias("n")).collect()
    }
    exact_posts = {r["w"]: r["n"] for r in posts.groupBy(F.window("ingest_ts", "5 minutes").start.alias("w")).agg(F.count("*").alias("n")).collect()}
    assert set(got) == set(exact_posts)
    for w, (n_posts, est) in got.items():
        assert n_posts == exact_posts[w]
        exact = exact_tags.get(w, 0)
        if exact < 100:
            assert est == exact
        else:
            assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", _folders())
def test_heavy_hitters(spark, folder):
    posts = read_posts(spark, folder)
    exact = {r["tag"]: r["count"] for r in stats.hashtag_stats_longterm(posts).collect()}
    n = sum(exact.values())
    got = {r["tag"]: r["est_count"] for r in analytics.hashtag_heavy_hitters_approx(posts).collect()}
    for tag, c in exact.items():
        if c >= 0.01 * n:
            assert tag in got
        if c < 0.009 * n:
            assert tag not in got
    for tag, est in got.items():
        assert abs(est - exact[tag]) <= 0.001 * n
        assert est <= exact[tag] + 0.001 * n


def test_heavy_hitters_summary_is_bounded(spark):
    # Many distinct tags in one partition force the summary to shrink; a hot tag must survive it.
    rows = [([f"t{i}"],) for i in range(30_000)] + [(["hot"],)] * 3_000
    df = spark.createDataFrame(rows, "hashtags array<string>").select(
        F.monotonically_increasing_id().alias("seq"), F.current_timestamp().alias("ingest_ts"),
        F.lit("t").alias("created_at"), "hashtags",
    ).coalesce(1)
    got = {r["tag"]: r["est_count"] for r in analytics.hashtag_heavy_hitters_approx(df).collect()}
    n = 33_000
    assert set(got) == {"hot"}
    assert 3_000 - 0.001 * n <= got["hot"] <= 3_000


@pytest.mark.parametrize("folder", _folders())
def test_lag_quantiles(spark, folder):
    posts = read_posts(spark, folder)
    got = {r["hour"]: r for r in analytics.ingest_lag_quantiles_approx(posts).collect()}
    lags = (
        posts.select("ingest_ts", parse_created_at("created_at").alias("c"))
        .filter(F.col("c").isNotNull())
        .select(
            F.date_trunc("hour", "ingest_ts").alias("hour"),
            ((F.unix_micros("ingest_ts") - F.unix_micros("c")) / 1e6).alias("lag"),
        )
        .collect()
    )
    by_hour = {}
    for r in lags:
        by_hour.setdefault(r["hour"], []).append(r["lag"])
    assert set(got) == set(by_hour)
    for hour, values in by_hour.items():
        values.sort()
        n = len(values)
        assert got[hour]["posts"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = got[hour][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (hour, col)
