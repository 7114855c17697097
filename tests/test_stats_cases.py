"""Statistics on six posts built here: case folding, repeats, the sign, a quiet
tag, an old post arriving last and clock readings on and off a minute."""

from __future__ import annotations

import datetime as dt

import pytest

from tagstream.operators import stats

DAY = "2025-06-02"


def _posts(spark):
    rows = [
        (1, "11:50:10", "11:50:09", ["old"]),
        (2, "11:55:50", "11:55:49", ["a"]),
        (3, "11:58:10", "11:58:09", ["A", "a", "#a"]),
        (4, "11:59:10", "11:59:09", []),
        (5, "12:00:10", "12:00:09", ["a"]),
        (6, "12:00:20", "11:40:00", ["a"]),
    ]
    data = [
        (seq, dt.datetime.fromisoformat(f"{DAY}T{ingest}"), str(seq), "en", "", f"{DAY}T{created}.000Z", tags, [], [])
        for seq, ingest, created, tags in rows
    ]
    schema = (
        "seq bigint, ingest_ts timestamp, id string, lang string, text string, created_at string, "
        "hashtags array<string>, mentions array<string>, urls array<string>"
    )
    return spark.createDataFrame(data, schema)


def _t(hms):
    return f"{DAY}T{hms}.000Z"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_longterm(spark):
    got = _rows(stats.hashtag_stats_longterm(_posts(spark)))
    assert got == sorted([("a", 4, _t("11:40:00")), ("#a", 1, _t("11:58:09")), ("old", 1, _t("11:50:09"))])


def test_recent_at_half_minute(spark):
    got = _rows(stats.hashtag_stats_recent(_posts(spark), f"{DAY}T12:00:30Z"))
    assert got == sorted([("a", 2, _t("12:00:09")), ("#a", 1, _t("11:58:09"))])


def test_recent_on_whole_minute_is_empty(spark):
    assert _rows(stats.hashtag_stats_recent(_posts(spark), f"{DAY}T12:00:00Z")) == []


def test_recent_live(spark):
    got = _rows(stats.hashtag_stats_recent_live(_posts(spark)))
    assert got == sorted([("a", 2, _t("12:00:09")), ("#a", 1, _t("11:58:09")), ("old", 1, _t("11:50:09"))])


def test_changelog_runs_one_two_three(spark):
    got = _rows(stats.hashtag_stats_changelog(_posts(spark)))
    a = [r for r in got if r[1] == "a"]
    assert [r[2] for r in sorted(a)] == [1, 2, 3, 4]


def test_hopping_counts_sum_to_five_times_the_pairs(spark):
    posts = _posts(spark)
    pairs = stats.post_hashtag_pairs(posts).count()
    total = sum(r["count"] for r in stats.hashtag_stats_hopping(posts).collect())
    assert total == 5 * pairs


@pytest.mark.parametrize("rows_per_range", [1, 2, 3])
def test_changelog_by_seq_range_equals_one_window(spark, rows_per_range):
    posts = _posts(spark)
    assert _rows(stats.hashtag_stats_changelog(posts, rows_per_range)) == _rows(stats.hashtag_stats_changelog(posts))
