"""The seq-range path of the ordered helpers gives the same rows as a single window."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import rows_of
from tagstream.operators import stats
from tagstream.operators.ordered import running_count, running_max, running_sum
from tagstream.sources.tables import read_posts


@pytest.mark.parametrize("rows_per_range", [7, 100, 1000])
def test_running_values_by_range(spark, odd_dir, rows_per_range):
    posts = read_posts(spark, odd_dir)
    pairs = stats.post_hashtag_pairs(posts)
    simple = pairs.withColumn("n", F.row_number().over(Window.partitionBy("tag").orderBy("seq")).cast("long"))
    ranged = running_count(pairs, ["tag"], "seq", "n", rows_per_range)
    assert rows_of(ranged.select("seq", "tag", "n")) == rows_of(simple.select("seq", "tag", "n"))

    w = Window.orderBy("seq")
    for inclusive, frame in ((True, 0), (False, -1)):
        plain = posts.withColumn("m", F.max("ingest_ts").over(w.rowsBetween(Window.unboundedPreceding, frame)))
        split = running_max(posts, "seq", "ingest_ts", "m", inclusive, rows_per_range)
        assert rows_of(split.select("seq", "m")) == rows_of(plain.select("seq", "m"))


@pytest.mark.parametrize("rows_per_range", [50])
def test_lateness_jobs_by_range(spark, odd_dir, rows_per_range):
    posts = read_posts(spark, odd_dir)
    assert rows_of(stats.hashtag_stats_hopping_late(posts, rows_per_range=rows_per_range)) == rows_of(
        stats.hashtag_stats_hopping_late(posts)
    )
    assert rows_of(stats.late_posts_dropped(posts, rows_per_range=rows_per_range)) == rows_of(stats.late_posts_dropped(posts))
    assert rows_of(stats.stream_metrics(posts, rows_per_range)) == rows_of(stats.stream_metrics(posts))


def test_ranges_stay_small_when_numbers_come_in_far_apart_batches(spark):
    posts = spark.range(4000).selectExpr("id div 1000 * 1099511627776 + id % 1000 as seq", "id as value")
    got = running_max(posts, "seq", "value", "m", rows_per_range=300)
    assert got.where("m = value").count() == 4000


@pytest.mark.parametrize("rows_per_range", [1, 7, 1000])
def test_sums_of_values_that_come_in_bursts(spark, rows_per_range):
    rows = [(t, i, i % 5) for i, t in enumerate([0] * 20 + [10**12 + k // 3 for k in range(30)] + [10**15])]
    df = spark.createDataFrame(rows, "t long, i long, value long")
    for inclusive in (True, False):
        found = {r.i: r.total for r in running_sum(df, ["t", "i"], "t", "value", "total", inclusive, rows_per_range).collect()}
        assert found == {i: sum(v for *_, v in rows[: i + inclusive]) for i in range(len(rows))}
    assert running_sum(df.limit(0), ["t", "i"], "t", "value", "total").count() == 0
