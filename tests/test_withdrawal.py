"""Withdrawn posts leave every table, and the serving tables become what they would be without them."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from conftest import rows_of
from tagstream import schemas
from tagstream.operators import sanitize, stats, withdrawal
from tagstream.sources.tables import read_posts, read_word_list


def _served(posts):
    tables = {schemas.LONGTERM_TABLE: stats.hashtag_stats_longterm(posts), schemas.RECENT_TABLE: stats.hashtag_stats_recent_live(posts)}
    longterm, recent = (df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items())
    return longterm.unionByName(recent)


def test_tables_forget_withdrawn_posts(spark, tables_dir):
    posts, words = read_posts(spark, tables_dir), read_word_list(spark, tables_dir)
    notices = posts.where(F.col("id").endswith("3")).select("id")
    out = tempfile.mkdtemp(prefix="tagstream-withdrawal-") + "/out"
    corrections = withdrawal.withdraw_posts(posts, sanitize.sanitize_posts(posts, words), _served(posts), notices, out)
    left = posts.where(~F.col("id").endswith("3"))
    assert 0 < left.count() < posts.count()
    assert {r["action"] for r in corrections.select("action").distinct().collect()} == {"update", "delete"}

    served = spark.read.parquet(f"{out}/serving")
    assert rows_of(served) == rows_of(_served(left))
    for name, want in (("posts", left), ("sanitized", sanitize.sanitize_posts(left, words))):
        got = spark.read.schema(want.schema).parquet(f"{out}/{name}").withColumn("lang", F.coalesce("lang", F.lit("")))
        assert rows_of(got.select(want.columns)) == rows_of(want)

    assert rows_of(withdrawal.correct_serving_tables(served, corrections)) == rows_of(served)
    assert withdrawal.serving_corrections(left, notices).isEmpty()
    delivered_again = left.unionByName(posts.where(F.col("id").endswith("3")))
    assert rows_of(withdrawal.remaining_posts(delivered_again, notices)) == rows_of(left)
