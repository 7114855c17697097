"""Reports over the post stream beyond the two published statistics.

Rankings keep only their top rows (the limit is the report); approximate
reports use mergeable sketches so that memory stays bounded however many
posts or tags there are.
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream.functions.hashtags import normalize_tags
from tagstream.functions.timeparse import HOUR_US, MINUTE_US, floor_ts, parse_created_at
from tagstream.operators.stats import _ts_lit, hashtag_stats_longterm, hashtag_stats_tumbling, post_hashtag_pairs
from tagstream.schemas import POST_COLUMNS
from tagstream.session import work_root


def _ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank`` 1..n (a top-n scan, then a window over n rows)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_hashtags_longterm(posts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` tags used by the most posts; ties by tag in code point order."""
    stats = hashtag_stats_longterm(posts)
    return _ranked(stats, [F.col("count").desc(), F.col("tag").asc()], n).select("rank", "tag", "count")


def top_hashtags_per_window(posts: DataFrame, n: int = 3, size_min: int = 5) -> DataFrame:
    """The ``n`` most used tags in each tumbling window.

    ``row_number() <= n`` is planned with a partial window-group limit before
    the shuffle, so each window's ranking sees at most ``n`` rows per input
    partition.
    """
    counts = hashtag_stats_tumbling(posts, size_min)
    w = Window.partitionBy("window_start").orderBy(F.col("count").desc(), F.col("tag").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select("window_start", "rank", "tag", "count")
    )


def distinct_hashtags_per_window_approx(posts: DataFrame, size_min: int = 5, lg_config_k: int = 14) -> DataFrame:
    """Posts per tumbling window and an HLL estimate of its distinct tags.

    ``lg_config_k=14`` gives a relative standard error near 0.8 %; small
    windows stay in the sketch's exact list mode.
    """
    win = F.window("ingest_ts", f"{size_min} minutes")
    exploded = posts.select("ingest_ts", F.posexplode_outer(normalize_tags("hashtags")).alias("pos", "tag"))
    return (
        exploded.groupBy(win.alias("w"))
        .agg(
            F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("posts"),
            F.hll_sketch_estimate(F.hll_sketch_agg("tag", lg_config_k)).alias("distinct_tags"),
        )
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "posts", "distinct_tags")
    )


def _misra_gries(counters: int):
    """Per-partition Misra-Gries summary over Arrow batches of one ``tag`` column.

    Each batch is counted vectorised and merged into at most ``counters``
    counters: whenever more remain, the (counters + 1)-th largest value is
    subtracted from all and non-positive ones are dropped.  Estimates never
    exceed the true count and fall short by at most n / (counters + 1).
    """

    def summarize(batches):
        summary = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            summary = summary.add(pdf["tag"].value_counts(), fill_value=0)
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({"tag": summary.index.astype(object), "c": summary.values.astype("int64")})
        yield pd.concat([out, pd.DataFrame({"tag": [None], "c": [rows]})], ignore_index=True)

    return summarize


def hashtag_heavy_hitters_approx(posts: DataFrame, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Tags making up at least ``support`` of all (post, tag) uses, found in one pass.

    Partition summaries are merged by adding counters; the merged estimate
    undercounts by at most N / (k + 1) < ``error`` * N, so reporting every tag
    whose estimate reaches (support - error) * N returns all tags at or above
    ``support`` and none below ``support - error``.
    """
    counters = math.ceil(1 / error)
    tags = post_hashtag_pairs(posts).select("tag")
    summaries = tags.mapInPandas(_misra_gries(counters), "tag string, c long")
    merged = summaries.groupBy("tag").agg(F.sum("c").alias("est"))
    # The filter needs the total from the same summaries; checkpointing the
    # merged counters (at most k per partition) keeps the data to one pass.
    work_root(posts.sparkSession)
    merged = merged.checkpoint()
    total = merged.filter(F.col("tag").isNull()).agg(F.sum("est")).scalar()
    return merged.filter(F.col("tag").isNotNull() & (F.col("est") >= F.lit(support - error) * total)).select(
        "tag", F.col("est").cast("long").alias("est_count")
    )


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """The first delivery (smallest seq) of each post id, with the number of deliveries."""
    cols = [c for c in POST_COLUMNS if c in posts.columns]
    return (
        posts.groupBy("id")
        .agg(F.min_by(F.struct(*cols), "seq").alias("first"), F.count(F.lit(1)).alias("deliveries"))
        .select(*[F.col(f"first.{c}").alias(c) for c in cols], "deliveries")
    )


def dedup_hashtag_stats_longterm(posts: DataFrame) -> DataFrame:
    """All-time tag statistics counting each post id once (its first delivery)."""
    firsts = deduplicate_posts(posts.select("seq", "ingest_ts", "id", "created_at", "hashtags")).drop("deliveries")
    return hashtag_stats_longterm(firsts)


def hashtag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Posts carrying each unordered pair of different tags, tag_a < tag_b in code point order.

    Pairs are generated from one post's own tag array (bounded by the post's
    length), then counted with partial aggregation.
    """
    tags = normalize_tags("hashtags")
    pairs = F.flatten(
        F.transform(
            tags,
            lambda a, i: F.transform(
                F.slice(tags, i + 2, F.greatest(F.size(tags), F.lit(1))),
                lambda b: F.struct(F.least(a, b).alias("tag_a"), F.greatest(a, b).alias("tag_b")),
            ),
        )
    )
    return (
        posts.filter(F.size("hashtags") > 1)
        .select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def related_hashtags(posts: DataFrame, most: int = 5) -> DataFrame:
    """For each tag, the ``most`` tags with the largest share of posts carrying both among those carrying either."""
    pairs = hashtag_cooccurrence(posts)
    uses = post_hashtag_pairs(posts).groupBy("tag").agg(F.count(F.lit(1)).alias("uses"))
    similar = (
        pairs.join(uses.select(F.col("tag").alias("tag_a"), F.col("uses").alias("uses_a")), "tag_a")
        .join(uses.select(F.col("tag").alias("tag_b"), F.col("uses").alias("uses_b")), "tag_b")
        .withColumn("similarity", F.col("posts") / (F.col("uses_a") + F.col("uses_b") - F.col("posts")))
    )
    both_ways = F.explode(F.array(
        F.struct(F.col("tag_a").alias("tag"), F.col("tag_b").alias("related_tag")),
        F.struct(F.col("tag_b").alias("tag"), F.col("tag_a").alias("related_tag")),
    ))
    nearest = Window.partitionBy("tag").orderBy(F.desc("similarity"), "related_tag")
    return (
        similar.select(both_ways.alias("t"), "posts", "similarity").select("t.*", "posts", "similarity")
        .withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= most)
        .select("tag", "rank", "related_tag", "posts", "similarity")
    )


def _joined_groups(links: DataFrame) -> DataFrame:
    """(tag, root): the root of each tag's group, where ``links`` (tag, next) lead every tag to one other or to itself.

    The only circles are pairs of tags that lead to each other.  Each round doubles
    the length of the way that a link stands for, so even a chain through a million
    tags takes 20 rounds.  A round's links are written to the checkpoint folder.
    """
    work_root(links.sparkSession)
    back = links.select(F.col("tag").alias("next"), F.col("next").alias("after"))
    ends_here = (F.col("after") == F.col("tag")) & (F.col("tag") < F.col("next"))
    links = links.join(back, "next").select("tag", F.when(ends_here, F.col("tag")).otherwise(F.col("next")).alias("next")).checkpoint()
    while True:
        ahead = links.select(F.col("tag").alias("next"), F.col("next").alias("after"))
        further = links.join(ahead, "next").select("tag", F.col("after").alias("next"), (F.col("after") != F.col("next")).alias("moved")).checkpoint()
        links = further.select("tag", "next")
        if further.where("moved").isEmpty():
            return links.withColumnRenamed("next", "root")


def hashtag_topics(posts: DataFrame) -> DataFrame:
    """(tag, topic, topic_tags, topic_posts): tags grouped by links from each tag to its most closely related one.

    A topic is named after its most used tag.  ``topic_posts`` counts the posts that
    carry any of its tags, each once.
    """
    closest = related_hashtags(posts, 1).select("tag", F.col("related_tag").alias("next"))
    pairs = post_hashtag_pairs(posts)
    uses = pairs.groupBy("tag").agg(F.count(F.lit(1)).alias("uses"))
    links = uses.join(closest, "tag", "left").select("tag", F.coalesce("next", "tag").alias("next"))
    groups = _joined_groups(links)
    # The largest count first, then the first tag in code point order.
    most_used = F.min(F.struct((-F.col("uses")).alias("rank"), "tag"))
    topics = groups.join(uses, "tag").groupBy("root").agg(most_used.alias("top"), F.count(F.lit(1)).alias("topic_tags"))
    carried = pairs.select("seq", "tag").join(groups, "tag").select("seq", "root").distinct()
    sizes = carried.groupBy("root").agg(F.count(F.lit(1)).alias("topic_posts"))
    return groups.join(topics.join(sizes, "root"), "root").select("tag", F.col("top.tag").alias("topic"), "topic_tags", "topic_posts")


def hashtags_by_lang(posts: DataFrame) -> DataFrame:
    """Posts per (language, tag)."""
    pairs = post_hashtag_pairs(posts, "lang")
    return pairs.groupBy("lang", "tag").agg(F.count(F.lit(1)).alias("posts"))


def ingest_lag_quantiles_approx(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC hour of ingest_ts: posts with a readable creation time and approximate lag quantiles (seconds)."""
    created = parse_created_at("created_at")
    lag = (F.unix_micros("ingest_ts") - F.unix_micros("created_ts")) / F.lit(1_000_000.0)
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return (
        posts.select("ingest_ts", created.alias("created_ts"))
        .filter(F.col("created_ts").isNotNull())
        .select(floor_ts("ingest_ts", HOUR_US).alias("hour"), lag.alias("lag"))
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("posts"), q.alias("q"))
        .select("hour", "posts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
    )


def ingest_rate_per_minute(posts: DataFrame) -> DataFrame:
    """Per UTC minute of ingest_ts: posts, tag uses, distinct languages and distinct ids."""
    return (
        posts.select(floor_ts("ingest_ts", MINUTE_US).alias("minute"), "lang", "id", F.size(normalize_tags("hashtags")).alias("n_tags"))
        .groupBy("minute")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.sum("n_tags").cast("long").alias("tag_uses"),
            F.countDistinct("lang").alias("langs"),
            F.countDistinct("id").alias("ids"),
        )
    )


def trending_hashtags(posts: DataFrame, day: dt.date | str, n: int = 20) -> DataFrame:
    """Tags whose use in the day's last hour most exceeds their hourly rate over the rest of the day.

    score = recent / (base / 23 + 1), over tags used at least once in the last hour.
    """
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    last_hour = start + dt.timedelta(hours=23)
    end = start + dt.timedelta(days=1)
    pairs = post_hashtag_pairs(
        posts.filter((F.col("ingest_ts") >= _ts_lit(start)) & (F.col("ingest_ts") < _ts_lit(end)))
    )
    counts = pairs.groupBy("tag").agg(
        F.count_if(F.col("ingest_ts") >= _ts_lit(last_hour)).alias("recent"),
        F.count_if(F.col("ingest_ts") < _ts_lit(last_hour)).alias("base"),
    )
    scored = counts.filter(F.col("recent") >= 1).withColumn(
        "score", F.col("recent") / (F.col("base") / F.lit(23.0) + F.lit(1.0))
    )
    return _ranked(scored, [F.col("score").desc(), F.col("tag").asc()], n).select("rank", "tag", "recent", "base", "score")


def new_hashtags_per_hour(posts: DataFrame) -> DataFrame:
    """Tags whose first post (smallest seq) falls in each UTC hour of ingest_ts."""
    firsts = post_hashtag_pairs(posts).groupBy("tag").agg(F.min_by("ingest_ts", "seq").alias("first_ts"))
    return firsts.groupBy(floor_ts("first_ts", HOUR_US).alias("hour")).agg(F.count(F.lit(1)).alias("new_tags"))


def tag_spelling_variants(posts: DataFrame) -> DataFrame:
    """Per lower-case tag, each spelling it was written in and the posts using that spelling.

    Shows which spellings merge into one counted key (``Spark``, ``SPARK`` and
    ``spark`` all count as ``spark``), for example behind the hottest tag.
    """
    spellings = posts.select("seq", F.explode(F.array_distinct(F.coalesce("hashtags", F.array().cast("array<string>")))).alias("spelling"))
    return spellings.groupBy(F.lower("spelling").alias("tag"), "spelling").agg(F.count(F.lit(1)).alias("posts"))
