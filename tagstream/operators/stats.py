"""Hashtag statistics: all-time, windowed, recent and their changelogs.

Every statistic keys a post by its normalised tags (lower case, ``#`` kept,
once per post).  ``count`` is the number of post rows carrying the tag and
``last_tweet_time`` is the ``created_at`` text, verbatim, of the row processed
last (largest ``seq``) - not the latest time, so it can move backwards.

Aggregates use ``max_by`` so that Spark plans them as partial + final hash
aggregates: a tag used by a large share of all posts is combined map-side and
never sent whole to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.functions.hashtags import normalize_tags
from tagstream.functions.timeparse import MINUTE_US, floor_ts, on_boundary, parse_created_at, plus_us
from tagstream.operators.ordered import DEFAULT_ROWS_PER_RANGE, running_count, running_max
from tagstream.session import work_root

WINDOW_SIZE_MIN = 5
WINDOW_ADVANCE_MIN = 1
# Default lateness of the windowed statistics: a window takes late rows until
# stream time is 24 h past its start.
DEFAULT_LATENESS = dt.timedelta(hours=24)

STATS_COLUMNS = ["tag", "count", "last_tweet_time"]
WINDOW_STATS_COLUMNS = ["window_start", "window_end", "tag", "count", "last_tweet_time"]
#: What :func:`minute_counts` and :func:`late_window_counts` return.
MINUTE_COUNTS = "tag string, slot timestamp, bseq long, n long, p struct<seq: long, ingest_ts: timestamp, created_at: string>"
WINDOW_COUNTS = "window_start timestamp, tag string, count long, last struct<seq: long, created_at: string>"


def _us(delta: dt.timedelta) -> int:
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def _minutes_us(minutes: int) -> int:
    return minutes * MINUTE_US


def _as_timestamp(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def _ts_lit(value: dt.datetime) -> Column:
    micros = int((value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def normalized_hashtags(posts: DataFrame) -> DataFrame:
    """One row per post: ``seq`` and its tags in order of first use."""
    return posts.select("seq", normalize_tags("hashtags").alias("tags"))


def post_hashtag_pairs(posts: DataFrame, *extra: str) -> DataFrame:
    """Re-key posts by tag: one row per (post, distinct tag); untagged posts give none."""
    cols = ["seq", "ingest_ts", "created_at", *[c for c in extra if c not in ("seq", "ingest_ts", "created_at")]]
    return posts.select(*cols, F.explode(normalize_tags("hashtags")).alias("tag")).select(
        "seq", "tag", *[c for c in cols if c != "seq"]
    )


def _stats_agg() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("count"),
        F.max_by("created_at", "seq").alias("last_tweet_time"),
    ]


def stats_by(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """count and last_tweet_time per key over (post, tag) rows."""
    return pairs.groupBy(*keys).agg(*_stats_agg())


def hashtag_stats_longterm(posts: DataFrame) -> DataFrame:
    """All-time statistics per tag: the long-term table."""
    return stats_by(post_hashtag_pairs(posts), ["tag"]).select(*STATS_COLUMNS)


def mention_stats_longterm(posts: DataFrame) -> DataFrame:
    """All-time statistics per mentioned account, counted like hashtags."""
    pairs = posts.select("seq", "created_at", F.explode(normalize_tags("mentions")).alias("username"))
    return stats_by(pairs, ["username"]).select("username", "count", "last_tweet_time")


def hashtag_stats_tumbling(posts: DataFrame, size_min: int = WINDOW_SIZE_MIN) -> DataFrame:
    """Statistics per tag in fixed epoch-aligned windows of record time."""
    pairs = post_hashtag_pairs(posts)
    win = F.window("ingest_ts", f"{size_min} minutes")
    return (
        pairs.groupBy(win.alias("w"), "tag")
        .agg(*_stats_agg())
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *STATS_COLUMNS)
    )


def hashtag_stats_hopping(
    posts: DataFrame, size_min: int = WINDOW_SIZE_MIN, advance_min: int = WINDOW_ADVANCE_MIN
) -> DataFrame:
    """Statistics per tag in every window of ``size_min`` minutes starting on each ``advance_min``.

    Windows are half-open and epoch-aligned, so each row falls in
    ``size_min / advance_min`` of them; no row is dropped for lateness.  Rows
    are first combined per (tag, advance slot) and only those aggregates are
    expanded to their windows, so a busy tag's many rows per minute become
    one row before the expansion.
    """
    step = _minutes_us(advance_min)
    slots = size_min // advance_min
    per_slot = (
        post_hashtag_pairs(posts)
        .groupBy("tag", floor_ts("ingest_ts", step).alias("slot"))
        .agg(F.count(F.lit(1)).alias("n"), F.max_by(F.struct("seq", "created_at"), "seq").alias("p"))
    )
    windows = per_slot.select(
        "tag", "n", "p", "slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("k")
    ).select(
        "tag", "n", "p", F.timestamp_micros(F.unix_micros("slot") - F.col("k") * F.lit(step)).alias("window_start")
    )
    return (
        windows.groupBy("window_start", "tag")
        .agg(F.sum("n").cast("long").alias("count"), F.max_by("p.created_at", "p.seq").alias("last_tweet_time"))
        .withColumn("window_end", plus_us("window_start", _minutes_us(size_min)))
        .select(*WINDOW_STATS_COLUMNS)
    )


def current_window(now: dt.datetime | str, size_min: int = WINDOW_SIZE_MIN, advance_min: int = WINDOW_ADVANCE_MIN):
    """The window about to close at ``now``: the one whose end lies strictly in (now, now + advance).

    Returns (start, end), or None when ``now`` is on an advance boundary.
    """
    now = _as_timestamp(now)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    advance = dt.timedelta(minutes=advance_min)
    offset = (now - epoch) % advance
    if offset == dt.timedelta(0):
        return None
    end = now - offset + advance
    return end - dt.timedelta(minutes=size_min), end


def recent_posts(posts: DataFrame, now: dt.datetime | str, size_min: int = WINDOW_SIZE_MIN) -> DataFrame:
    """Posts seen by ``now`` whose readable creation time is later than ``now - size`` (future passes)."""
    now = _as_timestamp(now)
    cutoff = now - dt.timedelta(minutes=size_min)
    created = parse_created_at("created_at")
    return (
        posts.filter(F.col("ingest_ts") <= _ts_lit(now))
        .withColumn("created_ts", created)
        .filter(F.col("created_ts") > _ts_lit(cutoff))
    )


def hashtag_stats_recent(
    posts: DataFrame,
    now: dt.datetime | str,
    size_min: int = WINDOW_SIZE_MIN,
    advance_min: int = WINDOW_ADVANCE_MIN,
) -> DataFrame:
    """Recent statistics as published at one clock reading.

    Only recent posts (:func:`recent_posts`) count, and only in the window
    about to close; when ``now`` is on a boundary no window qualifies and the
    result is empty.
    """
    window = current_window(now, size_min, advance_min)
    recent = recent_posts(posts, now, size_min)
    if window is None:
        recent = recent.filter(F.lit(False))
    else:
        start, end = window
        recent = recent.filter((F.col("ingest_ts") >= _ts_lit(start)) & (F.col("ingest_ts") < _ts_lit(end)))
    return stats_by(post_hashtag_pairs(recent), ["tag"]).select(*STATS_COLUMNS)


def admitted_pairs(posts: DataFrame, size_min: int = WINDOW_SIZE_MIN, extra: tuple[str, ...] = ()) -> DataFrame:
    """(post, tag) rows that the recent statistics admit when each post's clock is its own ingest_ts."""
    created = parse_created_at("created_at")
    return post_hashtag_pairs(
        posts.filter(created > plus_us("ingest_ts", -_minutes_us(size_min))), *extra
    )


def minute_counts(
    posts: DataFrame, size_min: int = WINDOW_SIZE_MIN, advance_min: int = WINDOW_ADVANCE_MIN, extra: tuple[str, ...] = ()
) -> DataFrame:
    """(tag, slot, bseq, n, p): what the recent statistics need of the posts, counted per tag and advance slot.

    ``n`` is the number of admitted rows and ``p`` the (seq, ingest_ts, created_at)
    of the one processed last.  A row on an advance boundary, which publishes
    nothing, has a line of its own with ``bseq`` its seq; ``bseq`` is null otherwise.
    Posts that differ in the columns ``extra`` are counted apart.
    """
    step = _minutes_us(advance_min)
    boundary_seq = F.when(on_boundary("ingest_ts", step), F.col("seq")).alias("bseq")
    return (
        admitted_pairs(posts, size_min, extra)
        .groupBy("tag", floor_ts("ingest_ts", step).alias("slot"), boundary_seq, *extra)
        .agg(F.count(F.lit(1)).alias("n"), F.max_by(F.struct("seq", "ingest_ts", "created_at"), "seq").alias("p"))
    )


def published_updates(
    new: DataFrame, counted: DataFrame, size_min: int = WINDOW_SIZE_MIN, advance_min: int = WINDOW_ADVANCE_MIN
) -> DataFrame:
    """Per tag of ``new``, the last update the recent statistics publish, with the post that made it.

    Posts are processed in seq order with ``now`` = their own ingest_ts.  An
    admitted post updates its tag in each of its windows, but only the update
    for the window whose end lies strictly in (now, now + advance) is
    published, so the table keeps, per tag, the published update of the
    admitted post with the largest seq (call it p).  Its count is the number of
    admitted rows of the tag in p's window with seq <= p's seq.

    That count needs no per-row running count: every admitted row with a
    larger seq than p is on an advance boundary (otherwise it would have been
    published after p), and those rows have lines of their own.  Both inputs are
    :func:`minute_counts`; ``counted`` holds ``new`` and whatever came before it.
    They are joined by tag and slot, so a hot tag is never gathered into one task.

    Columns: tag, count, last_tweet_time, updated_seq, updated_at.
    """
    step = _minutes_us(advance_min)
    last = new.where(F.col("bseq").isNull()).groupBy("tag").agg(F.max_by(F.struct("p.*", "slot"), "p.seq").alias("p"))
    back = F.sequence(F.lit(0), F.lit(size_min // advance_min - 1))
    window_slots = last.select(
        "tag",
        F.col("p.created_at").alias("last_tweet_time"),
        F.col("p.seq").alias("updated_seq"),
        F.col("p.ingest_ts").alias("updated_at"),
        F.explode(F.transform(back, lambda k: F.timestamp_micros(F.unix_micros("p.slot") - k * F.lit(step)))).alias("slot"),
    )
    return (
        window_slots.join(counted.select("tag", "slot", "bseq", "n"), ["tag", "slot"])
        .where(F.col("bseq").isNull() | (F.col("bseq") <= F.col("updated_seq")))
        .groupBy("tag", "last_tweet_time", "updated_seq", "updated_at")
        .agg(F.sum("n").alias("count"))
        .select("tag", "count", "last_tweet_time", "updated_seq", "updated_at")
    )


def last_published_updates(
    posts: DataFrame, size_min: int = WINDOW_SIZE_MIN, advance_min: int = WINDOW_ADVANCE_MIN
) -> DataFrame:
    """:func:`published_updates` after all ``posts``, which are read once."""
    # Two branches read the counts, so Spark would build them twice; a reliable
    # checkpoint in the shared folder computes them once.
    work_root(posts.sparkSession)
    counts = minute_counts(posts, size_min, advance_min).checkpoint()
    return published_updates(counts, counts, size_min, advance_min)


def hashtag_stats_recent_live(
    posts: DataFrame, size_min: int = WINDOW_SIZE_MIN, advance_min: int = WINDOW_ADVANCE_MIN
) -> DataFrame:
    """What the recent table holds after the whole stream: each tag's last published update."""
    return last_published_updates(posts, size_min, advance_min).select(*STATS_COLUMNS)


def stale_recent_tags(
    posts: DataFrame, size_min: int = WINDOW_SIZE_MIN, advance_min: int = WINDOW_ADVANCE_MIN
) -> DataFrame:
    """Tags the recent table still shows though their last update is older than ``size`` before the stream's end."""
    end_us = posts.agg(F.max(F.unix_micros("ingest_ts"))).scalar()
    return (
        last_published_updates(posts, size_min, advance_min)
        .filter(F.unix_micros("updated_at") < end_us - F.lit(_minutes_us(size_min)))
        .select("tag", "count", "last_tweet_time", "updated_at")
    )


def recent_stats_series(
    posts: DataFrame,
    day: dt.date | str,
    offset: dt.timedelta = dt.timedelta(seconds=30),
    size_min: int = WINDOW_SIZE_MIN,
    advance_min: int = WINDOW_ADVANCE_MIN,
) -> DataFrame:
    """The recent statistics at every reading ``day + i * advance + offset`` of one UTC day.

    Each post is expanded only to the readings whose current window holds it
    (``size / advance`` of them), then filtered by that reading's clock and
    aggregated per (reading, tag).
    """
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    step = _minutes_us(advance_min)
    slots = size_min // advance_min
    created = parse_created_at("created_at")
    first_now = start + offset
    last_now = start + dt.timedelta(days=1) - dt.timedelta(minutes=advance_min) + offset
    # No window of the day reaches further back; this limit is pushed down to the scan.
    of_day = posts.filter(
        (F.col("ingest_ts") >= _ts_lit(first_now - dt.timedelta(minutes=size_min + advance_min))) & (F.col("ingest_ts") <= _ts_lit(last_now))
    )
    pairs = post_hashtag_pairs(of_day.withColumn("created_ts", created).filter(F.col("created_ts").isNotNull()), "created_ts")
    readings = (
        pairs.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
        .withColumn(
            "now",
            F.timestamp_micros(
                F.unix_micros(floor_ts("ingest_ts", step)) + F.lit(_us(offset)) + F.col("k") * F.lit(step)
            ),
        )
        .filter(
            (F.col("now") >= _ts_lit(first_now))
            & (F.col("now") <= _ts_lit(last_now))
            & (F.col("ingest_ts") <= F.col("now"))
            & (F.col("created_ts") > plus_us("now", -_minutes_us(size_min)))
        )
    )
    return stats_by(readings, ["now", "tag"]).select("now", *STATS_COLUMNS)


def hashtag_stats_changelog(
    posts: DataFrame, rows_per_range: int = DEFAULT_ROWS_PER_RANGE, before: DataFrame | None = None
) -> DataFrame:
    """The long-term changelog with caching off: one running update per (post, tag) in seq order.

    ``before`` holds the (tag, count) reached before the first of ``posts``.
    """
    pairs = post_hashtag_pairs(posts)
    counted = running_count(pairs, ["tag"], "seq", "count", rows_per_range, before)
    return counted.select("seq", "tag", "count", F.col("created_at").alias("last_tweet_time"))


def with_stream_time(posts: DataFrame, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Add ``stream_time``: the largest ingest_ts among rows with seq up to this one."""
    return running_max(posts, "seq", "ingest_ts", "stream_time", True, rows_per_range)


def late_window_counts(
    posts: DataFrame,
    size_min: int = WINDOW_SIZE_MIN,
    advance_min: int = WINDOW_ADVANCE_MIN,
    lateness: dt.timedelta = DEFAULT_LATENESS,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    earlier_us: int | None = None,
) -> DataFrame:
    """(window_start, tag, count, last) over rows that came while stream time < start + lateness.

    ``last`` is the (seq, created_at) of the row processed last.  ``earlier_us``
    is the stream time, in microseconds, reached before the first of ``posts``;
    results of consecutive parts of a stream then add up to those of the whole.
    """
    step = _minutes_us(advance_min)
    slots = size_min // advance_min
    timed = with_stream_time(posts.select("seq", "ingest_ts", "created_at", "hashtags"), rows_per_range)
    if earlier_us is not None:
        timed = timed.withColumn("stream_time", F.greatest("stream_time", F.timestamp_micros(F.lit(earlier_us))))
    pairs = post_hashtag_pairs(timed, "stream_time")
    return (
        pairs.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
        .withColumn("window_start", F.timestamp_micros(F.unix_micros(floor_ts("ingest_ts", step)) - F.col("k") * F.lit(step)))
        .filter(F.col("stream_time") < plus_us("window_start", _us(lateness)))
        .groupBy("window_start", "tag")
        .agg(F.count(F.lit(1)).alias("count"), F.max_by(F.struct("seq", "created_at"), "seq").alias("last"))
    )


def merged_window_counts(parts: DataFrame, size_min: int = WINDOW_SIZE_MIN) -> DataFrame:
    """Window statistics from the :func:`late_window_counts` of one or more parts of a stream."""
    return (
        parts.groupBy("window_start", "tag")
        .agg(F.sum("count").alias("count"), F.max_by("last.created_at", "last.seq").alias("last_tweet_time"))
        .withColumn("window_end", plus_us("window_start", _minutes_us(size_min)))
        .select(*WINDOW_STATS_COLUMNS)
    )


def hashtag_stats_hopping_late(
    posts: DataFrame,
    size_min: int = WINDOW_SIZE_MIN,
    advance_min: int = WINDOW_ADVANCE_MIN,
    lateness: dt.timedelta = DEFAULT_LATENESS,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> DataFrame:
    """Hopping statistics where a row counts in a window only while stream time < start + lateness."""
    return merged_window_counts(late_window_counts(posts, size_min, advance_min, lateness, rows_per_range), size_min)


def late_posts_dropped(
    posts: DataFrame,
    size_min: int = WINDOW_SIZE_MIN,
    advance_min: int = WINDOW_ADVANCE_MIN,
    lateness: dt.timedelta = DEFAULT_LATENESS,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> DataFrame:
    """Tagged posts that at least one of their windows drops for lateness, with how late they were."""
    step = _minutes_us(advance_min)
    slots = size_min // advance_min
    timed = with_stream_time(posts.select("seq", "ingest_ts", "hashtags"), rows_per_range)
    first_start = F.unix_micros(floor_ts("ingest_ts", step))
    limit_us = F.unix_micros("stream_time") - F.lit(_us(lateness))
    dropped = F.size(F.filter(F.sequence(F.lit(0), F.lit(slots - 1)), lambda k: first_start - k * F.lit(step) <= limit_us))
    return (
        timed.filter(F.size("hashtags") > 0)
        .withColumn("windows_dropped", dropped.cast("int"))
        .filter(F.col("windows_dropped") > 0)
        .select("seq", "ingest_ts", (F.col("stream_time") - F.col("ingest_ts")).alias("lag"), "windows_dropped")
    )


def stream_metrics(posts: DataFrame, rows_per_range: int = DEFAULT_ROWS_PER_RANGE, earlier_us: int | None = None) -> DataFrame:
    """One row of flow counts: posts, tag rows, untagged posts, unreadable creation times, late posts.

    ``earlier_us`` is the stream time, in microseconds, reached before the first of ``posts``.
    """
    previous = running_max(
        posts.select("seq", "ingest_ts", "created_at", "hashtags"), "seq", "ingest_ts", "prev_max", False, rows_per_range
    )
    if earlier_us is not None:
        previous = previous.withColumn("prev_max", F.greatest("prev_max", F.timestamp_micros(F.lit(earlier_us))))
    return previous.agg(
        F.count(F.lit(1)).alias("posts"),
        F.coalesce(F.sum(F.size(normalize_tags("hashtags"))), F.lit(0)).cast("long").alias("tag_rows"),
        F.count_if(F.size("hashtags") == 0).alias("posts_without_tags"),
        F.count_if(parse_created_at("created_at").isNull()).alias("bad_created_at"),
        F.count_if(F.col("ingest_ts") < F.col("prev_max")).alias("late_posts"),
    )


def bad_created_at_posts(posts: DataFrame) -> DataFrame:
    """Tagged posts whose creation time cannot be read; they count all-time but never as recent."""
    return posts.filter((F.size("hashtags") > 0) & parse_created_at("created_at").isNull()).select(
        "seq", "id", "created_at", normalize_tags("hashtags").alias("tags")
    )
