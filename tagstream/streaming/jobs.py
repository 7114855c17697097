"""Structured Streaming jobs: ingest, masking, both statistics and the sink.

Every job reads a replayable source (a folder of files), keeps its position and
state in its own checkpoint, and publishes each micro-batch in one step
(:mod:`tagstream.streaming.output`).  A batch repeated after a failure changes
nothing, so in a chain of jobs output is neither lost nor doubled.

The transformations are the batch operators of :mod:`tagstream.operators`,
applied either to the streaming DataFrame (stateless steps, streaming
aggregation) or to each micro-batch.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tagstream import schemas
from tagstream.functions.feedjson import REJECTED
from tagstream.functions.timeparse import DAY_US
from tagstream.operators import ingest, sanitize, stats
from tagstream.streaming.output import publish_batch, write_upserts

# seq of a streamed post: batch_id * SEQ_BATCH_STRIDE + its arrival rank within the batch.
SEQ_BATCH_STRIDE = 1 << 40


@contextmanager
def shuffle_partitions(spark: SparkSession, partitions: int):
    """Use ``partitions`` shuffle (and state) partitions for queries started inside the block.

    A streaming query copies the session settings when it starts, and a
    stateful query keeps its number of state partitions for as long as its
    checkpoint lives, so this is the moment to size them: large for a cluster
    reading a large stream, small for a small one.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# ---- sources ------------------------------------------------------------------

# Files are read however old they are when they land; Spark's default skips
# those more than a week behind the newest one.
MAX_FILE_AGE = "36500d"


def read_post_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int = 1, schema: T.StructType = schemas.POSTS
) -> DataFrame:
    """The post table as a stream of its files, oldest first, a bounded number per trigger; ``schema`` may hold further fields."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(folder)
        .withColumn("lang", F.coalesce("lang", F.lit("")))
    )


def read_feed_stream(
    spark: SparkSession,
    landing_root: str,
    max_files_per_trigger: int = 1,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Landed feed files as a stream of (file_name, line_no, landed_at, value).

    Each file is read whole (a landing file holds a few minutes of feed) and
    split into lines, so every line keeps its 1-based number; ``file_name`` is
    its path below ``landing_root``.  ``landed_at`` is the arrival time from
    ``arrivals`` (file_name, landed_at), a landing log kept by the delivering
    system, and the file's modification time (millisecond precision) for files
    it does not list.  The file source records every file it has read in the
    checkpoint and never reads one twice.
    """
    root = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:/+", "/", landing_root.rstrip("/"))
    files = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", MAX_FILE_AGE)
        .load(landing_root)
        .select(
            "value",
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
        )
    )
    parts = files.select(
        F.regexp_replace("path", r"^.*?\Q" + root + r"\E/", "").alias("file_name"),
        "landed_at",
        F.split("value", "\n", -1).alias("lines"),
    )
    if arrivals is not None:
        logged = arrivals.select("file_name", F.col("landed_at").alias("logged_at"))
        parts = parts.join(logged, "file_name", "left").select(
            "file_name", F.coalesce("logged_at", "landed_at").alias("landed_at"), "lines"
        )
    exploded = parts.select("file_name", "landed_at", F.size("lines").alias("n"), F.posexplode("lines").alias("pos", "value"))
    is_last = F.col("pos") == F.col("n") - 1
    ended = F.when(~is_last & F.endswith("value", F.lit("\r")), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
    return exploded.filter(~(is_last & (F.col("value") == ""))).select(
        "file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "landed_at", ended.alias("value")
    )


# ---- ingest -------------------------------------------------------------------

def ingest_batch(lines: DataFrame, batch_id: int, posts_out: str, rejects_out: str) -> None:
    """Validate one batch of feed lines; posts go to ``posts_out`` by lang, rejects to ``rejects_out``.

    The landed files are read and validated once; the arrival order is taken from the stored result.
    """
    classified = ingest.classify_feed(ingest.distinct_feed_lines(lines)).persist()
    try:
        posts = ingest.accepted_posts(ingest.with_arrival(classified)).select(
            (F.lit(int(batch_id) * SEQ_BATCH_STRIDE) + F.col("arrival")).alias("seq"),
            "ingest_ts",
            *ingest.POST_FIELDS,
            "file_name",
            "line_no",
        )
        publish_batch(posts, posts_out, batch_id, ["lang"])
        rejects = classified.filter(F.col("verdict") == REJECTED).select("file_name", "line_no", "value", "reason")
        publish_batch(rejects, rejects_out, batch_id)
    finally:
        classified.unpersist()


def run_ingest_stream(
    spark: SparkSession,
    landing_root: str,
    posts_out: str,
    rejects_out: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    processing_time: str | None = None,
    arrivals: DataFrame | None = None,
) -> StreamingQuery:
    """The producer job: landing folder -> typed posts partitioned by lang, plus a rejects table."""
    lines = read_feed_stream(spark, landing_root, max_files_per_trigger, arrivals)
    writer = lines.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, posts_out, rejects_out))
    return _start(writer, checkpoint, available_now, processing_time)


# ---- masking -----------------------------------------------------------------

def run_sanitize_stream(
    spark: SparkSession,
    posts_in: str,
    word_list: DataFrame,
    out: str,
    checkpoint: str,
    mode: str = sanitize.MODE_LAST,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    processing_time: str | None = None,
    schema: T.StructType = schemas.POSTS,
) -> StreamingQuery:
    """The language-filter job: post stream -> sanitized posts appended by lang; all fields of ``schema`` are passed on."""
    posts = read_post_stream(spark, posts_in, max_files_per_trigger, schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        publish_batch(sanitize.sanitize_posts(batch, word_list, mode), out, batch_id, ["lang"])

    return _start(posts.writeStream.foreachBatch(write), checkpoint, available_now, processing_time)


# ---- what a batch leaves to later ones ------------------------------------------
#
# The stream time is the largest ingest_ts so far.  Jobs that need it, or need
# earlier posts, store small tables with each batch, in a folder for the day that
# the stream time had reached.  Later batches list and read only the days they need.

def _micros(delta: dt.timedelta) -> int:
    return delta // dt.timedelta(microseconds=1)


def _stream_times(batch: DataFrame, out: str, batch_id: int) -> tuple[int | None, int]:
    """The stream time in microseconds before a batch (null for the first one) and after it."""
    earlier = None
    if batch_id:
        clock = batch.sparkSession.read.schema("stream_us long").parquet(f"{out}/clock/batch_id={batch_id - 1}")
        earlier = clock.first()["stream_us"]
    newest = batch.agg(F.max(F.unix_micros("ingest_ts")).alias("us")).first()["us"]
    return earlier, max(newest or 0, earlier or 0)


def _keep_stream_time(spark: SparkSession, reached: int, out: str, batch_id: int) -> None:
    publish_batch(spark.range(1).select(F.lit(reached).cast("long").alias("stream_us")), f"{out}/clock", batch_id)


def _remember(rows: DataFrame, folder: str, batch_id: int, reached: int) -> None:
    publish_batch(rows, f"{folder}/day={reached // DAY_US}", batch_id)


def _recall(spark: SparkSession, folder: str, schema: str, last_batch: int, since: int, until: int) -> DataFrame:
    """Rows, with their ``batch_id``, of the batches up to ``last_batch`` that ended at a stream time from ``since`` to ``until``, or on the same days."""
    days = ",".join(str(day) for day in range(max(since, 0) // DAY_US, until // DAY_US + 1))
    rows = spark.read.schema(f"{schema}, batch_id long").option("basePath", folder).parquet(f"{folder}/day={{{days}}}")
    return rows.where(F.col("batch_id") <= last_batch).drop("day")


# ---- statistics --------------------------------------------------------------


def observe_flow(posts: DataFrame, name: str = "flow") -> DataFrame:
    """Attach flow metrics (posts, tag rows, untagged posts, unreadable creation times) to a stream.

    Rows pass unchanged; each micro-batch's metrics appear in the query's
    progress under ``observedMetrics[name]``.
    """
    from tagstream.functions.hashtags import normalize_tags
    from tagstream.functions.timeparse import parse_created_at

    return posts.observe(
        name,
        F.count(F.lit(1)).alias("posts"),
        F.coalesce(F.sum(F.size(normalize_tags("hashtags"))), F.lit(0)).cast("long").alias("tag_rows"),
        F.count_if(F.size("hashtags") == 0).alias("posts_without_tags"),
        F.count_if(parse_created_at("created_at").isNull()).alias("bad_created_at"),
    )


def run_longterm_stream(
    pairs: DataFrame,
    serving: str,
    checkpoint: str,
    table: str = schemas.LONGTERM_TABLE,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """All-time statistics as a streaming aggregation, each update upserted by tag.

    Update mode emits, per micro-batch, the new absolute row of every tag the
    batch touched; the upsert replaces, never adds.
    """
    agg = stats.stats_by(pairs, ["tag"]).select(*stats.STATS_COLUMNS)
    writer = agg.writeStream.outputMode("update").foreachBatch(lambda df, bid: write_upserts(df, serving, table, bid))
    return _start(writer, checkpoint, available_now, processing_time)


def run_continued_stats(
    spark: SparkSession,
    posts_in: str,
    totals_in: str,
    serving: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    table: str = schemas.LONGTERM_TABLE,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """All-time statistics that go on from totals an earlier system stored.

    ``totals_in`` is a folder of rows (tag, count, last_tweet_time), and the posts
    are those that the totals do not include.  The totals are a second input of the
    stream: each stands for as many posts, all older than any in the stream.  The
    checkpoint remembers that their files were read, so no restart adds them again.
    """
    pairs = stats.post_hashtag_pairs(read_post_stream(spark, posts_in, max_files_per_trigger))
    totals = spark.readStream.schema("tag string, count long, last_tweet_time string").option("maxFileAge", MAX_FILE_AGE).parquet(totals_in)
    both = pairs.select("tag", F.lit(1).cast("long").alias("posts"), F.col("created_at").alias("time"), "seq").union(
        totals.select("tag", "count", "last_tweet_time", F.lit(-(1 << 63)).cast("long"))
    )
    agg = both.groupBy("tag").agg(F.sum("posts").alias("count"), F.max_by("time", "seq").alias("last_tweet_time"))
    writer = agg.writeStream.outputMode("update").foreachBatch(lambda df, bid: write_upserts(df, serving, table, bid))
    return _start(writer, checkpoint, available_now, processing_time)


def run_recent_stream(
    posts: DataFrame,
    serving: str,
    checkpoint: str,
    table: str = schemas.RECENT_TABLE,
    memory: dt.timedelta = dt.timedelta(days=7),
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """The recent statistics as a stream in seq order, each published update upserted by tag.

    Each batch is first counted per tag and minute.  These counts, kept in the
    checkpoint folder, are all that later batches need of its posts.  Counts that the
    stream time left more than ``memory`` behind are forgotten: a post that comes
    later than that counts only with the posts of batches since then.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        earlier, reached = _stream_times(batch, checkpoint, batch_id)
        _remember(stats.minute_counts(batch), f"{checkpoint}/minutes", batch_id, reached)
        counted = _recall(batch.sparkSession, f"{checkpoint}/minutes", stats.MINUTE_COUNTS, batch_id, reached - _micros(memory), reached)
        updates = stats.published_updates(counted.where(F.col("batch_id") == batch_id), counted)
        write_upserts(updates.drop("updated_at"), serving, table, batch_id, order_col="updated_seq")
        _keep_stream_time(batch.sparkSession, reached, checkpoint, batch_id)

    needed = posts.select("seq", "ingest_ts", "created_at", "hashtags")
    return _start(needed.writeStream.foreachBatch(update), checkpoint, available_now, processing_time)


def run_stats_streams(
    spark: SparkSession,
    posts_in: str,
    serving: str,
    checkpoint_root: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Both statistics from one post stream: two queries, each with its own checkpoint."""
    posts = read_post_stream(spark, posts_in, max_files_per_trigger)
    pairs = stats.post_hashtag_pairs(observe_flow(posts))
    return [
        run_longterm_stream(pairs, serving, f"{checkpoint_root}/longterm", available_now=available_now),
        run_recent_stream(posts, serving, f"{checkpoint_root}/recent", available_now=available_now),
    ]


def run_changelog_stream(
    spark: SparkSession,
    posts_in: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """The long-term changelog with caching off: one running update per (post, tag) in ``out``/updates.

    Each batch of the stream, in seq order, numbers its own rows and goes on from the
    totals in ``out``/totals.  There a batch stores the totals of its own tags, and the
    first batch of a day those of all tags, so that no batch reads more than a day's.
    """

    def number(batch: DataFrame, batch_id: int) -> None:
        earlier, reached = _stream_times(batch, out, batch_id)
        before = None
        if earlier is not None:
            before = _recall(spark, f"{out}/totals", "tag string, count long", batch_id - 1, earlier, earlier).groupBy("tag").agg(F.max("count").alias("count"))
        publish_batch(stats.hashtag_stats_changelog(batch, before=before), f"{out}/updates", batch_id)
        totals = spark.read.parquet(f"{out}/updates/batch_id={batch_id}").select("tag", "count")
        if before is not None and earlier // DAY_US < reached // DAY_US:
            totals = totals.unionByName(before)
        _remember(totals.groupBy("tag").agg(F.max("count").alias("count")), f"{out}/totals", batch_id, reached)
        _keep_stream_time(spark, reached, out, batch_id)

    posts = read_post_stream(spark, posts_in, max_files_per_trigger).select("seq", "ingest_ts", "created_at", "hashtags")
    return _start(posts.writeStream.foreachBatch(number), checkpoint, available_now, processing_time)


def run_changelog_publisher(
    spark: SparkSession,
    posts_in: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Publish the running long-term statistics, one update per tag per micro-batch, into ``out``.

    ``out`` is partitioned by ``batch_id``; replaying it in batch order and
    keeping the newest row per tag rebuilds the long-term table.
    """
    posts = read_post_stream(spark, posts_in, max_files_per_trigger)
    agg = stats.stats_by(stats.post_hashtag_pairs(posts), ["tag"]).select(*stats.STATS_COLUMNS)
    writer = agg.writeStream.outputMode("update").foreachBatch(lambda df, bid: publish_batch(df, out, bid))
    return _start(writer, checkpoint, available_now, None)


def run_hopping_stream(
    spark: SparkSession,
    posts_in: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Hopping statistics as a stream that drops rows arriving a day after their window began.

    Lateness is decided row by row, so the result does not depend on how the
    stream is cut into micro-batches.  Each batch stores its own counts.  Once the
    stream time is a day past a window's start nothing more can count in it: its
    counts are added up for good in ``out``/closed and not read again.
    """
    lateness = _micros(stats.DEFAULT_LATENESS)

    def count(batch: DataFrame, batch_id: int) -> None:
        earlier, reached = _stream_times(batch, out, batch_id)
        _remember(stats.late_window_counts(batch, earlier_us=earlier), f"{out}/windows", batch_id, reached)
        closed_before = (earlier or 0) - lateness
        start = F.unix_micros("window_start")
        parts = _recall(spark, f"{out}/windows", stats.WINDOW_COUNTS, batch_id, closed_before if batch_id else reached, reached)
        closing = parts.where((start > closed_before) & (start <= reached - lateness))
        publish_batch(stats.merged_window_counts(closing), f"{out}/closed", batch_id)
        _keep_stream_time(spark, reached, out, batch_id)

    posts = read_post_stream(spark, posts_in, max_files_per_trigger)
    return _start(posts.writeStream.foreachBatch(count), checkpoint, available_now, processing_time)


def read_hopping_stats(spark: SparkSession, out: str) -> DataFrame:
    """The statistics that :func:`run_hopping_stream` has written to ``out`` so far: closed windows as stored, open ones added up."""
    done = spark.read.schema("stream_us long, batch_id long").parquet(f"{out}/clock").agg(F.max_by(F.struct("*"), "batch_id").alias("at")).first()["at"]
    open_after = done["stream_us"] - _micros(stats.DEFAULT_LATENESS)
    closed = spark.read.parquet(f"{out}/closed").where(F.col("batch_id") <= done["batch_id"])
    parts = _recall(spark, f"{out}/windows", stats.WINDOW_COUNTS, done["batch_id"], open_after, done["stream_us"])
    still_open = stats.merged_window_counts(parts.where(F.unix_micros("window_start") > open_after))
    return closed.select(*stats.WINDOW_STATS_COLUMNS).unionByName(still_open)


def run_metrics_stream(
    spark: SparkSession,
    posts_in: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Flow metrics while the stream runs, late posts included: one row per batch in ``out``/metrics.

    A post is late if its ingest_ts lies before the stream time, also when an
    earlier batch reached that.  The post stream itself is only read.
    """

    def measure(batch: DataFrame, batch_id: int) -> None:
        earlier, reached = _stream_times(batch, out, batch_id)
        publish_batch(stats.stream_metrics(batch, earlier_us=earlier), f"{out}/metrics", batch_id)
        _keep_stream_time(spark, reached, out, batch_id)

    posts = read_post_stream(spark, posts_in, max_files_per_trigger).select("seq", "ingest_ts", "created_at", "hashtags")
    return _start(posts.writeStream.foreachBatch(measure), checkpoint, available_now, processing_time)


def read_metrics(spark: SparkSession, out: str) -> DataFrame:
    """One row: the metrics of :func:`run_metrics_stream` added up over all batches so far."""
    parts = spark.read.parquet(f"{out}/metrics").drop("batch_id")
    return parts.agg(*(F.sum(name).alias(name) for name in parts.columns))


# ---- consumers -------------------------------------------------------------------

def consume_with(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = "10 seconds",
) -> StreamingQuery:
    """Hand each micro-batch of ``stream`` to ``handler(batch, batch_id)`` until the query is stopped."""
    return _start(stream.writeStream.foreachBatch(handler), checkpoint, available_now, processing_time)


def print_texts(batch: DataFrame, batch_id: int, out=print) -> None:
    """Print every text of a batch in seq order, in full; rows stream to the driver a partition at a time."""
    for row in batch.select("seq", "text").orderBy("seq").toLocalIterator():
        out(row["text"])


def run_tail_text(spark: SparkSession, posts_in: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """The console consumer: print the unmasked text of every post from the start of the stream."""
    return consume_with(read_post_stream(spark, posts_in), print_texts, checkpoint, available_now)


# ---- de-duplication ----------------------------------------------------------------

def run_deduplicate_stream(
    spark: SparkSession,
    posts_in: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    memory: dt.timedelta = dt.timedelta(days=1),
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Drop the producer's repeated deliveries; the posts kept go to ``out``/posts.

    A post is a repeat if its id came less than ``memory`` of stream time before, in
    a repeat or not.  This is decided row by row, so the first delivery is the one
    kept and the result does not depend on how the stream is cut into micro-batches.
    Each batch stores when it last saw each of its ids; later batches read only what
    is not older than ``memory``.
    """
    memory_us = _micros(memory)

    def keep_first(batch: DataFrame, batch_id: int) -> None:
        earlier, reached = _stream_times(batch, out, batch_id)
        time = F.greatest(F.unix_micros("stream_time"), F.lit(earlier).cast("long"))
        timed = stats.with_stream_time(batch).withColumn("stream_us", time).drop("stream_time")
        before = F.lag("stream_us").over(Window.partitionBy("id").orderBy("seq"))
        timed = timed.withColumn("seen_us", before)
        if earlier is not None:
            remembered = _recall(spark, f"{out}/seen", "id string, last_us long", batch_id - 1, earlier - memory_us, earlier)
            remembered = remembered.where(F.col("last_us") > earlier - memory_us)
            timed = timed.join(remembered.groupBy("id").agg(F.max("last_us").alias("last_us")), "id", "left")
            timed = timed.withColumn("seen_us", F.coalesce("seen_us", "last_us"))
        kept = timed.where(F.coalesce(F.col("stream_us") - F.col("seen_us") >= memory_us, F.lit(True)))
        publish_batch(kept.select(batch.columns), f"{out}/posts", batch_id)
        _remember(timed.groupBy("id").agg(F.max("stream_us").alias("last_us")), f"{out}/seen", batch_id, reached)
        _keep_stream_time(spark, reached, out, batch_id)

    posts = read_post_stream(spark, posts_in, max_files_per_trigger)
    return _start(posts.writeStream.foreachBatch(keep_first), checkpoint, available_now, processing_time)


# ---- the statistics sink --------------------------------------------------------------

def read_changelog_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int = 1, schema: T.StructType = schemas.STATS_CHANGELOG
) -> DataFrame:
    """Statistics changelog records (all topics) as a stream of their files; ``schema`` may hold further fields."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(folder)
    )


def sink_batch(records: DataFrame, batch_id: int, serving: str, pattern: str = schemas.STATS_TOPIC_PATTERN) -> None:
    """Apply one batch of changelog records: every matching topic upserts its own table by tag.

    Tombstones are ignored, repeated deliveries collapse, and per tag the
    record with the largest offset wins.  A table is created by its first
    upsert, and a field the records carry is added to the table's layout.
    """
    from tagstream.operators.sink import RECORD_ORIGIN, topic_matches

    routed = records.filter(topic_matches("topic", pattern) & F.col("tag").isNotNull()).select(
        "topic", *[c for c in records.columns if c not in RECORD_ORIGIN],
        F.struct("topic_offset", "topic_partition").alias("__order"),
    ).persist()
    try:
        topics = [r["topic"] for r in routed.select("topic").distinct().collect()]
        for topic in topics:
            write_upserts(routed.filter(F.col("topic") == topic).drop("topic"), serving, topic, batch_id, order_col="__order")
    finally:
        routed.unpersist()


def run_stats_sink(
    spark: SparkSession,
    changelog_in: str,
    serving: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """The sink job: changelog stream -> serving tables, one per matching topic, upserted by tag."""
    records = read_changelog_stream(spark, changelog_in, max_files_per_trigger)
    writer = records.writeStream.foreachBatch(lambda df, bid: sink_batch(df, bid, serving))
    return _start(writer, checkpoint, available_now, processing_time)
