"""Streaming jobs equal their batch jobs, across a stop, a replayed batch and a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from conftest import rows_of
from tagstream import schemas
from tagstream.operators import sanitize, stats
from tagstream.sources.tables import read_posts, read_word_list
from tagstream.streaming import jobs, output


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="tagstream-stream-test-")


def _land_posts(spark, posts, files: int) -> list[list[str]]:
    staged = os.path.join(_scratch(), "staged")
    posts.repartitionByRange(files, "seq").sortWithinPartitions("seq").write.parquet(staged)
    paths = sorted(os.path.join(staged, p) for p in os.listdir(staged) if p.endswith(".parquet"))
    half = len(paths) // 2
    return [paths[:half], paths[half:]]


def _publish(paths, target, t):
    os.makedirs(target, exist_ok=True)
    for i, p in enumerate(paths):
        dest = os.path.join(target, f"{int(t)}-{i:04d}.parquet")
        os.replace(p, dest)
        os.utime(dest, (t, t))
        t += 1
    return t


def _forget_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


@pytest.fixture(scope="module")
def posts(spark, tables_dir):
    return read_posts(spark, tables_dir)


def test_sanitize_stream_resumes(spark, tables_dir, posts):
    words = read_word_list(spark, tables_dir)
    root = _scratch()
    watched, out, ck = f"{root}/in", f"{root}/out", f"{root}/ck"
    first, second = _land_posts(spark, posts, 4)
    t = _publish(first, watched, 1_700_000_000)
    _run(jobs.run_sanitize_stream(spark, watched, words, out, ck))
    _forget_last_commit(ck)
    _publish(second, watched, t)
    _run(jobs.run_sanitize_stream(spark, watched, words, out, ck))
    got = output.read_batches(spark, out).select(*schemas.POST_COLUMNS)
    assert rows_of(got) == rows_of(sanitize.sanitize_posts(posts, words))


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_stats_streams_resume(spark, which):
    posts = read_posts(spark, os.path.join(os.environ["TEST_DATA_DIR"], which))
    root = _scratch()
    watched, ck = f"{root}/in", f"{root}/ck"
    first, second = _land_posts(spark, posts, 6)
    t = _publish(first, watched, 1_700_000_000)
    for q in jobs.run_stats_streams(spark, watched, f"{root}/serving", ck):
        _run(q)
    _forget_last_commit(f"{ck}/longterm")
    _forget_last_commit(f"{ck}/recent")
    _publish(second, watched, t)
    for q in jobs.run_stats_streams(spark, watched, f"{root}/serving", ck):
        _run(q)
    assert rows_of(output.read_serving_table(spark, f"{root}/serving", schemas.LONGTERM_TABLE).drop("table_name")) == rows_of(stats.hashtag_stats_longterm(posts))
    assert rows_of(output.read_serving_table(spark, f"{root}/serving", schemas.RECENT_TABLE).drop("table_name")) == rows_of(stats.hashtag_stats_recent_live(posts))


@pytest.mark.parametrize("place", ["before", "behind"])
def test_chained_jobs_pass_on_every_post_once(spark, tables_dir, posts, monkeypatch, place):
    """The first job dies before or behind the step that publishes a batch; the second reads in between."""
    words = read_word_list(spark, tables_dir)
    root = _scratch()
    publish, deaths = output.publish_batch, []

    def dying(df, path, batch_id, partition_by=None):
        if path.endswith("/clean") and len(deaths) < 2:
            deaths.append(batch_id)
            if place == "before":
                df.write.parquet(f"{path}/_unfinished/left-over")
            else:
                publish(df, path, batch_id, partition_by)
            raise RuntimeError("the job ends here")
        publish(df, path, batch_id, partition_by)

    monkeypatch.setattr(jobs, "publish_batch", dying)
    first, second = _land_posts(spark, posts, 4)
    t = _publish(first, f"{root}/in", 1_700_000_000)
    received = 0
    for turn in range(4):
        query = jobs.run_sanitize_stream(spark, f"{root}/in", words, f"{root}/clean", f"{root}/ck-clean")
        if turn in (0, 2):
            with pytest.raises(StreamingQueryException):
                query.awaitTermination()
            deaths.append(None)
        else:
            _run(query)
            deaths.clear()
            if turn == 1:
                _publish(second, f"{root}/in", t)
        if place == "before" and turn == 0:
            continue
        clean = jobs.read_post_stream(spark, f"{root}/clean", 100)
        _run(jobs.consume_with(clean, lambda batch, i: publish(batch, f"{root}/received", i), f"{root}/ck-reader"))
        received = spark.read.parquet(f"{root}/received").count()
        assert received > 0
    got = output.read_batches(spark, f"{root}/received").select(*schemas.POST_COLUMNS)
    assert received == posts.count()
    assert rows_of(got) == rows_of(sanitize.sanitize_posts(posts, words))


def test_stored_totals_are_continued_once(spark):
    # Invented totals and posts: "b" has no post, "c" no total, and tags of totals are taken as they are.
    root = _scratch()
    totals = [("a", 10, "stored"), ("b", 5, "stored"), ("A", 1, "stored")]
    spark.createDataFrame(totals, "tag string, count long, last_tweet_time string").write.parquet(f"{root}/totals")
    when = dt.datetime(2025, 6, 2, 12)
    rows = [(i, when, str(i), "en", "", f"t{i}", tags, [], []) for i, tags in enumerate([["a"], ["A", "c"], ["a", "A"], []])]
    for row in rows:
        spark.createDataFrame([row], schemas.POSTS).write.mode("append").parquet(f"{root}/in")
        _run(jobs.run_continued_stats(spark, f"{root}/in", f"{root}/totals", f"{root}/serving", f"{root}/ck"))
        _forget_last_commit(f"{root}/ck")
    _run(jobs.run_continued_stats(spark, f"{root}/in", f"{root}/totals", f"{root}/serving", f"{root}/ck"))
    got = output.read_serving_table(spark, f"{root}/serving", schemas.LONGTERM_TABLE).select("tag", "count", "last_tweet_time")
    assert rows_of(got) == [("A", 1, "stored"), ("a", 13, "t2"), ("b", 5, "stored"), ("c", 1, "t1")]


def _stream_in_two_parts(spark, posts, start, checkpoint_name="ck"):
    """Run a job over the first half of the posts, repeat its last batch, go on with the rest; returns its root folder."""
    root = _scratch()
    first, second = _land_posts(spark, posts, 6)
    t = _publish(first, f"{root}/in", 1_700_000_000)
    _run(start(root))
    _forget_last_commit(f"{root}/{checkpoint_name}")
    _publish(second, f"{root}/in", t)
    _run(start(root))
    return root


def _days_apart(posts):
    """The posts with ten times the time between them, so that the stream runs through several days."""
    start = F.lit(dt.datetime(2025, 6, 2)).cast("timestamp")
    us = F.unix_micros(start) + (F.unix_micros("ingest_ts") - F.unix_micros(start)) * 10
    return posts.withColumn("ingest_ts", F.timestamp_micros(us))


@pytest.mark.parametrize("spread", [lambda posts: posts, _days_apart])
def test_changelog_stream(spark, posts, spread):
    posts = spread(posts)
    root = _stream_in_two_parts(spark, posts, lambda r: jobs.run_changelog_stream(spark, f"{r}/in", f"{r}/out", f"{r}/ck"))
    got = spark.read.parquet(f"{root}/out/updates").drop("batch_id")
    assert rows_of(got) == rows_of(stats.hashtag_stats_changelog(posts))


def test_metrics_stream(spark, posts):
    root = _stream_in_two_parts(spark, posts, lambda r: jobs.run_metrics_stream(spark, f"{r}/in", f"{r}/out", f"{r}/ck"))
    got = jobs.read_metrics(spark, f"{root}/out")
    assert got.first()["late_posts"] > 0
    assert got.first().asDict() == stats.stream_metrics(posts).first().asDict()


def test_closed_windows_are_final(spark, posts):
    posts = _days_apart(posts)
    root = _stream_in_two_parts(spark, posts, lambda r: jobs.run_hopping_stream(spark, f"{r}/in", f"{r}/out", f"{r}/ck"))
    assert rows_of(jobs.read_hopping_stats(spark, f"{root}/out")) == rows_of(stats.hashtag_stats_hopping_late(posts))
    closed = spark.read.parquet(f"{root}/out/closed")
    end = posts.agg(F.max("ingest_ts")).first()[0]
    assert closed.count() == closed.select("window_start", "tag").distinct().count() > 0
    assert closed.agg(F.max("window_start")).first()[0] <= end - stats.DEFAULT_LATENESS


def test_recent_stream_forgets_old_minutes(spark):
    # Invented posts of one tag: the third comes a minute after the first, but two days of stream time later.
    start, root = dt.datetime(2025, 6, 2, 12, 0, 30), _scratch()
    for seq, minutes in enumerate([0, 2 * 24 * 60, 1]):
        at = start + dt.timedelta(minutes=minutes)
        row = (seq, at, str(seq), "en", "", at.isoformat() + "Z", ["a"], [], [])
        spark.createDataFrame([row], schemas.POSTS).write.mode("append").parquet(f"{root}/in")
        for name, memory in (("short", dt.timedelta(hours=1)), ("long", dt.timedelta(days=7))):
            stream = jobs.read_post_stream(spark, f"{root}/in")
            _run(jobs.run_recent_stream(stream, f"{root}/{name}", f"{root}/ck-{name}", memory=memory))
    counts = [output.read_serving_table(spark, f"{root}/{name}", schemas.RECENT_TABLE).first()["count"] for name in ("short", "long")]
    assert counts == [1, 2]


def test_changelog_publisher_replays_to_the_longterm_table(spark, posts):
    root = _scratch()
    first, second = _land_posts(spark, posts, 4)
    _publish(first + second, f"{root}/in", 1_700_000_000)
    _run(jobs.run_changelog_publisher(spark, f"{root}/in", f"{root}/out", f"{root}/ck"))
    log = spark.read.parquet(f"{root}/out")
    assert log.select("batch_id").distinct().count() == 4
    latest = log.groupBy("tag").agg(F.max_by(F.struct("count", "last_tweet_time"), "batch_id").alias("r")).select(
        "tag", "r.count", "r.last_tweet_time"
    )
    assert rows_of(latest) == rows_of(stats.hashtag_stats_longterm(posts))


def test_windowed_stream_keeps_in_time_rows(spark):
    # Invented posts: two in time, one 25 hours late for its windows.
    base = dt.datetime(2025, 6, 2, 12, 0, 10)
    rows = [
        (1, base, ["a"]),
        (2, base + dt.timedelta(hours=30), ["b"]),
        (3, base + dt.timedelta(minutes=1), ["a"]),
    ]
    df = spark.createDataFrame(
        [(s, ts, str(s), "en", "", "2025-06-02T12:00:00.000Z", h, [], []) for s, ts, h in rows], schemas.POSTS
    )
    root = _scratch()
    for i, r in enumerate(rows):
        df.filter(F.col("seq") == r[0]).coalesce(1).write.parquet(f"{root}/stage{i}")
        f = [p for p in os.listdir(f"{root}/stage{i}") if p.endswith(".parquet")][0]
        os.makedirs(f"{root}/in", exist_ok=True)
        os.replace(f"{root}/stage{i}/{f}", f"{root}/in/{i}.parquet")
        os.utime(f"{root}/in/{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    _run(jobs.run_hopping_stream(spark, f"{root}/in", f"{root}/out", f"{root}/ck"))
    got = jobs.read_hopping_stats(spark, f"{root}/out")
    counts = {(r["window_start"], r["tag"]): r["count"] for r in got.collect()}
    assert counts[(dt.datetime(2025, 6, 2, 11, 57), "a")] == 1
    assert len(counts) == 10
    assert rows_of(got) == rows_of(stats.hashtag_stats_hopping_late(df))


def test_tail_text_prints_every_text_in_order(spark, posts):
    root = _scratch()
    first, second = _land_posts(spark, posts, 2)
    _publish(first + second, f"{root}/in", 1_700_000_000)
    printed = []
    q = jobs.consume_with(
        jobs.read_post_stream(spark, f"{root}/in"),
        lambda b, i: jobs.print_texts(b, i, printed.append),
        f"{root}/ck",
    )
    _run(q)
    want = [r["text"] for r in posts.orderBy("seq").collect()]
    assert printed == want


def test_observed_metrics(spark, posts):
    root = _scratch()
    first, second = _land_posts(spark, posts, 2)
    _publish(first + second, f"{root}/in", 1_700_000_000)
    stream = jobs.observe_flow(jobs.read_post_stream(spark, f"{root}/in"))
    q = stream.writeStream.format("noop").option("checkpointLocation", f"{root}/ck").trigger(availableNow=True).start()
    _run(q)
    totals = {}
    for p in q.recentProgress:
        for k, v in p.observedMetrics.get("flow", {}).asDict().items() if p.observedMetrics.get("flow") else []:
            totals[k] = totals.get(k, 0) + v
    want = stats.stream_metrics(posts).first().asDict()
    for k in ("posts", "tag_rows", "posts_without_tags", "bad_created_at"):
        assert totals[k] == want[k]


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_repeats_are_forgotten_after_a_day(spark, files_per_batch):
    # Invented deliveries: (hour of ingest_ts, id) in order of seq; late rows do not turn the stream time back.
    deliveries = [(0, "a"), (1, "a"), (20, "b"), (24, "a"), (3, "a"), (44, "b"), (47, "a"), (48, "c"), (71, "a"), (5, "c"), (96, "a"), (96, "c"), (120, "c")]
    start, root = dt.datetime(2025, 6, 2), _scratch()
    rows = [(i, start + dt.timedelta(hours=h), key, "en", f"t{i}", "", [], [], []) for i, (h, key) in enumerate(deliveries)]
    want, seen, time = [], {}, -1
    for i, (hour, key) in enumerate(deliveries):
        time = max(time, hour)
        if key not in seen or time - seen[key] >= 24:
            want.append(i)
        seen[key] = time
    for i in range(0, len(rows), 2):
        spark.createDataFrame(rows[i : i + 2], schemas.POSTS).coalesce(1).write.mode("append").parquet(f"{root}/in")
        if i in (4, 8):
            _run(jobs.run_deduplicate_stream(spark, f"{root}/in", f"{root}/out", f"{root}/ck", files_per_batch))
            _forget_last_commit(f"{root}/ck")
    _run(jobs.run_deduplicate_stream(spark, f"{root}/in", f"{root}/out", f"{root}/ck", files_per_batch))
    got = output.read_batches(spark, f"{root}/out/posts").orderBy("seq").select(*schemas.POST_COLUMNS)
    assert rows_of(got) == rows_of(spark.createDataFrame([rows[i] for i in want], schemas.POSTS))
    assert 3 < len(want) < len(rows)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_stats_sink_stream(spark, which):
    from tagstream.operators import sink
    from tagstream.sources.tables import read_serving_stats, read_stats_changelog

    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    changelog = read_stats_changelog(spark, folder)
    serving = read_serving_stats(spark, folder)
    root = _scratch()
    staged = f"{root}/staged"
    changelog.repartitionByRange(4, "record_ts").write.parquet(staged)
    paths = sorted(os.path.join(staged, p) for p in os.listdir(staged) if p.endswith(".parquet"))
    output.seed_serving_tables(serving, f"{root}/serving")
    t = _publish(paths[:2], f"{root}/in", 1_700_000_000)
    _run(jobs.run_stats_sink(spark, f"{root}/in", f"{root}/serving", f"{root}/ck"))
    _forget_last_commit(f"{root}/ck")
    _publish(paths[2:], f"{root}/in", t)
    _run(jobs.run_stats_sink(spark, f"{root}/in", f"{root}/serving", f"{root}/ck"))
    want = sink.upsert_stats(serving, changelog)
    tables = [r["table_name"] for r in want.select("table_name").distinct().collect()]
    got = output.read_serving_tables(spark, f"{root}/serving", tables, ["table_name", "tag", "count", "last_tweet_time", "top_lang"])
    assert rows_of(got) == rows_of(want)


def test_ingest_reads_each_landed_line_once(spark):
    """Posts, their arrival order and the rejects all come from one pass over the lines."""
    read = spark.sparkContext.accumulator(0)

    def count(name: str) -> str:
        read.add(1)
        return name

    made_up = '{"data": {"id": "1", "lang": "en", "text": "made up for this test", "created_at": "2025-06-02T00:00:00.000Z"}}'
    landed = dt.datetime(2025, 6, 2)
    rows = [("a", 1, landed, made_up), ("a", 2, landed, "no json"), ("b", 1, landed, made_up)]
    lines = spark.createDataFrame(rows, schemas.FEED_LINES).withColumn("file_name", F.udf(count).asNondeterministic()("file_name"))
    out = _scratch()
    jobs.ingest_batch(lines, 0, f"{out}/posts", f"{out}/rejects")
    assert read.value == 3
    posts = spark.read.parquet(f"{out}/posts").select("file_name", "seq").orderBy("seq")
    assert [tuple(r) for r in posts.collect()] == [("a", 1), ("b", 3)]


def test_landed_lines_end_with_or_without_carriage_return(spark):
    root = _scratch()
    with open(f"{root}/feed.jsonl", "wb") as out:
        out.write(b"one\r\n\r\ntwo\r\r\nthree\nfour\r")
    got = []
    query = jobs.consume_with(jobs.read_feed_stream(spark, root), lambda batch, i: got.extend(batch.orderBy("line_no").collect()), f"{_scratch()}/ck")
    query.awaitTermination()
    assert [(r["line_no"], r["value"]) for r in got] == [(1, "one"), (2, ""), (3, "two\r"), (4, "three"), (5, "four\r")]
