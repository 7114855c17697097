"""Passages that several documents share word for word, by a sparse suffix array.

A suffix array of all texts would need an entry for every word.  Here a suffix is
retained only where the hash of its first words is the smallest among
``SPACING`` neighbours.  The choice depends on the text alone, so a passage of
``min_words`` is cut at the same places wherever it occurs, the first of them
within its first SPACING words.

Retained suffixes that begin with the same words in two documents mark a shared
stretch.  The words before the stretch and behind it are sorted together with
those of all documents that share its edge; the nearest other documents in that
order have the longest match, and the stretch is extended by it to the left and to
the right.

A stretch may be put together from shorter matches with different documents.  So in
the end every window of ``min_words`` in it must occur in another document's
stretch.  Equal stretches are compared once, whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagstream.llm.shared import written
from tagstream.llm.textarrays import mix, split_words, text_slices, window_hashes

SPACING, RUN = 20, 5


def retained(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Positions whose run hash is the smallest of some SPACING consecutive ones within one row."""
    runs = window_hashes(hashes, RUN)
    if len(runs) < SPACING:
        return np.zeros(0, np.int64)
    least = np.arange(len(runs) - SPACING + 1) + np.lib.stride_tricks.sliding_window_view(runs, SPACING).argmin(axis=1)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    inside = row[: len(least)] == row[SPACING + RUN - 2 : SPACING + RUN - 2 + len(least)]
    return np.unique(least[inside])


def _suffixes(docs: DataFrame, prefix: int) -> DataFrame:
    """(key, doc_id, at): the retained suffixes, each with the hash of its first ``prefix`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for text in text_slices(batch.column(1)):
                words = split_words(text)
                keys, at = window_hashes(words.hashes, prefix), retained(words.hashes, words.rows)
                row = np.searchsorted(words.rows, at, "right") - 1
                fits = at + prefix <= words.rows[row + 1]
                at, row = at[fits], row[fits]
                yield pa.record_batch({
                    "key": pa.array(keys[at].view(np.int64)), "doc_id": pa.array(ids[text.first_row + row]),
                    "at": pa.array((at - words.rows[row]).astype(np.int32)),
                })

    return docs.mapInArrow(run, "key long, doc_id long, at int")


def _edges(marked: DataFrame, prefix: int) -> DataFrame:
    """Join touching shared suffixes of (doc_id, text, marks) to stretches first..last, with the words around them.

    Each stretch has a row without a key too, which holds its words and SPACING more on both sides.
    A document whose own stretch goes on at a place where another's ends still has
    a row there (``own`` is false), as the other is compared with it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {
            "doc_id": pa.int64(), "first": pa.int32(), "last": pa.int32(), "is_left": pa.bool_(), "key": pa.int64(),
            "around": pa.binary(), "own": pa.bool_(),
        }
        for batch in batches:
            out = []
            marks = batch.column(2)
            for text in text_slices(batch.column(1)):
                words = split_words(text)
                short = (words.hashes >> np.uint64(32)).astype(">u4")
                for i in range(text.rows):
                    found = marks[text.first_row + i].values
                    at, key, is_first, is_last = (found.field(c).to_numpy(zero_copy_only=False) for c in ("at", "key", "starts", "stops"))
                    own = short[words.rows[i] : words.rows[i + 1]]
                    if not len(at) or at[-1] + prefix > len(own):
                        continue
                    new = np.append(True, at[1:] > at[:-1] + prefix)
                    old = np.append(new[1:], True)
                    stretch = np.cumsum(new) - 1
                    first, last = at[new][stretch], at[old][stretch] + prefix
                    doc = batch.column(0)[text.first_row + i].as_py()
                    out += [(doc, first[j], last[j], None, None, own[max(0, first[j] - SPACING) : last[j] + SPACING].tobytes(), True) for j in np.flatnonzero(new)]
                    out += [(doc, first[j], last[j], True, key[j], own[max(0, at[j] - SPACING) : at[j]][::-1].tobytes(), new[j]) for j in np.flatnonzero(is_first)]
                    out += [(doc, first[j], last[j], False, key[j], own[at[j] + prefix :][:SPACING].tobytes(), old[j]) for j in np.flatnonzero(is_last)]
            columns = zip(*out, strict=True) if out else ((),) * len(kinds)
            yield pa.record_batch({c: pa.array(list(v), t) for (c, t), v in zip(kinds.items(), columns, strict=True)})

    return marked.mapInArrow(run, "doc_id long, first int, last int, is_left boolean, key long, around binary, own boolean")


def _least_of_run(match: np.ndarray, run: np.ndarray) -> np.ndarray:
    """The smallest ``match`` since the row's run began; ``run`` numbers the runs from 0."""
    # Each run lies below all values of the one before, so the running minimum begins anew.
    below = run * (SPACING + 1)
    return np.minimum.accumulate(match - below) + below


def _extensions(edges: DataFrame) -> DataFrame:
    """For the edges that are a stretch's own: how many words the nearest other document in sorted order shares.

    A document that repeats a passage has several rows next to each other, a run.
    What a row shares with a document beyond its run is the least that any two
    neighbours on the way there share.
    """
    same_run = ("is_left", "key", "doc_id")

    def longest(table: pa.Table, before: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each row: words shared with the row before, the number of its run, and words shared with another document."""
        around = table.column("around").to_pylist()
        words = np.frombuffer(b"".join(x.ljust(4 * SPACING, b"\0") for x in around), ">u4").reshape(-1, SPACING)
        length = np.array([len(x) // 4 for x in around])
        side, key, ids = ((x := table.column(c).to_numpy())[1:] == x[:-1] for c in same_run)
        equal = np.cumprod(words[1:] == words[:-1], axis=1).sum(axis=1)
        equal = np.minimum(equal, np.minimum(length[1:], length[:-1])) * (side & key)
        run = np.append(0, np.cumsum(~(side & key & ids)))
        with_last = np.append(before, equal)
        with_next = np.append(equal, 0)
        after = _least_of_run(with_next[::-1], run[-1] - run[::-1])[::-1]
        return with_last, run, np.maximum(_least_of_run(with_last, run), after)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            goes_on = held and all((batch.column(c).to_numpy(zero_copy_only=False) == held[-1].column(c)[-1].as_py()).all() for c in same_run)
            held.append(batch)
            if goes_on:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            with_last, runs, best = longest(table, before)
            # The last run may go on in the next batch, or have its nearest document there.
            cut = int(np.searchsorted(runs, runs[-1]))
            yield from result(table.slice(0, cut), best[:cut])
            held, before = table.slice(cut).to_batches(), with_last[cut]
        if held:
            table = pa.Table.from_batches(held).combine_chunks()
            yield from result(table, longest(table, before)[2])

    def result(table: pa.Table, best: np.ndarray) -> list[pa.RecordBatch]:
        more = table.select(["doc_id", "first", "last", "is_left"]).append_column("more", pa.array(best.astype(np.int32)))
        return more.filter(table.column("own")).to_batches()

    # Rows that share no word at the edge have nothing to compare, so one common edge is spread by its next word.
    dealt = edges.repartition("is_left", "key", F.substring("around", 1, 4)).sortWithinPartitions("is_left", "key", "around", "doc_id")
    return dealt.mapInArrow(run, "doc_id long, first int, last int, is_left boolean, more int")


def _windows(stretches: DataFrame, width: int) -> DataFrame:
    """(window, text_key, lo, hi, at): the hash of every ``width`` words of ``stretches`` (text_key, lo, hi, words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, words in enumerate(batch.column(3)):
                found = window_hashes(mix(np.frombuffer(words.as_py(), ">u4").astype(np.uint64)), width)
                same = pa.array(np.full(len(found), i))
                yield pa.record_batch(
                    [pa.array(found.view(np.int64)), *(batch.column(c).take(same) for c in range(3)), pa.array(np.arange(len(found), dtype=np.int32))],
                    names=["window", "text_key", "lo", "hi", "at"],
                )

    return stretches.select("text_key", "lo", "hi", "words").mapInArrow(run, "window long, text_key long, lo long, hi long, at int")


def _confirmed(stretches: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, first_word, n_words): the parts of ``stretches`` (doc_id, start, n, words) whose windows other documents have."""
    stretches = written(stretches.withColumn("text_key", F.xxhash64("words")), "shared-stretches")
    texts = written(stretches.groupBy("text_key").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"), F.first("words").alias("words")), "stretch-texts")
    windows = written(_windows(texts, min_words), "stretch-windows")
    shared = windows.groupBy("window").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).where("lo < hi").select("window")
    # Texts that two documents have are shared as a whole; of the others the shared windows are put together.
    in_text = Window.partitionBy("text_key").orderBy("at")
    begins = F.coalesce(F.col("at") > F.lag("at").over(in_text) + min_words, F.lit(True)).cast("int")
    parts = (
        windows.where("lo = hi").join(shared, "window", "left_semi").select("text_key", "at", begins.alias("begins"))
        .withColumn("part", F.sum("begins").over(in_text)).groupBy("text_key", "part")
        .agg(F.min("at").alias("at"), (F.max("at") - F.min("at") + min_words).alias("length"))
    )
    whole = stretches.join(texts.where("lo < hi"), "text_key", "left_semi").select("doc_id", "start", "n")
    return whole.union(stretches.join(parts, "text_key").select("doc_id", F.col("start") + F.col("at"), "length")).toDF("doc_id", "first_word", "n_words")


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """(doc_id, first_word, n_words): each stretch of a document of ``min_words`` or more that other documents contain.

    Words are compared with A-Z lower-cased; ``first_word`` counts from 0.  Every
    passage of min_words that two documents share is found.  Adjoining passages
    from different documents are one stretch.  Text that only repeats within its
    own document is left alone, and so are rows that repeat a doc_id.  Null and
    short texts, and rows without a doc_id, have no passages.  Other columns are
    ignored.
    """
    if min_words < 2 * SPACING:
        raise ValueError(f"min_words must be at least {2 * SPACING}")
    prefix = min_words - SPACING + 1
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    suffixes = _suffixes(docs, prefix)
    shared = suffixes.groupBy("key").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).where("lo < hi").select("key")
    marks = written(suffixes.join(shared, "key").distinct(), "shared-suffixes")
    in_text = Window.partitionBy("doc_id").orderBy("at")
    marks = marks.withColumns({
        "starts": F.coalesce(F.col("at") > F.lag("at").over(in_text) + prefix, F.lit(True)),
        "stops": F.coalesce(F.lead("at").over(in_text) > F.col("at") + prefix, F.lit(True)),
    })
    ends = marks.groupBy("key").agg(F.max("starts").alias("starts"), F.max("stops").alias("stops")).where("starts or stops")
    marks = marks.drop("starts", "stops").join(ends, "key", "left").fillna(False, ["starts", "stops"])
    marks = marks.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("at", "key", "starts", "stops"))).alias("marks"))
    edges = written(_edges(docs.join(written(marks, "shared-marks"), "doc_id"), prefix), "shared-edges")
    more = _extensions(edges.where("key is not null")).groupBy("doc_id", "first", "last").agg(
        F.max(F.when(F.col("is_left"), F.col("more"))).alias("left"), F.max(F.when(~F.col("is_left"), F.col("more"))).alias("right")
    )
    extended = edges.where("key is null").select("doc_id", "first", "last", "around").join(more, ["doc_id", "first", "last"])
    stretches = extended.withColumn("n", F.expr("last - first + left + right")).where(F.col("n") >= min_words).select(
        "doc_id", F.expr("first - left").alias("start"), "n", F.expr(f"substring(around, 1 + 4 * (least(first, {SPACING}) - left), 4 * n)").alias("words")
    )
    return _confirmed(stretches, min_words)
