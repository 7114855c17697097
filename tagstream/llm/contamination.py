"""Benchmark text inside training documents, found by winnowing.

A window is ``WINDOW`` consecutive words of a benchmark item; an item of fewer
words is one window.  The fingerprint of a window is the smallest hash among its
runs of ``RUN`` words.  Every window of a document is reduced in the same way,
and a fingerprint is kept only where it differs from the one before, so about a
third as many are left as there are words.  A document that repeats a benchmark
window has the same minimum there, so no shared span of a window's length is
missed.  Documents with a benchmark fingerprint are read again, and there each
fingerprint that meets is extended to its whole window and compared word by word.

All steps are column expressions that Spark compiles; arrays are unrolled into
rows instead of being walked by lambdas, which are interpreted.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.llm.shared import written

WINDOW, RUN = 10, 5
#: Words are digits, letters and everything beyond ASCII; this is what separates them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _split(text: Column) -> Column:
    """The words of a text; an empty string comes first or last if the text begins or ends between words."""
    return F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS)


def _folded(words: Column) -> Column:
    """Hashes of upper-cased words.  That is fast and equates more than lower-casing A-Z alone, never less."""
    return F.transform(words, lambda word: F.xxhash64(word))


def _run(columns: list[str]) -> Column:
    """An order-sensitive hash of consecutive word hashes; whole windows are compared word by word later."""
    out = F.col(columns[0])
    for i, column in enumerate(columns[1:], 1):
        out = out.bitwiseXOR(F.shiftleft(column, 3 * i))
    return out


def _with_fingerprints(rows: DataFrame, lengths: list[int]) -> DataFrame:
    """Add ``new_n`` and ``fingerprint_n`` for the window of n words of ``folded`` that begins at position ``at``.

    ``fingerprint_n`` is null if the window does not fit; ``new_n`` tells whether
    the window one word earlier has another fingerprint.  Words, runs and minima
    are columns of their own, so each hash is computed once a row.
    """
    longest = max(lengths)
    kept = [F.col(c) for c in rows.columns]
    rows = rows.select(*kept, *(F.get("folded", F.col("at") + i).alias(f"_h{i + 1}") for i in range(-1, longest)))
    runs = sorted({(min(RUN, n), first) for n in lengths for first in range(-1, n - min(RUN, n) + 1)})
    rows = rows.select(*kept, *(
        _run([f"_h{first + i + 1}" for i in range(run)]).alias(f"_r{run}_{first + 1}") for run, first in runs
    ))

    def least(n: int, first: int) -> Column:
        hashes = [F.col(f"_r{min(RUN, n)}_{first + i + 1}") for i in range(n - min(RUN, n) + 1)]
        return F.least(*hashes) if len(hashes) > 1 else hashes[0]

    return rows.select(
        *kept, *(F.when(_fits(n), least(n, 0)).alias(f"fingerprint_{n}") for n in lengths),
        *(((F.col("at") == 0) | (least(n, 0) != least(n, -1))).alias(f"new_{n}") for n in lengths),
    )


def _fits(width: int) -> Column:
    return F.col("at") + width <= F.size("folded")


def _windows(df: DataFrame, lengths: list[int]) -> DataFrame:
    """Unroll columns ``folded`` and ``words`` into (fingerprint, width, window) for each window of the given lengths."""
    rows = _with_fingerprints(df.select("*", F.posexplode("words").alias("at", "_word")).drop("_word"), lengths)
    parts = F.array(*(F.when(_fits(n), F.struct(
        F.col(f"fingerprint_{n}").alias("fingerprint"), F.lit(n).alias("width"),
        F.array_join(F.slice("words", F.col("at") + 1, n), " ").alias("window"),
    )) for n in lengths))
    kept = [c for c in df.columns if c not in ("folded", "words")]
    return rows.select(*kept, "at", F.explode(parts).alias("_part")).where("_part is not null").select(*kept, "at", "_part.*")


def _words(text: str) -> Column:
    """The words of a text with A-Z lower-cased."""
    return F.filter(_split(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)), lambda w: w != "")


def _both_words(df: DataFrame) -> DataFrame:
    """Replace ``text`` by its words with A-Z lower-cased (``words``) and their hashes for fingerprints (``folded``)."""
    return df.withColumns({
        "words": _words("text"), "folded": _folded(F.filter(_split(F.upper("text")), lambda w: w != "")),
    }).drop("text")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(fingerprint, width, window, items): each distinct window of the items, with the ids of those that have it."""
    items = _both_words(benchmark.where("item_id is not null").select("item_id", "text"))
    own = F.least(F.size("words"), F.lit(WINDOW)).alias("own")
    windows = _windows(items.select("*", own), list(range(1, WINDOW + 1))).where("width = own")
    return windows.groupBy("fingerprint", "width", "window").agg(F.collect_set("item_id").alias("items"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_words, n_hit, items) for each document: words inside benchmark windows, and whose they are.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored.  Null texts have no words.  Items without an id are ignored.
    Equal documents give one row; documents that share only their id give a row
    each, told apart by ``text_key``, a hash of id and text.
    """
    docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("text_key"), "text")
    windows = written(benchmark_windows(benchmark), "benchmark-windows")
    lengths = sorted(r["width"] for r in windows.select("width").distinct().collect()) or [WINDOW]

    empty = F.xxhash64(F.lit(""))
    edges = (F.get("folded", F.lit(0)) == empty).cast("int") + (F.element_at("folded", -1) == empty).cast("int")
    rows = docs.select("doc_id", "text_key", _folded(_split(F.upper("text"))).alias("folded"))
    rows = _with_fingerprints(rows.select("*", F.posexplode("folded").alias("at", "_word")).drop("_word"), lengths)
    kept = F.array(*(F.when(F.col(f"new_{n}"), F.col(f"fingerprint_{n}")) for n in lengths))
    marked = rows.select(
        "doc_id", "text_key", "at", F.greatest(F.size("folded") - edges, F.lit(0)).alias("n_words"), F.explode(kept).alias("fingerprint")
    ).where("at = 0 or fingerprint is not null")
    known = windows.select("fingerprint", F.col("fingerprint").alias("known")).distinct()
    # The first position of each document stays, so that every document has a row.
    per_doc = marked.join(known, "fingerprint", "left").where("at = 0 or known is not null")
    per_doc = written(
        per_doc.groupBy("text_key", "doc_id").agg(F.max("n_words").cast("long").alias("n_words"), F.collect_set("known").alias("known")),
        "document-fingerprints",
    )

    suspects = per_doc.where(F.size("known") > 0).select("text_key", "known")
    seeds = _windows(_both_words(docs.drop("doc_id").join(suspects, "text_key")), lengths).where(F.array_contains("known", F.col("fingerprint")))
    spans = F.array_sort(F.collect_set(F.struct("at", (F.col("at") + F.col("width")).alias("end"))))
    hits = seeds.drop("known").join(windows, ["fingerprint", "width", "window"]).groupBy("text_key").agg(
        spans.alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")
    )
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda done, span: F.struct(
            F.greatest(done["end"], span["end"]).alias("end"),
            (done["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(done["end"], span["at"]))).alias("n"),
        ),
        lambda done: done["n"],
    )
    return per_doc.drop("known").join(hits.select("text_key", covered.alias("n_hit"), "items"), "text_key", "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array()).alias("items"),
    )


def benchmark_copies(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(text_key): documents with a window of WINDOW words of an item, or of which one shorter item makes up more than half.

    A shorter item may be a common word or phrase, which says nothing in a longer
    text.  Inputs and ``text_key`` are those of ``contamination``.
    """
    # Shorter items are known by their words, all others by an empty array.
    words = _words("text")
    named = F.when(F.size(words) < WINDOW, words).otherwise(F.array().cast("array<string>"))
    items = benchmark.where("item_id is not null").select(named.alias("item_id"), "text")
    found = contamination(docs, items).withColumn("whole", F.exists("items", lambda item: F.size(item) == 0))
    found = written(found.where("whole or 2 * n_hit > n_words").select("text_key", "whole", "items"), "benchmark-hits")

    def covered(item: Column) -> Column:
        """How many of ``words`` lie in an occurrence of the item."""
        n = F.size(item)
        begins = F.filter(F.sequence(F.lit(1), F.size("words") - n + 1), lambda at: F.slice("words", at, n) == item)
        return F.size(F.array_distinct(F.flatten(F.transform(begins, lambda at: F.sequence(at, at + n - 1)))))

    texts = docs.select(F.xxhash64("doc_id", "text").alias("text_key"), words.alias("words"))
    mostly = F.exists("items", lambda item: 2 * covered(item) > F.size("words"))
    short = found.where("not whole").join(texts, "text_key").where(mostly)
    return found.where("whole").select("text_key").union(short.select("text_key"))
