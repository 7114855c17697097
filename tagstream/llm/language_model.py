"""Language-model scores by prediction by partial matching (PPM) over bytes.

The model counts which byte follows each context of up to ``ORDER`` bytes in the
training texts.  A byte is predicted from the longest known context.  If it never
followed that context, the model escapes to the next shorter one, with the
probability d / (n + d) for n occurrences of d distinct bytes (method C), and
leaves out the bytes that the longer context would have predicted.  Below the
empty context all bytes left are equally likely.  Byte 0xFF, which no UTF-8 text
contains, stands for the end of a text and fills the context at its beginning.

The trie holds every string of the training texts and is spread over the cluster
by the last ``SHORT`` bytes of the context, so that all longer contexts a
prediction can need lie in one part.  Shorter contexts, at most 256 ** SHORT
strings, are known to every part.  Each distinct string of the corpus is priced
once; texts then look up the frequent prices in memory and join the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.llm.shared import written
from tagstream.llm.textarrays import TextSlice, split_words, text_slices

ORDER = 5
#: Strings of up to this many bytes are known to every part of the trie.
SHORT = 3
#: About this many strings make one part of the trie.
PART_STRINGS = 50_000
#: At most this many prices, those used most, go to every task; all others are joined.
COMMON_PRICES = 1 << 20
#: Texts are counted, and scored, in slices of about this many bytes.
COUNT_BYTES, SCORE_BYTES = 4 << 20, 1 << 20
#: Set in the keys of words, to tell them from strings of bytes.
WORD_KEY = np.uint64(1 << 63)
#: Stands for the end of a text among the words.
END_WORD = WORD_KEY | np.uint64(0xE0D)


def _low(codes: np.ndarray, n_bytes: int) -> np.ndarray:
    return codes & np.uint64((1 << (8 * n_bytes)) - 1)


def byte_strings(text: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every row and the row's end: the row, and the byte with its context as a number."""
    length = np.diff(text.offsets)
    row = np.repeat(np.arange(text.rows, dtype=np.int32), length)
    padded = np.full(len(text.data) + text.rows * (ORDER + 1), 0xFF, np.uint8)
    padded[np.arange(len(text.data)) + row * np.int64(ORDER + 1) + ORDER] = text.data
    if len(text.before):
        padded[:ORDER] = text.before[-ORDER:]
    codes = np.zeros(max(0, len(padded) - ORDER), np.uint64)
    for i in range(ORDER + 1):
        codes = (codes << np.uint64(8)) | padded[i : len(padded) - ORDER + i]
    length[-1] -= text.goes_on
    owner = np.repeat(np.arange(text.rows, dtype=np.int32), length + 1)
    return owner, codes[np.arange(len(owner)) + owner * np.int64(ORDER)]


@dataclass
class Level:
    """All contexts of one length, and the strings of a context and the byte after it."""

    strings: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    distinct: np.ndarray
    #: Occurrences, after the context without its first byte, of the bytes that followed this context.
    excluded: np.ndarray


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


class ByteModel:
    """Levels of the context trie, one for each context length, from ``strings`` that end with their context and byte.

    ``shorter`` is a model of the first levels, if those are known already.
    """

    def __init__(self, strings: np.ndarray, counts: np.ndarray, orders: int = ORDER + 1, shorter: ByteModel | None = None) -> None:
        self.levels: list[Level] = list(shorter.levels) if shorter else []
        for order in range(len(self.levels), orders):
            keys, at = np.unique(_low(strings, order + 1), return_inverse=True)
            sums = np.bincount(at, counts, len(keys))
            contexts, of = np.unique(keys >> np.uint64(8), return_inverse=True)
            below = np.zeros(len(keys))
            if order and len(keys):
                last = self.levels[-1]
                below = last.counts[np.searchsorted(last.strings, _low(keys, order))]
            self.levels.append(Level(keys, sums, contexts, np.bincount(of, sums), np.bincount(of), np.bincount(of, below)))

    def predict(self, codes: np.ndarray) -> np.ndarray:
        """log10 of the probability of each last byte after the bytes before it."""
        score = np.zeros(len(codes))
        todo, out_n, out_d = np.arange(len(codes)), np.zeros(len(codes)), np.zeros(len(codes))
        for order, level in reversed(list(enumerate(self.levels))):
            if not len(level.strings) or not len(todo):
                continue
            at, known = _find(level.contexts, _low(codes[todo] >> np.uint64(8), order))
            n, d = level.total[at] - out_n[todo], level.distinct[at] - out_d[todo]
            string, seen = _find(level.strings, _low(codes[todo], order + 1))
            # A context whose bytes were all left out passes on for certain.
            escapes = known & ~seen & (d > 0)
            score[todo[seen]] += np.log10(level.counts[string[seen]] / (n + d)[seen])
            score[todo[escapes]] += np.log10((d / np.maximum(n + d, 1))[escapes])
            out_n[todo[known]], out_d[todo[known]] = level.excluded[at[known]], level.distinct[at[known]]
            todo = todo[~seen]
        score[todo] -= np.log10(256 - out_d[todo])
        return score


class PriceTable:
    """Prices by key, in a table that most lookups read once."""

    def __init__(self, keys: np.ndarray, prices: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys, self.prices = keys[order], prices[order]
        self.bits = len(keys).bit_length() + 1
        self.slot_key, self.slot_price = np.full(1 << self.bits, 2**64 - 1, np.uint64), np.zeros(1 << self.bits)
        slots = self._slot(self.keys)
        self.slot_key[slots], self.slot_price[slots] = self.keys, self.prices

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The price of each key, 0 if it has none here, and whether it has one."""
        slots = self._slot(keys)
        known = self.slot_key[slots] == keys
        price = np.where(known, self.slot_price[slots], 0.0)
        rest = np.flatnonzero(~known)
        if len(rest) and len(self.keys):
            at, found = _find(self.keys, keys[rest])
            price[rest[found]], known[rest[found]] = self.prices[at[found]], True
        return price, known


def _words(text: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """The row and the key of every word and every end of a text."""
    words = split_words(text)
    ends = np.arange(text.rows - text.goes_on, dtype=np.int32)
    row = np.repeat(np.arange(text.rows, dtype=np.int32), np.diff(words.rows))
    return np.concatenate([row, ends]), np.concatenate([words.hashes | WORD_KEY, np.full(len(ends), END_WORD)])


def corpus_counts(docs: DataFrame) -> DataFrame:
    """(key, n, uses) for each word and each string of ORDER + 1 bytes in ``docs`` (text, learned).

    ``uses`` counts all its occurrences, ``n`` those in rows to learn from.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for learned in (True, False):
                rows = batch.filter(pc.equal(batch.column(1), learned))
                for text in text_slices(rows.column(0), COUNT_BYTES, cut_rows=True):
                    for found in (byte_strings(text)[1], _words(text)[1]):
                        keys, uses = np.unique(found, return_counts=True)
                        yield pa.record_batch({"key": pa.array(keys.view(np.int64)), "n": pa.array(uses * learned), "uses": pa.array(uses)})

    found = docs.select("text", "learned").mapInArrow(run, "key long, n long, uses long")
    return found.groupBy("key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))


def string_prices(strings: DataFrame) -> DataFrame:
    """(key, uses, price) of ``strings`` (key, n, uses); the price is log10 of the chance of the last byte after the others."""
    last_bytes = F.col("key").bitwiseAND((1 << (8 * SHORT)) - 1)
    short = strings.where("n > 0").groupBy(last_bytes.alias("key")).agg(F.sum("n").alias("n")).toArrow()
    shorter = ByteModel(short.column("key").to_numpy().view(np.uint64), short.column("n").to_numpy(), SHORT)
    shared = strings.sparkSession.sparkContext.broadcast(shorter)
    parts = math.ceil(strings.count() / PART_STRINGS) or 1
    context = F.shiftright("key", 8).bitwiseAND((1 << (8 * SHORT)) - 1)

    def run(part: pa.Table) -> pa.Table:
        keys, n = part.column("key").to_numpy().view(np.uint64), part.column("n").to_numpy()
        model = ByteModel(keys[n > 0], n[n > 0], shorter=shared.value)
        return pa.table({"key": part.column("key"), "uses": part.column("uses"), "price": model.predict(keys)})

    return strings.groupBy(F.pmod(F.xxhash64(context), F.lit(parts)).alias("part")).applyInArrow(run, "key long, uses long, price double")


def most_used(prices: DataFrame, limit: int) -> DataFrame:
    """The rows of ``prices`` with the most uses, ``limit`` at most; of rows used about equally often all or none."""
    size = F.floor(F.log2("uses") * 16)
    kept, least = 0, None
    for use, rows in sorted(prices.groupBy(size.alias("size")).count().collect(), reverse=True):
        kept += rows
        if kept > limit:
            break
        least = use
    return prices.where(size >= F.lit(least))


def language_scores(docs: DataFrame, learn: Column, common_prices: int = COMMON_PRICES) -> DataFrame:
    """(doc_id, learned, n_tokens, n_known, train_tokens, base_score, score) for each row of ``docs`` (doc_id, text, ...).

    The model learns from the rows where ``learn`` holds; A-Z are lower-cased.
    ``score`` is the log10 probability of the whole text with its end.
    ``base_score`` is that of its words and its end when each is drawn by itself,
    with 0.1 added to every count.  Null texts count as empty.  Repeated rows are
    scored and learned each.  Without a row to learn from, all bytes are equally
    likely.  Other columns are ignored.  ``common_prices`` changes the memory of a
    task, not the result.
    """
    docs = docs.select("doc_id", F.coalesce(learn, F.lit(False)).alias("learned"), "text")
    counts = written(corpus_counts(docs), "corpus-counts")
    words = counts.where("key < 0")
    n_train, n_distinct = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    below = math.log10(n_train + 0.1 * (n_distinct + 1))
    word_prices = words.select("key", "uses", (F.log10(F.col("n") + 0.1) - below).alias("price"))
    prices = written(string_prices(counts.where("key >= 0")).union(word_prices), "prices")
    # Words that the training texts have are priced above this.
    unknown = math.log10(0.5) - below
    common = most_used(prices, common_prices).select("key", "price").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(PriceTable(common.column("key").to_numpy().view(np.uint64), common.column("price").to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # The parts of a long text add up to one row.
            n_tokens, n_known, base, score, rare = 0, 0, 0.0, 0.0, []
            for text in text_slices(batch.column(2), SCORE_BYTES, cut_rows=True):
                (row, codes), (word_row, words) = byte_strings(text), _words(text)
                (price, found), (word_price, word_found) = shared.value.find(codes), shared.value.find(words)
                rare_row = np.concatenate([row[~found], word_row[~word_found]])
                rare.append(np.concatenate([codes[~found], words[~word_found]])[np.argsort(rare_row, kind="stable")])
                n_tokens = n_tokens + np.bincount(word_row, minlength=text.rows)
                n_known = n_known + np.bincount(word_row[word_found & (word_price > unknown)], minlength=text.rows)
                base, score = base + np.bincount(word_row, word_price, text.rows), score + np.bincount(row, price, text.rows)
                if text.goes_on:
                    continue
                every = np.concatenate(rare)
                begins = np.cumsum([0, len(every)]) if text.rows == 1 else np.append(0, np.cumsum(np.bincount(rare_row, minlength=text.rows)))
                part = batch.slice(text.first_row, text.rows)
                yield pa.record_batch({
                    "doc_id": part.column(0), "learned": part.column(1), "n_tokens": pa.array(n_tokens), "n_known": pa.array(n_known),
                    "base_score": pa.array(base), "score": pa.array(score),
                    "rare": pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(every.view(np.int64))),
                })
                n_tokens, n_known, base, score, rare = 0, 0, 0.0, 0.0, []

    scored = docs.mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, learned boolean, n_tokens long, n_known long, "
        "base_score double, score double, rare array<long>"
    )
    scored = written(scored.withColumn("row", F.monotonically_increasing_id()), "language-scores")
    is_word = F.col("key") < 0
    rare = scored.select("row", F.explode("rare").alias("key")).join(prices.select("key", "price"), "key").groupBy("row").agg(
        F.count_if(is_word & (F.col("price") > unknown)).alias("rare_known"),
        F.sum(F.when(is_word, F.col("price"))).alias("rare_base"), F.sum(F.when(~is_word, F.col("price"))).alias("rare_score"),
    )

    def whole(common: str, rest: str) -> Column:
        return (F.col(common) + F.coalesce(rest, F.lit(0))).alias(common)

    return scored.join(rare, "row", "left").select(
        "doc_id", "learned", "n_tokens", whole("n_known", "rare_known"), F.lit(n_train).cast("long").alias("train_tokens"),
        whole("base_score", "rare_base"), whole("score", "rare_score"),
    )
