"""Document quality learned from preference pairs (Bradley-Terry).

The score of a text is linear in how often each kind of character follows each
other kind: letters by case, digits, white space, and every punctuation mark by
itself; and in how often a word repeats the one before.  The model says that a good document beats a bad one with probability
1 / (1 + exp(bad - good)); its weights minimise the logistic loss over pairs of
labelled documents.  The score that all but a small share of the good labelled
documents reach becomes the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.llm.shared import written
from tagstream.llm.textarrays import split_words, text_slices

#: At most this many labelled documents fit the weights: up to half of it good ones, and up to half bad ones.
FIT_DOCUMENTS = 6000
FIT_PAIRS = 60_000
#: Documents that score this or more are accepted.
ACCEPTED = 0.7
#: Texts are looked at in slices of about this many bytes; those that fit the weights, this many at a time.
SLICE_BYTES, FIT_ROWS = 256 << 10, 1000


def _kinds() -> np.ndarray:
    kind = np.zeros(256, np.int16)
    kind[128:] = 1
    for first, last, k in (("a", "z", 2), ("A", "Z", 3), ("0", "9", 4)):
        kind[ord(first) : ord(last) + 1] = k
    rest = [b for b in [9, 10, 32, *range(33, 127)] if kind[b] == 0]
    kind[rest] = 5 + np.arange(len(rest))
    return kind


KIND = _kinds()
KINDS = int(KIND.max()) + 1


#: One feature for each pair of kinds, and one for repeated words.
FEATURES = KINDS**2 + 1


def _occurrences(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For some rows at a time: which they are, the row and kind of each pair, and how many words repeat, of how many.

    A long text comes in several parts, which add up.
    """
    last = np.zeros(0, np.uint64)
    for text in text_slices(texts, SLICE_BYTES, lower=False, cut_rows=True):
        kind, length = KIND[np.concatenate([text.before[-1:], text.data])], np.diff(text.offsets)
        length[0] += len(text.before[-1:])
        row = np.repeat(np.arange(text.rows, dtype=np.int32), length)
        within = row[:-1] == row[1:]
        words = split_words(text)
        count = np.diff(words.rows)
        # The first word of a later part may repeat the last one before it.
        hashes = np.concatenate([last if len(text.before) else last[:0], words.hashes])
        word_row = np.repeat(np.arange(text.rows, dtype=np.int32), count + (np.arange(text.rows) < len(hashes) - len(words.hashes)))
        again = (hashes[1:] == hashes[:-1]) & (word_row[1:] == word_row[:-1])
        last = hashes[-1:]
        yield (
            slice(text.first_row, text.first_row + text.rows), row[1:][within], (kind[:-1] * KINDS + kind[1:])[within],
            np.bincount(word_row[1:][again], minlength=text.rows), count,
        )


def feature_shares(texts: pa.Array) -> Iterator[np.ndarray]:
    """The features of each text as a row, some rows at a time."""
    for first in range(0, len(texts), FIT_ROWS):
        part = texts.slice(first, FIT_ROWS)
        found, n_words = np.zeros((len(part), FEATURES), np.float32), np.zeros(len(part))
        for rows, row, pair, again, count in _occurrences(part):
            own = found[rows]
            own[:, :-1] += np.bincount(row * np.int64(KINDS**2) + pair, minlength=len(own) * KINDS**2).reshape(len(own), -1)
            own[:, -1] += again
            n_words[rows] += count
        found[:, :-1] /= np.maximum(_lengths(part), 1)[:, None]
        found[:, -1] /= np.maximum(n_words, 1)
        yield found


def raw_scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The weighted sum of each text's features."""
    pairs, repeats, n_words = np.zeros((3, len(texts)))
    for rows, row, pair, again, count in _occurrences(texts):
        pairs[rows] += np.bincount(row, weights[pair], len(count))
        repeats[rows] += again
        n_words[rows] += count
    return pairs / np.maximum(_lengths(texts), 1) + weights[-1] * repeats / np.maximum(n_words, 1)


def _lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)


def fit(shares: np.ndarray, good: np.ndarray, steps: int = 400, decay: float = 1e-3, seed: int = 5) -> np.ndarray:
    """Weights that minimise the logistic loss on score differences of random good and bad documents."""
    # Features that no document has keep the weight 0.
    used = np.flatnonzero(shares.any(axis=0))
    x = shares[:, used]
    scale = x.std(axis=0) + 1e-3
    x /= scale
    rng = np.random.default_rng(seed)
    winners = rng.choice(np.flatnonzero(good), FIT_PAIRS)
    losers = rng.choice(np.flatnonzero(~good), FIT_PAIRS)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    mean = x.mean(axis=0)
    rate = 1 / max(float(np.linalg.eigvalsh(x.T @ x / len(x) - np.outer(mean, mean))[-1]), 1e-6)
    for step in range(steps):
        score = x @ ahead
        miss = 1 / (1 + np.exp(np.clip(score[winners] - score[losers], -50, 50)))
        pull = np.bincount(winners, miss, len(x)) - np.bincount(losers, miss, len(x))
        after = ahead + rate * ((pull / FIT_PAIRS).astype(np.float32) @ x - decay * ahead)
        ahead = after + step / (step + 3) * (after - weights)
        weights = after
    out = np.zeros(shares.shape[1], np.float32)
    out[used] = weights / scale
    return out


def quality_scores(docs: DataFrame, labels: DataFrame, reject_good: float = 0.002) -> DataFrame:
    """Add ``score`` (0 to 1) to ``docs`` (doc_id, text, ...); ACCEPTED is reached by good documents.

    ``labels`` has doc_id and quality (1 good, 0 bad) of the documents to learn
    from; null ids or qualities are ignored.  Of those in
    ``docs``, up to FIT_DOCUMENTS / 2 of each kind fit the weights; all of them set
    the threshold, which ``reject_good`` of the good ones miss.  Only the text is scored, as a whole; null counts as empty.  Without
    labelled documents of both kinds every document gets ACCEPTED.  An input column
    ``score`` is replaced.
    """
    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    present = written(labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "present-labels")
    good, bad = (
        present.where(kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCUMENTS // 2) for kind in ("quality = 1", "quality <> 1")
    )
    chosen = good.union(bad)

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in feature_shares(batch.column(1)):
                yield pa.record_batch([batch.column(0).slice(done, len(part)), pa.array([x.tobytes() for x in part])], names=["quality", "shares"])
                done += len(part)

    labelled = docs.select("doc_id", "text").join(chosen, "doc_id").select(F.col("quality").cast("int"), "text")
    fitted = labelled.mapInArrow(shares, "quality int, shares binary").toArrow()
    good = fitted.column("quality").to_numpy() == 1
    if good.all() or not good.any():
        return docs.withColumn("score", F.lit(ACCEPTED))
    weights = fit(np.stack([np.frombuffer(x.as_buffer(), np.float32) for x in fitted.column("shares")]), good)
    del fitted

    @F.arrow_udf("double")
    def raw_score(texts: pa.Array) -> pa.Array:
        return pa.array(raw_scores(texts, weights))

    scored = docs.withColumn("score", raw_score("text"))
    # Only ids and scores meet the labels, so no text is shuffled.
    known = written(docs.select("doc_id", raw_score("text").alias("score")), "raw-scores").join(labels.where("quality = 1"), "doc_id")
    # Rounded, so that a percentile has few distinct values to keep, whatever the number of documents.
    least, middle = known.agg(F.percentile(F.round("score", 3), F.array(F.lit(reject_good), F.lit(0.5)))).first()[0]
    # The threshold maps to ACCEPTED and the median good document to 0.99.
    at_least = math.log(ACCEPTED / (1 - ACCEPTED)) + 1e-9
    slope = (math.log(99) - at_least) / max(middle - least, 1e-9)
    return scored.withColumn("score", 1 / (1 + F.exp(-F.greatest(F.lit(-500.0), (F.col("score") - least) * slope + at_least))))
