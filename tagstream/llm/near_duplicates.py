"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

Each document is its set of distinct word shingles.  MinHash gives it a
signature of ``SYMBOLS`` values of 8 bits; two documents of similarity s agree
in about that share of them.  The signature is cut into ``CHUNKS`` chunks.  If
two signatures differ in at most ``MAX_DISTANCE`` symbols, some chunk holds at
most one of the differences (pigeonhole), so the pair agrees on one of the keys
that leave out each symbol of each chunk in turn.  All pairs within the distance
therefore meet.  A pair of similarity 0.85 lies beyond it about once in 10,000,
one of 0.8 about once in 150.

Pairs that meet are confirmed on the full shingle sets.  Only what is needed to
connect documents is compared:

1. documents with equal sets are one document from the start;
2. under each key, every document is compared with the smallest id there, and
   confirmed links give first components;
3. only keys under which documents of different components still meet are looked
   at again: documents within the distance form clusters there, and each cluster
   is compared in full, in blocks of bounded size.

Steps 2 and 3 return links that connect documents, never all pairs of a group,
and no link between two components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.llm.shared import connected_components, written
from tagstream.llm.textarrays import mix, rows_to_batch, split_words, text_slices, window_hashes

CHUNKS, CHUNK_SYMBOLS = 12, 6
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
MAX_DISTANCE = 2 * CHUNKS - 1
#: Documents are compared in blocks of about this many, and of about this many shingles.
BLOCK_ROWS = 1000
BLOCK_SHINGLES = 500_000

_FACTORS = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)
_SKETCH = pa.schema([
    ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_sum", pa.int64()), ("set_xor", pa.int64()),
    ("signature", pa.binary()),
])


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text shorter than a shingle is one shingle."""
    for text in text_slices(texts):
        words = split_words(text)
        grams = window_hashes(words.hashes, size)
        for first, last in zip(words.rows[:-1], words.rows[1:], strict=True):
            if last - first >= size:
                yield np.unique(grams[first : last - size + 1])
            else:
                yield window_hashes(words.hashes[first:last], last - first) if last > first else grams[:0]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signatures, one row of SYMBOLS bytes for each non-empty set."""
    flat = np.concatenate(sets)
    begins = np.cumsum([0, *(len(s) for s in sets[:-1])])
    out = np.empty((len(sets), SYMBOLS), np.uint8)
    for i, factor in enumerate(_FACTORS):
        out[:, i] = mix(np.minimum.reduceat(flat * factor, begins)) & np.uint64(0xFF)
    return out


def sketch(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, n_shingles, set_sum, set_xor, signature); the two set columns are equal for equal sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            done, held, size = 0, [], 0
            for one in shingle_sets(batch.column(1), shingle_words):
                held.append(one)
                size += len(one)
                if size > 1 << 19:
                    yield sketched(ids[done : done + len(held)], held)
                    done, held, size = done + len(held), [], 0
            if held:
                yield sketched(ids[done:], held)

    def sketched(ids: np.ndarray, sets: list[np.ndarray]) -> pa.RecordBatch:
        full = [s for s in sets if len(s)]
        rows = iter(signatures(full)) if full else iter(())
        return rows_to_batch(
            _SKETCH, doc_id=ids, n_shingles=[len(s) for s in sets],
            set_sum=np.array([s.sum() for s in sets], np.uint64).view(np.int64),
            set_xor=np.array([np.bitwise_xor.reduce(mix(s)) for s in sets], np.uint64).view(np.int64),
            signature=[next(rows).tobytes() if len(s) else None for s in sets],
        )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_sum long, set_xor long, signature binary"
    )


def _with_keys(sketches: DataFrame) -> DataFrame:
    """(node, key): one row for each chunk and left-out symbol."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                signs = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8)
                chunks = signs.reshape(-1, CHUNKS, CHUNK_SYMBOLS).astype(np.int64)
                keys = np.empty(chunks.shape, np.int64)
                for left_out in range(CHUNK_SYMBOLS):
                    key = np.arange(CHUNKS) * CHUNK_SYMBOLS + left_out
                    for i in range(CHUNK_SYMBOLS):
                        if i != left_out:
                            key = key * 256 + chunks[:, :, i]
                    keys[:, :, left_out] = key
                nodes = np.repeat(batch.column(0).to_numpy(), SYMBOLS)
                yield pa.record_batch([pa.array(nodes), pa.array(keys.ravel())], names=["node", "key"])

    return sketches.select("node", "signature").mapInArrow(run, "node long, key long")


def _within_distance(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose signatures are near enough and whose set sizes allow the similarity."""

    def side(x: str) -> DataFrame:
        return sketches.select(F.col("node").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("signature").alias(f"s_{x}"))

    near = pairs.join(side("a"), "a").join(side("b"), "b").where(
        f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8) for i in (2, 3))
                keep = (left != right).reshape(-1, SYMBOLS).sum(axis=1) <= MAX_DISTANCE
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    return near.select("a", "b", "s_a", "s_b").mapInArrow(run, "a long, b long")


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar enough on their full shingle sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(shingle_sets(batch.column(2), shingle_words), shingle_sets(batch.column(3), shingle_words), strict=True):
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = written(texts.join(wanted, "node"), "near-texts")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def in_blocks(df: DataFrame, sizes: DataFrame, key: str) -> DataFrame:
    """Copy each row to every pair (i, j) of blocks that its block is part of.

    ``sizes`` has the number of ``blocks`` of each key.  Any two rows of a key
    are together in one (key, i, j) at least, and none of those is larger than
    two blocks, however many rows the key has.
    """
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    spread = df.join(sizes, key).withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    return spread.withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")).drop(
        "block", "other", "blocks"
    )


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no group of equal ``keys`` is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = np.logical_and.reduce([
            (c := batch.column(k).to_numpy(zero_copy_only=False)) == c[-1] for k in keys
        ])
        cut = int(np.argmax(last))
        goes_on = held and all(held[-1].column(k)[-1] == batch.column(k)[0] for k in keys)
        if held and not (cut == 0 and goes_on):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def spanning_links(nodes: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """At most one link a node that connect what the links between positions ``left`` and ``right`` connect."""
    ids, at = np.unique(nodes, return_inverse=True)
    left, right = at[left], at[right]
    label = np.arange(len(ids))
    while True:
        lowest = np.minimum(label[left], label[right])
        after = label.copy()
        for side in (left, right, label[left], label[right]):
            np.minimum.at(after, side, lowest)
        after = after[after]
        if (after == label).all():
            break
        label = after
    linked = np.flatnonzero(label != np.arange(len(ids)))
    return pa.record_batch([pa.array(ids[label[linked]]), pa.array(ids[linked])], names=["a", "b"])


def _near_across(keyed: DataFrame, nodes: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all documents of different components that meet under a key within the distance.

    Of the pairs under a key only a spanning forest is returned, so the result
    has at most one row for each document and key.
    """
    placed = keyed.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("key").agg(
        F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("node").alias("n")
    ).where("lo < hi").select("key", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    rows = in_blocks(placed.join(nodes.select("node", "n_shingles", "signature"), "node"), mixed, "key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["key", "i", "j"]):
            key, i, j, node, component, size = (table.column(c).to_numpy() for c in range(6))
            signs = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, SYMBOLS)
            at, shift, found = np.arange(len(key)), 1, []
            while len(at := at[at + shift < len(key)]):
                to = at + shift
                same = (key[at] == key[to]) & (i[at] == i[to]) & (j[at] == j[to])
                at, to = at[same], to[same]
                small, large = np.minimum(size[at], size[to]), np.maximum(size[at], size[to])
                near = (component[at] != component[to]) & (100 * small >= percent * large)
                one, two = at[near], to[near]
                near = (signs[one] != signs[two]).sum(axis=1) <= MAX_DISTANCE
                found.append((one[near], two[near]))
                shift += 1
            if found:
                yield spanning_links(node, *(np.concatenate(x) for x in zip(*found, strict=True)))

    dealt = rows.select("key", "i", "j", "node", "component", "n_shingles", "signature")
    dealt = dealt.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
    return dealt.mapInArrow(run, "a long, b long").distinct()


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets share, by multiplying their 0/1 rows a few columns at a time."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, value, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    column = (np.cumsum(common) - 1)[value]
    order = np.flatnonzero(common[value])
    order = order[np.argsort(column[order], kind="stable")]
    owner, column = owner[order], column[order]
    counts = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(common.sum()), 2048):
        part = slice(*np.searchsorted(column, [first, first + 2048]))
        has = np.zeros((len(sets), 2048), np.float32)
        has[owner[part], column[part] - first] = 1
        counts += has @ has.T
    return counts


def _confirmed_across(
    near: DataFrame, nodes: DataFrame, components: DataFrame, texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Confirmed links (a, b) between the components, among documents that ``near`` connects."""
    clusters = connected_components(near, "near-clusters").withColumnRenamed("component", "cluster")
    members = clusters.join(components, "node", "left").select(
        "cluster", "node", F.coalesce("component", "node").alias("component")
    )
    blocks = F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("node") / BLOCK_ROWS)
    sizes = members.join(nodes, "node").groupBy("cluster").agg(F.ceil(blocks).cast("int").alias("blocks"))
    members = written(in_blocks(members, sizes, "cluster"), "near-members")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["cluster", "i", "j"]):
            key = np.stack([table.column(c).to_numpy() for c in ("cluster", "i", "j")])
            edges = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
            for first, last in zip([0, *edges], [*edges, table.num_rows], strict=True):
                group = table.slice(first, last - first).combine_chunks()
                sets = list(shingle_sets(group.column("text").combine_chunks(), shingle_words))
                both, size = shared_counts(sets), np.array([len(s) for s in sets])
                component = group.column("component").to_numpy()
                alike = 100 * both >= percent * (size[:, None] + size[None, :] - both)
                left, right = np.nonzero(np.triu(alike & (component[:, None] != component[None, :])))
                yield spanning_links(group.column("node").to_numpy(), left, right)

    dealt = members.join(texts, "node").select("cluster", "i", "j", "node", "component", "text")
    dealt = dealt.repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j")
    return dealt.mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each document of ``docs`` (doc_id, text, ...).

    Documents are linked if their shingle sets have a Jaccard similarity of at
    least ``percent`` / 100; ``component_id`` is the smallest doc_id reachable
    over links and ``kept`` marks that document.  Empty and null texts are
    linked with nothing.  Rows that repeat a doc_id are one document, which has
    the links of each of its texts and the larger shingle count.  Rows without a
    doc_id are left out, as no result could name them.  Other columns are ignored.
    """
    sketches = written(sketch(docs.where("doc_id is not null"), shingle_words), "near-sketches")
    full = sketches.where("n_shingles > 0")
    nodes = written(
        full.groupBy("set_sum", "set_xor", "n_shingles").agg(
            F.min("doc_id").alias("node"), F.min("signature").alias("signature")
        ),
        "near-nodes",
    )
    keyed = _with_keys(nodes)
    shared = keyed.groupBy("key").agg(F.min("node").alias("first"), F.count("node").alias("n")).where("n > 1")
    keyed = written(keyed.join(shared.select("key", "first"), "key"), "near-keys")
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")

    stars = keyed.where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    stars = written(_within_distance(stars, nodes, percent), "near-stars")
    links = written(_confirmed(stars, texts, shingle_words, percent), "near-links")
    components = connected_components(links)
    near = _near_across(keyed.select("key", "node"), nodes, components, percent)
    more = _confirmed_across(near, nodes, components, texts, shingle_words, percent)
    same_set = full.join(nodes.drop("signature"), ["set_sum", "set_xor", "n_shingles"]).where("node <> doc_id")
    components = connected_components(links.union(more).union(same_set.select("node", "doc_id")))
    return (
        sketches.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.expr("doc_id = component_id"))
    )
