"""Vectors compressed to a few codes each (product quantisation), in exact integer arithmetic.

A vector is cut into equal consecutive parts.  Every part position has a codebook of
a few entries, and a part is stored as the number of the entry nearest to it.
Codebooks are fitted by rounds of assigning and averaging.  Each round is one pass
over the vectors in which every task adds up its parts by entry, so only sums the
size of the codebooks are shuffled.

Distances need dot products, which BLAS multiplies fast but only as floats.
Integers are therefore split into limbs so short that no sum of products reaches
2**53, where floats cease to be exact, and the partial products are put together
again as 64-bit integers.  So results do not depend on the machine or on how rows
are spread, and of several nearest entries the first is always taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def limbs(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Split integers into signed limbs of ``width`` bits, lowest first, as floats."""
    bits = max(int(values.max(initial=0)), -int(values.min(initial=0))).bit_length()
    out = []
    while bits > width:
        out.append((values & ((1 << width) - 1)).astype(np.float64))
        values, bits = values >> width, bits - width
    return [*out, values.astype(np.float64)]


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """left @ right.T for int64 matrices, exact wherever the result fits 64 bits."""
    width = (52 - left.shape[1].bit_length()) // 2
    out = np.zeros((len(left), len(right)), np.int64)
    for i, low in enumerate(limbs(left, width)):
        for j, other in enumerate(limbs(right, width)):
            if (i + j) * width < 64:
                out += (low @ other.T).astype(np.int64) << ((i + j) * width)
    return out


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first entry at the least squared distance from each part, and that distance."""
    largest = max(int(np.abs(x).max(initial=0)) for x in (parts, entries))
    if 4 * largest**2 * parts.shape[1] >= 1 << 63:
        raise OverflowError(f"components of {largest} are too large for exact distances")
    distance = (parts**2).sum(axis=1)[:, None] - 2 * exact_products(parts, entries) + (entries**2).sum(axis=1)
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(parts)), best]


def _matrix(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have ``width`` components, none of them null; and those as rows."""
    lengths = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    begins = np.cumsum(np.maximum(lengths, 0)) - np.maximum(lengths, 0)
    flat = vectors.flatten()
    fits = lengths == width
    if flat.null_count:
        holes = np.append(0, np.cumsum(flat.is_null().to_numpy(zero_copy_only=False)))
        fits &= holes[begins + np.maximum(lengths, 0)] == holes[begins]
    return fits, flat.fill_null(0).to_numpy()[begins[fits][:, None] + np.arange(width)].astype(np.int64)


def _assigned(vectors: pa.Array, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which vectors fit the codebooks; the parts of those (position, vector, component), their entries and distances."""
    positions, _, width = codebooks.shape
    fits, rows = _matrix(vectors, positions * width)
    parts = rows.reshape(-1, positions, width).transpose(1, 0, 2)
    found = [nearest(own, entries) for own, entries in zip(parts, codebooks, strict=True)]
    return fits, parts, np.stack([x for x, _ in found]), np.stack([x for _, x in found])


def fit_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks (part, entry, component) for ``vectors`` (vec_id, vector array<long>, ...).

    Entries begin as the parts of the vectors with the smallest ids, and there are
    fewer of them if there are fewer vectors.  In each round they become the average,
    rounded down, of the parts nearest to them; an entry without any stays.  Vectors
    of another length than the first one's take no part, nor do null vectors and
    those that hold nulls.  ``vectors`` is read once a round, so write it first if
    it is costly to compute.
    """
    usable = vectors.where("vector is not null and not exists(vector, x -> x is null)")
    first = [r["vector"] for r in usable.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(entries).collect()]
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    if len(first[0]) % parts:
        raise ValueError(f"vectors of {len(first[0])} components have no {parts} equal parts")
    start = np.array([v for v in first if len(v) == len(first[0])], np.int64)
    codebooks = start.reshape(len(start), parts, -1).transpose(1, 0, 2)

    for _ in range(rounds):

        def add_up(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray = codebooks) -> Iterator[pa.RecordBatch]:
            positions, n, width = codebooks.shape
            # The last column counts the parts.
            total = np.zeros((positions, n, width + 1), np.int64)
            for batch in batches:
                _, own, entry, _ = _assigned(batch.column(0), codebooks)
                for position in range(positions):
                    np.add.at(total[position, :, :width], entry[position], own[position])
                    total[position, :, width] += np.bincount(entry[position], minlength=n)
            yield pa.record_batch({"cell": pa.array(np.arange(total.size)), "value": pa.array(total.ravel())})

        # Sums over all tasks may need more than 64 bits.
        sums = usable.select("vector").mapInArrow(add_up, "cell long, value long").groupBy("cell").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
        total = np.zeros(codebooks[:, :, 0].size * (codebooks.shape[2] + 1), object)
        for row in sums.collect():
            total[row["cell"]] = int(row["value"])
        total = total.reshape(*codebooks.shape[:2], -1)
        count = total[:, :, -1:]
        codebooks = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), codebooks).astype(np.int64)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Replace ``vector`` by its ``code`` and its ``error``.

    ``code`` has two hex digits for each part, the number of its entry; ``error`` is
    the squared distance between the vector and those entries.  Both are null for
    vectors that do not fit the codebooks.  All other columns stay, but for earlier
    ones named code or error.
    """
    kept = [c for c in vectors.columns if c not in ("vector", "code", "error")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, error = np.full(batch.num_rows, None, object), np.zeros(batch.num_rows, np.int64)
            fits = np.zeros(batch.num_rows, bool)
            if codebooks.size:
                fits, _, entry, distance = _assigned(batch.column(0), codebooks)
                code[fits] = [row.tobytes().hex() for row in entry.T.astype(np.uint8)]
                error[fits] = distance.sum(axis=0)
            yield pa.record_batch([*batch.columns[1:], pa.array(code, pa.string()), pa.array(error, mask=~fits)], names=[*kept, "code", "error"])

    if codebooks.shape[1] > 256:
        raise ValueError("a code of two hex digits tells 256 entries apart")
    schema = vectors.select(*kept).schema.add("code", "string").add("error", "long")
    return vectors.select("vector", *kept).mapInArrow(run, schema)
