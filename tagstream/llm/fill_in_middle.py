"""Texts rearranged for training a model to fill in a missing middle.

A text is cut into prefix, middle and suffix at two token borders that depend on
its id alone.  Tokens are runs of ASCII letters and single other characters.  The
model sees prefix and suffix first and then writes the middle:

* ``psm``: prefix, suffix, middle;
* ``spm``: suffix, prefix, middle;
* ``plain``: the text as it is.

Each part begins with its sentinel.  The sentinels are inserted into a byte buffer
of the text, and neighbouring parts change places there by three reversals, so no
second copy of a long text is made.  The same exchange undone restores the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
#: Shares, in percent, of texts that stay plain, and of the others that begin with the suffix.
PLAIN_PERCENT, SPM_PERCENT = 10, 20
#: Texts are scanned, and reversed, in blocks of this many bytes.
BLOCK_BYTES = 1 << 20
#: Results are handed on when they hold about this many bytes.
OUTPUT_BYTES = 16 << 20


def reverse(buffer: bytearray, first: int, last: int) -> None:
    """Reverse buffer[first:last] in place."""
    while last - first > 1:
        n = min(BLOCK_BYTES, (last - first) // 2)
        head = buffer[first : first + n]
        buffer[first : first + n] = buffer[last - n : last][::-1]
        buffer[last - n : last] = head[::-1]
        first, last = first + n, last - n


def exchange(buffer: bytearray, first: int, middle: int, last: int) -> None:
    """Let buffer[first:middle] and buffer[middle:last] change places."""
    reverse(buffer, first, middle)
    reverse(buffer, middle, last)
    reverse(buffer, first, last)


def token_starts(text: np.ndarray, first: int) -> np.ndarray:
    """Where tokens begin in the block of UTF-8 ``text`` that starts at ``first``."""
    block = text[first : first + BLOCK_BYTES]
    letter = ((block | 0x20) - np.uint8(ord("a"))) < 26
    before = np.empty_like(letter)
    before[1:] = letter[:-1]
    before[:1] = first > 0 and chr(text[first - 1]).isascii() and chr(text[first - 1]).isalpha()
    follows = (block & 0xC0) == 0x80
    return first + np.flatnonzero(~follows & ~(letter & before))


def characters(text: np.ndarray) -> int:
    """Code points of UTF-8 ``text``."""
    blocks = range(0, len(text), BLOCK_BYTES)
    return sum(int(np.count_nonzero((text[i : i + BLOCK_BYTES] & 0xC0) != 0x80)) for i in blocks)


def rearranged(text: bytes, draws: tuple[int, int, int, int]) -> tuple[int, str, int | None, int | None, bytes]:
    """(tokens, form, characters of the prefix and of the middle, output) of a text.

    The first two ``draws`` place the cuts, the third and fourth choose the form.
    """
    data = np.frombuffer(text, np.uint8)
    counts = np.array([len(token_starts(data, i)) for i in range(0, len(data), BLOCK_BYTES)], np.int64)
    n, ends = int(counts.sum()), np.cumsum(counts)
    if not n or draws[2] % 100 >= 100 - PLAIN_PERCENT or any(x in text for x in (PREFIX, SUFFIX, MIDDLE)):
        return n, PLAIN, None, None, text

    def offset(token: int) -> int:
        if token == n:
            return len(data)
        block = int(np.searchsorted(ends, token, "right"))
        return int(token_starts(data, block * BLOCK_BYTES)[token - ends[block]])

    first, last = sorted(offset(draw % (n + 1)) for draw in draws[:2])
    buffer = bytearray(text)
    for at, sentinel in ((last, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = sentinel
    form = SPM if draws[3] % 100 < SPM_PERCENT else PSM
    suffix = len(PREFIX) + last + len(MIDDLE)
    exchange(buffer, 0 if form == SPM else len(PREFIX) + first, suffix, len(buffer))
    return n, form, characters(data[:first]), characters(data[first:last]), bytes(buffer)


def restored(output: bytes, form: str) -> bytes:
    """The text from which ``rearranged`` made ``output``."""
    if form == PLAIN:
        return output
    buffer = bytearray(output)
    # The text holds no sentinel, so each is found where it was put.
    if form == SPM:
        first, second = 0, buffer.find(PREFIX)
    else:
        first = buffer.find(SUFFIX)
        second = buffer.find(MIDDLE, first)
    suffix = len(buffer) - (second - first)
    exchange(buffer, first, second, len(buffer))
    for at, sentinel in ((suffix, SUFFIX), (buffer.find(MIDDLE), MIDDLE), (0, PREFIX)):
        del buffer[at : at + len(sentinel)]
    return bytes(buffer)


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for each row of ``docs`` (doc_id, text, ...).

    ``n`` counts the tokens.  Cuts and form come from a SHA-256 of ``seed`` and the
    id, so rows with the same id and text get the same output; a missing id counts
    as an empty one.  Texts that are empty, null or contain a sentinel stay plain,
    and the character counts of plain texts are null.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["n", "form", "prefix_chars", "middle_chars", "output"]
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for batch in batches:
            out, done, size = [], 0, 0
            for i, (key, text) in enumerate(zip(batch.column(1), batch.column(2).cast(pa.large_binary()), strict=True), 1):
                digest = hashlib.sha256(f"{seed}:{key.as_py()}".encode()).digest()
                draws = tuple(int.from_bytes(digest[j : j + 4], "big") for j in range(0, 16, 4))
                out.append(rearranged(text.as_py(), draws))
                size += len(out[-1][-1])
                if size >= OUTPUT_BYTES or i == batch.num_rows:
                    columns = [pa.array(list(x), kind) for x, kind in zip(zip(*out, strict=True), types, strict=True)]
                    yield pa.record_batch([batch.column(0).slice(done, len(out)), *columns], names=["doc_id", *names])
                    out, done, size = [], i, 0

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The original text of a row of ``fill_in_middle``."""

    @F.arrow_udf("string")
    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        pairs = zip(outputs.cast(pa.large_binary()), forms, strict=True)
        return pa.array([restored(x.as_py(), form.as_py()) for x, form in pairs], pa.string())

    return restore(output, form)
