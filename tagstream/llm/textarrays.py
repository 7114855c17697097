"""Texts of an Arrow batch as flat word arrays, so that per-word work runs in numpy.

A word is a run of bytes other than ASCII white space (0x09-0x0D and 0x20) of
the text with A-Z lower-cased.  Each word is reduced to a 64-bit hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 4 << 20
#: A part of a long row knows this many bytes before it.
CONTEXT_BYTES = 8
_LONG_WORD = 64
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_KEEP_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class TextSlice:
    """Some consecutive rows of a batch: its bytes, and where each row's bytes begin.

    If long rows are cut, a slice may hold a part of one row.  ``before`` then has
    the row's last bytes before it, and ``goes_on`` tells that more follow.
    """

    first_row: int
    data: np.ndarray
    offsets: np.ndarray
    before: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint8))
    goes_on: bool = False

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Word hashes in text order; the words of row i are hashes[rows[i]:rows[i + 1]]."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _cuts(data: np.ndarray, begin: int, end: int, size: int) -> Iterator[int]:
    """Ends of parts of data[begin:end] of ``size`` bytes, or more up to the next white space; the last is ``end``."""
    while begin + size < end:
        for near in range(begin + size - 1, end, size):
            spaces = np.flatnonzero(_IS_SPACE[data[near : min(near + size, end)]])
            if len(spaces):
                begin = near + int(spaces[0]) + 1
                break
        else:
            break
        if begin < end:
            yield begin
    yield end


def text_slices(
    column: pa.Array, slice_bytes: int = SLICE_BYTES, slice_rows: int = 1 << 20, lower: bool = True, cut_rows: bool = False
) -> Iterator[TextSlice]:
    """Cut a string column into slices of whole rows; a null text counts as empty.

    With ``cut_rows`` a row longer than a slice is cut as well, behind white space,
    so that memory does not grow with the longest text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)

    def prepared(begin: int, end: int) -> np.ndarray:
        part = data[begin:end]
        return np.frombuffer(part.tobytes().lower(), np.uint8) if lower else part

    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1)
        last = min(last, first + slice_rows)
        begin, end = int(offsets[first]), int(offsets[last])
        if cut_rows and end - begin > slice_bytes:
            start = begin
            for cut in _cuts(data, begin, end, slice_bytes):
                before = prepared(max(start, begin - CONTEXT_BYTES), begin)
                yield TextSlice(first, prepared(begin, cut), np.array([0, cut - begin]), before, cut < end)
                begin = cut
        else:
            yield TextSlice(first, prepared(begin, end), offsets[first : last + 1] - begin)
        first = last


def split_words(text: TextSlice) -> Words:
    """Find and hash the words of a slice; no word runs from one row into the next."""
    data, offsets = text.data, text.offsets
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[offsets] = inside[offsets]
    starts = np.flatnonzero(begins)
    stops = inside[:-1] & ~(inside[1:] & ~begins[1:])
    ends = np.flatnonzero(stops) + 1
    return Words(_hash_words(data, starts, ends), np.searchsorted(starts, offsets), starts, ends)


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    lengths = ends - starts
    hashes = mix(lengths.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    if not len(starts):
        return hashes
    eights = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(8, np.uint8)]), 8)
    todo = np.arange(len(starts))
    for done in range(0, _LONG_WORD, 8):
        part = eights[starts[todo] + done].view(np.uint64)[:, 0] & _KEEP_BYTES[np.minimum(lengths[todo] - done, 8)]
        hashes[todo] = mix(hashes[todo] ^ part)
        todo = todo[lengths[todo] > done + 8]
        if not len(todo):
            return hashes
    for i in todo:
        digest = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive values, in ceil(log2(width)) vector steps.

    Windows twice as long are joined from two neighbours; a width that is no
    power of two is covered by two overlapping windows.
    """
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    out, size = hashes, 1
    while size < width:
        step = min(size, width - size)
        out = mix(out[:-step] * np.uint64(0x9E3779B97F4A7C15) + out[step:] + np.uint64(size + step))
        size += step
    return out


def rows_to_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """A record batch with the columns in the order and types of ``schema``."""
    return pa.record_batch([pa.array(columns[f.name], f.type) for f in schema], schema=schema)
