"""Token ids of documents in flat binary files with document offsets, ready to be memory-mapped.

A folder written here holds, for each stretch of documents in id order,

* ``<name>.tokens``: the ids of its documents one after another, unsigned and little-endian;
* ``<name>.offsets``: 64-bit numbers of the first token of each document in it, and the end of the last;
* ``<name>.documents``: the 64-bit ids of its documents;

and ``parts``, a Parquet table with one row for each stretch: its place, its name,
its size and the number of tokens in all stretches before it.  Those numbers are
prefix sums over the stretches, so no file has to wait for another one.

A task that is lost leaves files whose names are not in ``parts``; they are never read.
"""

from __future__ import annotations

import contextlib
import functools
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream.llm.running import running_total
from tagstream.llm.shared import written

#: Texts are encoded in pieces of about this many bytes, which bounds memory.
PIECE_BYTES = 1 << 20
#: A worker forgets the words it has encoded when they and their ids reach this many bytes.
KNOWN_BYTES = 96 << 20
#: Words that are encoded in one call.
CALL_WORDS = 10_000
#: Stands for a missing document id.
NO_ID = -(1 << 63)
PARTS = T.StructType().add("part", "long").add("name", "string").add("documents", "long").add("tokens", "long").add("first_token", "long").add("token_type", "string")


class WordEncoder:
    """Encodes texts word by word, each distinct word once; for tokenizers that drop white space."""

    def __init__(self, tokenizer: str, token_type: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.type = Tokenizer.from_str(tokenizer), np.dtype(token_type).newbyteorder("<")
        self.known: dict[bytes, bytes] = {}
        self.held = 0

    def encode(self, texts: list[bytes]) -> list[bytes]:
        words = [text.split() for text in texts]
        new = list(set().union(*words).difference(self.known))
        for i in range(0, len(new), CALL_WORDS):
            part = new[i : i + CALL_WORDS]
            found = self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            ids = [np.array(x.ids, self.type).tobytes() for x in found]
            self.known.update(zip(part, ids, strict=True))
            self.held += sum(map(len, part)) + sum(map(len, ids))
        out = [b"".join(map(self.known.__getitem__, own)) for own in words]
        if self.held > KNOWN_BYTES:
            self.known, self.held = {}, 0
        return out


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer: str, token_type: str) -> WordEncoder:
    """The encoder of a worker, which keeps it between its tasks."""
    return WordEncoder(tokenizer, token_type)


def pieces(text: bytes) -> Iterator[bytes]:
    """Cut a text behind white space into pieces of about PIECE_BYTES; a longer word stays whole."""
    while len(text) > PIECE_BYTES:
        cut = text.find(b" ", PIECE_BYTES) + 1 or len(text)
        yield text[:cut]
        text = text[cut:]
    yield text


def encoded(texts: pa.Array, encoder: WordEncoder) -> Iterator[tuple[int, bytes]]:
    """The ids of each piece of the texts, with the row it belongs to; every text has one piece at least."""
    rows: list[int] = []
    held: list[bytes] = []
    size = 0
    for row, text in enumerate(texts):
        for piece in pieces(text.as_py()):
            rows.append(row)
            held.append(piece)
            size += len(piece)
            if size >= PIECE_BYTES:
                yield from zip(rows, encoder.encode(held), strict=True)
                rows, held, size = [], [], 0
    yield from zip(rows, encoder.encode(held), strict=True)


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a folder and its name there; local files are mapped into memory when read."""
    store, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(store, fs.LocalFileSystem) else store), name


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, token_type: str = "uint16") -> None:
    """Encode the texts of ``docs`` (doc_id, text, ...) and write them to the new folder ``path``.

    ``tokenizer`` is the content of a file of the tokenizers library.  It must drop
    white space, as each word is encoded by itself.  Every document ends with
    ``end_id``.  Documents are in order of their ids, those without one first, and
    rows that repeat an id in order of a hash of their texts.  Null texts are empty.
    Other columns are ignored.  An id too large for ``token_type`` raises an error.
    """
    kind = np.dtype(token_type).newbyteorder("<")
    end = np.array([end_id], kind).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, (store, folder), name = _encoder(tokenizer, token_type), _opened(path), uuid.uuid4().hex
        store.create_dir(folder)
        documents = tokens = 0
        with contextlib.ExitStack() as files:
            token_file, offset_file, document_file = (
                files.enter_context(store.open_output_stream(f"{folder}/{name}.{x}", buffer_size=PIECE_BYTES)) for x in ("tokens", "offsets", "documents")
            )
            for batch in batches:
                lengths, last = np.ones(batch.num_rows, np.int64), 0
                for row, ids in encoded(batch.column(1).cast(pa.large_binary()), encoder):
                    if row != last:
                        token_file.write(end)
                        last = row
                    token_file.write(ids)
                    lengths[row] += len(ids) // kind.itemsize
                if batch.num_rows:
                    token_file.write(end)
                offset_file.write((tokens + np.cumsum(lengths) - lengths).astype("<i8").tobytes())
                document_file.write(batch.column(0).fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
                documents, tokens = documents + batch.num_rows, tokens + int(lengths.sum())
            offset_file.write(np.array([tokens], "<i8").tobytes())
        yield pa.record_batch({
            "part": pa.array([TaskContext.get().partitionId()]), "name": pa.array([name]), "documents": pa.array([documents]), "tokens": pa.array([tokens]),
        })

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("place"))
    dealt = texts.repartitionByRange("doc_id", "place").sortWithinPartitions("doc_id", "place").select("doc_id", "text")
    parts = written(dealt.mapInArrow(run, "part long, name string, documents long, tokens long"), "token-parts").where("documents > 0")
    count = (parts.agg(F.max("part")).first()[0] or 0) + 1
    spread = parts.withColumns({"_all": F.lit(0), "_share": F.col("part") / count, "token_type": F.lit(token_type)})
    placed = running_total(spread, "_all", "_share", ["part"], "tokens", "first_token", "_whole")
    placed.select(*PARTS.fieldNames()).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, tokens) for each document in the folder ``path``.

    ``start`` counts the tokens of all documents before it, ``n_tokens`` its own with
    the end id, and ``tokens`` holds their ids, each in 4 bytes, little-endian.
    """
    parts = spark.read.schema(PARTS).parquet(f"{path}/parts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _opened(path)
        for part in (row for batch in batches for row in batch.to_pylist()):
            kind = np.dtype(part["token_type"]).newbyteorder("<")
            with contextlib.ExitStack() as files:
                tokens, offsets, documents = (
                    files.enter_context(store.open_input_file(f"{folder}/{part['name']}.{x}")) for x in ("tokens", "offsets", "documents")
                )
                starts = np.frombuffer(offsets.read(), "<i8")
                ids = np.frombuffer(documents.read(), "<i8")
                first = 0
                while first < len(ids):
                    last = max(first + 1, int(np.searchsorted(starts, starts[first] + PIECE_BYTES, "right")) - 1)
                    here = starts[first : last + 1]
                    found = np.frombuffer(tokens.read_at(int(here[-1] - here[0]) * kind.itemsize, int(here[0]) * kind.itemsize), kind).astype("<u4")
                    places = ((here - here[0]) * 4).astype(np.int32)
                    yield pa.record_batch({
                        "doc_id": pa.array(ids[first:last], mask=ids[first:last] == NO_ID), "start": pa.array(here[:-1] + part["first_token"]),
                        "n_tokens": pa.array(np.diff(here)),
                        "tokens": pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(places), pa.py_buffer(found)]),
                    })
                    first = last

    # Files are about as large as what one task has encoded, so each is read by one task.
    dealt = parts.repartitionByRange(max(1, parts.count()), "part")
    return dealt.mapInArrow(run, "doc_id long, start long, n_tokens long, tokens binary")
