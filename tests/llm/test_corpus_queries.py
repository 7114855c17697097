"""The corpus queries against plain Python on the odd tables: every row, every column."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tagstream.llm import queries


def column_digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def documents(spark, odd_dir):
    """(doc_id, text) in order of the ids; a null text is empty."""
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    return sorted((r.doc_id, r.text or "") for r in rows)


def test_texts_are_rearranged_and_restored(spark, odd_dir, documents):
    expected = []
    for doc, text in documents:
        tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        digest = column_digest(f"1:{doc}")
        draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        first, last = sorted(draw % (len(tokens) + 1) for draw in draws[:2])
        prefix, middle, suffix = "".join(tokens[:first]), "".join(tokens[first:last]), "".join(tokens[last:])
        sizes = (len(prefix), len(middle))
        if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
            form, sizes, output = "plain", (None, None), text
        elif draws[3] % 100 < 20:
            form, output = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
        else:
            form, output = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"
        expected.append((doc, len(tokens), form, *sizes, column_digest(output), column_digest(text)))
    assert sorted(tuple(r) for r in queries.fill_in_middle_texts(spark, odd_dir).collect()) == expected


def test_token_files_hold_every_document(spark, odd_dir, documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start, expected = 0, []
    for (doc, _), found in zip(documents, tokenizer.encode_batch([text for _, text in documents], add_special_tokens=False), strict=True):
        ids = np.array([*found.ids, 1], "<u4")
        expected.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in queries.document_tokens(spark, odd_dir).collect()) == expected


def test_vector_codes_equal_plain_rounds(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/embeddings.parquet").orderBy("vec_id").collect()
    rows = [r for r in rows if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]
    parts = np.array([[math.floor(4096 * x) for x in r.embedding] for r in rows]).reshape(len(rows), 8, -1).transpose(1, 0, 2)
    books = parts[:, :16].copy()

    def assigned():
        distance = ((parts[:, :, None] - books[:, None]) ** 2).sum(axis=-1)
        return distance.argmin(axis=-1), distance.min(axis=-1)

    for _ in range(6):
        entry, _ = assigned()
        for p, k in np.ndindex(8, 16):
            if (own := parts[p, entry[p] == k]).size:
                books[p, k] = own.sum(axis=0) // len(own)
    entry, distance = assigned()
    of_label: Counter = Counter()
    for r, error in zip(rows, distance.sum(axis=0)):
        of_label[r.label] += int(error)
    digest = column_digest(",".join(map(str, books.ravel())))
    expected = [
        (r.vec_id, "".join(f"{x:02x}" for x in entry[:, i]), int(distance[:, i].sum()), of_label[r.label], digest) for i, r in enumerate(rows)
    ]
    assert sorted(tuple(r) for r in queries.compressed_vectors(spark, odd_dir).collect()) == expected
