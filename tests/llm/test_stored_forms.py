"""Rearranged texts, vector codes and token files on small rows; all texts and vectors are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagstream.llm import fill_in_middle as fim
from tagstream.llm import token_store
from tagstream.llm.vector_codes import encode_vectors, exact_products, fit_codebooks, nearest

#: Ids of no, one and many documents; texts that are null, empty, repeated, of one word, and with other white space.
ODD_ROWS = [
    (None, "no id"), (3, None), (4, ""), (5, "same"), (5, "same"), (5, "other"), (6, " \n\t\x0b\x0c\r "), (7, "été 中文 ́x \xa0y z\x85w\x1cv <S"),
    (8, "<|endoftext|> it's 12 O'RE ﬁ Σ Ας"), (2, "A" * 70), (1, "a b\x00c"),
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    # Columns of other tables' names must not disturb.
    return spark.createDataFrame(ODD_ROWS, "doc_id long, text string").withColumns({"n": F.lit(1), "tokens": F.lit("x"), "output": F.lit("x")})


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="aZ <PSM>é中\n😀1", max_size=60), st.tuples(*[st.integers(0, 2**32 - 1)] * 4), st.integers(1, 9))
def test_any_text_is_restored(text, draws, block):
    before, fim.BLOCK_BYTES = fim.BLOCK_BYTES, block
    try:
        n, form, prefix, middle, output = fim.rearranged(text.encode(), draws)
        assert fim.restored(output, form) == text.encode()
    finally:
        fim.BLOCK_BYTES = before
    whole = fim.rearranged(text.encode(), draws)
    assert whole == (n, form, prefix, middle, output)
    if form != "plain":
        sentinels = "<P>", "<S>", "<M>"
        parts = text[:prefix], text[prefix + middle :], text[prefix : prefix + middle]
        order = (1, 0, 2) if form == "spm" else (0, 1, 2)
        assert output.decode() == "".join(sentinels[i] + parts[i] for i in order)


def test_rows_that_are_odd_are_rearranged(odd_docs):
    found = fim.fill_in_middle(odd_docs)
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    texts = found.select("doc_id", fim.restored_text()).collect()
    assert sorted(map(tuple, texts), key=repr) == sorted(((i, t or "") for i, t in ODD_ROWS), key=repr)
    assert fim.fill_in_middle(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [3, 25, 31, 45])
def test_products_are_exact(bits):
    rng = random.Random(bits)
    top = 1 << min(bits, 29)
    left = np.array([[rng.randint(-top, top) for _ in range(8)] for _ in range(30)])
    right = np.array([[rng.randint(-(1 << bits), 1 << bits) for _ in range(8)] for _ in range(5)]) if bits < 31 else left[:5]
    assert (exact_products(left, right) == left @ right.T).all()


def test_nearest_takes_the_first_of_equal_entries():
    entry, distance = nearest(np.array([[1, 1], [5, 0]]), np.array([[0, 1], [2, 1], [0, 1]]))
    assert entry.tolist() == [0, 1] and distance.tolist() == [1, 10]
    with pytest.raises(OverflowError):
        nearest(np.array([[1 << 40]]), np.array([[0]]))


def test_vectors_that_do_not_fit_have_no_code(spark):
    rows = [(None, [9, 9, 9, 9], "x"), (1, [0, 0, 0, 0], "x"), (2, [4, 4, 0, 1], None), (3, None, "x"), (4, [1, 2], "x"), (5, [1, None, 3, 4], "x"), (2, [4, 4, 0, 1], None)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>, code string")
    vectors = vectors.withColumnRenamed("code", "kind").withColumn("code", F.lit(7))
    books = fit_codebooks(vectors, parts=2, entries=3, rounds=2)
    # At first the second entry takes all parts equal to the third too, and then only those of the vector without an id.
    assert books.tolist() == [[[0, 0], [9, 9], [4, 4]], [[0, 0], [9, 9], [0, 1]]]
    found = encode_vectors(vectors, books)
    assert found.columns == ["vec_id", "kind", "code", "error"]
    codes = {r.vec_id: (r.code, r.error) for r in found.collect()}
    assert codes[3] == codes[4] == codes[5] == (None, None) and codes[1] == ("0000", 0) and codes[2] == ("0202", 0) and codes[None] == ("0101", 0)
    assert found.count() == len(rows)
    empty = vectors.limit(0)
    assert encode_vectors(empty, fit_codebooks(empty)).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        fit_codebooks(vectors, parts=3)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("piece_bytes", [1, 1 << 20])
def test_token_files_equal_whole_texts(odd_docs, tokenizer_file, tmp_path, monkeypatch, piece_bytes):
    with open(tokenizer_file, encoding="utf-8") as source:
        content = source.read()
    tokenizer = Tokenizer.from_str(content)

    # Texts are cut wherever they may be, and words forgotten at once.
    monkeypatch.setattr(token_store, "PIECE_BYTES", piece_bytes)
    encoder = token_store.WordEncoder(content, "uint16")
    monkeypatch.setattr(token_store, "KNOWN_BYTES", piece_bytes)
    for _, text in ODD_ROWS:
        found = b"".join(b"".join(encoder.encode([x])) for x in token_store.pieces((text or "").encode()))
        assert np.frombuffer(found, "<u2").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids

    path = str(tmp_path / "store")
    token_store.write_token_files(odd_docs, path, content, end_id=1)
    rows = token_store.read_token_files(odd_docs.sparkSession, path).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted((i for i, _ in ODD_ROWS), key=lambda i: i or 0)
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
    ids = [(r.doc_id, np.frombuffer(r.tokens, "<u4").tolist()) for r in rows]
    expected = [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in ODD_ROWS]
    assert sorted(ids, key=repr) == sorted(expected, key=repr)


def test_empty_token_store(odd_docs, tokenizer_file, tmp_path):
    with open(tokenizer_file, encoding="utf-8") as source:
        token_store.write_token_files(odd_docs.limit(0), str(tmp_path / "store"), source.read(), end_id=1)
    assert token_store.read_token_files(odd_docs.sparkSession, str(tmp_path / "store")).count() == 0
