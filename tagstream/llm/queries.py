"""Corpus queries: each reads the tables in a folder and returns one row per document, span or pair."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm.contamination import contamination
from tagstream.llm.fill_in_middle import fill_in_middle, restored_text
from tagstream.llm.language_model import language_scores
from tagstream.llm.near_duplicates import near_duplicate_groups
from tagstream.llm.quality import ACCEPTED, quality_scores
from tagstream.llm.repeated_passages import repeated_passages
from tagstream.llm.shards import interleaved_shards
from tagstream.llm.shared import written
from tagstream.llm.source_mix import mix_sources
from tagstream.llm.token_store import read_token_files, write_token_files
from tagstream.llm.vector_codes import encode_vectors, fit_codebooks
from tagstream.llm.vector_search import top_k
from tagstream.session import fresh_dir
from tagstream.sources.tables import read_table

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Words of a text; none if it is null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, similarity of 0.85 or more."""
    return near_duplicate_groups(read_table(spark, tables, "documents"), shingle_words=3, percent=85)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents dealt into 40 shards of equal mixture, with what a reader needs to check them."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return interleaved_shards(rows, 40, ids=("doc_id", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document a training mix takes that gives its sources set weights."""
    sized = written(read_table(spark, tables, "documents").select("doc_id", "source", word_count().alias("size")), "mix-sizes")
    return mix_sources(sized, F.array("source"), F.col("size")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document is benchmark text, and from how many items."""
    found = contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def integer_vectors(spark: SparkSession, tables: str, scale: int) -> DataFrame:
    """The embeddings whose components are all finite, each component times ``scale`` and rounded down (``vector``)."""
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    return read_table(spark, tables, "embeddings").where(usable).withColumns({
        "vec_id": F.col("vec_id").cast("long"), "vector": F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)),
    })


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one, by exact integer inner product."""
    return top_k(integer_vectors(spark, tables, 256).select("vec_id", "vector"), F.col("vec_id") % 50 == 0, k=5)


def compressed_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector as eight codes, with what it loses by that, and what all vectors of its label lose."""
    vectors = written(integer_vectors(spark, tables, 4096).select("vec_id", "label", "vector"), "integer-vectors")
    codebooks = fit_codebooks(vectors)
    codes = written(encode_vectors(vectors, codebooks), "vector-codes")
    # One small row for each label; Spark splits the side of a label that has very many vectors.
    of_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = F.sha2(F.lit(",".join(map(str, codebooks.ravel()))), 256)
    return codes.join(of_label, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, learned without the labels of one quarter of them."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scored = quality_scores(docs, read_table(spark, tables, "labels").where(fold != 2))
    return scored.select("doc_id", (fold == 2).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How well a model of nine tenths of the documents predicts each of them, beside a plain word model."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10
    scored = language_scores(read_table(spark, tables, "documents").select("doc_id", "text"), fold != 0)
    return scored.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def shared_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with others."""
    return repeated_passages(read_table(spark, tables, "documents"), min_words=50)


def fill_in_middle_texts(spark: SparkSession, tables: str) -> DataFrame:
    """How each document is rearranged for filling in its middle, with digests of the result and of the text restored from it."""
    made = fill_in_middle(read_table(spark, tables, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(), 256).alias("restored_sha256")
    )


def document_tokens(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document lies in flat token files of the whole table, and a checksum of its ids there.

    ``tokenizer`` is a file of the tokenizers library, by default word_bpe_49k.json in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as source:
        content = source.read()
    path = fresh_dir(spark, "token-store")
    write_token_files(read_table(spark, tables, "documents").select("doc_id", "text"), path, content, end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
