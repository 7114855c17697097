"""Training corpus pipeline: from raw documents to shards of a deduplicated, clean mixture.

Every stage takes (spark, docs, tables) and returns a DataFrame; ``run`` writes
what a stage returns as Parquet and reads it back for the next one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm.contamination import benchmark_copies
from tagstream.llm.near_duplicates import near_duplicate_groups
from tagstream.llm.quality import ACCEPTED, quality_scores
from tagstream.llm.queries import word_count
from tagstream.llm.shards import interleaved_shards
from tagstream.llm.shared import written
from tagstream.llm.source_mix import mix_sources
from tagstream.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    Null and empty texts score like a text without any feature.  Repeated rows are
    judged alike.  Without labels of both kinds all documents stay.
    """
    scored = quality_scores(docs, read_table(spark, tables, "labels"))
    return scored.where(F.col("score") >= ACCEPTED).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; rows without an id come last.

    Ids may be missing or repeat, so each distinct row of id and text is grouped under a key of its own.
    """
    numbered = docs.dropDuplicates(["doc_id", "text"]).withColumn("row_key", F.monotonically_increasing_id())
    numbered = written(numbered, "distinct-documents")
    groups = near_duplicate_groups(numbered.select(F.col("row_key").alias("doc_id"), "text"), shingle_words=5, percent=80)
    place = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", F.xxhash64("text").alias("text_key")).alias("place")
    placed = numbered.select("row_key", place).join(groups.select(F.col("doc_id").alias("row_key"), "component_id"), "row_key")
    kept = placed.groupBy("component_id").agg(F.min_by("row_key", "place").alias("row_key"))
    return numbered.join(kept, "row_key", "left_semi").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without a full window of a benchmark item, and that do not mostly consist of a shorter one."""
    found = benchmark_copies(docs, read_table(spark, tables, "benchmark"))
    key = F.xxhash64("doc_id", "text")
    return docs.withColumn("text_key", key).join(found, "text_key", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the source mixture takes them, up to twice.

    A null source is a source of its own.  Null and empty texts have no words and
    are taken like any other.  Repeated rows count each.
    """
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    mixed = mix_sources(keyed, F.array("source"), word_count(), ids=("doc_id", "text_key"))
    repeated = mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
    return repeated.select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents with their shard and place in it.

    Null sources are a source of their own, and missing ids and repeated rows are
    spread like all others.
    """
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    return interleaved_shards(keyed, 40, ids=("doc_id", "text_key")).drop("text_key")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table in the folder ``tables``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
