"""Token counts of the documents in flat token files that have no index.

A flat file is a row of little-endian token ids in which one id ends each
document.  Files are read in blocks of equal size by as many tasks.  Each task
finds the end ids of its block with one vector comparison; a document that runs
over block borders is put together from the last end before its block, which a
running maximum over the blocks of the file gives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.llm.shared import written

BLOCK_TOKENS = 4 << 20


def document_token_counts(
    spark: SparkSession, path: str, end_id: int, token_type: str = "uint16", block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """(file, document, first_token, n_tokens, ended) for each document of the files under ``path``.

    Documents are numbered from 0 in each file; ``n_tokens`` leaves out the end id.
    Two end ids in a row enclose an empty document.  Tokens behind the last end id
    are a document with ``ended`` false.  Empty files have no documents.  A file
    whose size is no multiple of the token size raises an error.
    """
    kind = np.dtype(token_type).newbyteorder("<")
    step = block_tokens * kind.itemsize
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "length").where("length > 0")
    blocks = files.select("file", "length", F.explode(F.sequence(F.lit(0), F.expr(f"(length - 1) div {step}"))).alias("block"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["length"] % kind.itemsize:
                    raise ValueError(f"{row['file']} ends within a token")
                uri = row["file"].replace("file:/", "file:///", 1) if not row["file"].startswith("file://") else row["file"]
                store, name = fs.FileSystem.from_uri(uri)
                with store.open_input_file(name) as source:
                    tokens = np.frombuffer(source.read_at(min(step, row["length"] - row["block"] * step), row["block"] * step), kind)
                ends = np.flatnonzero(tokens == end_id) + row["block"] * block_tokens
                if (row["block"] + 1) * step >= row["length"] and (not len(tokens) or tokens[-1] != end_id):
                    ends = np.append(ends, row["length"] // kind.itemsize)
                before = np.append(-1, ends)[: len(ends)]
                yield pa.record_batch({
                    "file": pa.array([row["file"]] * len(ends), pa.string()), "block": pa.array(np.full(len(ends), row["block"])),
                    "place": pa.array(np.arange(len(ends))), "before": pa.array(before), "end": pa.array(ends),
                    "ended": pa.array(ends < row["length"] // kind.itemsize),
                })

    found = written(
        blocks.repartition("file", "block").mapInArrow(scan, "file string, block long, place long, before long, end long, ended boolean"),
        "token-ends",
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    borders = found.groupBy("file", "block").agg(F.max("end").alias("last"), F.count("end").alias("n")).select(
        "file", "block", F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("last"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n")
    )
    start = F.when(F.col("place") == 0, F.col("last")).otherwise(F.col("before")) + 1
    return found.join(borders, ["file", "block"]).select(
        "file", (F.col("n") + F.col("place")).alias("document"), start.alias("first_token"), (F.col("end") - start).alias("n_tokens"), "ended"
    )
