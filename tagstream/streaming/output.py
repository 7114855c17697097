"""Output of the streaming jobs: batches that appear at once, and serving tables built from them.

A job writes each micro-batch to a hidden folder and then renames that to
``batch_id=<n>``.  Readers, other streams included, see a batch whole or not at
all.  A batch that comes again after a failure is already there and is left
alone, so its files keep their names and no later stream takes them for new ones.

This needs a file system that renames a folder in one step, as HDFS and local
disks do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Columns of a serving table's batches that are no fields of its rows.
_OWN = ("tag", "batch_id", "_order", "_fields")


def publish_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write a micro-batch to ``path`` once, however often it is delivered."""
    spark = df.sparkSession
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    target = new_path(f"{path}/batch_id={int(batch_id)}")
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target):
        # A stateful stream has to compute the batch again to store its state.
        df.write.format("noop").mode("overwrite").save()
        return
    hidden = f"{path}/_unfinished/{uuid.uuid4().hex}"
    df.write.partitionBy(*(partition_by or [])).parquet(hidden)
    if not files.rename(new_path(hidden), target):
        raise OSError(f"cannot rename {hidden} to {target}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All batches that :func:`publish_batch` has written to ``path``; an empty lang partition reads back as ''."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return df.withColumn("lang", F.coalesce("lang", F.lit(""))) if "lang" in df.columns else df


def write_upserts(rows: DataFrame, root: str, table: str, batch_id: int, order_col: str | None = None) -> None:
    """Add a batch of updates (tag, fields ...) to a serving table under ``root``.

    Without ``order_col`` there is at most one row per tag, and later batches win.
    With it the row with its largest value wins, within the batch and across
    batches; rows of batches without an order lose to rows with one.
    """
    values = [c for c in rows.columns if c not in ("tag", "table_name", order_col)]
    fields = F.array(*map(F.lit, values)).alias("_fields")
    if order_col is None:
        latest = rows.select("tag", *values, fields)
    else:
        row = F.max_by(F.struct(*values, F.col(order_col).alias("_order")), order_col).alias("row")
        latest = rows.groupBy("tag").agg(row).select("tag", "row.*", fields)
    publish_batch(latest, f"{root}/{table}", batch_id)


def seed_serving_tables(serving: DataFrame, root: str) -> None:
    """Start serving tables from the rows (table_name, tag, fields ...) that they held before."""
    for row in serving.select("table_name").distinct().collect():
        write_upserts(serving.where(F.col("table_name") == row["table_name"]), root, row["table_name"], -1)


def read_serving_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """(table_name, tag, fields ...): the current rows of a serving table.

    Each field has its newest value among the updates that carry it, so an update
    without a field keeps what is there, and one that sets it to null does not.
    """
    log = spark.read.option("mergeSchema", "true").parquet(f"{root}/{table}")
    place = F.struct(*[c for c in ("_order", "batch_id") if c in log.columns])
    fields = [F.max_by(c, F.when(F.array_contains("_fields", c), place)).alias(c) for c in log.columns if c not in _OWN]
    return log.groupBy(F.lit(table).alias("table_name"), "tag").agg(*fields)


def read_serving_tables(spark: SparkSession, root: str, tables: list[str], columns: list[str]) -> DataFrame:
    """The given columns of several serving tables; null where a table has no such field."""
    out = spark.createDataFrame([], "table_name string, tag string")
    for table in tables:
        out = out.unionByName(read_serving_table(spark, root, table), allowMissingColumns=True)
    return out.select(*columns)
