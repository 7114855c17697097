"""Linking tool calls to their results for chat training data.

Calls and results are joined by conversation and call id.  A call may name other
calls whose results it uses; sorting by level and position puts every call behind
what it needs.  Arguments are checked against the
parameters of the tool, and each call is written with its result as canonical
JSON: members sorted by name, no white space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.llm.shared import written
from tagstream.session import fresh_dir

#: JSON Schema types, and how Spark names the type of a value.
JSON_TYPES = {
    "string": "STRING", "integer": "BIGINT", "number": "(BIGINT|DOUBLE|FLOAT|DECIMAL.*)", "boolean": "BOOLEAN",
    "array": "ARRAY<.*", "object": "OBJECT<.*", "null": "VOID",
}


def call_levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level) of ``calls`` (conv_id, call_id, position, uses array); level is null in and behind a cycle.

    The level counts the uses of later calls on the way to a call, at most over all
    ways.  Sorted by level and position, each call stands behind those it uses.

    Where all calls use earlier ones their positions are an order already, however
    long the chains are.  Only conversations in which a call uses a later one are
    settled in rounds: each round takes the calls whose used calls all have their
    level.  Used calls that do not exist are not waited for.
    """
    ids = ["conv_id", "call_id"]
    used = calls.select("conv_id", F.col("call_id").alias("used"), F.col("position").alias("used_position"))
    waits = (
        calls.select(*ids, "position", F.explode(F.array_distinct("uses")).alias("used")).join(used, ["conv_id", "used"])
        .select(*ids, "used", (F.col("used_position") >= F.col("position")).cast("int").alias("later"), F.lit(None).cast("int").alias("level"))
    )
    mixed = written(waits.where("later = 1").select("conv_id").distinct(), "tool-mixed")
    if mixed.isEmpty():
        return calls.select(*ids, F.lit(0).alias("level"))

    waits = written(waits.join(mixed, "conv_id", "left_semi"), "tool-waits")
    settled = fresh_dir(calls.sparkSession, "tool-levels")
    new = calls.join(waits, ids, "left_anti").select(*ids, F.lit(0).alias("level"))
    while True:
        new = written(new, "tool-settled")
        # All rounds go to one table, which is read once.
        new.write.mode("append").parquet(settled)
        if new.isEmpty():
            break
        reached = new.select("conv_id", F.col("call_id").alias("used"), F.col("level").alias("reached"))
        level = F.coalesce("level", F.col("reached") + F.col("later")).alias("level")
        waits = written(waits.join(reached, ["conv_id", "used"], "left").select(*ids, "used", "later", level), "tool-waits")
        new = waits.groupBy(*ids).agg(F.max("level").alias("level"), F.count_if(F.isnull("level")).alias("open")).where("open = 0").drop("open")
        waits = waits.join(new, ids, "left_anti")
    return calls.sparkSession.read.schema(new.schema).parquet(settled)


def link_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """(conv_id, call_id, level, position, tool, status, problems, record) for each call and each result without one.

    ``calls`` has conv_id, position, call_id, tool, arguments (JSON text) and uses
    (ids of calls), ``results`` has conv_id, position, call_id and content, and
    ``parameters`` has tool, name, type (of JSON_TYPES) and required.  Other
    columns are ignored.

    If a call id repeats within a conversation, its first call counts, and so does
    the first result; rows without conversation or call id are left out.  status
    is "linked", "no_result", "early_result" (the result comes before its call),
    "no_call", or "cycle" (the call waits for itself).  problems lists unknown
    tools, arguments that are no JSON object, missing and unknown arguments, and
    arguments of a wrong type.
    """
    ids = ["conv_id", "call_id"]
    named = "conv_id is not null and call_id is not null"

    def first(df: DataFrame, *columns: str) -> DataFrame:
        row = F.min(F.struct("position", *columns)).alias("row")
        return df.where(named).groupBy(*ids).agg(row).select(*ids, "row.*")

    uses = F.coalesce("uses", F.array().cast("array<string>")).alias("uses")
    calls = written(first(calls.select(*ids, "position", "tool", "arguments", uses), "tool", "arguments", "uses"), "tool-calls")
    results = first(results, "content").select(*ids, F.col("position").alias("answered"), "content", F.lit(True).alias("has_result"))
    known = parameters.where("tool is not null and name is not null").groupBy("tool").agg(
        F.map_from_entries(F.collect_set(F.struct("name", F.struct("type", "required")))).alias("parameters")
    )
    linked = (
        calls.withColumn("has_call", F.lit(True)).join(results, ids, "full").join(call_levels(calls), ids, "left")
        .join(known, "tool", "left").withColumn("value", F.try_parse_json("arguments"))
        .withColumn("given", F.when(F.schema_of_variant("value").startswith("OBJECT"), F.from_json("arguments", "map<string,variant>")))
    )
    types = F.create_map(*(F.lit(x) for pair in JSON_TYPES.items() for x in pair))

    def wrong(name):
        kind = F.element_at(types, F.element_at("parameters", name)["type"])
        return ~F.coalesce(F.regexp(F.schema_of_variant(F.element_at("given", name)), F.concat(F.lit("^"), kind, F.lit("$"))), F.lit(False))

    names, expected = F.map_keys("given"), F.map_keys("parameters")
    problems = (
        F.when(~F.coalesce("has_call", F.lit(False)), F.array().cast("array<string>"))
        .when(F.col("parameters").isNull(), F.array(F.lit("unknown tool")))
        .when(F.col("given").isNull(), F.array(F.lit("arguments are no object")))
        .otherwise(F.array_sort(F.concat(
            F.transform(F.filter(expected, lambda n: F.element_at("parameters", n)["required"] & ~F.array_contains(names, n)), lambda n: F.concat(F.lit("missing: "), n)),
            F.transform(F.array_except(names, expected), lambda n: F.concat(F.lit("unknown: "), n)),
            F.transform(F.filter(F.array_intersect(names, expected), wrong), lambda n: F.concat(F.lit("wrong type: "), n)),
        )))
    )
    status = (
        F.when(F.col("has_call").isNull(), "no_call").when(F.col("level").isNull(), "cycle").when(F.col("has_result").isNull(), "no_result")
        .when(F.col("answered") <= F.col("position"), "early_result").otherwise("linked")
    )
    # Members are listed in the order of their names; variants are written in that order too.
    record = F.to_json(F.struct(
        F.col("value").alias("arguments"), "call_id", F.col("content").alias("result"), "tool",
    ), {"ignoreNullFields": "false"})
    return linked.select(*ids, "level", F.coalesce("position", "answered").alias("position"), "tool", status.alias("status"), problems.alias("problems"), record.alias("record"))
