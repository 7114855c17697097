"""Strict validation of feed lines, as Column expressions over VARIANT.

A line is accepted when it is strict JSON (double quotes, no member name twice
in one object at any depth, nothing after the value) whose top level is an
object with an object member ``data`` holding string ``id``, ``lang``, ``text``
and ``created_at``.  Empty lines and lines whose ``data`` is JSON null are
skipped.  Every other line is rejected with the first reason that applies:

``blank``           only white space
``malformed_json``  not strict JSON: single quotes, truncation, trailing text
``duplicate_key``   a member name twice in one object, at any depth
``no_data``         top level not an object, or ``data`` missing or not an object
``bad_field``       one of the four scalars missing, null or not a string
``bad_entity``      a ``hashtags``/``mentions``/``urls`` member that is null or
                    not an array, or an item without a string ``tag`` /
                    ``username`` / ``url``

``entities`` itself being missing, null or not an object gives three empty
arrays.  All decisions run in the JVM; only lines the JVM parser already
refused reach a small Arrow-batched Python helper that tells a duplicate member
name from malformed text, which Spark's parser does not report.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACCEPTED = "accepted"
SKIPPED = "skipped"
REJECTED = "rejected"

REASONS = ("blank", "malformed_json", "duplicate_key", "no_data", "bad_field", "bad_entity")

SCALARS = ("id", "lang", "text", "created_at")
# Entity list -> the member of each item that holds its value.
ENTITY_VALUES = (("hashtags", "tag"), ("mentions", "username"), ("urls", "url"))
# The members of ``data`` that count.  What is no object gives no struct.
DATA_TYPE = (
    f"struct<{', '.join(f'{name}: variant' for name in SCALARS)}, "
    f"entities: struct<{', '.join(f'{name}: variant' for name, _ in ENTITY_VALUES)}>>"
)


def _failure_reason(text: str | None) -> str | None:
    if text is None:
        return None
    seen_duplicate = False

    def pairs(items: list) -> dict:
        nonlocal seen_duplicate
        names = [k for k, _ in items]
        if len(names) != len(set(names)):
            seen_duplicate = True
        return dict(items)

    def no_constants(name: str) -> None:
        raise ValueError(name)

    try:
        json.loads(text, object_pairs_hook=pairs, parse_constant=no_constants)
    except (ValueError, RecursionError):
        return "malformed_json"
    return "duplicate_key" if seen_duplicate else "malformed_json"


def _reasons(values: pd.Series) -> pd.Series:
    return values.map(_failure_reason)


# ``duplicate_key`` or ``malformed_json`` for lines the strict parser refused;
# null input gives null.  Declared non-deterministic so that the optimizer keeps
# filters on the verdict above the projection that computes it instead of
# evaluating the whole validation a second time inside the filter.
json_failure_reason = F.pandas_udf(_reasons, T.StringType()).asNondeterministic()


def _is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def _member_is_string(member: str):
    return lambda item: _is_string(item[member])


def _member_value(member: str):
    return lambda item: F.variant_get(item[member], "$", "string")


def _strict_pair(value: Column) -> Column:
    """``[line, hash of the line]`` as VARIANT; :func:`_is_one_value` tells whether the line is exactly one strict JSON value.

    ``try_parse_json`` refuses single quotes, NaN, leading zeros, raw control
    characters and repeated member names but stops after the first value.  With
    text behind that value, or with several values, the hash is not the second
    item: the list ends early or holds something else there.
    """
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), F.xxhash64(value).cast("string"), F.lit("]")))


def _is_one_value(pair: Column, value: Column) -> Column:
    return F.coalesce(F.try_variant_get(pair, "$[1]", "long") == F.xxhash64(value), F.lit(False))


def strict_json(value: Column) -> Column:
    """The line as VARIANT when it is exactly one strict JSON value, else null."""
    pair = _strict_pair(value)
    return F.when(_is_one_value(pair, value), F.variant_get(pair, "$[0]", "variant"))


def _not_null(v: Column) -> Column:
    """The value, or null where it is a JSON null."""
    return F.when(~F.is_variant_null(v), v)


def classify_lines(lines: DataFrame, value_col: str = "value", may_lack_fields: bool = False) -> DataFrame:
    """Add verdict, reason and the post fields (id, lang, text, created_at, hashtags, mentions, urls).

    Each step is its own projection, so the parsed document and the type
    checks are computed once per line instead of once per output column.  Every
    VARIANT taken out of another is a copy, so only the members that count are
    taken out, all at once.  The post fields are filled only for accepted lines.

    With ``may_lack_fields`` the four scalars may be missing or null, and the three
    lists may be null.  Such scalars come out as null and such lists as empty.
    """
    base = lines.columns
    line = F.col(value_col)
    step = lines.withColumn("__pair", _strict_pair(line))
    step = step.withColumn("__parsed", _is_one_value(F.col("__pair"), line))
    step = step.withColumn("__data", F.when(F.col("__parsed"), F.try_variant_get("__pair", "$[0].data", DATA_TYPE)))

    fields_ok = F.lit(True)
    for name in SCALARS:
        field = F.col(f"__data.{name}")
        fields_ok = fields_ok & (_is_string(field) | _not_null(field).isNull() if may_lack_fields else _is_string(field))
    lists = {name: F.col(f"__data.entities.{name}") for name, _ in ENTITY_VALUES}
    if may_lack_fields:
        lists = {name: _not_null(found) for name, found in lists.items()}
    no_object = F.col("__data").isNull()
    step = step.select(
        *base,
        (line == "").alias("__empty"),
        line.rlike(r"^\s+$").alias("__blank"),
        "__parsed",
        F.coalesce(F.when(no_object, F.is_variant_null(F.variant_get("__pair", "$[0].data", "variant"))), F.lit(False)).alias("__data_null"),
        (~no_object).alias("__data_ok"),
        fields_ok.alias("__fields_ok"),
        *[F.variant_get(F.col(f"__data.{name}"), "$", "string").alias(f"__{name}") for name in SCALARS],
        *[found.isNull().alias(f"__missing_{name}") for name, found in lists.items()],
        *[F.try_variant_get(lists[name], "$", f"array<struct<{member}: variant>>").alias(f"__items_{name}") for name, member in ENTITY_VALUES],
    )
    entities_ok = F.lit(True)
    for name, member in ENTITY_VALUES:
        items = F.col(f"__items_{name}")
        entities_ok = entities_ok & (
            F.col(f"__missing_{name}") | (items.isNotNull() & F.forall(items, _member_is_string(member)))
        )
    parsed, empty, blank = F.col("__parsed"), F.col("__empty"), F.col("__blank")
    reason = (
        F.when(empty, F.lit(None).cast("string"))
        .when(blank, F.lit("blank"))
        .when(~parsed, json_failure_reason(F.when(~parsed & ~empty & ~blank, line)))
        .when(F.col("__data_null"), F.lit(None).cast("string"))
        .when(~F.col("__data_ok"), F.lit("no_data"))
        .when(~F.col("__fields_ok"), F.lit("bad_field"))
        .when(~entities_ok, F.lit("bad_entity"))
    )
    step = step.withColumn("reason", reason)
    verdict = (
        F.when(empty | (parsed & F.col("__data_null")), F.lit(SKIPPED))
        .when(F.col("reason").isNotNull(), F.lit(REJECTED))
        .otherwise(F.lit(ACCEPTED))
    )
    step = step.withColumn("verdict", verdict)
    accepted = F.col("verdict") == ACCEPTED
    return step.select(
        *base,
        "verdict",
        "reason",
        *[F.when(accepted, F.col(f"__{n}")).alias(n) for n in SCALARS],
        *[
            F.when(
                accepted,
                F.coalesce(F.transform(f"__items_{n}", _member_value(m)), F.array().cast("array<string>")),
            ).alias(n)
            for n, m in ENTITY_VALUES
        ],
    )
