"""Feed-line validation against a plain-Python statement of the rules.

The rules are applied line by line with Python's json module (duplicate
member names detected through object_pairs_hook) and compared with the Spark
jobs, over every real feed line and over invented lines for each rule.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F
from tagstream.functions.feedjson import classify_lines, strict_json
from tagstream.sources.tables import read_feed_lines_table

BLANK = re.compile(r"[ \t\n\x0b\x0c\r]+")
ENTITY = (("hashtags", "tag"), ("mentions", "username"), ("urls", "url"))


def expected(value: str):
    """(verdict, reason, fields or None) for one line."""
    if value == "":
        return ("skipped", None, None)
    if BLANK.fullmatch(value):
        return ("rejected", "blank", None)
    dup = False

    def pairs(items):
        nonlocal dup
        if len({k for k, _ in items}) != len(items):
            dup = True
        return dict(items)

    def bad_constant(name):
        raise ValueError(name)

    try:
        doc = json.loads(value, object_pairs_hook=pairs, parse_constant=bad_constant)
    except ValueError:
        return ("rejected", "malformed_json", None)
    if dup:
        return ("rejected", "duplicate_key", None)
    if not isinstance(doc, dict) or "data" not in doc:
        return ("rejected", "no_data", None)
    data = doc["data"]
    if data is None:
        return ("skipped", None, None)
    if not isinstance(data, dict):
        return ("rejected", "no_data", None)
    if not all(isinstance(data.get(k), str) for k in ("id", "lang", "text", "created_at")):
        return ("rejected", "bad_field", None)
    ent = data.get("entities")
    lists = {}
    for name, member in ENTITY:
        if not isinstance(ent, dict) or name not in ent:
            lists[name] = []
            continue
        items = ent[name]
        if not isinstance(items, list) or not all(isinstance(i, dict) and isinstance(i.get(member), str) for i in items):
            return ("rejected", "bad_entity", None)
        lists[name] = [i[member] for i in items]
    fields = (data["id"], data["lang"], data["text"], data["created_at"], lists["hashtags"], lists["mentions"], lists["urls"])
    return ("accepted", None, fields)


def _spark_verdicts(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    out = classify_lines(df).collect()
    return [
        (r["verdict"], r["reason"],
         None if r["verdict"] != "accepted" else
         (r["id"], r["lang"], r["text"], r["created_at"], list(r["hashtags"]), list(r["mentions"]), list(r["urls"])))
        for r in out
    ]


# Invented lines, one per rule; none of this is real feed data.
CASES = [
    "",
    "   ",
    "\t",
    '{"data": {"id": "1", "lang": "en", "text": "hi", "created_at": "2025-06-02T00:00:00.000Z"}}',
    '{"data": {"id": "1", "lang": "en", "text": "hi", "created_at": "t", "entities": {"mentions": []}}}',
    '{"data": {"id": "1", "lang": "en", "text": "hi", "created_at": "t", "entities": {"hashtags": [{"tag": "#a"}, {"tag": "b"}]}}}',
    '{"data": {"id": "1", "lang": "ja", "text": "\\u3042", "created_at": "t", "entities": {"mentions": [{"username": "u", "id": "9"}]}}}',
    '{"data": {"id": "1", "lang": "en", "text": "x", "created_at": "t", "entities": {"urls": [{"url": "https://t.example/a", "expanded_url": "https://e.example/long"}]}}}',
    "{'data': {'id': '1'}}",
    '{"data": {"id": "1"',
    '{"data": {"id": "1", "lang": "en", "text": "x", "created_at": "t"}} trailing',
    '{"data": {"id": "1", "lang": "en", "text": "x", "created_at": "t"}}{"x": 1}',
    '{"data": {"id": "1", "id": "2", "lang": "en", "text": "x", "created_at": "t"}}',
    '{"data": {"id": "1", "lang": "en", "text": "x", "created_at": "t", "entities": {"hashtags": [{"tag": "a", "tag": "b"}]}}}',
    '{"errors": [{"message": "rate limited"}]}',
    "42",
    "[]",
    "null",
    '{"data": null}',
    '{"data": []}',
    '{"data": "x"}',
    '{"data": {"lang": "en", "text": "x", "created_at": "t"}}',
    '{"data": {"id": null, "lang": "en", "text": "x", "created_at": "t"}}',
    '{"data": {"id": 7, "lang": "en", "text": "x", "created_at": "t"}}',
    '{"data": {"id": "1", "lang": "en", "text": "x", "created_at": "t", "entities": null}}',
    '{"data": {"id": "1", "lang": "en", "text": "x", "created_at": "t", "entities": 5}}',
    '{"data": {"id": "1", "lang": "en", "text": "x", "created_at": "t", "entities": {"hashtags": null}}}',
    '{"data": {"id": "1", "lang": "en", "text": "x", "created_at": "t", "entities": {"hashtags": {"tag": "a"}}}}',
    '{"data": {"id": "1", "lang": "en", "text": "x", "created_at": "t", "entities": {"hashtags": [{"start": 0}]}}}',
    '{"data": {"id": "1", "lang": "en", "text": "x", "created_at": "t", "entities": {"hashtags": [{"tag": 3}]}}}',
    '{"data": {"id": "1", "lang": "en", "text": "x", "created_at": "t", "entities": {"urls": ["u"]}}}',
    '{"data": {"id": "1", "lang": "en", "text": "x", "created_at": "t"}, "matching_rules": [{"id": "1", "tag": "s"}]}',
    '  {"data": {"id": "1", "lang": "", "text": "", "created_at": ""}}  ',
    '{"data": {"id": "1", "lang": "en", "text": "x", "created_at": "t", "n": NaN}}',
    '{"data": {"id": "01", "lang": "en", "text": "x", "created_at": "t", "n": 01}}',
]


def test_invented_lines(spark):
    assert _spark_verdicts(spark, CASES) == [expected(v) for v in CASES]


def test_publish_posts_by_lang_brute_force(spark, tables_dir):
    from tagstream.plans import batch

    lines = read_feed_lines_table(spark, tables_dir)
    rows = {(r["file_name"], r["line_no"]): r["value"] for r in lines.collect()}
    per = {}
    for v in rows.values():
        verdict, _, fields = expected(v)
        if verdict == "accepted":
            per.setdefault(fields[1], []).append(fields[0])
    want = {lang: (len(ids), len(set(ids))) for lang, ids in per.items()}
    got = {r["lang"]: (r["posts"], r["ids"]) for r in batch.publish_posts_by_lang(spark, tables_dir).collect()}
    assert got == want


# Invented lines: first those that only lack fields, then one for each fault that no default mends.
LACKING = [
    '{"data": {}}',
    '{"data": {"id": null, "lang": "en", "created_at": "t", "entities": {"hashtags": null, "urls": [{"url": "u"}]}}}',
    '{"data": {"id": "1", "lang": "en", "text": "x", "created_at": "t", "entities": {"mentions": null}}}',
    '{"data": {"text": "x", "entities": null, "other": null}}',
]
NOT_ONLY_LACKING = [
    '{"data": {"id": 1}}', '{"data": {"text": ["x"]}}', '{"data": {"entities": {"hashtags": {}}}}', '{"data": {"entities": {"hashtags": "a"}}}',
    '{"data": {"entities": {"hashtags": [{"tag": null}]}}}', '{"data": {"entities": {"mentions": [{}]}}}', '{"data": {"entities": {"urls": [null]}}}',
    '{"data": {"id": null, "id": "1"}}', '{"data": {"id": null}} x', "{'data': {}}", '{"datum": {}}', '{"data": []}', '{"data": null}', "", " ",
]


def with_defaults(value: str) -> str:
    """The line with the record's defaults in place of missing and null fields."""
    doc = json.loads(value)
    data = doc["data"]
    for name in ("id", "lang", "text", "created_at"):
        data[name] = "" if data.get(name) is None else data[name]
    entities = data.get("entities")
    if isinstance(entities, dict):
        entities.update({name: [] for name, _ in ENTITY if name in entities and entities[name] is None})
    return json.dumps(doc)


def _fields(value, path="$"):
    """All (path, type) of a parsed JSON value."""
    names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    yield path, names.get(type(value), "number")
    inside = value.items() if isinstance(value, dict) else [(None, item) for item in value] if isinstance(value, list) else []
    for name, item in inside:
        yield from _fields(item, f"{path}[]" if name is None else f"{path}.{name}")


# Lines made up for the test: a dotted name that reads like a nested one, escapes, nulls, deep and empty values.
MADE_UP = ['{"a.b": 1, "a": {"b": 2.5}}', '[null, [1, "x"], {}]', "null", "7", '{"\\u0061": {"": [[[true]]]}}', "", " ", "{'a': 1}", '{"a": 1} x', '{"a": 1, "a": 2}']


def test_a_line_is_one_whole_value(spark):
    """Text behind the first value, or a second value, is no strict JSON, whatever brackets it closes."""
    good = ["1", "[1, 2]", '{"a": 1}', ' "x" ', "null"]
    bad = ["1, 2", "1] x", "1, 2] x", "1} x", '{"a": 1} {"b": 2}', '{"a": 1}]', "[1], 2] [3", ""]
    lines = spark.createDataFrame([(line,) for line in good + bad], "value string")
    whole = lines.where(strict_json(F.col("value")).isNotNull())
    assert sorted(r["value"] for r in whole.collect()) == sorted(good)
