"""Column functions on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagstream.functions.hashtags import normalize_tags
from tagstream.functions.masking import mask_all, mask_last, tokenize
from tagstream.functions.timeparse import parse_created_at

WORDS = ["darn", "heck"]

# text, mode "last", mode "all"
MASK_CASES = [
    ("DARN!", "****!", "****!"),
    ("darn it, heck", "darn it, ****", "**** it, ****"),
    ("heck darn heck", "**** darn ****", "**** **** ****"),
    ("Darn darn", "Darn ****", "**** ****"),
    ("darn darning", "**** ****ing", "**** darning"),
    ("darning", "darning", "darning"),
    ("darn_it", "darn_it", "darn_it"),
    ("édarn", "é****", "é****"),
    ("#darn", "#****", "#****"),
    ("", "", ""),
    (None, None, None),
]


def test_mask_modes(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in MASK_CASES], "text string")
    got = df.select("text", mask_last("text", WORDS).alias("last"), mask_all("text", WORDS).alias("all")).collect()
    assert [(r["text"], r["last"], r["all"]) for r in got] == MASK_CASES


def test_mask_with_empty_list_changes_nothing(spark):
    df = spark.createDataFrame([("darn it",)], "text string")
    row = df.select(mask_last("text", []).alias("a"), mask_all("text", []).alias("b")).first()
    assert (row["a"], row["b"]) == ("darn it", "darn it")


def test_tokenize(spark):
    df = spark.createDataFrame([("a_b, c9 é x-y",), ("",), (None,)], "text string")
    assert [r[0] for r in df.select(tokenize("text")).collect()] == [["a_b", "c9", "x", "y"], [], []]


def test_normalize_tags(spark):
    df = spark.createDataFrame(
        [(["Spark", "SPARK", "#Spark", "spark"],), ([],), (None,), (["ΟΔΟΣ", "İst"],)], "h array<string>"
    )
    got = [r[0] for r in df.select(normalize_tags("h")).collect()]
    assert got == [["spark", "#spark"], [], [], ["οδος", "i̇st"]]


UTC = dt.timezone.utc
PARSE_CASES = [
    ("2025-06-02T12:00:30.123Z", dt.datetime(2025, 6, 2, 12, 0, 30, 123000)),
    ("2025-06-02T12:00:30Z", dt.datetime(2025, 6, 2, 12, 0, 30)),
    ("2025-06-02T12:00Z", dt.datetime(2025, 6, 2, 12, 0)),
    ("2025-06-02T14:00:30+02:00", dt.datetime(2025, 6, 2, 12, 0, 30)),
    ("2025-06-02T10:00:30-02:00", dt.datetime(2025, 6, 2, 12, 0, 30)),
    ("2025-06-02T12:00:30.123456789Z", dt.datetime(2025, 6, 2, 12, 0, 30, 123456)),
    ("2025-06-02T12:00:30Z[UTC]", dt.datetime(2025, 6, 2, 12, 0, 30)),
    ("2025-06-02T14:00:30+02:00[Europe/Paris]", dt.datetime(2025, 6, 2, 12, 0, 30)),
    ("2025-06-02", None),
    ("2025-06-02T12:00:30", None),
    ("2025-06-02 12:00:30.123Z", None),
    ("Mon Jun 02 12:00:30 +0000 2025", None),
    ("", None),
    ("2025-13-02T12:00:30Z", None),
    ("2025-06-02T12:00:30.Z", None),
    ("2025-06-02T25:00:30Z", None),
    (None, None),
]


def test_parse_created_at(spark):
    df = spark.createDataFrame([(s,) for s, _ in PARSE_CASES], "s string")
    got = [r[0] for r in df.select(parse_created_at("s")).collect()]
    assert got == [want for _, want in PARSE_CASES]


@pytest.mark.parametrize("text", ["darn darn darn", "xdarnx darn", "DaRn dArN darn"])
def test_mask_last_replaces_every_occurrence_of_the_last_spelling(spark, text):
    df = spark.createDataFrame([(text,)], "text string")
    last = [t for t in text.replace(",", " ").split() if t.lower() in WORDS][-1]
    assert df.select(mask_last("text", WORDS)).first()[0] == text.replace(last, "****")


def test_transform_values_keeps_key_and_columns(spark, tables_dir):
    from pyspark.sql import functions as F

    from tagstream.operators.sanitize import transform_values
    from tagstream.sources.tables import read_posts

    posts = read_posts(spark, tables_dir)
    out = transform_values(posts, lambda df: df.withColumn("text", F.upper("text")))
    assert out.columns == posts.columns
    assert out.count() == posts.count()
    row = out.join(posts.select("seq", F.col("text").alias("t0")), "seq").filter(F.col("t0") != "").first()
    assert row["text"] == row["t0"].upper()
