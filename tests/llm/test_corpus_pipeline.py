"""Stages of the corpus pipeline on small rows; all texts here are made up for the tests."""

from __future__ import annotations

import random

from corpus_pipeline import drop_benchmark_text, drop_near_duplicates


def prose(seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(400)], k=n))


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    first, second, third, fourth = (prose(i) for i in range(4))
    rows = [
        (1, first), (1, first), (5, first + " more"), (5, second), (None, first), (None, third), (None, third + " more"),
        (7, fourth), (None, fourth), (8, None), (8, None), (9, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in drop_near_duplicates(spark, docs, "").collect()]
    of_third = [x for x in kept if x[1] and x[1].startswith(third)]
    assert len(of_third) == 1 and of_third[0][0] is None
    assert sorted((x for x in kept if x not in of_third), key=repr) == sorted([(1, first), (5, second), (7, fourth), (8, None), (9, None)], key=repr)


def test_short_benchmark_items_leave_longer_documents(spark, tmp_path):
    item = prose(10, 30)
    items = [(1, item), (2, "The"), (3, "of it"), (4, "!"), (None, prose(11, 30))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [
        (1, "the " + prose(12)), (2, prose(13) + " " + " ".join(item.split()[5:15])), (3, "the"), (4, "THE, the; cat"), (5, "of it all"),
        (6, "the end of it all"), (7, None), (8, ""), (9, prose(11, 30)), (10, "the rest of it"), (11, " ".join(item.split()[:9])),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in drop_benchmark_text(spark, docs, str(tmp_path)).collect()} == {1, 6, 7, 8, 9, 10, 11}
