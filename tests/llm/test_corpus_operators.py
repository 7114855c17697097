"""Corpus operators against brute force on small rows; all texts here are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagstream.llm.contamination import contamination
from tagstream.llm.language_model import ByteModel, byte_strings, language_scores
from tagstream.llm.near_duplicates import near_duplicate_groups
from tagstream.llm.quality import ACCEPTED, quality_scores
from tagstream.llm.repeated_passages import repeated_passages
from tagstream.llm.shards import interleaved_shards
from tagstream.llm.source_mix import mix_sources, quotas, route
from tagstream.llm.textarrays import text_slices
from tagstream.llm.token_files import document_token_counts
from tagstream.llm.tool_calls import call_levels, link_tool_calls
from tagstream.llm.vector_search import top_k

WORDS = [f"w{i}" for i in range(400)]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


@pytest.fixture(scope="module")
def docs(spark):
    base, passage = prose(1, 120), prose(2, 60)
    rows = [(i, " ".join(prose(100 + i, 90)), "a" if i % 3 else None) for i in range(20)]
    rows += [(20 + i, " ".join([*base[: 10 * i], "changed", *base[10 * i + 1 :]]), "b") for i in range(8)]
    rows += [(30 + i, " ".join([*prose(200 + i, 40), *passage, *prose(300 + i, 30)]), "b") for i in range(4)]
    rows += [(40, None, "a"), (41, "", "a"), (42, " \n ", None), (43, "one", "a"), (44, "one", "a"), (45, rows[3][1].upper(), "a"), (3, rows[3][1], "a")]
    # Columns of other tables' names must not disturb.
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({"n": F.lit(1), "key": F.lit("x")})


def texts(docs):
    return {r.doc_id: (r.text or "").lower().split() for r in docs.collect()}


def test_near_duplicates_equal_all_pairs(docs):
    sets = {i: {tuple(w[j : j + 3]) for j in range(max(1, len(w) - 2))} if w else set() for i, w in texts(docs).items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, 3, 85).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def assert_passages_cover_what_documents_share(docs):
    words, where = texts(docs), {}
    for i, w in words.items():
        for j in range(len(w) - 49):
            where.setdefault(tuple(w[j : j + 50]), set()).add(i)
    shared = {(i, k) for i, w in words.items() for j in range(len(w) - 49) if len(where[tuple(w[j : j + 50])]) > 1 for k in range(j, j + 50)}
    found = {(r.doc_id, k) for r in repeated_passages(docs).collect() for k in range(r.first_word, r.first_word + r.n_words)}
    assert found == shared


def test_passages_cover_what_documents_share(docs):
    assert_passages_cover_what_documents_share(docs)


@pytest.mark.parametrize("batch_rows", [1, 2, 10_000])
def test_passages_that_a_document_repeats(spark, batch_rows):
    rows = []
    for case, (times, length) in enumerate([(3, 50), (3, 60), (9, 100)]):
        passage = prose(400 + case, length)
        often = [w for i in range(times) for w in [*prose(500 + 10 * case + i, 45), *passage]]
        rows += [(2 * case, " ".join(often)), (2 * case + 1, " ".join([*prose(600 + case, 40), *passage, *prose(700 + case, 40)]))]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        assert_passages_cover_what_documents_share(spark.createDataFrame(rows, "doc_id long, text string"))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_overlapping_short_passages_are_not_shared(spark):
    rng, rows = random.Random(5), []
    for case in range(40):
        # Two passages of 45 words that overlap, each in a document of its own.
        words, step = prose(1000 + case, 90), rng.randint(1, 44)
        other = [prose(2000 + 10 * case + i, 30) for i in range(6)]
        for i, own in enumerate((words[: 45 + step], words[:45], words[step : 45 + step])):
            rows.append((10 * case + i, " ".join([*other[2 * i], *own, *other[2 * i + 1]])))
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.collect() == []
    # With longer ones only the parts that reach 50 words by themselves count.
    longer = [(i, " ".join([*prose(3000 + i, 40), *prose(9, 200)[a:b], *prose(4000 + i, 40)])) for i, (a, b) in enumerate([(0, 160), (0, 70), (45, 99), (90, 139), (95, 160)])]
    assert_passages_cover_what_documents_share(spark.createDataFrame(longer, "doc_id long, text string"))


def test_contamination_equals_search(spark, docs):
    items = [(1, " ".join(prose(2, 60)[5:30])), (2, "ONE"), (3, None), (4, "!"), (None, "one")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_hit, sorted(r["items"])) for r in contamination(docs, bench).collect()}
    assert {i for i, (n, _) in found.items() if n} == {30, 31, 32, 33, 43, 44}
    assert found[30] == (25, [1]) and found[43] == (1, [2]) and found[40] == (0, [])


def test_shards_keep_the_mixture(docs):
    rows = interleaved_shards(docs, 4).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == docs.count() and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    per = Counter((r.shard, r.source) for r in rows)
    assert all(max(per[s, x] for s in range(4)) - min(per[s, x] for s in range(4)) <= 2 for x in ("a", "b", None))
    assert interleaved_shards(docs.limit(0), 4).count() == 0


def test_mix_meets_quotas(docs):
    assert quotas([10, 100, 100], [3, 1, 2], 105, 2) == [20, pytest.approx(85 / 3), pytest.approx(170 / 3)]
    # Tokens shared by both sources are left to the one that has no others.
    assert route({"ab": 10, "a": 10}, {"ab": ["a", "b"], "a": ["a"]}, {"a": 10, "b": 10}, 2) == {"ab": 10, "a": 10}
    size = F.size(F.split(F.coalesce("text", F.lit("")), r"\s+"))
    rows = mix_sources(docs.withColumn("size", size), F.array("source"), F.col("size")).collect()
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r["copies"] * r["size"] for r in own) - own[0].target) <= max(r["size"] for r in own)
    assert all(0 <= r["copies"] <= 2 for r in rows)


def test_quality_learns_held_out_documents(spark):
    good = [(i, " ".join(prose(i, 40)) + ".", 1) for i in range(150)]
    bad = [(200 + i, " | ".join(prose(i, 40)), 0) for i in range(50)]
    table = spark.createDataFrame([*good, *bad, (900, None, 1), (901, "", 1)], "doc_id long, text string, quality int")
    rows = quality_scores(table.drop("quality"), table.where("doc_id % 4 <> 2").select("doc_id", "quality")).join(table, "doc_id").collect()
    held = [r for r in rows if r.doc_id % 4 == 2]
    assert sum((r.score >= ACCEPTED) == (r.quality == 1) for r in held) >= 0.95 * len(held)
    assert {r.score for r in quality_scores(table.drop("quality"), table.limit(0)).collect()} == {ACCEPTED}


def test_quality_learns_from_few_bad_labels(spark, monkeypatch):
    monkeypatch.setattr("tagstream.llm.quality.FIT_DOCUMENTS", 40)
    good = [(i, " ".join(prose(i, 40)) + ".", 1) for i in range(300)]
    bad = [(1000 + i, " | ".join(prose(i, 40)), 0) for i in range(3)]
    table = spark.createDataFrame([*good, *bad], "doc_id long, text string, quality int")
    # Most labels belong to documents that are not there.
    labels = table.select("doc_id", "quality").union(spark.range(5000, 9000).selectExpr("id", "1"))
    rows = quality_scores(table.drop("quality"), labels).collect()
    assert {r.doc_id for r in rows if r.score < ACCEPTED} >= {1000, 1001, 1002}
    assert sum(r.score >= ACCEPTED for r in rows) >= 0.95 * len(good)


def test_byte_model_is_a_distribution(docs):
    import pyarrow as pa

    _, codes = byte_strings(next(text_slices(pa.array(["abracadabra abrakadabra", "abab", ""]))))
    model = ByteModel(*np.unique(codes, return_counts=True))
    for context in [*(codes[:12] >> np.uint64(8)), np.uint64(0x61626163), np.uint64(0x0102FF61)]:
        chances = 10 ** model.predict((context << np.uint64(8)) | np.arange(256, dtype=np.uint64))
        assert chances.sum() == pytest.approx(1)


@pytest.mark.parametrize("common_prices", [0, 500, 1 << 20])
def test_language_scores_equal_one_whole_model(docs, common_prices, monkeypatch):
    import pyarrow as pa

    # Many small parts of the trie, as in a large corpus.
    monkeypatch.setattr("tagstream.llm.language_model.PART_STRINGS", 100)
    table = docs.select("doc_id", "text").toPandas()
    learned = table.doc_id < 30
    _, codes = byte_strings(next(text_slices(pa.array(table.text[learned], pa.string()))))
    model = ByteModel(*np.unique(codes, return_counts=True))
    rows, every = byte_strings(next(text_slices(pa.array(table.text, pa.string()))))
    scores = np.bincount(rows, model.predict(every))
    tokens = [[*(t or "").lower().split(), None] for t in table.text]
    count = Counter(t for own, learn in zip(tokens, learned) if learn for t in own)
    below = sum(count.values()) + 0.1 * (len(count) + 1)
    bases = [sum(np.log10((count[t] + 0.1) / below) for t in own) for own in tokens]
    known = [sum(t in count for t in own) for own in tokens]
    found = language_scores(docs, F.col("doc_id") < 30, common_prices).collect()
    assert {r.train_tokens for r in found} == {sum(count.values())}
    found = sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 5), round(r.score, 5)) for r in found)
    assert found == sorted((i, len(t), k, round(b, 5), round(s, 5)) for i, t, k, b, s in zip(table.doc_id, tokens, known, bases, scores))


def test_language_scores_without_training_texts(docs):
    rows = language_scores(docs, F.lit(None).cast("boolean")).collect()
    assert [r.score for r in rows if r.doc_id in (40, 41)] == pytest.approx([-np.log10(256)] * 2)
    assert {(r.n_known, r.train_tokens) for r in rows} == {(0, 0)} and language_scores(docs.limit(0), F.lit(True)).count() == 0


def test_search_equals_all_products(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [int(x) for x in rng.integers(-9, 9, 6)]) for i in range(300)] + [(None, [1] * 6), (400, [5, 5])]
    found = top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 50 == 0, 5).collect()
    for query in range(0, 300, 50):
        best = sorted((-int(np.dot(rows[query][1], v)), i) for i, v in rows[:300] if i != query)[:5]
        assert sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query) == [(k + 1, i, -s) for k, (s, i) in enumerate(best)]


def test_token_files_round_trip(spark, tmp_path):
    lengths = [3, 0, 0, 25, 1, 7]
    np.array([t for n in lengths for t in [*range(1, n + 1), 0]] + [5, 6], "<u2").tofile(tmp_path / "a.bin")
    (tmp_path / "empty.bin").touch()
    rows = document_token_counts(spark, str(tmp_path), 0, block_tokens=4).orderBy("document").collect()
    assert [r.n_tokens for r in rows] == [*lengths, 2] and [r.document for r in rows] == list(range(7))
    assert [r.ended for r in rows] == [True] * 6 + [False]


def test_tool_calls_are_linked_in_order(spark):
    # Made-up calls: b uses a, c and d wait for each other.
    calls = spark.createDataFrame([
        (1, 1, "a", "add", '{"y": 2, "x": 1}', None), (1, 3, "b", "add", '{"x": "1", "z": 0}', ["a", "none"]),
        (1, 5, "c", "other", "[]", ["d"]), (1, 6, "d", None, None, ["c"]), (1, 1, "a", "add", '{"y": 2, "x": 1}', None),
    ], "conv_id long, position long, call_id string, tool string, arguments string, uses array<string>")
    results = spark.createDataFrame([(1, 2, "a", "3"), (1, 9, "x", None)], "conv_id long, position long, call_id string, content string")
    tools = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "number", True)], "tool string, name string, type string, required boolean")
    rows = {r.call_id: r for r in link_tool_calls(calls, results, tools).collect()}
    assert {i: (r.level, r.status) for i, r in rows.items()} == {
        "a": (0, "linked"), "b": (0, "no_result"), "c": (None, "cycle"), "d": (None, "cycle"), "x": (None, "no_call")
    }
    assert rows["a"].record == '{"arguments":{"x":1,"y":2},"call_id":"a","result":"3","tool":"add"}'
    assert rows["b"].problems == ["missing: y", "unknown: z", "wrong type: x"] and rows["c"].problems == ["unknown tool"]


def test_calls_stand_behind_those_they_use(spark):
    # Made-up calls: four conversations with uses in any direction, and one chain of 1,000 calls.
    rng, rows = random.Random(7), []
    for conv in range(4):
        rows += [(conv, f"c{i}", i // 2, [f"c{j}" for j in rng.sample(range(25), rng.choice([0, 0, 1, 1, 2])) if conv % 2 or j != i]) for i in range(20)]
    rows += [(9, f"c{i}", i, [f"c{i - 1}"]) for i in range(1000)]
    calls = spark.createDataFrame(rows, "conv_id long, call_id string, position long, uses array<string>")
    found = {(r.conv_id, r.call_id): r.level for r in call_levels(calls).collect()}
    uses = {(c, i): {(c, u) for u in used} for c, i, _, used in rows}
    uses = {call: used & uses.keys() for call, used in uses.items()}
    place = {(c, i): (found.get((c, i)), p) for c, i, p, _ in rows}
    # Take away calls that wait for none until only cycles, and what is behind them, are left.
    left = dict(uses)
    while free := [call for call, used in left.items() if not used & left.keys()]:
        for call in free:
            del left[call]
    assert {call for call in uses if found.get(call) is None} == left.keys() and 0 < len(left) < 80
    assert all(place[u] < place[call] for call, used in uses.items() if call not in left for u in used)
    assert {found[9, f"c{i}"] for i in range(1000)} == {0}


def test_long_texts_in_parts_score_like_whole_ones(docs, monkeypatch):
    import pyarrow as pa

    from tagstream.llm import language_model, quality

    table = docs.select("doc_id", "text").toPandas()
    texts = pa.array([*table.text, "same " * 50 + "\n\n" + "x" * 300, " ".join(prose(9, 500))], pa.string())
    weights = np.random.default_rng(1).normal(size=quality.FEATURES).astype(np.float32)
    whole = quality.raw_scores(texts, weights)
    shares = np.concatenate(list(quality.feature_shares(texts)))
    assert shares @ weights == pytest.approx(whole, abs=1e-4)
    scores = {r.doc_id: r.score for r in language_scores(docs.where("doc_id > 5"), F.lit(True)).collect()}
    for size in (7, 100):
        monkeypatch.setattr(quality, "SLICE_BYTES", size)
        assert quality.raw_scores(texts, weights) == pytest.approx(whole)
        assert np.concatenate(list(quality.feature_shares(texts))) == pytest.approx(shares)
        monkeypatch.setattr(language_model, "COUNT_BYTES", size)
        monkeypatch.setattr(language_model, "SCORE_BYTES", size)
        for common in (0, 1 << 20):
            rows = language_scores(docs.where("doc_id > 5"), F.lit(True), common).collect()
            assert {r.doc_id: r.score for r in rows} == pytest.approx(scores)
