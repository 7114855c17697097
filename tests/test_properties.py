"""Properties: masking equals a plain-Python statement of the rules on generated
texts, statistics add up, and results do not depend on partitioning."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import rows_of
from tagstream.functions.masking import mask_all, mask_last
from tagstream.operators import stats
from tagstream.sources.tables import read_posts

WORDS = ["darn", "heck", "x_1", "a9"]
TOKEN = re.compile(r"[A-Za-z0-9_]+")

alphabet = st.sampled_from(list("darnhekcDARNHEK_19 x,.!é#ñ-\t") + ["darn", "HECK", "x_1", "A9", "é"])
texts = st.lists(st.lists(alphabet, max_size=25).map("".join), min_size=40, max_size=80)


def py_last(text: str) -> str:
    hits = [t for t in TOKEN.findall(text) if t.lower() in WORDS]
    return text.replace(hits[-1], "****") if hits else text


def py_all(text: str) -> str:
    return TOKEN.sub(lambda m: "****" if m.group().lower() in WORDS else m.group(), text)


@settings(max_examples=5, deadline=None)
@given(texts)
def test_masking_matches_the_rules(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "text string")
    got = df.select(mask_last("text", WORDS).alias("l"), mask_all("text", WORDS).alias("a")).collect()
    assert [r["l"] for r in got] == [py_last(t) for t in batch]
    assert [r["a"] for r in got] == [py_all(t) for t in batch]


def test_counts_add_up(spark, odd_dir):
    posts = read_posts(spark, odd_dir)
    pairs = stats.post_hashtag_pairs(posts).count()
    assert sum(r["count"] for r in stats.hashtag_stats_longterm(posts).collect()) == pairs
    assert sum(r["count"] for r in stats.hashtag_stats_hopping(posts).collect()) == 5 * pairs
    assert sum(r["count"] for r in stats.hashtag_stats_tumbling(posts).collect()) == pairs


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    posts = read_posts(spark, odd_dir)
    for job in (stats.hashtag_stats_longterm, stats.hashtag_stats_recent_live, stats.hashtag_stats_changelog):
        assert rows_of(job(posts.repartition(3))) == rows_of(job(posts.repartition(11, "id")))


def test_masking_changes_only_text(spark, tables_dir):
    from tagstream.operators.sanitize import sanitize_posts
    from tagstream.sources.tables import read_word_list

    posts = read_posts(spark, tables_dir)
    masked = sanitize_posts(posts, read_word_list(spark, tables_dir))
    rest = [c for c in posts.columns if c != "text"]
    assert rows_of(masked.select(*rest)) == rows_of(posts.select(*rest))


def test_long_word_lists_mask_alike(spark, odd_dir):
    from tagstream.operators import sanitize
    from tagstream.sources.tables import read_word_list

    posts = read_posts(spark, odd_dir)
    words = read_word_list(spark, odd_dir)
    # Made-up words that no post has.
    long = words.select("line_no", "word").union(spark.range(50_000).selectExpr("cast(id as int)", "concat('zz_', id, '_zz')"))
    for mode in (sanitize.MODE_LAST, sanitize.MODE_ALL):
        assert rows_of(sanitize.sanitize_posts(posts, long, mode)) == rows_of(sanitize.sanitize_posts(posts, words, mode))
    for report in (sanitize.listed_word_hits, sanitize.listed_word_counts, sanitize.masked_posts_by_lang):
        assert rows_of(report(posts, long)) == rows_of(report(posts, words))


def test_too_long_a_word_list_is_refused(spark, monkeypatch):
    from tagstream.operators import sanitize

    monkeypatch.setattr(sanitize, "MAX_WORDS", 2)
    words = spark.createDataFrame([("a",), ("b",), ("b",), ("No!",)], "word string")
    assert sanitize.listed_words(words) == ["a", "b"]
    with pytest.raises(ValueError, match="more than 2"):
        sanitize.listed_words(words.union(spark.createDataFrame([("c",)], "word string")))
