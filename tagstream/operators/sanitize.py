"""Word masking over post tables, and reports for tuning the word list.

The list is the set of non-empty entries used verbatim; only entries made of
``[a-z0-9_]`` can equal the lower-case form of a token, so only those are kept.
They become a hash set inside the masking expression: masking is a projection
fused into the scan stage, without a shuffle, whatever the length of the list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.functions.masking import (
    is_listed,
    is_usable_word,
    mask_all,
    mask_last,
    tokenize,
)
from tagstream.schemas import POST_COLUMNS

#: A list of more words is refused, as every task holds all of them.
MAX_WORDS = 1_000_000

MODE_LAST = "last"
MODE_ALL = "all"


def listed_words(word_list: DataFrame) -> list[str]:
    """The distinct list entries that can match a token, sorted."""
    rows = word_list.filter(is_usable_word("word")).select("word").distinct().limit(MAX_WORDS + 1).collect()
    if len(rows) > MAX_WORDS:
        raise ValueError(f"the word list has more than {MAX_WORDS} usable entries")
    return sorted(r["word"] for r in rows)


def usable_word_list(word_list: DataFrame) -> DataFrame:
    """Entries that can ever match a token, with the first line and number of lines holding each."""
    return (
        word_list.filter(is_usable_word("word"))
        .groupBy("word")
        .agg(F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("lines"))
    )


def post_tokens(posts: DataFrame) -> DataFrame:
    """One row per token of each post text, ``position`` counting from 1."""
    return posts.select("seq", F.posexplode(tokenize("text")).alias("pos", "token")).select(
        "seq", (F.col("pos") + 1).cast("int").alias("position"), "token"
    )


def _hits(posts: DataFrame, word_list: DataFrame) -> DataFrame:
    """(seq, lang, position, token, word) for every listed token."""
    tokens = posts.select("seq", "lang", F.posexplode(tokenize("text")).alias("pos", "token"))
    return tokens.where(is_listed("token", listed_words(word_list))).select(
        "seq", "lang", (F.col("pos") + 1).cast("int").alias("position"), "token", F.lower("token").alias("word")
    )


def listed_word_hits(posts: DataFrame, word_list: DataFrame) -> DataFrame:
    """Every token whose lower-case form is a listed word."""
    return _hits(posts, word_list).select("seq", "position", "token", "word")


def listed_word_counts(posts: DataFrame, word_list: DataFrame) -> DataFrame:
    """Per listed word: hits, posts with a hit and languages of those posts."""
    return (
        _hits(posts, word_list)
        .groupBy("word")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.countDistinct("seq").alias("posts"),
            F.countDistinct("lang").alias("langs"),
        )
    )


def sanitize_posts(posts: DataFrame, word_list: DataFrame, mode: str = MODE_LAST) -> DataFrame:
    """Mask listed words in ``text``; every other column and every row is kept.

    ``mode="last"`` masks as the language-filter job does (see
    :func:`tagstream.functions.masking.mask_last`); ``mode="all"`` masks every
    listed whole token.
    """
    if mode not in (MODE_LAST, MODE_ALL):
        raise ValueError(f"unknown mode {mode!r}")
    masker = mask_last if mode == MODE_LAST else mask_all
    return posts.withColumn("text", masker("text", listed_words(word_list)))


def transform_values(posts: DataFrame, fn) -> DataFrame:
    """Apply the caller's rewrite ``fn`` of post rows; each post keeps its key, ``lang``.

    ``fn`` takes and returns a DataFrame and leaves columns it does not know in place.
    """
    out = posts.withColumn("_key", F.col("lang")).transform(fn).withColumn("lang", F.col("_key")).drop("_key")
    keep = [c for c in POST_COLUMNS if c in out.columns]
    return out.select(*keep, *[c for c in out.columns if c not in keep])


def without_accounts(posts: DataFrame) -> DataFrame:
    """Replace every account name after an @ in ``text``, and every mention, by ``user``."""
    return posts.withColumns({
        "text": F.regexp_replace("text", "@[A-Za-z0-9_]+", "@user"),
        "mentions": F.transform("mentions", lambda _: F.lit("user")),
    })


def masked_posts_by_lang(posts: DataFrame, word_list: DataFrame) -> DataFrame:
    """Per language: posts, posts changed by each mask mode, and posts where the modes disagree."""
    words = listed_words(word_list)
    both = posts.select("lang", "text", mask_last("text", words).alias("m_last"), mask_all("text", words).alias("m_all"))
    return both.groupBy("lang").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("text") != F.col("m_last")).alias("changed_last"),
        F.count_if(F.col("text") != F.col("m_all")).alias("changed_all"),
        F.count_if(F.col("m_last") != F.col("m_all")).alias("differ"),
    )


__all__ = [
    "usable_word_list",
    "post_tokens",
    "listed_word_hits",
    "listed_word_counts",
    "sanitize_posts",
    "masked_posts_by_lang",
    "transform_values",
]
