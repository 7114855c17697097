"""Hashtag keys: the form under which a post is counted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_tags(hashtags: Column | str) -> Column:
    """Lower-case every tag and drop repeats, keeping the order of first use.

    A leading ``#`` is kept, so ``#a`` and ``a`` stay different keys; ``[Spark,
    SPARK]`` becomes ``[spark]`` and the post counts once for it.  A null
    array gives an empty one.
    """
    col = F.col(hashtags) if isinstance(hashtags, str) else hashtags
    return F.array_distinct(F.transform(F.coalesce(col, F.array().cast("array<string>")), lambda h: F.lower(h)))
