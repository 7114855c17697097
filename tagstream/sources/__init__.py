"""Typed readers for the project's tables and landing folders."""

from tagstream.sources.tables import (
    read_feed_lines_table,
    read_posts,
    read_serving_stats,
    read_stats_changelog,
    read_table,
    read_word_list,
)

__all__ = [
    "read_table",
    "read_posts",
    "read_feed_lines_table",
    "read_word_list",
    "read_stats_changelog",
    "read_serving_stats",
]
