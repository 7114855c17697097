"""Column expressions shared by batch and streaming jobs."""

from tagstream.functions.hashtags import normalize_tags
from tagstream.functions.timeparse import floor_ts, parse_created_at
from tagstream.functions.masking import TOKEN_PATTERN, tokenize

__all__ = ["normalize_tags", "parse_created_at", "floor_ts", "tokenize", "TOKEN_PATTERN"]
