"""Batch DataFrame operators; each also applies to a streaming DataFrame where Spark allows it."""
