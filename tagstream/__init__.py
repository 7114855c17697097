"""tagstream: hashtag analytics for streams of short public posts on Apache Spark.

The library turns raw JSON feed lines into typed posts, sets malformed lines
aside with a reason, masks listed words, keeps all-time and sliding-window
statistics per hashtag and upserts them into serving tables.  Every operator is
a DataFrame -> DataFrame (or Column -> Column) function, so the same code runs
in batch and in Structured Streaming.

Sub-packages:

* ``functions`` - Column expressions (tag normalisation, time parsing, masking,
  strict JSON validation).
* ``sources``   - typed readers for the post, feed, word-list and stats tables.
* ``operators`` - batch operators: ingest, sanitize, statistics, analytics, sink.
* ``streaming`` - Structured Streaming jobs built from the same operators.
* ``plans``     - named jobs that read a folder of tables and return a result.
"""

__version__ = "0.1.0"
