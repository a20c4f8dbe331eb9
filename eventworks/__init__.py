"""eventworks: Spark jobs for cleaning and maintaining app event data.

The package turns raw app-start log lines into validated, day-partitioned
tables, keeps a wide-column friend table consistent under puts and mirrored
deletes, answers questions about the friend graph, reads relational sources
in parallel key ranges, and maintains partitioned, offset-addressed message
logs (replay, resume, retention, compaction, deduplication, relay).

Every job is a function from DataFrames (or table folders) to a DataFrame,
built from Spark's own column expressions so that Catalyst can push filters,
prune columns and keep work inside whole-stage code generation.

Layout:

- ``functions``: column expressions (blank-aware defaults, log-line parsing,
  record frames, key hashing).
- ``sources``: readers and writers (Parquet tables, raw logs, JDBC, topic
  stores).
- ``operators``: DataFrame-to-DataFrame transforms per domain.
- ``plans``: runnable batch jobs that read a folder of tables.
- ``streaming``: Structured Streaming jobs with checkpoints.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
