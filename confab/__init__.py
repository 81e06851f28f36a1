"""Meeting analytics on Spark.

Turns saved call pages, speech-to-text results and call documents into a call
store (calls plus participant, topic, takeaway, next-step and question child
tables and a full-text index) and answers reports and searches over it.

Subpackages:

- ``sources``: readers with explicit schemas for every raw input and store table.
- ``functions``: column-expression building blocks (text cleaning, dates,
  durations, paths, search analysis).
- ``operators``: DataFrame-in, DataFrame-out transformations and reports.
- ``plans``: jobs that combine operators and write results (store versions,
  document files, exports, the analytics report).
- ``streaming``: Structured Streaming versions of the ingest jobs.
- ``jobs``: one entry point per named query, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
