"""threadmill: forum-dump curation on Spark.

The library turns raw JSON-lines dumps of forum comments and posts into typed
tables, statistics and a labelled spoiler-detection dataset. Every step is a
function from DataFrames to DataFrames built from Spark's own operators, so
Catalyst plans the whole job and the work runs on the executors.

Modules:

* ``threadmill.functions`` - Column expressions (ids, times, text, spoiler
  markup, hashing).
* ``threadmill.sources`` - dump parsing with a quarantine, the allow-list,
  exported JSON lines and the sinks.
* ``threadmill.operators`` - filters, exact and near-duplicate removal,
  statistics, ranking, sampling and splitting, thread analysis.
* ``threadmill.plans`` - the batch jobs and one function per named query,
  each taking ``(spark, data_dir)``.
* ``threadmill.streaming`` - incremental ingest and streaming counts.
"""

__version__ = "0.1.0"
