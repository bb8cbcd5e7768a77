"""wordtide: trending-keyword analytics for social posts on Apache Spark.

The package turns fetched community posts into keyword rankings. Posts are
collected from a watch list, carried as JSON messages on a topic, landed as
CSV snapshots, archived as typed Parquet and ranked by word frequency after
stop-word removal. Every step is a DataFrame -> DataFrame function built
from Spark SQL expressions, so the same code runs in batch jobs, inside
``foreachBatch`` of a stream, and on a cluster.

Layout:

* ``functions``  column expressions (text cleaning, tokenizing, lenient
  parsing, JSON message codec)
* ``operators``  DataFrame operators (latest post state, stop words, word
  counts, ranking, batching, similarity, ...)
* ``sources``    readers and writers (tables, CSV snapshots, JSON scans,
  the archive folder, the message topic)
* ``plans``      the named reports and jobs, each a function of
  ``(spark, tables_dir)``
* ``streaming``  incremental, checkpointed versions of the jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
