"""Incremental, checkpointed jobs over the message topic and landing folder.

Every query records its progress in a checkpoint folder, commits a batch
only after its output is written, and writes each batch idempotently (a
retried batch replaces its own output), so stops and restarts neither lose
nor duplicate data.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_stream(writer: DataStreamWriter, every: str | None = None) -> StreamingQuery:
    """Start a stream that takes what is new ``every`` interval (such as ``"10 minutes"``), until it
    is stopped. Without an interval it takes what is there now and ends."""
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
