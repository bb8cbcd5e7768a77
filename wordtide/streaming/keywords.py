"""Streaming keyword counts over the message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.text import cleaned_words
from wordtide.operators import keywords as kw
from wordtide.operators.messages import classify
from wordtide.sources import versions
from wordtide.sources.topic import TopicConfig, positions_once, subscribe


def _accepted_words(stream: DataFrame, stop_lists: DataFrame, topic: str, *keep: str) -> DataFrame:
    msgs = stream.where(F.col("topic") == topic)
    dec = classify(msgs, keep=keep)
    words = dec.where(F.col("reason").isNull()).select(*keep, F.explode(cleaned_words("title", "text_content")).alias("word"))
    stop = kw.stop_words(stop_lists).withColumnRenamed("word", "_stop")
    return words.join(F.broadcast(stop), words["word"] == stop["_stop"], "left_anti")


def running_totals(
    spark: SparkSession,
    topic: TopicConfig,
    stop_lists: DataFrame,
    out_dir: str,
    checkpoint: str,
    max_per_trigger: int | None = None,
) -> None:
    """Keep running keyword totals in checkpointed state; run until caught up.

    Replayed positions are dropped by a streaming deduplication keyed on the
    topic position (kept in the state store), so a replay never counts
    twice, also across restarts. Totals are an aggregation in the state
    store; each batch writes the full totals as its own committed attempt,
    and ``read_totals`` returns the newest.
    """
    stream = positions_once(subscribe(spark, topic, max_per_trigger))
    words = _accepted_words(stream, stop_lists, topic.topic)
    totals = words.groupBy("word").agg(F.count("*").alias("count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        versions.write_attempt(batch, out_dir, batch_id)

    q = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_totals(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The newest committed keyword totals."""
    rows = versions.read_committed(spark, out_dir, latest_only=True)
    return None if rows is None else rows.drop("batch_id")


def windowed_counts(
    spark: SparkSession,
    topic: TopicConfig,
    stop_lists: DataFrame,
    out_dir: str,
    checkpoint: str,
    width: str = "10 minutes",
    lateness: str = "1 hour",
    max_per_trigger: int | None = None,
) -> None:
    """Keyword counts per event-time window on the live stream.

    A watermark ``lateness`` behind the greatest arrival time seen bounds
    the state: windows are emitted once the watermark passes their end and
    messages older than the watermark are dropped.
    """
    stream = subscribe(spark, topic, max_per_trigger).withWatermark("arrival_ts", lateness)
    stream = stream.dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
    words = _accepted_words(stream, stop_lists, topic.topic, "arrival_ts")
    counts = words.groupBy(F.window("arrival_ts", width).alias("w"), "word").agg(F.count("*").alias("count"))
    q = (
        counts.select(F.col("w.start").alias("interval_start"), F.col("w.end").alias("interval_end"), "word", "count")
        .writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out_dir)
    )
    q.awaitTermination()
