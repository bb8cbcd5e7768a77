"""Incremental topic drain and the streaming landing job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.schemas import POST_TOPIC
from wordtide.sources import archive as archive_io
from wordtide.sources.topic import TopicConfig, positions_once, subscribe


def drain(spark: SparkSession, topic: TopicConfig, out_dir: str, checkpoint: str, max_per_trigger: int | None = None) -> int:
    """Copy what is new on the topic to ``out_dir/batch_id=<n>``, then stop.

    The first run starts at the earliest position; later runs resume after
    the last committed batch. Empty batches write nothing. Returns the number
    of topic records read in this run.
    """

    seen = []

    def write(batch: DataFrame, batch_id: int) -> None:
        seen.append(batch.count())
        rows = batch.where(F.col("topic") == topic.topic).select("partition", "offset", "arrival_ts", "value")
        if rows.isEmpty():
            return
        archive_io.write_batch(spark, rows, out_dir, batch_id)

    q = (
        positions_once(subscribe(spark, topic, max_per_trigger))
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return sum(seen)


def drained(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """All drained messages, one row per (partition, offset); replays appear once."""
    rows = archive_io.read_committed(spark, out_dir)
    if rows is None:
        return None
    return rows.select("partition", "offset", "arrival_ts", "value").distinct()


def land_stream(
    spark: SparkSession,
    topic: TopicConfig,
    landing_dir: str,
    landed_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    clock=lambda: dt.datetime.now(dt.timezone.utc),
    max_per_trigger: int | None = None,
) -> int:
    """The landing job as an incremental drain.

    Each micro-batch (a drain, bounded by ``max_per_trigger``) replaces the
    landing folder with one headered CSV named by the drain time, writes
    its rejects to the quarantine with position and reason, and records the
    landed rows under ``landed_dir/batch_id=<n>``. Progress is committed
    only after these writes. A run that finds nothing new still writes a
    header-only snapshot.
    """
    from wordtide.plans.jobs import land_messages

    seen = []

    def write(batch: DataFrame, batch_id: int) -> None:
        seen.append(batch.count())
        _, landed = land_messages(spark, batch, landing_dir, quarantine_dir, clock(), topic.topic, batch_id)
        archive_io.write_batch(spark, landed, landed_dir, batch_id)

    q = (
        positions_once(subscribe(spark, topic, max_per_trigger))
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    n = sum(seen)
    if not seen:
        empty = spark.createDataFrame([], "topic string, partition int, offset long, arrival_ts timestamp, value binary")
        land_messages(spark, empty, landing_dir, quarantine_dir, clock(), topic.topic)
    return n


def landed(spark: SparkSession, landed_dir: str) -> DataFrame | None:
    """Every landed row, one per topic position."""
    rows = archive_io.read_committed(spark, landed_dir)
    if rows is None:
        return None
    return rows.drop("batch_id").dropDuplicates(["partition", "offset"])


POST_TOPIC_DEFAULT = POST_TOPIC
