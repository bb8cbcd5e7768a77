"""Landing, archiving and ranking as one restartable streaming query."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.session import materialized
from wordtide.sources import archive as archive_io
from wordtide.sources.topic import TopicConfig, positions_once, subscribe


def stream_to_keywords(
    spark: SparkSession,
    topic: TopicConfig,
    stop_lists: DataFrame,
    root: str,
    clock=lambda: dt.datetime.now(dt.timezone.utc),
    max_per_trigger: int | None = None,
) -> None:
    """Per micro-batch: land a CSV snapshot, archive the typed rows, rank the batch.

    Folders under ``root``: ``landing`` (latest snapshot), ``quarantine``,
    ``archive/batch_id=<n>`` (typed posts, committed by marker),
    ``rankings/batch_id=<n>`` (the batch's ranking) and ``report`` (the
    newest non-empty batch's ``word,count`` lines). Every write of batch n
    replaces batch n's own output, so a replayed batch is idempotent; an
    empty batch leaves the last report in place.
    """
    from wordtide.plans.jobs import convert_snapshots, land_messages, rank_archive_posts, write_report

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        snap, _ = land_messages(spark, batch, f"{root}/landing", f"{root}/quarantine", clock(), topic.topic, batch_id)
        typed = convert_snapshots(spark, snap).drop("file_name", "line_no")
        # Only this attempt's rows: those of a failed one may lie beside them.
        posts = spark.read.parquet(archive_io.write_batch(spark, typed, f"{root}/archive", batch_id))
        counts = materialized(rank_archive_posts(posts, stop_lists))
        archive_io.write_batch(spark, counts, f"{root}/rankings", batch_id)
        write_report(counts, f"{root}/report")

    q = (
        positions_once(subscribe(spark, topic, max_per_trigger))
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def batch_rankings(spark: SparkSession, root: str) -> DataFrame | None:
    """All per-batch rankings: batch_id, word, count."""
    rows = archive_io.read_committed(spark, f"{root}/rankings")
    return None if rows is None else rows.select(F.col("batch_id").cast("long"), "word", "count")
