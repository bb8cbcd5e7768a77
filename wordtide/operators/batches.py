"""Arrival-time batching of the message log.

An idle-gap batch ends after ``gap`` without a new message: a new batch
starts at a message more than ``gap`` after the greatest earlier arrival.

Instead of one global ordered window (a single task), time is cut into
buckets ``gap`` wide. Two arrivals in one bucket are less than ``gap`` apart,
so a batch can only break between buckets. Buckets are ordered within each
day; only one row per day is ordered over the whole time span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def bucket_of(ts_col: str, gap_seconds: float):
    """The ``gap_seconds`` wide bucket of a timestamp."""
    return F.floor(F.unix_micros(ts_col) / F.lit(int(gap_seconds * 1_000_000)))


def bucket_batches(df: DataFrame, gap_seconds: float = 5.0, ts_col: str = "arrival_ts") -> DataFrame:
    """Per non-empty bucket: its batch start, plus bucket bounds and row count."""
    buckets = df.groupBy(bucket_of(ts_col, gap_seconds).alias("_bucket")).agg(
        F.min(ts_col).alias("_lo"), F.max(ts_col).alias("_hi"), F.count("*").alias("_n")
    )
    # Messages without a time come before all days.
    buckets = buckets.withColumn("_day", F.coalesce(F.floor(F.unix_micros("_lo") / DAY_MICROS), F.lit(-(1 << 40))))
    days, in_day = Window.orderBy("_day"), Window.partitionBy("_day").orderBy("_bucket")
    ends = buckets.groupBy("_day").agg(F.max("_hi").alias("_end")).select("_day", F.lag("_end").over(days).alias("_before"))
    previous = F.coalesce(F.lag("_hi").over(in_day), F.col("_before"))
    gap = F.unix_micros("_lo") - F.unix_micros(previous)
    starts = buckets.join(ends, "_day").withColumn("_start", F.when(previous.isNull() | (gap > int(gap_seconds * 1_000_000)), F.col("_lo")))
    # A batch that runs past midnight started on an earlier day.
    opened = F.last("_start", ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, -1))
    carried = starts.groupBy("_day").agg(F.max("_start").alias("_start")).select("_day", opened.alias("_opened"))
    start = F.last("_start", ignorenulls=True).over(in_day.rowsBetween(Window.unboundedPreceding, 0))
    return starts.join(carried, "_day").select("_bucket", F.coalesce(start, "_opened").alias("batch_start"), "_lo", "_hi", "_n")


def idle_gap_batches(df: DataFrame, gap_seconds: float = 5.0, ts_col: str = "arrival_ts") -> DataFrame:
    """One row per idle-gap batch: first and last arrival and message count."""
    return (
        bucket_batches(df, gap_seconds, ts_col)
        .groupBy("batch_start")
        .agg(F.max("_hi").alias("batch_end"), F.sum("_n").alias("messages"))
    )
