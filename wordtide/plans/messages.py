"""Reports over the message topic log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.text import cleaned_words
from wordtide.operators import batches as bt
from wordtide.operators import keywords as kw
from wordtide.operators import messages as ops
from wordtide.sources.tables import read_table


def _messages(spark, tables_dir):
    return read_table(spark, tables_dir, "messages", "topic", "partition", "offset", "arrival_ts", "value")


def _stop_lists(spark, tables_dir):
    return read_table(spark, tables_dir, "stop_lists", "list_name", "words")


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message whose value decodes into a post, with the ten typed fields."""
    return ops.decode_messages(_messages(spark, tables_dir))


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message that does not decode, with the first failing check as reason."""
    return ops.message_rejects(_messages(spark, tables_dir))


def conform_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages rendered as the ten snapshot text fields (cleaned, missing as empty)."""
    return ops.conform_records(ops.decode_messages(_messages(spark, tables_dir)))


def resent_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message values sent at two or more topic positions: the unchanged posts sent again."""
    return ops.resent_values(_messages(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str, lateness: float = 86400.0) -> DataFrame:
    """Accepted post messages created more than ``lateness`` seconds before they arrived."""
    return ops.late_arrivals(_messages(spark, tables_dir), lateness)


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: approximate quantiles of the creation-to-arrival delay."""
    return ops.arrival_lag_quantiles(_messages(spark, tables_dir))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing offsets per topic partition (messages lost or never written)."""
    return ops.offset_gaps(_messages(spark, tables_dir))


def idle_gap_batches(spark: SparkSession, tables_dir: str, gap_seconds: float = 5.0) -> DataFrame:
    """Batches of the message log that end after ``gap_seconds`` without a new arrival."""
    return bt.idle_gap_batches(ops.arrivals(_messages(spark, tables_dir)), gap_seconds)


def _accepted_words(spark, tables_dir, *keep):
    msgs = ops.topic_messages(_messages(spark, tables_dir))
    decoded = ops.decode_messages(msgs, keep=("partition", "offset", "arrival_ts"))
    words = kw.explode_words(decoded, cleaned_words("title", "text_content"), *keep)
    return kw.drop_stop_words(words, _stop_lists(spark, tables_dir))


def batch_keywords(spark: SparkSession, tables_dir: str, gap_seconds: float = 5.0) -> DataFrame:
    """Keyword counts within each idle-gap batch.

    Words are first counted per gap-wide bucket (partial aggregation), then
    the small bucket-to-batch map is joined and counts are summed per batch.
    """
    mapping = bt.bucket_batches(ops.arrivals(_messages(spark, tables_dir)), gap_seconds).select("_bucket", "batch_start")
    words = _accepted_words(spark, tables_dir, "arrival_ts")
    per_bucket = words.groupBy(bt.bucket_of("arrival_ts", gap_seconds).alias("_bucket"), "word").agg(F.count("*").alias("_c"))
    return per_bucket.join(mapping, "_bucket").groupBy("batch_start", "word").agg(F.sum("_c").alias("count"))


def batch_quality_report(spark: SparkSession, tables_dir: str, gap_seconds: float = 5.0) -> DataFrame:
    """Per idle-gap batch: messages, accepted, rejected and accepted with an empty body."""
    msgs = ops.topic_messages(_messages(spark, tables_dir))
    cls = ops.classify(msgs, keep=("arrival_ts",))
    accepted = F.col("reason").isNull()
    empty = accepted & (F.coalesce(F.col("text_content"), F.lit("")) == "")
    per_bucket = cls.groupBy(bt.bucket_of("arrival_ts", gap_seconds).alias("_bucket")).agg(
        F.count("*").alias("messages"),
        F.count_if(accepted).alias("accepted"),
        F.count_if(empty).alias("empty_body"),
    )
    mapping = bt.bucket_batches(ops.arrivals(_messages(spark, tables_dir)), gap_seconds).select("_bucket", "batch_start")
    return (
        per_bucket.join(mapping, "_bucket")
        .groupBy("batch_start")
        .agg(F.sum("messages").alias("messages"), F.sum("accepted").alias("accepted"), F.sum("empty_body").alias("empty_body"))
        .select("batch_start", "messages", "accepted", (F.col("messages") - F.col("accepted")).alias("rejected"), "empty_body")
    )


def interval_keywords(spark: SparkSession, tables_dir: str, width: str = "10 minutes") -> DataFrame:
    """Keyword counts per fixed arrival interval, each interval independent."""
    words = _accepted_words(spark, tables_dir, "arrival_ts")
    return words.groupBy(F.window("arrival_ts", width).start.alias("interval_start"), "word").agg(
        F.count("*").alias("count")
    )


def sliding_keywords(spark: SparkSession, tables_dir: str, k: int = 10, slide_minutes: int = 10, windows_per_row: int = 6) -> DataFrame:
    """Top-k keywords of each one-hour arrival window sliding every ten minutes.

    Words are counted per ten-minute slice first; each slice count is then
    added to the six windows covering it, so only aggregated rows are
    replicated.
    """
    words = _accepted_words(spark, tables_dir, "arrival_ts")
    slide_s = slide_minutes * 60
    per_slice = words.groupBy(
        F.floor(F.unix_seconds("arrival_ts") / slide_s).alias("_slice"), "word"
    ).agg(F.count("*").alias("_c"))
    spread = per_slice.select(
        F.explode(F.sequence(F.col("_slice") - (windows_per_row - 1), F.col("_slice"))).alias("_win"),
        "word",
        "_c",
    )
    counts = spread.groupBy("_win", "word").agg(F.sum("_c").alias("count"))
    top = kw.top_per_group(counts, ["_win"], k)
    return top.select(
        F.timestamp_seconds(F.col("_win") * slide_s).alias("window_start"),
        F.col("rank").cast("int").alias("rank"),
        "word",
        "count",
    )


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected post messages per UTC arrival day and reason, to watch producer health.

    One row per (day, reason) with at least one reject, over the post topic
    with replays counted once: day, reason, rejects, and share = rejects over
    all messages of that day.
    """
    msgs = ops.topic_messages(_messages(spark, tables_dir))
    cls = ops.classify(msgs, keep=("arrival_ts",)).withColumn(
        "day", F.date_from_unix_date(F.floor(F.unix_seconds("arrival_ts") / 86400).cast("int"))
    )
    per_day = cls.groupBy("day").agg(F.count("*").alias("_all"))
    rejects = cls.where(F.col("reason").isNotNull()).groupBy("day", "reason").agg(F.count("*").alias("rejects"))
    return rejects.join(per_day, "day").select("day", "reason", "rejects", (F.col("rejects") / F.col("_all")).alias("share"))
