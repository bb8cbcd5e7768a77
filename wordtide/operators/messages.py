"""Operators over the message topic log.

A message is ``(topic, partition, offset, arrival_ts, value)``. A topic
position ``(topic, partition, offset)`` identifies a message; rows repeating a
position are replays of the same message and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.messages import parse_value, post_fields, reject_reason
from wordtide.functions.text import clean_text
from wordtide.functions.values import bool_text, number_text
from wordtide.schemas import POST, POST_FIELDS, POST_TOPIC


def topic_messages(messages: DataFrame, topic: str = POST_TOPIC) -> DataFrame:
    """Messages of one topic, one row per distinct (partition, offset).

    Replays are exact copies, so a hash ``distinct`` over the row removes them. Rows are dealt by
    position first, so that no task holds the messages of a whole input file.
    """
    return (
        messages.where(F.col("topic") == topic)
        .select("topic", "partition", "offset", "arrival_ts", "value")
        .repartition("partition", "offset")
        .distinct()
    )


def arrivals(messages: DataFrame, topic: str = POST_TOPIC) -> DataFrame:
    """``arrival_ts`` of each message of one topic, replays counted once; values are never read."""
    own = messages.where(F.col("topic") == topic)
    return own.select("partition", "offset", "arrival_ts").distinct().select("arrival_ts")


def classify(messages: DataFrame, keep=("topic", "partition", "offset", "arrival_ts")) -> DataFrame:
    """Parse every value once: typed post fields plus ``reason`` (null = accepted).

    The outcome and fields are produced by a one-row generator over the parsed
    value. Filters on them cannot be pushed below a generator, so a later
    ``reason IS NULL`` filter does not re-inline (and re-run) the JSON parse.
    """
    parsed = messages.select(*keep, "value", parse_value(F.col("value")).alias("_v"))
    outcome = F.struct(reject_reason(F.col("value"), F.col("_v")).alias("reason"), *post_fields(F.col("_v")))
    return parsed.select(*keep, F.inline(F.array(outcome)))


def decode_messages(messages: DataFrame, keep=("topic", "partition", "offset")) -> DataFrame:
    """Accepted messages with their ten typed post fields."""
    return classify(messages, keep).where(F.col("reason").isNull()).select(*keep, *POST_FIELDS)


def message_rejects(messages: DataFrame, keep=("topic", "partition", "offset")) -> DataFrame:
    """Messages that cannot be decoded, with the first failing check as ``reason``."""
    return classify(messages, keep).where(F.col("reason").isNotNull()).select(*keep, "reason")


def conform_records(decoded: DataFrame, keep=("topic", "partition", "offset")) -> DataFrame:
    """The ten post fields as snapshot text: strings cleaned, numbers as decimal
    text, booleans as true/false, null or missing as the empty string."""
    out = []
    for f in POST.fields:
        kind = f.dataType.simpleString()
        c = F.col(f.name)
        if kind == "string":
            text = clean_text(c)
        elif kind == "boolean":
            text = bool_text(c)
        else:
            text = number_text(c, kind)
        out.append(F.coalesce(text, F.lit("")).alias(f.name))
    return decoded.select(*keep, *out)


def resent_values(messages: DataFrame) -> DataFrame:
    """Values seen at two or more distinct topic positions."""
    return (
        topic_messages(messages)
        .groupBy("value")
        .agg(
            F.count("*").alias("positions"),
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
        )
        .where(F.col("positions") >= 2)
    )


def arrival_lag(messages: DataFrame) -> DataFrame:
    """Accepted post messages with ``lag_seconds`` = arrival minus creation."""
    decoded = decode_messages(topic_messages(messages), keep=("partition", "offset", "arrival_ts"))
    lag = (F.unix_micros("arrival_ts") / F.lit(1e6)) - F.col("created_utc")
    return decoded.where(F.col("created_utc").isNotNull()).select(
        "partition",
        "offset",
        "arrival_ts",
        F.timestamp_micros((F.col("created_utc") * 1e6).try_cast("long")).alias("created_at"),
        lag.alias("lag_seconds"),
    )


def late_arrivals(messages: DataFrame, lateness: float = 86400.0) -> DataFrame:
    """Accepted post messages whose lag exceeds ``lateness`` seconds."""
    return arrival_lag(messages).where(F.col("lag_seconds") > lateness)


def arrival_lag_quantiles(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate lag quantiles per partition (rank error below 1/accuracy)."""
    qs = F.percentile_approx("lag_seconds", [0.5, 0.9, 0.99], accuracy)
    return (
        arrival_lag(messages)
        .groupBy("partition")
        .agg(F.count("*").alias("messages"), qs.alias("_q"))
        .select(
            "partition",
            "messages",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def offset_gaps(messages: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Runs of absent offsets between the least and greatest offset of each partition.

    Offsets are grouped into fixed blocks, so no window ever sees more than
    ``block`` rows however large a partition grows: gaps inside a block come
    from a window over the block, gaps between blocks from a window over the
    (small) per-block summaries.
    """
    offs = messages.select("topic", "partition", "offset").distinct().withColumn(
        "_blk", F.floor(F.col("offset") / block)
    )
    w_in = Window.partitionBy("topic", "partition", "_blk").orderBy("offset")
    inner = (
        offs.withColumn("_next", F.lead("offset").over(w_in))
        .where(F.col("_next") - F.col("offset") > 1)
        .select("topic", "partition", (F.col("offset") + 1).alias("gap_start"), (F.col("_next") - 1).alias("gap_end"))
    )
    blocks = offs.groupBy("topic", "partition", "_blk").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi")
    )
    w_blk = Window.partitionBy("topic", "partition").orderBy("_blk")
    across = (
        blocks.withColumn("_next_lo", F.lead("_lo").over(w_blk))
        .where(F.col("_next_lo") - F.col("_hi") > 1)
        .select("topic", "partition", (F.col("_hi") + 1).alias("gap_start"), (F.col("_next_lo") - 1).alias("gap_end"))
    )
    return inner.unionByName(across).withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)
