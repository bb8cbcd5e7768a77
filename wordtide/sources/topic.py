"""The message topic: Kafka when a broker is configured, a folder log otherwise.

``TopicConfig`` carries the broker address, topic and credentials from the
caller's configuration. With ``bootstrap_servers`` set, reads and writes use
Spark's Kafka source and sink (SASL_SSL with SCRAM when credentials are
given). Without it, ``folder`` holds the topic as a log of Parquet files of
``(topic, partition, offset, arrival_ts, value)``; each publish appends new
files and a streaming read picks up only files it has not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.schemas import MESSAGE


@dataclass(frozen=True)
class TopicConfig:
    topic: str
    bootstrap_servers: str | None = None
    folder: str | None = None
    username: str | None = None
    password: str | None = None
    sasl_mechanism: str = "SCRAM-SHA-512"
    security_protocol: str = "SASL_SSL"

    def kafka_options(self) -> dict[str, str]:
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers or ""}
        if self.username is not None:
            module = (
                "org.apache.kafka.common.security.scram.ScramLoginModule"
                if self.sasl_mechanism.startswith("SCRAM")
                else "org.apache.kafka.common.security.plain.PlainLoginModule"
            )
            opts.update(
                {
                    "kafka.security.protocol": self.security_protocol,
                    "kafka.sasl.mechanism": self.sasl_mechanism,
                    "kafka.sasl.jaas.config": f'{module} required username="{self.username}" '
                    f'password="{self.password}";',
                }
            )
        return opts


def publish(df: DataFrame, cfg: TopicConfig) -> None:
    """Send every row's ``value`` as one message; returns after all sends are flushed.

    A batch write completes only when every task's producer has flushed, so
    returning means the messages are on the topic.
    """
    if cfg.bootstrap_servers:
        (
            df.select(F.col("value").cast("binary"))
            .write.format("kafka")
            .options(**cfg.kafka_options())
            .option("topic", cfg.topic)
            .save()
        )
        return
    first = F.lit(next_offset(df.sparkSession, cfg.folder))
    log = df.select(
        F.lit(cfg.topic).alias("topic"),
        (F.col("partition") if "partition" in df.columns else F.lit(0)).cast("int").alias("partition"),
        (F.col("offset") if "offset" in df.columns else F.monotonically_increasing_id() + first).cast("long").alias("offset"),
        F.col("arrival_ts") if "arrival_ts" in df.columns else F.current_timestamp().alias("arrival_ts"),
        F.col("value").cast("binary"),
    )
    log.write.mode("append").parquet(cfg.folder)


def next_offset(spark: SparkSession, folder: str) -> int:
    """The offset after the last one of a folder log, 0 for a new one."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return 0
    last = spark.read.schema(MESSAGE).parquet(folder).agg(F.max("offset")).first()[0]
    return 0 if last is None else last + 1


def subscribe(spark: SparkSession, cfg: TopicConfig, max_per_trigger: int | None = None) -> DataFrame:
    """Stream of ``(topic, partition, offset, arrival_ts, value)`` from the earliest position."""
    if cfg.bootstrap_servers:
        reader = (
            spark.readStream.format("kafka")
            .options(**cfg.kafka_options())
            .option("subscribe", cfg.topic)
            .option("startingOffsets", "earliest")
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load().select(
            "topic", "partition", "offset", F.col("timestamp").alias("arrival_ts"), "value"
        )
    reader = spark.readStream.schema(MESSAGE)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.parquet(cfg.folder)


def read_topic(spark: SparkSession, cfg: TopicConfig) -> DataFrame:
    """Everything on the topic now, as a batch frame."""
    if cfg.bootstrap_servers:
        return (
            spark.read.format("kafka")
            .options(**cfg.kafka_options())
            .option("subscribe", cfg.topic)
            .option("startingOffsets", "earliest")
            .load()
            .select("topic", "partition", "offset", F.col("timestamp").alias("arrival_ts"), "value")
        )
    return spark.read.schema(MESSAGE).parquet(cfg.folder)


def positions_once(stream: DataFrame) -> DataFrame:
    """Drop replayed topic positions from a stream, across batches and restarts.

    The seen positions live in the checkpointed state store (use the RocksDB
    provider for large topics), so a record replayed at the same
    ``(topic, partition, offset)`` is processed once.
    """
    return stream.dropDuplicates(["topic", "partition", "offset"])
