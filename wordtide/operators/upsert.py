"""Keyed merge of post fetches into a state table holding each post's latest fetch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators.posts import latest_posts
from wordtide.sources import versions

BUCKET_MARKERS = "_buckets"


def _bucket_paths(spark: SparkSession, state_dir: str) -> dict[int, str]:
    """Newest version folder of every bucket."""
    out: dict[int, str] = {}
    for name in versions._names(spark, f"{state_dir}/{BUCKET_MARKERS}"):
        bucket, _, version = name.partition("-")
        out[int(bucket)] = f"{state_dir}/version={version}/bucket={int(bucket)}"
    return out


def merge_into(spark: SparkSession, state_dir: str, batch: DataFrame, combine: Callable[[DataFrame], DataFrame], buckets: int = 64) -> None:
    """Merge ``batch`` into the table at ``state_dir``, which is keyed by ``post_id``.

    Posts are spread over ``buckets`` by hash of ``post_id``. Only buckets the batch touches are
    read; ``combine`` gets their rows and those of the batch together and returns what the table
    holds from then on, written as a new version of those buckets; a marker per bucket then
    makes the new version current. Untouched buckets are neither read nor rewritten, and no file is
    overwritten or deleted. A table keeps the number of buckets it began with.
    """
    bucket = F.pmod(F.xxhash64("post_id"), F.lit(buckets)).cast("int")
    touched = [r["bucket"] for r in batch.select(bucket.alias("bucket")).distinct().collect()]
    if not touched:
        return
    old = read_buckets(spark, state_dir, touched)
    merged = combine(batch if old is None else old.unionByName(batch, allowMissingColumns=True))
    version = versions.new_name()
    merged.withColumn("bucket", bucket).write.mode("errorifexists").partitionBy("bucket").parquet(f"{state_dir}/version={version}")
    for b in sorted(touched):
        versions.create_marker(spark, f"{state_dir}/{BUCKET_MARKERS}/{b:05d}-{version}", version)


def read_buckets(spark: SparkSession, state_dir: str, buckets: list[int] | None = None) -> DataFrame | None:
    """Rows of some or all buckets in their newest version; None before the first merge."""
    current = _bucket_paths(spark, state_dir)
    paths = [path for bucket, path in current.items() if buckets is None or bucket in buckets]
    return spark.read.option("basePath", state_dir).parquet(*paths).drop("bucket", "version") if paths else None


def merge_latest(spark: SparkSession, state_dir: str, batch: DataFrame, buckets: int = 64) -> None:
    """Upsert ``batch`` (submission rows) into the state table at ``state_dir``: the latest fetch of each
    post wins, an older fetch changes nothing, and neither does a batch that is applied again."""
    cols = [c for c in batch.columns if c != "post_id"]
    merge_into(spark, state_dir, batch, lambda rows: latest_posts(rows, *cols).select(*batch.columns), buckets)


def read_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The state table: the newest version of every bucket."""
    return read_buckets(spark, state_dir)
