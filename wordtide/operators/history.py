"""The history of every post as validity periods.

Fetches of a post that follow each other with the same state form one version. It is valid from
its first fetch until the first fetch of the next version. The stored table keeps the times of
all fetches of a version, eight bytes each, so a late fetch with another state can split a version
in two, and one that closes a difference can join two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.operators.upsert import merge_into, read_buckets

PERIOD = ["valid_from", "valid_to"]


def join_versions(rows: DataFrame) -> DataFrame:
    """The versions of all posts from rows that each hold a state and ``fetched``, the times at
    which it was seen, in any split and order.

    Times are put in order beside a digest of the state alone; texts are joined back to the versions.
    """
    state = [c for c in rows.columns if c not in ("post_id", "fetched", *PERIOD)]
    rows = rows.withColumn("_state", F.sha2(F.to_json(F.struct(*state)), 256))
    states = rows.groupBy("post_id", "_state").agg(F.max(F.struct(*state)).alias("_row"))
    seen = rows.select("post_id", "_state", F.explode("fetched").alias("_at")).groupBy("post_id", "_at").agg(F.max("_state").alias("_state"))
    post = Window.partitionBy("post_id").orderBy("_at")
    changed = ~F.col("_state").eqNullSafe(F.lag("_state").over(post))
    numbered = seen.withColumn("_changed", changed.cast("int")).withColumn("_version", F.sum("_changed").over(post))
    periods = numbered.groupBy("post_id", "_version").agg(
        F.first("_state").alias("_state"), F.min("_at").alias("valid_from"), F.array_sort(F.collect_list("_at")).alias("fetched")
    )
    periods = periods.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("post_id").orderBy("valid_from")))
    return periods.join(states, ["post_id", "_state"]).select("post_id", "_row.*", *PERIOD, "fetched")


def merge_history(spark: SparkSession, history_dir: str, fetches: DataFrame, buckets: int = 64) -> None:
    """Merge submission rows into the history at ``history_dir``.

    Fetches may come in any order, late or more than once: the history is the same as if all had
    been merged at once. Rows equal in ``post_id`` and ``fetched_at`` count once.
    """
    merge_into(spark, history_dir, fetches.withColumn("fetched", F.array("fetched_at")).drop("fetched_at"), join_versions, buckets)


def read_history(spark: SparkSession, history_dir: str) -> DataFrame | None:
    """One row per version: the post's columns, ``valid_from`` and ``valid_to`` (null for the last one)."""
    rows = read_buckets(spark, history_dir)
    return None if rows is None else rows.drop("fetched")


def posts_at(history: DataFrame, time: dt.datetime) -> DataFrame:
    """The posts as they stood at ``time``; posts first fetched later are not there yet."""
    at = F.lit(time)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
