"""The whole chain on a schedule: every interval of fetch time is a run with its own ranking.

A run covers the posts fetched in one interval. Its posts are selected, published and archived and
their words ranked from the run's own fetches alone. Fetches may come late or in any order: a
batch recomputes the runs it touches, from all of their fetches, and replaces what was
kept of them. Each batch writes its parts as attempts and commits the list of its runs last,
so a batch that fails half-way and is retried leaves every run once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions.text import cleaned_words
from wordtide.operators import keywords as kw
from wordtide.operators.posts import community_key
from wordtide.plans.collect import blocked_keys, post_message_value
from wordtide.plans.jobs import write_report
from wordtide.session import materialized
from wordtide.sources import versions
from wordtide.sources.topic import TopicConfig, publish
from wordtide.streaming import run_stream


def run_start(width_seconds: int):
    """Start of the interval that ``fetched_at`` lies in, counted from the Unix epoch."""
    micros = F.unix_micros("fetched_at")
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width_seconds * 1_000_000)))


def select_run_posts(fetches: DataFrame, watchlist: DataFrame, blocked: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest posts per run and unblocked watch entry, each post as last fetched in the run.

    Posts are chosen by their keys and times; only the chosen ones bring their texts.
    """
    last = fetches.groupBy("run_start", "post_id").agg(F.max(F.struct("fetched_at", "created_utc", "community")).alias("last"))
    newest = Window.partitionBy("run_start", "community_key").orderBy(F.desc("created_utc"), F.desc("post_id"))
    last = last.select("run_start", "post_id", "last.*").withColumn("community_key", community_key())
    chosen = last.withColumn("place", F.row_number().over(newest)).where(F.col("place") <= n)
    entries = watchlist.select("position", community_key().alias("community_key"))
    entries = entries.join(blocked.select(community_key().alias("community_key")).distinct(), "community_key", "left_anti")
    chosen = chosen.join(entries, "community_key").select("run_start", "post_id", "fetched_at", "position")
    keys = ["run_start", "post_id", "fetched_at"]
    copies = fetches.join(chosen.select(keys).distinct(), keys, "left_semi").dropDuplicates(keys)
    return copies.join(chosen, keys)


def skipped_entries(fetches: DataFrame, watchlist: DataFrame, blocked: DataFrame) -> DataFrame:
    """Each run's watch entries that are blocked or have no posts in the run, with the block reason."""
    listed = watchlist.agg(F.min("position").alias("first"), F.max("position").alias("last")).first()
    numbers = F.sequence(F.lit(listed["first"]), F.lit(listed["last"])) if listed["first"] is not None else F.array().cast("array<int>")
    present = fetches.select("run_start", community_key().alias("_key")).distinct().withColumn("_present", F.lit(True))
    entries = fetches.select("run_start").distinct().select("run_start", F.explode(numbers).alias("position")).join(watchlist, "position")
    reasons = blocked_keys(blocked).withColumn("_blocked", F.lit(True))
    entries = entries.withColumn("_key", community_key()).join(reasons, "_key", "left").join(present, ["run_start", "_key"], "left")
    status = F.when(F.col("_blocked"), "blocked").when(F.col("_present").isNull(), "no_posts")
    return entries.select("run_start", "position", "community", status.alias("status"), F.col("_reason").alias("reason")).where("status is not null")


def rank_run_words(posts: DataFrame, stop_lists: DataFrame) -> DataFrame:
    """Occurrences of each word per run, stop entries removed."""
    words = kw.explode_words(posts, cleaned_words("title", "selftext"), "run_start")
    return kw.count_words(kw.drop_stop_words(words, stop_lists), "run_start")


def read_runs(spark: SparkSession, root: str, part: str) -> DataFrame | None:
    """What is kept of all runs: their ``posts``, ``rankings`` or ``skipped`` watch entries."""
    runs, rows = (versions.read_committed(spark, f"{root}/{name}") for name in ("runs", part))
    if runs is None:
        return None
    newest = runs.groupBy("run_start").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["run_start", "batch_id"]).drop("batch_id")


def trend_runs(
    submissions: DataFrame,
    watchlist: DataFrame,
    blocked: DataFrame,
    stop_lists: DataFrame,
    root: str,
    topic: TopicConfig,
    width_seconds: int = 600,
    n: int = 1,
    every: str | None = None,
) -> StreamingQuery:
    """Rank the words of every run of a stream of fetched submissions.

    ``every``, such as ``"10 minutes"``, starts the live schedule; without it, one catch-up over what is
    there runs to its end. Under ``root`` it keeps each run's posts, ranking and skipped watch
    entries (``read_runs``) and, in ``report``, the ``word,count`` lines of the newest run. Selected
    posts go to ``topic``; a run that changes sends only posts that are new to it, and a retried
    batch may send its posts again.
    """
    spark = submissions.sparkSession

    def one_batch(batch: DataFrame, batch_id: int) -> None:
        fetches = batch.withColumn("run_start", run_start(width_seconds))
        # Sorted by run, so that a later batch reads only the row groups of the runs it touches.
        path = versions.write_attempt(fetches.repartitionByRange("run_start").sortWithinPartitions("run_start"), f"{root}/fetches", batch_id)
        fetches = spark.read.parquet(path)
        touched = materialized(fetches.select("run_start").distinct())
        first, last = touched.agg(F.min("run_start"), F.max("run_start")).first()
        if first is None:
            return
        known = versions.read_committed(spark, f"{root}/fetches").where(F.col("run_start").between(first, last) & (F.col("batch_id") <= batch_id))
        known = known.join(touched, "run_start", "left_semi").drop("batch_id")
        posts = materialized(select_run_posts(known, watchlist, blocked, n))
        before = read_runs(spark, root, "posts")
        new = posts if before is None else posts.join(before, ["run_start", "position", "post_id", "fetched_at"], "left_anti")
        publish(new.select(post_message_value(new).alias("value")), topic)
        versions.write_attempt(posts, f"{root}/posts", batch_id)
        versions.write_attempt(skipped_entries(known, watchlist, blocked), f"{root}/skipped", batch_id)
        versions.write_attempt(rank_run_words(posts, stop_lists), f"{root}/rankings", batch_id)
        versions.write_attempt(touched, f"{root}/runs", batch_id)
        newest = versions.read_committed(spark, f"{root}/runs").agg(F.max("run_start")).first()[0]
        if newest == last:
            write_report(read_runs(spark, root, "rankings").where(F.col("run_start") == newest), f"{root}/report")

    writer = submissions.writeStream.foreachBatch(one_batch).option("checkpointLocation", f"{root}/checkpoint")
    return run_stream(writer, every)
