"""Reports from stored tables that new fetches keep up to date: histories, an index, scheduled runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators.history import PERIOD, merge_history, read_history
from wordtide.schemas import POST_TOPIC
from wordtide.session import work_dir
from wordtide.sources.keyword_index import index_posts, read_index
from wordtide.sources.tables import read_submissions, read_table, stream_submissions
from wordtide.sources.topic import TopicConfig
from wordtide.streaming.schedule import read_runs, trend_runs


def post_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post's states over time, from a stored history of all fetches."""
    folder, fetches = work_dir(spark, "post-history"), read_submissions(spark, tables_dir)
    merge_history(spark, folder, fetches)
    history = read_history(spark, folder)
    columns = [c for c in fetches.columns if c != "fetched_at"]
    if history is None:
        return fetches.limit(0).select(*columns, *[F.col("fetched_at").alias(name) for name in PERIOD])
    return history.select(*columns, *PERIOD)


def keyword_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which posts use which keyword, from a stored index of all fetched submissions."""
    folder = work_dir(spark, "keyword-index")
    index_posts(spark, folder, read_submissions(spark, tables_dir), read_table(spark, tables_dir, "stop_lists"))
    return read_index(spark, folder)


def scheduled_trend_runs(spark: SparkSession, tables_dir: str, width_seconds: int = 600, n: int = 1) -> DataFrame:
    """The keyword ranking of every ten-minute run over the fetched submissions."""
    root = work_dir(spark, "scheduled-runs")
    tables = [read_table(spark, tables_dir, name) for name in ("watchlist", "blocked_communities", "stop_lists")]
    topic = TopicConfig(topic=POST_TOPIC, folder=f"{root}/topic")
    trend_runs(stream_submissions(spark, tables_dir), *tables, root, topic, width_seconds, n)
    rankings = read_runs(spark, root, "rankings")
    if rankings is None:
        return spark.createDataFrame([], "run_start timestamp, word string, count bigint")
    return rankings.select("run_start", "word", "count")
