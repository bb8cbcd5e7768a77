"""Post- and community-level reports over fetched submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators import posts as ops
from wordtide.sources.tables import read_table


def _latest(spark, tables_dir, *cols):
    return ops.latest_posts(read_table(spark, tables_dir, "submissions", "post_id", "fetched_at", *cols), *cols)


def post_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post at its most recent fetch (all submission columns)."""
    s = read_table(spark, tables_dir, "submissions")
    cols = [c for c in s.columns if c != "post_id"]
    return ops.latest_posts(s, *cols).select(*s.columns)


def newest_per_community(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """The n newest posts of every community, ranked by creation time."""
    posts = _latest(spark, tables_dir, "community", "created_utc")
    return ops.newest_per_community(posts, n).select(
        "community_key", F.col("rank").cast("int").alias("rank"), "post_id", "created_utc"
    )


def community_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per community: posts, mean score, comments and upvote ratio, and video share."""
    posts = _latest(spark, tables_dir, "community", "score", "num_comments", "upvote_ratio", "is_video")
    return ops.community_engagement(posts)


def community_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily posts per community beside the previous day's posts."""
    return ops.community_growth(_latest(spark, tables_dir, "community", "created_utc"))


def posts_per_hour_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per community by weekday and UTC hour of creation."""
    return ops.posts_per_hour_of_week(_latest(spark, tables_dir, "community", "created_utc"))


def community_interval_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches and distinct posts per community per ten-minute fetch interval."""
    s = read_table(spark, tables_dir, "submissions", "post_id", "community", "fetched_at")
    return ops.community_interval_volume(s)


def rising_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts ranked by score growth per hour between their first and latest fetch."""
    return ops.rising_posts(read_table(spark, tables_dir, "submissions", "post_id", "fetched_at", "score", "community"))


def exact_duplicate_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of posts whose cleaned title and body are identical."""
    return ops.exact_duplicate_groups(_latest(spark, tables_dir, "title", "selftext"))


def sample_posts(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible stratified sample: exactly ceil(fraction * n) posts per community."""
    posts = _latest(spark, tables_dir, "community", "title", "created_utc", "score")
    return ops.stratified_sample(posts, fraction, seed).select(
        "community_key", "post_id", "title", "created_utc", "score"
    )
