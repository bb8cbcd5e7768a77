"""Watch-list collection: newest posts of listed communities, skipping blocked ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.functions.messages import encode_post
from wordtide.functions.values import strip_whitespace
from wordtide.operators.posts import latest_posts, newest_per_community
from wordtide.schemas import SUBMISSION_TO_POST
from wordtide.sources.tables import read_table


def _watchlist(spark, tables_dir):
    return read_table(spark, tables_dir, "watchlist", "position", "community")


def _blocked(spark, tables_dir):
    return read_table(spark, tables_dir, "blocked_communities", "community", "reason", "listed_at")


def blocked_keys(blocked: DataFrame) -> DataFrame:
    """One row per lower-cased blocked name with its reason (latest listing, then smallest reason)."""
    w = Window.partitionBy("_key").orderBy(F.desc("listed_at"), F.asc_nulls_first("reason"))
    return (
        blocked.withColumn("_key", F.lower("community"))
        .withColumn("_i", F.row_number().over(w))
        .where(F.col("_i") == 1)
        .select("_key", F.col("reason").alias("_reason"))
    )


def community_keys(submissions: DataFrame) -> DataFrame:
    """Distinct lower-case community names of the fetched submissions."""
    return submissions.select(F.lower("community").alias("_key")).distinct()


def classify_watchlist(watchlist: DataFrame, blocked: DataFrame, submissions: DataFrame) -> DataFrame:
    """Each watch entry as 'blocked', 'no_posts' or 'ok', with the block reason."""
    w = watchlist.withColumn("_key", F.lower("community"))
    b = blocked_keys(blocked)
    has = community_keys(submissions).withColumn("_has", F.lit(True))
    is_blocked = F.col("_blocked").isNotNull()
    j = w.join(b.withColumn("_blocked", F.lit(True)), "_key", "left").join(has, "_key", "left")
    status = F.when(is_blocked, "blocked").when(F.col("_has").isNull(), "no_posts").otherwise("ok")
    return j.select(
        F.col("position").cast("int").alias("position"),
        "community",
        status.alias("status"),
        F.when(is_blocked, F.col("_reason")).alias("reason"),
    )


def skip_unavailable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each watch entry as usable, blocked or without posts, so collection can skip and report it."""
    s = read_table(spark, tables_dir, "submissions", "community")
    return classify_watchlist(_watchlist(spark, tables_dir), _blocked(spark, tables_dir), s)


def watchlist_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The watch list per trimmed, lower-case name: entries, spellings and whether posts exist."""
    w = _watchlist(spark, tables_dir).withColumn("name_key", F.lower(strip_whitespace("community")))
    agg = w.groupBy("name_key").agg(F.count("*").alias("entries"), F.count_distinct("community").alias("spellings"))
    has = community_keys(read_table(spark, tables_dir, "submissions", "community")).withColumnRenamed("_key", "name_key")
    return agg.join(has.withColumn("has_posts", F.lit(True)), "name_key", "left").select(
        "name_key", "entries", "spellings", F.coalesce("has_posts", F.lit(False)).alias("has_posts")
    )


def watchlist_posts(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """Watch entries joined to the newest posts of their communities, once per entry."""
    posts = latest_posts(read_table(spark, tables_dir, "submissions", "post_id", "fetched_at", "community", "created_utc"), "community", "created_utc")
    newest = newest_per_community(posts, n)
    w = _watchlist(spark, tables_dir).select("position", F.lower("community").alias("community_key"))
    return newest.join(w, "community_key").select(F.col("position").cast("int").alias("position"), "post_id")


def select_watched_posts(submissions: DataFrame, watchlist: DataFrame, blocked: DataFrame, n: int = 1) -> DataFrame:
    """Newest ``n`` posts (latest state) of each watched, unblocked entry.

    One row per (watch position, post); an entry listed k times yields its
    posts k times. Carries every submission column plus ``position`` and
    ``community_key``.
    """
    cols = [c for c in submissions.columns if c != "post_id"]
    posts = latest_posts(submissions, *cols)
    newest = newest_per_community(posts, n)
    entries = watchlist.select("position", F.lower("community").alias("community_key"))
    entries = entries.join(
        blocked.select(F.lower("community").alias("community_key")).distinct(), "community_key", "left_anti"
    )
    return newest.join(entries, "community_key")


def post_message_value(df: DataFrame):
    """The JSON post message of a submission row."""
    return encode_post({k: F.col(v) for k, v in SUBMISSION_TO_POST.items()})


def collect_messages(submissions: DataFrame, watchlist: DataFrame, blocked: DataFrame, n: int = 1) -> DataFrame:
    """The collect job's selections with their JSON post messages."""
    sel = select_watched_posts(submissions, watchlist, blocked, n)
    return sel.select(
        F.col("position").cast("int").alias("position"),
        "post_id",
        F.col("community_key").alias("community"),
        "created_utc",
        post_message_value(sel).alias("value"),
    )
