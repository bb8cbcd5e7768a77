"""Post-level operators over fetched submissions.

A post is fetched again on later polls with grown counters, so most analyses
take each post at its latest state: the row with the greatest ``fetched_at``
for its ``post_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


SECONDS_PER_DAY = 86400


def latest_posts(submissions: DataFrame, *columns: str) -> DataFrame:
    """One row per ``post_id``: its most recent fetch.

    Rows are dealt by post first: the aggregation sorts its input, and a task
    then sorts a share of the posts instead of a whole input file. Only
    ``columns`` are carried (all when empty).
    """
    cols = list(columns) or [c for c in submissions.columns if c != "post_id"]
    if "fetched_at" not in cols:
        cols = cols + ["fetched_at"]
    ordered = ["fetched_at"] + [c for c in cols if c != "fetched_at"]
    return (
        submissions.select("post_id", *ordered)
        .repartition("post_id")
        .groupBy("post_id")
        .agg(F.max(F.struct(*ordered)).alias("_s"))
        .select("post_id", *[F.col(f"_s.{c}").alias(c) for c in cols])
    )


def community_key(col: str = "community"):
    """The community name lower-cased: communities compare ignoring case."""
    return F.lower(F.col(col))


def utc_day(seconds_col) -> "F.Column":
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    c = F.col(seconds_col) if isinstance(seconds_col, str) else seconds_col
    return F.date_from_unix_date(F.floor(c / SECONDS_PER_DAY).try_cast("int"))


def newest_per_community(posts: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` newest posts of each community (case-insensitive).

    Ranked by ``created_utc`` then ``post_id``, both descending. The rank
    filter lets Spark insert a group limit before the shuffle, so a hot
    community ships at most ``n`` rows per input partition.
    """
    w = Window.partitionBy("community_key").orderBy(F.desc("created_utc"), F.desc("post_id"))
    return (
        posts.withColumn("community_key", community_key())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
    )


def community_engagement(posts: DataFrame) -> DataFrame:
    """Engagement means per lower-case community over the given posts."""
    return posts.groupBy(community_key().alias("community_key")).agg(
        F.count("*").alias("posts"),
        F.avg("score").alias("avg_score"),
        F.avg("num_comments").alias("avg_comments"),
        F.avg("upvote_ratio").alias("avg_upvote_ratio"),
        F.avg(F.col("is_video").cast("double")).alias("video_share"),
    )


def community_growth(posts: DataFrame) -> DataFrame:
    """Daily posts per community and the previous calendar day's posts (0 when none)."""
    daily = posts.groupBy(
        community_key().alias("community_key"), utc_day("created_utc").alias("day")
    ).agg(F.count("*").alias("posts"))
    prev = daily.select(
        "community_key",
        F.date_add("day", 1).alias("day"),
        F.col("posts").alias("prev_posts"),
    )
    return daily.join(prev, ["community_key", "day"], "left").select(
        "community_key", "day", "posts", F.coalesce("prev_posts", F.lit(0)).cast("bigint").alias("prev_posts")
    )


def posts_per_hour_of_week(posts: DataFrame) -> DataFrame:
    """Posts per community, ISO weekday (1 = Monday) and UTC hour of creation."""
    secs = F.floor(F.col("created_utc"))
    day_number = F.floor(secs / SECONDS_PER_DAY)
    # 1970-01-01 was a Thursday (ISO weekday 4).
    weekday = (F.pmod(day_number + 3, F.lit(7)) + 1).cast("int")
    hour = F.floor(F.pmod(secs, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")
    return posts.groupBy(
        community_key().alias("community_key"), weekday.alias("weekday"), hour.alias("hour")
    ).agg(F.count("*").alias("posts"))


def community_interval_volume(submissions: DataFrame, width: str = "10 minutes") -> DataFrame:
    """Fetch rows and distinct posts per community per epoch-aligned interval of fetch time."""
    return (
        submissions.groupBy(F.window("fetched_at", width).alias("w"), community_key().alias("community_key"))
        .agg(F.count("*").alias("fetches"), F.count_distinct("post_id").alias("posts"))
        .select(F.col("w.start").alias("interval_start"), "community_key", "fetches", "posts")
    )


def rising_posts(submissions: DataFrame) -> DataFrame:
    """Score growth between each post's first and latest fetch."""
    s = submissions.select("post_id", "fetched_at", "score", "community")
    agg = s.groupBy("post_id").agg(
        F.min(F.struct("fetched_at", "score")).alias("first"),
        F.max(F.struct("fetched_at", "score", "community")).alias("last"),
    )
    micros = F.unix_micros(F.col("last.fetched_at")) - F.unix_micros(F.col("first.fetched_at"))
    hours = micros / F.lit(3.6e9)
    gain = F.col("last.score") - F.col("first.score")
    return agg.where(
        (F.col("first.fetched_at") < F.col("last.fetched_at"))
        & F.col("first.score").isNotNull()
        & F.col("last.score").isNotNull()
    ).select(
        "post_id",
        F.lower(F.col("last.community")).alias("community_key"),
        gain.alias("gain"),
        hours.alias("hours"),
        (gain / hours).alias("velocity"),
    )


def exact_duplicate_groups(posts: DataFrame) -> DataFrame:
    """Groups of distinct posts with identical cleaned title and body."""
    from wordtide.functions.text import clean_text

    fp = posts.select(
        "post_id",
        F.coalesce(clean_text(F.coalesce("title", F.lit(""))), F.lit("")).alias("t"),
        F.coalesce(clean_text(F.coalesce("selftext", F.lit(""))), F.lit("")).alias("b"),
    ).where((F.col("t") != "") | (F.col("b") != ""))
    groups = (
        fp.groupBy("t", "b")
        .agg(F.min("post_id").alias("group_id"), F.count("*").alias("group_size"))
        .where(F.col("group_size") >= 2)
    )
    return fp.join(groups, ["t", "b"]).select("post_id", "group_id", "group_size")


def stratified_sample(posts: DataFrame, fraction: float, seed: int, bins: int = 4096) -> DataFrame:
    """Exactly ``ceil(fraction * n)`` posts of each community of ``n`` posts.

    Each post gets a seeded pseudo-random key; a community keeps its posts
    with the smallest keys. Instead of sorting whole communities (one hot
    community would land in one task), keys are binned: per-community bin
    counts locate the cut bin, every post below it is kept, and only the
    cut bin's rows are ranked.
    """
    shift = 63 - (bins - 1).bit_length()
    keyed = posts.withColumn("community_key", community_key()).withColumn(
        "_r", F.xxhash64(F.lit(seed), F.col("post_id")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    ).withColumn("_bin", F.shiftright("_r", shift))
    hist = keyed.groupBy("community_key", "_bin").agg(F.count("*").alias("_c"))
    w = Window.partitionBy("community_key").orderBy("_bin")
    cum = (
        hist.withColumn("_upto", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_n", F.sum("_c").over(Window.partitionBy("community_key")))
        .withColumn("_k", F.ceil(F.col("_n") * F.lit(fraction)))
        .withColumn("_before", F.col("_upto") - F.col("_c"))
        .where((F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_upto")))
        .select("community_key", F.col("_bin").alias("_cut"), (F.col("_k") - F.col("_before")).alias("_need"))
    )
    joined = keyed.join(cum, "community_key")
    below = joined.where(F.col("_bin") < F.col("_cut"))
    at_cut = joined.where(F.col("_bin") == F.col("_cut"))
    wr = Window.partitionBy("community_key").orderBy("_r", "post_id")
    at_cut = at_cut.withColumn("_i", F.row_number().over(wr)).where(F.col("_i") <= F.col("_need")).drop("_i")
    return below.unionByName(at_cut).drop("_r", "_bin", "_cut", "_need")
