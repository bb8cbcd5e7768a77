"""Keyword reports over fetched submissions.

"Cleaned words" are the words of the landing-cleaned title and body (see
``wordtide.functions.text``); "tokens" are the words of the raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.functions.text import clean_text, cleaned_words, joined_text, tokens
from wordtide.operators import keywords as kw
from wordtide.operators.posts import community_key, latest_posts, utc_day
from wordtide.session import materialized
from wordtide.sources.tables import read_table


def _stop_lists(spark, tables_dir):
    return read_table(spark, tables_dir, "stop_lists", "list_name", "words")


def clean_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing cleaning applied to every submission's title and body."""
    s = read_table(spark, tables_dir, "submissions", "post_id", "fetched_at", "title", "selftext")
    return s.select(
        "post_id",
        "fetched_at",
        clean_text("title").alias("title_clean"),
        clean_text("selftext").alias("body_clean"),
    )


def tokenize_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence of each submission's raw title and body."""
    s = read_table(spark, tables_dir, "submissions", "post_id", "fetched_at", "title", "selftext")
    return s.select(
        "post_id", "fetched_at", F.posexplode(tokens(joined_text("title", "selftext"))).alias("pos", "word")
    ).select("post_id", "fetched_at", F.col("pos").cast("int").alias("pos"), "word")


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every raw-text word over all fetched submissions."""
    s = read_table(spark, tables_dir, "submissions", "title", "selftext")
    return kw.count_words(kw.explode_words(s, tokens(joined_text("title", "selftext"))))


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-text word counts without the configured stop entries (exact, case-sensitive match)."""
    return kw.drop_stop_words(word_counts(spark, tables_dir), _stop_lists(spark, tables_dir))


def stop_word_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four configured stop-word lists split into entries, kept exactly."""
    return kw.stop_word_union(_stop_lists(spark, tables_dir))


def stop_word_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop entries that can never match a word, and entries listed more than once."""
    return kw.stop_word_audit(_stop_lists(spark, tables_dir))


def _kept_words(df: DataFrame, stop_lists: DataFrame, *keep: str) -> DataFrame:
    words = kw.explode_words(df, cleaned_words("title", "selftext"), *keep)
    return kw.drop_stop_words(words, stop_lists)


def all_posts_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword ranking over every fetched submission: clean, tokenize, count, drop stop words."""
    s = read_table(spark, tables_dir, "submissions", "title", "selftext")
    return kw.count_words(_kept_words(s, _stop_lists(spark, tables_dir)))


def _latest(spark, tables_dir, *cols):
    return latest_posts(read_table(spark, tables_dir, "submissions", "post_id", "fetched_at", *cols), *cols)


def community_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent keywords of each community, over each post's latest state."""
    posts = _latest(spark, tables_dir, "community", "title", "selftext").withColumn(
        "community_key", community_key()
    )
    counts = kw.count_words(_kept_words(posts, _stop_lists(spark, tables_dir), "community_key"), "community_key")
    return kw.top_per_group(counts, ["community_key"], k).select(
        "community_key", F.col("rank").cast("int").alias("rank"), "word", "count"
    )


def keyword_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword: distinct posts using it and total occurrences (latest state of each post)."""
    posts = _latest(spark, tables_dir, "title", "selftext")
    words = posts.select(F.sort_array(cleaned_words("title", "selftext")).alias("w"))
    # In sorted order a post's first use of a word follows another word, so tasks keep counts by word only.
    pairs = F.arrays_zip(F.col("w").alias("word"), F.concat(F.array(F.lit("")), "w").alias("before"))
    uses = words.select(F.inline(pairs)).toDF("word", "before").where(F.col("word").isNotNull())
    kept = kw.drop_stop_words(uses, _stop_lists(spark, tables_dir))
    return kept.groupBy("word").agg(F.count_if(F.col("word") != F.col("before")).alias("posts"), F.count("*").alias("occurrences"))


def keyword_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword: how many communities use it and the share of its main community."""
    posts = _latest(spark, tables_dir, "community", "title", "selftext").withColumn(
        "community_key", community_key()
    )
    per_comm = kw.count_words(_kept_words(posts, _stop_lists(spark, tables_dir), "community_key"), "community_key")
    agg = per_comm.groupBy("word").agg(
        F.count("*").alias("communities"),
        F.sum("count").alias("occurrences"),
        # Most occurrences first, ties to the smallest key.
        F.min(F.struct((-F.col("count")).alias("neg"), F.col("community_key").alias("key"))).alias("_top"),
    )
    return agg.select(
        "word",
        "communities",
        "occurrences",
        F.col("_top.key").alias("top_community"),
        (-F.col("_top.neg") / F.col("occurrences")).alias("top_share"),
    )


def weighted_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords ranked by the summed scores of the posts using them."""
    posts = _latest(spark, tables_dir, "score", "title", "selftext").withColumn(
        "_w", F.coalesce("score", F.lit(0))
    )
    words = _kept_words(posts, _stop_lists(spark, tables_dir), "_w")
    return words.groupBy("word").agg(F.sum("_w").alias("weight"), F.count("*").alias("occurrences"))


def daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword occurrences per UTC creation day over each post's latest state."""
    posts = _latest(spark, tables_dir, "created_utc", "title", "selftext").withColumn(
        "day", utc_day("created_utc")
    )
    return kw.count_words(_kept_words(posts, _stop_lists(spark, tables_dir), "day"), "day")


def daily_keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword occurrences per UTC day of post creation."""
    return daily_counts(spark, tables_dir).select("day", "word", "count")


def emerging_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyword's first day of use, its count that day and its total."""
    daily = daily_counts(spark, tables_dir)
    agg = daily.groupBy("word").agg(
        F.min(F.struct("day", "count")).alias("_first"), F.sum("count").alias("total_count")
    )
    return agg.select(
        "word",
        F.col("_first.day").alias("first_day"),
        F.col("_first.count").alias("first_day_count"),
        "total_count",
    )


def rank_movers(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """Each day's top ranks beside the same words' ranks on the previous day.

    Today's ranks come from a group-limited window (at most ``top`` rows per
    day leave each task). A previous-day rank is 1 + the number of words with
    a higher count that day (a per-day count histogram, small) + the number
    of tied words sorting earlier (a join against the probe words,
    partially aggregated), so no task ever ranks a whole day's vocabulary.
    """
    daily = materialized(daily_counts(spark, tables_dir))
    w = Window.partitionBy("day").orderBy(F.desc("count"), F.asc("word"))
    today = daily.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    probes = today.select(F.date_sub("day", 1).alias("day"), "word").join(daily, ["day", "word"])
    probes = probes.select("day", "word", F.col("count").alias("c"))
    hist = daily.groupBy("day", "count").agg(F.count("*").alias("_n"))
    above = Window.partitionBy("day").orderBy(F.desc("count")).rowsBetween(Window.unboundedPreceding, -1)
    greater = hist.select("day", F.col("count").alias("c"), F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_g"))
    ties = (
        daily.select("day", F.col("count").alias("c"), F.col("word").alias("_v"))
        .join(probes, ["day", "c"])
        .where(F.col("_v") < F.col("word"))
        .groupBy("day", "word")
        .agg(F.count("*").alias("_e"))
    )
    prev = (
        probes.join(greater, ["day", "c"])
        .join(ties, ["day", "word"], "left")
        .select(
            F.date_add("day", 1).alias("day"),
            "word",
            (F.lit(1) + F.col("_g") + F.coalesce("_e", F.lit(0))).cast("int").alias("prev_rank"),
        )
    )
    return today.join(prev, ["day", "word"], "left").select("day", "word", "rank", "prev_rank")


def spiking_keywords(spark: SparkSession, tables_dir: str, min_count: int = 5, window_hours: int = 24) -> DataFrame:
    """Hours where a word's count exceeds its previous-day mean by three deviations.

    The baseline is a range window over the aggregated counts of a word, one row per
    hour; hours without occurrences contribute zeros implicitly.
    """
    posts = _latest(spark, tables_dir, "created_utc", "title", "selftext").withColumn(
        "hour", F.floor(F.col("created_utc") / 3600).cast("long")
    )
    hourly = kw.count_words(_kept_words(posts, _stop_lists(spark, tables_dir), "hour"), "hour")
    before = Window.partitionBy("word").orderBy("hour").rangeBetween(-window_hours, -1)

    def earlier(value):
        # Posts without a time share the hour null, which has no hours before it.
        return F.when(F.col("hour").isNull(), 0).otherwise(F.coalesce(F.sum(value).over(before), F.lit(0)))

    cand = hourly.withColumns({"_s": earlier(F.col("count")), "_q": earlier(F.col("count") * F.col("count"))})
    cand = cand.where(F.col("count") >= min_count)
    n = float(window_hours)
    mean = F.col("_s") / n
    var = (F.col("_q") * F.lit(window_hours) - F.col("_s") * F.col("_s")) / F.lit(n * n)
    std = F.sqrt(F.greatest(var, F.lit(0.0)))
    return (
        cand.withColumn("baseline_mean", mean)
        .withColumn("baseline_std", std)
        .where(F.col("count") > F.col("baseline_mean") + 3 * F.greatest(F.col("baseline_std"), F.lit(1.0)))
        .select(
            F.timestamp_seconds(F.col("hour") * 3600).alias("hour"),
            "word",
            "count",
            "baseline_mean",
            "baseline_std",
        )
    )


def keyword_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent word pairs within each post (before stop removal), neither a stop entry."""
    posts = _latest(spark, tables_dir, "title", "selftext")
    arr = posts.select(cleaned_words("title", "selftext").alias("w"))
    pairs = arr.where(F.size("w") >= 2).select(
        F.explode(
            F.arrays_zip(
                F.slice("w", F.lit(1), F.size("w") - 1).alias("first"),
                F.slice("w", F.lit(2), F.size("w") - 1).alias("second"),
            )
        ).alias("p")
    )
    pairs = pairs.select(F.col("p.first").alias("first"), F.col("p.second").alias("second"))
    stops = _stop_lists(spark, tables_dir)
    pairs = kw.drop_stop_words(pairs, stops, "first")
    pairs = kw.drop_stop_words(pairs, stops, "second")
    return pairs.groupBy("first", "second").agg(F.count("*").alias("count"))


def keyword_cooccurrence(spark: SparkSession, tables_dir: str, min_posts: int = 2) -> DataFrame:
    """Pairs of distinct title words used together in at least ``min_posts`` posts."""
    posts = _latest(spark, tables_dir, "title")
    words = kw.explode_words(posts, cleaned_words("title"), "post_id")
    words = kw.drop_stop_words(words, _stop_lists(spark, tables_dir)).distinct()
    # A pair can be in two titles only if both of its words are: words used by a
    # single title are dropped before pairing, which is exact and removes most pairs.
    common = words.groupBy("word").agg(F.count("*").alias("_df")).where(F.col("_df") >= min_posts)
    words = words.join(common.select("word"), "word", "left_semi")
    sets = words.groupBy("post_id").agg(F.array_sort(F.collect_list("word")).alias("s"))
    pairs = sets.select(
        F.explode(
            F.flatten(
                F.transform(
                    "s",
                    lambda x, i: F.transform(
                        F.slice("s", i + 2, F.greatest(F.size("s") - i - 1, F.lit(1))),
                        lambda y: F.struct(x.alias("word_a"), y.alias("word_b")),
                    ),
                )
            )
        ).alias("p")
    ).where(F.col("p.word_a") < F.col("p.word_b"))
    return (
        pairs.groupBy(F.col("p.word_a").alias("word_a"), F.col("p.word_b").alias("word_b"))
        .agg(F.count("*").alias("posts"))
        .where(F.col("posts") >= min_posts)
    )


def approx_distinct_words(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct keywords per UTC creation day."""
    posts = _latest(spark, tables_dir, "created_utc", "title", "selftext").withColumn(
        "day", utc_day("created_utc")
    )
    words = _kept_words(posts, _stop_lists(spark, tables_dir), "day")
    return words.groupBy("day").agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def approx_keyword_reach(spark: SparkSession, tables_dir: str, min_occurrences: int = 100) -> DataFrame:
    """Exact occurrences and distinct posts/communities of frequent keywords.

    Frequent words can live in only a handful of posts or communities, where
    one sketch-register collision already costs several percent, so the
    distinct counts are exact: words are counted per post and community once,
    then restricted to the frequent ones, whose posts and communities are
    de-duplicated by partially aggregated group-bys and counted.
    """
    s = read_table(spark, tables_dir, "submissions", "post_id", "community", "title", "selftext")
    words = _kept_words(s.withColumn("community_key", community_key()), _stop_lists(spark, tables_dir), "post_id", "community_key")
    words = materialized(kw.count_words(words, "post_id", "community_key"))
    frequent = words.groupBy("word").agg(F.sum("count").alias("count")).where(F.col("count") >= min_occurrences)
    hits = words.join(frequent.select("word"), "word", "left_semi")
    posts = hits.select("word", "post_id").distinct().groupBy("word").agg(F.count("*").cast("double").alias("posts"))
    comms = hits.select("word", "community_key").distinct().groupBy("word").agg(F.count("*").cast("double").alias("communities"))
    return frequent.join(posts, "word").join(comms, "word").select(
        "word", F.col("count").alias("occurrences"), "posts", "communities"
    )


def approx_top_keywords(spark: SparkSession, tables_dir: str, k: int = 100, tracked: int = 10_000) -> DataFrame:
    """About the k most frequent keywords over all fetched submissions, as a fast preview.

    Each task keeps a frequent-items sketch of ``tracked`` words instead of its whole
    vocabulary, and only sketches are shuffled. Counts are off by less than 3 / ``tracked``
    of all occurrences.
    """
    s = read_table(spark, tables_dir, "submissions", "title", "selftext")
    words = _kept_words(s, _stop_lists(spark, tables_dir))
    top = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).toDF("word", "count")


def approx_post_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per community: post count and approximate median, 90th and 99th percentile post length in words."""
    posts = _latest(spark, tables_dir, "community", "title", "selftext")
    lengths = posts.select(
        community_key().alias("community_key"), F.size(cleaned_words("title", "selftext")).alias("n")
    )
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return lengths.groupBy("community_key").agg(F.count("*").alias("posts"), q.alias("_q")).select(
        "community_key",
        "posts",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )
