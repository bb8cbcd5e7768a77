"""Laws the reports must keep: partition independence, totals, watch-list algebra."""

import collections

from pyspark.sql import functions as F

from wordtide.functions.text import cleaned_words, joined_text, tokens
from wordtide.operators import keywords as kw
from wordtide.plans import collect as cp
from wordtide.plans import keywords as kp


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_counts_do_not_depend_on_partitioning(spark, odd_dir):
    s = spark.read.parquet(f"{odd_dir}/submissions.parquet").select("title", "selftext")
    stops = spark.read.parquet(f"{odd_dir}/stop_lists.parquet")
    results = []
    for n in (1, 3, 11):
        words = kw.explode_words(s.repartition(n), cleaned_words("title", "selftext"))
        results.append(bag(kw.count_words(kw.drop_stop_words(words, stops))))
    assert results[0] == results[1] == results[2]


def test_word_counts_sum_to_token_rows(spark, odd_dir):
    total = kp.word_counts(spark, odd_dir).agg(F.sum("count")).first()[0]
    assert total == kp.tokenize_report(spark, odd_dir).count()
    s = spark.read.parquet(f"{odd_dir}/submissions.parquet")
    assert total == s.select(F.size(tokens(joined_text("title", "selftext"))).alias("n")).agg(F.sum("n")).first()[0]


def test_doubling_watch_entries_doubles_selections(spark, odd_dir):
    subs = spark.read.parquet(f"{odd_dir}/submissions.parquet")
    wl = spark.read.parquet(f"{odd_dir}/watchlist.parquet")
    bl = spark.read.parquet(f"{odd_dir}/blocked_communities.parquet")
    once = cp.select_watched_posts(subs, wl, bl).groupBy("post_id").count()
    doubled_wl = wl.unionByName(wl.withColumn("position", F.col("position") + 100000))
    twice = cp.select_watched_posts(subs, doubled_wl, bl).groupBy("post_id").count()
    a = {r["post_id"]: r["count"] for r in once.collect()}
    b = {r["post_id"]: r["count"] for r in twice.collect()}
    assert b == {k: 2 * v for k, v in a.items()}


def test_removing_blocked_entries_changes_nothing(spark, odd_dir):
    subs = spark.read.parquet(f"{odd_dir}/submissions.parquet")
    wl = spark.read.parquet(f"{odd_dir}/watchlist.parquet")
    bl = spark.read.parquet(f"{odd_dir}/blocked_communities.parquet")
    blocked = [r["k"] for r in bl.select(F.lower("community").alias("k")).collect()]
    kept_wl = wl.where(~F.lower("community").isin(blocked))
    a = bag(cp.select_watched_posts(subs, wl, bl).select("position", "post_id"))
    b = bag(cp.select_watched_posts(subs, kept_wl, bl).select("position", "post_id"))
    assert a == b
