"""Similarity and graph reports: co-usage, near duplicates, community overlap, TextRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.text import cleaned_words
from wordtide.operators import keywords as kw
from wordtide.operators import similarity as sim
from wordtide.operators.graph import pagerank
from wordtide.operators.posts import latest_posts
from wordtide.plans.keywords import community_keywords
from wordtide.session import materialized
from wordtide.sources.tables import read_table


def _stop_lists(spark, tables_dir):
    return read_table(spark, tables_dir, "stop_lists", "list_name", "words")


def _latest(spark, tables_dir, *cols):
    return latest_posts(read_table(spark, tables_dir, "submissions", "post_id", "fetched_at", *cols), *cols)


def community_similarity(spark: SparkSession, tables_dir: str, k: int = 50, threshold: float = 0.2) -> DataFrame:
    """Community pairs whose top-k keyword sets have Jaccard similarity >= threshold."""
    top = materialized(community_keywords(spark, tables_dir, k).select(F.col("community_key").alias("key"), F.col("word").alias("item")))
    pairs = sim.jaccard_pairs_prefix(top, threshold)
    return pairs.select(
        F.col("key_a").alias("community_a"),
        F.col("key_b").alias("community_b"),
        F.col("shared").cast("bigint").alias("shared"),
        "jaccard",
    )


def near_duplicate_posts(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Post pairs whose body 3-word shingle sets have Jaccard similarity >= threshold.

    Posts with identical shingle sets are first collapsed to one
    representative (the smallest post id), so a body reposted many times
    does not flood the hash buckets. Representative candidates come from
    MinHash banding (a pair at J = 0.8 is found with probability above
    99.8%) and are verified with their exact similarity; results are then
    expanded to the member posts, and members of one representative pair
    with each other at similarity 1.
    """
    posts = _latest(spark, tables_dir, "selftext")
    words = posts.select("post_id", cleaned_words("selftext").alias("w"))
    items = materialized(sim.shingle_rows(words, "post_id", "w"))
    sets = items.groupBy("key").agg(F.array_sort(F.collect_list("item")).alias("s"))
    reps = sets.groupBy("s").agg(F.min("key").alias("rep"))
    members = materialized(sets.join(reps, "s").select("key", "rep"))
    rep_sets = reps.select(F.col("rep").alias("key"), "s")
    rep_items = items.join(rep_sets.select("key"), "key", "left_semi")
    cand = sim.minhash_candidates(rep_items)
    rep_pairs = sim.exact_jaccard(cand, rep_sets).where(F.col("jaccard") >= threshold)
    a = members.select(F.col("key").alias("a"), F.col("rep").alias("key_a"))
    b = members.select(F.col("key").alias("b"), F.col("rep").alias("key_b"))
    across = rep_pairs.join(a, "key_a").join(b, "key_b").select(
        F.least("a", "b").alias("post_a"), F.greatest("a", "b").alias("post_b"), "jaccard"
    )
    within = (
        members.select(F.col("key").alias("post_a"), "rep")
        .join(members.select(F.col("key").alias("post_b"), "rep"), "rep")
        .where(F.col("post_a") < F.col("post_b"))
        .select("post_a", "post_b", F.lit(1.0).alias("jaccard"))
    )
    return across.unionByName(within)


def textrank_keywords(spark: SparkSession, tables_dir: str, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """PageRank of title words over the graph of adjacent words (stop entries removed)."""
    posts = _latest(spark, tables_dir, "title")
    kept = kw.without_stop_words(posts, "post_id", cleaned_words("title"), _stop_lists(spark, tables_dir))
    arr = kept.select(F.col("words").alias("w")).where(F.size("w") >= 2)
    pairs = arr.select(
        F.explode(
            F.arrays_zip(
                F.slice("w", F.lit(1), F.size("w") - 1).alias("a"),
                F.slice("w", F.lit(2), F.size("w") - 1).alias("b"),
            )
        ).alias("p")
    ).where(F.col("p.a") != F.col("p.b"))
    both = pairs.select(F.col("p.a").alias("src"), F.col("p.b").alias("dst")).unionByName(
        pairs.select(F.col("p.b").alias("src"), F.col("p.a").alias("dst"))
    )
    edges = both.groupBy("src", "dst").agg(F.count("*").cast("double").alias("weight"))
    return pagerank(edges, damping, tol).select(F.col("node").alias("word"), "score")
