"""A stored index of which posts use which keyword.

The index is a set of segments, each sorted by word and post, so a lookup of one word reads the few
row groups that can hold it. A batch of fetches adds one segment with the words of the posts
that it changes, and an entry without occurrences for each word that an edit took away; of several entries for a
word and post the one of the latest fetch counts. Beside the segments lies a table of the words
of each post, which tells what an edit took away. ``compact_index`` merges the segments again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.text import cleaned_words
from wordtide.operators.keywords import drop_stop_words
from wordtide.operators.posts import latest_posts
from wordtide.operators.upsert import merge_into, read_buckets
from wordtide.session import materialized
from wordtide.sources import versions

GROUP_BYTES = 8 << 20
ENTRY = ["occurrences", "in_title", "post_words"]


def post_keywords(posts: DataFrame, stop_lists: DataFrame) -> DataFrame:
    """``entries`` of each post (``post_id``, ``fetched_at``): its words with their occurrences and
    whether the title has them, stop entries removed; empty for a post without words."""
    def words_of(name: str) -> Column:
        return F.transform(cleaned_words(name), lambda word: F.struct(word.alias("word"), F.lit(name == "title").alias("in_title")))

    words = posts.select("post_id", F.explode(F.concat(words_of("title"), words_of("selftext"))).alias("_w")).select("post_id", "_w.*")
    counts = words.groupBy("post_id", "word").agg(F.count("*").alias("occurrences"), F.max("in_title").alias("in_title"))
    entries = drop_stop_words(counts, stop_lists).groupBy("post_id").agg(F.array_sort(F.collect_list(F.struct("word", "occurrences", "in_title"))).alias("entries"))
    none = F.array().cast("array<struct<word: string, occurrences: bigint, in_title: boolean>>")
    return posts.select("post_id", "fetched_at").join(entries, "post_id", "left").withColumn("entries", F.coalesce("entries", none))


def _write_sorted(rows: DataFrame, path: str, group_bytes: int) -> None:
    # The post belongs to the order too, so a word that most posts use is dealt over several files.
    rows.repartitionByRange("word", "post_id").sortWithinPartitions("word", "post_id").write.option("parquet.block.size", group_bytes).parquet(path)


def index_posts(spark: SparkSession, index_dir: str, fetches: DataFrame, stop_lists: DataFrame, buckets: int = 64, group_bytes: int = GROUP_BYTES) -> None:
    """Bring the index up to date with submission rows.

    A post is indexed by its latest fetch, so older fetches and batches that come again change nothing.
    ``group_bytes`` is the size of a row group, the least that a lookup reads.
    """
    posts = materialized(post_keywords(latest_posts(fetches, "title", "selftext"), stop_lists))
    known = read_buckets(spark, f"{index_dir}/posts")
    changed = posts.withColumn("gone", F.array().cast("array<string>"))
    if known is not None:
        before = known.join(posts.select("post_id"), "post_id", "left_semi").select("post_id", F.col("fetched_at").alias("_before"), F.col("entries.word").alias("_words"))
        changed = posts.join(before, "post_id", "left").where("_before is null or fetched_at > _before")
        changed = changed.withColumn("gone", F.array_except(F.coalesce("_words", F.array().cast("array<string>")), "entries.word"))
    total = F.aggregate("entries", F.lit(0).cast("long"), lambda n, entry: n + entry["occurrences"])
    added = changed.select("post_id", "fetched_at", total.alias("post_words"), F.explode("entries").alias("_e")).select("_e.word", "post_id", "fetched_at", "_e.occurrences", "_e.in_title", "post_words")
    gone = changed.select(F.explode("gone").alias("word"), "post_id", "fetched_at", F.lit(0).cast("long").alias("occurrences"), F.lit(False).alias("in_title"), F.lit(0).cast("long").alias("post_words"))
    rows = materialized(added.union(gone))
    if rows.isEmpty() and known is not None:
        return
    versions.publish(spark, f"{index_dir}/segments", lambda path: _write_sorted(rows, path, group_bytes))
    merge_into(spark, f"{index_dir}/posts", posts, lambda both: latest_posts(both, "fetched_at", "entries"), buckets)


def _segments(spark: SparkSession, index_dir: str) -> list[str]:
    """Folders of the segments that no compaction has replaced."""
    merged = versions.current(spark, f"{index_dir}/merged")
    replaced = {row["value"] for row in spark.read.text(f"{merged}/replaced").collect()} if merged else set()
    live = [path for path in versions.published(spark, f"{index_dir}/segments") if path not in replaced]
    return [*([f"{merged}/rows"] if merged else []), *live]


def read_index(spark: SparkSession, index_dir: str, word: str | None = None) -> DataFrame | None:
    """Entries of ``word``, or of all words: ``word``, ``post_id``, ``occurrences``, ``in_title`` and
    ``post_words`` (all occurrences of the post's words). None before the first batch."""
    segments = _segments(spark, index_dir)
    if not segments:
        return None
    rows = spark.read.parquet(*segments)
    if word is not None:
        rows = rows.where(F.col("word") == word)
    latest = rows.groupBy("word", "post_id").agg(F.max(F.struct("fetched_at", *ENTRY)).alias("_e"))
    return latest.where("_e.occurrences > 0").select("word", "post_id", *[f"_e.{name}" for name in ENTRY])


def compact_index(spark: SparkSession, index_dir: str, group_bytes: int = GROUP_BYTES) -> None:
    """Merge all segments into one sorted set of files, without the entries that later ones replaced.
    Run it when no batch is being indexed; replaced segments are left to the retention policy."""
    segments = _segments(spark, index_dir)
    if len(segments) < 2:
        return
    latest = spark.read.parquet(*segments).groupBy("word", "post_id").agg(F.max(F.struct("fetched_at", *ENTRY)).alias("_e"))
    rows = materialized(latest.where("_e.occurrences > 0").select("word", "post_id", "_e.*"))
    covered = [(path,) for path in versions.published(spark, f"{index_dir}/segments")]

    def write(path: str) -> None:
        _write_sorted(rows, f"{path}/rows", group_bytes)
        spark.createDataFrame(covered, "value string").write.text(f"{path}/replaced")

    versions.publish(spark, f"{index_dir}/merged", write)
