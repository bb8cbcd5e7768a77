"""Stop words, word counting and ranking.

Stop words are configuration: comma-separated lists, matched exactly and
case-sensitively against lower-cased words, so entries with capitals,
spaces or punctuation can never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.session import checkpoint_root


def stop_word_union(stop_lists: DataFrame) -> DataFrame:
    """Every comma-separated piece of every list, kept exactly.

    A null (unset) list yields one empty entry, as splitting an empty
    string does.
    """
    return stop_lists.select(
        "list_name",
        F.posexplode(F.split(F.coalesce(F.col("words"), F.lit("")), ",", -1)).alias("pos", "word"),
    ).select("list_name", F.col("pos").cast("int").alias("pos"), "word")


def stop_words(stop_lists: DataFrame) -> DataFrame:
    """Distinct stop entries, one column ``word``."""
    return stop_word_union(stop_lists).select("word").distinct()


def drop_stop_words(df: DataFrame, stop_lists: DataFrame, col: str = "word") -> DataFrame:
    """Rows of ``df`` whose ``col`` equals no stop entry (left anti join)."""
    stop = stop_words(stop_lists).withColumnRenamed("word", "_stop")
    return df.join(stop, df[col] == stop["_stop"], "left_anti")


def explode_words(df: DataFrame, words, *keep: str) -> DataFrame:
    """One row per word occurrence of the array expression ``words``."""
    return df.select(*keep, F.explode(words).alias("word"))


def count_words(words: DataFrame, *by: str) -> DataFrame:
    """Occurrences per word (and per ``by`` keys). Partial aggregation absorbs hot words."""
    return words.groupBy(*by, "word").agg(F.count("*").alias("count"))


def top_per_group(counts: DataFrame, group_cols: list[str], k: int, value: str = "count") -> DataFrame:
    """Ranks 1..k per group, by ``value`` descending then word ascending.

    The row_number filter becomes a group limit ahead of the shuffle.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.desc(value), F.asc("word"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_k(counts: DataFrame, k: int) -> DataFrame:
    """The k most frequent words, ties by word; ranks are added after the limit."""
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    w = Window.orderBy(F.desc("count"), F.asc("word"))
    return top.select(F.row_number().over(w).alias("rank"), "word", "count")


def stop_word_audit(stop_lists: DataFrame) -> DataFrame:
    """Per distinct entry text: how often it is listed and whether it can match a word."""
    entries = stop_word_union(stop_lists).groupBy("word").agg(F.count("*").alias("entries"))
    w = F.col("word")
    # Non-empty, lower case, only letters/numbers/underscore, no decimal digit.
    can_match = (w == F.lower(w)) & w.rlike(r"^[\p{L}\p{Nl}\p{No}_]+\z")
    return entries.select("word", "entries", can_match.alias("can_match"))


def number_in_order(df: DataFrame, *order) -> DataFrame:
    """Add ``line_no`` (1, 2, ...) following a global sort, without a single-task window.

    The frame is range-sorted and checkpointed, so partitions keep a fixed
    order; per-partition row counts (one row per partition) give each
    partition's starting offset, and rows are numbered within partitions
    from their monotonically increasing ids.
    """
    checkpoint_root(df.sparkSession)
    sorted_df = df.orderBy(*order).checkpoint(eager=True)
    with_ids = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    sizes = with_ids.groupBy("_pid").count().collect()
    offsets, total = [], 0
    for row in sorted(sizes, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], total))
        total += row["count"]
    spark = df.sparkSession
    offsets_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset long")
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        with_ids.join(F.broadcast(offsets_df), "_pid")
        .withColumn("line_no", (F.col("_offset") + within + 1).cast("int"))
        .drop("_pid", "_mid", "_offset")
    )


def without_stop_words(df: DataFrame, key: str, words, stop_lists: DataFrame) -> DataFrame:
    """``key`` and the array ``words`` of each row without stop entries, order kept.

    Keys are unique. A row that has no other words keeps an empty array.
    """
    stop = stop_words(stop_lists).select(F.col("word").alias("_stop"))
    rows = df.select(key, F.posexplode_outer(words).alias("_pos", "_word")).join(stop, F.col("_word") == F.col("_stop"), "left")
    kept = F.when(F.col("_stop").isNull() & F.col("_word").isNotNull(), F.struct("_pos", "_word"))
    return rows.groupBy(key).agg(F.transform(F.array_sort(F.collect_list(kept)), lambda x: x["_word"]).alias("words"))
