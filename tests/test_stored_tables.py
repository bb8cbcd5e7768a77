"""Stored tables give the same rows however their input is dealt into batches."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from wordtide.operators.history import merge_history, posts_at, read_history
from wordtide.schemas import SUBMISSION
from wordtide.sources.keyword_index import index_posts, read_index
from wordtide.sources.tables import read_submissions, read_table
from wordtide.sources.topic import TopicConfig
from wordtide.streaming.schedule import read_runs, trend_runs


@pytest.fixture(scope="module")
def tiny_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def mixed_batches(fetches):
    """Batches that hold early and late fetches of the same posts, one of them twice."""
    parts = [fetches.where(F.pmod(F.xxhash64("post_id", "fetched_at"), F.lit(3)) == i) for i in (2, 0, 1)]
    return [*parts, parts[0]]


def fetch(post_id, minute, title, community="a", created=0.0, text=None):
    # Made-up posts.
    return (post_id, community, title, text, 1, 0, created, 1.0, 0, 1, 0, False, dt.datetime(2026, 4, 1, 12, minute))


def test_late_fetches_split_and_join_periods(spark, scratch):
    def merged(*fetches):
        merge_history(spark, scratch, spark.createDataFrame(fetches, SUBMISSION), buckets=2)
        found = read_history(spark, scratch).orderBy("valid_from").collect()
        return [(row["title"], row["valid_from"].minute, row["valid_to"] and row["valid_to"].minute) for row in found]

    assert merged(fetch(1, 0, "A"), fetch(1, 10, "A"), fetch(1, 20, "A")) == [("A", 0, None)]
    assert merged(fetch(1, 5, "b")) == [("A", 0, 5), ("b", 5, 10), ("A", 10, None)]
    assert merged(fetch(1, 15, None)) == [("A", 0, 5), ("b", 5, 10), ("A", 10, 15), (None, 15, 20), ("A", 20, None)]
    assert merged(fetch(1, 2, "b"), fetch(1, 5, "b")) == [("A", 0, 2), ("b", 2, 10), ("A", 10, 15), (None, 15, 20), ("A", 20, None)]
    at = posts_at(read_history(spark, scratch), dt.datetime(2026, 4, 1, 12, 10)).collect()
    assert [row["title"] for row in at] == ["A"]
    assert posts_at(read_history(spark, scratch), dt.datetime(2026, 4, 1, 11)).count() == 0


def test_edited_words_leave_the_index(spark, scratch):
    stops = spark.createDataFrame([("s", "the")], "list_name string, words string")
    for batch in ([fetch(1, 5, "the red fox", text="red Fox, owl")], [fetch(1, 9, "red", text="deer")], [fetch(1, 1, "old words")]):
        index_posts(spark, scratch, spark.createDataFrame(batch, SUBMISSION), stops, buckets=2)
    found = {row["word"]: tuple(row)[1:] for row in read_index(spark, scratch).collect()}
    assert found == {"red": (1, 1, True, 2), "deer": (1, 1, False, 2)}
    assert read_index(spark, scratch, "fox").count() == 0 and read_index(spark, scratch, "deer").count() == 1


def test_a_lookup_reads_few_files(spark, small_dir, scratch):
    index_posts(spark, scratch, read_submissions(spark, small_dir), read_table(spark, small_dir, "stop_lists"), group_bytes=1 << 16)
    word = read_index(spark, scratch).groupBy("word").count().where("count between 2 and 5").orderBy("word").first()["word"]
    groups = []
    for path in glob.glob(f"{scratch}/segments/version=*/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        groups += [meta.row_group(i).column(0).statistics for i in range(meta.num_row_groups)]
    touched = [own for own in groups if own.min <= word <= own.max]
    assert len(groups) >= 4 and len(touched) <= 2
    plan = read_index(spark, scratch, word)._jdf.queryExecution().toString()
    assert f"EqualTo(word,{word})" in plan


def start_runs(spark, tables, source, root, **options):
    stream = spark.readStream.schema(SUBMISSION).option("maxFilesPerTrigger", 1).parquet(source)
    return trend_runs(stream, *tables, root, TopicConfig(topic="posts", folder=f"{root}/topic"), **options)


def test_a_live_schedule_runs_until_it_is_stopped(spark, scratch):
    tables = [spark.createDataFrame([], schema) for schema in ("position int, community string", "community string, reason string, listed_at timestamp", "list_name string, words string")]
    spark.createDataFrame([fetch(1, 1, "one")], SUBMISSION).write.parquet(f"{scratch}/in")
    query = start_runs(spark, tables, f"{scratch}/in", f"{scratch}/out", every="1 second")
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert read_runs(spark, f"{scratch}/out", "rankings").count() == 0
