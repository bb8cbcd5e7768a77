"""Tasks hold a share of the rows by key, not those of a whole input file."""

import datetime as dt

from wordtide.operators.messages import topic_messages
from wordtide.operators.posts import latest_posts
from wordtide.operators.similarity import shingle_rows
from wordtide.plans.keywords import keyword_document_frequency
from wordtide.schemas import POST_TOPIC

NOON = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def message_rows(spark, tmp_path):
    # Made up for the test.
    rows = [(POST_TOPIC, 0, i, NOON, bytearray(b'{"title": "t%d"}' % i)) for i in (2, 0, 1, 1)]
    spark.createDataFrame(rows, "topic string, partition int, offset long, arrival_ts timestamp, value binary").write.parquet(f"{tmp_path}/messages")
    return spark.read.parquet(f"{tmp_path}/messages")


def test_rows_are_dealt_by_key_before_they_are_aggregated(spark, tmp_path):
    posts = spark.createDataFrame([(1, NOON, "a"), (1, NOON + dt.timedelta(1), "b")], "post_id long, fetched_at timestamp, title string")
    for df in (latest_posts(posts, "title"), topic_messages(message_rows(spark, tmp_path))):
        assert "Aggregate" in plan(df)
        assert "Aggregate" not in plan(df).rpartition("Exchange")[2]
    assert [row["title"] for row in latest_posts(posts, "title").collect()] == ["b"]


def test_runs_of_words_are_distinct_within_each_row(spark):
    df = spark.createDataFrame([(1, "a b c a b c".split()), (2, ["a", "b"]), (3, [])], "id long, w array<string>")
    runs = shingle_rows(df, "id", "w")
    assert sorted(map(tuple, runs.collect())) == [(1, "a b c"), (1, "b c a"), (1, "c a b")]
    assert "Aggregate" not in plan(runs)


def test_document_frequency_is_counted_by_word_only(spark, tmp_path):
    posts = [(1, NOON, "b a b", None), (2, NOON, "b", "the c"), (3, NOON, None, None)]
    spark.createDataFrame(posts, "post_id long, fetched_at timestamp, title string, selftext string").write.parquet(f"{tmp_path}/submissions.parquet")
    spark.createDataFrame([("x", "the")], "list_name string, words string").write.parquet(f"{tmp_path}/stop_lists.parquet")
    df = keyword_document_frequency(spark, str(tmp_path))
    assert {tuple(row) for row in df.collect()} == {("a", 1, 1), ("b", 2, 3), ("c", 1, 1)}
    assert not any("Aggregate(keys=[post_id" in step and "word" in step for step in plan(df).splitlines())
