"""Keyed post-state merges: newest fetch wins, older fetches and re-applied batches change nothing."""

import datetime as dt
import os

from wordtide.operators.upsert import merge_latest, read_state

COLS = "post_id long, community string, title string, score long, fetched_at timestamp"


def state(spark, path):
    return sorted(tuple(r) for r in read_state(spark, path).select("post_id", "community", "title", "score", "fetched_at").collect())


def test_merge_semantics(spark, scratch):
    t = dt.datetime(2026, 4, 1)
    path = os.path.join(scratch, "state")
    b1 = spark.createDataFrame([(1, "a", "x", 5, t), (2, "b", "y", 1, t)], COLS)
    b2 = spark.createDataFrame([(1, "a", "x2", 9, t + dt.timedelta(hours=1)), (3, "c", "z", 0, t)], COLS)
    old = spark.createDataFrame([(1, "a", "old", 0, t - dt.timedelta(hours=1))], COLS)
    merge_latest(spark, path, b1, buckets=4)
    merge_latest(spark, path, b2, buckets=4)
    want = [(1, "a", "x2", 9, t + dt.timedelta(hours=1)), (2, "b", "y", 1, t), (3, "c", "z", 0, t)]
    assert state(spark, path) == want
    merge_latest(spark, path, old, buckets=4)
    merge_latest(spark, path, b2, buckets=4)
    merge_latest(spark, path, b1, buckets=4)
    assert state(spark, path) == want
