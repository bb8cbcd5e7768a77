"""Checkpointed stream jobs on a folder topic built here: resume, replays, empty drains."""

import datetime as dt
import glob
import json
import os

from wordtide.operators.batches import idle_gap_batches
from wordtide.sources.topic import TopicConfig, publish
from wordtide.streaming import keywords as kw_stream

T0 = dt.datetime(2026, 4, 1, 12, 0, 0)


def msgs(spark, start, n, replay_of=None):
    rows = []
    for i in range(start, start + n):
        v = json.dumps({"title": f"alpha beta {i % 3}", "text_content": "gamma, delta", "score": i}).encode()
        rows.append(("submissions-json", 0, i, T0 + dt.timedelta(seconds=i), v))
    if replay_of is not None:
        rows.append(rows[replay_of])
    return spark.createDataFrame(rows, "topic string, partition int, offset long, arrival_ts timestamp, value binary")


def test_running_totals_ignore_replays_across_restarts(spark, scratch):
    topic = TopicConfig(topic="submissions-json", folder=os.path.join(scratch, "topic"))
    out, ck = os.path.join(scratch, "totals"), os.path.join(scratch, "ck")
    stops = spark.createDataFrame([("s1", "delta,beta ")], "list_name string, words string")
    publish(msgs(spark, 0, 4), topic)
    kw_stream.running_totals(spark, topic, stops, out, ck)
    publish(msgs(spark, 4, 2, replay_of=1), topic)
    kw_stream.running_totals(spark, topic, stops, out, ck)
    got = {r["word"]: r["count"] for r in kw_stream.read_totals(spark, out).collect()}
    # 6 distinct messages; 'beta ' (with a space) stops nothing, 'delta' is stopped.
    assert got == {"alpha": 6, "beta": 6, "gamma": 6}


def test_idle_gap_golden(spark):
    df = spark.createDataFrame([(T0 + dt.timedelta(seconds=s),) for s in (0, 4, 9, 15, 15)], "arrival_ts timestamp")
    got = sorted((r["batch_start"], r["batch_end"], r["messages"]) for r in idle_gap_batches(df, 5.0).collect())
    assert got == [
        (T0, T0 + dt.timedelta(seconds=9), 3),
        (T0 + dt.timedelta(seconds=15), T0 + dt.timedelta(seconds=15), 2),
    ]
    exact = spark.createDataFrame([(T0,), (T0 + dt.timedelta(seconds=5),)], "arrival_ts timestamp")
    assert idle_gap_batches(exact, 5.0).count() == 1
