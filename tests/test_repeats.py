"""Jobs that run again: new input in one session, second publishes, retries, other headers."""

import datetime as dt

from pyspark.sql import functions as F
from wordtide.operators.messages import late_arrivals
from wordtide.sources.topic import TopicConfig, publish, read_topic

HEADER = "title,score,num_comments,created_utc,upvote_ratio,award_count,number_of_upvotes,number_of_downvotes,text_content,is_video"


def test_second_publish_takes_new_offsets(spark, scratch):
    topic = TopicConfig(topic="t", folder=f"{scratch}/topic")
    for _ in range(2):
        publish(spark.range(5).select(F.col("id").cast("string").alias("value")), topic)
    assert read_topic(spark, topic).select("partition", "offset").distinct().count() == 10


def test_extreme_creation_times_do_not_stop_the_report(spark):
    value = bytearray(b'{"title": "t", "created_utc": -1e30}')
    rows = [("submissions-json", 0, 1, dt.datetime(2026, 4, 1), value)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, arrival_ts timestamp, value binary")
    assert late_arrivals(messages).count() == 1
