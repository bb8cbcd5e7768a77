"""Schemas of the data model.

* ``SUBMISSION``: a post as fetched from a community listing, one row per fetch.
* ``POST``: the ten-field post record carried in messages and archived.
* ``RAW_POST``: the same ten fields as text, as landed in CSV snapshots.
* ``MESSAGE``: one record of the message topic.
"""

from pyspark.sql import types as T

SUBMISSION = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("community", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("selftext", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("num_comments", T.LongType()),
        T.StructField("created_utc", T.DoubleType()),
        T.StructField("upvote_ratio", T.DoubleType()),
        T.StructField("total_awards_received", T.LongType()),
        T.StructField("ups", T.LongType()),
        T.StructField("downs", T.LongType()),
        T.StructField("is_video", T.BooleanType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# The post record, in its fixed field order (also the CSV column order).
POST = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("num_comments", T.LongType()),
        T.StructField("created_utc", T.DoubleType()),
        T.StructField("upvote_ratio", T.DoubleType()),
        T.StructField("award_count", T.LongType()),
        T.StructField("number_of_upvotes", T.LongType()),
        T.StructField("number_of_downvotes", T.LongType()),
        T.StructField("text_content", T.StringType()),
        T.StructField("is_video", T.BooleanType()),
    ]
)

POST_FIELDS = [f.name for f in POST.fields]

RAW_POST = T.StructType([T.StructField(name, T.StringType()) for name in POST_FIELDS])

# Which submission attribute fills each post field.
SUBMISSION_TO_POST = {
    "title": "title",
    "score": "score",
    "num_comments": "num_comments",
    "created_utc": "created_utc",
    "upvote_ratio": "upvote_ratio",
    "award_count": "total_awards_received",
    "number_of_upvotes": "ups",
    "number_of_downvotes": "downs",
    "text_content": "selftext",
    "is_video": "is_video",
}

MESSAGE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# The topic that carries post messages.
POST_TOPIC = "submissions-json"


def post_field_type(name: str) -> T.DataType:
    """Spark type of a post field."""
    return POST[name].dataType
