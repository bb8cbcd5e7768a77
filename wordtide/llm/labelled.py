"""A bounded sample of labelled texts to fit a model on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text`` and ``label`` (0 or 1) of up to ``max_rows`` labelled documents.

    The rows with the lowest hashes of their ids are taken, so the choice doesn't depend on
    order or partitions. Rows with a null id or label are left out; labels that
    contradict each other for one id count as 1 if any is.
    """
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label).cast("int").alias("label")).dropna()
    known = known.groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(max_rows)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.join(F.broadcast(known), "id").select("id", "text", "label")
