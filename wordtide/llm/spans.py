"""Stretches of texts, given as byte positions in UTF-8, and their removal."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.tables import packed, same_row


def merged_spans(spans: DataFrame) -> DataFrame:
    """Join overlapping and touching spans of each text (``id``, ``text_key``): ``start``,
    ``end`` and ``first_id``, the smallest of theirs."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("spans")
            row, spans = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy()), lists.flatten()
            if not len(row):
                continue
            start, end, first = (spans.field(name) for name in ("start", "end", "first_id"))
            start, far = start.to_numpy(), row << 32  # no text has as many bytes
            reach = np.maximum.accumulate(end.to_numpy() + far) - far
            begin = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (start[1:] > reach[:-1])])
            known = np.logical_and.reduceat(first.is_valid().to_numpy(zero_copy_only=False), begin)
            ids = np.minimum.reduceat(first.fill_null(0).to_numpy(), begin)
            text = pa.array(row[begin])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(text), batch.column("text_key").take(text), pa.array(start[begin]), pa.array(reach[np.r_[begin[1:], len(row)] - 1]), pa.array(ids, mask=~known)],
                ["id", "text_key", "start", "end", "first_id"],
            )

    grouped = spans.groupBy("id", "text_key").agg(F.sort_array(F.collect_list(F.struct("start", "end", "first_id"))).alias("spans"))
    return grouped.mapInArrow(merge, "id long, text_key long, start long, end long, first_id long")


def remove_spans(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with merged ``spans`` cut out of their texts; all columns stay, and texts
    without spans are as they were."""
    rows = packed(docs, id_col, text_col)
    cuts = spans.groupBy("id", "text_key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    text = F.encode(F.col(f"row.{text_col}"), "utf-8")
    begins = F.concat(F.array(F.lit(0).cast("long")), F.col("cuts.end"))
    ends = F.concat(F.col("cuts.start"), F.array(F.length(text).cast("long")))
    kept = F.transform(F.arrays_zip(begins.alias("a"), ends.alias("b")), lambda x: F.decode(F.substring(text, (x["a"] + 1).cast("int"), (x["b"] - x["a"]).cast("int")), "utf-8"))
    joined = rows.join(cuts, same_row(rows, cuts), "left").select("row", "cuts")
    new = F.when(F.col("cuts").isNull(), F.col(f"row.{text_col}")).otherwise(F.array_join(kept, ""))
    return joined.select(*[(new if name == text_col else F.col("row")[name]).alias(name) for name in docs.columns])
