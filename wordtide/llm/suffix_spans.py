"""Repeated passages by a suffix array of the places that may repeat.

First, only suffixes that begin at minimisers are looked at: the word groups with the lowest
hash of each window, which two texts choose alike wherever they are equal. Around those whose
first words occur elsewhere too, the suffixes of all words are sorted by a hash of as many words
as a passage has, and each is compared with its neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.spans import merged_spans
from wordtide.llm.tables import WorkTables, keyed, same_row
from wordtide.llm.words import hash_runs, hash_words, small_batches

GRAM = 5
WINDOW = 20
# A passage of 50 words has a minimiser among its first 20, and so these words after it.
PREFIX = 30
MIN_WORDS = 50


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` values in a row."""
    span = 1
    while span * 2 <= width:
        values, span = pick(values[:-span], values[span:]), span * 2
    return pick(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def minimisers(grams: np.ndarray) -> np.ndarray:
    """Indexes of the values that are the lowest of some window; all if there is no whole one."""
    if len(grams) < WINDOW:
        return np.arange(len(grams))
    low = sliding(grams, WINDOW, np.minimum)
    edge = np.zeros(WINDOW - 1, np.uint64)
    return np.flatnonzero(grams == sliding(np.concatenate([edge, low, edge]), WINDOW, np.maximum))


def suffixes(docs: DataFrame) -> DataFrame:
    """``id``, ``text_key``, ``word`` (index at which it begins) and ``prefix`` (hash of its first
    words) of the retained suffixes."""

    def retain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = hash_words(batch.column("text"))
            at = words.runs(GRAM)
            at = at[minimisers(hash_runs(words.hashes, at, GRAM))]
            owner = np.searchsorted(words.first, at, side="right") - 1
            long_enough = at + PREFIX <= words.first[owner + 1]
            at, owner = at[long_enough], owner[long_enough]
            take = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(take), batch.column("text_key").take(take), pa.array((at - words.first[owner]).astype(np.int32)),
                 pa.array(hash_runs(words.hashes, at, PREFIX).view(np.int64))],
                ["id", "text_key", "word", "prefix"],
            )

    return docs.mapInArrow(retain, "id long, text_key long, word int, prefix long")


def of_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """All values of a column of lists, and the row of each."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy()), lists.flatten()


def suffixes_around(docs: DataFrame, places: DataFrame, n: int) -> DataFrame:
    """``start``, ``end`` and ``run`` (a hash) of the ``n`` words from each word on that has one
    of the ``places`` among the next ones."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = hash_words(batch.column("text"))
            text, own = of_lists(batch.column("places"))
            place = words.first[text] + own.to_numpy()
            size = len(words.hashes) + 1
            near = np.bincount(np.maximum(place - WINDOW + 1, 0), minlength=size) - np.bincount(place + 1, minlength=size)
            at = words.runs(n)
            at = at[np.cumsum(near)[at] > 0]
            owner = np.searchsorted(words.first, at, side="right") - 1
            take, base = pa.array(owner), words.offsets[owner]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hash_runs(words.hashes, at, n).view(np.int64)), batch.column("id").take(take), batch.column("text_key").take(take),
                 pa.array(words.starts[at] - base), pa.array(words.ends[at + n - 1] - base)],
                ["run", "id", "text_key", "start", "end"],
            )

    places = places.groupBy("id", "text_key").agg(F.collect_set("word").alias("places"))
    found = docs.join(places, same_row(docs, places)).select(docs["id"], docs["text_key"], "text", "places")
    return found.mapInArrow(expand, "run long, id long, text_key long, start long, end long")


def compared(runs: DataFrame) -> DataFrame:
    """Sort suffixes and compare neighbours: those equal to an earlier one of their partition,
    with its ``first_id``, and as ``edge`` the first of the runs that other partitions may share."""
    order = ["run", "id", "text_key", "start"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = None
        for batch in batches:
            if not batch.num_rows:
                continue
            begin = head is None
            if not begin:
                batch = pa.Table.from_batches([head, batch]).combine_chunks().to_batches()[0]
            run = batch.column("run").to_numpy()
            at = np.arange(len(run))
            first = np.maximum.accumulate(np.where(np.r_[True, run[1:] != run[:-1]], at, 0))
            later = at[first != at]
            if begin:
                yield with_first(batch.slice(0, 1), batch.slice(0, 1), True)
            yield with_first(batch.take(pa.array(later)), batch.take(pa.array(first[later])), False)
            head = batch.take(pa.array(first[-1:]))
        if head is not None:
            yield with_first(head, head, True)

    def with_first(rows: pa.RecordBatch, first: pa.RecordBatch, edge: bool) -> pa.RecordBatch:
        columns = [*rows.columns, *(first.column(name) for name in order[1:]), pa.array(np.full(rows.num_rows, edge))]
        return pa.RecordBatch.from_arrays(columns, [*rows.schema.names, "first_id", "first_key", "first_start", "edge"])

    schema = "run long, id long, text_key long, start long, end long, first_id long, first_key long, first_start long, edge boolean"
    return runs.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, schema)


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of at least ``min_words`` words (50 or more) that occur before: in a text of a
    smaller id, or earlier in the same one.

    Words are compared without regard to A-Z or a-z and to the kind of space between them.
    Rows of the same id and text count as one; a null id is the smallest. Returns ``id``, ``text_key``, ``start`` and ``end``
    (bytes in UTF-8) and ``first_id``, a document that has the passage first. Shorter texts have none.
    """
    if min_words < MIN_WORDS:
        raise ValueError("minimisers are spaced for passages of 50 words or more")
    work = WorkTables(docs.sparkSession, "passages")
    docs = keyed(docs, id_col, text_col)
    kept = work.save(suffixes(docs), "suffixes")
    place = F.struct("id", "text_key", "word")
    repeated = kept.groupBy("prefix").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    # As tables of their own, the sides of a join are split where one key has very many rows.
    repeated = work.save(repeated.select("prefix"), "repeated")
    runs = work.save(suffixes_around(docs, kept.join(repeated, "prefix"), min_words), "runs")
    work.drop("suffixes")
    work.drop("repeated")
    found = work.save(compared(runs), "compared")
    work.drop("runs")
    # A run that goes on in the next partition begins in an earlier one: two rows a partition tell where.
    place, own = F.struct("id", "text_key", "start"), F.struct(F.col("first_id").alias("id"), F.col("first_key").alias("text_key"), F.col("first_start").alias("start"))
    edges = found.where("edge").groupBy("run").agg(F.min(place).alias("first"))
    found = found.join(F.broadcast(edges), "run", "left").withColumn("first", F.coalesce("first", own))
    later = found.where(~place.eqNullSafe(F.col("first")))
    return merged_spans(later.select("id", "text_key", "start", "end", F.col("first.id").alias("first_id")))
