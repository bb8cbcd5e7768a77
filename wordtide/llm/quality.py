"""A quality classifier: boosted trees over statistics of whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wordtide.llm.boosting import BoostedTrees, fit_boosted_trees
from wordtide.llm.labelled import labelled_sample
from wordtide.llm.tables import keyed
from wordtide.llm.words import BASE, hash_words, mix, small_batches

# Bytes whose share of the text is a statistic each.
BYTE_CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",", b"!?", b"|", b"#$%&*+=<>@^~_\\/", b"\"'()[]{}:;-", b"\n", b" \t\r",
    bytes(range(128, 256)),
]
MAX_TRAINING_ROWS = 20_000


def distinct_share(owner: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """Share of distinct values among those of each of ``n`` owners."""
    _, first = np.unique(mix(hashes + owner.astype(np.uint64) * BASE), return_index=True)
    return np.bincount(owner[first], minlength=n) / np.maximum(np.bincount(owner, minlength=n), 1)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of numbers for each text: size, shares of byte classes, word and line lengths,
    and shares of distinct words and lines. All are 0 for an empty text."""
    words, n = hash_words(texts), len(texts)
    size = np.diff(words.offsets)
    filled = np.flatnonzero(size)
    columns = [np.log1p(size), np.log1p(words.counts())]
    for members in BYTE_CLASSES:
        belongs = np.zeros(256, np.uint8)
        belongs[list(members)] = 1
        share = np.zeros(n)
        if len(filled):
            share[filled] = np.add.reduceat(belongs[words.data], words.offsets[filled], dtype=np.int64) / size[filled]
        columns.append(share)
    owner = words.text_of_word()
    lengths = words.ends - words.starts
    per_text = np.maximum(words.counts(), 1)
    columns.append(np.bincount(owner, lengths, n) / per_text)
    columns.append(np.sqrt(np.maximum(np.bincount(owner, lengths.astype(float) ** 2, n) / per_text - columns[-1] ** 2, 0)))
    columns.append(distinct_share(owner, words.hashes, n))
    breaks = np.flatnonzero(words.data == ord("\n"))
    line = np.searchsorted(breaks, words.starts)
    begins = np.flatnonzero(np.r_[True, (line[1:] != line[:-1]) | (owner[1:] != owner[:-1])]) if len(line) else np.zeros(0, int)
    place = np.arange(len(line)) - np.repeat(begins, np.diff(np.r_[begins, len(line)]))
    lines = np.add.reduceat(mix(words.hashes + place.astype(np.uint64) * BASE), begins) if len(begins) else np.zeros(0, np.uint64)
    columns.append(distinct_share(owner[begins], lines, n))
    columns.append(np.log1p(words.counts() / np.maximum(np.bincount(owner[begins], minlength=n), 1)))
    return np.stack(columns, axis=1)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> BoostedTrees:
    """Fit on the labelled documents, at most ``max_rows`` of them. Only the texts are inputs."""

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            rows = [row.tobytes() for row in text_statistics(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(rows, pa.binary())], ["id", "label", "x"])

    rows = labelled_sample(docs, labels, label, max_rows).mapInArrow(statistics, "id long, label int, x binary").collect()
    rows.sort(key=lambda row: (row["id"], row["x"]))
    x = np.frombuffer(b"".join(row["x"] for row in rows)).reshape(len(rows), len(text_statistics(pa.array([""]))[0]))
    return fit_boosted_trees(x, np.array([row["label"] for row in rows], float))


def score_quality(docs: DataFrame, model: BoostedTrees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text_key`` (hash of the text) and ``score`` of every row, from its whole text:
    the higher, the likelier is good quality. Null and empty texts are scored like any other."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            scores = model.score(text_statistics(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_key"), pa.array(scores)], ["id", "text_key", "score"])

    return keyed(docs, id_col, text_col).mapInArrow(score, "id long, text_key long, score double")


def keep_good(docs: DataFrame, model: BoostedTrees, threshold: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose score is at least ``threshold``, all columns as they were."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            yield batch.filter(pa.array(model.score(text_statistics(batch.column(text_col))) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
