"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams,
learned by FTRL-proximal, whose L1 term leaves few weights."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wordtide.llm.labelled import labelled_sample
from wordtide.llm.tables import keyed
from wordtide.llm.words import BASE, PLAIN_VALUES, hash_words, mix, small_batches

SPACE_BITS = 20
MAX_TRAINING_ROWS = 12_000


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Places (0 to 2^20 - 1) of each text's words, word pairs and pairs with one word between,
    and the index of their text. Punctuation parts words."""
    words = hash_words(texts, PLAIN_VALUES)
    owner = words.text_of_word()
    found, owners = [words.hashes], [owner]
    for gap in (1, 2):
        at = words.runs(gap + 1)
        found.append(mix(words.hashes[at] * BASE + words.hashes[at + gap] + np.uint64(gap)))
        owners.append(owner[at])
    return (np.concatenate(found) >> np.uint64(64 - SPACE_BITS)).astype(np.int64), np.concatenate(owners)


@dataclass
class FtrlModel:
    """Weights of the places that have one, and the bias."""

    places: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of class 1; each distinct place of a text counts once."""
        dense = np.zeros(1 << SPACE_BITS)
        dense[self.places] = self.weights
        places, owner = grams(texts)
        weighted = np.flatnonzero(dense[places])
        both = np.unique(owner[weighted] << SPACE_BITS | places[weighted])
        total = np.bincount(both >> SPACE_BITS, dense[both & ((1 << SPACE_BITS) - 1)], len(texts))
        return 1 / (1 + np.exp(-(total + self.bias)))


def learn(examples: list[tuple[np.ndarray, int]], passes: int, rate: float, l1: float, l2: float) -> FtrlModel:
    """FTRL-proximal: each place has its own step size, from the sum of its squared gradients."""
    z, n = np.zeros((1 << SPACE_BITS) + 1), np.zeros((1 << SPACE_BITS) + 1)
    penalty = np.full((1 << SPACE_BITS) + 1, l1)
    penalty[-1] = 0  # the bias

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0) / ((1 + np.sqrt(n[at])) / rate + l2)

    for _ in range(passes):
        for at, label in examples:
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -50, 50))) - label
            root = np.sqrt(n[at] + gradient**2)
            z[at] += gradient - (root - np.sqrt(n[at])) / rate * w
            n[at] += gradient**2
    final = weights(slice(None))
    places = np.flatnonzero(final[:-1])
    return FtrlModel(places, final[places], float(final[-1]))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = MAX_TRAINING_ROWS,
    passes: int = 5, rate: float = 3.0, l1: float = 6.0, l2: float = 0.0,
) -> FtrlModel:
    """Learn from the labelled documents, at most ``max_rows`` of them, in one task. Only the
    texts are inputs. Without labels every score is 0.5."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            at, owner = grams(batch.column("text"))
            both = np.unique(owner << SPACE_BITS | at)
            cut = np.searchsorted(both >> SPACE_BITS, np.arange(1, batch.num_rows))
            own = [part.astype(np.int32).tobytes() for part in np.split(both & ((1 << SPACE_BITS) - 1), cut)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(own, pa.binary())], ["id", "label", "places"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((row["id"], row["label"], row["places"]) for batch in batches for row in batch.to_pylist())
        examples = [(np.append(np.frombuffer(own, np.int32), 1 << SPACE_BITS), label) for _, label, own in rows]
        order = np.random.default_rng(1).permutation(len(examples))
        model = learn([examples[i] for i in order], passes, rate, l1, l2)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(model.places, -1)), pa.array(np.append(model.weights, model.bias))], ["place", "weight"]
        )

    sample = labelled_sample(docs, labels, label, max_rows).mapInArrow(places, "id long, label int, places binary")
    rows = sample.repartition(1).mapInArrow(train, "place long, weight double").toPandas()
    known = rows[rows["place"] >= 0]
    return FtrlModel(known["place"].to_numpy(), known["weight"].to_numpy(), float(rows.loc[rows["place"] < 0, "weight"].sum()))


def score_toxicity(docs: DataFrame, model: FtrlModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text_key`` (hash of the text) and ``score`` of every row, from its whole text:
    the higher, the likelier it is toxic. Null and empty texts get the score of the bias."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            scores = pa.array(model.score(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_key"), scores], ["id", "text_key", "score"])

    return keyed(docs, id_col, text_col).mapInArrow(score, "id long, text_key long, score double")
