"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return; A-Z count as a-z. The hash of a word is a polynomial over its
bytes, so all words of a batch are hashed with a few vector operations, whatever
the number of texts.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
SEGMENT_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)

BYTE_VALUES = np.arange(1, 257, dtype=np.uint64)
BYTE_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]
BYTE_VALUES[list(SPACES)] = 0

# The same, with ASCII punctuation as spaces.
PLAIN_VALUES = BYTE_VALUES.copy()
PLAIN_VALUES[list(string.punctuation.encode())] = 0


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2^64."""
    factors = np.full(n, base, dtype=np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
POWERS = powers(BASE, SEGMENT_BYTES)
INVERSE_POWERS = powers(INVERSE, SEGMENT_BYTES)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all others (one-to-one)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@dataclass
class Words:
    """The words of several texts, one after another.

    ``hashes``, ``starts`` and ``ends`` (byte positions in ``data``) have an entry per
    word; text i has the words ``first[i]`` to ``first[i + 1] - 1`` and the bytes
    ``offsets[i]`` to ``offsets[i + 1] - 1``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def runs(self, n: int) -> np.ndarray:
        """Indexes of the words at which a run of ``n`` words begins within one text."""
        left = np.repeat(self.first[1:], self.counts()) - np.arange(len(self.hashes))
        return np.flatnonzero(left >= n)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its texts; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(at), np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def hash_words(texts: pa.Array, values: np.ndarray = BYTE_VALUES) -> Words:
    """Find and hash all words of a string column. Nulls and blank texts have none.
    ``values`` has a number for each byte, 0 for those between words."""
    data, offsets = text_bytes(texts)
    filled = (values != 0)[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[1:] = filled
    inside[offsets] = False  # a word ends with its text
    starts = np.flatnonzero(filled & ~inside[:-1])
    inside[:-1] = filled
    inside[-1] = False
    inside[offsets] = False
    ends = np.flatnonzero(filled & ~inside[1:]) + 1
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        begin = starts[done]
        upto = max(done + 1, np.searchsorted(ends, begin + SEGMENT_BYTES, side="right"))
        at = starts[done:upto] - begin
        chunk = data[begin : ends[upto - 1]]
        if len(chunk) > SEGMENT_BYTES:  # one word longer than a segment
            hashes[done] = long_word_hash(values[chunk])
        else:
            sums = np.add.reduceat(values[chunk] * POWERS[: len(chunk)], at)
            hashes[done:upto] = sums * INVERSE_POWERS[at]
        done = upto
    return Words(data, offsets, starts, ends, mix(hashes), np.searchsorted(starts, offsets))


def long_word_hash(values: np.ndarray) -> np.uint64:
    total, scale = np.zeros(1, np.uint64), np.ones(1, np.uint64)
    for i in range(0, len(values), SEGMENT_BYTES):
        part = values[i : i + SEGMENT_BYTES]
        total += np.sum(part * POWERS[: len(part)], dtype=np.uint64) * scale
        scale *= POWERS[-1] * BASE
    return total[0]


def hash_runs(hashes: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` values that begin at each index of ``at``, order included."""
    out = np.full(len(at), n, np.uint64)
    for i in range(n):
        out = out * BASE + hashes[at + i]
    return mix(out)


def small_batches(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of text (a longer text
    comes alone), which bounds the memory of the vector operations on it."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop
