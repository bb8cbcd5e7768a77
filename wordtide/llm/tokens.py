"""Token ids of whole text columns, encoding each distinct part of the texts once.

The byte-level and word-level vocabularies split a text into words before they merge
bytes, and always begin a new word where a space or line break follows a visible
character. A column of texts is cut there, its parts are dictionary-encoded, and the ids of
all texts are gathered from those of the distinct parts. Parts that are new to a process go
to the tokenizers library in one call. The result equals encoding every text as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wordtide.llm.words import text_bytes

CACHED_PARTS = 500_000
JOINED_PARTS = 100
SPACE, BREAK = ord(" "), ord("\n")
# White space beyond ASCII ends in bytes of 0x80 or more, with one of these before.
BEFORE_ODD_SPACE = [0xC2, 0x80, 0x81, 0x9A]
CLOSING = np.isin(np.arange(256), list(b".,;:!?)]%$#"))


@dataclass
class Tokens:
    """The ids of several texts, one after another; text i has those from ``cuts[i]`` to ``cuts[i + 1]`` - 1."""

    ids: np.ndarray
    cuts: np.ndarray

    def ended_by(self, end_id: int) -> Tokens:
        """The same with ``end_id`` after each text."""
        return Tokens(np.insert(self.ids, self.cuts[1:], end_id), self.cuts + np.arange(len(self.cuts)))

    def binary(self) -> pa.Array:
        """A binary value per text."""
        size = self.ids.dtype.itemsize
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.cuts) - 1, [None, pa.py_buffer(self.cuts * size), pa.py_buffer(np.ascontiguousarray(self.ids))]
        ).cast(pa.binary())


def part_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which a word begins for sure: the texts' own starts, and spaces and
    line breaks behind a visible character. What follows a single line break begins one too, and
    so does closing punctuation after a letter."""
    ascii_visible = (data > SPACE) & (data < 0x7F)
    visible = ascii_visible.copy()
    odd_before = np.isin(data[:-1], BEFORE_ODD_SPACE)
    visible[1:] |= (data[1:] >= 0x80) & ~odd_before
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = visible[:-1] & ((data[1:] == SPACE) | (data[1:] == BREAK))
    begins[2:-1] |= visible[:-2] & (data[1:-1] == BREAK) & ascii_visible[2:]
    letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
    begins[1:-1] |= letter[:-1] & CLOSING[data[1:]]
    begins[offsets] = True
    begins[-1] = False
    return np.flatnonzero(begins)


class PartEncoder:
    """Ids of text columns from those of their distinct parts, which are kept between calls."""

    cached_parts = CACHED_PARTS

    def __init__(self, dtype: str):
        self.dtype = np.dtype(dtype)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, self.dtype)
        self.begins, self.sizes = np.zeros((2, 0), np.int64)

    def starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return part_starts(data, offsets)

    def encode_parts(self, parts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The parts in an order of choice, all their ids, and how many each has."""
        raise NotImplementedError

    def learn(self, parts: list[str]) -> None:
        parts, ids, sizes = self.encode_parts(parts)
        self.known.update(zip(parts, range(len(self.known), len(self.known) + len(parts)), strict=True))
        self.begins = np.append(self.begins, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.append(self.sizes, sizes)
        self.ids = np.concatenate([self.ids, ids], dtype=self.dtype)

    def column(self, texts: pa.Array) -> Tokens:
        """The ids of all texts; nulls are empty."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return Tokens(np.zeros(0, self.dtype), np.zeros(len(offsets), np.int64))
        starts = self.starts(data, offsets)
        bounds = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
        parts = pa.Array.from_buffers(pa.large_string(), len(starts), [None, bounds, pa.py_buffer(data)]).dictionary_encode()
        distinct = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > self.cached_parts:
            self.forget()
        new = [part for part in distinct if part not in self.known]
        if new:
            self.learn(new)
        number = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[parts.indices.to_numpy()]
        sizes = self.sizes[number]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.begins[number] - ends + sizes, sizes) + np.arange(ends[-1])]
        return Tokens(ids, np.append(0, ends)[np.searchsorted(starts, offsets)])


class TextEncoder(PartEncoder):
    """Encodes texts to little-endian ids of 16 bits, or 32 for a larger vocabulary. With
    ``plain``, the strings of special tokens in a text are ordinary text."""

    def __init__(self, vocabulary: str, plain: bool = False):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = plain
        super().__init__("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        # What tells joined parts apart: one token that no part with ordinary characters holds.
        self.mark = next(mark for mark in ("\n", " \0 ") if len(self.encode([f"a{mark}b"])[0]) == 3)
        self.mark_id = self.encode([f"a{self.mark}b"])[0][1]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids by the library alone. A call costs as much as hundreds of words, so give it many texts."""
        return [np.array(found.ids, self.dtype) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_parts(self, parts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        mark = self.mark.strip(" ")
        joined = [part for part in parts if mark not in part and not part[-1].isspace()]
        odd = list(set(parts).difference(joined)) if len(joined) < len(parts) else []
        texts = [self.mark.join(joined[i : i + JOINED_PARTS]) for i in range(0, len(joined), JOINED_PARTS)]
        end = np.array([self.mark_id], self.dtype)
        found = np.concatenate([end[:0], *(ids for text in self.encode(texts) for ids in (text, end))])
        ends = np.flatnonzero(found == self.mark_id)
        own = self.encode(odd)
        sizes = np.concatenate([np.diff(ends, prepend=-1) - 1, np.array([len(ids) for ids in own], np.int64)])
        return joined + odd, np.concatenate([np.delete(found, ends), *own]), sizes


@lru_cache(maxsize=2)
def text_encoder(vocabulary: str, plain: bool = False) -> TextEncoder:
    """One encoder per process for the content of a tokenizer file."""
    return TextEncoder(vocabulary, plain)


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Of texts that begin with a space: these spaces, and all behind a visible character."""
    starts = part_starts(data, offsets)
    return starts[data[starts] == SPACE]


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
