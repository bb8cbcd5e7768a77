"""Licence notices in whole texts, found by a suffix automaton of licence wordings.

The automaton holds every run of words of every wording. A text streams through it word by
word, which gives at each word the longest run up to there that some wording has. Phrases
that settle a licence are found on the way. Long runs are chained when they follow each
other in the text as they do in a wording, so a notice counts even with words changed, put
in or left out; a wording that is covered for the most part is reported as a span.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.license_texts import PHRASES, TEMPLATES
from wordtide.llm.words import BYTE_VALUES, hash_runs, hash_words, small_batches

MIN_RUN = 3
MAX_GAP = 12
MIN_COVERED = 0.8

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
WORD_VALUES = BYTE_VALUES.copy()
WORD_VALUES[[i for i in range(128) if not chr(i).isalnum()]] = 0

SPAN = "struct<label: string, start: long, end: long, covered: double>"
RESULT = f"id long, n_words long, n_phrases long, first_word long, last_word long, phrase_labels array<string>, spans array<{SPAN}>, score double"


@dataclass
class Chain:
    """Runs of one wording that follow each other: words ``start`` to ``end`` - 1 of the text,
    up to ``at`` in the wording, with ``n`` of its words covered."""

    start: int
    end: int
    at: int
    n: int


class LicenseAutomaton:
    """Suffix automaton of several token sequences. State 0 is the empty run."""

    def __init__(self, phrases: dict[str, str], templates: list[tuple[str, str]]):
        self.phrase_labels, self.template_labels = list(phrases), [label for label, _ in templates]
        sequences = [hash_words(pa.array([text]), WORD_VALUES).hashes for text in [*phrases.values(), *(text for _, text in templates)]]
        self.sizes = [len(words) for words in sequences[len(phrases) :]]
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for number, words in enumerate(sequences):
            last = 0
            for at, word in enumerate(words.tolist()):
                last = self.extend(last, word)
                if number >= len(phrases):
                    ends[last].append((number - len(phrases), at + 1))
        # Where the run of a state ends in the wordings: its own places and those of all longer runs.
        self.places = [set(ends[state]) for state in range(len(self.next))]
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.places[self.link[state]] |= self.places[state]
        # The phrases that a state's run ends with, longer states having those of shorter ones too.
        self.phrases: list[list[tuple[int, int]]] = [[] for _ in self.next]
        own = defaultdict(list)
        for number, words in enumerate(sequences[: len(phrases)]):
            state = 0
            for word in words.tolist():
                state = self.next[state][word]
            own[state].append((number, len(words)))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.phrases[state] = self.phrases[self.link[state]] + own[state]
        pairs = [hash_runs(words, np.arange(len(words) - 1), 2) for words in sequences]
        self.pairs = np.unique(np.concatenate(pairs))

    def state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def extend(self, last: int, word: int) -> int:
        """The state of the run that ends with ``word`` after the sequence so far."""
        if word in self.next[last]:
            return self.split(last, word)
        new, state = self.state(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self.split(state, word)
        return new

    def split(self, state: int, word: int) -> int:
        """The target of a transition, cut from longer runs that share its state."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self.state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def runs(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """For each word, the state and the length of the longest known run that ends with it."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            yield state, length

    def scan(self, stretches: Iterator[tuple[int, list[int]]]) -> tuple[list[tuple[int, int]], list[tuple[str, int, int, float]]]:
        """Phrases (start, number) and covered wordings (label, start, end, share) of a text, given
        as the stretches that can hold any run of two words."""
        found, chains, best = [], defaultdict(list), {}
        for begin, words in stretches:
            matched = list(self.runs(words))
            for i, (state, length) in enumerate(matched):
                found += [(begin + i + 1 - size, number) for number, size in self.phrases[state] if size <= length]
                longest = i + 1 == len(matched) or matched[i + 1][1] <= length
                if longest and length >= MIN_RUN:
                    for template, at in self.places[state]:
                        self.chain(chains[template], begin + i + 1, at, length)
                        self.keep_best(best, template, chains[template][-1])
        spans = [(self.template_labels[template], chain.start, chain.end, chain.n / self.sizes[template]) for (template, _), chain in best.items()]
        return found, sorted(spans)

    @staticmethod
    def chain(chains: list[Chain], end: int, at: int, length: int) -> None:
        """Continue the fullest chain that this run follows, or begin one. Chains that ended too long ago go."""
        chains[:] = [chain for chain in chains if chain.end + MAX_GAP >= end - length]
        before = [chain for chain in chains if chain.end < end and chain.at < at]
        grown = [(chain.n + min(length, at - chain.at, end - chain.end), chain.start) for chain in before]
        n, start = max([*grown, (length, end - length)], key=lambda one: (one[0], one[1]))
        chains.append(Chain(start, end, at, n))

    @staticmethod
    def keep_best(best: dict[tuple[int, int], Chain], template: int, chain: Chain) -> None:
        """Keep the fullest chain of each start."""
        known = best.get((template, chain.start))
        if known is None or chain.n > known.n:
            best[template, chain.start] = chain


@lru_cache(maxsize=1)
def license_automaton() -> LicenseAutomaton:
    return LicenseAutomaton(PHRASES, TEMPLATES)


def known_stretches(hashes: np.ndarray, known: np.ndarray) -> Iterator[tuple[int, list[int]]]:
    """Stretches of words in which every two neighbours stand together in some wording
    (``known`` is true at the first of them)."""
    change = np.diff(known.astype(np.int8), prepend=0, append=0)
    for begin, end in zip(np.flatnonzero(change == 1).tolist(), np.flatnonzero(change == -1).tolist(), strict=True):
        yield begin, hashes[begin : end + 1].tolist()


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_covered: float = MIN_COVERED) -> DataFrame:
    """Licence notices of every text.

    Returns a row per input row: ``id``, ``n_words``, ``n_phrases`` (places of phrases that settle
    a licence), ``first_word`` and ``last_word`` (the first and last of these places, counted in
    words from 0; null without any), ``phrase_labels``, ``spans`` (wordings of which at least
    ``min_covered`` is there, with label, word range and covered share) and ``score``: 1 with a
    phrase, else the largest share of a wording that is there. A null or empty text has no words and scores 0;
    repeated rows have a result each.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = license_automaton()
        for batch in small_batches(batches, "text"):
            words = hash_words(batch.column("text"), WORD_VALUES)
            n, rows = words.counts(), []
            known, at = np.zeros(len(words.hashes), bool), words.runs(2)
            known[at] = np.isin(hash_runs(words.hashes, at, 2), automaton.pairs)
            hits = np.bincount(words.text_of_word()[known], minlength=len(n)) > 0
            for i, doc_id in enumerate(batch.column("id").to_pylist()):
                found, spans = [], []
                if hits[i]:
                    own = slice(words.first[i], words.first[i + 1])
                    found, spans = automaton.scan(known_stretches(words.hashes[own], known[own]))
                starts, labels = [start for start, _ in found], {automaton.phrase_labels[number] for _, number in found}
                score = 1.0 if found else max((share for *_, share in spans), default=0.0)
                spans = [dict(zip(("label", "start", "end", "covered"), span, strict=True)) for span in spans if span[3] >= min_covered]
                rows.append((doc_id, n[i], len(found), min(starts, default=None), max(starts, default=None), sorted(labels), spans, score))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    span = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("covered", pa.float64())])
    numbers = [(name, pa.int64()) for name in ("id", "n_words", "n_phrases", "first_word", "last_word")]
    schema = pa.schema([*numbers, ("phrase_labels", pa.list_(pa.string())), ("spans", pa.list_(span)), ("score", pa.float64())])
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(scan, RESULT)
