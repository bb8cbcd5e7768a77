"""Repeated runs of sentences: the shortest runs of several consecutive sentences that begin or
end at each sentence are hashed, and the sentences of all but their first occurrence are reported."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.spans import merged_spans
from wordtide.llm.tables import WorkTables, keyed
from wordtide.llm.words import BASE, hash_words, mix, small_batches


def sentence_runs(docs: DataFrame, sentences: int, min_words: int) -> DataFrame:
    """``id``, ``text_key``, ``start``, ``end`` and ``run`` (a hash) of the shortest runs from each
    sentence on and up to each sentence that have ``sentences`` sentences and ``min_words`` words
    at least. Those within a longer run cover all of it, to both its ends."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = hash_words(batch.column("text"))
            n, owner = len(words.hashes), words.text_of_word()
            if not n:
                continue
            breaks = np.flatnonzero(words.data == ord("\n"))
            line = np.searchsorted(breaks, words.starts)
            stops = np.isin(words.data[words.ends - 1], list(b".!?")) | np.r_[line[1:] != line[:-1], True] | np.r_[owner[1:] != owner[:-1], True]
            ends = np.flatnonzero(stops) + 1
            begins = np.r_[0, ends[:-1]]
            n, at = len(ends), np.arange(len(ends))
            last = np.maximum(np.searchsorted(ends, begins + min_words), at + sentences - 1)
            first = np.minimum(np.searchsorted(begins, ends - min_words, side="right") - 1, at - sentences + 1)
            pairs = np.r_[at[last < n] * n + last[last < n], first[first >= 0] * n + at[first >= 0]]
            first, last = np.divmod(np.unique(pairs), n)
            first_word, after = begins[first], ends[last]
            whole = owner[first_word] == owner[after - 1]
            first_word, after = first_word[whole], after[whole]
            hashes = np.zeros(len(after), np.uint64)
            for k in range(int((after - first_word).max(initial=0))):
                inside = np.flatnonzero(first_word + k < after)
                hashes[inside] = hashes[inside] * BASE + words.hashes[first_word[inside] + k]
            doc = owner[first_word]
            base = words.offsets[doc]
            take = pa.array(doc)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(take), batch.column("text_key").take(take), pa.array(words.starts[first_word] - base),
                 pa.array(words.ends[after - 1] - base), pa.array(mix(hashes + (after - first_word).astype(np.uint64)).view(np.int64))],
                ["id", "text_key", "start", "end", "run"],
            )

    return docs.mapInArrow(runs, "id long, text_key long, start long, end long, run long")


def repeated_sentences(docs: DataFrame, sentences: int = 2, min_words: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The stretches of sentences to remove so that each repeated run stays once.

    A sentence ends at a word that ends with ``.``, ``!`` or ``?``, or at a line's end. The first
    occurrence is that of the smallest id, then text hash, then position; a null id is the
    smallest, and rows of the same id and text count as one. Returns ``id``, ``text_key``, ``start`` and ``end`` (bytes in UTF-8)
    and ``first_id``, a document that has the first occurrence. Texts of fewer sentences or words have no runs.
    """
    work = WorkTables(docs.sparkSession, "sentences")
    runs = work.save(sentence_runs(keyed(docs, id_col, text_col), sentences, min_words), "runs")
    place = F.struct("id", "text_key", "start")
    repeated = runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    # As a table of its own, this side lets the join split a run that very many texts have.
    repeated = work.save(repeated.select("run", "first"), "repeated")
    later = runs.join(repeated, "run").where(~place.eqNullSafe(F.col("first")))
    return merged_spans(later.select("id", "text_key", "start", "end", F.col("first.id").alias("first_id")))
