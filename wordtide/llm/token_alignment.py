"""How the tokens of a byte-level and a sentence-piece vocabulary line up in whole texts.

Wherever tokens of both kinds end at the same byte, a group of tokens closes. A stretch of
bytes of a text is described by a fragment: the tokens up to the first such place, the
groups closed within, and the tokens after the last place. Fragments of neighbouring
stretches compose by joining the open end of the one with the open start of the other, in
any grouping, so long texts are cut into byte ranges that different tasks align, and a tree
of compositions brings them together.

Two tokens are linked where their bytes overlap. How often each pair of ids is linked in the whole
corpus tells which piece stands for which token; a block of texts asks for each of its
distinct pairs once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wordtide.llm.tables import WorkTables, join_groups
from wordtide.llm.tokens import PartEncoder, Tokens, text_encoder, word_starts
from wordtide.llm.words import small_batches, text_bytes

RANGE_BYTES = 64 << 10
BLOCK_BYTES = 1 << 20
COMPOSED = 8
CACHED_WORDS = 100_000

NUMBERS = ("n_a", "n_b", "n_groups", "n_links")
STRETCH = "doc long, id long, part long, whole boolean, low long, high long, text string"
BLOCK = (
    "pairs array<long>, times array<long>, places binary, stretches array<struct<doc: long, id: long, part: long, "
    "whole: boolean, n_a: long, n_b: long, n_groups: long, n_links: long, groups: string>>"
)
STRETCH_FIELDS = pa.struct([
    ("doc", pa.int64()), ("id", pa.int64()), ("part", pa.int64()), ("whole", pa.bool_()),
    *((name, pa.int64()) for name in NUMBERS), ("groups", pa.string()),
])


def compose(left: str, right: str) -> str:
    """The fragment of two neighbouring stretches.

    A fragment is written as groups ``a1,a2|b1`` with a semicolon where one closes, so its first
    and last group are open. ``|`` alone is the fragment of no tokens.
    """
    before, closes_before, end = left.rpartition(";")
    start, closes_after, after = right.partition(";")
    sides = zip(end.split("|"), start.split("|"), strict=True)
    joined = "|".join(",".join(filter(None, side)) for side in sides)
    return before + closes_before + joined + closes_after + after


def bytes_of_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: visible characters of
    Latin-1 for themselves, and those from 256 on for all other bytes in order."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)).difference(visible))
    return {chr(i): i for i in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class PieceEncoder(PartEncoder):
    """Encodes texts that begin with a space, which the model adds by itself. No piece has a
    space behind another character, so words can be encoded one by one."""

    def __init__(self, model: bytes):
        super().__init__("<i4")
        self.model = SentencePieceProcessor(model_proto=model)

    def starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return word_starts(data, offsets)

    def encode_parts(self, parts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        found = self.model.encode([part[1:] for part in parts], num_threads=1)
        if " " in parts:  # a text that ends with a space; alone, the model adds none
            found[parts.index(" ")] = [self.model.piece_to_id("▁")]
        sizes = np.array([len(ids) for ids in found], np.int64)
        return parts, np.fromiter(chain.from_iterable(found), self.dtype, sizes.sum()), sizes


class Aligner:
    """Encodes texts with both vocabularies and compares where the tokens end."""

    def __init__(self, vocabulary: str, model: bytes):
        self.encoder = text_encoder(vocabulary, plain=True)
        self.piece_encoder = PieceEncoder(model)
        self.encoder.cached_parts = self.piece_encoder.cached_parts = CACHED_WORDS
        self.pieces = self.piece_encoder.model
        letters, tokens = bytes_of_letters(), self.encoder.tokenizer.get_vocab()
        spelled = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            spelled[i] = bytes(map(letters.__getitem__, token)) if set(token) <= letters.keys() else token.encode()
        pieces = [self.pieces.id_to_piece(i) for i in range(self.pieces.vocab_size())]
        read = [bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]
        self.spelled = [pa.array(own, pa.large_binary()) for own in (spelled, read)]
        self.sizes = [np.array([len(one) for one in own], np.int64) for own in (spelled, read)]
        # Numbers with what follows them in a written group.
        self.n_ids = max(len(spelled), len(read))
        self.written = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(self.n_ids)], pa.large_string())

    def keeps(self, text: str) -> bool:
        """Whether the pieces of a text spell it out."""
        return self.pieces.normalize(text).replace("▁", " ") == " " + text

    def spell_out(self, texts: pa.Array, tokens: list[Tokens]) -> np.ndarray:
        """For each text, whether the bytes of either kind of tokens are those of the text."""
        data, offsets = text_bytes(texts)
        same = np.ones(len(texts), bool)
        for kind, own in enumerate(tokens):
            at = np.append(0, np.cumsum(self.sizes[kind][own.ids]))[own.cuts]
            buffer = self.spelled[kind].take(pa.array(own.ids)).buffers()[2]
            read = np.frombuffer(buffer, np.uint8)[: at[-1]] if buffer else data[:0]
            if len(read) == len(data) and np.array_equal(at, offsets) and np.array_equal(read, data):
                continue
            same &= [np.array_equal(read[a:b], data[c:d]) for a, b, c, d in zip(at, at[1:], offsets, offsets[1:])]
        return same

    def align(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """One row for all stretches of a batch: their figures and groups, the distinct pairs of
        linked ids with the number of their links, and the pair of each link by its place in that list."""
        texts = batch.column("text")
        tokens = [self.encoder.column(texts), self.piece_encoder.column(texts)]
        same = self.spell_out(texts, tokens)
        if not same.all():
            texts = pa.array([text if ok else None for text, ok in zip(texts.to_pylist(), same, strict=True)], pa.string())
            tokens = [self.encoder.column(texts), self.piece_encoder.column(texts)]
        data, offsets = text_bytes(texts)
        n = len(texts)
        low, high = (offsets[:-1] + np.minimum(batch.column(name).to_numpy(), np.diff(offsets)) for name in ("low", "high"))

        def within(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """The text of each place, and whether it is in the range that the text is there for."""
            text = np.searchsorted(offsets, ends, side="left") - 1
            return text, (ends > low[text]) & (ends <= high[text])

        ends = [np.cumsum(self.sizes[kind][own.ids]) for kind, own in enumerate(tokens)]
        closes = np.zeros((2, len(data) + 1), bool)
        closes[0, ends[0]] = closes[1, ends[1]] = True
        places = np.flatnonzero(closes[0] | closes[1])
        before = [np.cumsum(own)[places] - own[places] for own in closes]  # the token of each kind that covers the byte before a place
        text_of_link, inside = within(places)
        pair = (tokens[0].ids[before[0][inside]].astype(np.int64) << 32) | tokens[1].ids[before[1][inside]]
        pairs = pa.array(pair).dictionary_encode()
        links = pairs.indices.to_numpy()
        figures = {"n_links": np.bincount(text_of_link[inside], minlength=n)}

        common = np.flatnonzero(closes[0] & closes[1])
        text_of_group, inside = within(common)
        common = common[inside]
        figures["n_groups"] = np.bincount(text_of_group[inside], minlength=n)
        groups_at = np.append(0, np.cumsum(figures["n_groups"]))
        closed, left = [], []
        for kind, name in enumerate(("n_a", "n_b")):
            text, inside = within(ends[kind])
            figures[name] = np.bincount(text[inside], minlength=n)
            group = np.searchsorted(common, ends[kind])
            done = inside & (group < groups_at[text + 1])
            closed.append((tokens[kind].ids[done].astype(np.int64), group[done]))
            left.append((tokens[kind].ids[inside & ~done], text[inside & ~done]))
        written, at = self.write_groups(closed, len(common))
        groups = []
        for i, whole in enumerate(batch.column("whole").to_pylist()):
            own = written[at[groups_at[i]] : at[groups_at[i + 1]]]
            if whole:
                groups.append(hashlib.sha256(own[:-1]).hexdigest() if len(own) else "")
            else:
                rest = "|".join(",".join(map(str, ids[text == i])) for ids, text in left)
                groups.append(bytes(own).decode() + rest)
        columns = [*(batch.column(name) for name in ("doc", "id", "part", "whole")), *(pa.array(figures[name].astype(np.int64)) for name in NUMBERS), pa.array(groups, pa.string())]
        rows = pa.StructArray.from_arrays(columns, fields=list(STRETCH_FIELDS))
        width = np.uint16 if len(pairs.dictionary) <= 1 << 16 else np.int32
        times = pa.array(np.bincount(links, minlength=len(pairs.dictionary)).astype(np.int64))

        def one(values: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

        return pa.RecordBatch.from_arrays(
            [one(pairs.dictionary), one(times), pa.array([links.astype(width).tobytes()], pa.binary()), one(rows)], ["pairs", "times", "places", "stretches"]
        )

    def align_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of all batches. The process lives on after them, but the words it knows don't: later steps need the memory."""
        for batch in small_batches(batches, "text", BLOCK_BYTES):
            yield self.align(batch)
        self.encoder.forget()
        self.piece_encoder.forget()
        pa.default_memory_pool().release_unused()

    def write_groups(self, closed: list[tuple[np.ndarray, np.ndarray]], n_groups: int) -> tuple[memoryview, np.ndarray]:
        """All closed groups as text, and where each begins in it."""
        (a, group_a), (b, group_b) = closed
        n_a, n_b = (np.bincount(group, minlength=n_groups) for group in (group_a, group_b))
        codes = np.zeros(len(a) + len(b), np.int64)
        last_a, last_b = (np.diff(group, append=n_groups) > 0 for group in (group_a, group_b))
        codes[np.arange(len(a)) + (np.cumsum(n_b) - n_b)[group_a]] = a + self.n_ids * last_a
        codes[np.arange(len(b)) + np.cumsum(n_a)[group_b]] = b + 2 * self.n_ids * last_b
        text = self.written.take(pa.array(codes))
        _, offsets, data = text.buffers()
        at = np.frombuffer(offsets, np.int64, len(text) + 1)[np.append(0, np.cumsum(n_a + n_b))]
        return memoryview(data or b""), at


@lru_cache(maxsize=1)
def aligner(vocabulary: str, model: bytes) -> Aligner:
    return Aligner(vocabulary, model)


def byte_ranges(data: np.ndarray, size: int) -> Iterator[tuple[int, int, int, int]]:
    """Cut a text (with its leading space) into ranges of about ``size`` bytes: low, high, and the
    bounds of the whole words around them. A range ends within a word unless the word is very long."""
    words = word_starts(data, np.array([0, len(data)]))
    words = words[words < len(data) - 1]
    low = 0
    while low < len(data):
        high = min(low + size, len(data))
        following = np.searchsorted(words, high)
        end = int(words[following]) if following < len(words) else len(data)
        if end - high > size:
            high = end
        yield low, high, int(words[np.searchsorted(words, low, side="right") - 1]), end
        low = high


def align_texts(docs: DataFrame, vocabulary: str, model: bytes, range_bytes: int) -> DataFrame:
    """Blocks of aligned stretches; texts of up to ``range_bytes`` are one stretch each."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(vocabulary, model)
        for batch in small_batches(batches, "text"):
            for row in batch.to_pylist():
                if not own.keeps(row["text"][1:]):
                    yield pa.RecordBatch.from_pylist([row | {"text": None}], batch.schema)
                    continue
                data = row["text"].encode()
                for part, (low, high, begin, end) in enumerate(byte_ranges(np.frombuffer(data, np.uint8), range_bytes)):
                    stretch = {"part": part, "whole": False, "low": low - begin, "high": high - begin, "text": data[begin:end].decode()}
                    yield pa.RecordBatch.from_pylist([row | stretch], batch.schema)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from aligner(vocabulary, model).align_all(batches)

    size = F.octet_length("text")
    rows = docs.select(F.monotonically_increasing_id().alias("doc"), "id", F.when(size > 0, F.concat(F.lit(" "), "text")).alias("text"))
    rows = rows.select("doc", "id", F.lit(0).cast("long").alias("part"), F.lit(True).alias("whole"), F.lit(0).cast("long").alias("low"), F.coalesce(size, F.lit(0)).cast("long").alias("high"), "text")
    # Both selections number their rows by themselves, so those of long texts count downwards.
    long_texts = rows.where(F.col("high") > range_bytes).withColumn("doc", -1 - F.col("doc")).mapInArrow(cut, STRETCH).repartition("doc", "part")
    return rows.where(F.col("high") <= range_bytes).mapInArrow(align, BLOCK).union(long_texts.mapInArrow(align, BLOCK))


def count_links(blocks: DataFrame, work: WorkTables) -> DataFrame:
    """A row per stretch, with ``count_sum``, the corpus-wide links of the pairs of its links, and
    ``n_best``, those of its links whose pair is the commonest of its piece."""
    asked = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("at", "own")).select("block", "at", F.col("own.pairs").alias("pair"), F.col("own.times").alias("times"))
    totals = asked.groupBy("pair").agg(F.sum("times").alias("total")).withColumn("piece", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    totals = work.save(totals, "totals")
    most = totals.groupBy("piece").agg(F.max("total").alias("most"))
    totals = totals.join(most, "piece").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    answers = join_groups(asked.drop("times"), totals, "pair", "block").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("at", "total", "best"))).alias("answers"))
    joined = blocks.join(answers, "block", "left").select("stretches", "places", F.col("answers.total").alias("total"), F.col("answers.best").alias("best"))
    fields = [*STRETCH_FIELDS, pa.field("n_best", pa.int64()), pa.field("count_sum", pa.int64())]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stretches, places, total, best in zip(*batch.columns, strict=True):
                rows, places = stretches.values, places.as_py()
                cuts = np.append(0, np.cumsum(rows.field("n_links").to_numpy()))
                links = np.frombuffer(places, f"u{len(places) // cuts[-1]}") if places else np.zeros(0, int)
                sums = []
                for values in (best, total):
                    values = values.values.to_numpy(zero_copy_only=False).astype(np.int64)[links] if places else links
                    sums.append(pa.array(np.diff(np.append(0, np.cumsum(values))[cuts])))
                yield pa.RecordBatch.from_arrays([*rows.flatten(), *sums], schema=pa.schema(fields))

    numbers = ", ".join(f"{name} long" for name in NUMBERS)
    return joined.mapInArrow(add_up, f"doc long, id long, part long, whole boolean, {numbers}, groups string, n_best long, count_sum long")


def compose_all(fragments: DataFrame, work: WorkTables) -> DataFrame:
    """``groups_sha256`` of each ``doc`` from its fragments, ``COMPOSED`` neighbours at a time."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, part, groups in zip(*batch.columns, strict=True):
                whole = reduce(compose, groups.as_py())
                yield pa.RecordBatch.from_arrays([pa.array([doc.as_py()]), pa.array([part.as_py()]), pa.array([whole])], ["doc", "part", "groups"])

    step = 0
    while (fragments.agg(F.max("part")).first()[0] or 0) > 0:
        near = fragments.groupBy("doc", F.floor(F.col("part") / COMPOSED).alias("part")).agg(F.sort_array(F.collect_list(F.struct("part", "groups"))).alias("own"))
        fragments = work.save(near.select("doc", "part", F.col("own.groups").alias("groups")).mapInArrow(join, "doc long, part long, groups string"), f"composed-{step}")
        step += 1
    return fragments.select("doc", F.sha2(F.expr("substring(groups, 1, length(groups) - 2)"), 256).alias("groups_sha256"))


def align_tokens(docs: DataFrame, vocabulary: str, model: bytes, id_col: str = "doc_id", text_col: str = "text", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """How the tokens of each text line up.

    ``vocabulary`` is the content of a byte-level tokenizer file (its tokens are the a side) and
    ``model`` that of a sentence-piece model (the b side). Both read the text with a space before it,
    and special tokens in it as plain text. Returns a row per input row: ``id``, ``n_a`` and ``n_b``
    (tokens), ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and ``groups_sha256``, the digest of the
    groups as ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and texts that the tokens of either side do
    not spell out, have no tokens and an empty digest. Repeated rows count each for itself.
    """
    work = WorkTables(docs.sparkSession, "alignment")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    blocks = align_texts(texts, vocabulary, model, range_bytes).withColumn("block", F.monotonically_increasing_id())
    blocks = work.save(blocks, "blocks")
    rows = work.save(count_links(blocks, work), "stretches")
    numbers = [*NUMBERS, "n_best", "count_sum"]
    cut = rows.where("not whole")
    sums = cut.groupBy("doc").agg(F.first("id").alias("id"), *[F.sum(name).alias(name) for name in numbers])
    sums = sums.join(compose_all(cut.select("doc", "part", "groups"), work), "doc").select("id", *numbers, "groups_sha256")
    return rows.where("whole").select("id", *numbers, F.col("groups").alias("groups_sha256")).union(sums)
