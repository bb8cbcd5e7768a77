"""Pack documents into training sequences with almost no padding.

Every document is encoded; its whole stretches of one sequence length stand alone. The
rests are counted by length in steps of ``UNIT`` tokens, patterns of lengths that fill a
sequence are found by column generation over this histogram, and ranked documents take
the places of the patterns. Lengths are rounded to the nearest step, so a sequence can run
over by a few tokens: these, and the documents that no whole pattern takes, are laid end to
end and cut at the sequence length, the last stretch at powers of two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.llm.cutting_stock import fill_patterns
from wordtide.llm.tables import WorkTables, keyed, running_total
from wordtide.llm.tokens import text_encoder
from wordtide.llm.words import small_batches

UNIT = 16
PIECE = ["doc", "start", "length", "sequence_id", "offset"]


def encode_documents(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """``id``, ``n_tokens`` and ``ids`` (in the encoder's width) of every text, end id included."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary)
        for batch in small_batches(batches, "text"):
            tokens = encoder.column(batch.column("text")).ended_by(end_id)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(tokens.cuts)), tokens.binary()], ["id", "n_tokens", "ids"])

    return docs.select("id", "text").mapInArrow(encode, "id long, n_tokens long, ids binary")


def pattern_places(spark: SparkSession, histogram: dict[int, int], length: int) -> tuple[DataFrame, int]:
    """The places that documents of each size take: ranks ``from_rank`` to ``to_rank`` - 1 fill
    ``per_sequence`` places in each sequence from ``first_sequence`` on. Also returns the number of sequences."""
    sizes = np.array(sorted(histogram), int)
    taken, rows, sequence = dict.fromkeys(histogram, 0), [], 0
    for pattern, times in fill_patterns(sizes, np.array([histogram[size] for size in sizes], float), length // UNIT):
        for size, each in zip(sizes.tolist(), pattern.tolist(), strict=True):
            if each:
                rows.append((size, taken[size], taken[size] + each * times, each, sequence))
                taken[size] += each * times
        sequence += times
    schema = "size long, from_rank long, to_rank long, per_sequence long, first_sequence long"
    return spark.createDataFrame(rows, schema), sequence


def stretch(begin: Column, end: Column, sequence: Column) -> Column:
    return F.struct(begin.cast("long").alias("a"), end.cast("long").alias("b"), sequence.cast("long").alias("c"))


def cut_stream(rests: DataFrame, total: int, first_sequence: int, length: int) -> DataFrame:
    """Cut what lies end to end (``at`` is the position of each row's first token)."""
    whole = total // length
    blocks, at, sequence = [], whole * length, first_sequence + whole
    for power in reversed(range(length.bit_length())):
        if (total - whole * length) >> power & 1:
            blocks.append((at, at + (1 << power), sequence))
            at, sequence = at + (1 << power), sequence + 1
    last = F.array(*[stretch(F.lit(a), F.lit(b), F.lit(c)) for a, b, c in blocks or [(0, 0, 0)]])
    i = F.col("i")
    own = F.array(stretch(i * length, (i + 1) * length, i + first_sequence))
    touched = F.sequence(F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("length") - 1) / length))
    rows = rests.select("*", F.explode(touched).alias("i"))
    rows = rows.select("*", F.explode(F.when(i < whole, own).otherwise(last)).alias("block"))
    begin = F.greatest("at", "block.a")
    rows = rows.withColumn("begin", begin).withColumn("n", F.least(F.col("at") + F.col("length"), "block.b") - begin).where("n > 0")
    return rows.select("doc", (F.col("start") + F.col("begin") - F.col("at")).alias("start"), F.col("n").alias("length"),
                       F.col("block.c").alias("sequence_id"), (F.col("begin") - F.col("block.a")).alias("offset"))


def plan_pieces(sizes: DataFrame, length: int, work: WorkTables) -> DataFrame:
    """Where each piece of each document goes. ``sizes`` has ``doc`` (unique) and ``n_tokens``."""
    long_docs = sizes.withColumn("whole", F.floor(F.col("n_tokens") / length)).where("whole > 0")
    alone = running_total(long_docs, "whole", "doc", "before").select("doc", F.posexplode(F.sequence(F.lit(0), F.col("whole") - 1)).alias("k", "i"), "before")
    alone = alone.select("doc", (F.col("i") * length).alias("start"), F.lit(length).cast("long").alias("length"), (F.col("before") + F.col("i")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    n_alone = sizes.agg(F.sum(F.floor(F.col("n_tokens") / length))).first()[0] or 0

    rests = sizes.withColumn("length", F.col("n_tokens") % length).where("length > 0").withColumn("start", F.col("n_tokens") - F.col("length"))
    rests = rests.withColumn("size", F.greatest(F.lit(1), F.floor((F.col("length") + UNIT // 2) / UNIT))).withColumn("one", F.lit(1))
    histogram = {row["size"]: row["count"] for row in rests.groupBy("size").count().collect()}  # at most length / UNIT rows
    places, n_filled = pattern_places(sizes.sparkSession, histogram, length)
    ranked = running_total(rests, "one", "doc", "rank", "size")
    # Patterns are at most as many as sizes, and so are the places of each size.
    placed = ranked.alias("r").join(F.broadcast(places).alias("p"), F.expr("r.size = p.size and rank >= from_rank and rank < to_rank"), "left")
    placed = placed.select("doc", "start", "length", "r.size", (F.col("first_sequence") + F.floor((F.col("rank") - F.col("from_rank")) / F.col("per_sequence"))).alias("sequence_id"))
    placed = work.save(placed, "placed")
    earlier = Window.partitionBy("sequence_id").orderBy("size", "doc").rowsBetween(Window.unboundedPreceding, -1)
    filled = placed.where("sequence_id is not null").withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
    filled = work.save(filled.withColumn("fits", F.greatest(F.lit(0), F.least("length", length - F.col("offset")))), "filled")
    inside = filled.where("fits > 0").select("doc", "start", F.col("fits").alias("length"), (F.col("sequence_id") + n_alone).alias("sequence_id"), "offset")

    over = filled.where("fits < length").select("doc", (F.col("start") + F.col("fits")).alias("start"), (F.col("length") - F.col("fits")).alias("length"))
    stream = work.save(running_total(placed.where("sequence_id is null").select("doc", "start", "length").union(over), "length", "doc", "at"), "stream")
    total = stream.agg(F.sum("length")).first()[0] or 0
    return alone.select(PIECE).union(inside.select(PIECE)).union(cut_stream(stream, total, n_alone + n_filled, length).select(PIECE))


def pack_documents(
    docs: DataFrame, vocabulary: str, end_id: int, length: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """All documents as pieces of sequences of at most ``length`` tokens (a power of two).

    ``vocabulary`` is the content of a tokenizer file; ``end_id`` follows each document, so a
    null or empty text is one token. Returns a row per piece: ``id``, ``start`` (its document's
    tokens before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and
    ``ids`` (little-endian unsigned 32-bit integers). Repeated rows are packed each for itself.
    """
    work = WorkTables(docs.sparkSession, "packing")
    tokens = encode_documents(keyed(docs, id_col, text_col), vocabulary, end_id)
    tokens = work.save(tokens.withColumn("doc", F.monotonically_increasing_id()), "tokens")
    pieces = plan_pieces(tokens.select("doc", "n_tokens"), length, work)
    pieces = pieces.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct(*PIECE[1:]))).alias("pieces"))
    schema = pa.schema([("id", pa.int64()), *((name, pa.int64()) for name in ("start", "length", "doc_tokens", "sequence_id", "offset")), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                rows = []
                for doc_id, n, ids, own in zip(*(column.to_pylist() for column in batch.slice(begin, 256).columns), strict=True):
                    ids = np.frombuffer(ids, f"<u{len(ids) // n}").astype("<u4")
                    for p in own:
                        part = ids[p["start"] : p["start"] + p["length"]].tobytes()
                        rows.append((doc_id, p["start"], p["length"], n, p["sequence_id"], p["offset"], part))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    joined = tokens.join(pieces, "doc").select("id", "n_tokens", "ids", "pieces")
    return joined.mapInArrow(cut, "id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
