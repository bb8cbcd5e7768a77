"""Token ids of a corpus as Arrow files of equal-length sequences.

A shard holds the ids of consecutive documents without gaps, cut into sequences of one
length: ``ids`` (fixed-size lists of 16- or 32-bit ids) and ``mask`` (fixed-size lists of
bytes, 1 for an id and 0 for the padding after the shard's last one). A shard has two different
masks at most, so the column is dictionary-encoded. All record batches but the
last have the same number of sequences, so sequence i is found by division;
``SequenceFile`` gives it from a memory-mapped file without copying. A second file beside each shard lists its
documents: ``id``, ``start`` within the shard and ``n_tokens``. The folder ``manifest``
names the files of all shards in order; files that a lost task left are not in it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.llm.tables import keyed
from wordtide.llm.tokens import Tokens, text_encoder
from wordtide.llm.words import small_batches

BATCH_SEQUENCES = 256
MANIFEST = "shard int, file string, n_documents long, n_tokens long"


class ShardWriter:
    """Writes one shard as its documents come, holding one record batch at most."""

    def __init__(self, folder: str, file: str, dtype: np.dtype, length: int):
        self.system, root = fs.FileSystem.from_uri(folder)
        self.system.create_dir(root, recursive=True)
        self.length, self.dtype = length, dtype
        self.schema = pa.schema(
            [("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.dictionary(pa.int8(), pa.list_(pa.uint8(), length)))]
        )
        self.index_schema = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
        self.streams = [self.system.open_output_stream(f"{root}/{file}{end}") for end in (".arrow", ".documents.arrow")]
        self.sequences = pa.ipc.new_file(self.streams[0], self.schema, options=pa.ipc.IpcWriteOptions(emit_dictionary_deltas=True))
        self.index = pa.ipc.new_file(self.streams[1], self.index_schema)
        self.waiting, self.n_waiting, self.n_tokens, self.n_documents = [], 0, 0, 0

    def add(self, ids: pa.Array, tokens: Tokens) -> None:
        starts, sizes = self.n_tokens + tokens.cuts[:-1], np.diff(tokens.cuts)
        self.index.write_batch(pa.record_batch([ids, starts, sizes], schema=self.index_schema))
        self.waiting.append(tokens.ids)
        self.n_documents += len(ids)
        self.n_tokens += len(tokens.ids)
        self.n_waiting += len(tokens.ids)
        if self.n_waiting >= self.length * BATCH_SEQUENCES:
            self.flush(self.length * BATCH_SEQUENCES)

    def flush(self, batch: int) -> None:
        tokens = np.concatenate(self.waiting)
        whole = len(tokens) // batch * batch
        for start in range(0, whole, batch):
            self.write(tokens[start : start + batch], batch)
        self.waiting, self.n_waiting = [tokens[whole:].copy()], len(tokens) - whole

    def write(self, tokens: np.ndarray, n_used: int) -> None:
        full = n_used // self.length
        masks = np.ones(self.length * (1 if n_used == len(tokens) else 2), np.uint8)
        masks[self.length + n_used % self.length :] = 0
        ids, masks = (pa.FixedSizeListArray.from_arrays(pa.array(values), self.length) for values in (tokens, masks))
        which = pa.array((np.arange(len(ids)) >= full).astype(np.int8))
        self.sequences.write_batch(pa.record_batch([ids, pa.DictionaryArray.from_arrays(which, masks)], schema=self.schema))

    def close(self) -> None:
        if self.n_waiting:
            tokens = np.concatenate(self.waiting)
            self.write(np.pad(tokens, (0, -len(tokens) % self.length)), len(tokens))
        for part in (self.sequences, self.index, *self.streams):
            part.close()


def write_token_shards(
    docs: DataFrame, vocabulary: str, folder: str, end_id: int, length: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode all texts and write them to ``folder`` (a URI that every executor reaches) in
    ascending order of id, null first.

    ``vocabulary`` is the content of a tokenizer file. ``end_id`` follows every document; a
    null or empty text has it alone. Rows with the same id stand in the order of a hash of their
    texts. An empty table gives a manifest without rows.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = text_encoder(vocabulary), None
        shard = TaskContext.get().partitionId()
        file = f"shard-{shard:06d}-{uuid.uuid4().hex}"
        for batch in small_batches(batches, "text"):
            writer = writer or ShardWriter(folder, file, encoder.dtype, length)
            writer.add(batch.column("id"), encoder.column(batch.column("text")).ended_by(end_id))
        if writer:
            writer.close()
            rows = [{"shard": shard, "file": file, "n_documents": writer.n_documents, "n_tokens": writer.n_tokens}]
            yield pa.RecordBatch.from_pylist(
                rows, pa.schema([("shard", pa.int32()), ("file", pa.string()), ("n_documents", pa.int64()), ("n_tokens", pa.int64())])
            )

    ordered = keyed(docs, id_col, text_col).repartitionByRange("id", "text_key").sortWithinPartitions("id", "text_key")
    ordered.select("id", "text").mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")


class SequenceFile:
    """The sequences of one shard by number, read from a local or mounted file as they are needed."""

    def __init__(self, path: str):
        self.file = pa.ipc.open_file(pa.memory_map(path))
        self.per_batch = self.file.get_batch(0).num_rows if self.file.num_record_batches else 0

    def __len__(self) -> int:
        last = self.file.num_record_batches - 1
        return last * self.per_batch + self.file.get_batch(last).num_rows if last >= 0 else 0

    def __getitem__(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Views of the ids and the mask (true for ids, false for padding) of sequence ``i``."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        batch = self.file.get_batch(i // self.per_batch)
        ids, masks = batch.columns
        mask = masks.dictionary[masks.indices[i % self.per_batch].as_py()]
        return ids[i % self.per_batch].values.to_numpy(), mask.values.to_numpy().view(bool)


def documents_of_shard(system: fs.FileSystem, path: str) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Each document of a shard: id, start and ids, read batch by batch."""
    with system.open_input_file(f"{path}.arrow") as data, system.open_input_file(f"{path}.documents.arrow") as index:
        sequences, documents = pa.ipc.open_file(data), pa.ipc.open_file(index)
        held, held_from, following = np.zeros(0), 0, 0
        for part in range(documents.num_record_batches):
            batch = documents.get_batch(part)
            for doc_id, start, size in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                parts = [held[start - held_from :]]
                n = len(parts[0])
                while n < size:
                    held_from += len(held)
                    held = sequences.get_batch(following).column("ids").flatten().to_numpy()
                    following += 1
                    parts.append(held)
                    n += len(held)
                yield doc_id, start, np.concatenate(parts)[:size] if len(parts) > 1 else parts[0][:size]


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder of shards: ``id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            for shard in batch.to_pylist():
                rows, size = [], 0
                for doc_id, start, ids in documents_of_shard(system, f"{root}/{shard['file']}"):
                    rows.append((doc_id, shard["before"] + start, len(ids), ids.astype("<u4").tobytes()))
                    size += 4 * len(ids)
                    if size >= 4 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    shards = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    shards = shards.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    n_shards = max(1, shards.count())
    return shards.repartitionByRange(n_shards, "shard").mapInArrow(read, "id long, start long, n_tokens long, ids binary")
