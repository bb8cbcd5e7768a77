"""Near-duplicate embeddings: random-hyperplane sign hashing, exact cosine, components.

Each table hashes a vector to the signs of its products with random hyperplanes. Vectors of
one label that share a code are compared exactly. Equal vectors count as one with a weight,
and a crowded code is compared in pairs of blocks, so no task gets more than two blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.components import connected_components
from wordtide.llm.tables import WorkTables, join_groups

# Two vectors at cosine 0.98 differ in all codes once in a million cases.
TABLES, BITS = 32, 16
BLOCK = 512


def hash_vectors(vectors: DataFrame) -> DataFrame:
    """``key`` (digest of label and vector), ``vector`` (bytes of doubles) and ``codes`` of each
    row; null where the vector or label can't be compared."""

    def sign_codes(x: np.ndarray) -> np.ndarray:
        planes = np.random.default_rng(x.shape[1]).standard_normal((x.shape[1], TABLES * BITS))
        bits = (x @ planes > 0).reshape(len(x), TABLES, BITS)
        return bits @ (1 << np.arange(BITS))

    def hash_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 2048):
                part = batch.slice(begin, 2048)
                keys, data, codes = ([None] * part.num_rows for _ in range(3))
                by_size: dict[int, list[int]] = {}
                labels = part.column("label").to_pylist()
                values = []
                for i, vector in enumerate(part.column("vector").to_pylist()):
                    usable = bool(vector) and None not in vector and labels[i] is not None
                    vector = np.array(vector if usable else [], float)
                    values.append(vector)
                    if usable and np.isfinite(vector).all() and vector.any():
                        by_size.setdefault(len(vector), []).append(i)
                for rows in by_size.values():
                    x = np.stack([values[i] for i in rows])
                    x = x / np.abs(x).max(axis=1, keepdims=True)  # very large or small values stay in range
                    for i, code in zip(rows, sign_codes(x).astype("<u2"), strict=True):
                        data[i], codes[i] = values[i].tobytes(), code.tobytes()
                        keys[i] = hashlib.md5(f"{labels[i]}:".encode() + data[i]).digest()
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("label"), *(pa.array(x, pa.binary()) for x in (keys, data, codes))],
                    ["id", "label", "key", "vector", "codes"],
                )

    return vectors.mapInArrow(hash_batch, "id long, label string, key binary, vector binary, codes binary")


def local_roots(linked: np.ndarray) -> np.ndarray:
    """The first member of each row's component, for a symmetric matrix of links."""
    roots = np.arange(len(linked))
    while True:
        lower = np.minimum(roots, np.where(linked, roots[None, :], len(roots)).min(axis=1))
        lower = lower[lower]
        if (lower == roots).all():
            return roots
        roots = lower


def compare_blocks(groups: DataFrame, threshold: float) -> DataFrame:
    """For each vector of a group that has a link in it: ``key``, ``root`` (a vector of its
    component there) and ``n``, the weight of its links that no earlier table has."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in range(batch.num_rows):
                table, across, members = (column[row].as_py() for column in batch.columns)
                keys = [m["key"] for m in members]
                x = np.stack([np.frombuffer(m["vector"]) for m in members])
                x = x / np.abs(x).max(axis=1, keepdims=True)
                x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
                linked = x @ x.T >= threshold
                np.fill_diagonal(linked, False)
                if across:
                    block = np.array([m["block"] for m in members])
                    linked &= block[:, None] != block[None, :]
                a, b = np.nonzero(linked)
                if not len(a):
                    continue
                codes = np.stack([np.frombuffer(m["codes"], "<u2") for m in members])[:, :table]
                new = np.concatenate([~(codes[i] == codes[j]).any(axis=1) for i, j in zip(np.array_split(a, len(a) // 65536 + 1), np.array_split(b, len(a) // 65536 + 1), strict=True)])
                weights = np.array([m["weight"] for m in members], float)
                n = np.bincount(a[new], weights[b[new]], len(keys))
                roots = local_roots(linked)
                found += [(keys[i], keys[roots[i]], int(n[i])) for i in np.unique(a)]
            columns = list(zip(*found)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.int64())], ["key", "root", "n"]
            )

    return groups.mapInArrow(compare, "key binary, root binary, n long")


def similar_embeddings(
    vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``threshold`` (0.98 or more).

    Returns a row per input row: ``id``, ``n_links`` (other rows linked directly) and
    ``component_id``, the smallest id reachable by links, its own included. Vectors that are
    null, zero, or hold null or non-finite components, and those without a label, are linked
    with nothing; so are vectors of different lengths. An empty table gives an empty result.
    """
    if threshold < 0.98:
        raise ValueError("the hash tables are sized for a cosine of 0.98 or more")
    work = WorkTables(vectors.sparkSession, "embeddings")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("vector"))
    rows = work.save(hash_vectors(rows), "rows")
    classes = rows.where("key is not null").groupBy("key").agg(
        F.count("*").alias("weight"), F.min("id").alias("first_id"), F.min("label").alias("label"), F.min("vector").alias("vector"), F.min("codes").alias("codes")
    )
    classes = work.save(classes, "classes")

    table = F.explode(F.sequence(F.lit(0), F.lit(TABLES - 1)))
    places = classes.select("key", "label", "codes", F.length("vector").alias("size"), table.alias("table"))
    places = places.withColumn("code", F.substring("codes", F.col("table") * 2 + 1, F.lit(2)))
    bucket = ["label", "size", "table", "code"]
    crowds = places.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1")
    places = places.join(crowds, bucket).withColumn("blocks", F.ceil(F.col("n") / BLOCK))
    places = places.withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    places = places.select(*bucket, "key", "block", other.alias("other"))
    places = places.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    members = places.join(classes.select("key", "weight", "vector", "codes"), "key")
    groups = members.groupBy(*bucket, "low", "high").agg(F.collect_list(F.struct("key", "block", "weight", "vector", "codes")).alias("members"))
    links = work.save(compare_blocks(groups.select("table", (F.col("low") != F.col("high")).alias("across"), "members"), threshold), "links")

    counts = links.groupBy("key").agg(F.sum("n").alias("linked"))
    roots = connected_components(links.select(F.col("key").alias("a"), F.col("root").alias("b")), work)
    classes = classes.select("key", "weight", "first_id").join(counts, "key", "left").join(roots, F.col("key") == F.col("node"), "left")
    classes = classes.withColumn("root", F.coalesce("root", "key"))
    smallest = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = join_groups(classes, smallest, "root", "key").select("key", (F.col("weight") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), "component_id")
    return rows.select("id", "key").join(classes, "key", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    )
