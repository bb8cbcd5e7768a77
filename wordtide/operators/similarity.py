"""Set-similarity joins without all-pairs candidate generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def jaccard_pairs_prefix(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of keys whose item sets have Jaccard similarity >= ``threshold``.

    ``sets`` holds ``(key, item)`` rows. Exact, by prefix filtering: items are
    ordered globally from rarest to most common; if J(x, y) >= t, the
    prefixes of length |x| - ceil(t|x|) + 1 of x and y share an item. Only
    prefix items are joined, so common items (which sit at the end of every
    set) generate no candidate pairs; candidates are then verified exactly.
    """
    freq = sets.groupBy("item").agg(F.count("*").alias("_df"))
    ranked = sets.join(freq, "item")
    size = Window.partitionBy("key")
    order = Window.partitionBy("key").orderBy("_df", "item")
    ranked = (
        ranked.withColumn("_n", F.count("*").over(size))
        .withColumn("_pos", F.row_number().over(order))
        .withColumn("_plen", F.col("_n") - F.ceil(F.col("_n") * F.lit(threshold)) + 1)
    )
    prefix = ranked.where(F.col("_pos") <= F.col("_plen")).select("key", "item")
    a = prefix.select(F.col("key").alias("key_a"), "item")
    b = prefix.select(F.col("key").alias("key_b"), "item")
    cand = a.join(b, "item").where(F.col("key_a") < F.col("key_b")).select("key_a", "key_b").distinct()
    full = sets.groupBy("key").agg(F.collect_set("item").alias("s"))
    pairs = cand.join(full.select(F.col("key").alias("key_a"), F.col("s").alias("sa")), "key_a").join(
        full.select(F.col("key").alias("key_b"), F.col("s").alias("sb")), "key_b"
    )
    shared = F.size(F.array_intersect("sa", "sb"))
    union = F.size("sa") + F.size("sb") - shared
    return (
        pairs.select("key_a", "key_b", shared.alias("shared"), (shared / union).alias("jaccard"))
        .where((F.col("shared") > 0) & (F.col("jaccard") >= threshold))
    )


def shingle_rows(df: DataFrame, key: str, words: str, k: int = 3) -> DataFrame:
    """Distinct ``(key, item)`` rows: the runs of ``k`` consecutive words of each array.

    Keys are unique, so repeats are dropped within each array and no task keeps
    the runs of all its rows. The array is zipped with itself moved by one word
    at a time, which takes the same work per word however long it is.
    """
    n = F.size(words) - (k - 1)
    moved = df.where(n >= 1).select(key, F.arrays_zip(*[F.slice(words, F.lit(j + 1), n).alias(f"w{j}") for j in range(k)]).alias("_z"))
    runs = F.transform("_z", lambda z: F.concat_ws(" ", *[z[f"w{j}"] for j in range(k)]))
    return moved.select(F.col(key).alias("key"), F.explode(F.array_distinct(runs)).alias("item"))


def minhash_candidates(items: DataFrame, bands: int = 12, rows: int = 4) -> DataFrame:
    """Candidate pairs ``(key_a < key_b)`` by MinHash locality-sensitive hashing.

    ``items`` holds ``(key, item)`` rows. Each key gets ``bands * rows`` min-
    hashes (one partially aggregated group-by); keys agreeing on all ``rows``
    hashes of some band become candidates. A pair with Jaccard similarity J
    is found with probability 1 - (1 - J^rows)^bands.
    """
    h = F.xxhash64("item")
    mins = [F.min(F.xxhash64(h, F.lit(i))).alias(f"_m{i}") for i in range(bands * rows)]
    sig = items.groupBy("key").agg(*mins)
    band_keys = [
        F.struct(F.lit(b).alias("band"), F.xxhash64(*[F.col(f"_m{b * rows + r}") for r in range(rows)]).alias("bucket"))
        for b in range(bands)
    ]
    banded = sig.select("key", F.explode(F.array(*band_keys)).alias("_b")).select("key", "_b.band", "_b.bucket")
    a = banded.select(F.col("key").alias("key_a"), "band", "bucket")
    b = banded.select(F.col("key").alias("key_b"), "band", "bucket")
    return a.join(b, ["band", "bucket"]).where(F.col("key_a") < F.col("key_b")).select("key_a", "key_b").distinct()


def exact_jaccard(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Exact Jaccard similarity of candidate pairs; ``sets`` holds ``(key, s array)``."""
    j = pairs.join(sets.select(F.col("key").alias("key_a"), F.col("s").alias("sa")), "key_a").join(
        sets.select(F.col("key").alias("key_b"), F.col("s").alias("sb")), "key_b"
    )
    shared = F.size(F.array_intersect("sa", "sb"))
    return j.select("key_a", "key_b", (shared / (F.size("sa") + F.size("sb") - shared)).alias("jaccard"))
