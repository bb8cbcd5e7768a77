"""Weighted PageRank on an edge list, as iterated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.session import checkpoint_root


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
    max_iter: int = 1000,
    check_every: int = 10,
) -> DataFrame:
    """Scores of the nodes of a weighted graph given as ``(src, dst, weight)``.

    Each node passes its score to its out-neighbours in proportion to edge
    weight; the teleport is uniform. Every node is assumed to have an
    out-edge and an in-edge (true for undirected graphs listed in both
    directions). Scores
    start uniform and are iterated until no score moves by more than
    ``tol``; every ``check_every`` steps the scores are checkpointed to the
    shared checkpoint folder, which bounds the plan depth, and compared.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    out = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    trans = (
        edges.join(out, "src")
        .select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
        .repartition("src")
        .checkpoint()
    )
    nodes = out.select(F.col("src").alias("node"))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, score double")
    base = (1.0 - damping) / n
    ranks = nodes.select("node", F.lit(1.0 / n).alias("score")).checkpoint()
    done = 0
    while done < max_iter:
        prev = ranks
        for _ in range(min(check_every, max_iter - done)):
            # Every node has an in-edge (edges are listed both ways), so the summed
            # contributions already cover every node.
            ranks = (
                trans.join(ranks.withColumnRenamed("node", "src"), "src")
                .groupBy(F.col("dst").alias("node"))
                .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("score") * F.col("p"))).alias("score"))
            )
            done += 1
        ranks = ranks.checkpoint()
        delta = (
            ranks.join(prev.withColumnRenamed("score", "_old"), "node")
            .agg(F.max(F.abs(F.col("score") - F.col("_old"))).alias("d"))
            .first()["d"]
        )
        if delta is not None and delta <= tol:
            return ranks
    raise RuntimeError(f"scores still move by {delta} after {max_iter} iterations; raise max_iter or tol")
