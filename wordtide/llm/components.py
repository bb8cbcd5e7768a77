"""Connected components of a distributed link table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.tables import WorkTables, join_groups


def smallest_reachable(u: np.ndarray, v: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that the links from ``u`` to ``v`` lead to."""
    root = np.arange(n)
    while True:
        a, b = root[u], root[v]
        if np.array_equal(a, b):
            return root
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]


def shorten_paths(edges: DataFrame) -> DataFrame:
    """The same components from links that go straight to the smallest node reachable within a batch of rows."""

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = pa.concat_arrays([batch.column("u"), batch.column("v")]).dictionary_encode()
            order = pc.sort_indices(ends.dictionary).to_numpy()
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            u, v = place[ends.indices.to_numpy()].reshape(2, -1)
            root = smallest_reachable(u, v, len(order))
            node = np.flatnonzero(root != np.arange(len(order)))
            yield pa.RecordBatch.from_arrays([ends.dictionary.take(pa.array(order[at])) for at in (node, root[node])], ["u", "v"])

    return edges.mapInArrow(shorten, edges.select("u", "v").schema)


def connected_components(links: DataFrame, work: WorkTables, name: str = "components") -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has the columns ``a`` and ``b`` of any type that can be ordered; direction,
    repeats and loops don't matter. Returns ``node`` and ``root``, one row per node that
    has a link to another one. A column ``near`` of whole numbers may say which links are likely to hang
    together: long chains of links with the same number are shortened at once, which saves rounds.

    Each round points the larger neighbours of every node at its smallest one, then the
    smaller ones (alternating large-star and small-star), which never adds links and ends
    after a logarithmic number of rounds on real graphs. The smallest neighbour comes from
    an aggregation with a map-side part and returns by a join on the node and a salt, so the
    links of a node that has very many are dealt over several tasks.
    """
    near = [name for name in links.columns if name == "near"]
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"), *near).where("u != v")
    edges = shorten_paths(edges.repartition("near")) if near else edges
    edges = work.save(edges.distinct(), f"{name}-0")

    def state(edges: DataFrame) -> tuple:
        return edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    now, step = state(edges), 0
    while True:
        # A node without smaller neighbours is itself the target of its larger ones.
        low = edges.groupBy(F.col("u").alias("v")).agg(F.min("v").alias("m"))
        large = join_groups(edges, low, "v", "u", "left").select("u", F.coalesce("m", "v").alias("v"))
        large = work.save(large.distinct(), f"{name}-large-{step}")
        # Done when no link leads on to another one, and no node has two.
        if state(large) == now and large.agg(F.count_distinct("u")).first()[0] == now[0]:
            break
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = join_groups(large, low, "u", "v").select(F.explode(F.array("v", "u")).alias("u"), F.col("m").alias("v"))
        step += 1
        edges = work.save(small.where("u != v").distinct(), f"{name}-{step}")
        work.drop(f"{name}-large-{step - 1}")
        work.drop(f"{name}-{step - 1}")
        now = state(edges)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )
