"""Session-level helpers: shared work folders and intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage intermediate tables write under it,
    never under a machine-local temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared folder for work tables"
            )
        # Single-machine sessions only: a private folder of this process.
        root = tempfile.mkdtemp(prefix="wordtide-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialized(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it from the checkpoint folder from then on.

    Unlike a cached frame it is never mistaken for the same query over changed
    input, and it survives the loss of an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def grouped_listing(spark: SparkSession) -> Iterator[None]:
    """List many folders or files in a few tasks per core for reads that begin inside.

    Spark otherwise starts one task per path, up to 10,000, whose overhead and results
    outweigh the listing itself.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, before)
