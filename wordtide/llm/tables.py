"""Work tables of multi-step corpus jobs and keys for rows that have none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.session import work_dir


class WorkTables:
    """Parquet tables of one run, in the shared checkpoint folder.

    Writing a table cuts the lineage: a lost executor costs the tasks it ran, not the
    steps before. ``drop`` removes a table that this object wrote and no longer needs;
    tables behind a returned DataFrame stay.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = work_dir(spark, job)
        self.written: dict[str, DataFrame] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self.written[name] = self.spark.read.schema(df.schema).parquet(path)
        return self.written[name]

    def drop(self, name: str) -> None:
        if self.written.pop(name, None) is not None:
            jvm = self.spark._jvm
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def keyed(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The id and text of each row as ``id`` and ``text`` with ``text_key``, a hash of the
    text. Ids may repeat: (``id``, ``text_key``) tells rows of different texts apart."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return df.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def packed(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each row as one struct ``row`` beside its ``id`` and ``text_key``, so that no column
    of the input can clash with those of an operator."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return df.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("text_key"))


def same_row(a: DataFrame, b: DataFrame) -> Column:
    return a["id"].eqNullSafe(b["id"]) & (a["text_key"] == b["text_key"])


def join_groups(rows: DataFrame, groups: DataFrame, key: str, spread_by: str, how: str = "inner", salts: int = 8) -> DataFrame:
    """Join the one row of each group to its ``rows``. A group may hold a large part of all
    rows: they are dealt by a hash of ``spread_by``, and each group's row is there for every part."""
    rows = rows.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(salts)))
    groups = groups.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return rows.join(groups, [key, "salt"], how).drop("salt")


def running_total(df: DataFrame, value: str, key: str, name: str, *groups: str, buckets: int = 256) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows of the same ``groups``.

    The order is that of a hash of the unique ``key``, then of ``key``. Rows are summed in
    ``buckets`` parts that are then laid end to end, so neither the whole table nor a large
    group is ordered in one task.
    """
    df = df.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    sums = df.groupBy(*groups, "bucket").agg(F.sum(value).alias("bucket_sum"))
    earlier = Window.partitionBy(*groups).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*groups, "bucket", F.coalesce(F.sum("bucket_sum").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy(*groups, "bucket").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    df = df.join(F.broadcast(sums) if not groups else sums, [*groups, "bucket"])
    return df.withColumn(name, F.col("base") + F.col("inside")).drop("bucket", "base", "inside")
