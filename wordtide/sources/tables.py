"""Parquet table access by name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Read a table, selecting ``columns`` right away so the scan prunes the rest."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def read_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fetched submissions read with the declared schema (never an inferred one)."""
    from wordtide.schemas import SUBMISSION

    return spark.read.schema(SUBMISSION).parquet(table_path(tables_dir, "submissions"))


def stream_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fetched submissions as a stream of the table's files."""
    from wordtide.schemas import SUBMISSION

    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, "submissions"))
    reader = spark.readStream.schema(SUBMISSION)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return reader.parquet(str(path))
    # A stream reads folders only.
    return reader.option("pathGlobFilter", path.getName()).parquet(tables_dir)
