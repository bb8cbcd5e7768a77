"""Landed submission JSON-lines files, read with the declared schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.messages import field_kind_ok, parse_value
from wordtide.schemas import SUBMISSION

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def scan_submissions(spark: SparkSession, path: str, streaming: bool = False) -> tuple[DataFrame, DataFrame]:
    """Typed submission rows and the raw records that do not fit the schema.

    The schema is always the declared one, never inferred. A record that is no JSON object, or has a
    field of the wrong JSON kind, such as a number for a title, goes to the rejects frame
    with its text. Missing fields are null, other fields and blank lines are ignored.
    """
    reader = spark.readStream if streaming else spark.read
    lines = reader.text(path).where(F.trim("value") != "").select("value", parse_value(F.col("value")).alias("_v"))
    fields, fit = [], [F.col("_v").isNotNull(), F.col("value").rlike(r"^\s*\{")]
    for f in SUBMISSION:
        kind = f.dataType.simpleString()
        if kind == "timestamp":
            text = F.try_variant_get("_v", f"$[0].{f.name}", "string")
            value = F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT))
            fit += [field_kind_ok(F.col("_v"), f.name, "string"), text.isNull() | value.isNotNull()]
        else:
            value = F.try_variant_get("_v", f"$[0].{f.name}", kind)
            fit.append(field_kind_ok(F.col("_v"), f.name, kind))
        fields.append(value.alias(f.name))
    fits = F.coalesce(reduce(lambda a, b: a & b, fit), F.lit(False))
    # Filters are not moved below a generator, where each of their conditions would parse the line again.
    checked = lines.select("value", "_v", F.explode(F.array(fits)).alias("_fits"))
    return checked.where("_fits").select(fields), checked.where(~F.col("_fits")).select(F.col("value").alias("record"))


def land_submissions(spark: SparkSession, path: str, rows_dir: str, rejects_dir: str) -> None:
    """Append the typed rows of landed files to ``rows_dir`` and the records that don't fit to ``rejects_dir``."""
    rows, rejects = scan_submissions(spark, path)
    rows.write.mode("append").parquet(rows_dir)
    rejects.write.mode("append").text(rejects_dir)
