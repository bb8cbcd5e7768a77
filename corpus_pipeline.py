"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the one before
kept; ``sf_dir`` holds the tables ``labels`` and ``benchmark``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.decontamination import contaminated_documents
from wordtide.llm.minhash_forest import drop_near_duplicates
from wordtide.llm.packing import pack_documents
from wordtide.llm.quality import fit_quality, keep_good
from wordtide.llm.queries import id_fold, read, vocabulary
from wordtide.llm.spans import remove_spans
from wordtide.llm.suffix_spans import repeated_passages
from wordtide.llm.tables import WorkTables, packed, same_row


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = read(spark, sf_dir, "labels").where(id_fold("doc_id", 5) != 0)
    return keep_good(docs, fit_quality(docs, labels), threshold=0.3)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has out of the texts."""
    cut = remove_spans(docs, repeated_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = contaminated_documents(docs, read(spark, sf_dir, "benchmark"))
    rows = packed(docs, "doc_id", "text")
    return rows.join(leaks, same_row(rows, leaks), "left_anti").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the documents into sequences of 2048 tokens, a row per piece with its ids."""
    return pack_documents(docs, vocabulary("word_bpe_49k.json"), end_id=1).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", filter_quality),
    ("near duplicates", drop_copies),
    ("repeated passages", cut_repeats),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written and read again."""
    docs, work = read(spark, sf_dir, "documents"), WorkTables(spark, "corpus")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
