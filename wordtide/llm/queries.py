"""The corpus operators applied to whole tables, each as ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.decontamination import contaminated_documents
from wordtide.llm.embedding_groups import similar_embeddings
from wordtide.llm.license_scan import scan_licenses
from wordtide.llm.merkle_manifest import folded, merkle_tree, row_digest, witness_digest
from wordtide.llm.minhash_forest import near_duplicates
from wordtide.llm.packing import pack_documents
from wordtide.llm.quality import fit_quality, score_quality
from wordtide.llm.sentence_spans import repeated_sentences
from wordtide.llm.suffix_spans import repeated_passages
from wordtide.llm.token_alignment import align_tokens
from wordtide.llm.token_shards import read_token_shards, write_token_shards
from wordtide.llm.tokens import read_vocabulary
from wordtide.llm.toxicity import fit_toxicity, score_toxicity
from wordtide.llm.url_filter import judge_urls
from wordtide.session import work_dir
from wordtide.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingle sets are at least 85 % alike; the smallest
    id of each group is kept."""
    groups = near_duplicates(read(spark, tables_dir, "documents"), words=3, percent=85)
    return groups.select(
        F.col("id").alias("doc_id"), F.col("set_size").alias("n_shingles"), "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def vocabulary(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as byte-level token ids to Arrow files, then read back where each
    document lies and a checksum of its ids."""
    folder = work_dir(spark, "token-shards")
    write_token_shards(read(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"), folder, end_id=2)
    found = read_token_shards(spark, folder)
    return found.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 word-level tokens, a row per piece."""
    pieces = pack_documents(read(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"), end_id=1)
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def id_fold(column: str, folds: int) -> Column:
    """A fixed fold of each id: the checksum of its digits, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string")) % folds


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; the model learns from two of three folds of the labels."""
    docs = read(spark, tables_dir, "documents")
    model = fit_toxicity(docs, read(spark, tables_dir, "labels").where(id_fold("doc_id", 3) != 1))
    held_out = F.coalesce(id_fold("id", 3) == 1, F.lit(False)).alias("held_out")
    return score_toxicity(docs, model).select(
        F.col("id").alias("doc_id"), held_out, "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; the model learns from four of five folds of the labels."""
    docs = read(spark, tables_dir, "documents")
    model = fit_quality(docs, read(spark, tables_dir, "labels").where(id_fold("doc_id", 5) != 0))
    held_out = F.coalesce(id_fold("id", 5) == 0, F.lit(False)).alias("held_out")
    return score_quality(docs, model).select(
        F.col("id").alias("doc_id"), held_out, "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of the same label with a cosine of at least 0.98."""
    groups = similar_embeddings(read(spark, tables_dir, "embeddings"))
    return groups.select(
        F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    judged = judge_urls(
        read(spark, tables_dir, "pages"), allow=["com/", "www.example.com/en/"], block=["example.com/en/", "net/es/", "net/fr/"]
    )
    return judged.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "score")


def repeated_sentence_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of sentences that an earlier document, or an earlier place, already has."""
    spans = repeated_sentences(read(spark, tables_dir, "documents"))
    return spans.select(F.col("id").alias("doc_id"), "start", "end", F.col("first_id").alias("first_doc_id"))


def repeated_passage_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of at least 50 words that an earlier document, or an earlier place, already has."""
    spans = repeated_passages(read(spark, tables_dir, "documents"))
    return spans.select(F.col("id").alias("doc_id"), "start", "end", F.col("first_id").alias("first_doc_id"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, literally or with other numbers, names or units."""
    leaks = contaminated_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return leaks.select(F.col("id").alias("doc_id"), "item_id", "n_windows", "literal")


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle proof of every document, tried on altered copies: every other one, by a checksum
    of its id, has lost its line breaks and must not verify unless it had none."""
    docs = read(spark, tables_dir, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    altered = F.when(id_fold("doc_id", 2) == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", row_digest(*fields, F.col("text")).alias("leaf"), row_digest(*fields, altered).alias("altered"))
    tree = merkle_tree(leaves, "source", "doc_id", "leaf")
    tree = tree.withColumn("folded_root", folded(F.col("row.altered"), F.col("witness")))
    return tree.select(
        "row.doc_id", "row.leaf", "subroot", "root", witness_digest(F.col("witness")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases of every document, and the licences whose wordings it holds for the most part."""
    found = scan_licenses(read(spark, tables_dir, "documents"))
    labels = F.array_sort(F.array_union("phrase_labels", "spans.label"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"), "score",
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How byte-level tokens and sentence pieces line up in every document."""
    docs = read(spark, tables_dir, "documents")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        found = align_tokens(docs, vocabulary("byte_bpe_50k.json"), file.read())
    return found.withColumnRenamed("id", "doc_id")
