"""Corpus queries over the tables of one folder: each reads whole tables and returns one digest row
for each document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmguard.llm import (
    centroids,
    collocations,
    decontamination,
    html_text,
    language_id,
    line_templates,
    merkle,
    near_duplicates,
    piece_scan,
    quality_rules,
    repeated_spans,
    sharding,
    token_files,
)
from atmguard.session import run_folder

SHARDS = 8
END_OF_TEXT = 1


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt into eight shards of near equal bytes. Equal texts have one key, so
    copies stay together unless there are too many for that."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("text_key"),
    )
    sharded = sharding.shard_by_size(rows, "text_key", "doc_id", "size", SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents written to token files and read back, with the checksum of each one's ids."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        tokenizer = file.read()
    path = run_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer, END_OF_TEXT)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The SentencePiece ids of all documents, and the texts decoded from them."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    encoded = piece_scan.encode_documents(_table(spark, tables_dir, "documents"), model)
    return piece_scan.decode_documents(encoded, model)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that an earlier one has."""
    left = repeated_spans.remove_repeats(_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", html_text.extract_main_text(F.col("html")).alias("text"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all documents: three-word shingles, 85 percent alike."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), words=3, percent=85)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items and how much of each they hold."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that recur across them."""
    return line_templates.drop_recurring_lines(_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle fingerprints of all documents and of their edited versions."""
    return merkle.fingerprints_after_edit(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    return language_id.predict_documents(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality counts of all documents and whether they are kept, with cutoffs learned from the labels."""
    judged = quality_rules.judge_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return judged.select("doc_id", *quality_rules.COUNTS, "base_failed", "kept")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language in all documents."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings in forty clusters, after five rounds."""
    return centroids.cluster_vectors(_table(spark, tables_dir, "embeddings"))
