"""From raw documents to token ids: a training corpus in five stages.

Every stage takes a session, the documents that the stage before kept, and the folder of the tables, and
works on all of those documents. All but the last return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmguard.llm import decontamination, language_id, line_templates, near_duplicates, piece_scan
from atmguard.session import run_folder


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told. The languages are learned from the documents with a label."""
    samples = language_id.learn_languages(docs.select("doc_id", "text", "lang"))
    return docs.filter(~language_id.predict_language(F.col("text"), samples)["rejected"])


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that recur across them; ``n_chars`` follows the text."""
    left = line_templates.drop_recurring_lines(docs)
    n_chars = F.when(F.col("n_lines_dropped") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", n_chars).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates."""
    kept = near_duplicates.near_duplicates(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def as_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, the SentencePiece ``ids`` of each document, and the ``text`` they decode to."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return piece_scan.decode_documents(piece_scan.encode_documents(docs, model), model)


STAGES = [
    ("language identification", known_language),
    ("line deduplication", without_boilerplate),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("SentencePiece encoding", as_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table. What a stage returns is written to the shared folder
    and read back, so a lost executor costs no more than the stage at hand."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
