"""One function per job over a folder of tables; each returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from spokewise.llm import (
    decontamination, mixing, near_copies, near_duplicates, quality, secrets, token_counts, token_files, toxicity, vector_codes)

CONTEXT_TOKENS = 4096           # documents beyond this need splitting before training


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the 32k piece vocabulary in $TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.with_token_counts(_table(spark, tables_dir, "documents"), model, CONTEXT_TOKENS)


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.judge(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the weighted mix takes from every document."""
    return mixing.words_taken(_table(spark, tables_dir, "documents"))


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of near-duplicate links of every document."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return toxicity.score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def pack_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token files written for training."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_files.tokenized_documents(_table(spark, tables_dir, "documents"), tokenizer)


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents, with their edit distance."""
    return decontamination.find_benchmark_items(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def scan_for_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the text of every document."""
    return secrets.find_secrets(_table(spark, tables_dir, "documents"))


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte code of every embedding, with its error."""
    return vector_codes.code_report(_table(spark, tables_dir, "embeddings"))


def link_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of near copies of every document, and whether the document stands for it."""
    return near_copies.link_copies(_table(spark, tables_dir, "documents"))
