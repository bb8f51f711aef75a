"""From raw documents to token files for training.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is written as Parquet and
read again as the next stage's documents:

1. toxicity: documents predicted toxic go;
2. near duplicates: one document of each class stays;
3. benchmark leaks: documents that hold a benchmark item go;
4. source mix: documents are taken, left out or repeated by their source's target;
5. token files: all texts are encoded and packed; the result lists each document's place.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from spokewise.llm.decontamination import without_benchmark_items
from spokewise.llm.mixing import mixed_documents
from spokewise.llm.near_duplicates import without_near_duplicates
from spokewise.session import stored
from spokewise.llm.token_files import tokenized_documents
from spokewise.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents not predicted toxic.  Empty texts and rows without a doc_id stay; without labels all do."""
    return without_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The row with the smallest doc_id of each class, once.  Texts without words all stay."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any benchmark item.  Rows without a doc_id stay; missing items are ignored."""
    return without_benchmark_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Whole documents, each as often as the mix takes it.  Texts without words are never taken."""
    return mixed_documents(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place and checksum of every document in the token files.  Repeated documents are written each."""
    return tokenized_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the last one's result."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
