"""From raw documents to training tokens.

Each stage takes the documents that the stage before it kept. All but the last return documents with their
columns as they came; the last writes token files and returns where each document lies in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.llm import decontamination, mixing, quality, simhash, tokens
from feira.session import run_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the passages they share with benchmark items."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """A mix of the sources at their target weights; documents may repeat or come in part."""
    return mixing.mixed_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of the mix in Parquet files; returns each document's place and checksum."""
    # Smaller parts than usual: workers still hold memory from the stages before.
    return tokens.tokenized(docs, part_bytes=8 << 20)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table of documents, writing what each returns before the next one reads it."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
