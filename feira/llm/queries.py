"""Queries over a folder of tables: each applies one operator to its whole table and returns a row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.llm import collocations, decontamination, exact_copies, mixing, neighbours, private_data, quality, simhash, tokens, warc


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and which items those are."""
    found = decontamination.leaked_passages(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        decontamination.items_digest(F.col("items")).alias("items_sha256"), (F.size("items") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest doc_id that it is linked to by near copies."""
    groups = simhash.near_duplicates(_table(spark, tables, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token ids of all documents and return where each document lies in them, with a checksum."""
    return tokens.tokenized(_table(spark, tables, "documents"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of all sources at their target weights takes from each document."""
    return mixing.mix_report(_table(spark, tables, "documents"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Probability that each document is of good quality, and whether it passes the threshold."""
    scored = quality.quality_scores(_table(spark, tables, "documents"), _table(spark, tables, "labels"))
    return scored.select("doc_id", quality.is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to web archives and return what the archives hold of each."""
    return warc.archived(_table(spark, tables, "pages")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors, by cosine, of every vector whose id is divisible by 50."""
    return neighbours.nearest(_table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)


def _count_of(kind: str) -> F.Column:
    return F.size(F.filter("certain", lambda span: span["kind"] == kind)).cast("long")


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in each document: counts and a digest of the certain spans, and all accepted spans."""
    found = private_data.private_spans(_table(spark, tables, "documents"))
    counts = [_count_of(kind).alias(f"n_{kind}") for kind in private_data.KINDS]
    digest = F.sha2(private_data.listed(F.col("certain")).cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), private_data.listed(F.col("spans")).alias("spans"))


def exact_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold exactly the same text, and the one of each group that stays: that with the largest doc_id."""
    return exact_copies.exact_copies(_table(spark, tables, "documents"), keep="largest")


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases of each language whose words go together most."""
    return collocations.collocations(_table(spark, tables, "documents"))
