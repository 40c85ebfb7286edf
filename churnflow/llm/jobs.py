"""The corpus operators applied to the tables of a folder, with production settings.

Each job takes (spark, tables_dir) and returns its full result for the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnflow.llm import (decontamination, html_extraction, license_scan, line_dedup, minhash_dedup, packing,
                           quality_classifier, quality_rules, sharding, toxicity, url_filters)
from churnflow.sources.tables import read_table

SHARD_BYTES = 32 << 20


def judge_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by address rules, shared between aliases."""
    return url_filters.judge_pages(read_table(spark, folder, "pages"))


def repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with its class of near-equal lines and whether it is the first of them."""
    return line_dedup.repeated_lines(read_table(spark, folder, "documents"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates at similarity 0.85."""
    return minhash_dedup.near_duplicates(read_table(spark, folder, "documents"), min_percent=85)


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, read_table(spark, folder, "labels")))


def license_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and the verdict of learned quality rules."""
    return quality_rules.apply_quality_rules(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as shards of at most 32 MB of text; every document's shard."""
    written = sharding.write_shards(read_table(spark, folder, "documents"), SHARD_BYTES)
    return written.select("doc_id", "shard", "shard_bytes")


def pack_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in packed sequences of 2048 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), packing.default_tokenizer()).drop("ids")


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by co-trained classifiers."""
    return quality_classifier.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_extraction.extract_main_text(read_table(spark, folder, "pages"))
