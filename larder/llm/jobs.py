"""Runnable jobs: each applies one operator to a whole table of a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from larder.llm import (
    alignment, decontaminate, jaccard, lines, mixing, outliers, pages, secrets, substrings, tokens, warc, whitening,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.find_secrets(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and the quality verdict of every document."""
    return outliers.document_quality(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix by source weights takes of every document."""
    return mixing.mixing_plan(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "repeats", "part")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, by the byte-level tokenizer in ``TOKENIZER_DIR``."""
    return tokens.count_tokens(_table(spark, folder, "documents"),
                               os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that every document loses because they stand elsewhere first."""
    return lines.line_report(_table(spark, folder, "documents"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_text(_table(spark, folder, "pages"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return jaccard.near_duplicates(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items found."""
    return decontaminate.find_benchmark_items(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when strings that stand earlier are removed."""
    return substrings.remove_repeats(_table(spark, folder, "documents")).drop("kept")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """What web archives written from the pages hold of each page."""
    return warc.archived_pages(_table(spark, folder, "pages"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings in terms of their first 16 principal components."""
    return whitening.whiten(_table(spark, folder, "embeddings"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level tokenizer and sentence pieces, both in ``TOKENIZER_DIR``, cut every document."""
    models = os.environ["TOKENIZER_DIR"]
    return alignment.align_tokenizers(
        _table(spark, folder, "documents"), os.path.join(models, "byte_bpe_50k.json"),
        os.path.join(models, "piece_bpe_32k.model"))
