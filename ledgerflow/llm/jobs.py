"""The corpus operators over a data folder: each job takes ``(spark, data_dir)`` and covers the whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm import alignment, decontamination, language, licences, lines, mixing, neardup, personaldata, quality, substrings, tokens, toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.judge_quality(_table(spark, data_dir, "documents"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return licences.scan_licences(_table(spark, data_dir, "documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.line_report(_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return language.language_report(_table(spark, data_dir, "documents"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    return decontamination.contamination_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return substrings.passage_report(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return neardup.group_near_duplicates(_table(spark, data_dir, "documents"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    return mixing.mixture_report(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return toxicity.toxicity_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokens.count_section_tokens(_table(spark, data_dir, "documents"), tokens.default_rank_file())


def tokenizer_pair_files() -> tuple[str, str]:
    """A byte-level vocabulary and a piece model in the folder that ``TOKENIZER_DIR`` names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return alignment.alignment_report(_table(spark, data_dir, "documents"), *tokenizer_pair_files())


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return personaldata.personal_data_report(_table(spark, data_dir, "documents"))
