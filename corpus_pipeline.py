"""From raw documents to a training mix: languages, repeated lines, near duplicates, benchmark text, source weights.

Run it with ``run(spark, data_dir)``, where ``data_dir`` holds ``documents.parquet`` and
``benchmark.parquet``. Each stage takes what the one before it kept, read back from Parquet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerflow.llm.decontamination import contamination_report
from ledgerflow.llm.language import UNDETERMINED, fit_language_model, identify_languages
from ledgerflow.llm.lines import drop_repeated_lines
from ledgerflow.llm.mixing import mix_sources
from ledgerflow.llm.neardup import group_near_duplicates
from ledgerflow.llm.staging import staged


#: Columns that the operators read or renew. All others pass under names of their own, so that no result replaces them.
READ = ("doc_id", "text", "lang", "source", "n_chars")


def _apply(operator: Callable[[DataFrame], DataFrame], docs: DataFrame) -> DataFrame:
    """The rows that an operator leaves of ``docs``, with the columns of ``docs``."""
    names = {c: c if c in READ else f"kept_column_{i}" for i, c in enumerate(docs.columns)}
    left = operator(docs.select(*(F.col(f"`{c}`").alias(name) for c, name in names.items())))
    return left.select(*(F.col(name).alias(c) for c, name in names.items()))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language, such as those without letters."""
    return _apply(lambda rows: identify_languages(rows, fit_language_model(rows)).where(F.col("lang_pred") != UNDETERMINED), docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave each repeated line in one document only. A document that loses all its lines stays, with an empty text."""
    return _apply(lambda rows: drop_repeated_lines(rows).withColumn("n_chars", F.length("text").cast("long")), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates. Rows without an id stay."""
    others = group_near_duplicates(docs).where("component_id < doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a phrase of a benchmark item. Rows without an id stay."""
    hit = contamination_report(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).where("contaminated").select("doc_id")
    return docs.join(hit, "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``copies``, how often the mix takes each document, and drop those it does not take or that have no id.

    Where the documents have a column of that name already, the new one is ``copies_taken``.
    """
    name = "copies_taken" if "copies" in docs.columns else "copies"
    known = docs.select([c for c in docs.columns if c in READ])
    taken = mix_sources(known).groupBy("doc_id").agg(F.max("copies").alias(name)).where(F.col(name) > 0)
    return docs.join(taken, "doc_id").select(*docs.columns, name)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_text),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs
