"""Jobs that decode, filter and normalize the three raw feeds and the processed topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import errors, normalize
from ledgerflow.session import ensure_utc
from ledgerflow.sources import decode
from ledgerflow.sources.topics import read_topic, read_topic_since, topic_path


def _shown_amount() -> Column:
    """Amounts as the scans show them; the ledgers are computed from all digits."""
    return F.col("amount").try_cast("decimal(20,6)").alias("amount")


def card_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return decode.scan_card_feed(read_topic(spark, topic_path(data_dir, "card_feed")))


def tagged_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return decode.scan_tagged_feed(read_topic(spark, topic_path(data_dir, "tagged_feed")))


def statement_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return decode.scan_statement_feed(read_topic(spark, topic_path(data_dir, "statement_feed")))


def card_entry_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return decode.scan_card_entry_topic(read_topic(spark, topic_path(data_dir, "card_entry_topic")))


def account_entry_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return decode.scan_account_entry_topic(read_topic(spark, topic_path(data_dir, "account_entry_topic")))


def fraud_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return decode.scan_fraud_topic(read_topic(spark, topic_path(data_dir, "fraud_topic")))


def error_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return decode.scan_error_topic(read_topic(spark, topic_path(data_dir, "error_topic")))


# -- scans ----------------------------------------------------------------

def read_card_feed_since(spark: SparkSession, data_dir: str, position: int | None = None) -> DataFrame:
    """Card feed messages after a saved position (all when none), seq and raw payload in seq order."""
    return read_topic_since(spark, topic_path(data_dir, "card_feed"), position)


def scan_card_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_feed(spark, data_dir).select(*decode.CARD_FEED_COLUMNS)


def scan_tagged_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagged_feed(spark, data_dir).select(*decode.TAGGED_FEED_COLUMNS).withColumn("amount", _shown_amount())


def scan_statement_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return statement_feed(spark, data_dir).select(*decode.STATEMENT_FEED_COLUMNS)


def scan_card_entry_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_entry_topic(spark, data_dir).select(*decode.CARD_ENTRY_TOPIC_COLUMNS)


def scan_account_entry_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_entry_topic(spark, data_dir).select(*decode.ACCOUNT_ENTRY_TOPIC_COLUMNS)


def scan_fraud_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud_topic(spark, data_dir).select(*decode.FRAUD_TOPIC_COLUMNS)


def scan_error_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_topic(spark, data_dir).select(*decode.ERROR_TOPIC_COLUMNS)


# -- filters --------------------------------------------------------------

def drop_cancelled_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.drop_cancelled(tagged_feed(spark, data_dir)).select(
        "seq", "strikethrough", _shown_amount(), "tags", "postDate", "title", "footer", "detail")


def drop_statement_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.drop_statement_labels(statement_feed(spark, data_dir)).select(
        "seq", "valorLancamento", "ePositivo", "dataLancamento", "descricaoLancamento", "indicadorOperacao",
        "descricaoDetalhadaLancamento")


def keep_card_present(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.keep_card_present(card_feed(spark, data_dir)).select(
        "seq", "account", "time", "lat", "lon", "title", "description")


# -- normalizers ----------------------------------------------------------

def normalize_card_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.normalize_card(card_feed(spark, data_dir))


def normalize_tagged_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.normalize_tagged(tagged_feed(spark, data_dir))


def normalize_tagged_feed_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.normalize_tagged(tagged_feed(spark, data_dir), compat=True)


def normalize_statement_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.normalize_statement(statement_feed(spark, data_dir))


def normalize_statement_feed_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.normalize_statement(statement_feed(spark, data_dir), compat=True)


def merge_account_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.merge_account_entries(normalize_tagged_feed(spark, data_dir),
                                           normalize_statement_feed(spark, data_dir))


# -- errors ---------------------------------------------------------------

def card_feed_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return errors.card_feed_errors(card_feed(spark, data_dir))


def tagged_feed_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return errors.tagged_feed_errors(tagged_feed(spark, data_dir))


def statement_feed_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return errors.statement_feed_errors(statement_feed(spark, data_dir))


def raw_feed_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record rejected from the three raw feeds."""
    return (card_feed_errors(spark, data_dir)
            .unionByName(tagged_feed_errors(spark, data_dir))
            .unionByName(statement_feed_errors(spark, data_dir)))


def feed_conservation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw feed: received, normalized, filtered on purpose and rejected, each counted on its own.

    Each count comes from its own rule (the normalizer's validity, the filters,
    the error router's reasons), so ``received = normalized + filtered + rejected``
    is a check, not a definition. One pass per feed.
    """
    card = card_feed(spark, data_dir)
    card_counts = card.agg(
        F.count(F.lit(1)).alias("received"),
        F.count(F.when(normalize.card_ledger_valid(), True)).alias("normalized"),
        F.lit(0).cast("long").alias("filtered"),
        F.count(F.when(F.col("malformed") | F.col("amount").isNull(), True)).alias("rejected"),
    ).select(F.lit("card_feed").alias("feed"), "*")
    tagged = tagged_feed(spark, data_dir)
    tagged_counts = tagged.agg(
        F.count(F.lit(1)).alias("received"),
        F.count(F.when(normalize.tagged_ledger_valid(), True)).alias("normalized"),
        F.count(F.when(~F.col("malformed") & (F.col("strikethrough") == F.lit(True)), True)).alias("filtered"),
        F.count(errors.tagged_rejection_reason()).alias("rejected"),
    ).select(F.lit("tagged_feed").alias("feed"), "*")
    statement = statement_feed(spark, data_dir)
    statement_filtered = ~F.col("malformed") & F.col("saldoDia").isNotNull() & normalize.is_statement_label()
    statement_counts = statement.agg(
        F.count(F.lit(1)).alias("received"),
        F.count(F.when(normalize.statement_ledger_valid(), True)).alias("normalized"),
        F.count(F.when(statement_filtered, True)).alias("filtered"),
        F.count(errors.statement_rejection_reason()).alias("rejected"),
    ).select(F.lit("statement_feed").alias("feed"), "*")
    return card_counts.unionByName(tagged_counts).unionByName(statement_counts)
