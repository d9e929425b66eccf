"""Backfills: whole feed histories straight into the stored tables.

A backfill writes one batch per table under a fixed name, so running it again for
the same input replaces its rows rather than doubling them. Rejected records go
to the errors table under the same rule.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import errors, normalize, travel
from ledgerflow.plans import feeds
from ledgerflow.session import work_dir
from ledgerflow.sinks import tables

BACKFILL_BATCH = "backfill"


def backfill_card_history(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Card ledger and its rejections from one decode of the feed (kept while both are written)."""
    card = feeds.card_feed(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables.store_card_entries(normalize.normalize_card(card), target, "card_feed", BACKFILL_BATCH)
        tables.store_errors(errors.card_ledger_errors(card), target, "card_feed", BACKFILL_BATCH)
    finally:
        card.unpersist()
    return tables.read_table(spark, target, "card_entries")


def backfill_account_history(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Both banks' ledger and their rejections from one decode of each feed."""
    tagged = feeds.tagged_feed(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    statement = feeds.statement_feed(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ledger = normalize.merge_account_entries(normalize.normalize_tagged(tagged),
                                                 normalize.normalize_statement(statement))
        tables.store_account_entries(ledger, target, "account_feeds", BACKFILL_BATCH)
        rejected = errors.tagged_feed_errors(tagged).unionByName(errors.statement_feed_errors(statement))
        tables.store_errors(rejected, target, "account_feeds", BACKFILL_BATCH)
    finally:
        tagged.unpersist()
        statement.unpersist()
    return tables.read_table(spark, target, "account_entries")


def backfill_fraud_history(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    alerts = travel.detect_impossible_travel(feeds.card_feed(spark, data_dir))
    tables.store_frauds(alerts, target, "card_feed", BACKFILL_BATCH)
    return tables.read_table(spark, target, "frauds")


def backfill_card_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill_card_history(spark, data_dir, work_dir(spark, "backfill"))


def backfill_account_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill_account_history(spark, data_dir, work_dir(spark, "backfill"))


def backfill_frauds(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill_fraud_history(spark, data_dir, work_dir(spark, "backfill"))
