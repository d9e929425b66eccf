"""Invoice, report and publishing jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import closing, forecast, invoices, merchants, normalize, recovery, reports, travel, trips
from ledgerflow.plans import feeds
from ledgerflow.session import work_dir
from ledgerflow.sinks import closes, publish, tables
from ledgerflow.sources import decode
from ledgerflow.sources.topics import ALL_TOPICS, read_topic, topic_path


def card_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.normalize_card_feed(spark, data_dir)


def account_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.merge_account_ledgers(spark, data_dir)


# -- invoices -------------------------------------------------------------

def monthly_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoices.monthly_invoices(card_entries(spark, data_dir))


def lookup_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoices.lookup_invoices(invoices.posting_dates(spark), monthly_invoices(spark, data_dir))


def _invoice_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes each invoice as a message of a first-bank feed and decodes that feed."""
    feed = work_dir(spark, "invoice_feed")
    invoices.invoice_messages(invoices.post_invoices(lookup_invoices(spark, data_dir))).write.parquet(feed)
    return decode.scan_tagged_feed(read_topic(spark, feed, spread=False))


def post_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts the invoices into a first-bank feed and returns the records as that feed holds them."""
    return _invoice_feed(spark, data_dir).select(
        "postDate", "title", "detail", "footer", "tags", F.col("amount").cast("decimal(20,6)").alias("amount"), "strikethrough")


def invoice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoices.reconcile(monthly_invoices(spark, data_dir), invoices.posting_dates(spark))


def monthly_invoice_posting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts each invoice as a tagged-feed message, normalizes it like any first-bank entry and stores it in the ledger."""
    target = work_dir(spark, "invoice_ledger")
    tables.store_account_entries(normalize.normalize_tagged(_invoice_feed(spark, data_dir)), target, "invoices", 0)
    return tables.read_table(spark, target, "account_entries").drop("created_at")


# -- reports --------------------------------------------------------------

def card_spend_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.card_spend_by_category_month(card_entries(spark, data_dir))


def account_flow_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.account_flow_by_month(account_entries(spark, data_dir))


def running_balance_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.running_balance_by_bank(account_entries(spark, data_dir))


def top_merchants_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_merchants_by_month(card_entries(spark, data_dir))


def largest_card_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.largest_card_purchases(feeds.card_feed(spark, data_dir))


def top_income_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_income_sources(account_entries(spark, data_dir))


def repeated_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.repeated_message_audit({t: read_topic(spark, topic_path(data_dir, t)) for t in ALL_TOPICS})


def approx_card_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_card_amount_quantiles(card_entries(spark, data_dir))


def approx_distinct_merchants_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_merchants_by_month(card_entries(spark, data_dir))


def arrival_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.arrival_lag_by_day(feeds.card_feed(spark, data_dir))


def late_card_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_card_events(feeds.card_feed(spark, data_dir))


def statement_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.statement_balance_check(feeds.statement_feed(spark, data_dir), account_entries(spark, data_dir))


def repeated_card_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.repeated_card_messages(feeds.card_feed(spark, data_dir))


def card_refunds_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.card_refunds_by_merchant(feeds.card_feed(spark, data_dir))


def card_ledger_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    published = feeds.card_entry_topic(spark, data_dir)
    readable = published.where(~published.malformed).select("timestamp", "value", "label", "description")
    return reports.card_ledger_delivery_audit(card_entries(spark, data_dir), readable)


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    errors = feeds.error_topic(spark, data_dir)
    return reports.error_summary(errors.where(~errors.malformed))


# -- publishing -----------------------------------------------------------

def _published(messages: DataFrame, name: str) -> DataFrame:
    """Writes the messages to a new topic and returns their payloads as a reader of the topic gets them."""
    topic = work_dir(messages.sparkSession, name)
    messages = messages.persist()
    try:
        publish.append_to_topic(messages, topic, batch_id=0)
    finally:
        messages.unpersist()
    return read_topic(messages.sparkSession, topic, spread=False).select("payload")


def publish_card_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(publish.card_entry_messages(card_entries(spark, data_dir)), "card_entry_topic")


def publish_account_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(publish.account_entry_messages(account_entries(spark, data_dir)), "account_entry_topic")


def publish_frauds(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerflow.plans.travel import detect_impossible_travel

    return _published(publish.fraud_messages(detect_impossible_travel(spark, data_dir)), "fraud_topic")


def publish_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(publish.error_messages(feeds.raw_feed_errors(spark, data_dir)), "error_topic")


# -- households, merchants and alerts ---------------------------------------

def household_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.household_cash_flow(account_entries(spark, data_dir))


def recurring_card_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchants.recurring_card_charges(feeds.card_feed(spark, data_dir))


def merchant_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchants.merchant_directory(feeds.card_feed(spark, data_dir))


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchants.common_purchase_points(feeds.card_feed(spark, data_dir))


def alert_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts that the card feed implies against those on the topic of alerts delivered for it."""
    delivered = decode.scan_fraud_topic(read_topic(spark, topic_path(data_dir, "travel_alert_topic"))).where("NOT malformed")
    return reports.alert_delivery_audit(travel.detect_impossible_travel(feeds.card_feed(spark, data_dir)), delivered)


def card_trip_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.card_trip_costs(feeds.card_feed(spark, data_dir))


def forecast_card_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores a forecast for every account and month, so that later spend can be held against it, and returns the table."""
    target = work_dir(spark, "card_spend_forecasts")
    forecast.forecast_card_spend(feeds.card_feed(spark, data_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# -- month-end close --------------------------------------------------------

def month_end_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closes all months of the card and bank ledgers into a new table and returns that table."""
    target = work_dir(spark, "month_end_close")
    booked = closing.booked_entries(feeds.card_feed(spark, data_dir), feeds.tagged_feed(spark, data_dir), feeds.statement_feed(spark, data_dir))
    closes.close_months(booked, target)
    return closes.closed_months(spark, target)


# -- second reading of rejected messages --------------------------------------

def recover_into_tables(decoded: dict[str, DataFrame], target: str | tables.TableWriter, batch_id: int) -> DataFrame:
    """Read the rejected messages of some feeds again, store what comes of them, and return one row per message.

    Recovered entries go to the ledger tables and the rest to the errors. A run with the same
    ``batch_id`` replaces the rows of the earlier one, so no entry is added twice.
    """
    write, outcomes = tables.writer_to(target), None
    for name, feed in decoded.items():
        found = recovery.recover_rejected(feed, name)
        write(found.entries, "card_entries" if name == "card_feed" else "account_entries", f"recovered_{name}", batch_id)
        write(found.errors, "errors", f"recovered_{name}", batch_id)
        outcomes = found.outcomes if outcomes is None else outcomes.unionByName(found.outcomes)
    return outcomes


def recover_rejected_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = {"card_feed": feeds.card_feed(spark, data_dir), "tagged_feed": feeds.tagged_feed(spark, data_dir), "statement_feed": feeds.statement_feed(spark, data_dir)}
    return recover_into_tables(decoded, work_dir(spark, "recovered_records"), 0)
