"""Streaming jobs run over a data folder until every arrived message is processed.

Each function starts the job with an available-now trigger in a fresh work folder
(below the session's checkpoint folder), waits for it, and returns what it wrote,
read back through the same decoders a consumer would use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import reports
from ledgerflow.schemas import TABLES
from ledgerflow.session import ensure_utc, work_dir
from ledgerflow.sinks import tables
from ledgerflow.sources import decode
from ledgerflow.sources.topics import PROCESSED_TOPICS, read_topic, topic_path
from ledgerflow.streaming import jobs


def _cores(spark: SparkSession) -> int:
    """State partitions for a new checkpoint: one per core of the cluster."""
    return spark.sparkContext.defaultParallelism


def _feeds(data_dir: str) -> dict[str, str]:
    return {name: topic_path(data_dir, name) for name in ("card_feed", "tagged_feed", "statement_feed")}


def _card_entries(spark: SparkSession, topics: jobs.Topics) -> DataFrame:
    return (decode.scan_card_entry_topic(read_topic(spark, topics.card_entries))
            .select("timestamp", "value", "label", "description"))


def _account_entries(spark: SparkSession, topics: jobs.Topics) -> DataFrame:
    return (decode.scan_account_entry_topic(read_topic(spark, topics.account_entries))
            .select("timestamp", "value", "way", "source", "account", "description"))


def _frauds(spark: SparkSession, topics: jobs.Topics) -> DataFrame:
    return decode.scan_fraud_topic(read_topic(spark, topics.frauds)).select("policy", "source_events")


def card_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    work = work_dir(spark, "card_ledger_job")
    topics = jobs.Topics(os.path.join(work, "topics"))
    query = jobs.start_card_ledger(spark, topic_path(data_dir, "card_feed"), topics, os.path.join(work, "checkpoints"))
    jobs.await_all([query])
    return _card_entries(spark, topics)


def account_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    work = work_dir(spark, "account_ledger_job")
    topics = jobs.Topics(os.path.join(work, "topics"))
    feeds = _feeds(data_dir)
    query = jobs.start_account_ledger(spark, feeds["tagged_feed"], feeds["statement_feed"], topics,
                                      os.path.join(work, "checkpoints"))
    jobs.await_all([query])
    return _account_entries(spark, topics)


def impossible_travel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    work = work_dir(spark, "impossible_travel_job")
    topics = jobs.Topics(os.path.join(work, "topics"))
    query = jobs.start_travel(spark, topic_path(data_dir, "card_feed"), topics, os.path.join(work, "checkpoints"))
    jobs.await_all([query])
    return _frauds(spark, topics)


def run_processing_job(spark: SparkSession, data_dir: str, work: str) -> jobs.Topics:
    """Runs the processing job once over everything that has arrived; returns its topics."""
    ensure_utc(spark)
    feeds = _feeds(data_dir)
    topics = jobs.Topics(os.path.join(work, "topics"))
    jobs.await_all(jobs.run_processing(spark, feeds["card_feed"], feeds["tagged_feed"], feeds["statement_feed"],
                                       topics, os.path.join(work, "checkpoints")))
    return topics


def _topic_counts(spark: SparkSession, topics: jobs.Topics) -> DataFrame:
    counts = [read_topic(spark, topics.path(name)).select(F.lit(name).alias("topic")) for name in PROCESSED_TOPICS]
    union = counts[0]
    for more in counts[1:]:
        union = union.unionByName(more)
    return union.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))


def processing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the processing job and reports the messages it published per processed topic."""
    topics = run_processing_job(spark, data_dir, work_dir(spark, "processing_job"))
    return _topic_counts(spark, topics)


def run_storage_job(spark: SparkSession, topics: jobs.Topics, work: str) -> str:
    """Runs the storage job once over everything that has arrived; returns the table folder."""
    ensure_utc(spark)
    target = os.path.join(work, "tables")
    jobs.await_all(jobs.run_storage(spark, topics, target, os.path.join(work, "rejected"),
                                    os.path.join(work, "checkpoints")))
    return target


def storage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the four processed topics of a data folder into tables; reports rows per table."""
    target = run_storage_job(spark, jobs.Topics(data_dir, ".parquet"), work_dir(spark, "storage_job"))
    views = tables.register_tables(spark, target)
    union = None
    for name, df in views.items():
        counted = df.select(F.lit(name).alias("table"))
        union = counted if union is None else union.unionByName(counted)
    return union.groupBy("table").agg(F.count(F.lit(1)).alias("rows"))


def _store_one(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    ensure_utc(spark)
    work = work_dir(spark, f"store_{table}")
    target = os.path.join(work, "tables")
    topic = getattr(jobs.Topics(data_dir, ".parquet"), jobs.STORAGE[table][1])
    query = jobs.start_store(spark, table, topic, target, os.path.join(work, "rejected"),
                             os.path.join(work, "checkpoints"))
    jobs.await_all([query])
    return tables.read_table(spark, target, table)


def store_card_entries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store_one(spark, data_dir, "card_entries")


def store_account_entries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store_one(spark, data_dir, "account_entries")


def store_frauds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store_one(spark, data_dir, "frauds")


def store_errors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store_one(spark, data_dir, "errors")


def stream_monthly_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    work = work_dir(spark, "stream_monthly_invoices")
    query = jobs.start_monthly_invoices(spark, topic_path(data_dir, "card_feed"), work,
                                        os.path.join(work, "checkpoints"), state_partitions=_cores(spark))
    jobs.await_all([query])
    return spark.read.parquet(os.path.join(work, "monthly_invoices"))


def feeds_to_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the three raw feeds into the four tables and reports what is stored by month."""
    ensure_utc(spark)
    work = work_dir(spark, "feeds_to_tables")
    target = os.path.join(work, "tables")
    jobs.await_all(jobs.run_feeds_to_tables(spark, _feeds(data_dir), target, os.path.join(work, "checkpoints")))
    return reports.stored_by_month({name: tables.read_table(spark, target, name) for name in TABLES})


def unusual_purchase_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the card feed and returns the purchases far above what their account spent before."""
    ensure_utc(spark)
    work = work_dir(spark, "unusual_purchases")
    jobs.await_all([jobs.start_unusual_purchases(spark, topic_path(data_dir, "card_feed"), work, os.path.join(work, "checkpoints"))])
    return spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(work, "unusual_purchases"))
