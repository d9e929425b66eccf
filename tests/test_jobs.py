import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import normalize, travel
from ledgerflow.plans import feeds, ledgers, storage, streams
from ledgerflow.sinks import tables
from ledgerflow.sources import decode
from ledgerflow.sources.topics import read_topic, spread_over_cores, topic_path
from ledgerflow.streaming import jobs


def rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_stream_alerts_equal_batch_alerts(spark, sf001):
    assert rows(streams.impossible_travel_job(spark, sf001)) == rows(
        travel.detect_impossible_travel(feeds.card_feed(spark, sf001)))


def test_stream_alerts_across_many_batches_and_restarts(spark, sf001):
    # The card feed arrives in five seq-ordered files; each run is a restart.
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(work, "landing")
    source = read_topic(spark, topic_path(sf001, "card_feed"))
    lo, hi = source.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo) // 5 + 1
    topics = jobs.Topics(os.path.join(work, "topics"))
    for i in range(5):
        chunk = source.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        chunk.coalesce(1).write.parquet(os.path.join(landing, f"chunk={i}"))
        jobs.await_all([jobs.start_travel(spark, landing, topics, os.path.join(work, "checkpoints"))])
    streamed = decode.scan_fraud_topic(read_topic(spark, topics.frauds)).select("policy", "source_events")
    assert rows(streamed) == rows(travel.detect_impossible_travel(feeds.card_feed(spark, sf001)))


def test_card_ledger_job_equals_batch(spark, sf001):
    assert rows(streams.card_ledger_job(spark, sf001)) == rows(feeds.normalize_card_feed(spark, sf001))


def test_account_ledger_job_equals_batch(spark, sf001):
    assert rows(streams.account_ledger_job(spark, sf001)) == rows(feeds.merge_account_ledgers(spark, sf001))


def test_stream_monthly_invoices_equal_batch(spark, sf001):
    assert rows(streams.stream_monthly_invoices(spark, sf001)) == rows(ledgers.monthly_invoices(spark, sf001))


def test_travel_job_reports_rejected_records(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    topics = jobs.Topics(os.path.join(work, "topics"))
    jobs.await_all([jobs.start_travel(spark, topic_path(sf001, "card_feed"), topics, os.path.join(work, "checkpoints"))])
    reported = decode.scan_error_topic(read_topic(spark, topics.errors)).select("step", "description", "metadata")
    assert rows(reported) == rows(feeds.card_feed_errors(spark, sf001).select("step", "description", "metadata"))


def test_backfill_rerun_replaces_rows(spark, sf001):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    storage.backfill_card_history(spark, sf001, target)
    stored = storage.backfill_card_history(spark, sf001, target)
    assert rows(stored.drop("created_at")) == rows(feeds.normalize_card_feed(spark, sf001))
    assert tables.read_table(spark, target, "errors").count() == feeds.card_feed_errors(spark, sf001).where(
        "step != 'detect_impossible_travel'").count()


def test_store_job_keeps_every_readable_message(spark, sf001):
    stored = streams.store_card_entries_job(spark, sf001)
    scanned = feeds.card_entry_topic(spark, sf001)
    readable = scanned.where(~F.col("malformed") & ~(F.col("timestamp_text").isNotNull() & F.col("timestamp").isNull()))
    assert rows(stored.drop("created_at")) == rows(readable.select("timestamp", "value", "label", "description"))
    assert stored.where(F.col("created_at").isNull()).count() == 0


def test_register_tables_even_when_empty(spark):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    views = tables.register_tables(spark, target)
    assert set(views) == {"card_entries", "account_entries", "frauds", "errors"}
    assert spark.sql("SELECT count(*) AS n FROM frauds").first().n == 0


def test_monthly_invoice_posting_job(spark, sf001):
    posted = ledgers.monthly_invoice_posting_job(spark, sf001).collect()
    lookups = {r.post_date: r.total for r in ledgers.lookup_invoices(spark, sf001).collect()}
    assert len(posted) == len(lookups)
    for r in posted:
        assert r.value == lookups[r.timestamp.date()]
        assert (r.way, r.source, r.account, r.description) == ("IN", "invoices", "nubank", "(Pix) invoices")


def test_posting_dates_schedule(spark):
    from ledgerflow.operators.invoices import posting_dates

    dates = [r.post_date for r in posting_dates(spark).orderBy("post_date").collect()]
    assert dates[0].isoformat() == "2023-01-01"
    assert all((b - a).days == 31 for a, b in zip(dates, dates[1:]))
    assert dates[-1].isoformat() < "2025-01-01" and len(dates) == 24


def test_compat_and_default_ledgers_differ_only_in_value(spark, sf001):
    exact = feeds.normalize_tagged_feed(spark, sf001)
    compat = feeds.normalize_tagged_feed_compat(spark, sf001)
    assert exact.count() == compat.count()
    assert rows(exact.drop("value")) == rows(compat.drop("value"))


def test_normalize_statement_drops_labels(spark, sf001):
    statement = feeds.statement_feed(spark, sf001)
    kept = normalize.drop_statement_labels(statement)
    assert kept.where("saldoDia OR labelMes IS NOT NULL OR descricaoMesAno IS NOT NULL").count() == 0


def test_stream_alerts_with_one_file_per_batch(spark, sf001):
    # Seven seq-ordered arrival files read one per micro-batch in a single run.
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(work, "landing")
    source = read_topic(spark, topic_path(sf001, "card_feed"))
    lo, hi = source.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo) // 7 + 1
    for i in range(7):
        chunk = source.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        chunk.coalesce(1).write.parquet(os.path.join(landing, f"chunk={i}"))
    topics = jobs.Topics(os.path.join(work, "topics"))
    query = jobs.start_travel(spark, landing, topics, os.path.join(work, "checkpoints"), max_files=1)
    jobs.await_all([query])
    assert len(query.recentProgress) >= 7
    streamed = decode.scan_fraud_topic(read_topic(spark, topics.frauds)).select("policy", "source_events")
    assert rows(streamed) == rows(travel.detect_impossible_travel(feeds.card_feed(spark, sf001)))


def test_stream_jobs_equal_batch_on_odd_tables(spark, odd):
    assert rows(streams.impossible_travel_job(spark, odd)) == rows(
        travel.detect_impossible_travel(feeds.card_feed(spark, odd)))
    assert rows(streams.card_ledger_job(spark, odd)) == rows(feeds.normalize_card_feed(spark, odd))
    assert rows(streams.account_ledger_job(spark, odd)) == rows(feeds.merge_account_ledgers(spark, odd))
    assert rows(streams.stream_monthly_invoices(spark, odd)) == rows(ledgers.monthly_invoices(spark, odd))


def test_monthly_totals_survive_restarts(spark, sf001):
    # The card feed arrives in four seq-ordered files; the job restarts after each one.
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(work, "landing")
    source = read_topic(spark, topic_path(sf001, "card_feed"))
    lo, hi = source.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo) // 4 + 1
    for i in range(4):
        chunk = source.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        chunk.coalesce(1).write.parquet(os.path.join(landing, f"chunk={i}"))
        jobs.await_all([jobs.start_monthly_invoices(spark, landing, work, os.path.join(work, "checkpoints"),
                                                    state_partitions=4)])
    totals = spark.read.parquet(os.path.join(work, "monthly_invoices"))
    assert rows(totals) == rows(ledgers.monthly_invoices(spark, sf001))


def test_backfilled_tables_hold_the_ledger_and_the_alerts(spark, sf001):
    stored = storage.backfill_account_entries(spark, sf001)
    assert rows(stored.drop("created_at")) == rows(feeds.merge_account_ledgers(spark, sf001))
    alerts = storage.backfill_frauds(spark, sf001)
    assert rows(alerts.drop("created_at")) == rows(travel.detect_impossible_travel(feeds.card_feed(spark, sf001)))
    assert stored.where("created_at IS NULL").count() == alerts.where("created_at IS NULL").count() == 0


def test_stored_alerts_and_errors_hold_every_readable_message(spark, sf001):
    for load, scan, columns in ((streams.store_frauds_job, feeds.fraud_topic, ["policy", "source_events"]),
                                (streams.store_errors_job, feeds.error_topic, ["timestamp", "step", "description", "metadata"])):
        expected = rows(scan(spark, sf001).where("NOT malformed").select(*columns))
        assert expected and rows(load(spark, sf001).select(*columns)) == expected


def test_a_task_gets_no_more_messages_as_a_topic_grows(spark):
    topic = spread_over_cores(spark.range(0, 1_000_000, numPartitions=4).withColumnRenamed("id", "seq"))
    shares = [r["count"] for r in topic.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 1_000_000
    assert max(shares) < 110_000
