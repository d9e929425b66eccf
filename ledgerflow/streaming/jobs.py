"""Continuous jobs: raw feeds to ledger, alert and error topics, and topics to tables.

Every job is a set of Structured Streaming queries. A source is a topic folder or any
streaming DataFrame with a topic's columns, such as
:func:`ledgerflow.sources.topics.kafka_topic_stream`. Messages go to a :class:`Topics`
folder or to :class:`BrokerTopics`, table rows to a folder or to any
:data:`ledgerflow.sinks.tables.TableWriter`, such as that of a database. Each
query keeps its own checkpoint (consumed files, and beside it the per-account anchors
of the travel check), so a stopped job restarts from where it stopped: it neither
loses nor repeats messages. Outputs are written per micro-batch into sub-folders
named by the batch, with ``overwrite``, so a batch that is run again after a
failure replaces its own earlier output.

``available_now=True`` processes everything that has arrived and stops (the
incremental backfill mode); otherwise the queries keep polling every
``interval``.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators import errors, invoices, normalize, spending, travel
from ledgerflow.sinks import publish, tables
from ledgerflow.sources import decode
from ledgerflow.sources.topics import spread_over_cores, stream_topic
from ledgerflow.streaming.account_state import AccountState
from ledgerflow.streaming.travel_state import legs_of_batch

# Writer ids keep seq unique when two queries publish into the same topic.
CARD_WRITER, ACCOUNT_WRITER, TRAVEL_WRITER, STORAGE_WRITER = 1, 2, 3, 4


@dataclass(frozen=True)
class Topics:
    """Locations of the four processed topics below one folder."""

    root: str
    suffix: str = ""

    def path(self, name: str) -> str:
        return os.path.join(self.root, name + self.suffix)

    @property
    def card_entries(self) -> str:
        return self.path("card_entry_topic")

    @property
    def account_entries(self) -> str:
        return self.path("account_entry_topic")

    @property
    def frauds(self) -> str:
        return self.path("fraud_topic")

    @property
    def errors(self) -> str:
        return self.path("error_topic")

    def publish(self, messages: DataFrame, name: str, batch_id: int, writer: int) -> None:
        """Append a batch of messages to a topic; a batch that runs again replaces its own."""
        publish.append_to_topic(messages, self.path(name), batch_id, writer)


@dataclass(frozen=True)
class BrokerTopics:
    """The four processed topics on a message broker. A batch that runs again sends its messages again.

    Needs the Spark Kafka connector on the classpath.
    """

    bootstrap_servers: str

    def publish(self, messages: DataFrame, name: str, batch_id: int, writer: int) -> None:
        (messages.select(F.col("payload").alias("value")).write.format("kafka")
         .option("kafka.bootstrap.servers", self.bootstrap_servers).option("topic", name).save())


def _stream(spark: SparkSession, feed: str | DataFrame, max_files: int | None = None) -> DataFrame:
    return feed if isinstance(feed, DataFrame) else stream_topic(spark, feed, max_files)


def _start(df: DataFrame, name: str, checkpoint: str, batch: Callable[[DataFrame, int], None],
           available_now: bool, interval: str, output_mode: str = "append",
           state_partitions: int | None = None) -> StreamingQuery:
    """Start a foreachBatch query; ``state_partitions`` sets its state partitions on a new checkpoint.

    Spark fixes a stateful query's partitions from ``spark.sql.shuffle.partitions``
    when its checkpoint is created and keeps them on every restart, so the
    setting only matters for the first start.
    """
    writer = (df.writeStream.foreachBatch(batch).outputMode(output_mode)
              .option("checkpointLocation", os.path.join(checkpoint, name)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    if state_partitions is None:
        return writer.start()
    conf = df.sparkSession.conf
    previous = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", previous)


def _spreading(batch: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Spread each raw micro-batch over the cores before ``batch`` reads it."""
    def run(raw: DataFrame, batch_id: int) -> None:
        batch(spread_over_cores(raw), batch_id)
    return run


def _decoding(decoder: Callable[[DataFrame], DataFrame],
              batch: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Decode each raw micro-batch once (spread over the cores first) and keep it while ``batch`` runs."""
    def run(raw: DataFrame, batch_id: int) -> None:
        decoded = decoder(spread_over_cores(raw)).persist()
        try:
            batch(decoded, batch_id)
        finally:
            decoded.unpersist()
    return run


# -- processing: raw feeds to processed topics ----------------------------

def start_card_ledger(spark: SparkSession, card_feed: str | DataFrame, topics: Topics | BrokerTopics, checkpoint: str,
                      available_now: bool = True, interval: str = "10 seconds",
                      max_files: int | None = None) -> StreamingQuery:
    """Card feed to card ledger messages; every card rejection (both branches) to the error topic."""
    raw = _stream(spark, card_feed, max_files)

    def batch(card: DataFrame, batch_id: int) -> None:
        topics.publish(publish.card_entry_messages(normalize.normalize_card(card)), "card_entry_topic", batch_id, CARD_WRITER)
        topics.publish(publish.error_messages(errors.card_feed_errors(card)), "error_topic", batch_id, CARD_WRITER)

    return _start(raw, "card_ledger", checkpoint, _decoding(decode.scan_card_feed, batch), available_now, interval)


def start_account_ledger(spark: SparkSession, tagged_feed: str | DataFrame, statement_feed: str | DataFrame, topics: Topics | BrokerTopics,
                         checkpoint: str, available_now: bool = True, interval: str = "10 seconds",
                         max_files: int | None = None) -> StreamingQuery:
    """Both banks' feeds to one account ledger topic; rejections to the error topic.

    The two raw streams run as one query; each micro-batch is split by feed,
    decoded once per feed, and both ledgers go out as one batch of messages.
    """
    raw = (_stream(spark, tagged_feed, max_files).withColumn("feed", F.lit("tagged"))
           .unionByName(_stream(spark, statement_feed, max_files).withColumn("feed", F.lit("statement"))))

    def batch(both: DataFrame, batch_id: int) -> None:
        tagged = decode.scan_tagged_feed(both.where(F.col("feed") == "tagged")).persist()
        statement = decode.scan_statement_feed(both.where(F.col("feed") == "statement")).persist()
        try:
            ledger = normalize.merge_account_entries(normalize.normalize_tagged(tagged),
                                                     normalize.normalize_statement(statement))
            topics.publish(publish.account_entry_messages(ledger), "account_entry_topic", batch_id, ACCOUNT_WRITER)
            rejected = errors.tagged_feed_errors(tagged).unionByName(errors.statement_feed_errors(statement))
            topics.publish(publish.error_messages(rejected), "error_topic", batch_id, ACCOUNT_WRITER)
        finally:
            tagged.unpersist()
            statement.unpersist()

    return _start(raw, "account_ledger", checkpoint, _spreading(batch), available_now, interval)


def start_travel(spark: SparkSession, card_feed: str | DataFrame, topics: Topics | BrokerTopics, checkpoint: str,
                 max_kmh: float = travel.MAX_KMH, compat: bool = False, available_now: bool = True,
                 interval: str = "10 seconds", max_files: int | None = None,
                 report_errors: bool = True) -> StreamingQuery:
    """In-person purchases to impossible-travel alerts; each account's anchor is kept across batches and restarts.

    ``report_errors`` sends the card feed's rejections to the error topic. Switch it off
    where :func:`start_card_ledger` runs over the same feed and reports them already.
    """
    raw = _stream(spark, card_feed, max_files)

    def batch(card: DataFrame, batch_id: int) -> None:
        legs = legs_of_batch(card, os.path.join(checkpoint, "travel_anchors"), batch_id)
        try:
            found = travel.alerts(travel.measure_travel(legs, compat=compat), max_kmh)
            topics.publish(publish.fraud_messages(found), "fraud_topic", batch_id, TRAVEL_WRITER)
        finally:
            legs.unpersist()
        if report_errors:
            topics.publish(publish.error_messages(errors.card_feed_errors(card)), "error_topic", batch_id, TRAVEL_WRITER)

    return _start(raw, "travel", checkpoint, _decoding(decode.scan_card_feed, batch), available_now, interval)


def run_processing(spark: SparkSession, card_feed: str | DataFrame, tagged_feed: str | DataFrame, statement_feed: str | DataFrame,
                   topics: Topics | BrokerTopics, checkpoint: str, available_now: bool = True,
                   interval: str = "10 seconds", max_files: int | None = None) -> list[StreamingQuery]:
    """The processing job: three raw feeds to the card, account, fraud and error topics.

    ``max_files`` bounds the files read per micro-batch.
    """
    return [
        start_card_ledger(spark, card_feed, topics, checkpoint, available_now, interval, max_files),
        start_account_ledger(spark, tagged_feed, statement_feed, topics, checkpoint, available_now, interval,
                             max_files),
        start_travel(spark, card_feed, topics, checkpoint, available_now=available_now, interval=interval,
                     max_files=max_files, report_errors=False),
    ]


# -- storage: processed topics to tables ----------------------------------

def _stored(decoded: DataFrame, bad_timestamp_is_error: bool) -> tuple[DataFrame, DataFrame]:
    """Rows to store and rejections (malformed, or unreadable timestamp text when it matters)."""
    if bad_timestamp_is_error:
        unreadable = F.col("timestamp_text").isNotNull() & F.col("timestamp").isNull()
        reason = F.when(F.col("malformed"), F.lit(errors.MALFORMED)).when(unreadable, F.lit("invalid:timestamp"))
    else:
        reason = F.when(F.col("malformed"), F.lit(errors.MALFORMED))
    marked = decoded.withColumn("_reason", reason)
    return marked.where(F.col("_reason").isNull()), marked.where(F.col("_reason").isNotNull())


STORAGE = {
    # table: (decoder, attribute of Topics naming its source, unreadable timestamp rejects the row)
    "card_entries": (decode.scan_card_entry_topic, "card_entries", True),
    "account_entries": (decode.scan_account_entry_topic, "account_entries", True),
    "frauds": (decode.scan_fraud_topic, "frauds", False),
    "errors": (decode.scan_error_topic, "errors", False),
}


def start_store(spark: SparkSession, table: str, topic: str | DataFrame, target: str | tables.TableWriter, rejected_topic: str,
                checkpoint: str, available_now: bool = True, interval: str = "10 seconds",
                on_batch: Callable[[int], None] | None = None, max_files: int | None = None) -> StreamingQuery:
    """One topic into its table, stamped with the load time; rejections to ``rejected_topic``.

    ``on_batch(batch_id)`` runs after a batch is stored (for metrics or alerts); if
    it raises, the query stops and the batch is run again on restart, replacing
    its own output.
    """
    decoder, _, strict_time = STORAGE[table]
    write = tables.writer_to(target)
    raw = _stream(spark, topic, max_files)

    def batch(df: DataFrame, batch_id: int) -> None:
        rows, rejected = _stored(df, strict_time)
        write(rows, table, f"{table}-stream", batch_id)
        error_rows = rejected.select(F.lit(None).cast("timestamp").alias("timestamp"),
                                     F.lit(f"store_{table}").alias("step"),
                                     F.col("_reason").alias("description"), F.col("payload").alias("metadata"))
        publish.append_to_topic(publish.error_messages(error_rows), rejected_topic,
                                batch_id, STORAGE_WRITER + list(STORAGE).index(table))
        if on_batch is not None:
            on_batch(batch_id)

    return _start(raw, f"store_{table}", checkpoint, _decoding(decoder, batch), available_now, interval)


def run_storage(spark: SparkSession, topics: Topics | dict[str, DataFrame], target: str | tables.TableWriter, rejected_topic: str, checkpoint: str,
                available_now: bool = True, interval: str = "10 seconds",
                max_files: int | None = None) -> list[StreamingQuery]:
    """The storage job: the four processed topics into the four tables, or the given streams into the tables that name them."""
    return [start_store(spark, table, topics[table] if isinstance(topics, dict) else getattr(topics, attr), target, rejected_topic, checkpoint,
                        available_now, interval, max_files=max_files)
            for table, (_, attr, _) in STORAGE.items() if not isinstance(topics, dict) or table in topics]


# -- feeds straight to tables ------------------------------------------------

def start_card_tables(spark: SparkSession, card_feed: str | DataFrame, target: str | tables.TableWriter, checkpoint: str,
                      available_now: bool = True, interval: str = "10 seconds", max_files: int | None = None) -> StreamingQuery:
    """Card feed to the tables of card entries, travel alerts and errors, from one decode of each message."""
    write = tables.writer_to(target)

    def batch(card: DataFrame, batch_id: int) -> None:
        write(normalize.normalize_card(card), "card_entries", "card_feed", batch_id)
        write(errors.card_feed_errors(card), "errors", "card_feed", batch_id)
        legs = legs_of_batch(card, os.path.join(checkpoint, "stored_travel_anchors"), batch_id)
        try:
            write(travel.alerts(travel.measure_travel(legs)), "frauds", "card_feed", batch_id)
        finally:
            legs.unpersist()

    return _start(_stream(spark, card_feed, max_files), "card_tables", checkpoint, _decoding(decode.scan_card_feed, batch), available_now, interval)


BANK_FEEDS = {
    # feed: (decoder, normalizer, rejections)
    "tagged_feed": (decode.scan_tagged_feed, normalize.normalize_tagged, errors.tagged_feed_errors),
    "statement_feed": (decode.scan_statement_feed, normalize.normalize_statement, errors.statement_feed_errors),
}


def start_bank_tables(spark: SparkSession, name: str, feed: str | DataFrame, target: str | tables.TableWriter, checkpoint: str,
                      available_now: bool = True, interval: str = "10 seconds", max_files: int | None = None) -> StreamingQuery:
    """One bank's feed (``tagged_feed`` or ``statement_feed``) to the tables of account entries and errors."""
    decoder, normalizer, rejections = BANK_FEEDS[name]
    write = tables.writer_to(target)

    def batch(decoded: DataFrame, batch_id: int) -> None:
        write(normalizer(decoded), "account_entries", name, batch_id)
        write(rejections(decoded), "errors", name, batch_id)

    return _start(_stream(spark, feed, max_files), f"{name}_tables", checkpoint, _decoding(decoder, batch), available_now, interval)


def run_feeds_to_tables(spark: SparkSession, feeds: dict[str, str | DataFrame], target: str | tables.TableWriter, checkpoint: str,
                        available_now: bool = True, interval: str = "10 seconds", max_files: int | None = None) -> list[StreamingQuery]:
    """The three raw feeds, named as in ``sources.topics.RAW_FEEDS``, all the way into the four tables."""
    how = {"available_now": available_now, "interval": interval, "max_files": max_files}
    return [start_card_tables(spark, feeds["card_feed"], target, checkpoint, **how),
            *(start_bank_tables(spark, name, feeds[name], target, checkpoint, **how) for name in BANK_FEEDS)]


# -- unusual purchases ---------------------------------------------------------

def start_unusual_purchases(spark: SparkSession, card_feed: str | DataFrame, target: str, checkpoint: str, factor: int = spending.FACTOR,
                            history: int = spending.HISTORY, available_now: bool = True, interval: str = "10 seconds",
                            max_files: int | None = None) -> StreamingQuery:
    """Purchases far above what their account spent before, into ``target/unusual_purchases``; see :mod:`ledgerflow.operators.spending`.

    Each account's number and total of purchases are kept across batches and restarts. Messages
    must reach the stream in seq order across batches.
    """
    state = AccountState(os.path.join(checkpoint, "spending"), spending.HISTORY_SCHEMA)

    def batch(card: DataFrame, batch_id: int) -> None:
        purchases = spending.card_purchases(card)
        before = state.before(purchases, batch_id).persist()
        try:
            found = spending.unusual_purchases(purchases, before, factor, history)
            found.write.mode("overwrite").parquet(os.path.join(target, "unusual_purchases", f"batch-{batch_id:012d}"))
            state.save(spending.histories(purchases, before), batch_id)
        finally:
            before.unpersist()

    return _start(_stream(spark, card_feed, max_files), "unusual_purchases", checkpoint, _decoding(decode.scan_card_feed, batch), available_now, interval)


# -- invoices -------------------------------------------------------------

def start_monthly_invoices(spark: SparkSession, card_feed: str | DataFrame, target: str, checkpoint: str,
                           available_now: bool = True, interval: str = "10 seconds",
                           max_files: int | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Running monthly card totals; each batch rewrites the current totals (late rows included)."""
    card = decode.scan_card_feed(_stream(spark, card_feed, max_files))
    totals = invoices.monthly_invoices(normalize.normalize_card(card))
    path = os.path.join(target, "monthly_invoices")

    def batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(path)

    return _start(totals, "monthly_invoices", checkpoint, batch, available_now, interval, output_mode="complete",
                  state_partitions=state_partitions)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query (available-now queries stop by themselves); raise the first failure."""
    for query in queries:
        query.awaitTermination()
