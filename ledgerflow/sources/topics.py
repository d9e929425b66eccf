"""Message topics stored as tables of ``(seq, published_at, payload)``.

A topic is the arrival-ordered log of one message type. ``seq`` is the arrival
order; the payload is one JSON text as the producer sent it. Topics are read as
Parquet, either whole (backfill), after a saved position, or as a stream whose
files arrive over time. Only ``seq`` orders a topic: not ``published_at`` and not
any time inside the payload.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.schemas import TOPIC

RAW_FEEDS = ("card_feed", "tagged_feed", "statement_feed")
PROCESSED_TOPICS = ("card_entry_topic", "account_entry_topic", "fraud_topic", "error_topic")
ALL_TOPICS = RAW_FEEDS + PROCESSED_TOPICS

# The bits of seq from here on name the writer; a topic with one producer only has writer 0.
WRITER_SHIFT = 59


def topic_path(data_dir: str, topic: str) -> str:
    """Location of a topic table inside a data folder."""
    return os.path.join(data_dir, f"{topic}.parquet")


def read_topic(spark: SparkSession, path: str, spread: bool = True) -> DataFrame:
    """The whole topic as ``(seq, published_at, payload)``; Parquet pushes filters on seq.

    A topic is one Parquet file or a folder of batch sub-folders written by a
    publisher; both are read the same way. Decoding JSON is the expensive step
    after the scan, so with ``spread`` an input with too few splits for its messages
    (a few files with large row groups) is spread first; see :func:`spread_over_cores`.
    An input with enough splits is read as it is.
    """
    topic = spark.read.schema(TOPIC).option("recursiveFileLookup", "true").parquet(path)
    return spread_over_cores(topic) if spread else topic


# Messages per task when a topic that would leave cores idle is spread for decoding.
MESSAGES_PER_SPLIT = 10_000
# A task never gets many more messages than this, however large the topic is.
MOST_PER_SPLIT = 100_000


def spread_over_cores(topic: DataFrame, per_split: int = MESSAGES_PER_SPLIT, most: int = MOST_PER_SPLIT) -> DataFrame:
    """Hash-partition a topic by seq where its own partitions are too few.

    A topic gets one partition per ``per_split`` messages until every core has one, and
    more once these would hold over ``most`` messages each, so a task's share stops growing
    with the topic. A topic that has that many partitions is left as it is. The messages are
    counted from the Parquet footers (those of a broker are read for it); an explicit count
    also stays fixed when the result is cached.
    """
    cores = topic.sparkSession.sparkContext.defaultParallelism
    messages = topic.count()
    wanted = max(1, min(cores, -(-messages // per_split)), -(-messages // most))
    return topic.repartition(wanted, F.col("seq")) if wanted > topic.rdd.getNumPartitions() else topic


def latest_positions(messages: DataFrame) -> dict[int, int]:
    """The highest seq of each writer (16 at most) among ``messages``: where to go on reading next time."""
    writer = F.shiftright("seq", WRITER_SHIFT)
    return {row.writer: row.seq for row in messages.groupBy(writer.alias("writer")).agg(F.max("seq").alias("seq")).collect()}


def read_topic_since(spark: SparkSession, path: str, position: int | dict[int, int] | None = None) -> DataFrame:
    """Messages after a saved position (every message when there is none), in seq order.

    Where several writers append to a topic, each numbers its own messages, so a position is
    the dictionary that :func:`latest_positions` gives; a writer it does not name is read from
    its start. A single number stands for its own writer alone.

    Nothing is decoded or dropped: malformed, null and repeated payloads all come
    back as stored. The filter reaches the Parquet scan, so row groups entirely at
    or before the position are skipped.
    """
    topic = read_topic(spark, path, spread=False)
    if isinstance(position, int):
        position = {position >> WRITER_SHIFT: position}
    for writer, seq in (position or {}).items():
        topic = topic.where((F.col("seq") > seq) | (F.col("seq") < writer << WRITER_SHIFT))
    return topic.select("seq", "payload").orderBy("seq")


def stream_topic(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic folder as a stream: each new Parquet file is a batch of arrivals.

    Files must be written in seq order; the stream source lists them by
    modification time. Within one batch the rows carry ``seq`` for ordering.
    """
    reader = spark.readStream.schema(TOPIC).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_source_path(path))


def stream_source_path(path: str) -> str:
    """A stream source needs a folder or a pattern; a single table file becomes a one-file pattern."""
    if path.endswith(".parquet") and not os.path.isdir(path.removeprefix("file:")):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                       starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic as a topic stream: offset as seq, broker time as published_at, value as payload.

    Offsets order a topic only within one Kafka partition; the travel check needs
    each account's messages in one partition, i.e. a topic keyed by account.
    Requires the Spark Kafka connector on the classpath.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return kafka_rows_as_topic(raw)


def kafka_rows_as_topic(records: DataFrame) -> DataFrame:
    """Kafka source rows (offset, timestamp, value bytes) as topic rows; the value is read as UTF-8."""
    return records.select(F.col("offset").alias("seq"), F.col("timestamp").alias("published_at"),
                          F.col("value").cast("string").alias("payload"))
