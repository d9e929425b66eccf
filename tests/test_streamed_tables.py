"""Jobs that stream feeds into tables: any source and target, state between batches, stops and repeated batches."""

import datetime as dt
import os
import tempfile
import threading
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgerflow.operators import reports, spending
from ledgerflow.plans import feeds, streams, travel
from ledgerflow.schemas import TABLES, TOPIC
from ledgerflow.sinks import tables
from ledgerflow.sources.topics import RAW_FEEDS, kafka_rows_as_topic, read_topic, topic_path
from ledgerflow.streaming import jobs
from ledgerflow.streaming.account_state import AccountState
from ledgerflow.streaming.travel_state import legs_of_batch


def rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def land(topic, folder, pieces, first=0, last=None):
    """Write a topic's messages in seq order as files that arrive one after the other."""
    low, high = topic.agg(F.min("seq"), F.max("seq")).first()
    step = (high - low) // pieces + 1
    for i in range(first, pieces if last is None else last):
        topic.where(f"seq >= {low + i * step} AND seq < {low + (i + 1) * step}").coalesce(1).write.parquet(f"{folder}/piece={i:03}")


def batch_tables(spark, data_dir):
    return {"card_entries": feeds.normalize_card_feed(spark, data_dir), "account_entries": feeds.merge_account_ledgers(spark, data_dir),
            "frauds": travel.detect_impossible_travel(spark, data_dir), "errors": feeds.raw_feed_errors(spark, data_dir).select("timestamp", "step", "description", "metadata")}


def test_state_keeps_accounts_and_touches_only_their_buckets(spark):
    root = fresh()
    state = AccountState(root, "account string, n long", bucket_accounts=20)
    frame = lambda pairs: spark.createDataFrame(pairs, "account string, n long")
    known = {}
    for batch in range(8):
        new = {f"a{i}": batch for i in range(batch * 30, batch * 30 + 50)}
        for _ in range(2 if batch in (0, 3) else 1):  # these batches run twice
            wanted = frame(list(new.items()) * 2)
            assert {r.account: r.n for r in state.before(wanted, batch).collect()} == {k: known[k] for k in new if k in known}
            state.save(frame(list(new.items())), batch)
        known |= new
    files = lambda: {os.path.join(folder, f) for folder, _, found in os.walk(root) for f in found if f.endswith(".parquet") and "layout" not in folder}
    before = files()
    state.save(frame([("a7", 99)]), 8)
    assert len({os.path.dirname(os.path.dirname(f)) for f in before ^ files()}) == 1
    assert {r.account: r.n for r in state.before(frame(list(known.items())), 9).collect()} == known | {"a7": 99}


def test_first_batch_is_not_joined_with_state(spark, capsys):
    state = AccountState(fresh(), "account string, n long")
    arrived = spark.createDataFrame([("a", 1), ("a", 2), (None, 3)], "account string, n long")
    purchases = state.before(arrived, 0).unionByName(arrived)
    assert rows(purchases) == rows(arrived)
    capsys.readouterr()
    purchases.explain()
    plan = capsys.readouterr().out
    assert not any(step in plan for step in ("Join", "Exchange", "Union"))
    state.save(arrived.where("n > 1"), 0)
    assert rows(state.before(arrived, 1)) == {("a", 2): 1}


def test_anchors_are_worked_out_once_before_they_are_saved(spark, monkeypatch, capsys):
    # Made-up purchases: a stays at one place, b moves, messages 4 and 5 come twice, c has no place.
    purchase = "seq long, account string, time timestamp, lat double, lon double, title string, description string, subcategory string, malformed boolean"
    at = lambda seq, account, minute, lat: (seq, account, dt.datetime(2024, 1, 1, 0, minute), lat, 1.0, f"t{seq}", None, "card_present", False)
    batches = [[at(1, "a", 1, 1.0), at(2, "a", 2, 1.0), at(3, "b", 3, 1.0), *[at(4, "b", 4, 2.0)] * 2, at(9, "c", 5, None)],
               [*[at(5, "b", 6, 3.0)] * 2, at(6, "d", 7, 1.0)], [], [at(7, "a", 8, 2.0), at(8, "b", 9, 2.0)]]
    saved, save, root = [], AccountState.save, fresh()

    def watched(state, changed, batch_id):
        capsys.readouterr()
        changed.explain()
        saved.append((capsys.readouterr().out, {r.account: r.seq for r in changed.collect()}))
        save(state, changed, batch_id)

    monkeypatch.setattr(AccountState, "save", watched)
    found = []
    for batch_id, rows_in in enumerate(batches):
        legs = legs_of_batch(spark.createDataFrame(rows_in, purchase), root, batch_id)
        found.append(sorted((r.account, r.anchor_seq, r.seq) for r in legs.collect()))
        legs.unpersist()
    assert found == [[("b", 3, 4)], [("b", 4, 5)], [], [("a", 1, 7), ("b", 5, 8)]]
    assert [anchors for _, anchors in saved] == [{"a": 1, "b": 4}, {"b": 5, "d": 6}, {}, {"a": 7, "b": 8}]
    assert not any("Aggregate" in plan or "Exchange" in plan for plan, _ in saved)


@pytest.mark.parametrize("pieces", [1, 3, 20])
def test_unusual_purchases_do_not_depend_on_batches(spark, sf0001, pieces):
    work, card = fresh(), feeds.card_feed(spark, sf0001)
    history, expected = {}, set()
    for r in sorted(spending.card_purchases(card).collect(), key=lambda r: r.seq):
        n, total = history.get(r.account, (0, 0))
        if n >= 5 and r.value * n > 3 * total:
            expected.add((r.seq, r.account, r.time, r.value, r.description, n, total))
        history[r.account] = n + 1, total + r.value
    source = read_topic(spark, topic_path(sf0001, "card_feed"))
    for first, last in [(0, pieces // 2), (pieces // 2, pieces)]:  # the job stops in between
        if first < last:
            land(source, f"{work}/landing", pieces, first, last)
            jobs.await_all([jobs.start_unusual_purchases(spark, f"{work}/landing", work, f"{work}/checkpoints", factor=3, history=5, max_files=1)])
    found = spark.read.option("recursiveFileLookup", "true").parquet(f"{work}/unusual_purchases")
    assert expected and {(*r[:6], int(r[6])) for r in found.collect()} == expected


def test_feeds_reach_tables_across_stops_and_a_repeated_batch(spark, sf0001):
    work = fresh()
    failed = []

    def failing(df, table, writer, batch_id):
        tables.store(df, f"{work}/tables", table, writer, batch_id)
        # A made-up crash after part of the second batch was stored: the batch runs again.
        if batch_id == 1 and table == "errors" and writer not in failed:
            failed.append(writer)
            raise RuntimeError("made-up failure")

    for i in range(3):
        for name in RAW_FEEDS:
            land(read_topic(spark, topic_path(sf0001, name)), f"{work}/{name}", 3, i, i + 1)
        for _ in range(2):
            queries = jobs.run_feeds_to_tables(spark, {name: f"{work}/{name}" for name in RAW_FEEDS}, failing, f"{work}/checkpoints")
            for query in queries:
                try:
                    query.awaitTermination()
                except StreamingQueryException:
                    assert i == 1
    assert sorted(failed) == sorted(RAW_FEEDS)
    for name, expected in batch_tables(spark, sf0001).items():
        assert rows(tables.read_table(spark, f"{work}/tables", name).drop("created_at")) == rows(expected), name


def test_broker_records_reach_a_database(spark, sf0001):
    # Files with a broker's columns stand in for its records, and dictionaries of rows for a database.
    work, stored, lock = fresh(), {name: [] for name in TABLES}, threading.Lock()
    for name in RAW_FEEDS:
        (read_topic(spark, topic_path(sf0001, name)).select(F.col("seq").alias("offset"), F.col("published_at").alias("timestamp"), F.col("payload").cast("binary").alias("value"))
         .write.parquet(f"{work}/{name}"))
    streams_in = {name: kafka_rows_as_topic(spark.readStream.schema("offset long, timestamp timestamp, value binary").parquet(f"{work}/{name}")) for name in RAW_FEEDS}

    def execute(statement):
        table, label = statement.split()[2], statement.split("'")[1]
        with lock:
            stored[table] = [r for r in stored[table] if r.load_batch != label]

    def append(df, table):
        found = df.collect()
        with lock:
            stored[table].extend(found)

    database = tables.Database(execute, append)
    twice = lambda df, table, writer, batch_id: [database(df, table, writer, batch_id) for _ in range(2)]
    queries = jobs.run_feeds_to_tables(spark, streams_in, twice, f"{work}/checkpoints")
    for query in queries:
        query.awaitTermination()
    for name, expected in batch_tables(spark, sf0001).items():
        columns = expected.columns
        assert Counter(tuple(tuple(v) if isinstance(v, list) else v for v in (r[c] for c in columns)) for r in stored[name]) == rows(expected), name
        assert len({(r.load_batch, r.load_row) for r in stored[name]}) == len(stored[name]) and all(r.created_at for r in stored[name])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_months_add_up(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert rows(streams.feeds_to_tables_job(spark, data_dir)) == rows(reports.stored_by_month(batch_tables(spark, data_dir)))


def test_processing_and_storage_take_streams(spark, sf0001):
    # A writer of a user's own, which keeps the rows it gets.
    work, kept = fresh(), []
    read_topic(spark, topic_path(sf0001, "fraud_topic")).write.parquet(f"{work}/topic")
    source = spark.readStream.schema(TOPIC).parquet(f"{work}/topic")
    jobs.await_all(jobs.run_storage(spark, {"frauds": source}, lambda df, *_: kept.extend(df.select("policy", "source_events").collect()), f"{work}/rejected", f"{work}/checkpoints"))
    assert len(kept) == feeds.fraud_topic(spark, sf0001).where("NOT malformed").count()
