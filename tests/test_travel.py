import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.operators import anchor_scan, travel
from ledgerflow.sources.decode import scan_card_feed
from tests.helpers import purchase, topic

# Purchase sequences (place, seconds) with the alert count in default and whole-unit mode.
CASES = {
    "fast_trip": ([("OSLO", 0), ("LISBON", 3600)], 1, 1),
    "plausible_trip": ([("OSLO", 0), ("GOTHENBURG", 3600)], 0, 0),
    "whole_hours_overstate": ([("OSLO", 0), ("BERLIN", 7140)], 0, 1),
    "under_an_hour": ([("OSLO", 0), ("LISBON", 1800)], 1, 0),
    "anchor_stays_at_first_of_a_stay": ([("OSLO", 0), ("OSLO", 36000), ("LISBON", 39600)], 0, 0),
    "sub_second_purchase_skipped": ([("OSLO", 0), ("LISBON", 0.5), ("LISBON", 3600)], 1, 1),
    "both_later_purchases_skipped": ([("OSLO", 0), ("LISBON", 0), ("OSLO", 3600)], 0, 0),
    "late_purchase_becomes_anchor": ([("OSLO", 7200), ("LISBON", 0), ("OSLO", 3600)], 1, 1),
    "alerting_purchase_becomes_anchor": ([("OSLO", 0), ("LISBON", 3600), ("OSLO", 7200)], 2, 2),
    "just_above_limit": ([("OSLO", 0), ("LISBON", 16429)], 1, 1),
    "just_below_limit": ([("OSLO", 0), ("LISBON", 16430)], 0, 1),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_travel_cases(spark, case):
    events, default_alerts, compat_alerts = CASES[case]
    card = scan_card_feed(topic(spark, [purchase(p, s) for p, s in events]))
    assert travel.detect_impossible_travel(card).count() == default_alerts
    assert travel.detect_impossible_travel(card, compat=True).count() == compat_alerts


def test_online_purchase_is_ignored(spark):
    card = scan_card_feed(topic(spark, [purchase("OSLO", 0), purchase("LISBON", 3600, subcategory="card_not_present")]))
    assert travel.detect_impossible_travel(card).count() == 0


def test_state_is_per_account(spark):
    card = scan_card_feed(topic(spark, [purchase("OSLO", 0, account="a"), purchase("LISBON", 3600, account="b")]))
    assert travel.detect_impossible_travel(card).count() == 0


def test_evidence_lists_current_purchase_first(spark):
    card = scan_card_feed(topic(spark, [purchase("OSLO", 0, title="food", description="first"),
                                        purchase("LISBON", 3600, title=None, description="second")]))
    row = travel.detect_impossible_travel(card).collect()[0]
    assert row.policy == "speed_geolocation"
    assert row.source_events == ["(null) second", "(food) first"]


def sequential_legs(rows):
    """Sequential model: the rule applied one account at a time, in seq order."""
    by_account = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        by_account.setdefault(r[0], []).append(r[1:])
    legs = set()
    for account, seq_rows in by_account.items():
        found, _ = anchor_scan.run(seq_rows)
        legs.update((account, cur[0], anc[0]) for cur, anc in found)
    return legs


def partitioned_legs(spark, rows, partitions):
    df = spark.createDataFrame(rows, "account string, seq long, t_us long, lat double, lon double, "
                                     "title string, description string")
    card = df.select(F.lit(False).alias("malformed"), "account", "seq",
                     F.timestamp_micros("t_us").alias("time"), "lat", "lon", "title", "description",
                     F.lit("card_present").alias("subcategory"))
    legs = travel.pair_with_anchor(card, partitions=partitions)
    return {(r.account, r.seq, r.anchor_seq) for r in legs.select("account", "seq", "anchor_seq").collect()}


def random_rows(seed, n=600, accounts=("hot", "b", "c")):
    """Made-up purchases: a busy account, repeated places, sub-second pairs and late rows."""
    rnd = random.Random(seed)
    places = [(0.0, 0.0), (1.0, 1.0), (5.0, 5.0), (20.0, 20.0)]
    rows, clock = [], {a: 0 for a in accounts}
    for seq in range(n):
        account = "hot" if rnd.random() < 0.6 else rnd.choice(accounts)
        clock[account] += rnd.choice([0, 300_000, 999_999, 1_000_000, 3_600_000_000, 36_000_000_000])
        t = clock[account] - (rnd.choice([0, 0, 0, 7_200_000_000]))
        lat, lon = rnd.choice(places)
        rows.append((account, seq * 3, t, lat, lon, "t", f"d{seq}"))
    return rows


@pytest.mark.parametrize("partitions", [1, 5, 23, 64])
def test_partitioned_scan_matches_sequential_model(spark, partitions):
    rows = random_rows(7)
    assert partitioned_legs(spark, rows, partitions) == sequential_legs(rows)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 6), st.sampled_from([0, 1, 2])),
                min_size=1, max_size=60),
       st.integers(1, 12))
def test_partitioned_scan_property(spark, events, partitions):
    # Times in half seconds so that sub-second gaps and exact repeats are common.
    rows = [(acct, i, half * 500_000, float(place), float(place), "t", "d")
            for i, (acct, half, place) in enumerate(events)]
    assert partitioned_legs(spark, rows, partitions) == sequential_legs(rows)


def test_scan_on_feed_matches_sequential_model(spark, sf001):
    from ledgerflow.plans.feeds import card_feed

    card = card_feed(spark, sf001)
    cand = travel.travel_candidates(card).collect()
    rows = [(r.account, r.seq, r.t_us, r.lat, r.lon, r.title, r.description) for r in cand]
    expected = sequential_legs(rows)
    legs = travel.pair_with_anchor(card, partitions=37).select("account", "seq", "anchor_seq").collect()
    assert {(r.account, r.seq, r.anchor_seq) for r in legs} == expected


def test_legs_do_not_depend_on_how_tasks_are_merged(spark, sf001):
    from ledgerflow.plans.feeds import card_feed

    legs = travel.pair_with_anchor(card_feed(spark, sf001), partitions=16).select("account", "seq", "anchor_seq")
    rows = lambda df: sorted(df.collect())
    alone = rows(legs)
    assert alone
    assert rows(legs.coalesce(1)) == alone
    assert rows(legs.coalesce(4)) == alone
    other = spark.createDataFrame([("other", 0, 0)] * 5, legs.schema).repartition(5)
    assert rows(other.union(legs).where("account != 'other'")) == alone


def _transfer(heads, incoming):
    for _, row, exit_if_entered in heads:
        if not anchor_scan.skips(incoming, row):
            return exit_if_entered
    return incoming


row_strategy = st.tuples(st.integers(0, 8), st.sampled_from([0, 1, 2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(row_strategy, min_size=1, max_size=40), st.integers(0, 8), st.sampled_from([0, 1, 2, 3]))
def test_head_summary_transfers_any_incoming_anchor(events, in_half, in_place):
    # Half-second clock and few places, so skips by place and by time both occur.
    rows = [(i, half * 500_000, float(place), float(place), "t", "d") for i, (half, place) in enumerate(events)]
    tracker, anchor = anchor_scan.HeadTracker(), None
    for row in rows:
        if anchor is None or not anchor_scan.skips(anchor, row):
            anchor = row
        tracker.advance(row, anchor)
    heads = tracker.heads(anchor)
    incoming = (-1, in_half * 500_000, float(in_place), float(in_place), "t", "d")
    _, expected = anchor_scan.run(rows, incoming)
    assert _transfer(heads, incoming) == expected
    _, fresh = anchor_scan.run(rows)
    assert heads[0][2] == fresh


def test_event_time_order(spark):
    # Made-up purchases arriving out of time order. By arrival: OSLO@7200, LISBON@0, OSLO@3600 gives two legs.
    # By event time: LISBON@0, OSLO@3600 (a leg), OSLO@7200 (same place as its anchor, skipped).
    card = scan_card_feed(topic(spark, [purchase("OSLO", 7200), purchase("LISBON", 0), purchase("OSLO", 3600)]))
    by_arrival = travel.pair_with_anchor(card).select("seq", "anchor_seq").collect()
    by_time = travel.pair_with_anchor(card, order_by="time").select("seq", "anchor_seq").collect()
    assert sorted(tuple(r) for r in by_arrival) == [(1, 0), (2, 1)]
    assert sorted(tuple(r) for r in by_time) == [(2, 1)]
