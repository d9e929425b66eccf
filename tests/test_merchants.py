"""Household, merchant, subscription and alert reports against plain Python over made-up and given tables."""

import datetime as dt
import json
import random
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerflow.operators import merchants, reports, spending
from ledgerflow.plans import feeds, ledgers, travel
from ledgerflow.schemas import ACCOUNT_ENTRY
from ledgerflow.sources.decode import scan_card_feed, scan_fraud_topic
from ledgerflow.sources.topics import read_topic, topic_path
from tests.helpers import topic


def rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def most_pairs(sent, received):
    """The largest pairing of outgoing with incoming entries of other banks, by augmenting paths."""
    partner = {}

    def place(i, tried):
        for j, bank in enumerate(received):
            if bank != sent[i] and j not in tried:
                tried.add(j)
                if j not in partner or place(partner[j], tried):
                    partner[j] = i
                    return True
        return False

    return sum(place(i, set()) for i in range(len(sent)))


def test_household_transfers_are_the_largest_pairing(spark):
    rng = random.Random(2)
    # Made-up entries of three banks with few days and values, so that ties abound.
    entries = [(rng.choice([None, dt.datetime(2023, 12, 31), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)]), rng.choice([-5, 0, 7, 7, 9, 2**62]),
                rng.choice(["IN", "OUT"]), None, rng.choice("abc"), None) for _ in range(300)]
    groups, expected = defaultdict(list), defaultdict(lambda: [0, 0, 0, 0])
    for at, value, way, _, bank, _ in entries:
        if at:
            groups[at, value].append((way, bank))
            expected[at.year, at.month][way == "OUT"] += value
    for (at, value), group in groups.items():
        pairs = most_pairs([b for w, b in group if w == "OUT"], [b for w, b in group if w == "IN"]) if value > 0 else 0
        expected[at.year, at.month][2] += pairs
        expected[at.year, at.month][3] += pairs * value
    got = reports.household_cash_flow(spark.createDataFrame(entries, ACCOUNT_ENTRY)).collect()
    assert {tuple(map(int, r)) for r in got} == {(*month, i - t, o - t, i - o, n, t) for month, (i, o, n, t) in expected.items()}


def test_recurring_charges_end_at_gaps_and_double_months(spark):
    charge = lambda month, day=3, who="a", shop="Gym", amount=100, note=0: json.dumps(
        {"account": who, "time": f"{month}-{day:02}T09:00:00Z", "description": shop, "amount": amount, "n": note})
    # Made-up charges: a run over the turn of the year, a double month, a gap, and copies of one message.
    payloads = [charge("2023-11"), charge("2023-12", amount=90), charge("2024-01"), charge("2024-01"), charge("2024-02"), charge("2024-02", 4),
                charge("2024-03"), charge("2024-04"), charge("2024-06"), charge("2024-07"), charge("2024-08", shop=" Gym "), charge("2024-09", amount=-1),
                charge("2024-01", who="b", shop="Café"), charge("2024-02", who="b", shop="Café"), charge("2024-03", who="b", shop="Café"), charge("2024-03", who="b", note=1)]
    got = merchants.recurring_card_charges(scan_card_feed(topic(spark, payloads)))
    day = lambda year, month: dt.date(year, month, 1)
    assert rows(got) == Counter([("a", "Gym", day(2023, 11), day(2024, 1), 3, 290, 90, 100), ("a", "Gym", day(2024, 6), day(2024, 8), 3, 300, 100, 100),
                                 ("b", "Café", day(2024, 1), day(2024, 3), 3, 300, 100, 100)])


def plain_directory(card):
    places = defaultdict(list)
    for r in card:
        if not r.malformed and r.lat is not None and r.lon is not None:
            places[r.lat + 0.0, r.lon + 0.0].append(r)
    usual = lambda values: min(((-n, v) for v, n in Counter(v for v in values if v is not None).items()), default=(0, None))[1]
    clean = lambda text: None if text is None else unicodedata.normalize("NFC", text).strip()
    return Counter((*place, usual(clean(r.description) for r in found), usual(r.title for r in found), len({r.description for r in found} - {None}), len(found),
                    len({r.account for r in found} - {None}), sum(r.amount or 0 for r in found)) for place, found in places.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merchant_directory_equals_plain_counts(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert rows(ledgers.merchant_directory(spark, data_dir)) == plain_directory(feeds.card_feed(spark, data_dir).collect())


def test_merchant_directory_ties_spellings_and_nulls(spark):
    place = lambda lat, text, title, amount: json.dumps({"description": text, "title": title, "amount": amount, "details": {"lat": lat, "lon": 1.0}})
    payloads = [place(0.0, "Café", "b", 5), place(-0.0, "Café ", "a", None), place(0.0, "Bar", None, -7), place(0.0, "Bar", None, 1), place(2.0, None, None, None)]
    card = scan_card_feed(topic(spark, payloads))
    assert rows(merchants.merchant_directory(card)) == Counter([(0.0, 1.0, "Bar", "a", 3, 4, 0, -1), (2.0, 1.0, None, None, 0, 1, 0, 0)]) == plain_directory(card.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_common_purchase_points_equal_plain_search(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    first = {}
    for r in travel.impossible_travel_details(spark, data_dir).collect():
        first[r.account] = min(r.seq, first.get(r.account, r.seq))
    used, exposed = defaultdict(set), defaultdict(set)
    for r in feeds.card_feed(spark, data_dir).where("subcategory = 'card_present' AND account IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND time IS NOT NULL").collect():
        place = r.lat + 0.0, r.lon + 0.0
        used[place].add(r.account)
        if r.seq < first.get(r.account, -1):
            exposed[place].add(r.account)
    assert exposed
    expected = Counter((*place, len(used[place]), len(found), len(found) / len(used[place])) for place, found in exposed.items())
    assert rows(ledgers.common_purchase_points(spark, data_dir)) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alert_delivery_audit_equals_multiset_difference(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = ledgers.alert_delivery_audit(spark, data_dir).collect()
    key = lambda r: (r.policy, None if r.source_events is None else tuple(r.source_events))
    implied = Counter(map(key, travel.detect_impossible_travel(spark, data_dir).collect()))
    delivered = Counter(map(key, scan_fraud_topic(read_topic(spark, topic_path(data_dir, "travel_alert_topic"))).where("NOT malformed").collect()))
    assert {key(r): (r.implied, r.delivered, r.lost, r.extra) for r in got} == {
        k: (implied[k], delivered[k], max(implied[k] - delivered[k], 0), max(delivered[k] - implied[k], 0)) for k in implied | delivered if implied[k] != delivered[k]}
    assert sum(r.lost - r.extra for r in got) == implied.total() - delivered.total()


@pytest.mark.parametrize("chunk", [1, 7, 1 << 20])
def test_spending_history_of_busy_accounts(spark, chunk):
    rng = random.Random(chunk)
    # Made-up purchases; account "a" has half of them, and two accounts bring a history along.
    purchases = [(3 * i, rng.choice("aaabcd"), rng.choice([1, 5, 2**62])) for i in range(200)]
    history = {"a": (40, 10**20), "z": (1, 1)}
    before = spark.createDataFrame([(k, n, Decimal(total)) for k, (n, total) in history.items()], spending.HISTORY_SCHEMA)
    expected = {}
    for seq, account, value in purchases:
        n, total = history.get(account, (0, 0))
        expected[seq] = n, total
        history[account] = n + 1, total + value
    df = spark.createDataFrame(purchases, "seq long, account string, value long").repartition(3)
    assert {r.seq: (r.earlier_purchases, int(r.earlier_total)) for r in spending.with_history(df, before, chunk).collect()} == expected
    assert {r.account: (r.purchases, int(r.total)) for r in spending.histories(df, before).collect()} == history
