"""Month-end closes and trips away from home against plain Python over made-up and given tables."""

import datetime as dt
import json
import math
import random
from collections import Counter, defaultdict

import pytest

from ledgerflow.operators import closing, trips
from ledgerflow.plans import feeds, ledgers
from ledgerflow.schemas import TOPIC
from ledgerflow.sinks import closes
from ledgerflow.sources import decode
from tests.helpers import topic


def month(at):
    return at.year, at.month


def plain_closes(entries):
    """Rows of (ledger, timestamp, published_at, cents) to totals by ledger and month of booking."""
    found = defaultdict(lambda: [0, 0, 0, 0])
    for ledger, at, published, cents in entries:
        if at is not None:
            booked = max(month(at), month(published or at))
            late = booked > month(at)
            for k, more in enumerate((1, cents, late, cents * late)):
                found[ledger, *booked][k] += more
    return {(*key, *map(int, values)) for key, values in found.items()}


def as_numbers(rows):
    return {(r.ledger, *map(int, r[1:])) for r in rows}


def test_a_later_close_adds_months_and_changes_none(spark, tmp_path):
    rng = random.Random(3)
    day = lambda: dt.datetime(2023, 11, 1) + dt.timedelta(days=rng.randrange(150))
    # Made-up messages of three feeds; some come out before the date they name, some months later.
    sent = [(rng.choice("cts"), day(), day(), rng.choice([-7, 0, 5, 2**62])) for _ in range(300)]

    def feed(kind, payload):
        return spark.createDataFrame([(i, published, payload(at, cents)) for i, (k, at, published, cents) in enumerate(sent) if k == kind], TOPIC)

    def booked(until):
        card = feed("c", lambda at, cents: json.dumps({"time": f"{at:%Y-%m-%dT%H:%M:%SZ}", "amount": cents}))
        tagged = feed("t", lambda at, cents: json.dumps({"strikethrough": False, "tags": ["money-in"], "postDate": f"{at:%Y-%m-%d}", "amount": cents % 1000}))
        statement = feed("s", lambda at, cents: json.dumps({"saldoDia": False, "ePositivo": False, "dataLancamento": f"{at:%d/%m/%Y}", "valorLancamento": "1.000,50"}))
        arrived = [topic.where(f"published_at < '{until}'") for topic in (card, tagged, statement)]
        return closing.booked_entries(decode.scan_card_feed(arrived[0]), decode.scan_tagged_feed(arrived[1]), decode.scan_statement_feed(arrived[2]))

    ledger = {"c": ("card", lambda cents: cents), "t": ("nubank", lambda cents: cents % 1000 * 100), "s": ("itau", lambda cents: -100050)}
    expected = plain_closes((ledger[k][0], at, published, ledger[k][1](cents)) for k, at, published, cents in sent)
    target = str(tmp_path / "closed")
    assert closes.closed_months(spark, target).count() == 0
    for until in (dt.date(2024, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 3, 1), dt.date(2025, 1, 1)):
        closes.close_months(booked(until), target, until)
        rows = closes.closed_months(spark, target).collect()
        assert len(rows) == len(as_numbers(rows))
        assert as_numbers(rows) == {r for r in expected if r[1:3] < month(until)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_closed_months_hold_every_entry(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = ledgers.month_end_close_job(spark, data_dir).collect()
    card = feeds.card_feed(spark, data_dir).where("NOT malformed AND amount IS NOT NULL").select("time", "published_at", "amount").collect()
    assert card and {r for r in as_numbers(rows) if r[0] == "card"} == plain_closes(("card", *r) for r in card)
    banks = Counter()
    for r in feeds.merge_account_ledgers(spark, data_dir).where("timestamp IS NOT NULL").collect():
        banks[r.account] += r.value if r.way == "IN" else -r.value
    assert {name: sum(int(r.total) for r in rows if r.ledger == name) for name in banks} == banks


def km(a, b):
    (lat1, lon1), (lat2, lon2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def plain_trips(purchases):
    accounts, found = defaultdict(list), {}
    for r in purchases:
        accounts[r.account].append(r)
    for account, own in accounts.items():
        home = min((-n, place) for place, n in Counter((r.lat + 0.0, r.lon + 0.0) for r in own).items())[1]
        trip = None
        for r in sorted(own, key=lambda r: (r.time, r.seq)):
            far = km(home, (r.lat, r.lon))
            if far <= 100:
                trip = None
                continue
            if trip is None:
                trip = found[r.seq] = [account, r.time, r.time, 0, 0, 0.0]
            trip[2:] = [r.time, trip[3] + 1, trip[4] + (r.amount or 0), max(trip[5], far)]
    return found


def check_trips(got, card):
    purchases = card.where("subcategory = 'card_present' AND account IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND time IS NOT NULL").collect()
    expected = plain_trips(purchases)
    rows = {r.first_seq: r for r in got.collect()}
    assert expected and rows.keys() == expected.keys()
    for seq, trip in expected.items():
        r = rows[seq]
        assert [r.account, r.start_time, r.end_time, r.purchases, int(r.total)] == trip[:5] and r.farthest_km == pytest.approx(trip[5])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trips_equal_a_plain_walk(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    check_trips(ledgers.card_trip_costs(spark, data_dir), feeds.card_feed(spark, data_dir))


def test_trips_within_hours_and_with_ties(spark):
    rng = random.Random(8)
    # Made-up purchases at few places and times: home ties, equal times, refunds, null amounts and -0.0.
    payloads = [json.dumps({"account": rng.choice("aab"), "time": f"2024-01-01T{rng.randrange(4):02}:{rng.choice([0, 30]):02}:00Z", "amount": rng.choice([None, -3, 9]),
                            "details": {"lat": rng.choice([0.0, -0.0, 0.5, 40.0]), "lon": rng.choice([1.0, 9.0]), "subcategory": rng.choice(["card_present", "card_present", "online"])}})
                for _ in range(120)]
    card = decode.scan_card_feed(topic(spark, payloads))
    check_trips(trips.card_trip_costs(card), card)
    assert trips.card_trip_costs(card.limit(0)).count() == 0
