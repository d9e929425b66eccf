"""The second reading of rejected messages, and spend forecasts, over made-up and given tables."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from ledgerflow.operators import forecast
from ledgerflow.plans import feeds, ledgers
from ledgerflow.sinks import tables
from ledgerflow.sources import decode
from tests.helpers import topic

# Made-up messages with quoted numbers and booleans, and what the second reading makes of them (None: never rejected).
CARD = [
    ('{"amount":"1250","description":"a"}', "recovered"),
    ('{"amount" : "-3", "details":{"lat":"1.5","lon":"2e1"},"time":"2024-01-01T00:00:00Z"}', "recovered"),
    ('{"amount":7}', None),
    ('{"amount":"12.5"}', "rejected"),
    ('{"amount":" 5"}', "rejected"),
    ('{"amount":"05"}', "rejected"),
    ('{"amount":"true"}', "rejected"),
    ('{"amount":5,"details":{"lat":"1.0 "}}', "rejected"),
    (json.dumps({"description": 'say "amount":"5"'}), "rejected"),
    (json.dumps({"description": 'say "amount":"5"', "amount": "6"}), "recovered"),
    ('{"amount":"5"', "rejected"),
    ("", "rejected"),
    (None, "rejected"),
]
TAGGED = [
    ('{"strikethrough":"false","amount":"1.5","tags":[],"postDate":"2024-01-02"}', "recovered"),
    ('{"strikethrough":"true","amount":1}', "filtered"),
    ('{"strikethrough":true}', None),
    ('{"strikethrough":"False","amount":1,"tags":[],"postDate":"2024-01-02"}', "rejected"),
]
STATEMENT = [
    ('{"saldoDia":"false","ePositivo":"true","valorLancamento":"1.000,50","dataLancamento":"02/01/2024"}', "recovered"),
    ('{"saldoDia":"true"}', "filtered"),
    ('{"saldoDia":false,"ePositivo":"yes","valorLancamento":"1","dataLancamento":"02/01/2024"}', "rejected"),
]


def test_quoted_values_are_recovered_once(spark, tmp_path):
    sent = {"card_feed": CARD, "tagged_feed": TAGGED, "statement_feed": STATEMENT}
    scans = {"card_feed": decode.scan_card_feed, "tagged_feed": decode.scan_tagged_feed, "statement_feed": decode.scan_statement_feed}
    decoded = {name: scans[name](topic(spark, [payload for payload, _ in messages])) for name, messages in sent.items()}
    for _ in range(2):
        rows = ledgers.recover_into_tables(decoded, str(tmp_path), 4).collect()
    assert Counter((r.feed, r.seq, r.outcome) for r in rows) == Counter((name, i, outcome) for name, messages in sent.items() for i, (_, outcome) in enumerate(messages) if outcome)
    new_year = dt.datetime(2024, 1, 1)
    read = lambda table: tables.read_table(spark, str(tmp_path), table).collect()
    assert Counter((r.timestamp, r.value, r.description) for r in read("card_entries")) == Counter([(None, 1250, "a"), (new_year, -3, None), (None, 6, 'say "amount":"5"')])
    assert {(r.account, r.value, r.way) for r in read("account_entries")} == {("nubank", 150, "OUT"), ("itau", 100050, "IN")}
    assert Counter(r.metadata for r in read("errors")) == Counter(payload for messages in sent.values() for payload, outcome in messages if outcome == "rejected")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_rejected_message_has_an_outcome(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = ledgers.recover_rejected_records_job(spark, data_dir).collect()
    rejected = {r.feed: r.rejected for r in feeds.feed_conservation_report(spark, data_dir).collect()}
    assert Counter(r.feed for r in rows) == Counter(rejected)


def plain_forecasts(purchases):
    """Mean spend of all months since the first purchase, for purchases as (account, time, amount)."""
    spend = defaultdict(Counter)
    for account, at, amount in purchases:
        spend[account][at.year * 12 + at.month - 1] += amount
    end, found = 2025 * 12, {}
    for account, months in spend.items():
        first = min(months)
        for month in range(first + 1, end + 1):
            found[account, month // 12, month % 12 + 1] = (sum(months[k] for k in range(first, month)) / (month - first), None if month == end else months[month])
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecasts_use_earlier_months_and_beat_the_last_month(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    card = feeds.card_feed(spark, data_dir).where("NOT malformed AND account IS NOT NULL AND amount IS NOT NULL AND time >= '2023-01-01' AND time < '2025-01-01'")
    expected = plain_forecasts(card.select("account", "time", "amount").collect())
    got = {(r.account, r.year, r.month): (r.forecast, r.actual) for r in ledgers.forecast_card_spend_job(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == pytest.approx(mean, abs=1e-6) and got[k][1] == actual for k, (mean, actual) in expected.items())
    if folder == "sf0.01":
        ours = last = 0
        spend = defaultdict(Counter)
        for account, at, amount in card.select("account", "time", "amount").collect():
            spend[account][at.year * 12 + at.month - 1] += amount
        for (account, year, month), (mean, actual) in got.items():
            if year == 2024:
                ours += (mean - float(actual)) ** 2
                last += (spend[account][year * 12 + month - 2] - float(actual)) ** 2
        assert ours <= 0.7 * last


def test_forecast_of_a_new_account_and_an_empty_feed(spark):
    card = decode.scan_card_feed(topic(spark, ['{"account":"a","amount":10,"time":"2024-11-30T23:59:59Z"}', '{"account":"b","amount":10,"time":"2025-01-01T00:00:00Z"}']))
    rows = sorted(map(tuple, forecast.forecast_card_spend(card).collect()))
    assert rows == [("a", 2024, 12, 10.0, 0), ("a", 2025, 1, 5.0, None)]
    assert forecast.forecast_card_spend(card.limit(0)).count() == 0
