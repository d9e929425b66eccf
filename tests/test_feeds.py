import datetime as dt
import json
from decimal import Decimal

import pytest

from ledgerflow.operators import errors, normalize
from ledgerflow.sources import decode
from tests.helpers import topic

# Sample messages of the three feeds, made up for the tests.
CARD = {"account": "acct-1", "time": "2024-01-05T09:00:00.000Z", "title": "food", "amount": 1250,
        "description": "Café", "details": {"status": "settled", "lat": 59.913, "lon": 10.752,
                                           "subcategory": "card_present"}, "tokenized": False}
TAGGED = {"tags": ["money-in"], "footer": "Pix", "title": "Salary", "detail": "March", "postDate": "2023-03-05",
          "amount": 19.99, "strikethrough": False}
STATEMENT = {"dataLancamento": "05/03/2023", "descricaoLancamento": "Rent", "descricaoDetalhadaLancamento": "Flat 2",
             "valorLancamento": "1.234,56", "saldoDia": False, "ePositivo": False, "indicadorOperacao": "debito"}


def changed(base, **kw):
    out = dict(base)
    for key, value in kw.items():
        if value is ...:
            out.pop(key, None)
        else:
            out[key] = value
    return json.dumps(out, ensure_ascii=False)


def card_rows(spark, payloads):
    return decode.scan_card_feed(topic(spark, payloads))


def test_card_sample_normalizes(spark):
    rows = normalize.normalize_card(card_rows(spark, [json.dumps(CARD)])).collect()
    assert [tuple(r) for r in rows] == [(dt.datetime(2024, 1, 5, 9, 0), 1250, "food", "Café")]


def test_card_without_details_keeps_ledger_row_and_reports_travel_error(spark):
    card = card_rows(spark, [changed(CARD, details=...)])
    assert normalize.normalize_card(card).count() == 1
    errs = errors.card_feed_errors(card).collect()
    assert [(e.step, e.description) for e in errs] == [("detect_impossible_travel", "missing:details.subcategory")]


@pytest.mark.parametrize("payload", [
    None, "", "{bad", "null", "[]", '{"account": "a", "am', "﻿" + json.dumps(CARD), "{}}",
    json.dumps(CARD) + " x", json.dumps(CARD) + "]", json.dumps(CARD) + "," + json.dumps(CARD),
    changed(CARD, amount="1250"), changed(CARD, amount=12.5), '{"amount": 1e3}',
    changed(CARD, time="05/01/2024 09:00"), changed(CARD, account=5), changed(CARD, title={"a": 1}), changed(CARD, description=True),
    json.dumps(CARD) + '],"x":[1', '],"v":[' + json.dumps(CARD), json.dumps(CARD) + '],"v":[{}',
])
def test_card_malformed_forms(spark, payload):
    # Deliberately broken messages, made up for the test.
    card = card_rows(spark, [payload])
    row = card.collect()[0]
    assert row.malformed is True
    assert row.amount is None and row.account is None
    errs = errors.card_feed_errors(card).collect()
    assert [(e.step, e.description, e.metadata) for e in errs] == [("scan_card_feed", "malformed_json", payload)]


def test_card_time_forms(spark):
    card = card_rows(spark, [changed(CARD, time="2024-01-05T09:00:00Z"),
                             changed(CARD, time="2024-01-05T09:00:00.000-03:00")])
    assert [r.time for r in card.orderBy("seq").collect()] == [dt.datetime(2024, 1, 5, 9), dt.datetime(2024, 1, 5, 12)]


def test_card_text_kept_exactly(spark):
    nfd = "Café  "
    card = card_rows(spark, [changed(CARD, description=nfd, title="Food")])
    row = normalize.normalize_card(card).collect()[0]
    assert row.description == nfd and row.label == "Food"


def tagged_ledger(spark, payloads, compat=False):
    return normalize.normalize_tagged(decode.scan_tagged_feed(topic(spark, payloads)), compat=compat)


def test_tagged_sample(spark):
    rows = tagged_ledger(spark, [json.dumps(TAGGED)]).collect()
    assert [tuple(r) for r in rows] == [(dt.datetime(2023, 3, 5), 1999, "IN", "Salary", "nubank", "(Pix) March")]


def test_tagged_cancelled_is_filtered_without_error(spark):
    tagged = decode.scan_tagged_feed(topic(spark, [changed(TAGGED, strikethrough=True, amount=...)]))
    assert normalize.normalize_tagged(tagged).count() == 0
    assert errors.tagged_feed_errors(tagged).count() == 0


@pytest.mark.parametrize("tags", [[], ["Money-In"], ["a", None]])
def test_tagged_way_out(spark, tags):
    assert tagged_ledger(spark, [changed(TAGGED, tags=tags)]).collect()[0].way == "OUT"


@pytest.mark.parametrize("amount,exact,compat", [(-0.125, -12, -12), (1234567.89, 123456789, 123456784),
                                                 ("19.99", 1999, 1999), (70000.5, 7000050, 7000050)])
def test_tagged_cents(spark, amount, exact, compat):
    payload = [changed(TAGGED, amount=amount)]
    assert tagged_ledger(spark, payload).collect()[0].value == exact
    assert tagged_ledger(spark, payload, compat=True).collect()[0].value == compat


def test_tagged_null_parts_and_bad_dates(spark):
    rows = tagged_ledger(spark, [changed(TAGGED, footer=...), changed(TAGGED, postDate="junk"),
                                 changed(TAGGED, postDate="2023-3-5"), changed(TAGGED, postDate="2023-02-31")]).collect()
    assert rows[0].description == "(null) March"
    assert [r.timestamp for r in rows[1:]] == [None, dt.datetime(2023, 3, 5), None]


def test_tagged_errors(spark):
    # Broken entries, made up for the test.
    payloads = [changed(TAGGED, strikethrough=...), changed(TAGGED, amount="19,99"), changed(TAGGED, amount=None),
                changed(TAGGED, tags=...), changed(TAGGED, postDate=...), changed(TAGGED, strikethrough="false"), "{bad"]
    tagged = decode.scan_tagged_feed(topic(spark, payloads))
    got = [(e.seq, e.step, e.description) for e in errors.tagged_feed_errors(tagged).orderBy("seq").collect()]
    assert got == [(0, "normalize_tagged", "missing:strikethrough"), (1, "normalize_tagged", "invalid:amount"),
                   (2, "normalize_tagged", "missing:amount"), (3, "normalize_tagged", "missing:tags"),
                   (4, "normalize_tagged", "missing:postDate"), (5, "scan_tagged_feed", "malformed_json"),
                   (6, "scan_tagged_feed", "malformed_json")]
    scanned = tagged.orderBy("seq").collect()
    assert scanned[1].amount is None and scanned[1].malformed is False
    assert scanned[0].amount == Decimal("19.990000")


def statement_ledger(spark, payloads, compat=False):
    return normalize.normalize_statement(decode.scan_statement_feed(topic(spark, payloads)), compat=compat)


def test_statement_sample(spark):
    rows = statement_ledger(spark, [json.dumps(STATEMENT)]).collect()
    assert [tuple(r) for r in rows] == [(dt.datetime(2023, 3, 5), 123456, "OUT", "Rent", "itau", "(debito) Flat 2")]


@pytest.mark.parametrize("change", [{"saldoDia": True}, {"labelMes": ""}, {"descricaoMesAno": "Março 2023"}])
def test_statement_labels_filtered(spark, change):
    statement = decode.scan_statement_feed(topic(spark, [changed(STATEMENT, **change)]))
    assert normalize.normalize_statement(statement).count() == 0
    assert errors.statement_feed_errors(statement).count() == 0


@pytest.mark.parametrize("text,cents", [("12.34", 123400), ("-50,00", -5000), ("0,125", 13), ("-0,125", -12)])
def test_statement_amounts(spark, text, cents):
    assert statement_ledger(spark, [changed(STATEMENT, valorLancamento=text)]).collect()[0].value == cents


def test_statement_dates(spark):
    payloads = [changed(STATEMENT, dataLancamento=d) for d in ("5/3/2023", "31/02/2023", "2023-03-05")]
    strict = [r.timestamp for r in statement_ledger(spark, payloads).collect()]
    lenient = [r.timestamp for r in statement_ledger(spark, payloads, compat=True).collect()]
    assert strict == [dt.datetime(2023, 3, 5), None, None]
    assert lenient == [dt.datetime(2023, 3, 5), dt.datetime(2023, 3, 3), None]


def test_statement_errors(spark):
    # Broken statement lines, made up for the test.
    payloads = [changed(STATEMENT, valorLancamento="R$ 1,00"), changed(STATEMENT, valorLancamento=""),
                changed(STATEMENT, saldoDia=...), changed(STATEMENT, ePositivo=None),
                changed(STATEMENT, dataLancamento=...), changed(STATEMENT, saldoDia="false")]
    statement = decode.scan_statement_feed(topic(spark, payloads))
    got = [(e.step, e.description) for e in errors.statement_feed_errors(statement).orderBy("seq").collect()]
    assert got == [("normalize_statement", "invalid:valorLancamento"), ("normalize_statement", "invalid:valorLancamento"),
                   ("normalize_statement", "missing:saldoDia"), ("normalize_statement", "missing:ePositivo"),
                   ("normalize_statement", "missing:dataLancamento"), ("scan_statement_feed", "malformed_json")]


def test_conservation_on_odd_tables(spark, odd):
    from ledgerflow.plans.feeds import feed_conservation_report

    for row in feed_conservation_report(spark, odd).collect():
        assert row.received == row.normalized + row.filtered + row.rejected


def test_conservation_matches_error_queries(spark, sf001):
    from ledgerflow.plans import feeds

    report = {r.feed: r for r in feeds.feed_conservation_report(spark, sf001).collect()}
    assert report["tagged_feed"].rejected == feeds.tagged_feed_errors(spark, sf001).count()
    assert report["statement_feed"].rejected == feeds.statement_feed_errors(spark, sf001).count()
    card_errors = feeds.card_feed_errors(spark, sf001).where("step != 'detect_impossible_travel'").count()
    assert report["card_feed"].rejected == card_errors


def test_route_errors_splits_each_feed(spark, sf001):
    from ledgerflow.plans import feeds

    for name, scanned in (("card_feed", feeds.card_feed(spark, sf001)), ("tagged_feed", feeds.tagged_feed(spark, sf001)),
                          ("statement_feed", feeds.statement_feed(spark, sf001))):
        ledger, rejected = errors.route_errors(scanned, name)
        assert ledger.count() == getattr(feeds, f"normalize_{name}")(spark, sf001).count()
        assert rejected.count() == getattr(feeds, f"{name}_errors")(spark, sf001).count()


def test_kafka_records_map_to_topic_rows(spark):
    import datetime as dt2

    from ledgerflow.sources.topics import kafka_rows_as_topic

    # Made-up records in the Kafka source's column layout.
    records = spark.createDataFrame(
        [(None, json.dumps(CARD).encode("utf-8"), "nubank.card.entry", 0, 42, dt2.datetime(2024, 1, 5, 9), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    topic_rows = kafka_rows_as_topic(records)
    assert topic_rows.columns == ["seq", "published_at", "payload"]
    row = decode.scan_card_feed(topic_rows).collect()[0]
    assert (row.seq, row.malformed, row.description) == (42, False, "Café")


@pytest.mark.parametrize("payload", ["{'title':'a'}", '{"title":"a"},"x":1', '{"title":"a"},{"title":"b"}', '{"details":{"lat":NaN}}'])
def test_text_that_is_not_one_json_object_is_malformed(spark, payload):
    # The payloads are broken on purpose.
    assert decode.scan_card_feed(topic(spark, [payload])).first().malformed


def test_amounts_beyond_the_range_of_cents_become_errors(spark):
    # A made-up statement line whose amount in cents does not fit a long.
    line = {"saldoDia": False, "valorLancamento": "999.999.999.999.999.999,00", "ePositivo": True,
            "dataLancamento": "05/01/2024", "descricaoLancamento": "x"}
    statement = decode.scan_statement_feed(topic(spark, [json.dumps(line)]))
    assert normalize.normalize_statement(statement).count() == 0
    assert [row.description for row in errors.statement_feed_errors(statement).collect()] == ["invalid:valorLancamento"]


@pytest.mark.parametrize("amount, cents", [
    ('"1.5E3"', None), ("1.5E3", 150000), ("0.0049999999", 0), ('"0.005"', 1), ("12345678901234.567891", 1234567890123457),
    ("true", None), ("12345678.5", 1234567850),
])
def test_tagged_amount_is_exact(spark, amount, cents):
    payload = changed(TAGGED, amount="?").replace('"?"', amount)
    tagged = decode.scan_tagged_feed(topic(spark, [payload]))
    assert [r.value for r in normalize.normalize_tagged(tagged).collect()] == ([] if cents is None else [cents])
    assert [r.description for r in errors.tagged_feed_errors(tagged).collect()] == (["invalid:amount"] if cents is None else [])


def test_monthly_total_passes_the_range_of_a_long_on_the_way(spark):
    from ledgerflow.operators.invoices import monthly_invoices

    amounts = [2**63 - 1, 1000, -5000]
    card = card_rows(spark, [changed(CARD, amount=a) for a in amounts])
    assert [r.total for r in monthly_invoices(normalize.normalize_card(card)).collect()] == [sum(amounts)]


def test_texts_that_look_like_other_types(spark):
    card = card_rows(spark, [changed(CARD, account="12", title="true", description="[1] }]")])
    assert [(r.malformed, r.account, r.title, r.description) for r in card.collect()] == [(False, "12", "true", "[1] }]")]


@pytest.mark.parametrize("amount,cents", [
    ("0.00499999999999999", 0), ("0.004999999999999999", 0), ("0.005", 1), ("-0.005", 0), ("-0.005000000000000001", -1), ("92233720368547758.07", 2**63 - 1)])
def test_cents_round_exactly(spark, amount, cents):
    payload = changed(TAGGED).replace("19.99", amount)
    assert [r.value for r in tagged_ledger(spark, [payload]).collect()] == [cents]


def test_tagged_amount_beyond_the_ledgers_range_is_rejected(spark):
    tagged = decode.scan_tagged_feed(topic(spark, [changed(TAGGED, amount=999999999999999999)]))
    assert normalize.normalize_tagged(tagged).count() == 0
    assert [r.description for r in errors.tagged_feed_errors(tagged).collect()] == ["invalid:amount"]
