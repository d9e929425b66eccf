"""Plan shapes that keep the jobs cheap at scale."""

import re

from ledgerflow.operators import errors
from ledgerflow.plans import feeds, ledgers


def final_plan(df, capsys):
    df.write.format("noop").mode("overwrite").save()
    capsys.readouterr()
    df.explain()
    text = capsys.readouterr().out
    return text.split("== Initial Plan ==")[0]


def test_decode_parses_each_payload_once(spark, sf001, capsys):
    plan = final_plan(feeds.normalize_card_feed(spark, sf001), capsys)
    assert plan.count("from_json(") == 1
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "payload" in read and "published_at" not in read


def test_filters_stay_above_the_parse(spark, sf001, capsys):
    plan = final_plan(feeds.keep_card_present(spark, sf001), capsys)
    assert plan.count("from_json(") == 1
    assert "Generate explode(array(from_json(" in plan


def test_late_events_decode_the_feed_once(spark, sf001, capsys):
    df = ledgers.late_card_events(spark, sf001)
    assert final_plan(df, capsys).count("from_json(") <= 1


def test_reconciliation_reads_card_totals_once(spark, sf001, capsys):
    assert final_plan(ledgers.invoice_reconciliation(spark, sf001), capsys).count("from_json(") == 1


def test_merchant_names_are_normalized_after_aggregation(spark, sf001, capsys):
    plan = final_plan(ledgers.top_merchants_by_month(spark, sf001), capsys)
    python_eval = plan.index("ArrowEvalPython")
    # The Python step sits above (prints before) the first aggregation by description.
    assert python_eval < plan.rindex("HashAggregate")


def test_only_rejected_messages_reach_the_error_rows(spark, capsys):
    # Made-up messages: a good one, twice the same without an amount, an unreadable one, and one that both branches reject.
    card = spark.createDataFrame([(1, "a", "online", 5, False), *[(2, "a", "online", None, False)] * 2, (3, None, None, None, True), (4, None, "card_present", None, False)],
                                 "seq long, account string, subcategory string, amount long, malformed boolean")
    card = card.selectExpr("*", "'{}' AS payload", "CAST(NULL AS double) AS lat", "CAST(NULL AS double) AS lon", "CAST(NULL AS timestamp) AS time")
    found = errors.card_feed_errors(card)
    assert sorted((r.seq, r.description) for r in found.collect()) == [
        (2, "missing:amount"), (2, "missing:amount"), (3, "malformed_json"), (4, "missing:account"), (4, "missing:amount")]
    filters = [line for line in final_plan(found, capsys).splitlines() if re.search(r"\bFilter\b", line)]
    assert filters and not any("filter(array(" in line for line in filters)
