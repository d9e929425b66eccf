import pytest

from ledgerflow.plans import feeds, ledgers, oracle_sql, streams, travel
from tests.oracle import assert_same_rows

CASES = [
    (feeds.normalize_card_feed, oracle_sql.NORMALIZED_CARD_ENTRIES),
    (ledgers.monthly_invoices, oracle_sql.MONTHLY_CARD_TOTALS),
    (ledgers.card_spend_by_category_month, oracle_sql.CARD_SPEND_BY_LABEL_AND_MONTH),
    (ledgers.lookup_invoices, oracle_sql.INVOICE_TOTALS_BY_POSTING_DATE),
    (ledgers.invoice_reconciliation, oracle_sql.INVOICES_AGAINST_CARD_SPEND),
    (ledgers.arrival_lag_by_day, oracle_sql.CARD_ARRIVAL_LAG_BY_DAY),
    (ledgers.repeated_message_audit, oracle_sql.TOPIC_REPEAT_COUNTS),
    (travel.pair_with_anchor, oracle_sql.ANCHOR_LEGS),
    (travel.detect_impossible_travel, oracle_sql.IMPOSSIBLE_TRAVEL_ALERTS),
    (travel.travel_threshold_sweep, oracle_sql.ALERTS_BY_SPEED_LIMIT),
    (travel.alerts_per_account, oracle_sql.ALERTS_BY_ACCOUNT),
    (feeds.normalize_tagged_feed, oracle_sql.TAGGED_LEDGER),
    (feeds.normalize_tagged_feed_compat, oracle_sql.TAGGED_LEDGER_SINGLE_PRECISION),
    (feeds.tagged_feed_errors, oracle_sql.TAGGED_REJECTIONS),
    (feeds.normalize_statement_feed, oracle_sql.STATEMENT_LEDGER),
    (feeds.normalize_statement_feed_compat, oracle_sql.STATEMENT_LEDGER_SINGLE_PRECISION),
    (feeds.statement_feed_errors, oracle_sql.STATEMENT_REJECTIONS),
    (feeds.card_feed_errors, oracle_sql.CARD_REJECTIONS),
    (feeds.scan_card_entry_topic, oracle_sql.CARD_ENTRY_TOPIC_DECODED),
    (feeds.scan_account_entry_topic, oracle_sql.ACCOUNT_ENTRY_TOPIC_DECODED),
    (feeds.scan_fraud_topic, oracle_sql.FRAUD_TOPIC_DECODED),
    (feeds.scan_error_topic, oracle_sql.ERROR_TOPIC_DECODED),
    (ledgers.error_summary, oracle_sql.STORED_ERRORS_BY_REASON),
    (feeds.scan_card_feed, oracle_sql.CARD_FEED_DECODED),
    (feeds.keep_card_present, oracle_sql.IN_PERSON_PURCHASES),
    (feeds.feed_conservation_report, oracle_sql.FEED_CONSERVATION),
    (feeds.scan_tagged_feed, oracle_sql.TAGGED_FEED_DECODED),
    (feeds.drop_cancelled_entries, oracle_sql.NOT_CANCELLED_ENTRIES),
    (feeds.scan_statement_feed, oracle_sql.STATEMENT_FEED_DECODED),
    (feeds.drop_statement_labels, oracle_sql.STATEMENT_TRANSACTIONS),
    (feeds.merge_account_ledgers, oracle_sql.MERGED_ACCOUNT_LEDGER),
    (ledgers.account_flow_by_month, oracle_sql.ACCOUNT_FLOW_BY_BANK_AND_MONTH),
    (ledgers.running_balance_by_bank, oracle_sql.DAILY_BALANCE_BY_BANK),
    (ledgers.top_income_sources, oracle_sql.TOP_INCOME_SOURCES),
    (ledgers.largest_card_purchases, oracle_sql.LARGEST_PURCHASES_BY_MONTH),
    (ledgers.late_card_events, oracle_sql.LATE_CARD_ARRIVALS),
    (travel.measure_travel, oracle_sql.LEG_MEASURES),
    (travel.measure_travel_compat, oracle_sql.LEG_MEASURES_WHOLE_UNITS),
    (travel.detect_impossible_travel_compat, oracle_sql.WHOLE_UNIT_ALERTS),
    (travel.impossible_travel_details, oracle_sql.ALERT_DETAILS),
    (travel.travel_speed_histogram, oracle_sql.SPEED_HISTOGRAM),
    (travel.travel_alerts_by_month, oracle_sql.ALERTS_BY_MONTH),
    (ledgers.repeated_card_messages, oracle_sql.REPEATED_CARD_MESSAGES_BY_ACCOUNT),
    (ledgers.card_ledger_delivery_audit, oracle_sql.CARD_LEDGER_DELIVERY_BY_MONTH),
    (ledgers.statement_balance_check, oracle_sql.STATEMENT_BALANCE_AGAINST_LEDGER),
    (ledgers.top_merchants_by_month, oracle_sql.TOP_MERCHANTS_BY_MONTH),
    (ledgers.card_refunds_by_merchant, oracle_sql.REFUNDS_BY_MERCHANT),
    (feeds.read_card_feed_since, oracle_sql.CARD_FEED_IN_SEQ_ORDER),
    (ledgers.post_invoices, oracle_sql.INVOICE_POSTINGS),
    (ledgers.monthly_invoice_posting_job, oracle_sql.POSTED_INVOICE_LEDGER),
    (streams.card_ledger_job, oracle_sql.NORMALIZED_CARD_ENTRIES),
    (streams.account_ledger_job, oracle_sql.MERGED_ACCOUNT_LEDGER),
    (streams.impossible_travel_job, oracle_sql.IMPOSSIBLE_TRAVEL_ALERTS),
    (streams.stream_monthly_invoices, oracle_sql.MONTHLY_CARD_TOTALS),
    (streams.processing_job, oracle_sql.PROCESSED_TOPIC_COUNTS),
    (streams.storage_job, oracle_sql.STORED_ROWS_PER_TABLE),
    (ledgers.publish_card_entries, oracle_sql.CARD_ENTRY_MESSAGES),
    (ledgers.publish_account_entries, oracle_sql.ACCOUNT_ENTRY_MESSAGES),
    (ledgers.publish_frauds, oracle_sql.FRAUD_MESSAGES),
    (ledgers.publish_errors, oracle_sql.ERROR_MESSAGES),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql_statement(spark, data_root, folder, job, sql):
    import os

    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)
