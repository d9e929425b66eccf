"""Column expressions shared by the operators; all run inside the JVM except NFC."""

from ledgerflow.functions.columns import (
    brazilian_amount_text,
    cents_exact,
    cents_single_precision,
    date_day_month_year,
    date_day_month_year_lenient,
    date_year_month_day,
    elapsed_whole_seconds,
    epoch_millis,
    haversine_m,
    legacy_timestamp,
    decimal_or_null,
    iso_instant,
    is_plain_decimal,
    part_text,
    topic_timestamp,
    utc_iso_text,
)
from ledgerflow.functions.text import nfc_trim
