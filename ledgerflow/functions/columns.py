"""Scalar column expressions.

These are the data rules of the feeds expressed with built-in Spark functions, so
they stay inside whole-stage code generation: money to cents, local number and
date text, timestamps in the writers' forms, great-circle distance and elapsed
time. Each function takes and returns a ``Column``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371000.0

# ISO-8601 instant: date, 'T', time with seconds, optional fraction, optional offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$"

# Legacy writer form: English month abbreviation, day, year, optional second comma,
# 12-hour clock with AM/PM.
LEGACY_TIMESTAMP_FORMAT = "MMM d, yyyy[,] h:mm:ss a"
NARROW_NO_BREAK_SPACE = "\u202f"

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def iso_instant(text: Column) -> Column:
    """ISO-8601 instant text to a UTC timestamp; null unless the text is one."""
    return F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def legacy_timestamp(text: Column) -> Column:
    """'Jan 5, 2024, 9:00:00 AM' (second comma optional, U+202F allowed) as UTC."""
    cleaned = F.regexp_replace(text, NARROW_NO_BREAK_SPACE, " ")
    return F.try_to_timestamp(cleaned, F.lit(LEGACY_TIMESTAMP_FORMAT))


def topic_timestamp(text: Column) -> Column:
    """Timestamp text of a processed topic: ISO-8601 instant or the legacy form."""
    return F.coalesce(iso_instant(text), legacy_timestamp(text))


def utc_iso_text(ts: Column) -> Column:
    """Timestamp to ISO-8601 UTC text with milliseconds and 'Z'."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def is_plain_decimal(text: Column) -> Column:
    return text.rlike(PLAIN_DECIMAL_PATTERN)


def decimal_or_null(text: Column, precision: int = 38, scale: int = 18) -> Column:
    """Text to an exact decimal when it is a plain decimal number, else null."""
    return F.when(is_plain_decimal(text), text.try_cast(f"decimal({precision},{scale})"))


def brazilian_amount_text(text: Column) -> Column:
    """'1.234,56' to '1234.56': dots are thousands separators, the comma is the point."""
    return F.translate(F.regexp_replace(text, r"\.", ""), ",", ".")


def cents_exact(amount: Column) -> Column:
    """Major units to cents, ties toward +infinity, in exact decimal arithmetic; null beyond the range of a long.

    With 17 digits before the point, all 18 after it survive the addition; multiplying first would round them.
    """
    raised = amount.try_cast("decimal(35,18)") + F.lit("0.005").cast("decimal(4,3)")
    return (F.floor(raised, F.lit(2)) * 100).try_cast("long")


def total_cents(value: Column) -> Column:
    """Sum of cents. The running sum may pass the range of a long; a total beyond it is null."""
    return F.sum(value.cast("decimal(38,0)")).try_cast("long")


def cents_single_precision(amount_text: Column) -> Column:
    """Cents as the original 32-bit float arithmetic gives them.

    The amount is rounded to the nearest float, multiplied by 100 in float, and
    floored after adding one half in double precision.
    """
    as_float = amount_text.cast("float")
    return F.floor(((as_float * F.lit(100.0).cast("float")).cast("double")) + F.lit(0.5)).cast("long")


def date_year_month_day(text: Column) -> Column:
    """Strict 'yyyy-M-d' date text to a midnight UTC timestamp, else null."""
    return F.try_to_timestamp(text, F.lit("yyyy-M-d"))


def date_day_month_year(text: Column) -> Column:
    """Strict 'd/M/yyyy' date text to a midnight UTC timestamp, else null."""
    return F.try_to_timestamp(text, F.lit("d/M/yyyy"))


def date_day_month_year_lenient(text: Column) -> Column:
    """Lenient day/month/year: excess days and months roll over (31/02/2023 is 3 March).

    Numbers too long to name a date that Spark holds give null.
    """
    pattern = r"^(\d{1,6})/(\d{1,4})/(\d{1,4})$"
    day = F.regexp_extract(text, pattern, 1)
    month = F.regexp_extract(text, pattern, 2)
    year = F.regexp_extract(text, pattern, 3)
    valid = text.rlike(pattern)
    start = F.make_date(year.cast("int"), F.lit(1), F.lit(1))
    rolled = F.date_add(F.add_months(start, month.cast("int") - 1), day.cast("int") - 1)
    return F.when(valid, rolled.cast("timestamp"))


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def elapsed_whole_seconds(start_ms: Column, end_ms: Column) -> Column:
    """Whole seconds from start to end, truncated toward zero (negative when late)."""
    diff = end_ms - start_ms
    return F.when(diff >= 0, F.floor(diff / 1000)).otherwise(-F.floor(-diff / 1000)).cast("long")


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius 6,371 km."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2 * EARTH_RADIUS_M) * F.atan2(F.sqrt(h), F.sqrt(1 - h))


def part_text(part: Column, text: Column) -> Column:
    """'(<part>) <text>' with a null printed as 'null'."""
    return F.format_string("(%s) %s", part, text)
