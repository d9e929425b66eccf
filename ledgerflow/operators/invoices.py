"""Monthly card invoices and their posting into the first bank's account feed.

Card spend is totalled per UTC calendar month (refunds net off). Invoices are
posted on a fixed schedule, every ``step_days`` days from ``start`` while before
``end``; each posting date carries the whole total of its own month, 0 if the
month has no spend, so a month that no posting date falls in is never posted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import total_cents

START = dt.date(2023, 1, 1)
END = dt.date(2025, 1, 1)
STEP_DAYS = 31
INVOICE_TITLE = "invoices"
INVOICE_FOOTER = "Pix"
INVOICE_TAGS = ("money-in",)


def monthly_invoices(card_entries: DataFrame) -> DataFrame:
    """``(year, month, total)``: the sum of card entry values per UTC calendar month.

    A grouped sum with map-side partial aggregation; the result has one row per
    month, so it stays small whatever the feed size.
    """
    return (card_entries.where(F.col("timestamp").isNotNull())
            .groupBy(F.year("timestamp").alias("year"), F.month("timestamp").alias("month"))
            .agg(total_cents(F.col("value")).alias("total")))


def posting_dates(spark: SparkSession, start: dt.date = START, end: dt.date = END,
                  step_days: int = STEP_DAYS) -> DataFrame:
    """Posting dates ``start, start + step, ...`` while before ``end``: a calendar, not data."""
    calendar = spark.range(1).select(F.explode(F.sequence(
        F.lit(start), F.lit(end), F.expr(f"INTERVAL {int(step_days)} DAYS"))).alias("post_date"))
    return calendar.where(F.col("post_date") < F.lit(end))


def lookup_invoices(dates: DataFrame, monthly: DataFrame) -> DataFrame:
    """Each posting date with the total of its own calendar month, or 0.

    Both sides hold at most one row per calendar day or month of the schedule, so
    the monthly totals are broadcast.
    """
    keyed = dates.withColumns({"year": F.year("post_date"), "month": F.month("post_date")})
    return (keyed.join(F.broadcast(monthly), ["year", "month"], "left")
            .select("post_date", F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total")))


def post_invoices(lookups: DataFrame, tags=INVOICE_TAGS, footer: str = INVOICE_FOOTER) -> DataFrame:
    """Tagged-feed records, one per posting date, amount in major units (total / 100, exact)."""
    return lookups.select(
        F.date_format("post_date", "yyyy-MM-dd").alias("postDate"),
        F.lit(INVOICE_TITLE).alias("title"),
        F.lit(INVOICE_TITLE).alias("detail"),
        F.lit(footer).alias("footer"),
        F.array(*[F.lit(t) for t in tags]).alias("tags"),
        (F.col("total").cast("decimal(20,0)") / F.lit(100)).cast("decimal(20,6)").alias("amount"),
        F.lit(False).alias("strikethrough"),
    )


def invoice_messages(posted: DataFrame) -> DataFrame:
    """The posted records as tagged-feed topic rows (seq in posting order, JSON payload)."""
    return posted.select(
        F.unix_date(F.to_date("postDate")).cast("long").alias("seq"),
        F.current_timestamp().alias("published_at"),
        F.to_json(F.struct("tags", "footer", "title", "detail", "postDate", "amount", "strikethrough"))
        .alias("payload"),
    )


def reconcile(monthly: DataFrame, dates: DataFrame) -> DataFrame:
    """Per month with spend or a posting date: card total, postings, posted total, unposted.

    Every posting date carries the whole total of its own month, so a month's
    posted total is its card total times the posting dates that fall in it; the
    card totals are read once and meet the calendar's postings per month.
    """
    postings = (dates.groupBy(F.year("post_date").alias("year"), F.month("post_date").alias("month"))
                .agg(F.count(F.lit(1)).alias("posting_dates")))
    joined = monthly.join(postings, ["year", "month"], "full_outer")
    card_total = F.coalesce(F.col("total"), F.lit(0)).cast("long")
    posting_count = F.coalesce(F.col("posting_dates"), F.lit(0)).cast("long")
    return joined.select(
        "year", "month", card_total.alias("card_total"), posting_count.alias("posting_dates"),
        (card_total * posting_count).alias("posted_total"),
        (card_total - card_total * posting_count).alias("unposted"),
    )
