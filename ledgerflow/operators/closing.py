"""Month-end close: in which month each ledger entry is booked, and what a month adds up to.

An entry belongs to the month of its own date. If its message came out in a later month, the
entry is booked there as a late one, so months that are over never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.normalize import normalize_card, normalize_statement, normalize_tagged

CARD_LEDGER = "card"


def booked_entries(card: DataFrame, tagged: DataFrame, statement: DataFrame) -> DataFrame:
    """Entries of the card ledger and of each bank's: ``ledger, month, late, cents``.

    ``month`` is the first day of the UTC month in which the entry is booked. ``cents`` are negative
    for money that leaves a bank account. Entries without a readable date are left out; a message
    without a publishing time is never late.
    """
    published = ("published_at",)
    value = F.col("value").cast("decimal(28,0)")
    spent = normalize_card(card, carry=published).select(F.lit(CARD_LEDGER).alias("ledger"), "timestamp", "published_at", value.alias("cents"))
    banks = [entries.select(F.col("account").alias("ledger"), "timestamp", "published_at", F.when(F.col("way") == "IN", value).otherwise(-value).alias("cents"))
             for entries in (normalize_tagged(tagged, carry=published), normalize_statement(statement, carry=published))]
    own, arrival = F.trunc("timestamp", "month"), F.trunc("published_at", "month")
    return (spent.unionByName(banks[0]).unionByName(banks[1]).where(F.col("timestamp").isNotNull())
            .select("ledger", F.greatest(own, arrival).alias("month"), F.coalesce(arrival > own, F.lit(False)).alias("late"), "cents"))


def month_totals(booked: DataFrame) -> DataFrame:
    """Entries and their total per ledger and month of booking, and how much of both came late."""
    total = lambda cents: F.coalesce(F.sum(cents), F.lit(0)).cast("decimal(38,0)")
    return (booked.groupBy("ledger", F.year("month").alias("year"), F.month("month").alias("month"))
            .agg(F.count(F.lit(1)).alias("entries"), total(F.col("cents")).alias("total"),
                 F.count(F.when(F.col("late"), True)).alias("late_entries"), total(F.when(F.col("late"), F.col("cents"))).alias("late_total")))
