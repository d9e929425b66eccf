"""Card purchases against what their account has spent so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.reports import SEQ_CHUNK

#: An unusual purchase exceeds the average of the account's earlier ones by this factor ...
FACTOR = 10
#: ... once there are this many of them.
HISTORY = 30

HISTORY_SCHEMA = "account string, purchases long, total decimal(38,0)"


def card_purchases(card: DataFrame) -> DataFrame:
    """Readable purchases with an account and an amount above 0; refunds are none."""
    return (card.where(~F.col("malformed") & F.col("account").isNotNull() & (F.col("amount") > 0))
            .select("seq", "account", "time", F.col("amount").alias("value"), "description"))


def histories(purchases: DataFrame, *before: DataFrame) -> DataFrame:
    """Number and total of each account's purchases, on top of earlier histories."""
    counted = purchases.groupBy("account").agg(F.count(F.lit(1)).alias("purchases"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total"))
    for earlier in before:
        counted = counted.unionByName(earlier).groupBy("account").agg(F.sum("purchases").alias("purchases"), F.sum("total").alias("total"))
    return counted.select("account", "purchases", F.col("total").cast("decimal(38,0)").alias("total"))


def with_history(purchases: DataFrame, before: DataFrame | None = None, chunk: int = SEQ_CHUNK) -> DataFrame:
    """Add ``earlier_purchases`` and ``earlier_total``: the account's purchases with smaller seq.

    ``before`` holds the histories that accounts bring along. A running total of a whole account
    would put a busy one into a single task, so seq is cut into chunks: a window runs inside
    an account's chunk, and another over the totals of its chunks.
    """
    parts = purchases.withColumn("chunk", F.floor(F.col("seq") / chunk))
    amount = F.col("value").cast("decimal(38,0)")
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy("account", "chunk").agg(F.count(F.lit(1)).alias("n"), F.sum(amount).cast("decimal(38,0)").alias("amount"))
    if before is not None:
        totals = totals.unionByName(before.select("account", F.lit(-1).cast("long").alias("chunk"), F.col("purchases").alias("n"), F.col("total").alias("amount")))
    carried = totals.select("account", "chunk", F.sum("n").over(earlier("account").orderBy("chunk")).alias("carried_n"),
                            F.sum("amount").over(earlier("account").orderBy("chunk")).alias("carried_total"))
    inside = earlier("account", "chunk").orderBy("seq")
    running = parts.withColumns({"inside_n": F.count(F.lit(1)).over(inside), "inside_total": F.sum(amount).over(inside)})
    add = lambda a, b: F.coalesce(F.col(a), F.lit(0)) + F.coalesce(F.col(b), F.lit(0))
    return running.join(carried, ["account", "chunk"]).select(
        *purchases.columns, add("carried_n", "inside_n").cast("long").alias("earlier_purchases"), add("carried_total", "inside_total").cast("decimal(38,0)").alias("earlier_total"))


def unusual_purchases(purchases: DataFrame, before: DataFrame | None = None, factor: int = FACTOR, history: int = HISTORY) -> DataFrame:
    """Purchases of more than ``factor`` times the average of at least ``history`` earlier ones of the account.

    The average is compared as a product, without rounding. Flagged purchases count as history too.
    """
    value = F.col("value").cast("decimal(19,0)") * F.col("earlier_purchases").cast("decimal(18,0)")
    found = with_history(purchases.select("seq", "account", "value"), before).where((F.col("earlier_purchases") >= history) & (value > F.col("earlier_total") * F.lit(factor)))
    # Times and texts stay out of the windows.
    return purchases.join(found.select("seq", "earlier_purchases", "earlier_total"), "seq")
