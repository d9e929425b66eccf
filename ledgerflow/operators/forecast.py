"""Forecasts of what each card account spends in a month, from its earlier months alone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIRST_DAY, END = dt.date(2023, 1, 1), dt.date(2025, 1, 1)


def forecast_card_spend(card: DataFrame, first_day: dt.date = FIRST_DAY, end: dt.date = END) -> DataFrame:
    """Forecast and actual spend in cents per account and month: ``account, year, month, forecast, actual``.

    Covers purchases from ``first_day`` to before ``end``, both the first of a month in UTC; refunds
    net off. An account's rows go from the month after its first purchase to the month that begins
    with ``end``, whose actual spend is not known. The forecast is the mean of all months since the
    first purchase, months without any included: card spend varies a lot from month to month around a
    level that hardly moves, so the last month alone says less.
    """
    first_month, last_month = F.lit(first_day), F.lit(end)
    spent = (card.where(~F.col("malformed") & F.col("account").isNotNull() & F.col("amount").isNotNull()
                        & (F.col("time") >= first_month.cast("timestamp")) & (F.col("time") < last_month.cast("timestamp")))
             .groupBy("account", F.trunc("time", "month").alias("start")).agg(F.sum(F.col("amount").cast("decimal(28,0)")).alias("spend")))
    # An account has one row a month from here on.
    months = (spent.groupBy("account").agg(F.min("start").alias("first"))
              .select("account", "first", F.explode(F.sequence("first", last_month, F.expr("INTERVAL 1 MONTH"))).alias("start")))
    series = months.join(spent, ["account", "start"], "left").withColumn("spend", F.when(F.col("start") < last_month, F.coalesce("spend", F.lit(0))).cast("decimal(38,0)"))
    earlier = Window.partitionBy("account").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return (series.withColumn("forecast", F.avg(F.col("spend").cast("double")).over(earlier)).where(F.col("start") > F.col("first"))
            .select("account", F.year("start").alias("year"), F.month("start").alias("month"), "forecast", F.col("spend").alias("actual")))
