"""Trips away from home, as the in-person purchases of a card account show them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import haversine_m
from ledgerflow.operators.travel import travel_candidates
from ledgerflow.session import checkpoint_root

AWAY_KM = 100
_HOUR_US = 3_600_000_000


def card_trip_costs(card: DataFrame, away_km: float = AWAY_KM) -> DataFrame:
    """One row per trip: its first purchase, start and end, purchases, total in cents and largest distance from home.

    Home is the exact place where an account bought most often in person; of equals the smaller
    latitude, then longitude. A trip is a longest run of purchases over ``away_km`` from home, in
    order of time, then ``seq``. Online purchases don't count. Amounts that are null add 0.

    All purchases of a trip have the same number of purchases near home before them. That number
    is the sum of those of earlier hours and of earlier ones within the hour, so the purchases of
    a busy account are spread by hour, and only its hourly counts meet in one task.
    """
    checkpoint_root(card.sparkSession)
    # The feed is decoded once for homes and trips. Adding 0.0 turns -0.0 into 0.0.
    purchases = (travel_candidates(card, "amount").drop("title", "description")
                 .withColumns({"lat": F.col("lat") + 0.0, "lon": F.col("lon") + 0.0}).checkpoint())
    homes = (purchases.groupBy("account", "lat", "lon").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("account").agg(F.min(F.struct(-F.col("n"), "lat", "lon")).alias("home")))
    km = haversine_m(F.col("home.lat"), F.col("home.lon"), F.col("lat"), F.col("lon")) / 1000
    placed = (purchases.join(homes, "account").withColumn("km", km)
              .select("account", "seq", "t_us", "amount", "km", (F.col("km") <= away_km).cast("long").alias("near"), F.floor(F.col("t_us") / _HOUR_US).alias("hour")))
    hours = placed.groupBy("account", "hour").agg(F.sum("near").alias("near"))
    earlier_hours = F.sum("near").over(Window.partitionBy("account").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    within_hour = F.sum("near").over(Window.partitionBy("account", "hour").orderBy("t_us", "seq").rowsBetween(Window.unboundedPreceding, 0))
    numbered = (placed.withColumn("within", within_hour).where("near = 0")
                .join(hours.select("account", "hour", F.coalesce(earlier_hours, F.lit(0)).alias("earlier")), ["account", "hour"]))
    return (numbered.groupBy("account", (F.col("earlier") + F.col("within")).alias("trip"))
            .agg(F.min(F.struct("t_us", "seq")).getField("seq").alias("first_seq"), F.timestamp_micros(F.min("t_us")).alias("start_time"),
                 F.timestamp_micros(F.max("t_us")).alias("end_time"), F.count(F.lit(1)).alias("purchases"),
                 F.sum(F.coalesce("amount", F.lit(0)).cast("decimal(28,0)")).cast("decimal(38,0)").alias("total"), F.max("km").alias("farthest_km"))
            .drop("trip"))
