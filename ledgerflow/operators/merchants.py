"""Where cards are used: subscriptions, a directory of merchants, and places used before a card misuse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import nfc_trim
from ledgerflow.operators import travel
from ledgerflow.session import checkpoint_root


def recurring_card_charges(card: DataFrame, shortest: int = 3) -> DataFrame:
    """Merchants that charged an account exactly once a month for at least ``shortest`` months running.

    A charge is a readable purchase with account, time, description and an amount above 0; copies
    of one message count once. The merchant is the description in NFC without outer white space.
    A month (UTC) without a charge or with several ends a run, a turn of the year doesn't.
    """
    # Copies are told by a digest, so that long messages stay out of the shuffle.
    charges = (card.where(~F.col("malformed") & F.col("account").isNotNull() & F.col("time").isNotNull() & F.col("description").isNotNull() & (F.col("amount") > 0))
               .select("account", "description", F.trunc("time", "month").alias("month"), "amount", F.unhex(F.sha2("payload", 256)).alias("digest")).distinct())
    by_text = charges.groupBy("account", "description", "month").agg(F.count(F.lit(1)).alias("charges"), F.max("amount").alias("amount"))
    single = (by_text.select("account", nfc_trim(F.col("description")).alias("merchant"), "month", "charges", "amount")
              .groupBy("account", "merchant", "month").agg(F.sum("charges").alias("charges"), F.max("amount").alias("amount")).where("charges = 1"))
    # Consecutive months keep their distance to their rank. A window holds one row a month.
    number = F.year("month") * 12 + F.month("month")
    runs = single.withColumn("run", number - F.row_number().over(Window.partitionBy("account", "merchant").orderBy("month")))
    return (runs.groupBy("account", "merchant", "run")
            .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count(F.lit(1)).cast("int").alias("months"),
                 F.sum(F.col("amount").cast("decimal(28,0)")).cast("decimal(38,0)").alias("total"), F.min("amount").alias("smallest"), F.max("amount").alias("largest"))
            .where(F.col("months") >= shortest).drop("run"))


def merchant_directory(card: DataFrame) -> DataFrame:
    """One entry per exact place of purchase: usual name and category, spellings, purchases, accounts, total.

    ``name`` is the most frequent description there in NFC without outer white space, ``category``
    the most frequent title as given; of equals the first in code-point order. ``spellings``
    counts descriptions as given. All readable messages with coordinates count, repeated ones included.

    Each purchase is counted under its description, its title and its account. These counts fold
    before the shuffle and spread by text, so a busy place is no single task.
    """
    fact = lambda kind: F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("text"))
    # Adding 0.0 turns -0.0 into 0.0.
    facts = (card.where(~F.col("malformed") & F.col("lat").isNotNull() & F.col("lon").isNotNull())
             .select((F.col("lat") + 0.0).alias("lat"), (F.col("lon") + 0.0).alias("lon"), F.col("amount").cast("decimal(28,0)").alias("amount"),
                     F.explode(F.array(fact("description"), fact("title"), fact("account"))).alias("fact")))
    counts = facts.groupBy("lat", "lon", "fact.kind", "fact.text").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    is_kind = lambda kind: F.col("kind") == kind
    name = F.when(is_kind("description"), nfc_trim(F.when(is_kind("description"), F.col("text")))).otherwise(F.col("text"))
    named = (counts.withColumn("name", name).groupBy("lat", "lon", "kind", "name")
             .agg(F.sum("n").alias("n"), F.count("text").alias("spellings"), F.sum("amount").alias("amount")))
    usual = lambda kind: F.min(F.when(is_kind(kind) & F.col("name").isNotNull(), F.struct((-F.col("n")).alias("n"), "name"))).getField("name")
    of_accounts = lambda column: F.sum(F.when(is_kind("account"), F.col(column)))
    return named.groupBy("lat", "lon").agg(
        usual("description").alias("name"), usual("title").alias("category"), F.sum(F.when(is_kind("description"), F.col("spellings")).otherwise(0)).alias("spellings"),
        of_accounts("n").alias("purchases"), F.count(F.when(is_kind("account"), F.col("name"))).alias("accounts"),
        F.coalesce(of_accounts("amount"), F.lit(0)).cast("decimal(38,0)").alias("total"))


def common_purchase_points(card: DataFrame, max_kmh: float = travel.MAX_KMH) -> DataFrame:
    """Places where accounts bought in person before their first impossible-travel alert: where cards may have been copied.

    One row per exact place with at least one such account: ``accounts`` that ever bought there,
    ``exposed_accounts`` that did before their first alert, and their ``share``.
    """
    checkpoint_root(card.sparkSession)
    # Alerts need no texts here. The feed is decoded once for both sides.
    purchases = travel.travel_candidates(card).drop("title", "description").checkpoint()
    no_text = F.lit(None).cast("string")
    legs = travel.measure_travel(travel.pair_candidates(purchases.withColumns({"title": no_text, "description": no_text})))
    first_alerts = travel.alerts(legs, max_kmh).groupBy("account").agg(F.min("seq").alias("alert_seq"))
    used = purchases.groupBy((F.col("lat") + 0.0).alias("lat"), (F.col("lon") + 0.0).alias("lon"), "account").agg(F.min("seq").alias("first_seq"))
    exposed = F.count(F.when(F.col("first_seq") < F.col("alert_seq"), True))
    return (used.join(first_alerts, "account", "left").groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("accounts"), exposed.alias("exposed_accounts"))
            .where("exposed_accounts > 0").withColumn("share", F.col("exposed_accounts") / F.col("accounts")))
