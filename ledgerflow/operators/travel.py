"""Impossible travel: anchor legs, their speed, and the alerts.

``pair_with_anchor`` applies the anchor rule (see :mod:`ledgerflow.operators.anchor_scan`)
to the in-person purchases of each account in seq order and returns one row per
leg: the current purchase and its anchor. ``measure_travel`` adds great-circle
distance, elapsed whole seconds and implied speed with built-in expressions, and
``detect_impossible_travel`` keeps the legs above the limit as alerts with policy
``speed_geolocation`` and two evidence texts, the current purchase first.

``compat=True`` reproduces the original arithmetic: whole kilometres divided by
whole hours, so moves under one hour get no speed and never alert.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import haversine_m, part_text
from ledgerflow.operators import anchor_scan
from ledgerflow.operators.normalize import keep_card_present
from ledgerflow.session import checkpoint_root, ship_package

POLICY = "speed_geolocation"
MAX_KMH = 600
SWEEP_LIMITS = (300, 450, 600, 900, 1200)
SPEED_QUANTILES = (0.5, 0.9, 0.99, 0.999)

LEG_COLUMNS = ["seq", "account", "time", "lat", "lon", "title", "description",
               "anchor_seq", "anchor_time", "anchor_lat", "anchor_lon", "anchor_title", "anchor_description"]


def travel_candidates(card: DataFrame, *more: str) -> DataFrame:
    """In-person purchases that the rule can score: account, coordinates and time present. ``more`` names further columns to keep."""
    return (keep_card_present(card)
            .where(F.col("account").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
                   & F.col("time").isNotNull())
            .select("account", "seq", F.unix_micros("time").alias("t_us"), "lat", "lon", "title", "description", *more))


RANGE = "range_number"
ORDERS = {"seq": ["seq"], "time": ["t_us", "seq"]}


def _scan_partitions(found: DataFrame, partitions: int | None, order_by: str = "seq") -> DataFrame:
    """Candidates range-partitioned and sorted by (account, seq), checkpointed in the shared folder.

    Without an explicit ``partitions`` the number of ranges is left to adaptive
    execution, which merges only adjacent ranges into partitions of the advisory
    size, so the global order survives. The candidates are persisted while the
    range bounds are sampled and shuffled, so the decode runs once (writing the
    checkpoint re-reads the shuffle output, not the input); the checkpoint then
    fixes the ranges both scan passes read. Each row carries its range's number, as a
    later ``coalesce`` or ``union`` puts ranges into other tasks.
    """
    spark = found.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    candidates = found.persist(StorageLevel.MEMORY_AND_DISK)
    keys = ["account", *ORDERS[order_by]]
    ranged = (candidates.repartitionByRange(partitions, *keys) if partitions
              else candidates.repartitionByRange(*keys))
    fixed = ranged.sortWithinPartitions(*keys).withColumn(RANGE, F.spark_partition_id()).checkpoint(eager=True)
    candidates.unpersist()
    return fixed


def _by_range(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, Iterator[pd.DataFrame]]]:
    """Split a task's rows into its ranges; each must be read before the next."""
    pieces = (piece for batch in batches for piece in batch.groupby(RANGE, sort=False))
    for number, parts in groupby(pieces, key=lambda piece: piece[0]):
        yield int(number), (part.drop(columns=RANGE) for _, part in parts)


def pair_with_anchor(card: DataFrame, partitions: int | None = None, order_by: str = "seq") -> DataFrame:
    """One row per leg: the current purchase and its account's anchor (batch).

    ``card`` is a decoded card feed. Purchases are taken in arrival order
    (``order_by="seq"``, as a stream sees them) or in event-time order
    (``"time"``, ties by seq). The candidates are range-partitioned by account
    and that order so that a busy account spreads over many tasks, then scanned
    in two passes whose boundary summaries hold a few rows per partition.
    """
    return pair_candidates(travel_candidates(card), partitions, order_by)


def pair_candidates(candidates: DataFrame, partitions: int | None = None, order_by: str = "seq") -> DataFrame:
    """:func:`pair_with_anchor` for purchases that :func:`travel_candidates` has already chosen."""
    if order_by not in ORDERS:
        raise ValueError(f"order_by must be one of {sorted(ORDERS)}")
    ordered = _scan_partitions(candidates, partitions, order_by)

    def summarize(batches):
        for number, rows in _by_range(batches):
            yield from anchor_scan.summarize_partition(rows, number)

    summary = [row.asDict() for row in ordered.mapInPandas(summarize, anchor_scan.SUMMARY_SCHEMA).collect()]
    incoming = anchor_scan.resolve_incoming(summary)

    def legs(batches):
        for number, rows in _by_range(batches):
            yield from anchor_scan.legs_of_partition(rows, incoming.get(number))

    raw = ordered.mapInPandas(legs, anchor_scan.LEG_SCHEMA)
    return raw.select(
        "seq", "account", F.timestamp_micros("t_us").alias("time"), "lat", "lon", "title", "description",
        "anchor_seq", F.timestamp_micros("anchor_t_us").alias("anchor_time"), "anchor_lat", "anchor_lon",
        "anchor_title", "anchor_description",
    )


def measure_travel(legs: DataFrame, compat: bool = False) -> DataFrame:
    """Adds ``distance_m``, ``elapsed_s`` and ``speed_kmh`` to a table of legs.

    Default: metres * 3.6 / whole seconds, negative for late purchases.
    Compat: floor(km) div (whole seconds div 3600), null under one hour.
    """
    distance = haversine_m(F.col("anchor_lat"), F.col("anchor_lon"), F.col("lat"), F.col("lon"))
    elapsed_us = F.unix_micros("time") - F.unix_micros("anchor_time")
    measured = legs.withColumns({
        "distance_m": distance,
        "elapsed_s": F.when(elapsed_us >= 0, F.floor(elapsed_us / 1_000_000))
                      .otherwise(-F.floor(-elapsed_us / 1_000_000)).cast("long"),
    })
    if compat:
        speed = F.expr("floor(distance_m / 1000) div nullif(elapsed_s div 3600, 0)")
    else:
        speed = F.try_divide(F.col("distance_m") * F.lit(3.6), F.col("elapsed_s"))
    return measured.withColumn("speed_kmh", speed)


def evidence() -> F.Column:
    """The two evidence texts: current purchase first, then its anchor."""
    return F.array(part_text(F.col("title"), F.col("description")),
                   part_text(F.col("anchor_title"), F.col("anchor_description")))


def alerts(measured: DataFrame, max_kmh: float = MAX_KMH) -> DataFrame:
    """Legs strictly above the limit, with policy and evidence (null speed never alerts)."""
    return measured.where(F.col("speed_kmh") > F.lit(max_kmh)).withColumns({
        "policy": F.lit(POLICY),
        "source_events": evidence(),
    })


def detect_impossible_travel(card: DataFrame, max_kmh: float = MAX_KMH, compat: bool = False,
                             details: bool = False) -> DataFrame:
    """Alerts as ``(policy, source_events)``; with ``details`` also account, seqs, times and speed."""
    flagged = alerts(measure_travel(pair_with_anchor(card), compat=compat), max_kmh)
    if details:
        return flagged.select("seq", "account", "time", "anchor_seq", "anchor_time", "speed_kmh",
                              "policy", "source_events")
    return flagged.select("policy", "source_events")


def threshold_sweep(measured: DataFrame, limits=SWEEP_LIMITS) -> DataFrame:
    """Alert counts at several limits in one pass over the legs."""
    counts = measured.agg(*[
        F.count(F.when(F.col("speed_kmh") > F.lit(limit), True)).alias(f"c{i}") for i, limit in enumerate(limits)
    ])
    pairs = F.array(*[F.struct(F.lit(limit).cast("int").alias("max_kmh"), F.col(f"c{i}").alias("alerts"))
                      for i, limit in enumerate(limits)])
    return counts.select(F.inline(pairs))


def speed_histogram(measured: DataFrame, bin_kmh: int = 100) -> DataFrame:
    """Legs per speed bin; bins are floor(speed / width) * width, negative for late purchases."""
    bucket = (F.floor(F.col("speed_kmh") / bin_kmh) * bin_kmh).cast("long")
    return (measured.where(F.col("speed_kmh").isNotNull())
            .groupBy(bucket.alias("bucket_kmh")).agg(F.count(F.lit(1)).alias("legs")))


def alerts_per_account(measured: DataFrame, max_kmh: float = MAX_KMH) -> DataFrame:
    """Alert count and first and last alerting purchase time per account."""
    return (alerts(measured, max_kmh).groupBy("account")
            .agg(F.count(F.lit(1)).alias("alerts"), F.min("time").alias("first_alert_time"),
                 F.max("time").alias("last_alert_time")))


def speed_quantiles(measured: DataFrame, quantiles=SPEED_QUANTILES, accuracy: int = 100_000) -> DataFrame:
    """Approximate leg-speed percentiles; rank error at most n / accuracy."""
    approx = measured.agg(F.percentile_approx("speed_kmh", list(quantiles), accuracy).alias("v"))
    pairs = F.array(*[F.struct(F.lit(float(q)).alias("q"), F.col("v")[i].alias("speed_kmh"))
                      for i, q in enumerate(quantiles)])
    return approx.select(F.inline(pairs))


def alerts_by_month(measured: DataFrame, max_kmh: float = MAX_KMH) -> DataFrame:
    """Alerts, alerting accounts and the fastest implied speed per UTC month of the alerting purchase."""
    return (alerts(measured, max_kmh)
            .groupBy(F.year("time").alias("year"), F.month("time").alias("month"))
            .agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("account").alias("accounts"),
                 F.max("speed_kmh").alias("max_speed_kmh")))
