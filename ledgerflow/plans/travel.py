"""Impossible-travel jobs over the card feed of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import travel
from ledgerflow.plans.feeds import card_feed


def legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel.pair_with_anchor(card_feed(spark, data_dir))


def pair_with_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    return legs(spark, data_dir).select(*travel.LEG_COLUMNS)


def measure_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel.measure_travel(legs(spark, data_dir)).select(
        "seq", "account", "anchor_seq", "distance_m", "elapsed_s", "speed_kmh")


def measure_travel_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel.measure_travel(legs(spark, data_dir), compat=True).select(
        "seq", "account", "anchor_seq", "distance_m", "elapsed_s", "speed_kmh")


def detect_impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel.detect_impossible_travel(card_feed(spark, data_dir))


def detect_impossible_travel_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel.detect_impossible_travel(card_feed(spark, data_dir), compat=True)


def impossible_travel_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel.detect_impossible_travel(card_feed(spark, data_dir), details=True)


def travel_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel.threshold_sweep(travel.measure_travel(legs(spark, data_dir)))


def travel_speed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel.speed_histogram(travel.measure_travel(legs(spark, data_dir)))


def alerts_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel.alerts_per_account(travel.measure_travel(legs(spark, data_dir)))


def approx_travel_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel.speed_quantiles(travel.measure_travel(legs(spark, data_dir)))


def travel_alerts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel.alerts_by_month(travel.measure_travel(legs(spark, data_dir)))
