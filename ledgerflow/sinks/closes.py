"""The table of closed months: each run adds the months that are over since the last one."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.closing import month_totals

CLOSED_MONTHS = "ledger string, year int, month int, entries long, total decimal(38,0), late_entries long, late_total decimal(38,0)"


def closed_months(spark: SparkSession, target: str) -> DataFrame:
    """All closed months below ``target``; empty before the first close."""
    try:
        return spark.read.schema(CLOSED_MONTHS).parquet(target)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], CLOSED_MONTHS)


def close_months(booked: DataFrame, target: str, before: dt.date | None = None) -> None:
    """Close the months that are over by ``before`` (all if none) and not closed yet.

    ``booked`` is what :func:`ledgerflow.operators.closing.booked_entries` returns. Months up to the
    last closed one stay as they are, so run this once the messages of a month have all arrived. A
    run adds one small file, a row for each ledger and month, which appears whole or not at all:
    after a failure, run it again.
    """
    last = closed_months(booked.sparkSession, target).agg(F.max(F.make_date("year", "month", F.lit(1)))).first()[0]
    if last is not None:
        booked = booked.where(F.col("month") > F.lit(last))
    if before is not None:
        booked = booked.where(F.col("month") < F.trunc(F.lit(before), "month"))
    month_totals(booked).repartition(1).write.mode("append").parquet(target)
