"""What a job knows of each account, kept between micro-batches and restarts.

The rows lie in buckets by a hash of the account. A micro-batch reads and writes only the
buckets of the accounts it brings, and the number of buckets grows with the accounts, so the
work of a small batch doesn't grow with all accounts ever seen.

Each bucket has two folders that take turns. A small layout table, one for even and one for
odd batches, says which of them holds. A batch reads the layout of the one before it and
writes the other folders, so a batch that runs again after a failure starts from the same rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LAYOUT = "bucket int, buckets int, turn int, accounts long"


class Place(NamedTuple):
    """Where a bucket's rows lie: among how many buckets, in which of its two folders; and how many rows it has."""

    buckets: int
    turn: int
    accounts: int


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("account"), F.lit(buckets)).cast("int")


def _buckets_of(accounts: DataFrame, buckets: int) -> list[int]:
    return [r.bucket for r in accounts.select(_bucket(buckets).alias("bucket")).distinct().collect()]


@dataclass(frozen=True)
class AccountState:
    """State rows below the folder ``root``. ``schema`` is DDL text with a column ``account``; each account has one row.

    Once buckets hold more than ``bucket_accounts`` accounts on average, their number doubles.
    """

    root: str
    schema: str
    bucket_accounts: int = 50_000

    def _layout(self, spark: SparkSession, batch_id: int) -> dict[int, Place]:
        """The place of every bucket after the batch before this one; one small row a bucket."""
        if batch_id == 0:
            return {}
        rows = spark.read.schema(LAYOUT).parquet(f"{self.root}/layout-{(batch_id - 1) % 2}").collect()
        return {bucket: Place(*place) for bucket, *place in rows}

    def _read(self, spark: SparkSession, layout: dict[int, Place], buckets: Iterable[int]) -> DataFrame:
        paths = [f"{self.root}/rows-{layout[b].buckets}/bucket={b}/turn={layout[b].turn}" for b in buckets if b in layout]
        # The limit shows the optimizer that there are no rows, so it leaves out joins and unions with them.
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema).limit(0)

    def before(self, accounts: DataFrame, batch_id: int) -> DataFrame:
        """The state rows that the accounts of a batch had before it. ``accounts`` may repeat them."""
        layout = self._layout(accounts.sparkSession, batch_id)
        wanted = accounts.select("account").distinct()
        buckets = _buckets_of(wanted, next(iter(layout.values())).buckets) if layout else []
        return self._read(accounts.sparkSession, layout, buckets).join(wanted, "account", "left_semi")

    def save(self, changed: DataFrame, batch_id: int) -> None:
        """Replace the rows of a batch's accounts, and add new accounts. Other accounts keep their rows."""
        spark = changed.sparkSession
        layout = self._layout(spark, batch_id)
        before = buckets = next(iter(layout.values())).buckets if layout else 1
        while sum(place.accounts for place in layout.values()) > buckets * self.bucket_accounts:
            buckets *= 2
        touched = layout if buckets > before else _buckets_of(changed, buckets)
        others = self._read(spark, layout, touched).join(changed.select("account"), "account", "left_anti")
        rows = others.unionByName(changed).withColumn("bucket", _bucket(buckets)).persist()
        try:
            sizes = {r.bucket: r["count"] for r in rows.groupBy("bucket").count().collect()}
            written = {b: Place(buckets, 1 - layout[b].turn if buckets == before and b in layout else 0, n) for b, n in sizes.items()}
            places = spark.createDataFrame([(b, *place) for b, place in written.items()], LAYOUT)
            (rows.join(F.broadcast(places.select("bucket", "turn")), "bucket").repartition("bucket")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "turn").parquet(f"{self.root}/rows-{buckets}"))
        finally:
            rows.unpersist()
        kept = {} if buckets > before else layout
        entries = [(b, *place) for b, place in {**kept, **written}.items()]
        spark.createDataFrame(entries, LAYOUT).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/layout-{batch_id % 2}")
