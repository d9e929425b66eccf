"""Exact top-k per group that never sorts a whole group in one task.

A ranking window partitioned only by the group key sends all of a group's rows to
one task, and a group (a calendar month, a bank) can hold a third of the data.
Here rows are first ranked inside ``(group, salt)`` buckets, where the salt
spreads a group over ``buckets`` tasks; only each bucket's best ``k`` survive, and
the final rank runs over at most ``k * buckets`` rows per group. Because the order
is total (the last ordering column is unique within a group), the result equals a
single global ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    salt_cols: list[str], buckets: int = DEFAULT_BUCKETS, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties must be broken by ``order``)."""
    salt = F.pmod(F.xxhash64(*salt_cols), F.lit(buckets))
    salted = df.withColumn("_salt", salt)
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    survivors = (salted.withColumn("_local_rank", F.row_number().over(local))
                 .where(F.col("_local_rank") <= k).drop("_local_rank", "_salt"))
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (survivors.withColumn(rank_col, F.row_number().over(final).cast("int"))
            .where(F.col(rank_col) <= k))
