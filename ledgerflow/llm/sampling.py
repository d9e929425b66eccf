"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def bounded_sample(rows: DataFrame, size: int, *key: str) -> DataFrame:
    """About ``size`` rows at most, chosen by a hash of their ``key`` columns, so that reruns agree."""
    share = min(1.0, size / max(rows.count(), 1))
    return rows if share == 1 else rows.where(F.pmod(F.xxhash64(*key), F.lit(1 << 30)) < int(share * (1 << 30)))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that classifiers never learn from."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0, F.lit(False))
