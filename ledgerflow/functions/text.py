"""Text normalization that Spark has no built-in for.

Spark SQL has no Unicode normalization function, so merchant names are brought to
NFC in an Arrow-batched pandas UDF. It is a small per-value helper; grouping,
ranking and counting stay in Spark.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _nfc_trim(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip(), na_action="ignore")


_nfc_trim_udf = F.pandas_udf(_nfc_trim, T.StringType())


def nfc_trim(text: Column) -> Column:
    """NFC-normalized text without leading and trailing white space; case kept."""
    from pyspark.sql import SparkSession

    from ledgerflow.session import ship_package

    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    return _nfc_trim_udf(text)
