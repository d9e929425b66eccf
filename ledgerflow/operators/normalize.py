"""Filters and normalizers: decoded feeds to the two common ledgers.

Card ledger: ``timestamp, value, label, description``.
Account ledger: ``timestamp, value, way, source, account, description``.
Values are cents. ``way`` comes from the feed's own income marker and is
independent of the sign of ``value``. Every function here is a narrow
``where``/``select`` and works on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import (
    PLAIN_DECIMAL_PATTERN,
    brazilian_amount_text,
    cents_exact,
    cents_single_precision,
    date_day_month_year,
    date_day_month_year_lenient,
    date_year_month_day,
    part_text,
)

CARD_ENTRY_COLUMNS = ["timestamp", "value", "label", "description"]
ACCOUNT_ENTRY_COLUMNS = ["timestamp", "value", "way", "source", "account", "description"]
INCOME_TAG = "money-in"
CARD_PRESENT = "card_present"


def _false(flag: str) -> Column:
    return F.col(flag) == F.lit(False)


# -- filters ---------------------------------------------------------------

def keep_card_present(card: DataFrame) -> DataFrame:
    """In-person purchases only: subcategory equal to 'card_present', case and spaces included."""
    return card.where(~F.col("malformed") & (F.col("subcategory") == F.lit(CARD_PRESENT)))


def drop_cancelled(tagged: DataFrame) -> DataFrame:
    """Entries whose strikethrough is false; absent or null strikethrough is an error, not kept."""
    return tagged.where(~F.col("malformed") & _false("strikethrough"))


def is_statement_label() -> Column:
    """Daily balance lines and month headers (an empty labelMes still marks a header)."""
    return (F.col("saldoDia") == F.lit(True)) | F.col("labelMes").isNotNull() | F.col("descricaoMesAno").isNotNull()


def drop_statement_labels(statement: DataFrame) -> DataFrame:
    """Real transactions: saldoDia false and neither month-header field set."""
    return statement.where(
        ~F.col("malformed") & _false("saldoDia") & F.col("labelMes").isNull() & F.col("descricaoMesAno").isNull()
    )


# -- validity rules shared with the error router ---------------------------

def card_ledger_valid() -> Column:
    return ~F.col("malformed") & F.col("amount").isNotNull()


def tagged_ledger_valid() -> Column:
    return (~F.col("malformed") & _false("strikethrough") & cents_exact(F.col("amount")).isNotNull()
            & F.col("tags").isNotNull() & F.col("postDate").isNotNull())


def statement_amount_text() -> Column:
    return brazilian_amount_text(F.col("valorLancamento"))


def statement_amount_valid() -> Column:
    """A plain decimal number whose cents fit a long."""
    text = statement_amount_text()
    return text.rlike(PLAIN_DECIMAL_PATTERN) & cents_exact(text.try_cast("decimal(38,18)")).isNotNull()


def statement_ledger_valid() -> Column:
    return (~F.col("malformed") & _false("saldoDia") & F.col("labelMes").isNull()
            & F.col("descricaoMesAno").isNull() & F.col("valorLancamento").isNotNull()
            & F.coalesce(statement_amount_valid(), F.lit(False))
            & F.col("ePositivo").isNotNull() & F.col("dataLancamento").isNotNull())


# -- normalizers -----------------------------------------------------------

def normalize_card(card: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Card purchases to card entries: a rename, no filter by kind, no scaling.

    Here and below, ``carry`` names columns of the message that the entries keep as well.
    """
    return card.where(card_ledger_valid()).select(
        F.col("time").alias("timestamp"),
        F.col("amount").alias("value"),
        F.col("title").alias("label"),
        F.col("description"),
        *carry,
    )


def normalize_tagged(tagged: DataFrame, bank: str = "nubank", compat: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """First bank's entries to account entries.

    Cancelled entries are dropped; value is ``floor(amount * 100 + 0.5)`` in exact
    decimals, or in the original single-precision arithmetic when ``compat``.
    """
    value = cents_single_precision(F.col("amount_text")) if compat else cents_exact(F.col("amount"))
    return tagged.where(tagged_ledger_valid()).select(
        date_year_month_day(F.col("postDate")).alias("timestamp"),
        value.alias("value"),
        F.when(F.array_contains(F.col("tags"), INCOME_TAG), F.lit("IN")).otherwise(F.lit("OUT")).alias("way"),
        F.col("title").alias("source"),
        F.lit(bank).alias("account"),
        part_text(F.col("footer"), F.col("detail")).alias("description"),
        *carry,
    )


def normalize_statement(statement: DataFrame, bank: str = "itau", compat: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Second bank's statement lines to account entries.

    Balance lines and month headers are dropped. '1.234,56' is read with dots as
    thousands separators. Dates are strict day/month/year, or roll over leniently
    when ``compat`` (31/02/2023 becomes 3 March).
    """
    amount_text = statement_amount_text()
    if compat:
        value = cents_single_precision(amount_text)
        timestamp = date_day_month_year_lenient(F.col("dataLancamento"))
    else:
        value = cents_exact(amount_text.try_cast("decimal(38,18)"))
        timestamp = date_day_month_year(F.col("dataLancamento"))
    return statement.where(statement_ledger_valid()).select(
        timestamp.alias("timestamp"),
        value.alias("value"),
        F.when(F.col("ePositivo"), F.lit("IN")).otherwise(F.lit("OUT")).alias("way"),
        F.col("descricaoLancamento").alias("source"),
        F.lit(bank).alias("account"),
        part_text(F.col("indicadorOperacao"), F.col("descricaoDetalhadaLancamento")).alias("description"),
        *carry,
    )


def merge_account_entries(*ledgers: DataFrame) -> DataFrame:
    """Union of account ledgers by column name, duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b), [l.select(*ACCOUNT_ENTRY_COLUMNS) for l in ledgers])
