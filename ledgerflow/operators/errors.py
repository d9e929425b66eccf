"""Error routing: records the ledgers or the travel check cannot use.

A rejected record becomes an error row ``(seq, timestamp, step, description,
metadata)``: ``step`` names the rejecting operator, ``description`` is
``malformed_json``, ``missing:<field>`` or ``invalid:<field>``, and ``metadata``
is the raw payload. Valid rows and error rows are complementary filters of one
decoded DataFrame, so nothing is lost and nothing fails a job. Records filtered
on purpose (cancelled entries, balance lines, month headers) are neither.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import cents_exact, date_day_month_year, date_year_month_day
from ledgerflow.operators.normalize import CARD_PRESENT, statement_amount_valid

ERROR_COLUMNS = ["seq", "timestamp", "step", "description", "metadata"]

MALFORMED = "malformed_json"


def _first_failure(checks: list[tuple[Column, str | None]]) -> Column:
    """The reason of the first failing check, in order, or null (a None reason stops with no error)."""
    expr = None
    for failed, reason in reversed(checks):
        expr = F.when(failed, F.lit(reason)) if expr is None else F.when(failed, F.lit(reason)).otherwise(expr)
    return expr


def _error(step: Column | str, description: Column, timestamp: Column) -> Column:
    step_col = F.lit(step) if isinstance(step, str) else step
    return F.struct(timestamp.cast("timestamp").alias("timestamp"), step_col.alias("step"),
                    description.alias("description"))


def _explode_errors(decoded: DataFrame, errors: list[Column]) -> DataFrame:
    """One row per non-null error struct, keeping the message's seq and payload."""
    candidates = F.filter(F.array(*errors), lambda e: e.isNotNull())
    # Most messages have no error; this check is compiled, while the array's filter is interpreted for each row.
    rejected = decoded.where(reduce(or_, [e.isNotNull() for e in errors]))
    return (rejected.select("seq", "payload", F.explode(candidates).alias("e"))
            .select("seq", "e.timestamp", "e.step", "e.description", F.col("payload").alias("metadata")))


def card_feed_errors(card: DataFrame) -> DataFrame:
    """Card messages that would break the ledger or the travel check.

    A malformed message gives one row from the scan. Otherwise the ledger branch
    rejects a missing amount, and the travel branch rejects the first missing of
    account, subcategory, and for in-person purchases lat, lon and time. Both
    branches check separately, so one message can give two rows.
    """
    malformed = F.col("malformed")
    card_present = F.col("subcategory") == F.lit(CARD_PRESENT)
    travel_reason = _first_failure([
        (F.col("account").isNull(), "missing:account"),
        (F.col("subcategory").isNull(), "missing:details.subcategory"),
        (card_present & F.col("lat").isNull(), "missing:details.lat"),
        (card_present & F.col("lon").isNull(), "missing:details.lon"),
        (card_present & F.col("time").isNull(), "missing:time"),
    ])
    errors = [
        F.when(malformed, _error("scan_card_feed", F.lit(MALFORMED), F.lit(None))),
        F.when(~malformed & F.col("amount").isNull(),
               _error("normalize_card", F.lit("missing:amount"), F.col("time"))),
        F.when(~malformed & travel_reason.isNotNull(),
               _error("detect_impossible_travel", travel_reason, F.col("time"))),
    ]
    return _explode_errors(card, errors)


def card_ledger_errors(card: DataFrame) -> DataFrame:
    """Only the ledger side of :func:`card_feed_errors` (malformed or missing amount)."""
    return card_feed_errors(card).where(F.col("step") != F.lit("detect_impossible_travel"))


def tagged_rejection_reason() -> Column:
    """Why a decoded first-bank message is rejected, or null (valid or cancelled)."""
    return F.when(F.col("malformed"), F.lit(MALFORMED)).otherwise(_first_failure([
        (F.col("strikethrough").isNull(), "missing:strikethrough"),
        (F.col("strikethrough"), None),
        (F.col("amount_text").isNull(), "missing:amount"),
        (F.col("amount_invalid") | cents_exact(F.col("amount")).isNull(), "invalid:amount"),
        (F.col("tags").isNull(), "missing:tags"),
        (F.col("postDate").isNull(), "missing:postDate"),
    ]))


def tagged_feed_errors(tagged: DataFrame) -> DataFrame:
    """First-bank messages that cannot be normalized, with the first failing field."""
    reason = tagged_rejection_reason()
    errors = [
        F.when(F.col("malformed"), _error("scan_tagged_feed", F.lit(MALFORMED), F.lit(None))),
        F.when(~F.col("malformed") & reason.isNotNull(),
               _error("normalize_tagged", reason, date_year_month_day(F.col("postDate")))),
    ]
    return _explode_errors(tagged, errors)


def statement_rejection_reason() -> Column:
    """Why a decoded second-bank line is rejected, or null (valid, balance line or header)."""
    label = (F.col("saldoDia") == F.lit(True)) | F.col("labelMes").isNotNull() | F.col("descricaoMesAno").isNotNull()
    return F.when(F.col("malformed"), F.lit(MALFORMED)).otherwise(_first_failure([
        (F.col("saldoDia").isNull(), "missing:saldoDia"),
        (label, None),
        (F.col("valorLancamento").isNull(), "missing:valorLancamento"),
        (~statement_amount_valid(), "invalid:valorLancamento"),
        (F.col("ePositivo").isNull(), "missing:ePositivo"),
        (F.col("dataLancamento").isNull(), "missing:dataLancamento"),
    ]))


def statement_feed_errors(statement: DataFrame) -> DataFrame:
    """Second-bank messages that cannot be normalized, with the first failing field."""
    reason = statement_rejection_reason()
    errors = [
        F.when(F.col("malformed"), _error("scan_statement_feed", F.lit(MALFORMED), F.lit(None))),
        F.when(~F.col("malformed") & reason.isNotNull(),
               _error("normalize_statement", reason, date_day_month_year(F.col("dataLancamento")))),
    ]
    return _explode_errors(statement, errors)


def route_errors(decoded: DataFrame, feed: str, compat: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split a decoded raw feed into its ledger rows and its error rows.

    ``feed`` is ``card_feed``, ``tagged_feed`` or ``statement_feed``. The two
    outputs are complementary filters of the same decoded rows: every message is
    normalized, filtered on purpose (cancelled entries, balance lines, month
    headers) or rejected. For the card feed both the ledger and the travel
    check's rejections are returned.
    """
    from ledgerflow.operators import normalize

    if feed == "card_feed":
        return normalize.normalize_card(decoded), card_feed_errors(decoded)
    if feed == "tagged_feed":
        return normalize.normalize_tagged(decoded, compat=compat), tagged_feed_errors(decoded)
    if feed == "statement_feed":
        return normalize.normalize_statement(decoded, compat=compat), statement_feed_errors(decoded)
    raise ValueError(f"unknown feed {feed!r}")
