"""A second, more lenient reading of rejected feed messages: numbers and booleans may be quoted.

Only the quotes go; the message then passes the same decoder and the same rules as every other.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators import errors, normalize
from ledgerflow.session import checkpoint_root
from ledgerflow.sources import decode

_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_BOOLEAN = "true|false"

RECOVERED, FILTERED, REJECTED = "recovered", "filtered", "rejected"


@dataclass(frozen=True)
class Feed:
    """How a feed is read, which of its messages are entries or dropped on purpose, and which keys may be quoted."""

    scan: Callable[[DataFrame], DataFrame]
    entries: Callable[..., DataFrame]
    errors: Callable[[DataFrame], DataFrame]
    valid: Callable[[], Column]
    dropped: Callable[[], Column]
    keys: tuple[str, ...]
    value: str


FEEDS = {
    "card_feed": Feed(decode.scan_card_feed, normalize.normalize_card, errors.card_ledger_errors, normalize.card_ledger_valid,
                      lambda: F.lit(False), ("amount", "lat", "lon"), _NUMBER),
    "tagged_feed": Feed(decode.scan_tagged_feed, normalize.normalize_tagged, errors.tagged_feed_errors, normalize.tagged_ledger_valid,
                        lambda: ~F.col("malformed") & F.col("strikethrough"), ("strikethrough",), _BOOLEAN),
    "statement_feed": Feed(decode.scan_statement_feed, normalize.normalize_statement, errors.statement_feed_errors, normalize.statement_ledger_valid,
                           lambda: ~F.col("malformed") & F.col("saldoDia").isNotNull() & normalize.is_statement_label(), ("saldoDia", "ePositivo"), _BOOLEAN),
}


def unquoted(payload: Column, keys: tuple[str, ...], value: str) -> Column:
    """JSON text without the quotes around ``value`` where it stands under one of the keys.

    Quotes within a JSON text are escaped, so what only looks like such a key inside a text stays.
    Keys and values that are written with escapes (``\\u0031``) stay quoted.
    """
    return F.regexp_replace(payload, rf'(?<!\\)"({"|".join(keys)})"([ \t\r\n]*:[ \t\r\n]*)"({value})"', '"$1"$2$3')


def _is(rule: Column) -> Column:
    return F.coalesce(rule, F.lit(False))


@dataclass(frozen=True)
class Recovery:
    """``outcomes``: one row per rejected message. ``entries``: ledger rows of the recovered ones. ``errors``: error rows of the others."""

    outcomes: DataFrame
    entries: DataFrame
    errors: DataFrame


def recover_rejected(decoded: DataFrame, name: str) -> Recovery:
    """Read again what the ledger rejected of a decoded feed; ``name`` is one of ``FEEDS``.

    Error rows hold the message as it was sent and the reason why the second reading failed.
    """
    feed = FEEDS[name]
    checkpoint_root(decoded.sparkSession)
    rejected = (decoded.where(~_is(feed.valid()) & ~_is(feed.dropped()))
                .select("seq", "published_at", unquoted(F.col("payload"), feed.keys, feed.value).alias("payload"), F.col("payload").alias("sent")).checkpoint())
    again = feed.scan(rejected.drop("sent")).checkpoint()
    recovered = feed.entries(again, carry=("seq",))
    outcome = F.when(_is(feed.dropped()), FILTERED).otherwise(REJECTED)
    nothing = [F.lit(None).cast(kind).alias(column) for column, kind in (("timestamp", "timestamp"), ("value", "long"), ("description", "string"))]
    outcomes = (recovered.select(F.lit(name).alias("feed"), "seq", F.lit(RECOVERED).alias("outcome"), "timestamp", "value", "description")
                .unionByName(again.where(~_is(feed.valid())).select(F.lit(name).alias("feed"), "seq", outcome.alias("outcome"), *nothing)))
    sent = rejected.select(F.col("seq").alias("sent_seq"), F.col("payload").alias("read"), "sent").dropDuplicates(["sent_seq", "read"])
    failed = (feed.errors(again).join(sent, (F.col("seq") == F.col("sent_seq")) & F.col("metadata").eqNullSafe(F.col("read")))
              .select("seq", "timestamp", "step", "description", F.col("sent").alias("metadata")))
    return Recovery(outcomes, recovered.drop("seq"), failed)
