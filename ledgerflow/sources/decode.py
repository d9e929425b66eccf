"""Decoders: raw topic rows to typed records with a ``malformed`` flag.

Each payload is parsed once with ``from_json`` against a fixed schema. The parser
flags the record (through its corrupt-record column) when the text is not one JSON
object or a declared number, boolean, array or object has another JSON type:
a quoted number, a quoted boolean, or a card amount written with a decimal point
or an exponent. In the card feed and the processed topics, a number or an object in
place of a text flags the record as well. A null or empty payload parses to null and is flagged as well.
Decoded columns of a flagged record are null, so no downstream rule can
accidentally use half-parsed data. Unknown keys are ignored and absent keys are
null. Text values are kept exactly.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schemas
from ledgerflow.functions.columns import (
    ISO_INSTANT_PATTERN,
    decimal_or_null,
    iso_instant,
    topic_timestamp,
)

_PARSED = "_parsed"
_VALUE = "v"
_END = "end"

#: Among texts joined by NUL, one that a number, boolean, array or object may have been read as.
_MAYBE_NO_TEXT = r"(?:^|\x00)(?:[\[{]|(?:-?[0-9][0-9.eE+-]*+|true|false)(?:\x00|$))"


def _wrapped() -> Column:
    return F.concat(F.lit('{"%s":[' % _VALUE), F.col("payload"), F.lit('],"%s":1}' % _END))


def _closes_wrapper() -> Column:
    """Whether a payload ends the array around it and adds keys of its own.

    An object can do that only with ``}]`` in it, so other payloads are not parsed again here.
    """
    is_object, may_close = F.col("payload").rlike(r"^\s*\{"), F.col("payload").rlike(r"\}\s*\]")
    return F.when(F.contains("payload", F.lit("]")), ~is_object | (may_close & (F.size(F.json_object_keys(_wrapped())) != 2)))


def _parse(topic: DataFrame, schema: T.StructType) -> DataFrame:
    """Parse each payload once, as the value of a wrapping object with a closing sentinel.

    The JSON parser stops after the first complete value, so ``{}}`` or an object
    followed by other text would pass as one object. Parsed as
    ``{"v": [<payload>], "end": 1}`` instead, text after the object either breaks
    the wrapper (a corrupt record), ends it early, leaving ``end`` null, or adds
    values to the array. Single quotes and bare ``NaN`` are no JSON.
    """
    wrapped = T.StructType([
        T.StructField(_VALUE, T.ArrayType(schema)),
        T.StructField(_END, T.IntegerType()),
        T.StructField(schemas.CORRUPT, T.StringType()),
    ])
    parsed = F.from_json(_wrapped(), wrapped, {
        "columnNameOfCorruptRecord": schemas.CORRUPT, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # The one-element explode is a fence: predicates on decoded fields cannot be
    # pushed below a generator, so the optimizer never copies the parse into a
    # Filter and each payload is parsed exactly once.
    return topic.select("seq", "published_at", "payload", F.explode(F.array(parsed)).alias(_PARSED))


def _decoded(topic: DataFrame, schema: T.StructType, fields: dict[str, Column],
             extra_malformed: Column | None = None, text_fields: tuple[str, ...] = ()) -> DataFrame:
    """Parse once, then expose ``malformed`` and the decoded fields (null when malformed)."""
    parsed = _parse(topic, schema)
    malformed = (F.col(_PARSED).isNull() | F.col(f"{_PARSED}.{schemas.CORRUPT}").isNotNull()
                 | (F.size(F.col(f"{_PARSED}.{_VALUE}")) != 1) | F.get(F.col(f"{_PARSED}.{_VALUE}"), F.lit(0)).isNull() | F.col(f"{_PARSED}.{_END}").isNull())
    for failed in [_closes_wrapper(), *([] if extra_malformed is None else [extra_malformed]), *([_has_other_type(text_fields)] if text_fields else [])]:
        malformed = malformed | F.coalesce(failed, F.lit(False))
    flagged = parsed.select("seq", "published_at", "payload", F.col(_PARSED), malformed.alias("malformed"))
    return flagged.select(
        "seq", "published_at", "payload", "malformed",
        *[F.when(~F.col("malformed"), expr).alias(name) for name, expr in fields.items()],
    )


def _p(name: str) -> Column:
    return reduce(lambda column, field: column[field], name.split("."), F.get(F.col(f"{_PARSED}.{_VALUE}"), F.lit(0)))


def _has_other_type(names: tuple[str, ...]) -> Column:
    """Whether a field that must be a text holds a number, boolean, array or object.

    The payload is read again for its types only where a field's text looks like one of these.
    """
    message = F.try_parse_json("payload")
    other = [F.coalesce(~F.schema_of_variant(F.try_variant_get(message, f"$.{name}", "variant")).isin("STRING", "VOID"), F.lit(False)) for name in names]
    return F.when(F.concat_ws("\x00", *map(_p, names)).rlike(_MAYBE_NO_TEXT), reduce(or_, other))


def scan_card_feed(topic: DataFrame) -> DataFrame:
    """Typed card purchases.

    Beyond the JSON type checks, a ``time`` that is not an ISO-8601 instant
    (fraction and offset optional, converted to UTC) flags the message.
    Columns: seq, payload, malformed, account, time, title, amount, description,
    status, lat, lon, subcategory.
    """
    time_text = _p("time")
    bad_time = time_text.isNotNull() & (~time_text.rlike(ISO_INSTANT_PATTERN) | iso_instant(time_text).isNull())
    return _decoded(topic, schemas.CARD_FEED, {
        "account": _p("account"),
        "time": iso_instant(time_text),
        "title": _p("title"),
        "amount": _p("amount"),
        "description": _p("description"),
        "status": _p("details.status"),
        "lat": _p("details.lat"),
        "lon": _p("details.lon"),
        "subcategory": _p("details.subcategory"),
    }, extra_malformed=bad_time, text_fields=("account", "title", "description", "details.status", "details.subcategory"))


def scan_tagged_feed(topic: DataFrame) -> DataFrame:
    """Typed entries of the first bank.

    ``amount`` may be a JSON number or text; text that is not a plain decimal
    number decodes to a null amount (``amount_invalid`` is true) rather than
    flagging the whole message. ``amount_text`` keeps the text for the
    single-precision mode.
    """
    amount_text, amount_kind = F.try_variant_get(_p("amount"), "$", "string"), F.schema_of_variant(_p("amount"))
    amount = (F.when(amount_kind == "STRING", decimal_or_null(amount_text))
              .when(amount_kind != "BOOLEAN", F.try_variant_get(_p("amount"), "$", "decimal(38,18)")))
    return _decoded(topic, schemas.TAGGED_FEED, {
        "strikethrough": _p("strikethrough"),
        "amount": amount,
        "tags": _p("tags"),
        "postDate": _p("postDate"),
        "title": _p("title"),
        "footer": _p("footer"),
        "detail": _p("detail"),
        "amount_text": amount_text,
        "amount_invalid": amount_text.isNotNull() & amount.isNull(),
    })


def scan_statement_feed(topic: DataFrame) -> DataFrame:
    """Typed statement lines of the second bank; amounts and dates stay text."""
    return _decoded(topic, schemas.STATEMENT_FEED, {
        "saldoDia": _p("saldoDia"),
        "labelMes": _p("labelMes"),
        "descricaoMesAno": _p("descricaoMesAno"),
        "valorLancamento": _p("valorLancamento"),
        "ePositivo": _p("ePositivo"),
        "dataLancamento": _p("dataLancamento"),
        "descricaoLancamento": _p("descricaoLancamento"),
        "indicadorOperacao": _p("indicadorOperacao"),
        "descricaoDetalhadaLancamento": _p("descricaoDetalhadaLancamento"),
    })


def scan_card_entry_topic(topic: DataFrame) -> DataFrame:
    """Card ledger messages; ``timestamp_text`` is kept to tell absent from unreadable."""
    return _decoded(topic, schemas.CARD_ENTRY_MESSAGE, {
        "timestamp": topic_timestamp(_p("timestamp")),
        "value": _p("value"),
        "label": _p("label"),
        "description": _p("description"),
        "timestamp_text": _p("timestamp"),
    }, text_fields=("timestamp", "label", "description"))


def scan_account_entry_topic(topic: DataFrame) -> DataFrame:
    """Account ledger messages, values exactly as given (no case folding)."""
    return _decoded(topic, schemas.ACCOUNT_ENTRY_MESSAGE, {
        "timestamp": topic_timestamp(_p("timestamp")),
        "value": _p("value"),
        "way": _p("way"),
        "source": _p("source"),
        "account": _p("account"),
        "description": _p("description"),
        "timestamp_text": _p("timestamp"),
    }, text_fields=("timestamp", "way", "source", "account", "description"))


def scan_fraud_topic(topic: DataFrame) -> DataFrame:
    """Alert messages: policy and its evidence array, elements in order."""
    return _decoded(topic, schemas.FRAUD_MESSAGE, {
        "policy": _p("policy"),
        "source_events": _p("source_events"),
    }, text_fields=("policy",))


def scan_error_topic(topic: DataFrame) -> DataFrame:
    """Rejected-record messages; metadata is the raw rejected text, kept as given."""
    return _decoded(topic, schemas.ERROR_MESSAGE, {
        "timestamp": topic_timestamp(_p("timestamp")),
        "step": _p("step"),
        "description": _p("description"),
        "metadata": _p("metadata"),
        "timestamp_text": _p("timestamp"),
    }, text_fields=("timestamp", "step", "description", "metadata"))


CARD_FEED_COLUMNS = ["seq", "payload", "malformed", "account", "time", "title", "amount",
                     "description", "status", "lat", "lon", "subcategory"]
TAGGED_FEED_COLUMNS = ["seq", "payload", "malformed", "strikethrough", "amount", "tags", "postDate",
                       "title", "footer", "detail"]
STATEMENT_FEED_COLUMNS = ["seq", "payload", "malformed", "saldoDia", "labelMes", "descricaoMesAno",
                          "valorLancamento", "ePositivo", "dataLancamento", "descricaoLancamento",
                          "indicadorOperacao", "descricaoDetalhadaLancamento"]
CARD_ENTRY_TOPIC_COLUMNS = ["seq", "payload", "malformed", "timestamp", "value", "label", "description"]
ACCOUNT_ENTRY_TOPIC_COLUMNS = ["seq", "payload", "malformed", "timestamp", "value", "way", "source",
                               "account", "description"]
FRAUD_TOPIC_COLUMNS = ["seq", "payload", "malformed", "policy", "source_events"]
ERROR_TOPIC_COLUMNS = ["seq", "payload", "malformed", "timestamp", "step", "description", "metadata"]
