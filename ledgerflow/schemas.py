"""Record layouts of the feeds, the ledgers and the stored tables.

JSON field names are the feeds' external interface and are kept exactly. Every field is
nullable. Fields that need a strict type (numbers, booleans, nested objects) are
declared with it, so that a quoted number or boolean makes the decoder flag the
record. Strings take any JSON value as its text; the decoders check the type of those that must be texts.
"""

from __future__ import annotations

from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

TOPIC = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

# Raw card purchases; amount is integer cents, time an ISO-8601 instant.
CARD_FEED = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("amount", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("details", T.StructType([
        T.StructField("status", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("subcategory", T.StringType()),
    ])),
])

# First bank's account entries; amount arrives as a JSON number or as text.
TAGGED_FEED = T.StructType([
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("footer", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("detail", T.StringType()),
    T.StructField("postDate", T.StringType()),
    T.StructField("amount", T.VariantType()),
    T.StructField("strikethrough", T.BooleanType()),
])

# Second bank's statement lines; amounts and dates are local text.
STATEMENT_FEED = T.StructType([
    T.StructField("dataLancamento", T.StringType()),
    T.StructField("descricaoLancamento", T.StringType()),
    T.StructField("descricaoDetalhadaLancamento", T.StringType()),
    T.StructField("valorLancamento", T.StringType()),
    T.StructField("saldoDia", T.BooleanType()),
    T.StructField("labelMes", T.StringType()),
    T.StructField("descricaoMesAno", T.StringType()),
    T.StructField("ePositivo", T.BooleanType()),
    T.StructField("indicadorOperacao", T.StringType()),
])

# Processed topics as written by the ledger, alert and error publishers.
CARD_ENTRY_MESSAGE = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("description", T.StringType()),
])

ACCOUNT_ENTRY_MESSAGE = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("way", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("account", T.StringType()),
    T.StructField("description", T.StringType()),
])

FRAUD_MESSAGE = T.StructType([
    T.StructField("policy", T.StringType()),
    T.StructField("source_events", T.ArrayType(T.StringType())),
])

ERROR_MESSAGE = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("step", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("metadata", T.StringType()),
])

# Ledger rows and stored tables.
CARD_ENTRY = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("description", T.StringType()),
])

ACCOUNT_ENTRY = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.LongType()),
    T.StructField("way", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("account", T.StringType()),
    T.StructField("description", T.StringType()),
])

FRAUD = T.StructType([
    T.StructField("policy", T.StringType()),
    T.StructField("source_events", T.ArrayType(T.StringType())),
])

ERROR = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("step", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("metadata", T.StringType()),
])

CREATED_AT = T.StructField("created_at", T.TimestampType())


def with_created_at(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [CREATED_AT])


# The four stored tables and the layout each one keeps.
TABLES = {
    "card_entries": with_created_at(CARD_ENTRY),
    "account_entries": with_created_at(ACCOUNT_ENTRY),
    "frauds": with_created_at(FRAUD),
    "errors": with_created_at(ERROR),
}
