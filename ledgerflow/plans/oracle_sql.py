"""Independent SQL statements, for DuckDB, of what several jobs return.

Each constant is one DuckDB query over the topic tables registered as views under
their own names (``card_feed``, ``tagged_feed`` and so on). The decoding rules are
restated in SQL from the feed definitions, independently of the Spark decoders:
JSON types are checked with ``json_type`` and the travel rule is a recursive walk
over each account's purchases in seq order. The tests compare each job with its
statement.
"""

from __future__ import annotations

# ISO-8601 instant: date, 'T', time with seconds, optional fraction, optional offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$"

_JSON_NUMBER = "('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')"
_JSON_INTEGER = "('BIGINT', 'UBIGINT', 'NULL')"
_JSON_TEXT = "('VARCHAR', 'NULL')"


def _wrong(path: str, allowed: str) -> str:
    return f"coalesce(json_type(j, '{path}') NOT IN {allowed}, false)"


# Card purchases decoded with the JSON type rules; malformed rows keep no fields.
CARD_DECODED = f"""
card_parsed AS (
    SELECT seq, published_at, payload,
           CASE WHEN try(json_type(payload)) = 'OBJECT' THEN try(json(payload)) END AS j
    FROM card_feed
),
card_checked AS (
    SELECT *,
           j IS NULL
           OR {_wrong('$.amount', _JSON_INTEGER)}
           OR {_wrong('$.account', _JSON_TEXT)} OR {_wrong('$.title', _JSON_TEXT)}
           OR {_wrong('$.description', _JSON_TEXT)} OR {_wrong('$.time', _JSON_TEXT)}
           OR {_wrong('$.details', "('OBJECT', 'NULL')")}
           OR {_wrong('$.details.lat', _JSON_NUMBER)} OR {_wrong('$.details.lon', _JSON_NUMBER)}
           OR {_wrong('$.details.subcategory', _JSON_TEXT)} OR {_wrong('$.details.status', _JSON_TEXT)}
           OR (json_extract_string(j, '$.time') IS NOT NULL
               AND (NOT regexp_full_match(json_extract_string(j, '$.time'), '{ISO_INSTANT}')
                    OR try_cast(json_extract_string(j, '$.time') AS TIMESTAMPTZ) IS NULL)) AS malformed
    FROM card_parsed
),
card AS (
    SELECT seq, published_at, payload, malformed,
           CASE WHEN NOT malformed THEN json_extract_string(j, '$.account') END AS account,
           CASE WHEN NOT malformed THEN timezone('UTC', try_cast(json_extract_string(j, '$.time') AS TIMESTAMPTZ))
           END AS time,
           CASE WHEN NOT malformed THEN json_extract_string(j, '$.title') END AS title,
           CASE WHEN NOT malformed THEN CAST(json_extract(j, '$.amount') AS BIGINT) END AS amount,
           CASE WHEN NOT malformed THEN json_extract_string(j, '$.description') END AS description,
           CASE WHEN NOT malformed THEN CAST(json_extract(j, '$.details.lat') AS DOUBLE) END AS lat,
           CASE WHEN NOT malformed THEN CAST(json_extract(j, '$.details.lon') AS DOUBLE) END AS lon,
           CASE WHEN NOT malformed THEN json_extract_string(j, '$.details.subcategory') END AS subcategory
    FROM card_checked
),
card_entries AS (
    SELECT time AS timestamp, amount AS value, title AS label, description
    FROM card WHERE NOT malformed AND amount IS NOT NULL
)"""

NORMALIZED_CARD_ENTRIES = f"WITH {CARD_DECODED} SELECT timestamp, value, label, description FROM card_entries"

MONTHLY_CARD_TOTALS = f"""WITH {CARD_DECODED}
SELECT CAST(year(timestamp) AS INTEGER) AS year, CAST(month(timestamp) AS INTEGER) AS month,
       CAST(sum(value) AS BIGINT) AS total
FROM card_entries WHERE timestamp IS NOT NULL GROUP BY 1, 2"""

CARD_SPEND_BY_LABEL_AND_MONTH = f"""WITH {CARD_DECODED}
SELECT CAST(year(timestamp) AS INTEGER) AS year, CAST(month(timestamp) AS INTEGER) AS month, label,
       CAST(sum(value) AS BIGINT) AS total, count(*) AS purchases
FROM card_entries WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3"""

_POSTING_DATES = """
posting AS (
    SELECT CAST(d AS DATE) AS post_date
    FROM generate_series(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 31 DAY) t(d)
    WHERE d < DATE '2025-01-01'
),
monthly AS (
    SELECT year(timestamp) AS year, month(timestamp) AS month, sum(value) AS total
    FROM card_entries WHERE timestamp IS NOT NULL GROUP BY 1, 2
),
lookups AS (
    SELECT p.post_date, CAST(coalesce(m.total, 0) AS BIGINT) AS total
    FROM posting p LEFT JOIN monthly m ON m.year = year(p.post_date) AND m.month = month(p.post_date)
)"""

INVOICE_TOTALS_BY_POSTING_DATE = f"WITH {CARD_DECODED}, {_POSTING_DATES} SELECT post_date, total FROM lookups"

INVOICES_AGAINST_CARD_SPEND = f"""WITH {CARD_DECODED}, {_POSTING_DATES},
posted AS (
    SELECT year(post_date) AS year, month(post_date) AS month, count(*) AS posting_dates, sum(total) AS posted_total
    FROM lookups GROUP BY 1, 2
)
SELECT CAST(coalesce(m.year, p.year) AS INTEGER) AS year, CAST(coalesce(m.month, p.month) AS INTEGER) AS month,
       CAST(coalesce(m.total, 0) AS BIGINT) AS card_total, CAST(coalesce(p.posting_dates, 0) AS BIGINT) AS posting_dates,
       CAST(coalesce(p.posted_total, 0) AS BIGINT) AS posted_total,
       CAST(coalesce(m.total, 0) - coalesce(p.posted_total, 0) AS BIGINT) AS unposted
FROM monthly m FULL OUTER JOIN posted p ON m.year = p.year AND m.month = p.month"""

CARD_ARRIVAL_LAG_BY_DAY = f"""WITH {CARD_DECODED},
lags AS (
    SELECT CAST(timezone('UTC', published_at) AS DATE) AS publish_date,
           CAST(trunc((epoch_us(timezone('UTC', published_at)) - epoch_us(time)) / 1000000.0) AS BIGINT) AS lag_s
    FROM card WHERE NOT malformed AND time IS NOT NULL
)
SELECT publish_date, count(*) AS messages, count(*) FILTER (WHERE lag_s > 3600) AS late_1h,
       max(lag_s) AS max_lag_s, count(*) FILTER (WHERE lag_s < 0) AS negative_lag
FROM lags GROUP BY 1"""


def _topic_audit(topic: str) -> str:
    return (f"SELECT '{topic}' AS topic, count(*) AS messages, count(DISTINCT payload) AS distinct_payloads, "
            f"count(payload) - count(DISTINCT payload) AS repeats FROM {topic}")


TOPIC_REPEAT_COUNTS = "\nUNION ALL\n".join(_topic_audit(t) for t in (
    "card_feed", "tagged_feed", "statement_feed", "card_entry_topic", "account_entry_topic", "fraud_topic",
    "error_topic"))

# The travel rule as a recursive walk: per account, in seq order, the anchor moves
# to each purchase that is neither at its exact place nor under a second from it.
_TRAVEL_WALK = f"""{CARD_DECODED},
candidates AS (
    SELECT account, seq, epoch_us(time) AS t_us, time, lat, lon, title, description,
           row_number() OVER (PARTITION BY account ORDER BY seq) AS rn
    FROM card
    WHERE NOT malformed AND subcategory = 'card_present' AND account IS NOT NULL
      AND lat IS NOT NULL AND lon IS NOT NULL AND time IS NOT NULL
),
walk AS (
    SELECT account, rn, seq AS a_seq, CAST(NULL AS BIGINT) AS leg_anchor FROM candidates WHERE rn = 1
    UNION ALL
    SELECT c.account, c.rn,
           CASE WHEN (c.lat = a.lat AND c.lon = a.lon) OR abs(c.t_us - a.t_us) < 1000000 THEN w.a_seq ELSE c.seq END,
           CASE WHEN (c.lat = a.lat AND c.lon = a.lon) OR abs(c.t_us - a.t_us) < 1000000 THEN NULL ELSE w.a_seq END
    FROM walk w
    JOIN candidates c ON c.account = w.account AND c.rn = w.rn + 1
    JOIN candidates a ON a.account = w.account AND a.seq = w.a_seq
),
legs AS (
    SELECT c.seq, c.account, c.time, c.lat, c.lon, c.title, c.description,
           a.seq AS anchor_seq, a.time AS anchor_time, a.lat AS anchor_lat, a.lon AS anchor_lon,
           a.title AS anchor_title, a.description AS anchor_description, c.t_us - a.t_us AS elapsed_us
    FROM walk w
    JOIN candidates c ON c.account = w.account AND c.rn = w.rn
    JOIN candidates a ON a.account = w.account AND a.seq = w.leg_anchor
),
measured AS (
    SELECT *, CAST(trunc(elapsed_us / 1000000.0) AS BIGINT) AS elapsed_s,
           2 * 6371000.0 * atan2(sqrt(h), sqrt(1 - h)) AS distance_m
    FROM (SELECT *, least(1.0, pow(sin(radians(lat - anchor_lat) / 2), 2)
                 + cos(radians(anchor_lat)) * cos(radians(lat)) * pow(sin(radians(lon - anchor_lon) / 2), 2)) AS h
          FROM legs)
),
speeds AS (SELECT *, distance_m * 3.6 / elapsed_s AS speed_kmh FROM measured)"""

ANCHOR_LEGS = f"""WITH RECURSIVE {_TRAVEL_WALK}
SELECT seq, account, time, lat, lon, title, description, anchor_seq, anchor_time, anchor_lat, anchor_lon,
       anchor_title, anchor_description FROM legs"""

IMPOSSIBLE_TRAVEL_ALERTS = f"""WITH RECURSIVE {_TRAVEL_WALK}
SELECT 'speed_geolocation' AS policy,
       [printf('(%s) %s', coalesce(title, 'null'), coalesce(description, 'null')),
        printf('(%s) %s', coalesce(anchor_title, 'null'), coalesce(anchor_description, 'null'))] AS source_events
FROM speeds WHERE speed_kmh > 600"""

ALERTS_BY_SPEED_LIMIT = f"""WITH RECURSIVE {_TRAVEL_WALK}
SELECT CAST(l AS INTEGER) AS max_kmh, count(s.seq) AS alerts
FROM (VALUES (300), (450), (600), (900), (1200)) v(l) LEFT JOIN speeds s ON s.speed_kmh > v.l
GROUP BY 1"""

ALERTS_BY_ACCOUNT = f"""WITH RECURSIVE {_TRAVEL_WALK}
SELECT account, count(*) AS alerts, min(time) AS first_alert_time, max(time) AS last_alert_time
FROM speeds WHERE speed_kmh > 600 GROUP BY 1"""

_PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"

# First bank's entries: amount may be a JSON number or text; text must be a plain decimal.
TAGGED_DECODED = f"""
tagged_parsed AS (
    SELECT seq, payload, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN try(json(payload)) END AS j
    FROM tagged_feed
),
tagged AS (
    SELECT seq, payload,
           j IS NULL OR {_wrong('$.strikethrough', "('BOOLEAN', 'NULL')")} OR {_wrong('$.tags', "('ARRAY', 'NULL')")}
           OR {_wrong('$.postDate', _JSON_TEXT)} OR {_wrong('$.title', _JSON_TEXT)}
           OR {_wrong('$.footer', _JSON_TEXT)} OR {_wrong('$.detail', _JSON_TEXT)} AS malformed,
           CAST(json_extract(j, '$.strikethrough') AS BOOLEAN) AS strikethrough,
           json_extract_string(j, '$.amount') AS amount_text,
           CAST(json_extract(j, '$.tags') AS VARCHAR[]) AS tags,
           json_extract_string(j, '$.postDate') AS postDate,
           json_extract_string(j, '$.title') AS title,
           json_extract_string(j, '$.footer') AS footer,
           json_extract_string(j, '$.detail') AS detail
    FROM tagged_parsed
),
tagged_valid AS (
    SELECT *, CASE WHEN regexp_full_match(amount_text, '{_PLAIN_DECIMAL}')
                   THEN CAST(amount_text AS DECIMAL(38, 10)) END AS amount
    FROM tagged
)"""

_TAGGED_ROWS = """
    FROM tagged_valid
    WHERE NOT malformed AND strikethrough = false AND amount IS NOT NULL AND tags IS NOT NULL AND postDate IS NOT NULL"""

_TAGGED_COLUMNS = """try_strptime(postDate, '%Y-%m-%d') AS timestamp, {value} AS value,
       CASE WHEN list_contains(tags, 'money-in') THEN 'IN' ELSE 'OUT' END AS way, title AS source,
       'nubank' AS account, printf('(%s) %s', coalesce(footer, 'null'), coalesce(detail, 'null')) AS description"""

TAGGED_LEDGER = (f"WITH {TAGGED_DECODED} SELECT "
                 + _TAGGED_COLUMNS.format(value="CAST(floor(amount * 100 + 0.5) AS BIGINT)") + _TAGGED_ROWS)

TAGGED_LEDGER_SINGLE_PRECISION = (
    f"WITH {TAGGED_DECODED} SELECT "
    + _TAGGED_COLUMNS.format(
        value="CAST(floor(CAST(CAST(amount_text AS FLOAT) * CAST(100 AS FLOAT) AS DOUBLE) + 0.5) AS BIGINT)")
    + _TAGGED_ROWS)

TAGGED_REJECTIONS = f"""WITH {TAGGED_DECODED}
SELECT seq, CASE WHEN NOT malformed THEN try_strptime(postDate, '%Y-%m-%d') END AS timestamp,
       CASE WHEN malformed THEN 'scan_tagged_feed' ELSE 'normalize_tagged' END AS step,
       CASE WHEN malformed THEN 'malformed_json'
            WHEN strikethrough IS NULL THEN 'missing:strikethrough'
            WHEN amount_text IS NULL THEN 'missing:amount'
            WHEN amount IS NULL THEN 'invalid:amount'
            WHEN tags IS NULL THEN 'missing:tags'
            ELSE 'missing:postDate' END AS description,
       payload AS metadata
FROM tagged_valid
WHERE malformed OR (strikethrough IS NULL)
   OR (strikethrough = false AND (amount IS NULL OR tags IS NULL OR postDate IS NULL))"""

# Second bank's statement lines; amounts and dates are local text.
STATEMENT_DECODED = f"""
statement_parsed AS (
    SELECT seq, payload, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN try(json(payload)) END AS j
    FROM statement_feed
),
statement AS (
    SELECT seq, payload,
           j IS NULL OR {_wrong('$.saldoDia', "('BOOLEAN', 'NULL')")} OR {_wrong('$.ePositivo', "('BOOLEAN', 'NULL')")}
           AS malformed,
           CAST(json_extract(j, '$.saldoDia') AS BOOLEAN) AS saldoDia,
           json_extract_string(j, '$.labelMes') AS labelMes,
           json_extract_string(j, '$.descricaoMesAno') AS descricaoMesAno,
           json_extract_string(j, '$.valorLancamento') AS valor,
           CAST(json_extract(j, '$.ePositivo') AS BOOLEAN) AS ePositivo,
           json_extract_string(j, '$.dataLancamento') AS data,
           json_extract_string(j, '$.descricaoLancamento') AS source,
           json_extract_string(j, '$.indicadorOperacao') AS indicador,
           json_extract_string(j, '$.descricaoDetalhadaLancamento') AS detalhe
    FROM statement_parsed
),
statement_valid AS (
    SELECT *, replace(replace(valor, '.', ''), ',', '.') AS amount_text,
           (saldoDia OR labelMes IS NOT NULL OR descricaoMesAno IS NOT NULL) AS is_label
    FROM statement
)"""

_STATEMENT_ROWS = """
    FROM statement_valid
    WHERE NOT malformed AND saldoDia = false AND NOT is_label AND valor IS NOT NULL
      AND regexp_full_match(amount_text, '""" + _PLAIN_DECIMAL + """') AND ePositivo IS NOT NULL AND data IS NOT NULL"""

_STATEMENT_COLUMNS = """{timestamp} AS timestamp, {value} AS value,
       CASE WHEN ePositivo THEN 'IN' ELSE 'OUT' END AS way, source, 'itau' AS account,
       printf('(%s) %s', coalesce(indicador, 'null'), coalesce(detalhe, 'null')) AS description"""

STATEMENT_LEDGER = f"WITH {STATEMENT_DECODED} SELECT " + _STATEMENT_COLUMNS.format(
    timestamp="try_strptime(data, '%d/%m/%Y')",
    value="CAST(floor(CAST(amount_text AS DECIMAL(38, 10)) * 100 + 0.5) AS BIGINT)") + _STATEMENT_ROWS

_LENIENT_DATE = """CASE WHEN regexp_full_match(data, '^\\d{1,9}/\\d{1,9}/\\d{1,9}$') THEN
    CAST(make_date(CAST(split_part(data, '/', 3) AS INTEGER), 1, 1)
         + to_months(CAST(split_part(data, '/', 2) AS INTEGER) - 1)
         + to_days(CAST(split_part(data, '/', 1) AS INTEGER) - 1) AS TIMESTAMP) END"""

STATEMENT_LEDGER_SINGLE_PRECISION = f"WITH {STATEMENT_DECODED} SELECT " + _STATEMENT_COLUMNS.format(
    timestamp=_LENIENT_DATE,
    value="CAST(floor(CAST(CAST(amount_text AS FLOAT) * CAST(100 AS FLOAT) AS DOUBLE) + 0.5) AS BIGINT)"
) + _STATEMENT_ROWS

STATEMENT_REJECTIONS = f"""WITH {STATEMENT_DECODED}
SELECT seq, CASE WHEN NOT malformed THEN try_strptime(data, '%d/%m/%Y') END AS timestamp,
       CASE WHEN malformed THEN 'scan_statement_feed' ELSE 'normalize_statement' END AS step,
       CASE WHEN malformed THEN 'malformed_json'
            WHEN saldoDia IS NULL THEN 'missing:saldoDia'
            WHEN valor IS NULL THEN 'missing:valorLancamento'
            WHEN NOT regexp_full_match(amount_text, '{_PLAIN_DECIMAL}') THEN 'invalid:valorLancamento'
            WHEN ePositivo IS NULL THEN 'missing:ePositivo'
            ELSE 'missing:dataLancamento' END AS description,
       payload AS metadata
FROM statement_valid
WHERE malformed OR saldoDia IS NULL
   OR (NOT is_label AND (valor IS NULL OR NOT regexp_full_match(amount_text, '{_PLAIN_DECIMAL}')
                         OR ePositivo IS NULL OR data IS NULL))"""

CARD_REJECTIONS = f"""WITH {CARD_DECODED},
checks AS (
    SELECT seq, payload, malformed, time, amount,
           CASE WHEN account IS NULL THEN 'missing:account'
                WHEN subcategory IS NULL THEN 'missing:details.subcategory'
                WHEN subcategory = 'card_present' AND lat IS NULL THEN 'missing:details.lat'
                WHEN subcategory = 'card_present' AND lon IS NULL THEN 'missing:details.lon'
                WHEN subcategory = 'card_present' AND time IS NULL THEN 'missing:time' END AS travel_reason
    FROM card
)
SELECT seq, CAST(NULL AS TIMESTAMP) AS timestamp, 'scan_card_feed' AS step, 'malformed_json' AS description,
       payload AS metadata FROM checks WHERE malformed
UNION ALL
SELECT seq, time, 'normalize_card', 'missing:amount', payload FROM checks WHERE NOT malformed AND amount IS NULL
UNION ALL
SELECT seq, time, 'detect_impossible_travel', travel_reason, payload FROM checks
WHERE NOT malformed AND travel_reason IS NOT NULL"""


def _topic_timestamp(text: str) -> str:
    """ISO-8601 instant, else the legacy 'MMM d, yyyy[,] h:mm:ss AM|PM' form (U+202F allowed), as UTC."""
    legacy = f"replace({text}, chr(8239), ' ')"
    return (f"coalesce(CASE WHEN regexp_full_match({text}, '{ISO_INSTANT}') "
            f"THEN timezone('UTC', try_cast({text} AS TIMESTAMPTZ)) END, "
            f"try_strptime({legacy}, '%b %d, %Y, %I:%M:%S %p'), try_strptime({legacy}, '%b %d, %Y %I:%M:%S %p'))")


def _processed_topic(topic: str, checks: str, columns: str) -> str:
    return f"""WITH parsed AS (
    SELECT seq, payload, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN try(json(payload)) END AS j FROM {topic}
),
checked AS (SELECT *, j IS NULL OR {checks} AS malformed FROM parsed)
SELECT seq, payload, malformed, {columns} FROM checked"""


def _when_ok(expr: str, name: str) -> str:
    return f"CASE WHEN NOT malformed THEN {expr} END AS {name}"


CARD_ENTRY_TOPIC_DECODED = _processed_topic(
    "card_entry_topic",
    " OR ".join([_wrong("$.timestamp", _JSON_TEXT), _wrong("$.value", _JSON_INTEGER), _wrong("$.label", _JSON_TEXT),
                 _wrong("$.description", _JSON_TEXT)]),
    ", ".join([_when_ok(_topic_timestamp("json_extract_string(j, '$.timestamp')"), "timestamp"),
               _when_ok("CAST(json_extract(j, '$.value') AS BIGINT)", "value"),
               _when_ok("json_extract_string(j, '$.label')", "label"),
               _when_ok("json_extract_string(j, '$.description')", "description")]))

ACCOUNT_ENTRY_TOPIC_DECODED = _processed_topic(
    "account_entry_topic",
    " OR ".join([_wrong("$.timestamp", _JSON_TEXT), _wrong("$.value", _JSON_INTEGER)]
                + [_wrong(f"$.{k}", _JSON_TEXT) for k in ("way", "source", "account", "description")]),
    ", ".join([_when_ok(_topic_timestamp("json_extract_string(j, '$.timestamp')"), "timestamp"),
               _when_ok("CAST(json_extract(j, '$.value') AS BIGINT)", "value")]
              + [_when_ok(f"json_extract_string(j, '$.{k}')", k) for k in ("way", "source", "account", "description")]))

FRAUD_TOPIC_DECODED = _processed_topic(
    "fraud_topic",
    " OR ".join([_wrong("$.policy", _JSON_TEXT), _wrong("$.source_events", "('ARRAY', 'NULL')")]),
    ", ".join([_when_ok("json_extract_string(j, '$.policy')", "policy"),
               _when_ok("CAST(json_extract(j, '$.source_events') AS VARCHAR[])", "source_events")]))

ERROR_TOPIC_DECODED = _processed_topic(
    "error_topic",
    " OR ".join([_wrong(f"$.{k}", _JSON_TEXT) for k in ("timestamp", "step", "description", "metadata")]),
    ", ".join([_when_ok(_topic_timestamp("json_extract_string(j, '$.timestamp')"), "timestamp")]
              + [_when_ok(f"json_extract_string(j, '$.{k}')", k) for k in ("step", "description", "metadata")]))

STORED_ERRORS_BY_REASON = f"""WITH decoded AS ({ERROR_TOPIC_DECODED})
SELECT step, description, count(*) AS messages, count(timestamp) AS with_time,
       min(timestamp) AS first_time, max(timestamp) AS last_time
FROM decoded WHERE NOT malformed GROUP BY step, description"""

CARD_FEED_DECODED = f"""WITH {CARD_DECODED}
SELECT c.seq, c.payload, c.malformed, c.account, c.time, c.title, c.amount, c.description,
       CASE WHEN NOT c.malformed THEN json_extract_string(k.j, '$.details.status') END AS status,
       c.lat, c.lon, c.subcategory
FROM card c JOIN card_checked k ON c.seq = k.seq"""

IN_PERSON_PURCHASES = f"""WITH {CARD_DECODED}
SELECT seq, account, time, lat, lon, title, description FROM card
WHERE NOT malformed AND subcategory = 'card_present'"""

FEED_CONSERVATION = f"""WITH {CARD_DECODED}, {TAGGED_DECODED}, {STATEMENT_DECODED}
SELECT 'card_feed' AS feed, count(*) AS received,
       count(*) FILTER (WHERE NOT malformed AND amount IS NOT NULL) AS normalized, CAST(0 AS BIGINT) AS filtered,
       count(*) FILTER (WHERE malformed OR amount IS NULL) AS rejected
FROM card
UNION ALL
SELECT 'tagged_feed', count(*),
       count(*) FILTER (WHERE NOT malformed AND strikethrough = false AND amount IS NOT NULL AND tags IS NOT NULL
                        AND postDate IS NOT NULL),
       count(*) FILTER (WHERE NOT malformed AND strikethrough),
       count(*) FILTER (WHERE malformed OR strikethrough IS NULL
                        OR (strikethrough = false AND (amount IS NULL OR tags IS NULL OR postDate IS NULL)))
FROM tagged_valid
UNION ALL
SELECT 'statement_feed', count(*),
       count(*) FILTER (WHERE NOT malformed AND saldoDia = false AND NOT is_label AND valor IS NOT NULL
                        AND regexp_full_match(amount_text, '{_PLAIN_DECIMAL}') AND ePositivo IS NOT NULL
                        AND data IS NOT NULL),
       count(*) FILTER (WHERE NOT malformed AND saldoDia IS NOT NULL AND is_label),
       count(*) FILTER (WHERE malformed OR saldoDia IS NULL
                        OR (NOT is_label AND (valor IS NULL OR NOT regexp_full_match(amount_text, '{_PLAIN_DECIMAL}')
                                              OR ePositivo IS NULL OR data IS NULL)))
FROM statement_valid"""

TAGGED_FEED_DECODED = f"""WITH {TAGGED_DECODED}
SELECT seq, payload, malformed,
       CASE WHEN NOT malformed THEN strikethrough END AS strikethrough,
       CASE WHEN NOT malformed THEN CAST(amount AS DECIMAL(20, 6)) END AS amount,
       CASE WHEN NOT malformed THEN tags END AS tags,
       CASE WHEN NOT malformed THEN postDate END AS postDate,
       CASE WHEN NOT malformed THEN title END AS title,
       CASE WHEN NOT malformed THEN footer END AS footer,
       CASE WHEN NOT malformed THEN detail END AS detail
FROM tagged_valid"""

NOT_CANCELLED_ENTRIES = f"""WITH {TAGGED_DECODED}
SELECT seq, strikethrough, CAST(amount AS DECIMAL(20, 6)) AS amount, tags, postDate, title, footer, detail
FROM tagged_valid WHERE NOT malformed AND strikethrough = false"""

STATEMENT_FEED_DECODED = f"""WITH {STATEMENT_DECODED}
SELECT seq, payload, malformed,
       CASE WHEN NOT malformed THEN saldoDia END AS saldoDia,
       CASE WHEN NOT malformed THEN labelMes END AS labelMes,
       CASE WHEN NOT malformed THEN descricaoMesAno END AS descricaoMesAno,
       CASE WHEN NOT malformed THEN valor END AS valorLancamento,
       CASE WHEN NOT malformed THEN ePositivo END AS ePositivo,
       CASE WHEN NOT malformed THEN data END AS dataLancamento,
       CASE WHEN NOT malformed THEN source END AS descricaoLancamento,
       CASE WHEN NOT malformed THEN indicador END AS indicadorOperacao,
       CASE WHEN NOT malformed THEN detalhe END AS descricaoDetalhadaLancamento
FROM statement_valid"""

STATEMENT_TRANSACTIONS = f"""WITH {STATEMENT_DECODED}
SELECT seq, valor AS valorLancamento, ePositivo, data AS dataLancamento, source AS descricaoLancamento,
       indicador AS indicadorOperacao, detalhe AS descricaoDetalhadaLancamento
FROM statement_valid WHERE NOT malformed AND saldoDia = false AND labelMes IS NULL AND descricaoMesAno IS NULL"""

_MERGED = f"""{TAGGED_DECODED}, {STATEMENT_DECODED},
merged AS (
    SELECT {_TAGGED_COLUMNS.format(value="CAST(floor(amount * 100 + 0.5) AS BIGINT)")} {_TAGGED_ROWS}
    UNION ALL
    SELECT {_STATEMENT_COLUMNS.format(timestamp="try_strptime(data, '%d/%m/%Y')",
                                      value="CAST(floor(CAST(amount_text AS DECIMAL(38, 10)) * 100 + 0.5) AS BIGINT)")}
    {_STATEMENT_ROWS}
)"""

MERGED_ACCOUNT_LEDGER = f"WITH {_MERGED} SELECT * FROM merged"

ACCOUNT_FLOW_BY_BANK_AND_MONTH = f"""WITH {_MERGED}
SELECT account, CAST(year(timestamp) AS INTEGER) AS year, CAST(month(timestamp) AS INTEGER) AS month, way,
       CAST(sum(value) AS BIGINT) AS total, count(*) AS entries
FROM merged WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3, 4"""

DAILY_BALANCE_BY_BANK = f"""WITH {_MERGED},
daily AS (
    SELECT account, CAST(timestamp AS DATE) AS post_date,
           CAST(sum(CASE WHEN way = 'IN' THEN value ELSE -value END) AS BIGINT) AS net
    FROM merged WHERE timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT account, post_date, net,
       CAST(sum(net) OVER (PARTITION BY account ORDER BY post_date) AS BIGINT) AS balance
FROM daily"""

TOP_INCOME_SOURCES = f"""WITH {_MERGED},
totals AS (
    SELECT account, source, CAST(sum(value) AS BIGINT) AS total, count(*) AS entries
    FROM merged WHERE way = 'IN' GROUP BY 1, 2
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY account ORDER BY total DESC, source ASC NULLS LAST) AS INTEGER)
              AS rank
    FROM totals
)
SELECT account, rank, source, total, entries FROM ranked WHERE rank <= 5"""

LARGEST_PURCHASES_BY_MONTH = f"""WITH {CARD_DECODED},
ranked AS (
    SELECT CAST(year(time) AS INTEGER) AS year, CAST(month(time) AS INTEGER) AS month,
           CAST(row_number() OVER (PARTITION BY year(time), month(time) ORDER BY amount DESC, seq ASC) AS INTEGER)
           AS rank, seq, account, amount AS value, title AS label, description
    FROM card WHERE NOT malformed AND amount IS NOT NULL AND time IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 5"""

LATE_CARD_ARRIVALS = f"""WITH {CARD_DECODED},
ordered AS (
    SELECT account, epoch_us(time) AS t_us,
           max(epoch_us(time)) OVER (PARTITION BY account ORDER BY seq
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM card WHERE NOT malformed AND account IS NOT NULL AND time IS NOT NULL
)
SELECT account, count(*) AS late_messages, CAST(max(trunc((prior_max - t_us) / 1000000.0)) AS BIGINT) AS max_lateness_s
FROM ordered WHERE t_us < prior_max GROUP BY account"""

LEG_MEASURES = f"""WITH RECURSIVE {_TRAVEL_WALK}
SELECT seq, account, anchor_seq, distance_m, elapsed_s, speed_kmh FROM speeds"""

LEG_MEASURES_WHOLE_UNITS = f"""WITH RECURSIVE {_TRAVEL_WALK}
SELECT seq, account, anchor_seq, distance_m, elapsed_s,
       CASE WHEN trunc(elapsed_s / 3600) <> 0
            THEN CAST(trunc(floor(distance_m / 1000) / trunc(elapsed_s / 3600)) AS BIGINT) END AS speed_kmh
FROM speeds"""

WHOLE_UNIT_ALERTS = f"""WITH RECURSIVE {_TRAVEL_WALK},
whole AS (
    SELECT *, CASE WHEN trunc(elapsed_s / 3600) <> 0
                   THEN trunc(floor(distance_m / 1000) / trunc(elapsed_s / 3600)) END AS whole_speed
    FROM speeds
)
SELECT 'speed_geolocation' AS policy,
       [printf('(%s) %s', coalesce(title, 'null'), coalesce(description, 'null')),
        printf('(%s) %s', coalesce(anchor_title, 'null'), coalesce(anchor_description, 'null'))] AS source_events
FROM whole WHERE whole_speed > 600"""

ALERT_DETAILS = f"""WITH RECURSIVE {_TRAVEL_WALK}
SELECT seq, account, time, anchor_seq, anchor_time, speed_kmh, 'speed_geolocation' AS policy,
       [printf('(%s) %s', coalesce(title, 'null'), coalesce(description, 'null')),
        printf('(%s) %s', coalesce(anchor_title, 'null'), coalesce(anchor_description, 'null'))] AS source_events
FROM speeds WHERE speed_kmh > 600"""

SPEED_HISTOGRAM = f"""WITH RECURSIVE {_TRAVEL_WALK}
SELECT CAST(floor(speed_kmh / 100) * 100 AS BIGINT) AS bucket_kmh, count(*) AS legs FROM speeds GROUP BY 1"""

ALERTS_BY_MONTH = f"""WITH RECURSIVE {_TRAVEL_WALK}
SELECT CAST(year(time) AS INTEGER) AS year, CAST(month(time) AS INTEGER) AS month, count(*) AS alerts,
       count(DISTINCT account) AS accounts, max(speed_kmh) AS max_speed_kmh
FROM speeds WHERE speed_kmh > 600 GROUP BY 1, 2"""

REPEATED_CARD_MESSAGES_BY_ACCOUNT = f"""WITH {CARD_DECODED},
copies AS (
    SELECT account, payload, count(*) AS n,
           epoch_us(max(timezone('UTC', published_at))) - epoch_us(min(timezone('UTC', published_at))) AS spread_us
    FROM card WHERE NOT malformed AND account IS NOT NULL GROUP BY account, payload HAVING count(*) > 1
)
SELECT account, CAST(sum(n - 1) AS BIGINT) AS repeats, CAST(max(floor(spread_us / 1000000)) AS BIGINT) AS max_delay_s
FROM copies GROUP BY account"""

CARD_LEDGER_DELIVERY_BY_MONTH = f"""WITH {CARD_DECODED},
published AS (
    SELECT timestamp, value, label, description FROM ({CARD_ENTRY_TOPIC_DECODED}) WHERE NOT malformed
),
e AS (SELECT timestamp, value, label, description, count(*) AS n FROM card_entries GROUP BY ALL),
p AS (SELECT timestamp, value, label, description, count(*) AS n FROM published GROUP BY ALL),
joined AS (
    SELECT coalesce(e.timestamp, p.timestamp) AS timestamp, coalesce(e.n, 0) AS e, coalesce(p.n, 0) AS p
    FROM e FULL OUTER JOIN p
      ON e.timestamp IS NOT DISTINCT FROM p.timestamp AND e.value IS NOT DISTINCT FROM p.value
     AND e.label IS NOT DISTINCT FROM p.label AND e.description IS NOT DISTINCT FROM p.description
)
SELECT CAST(year(timestamp) AS INTEGER) AS year, CAST(month(timestamp) AS INTEGER) AS month,
       CAST(sum(e) AS BIGINT) AS expected, CAST(sum(p) AS BIGINT) AS published,
       CAST(sum(greatest(e - p, 0)) AS BIGINT) AS missing, CAST(sum(greatest(p - e, 0)) AS BIGINT) AS extra
FROM joined GROUP BY 1, 2"""

STATEMENT_BALANCE_AGAINST_LEDGER = f"""WITH {_MERGED},
reported AS (
    SELECT CAST(try_strptime(data, '%d/%m/%Y') AS DATE) AS day,
           arg_max(CAST(floor(TRY_CAST(amount_text AS DECIMAL(38, 10)) * 100 + 0.5) AS BIGINT), seq) AS reported_balance
    FROM statement_valid
    WHERE NOT malformed AND saldoDia AND try_strptime(data, '%d/%m/%Y') IS NOT NULL
      AND TRY_CAST(amount_text AS DECIMAL(38, 10)) IS NOT NULL
    GROUP BY 1
),
daily AS (
    SELECT CAST(timestamp AS DATE) AS day, sum(CASE WHEN way = 'IN' THEN value ELSE -value END) AS net
    FROM merged WHERE account = 'itau' AND timestamp IS NOT NULL GROUP BY 1
),
checks AS (
    SELECT r.day AS balance_date, r.reported_balance,
           CAST(coalesce((SELECT sum(d.net) FROM daily d WHERE d.day <= r.day), 0) AS BIGINT) AS ledger_balance
    FROM reported r
)
SELECT balance_date, reported_balance, ledger_balance, reported_balance - ledger_balance AS difference,
       (reported_balance - ledger_balance)
       - lag(reported_balance - ledger_balance) OVER (ORDER BY balance_date) AS drift
FROM checks"""

_MERCHANT = "trim(nfc_normalize(description))"

TOP_MERCHANTS_BY_MONTH = f"""WITH {CARD_DECODED},
totals AS (
    SELECT year(timestamp) AS year, month(timestamp) AS month, {_MERCHANT} AS merchant, sum(value) AS total
    FROM card_entries WHERE timestamp IS NOT NULL AND description IS NOT NULL GROUP BY 1, 2, 3
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY total DESC, merchant ASC) AS rank FROM totals
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(rank AS INTEGER) AS rank, merchant,
       CAST(total AS BIGINT) AS total
FROM ranked WHERE rank <= 10"""

REFUNDS_BY_MERCHANT = f"""WITH {CARD_DECODED},
rows AS (
    SELECT seq, account, amount, time, {_MERCHANT} AS merchant FROM card
    WHERE NOT malformed AND amount IS NOT NULL AND time IS NOT NULL AND description IS NOT NULL
),
first_purchase AS (
    SELECT account, merchant, min(seq) AS first_seq FROM rows WHERE amount > 0 AND account IS NOT NULL GROUP BY 1, 2
),
refund_stats AS (
    SELECT year(r.time) AS year, month(r.time) AS month, r.merchant, count(*) AS refunds,
           sum(-r.amount) AS refunded, count(*) FILTER (WHERE f.first_seq < r.seq) AS matched_refunds
    FROM rows r LEFT JOIN first_purchase f ON f.account = r.account AND f.merchant = r.merchant
    WHERE r.amount < 0 GROUP BY 1, 2, 3
),
spend AS (
    SELECT year(time) AS year, month(time) AS month, merchant, count(*) AS purchases, sum(amount) AS spend
    FROM rows WHERE amount > 0 GROUP BY 1, 2, 3
)
SELECT CAST(r.year AS INTEGER) AS year, CAST(r.month AS INTEGER) AS month, r.merchant, r.refunds,
       CAST(r.refunded AS BIGINT) AS refunded, r.matched_refunds,
       CAST(coalesce(s.purchases, 0) AS BIGINT) AS purchases, CAST(coalesce(s.spend, 0) AS BIGINT) AS spend
FROM refund_stats r LEFT JOIN spend s ON s.year = r.year AND s.month = r.month AND s.merchant = r.merchant"""

CARD_FEED_IN_SEQ_ORDER = "SELECT seq, payload FROM card_feed ORDER BY seq"

INVOICE_POSTINGS = f"""WITH {CARD_DECODED}, {_POSTING_DATES}
SELECT strftime(post_date, '%Y-%m-%d') AS postDate, 'invoices' AS title, 'invoices' AS detail, 'Pix' AS footer,
       ['money-in'] AS tags, CAST(CAST(total AS DECIMAL(38, 6)) / 100 AS DECIMAL(20, 6)) AS amount,
       false AS strikethrough
FROM lookups"""

POSTED_INVOICE_LEDGER = f"""WITH {CARD_DECODED}, {_POSTING_DATES}
SELECT CAST(post_date AS TIMESTAMP) AS timestamp, total AS value, 'IN' AS way, 'invoices' AS source,
       'nubank' AS account, '(Pix) invoices' AS description
FROM lookups"""

PROCESSED_TOPIC_COUNTS = f"""WITH RECURSIVE {_TRAVEL_WALK}, {TAGGED_DECODED}, {STATEMENT_DECODED},
_merged_rows AS (
    SELECT seq FROM tagged_valid
    WHERE NOT malformed AND strikethrough = false AND amount IS NOT NULL AND tags IS NOT NULL AND postDate IS NOT NULL
    UNION ALL
    SELECT seq FROM statement_valid
    WHERE NOT malformed AND saldoDia = false AND NOT is_label AND valor IS NOT NULL
      AND regexp_full_match(amount_text, '{_PLAIN_DECIMAL}') AND ePositivo IS NOT NULL AND data IS NOT NULL
),
card_rejections AS (
    SELECT count(*) FILTER (WHERE malformed) + count(*) FILTER (WHERE NOT malformed AND amount IS NULL)
           + count(*) FILTER (WHERE NOT malformed AND (account IS NULL OR subcategory IS NULL
               OR (subcategory = 'card_present' AND (lat IS NULL OR lon IS NULL OR time IS NULL)))) AS n
    FROM card
),
account_rejections AS (
    SELECT (SELECT count(*) FROM tagged_valid WHERE malformed OR strikethrough IS NULL
              OR (strikethrough = false AND (amount IS NULL OR tags IS NULL OR postDate IS NULL)))
         + (SELECT count(*) FROM statement_valid WHERE malformed OR saldoDia IS NULL
              OR (NOT is_label AND (valor IS NULL OR NOT regexp_full_match(amount_text, '{_PLAIN_DECIMAL}')
                                    OR ePositivo IS NULL OR data IS NULL))) AS n
)
SELECT 'card_entry_topic' AS topic, count(*) AS messages FROM card_entries
UNION ALL SELECT 'account_entry_topic', count(*) FROM _merged_rows
UNION ALL SELECT 'fraud_topic', count(*) FROM speeds WHERE speed_kmh > 600
UNION ALL SELECT 'error_topic', (SELECT n FROM card_rejections) + (SELECT n FROM account_rejections)"""

STORED_ROWS_PER_TABLE = f"""WITH card_topic AS ({CARD_ENTRY_TOPIC_DECODED}),
account_topic AS ({ACCOUNT_ENTRY_TOPIC_DECODED}),
fraud AS ({FRAUD_TOPIC_DECODED}),
error AS ({ERROR_TOPIC_DECODED}),
card_text AS (SELECT seq, json_extract_string(try(json(payload)), '$.timestamp') AS ts_text FROM card_entry_topic),
account_text AS (SELECT seq, json_extract_string(try(json(payload)), '$.timestamp') AS ts_text FROM account_entry_topic)
SELECT 'card_entries' AS "table", count(*) AS rows FROM card_topic c JOIN card_text t USING (seq)
WHERE NOT c.malformed AND NOT (t.ts_text IS NOT NULL AND c.timestamp IS NULL)
UNION ALL
SELECT 'account_entries', count(*) FROM account_topic a JOIN account_text t USING (seq)
WHERE NOT a.malformed AND NOT (t.ts_text IS NOT NULL AND a.timestamp IS NULL)
UNION ALL SELECT 'frauds', count(*) FROM fraud WHERE NOT malformed
UNION ALL SELECT 'errors', count(*) FROM error WHERE NOT malformed"""

# Messages as JSON objects without null-valued keys (a merge patch drops them).
_ISO_MS = "strftime({ts}, '%Y-%m-%dT%H:%M:%S.%gZ')"


def _message(*pairs: str) -> str:
    return f"CAST(json_merge_patch('{{}}', json_object({', '.join(pairs)})) AS VARCHAR) AS payload"


CARD_ENTRY_MESSAGES = f"""WITH {CARD_DECODED}
SELECT {_message("'timestamp'", _ISO_MS.format(ts="timestamp"), "'value'", "value", "'label'", "label",
                 "'description'", "description")}
FROM card_entries"""

ACCOUNT_ENTRY_MESSAGES = f"""WITH {_MERGED}
SELECT {_message("'timestamp'", _ISO_MS.format(ts="timestamp"), "'value'", "value", "'way'", "way",
                 "'source'", "source", "'account'", "account", "'description'", "description")}
FROM merged"""

FRAUD_MESSAGES = f"""WITH RECURSIVE {_TRAVEL_WALK}
SELECT {_message("'policy'", "'speed_geolocation'", "'source_events'",
                 "[printf('(%s) %s', coalesce(title, 'null'), coalesce(description, 'null')), "
                 "printf('(%s) %s', coalesce(anchor_title, 'null'), coalesce(anchor_description, 'null'))]")}
FROM speeds WHERE speed_kmh > 600"""

ERROR_MESSAGES = f"""WITH rejected AS (
    SELECT timestamp, step, description, metadata FROM ({CARD_REJECTIONS})
    UNION ALL SELECT timestamp, step, description, metadata FROM ({TAGGED_REJECTIONS})
    UNION ALL SELECT timestamp, step, description, metadata FROM ({STATEMENT_REJECTIONS})
)
SELECT {_message("'timestamp'", _ISO_MS.format(ts="timestamp"), "'step'", "step", "'description'", "description",
                 "'metadata'", "metadata")}
FROM rejected"""
