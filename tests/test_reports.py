import datetime as dt
import math
import unicodedata
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerflow.operators import reports
from ledgerflow.operators.ranking import top_k_per_group
from ledgerflow.plans import feeds, ledgers, travel


def test_salted_top_k_equals_global_ranking(spark):
    # Made-up scores with many ties and one group holding most rows.
    data = [("big" if i % 10 else f"g{i % 7}", i % 13, i) for i in range(2000)]
    df = spark.createDataFrame(data, "grp string, score int, id int")
    got = top_k_per_group(df, ["grp"], [F.col("score").desc(), F.col("id").asc()], 5, salt_cols=["id"], buckets=16)
    expected = []
    for grp in {g for g, _, _ in data}:
        ranked = sorted((r for r in data if r[0] == grp), key=lambda r: (-r[1], r[2]))[:5]
        expected += [(grp, i + 1, r[2]) for i, r in enumerate(ranked)]
    assert sorted((r.grp, r.rank, r.id) for r in got.collect()) == sorted(expected)


def test_top_merchants_by_month_brute_force(spark, sf001):
    entries = feeds.normalize_card_feed(spark, sf001).where("timestamp IS NOT NULL AND description IS NOT NULL")
    totals = defaultdict(int)
    for r in entries.collect():
        merchant = unicodedata.normalize("NFC", r.description).strip()
        totals[(r.timestamp.year, r.timestamp.month, merchant)] += r.value
    by_month = defaultdict(list)
    for (y, m, merchant), total in totals.items():
        by_month[(y, m)].append((merchant, total))
    expected = set()
    for (y, m), items in by_month.items():
        items.sort(key=lambda x: (-x[1], x[0]))
        expected |= {(y, m, i + 1, merchant, total) for i, (merchant, total) in enumerate(items[:10])}
    got = {tuple(r) for r in ledgers.top_merchants_by_month(spark, sf001).collect()}
    assert got == expected


def test_largest_card_purchases_brute_force(spark, sf001):
    card = feeds.card_feed(spark, sf001).where("NOT malformed AND amount IS NOT NULL AND time IS NOT NULL").collect()
    by_month = defaultdict(list)
    for r in card:
        by_month[(r.time.year, r.time.month)].append(r)
    expected = set()
    for (y, m), items in by_month.items():
        items.sort(key=lambda r: (-r.amount, r.seq))
        expected |= {(y, m, i + 1, r.seq) for i, r in enumerate(items[:5])}
    got = {(r.year, r.month, r.rank, r.seq) for r in ledgers.largest_card_purchases(spark, sf001).collect()}
    assert got == expected


def test_late_card_events_brute_force(spark, sf001):
    card = feeds.card_feed(spark, sf001).where("NOT malformed AND account IS NOT NULL AND time IS NOT NULL")
    latest, late = {}, defaultdict(list)
    for r in sorted(card.collect(), key=lambda r: r.seq):
        if r.account in latest and r.time < latest[r.account]:
            late[r.account].append(math.trunc((latest[r.account] - r.time) / dt.timedelta(seconds=1)))
        latest[r.account] = max(latest.get(r.account, r.time), r.time)
    expected = {(a, len(v), max(v)) for a, v in late.items()}
    assert {tuple(r) for r in ledgers.late_card_events(spark, sf001).collect()} == expected


def test_prior_max_chunking_is_exact(spark):
    # Tiny chunks force the carry across many chunks of one key.
    data = [("k", s, (s * 7919) % 101) for s in range(300)] + [("j", s, s % 5) for s in range(0, 300, 3)]
    df = spark.createDataFrame(data, "key string, seq long, v long")
    got = {(r.key, r.seq): r.prior_max for r in reports.prior_max_by_key(df, "key", "seq", "v", chunk=16).collect()}
    best = {}
    for key, seq, v in sorted(data, key=lambda x: x[1]):
        assert got[(key, seq)] == best.get(key)
        best[key] = max(best.get(key, v), v)


def test_running_balance_by_bank(spark, sf001):
    ledger = feeds.merge_account_ledgers(spark, sf001).where("timestamp IS NOT NULL").collect()
    daily = defaultdict(int)
    for r in ledger:
        daily[(r.account, r.timestamp.date())] += r.value if r.way == "IN" else -r.value
    expected, running = set(), defaultdict(int)
    for (account, day) in sorted(daily):
        running[account] += daily[(account, day)]
        expected.add((account, day, daily[(account, day)], running[account]))
    assert {tuple(r) for r in ledgers.running_balance_by_bank(spark, sf001).collect()} == expected


def test_top_income_sources(spark, sf001):
    ledger = feeds.merge_account_ledgers(spark, sf001).where("way = 'IN'").collect()
    totals = defaultdict(lambda: [0, 0])
    for r in ledger:
        totals[(r.account, r.source)][0] += r.value
        totals[(r.account, r.source)][1] += 1
    expected = set()
    for account in {a for a, _ in totals}:
        items = sorted(((s, t) for (a, s), t in totals.items() if a == account),
                       key=lambda x: (-x[1][0], x[0] is None, x[0] or ""))
        expected |= {(account, i + 1, s, t[0], t[1]) for i, (s, t) in enumerate(items[:5])}
    assert {tuple(r) for r in ledgers.top_income_sources(spark, sf001).collect()} == expected


def test_account_flow_by_month(spark, sf001):
    ledger = feeds.merge_account_ledgers(spark, sf001).where("timestamp IS NOT NULL").collect()
    agg = defaultdict(lambda: [0, 0])
    for r in ledger:
        key = (r.account, r.timestamp.year, r.timestamp.month, r.way)
        agg[key][0] += r.value
        agg[key][1] += 1
    expected = {k + tuple(v) for k, v in agg.items()}
    assert {tuple(r) for r in ledgers.account_flow_by_month(spark, sf001).collect()} == expected


def test_approx_card_amount_quantiles_rank_error(spark, sf001):
    values = defaultdict(list)
    for r in feeds.normalize_card_feed(spark, sf001).collect():
        values[r.label].append(r.value)
    for r in ledgers.approx_card_amount_quantiles(spark, sf001).collect():
        vals = sorted(values[r.label])
        n = len(vals)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_approx_travel_speed_quantiles_rank_error(spark, sf001):
    speeds = sorted(r.speed_kmh for r in travel.measure_travel(spark, sf001).collect())
    n = len(speeds)
    for r in travel.approx_travel_speed_quantiles(spark, sf001).collect():
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(speeds) if v == r.speed_kmh]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.001 * n + 1


def test_approx_distinct_merchants_within_five_percent(spark, sf001):
    exact = defaultdict(set)
    for r in feeds.normalize_card_feed(spark, sf001).where("timestamp IS NOT NULL AND description IS NOT NULL").collect():
        exact[(r.timestamp.year, r.timestamp.month)].add(unicodedata.normalize("NFC", r.description).strip())
    for r in ledgers.approx_distinct_merchants_by_month(spark, sf001).collect():
        true = len(exact[(r.year, r.month)])
        assert abs(r.merchants - true) <= 0.05 * true


def test_error_summary(spark, sf001):
    errors = feeds.error_topic(spark, sf001).where("NOT malformed").collect()
    agg = defaultdict(list)
    for r in errors:
        agg[(r.step, r.description)].append(r.timestamp)
    expected = set()
    for key, times in agg.items():
        known = [t for t in times if t is not None]
        expected.add(key + (len(times), len(known), min(known) if known else None, max(known) if known else None))
    assert {tuple(r) for r in ledgers.error_summary(spark, sf001).collect()} == expected


def test_travel_histogram_and_sweep_agree(spark, sf001):
    speeds = [r.speed_kmh for r in travel.measure_travel(spark, sf001).collect()]
    hist = Counter(int(math.floor(s / 100) * 100) for s in speeds)
    assert {(r.bucket_kmh, r.legs) for r in travel.travel_speed_histogram(spark, sf001).collect()} == set(hist.items())
    sweep = {r.max_kmh: r.alerts for r in travel.travel_threshold_sweep(spark, sf001).collect()}
    assert sweep == {limit: sum(s > limit for s in speeds) for limit in (300, 450, 600, 900, 1200)}


def test_read_topic_since(spark, sf001):
    everything = feeds.read_card_feed_since(spark, sf001).collect()
    assert [r.seq for r in everything] == sorted(r.seq for r in everything)
    position = everything[len(everything) // 2].seq
    after = feeds.read_card_feed_since(spark, sf001, position).collect()
    assert [tuple(r) for r in after] == [tuple(r) for r in everything if r.seq > position]


def test_statement_balance_check_brute_force(spark, sf001):
    from ledgerflow.operators.normalize import statement_amount_text

    statement = feeds.statement_feed(spark, sf001)
    lines = statement.where("NOT malformed AND saldoDia").select(
        "seq", "dataLancamento", statement_amount_text().alias("amount")).collect()
    reported = {}
    for r in sorted(lines, key=lambda r: r.seq):
        try:
            day = dt.datetime.strptime(r.dataLancamento, "%d/%m/%Y").date()
        except (TypeError, ValueError):
            continue
        reported[day] = math.floor(float(r.amount) * 100 + 0.5)
    net = defaultdict(int)
    for r in feeds.merge_account_ledgers(spark, sf001).where("account = 'itau' AND timestamp IS NOT NULL").collect():
        net[r.timestamp.date()] += r.value if r.way == "IN" else -r.value
    expected, previous = [], None
    for day in sorted(reported):
        ledger = sum(v for d, v in net.items() if d <= day)
        difference = reported[day] - ledger
        expected.append((day, reported[day], ledger, difference, None if previous is None else difference - previous))
        previous = difference
    got = [tuple(r) for r in ledgers.statement_balance_check(spark, sf001).orderBy("balance_date").collect()]
    assert got == expected


def test_travel_alerts_by_month(spark, sf001):
    rows = travel.impossible_travel_details(spark, sf001).collect()
    agg = defaultdict(list)
    for r in rows:
        agg[(r.time.year, r.time.month)].append(r)
    expected = {(y, m, len(v), len({r.account for r in v}), round(max(r.speed_kmh for r in v), 6))
                for (y, m), v in agg.items()}
    got = {(r.year, r.month, r.alerts, r.accounts, round(r.max_speed_kmh, 6))
           for r in travel.travel_alerts_by_month(spark, sf001).collect()}
    assert got == expected


def test_repeated_card_messages(spark, sf001):
    card = feeds.card_feed(spark, sf001).where("NOT malformed AND account IS NOT NULL").collect()
    groups = defaultdict(list)
    for r in card:
        groups[(r.account, r.payload)].append(r.published_at)
    per_account = defaultdict(lambda: [0, 0])
    for (account, _), times in groups.items():
        if len(times) > 1:
            per_account[account][0] += len(times) - 1
            spread = (max(times) - min(times)) / dt.timedelta(seconds=1)
            per_account[account][1] = max(per_account[account][1], math.floor(spread))
    expected = {(a, v[0], v[1]) for a, v in per_account.items()}
    assert {tuple(r) for r in ledgers.repeated_card_messages(spark, sf001).collect()} == expected


def test_card_refunds_by_merchant(spark, sf001):
    card = feeds.card_feed(spark, sf001).where(
        "NOT malformed AND amount IS NOT NULL AND time IS NOT NULL AND description IS NOT NULL").collect()
    name = {r.seq: unicodedata.normalize("NFC", r.description).strip() for r in card}
    first = {}
    for r in card:
        if r.amount > 0 and r.account is not None:
            key = (r.account, name[r.seq])
            first[key] = min(first.get(key, r.seq), r.seq)
    refunds, spend = defaultdict(lambda: [0, 0, 0]), defaultdict(lambda: [0, 0])
    for r in card:
        key = (r.time.year, r.time.month, name[r.seq])
        if r.amount < 0:
            refunds[key][0] += 1
            refunds[key][1] += -r.amount
            refunds[key][2] += int(first.get((r.account, name[r.seq]), r.seq) < r.seq)
        elif r.amount > 0:
            spend[key][0] += 1
            spend[key][1] += r.amount
    expected = {k + tuple(v) + tuple(spend.get(k, [0, 0])) for k, v in refunds.items()}
    assert {tuple(r) for r in ledgers.card_refunds_by_merchant(spark, sf001).collect()} == expected


def test_card_ledger_delivery_audit(spark, sf001):
    expected = Counter(tuple(r) for r in feeds.normalize_card_feed(spark, sf001).collect())
    topic = feeds.card_entry_topic(spark, sf001).where("NOT malformed")
    published = Counter(tuple(r) for r in topic.select("timestamp", "value", "label", "description").collect())
    months = defaultdict(lambda: [0, 0, 0, 0])
    for entry in set(expected) | set(published):
        e, p = expected.get(entry, 0), published.get(entry, 0)
        ts = entry[0]
        key = (ts.year, ts.month) if ts is not None else (None, None)
        m = months[key]
        m[0] += e
        m[1] += p
        m[2] += max(e - p, 0)
        m[3] += max(p - e, 0)
    want = {k + tuple(v) for k, v in months.items()}
    assert {tuple(r) for r in ledgers.card_ledger_delivery_audit(spark, sf001).collect()} == want


def test_card_ledger_delivery_audit_matches_own_output(spark, sf001):
    from ledgerflow.operators.reports import card_ledger_delivery_audit

    entries = feeds.normalize_card_feed(spark, sf001)
    audit = card_ledger_delivery_audit(entries, entries.unionByName(entries.limit(3))).collect()
    assert sum(r.missing for r in audit) == 0 and sum(r.extra for r in audit) == 3
