"""Reports over the ledgers and topics: spend, flows, balances, rankings, feed quality.

All of them are grouped aggregations with map-side partial aggregation; rankings
use the salted top-k of :mod:`ledgerflow.operators.ranking`, and per-account
sequences use the chunked prefix scan below, so no group is ever sorted whole in
one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import total_cents
from ledgerflow.functions.text import nfc_trim
from ledgerflow.session import checkpoint_root
from ledgerflow.operators.ranking import top_k_per_group

# Width of a seq chunk for per-account prefix scans: a window never holds more rows.
SEQ_CHUNK = 1 << 20


def _month_cols(ts: str = "timestamp") -> list:
    return [F.year(ts).alias("year"), F.month(ts).alias("month")]


def card_spend_by_category_month(card_entries: DataFrame) -> DataFrame:
    """Total and count of card entries per UTC year, month and label (label as given)."""
    return (card_entries.where(F.col("timestamp").isNotNull())
            .groupBy(*_month_cols(), F.col("label"))
            .agg(total_cents(F.col("value")).alias("total"), F.count(F.lit(1)).alias("purchases")))


def account_flow_by_month(account_entries: DataFrame) -> DataFrame:
    """Total and count of account entries per bank, UTC year, month and way."""
    return (account_entries.where(F.col("timestamp").isNotNull())
            .groupBy(F.col("account"), *_month_cols(), F.col("way"))
            .agg(total_cents(F.col("value")).alias("total"), F.count(F.lit(1)).alias("entries")))


def running_balance_by_bank(account_entries: DataFrame) -> DataFrame:
    """Daily net flow (IN adds, OUT subtracts) and running balance per bank.

    Entries are first reduced to one row per bank and day, so the running sum
    works on a table bounded by the calendar, not by the number of entries.
    """
    signed = F.when(F.col("way") == F.lit("IN"), F.col("value")).when(F.col("way") == F.lit("OUT"), -F.col("value"))
    daily = (account_entries.where(F.col("timestamp").isNotNull())
             .groupBy("account", F.to_date("timestamp").alias("post_date"))
             .agg(F.coalesce(F.sum(signed.cast("decimal(38,0)")), F.lit(0)).alias("net")))
    running = Window.partitionBy("account").orderBy("post_date").rowsBetween(Window.unboundedPreceding, 0)
    balance = F.sum("net").over(running)
    return daily.select("account", "post_date", F.col("net").try_cast("long").alias("net"),
                        balance.try_cast("long").alias("balance"))


def merchant_spend(card_entries: DataFrame) -> DataFrame:
    """Card spend per month and merchant: description in NFC without outer white space.

    Spend is first summed per raw description inside the JVM (with map-side
    partial aggregation), so the Python normalization only sees each distinct
    description once per month, not every purchase.
    """
    by_text = (card_entries.where(F.col("timestamp").isNotNull() & F.col("description").isNotNull())
               .groupBy(*_month_cols(), F.col("description"))
               .agg(total_cents(F.col("value")).alias("value")))
    return by_text.select("year", "month", nfc_trim(F.col("description")).alias("merchant"), "value")


def top_merchants_by_month(card_entries: DataFrame, k: int = 10) -> DataFrame:
    """The k merchants with the highest spend per month; ties by merchant in code-point order."""
    totals = (merchant_spend(card_entries).groupBy("year", "month", "merchant")
              .agg(total_cents(F.col("value")).alias("total")))
    ranked = top_k_per_group(totals, ["year", "month"], [F.col("total").desc(), F.col("merchant").asc()], k,
                             salt_cols=["merchant"])
    return ranked.select("year", "month", "rank", "merchant", "total")


def largest_card_purchases(card: DataFrame, k: int = 5) -> DataFrame:
    """The k largest purchases of each month by amount, ties by seq; repeats are separate purchases."""
    rows = (card.where(~F.col("malformed") & F.col("amount").isNotNull() & F.col("time").isNotNull())
            .select(*_month_cols("time"), "seq", "account", F.col("amount").alias("value"),
                    F.col("title").alias("label"), "description"))
    ranked = top_k_per_group(rows, ["year", "month"], [F.col("value").desc(), F.col("seq").asc()], k,
                             salt_cols=["seq"])
    return ranked.select("year", "month", "rank", "seq", "account", "value", "label", "description")


def top_income_sources(account_entries: DataFrame, k: int = 5) -> DataFrame:
    """Per bank, the k sources with the most incoming money; ties by source, null last."""
    totals = (account_entries.where(F.col("way") == F.lit("IN"))
              .groupBy("account", "source")
              .agg(total_cents(F.col("value")).alias("total"), F.count(F.lit(1)).alias("entries")))
    ranked = top_k_per_group(totals, ["account"], [F.col("total").desc(), F.col("source").asc_nulls_last()], k,
                             salt_cols=["source"])
    return ranked.select("account", "rank", "source", "total", "entries")


def repeated_message_audit(topics: dict[str, DataFrame]) -> DataFrame:
    """Per topic: messages, distinct non-null payloads, and rows repeating an earlier payload.

    Copies are grouped by a 32-byte SHA-256 digest of the payload bytes rather than
    by the text itself, so the shuffle carries a fixed-size key per message; the
    map-side combine folds even a very frequent payload before the shuffle.
    """
    digest = F.when(F.col("payload").isNotNull(), F.unhex(F.sha2(F.col("payload"), 256)))
    tagged = [df.select(F.lit(name).alias("topic"), digest.alias("digest")) for name, df in topics.items()]
    per_payload = (reduce(DataFrame.unionByName, tagged).groupBy("topic", "digest")
                   .agg(F.count(F.lit(1)).alias("copies")))
    return per_payload.groupBy("topic").agg(
        F.sum("copies").cast("long").alias("messages"),
        F.count("digest").alias("distinct_payloads"),
        (F.coalesce(F.sum(F.when(F.col("digest").isNotNull(), F.col("copies"))), F.lit(0))
         - F.count("digest")).cast("long").alias("repeats"),
    )


def approx_card_amount_quantiles(card_entries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate p50, p90, p99 of card values per label (rank error <= n / accuracy)."""
    return (card_entries.groupBy("label")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("p"))
            .select("label", "n", F.col("p")[0].cast("long").alias("p50"), F.col("p")[1].cast("long").alias("p90"),
                    F.col("p")[2].cast("long").alias("p99")))


def approx_distinct_merchants_by_month(card_entries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct merchants per month (1% relative standard deviation)."""
    return (merchant_spend(card_entries).groupBy("year", "month")
            .agg(F.approx_count_distinct("merchant", rsd).cast("long").alias("merchants")))


def arrival_lag_by_day(card: DataFrame) -> DataFrame:
    """Per UTC publish date: messages, those over an hour late, the largest lag, negative lags."""
    lag_us = F.unix_micros("published_at") - F.unix_micros("time")
    lag_s = F.when(lag_us >= 0, F.floor(lag_us / 1_000_000)).otherwise(-F.floor(-lag_us / 1_000_000)).cast("long")
    rows = (card.where(~F.col("malformed") & F.col("time").isNotNull())
            .select(F.to_date("published_at").alias("publish_date"), lag_s.alias("lag_s")))
    return rows.groupBy("publish_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("lag_s") > 3600, True)).alias("late_1h"),
        F.max("lag_s").alias("max_lag_s"),
        F.count(F.when(F.col("lag_s") < 0, True)).alias("negative_lag"),
    )


def prior_max_by_key(df: DataFrame, key: str, order: str, value: str, chunk: int = SEQ_CHUNK) -> DataFrame:
    """Adds ``prior_max``: the largest ``value`` among earlier rows (by ``order``) of the same key.

    A chunked prefix scan: rows are cut into chunks of ``chunk`` consecutive
    ``order`` values and partitioned by ``(key, chunk)``, so no window holds more
    than ``chunk`` rows however many rows one key has. One window pass gives each
    row the maximum of the earlier rows in its chunk and its chunk's maximum; the
    pass is checkpointed (a narrow table), so the input is read and decoded once
    although two branches use it. The chunk maxima (one row per key and chunk)
    are scanned per key and joined back.
    """
    checkpoint_root(df.sparkSession)
    chunked = df.withColumn("_chunk", F.floor(F.col(order) / chunk))
    in_chunk = Window.partitionBy(key, "_chunk")
    scanned = chunked.withColumns({
        "_within": F.max(value).over(in_chunk.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)),
        "_chunk_max": F.max(value).over(in_chunk),
    }).checkpoint(eager=True)
    chunk_max = scanned.groupBy(key, "_chunk").agg(F.max("_chunk_max").alias("_chunk_max"))
    earlier_chunks = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunk_max.select(key, "_chunk", F.max("_chunk_max").over(earlier_chunks).alias("_carry"))
    return (scanned.join(carried, [key, "_chunk"], "left")
            .withColumn("prior_max", F.greatest("_carry", "_within"))
            .drop("_chunk", "_carry", "_within", "_chunk_max"))


def late_card_events(card: DataFrame) -> DataFrame:
    """Accounts whose messages arrive out of time order: count and largest lateness in seconds."""
    rows = (card.where(~F.col("malformed") & F.col("account").isNotNull() & F.col("time").isNotNull())
            .select("account", "seq", F.unix_micros("time").alias("t_us")))
    scanned = prior_max_by_key(rows, "account", "seq", "t_us")
    late = scanned.where(F.col("t_us") < F.col("prior_max"))
    return late.groupBy("account").agg(
        F.count(F.lit(1)).alias("late_messages"),
        F.max(F.floor((F.col("prior_max") - F.col("t_us")) / 1_000_000)).cast("long").alias("max_lateness_s"),
    )


def error_summary(errors: DataFrame) -> DataFrame:
    """Stored rejected records per step and reason: count, with a time, first and last time."""
    return errors.groupBy("step", "description").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("timestamp").alias("with_time"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def statement_balance_check(statement: DataFrame, account_entries: DataFrame, bank: str = "itau") -> DataFrame:
    """The second bank's reported daily balances against its ledger's running balance.

    Balance lines (``saldoDia``) report the account balance of a day. The ledger
    knows flows, not the opening balance, so each report gives
    ``difference = reported - ledger balance as of that day``; between two reports
    the difference should not move, and ``drift`` (its change since the previous
    report) shows entries missing from or added to the ledger in between.
    Repeated reports of one day keep the latest by seq. Both sides are reduced
    to one row per day before they meet, so the work after the scans is bounded
    by the calendar.
    """
    from ledgerflow.functions.columns import brazilian_amount_text, cents_exact, date_day_month_year

    reported = (statement.where(~F.col("malformed") & (F.col("saldoDia") == F.lit(True)))
                .select(F.to_date(date_day_month_year(F.col("dataLancamento"))).alias("day"), "seq",
                        cents_exact(brazilian_amount_text(F.col("valorLancamento")).try_cast("decimal(38,18)"))
                        .alias("reported_balance"))
                .where(F.col("day").isNotNull() & F.col("reported_balance").isNotNull())
                .groupBy("day").agg(F.max_by("reported_balance", "seq").alias("reported_balance")))
    daily = (running_balance_by_bank(account_entries.where(F.col("account") == F.lit(bank)))
             .select(F.col("post_date").alias("day"), F.col("balance").alias("ledger_day_balance")))
    days = reported.join(daily, "day", "full_outer")
    as_of = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    filled = days.withColumn("ledger_balance",
                             F.coalesce(F.last("ledger_day_balance", ignorenulls=True).over(as_of), F.lit(0)))
    checks = (filled.where(F.col("reported_balance").isNotNull())
              .select(F.col("day").alias("balance_date"), "reported_balance", F.col("ledger_balance").cast("long"),
                      (F.col("reported_balance") - F.col("ledger_balance")).cast("long").alias("difference")))
    previous = Window.orderBy("balance_date")
    return checks.withColumn("drift", (F.col("difference") - F.lag("difference").over(previous)).cast("long"))


def repeated_card_messages(card: DataFrame) -> DataFrame:
    """Per account: card messages delivered more than once and the longest delay between copies.

    Copies are grouped by a SHA-256 digest of the payload bytes (map-side
    combined, so a very frequent payload folds before the shuffle). A group with
    n copies counts n - 1 repeats; its delay is the time from the first to the
    last publication. Malformed messages and messages without an account are not
    attributed to an account and are left out.
    """
    digest = F.unhex(F.sha2(F.col("payload"), 256))
    copies = (card.where(~F.col("malformed") & F.col("account").isNotNull())
              .groupBy(F.col("account"), digest.alias("digest"))
              .agg(F.count(F.lit(1)).alias("copies"),
                   (F.unix_micros(F.max("published_at")) - F.unix_micros(F.min("published_at"))).alias("spread_us"))
              .where(F.col("copies") > 1))
    return copies.groupBy("account").agg(
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeats"),
        F.max(F.floor(F.col("spread_us") / 1_000_000)).cast("long").alias("max_delay_s"),
    )


def card_refunds_by_merchant(card: DataFrame) -> DataFrame:
    """Refunds per month and merchant, and how many follow an earlier purchase there by the same account.

    Input: decoded card purchases that are not malformed and have an amount, a
    time and a description; the merchant is the description in NFC without outer
    white space. A refund is a negative amount. One row per UTC month and
    merchant with at least one refund: ``refunds`` and ``refunded`` (cents,
    positive), ``matched_refunds`` (refunds whose account bought at that merchant
    earlier in seq order), and the month's ``purchases`` and ``spend`` there.

    Purchases are reduced in the JVM to one row per month and description, and
    to the first purchase per account and description, before the Python
    normalization; refunds are few and normalized directly.
    """
    checkpoint_root(card.sparkSession)
    # The feed is decoded once for refunds, first purchases and spend.
    rows = (card.where(~F.col("malformed") & (F.col("amount") != 0) & F.col("time").isNotNull() & F.col("description").isNotNull())
            .select("seq", "account", "time", "description", "amount").checkpoint())
    purchases = rows.where(F.col("amount") > 0)
    refunds = (rows.where(F.col("amount") < 0)
               .select(*_month_cols("time"), "account", "seq", nfc_trim(F.col("description")).alias("merchant"),
                       (-F.col("amount").cast("decimal(20,0)")).alias("refunded")))
    first_purchase = (purchases.where(F.col("account").isNotNull())
                      .groupBy("account", "description").agg(F.min("seq").alias("first_seq"))
                      .select("account", nfc_trim(F.col("description")).alias("merchant"), "first_seq")
                      .groupBy("account", "merchant").agg(F.min("first_seq").alias("first_seq")))
    matched = (refunds.join(first_purchase, ["account", "merchant"], "left")
               .withColumn("matched", F.col("first_seq") < F.col("seq")))
    refund_stats = matched.groupBy("year", "month", "merchant").agg(
        F.count(F.lit(1)).alias("refunds"),
        total_cents(F.col("refunded")).alias("refunded"),
        F.count(F.when(F.col("matched"), True)).alias("matched_refunds"),
    )
    spend = (purchases.groupBy(*_month_cols("time"), F.col("description"))
             .agg(F.count(F.lit(1)).alias("purchases"), total_cents(F.col("amount")).alias("spend"))
             .select("year", "month", nfc_trim(F.col("description")).alias("merchant"), "purchases", "spend")
             .groupBy("year", "month", "merchant")
             .agg(F.sum("purchases").cast("long").alias("purchases"), total_cents(F.col("spend")).alias("spend")))
    return (refund_stats.join(spend, ["year", "month", "merchant"], "left")
            .select("year", "month", "merchant", "refunds", "refunded", "matched_refunds",
                    F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
                    F.coalesce("spend", F.lit(0)).cast("long").alias("spend")))


def card_ledger_delivery_audit(expected: DataFrame, published: DataFrame) -> DataFrame:
    """Per UTC month: card ledger entries the feed implies against those on the card ledger topic.

    ``expected`` and ``published`` are card entries (timestamp, value, label,
    description). Entries are matched as multisets: an entry expected e times and
    published p times counts max(e - p, 0) as missing and max(p - e, 0) as extra
    (a repeated delivery shows as extra). Entries without a timestamp fall in a
    null month. Both sides are counted per entry before they meet, so a repeated
    entry folds before the shuffle.
    """
    key = ["timestamp", "value", "label", "description"]
    e = (expected.groupBy(*key).agg(F.count(F.lit(1)).alias("e"))
         .select(*[F.col(k).alias(f"e_{k}") for k in key], "e"))
    p = (published.groupBy(*key).agg(F.count(F.lit(1)).alias("p"))
         .select(*[F.col(k).alias(f"p_{k}") for k in key], "p"))
    cond = [F.col(f"e_{k}").eqNullSafe(F.col(f"p_{k}")) for k in key]
    joined = e.join(p, cond, "full_outer").select(
        F.coalesce("e_timestamp", "p_timestamp").alias("timestamp"),
        F.coalesce("e", F.lit(0)).alias("e"), F.coalesce("p", F.lit(0)).alias("p"))
    return joined.groupBy(*_month_cols()).agg(
        F.sum("e").cast("long").alias("expected"),
        F.sum("p").cast("long").alias("published"),
        F.sum(F.greatest(F.col("e") - F.col("p"), F.lit(0))).cast("long").alias("missing"),
        F.sum(F.greatest(F.col("p") - F.col("e"), F.lit(0))).cast("long").alias("extra"),
    )


def alert_delivery_audit(implied: DataFrame, delivered: DataFrame) -> DataFrame:
    """Alerts that were not delivered as often as the feed implies them, with how many were lost or extra.

    Both inputs have ``policy, source_events``. Alerts are the same if both are equal in exact text
    and order; nulls are equal. Each side is counted before the shuffle.
    """
    one, none = F.lit(1), F.lit(0)
    both = (implied.select("policy", "source_events", one.alias("i"), none.alias("d"))
            .unionByName(delivered.select("policy", "source_events", none.alias("i"), one.alias("d"))))
    counts = both.groupBy("policy", "source_events").agg(F.sum("i").alias("implied"), F.sum("d").alias("delivered")).where("implied <> delivered")
    difference = F.col("implied") - F.col("delivered")
    return counts.withColumns({"lost": F.greatest(difference, F.lit(0)), "extra": F.greatest(-difference, F.lit(0))})


def household_cash_flow(account_entries: DataFrame) -> DataFrame:
    """Monthly income, spending and net over all banks, without money moved between the household's own accounts.

    An internal transfer pairs an outgoing entry of one bank with an incoming one of another, of
    the same day and value (above 0), with as many pairs as possible. Pairs are never built: of
    a day and value with ``o`` outgoing and ``i`` incoming entries, ``b`` of them at the bank that has most,
    exactly ``min(o, i, o + i - b)`` can be paired.
    """
    is_in, is_out = F.col("way") == "IN", F.col("way") == "OUT"
    by_bank = (account_entries.where(F.col("timestamp").isNotNull())
               .groupBy(F.to_date("timestamp").alias("day"), "value", "account")
               .agg(F.count(F.when(is_in, True)).alias("n_in"), F.count(F.when(is_out, True)).alias("n_out")))
    by_value = by_bank.groupBy("day", "value").agg(F.sum("n_in").alias("n_in"), F.sum("n_out").alias("n_out"), F.max(F.col("n_in") + F.col("n_out")).alias("most"))
    pairs = F.when(F.col("value") > 0, F.least("n_in", "n_out", F.col("n_in") + F.col("n_out") - F.col("most"))).otherwise(0)
    total = lambda count: F.coalesce(F.sum(F.col("value").cast("decimal(19,0)") * F.col(count).cast("decimal(18,0)")), F.lit(0)).cast("decimal(38,0)")
    months = (by_value.withColumn("pairs", pairs).groupBy(*_month_cols("day"))
              .agg(total("n_in").alias("came"), total("n_out").alias("went"), F.sum("pairs").alias("transfers"), total("pairs").alias("transferred")))
    exact = lambda column: column.cast("decimal(38,0)")
    return months.select("year", "month", exact(F.col("came") - F.col("transferred")).alias("income"), exact(F.col("went") - F.col("transferred")).alias("spending"),
                         exact(F.col("came") - F.col("went")).alias("net"), "transfers", "transferred")


def stored_by_month(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and total value of stored tables by UTC month; rows without a time fall in a null month."""
    parts = [rows.select(F.lit(name).alias("table_name"), *(_month_cols() if "timestamp" in rows.columns else (F.lit(None).cast("int").alias(c) for c in ("year", "month"))),
                         (F.col("value") if "value" in rows.columns else F.lit(None)).cast("decimal(28,0)").alias("value")) for name, rows in tables.items()]
    return (reduce(DataFrame.unionByName, parts).groupBy("table_name", "year", "month")
            .agg(F.count(F.lit(1)).alias("stored"), F.sum("value").cast("decimal(38,0)").alias("total")))
