"""The travel check on a stream: one anchor per account, kept between micro-batches.

Each account's anchor is put before its new purchases, and the batch scan pairs them as
it would a whole feed, so a busy account spreads over many tasks. Only the anchors of the
batch's own accounts are read and written. Rows must reach the stream in seq order across
batches (files written in seq order; with a message broker, a topic keyed by account).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.travel import pair_candidates, travel_candidates
from ledgerflow.streaming.account_state import AccountState

PURCHASE = ["seq", "t_us", "lat", "lon", "title", "description"]
ANCHOR_SCHEMA = "account string, seq long, t_us long, lat double, lon double, title string, description string"


def legs_of_batch(card: DataFrame, anchors: str, batch_id: int) -> DataFrame:
    """Anchor legs of one decoded micro-batch, after saving the anchors that the next one starts from.

    The legs are persisted; the caller frees them.
    """
    state = AccountState(anchors, ANCHOR_SCHEMA)
    arrived = travel_candidates(card)
    purchases = state.before(arrived, batch_id).unionByName(arrived)
    legs = pair_candidates(purchases).persist(StorageLevel.MEMORY_AND_DISK)
    # The purchase of an account's last leg is its anchor; without a leg, its first purchase still is.
    first = purchases.groupBy("account").agg(F.min_by(F.struct(*PURCHASE), "seq").alias("anchor"))
    moved = legs.withColumn("t_us", F.unix_micros("time")).select("account", F.struct(*PURCHASE).alias("anchor"))
    last = first.unionByName(moved).groupBy("account").agg(F.max_by("anchor", "anchor.seq").alias("anchor"))
    # Saving reads the anchors several times, so they are worked out once before.
    state.save(last.select("account", "anchor.*").checkpoint(), batch_id)
    return legs
