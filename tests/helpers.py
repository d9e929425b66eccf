"""Builders for small topic tables used by the tests; all messages are made up."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from ledgerflow.schemas import TOPIC

EPOCH = datetime(2024, 1, 5, 9, 0, 0, tzinfo=timezone.utc)

# City centres used by the travel cases (degrees, rounded).
PLACES = {
    "OSLO": (59.913, 10.752),
    "GOTHENBURG": (57.709, 11.975),
    "BERLIN": (52.52, 13.405),
    "LISBON": (38.722, -9.139),
}


def topic(spark, payloads):
    """A topic table whose seq is the position in ``payloads``."""
    rows = [(i, EPOCH.replace(tzinfo=None), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TOPIC)


def iso(seconds: float) -> str:
    t = EPOCH + timedelta(seconds=seconds)
    return t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}Z"


def purchase(place: str, seconds: float, account: str = "acct-1", subcategory: str = "card_present",
             title: str = "food", description: str | None = None) -> str:
    lat, lon = PLACES[place]
    return json.dumps({
        "account": account, "time": iso(seconds), "title": title, "amount": 1250,
        "description": description or f"{place}@{seconds}",
        "details": {"status": "settled", "lat": lat, "lon": lon, "subcategory": subcategory},
    })
