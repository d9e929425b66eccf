"""The anchor rule of the travel check, as a step function and a partitioned scan.

Each account has an anchor: its last accepted in-person purchase. In seq order a
purchase is skipped when it is at the anchor's exact coordinates or less than one
whole second from the anchor's time (either way); otherwise it forms a leg with
the anchor and becomes the new anchor. The first purchase of an account only
becomes the anchor. Whether a purchase is skipped depends on earlier skips, so a
plain ``lag()`` over the previous row gives wrong legs.

Scaling. A window partitioned by account would put a busy account (one account
may hold a third of all purchases) into a single task. Instead the candidates are
range-partitioned and sorted by ``(account, seq)``, which splits a busy account by
seq across many partitions. The scan then runs in two passes over those
partitions:

1. Each partition reports a small summary of how its rows transform an incoming
   anchor: for a partition that holds only one account, the shortest prefix of
   rows ("head") at which some row must be accepted whatever the incoming anchor
   is, and for each head row the anchor the partition ends with when the true run
   enters there. In practice the head has one to three rows.
2. The summaries (a few rows per partition) are chained in partition order to give
   every partition its exact incoming anchor; each partition then runs the step
   function from that anchor and emits its legs.

Both passes read one checkpointed copy of the sorted candidates, so their
partitions are identical and survive the loss of an executor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd

ONE_SECOND_US = 1_000_000

# Fields of a candidate row, in this order, as used by the scan.
ROW_FIELDS = ["account", "seq", "t_us", "lat", "lon", "title", "description"]
ANCHOR_FIELDS = ["seq", "t_us", "lat", "lon", "title", "description"]

SUMMARY_SCHEMA = (
    "pid int, kind string, idx int, first_account string, last_account string, "
    "seq long, t_us long, lat double, lon double, title string, description string, "
    "exit_seq long, exit_t_us long, exit_lat double, exit_lon double, exit_title string, exit_description string"
)

LEG_SCHEMA = (
    "account string, seq long, t_us long, lat double, lon double, title string, description string, "
    "anchor_seq long, anchor_t_us long, anchor_lat double, anchor_lon double, anchor_title string, "
    "anchor_description string"
)


def skips(anchor: tuple, row: tuple) -> bool:
    """True when ``row`` is skipped against ``anchor`` (rows as ANCHOR_FIELDS tuples)."""
    return (row[2] == anchor[2] and row[3] == anchor[3]) or abs(row[1] - anchor[1]) < ONE_SECOND_US


def step(anchor: tuple | None, row: tuple) -> tuple[tuple | None, tuple]:
    """One purchase against the anchor: returns (leg or None, new anchor)."""
    if anchor is None:
        return None, row
    if skips(anchor, row):
        return None, anchor
    return (row, anchor), row


def run(rows: Iterable[tuple], anchor: tuple | None = None) -> tuple[list[tuple], tuple | None]:
    """Apply the rule to one account's rows in seq order; returns (legs, final anchor)."""
    legs = []
    for row in rows:
        leg, anchor = step(anchor, row)
        if leg is not None:
            legs.append(leg)
    return legs, anchor


def _rows(pdf: pd.DataFrame) -> Iterator[tuple[str, tuple]]:
    """(account, ANCHOR_FIELDS tuple) for each row of one Arrow batch, in order."""
    return zip(pdf["account"].tolist(), zip(pdf["seq"].tolist(), pdf["t_us"].tolist(), pdf["lat"].tolist(),
                                            pdf["lon"].tolist(), pdf["title"].tolist(), pdf["description"].tolist()))


class HeadTracker:
    """How a partition's first account transforms an incoming anchor, in one pass.

    The head keeps the rows that some incoming anchor could accept first. An
    anchor at place v skips a row at v, and a row elsewhere under one second from
    its time; it has surely accepted a stored row once the stored rows at other
    places span two seconds or more. Anchors for which that has not happened yet
    are "open": at a seen place v, or at any unseen place while all stored rows
    span under two seconds. A new row is stored only if an open anchor at
    another place exists, since an anchor at the row's own place skips it; so a
    partition that stays at one place keeps a short head.

    For each stored row h a run is kept as if the true scan accepted h first.
    Runs are bucketed by the place of their anchor: a row at that place skips
    the whole bucket at once, and runs that accept the same row merge into one.
    A run whose anchor becomes the speculative run's anchor is synchronized:
    from there on it ends where the speculative run ends. Work is linear in the
    rows; memory is the head plus the open runs.
    """

    LIMIT = 2 * ONE_SECOND_US - 1

    def __init__(self) -> None:
        self.rows: list[tuple] = []
        self.spans: dict[tuple, list[int]] = {}
        self.open_places: set[tuple] = set()
        self.unseen_open = True
        self.pending: dict[tuple, dict[int, list]] = {}
        self.synced: list[int] = []

    def _refresh_open(self) -> None:
        los = sorted(v[0] for v in self.spans.values())
        his = sorted((v[1] for v in self.spans.values()), reverse=True)
        self.unseen_open = his[0] - los[0] < self.LIMIT
        self.open_places = set()
        for place, (lo, hi) in self.spans.items():
            if len(self.spans) == 1:
                self.open_places.add(place)
                continue
            other_lo = los[1] if lo == los[0] else los[0]
            other_hi = his[1] if hi == his[0] else his[0]
            if other_hi - other_lo < self.LIMIT:
                self.open_places.add(place)

    def _needed(self, place: tuple) -> bool:
        return self.unseen_open or any(p != place for p in self.open_places)

    def _add_run(self, row: tuple, heads: list[int]) -> None:
        bucket = self.pending.setdefault((row[2], row[3]), {})
        if row[0] in bucket:
            bucket[row[0]][1].extend(heads)
        else:
            bucket[row[0]] = [row, list(heads)]

    def advance(self, row: tuple, spec_anchor: tuple) -> None:
        """Feed the next row; ``spec_anchor`` is the speculative run's anchor after it."""
        place = (row[2], row[3])
        accepted: list[int] = []
        for other in [p for p in self.pending if p != place]:
            bucket = self.pending[other]
            for anchor_seq in list(bucket):
                anchor, heads = bucket[anchor_seq]
                if abs(row[1] - anchor[1]) >= ONE_SECOND_US:
                    accepted.extend(heads)
                    del bucket[anchor_seq]
            if not bucket:
                del self.pending[other]
        if accepted:
            self._add_run(row, accepted)
        if self._needed(place):
            self.rows.append(row)
            lo_hi = self.spans.get(place)
            self.spans[place] = [row[1], row[1]] if lo_hi is None else [min(lo_hi[0], row[1]), max(lo_hi[1], row[1])]
            self._add_run(row, [len(self.rows) - 1])
            self._refresh_open()
        spec_bucket = self.pending.get((spec_anchor[2], spec_anchor[3]))
        if spec_bucket and spec_anchor[0] in spec_bucket:
            self.synced.extend(spec_bucket.pop(spec_anchor[0])[1])

    def heads(self, spec_exit: tuple) -> list[tuple[int, tuple, tuple]]:
        """(index, head row, final anchor when the true scan accepts that row first)."""
        exits = {h: spec_exit for h in self.synced}
        for bucket in self.pending.values():
            for anchor, heads in bucket.values():
                exits.update({h: anchor for h in heads})
        return [(h, self.rows[h], exits[h]) for h in range(len(self.rows))]


_PANDAS_TYPES = {"long": "Int64", "int": "Int32", "double": "float64", "string": "object", "boolean": "boolean"}


def frame(records: list, schema: str) -> pd.DataFrame:
    """A pandas frame with the column types of a Spark DDL schema string (nullable integers)."""
    fields = [f.split() for f in schema.split(", ")]
    pdf = pd.DataFrame.from_records(records, columns=[name for name, _ in fields])
    return pdf.astype({name: _PANDAS_TYPES[kind] for name, kind in fields})


def _anchor_dict(prefix: str, anchor: tuple) -> dict:
    return {prefix + name: value for name, value in zip(ANCHOR_FIELDS, anchor)}


def _anchor_tuple(record: dict, prefix: str) -> tuple:
    return tuple(record[prefix + name] for name in ANCHOR_FIELDS)


def summarize_partition(batches: Iterator[pd.DataFrame], pid: int) -> Iterator[pd.DataFrame]:
    """Pass 1: the boundary summary of one sorted partition, streamed batch by batch."""
    first_account = account = anchor = None
    segments = 0
    head: HeadTracker | None = HeadTracker()
    for pdf in batches:
        for row_account, row in _rows(pdf):
            if row_account != account:
                segments += 1
                account, anchor = row_account, None
                if segments == 1:
                    first_account = row_account
                else:
                    head = None
            if anchor is None or not skips(anchor, row):
                anchor = row
            if head is not None:
                head.advance(row, anchor)
    if not segments:
        return
    out = [dict(pid=pid, kind="meta", idx=segments, first_account=first_account, last_account=account)]
    if head is None:
        out.append(dict(pid=pid, kind="exit", idx=0, **_anchor_dict("exit_", anchor)))
    else:
        for h, row, exit_anchor in head.heads(anchor):
            out.append(dict(pid=pid, kind="head", idx=h, **_anchor_dict("", row), **_anchor_dict("exit_", exit_anchor)))
    yield frame(out, SUMMARY_SCHEMA)


def resolve_incoming(summary_rows: list[dict]) -> dict[int, tuple]:
    """Chain the partition summaries in partition order; returns pid -> incoming anchor.

    Only partitions whose first account continues from the previous partition get
    an entry. The input has a few rows per partition, so this is bounded by the
    partition count, not by the data.
    """
    by_pid: dict[int, dict] = {}
    for r in summary_rows:
        entry = by_pid.setdefault(r["pid"], {"heads": []})
        if r["kind"] == "meta":
            entry.update(first=r["first_account"], last=r["last_account"], segments=r["idx"])
        elif r["kind"] == "exit":
            entry["exit"] = _anchor_tuple(r, "exit_")
        else:
            entry["heads"].append((r["idx"], _anchor_tuple(r, ""), _anchor_tuple(r, "exit_")))
    incoming: dict[int, tuple] = {}
    carry_account, carry_anchor = None, None
    for pid in sorted(by_pid):
        entry = by_pid[pid]
        if "first" not in entry:
            continue
        anchor_in = carry_anchor if entry["first"] == carry_account else None
        if anchor_in is not None:
            incoming[pid] = anchor_in
        if entry["segments"] > 1:
            exit_anchor = entry["exit"]
        else:
            heads = sorted(entry["heads"])
            if anchor_in is None:
                exit_anchor = heads[0][2]
            else:
                exit_anchor = anchor_in
                for _, row, exit_if_entered in heads:
                    if not skips(anchor_in, row):
                        exit_anchor = exit_if_entered
                        break
        carry_account, carry_anchor = entry["last"], exit_anchor
    return incoming


def legs_of_partition(batches: Iterator[pd.DataFrame], incoming: tuple | None) -> Iterator[pd.DataFrame]:
    """Pass 2: the exact legs of one sorted partition, given its incoming anchor; streamed."""
    account = anchor = None
    first = True
    for pdf in batches:
        out = []
        for row_account, row in _rows(pdf):
            if row_account != account:
                account = row_account
                anchor = incoming if first else None
                first = False
            leg, anchor = step(anchor, row)
            if leg is not None:
                out.append((account,) + leg[0] + leg[1])
        if out:
            yield frame(out, LEG_SCHEMA)
