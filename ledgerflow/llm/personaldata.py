"""Personal data in texts: fixed patterns, and a skip-chain conditional random field for what they miss.

The patterns know exact forms only. They miss a card number right after another number, a
phone number without its plus sign, or an address written with "(at)". The random field
labels every piece of text that has a digit or an @. Neighbouring pieces share a potential,
and so do distant pieces with the same digits or the same address, so that a document's
mentions of one thing get one label. It learns from the pieces that the patterns do match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerflow.llm.sampling import bounded_sample
from ledgerflow.llm.textarrays import chunks
from ledgerflow.session import ship_package

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
#: Label of pieces that are no personal data; the others are KINDS.
OTHER = len(KINDS)
LABELS = OTHER + 1
#: Label of pieces that teach nothing, as they lie in a match that runs over several numbers.
UNKNOWN = -1

#: Documents from which the random field learns at most, and pieces taken of each of them.
SAMPLE_DOCUMENTS = 20_000
SAMPLE_PIECES = 200

#: Longest numbers of each kind.
MOST_DIGITS = {CARD: 19, PHONE: 15}

Span = tuple[int, int, int]


# -- patterns ---------------------------------------------------------------

# A match of the first three can only start where a stretch of its first characters starts, or where the match before ended.
_LOCAL = r"A-Za-z0-9._%+-"
_PATTERNS = {
    EMAIL: (rf"(?<![{_LOCAL}])", re.compile(rf"[{_LOCAL}]++@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")),
    IP: (r"(?<![0-9])", re.compile(r"[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")),
    CARD: (r"", re.compile(r"[0-9]([\x20-]?[0-9])+")),
    PHONE: (r"", re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")),
}
_SEARCHES = {kind: re.compile(start + pattern.pattern) for kind, (start, pattern) in _PATTERNS.items()}


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def is_valid(kind: int, text: str) -> bool:
    """Whether a text of the right form can be what it looks like."""
    if kind == IP:
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))
    digits = _digits(text)
    return kind == EMAIL or (kind == CARD and 14 <= len(digits) <= MOST_DIGITS[CARD] and luhn(digits)) or (kind == PHONE and 10 <= len(digits) <= MOST_DIGITS[PHONE])


def pattern_matches(text: str) -> Iterator[Span]:
    """All matches of the patterns as ``start, kind, end``, valid or not. Those of one kind do not overlap."""
    for kind, (_, pattern) in _PATTERNS.items():
        if kind == EMAIL and "@" not in text or kind == PHONE and "+" not in text:
            continue
        match = _SEARCHES[kind].search(text)
        while match:
            yield match.start(), kind, match.end()
            match = pattern.match(text, match.end()) or _SEARCHES[kind].search(text, match.end())


def pattern_spans(text: str) -> list[Span]:
    """The valid matches of the patterns, in order."""
    return sorted(span for span in pattern_matches(text) if is_valid(span[1], text[span[0] : span[2]]))


# -- pieces of text and their features ----------------------------------------

_STOP = r"""\x00-\x20"',;:<>=*$&#!?|{}\[\]/\\~^`%"""
_PIECE = re.compile(rf"(?<![^{_STOP}])[^{_STOP}0-9@]*+[0-9@][^{_STOP}]*+")
#: An address with its signs written out, as in "jo (at) example (dot) com".
_SPELLED = re.compile(r"(?<![\w.+-])[\w.+-]++ ?[(\[{]at[)\]}] ?[\w-]+(?:(?: ?[(\[{]dot[)\]}] ?|\.)[\w-]+)+", re.IGNORECASE)
_ADDRESS = re.compile(r"[\w.+-]+@[\w-]+(\.[\w-]+)+")
_QUAD = re.compile(r"[0-9]{1,3}(\.[0-9]{1,3}){3}")

FEATURES = ["any", "address", "at", "plus", "bracket", "hyphen", "letters", "quad", "dots", "card", "card length", "joined before", "joined after", *(f"{n} digits" for n in range(21))]
_FEATURE = {name: i for i, name in enumerate(FEATURES)}


@dataclass(slots=True)
class Piece:
    start: int
    end: int
    text: str
    key: str
    features: list[int]


def _piece(start: int, text: str, spelled_out: bool = False) -> Piece:
    core = text.strip(".-()") if "@" in text or spelled_out else re.sub(r"^[^+(0-9]+|[^0-9]+$", "", text)
    start += text.find(core)
    digits = _digits(core)
    spelled = re.sub(r" ?[(\[{]dot[)\]}] ?", ".", re.sub(r" ?[(\[{]at[)\]}] ?", "@", core, flags=re.I), flags=re.I)
    is_quad = bool(_QUAD.fullmatch(core)) and is_valid(IP, core)
    facts = {"any": True, "address": bool(_ADDRESS.fullmatch(spelled)), "at": "@" in spelled, "plus": core.startswith("+"), "bracket": "(" in core, "hyphen": "-" in core,
             "letters": any(c.isalpha() for c in text), "quad": is_quad, "dots": core.count(".") > 1, "card": is_valid(CARD, core), "card length": 14 <= len(digits) <= 19,
             f"{min(len(digits), 20)} digits": True}
    return Piece(start, start + len(core), core, spelled.lower() if "@" in spelled else digits, [_FEATURE[name] for name, true in facts.items() if true])


def pieces_of(text: str) -> list[Piece]:
    """The parts of a text that may belong to personal data, in order."""
    spelled = [(m.start(), m.group(), True) for m in _SPELLED.finditer(text)] if "at" in text.lower() and re.search(r"[(\[{]at[)\]}]", text, re.I) else []
    taken = [(start, start + len(found)) for start, found, _ in spelled]
    plain = [(m.start(), m.group()) for m in _PIECE.finditer(text)]
    if taken:
        starts = np.array([start for start, _ in taken])
        inside = np.searchsorted(starts, [start for start, _ in plain], side="right") - 1
        plain = [p for p, at in zip(plain, inside) if at < 0 or p[0] >= taken[at][1]]
    pieces = [_piece(*found) for found in sorted(spelled + plain)]
    for before, after in zip(pieces, pieces[1:]):
        if _joined(text, before, after):
            before.features.append(_FEATURE["joined after"])
            after.features.append(_FEATURE["joined before"])
    return pieces


def _joined(text: str, before: Piece, after: Piece) -> bool:
    """Whether only blanks and number punctuation lie between two pieces."""
    return after.start - before.end <= 3 and not text[before.end : after.start].strip(" .-()")


# -- the random field ---------------------------------------------------------

@dataclass
class Graph:
    """Pieces of many documents: which features each has, and its edges (0: neighbours, 1: same digits or address)."""

    rows: np.ndarray
    features: np.ndarray
    size: int
    edges: np.ndarray

    @staticmethod
    def of(documents: list[tuple[str, list[Piece]]]) -> Graph:
        rows, features, edges, first = [], [], [], 0
        for text, pieces in documents:
            latest: dict[str, int] = {}
            for i, piece in enumerate(pieces, first):
                rows.extend([i] * len(piece.features))
                features.extend(piece.features)
                if i > first and _joined(text, pieces[i - first - 1], piece):
                    edges.append((i - 1, i, 0))
                # Each mention is linked with the one before it, so a document with n mentions has n - 1 such edges.
                if len(piece.key) > 2:
                    if piece.key in latest:
                        edges.append((latest[piece.key], i, 1))
                    latest[piece.key] = i
            first += len(pieces)
        return Graph(np.array(rows, np.int64), np.array(features, np.int64), first, np.array(edges, np.int64).reshape(-1, 3))


def _log_normal(values: np.ndarray, axes: tuple[int, ...] = (-1,)) -> np.ndarray:
    values = values - values.max(axis=axes, keepdims=True)
    return values - np.log(np.exp(values).sum(axis=axes, keepdims=True))


@dataclass
class RandomField:
    """Weights of features by label, and of two labels at the ends of each kind of edge."""

    features: np.ndarray
    pairs: np.ndarray

    def beliefs(self, graph: Graph, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
        """Log probabilities of every piece's labels, and of every edge's two labels, by loopy message passing."""
        own = np.zeros((graph.size, LABELS))
        np.add.at(own, graph.rows, self.features[graph.features])
        a, b, kind = graph.edges.T
        source, target = np.concatenate((a, b)), np.concatenate((b, a))
        weights = np.concatenate((self.pairs[kind], self.pairs[kind].transpose(0, 2, 1)))
        messages = np.zeros((len(source), LABELS))
        back = np.roll(np.arange(len(source)), len(a))
        for _ in range(rounds if len(a) else 0):
            total = own.copy()
            np.add.at(total, target, messages)
            joint = (total[source] - messages[back])[:, :, None] + weights
            top = joint.max(axis=1)
            sent = _log_normal(top + np.log(np.exp(joint - top[:, None]).sum(axis=1)))
            change = np.abs(sent - messages).max()
            messages = (messages + sent) / 2
            if change < 1e-3:
                break
        total = own
        np.add.at(total, target, messages)
        rest = total[source] - messages[back]
        edges = rest[: len(a), :, None] + rest[len(a) :, None, :] + weights[: len(a)]
        return _log_normal(total), _log_normal(edges, (1, 2))

    @staticmethod
    def learned(graph: Graph, labels: np.ndarray, steps: int = 150, rate: float = 0.3, penalty: float = 1e-3) -> RandomField:
        """Fit the weights: the expected counts of features and edges are drawn to those of the given labels."""
        field = RandomField(np.zeros((len(FEATURES), LABELS)), np.zeros((2, LABELS, LABELS)))
        a, b, kind = graph.edges.T
        true, known = np.eye(LABELS)[labels], labels != UNKNOWN
        squares = [np.full_like(field.features, 1e-8), np.full_like(field.pairs, 1e-8)]
        for _ in range(steps if graph.size else 0):
            pieces, edges = field.beliefs(graph, 10)
            slopes = [np.zeros_like(field.features), np.zeros_like(field.pairs)]
            np.add.at(slopes[0], graph.features, ((true - np.exp(pieces)) * known[:, None])[graph.rows] / graph.size)
            np.add.at(slopes[1], kind, (true[a][:, :, None] * true[b][:, None, :] - np.exp(edges)) * (known[a] & known[b])[:, None, None] / graph.size)
            for weights, slope, square in zip((field.features, field.pairs), slopes, squares):
                slope -= penalty * weights
                square += slope**2
                weights += rate * slope / np.sqrt(square)
        return field


# -- documents ------------------------------------------------------------------

def _labels(pieces: list[Piece], spans: list[Span]) -> list[int]:
    """The kind of the pattern match that each piece touches, if any."""
    if not spans:
        return [OTHER] * len(pieces)
    starts, kinds, ends = np.array(sorted(spans)).T
    reach = np.maximum.accumulate(ends)
    # The match that reaches furthest among those that start before a piece ends.
    furthest = np.maximum.accumulate(np.where(ends == reach, np.arange(len(ends)), 0))
    before = np.searchsorted(starts, [piece.end for piece in pieces]) - 1
    return [int(kinds[furthest[i]]) if i >= 0 and reach[i] > piece.start else OTHER for i, piece in zip(before.tolist(), pieces)]


def _lessons(text: str, pieces: list[Piece]) -> list[int]:
    """Labels to learn from: the valid matches' kinds, and ``UNKNOWN`` in matches with too many digits."""
    matches = list(pattern_matches(text))
    valid = [span for span in matches if is_valid(span[1], text[span[0] : span[2]])]
    doubtful = [span for span in matches if len(_digits(text[span[0] : span[2]])) > MOST_DIGITS.get(span[1], len(text))]
    return [UNKNOWN if label == OTHER and unclear != OTHER else label for label, unclear in zip(_labels(pieces, valid), _labels(pieces, doubtful))]


def _fits(kind: int, pieces: list[Piece], text: str) -> bool:
    """Whether neighbouring pieces make up valid personal data. Single numbers in a row are no phone number."""
    first = pieces[0].features
    if kind in (EMAIL, IP):
        return _FEATURE["address" if kind == EMAIL else "quad"] in first
    return is_valid(kind, text) and (kind == CARD or len(pieces) == 1 or _FEATURE["plus"] in first or _FEATURE["bracket"] in first)


def _added_spans(text: str, pieces: list[Piece], labels: np.ndarray, known: list[Span]) -> Iterator[Span]:
    """Join neighbouring pieces of one label to valid personal data that no pattern match touches."""
    taken = np.zeros(len(pieces), bool)
    taken[[i for i, kind in enumerate(_labels(pieces, known)) if kind != OTHER]] = True
    at = 0
    while at < len(pieces):
        kind, end = int(labels[at]), at
        best = None
        while kind != OTHER and end < len(pieces) and labels[end] == kind and not taken[end] and (end == at or _joined(text, pieces[end - 1], pieces[end])):
            found = text[pieces[at].start : pieces[end].end]
            if end > at and (kind in (EMAIL, IP) or pieces[end].text.startswith("+") or len(_digits(found)) > MOST_DIGITS[kind]):
                break
            # Of a number that could go on, the shortest valid form counts.
            if _fits(kind, pieces[at : end + 1], found):
                best = end
                break
            end += 1
        if best is not None:
            yield pieces[at].start, kind, pieces[best].end
            at = best
        at += 1


def fit_random_field(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> RandomField:
    """Learn from at most about ``documents`` texts, and up to ``SAMPLE_PIECES`` pieces of each, labelled by the patterns.

    Kinds of personal data that no pattern matches among them are never found later.
    """
    ship_package(docs.sparkSession)
    schema = "rows array<long>, features array<long>, size long, edges array<long>, labels array<long>"

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in chunks(batches):
            found = [(text, pieces_of(text)[:SAMPLE_PIECES]) for text in batch.column("text").to_pylist() if text]
            graph = Graph.of(found)
            labels = [label for text, pieces in found if pieces for label in _lessons(text, pieces)]
            columns = {"rows": graph.rows, "features": graph.features, "size": graph.size, "edges": graph.edges.ravel(), "labels": np.array(labels, np.int64)}
            yield pa.RecordBatch.from_pylist([columns], pa.schema([(n, pa.int64() if n == "size" else pa.list_(pa.int64())) for n in columns]))

    sample = bounded_sample(docs.select("text"), documents, "text")
    parts = sorted(sample.mapInArrow(describe, schema).collect())
    first = np.cumsum([0, *(p["size"] for p in parts)])
    join = lambda name, shift: np.concatenate([np.zeros(0, np.int64), *(np.array(p[name], np.int64) + shift * start for p, start in zip(parts, first))])
    edges = np.concatenate([np.zeros((0, 3), np.int64), *(np.array(p["edges"], np.int64).reshape(-1, 3) + [start, start, 0] for p, start in zip(parts, first))])
    labels = join("labels", 0)
    field = RandomField.learned(Graph(join("rows", 1), join("features", 0), int(first[-1]), edges), labels)
    field.features[_FEATURE["any"], np.setdiff1d(np.arange(OTHER), labels)] = -1e3
    return field


def find_personal_data(docs: DataFrame, field: RandomField) -> DataFrame:
    """List every document's personal data: ``doc_id, found``, an array of ``start, end, kind, by_pattern``.

    ``start`` and ``end`` (exclusive) count code points; entries are sorted by start, then in the
    order of ``KINDS``. All valid pattern matches are listed; the random field adds further ones
    that touch none of them. Whole texts are read. A null text counts as an empty one, and repeated rows are
    treated alike.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(field)
    entry = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("by_pattern", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in chunks(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            known = [pattern_spans(text) for text in texts]
            pieces = [pieces_of(text) for text in texts]
            labels = shared.value.beliefs(Graph.of(list(zip(texts, pieces))))[0].argmax(axis=1)
            rows, first = [], 0
            for text, own, spans in zip(texts, pieces, known):
                added = list(_added_spans(text, own, labels[first : first + len(own)], spans)) if own else []
                first += len(own)
                listed = sorted([(*span, True) for span in spans] + [(*span, False) for span in added])
                rows.append([{"start": start, "end": end, "kind": KINDS[kind], "by_pattern": known} for start, kind, end, known in listed])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(entry))], ["doc_id", "found"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, found array<struct<start: long, end: long, kind: string, by_pattern: boolean>>")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Count and digest what the patterns match, and list all personal data as text.

    Columns: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``. The counts and the
    digest cover pattern matches only; ``spans`` lists everything that :func:`find_personal_data`
    finds, as ``kind:start:end`` joined by commas. A text without any has an empty list.
    """
    found = find_personal_data(docs, fit_random_field(docs))
    base = F.filter("found", lambda x: x.by_pattern)
    listed = lambda entries: F.array_join(F.transform(entries, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    of_kind = F.transform(base, lambda x: x.kind)
    counts = [(F.size(of_kind) - F.size(F.array_remove(of_kind, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
