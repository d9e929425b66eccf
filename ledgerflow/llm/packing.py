"""Arrays of hashes in packed rows, one for each part of the input and each bucket."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def packed(bucket: np.ndarray, owner: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row a bucket: its owners, how many entries each has, and the entries' columns."""
    order = np.lexsort((owner, bucket))
    bucket, owner = bucket[order], owner[order]
    new = np.ones(len(order), bool)
    new[1:] = (bucket[1:] != bucket[:-1]) | (owner[1:] != owner[:-1])
    runs = np.flatnonzero(new)
    counts = np.diff(np.append(runs, len(order))).astype(np.uint32)
    rows, first = np.unique(bucket, return_index=True)
    first_run = np.searchsorted(runs, first)

    def binary(values: np.ndarray, begins: np.ndarray) -> pa.Array:
        edges = (np.append(begins, len(values)) * values.dtype.itemsize).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(values))])

    return pa.RecordBatch.from_pydict({"bucket": pa.array(rows.astype(np.int32)), "owners": binary(owner[runs], first_run), "counts": binary(counts, first_run),
                                       **{name: binary(values[order], first) for name, values in columns.items()}})


def unpacked(table: pa.Table, **columns: type) -> tuple[np.ndarray, ...]:
    """The owner of each entry, and the entries' columns."""
    read = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    return np.repeat(read("owners", np.uint64), read("counts", np.uint32)), *(read(name, kind) for name, kind in columns.items())
