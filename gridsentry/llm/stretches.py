"""Stretches of text that share a string of a fixed length with another document.

A stretch covers all strings that are represented by the same place, the one with the
smallest hash inside them.  Equal strings have equal places, and from there they agree
in half of their other bytes to the left or to the right.  So an entry holds the hashes
of both sides, and one that tells the whole stretch with both sides from others.

Entries go to ``BUCKETS`` groups by the hash of their place, many in one row and byte
by byte, as most bytes of ids and offsets are alike.  That takes about half the room of
a row per entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridsentry.llm import text as X

BUCKETS = 1024
BATCH = 1 << 19
PACKED = "bucket int, entries binary"
# ``split`` of the ``count`` strings from ``start`` on reach far to the left of the place.
STRETCH = np.dtype([("left", "<u4"), ("right", "<u4"), ("context", "<u4"), ("doc_id", "<i8"), ("start", "<i4"),
                    ("split", "u1"), ("count", "u1")])
STRING = np.dtype([("string", "<u8"), ("doc_id", "<i8"), ("start", "<i4")])


def pack(kind: np.dtype, bucket: np.ndarray, **columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per bucket with its entries, whose fields are the ``columns``.  A very
    long text gives several batches."""
    for low in range(0, len(bucket), BATCH):
        part = slice(low, low + BATCH)
        yield _packed(kind, bucket[part], {name: values[part] for name, values in columns.items()})


def _packed(kind: np.dtype, bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    order = np.argsort(bucket, kind="stable")
    entries = np.empty(len(order), kind)
    for name, values in columns.items():
        entries[name] = values[order]
    size = np.bincount(bucket, minlength=BUCKETS)
    used = np.flatnonzero(size)
    size = size[used]
    begin, width = np.cumsum(size) - size, kind.itemsize
    # Within a row, first the first bytes of all entries, then the second ones, and so on.
    at = np.repeat(begin * (width - 1), size) + np.arange(len(order))
    data = np.empty(len(order) * width, np.uint8)
    data[at[:, None] + np.repeat(size, size)[:, None] * np.arange(width)] = entries.view(np.uint8).reshape(-1, width)
    offsets = (np.append(begin, len(order)) * width).astype(np.int32)
    rows = pa.Array.from_buffers(pa.binary(), len(used), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), rows], names=["bucket", "entries"])


def unpack(kind: np.dtype, table: pa.Table) -> np.ndarray:
    parts = [np.frombuffer(row.as_buffer(), np.uint8).reshape(kind.itemsize, -1).T for row in table.column("entries")]
    return np.ascontiguousarray(np.concatenate(parts)).view(kind).ravel()


def ends(key: np.ndarray, *columns: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per column the smallest and the largest value among the entries of equal key."""
    order = np.argsort(key)
    ordered = key[order]
    begin = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    group = np.empty(len(key), np.int64)
    group[order] = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(key))))
    return [(np.minimum.reduceat(c[order], begin)[group], np.maximum.reduceat(c[order], begin)[group])
            for c in columns]


def places(entries: np.ndarray) -> np.ndarray:
    """Numbers that order the entries by document and start; copies have the same."""
    order = np.lexsort((entries["start"], entries["doc_id"]))
    doc, start = entries["doc_id"][order], entries["start"][order]
    number = np.zeros(len(order), np.int64)
    number[order[1:]] = np.cumsum((doc[1:] != doc[:-1]) | (start[1:] != start[:-1]))
    return number


def read_stretches(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First string, end, whether it is whole, and bucket of each stretch."""
    start = codes >> 17
    return start, start + (codes >> 11 & 63), (codes >> 10 & 1).astype(bool), codes & (BUCKETS - 1)


def shared_stretches(packed: DataFrame) -> DataFrame:
    """``doc_id`` and ``stretch`` (a number for ``read_stretches``) of the stretches that
    may share a string with another document.

    Whole ones stand complete in a document of smaller id, so all their strings
    repeat.  Those of the others have to be compared one by one.
    """

    def find(table: pa.Table) -> pa.Table:
        entries = unpack(STRETCH, table)
        doc, left, right = entries["doc_id"], entries["left"], entries["right"]
        context = X.mix(left.astype(np.uint64) << np.uint64(32) | right) + entries["context"]
        whole = doc > ends(context, doc)[0][0]
        mixed = []
        for side in (left, right):
            contexts, docs = ends(side, context, doc)
            mixed.append((contexts[0] != contexts[1]) & (docs[0] != docs[1]))
        start, split, count = (entries[name].astype(np.int64) for name in ("start", "split", "count"))
        first = start + np.where(whole | mixed[0], 0, split)
        last = start + np.where(whole | mixed[1], count, split)
        found = (whole | mixed[0] | mixed[1]) & (first < last)
        code = first << 17 | last - first << 11 | whole.astype(np.int64) << 10 | table.column("bucket")[0].as_py()
        return pa.table({"doc_id": doc[found], "stretch": code[found]})

    return packed.groupBy("bucket").applyInArrow(find, "doc_id long, stretch long")


def repeated_strings(packed: DataFrame, within: bool = False) -> DataFrame:
    """``doc_id`` and ``run`` of the strings that also stand in a document of smaller id,
    or, if ``within``, further up in the same one: the first string of each run, shifted
    by 32 bits, plus its end."""

    def find(table: pa.Table) -> pa.Table:
        entries = unpack(STRING, table)
        place = places(entries) if within else entries["doc_id"]
        entries = entries[place > ends(entries["string"], place)[0][0]]
        doc, start = entries["doc_id"], entries["start"]
        order = np.lexsort((start, doc))
        doc, start = doc[order], start[order]
        apart = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)
        first = np.flatnonzero(np.concatenate([np.ones(min(len(doc), 1), bool), apart]))
        last = np.append(first[1:], len(doc))[:len(first)] - 1
        return pa.table({"doc_id": doc[first], "run": start[first].astype(np.int64) << 32 | start[last] + np.int64(1)})

    return packed.groupBy("bucket").applyInArrow(find, "doc_id long, run long")
