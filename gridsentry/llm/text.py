"""Whole-array text processing for Arrow batches.

The helpers here run inside Spark tasks.  A batch of texts is one flat array of
UTF-8 bytes with document offsets; words, lines and windows are found and
hashed for all documents of a block at once, so no Python code runs per word.
Blocks hold about a megabyte of text (one document at least), which bounds a
task's memory by the longest single text rather than by the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20
U64 = np.uint64

# ASCII white space: tab to carriage return, and the space.
SPACE = np.zeros(256, bool)
SPACE[[*range(0x09, 0x0E), 0x20]] = True
# ASCII digits and letters, and every byte of a non-ASCII character.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler (the splitmix finaliser)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def odd_numbers(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd multipliers."""
    return mix(np.arange(1, n + 1, dtype=U64) * U64(0x9E3779B97F4A7C15) + U64(seed)) | U64(1)


_BYTE_VALUES = odd_numbers(256, 11)
_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES + 1), base, U64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if n <= 4 * BLOCK_BYTES:
            _powers[base] = known
    return known[:n]


class Block:
    """Consecutive documents of a batch: ``data`` bytes, ``offsets`` per document."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data = LOWER[data] if lower else data
        self.offsets = offsets.astype(np.int64)
        self._prefix = None

    @property
    def docs(self) -> int:
        return len(self.offsets) - 1

    def doc_of(self, positions: np.ndarray) -> np.ndarray:
        """The document that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def per_doc(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array within each document."""
        return totals(flags, self.offsets)

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range, the same wherever it stands."""
        n = len(self.data)
        if self._prefix is None:
            self._prefix = np.zeros(n + 1, U64)
            np.cumsum(_BYTE_VALUES[self.data] * _powers_of(_BASE, n), out=self._prefix[1:])
        raw = (self._prefix[ends] - self._prefix[starts]) * _powers_of(_BASE_INVERSE, n + 1)[starts]
        return mix(raw + (ends - starts).astype(U64) * U64(0x9E3779B97F4A7C15))

    def runs(self, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of maximal runs of bytes in ``member`` (a table over
        byte values); a run never crosses documents."""
        inside = np.zeros(len(self.data) + 1, bool)
        inside[:-1] = member[self.data]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        first = self.offsets[:-1]
        starts[first] = inside[first] & (self.offsets[1:] > first)
        begins = np.flatnonzero(starts)
        ends = np.zeros(len(self.data) + 1, bool)
        ends[1:] = inside[:-1] & ~inside[1:]
        last = self.offsets[1:][self.offsets[1:] > first]
        ends[last] = inside[last - 1]
        return begins, np.flatnonzero(ends)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the newline-split lines, empty ones included; a
        document of n newlines has n + 1 lines."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.concatenate([self.offsets[:-1], breaks + 1])
        ends = np.concatenate([breaks, self.offsets[1:]])
        owner = np.concatenate([np.arange(self.docs), self.doc_of(breaks)])
        at = np.lexsort((starts, owner))
        owner_of_end = np.concatenate([self.doc_of(breaks), np.arange(self.docs)])
        return starts[at], ends[np.lexsort((ends, owner_of_end))]


def totals(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive offsets."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def group_offsets(owners: np.ndarray, n: int) -> np.ndarray:
    """Offsets of each of ``n`` owners in a sorted array of owner numbers."""
    return np.searchsorted(owners, np.arange(n + 1))


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", lower: bool = False,
           limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, Block]]:
    """Slices of the batches with about ``limit`` bytes of text each; a null
    text is empty."""
    for batch in batches:
        texts = batch.column(column).fill_null("")
        if pa.types.is_large_string(texts.type):
            kind = np.int64
        else:
            kind = np.int32
        n = len(texts)
        if not n:
            continue
        offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + n + 1].astype(np.int64)
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
        at = 0
        while at < n:
            end = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
            end = min(max(end, at + 1), n)
            yield (batch.slice(at, end - at),
                   Block(data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at], lower))
            at = end


def shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word shingles with the offsets of each document's
    shingles.  A document with fewer words, but not none, has one shingle of all
    its words."""
    counts = np.diff(offsets)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(made)])
    owner = np.repeat(np.arange(len(counts)), made)
    at = offsets[owner] + np.arange(len(owner)) - out_offsets[owner]
    factors = odd_numbers(size, 23)
    padded = np.concatenate([words, np.zeros(size, U64)])
    out = np.zeros(len(at), U64)
    left = offsets[owner + 1] - at
    for k in range(size):
        out += np.where(left > k, padded[at + k], U64(0)) * factors[k]
    return mix(out), out_offsets


def distinct(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each document, with their offsets."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[keep], group_offsets(owner[keep], len(offsets) - 1)


def repeated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.sort(values)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return np.zeros(len(values), bool)
    twice = twice[np.concatenate([[True], twice[1:] != twice[:-1]])]
    at = np.minimum(np.searchsorted(twice, values), len(twice) - 1)
    return twice[at] == values


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in any of the ranges."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def annotate(df: DataFrame, column: str, fields: str, compute, keep: list[str] | None = None, lower: bool = False,
             also: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with columns computed from the text in ``column``.

    ``compute(batch, block)`` returns one Arrow array per entry of the DDL
    string ``fields``.  Only the columns in ``keep`` (default: all) travel along;
    one whose name is computed anew is replaced.  ``also`` names further columns
    that ``compute`` reads.
    """
    added = StructType.fromDDL(fields)
    kept = [c for c in (df.columns if keep is None else keep) if c not in added.names]
    needed = df.select(*kept, *[c for c in df.columns if c not in kept and (c == column or c in also)])

    def run(batches):
        for batch, block in blocks(batches, column, lower):
            made = compute(batch, block)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], *made], names=[*kept, *added.names])

    return needed.mapInArrow(run, schema_with(needed, kept, fields))


def schema_with(df: DataFrame, kept: list[str], fields: str) -> StructType:
    """The ``kept`` columns of ``df`` followed by the ``fields`` of a DDL string."""
    return StructType([*[df.schema[c] for c in kept], *StructType.fromDDL(fields)])
