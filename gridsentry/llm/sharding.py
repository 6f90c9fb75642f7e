"""Byte-balanced shards that never split a group of rows.

Groups stand in the order of a 64-bit group key.  A contiguous partition into
``shards`` runs is wanted whose largest run is as small as possible.  The
smallest feasible capacity is found by binary search; a capacity is checked by
filling shards greedily.

The group list may have billions of entries, so the driver never sees it.  It
works on a histogram over key prefixes (thousands of rows) and, where a greedy
cut falls inside a prefix and the answer depends on it, asks Spark for a finer
histogram of just those prefixes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.llm.numbering import number_rows
from gridsentry.session import cut_lineage

FIRST_BITS = 12
MORE_BITS = 10


class _Histogram:
    """Bytes per key prefix in key order, refined on demand."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self.bins = self._count(64 - FIRST_BITS, None)
        self._index()

    def _count(self, shift: int, within: tuple[int, list[int]] | None) -> list[tuple]:
        rows = self.rows
        if within is not None:
            rows = rows.filter(F.shiftright("_key", within[0]).isin(within[1]))
        found = (rows.groupBy(F.shiftright("_key", shift).alias("prefix"))
                 .agg(F.sum("_size").alias("bytes"), F.min("_key").alias("low"),
                      F.max("_key").alias("high")).collect())
        return [(r["low"], r["high"], int(r["bytes"]), shift, r["prefix"]) for r in found]

    def _index(self) -> None:
        self.bins.sort()
        self.edges = np.concatenate([[0], np.cumsum([b[2] for b in self.bins], dtype=np.int64)])
        self.total = int(self.edges[-1])

    def refine(self, wanted: set[int]) -> None:
        """Replace the bins at these positions by finer ones."""
        by_shift: dict[int, list[int]] = {}
        for i in wanted:
            by_shift.setdefault(self.bins[i][3], []).append(self.bins[i][4])
        self.bins = [b for i, b in enumerate(self.bins) if i not in wanted]
        for shift, prefixes in by_shift.items():
            self.bins += self._count(max(0, shift - MORE_BITS), (shift, prefixes))
        self._index()

    def fill(self, capacity: int, shards: int) -> tuple[bool | None, list[int], set[int]]:
        """Fill ``shards`` greedily.  Returns whether all fits (None: depends on
        bins not yet split), the bin edges to cut at, and those bins."""
        low = high = 0
        cuts, open_bins = [], set()
        for _ in range(shards):
            i = int(np.searchsorted(self.edges, low + capacity, side="right")) - 1
            j = int(np.searchsorted(self.edges, high + capacity, side="right")) - 1
            for k in range(i, min(j + 1, len(self.bins))):
                if self.bins[k][0] != self.bins[k][1]:
                    open_bins.add(k)
            whole = j >= len(self.bins) or self.bins[j][0] == self.bins[j][1]
            low = int(self.edges[i])
            high = int(self.edges[j]) if whole else high + capacity
            cuts.append(i)
        if low >= self.total:
            return True, cuts, set()
        if high < self.total or not open_bins:
            return False, cuts, set()
        return None, cuts, open_bins


def _cut_keys(rows: DataFrame, shards: int) -> list[int]:
    """The last key of every shard but the final one."""
    bins = _Histogram(rows)
    fails, fits = (bins.total - 1) // shards, bins.total
    while fits - fails > 1:
        capacity = (fails + fits) // 2
        verdict, _, unknown = bins.fill(capacity, shards)
        if verdict is None:
            bins.refine(unknown)
        elif verdict:
            fits = capacity
        else:
            fails = capacity
    _, cuts, _ = bins.fill(fits, shards)
    return [bins.bins[i - 1][1] for i in cuts[:-1] if 0 < i < len(bins.bins)]


def assign_shards(rows: DataFrame, group: str, size: str, shards: int = 8) -> DataFrame:
    """``rows`` with ``shard`` (int, 0 to ``shards`` - 1) and ``slot`` (long,
    gapless from 0 within its shard).

    ``group`` is a long key: rows that share it stay in one shard (null is a
    group too).  ``size`` is a row's weight; null counts as 0.  A group larger
    than an equal share gets a shard to itself, and the others are divided over
    the remaining shards with the smallest possible maximum.  An empty table
    gives an empty result.  Columns ``shard`` and ``slot`` of ``rows`` are replaced.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    rows = cut_lineage(rows.withColumn("_key", F.coalesce(F.col(group), F.lit(0)).cast("long"))
                       .withColumn("_size", F.coalesce(F.col(size), F.lit(0)).cast("long")))
    total = rows.agg(F.sum("_size")).first()[0] or 0
    largest = (rows.groupBy("_key").agg(F.sum("_size").alias("bytes"))
               .orderBy(F.desc("bytes"), "_key").limit(shards - 1).collect())
    own, left = [], total
    for r in largest:
        if r["bytes"] * (shards - len(own)) <= left:
            break
        own.append(r["_key"])
        left -= r["bytes"]
    rest = rows.filter(~F.col("_key").isin(own)) if own else rows
    shard = F.lit(len(own))
    if left > 0:
        for key in _cut_keys(rest, shards - len(own)):
            shard = shard + (F.col("_key") > key).cast("int")
    for i, key in enumerate(own):
        shard = F.when(F.col("_key") == key, F.lit(i)).otherwise(shard)
    placed = rows.select(*columns, shard.cast("int").alias("shard"))
    return number_rows(placed, ["shard"], "slot")
