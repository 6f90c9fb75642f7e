"""Packing pieces of text into fixed windows with little padding.

Pieces of equal length are interchangeable, so the plan only needs the length
histogram, which has at most as many rows as the window has tokens.  Shallow
combinations of lengths that fill a window exactly are enumerated, and
non-negative least squares finds how often to repeat each.  The counts are
rounded down to what the histogram holds, and what is left is packed greedily.
Rows then look up their place by length and number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.llm import text as X
from gridsentry.llm.numbering import number_rows

COMMON_LENGTHS = 100
STEPS = 300


def _combinations(counts: np.ndarray, window: int) -> np.ndarray:
    """Pairs and triples of lengths (0: none) that add up to the window."""
    lengths = np.arange(1, window // 2 + 1)
    pairs = np.stack([np.zeros_like(lengths), lengths, window - lengths], axis=1)
    common = np.sort(np.argsort(-counts[1:window], kind="stable")[:COMMON_LENGTHS] + 1)
    a, b = (x.ravel() for x in np.meshgrid(common, common, indexing="ij"))
    triples = np.stack([a, b, window - a - b], axis=1)[(a <= b) & (window - a - b >= b)]
    found = np.concatenate([pairs, triples])
    return found[np.all((found == 0) | (counts[found] > 0), axis=1)]


def _repeats(combos: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative x that makes the combinations' lengths, repeated x times,
    as near to the histogram as possible in squares (multiplicative updates)."""
    n = len(counts)

    def lengths_used(x):
        used = np.bincount(combos.ravel(), np.repeat(x, combos.shape[1]), n)
        used[0] = 0
        return used

    wanted = counts.astype(float)
    wanted[0] = 0
    target = wanted[combos].sum(axis=1)
    x = np.full(len(combos), wanted.sum() / max(1, 2 * len(combos)))
    for _ in range(STEPS):
        x *= target / np.maximum(lengths_used(x)[combos].sum(axis=1), 1e-9)
    return x


def plan_windows(counts: np.ndarray, window: int) -> np.ndarray:
    """How to place ``counts[n]`` pieces of each length n (1 to ``window``).

    Rows are (length, first, times, sequence, offset): from number ``first`` on,
    pieces of this length fill sequences from ``sequence`` on, ``times`` side by
    side in each, beginning at ``offset``.
    """
    left, used = counts.astype(np.int64).copy(), np.zeros(len(counts), np.int64)
    plan, sequence = [], 0

    def place(parts: dict[int, int], repeats: int) -> None:
        nonlocal sequence
        offset = 0
        for length, times in parts.items():
            plan.append((length, used[length], times, sequence, offset))
            used[length] += times * repeats
            left[length] -= times * repeats
            offset += length * times
        sequence += repeats

    if left[window]:
        place({window: 1}, int(left[window]))
    combos = _combinations(left, window)
    if len(combos):
        repeats = _repeats(combos, left)
        for i in np.argsort(-repeats, kind="stable"):
            parts: dict[int, int] = {}
            for length in sorted(combos[i], reverse=True):
                if length:
                    parts[int(length)] = parts.get(int(length), 0) + 1
            whole = min(int(repeats[i]), *(left[n] // times for n, times in parts.items()))
            if whole > 0:
                place(parts, int(whole))
    while left.any():
        parts, room, longest = {}, window, window
        while (fitting := np.flatnonzero(left[:min(room, longest) + 1])).size:
            length = int(fitting[-1])
            parts[length] = int(min(left[length], room // length))
            room -= length * parts[length]
            longest = length - 1
        place(parts, int(min(left[n] // times for n, times in parts.items())))
    return np.array(plan, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, window: int = 2048, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` (long): where each stands.

    ``length`` must be between 1 and ``window``.  Every sequence is gapless from
    offset 0 and holds at most ``window`` tokens.  An empty table stays empty.
    Clashing columns are replaced.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    numbered = number_rows(pieces.select(*columns), [length], "_number")
    counts = np.zeros(window + 1, np.int64)
    for row in numbered.groupBy(length).agg(F.max("_number").alias("last")).collect():
        counts[row[length]] = row["last"] + 1
    plan = plan_windows(counts, window)
    key = plan[:, 0] << 48 | plan[:, 1]
    plan = plan[np.argsort(key)]
    key = np.sort(key)

    def run(batches):
        for batch in batches:
            size = batch.column(length).to_numpy().astype(np.int64)
            number = batch.column("_number").to_numpy()
            _, first, times, sequence, offset = plan[
                np.searchsorted(key, size << 48 | number, side="right") - 1].T
            turn, beside = np.divmod(number - first, times)
            yield pa.RecordBatch.from_arrays(
                [*batch.select(columns).columns, pa.array(sequence + turn),
                 pa.array(offset + beside * size)], names=[*columns, "sequence_id", "offset"])

    return numbered.mapInArrow(run, X.schema_with(numbered, columns, "sequence_id long, offset long"))
