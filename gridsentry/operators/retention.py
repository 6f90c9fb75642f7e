"""Deduplication and bounded "last N by arrival" retention.

Redelivered copies share ``seq`` and are exact copies, so deduplication is a
keyed aggregation: Spark combines copies map-side before the shuffle, which
keeps even a hot group of copies from landing in one task.

Retention of the last ``n`` distinct rows never shuffles the whole table.
Without groups, a JVM top-``m`` (each task keeps its ``m`` largest keys, one
task merges them; ``m`` is ``n`` plus slack for copies) finds the newest
keys; when those rows hold ``n`` distinct keys they are exactly the ``n``
newest, and they become an ``IN`` filter that Parquet turns into a row-group
range, so the second scan reads only the newest row groups.  With groups, a
row-number window that Spark limits to ``m`` rows per group inside each task
(before the shuffle) does the same per group.  Only groups whose newest rows
are crowded by copies fall back to a per-partition reduction (each partition
keeps its ``n`` newest distinct keys per group); the winning keys, a set
bounded by ``n`` per group, are then semi-joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest key set that is broadcast into the final semi-join.
MAX_BROADCAST_KEYS = 2_000_000
# Largest key list inlined as an IN filter.
MAX_LITERAL_KEYS = 10_000


def distinct_rows(df: DataFrame, key: str = "seq") -> DataFrame:
    """One row per key; rows sharing the key are exact copies."""
    return df.dropDuplicates([key])


def _local_newest(n: int, key: str, by: Sequence[str]):
    cols = [*by, key]

    def reduce_partition(batches):
        kept = None
        for pdf in batches:
            pdf = pdf[cols].drop_duplicates()
            kept = pdf if kept is None else pd.concat([kept, pdf]).drop_duplicates()
            if by:
                kept = kept.sort_values(key, ascending=False).groupby(
                    list(by), dropna=False, sort=False).head(n)
            else:
                kept = kept.nlargest(n, key)
        if kept is not None and len(kept):
            yield kept

    return reduce_partition


# Largest per-group row limit Spark applies map-side (WindowGroupLimit).
MAX_GROUP_LIMIT = 1000


def _semi_join_groups(df: DataFrame, groups: DataFrame, by: Sequence[str],
                      broadcast: bool = False) -> DataFrame:
    """Rows of ``df`` whose group (null-safe on ``by``) is in ``groups``."""
    right = groups.select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(by)])
    if broadcast:
        right = F.broadcast(right)
    cond = None
    for i, c in enumerate(by):
        e = F.col(c).eqNullSafe(F.col(f"_g{i}"))
        cond = e if cond is None else cond & e
    return df.join(right, cond, "left_semi")


def _newest_keys_jvm(df: DataFrame, n: int, key: str, by: list[str]):
    """Per-group newest keys from a map-side-limited window, when exact.

    Each group's newest ``m`` = ``n`` + slack rows are kept by a row-number
    window that Spark limits per partition before the shuffle.  A group
    whose kept rows hold ``n`` distinct keys, or that has fewer than ``m``
    rows, is exact.  Returns (keys of exact groups, groups still to do).
    """
    m = n + max(16, n // 4)
    w = Window.partitionBy(*by).orderBy(F.col(key).desc())
    # At most m rows per group: small enough to keep for the two reads below.
    top = (df.select(*by, key).filter(F.col(key).isNotNull())
           .withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= m)
           .persist(StorageLevel.MEMORY_AND_DISK))
    stats = top.groupBy(*by).agg(F.count(F.lit(1)).alias("_c"),
                                 F.count_distinct(key).alias("_d"))
    exact = F.col("_d") >= n if n <= m else F.lit(False)
    done = stats.filter(exact | (F.col("_c") < m)).select(*by)
    todo = stats.filter(~(exact | (F.col("_c") < m))).select(*by)
    kept = _semi_join_groups(top, done, by).select(*by, key).distinct()
    kw = Window.partitionBy(*by).orderBy(F.col(key).desc())
    keys = kept.withColumn("_r", F.row_number().over(kw)).filter(F.col("_r") <= n).drop("_r")
    return keys, todo


def newest_keys(df: DataFrame, n: int, key: str = "seq",
                by: Sequence[str] = ()) -> DataFrame:
    """The ``n`` largest distinct ``key`` values (per ``by`` group).

    With groups, a JVM window limited map-side settles every group whose
    newest rows are not crowded by copies; the rest, and the unkeyed case,
    reduce each partition to its own ``n`` newest distinct keys per group
    (bounded work per partition) before ranking the candidates.
    """
    by = list(by)
    if by and n + max(16, n // 4) <= MAX_GROUP_LIMIT:
        keys, todo = _newest_keys_jvm(df, n, key, by)
        if todo.limit(1).count() == 0:
            return keys
        from gridsentry.operators.joins import MAX_BROADCAST_ROWS

        small = todo.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS
        rest = _semi_join_groups(df, todo, by, broadcast=small)
        return keys.unionByName(_newest_keys_python(rest, n, key, by))
    return _newest_keys_python(df, n, key, by)


def _newest_keys_python(df: DataFrame, n: int, key: str, by: list[str]) -> DataFrame:
    schema = df.select(*by, key).schema
    cands = df.select(*by, key).mapInPandas(_local_newest(n, key, by), schema).distinct()
    if not by:
        return cands.orderBy(F.col(key).desc()).limit(n)
    w = Window.partitionBy(*by).orderBy(F.col(key).desc())
    return cands.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def _semi_join_keys(df: DataFrame, keys: DataFrame, on: list[str], bounded: bool) -> DataFrame:
    if bounded:
        return df.join(F.broadcast(keys), on=on, how="left_semi")
    keys = keys.persist(StorageLevel.MEMORY_AND_DISK)
    if keys.limit(MAX_BROADCAST_KEYS + 1).count() <= MAX_BROADCAST_KEYS:
        return df.join(F.broadcast(keys), on=on, how="left_semi")
    return df.join(keys, on=on, how="left_semi")


def _newest_from_top_rows(df: DataFrame, n: int, key: str) -> list | None:
    """The ``n`` largest distinct keys, read off the newest ``n`` + slack rows.

    Every key above the smallest of the top ``m`` rows is among them, so if
    those rows hold at least ``n`` distinct keys (or are the whole table) the
    ``n`` largest of them are exact.  Returns None when copies crowd the top.
    """
    if n > MAX_LITERAL_KEYS:
        return None
    m = n + max(16, n // 4)
    rows = df.select(key).filter(F.col(key).isNotNull()).orderBy(F.col(key).desc()).limit(m)
    got = [r[0] for r in rows.collect()]
    vals = sorted(set(got), reverse=True)
    if len(vals) >= n or len(got) < m:
        return vals[:n]
    return None


def retain_last(df: DataFrame, n: int | None, key: str = "seq",
                by: Sequence[str] = ()) -> DataFrame:
    """Distinct rows with the ``n`` largest keys (per ``by`` group).

    ``n=None`` keeps every distinct row.
    """
    by = list(by)
    if n is None:
        return distinct_rows(df, key)
    if not by:
        vals = _newest_from_top_rows(df, n, key)
        if vals is not None:
            return distinct_rows(df.filter(F.col(key).isin(vals)) if vals else df.limit(0), key)
    keys = newest_keys(df, n, key, by)
    if by:
        # Group keys are only needed to rank; the row key identifies the row.
        kept = _semi_join_keys(df, keys.select(key), [key], bounded=False)
    else:
        kept = _semi_join_keys(df, keys, [key], bounded=True)
    return distinct_rows(kept, key)


def rank_newest(df: DataFrame, key: str = "seq", by: Sequence[str] = (),
                name: str = "rank") -> DataFrame:
    """Number rows from 1 = largest key (per group)."""
    w = Window.partitionBy(*by).orderBy(F.col(key).desc())
    return df.withColumn(name, F.row_number().over(w).cast("int"))
