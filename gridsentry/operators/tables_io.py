"""Writing result tables: plain writes and an idempotent keyed merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from gridsentry.operators.retention import distinct_rows


def write_table(df: DataFrame, path: str, sort_by: str | None = None) -> None:
    """Write ``df`` as Parquet at ``path`` (replacing it), optionally sorted
    within files so min/max statistics let later readers skip row groups."""
    out = df.sortWithinPartitions(sort_by) if sort_by else df
    out.write.mode("overwrite").parquet(path)


def read_existing(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The table at ``path`` read with ``schema``; None if it does not exist."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def merge_by_key(batch: DataFrame, path: str, key: str = "seq") -> int:
    """Insert the rows of ``batch`` whose ``key`` is not yet in the table.

    Rows sharing a key are copies, so one row per key is kept.  Re-merging a
    batch, or any rows already present, changes nothing, and batches merged
    in any order give the same table.  Only the key range of the batch is read
    back from the table: files are written sorted by key, so their min/max
    statistics skip everything outside that range.  Returns the number of
    rows the batch contributed.
    """
    spark = batch.sparkSession
    rows = distinct_rows(batch, key)
    existing = read_existing(spark, path, batch.schema)
    if existing is not None:
        lo, hi = rows.agg(F.min(key), F.max(key)).first()
        if lo is None:
            return 0
        present = existing.select(key).filter(F.col(key).between(lo, hi))
        rows = rows.join(present, key, "left_anti")
    rows = rows.cache()
    n = rows.count()
    if n or existing is None:
        rows.sortWithinPartitions(key).write.mode("append").parquet(path)
    rows.unpersist()
    return n
