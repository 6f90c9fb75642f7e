"""Tables that streaming jobs keep current from ``foreachBatch``, without growing.

Every micro-batch has a number, and replaces one folder with what it writes.  A batch
that is run again after a restart rewrites the same folder, so tables are exactly once.

* **Snapshots** hold a whole view.  They take turns in a few folders, so a reader has
  several batches of time before the one it reads is replaced.
* **Keyed tables** get the changed keys of each batch.  Now and then these are merged
  into one table of the newest row per key; a reader takes that and what came since.
* **Appended tables** get rows that no other batch writes, in a folder per batch.

Snapshots and keyed updates carry a row that only says which batch wrote them, so an
empty one is recognised too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

VERSION = "version"
SNAPSHOTS = 8
# Batches between two merges of a keyed table.
MERGE_EVERY = 32


def _missing(exc: AnalysisException) -> bool:
    text = str(exc)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text or \
        "UNABLE_TO_INFER_SCHEMA" in text


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows below ``path``, empty if nothing was ever written there.  Files that
    are replaced meanwhile belong to the oldest folder and are passed over."""
    try:
        return spark.read.option("ignoreMissingFiles", "true").schema(schema).parquet(path).select(*schema.names)
    except AnalysisException as exc:
        if _missing(exc):
            return spark.createDataFrame([], schema)
        raise


def _marked(schema: StructType) -> StructType:
    return StructType([*schema.fields]).add("_batch", "long").add("_rows", "boolean")


def _put(df: DataFrame, folder: str, batch_id: int) -> None:
    """Replace ``folder`` by the rows of a batch and the row that names the batch."""
    batch = F.lit(batch_id).cast("long").alias("_batch")
    name = df.sparkSession.range(1).select(batch, F.lit(False).alias("_rows"))
    (df.select("*", batch, F.lit(True).alias("_rows")).unionByName(name, allowMissingColumns=True)
     .write.mode("overwrite").parquet(folder))


# -------------------------------------------------------------------- snapshots

def write_snapshot(df: DataFrame, table: str, batch_id: int) -> None:
    _put(df, f"{table}/slot={batch_id % SNAPSHOTS}", batch_id)


def read_snapshot(spark: SparkSession, table: str, batch_id: int, schema: StructType) -> DataFrame:
    """The view as ``batch_id`` left it; empty before the first batch."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    rows = _read(spark, f"{table}/slot={batch_id % SNAPSHOTS}", _marked(schema))
    return rows.filter((F.col("_batch") == batch_id) & F.col("_rows")).select(*schema.names)


def latest_snapshot(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Rows of the newest snapshot."""
    rows = _read(spark, table, _marked(schema))
    newest = rows.agg(F.max("_batch").alias("_newest"))
    return (rows.join(F.broadcast(newest), F.col("_batch") == F.col("_newest")).filter("_rows")
            .select(*schema.names))


# ----------------------------------------------------------------- keyed tables

def write_updates(df: DataFrame, table: str, batch_id: int, keys: Sequence[str]) -> None:
    """Store the changed keys of a batch, and merge when it is time.

    Folders are kept for twice as long as a merge takes to come round, and merges take
    turns in two folders, so a batch that is run again finds all it needs.
    """
    spark, schema = df.sparkSession, df.schema
    _put(df, f"{table}/updates/slot={batch_id % (2 * MERGE_EVERY)}", batch_id)
    if (batch_id + 1) % MERGE_EVERY == 0:
        turn = batch_id // MERGE_EVERY % 2
        before = _read(spark, f"{table}/merged/slot={1 - turn}", _marked(schema))
        _put(_newest_per_key(before, _updates(spark, table, schema).filter(F.col("_batch") <= batch_id), keys, schema),
             f"{table}/merged/slot={turn}", batch_id)


def _updates(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    return _read(spark, f"{table}/updates", _marked(schema))


def _newest_per_key(merged: DataFrame, updates: DataFrame, keys: Sequence[str], schema: StructType) -> DataFrame:
    last = merged.agg(F.coalesce(F.max("_batch"), F.lit(-1)).alias("_merged"))
    since = updates.join(F.broadcast(last), F.col("_batch") > F.col("_merged"))
    whole = merged.join(F.broadcast(last), F.col("_batch") == F.col("_merged"))
    w = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
    return (whole.unionByName(since).filter("_rows").withColumn("_r", F.row_number().over(w)).filter("_r = 1")
            .select(*schema.names))


def latest_per_key(spark: SparkSession, table: str, schema: StructType, keys: Sequence[str],
                   before: int | None = None) -> DataFrame:
    """For each key, its row from the newest batch that changed it, or from the newest
    one before the batch ``before``."""
    earlier = F.lit(True) if before is None else F.col("_batch") < before
    return _newest_per_key(_read(spark, f"{table}/merged", _marked(schema)).filter(earlier),
                           _updates(spark, table, schema).filter(earlier), keys, schema)


# -------------------------------------------------------------- appended tables

def append_rows(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table}/{VERSION}={batch_id}")


def all_rows(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """What all batches appended."""
    return _read(spark, table, schema)
