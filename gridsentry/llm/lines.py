"""Removing numbered lines from documents."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_lines(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """``docs`` with the lines listed in ``marked`` (doc_id, line from 0) deleted
    from ``text``.  Other columns stay; so does a text without marked lines."""
    lists = marked.groupBy("doc_id").agg(F.collect_set(F.col("line").cast("long")).alias("_lines"))
    names = docs.columns
    joined = docs.join(lists, "doc_id", "left").select(*names, "_lines")

    def run(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, drop in enumerate(batch.column("_lines").to_pylist()):
                if drop and texts[i] is not None:
                    gone = set(drop)
                    texts[i] = "\n".join(x for n, x in enumerate(texts[i].split("\n")) if n not in gone)
            columns = [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return joined.mapInArrow(run, docs.schema)
