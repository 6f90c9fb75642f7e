"""Repeated runs of lines, found by winnowing.

Of every ``run`` consecutive lines the one with the smallest hash is a
fingerprint, so any run of that length that two documents share has a common
fingerprint.  Only fingerprints that occur twice are looked at: the lines on both
sides of them are compared, and later occurrences of a run are deleted.

One or two lines are a run too when they hold many words, so that a long passage
is found however few lines it stands on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.llm import text as X
from gridsentry.session import cut_lineage

RUN = 3
LONG_WORDS = 50


def _fingerprints(docs: DataFrame, run: int) -> DataFrame:
    """One row per fingerprint: its hash, document and the lines around it
    (number and hash), as far as a run that holds it can reach."""

    def search(batches):
        for batch, block in X.blocks(batches):
            starts, ends = block.lines()
            owner = np.repeat(np.arange(block.docs), 1 + block.per_doc(block.data == 10))
            number = np.arange(len(owner)) - np.searchsorted(owner, owner)
            words = np.concatenate([[0], np.cumsum(~X.SPACE[block.data])])
            worded = words[ends] > words[starts]
            lines, owner, number = block.hash(starts, ends)[worded], owner[worded], number[worded]
            n = len(lines)
            if n < run:
                continue
            windows = np.lib.stride_tricks.sliding_window_view(lines, run)
            whole = owner[:n - run + 1] == owner[run - 1:]
            chosen = np.unique((np.arange(len(windows)) + windows.argmin(axis=1))[whole])
            offsets = X.group_offsets(owner, block.docs)
            low = np.maximum(chosen - run + 1, offsets[owner[chosen]])
            high = np.minimum(chosen + run, offsets[owner[chosen] + 1])
            bounds = np.concatenate([[0], np.cumsum(high - low)])
            at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - low, high - low)
            offsets = pa.array(bounds, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner[chosen])), pa.array(lines[chosen].view(np.int64)),
                 pa.ListArray.from_arrays(offsets, pa.array(number[at])),
                 pa.ListArray.from_arrays(offsets, pa.array(lines[at].view(np.int64)))],
                names=["doc_id", "fingerprint", "numbers", "lines"])

    rows = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(search, "doc_id long, fingerprint long, numbers array<long>, lines array<long>")


def _long_runs(docs: DataFrame, run: int, long_words: int) -> DataFrame:
    """Every run of fewer than ``run`` lines with at least ``long_words`` words:
    its document, hash and line numbers."""

    def search(batches):
        for batch, block in X.blocks(batches):
            starts, ends = block.lines()
            owner = np.repeat(np.arange(block.docs), 1 + block.per_doc(block.data == 10))
            number = np.arange(len(owner)) - np.searchsorted(owner, owner)
            begins = block.runs(~X.SPACE)[0]
            words = np.searchsorted(begins, ends) - np.searchsorted(begins, starts)
            worded = words > 0
            lines, owner, number = block.hash(starts, ends)[worded], owner[worded], number[worded]
            total = np.concatenate([[0], np.cumsum(words[worded])])
            for size in range(1, min(run, len(lines) + 1)):
                at = np.arange(len(lines) - size + 1)
                at = at[(owner[at] == owner[at + size - 1]) & (total[at + size] - total[at] >= long_words)]
                key = np.zeros(len(at), np.uint64)
                for k in range(size):
                    key = X.mix(key + lines[at + k])
                numbers = pa.array(number[at[:, None] + np.arange(size)].ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(owner[at])), pa.array(key.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * size, pa.int32()), numbers)],
                    names=["doc_id", "run", "numbers"])

    rows = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(search, "doc_id long, run long, numbers array<long>")


def repeated_runs(docs: DataFrame, run: int = RUN, long_words: int = LONG_WORDS) -> DataFrame:
    """``doc_id`` and ``line`` (from 0) of every line in a run that also stands
    earlier: in a document of smaller id, or further up in the same one.  A run is
    ``run`` or more lines, or fewer that hold at least ``long_words`` words together.

    Lines without a word are passed over and never deleted.  Null texts and
    documents without an id have no runs.  Copies of a row count as one document.
    """
    found = cut_lineage(_fingerprints(docs, run))
    several = (found.groupBy("fingerprint")
               .agg(F.min(F.struct("doc_id", "numbers")).alias("x"), F.max(F.struct("doc_id", "numbers")).alias("y"))
               .filter("x < y").select("fingerprint"))
    starts = F.sequence(F.lit(0), F.size("lines") - run)
    runs = (found.join(several, "fingerprint").filter(F.size("lines") >= run)
            .select("doc_id", "numbers", "lines", F.explode(starts).alias("at"))
            .select("doc_id", F.xxhash64(F.slice("lines", F.col("at") + 1, F.lit(run))).alias("run"),
                    F.slice("numbers", F.col("at") + 1, F.lit(run)).alias("numbers")))
    runs = cut_lineage(runs.union(_long_runs(docs, run, long_words)).distinct())
    first = (runs.groupBy("run").agg(F.min(F.struct("doc_id", "numbers")).alias("first"),
                                     F.max(F.struct("doc_id", "numbers")).alias("last")).filter("first < last"))
    return (runs.join(first, "run").filter(F.struct("doc_id", "numbers") != F.col("first"))
            .select("doc_id", F.explode("numbers").alias("line")).distinct())
