"""Byte strings that repeat across documents, found through sampled suffixes.

A string of ``LENGTH`` bytes is represented by the position inside it whose next
``GRAM`` bytes have the smallest hash.  Consecutive strings mostly share that
position, so about one suffix in twenty is indexed, with the whole stretch of text
that its strings cover.

Where the same stretch stands in an earlier document, all its strings repeat.
Where only a part of it is known from elsewhere, the strings are looked up one by
one; this happens at the edges of a repeated passage only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from gridsentry.llm import text as X
from gridsentry.llm.stretches import (BUCKETS, PACKED, STRETCH, STRING, pack, read_stretches, repeated_strings,
                                      shared_stretches)
from gridsentry.session import cut_lineage

LENGTH = 50
GRAM = 12
# Equal strings agree in this many bytes before or after those at their position.
SIDE = (LENGTH - GRAM) // 2


def _sampled_suffixes(docs: DataFrame) -> DataFrame:
    """The sampled suffixes with the strings that they represent, packed by bucket."""
    reach = LENGTH - GRAM + 1

    def run(batches):
        for batch, block in X.blocks(batches):
            n = len(block.data)
            at = np.arange(max(0, n - GRAM + 1))
            if n < LENGTH:
                continue
            grams = block.hash(at, at + GRAM)
            lowest = (grams >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
            width = 1
            while 2 * width <= reach:
                lowest = np.minimum(lowest[:-width], lowest[width:])
                width *= 2
            lowest = np.minimum(lowest[:len(lowest) - reach + width], lowest[reach - width:])
            chosen = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
            owner = np.repeat(np.arange(block.docs), np.diff(block.offsets))
            inside = np.flatnonzero(owner[:n - LENGTH + 1] == owner[LENGTH - 1:])
            if not len(inside):
                continue
            chosen = chosen[inside]
            first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
            start = inside[first]
            stop = inside[np.concatenate([first[1:], [len(inside)]]) - 1] + 1
            doc, at = owner[start], chosen[first]
            before, after = at - SIDE, at + GRAM + SIDE
            right = block.hash(at, np.minimum(after, n))
            left = block.hash(np.maximum(before, 0), at + GRAM)
            # The stretch with both sides, as far as the document goes.
            low = np.minimum(start, np.maximum(before, block.offsets[doc]))
            high = np.maximum(stop - 1 + LENGTH, np.minimum(after, block.offsets[doc + 1]))
            # A side that reaches into another document can't be the one that agrees.
            short, cut = before < block.offsets[doc], after > block.offsets[doc + 1]
            yield from pack(STRETCH, (grams[at] % np.uint64(BUCKETS)).astype(np.int64),
                            left=np.where(short, right, left), right=np.where(cut, left, right),
                            context=block.hash(low, high) >> np.uint64(32),
                            doc_id=batch.column("doc_id").to_numpy()[doc], start=start - block.offsets[doc],
                            split=np.clip(before + 1 - start, 0, stop - start), count=stop - start)

    return docs.mapInArrow(run, PACKED)


def _strings(docs: DataFrame, stretches: DataFrame) -> DataFrame:
    """Every string in the ``stretches`` of documents that aren't whole, packed by bucket."""

    def run(batches):
        for batch, block in X.blocks(batches):
            lists = batch.column("stretches")
            doc = np.repeat(np.arange(block.docs), np.diff(lists.offsets.to_numpy()))
            start, stop, whole, bucket = read_stretches(lists.flatten().to_numpy())
            count = np.where(whole, 0, stop - start)
            row = np.repeat(doc, count)
            at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - start, count)
            begin = at + block.offsets[row]
            yield from pack(STRING, np.repeat(bucket, count), string=block.hash(begin, begin + LENGTH),
                            doc_id=batch.column("doc_id").to_numpy()[row], start=at)

    return docs.join(stretches, "doc_id").select("doc_id", "text", "stretches").mapInArrow(run, PACKED)


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary) per
    document: its UTF-8 text without every byte that belongs to a 50-byte string
    which also starts in a document of smaller id.

    Strings are judged on the given texts, not on what is left of them.  A null
    text is empty.  Documents without an id keep their text and take part in no
    match; rows with equal ids count as one document.
    """
    if docs.schema["doc_id"].dataType != LongType():
        docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = docs.filter("doc_id is not null")
    # Read twice below; without this, all suffixes would be compared twice.
    stretches = cut_lineage(shared_stretches(_sampled_suffixes(known)).groupBy("doc_id")
                            .agg(F.collect_list("stretch").alias("stretches")))
    runs = (repeated_strings(_strings(known, stretches))
            .groupBy("doc_id").agg(F.collect_list("run").alias("runs")))

    def run(batches):
        for batch, block in X.blocks(batches):
            sizes = np.diff(block.offsets)
            removed, spans, kept = [], [], []
            for i, (stretches, single) in enumerate(zip(batch.column("stretches"), batch.column("runs"))):
                data = block.data[block.offsets[i]:block.offsets[i + 1]]
                if stretches.is_valid:
                    start, stop, whole, _ = read_stretches(stretches.values.to_numpy())
                    start, stop = start[whole], stop[whole]
                    if single.is_valid:
                        more = single.values.to_numpy()
                        start, stop = np.append(start, more >> 32), np.append(stop, more & 0xFFFFFFFF)
                    gone = X.covered(start, stop - 1 + LENGTH, len(data))
                    removed.append(int(gone.sum()))
                    spans.append(int((gone & ~np.concatenate([[False], gone[:-1]])).sum()))
                    data = data[~gone]
                else:
                    removed.append(0)
                    spans.append(0)
                kept.append(data.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    # The same join input as in _strings, so that Spark moves the texts once.
    listed = known.join(stretches, "doc_id", "left").join(runs, "doc_id", "left")
    return (listed.unionByName(docs.filter("doc_id is null"), allowMissingColumns=True)
            .mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
