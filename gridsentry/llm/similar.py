"""Classes of texts with nearly the same word shingles.

Two texts are linked when the Jaccard similarity of their sets of five-word
shingles reaches a threshold; classes are the connected components.  Candidates
come from shared MinHash keys and every link is confirmed on the full sets.

A key shared by m texts first yields m - 1 candidates, each text with the one
that shares most keys with others (usually the original), so a large group of
near copies costs in proportion to its size.  Texts that share a key but ended up
in different classes are then compared directly, so that no link is lost; pairs
that can't reach the threshold by bitmaps of their shingles are never made.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsentry.llm import text as X
from gridsentry.operators.components import connected_components
from gridsentry.session import cut_lineage

SHINGLE = 5
PERCENT = 75
BITMAP = 512


def shingle_sets(block: X.Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct five-word shingles of each text, with offsets."""
    starts, ends = block.runs(~X.SPACE)
    offsets = X.group_offsets(block.doc_of(starts), block.docs)
    return X.distinct(*X.shingles(block.hash(starts, ends), offsets, SHINGLE))


def sketch(texts: DataFrame, collections: int, rows: int, keep: list[str]) -> DataFrame:
    """``keep`` with ``n_shingles`` and ``sketch``: one hash per collection of
    ``rows`` MinHash values (null for a text without words)."""
    factors = X.odd_numbers(collections * rows, 37)

    def compute(_, block):
        values, offsets = shingle_sets(block)
        sizes = np.diff(offsets)
        full = np.flatnonzero(sizes)
        made = np.zeros((len(full), collections), np.uint64)
        for i, factor in enumerate(factors if len(full) else ()):
            lowest = np.minimum.reduceat(values * factor, offsets[full])
            made[:, i // rows] = X.mix(made[:, i // rows] + lowest)
        bounds = np.concatenate([[0], np.cumsum(np.where(sizes > 0, collections, 0))])
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(made.ravel().view(np.int64)),
                                         mask=pa.array(sizes == 0))
        return [pa.array(sizes), lists]

    return X.annotate(texts, "text", "n_shingles long, sketch array<long>", compute, keep, lower=True)


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough."""
    a = texts.select(F.col("text_key").alias("a"), F.col("text").alias("text"))
    b = texts.select(F.col("text_key").alias("b"), F.col("text").alias("other"))

    def run(batches):
        for batch, block in X.blocks(batches, "text", lower=True):
            others = next(X.blocks(iter([batch]), "other", lower=True, limit=1 << 62))[1]
            mine, offsets = shingle_sets(block)
            theirs, other_offsets = shingle_sets(others)
            row = np.arange(block.docs)
            owner = np.concatenate([np.repeat(row, np.diff(offsets)), np.repeat(row, np.diff(other_offsets))])
            salt = X.mix(np.arange(1, block.docs + 1, dtype=np.uint64))
            shared = X.repeated(np.concatenate([mine, theirs]) ^ salt[owner])
            both = np.bincount(owner[shared], minlength=block.docs) // 2
            union = np.diff(offsets) + np.diff(other_offsets) - both
            yield batch.select(["a", "b"]).filter(pa.array(100 * both >= PERCENT * union))

    return pairs.join(a, "a").join(b, "b").select("a", "b", "text", "other").mapInArrow(run, "a long, b long")


def _close_in_size(a: str, b: str) -> Column:
    """Without this, two sets can't be similar enough."""
    return ((100 * F.least(a, b) >= PERCENT * F.greatest(a, b)))


def _bitmaps(texts: DataFrame) -> DataFrame:
    """``text_key`` and ``bits`` of each text: every shingle flips one of 512 bits.

    Two texts differ in no more bits than there are shingles that only one of them
    has, so the bits rule out most pairs of a large group before they are made."""

    def run(batches):
        for batch, block in X.blocks(batches, "text", lower=True):
            values, offsets = shingle_sets(block)
            owner = np.repeat(np.arange(block.docs), np.diff(offsets))
            at = (X.mix(values) >> np.uint64(64 - BITMAP.bit_length() + 1)).astype(np.int64)
            odd = np.bincount(owner * BITMAP + at, minlength=block.docs * BITMAP) % 2 == 1
            bits = np.packbits(odd, bitorder="little").view("<i8")
            lists = pa.ListArray.from_arrays(pa.array(np.arange(block.docs + 1) * (BITMAP // 64), pa.int32()), pa.array(bits))
            yield pa.RecordBatch.from_arrays([batch.column("text_key"), lists], names=["text_key", "bits"])

    return texts.select("text_key", "text").mapInArrow(run, "text_key long, bits array<long>")


def _may_be_similar() -> Column:
    """Without this, two sets can't be similar enough: at a similarity of p percent,
    (100 - p) / (100 + p) of their shingles together are in one of them only."""
    differ = sum((F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("bits_b")[i])) for i in range(BITMAP // 64)), F.lit(0))
    return (100 + PERCENT) * differ <= (100 - PERCENT) * (F.col("n_shingles") + F.col("n_shingles_b"))


def table_key(parts: list[int]) -> Column:
    """The key of the table that combines these collections of a ``sketch``; its
    lowest four bits name the last of them."""
    key = F.xxhash64(*[F.lit(i) for i in parts], *[F.col("sketch")[i] for i in parts])
    return key.bitwiseAND(F.lit(~15)).bitwiseOR(F.lit(parts[-1]))


def _meet_here_first(collections: int, together: int) -> Column:
    """Whether no earlier table holds both texts, so that a pair is made only once."""
    last = F.col("key").bitwiseAND(F.lit(15))
    same = sum((((F.col("short")[i] == F.col("short_b")[i]) & (last > i)).cast("int") for i in range(collections)), F.lit(0))
    return same == together - 1


def similar_classes(keyed: DataFrame, sketches: DataFrame, collections: int, together: int,
                    fetch: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Classes of similar texts: ``text_key`` and ``class_key`` for every text
    that is linked to another.

    ``keyed`` has a row (key, text_key, n_shingles) per text and MinHash key, a
    ``table_key`` of ``together`` out of all ``collections``; ``sketches`` has the
    ``sketch`` of every text_key.
    ``fetch`` returns the texts (text_key, text) of the text keys it is given, each
    once or more; it is asked once, for texts that share a key with another.
    """
    # Counted in place, so that the keys are moved once.
    size = F.count(F.lit(1)).over(Window.partitionBy("key"))
    members = cut_lineage(keyed.withColumn("size", size).filter("size > 1"))
    company = members.groupBy("text_key").agg(F.sum("size").alias("company"))
    centre = (members.join(company, "text_key").groupBy("key")
              .agg(F.max(F.struct("company", "text_key", "n_shingles")).alias("centre")))
    members = cut_lineage(members.join(centre, "key"))
    first = cut_lineage(members.filter(F.col("text_key") != F.col("centre.text_key"))
                        .filter(_close_in_size("n_shingles", "centre.n_shingles"))
                        .select(F.least("text_key", "centre.text_key").alias("a"),
                                F.greatest("text_key", "centre.text_key").alias("b")).distinct())
    # Persisted rows stay dealt out by text key, so the joins below don't move them again.
    texts = fetch(members.select("text_key").distinct()).repartition("text_key").persist(StorageLevel.MEMORY_AND_DISK)
    links = cut_lineage(_confirmed(first, texts))
    classes = connected_components(links, "a", "b")

    named = (members.join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
             .select("key", "text_key", "n_shingles", F.coalesce("component", "text_key").alias("class")))
    mixed = (named.groupBy("key").agg(F.min("class").alias("x"), F.max("class").alias("y"))
             .filter("x < y").select("key"))
    named = cut_lineage(named.join(mixed, "key"))
    bits = _bitmaps(texts.join(named.select("text_key").distinct(), "text_key", "left_semi")).dropDuplicates(["text_key"])
    # Half of each hash is enough to tell whether two are equal.
    short = F.transform("sketch", lambda x: x.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")).alias("short")
    bits = cut_lineage(bits.join(sketches.select("text_key", short), "text_key"))
    named = named.join(bits, "text_key")
    other = named.select("key", *[F.col(c).alias(f"{c}_b") for c in ("text_key", "n_shingles", "class", "bits", "short")])
    rest = (named.join(other, "key").filter("class < class_b").filter(_close_in_size("n_shingles", "n_shingles_b"))
            .filter(_may_be_similar()).filter(_meet_here_first(collections, together))
            .select(F.least("text_key", "text_key_b").alias("a"), F.greatest("text_key", "text_key_b").alias("b"))
            .distinct().join(first, ["a", "b"], "left_anti"))
    rest = cut_lineage(rest)
    if not rest.isEmpty():
        more = cut_lineage(_confirmed(rest, texts))
        if not more.isEmpty():
            known = classes.select(F.col("component").alias("a"), F.col("node").alias("b"))
            classes = connected_components(known.union(more), "a", "b")
    texts.unpersist()
    return classes.select(F.col("node").alias("text_key"), F.col("component").alias("class_key"))
