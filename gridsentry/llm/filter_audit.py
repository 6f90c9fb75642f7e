"""What each filter of a chain removes, in every possible order.

Every document gets a mask with one bit per failed filter; all figures follow from
counts per mask.  Whether a text stands in an earlier document is found with radix
tries: texts are spread over tasks by ranges of a prefix, which is longer where many
texts start alike, and every task puts its whole texts into a compressed trie that
keeps the smallest id at each end.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsentry.llm import text as X

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_UPPER_PERCENT = 10
FILTERS = "ABCDE"
# Texts that share a prefix of these many characters are told apart by the next one.
PREFIXES = [16, 64, 256, 1024, 4096, 16384]
CROWDED = 2_000
HELD_BYTES = 32 << 20

_UPPER = np.isin(np.arange(256), np.arange(0x41, 0x5B))
_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#$%&*|"])


def failed_filters(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``docs`` and ``mask``: bit 0 for fewer than 100 words,
    1 for under 80 % distinct words, 2 for over 10 % capitals, 3 for a symbol."""

    def compute(_, block):
        starts, ends = block.runs(~X.SPACE)
        offsets = X.group_offsets(block.doc_of(starts), block.docs)
        words = np.diff(offsets)
        distinct = np.diff(X.distinct(block.hash(starts, ends), offsets)[1])
        characters = block.per_doc((block.data & 0xC0) != 0x80)
        failed = [words < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PERCENT * words,
                  100 * block.per_doc(_UPPER[block.data]) > MAX_UPPER_PERCENT * characters,
                  block.per_doc(_SYMBOL[block.data]) > 0]
        return [pa.array(sum(f.astype(np.int32) << i for i, f in enumerate(failed)), pa.int32())]

    return X.annotate(docs, "text", "mask int", compute, keep)


class Trie:
    """A compressed radix trie of byte strings: each edge holds a whole stretch."""

    __slots__ = ("label", "edges", "value")

    def __init__(self, label: bytes = b"", value=None):
        self.label, self.value = label, value
        self.edges: dict[int, Trie] = {}

    def add(self, text: bytes, value) -> None:
        """Put ``text`` in, and keep the smaller of its values."""
        node, at = self, 0
        while at < len(text):
            edge = node.edges.get(text[at])
            if edge is None:
                node.edges[text[at]] = Trie(text[at:], value)
                return
            same = len(edge.label)
            if not text.startswith(edge.label, at):
                same = _shared(edge.label, text, at)
                upper = Trie(edge.label[:same])
                edge.label = edge.label[same:]
                upper.edges[edge.label[0]] = edge
                node.edges[text[at]] = edge = upper
            node, at = edge, at + same
        node.value = value if node.value is None else min(node.value, value)

    def values(self):
        """The value of every text in the trie."""
        open_nodes = [self]
        while open_nodes:
            node = open_nodes.pop()
            open_nodes.extend(node.edges.values())
            if node.value is not None:
                yield node.value


def _shared(label: bytes, text: bytes, at: int) -> int:
    """How many first bytes of ``label`` stand in ``text`` from ``at`` on."""
    low, high = 0, len(label)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


def _crowded_prefixes(texts: DataFrame, crowded: int) -> set[str]:
    """Prefixes with which more than ``crowded`` rows start, unless all of them hold
    the same text.  There are at most ``rows / crowded`` of each length."""
    found: set[str] = set()
    rest = texts
    for size in PREFIXES:
        same = F.min("text_key") == F.max("text_key")
        heavy = (rest.groupBy(F.left("text", F.lit(size)).alias("prefix"))
                 .agg(F.count(F.lit(1)).alias("n"), same.alias("same"))
                 .filter((F.col("n") > crowded) & ~F.col("same") & (F.length("prefix") == size)).select("prefix"))
        rows = [r.prefix for r in heavy.collect()]
        if not rows:
            break
        found.update(rows)
        longer = texts.sparkSession.createDataFrame([(r,) for r in rows], "prefix string")
        rest = texts.join(F.broadcast(longer), F.left("text", F.lit(size)) == F.col("prefix"), "left_semi")
    return found


def first_holders(docs: DataFrame, crowded: int | None = None) -> DataFrame:
    """``doc_id`` and ``text_key`` (hash of the text) of the document with the smallest
    id for every distinct text.  A null text is empty; rows without an id are passed
    over.  ``crowded`` is the number of rows from which a prefix is made longer
    (default: a tenth of a partition's share, 2,000 at least)."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = (docs.filter("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("text_key", F.xxhash64("text")))
    if crowded is None:
        crowded = max(CROWDED, docs.count() // parts // 10)
    long_prefixes = _crowded_prefixes(texts, crowded)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def range_key(text: str) -> str:
        for size in PREFIXES:
            if text[:size] not in long_prefixes:
                return text[:size]
        return text

    def collapse(batches):
        """Each text once, with its smallest id, as far as memory allows."""
        held: dict[str, tuple] = {}
        size = 0

        def release(names):
            rows = [(range_key(t), t, *v) for t, v in held.items()]
            held.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), [pa.string(), pa.string(), names.field("doc_id").type,
                                                            pa.int64()])],
                names=["prefix", "text", "doc_id", "text_key"])

        for batch in batches:
            for doc_id, text, key in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "text_key"))):
                known = held.get(text)
                if known is None:
                    size += len(text)
                if known is None or doc_id < known[0]:
                    held[text] = (doc_id, key)
                if size > HELD_BYTES:
                    yield release(batch.schema)
                    size = 0
            schema = batch.schema
        if held:
            yield release(schema)

    def search(batches):
        trie = Trie()
        schema = None
        for batch in batches:
            schema = batch.schema
            for text, doc_id, key in zip(*(batch.column(c).to_pylist() for c in ("text", "doc_id", "text_key"))):
                trie.add(text.encode(), (doc_id, key))
        found = list(trie.values())
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], schema.field("doc_id").type),
                 pa.array([f[1] for f in found], pa.int64())], names=["doc_id", "text_key"])

    spread = texts.mapInArrow(collapse, f"prefix string, text string, doc_id {kind}, text_key long")
    return (spread.repartitionByRange(parts, "prefix").select("text", "doc_id", "text_key")
            .mapInArrow(search, f"doc_id {kind}, text_key long"))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang", crowded: int | None = None) -> DataFrame:
    """What every filter does at every place of every order, per value of ``part``.

    The filters: A fails texts of fewer than 100 words, B those with under 80 %
    distinct words, C those with over 10 % capitals among their characters, D those
    with one of ``#$%&*|``, and E those that a document of smaller id holds as well.
    One row per part (null: empty string), ``filter_order`` and ``step``, with counts
    of documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing,
    but removed before), ``unique_fails`` (failing this filter alone), ``good_lost``
    and ``toxic_lost`` (removed here with the label quality or toxic 1), and
    ``shapley``, what the filter removes over all orders together.

    A null text is empty.  A row without an id never fails E; of repeated rows with
    one id none fails E because of another.  Repeated labels count once, as 1 if any
    of them is 1.  Without documents there are no rows.
    """
    first = first_holders(docs, crowded).distinct().withColumn("first", F.lit(True))
    marked = (labels.filter("doc_id is not null").groupBy("doc_id")
              .agg(F.max((F.coalesce("quality", F.lit(0)) == 1).cast("int")).alias("good"),
                   F.max((F.coalesce("toxic", F.lit(0)) == 1).cast("int")).alias("toxic")))
    rows = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text",
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    again = F.col("doc_id").isNotNull() & F.col("first").isNull()
    counts = (failed_filters(rows, ["doc_id", "part", "text_key"])
              .join(first, ["doc_id", "text_key"], "left").join(marked, "doc_id", "left")
              .groupBy("part", (F.col("mask") + F.when(again, 16).otherwise(0)).alias("mask"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")))

    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    steps = (counts.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("letter", F.substr("filter_order", "step", F.lit(1))))
    own = sum(F.when(F.col("letter") == c, 1 << i).otherwise(0) for i, c in enumerate(FILTERS))
    before = sum(F.when(F.instr("filter_order", c) < F.col("step"), 1 << i).otherwise(0) for i, c in enumerate(FILTERS))
    fails, gone = F.col("mask").bitwiseAND(own) > 0, F.col("mask").bitwiseAND(before) > 0

    def total(condition, value="n"):
        return F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0)).cast("long")

    return (steps.groupBy("part", "filter_order", "step", "letter")
            .agg(total(~gone & ~fails).alias("kept"), total(~gone & fails).alias("removed"),
                 total(gone & fails).alias("redundant"), total(F.col("mask") == own).alias("unique_fails"),
                 total(~gone & fails, "good").alias("good_lost"), total(~gone & fails, "toxic").alias("toxic_lost"))
            .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter"))).drop("letter"))
