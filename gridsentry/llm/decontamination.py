"""Benchmark passages inside documents, found by a prefix-filtered set join.

Every benchmark item is cut into windows of ``WINDOW`` consecutive words.  An
exact copy of a window must hold each of its words, so its rarest word alone is
a sufficient prefix: documents are joined on that word only.  A candidate must
then fit between the document's first and last word (the positional and length
bounds), and is verified word by word.

Word frequencies are counted over all documents.  Window tables are sent to the
tasks in blocks of bounded size, one pass over the documents per block, so a
benchmark of any size can be searched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.llm import text as X
from gridsentry.session import cut_lineage

WINDOW = 10
BLOCK_WINDOWS = 200_000
CANDIDATES_AT_ONCE = 1_000_000
FOUND = ("n_words long, n_hit long, spans array<struct<start: long, end: long>>, "
         "items array<string>")


def _words(block: X.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word starts, ends and hashes, and each document's offsets among them."""
    starts, ends = block.runs(X.ALNUM)
    return starts, ends, block.hash(starts, ends), X.group_offsets(block.doc_of(starts), block.docs)


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """One row per window: item, place in the item, word hashes."""

    def run(batches):
        for batch, block in X.blocks(batches, "text", lower=True):
            _, _, words, offsets = _words(block)
            counts = np.diff(offsets)
            made = np.where(counts > WINDOW, counts - WINDOW + 1, np.minimum(counts, 1))
            owner = np.repeat(np.arange(block.docs), made)
            at = np.arange(len(owner)) - np.repeat(np.cumsum(made) - made, made)
            first = offsets[owner] + at
            size = np.minimum(counts[owner], WINDOW)
            bounds = np.concatenate([[0], np.cumsum(size)])
            inside = np.arange(bounds[-1]) - np.repeat(bounds[:-1], size)
            listed = words[np.repeat(first, size) + inside].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(owner)), pa.array(at),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(listed))],
                names=["item_id", "at", "words"])

    return (benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
            .mapInArrow(run, "item_id string, at long, words array<long>"))


def _count_words(docs: DataFrame, text: str, vocabulary: np.ndarray) -> DataFrame:
    """How often each word of the sorted ``vocabulary`` stands in the documents."""

    def run(batches):
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for _, block in X.blocks(batches, text, lower=True):
            words = _words(block)[2].view(np.int64)
            at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
            counts += np.bincount(np.where(vocabulary[at] == words, at, len(vocabulary)),
                                  minlength=len(counts))
        found = np.flatnonzero(counts[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary[found]), pa.array(counts[found])],
                                         names=["word", "n"])

    return docs.select(text).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _with_prefix(docs: DataFrame, text: str, windows: DataFrame) -> DataFrame:
    """``windows`` with the place and hash of each one's rarest word."""
    spark = docs.sparkSession
    listed = cut_lineage(windows.select(F.explode("words").alias("word")).distinct())
    blocks = -(-listed.count() // (10 * BLOCK_WINDOWS))
    counts = None
    for b in range(blocks):
        part = listed.filter(F.pmod("word", F.lit(blocks)) == b).toArrow()
        counted = _count_words(docs, text, np.sort(part.column("word").to_numpy()))
        counts = counted if counts is None else counts.union(counted)
    if counts is None:
        counts = spark.createDataFrame([], "word long, n long")
    places = windows.select("window", F.posexplode("words").alias("place", "word"))
    rarest = (places.join(counts, "word", "left").groupBy("window")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "place")).alias("p")))
    return (windows.join(rarest, "window")
            .select("item_id", "words", F.col("p.word").alias("prefix"), F.col("p.place").alias("place")))


class _WindowTable:
    """Windows sorted by prefix word, as flat arrays."""

    def __init__(self, rows: pa.Table):
        prefix = rows.column("prefix").to_numpy()
        order = np.argsort(prefix, kind="stable")
        self.prefix = prefix[order]
        self.place = rows.column("place").to_numpy()[order].astype(np.int64)
        lists = rows.column("words").combine_chunks()
        lengths = np.diff(lists.offsets.to_numpy())
        self.size = lengths[order].astype(np.int64)
        self.words = np.zeros((len(order), WINDOW), np.int64)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        self.words[owner, np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = \
            lists.flatten().to_numpy()
        self.words = self.words[order]
        self.items, self.item = np.unique(
            np.array(rows.column("item_id").fill_null("").to_pylist(), object)[order], return_inverse=True)

    def find(self, words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All windows that occur: their first word's position and their row."""
        if not len(self.prefix):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        left = np.searchsorted(self.prefix, words, side="left")
        known = np.flatnonzero((left < len(self.prefix))
                               & (self.prefix[np.minimum(left, len(self.prefix) - 1)] == words))
        count = np.searchsorted(self.prefix, words[known], side="right") - left[known]
        total = np.cumsum(count)
        starts, rows = [], []
        begin = 0
        while begin < len(known):
            base = total[begin] - count[begin]
            end = max(begin + 1, int(np.searchsorted(total, base + CANDIDATES_AT_ONCE, side="right")))
            n = count[begin:end]
            at = np.repeat(known[begin:end], n)
            row = (np.repeat(left[known[begin:end]], n) + np.arange(len(at))
                   - np.repeat(np.cumsum(n) - n, n))
            first = at - self.place[row]
            doc = np.searchsorted(offsets, at, side="right") - 1
            fits = (first >= offsets[doc]) & (first + self.size[row] <= offsets[doc + 1])
            first, row = first[fits], row[fits]
            for k in range(WINDOW):
                inside = self.size[row] > k
                same = ~inside | (words[np.minimum(first + k, len(words) - 1)] == self.words[row, k])
                first, row = first[same], row[same]
            starts.append(first)
            rows.append(row)
            begin = end
        if not starts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate(starts), np.concatenate(rows)


def _lists(values: pa.Array, owners: np.ndarray, n: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(X.group_offsets(owners, n), pa.int32()), values)


def _spans(block: X.Block, starts, ends, offsets, hit) -> pa.Array:
    """Maximal runs of hit words as byte ranges of each text."""
    at = np.arange(len(hit))
    first, last = np.zeros(len(hit) + 1, bool), np.zeros(len(hit) + 1, bool)
    first[offsets[:-1]] = last[offsets[1:]] = True
    begin = np.flatnonzero(hit & (first[:-1] | ~np.concatenate([[False], hit[:-1]])))
    finish = np.flatnonzero(hit & (last[1:] | ~np.concatenate([hit[1:], [False]])))
    owner = np.searchsorted(offsets, at[begin], side="right") - 1
    origin = block.offsets[owner]
    ranges = pa.StructArray.from_arrays(
        [pa.array(starts[begin] - origin), pa.array(ends[finish] - origin)], names=["start", "end"])
    return _lists(ranges, owner, block.docs)


def _search(table: _WindowTable, first_pass: bool, last_pass: bool):
    """Mark the words and items that ``table`` finds, on top of earlier passes."""

    def compute(batch, block):
        starts, ends, words, offsets = _words(block)
        at, row = table.find(words.view(np.int64), offsets)
        hit = X.covered(at, at + table.size[row], len(words))
        doc = np.searchsorted(offsets, at, side="right") - 1
        pairs = np.unique(np.stack([doc, table.item[row]], axis=1), axis=0)
        items = _lists(pa.array(table.items[pairs[:, 1]], pa.string()), pairs[:, 0], block.docs)
        if not first_pass:
            hit |= batch.column("_hit").flatten().to_numpy(zero_copy_only=False)
            both = zip(items.to_pylist(), batch.column("_items").to_pylist())
            items = pa.array([sorted({*a, *b}) for a, b in both], pa.list_(pa.string()))
        if not last_pass:
            return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hit)), items]
        return [pa.array(np.diff(offsets)), pa.array(X.totals(hit, offsets)),
                _spans(block, starts, ends, offsets, hit), items]

    return compute


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                            keep: list[str] | None = None,
                            block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """``docs`` with what they share with the ``benchmark`` (item_id, text).

    Adds ``n_words`` and ``n_hit`` (long: words, and words inside an occurrence
    of an item's window), ``spans`` (merged hits as byte ranges of the text) and
    ``items`` (distinct ids, as text, of the items found).  Words are maximal
    runs of ASCII letters and digits and non-ASCII characters, ASCII letters
    lower-cased.  An item shorter than a window is one window; one without words
    matches nothing.  A null text has no words.  Items without an id are
    reported with an empty one.  Clashing columns of ``docs`` are replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep)
            if c not in ("n_words", "n_hit", "spans", "items")]
    windows = _item_windows(benchmark).withColumn("window", F.monotonically_increasing_id())
    ready = cut_lineage(_with_prefix(docs, text, cut_lineage(windows)))
    blocks = max(1, -(-ready.count() // block_windows))
    found = docs.select(*dict.fromkeys([*keep, text]))
    for b in range(blocks):
        table = _WindowTable(ready.filter(F.pmod(F.xxhash64("words"), F.lit(blocks)) == b).toArrow())
        last = b == blocks - 1
        fields = FOUND if last else "_hit array<boolean>, _items array<string>"
        found = X.annotate(found, text, fields, _search(table, b == 0, last),
                           keep if last else [*dict.fromkeys([*keep, text])], lower=True,
                           also=("_hit", "_items"))
    return found
