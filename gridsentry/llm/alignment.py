"""Where two tokenizers cut the same text alike, and which of their tokens meet.

Token ends that both tokenizers share cut a text into groups.  A stretch of text
that starts and ends anywhere is described by a ``Fragment``: tokens before its
first shared end, closed groups, and tokens behind its last one.  Joining two
neighbouring fragments is associative, so a very long document is cut into byte
ranges that different tasks encode, and their fragments are joined as a tree.

Words repeat, so a block of short documents encodes each distinct word once.  How
often two ids meet is counted over the whole corpus: blocks send the pairs they
hold, with their counts, and receive the totals for those pairs alone.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from dataclasses import dataclass, field
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.llm import text as X
from gridsentry.session import cut_lineage, new_work_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
PART_BYTES = 1 << 16
BLOCK_BYTES = 4 << 20
FAN_IN = 8
# Spark reads the rows of a file together, and one block takes several megabytes.
BLOCKS_PER_FILE = 8
NONE = np.zeros(0, np.int64)

_BLANK = np.zeros(256, bool)
_BLANK[[*range(0x09, 0x0E), *range(0x1C, 0x21)]] = True


def _ends_blank(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the character before each position may be white space.  Characters
    that share their first bytes with a Unicode space count as well."""
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    third, second, last = padded[ends], padded[ends + 1], padded[ends + 2]
    wide = (third >= 0xE1) & (third <= 0xE3) & np.isin(second, [0x80, 0x81, 0x9A, 0xA0])
    return _BLANK[last] | (second == 0xC2) | wide


def word_starts(block: X.Block) -> np.ndarray:
    """Positions at which a text can be cut without changing its tokens: a space
    behind another character, and the start of each text."""
    spaces = np.flatnonzero(block.data == 0x20)
    spaces = spaces[~_ends_blank(block.data, spaces)]
    begins = block.offsets[:-1][np.diff(block.offsets) > 0]
    starts = np.zeros(len(block.data), bool)
    starts[spaces] = True
    starts[begins] = True
    return np.flatnonzero(starts)


@dataclass
class Tokens:
    """Token ids with the positions at which they end."""

    ids: np.ndarray
    ends: np.ndarray

    def between(self, low: int, high: int) -> Tokens:
        """The tokens that end behind ``low`` and not behind ``high``."""
        a, b = np.searchsorted(self.ends, [low, high], side="right")
        return Tokens(self.ids[a:b], self.ends[a:b])


class Encoders:
    """The two tokenizers, with the number of bytes behind every id."""

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        vocabulary = json.loads(byte_level)["model"]["vocab"]
        self.a_sizes = np.zeros(self.a.get_vocab_size(), np.int64)
        for token, i in vocabulary.items():
            self.a_sizes[i] = len(token)
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.b_sizes = np.array([
            1 if self.b.is_byte(i) else len(self.b.id_to_piece(i).replace("▁", " ").encode())
            for i in range(self.b.get_piece_size())])
        size = max(len(self.a_sizes), len(self.b_sizes))
        # Every id followed by each mark that can stand behind it.
        self.written = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(size)])
        self.size = size

    def _both(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        a = self.a.encode_batch_fast(texts, add_special_tokens=False)
        # The letter in front, one piece with the space it gets, keeps the text's own
        # first space as it is.
        b = self.b.encode([f"a{t}" for t in texts], num_threads=1)
        return [np.array(x.ids, np.int64) for x in a], [np.array(x[1:], np.int64) for x in b]

    def encode(self, words: pa.StringArray) -> tuple[Tokens, Tokens, np.ndarray, np.ndarray]:
        """The tokens of ``words``, each of which starts with a space, over all their
        bytes in a row; the new place of every word in that row; and where each
        place ends.  A word that does not come back from its tokens has none and
        takes no bytes."""
        sizes = np.diff(np.frombuffer(words.buffers()[1], np.int32)[:len(words) + 1]).astype(np.int64)
        ends = np.cumsum(sizes)
        data = np.frombuffer(words.buffers()[2], np.uint8)[:ends[-1]]
        block = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81))
        alone = _ends_blank(data, ends)
        alone[np.searchsorted(ends, block, side="right")] = True
        order = np.concatenate([np.flatnonzero(~alone), np.flatnonzero(alone)])
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        plain = words.filter(pa.array(~alone))
        a, b = self._both(["".join(plain.to_pylist())]) if len(plain) else ([], [])
        for one_a, one_b, size in zip(*self._both(words.filter(pa.array(alone)).to_pylist()), sizes[alone]):
            same = self.a_sizes[one_a].sum() == size and self.b_sizes[one_b].sum() == size
            a.append(one_a if same else NONE)
            b.append(one_b if same else NONE)
        if alone.any():
            kept = [self.a_sizes[x].sum() for x in a[-int(alone.sum()):]]
            sizes = np.concatenate([sizes[~alone], kept]).astype(np.int64)
        a, b = np.concatenate([NONE, *a]), np.concatenate([NONE, *b])
        return (Tokens(a, np.cumsum(self.a_sizes[a])), Tokens(b, np.cumsum(self.b_sizes[b])),
                place, np.cumsum(sizes))


@lru_cache(maxsize=2)
def _encoders(byte_level: str, pieces: bytes) -> Encoders:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoders(byte_level, pieces)


def shared_ends(a: Tokens, b: Tokens) -> np.ndarray:
    """Positions at which a token of both ends."""
    return np.intersect1d(a.ends, b.ends, assume_unique=True)


def links(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens whose bytes overlap, as ``id_a << 32 | id_b``, and where
    each overlap ends.  Both sides cover the same bytes."""
    ends = np.concatenate([a.ends, b.ends])
    ends.sort(kind="stable")
    ends = ends[np.concatenate([ends[1:] != ends[:-1], [True]])] if len(ends) else ends
    pairs = a.ids[np.searchsorted(a.ends, ends)] << 32 | b.ids[np.searchsorted(b.ends, ends)]
    return pairs, ends


def written_groups(a: Tokens, b: Tokens, closed: np.ndarray, encoders: Encoders) -> pa.StringArray:
    """One string per token, group by group: ids of the first tokenizer, then those
    of the second, with ``,`` inside, ``|`` between the two and ``;`` behind a group."""
    a_group, b_group = np.searchsorted(closed, a.ends), np.searchsorted(closed, b.ends)
    a_until = np.searchsorted(a.ends, closed, side="right")
    b_until = np.searchsorted(b.ends, closed, side="right")
    code = np.empty(len(a.ids) + len(b.ids), np.int64)
    b_before = np.concatenate([[0], b_until])[:-1] if len(closed) else NONE
    code[np.arange(len(a.ids)) + b_before[a_group]] = a.ids
    code[np.arange(len(b.ids)) + a_until[b_group]] = b.ids
    code[a_until - 1 + b_before] += encoders.size
    code[b_until - 1 + a_until] += 2 * encoders.size
    return encoders.written.take(pa.array(code))


def _bytes_of(strings: pa.StringArray) -> tuple[np.ndarray, memoryview]:
    """Offsets and bytes of a string array in a row."""
    offsets = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset:strings.offset + len(strings) + 1]
    return offsets, memoryview(strings.buffers()[2] or b"")


@dataclass
class Fragment:
    """A stretch of a document: open tokens, closed groups, open tokens.

    ``closes`` tells whether a shared end lies in the stretch; without one, all its
    tokens are in ``head``.  Open tokens are ``id << 32 | bytes``.
    """

    valid: bool = True
    closes: bool = False
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: bytes = b""
    pairs: np.ndarray = field(default_factory=lambda: NONE)
    times: np.ndarray = field(default_factory=lambda: NONE)
    head_a: np.ndarray = field(default_factory=lambda: NONE)
    head_b: np.ndarray = field(default_factory=lambda: NONE)
    tail_a: np.ndarray = field(default_factory=lambda: NONE)
    tail_b: np.ndarray = field(default_factory=lambda: NONE)


FRAGMENT = ("valid boolean, closes boolean, n_a long, n_b long, n_groups long, groups binary, pairs array<long>, "
            "times array<long>, head_a array<long>, head_b array<long>, tail_a array<long>, tail_b array<long>")
FIELDS = [f.split()[0] for f in FRAGMENT.split(", ")]


def _packed(tokens: Tokens, sizes: np.ndarray) -> np.ndarray:
    return tokens.ids << 32 | sizes[tokens.ids]


def _unpacked(packed: np.ndarray) -> Tokens:
    return Tokens(packed >> 32, np.cumsum(packed & 0xFFFFFFFF))


def _summed(pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(pairs, return_inverse=True)
    return distinct, np.bincount(at, times, len(distinct)).astype(np.int64)


def fragment_of(a: Tokens, b: Tokens, encoders: Encoders) -> Fragment:
    """The fragment of a stretch from the tokens that end in it."""
    shared = shared_ends(a, b)
    if not len(shared):
        return Fragment(n_a=len(a.ids), n_b=len(b.ids), head_a=_packed(a, encoders.a_sizes),
                        head_b=_packed(b, encoders.b_sizes))
    first, last, end = shared[0], shared[-1], max(a.ends[-1], b.ends[-1])
    inner_a, inner_b = a.between(first, last), b.between(first, last)
    pairs, _ = links(inner_a, inner_b)
    offsets, data = _bytes_of(written_groups(inner_a, inner_b, shared[1:], encoders))
    return Fragment(
        True, True, len(a.ids), len(b.ids), len(shared) - 1, bytes(data[offsets[0]:offsets[-1]]),
        *_summed(pairs, np.ones(len(pairs))),
        _packed(a.between(-1, first), encoders.a_sizes), _packed(b.between(-1, first), encoders.b_sizes),
        _packed(a.between(last, end), encoders.a_sizes), _packed(b.between(last, end), encoders.b_sizes))


def join(x: Fragment, y: Fragment, encoders: Encoders) -> Fragment:
    """The fragment of two stretches in a row.  An empty fragment changes nothing."""
    both = {"valid": x.valid and y.valid, "closes": x.closes or y.closes, "n_a": x.n_a + y.n_a, "n_b": x.n_b + y.n_b}
    if not x.closes:
        return Fragment(**both, n_groups=y.n_groups, groups=y.groups, pairs=y.pairs, times=y.times,
                        head_a=np.concatenate([x.head_a, y.head_a]), head_b=np.concatenate([x.head_b, y.head_b]),
                        tail_a=y.tail_a, tail_b=y.tail_b)
    open_a, open_b = np.concatenate([x.tail_a, y.head_a]), np.concatenate([x.tail_b, y.head_b])
    if not y.closes:
        return Fragment(**both, n_groups=x.n_groups, groups=x.groups, pairs=x.pairs, times=x.times,
                        head_a=x.head_a, head_b=x.head_b, tail_a=open_a, tail_b=open_b)
    groups, pairs = b"", NONE
    if len(open_a) and both["valid"]:
        a, b = _unpacked(open_a), _unpacked(open_b)
        pairs, _ = links(a, b)
        groups = "".join(written_groups(a, b, a.ends[-1:], encoders).to_pylist()).encode()
    pairs, times = _summed(np.concatenate([x.pairs, pairs, y.pairs]),
                           np.concatenate([x.times, np.ones(len(pairs)), y.times]))
    return Fragment(**both, n_groups=x.n_groups + bool(groups) + y.n_groups, groups=x.groups + groups + y.groups,
                    pairs=pairs, times=times, head_a=x.head_a, head_b=x.head_b, tail_a=y.tail_a, tail_b=y.tail_b)


# Of a block of documents: the documents with their own figures; for each, which
# units (distinct words, or the whole text) it consists of; of each unit, the pairs
# that meet in it and how often; and the block's distinct pairs with their counts.
# Arrays that only tasks read are binary.
DOCUMENT = ["n_a", "n_b", "n_groups", "n_links"]
BLOCK = (", ".join(f"{c} binary" for c in [*DOCUMENT, "units", "unit_sizes", "entry_sizes", "entries", "times"])
         + ", groups_sha256 array<string>, pairs array<long>, counts array<long>")


def _block_row(doc_ids: pa.Array, figures: dict[str, np.ndarray], hashes: list[str], unit_sizes: np.ndarray,
               units: np.ndarray, entry_sizes: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    used = np.bincount(units, minlength=len(entry_sizes))
    distinct, entries = np.unique(pairs, return_inverse=True)
    counts = np.bincount(entries, times * np.repeat(used, entry_sizes), len(distinct)).astype(np.int64)

    def whole(values, kind="<i4"):
        return pa.array([np.asarray(values).astype(kind).tobytes()], pa.binary())

    def listed(values):
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

    made = [pa.array([uuid.uuid4().hex]), listed(doc_ids), *[whole(figures[c], "<i8") for c in DOCUMENT],
            whole(units), whole(unit_sizes), whole(entry_sizes), whole(entries), whole(times),
            listed(pa.array(hashes, pa.string())), listed(pa.array(distinct)), listed(pa.array(counts))]
    names = ["block", "doc_ids", *DOCUMENT, "units", "unit_sizes", "entry_sizes", "entries", "times",
             "groups_sha256", "pairs", "counts"]
    return pa.RecordBatch.from_arrays(made, names=names)


def _aligned_block(doc_ids: pa.Array, block: X.Block, encoders: Encoders) -> pa.RecordBatch:
    """The row of a block of whole documents, whose texts start with a space."""
    starts = word_starts(block)
    if not len(starts):
        zeros = np.zeros(block.docs, np.int64)
        return _block_row(doc_ids, dict.fromkeys(DOCUMENT, zeros), [""] * block.docs, zeros, NONE, NONE, NONE, NONE)
    bounds = np.append(starts, len(block.data)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds),
                                        pa.py_buffer(np.ascontiguousarray(block.data))).dictionary_encode()
    a, b, place, ends = encoders.encode(words.dictionary)
    units = place[words.indices.to_numpy()]
    sizes = np.diff(np.searchsorted(starts, block.offsets))
    # A document with a word that has no tokens has none at all.
    empty = np.diff(ends, prepend=0) == 0
    doc = np.repeat(np.arange(block.docs), sizes)
    lost = np.bincount(doc[empty[units]], minlength=block.docs) > 0
    units, sizes = units[~lost[doc]], np.where(lost, 0, sizes)

    pairs, link_ends = links(a, b)
    shared = shared_ends(a, b)
    offsets, data = _bytes_of(written_groups(a, b, shared, encoders))
    until = {"n_a": np.searchsorted(a.ends, ends, side="right"), "n_b": np.searchsorted(b.ends, ends, side="right"),
             "n_groups": np.searchsorted(shared, ends, side="right"),
             "n_links": np.searchsorted(link_ends, ends, side="right")}
    bounds = np.cumsum(np.concatenate([[0], sizes]))
    figures = {c: X.totals(np.diff(n, prepend=0)[units], bounds) for c, n in until.items()}
    spans = np.concatenate([[0], offsets[until["n_a"] + until["n_b"]]]).astype(np.int32)
    strings = pa.StringArray.from_buffers(len(ends), pa.py_buffer(spans), pa.py_buffer(data)).take(pa.array(units))
    offsets, data = _bytes_of(strings)
    hashes = [hashlib.sha256(data[offsets[x]:offsets[y] - 1]).hexdigest() if y > x else ""
              for x, y in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    return _block_row(doc_ids, figures, hashes, sizes, units, np.diff(until["n_links"], prepend=0), pairs,
                      np.ones(len(pairs), np.int64))


def _read(batch: pa.RecordBatch, row: int) -> Fragment:
    values = []
    for name in FIELDS:
        value = batch.column(name)[row]
        values.append(value.values.to_numpy() if hasattr(value, "values") else value.as_py())
    return Fragment(*values)


def _write(fragments: list[Fragment]) -> list[pa.Array]:
    types = {"boolean": pa.bool_(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    return [pa.array([getattr(f, name) for f in fragments], types[column.split()[1]])
            for name, column in zip(FIELDS, FRAGMENT.split(", "))]


def _long_documents(docs: DataFrame, definitions: tuple[str, bytes], part_bytes: int) -> DataFrame:
    """Block rows of documents too long for one task, each cut into parts."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    key = f"doc_id {kind}, text_key long"

    def cut(batches):
        for batch, block in X.blocks(batches, limit=1):
            starts = word_starts(block)
            n = len(block.data)
            cuts = np.arange(part_bytes, n, part_bytes)
            word = np.searchsorted(starts, cuts, side="right") - 1
            # One cut in a word at most, so that none is encoded again and again.
            first = np.unique(word, return_index=True)[1]
            cuts, word = np.concatenate([[0], cuts[first], [n]]), np.concatenate([[0], word[first]])
            behind = np.append(starts, n)[np.searchsorted(starts, cuts[1:])]
            begin = starts[word]
            rows = len(begin)
            raw = block.data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(np.zeros(rows, int))),
                 batch.column("text_key").take(pa.array(np.zeros(rows, int))), pa.array(np.arange(rows)),
                 pa.array(cuts[:-1] - begin), pa.array(cuts[1:] - begin),
                 pa.array([raw[x:y].decode() for x, y in zip(begin.tolist(), behind.tolist())])],
                names=["doc_id", "text_key", "part", "low", "high", "text"])

    # Copies of a row meet here; they are encoded once.
    parts = (docs.mapInArrow(cut, f"{key}, part long, low long, high long, text string")
             .groupBy("doc_id", "text_key", "part")
             .agg(F.first("low").alias("low"), F.first("high").alias("high"), F.first("text").alias("text"),
                  F.count(F.lit(1)).alias("copies")))

    def encode(batches):
        encoders = _encoders(*definitions)
        for batch in batches:
            made = []
            for text, low, high in zip(*(batch.column(c).to_pylist() for c in ("text", "low", "high"))):
                a, b, _, _ = encoders.encode(pa.array([text]))
                found = fragment_of(a.between(low, high), b.between(low, high), encoders)
                found.valid = len(a.ids) > 0
                made.append(found)
            kept = ["doc_id", "text_key", "part", "copies"]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], *_write(made)], names=[*kept, *FIELDS])

    level = cut_lineage(parts.mapInArrow(encode, f"{key}, part long, copies long, {FRAGMENT}"))
    last = level.agg(F.max("part")).first()[0] or 0

    def joined(batch, encoders):
        for row in batch.column("parts"):
            inner = pa.RecordBatch.from_struct_array(row.values)
            yield reduce(lambda x, y: join(x, y, encoders), [_read(inner, i) for i in range(len(inner))])

    def combine(batches):
        encoders = _encoders(*definitions)
        for batch in batches:
            kept = ["doc_id", "text_key", "part", "copies"]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], *_write(list(joined(batch, encoders)))],
                                             names=[*kept, *FIELDS])

    def neighbours(df, part):
        return (df.groupBy("doc_id", "text_key", part.cast("long").alias("part"))
                .agg(F.first("copies").alias("copies"),
                     F.array_sort(F.collect_list(F.struct(F.col("part").alias("at"), *FIELDS))).alias("parts")))

    while last >= FAN_IN:
        level = neighbours(level, F.floor(F.col("part") / FAN_IN)).mapInArrow(
            combine, f"{key}, part long, copies long, {FRAGMENT}")
        last //= FAN_IN

    def finish(batches):
        encoders = _encoders(*definitions)
        for batch in batches:
            for i, f in enumerate(joined(batch, encoders)):
                f = join(Fragment(closes=True), f, encoders)
                f = f if f.valid else Fragment()
                copies = batch.column("copies")[i].as_py()
                figures = {"n_a": f.n_a, "n_b": f.n_b, "n_groups": f.n_groups, "n_links": f.times.sum()}
                yield _block_row(
                    batch.column("doc_id").take(pa.array([i] * copies)),
                    {c: np.full(copies, n) for c, n in figures.items()},
                    [hashlib.sha256(f.groups[:-1]).hexdigest() if f.groups else ""] * copies,
                    np.ones(copies, int), np.zeros(copies, int), np.array([len(f.pairs)]), f.pairs, f.times)

    return neighbours(level, F.lit(0)).mapInArrow(finish, f"block string, doc_ids array<{kind}>, {BLOCK}")


def align_tokenizers(docs: DataFrame, byte_tokenizer: str | None = None, piece_tokenizer: str | None = None,
                     part_bytes: int = PART_BYTES) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer meet in every text.

    Texts are encoded with a space in front.  Per row of ``docs``: ``doc_id``, the
    tokens of each (``n_a``, ``n_b``), ``n_groups`` between shared token ends,
    ``n_links`` (pairs of tokens whose bytes overlap), ``n_best`` (links whose id
    pair is the most frequent one of its piece in the corpus, ties included),
    ``count_sum`` (corpus-wide counts of the id pairs, over all links) and
    ``groups_sha256``, the checksum of the groups written as ``a1,a2|b1;a3|b2``.

    A text that is null, empty or does not come back from its tokens has no tokens:
    zeros, and an empty string as checksum.  Repeated rows are returned, and
    counted, as often as they occur; other columns of ``docs`` are ignored.
    Tokenizer files default to those in the folder that TOKENIZER_DIR names.
    Texts of more than ``part_bytes`` bytes are encoded in parts.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_tokenizer or os.path.join(folder, BYTE_TOKENIZER), encoding="utf-8") as f:
        byte_level = f.read()
    with open(piece_tokenizer or os.path.join(folder, PIECE_TOKENIZER), "rb") as f:
        definitions = (byte_level, f.read())
    kind = docs.schema["doc_id"].dataType.simpleString()
    spark = docs.sparkSession
    is_long = F.coalesce(F.octet_length("text") > part_bytes, F.lit(False))
    text = F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).alias("text")

    def whole(batches):
        encoders = _encoders(*definitions)
        for batch, block in X.blocks(batches, limit=BLOCK_BYTES):
            yield _aligned_block(batch.column("doc_id"), block, encoders)

    short = docs.filter(~is_long).select("doc_id", text).mapInArrow(
        whole, f"block string, doc_ids array<{kind}>, {BLOCK}")
    parted = _long_documents(docs.filter(is_long).select("doc_id", text, F.xxhash64("text").alias("text_key")),
                             definitions, part_bytes)
    path = new_work_dir(spark, "alignment")
    (short.union(parted).write.option("compression", "zstd").option("maxRecordsPerFile", BLOCKS_PER_FILE)
     .parquet(path))
    blocks = spark.read.parquet(path)

    total = (blocks.select(F.explode(F.arrays_zip("pairs", "counts")).alias("x"))
             .groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.counts").alias("n")))
    total = cut_lineage(total)
    piece = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    # One row per piece: no more than the vocabulary holds.
    best = total.groupBy(piece.alias("piece")).agg(F.max("n").alias("most"))
    total = (total.withColumn("piece", piece).join(F.broadcast(best), "piece")
             .select("pair", "n", (F.col("n") == F.col("most")).alias("best")))
    answers = blocks.select("block", F.posexplode("pairs").alias("at", "pair")).join(total, "pair")

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        def numbers(name, kind="<i4"):
            return np.frombuffer(block.column(name)[0].as_py(), kind)

        order = np.argsort(found.column("at").to_numpy())
        entries, times = numbers("entries"), numbers("times").astype(np.int64)
        bounds = np.concatenate([[0], np.cumsum(numbers("entry_sizes"))])
        docs_end = np.concatenate([[0], np.cumsum(numbers("unit_sizes"))])
        sums = []
        for name in ("best", "n"):
            per_pair = found.column(name).cast(pa.int64()).to_numpy()[order]
            sums.append(X.totals(X.totals(per_pair[entries] * times, bounds)[numbers("units")], docs_end))
        return pa.Table.from_arrays(
            [block.column("doc_ids")[0].values, *[pa.array(numbers(c, "<i8")) for c in DOCUMENT],
             *map(pa.array, sums), block.column("groups_sha256")[0].values],
            names=["doc_id", *DOCUMENT, "n_best", "count_sum", "groups_sha256"])

    # Block by block, so that a task never holds the answers of several blocks.
    return (blocks.drop("pairs", "counts").groupBy("block")
            .cogroup(answers.select(F.col("block").alias("asked_by"), "at", "n", "best").groupBy("asked_by"))
            .applyInArrow(score, f"doc_id {kind}, {', '.join(f'{c} long' for c in DOCUMENT)}, n_best long, "
                          "count_sum long, groups_sha256 string"))
