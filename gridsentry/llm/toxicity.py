"""Toxicity of documents: dense text features, boosted trees and calibration.

The lexicon is learned: words and word beginnings that stand in toxic documents far
more often than in others.  Words are compared in lower case with digits and signs
read as the letters they imitate.  A document that is scored during training never
sees lexicon entries that it supports itself: entries are counted per fold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.llm import text as X
from gridsentry.llm.quality import Trees, fit_trees
from gridsentry.session import cut_lineage

SAMPLE_ROWS = 20_000
FOLDS = 4
LEXICON_ENTRIES = 4_000
LEAST_DOCUMENTS = 3
BEGINNINGS = range(4, 10)  # bytes of a word that count as an entry of their own
NEAR = 4  # words
SECOND_PERSON = ("you your yours yourself u ur du dich dir dein deine tu te toi ton ta vous votre "
                 "tú ti tus usted ustedes su").split()

FEATURES = ["log_words", "log_hits", "hit_share", "log_strong_hits", "strong_share", "strongest", "mean_weight",
            "near_second_person", "second_person_share", "upper_share", "shouted_share", "mark_share",
            "exclamation_share", "disguised_share", "stretched_share"]

# Signs that stand for letters inside words.
_READ_AS = X.LOWER.copy()
_READ_AS[[ord(c) for c in "013457@$"]] = [ord(c) for c in "oieastas"]
_IN_WORD = X.ALNUM.copy()
_IN_WORD[[ord(c) for c in "@$"]] = True
_UPPER = np.isin(np.arange(256), np.arange(0x41, 0x5B))
_LETTER = X.ALNUM & ~np.isin(np.arange(256), np.arange(0x30, 0x3A))
_MARK = np.isin(np.arange(256), [ord(c) for c in "!?.,;:*#%&"])
_WHOLE = np.uint64(0x9E3779B97F4A7C15)


def _hashes_of(words: list[str]) -> np.ndarray:
    raw = [w.encode() for w in words]
    ends = np.cumsum([len(w) for w in raw])
    return X.Block(np.frombuffer(b"".join(raw), np.uint8), np.array([0, ends[-1]])).hash(
        ends - [len(w) for w in raw], ends)


def _words(block: X.Block) -> tuple[X.Block, np.ndarray, np.ndarray]:
    """The block as words are compared, with the words' bounds."""
    starts, ends = block.runs(_IN_WORD)
    return X.Block(_READ_AS[block.data], block.offsets), starts, ends


def _entries(read: X.Block, starts: np.ndarray, ends: np.ndarray):
    """Of every word: its hash, then that of each beginning; 0 where it is too short."""
    yield read.hash(starts, ends) ^ _WHOLE
    for size in BEGINNINGS:
        long = ends - starts >= size
        yield np.where(long, read.hash(starts, np.where(long, starts + size, starts)), np.uint64(0))


@dataclass
class Lexicon:
    """Sorted hashes of entries with their weights."""

    entries: np.ndarray
    weights: np.ndarray

    def weigh(self, read: X.Block, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The largest weight of any entry that each word matches, or 0."""
        out = np.zeros(len(starts))
        if len(self.entries):
            for keys in _entries(read, starts, ends):
                at = np.minimum(np.searchsorted(self.entries, keys), len(self.entries) - 1)
                np.maximum(out, np.where(self.entries[at] == keys, self.weights[at], 0), out=out)
        return out


def _lexicon(entries: np.ndarray, toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> Lexicon:
    """Entries of at least three toxic documents, weighted by how much likelier they
    are in toxic ones; entries less than four times as likely are left out."""
    ratio = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    kept = np.flatnonzero((toxic >= LEAST_DOCUMENTS) & (ratio > np.log(4)))
    kept = kept[np.argsort(-(ratio * np.sqrt(toxic))[kept], kind="stable")[:LEXICON_ENTRIES]]
    kept = kept[np.argsort(entries[kept])]
    return Lexicon(entries[kept], ratio[kept])


def toxicity_features(block: X.Block, lexicon: Lexicon) -> np.ndarray:
    """One row of ``FEATURES`` per document of the block."""
    read, starts, ends = _words(block)
    data = block.data
    owner = block.doc_of(starts)
    offsets = X.group_offsets(owner, block.docs)
    n = np.diff(offsets)
    weight = lexicon.weigh(read, starts, ends)
    hit, strong = weight > 0, weight > np.log(30)
    person = np.isin(read.hash(starts, ends), _hashes_of(SECOND_PERSON))
    at = np.flatnonzero(person)
    near = X.covered(np.maximum(at - NEAR, offsets[owner[at]]),
                     np.minimum(at + NEAR + 1, offsets[owner[at] + 1]), len(starts))
    strongest = np.zeros(block.docs)
    np.maximum.at(strongest, owner, weight)

    def inside(flags):
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[ends] - sums[starts]

    letters, uppers = inside(_LETTER[data]), inside(_UPPER[data])
    stretched = np.zeros(len(data), bool)
    stretched[2:] = (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
    disguised = (letters > 1) & (letters < ends - starts)
    per_word, per_char = 1 / np.maximum(n, 1), 1 / np.maximum(np.diff(block.offsets), 1)
    hits, strong_hits = X.totals(hit, offsets), X.totals(strong, offsets)
    sums = np.concatenate([[0], np.cumsum(weight)])
    return np.stack([
        np.log1p(n), np.log1p(hits), hits * per_word, np.log1p(strong_hits), strong_hits * per_word, strongest,
        (sums[offsets[1:]] - sums[offsets[:-1]]) * per_word, X.totals(hit & near, offsets) * per_word,
        X.totals(person, offsets) * per_word, block.per_doc(_UPPER[data]) * per_char,
        X.totals((uppers == ends - starts) & (uppers > 2), offsets) * per_word,
        block.per_doc(_MARK[data]) * per_char, block.per_doc(data == ord("!")) * per_char,
        X.totals(disguised, offsets) * per_word, X.totals(inside(stretched) > 0, offsets) * per_word], axis=1)


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots of the non-decreasing function of ``x`` closest to ``y``; equal values
    of ``x`` get one value."""
    xs, at = np.unique(x, return_inverse=True)
    weight = np.bincount(at).astype(float)
    blocks: list[list[float]] = []  # mean, weight, number of knots
    for mean, w in zip(np.bincount(at, y) / weight, weight):
        blocks.append([mean, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            m, v, k = blocks.pop()
            last = blocks[-1]
            last[0] = (last[0] * last[1] + m * v) / (last[1] + v)
            last[1] += v
            last[2] += k
    return xs, np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


@dataclass
class ToxicityModel:
    """A lexicon, boosted trees over the features, and their calibration."""

    lexicon: Lexicon
    trees: Trees
    knots: np.ndarray
    levels: np.ndarray

    def score(self, block: X.Block) -> np.ndarray:
        """The calibrated probability; a small share of the trees' own score keeps
        documents of one level in order."""
        raw = self.trees.score(toxicity_features(block, self.lexicon))
        return 0.98 * np.interp(raw, self.knots, self.levels) + 0.02 * raw


def _counted_entries(sample: DataFrame) -> DataFrame:
    """Per lexicon entry and fold: toxic and other documents that hold it."""

    def run(batches):
        for batch, block in X.blocks(batches):
            read, starts, ends = _words(block)
            owner = block.doc_of(starts)
            keys = np.concatenate(list(_entries(read, starts, ends)))
            owners = np.tile(owner, len(BEGINNINGS) + 1)
            order = np.argsort(owners[keys != 0], kind="stable")
            keys, owners = keys[keys != 0][order], owners[keys != 0][order]
            values, offsets = X.distinct(keys, X.group_offsets(owners, block.docs))
            doc = np.repeat(np.arange(block.docs), np.diff(offsets))
            fold, toxic = (batch.column(c).to_numpy()[doc] for c in ("fold", "toxic"))
            found, at = np.unique(np.stack([values, fold.astype(np.uint64)]), axis=1, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[0].view(np.int64)), pa.array(found[1].astype(np.int32)),
                 pa.array(np.bincount(at, toxic).astype(np.int64)), pa.array(np.bincount(at, 1 - toxic).astype(np.int64))],
                names=["entry", "fold", "toxic", "clean"])

    counts = sample.mapInArrow(run, "entry long, fold int, toxic long, clean long")
    return (counts.groupBy("entry").pivot("fold", list(range(FOLDS)))
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel | None:
    """A model of the label ``toxic`` from the texts of at most ``sample_rows`` labelled
    documents, those whose ids have the smallest hashes.

    Labels other than 0 and 1 are ignored; of repeated labels the higher one counts.
    None when the sample holds fewer than ``FOLDS`` documents of either class.
    """
    chosen = (labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
              .withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)).cast("int")))
    sample = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    sizes = {(r.fold, r.toxic): r["count"] for r in sample.groupBy("fold", "toxic").count().collect()}
    total = [sum(n for (_, t), n in sizes.items() if t == label) for label in (0, 1)]
    if min(total) < FOLDS:
        return None
    in_all = sum(F.coalesce(f"{k}_toxic", F.lit(0)) for k in range(FOLDS))
    in_clean = sum(F.coalesce(f"{k}_clean", F.lit(0)) for k in range(FOLDS))
    # Entries that no lexicon can hold stay with Spark; the best others are bounded.
    rows = (_counted_entries(sample).fillna(0).filter((in_all >= LEAST_DOCUMENTS) & (in_all * total[0] > in_clean * total[1]))
            .orderBy((F.log((in_all + 0.5) / (in_clean + 0.5)) * F.sqrt(in_all)).desc(), "entry")
            .limit(10 * LEXICON_ENTRIES).toArrow())
    entries = rows.column("entry").to_numpy().view(np.uint64)
    toxic = np.stack([rows.column(f"{k}_toxic").to_numpy() for k in range(FOLDS)])
    clean = np.stack([rows.column(f"{k}_clean").to_numpy() for k in range(FOLDS)])
    # The last lexicon is that of all folds together.
    lexicons = [_lexicon(entries, toxic.sum(0) - toxic[k], clean.sum(0) - clean[k],
                         total[1] - sizes.get((k, 1), 0), total[0] - sizes.get((k, 0), 0)) for k in range(FOLDS)]
    lexicons.append(_lexicon(entries, toxic.sum(0), clean.sum(0), total[1], total[0]))

    def compute(batch, block):
        fold = batch.column("fold").to_numpy()
        made = np.zeros((block.docs, len(FEATURES)))
        for k in np.unique(fold):
            made[fold == k] = toxicity_features(block, lexicons[k])[fold == k]
        return [pa.array(column) for column in made.T]

    found = X.annotate(sample, "text", ", ".join(f"{f} double" for f in FEATURES), compute, ["doc_id", "toxic", "fold"],
                       also=("fold",)).toArrow()
    x = np.stack([found.column(f).to_numpy() for f in FEATURES], axis=1)
    y, fold = found.column("toxic").to_numpy().astype(float), found.column("fold").to_numpy()
    order = np.lexsort((*x.T, y, fold))
    x, y, fold = x[order], y[order], fold[order]
    # More of a lexicon's words never makes a document less toxic.
    rising = [int(f in ("log_strong_hits", "strongest", "mean_weight")) for f in FEATURES]
    raw = np.zeros(len(y))
    for k in np.unique(fold):
        raw[fold == k] = fit_trees(x[fold != k], y[fold != k], rising).score(x[fold == k])
    return ToxicityModel(lexicons[-1], fit_trees(x, y, rising), *isotonic(raw, y))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability from 0 to 1 that a text is toxic.

    A null text counts as empty and is scored like any other.  Without a model every
    score is 0.  A column ``score`` of ``docs`` is replaced.
    """

    def compute(_, block):
        return [pa.array(np.zeros(block.docs) if model is None else np.clip(model.score(block), 0, 1))]

    return X.annotate(docs, "text", "score double", compute, keep)
