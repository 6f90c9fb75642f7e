"""Document quality: text statistics, and boosted trees trained on them.

Statistics are computed for whole texts in one pass.  The classifier is fitted
on a bounded sample of labelled documents, as its size only has to follow the
number of features; it is then applied to every document as flat node arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.llm import text as X

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SAMPLE_ROWS = 20_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Feature -> direction in which quality may move as it grows (0: free).
FEATURES = {
    "log_words": 0, "word_length": 0, "symbol_share": -1, "dup_line_share": -1,
    "repeat_word_share": -1, "upper_share": 0, "digit_share": 0, "punctuation_share": 0,
    "line_length": 0, "distinct_word_share": 0, "one_char_share": 0, "mark_ended_share": 0,
}

_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_UPPER = np.isin(np.arange(256), np.arange(0x41, 0x5B))
_DIGIT = np.isin(np.arange(256), np.arange(0x30, 0x3A))
_MARK = np.isin(np.arange(256), [ord(c) for c in "!\"'(),-./:;?[]_{}~@\\^`+="])
_END = np.isin(np.arange(256), [ord(c) for c in ".!?"])


def text_statistics(block: X.Block) -> dict[str, np.ndarray]:
    """The counts and features of every document of a block."""
    data = block.data
    starts, ends = block.runs(~X.SPACE)
    owner = block.doc_of(starts)
    offsets = X.group_offsets(owner, block.docs)
    n_words = np.diff(offsets)
    words = block.hash(starts, ends)
    is_char = (data & 0xC0) != 0x80
    salt = X.mix(np.arange(1, block.docs + 1, dtype=np.uint64))

    triples, triple_offsets = X.shingles(words, offsets, 3)
    full = np.repeat(n_words >= 3, np.diff(triple_offsets))
    at = (np.arange(len(triples)) - np.repeat(triple_offsets[:-1] - offsets[:-1], np.diff(triple_offsets)))
    triple_owner = np.repeat(np.arange(block.docs), np.diff(triple_offsets))
    twice = np.flatnonzero(X.repeated(triples ^ salt[triple_owner]) & full)
    repeat = X.totals(X.covered(at[twice], at[twice] + 3, len(words)), offsets)

    line_starts, line_ends = block.lines()
    word_before = np.searchsorted(starts, line_starts)
    worded = np.searchsorted(starts, line_ends) > word_before
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_owner = block.doc_of(line_starts)
    n_lines = np.bincount(line_owner, minlength=block.docs)
    lines = block.hash(line_starts, line_ends) ^ salt[line_owner]
    again = X.repeated(lines)
    firsts = np.unique(lines[again], return_index=True)[1]
    dup = (np.bincount(line_owner[again], minlength=block.docs)
           - np.bincount(line_owner[again][firsts], minlength=block.docs))

    word_chars = block.per_doc(is_char & ~X.SPACE[data])
    n_symbols = block.per_doc(_SYMBOL[data])
    distinct_words = np.diff(X.distinct(words, offsets)[1])
    per_word = 1 / np.maximum(n_words, 1)
    per_char = 1 / np.maximum(word_chars, 1)
    per_line = 1 / np.maximum(n_lines, 1)
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols,
        "n_dup_lines": dup, "n_repeat_words": repeat,
        "log_words": np.log1p(n_words), "word_length": word_chars * per_word,
        "symbol_share": n_symbols * per_word, "dup_line_share": dup * per_line,
        "repeat_word_share": repeat * per_word,
        "upper_share": block.per_doc(_UPPER[data]) * per_char,
        "digit_share": block.per_doc(_DIGIT[data]) * per_char,
        "punctuation_share": block.per_doc(_MARK[data]) * per_char,
        "line_length": n_words * per_line, "distinct_word_share": distinct_words * per_word,
        "one_char_share": X.totals(ends - starts == 1, offsets) * per_word,
        "mark_ended_share": X.totals(_END[data[ends - 1]], offsets) * per_word,
    }


@dataclass
class Trees:
    """Boosted trees as flat node arrays; a leaf points to itself."""

    base: float
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of the positive class for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                goes_left = x[rows, self.feature[node]] <= self.threshold[node]
                node = np.where(goes_left, self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, monotone: list[int], trees: int = 60, depth: int = 4,
              rate: float = 0.2, bins: int = 64, l2: float = 1.0, min_rows: int = 20) -> Trees:
    """Fit boosted trees to 0/1 labels with logistic loss.

    ``monotone`` holds -1, 0 or 1 per feature.  A split on a constrained feature
    is allowed only if its sides' values are in order, and their midpoint bounds
    everything below, so that the whole score is monotone in that feature.
    """
    n, m = x.shape
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(m)]
    binned = np.stack([np.searchsorted(c, x[:, j]) for j, c in enumerate(cuts)], axis=1)
    mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(mean / (1 - mean)))
    total = np.full(n, base)
    nodes: list[list] = []  # feature, threshold, left, right, value
    roots = []

    def grow(rows, gradient, weight, level, low, high) -> int:
        g, h = gradient[rows].sum(), weight[rows].sum()
        me = len(nodes)
        nodes.append([0, 0.0, me, me, rate * float(np.clip(g / (h + l2), low, high))])
        best = (1e-6, None)
        if level < depth and len(rows) >= 2 * min_rows:
            for j in range(m):
                size = len(cuts[j]) + 1
                gs = np.cumsum(np.bincount(binned[rows, j], gradient[rows], size))[:-1]
                hs = np.cumsum(np.bincount(binned[rows, j], weight[rows], size))[:-1]
                ns = np.cumsum(np.bincount(binned[rows, j], minlength=size))[:-1]
                a, b = np.clip(gs / (hs + l2), low, high), np.clip((g - gs) / (h - hs + l2), low, high)
                gain = (2 * gs * a - (hs + l2) * a**2 + 2 * (g - gs) * b - (h - hs + l2) * b**2
                        - g * g / (h + l2))
                allowed = (ns >= min_rows) & (len(rows) - ns >= min_rows) & (monotone[j] * (b - a) >= 0)
                gain = np.where(allowed, gain, -np.inf)
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], (j, k, a[k], b[k]))
        if best[1] is None:
            total[rows] += nodes[me][4]
            return me
        j, k, a, b = best[1]
        middle, goes_left = (a + b) / 2, binned[rows, j] <= k
        bounds = {0: (low, high, low, high), 1: (low, middle, middle, high),
                  -1: (middle, high, low, middle)}[monotone[j]]
        left = grow(rows[goes_left], gradient, weight, level + 1, *bounds[:2])
        right = grow(rows[~goes_left], gradient, weight, level + 1, *bounds[2:])
        nodes[me][:4] = [j, float(cuts[j][k]), left, right]
        return me

    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        roots.append(grow(np.arange(n), y - p, p * (1 - p), 0, -np.inf, np.inf))
    feature, threshold, left, right, value = map(np.array, zip(*nodes))
    return Trees(base, np.array(roots), feature, threshold, left, right, value, depth)


def _matrix(stats: dict[str, np.ndarray]) -> np.ndarray:
    return np.stack([stats[f] for f in FEATURES], axis=1).astype(float)


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees | None:
    """Trees that tell good documents (``quality`` 1) from bad ones (0).

    They learn from at most ``sample_rows`` labelled documents, those whose ids
    have the smallest hashes.  Labels other than 0 and 1 are ignored; of repeated
    labels the lower one counts.  None when the sample lacks one of the classes.
    """
    chosen = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min("quality").cast("double").alias("_quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    fields = ", ".join(f"{f} double" for f in FEATURES)

    def compute(_, block):
        return [pa.array(column) for column in _matrix(text_statistics(block)).T]

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = X.annotate(sample, "text", fields, compute, ["_quality"]).toArrow()
    y = rows.column("_quality").to_numpy()
    if len(np.unique(y)) < 2:
        return None
    x = np.stack([rows.column(f).to_numpy() for f in FEATURES], axis=1)
    order = np.lexsort((*x.T, y))
    return fit_trees(x[order], y[order], list(FEATURES.values()))


def score_quality(docs: DataFrame, model: Trees | None, keep: list[str] | None = None,
                  least: float = 0.5) -> DataFrame:
    """``docs`` with text statistics and a verdict.

    Adds the counts ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier one)
    and ``n_repeat_words`` (words in three-word windows that occur twice or more),
    ``base_failed`` (fewer than 50 words, or over half of them repeated),
    ``quality`` (the model's probability; null without a model) and ``kept``
    (base passed, and ``quality`` at least ``least`` where there is a model).
    A null text has no words, so it fails.  Clashing columns are replaced.
    """

    def compute(_, block):
        stats = text_statistics(block)
        failed = ((stats["n_words"] < MIN_WORDS)
                  | (100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"]))
        if model is None:
            quality, good = pa.nulls(block.docs, pa.float64()), np.ones(block.docs, bool)
        else:
            p = model.score(_matrix(stats))
            quality, good = pa.array(p), p >= least
        return [*[pa.array(stats[c].astype(np.int64)) for c in COUNTS],
                pa.array(failed), quality, pa.array(good & ~failed)]

    fields = ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, quality double, kept boolean"
    return X.annotate(docs, "text", fields, compute, keep)
