"""Language identification by rank-order n-gram profiles.

A profile is a language's most frequent letter n-grams (one to three letters,
with word edges) in order of frequency.  A document's own most frequent n-grams
are ranked the same way; its distance to a language is the sum of how far each
n-gram stands out of place, and the nearest language wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsentry.llm import text as X

PROFILE_SIZE = 400
UNKNOWN = "und"
_tables: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """Lower-case code point of every letter, 0 for anything else."""
    if not _tables:
        points = np.arange(0x110000, dtype=np.uint32)
        chars = points.view("<U1")
        _tables.append(np.where(np.char.isalpha(chars), np.char.lower(chars).astype("<U1").view(np.uint32), 0))
    return _tables[0]


def _ngrams(block: X.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of each document: document, n-gram, count; sorted by
    document.  An n-gram is three 21-bit code points, 0 being a word edge."""
    points = np.frombuffer(block.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    sizes = block.per_doc((block.data & 0xC0) != 0x80)
    owner = np.repeat(np.arange(block.docs), sizes)
    letters = _letters()[points]
    start = np.ones(len(points), bool)
    start[1:] = owner[1:] != owner[:-1]
    keep = letters > 0
    keep[1:] |= (letters[:-1] > 0) & ~start[1:]
    letters, owner = letters[keep], owner[keep]
    alphabet, small = np.unique(letters, return_inverse=True)
    alphabet, a = alphabet.astype(np.int64), len(alphabet)
    small = small.astype(np.int64)
    found = []
    for n in (1, 2, 3):
        last = len(small) - n + 1
        if last <= 0:
            continue
        code = owner[:last].astype(np.int64)
        for k in range(n):
            code = code * a + small[k:last + k]
        code = code[(owner[:last] == owner[n - 1:]) & (letters[:last] > 0 if n == 1 else True)]
        code = np.sort(code)
        first = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]])) if len(code) else code
        count = np.diff(np.concatenate([first, [len(code)]]))
        code, gram = code[first], np.zeros(len(first), np.int64)
        for k in range(n):
            gram |= alphabet[code % a] << (21 * k)
            code //= a
        found.append((code, gram | (n << 62 if n == 1 else 0), count))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    doc, gram, count = (np.concatenate(x) for x in zip(*found))
    return doc, gram, count


def _ranked(block: X.Block, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's ``size`` most frequent n-grams: document, n-gram, rank."""
    doc, gram, count = _ngrams(block)
    order = np.lexsort((gram, -count, doc))
    doc, gram = doc[order], gram[order]
    rank = np.arange(len(doc)) - np.searchsorted(doc, doc)
    top = rank < size
    return doc[top], gram[top], rank[top]


def train_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """The most frequent n-grams of every language in ``docs`` (text, lang), in
    order.  All documents count; the result has ``size`` numbers per language."""

    def run(batches):
        sums: dict[str, tuple] = {}
        for batch, block in X.blocks(batches):
            doc, gram, count = _ngrams(block)
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                mine = (langs == lang)[doc]
                before = sums.get(lang, (gram[:0], count[:0]))
                grams, at = np.unique(np.concatenate([before[0], gram[mine]]), return_inverse=True)
                sums[lang] = grams, np.bincount(
                    at, np.concatenate([before[1], count[mine]]), len(grams)).astype(np.int64)
        for lang, (grams, counts) in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                names=["lang", "gram", "n"])

    counts = (docs.filter(F.col("lang").isNotNull()).select("text", "lang")
              .mapInArrow(run, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("place", place).filter(F.col("place") <= size).collect()
    profiles: dict[str, list] = {}
    for row in sorted(top, key=lambda r: (r["lang"], r["place"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(grams) for lang, grams in profiles.items()}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], keep: list[str] | None = None,
                      size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1: how well the n-grams are
    in place).  Only the text decides.  A null text, one without letters, and
    every text when there are no profiles, is ``und`` with score 0.  Of equally
    near languages the first by name is taken."""
    names = sorted(profiles)
    sorted_profiles = []
    for name in names:
        order = np.argsort(profiles[name])
        sorted_profiles.append((profiles[name][order], order))

    def compute(_, block):
        doc, gram, rank = _ranked(block, size)
        grams = np.bincount(doc, minlength=block.docs)
        if not names:
            return [pa.array([UNKNOWN] * block.docs), pa.array(np.zeros(block.docs))]
        distances = np.zeros((len(names), block.docs))
        for i, (known, place) in enumerate(sorted_profiles):
            at = np.minimum(np.searchsorted(known, gram), len(known) - 1)
            moved = np.where(known[at] == gram, np.minimum(np.abs(place[at] - rank), size), size)
            distances[i] = np.bincount(doc, moved, block.docs)
        best = distances.argmin(axis=0)
        score = np.where(grams > 0, 1 - distances.min(axis=0) / np.maximum(grams * size, 1), 0.0)
        picked = np.where(grams > 0, np.array(names, object)[best], UNKNOWN)
        return [pa.array(picked, pa.string()), pa.array(score)]

    return X.annotate(docs, "text", "lang_pred string, score double", compute, keep)
