"""Token ids of whole documents, cut into pieces of a training window."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridsentry.llm import text as X

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
KNOWN_WORDS = 600_000
# ASCII marks that the tokenizer takes as one run behind a word's letters.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# Texts are encoded in blocks of this size, in which most words repeat.
BLOCK_BYTES = 8 << 20


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words.

    For a tokenizer that lower-cases, drops white space and never joins characters
    across it, the ids of a text are those of its space-separated words in a row; the same
    holds between a word's letters and the marks behind them.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {"": b""}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _learn(self, words: set[str]) -> None:
        """Encode new words: those of letters in one text, as each of them ends
        with the only end-of-word token it has; the others one by one."""
        letters = [word for word in words if word.isalpha()]
        ids = np.array(self.tokenizer.encode(" ".join(letters), add_special_tokens=False).ids, "<u4")
        ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
        raw = ids.tobytes()
        if len(ends) == len(letters):
            begins = [0, *ends[:-1].tolist()]
            self.known.update(zip(letters, [raw[a:b] for a, b in zip(begins, ends.tolist())]))
        others = list(words - self.known.keys())
        for word, found in zip(others, self.tokenizer.encode_batch(others, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers.  Every
        distinct word is looked up once."""
        if len(self.known) > KNOWN_WORDS:
            self.known = {"": b""}
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        names = words.dictionary.to_pylist()
        new = set(names) - self.known.keys()
        marked = [(w, stem, w[len(stem):]) for w in new
                  if (stem := w.rstrip(MARKS)) != w and stem.isalpha()]
        parts = new.difference([w for w, _, _ in marked])
        parts.update([stem for _, stem, _ in marked], [marks for _, _, marks in marked])
        self._learn(parts - self.known.keys())
        self.known.update([(w, self.known[stem] + self.known[marks]) for w, stem, marks in marked])
        ids = pa.array([self.known[w] for w in names], pa.large_binary()).take(words.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[:len(ids) + 1]
        raw = memoryview(ids.buffers()[2] or b"")
        bounds = ends[split.offsets.to_numpy() - split.offsets[0].as_py()].tolist()
        return [bytes(raw[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition)


def token_pieces(docs: DataFrame, window: int, tokenizer_file: str | None = None,
                 keep: list[str] | None = None) -> DataFrame:
    """One row per piece of at most ``window`` tokens: the ``keep`` columns of its
    document (default: all but the text), ``start`` (tokens of the document
    before it), ``length``, ``ids`` (binary, little-endian unsigned 32-bit) and
    ``doc_tokens``.

    A document's ids end with the id 1, so an empty or null text has one token.
    The tokenizer is read from ``tokenizer_file``, by default from the folder
    that the environment variable TOKENIZER_DIR names, and travels with the job.
    Clashing columns of ``docs`` are replaced.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as f:
        definition = f.read()
    added = ["start", "length", "ids", "doc_tokens"]
    kept = [c for c in docs.columns if c != "text"] if keep is None else keep
    kept = [c for c in kept if c not in added]
    needed = docs.select(*dict.fromkeys([*kept, "text"]))
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    step = 4 * window

    def run(batches):
        encoder = _encoder(definition)
        for batch, _ in X.blocks(batches, limit=BLOCK_BYTES):
            found = encoder.encode(batch.column("text").fill_null(""))
            rows, starts, ids, sizes = [], [], [], []
            for row, tokens in enumerate(found):
                tokens += end
                for at in range(0, len(tokens), step):
                    rows.append(row)
                    starts.append(at // 4)
                    ids.append(tokens[at:at + step])
                    sizes.append(len(tokens) // 4)
            taken = batch.select(kept).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(starts, pa.int64()),
                 pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(sizes, pa.int64())], names=[*kept, *added])

    fields = "start long, length long, ids binary, doc_tokens long"
    return needed.mapInArrow(run, X.schema_with(needed, kept, fields))
