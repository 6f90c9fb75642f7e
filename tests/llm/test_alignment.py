"""Tokenizer alignment against a plain version that encodes whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from gridsentry.llm import alignment
from gridsentry.llm.alignment import align_tokenizers

FIELDS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def _plain(texts: list[str | None]) -> list[tuple]:
    import sentencepiece
    import tokenizers

    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    vocabulary = {i: t for t, i in a.get_vocab().items()}
    found = []
    for text in texts:
        if not text:
            found.append(None)
            continue
        first = [(i, len(vocabulary[i])) for i in a.encode(" " + text, add_special_tokens=False).ids]
        pieces = [(i, b.id_to_piece(i)) for i in b.encode(text)]
        second = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
        if b"".join(x for _, x in second) != (" " + text).encode():
            found.append(None)
            continue
        spans = []
        for tokens in (first, [(i, len(x)) for i, x in second]):
            at, side = 0, []
            for i, n in tokens:
                side.append((i, at, at + n))
                at += n
            spans.append(side)
        links, j = [], 0
        for i, x, y in spans[0]:
            while spans[1][j][2] <= x:
                j += 1
            k = j
            while k < len(spans[1]) and spans[1][k][1] < y:
                links.append((i, spans[1][k][0]))
                k += 1
        ends = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        at, groups = [0, 0], []
        for end in ends:
            group = []
            for side in (0, 1):
                ids = []
                while at[side] < len(spans[side]) and spans[side][at[side]][2] <= end:
                    ids.append(str(spans[side][at[side]][0]))
                    at[side] += 1
                group.append(",".join(ids))
            groups.append("|".join(group))
        found.append((len(spans[0]), len(spans[1]), groups, links))
    counts = Counter(link for f in found if f for link in f[3])
    most: Counter = Counter()
    for (_, piece), n in counts.items():
        most[piece] = max(most[piece], n)
    return [(0, 0, 0, 0, 0, 0, "") if f is None else
            (f[0], f[1], len(f[2]), len(f[3]), sum(counts[x] == most[x[1]] for x in f[3]), sum(counts[x] for x in f[3]),
             hashlib.sha256(";".join(f[2]).encode()).hexdigest()) for f in found]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    letters = "abcdeéßñ漢字🙂'’-.,0123456789"

    def words(n):
        return " ".join("".join(rng.choice(letters) for _ in range(rng.randrange(1, 9))) for _ in range(n))

    odd = [None, "", " ", "\n", "  two  spaces ", "tab\tand\r\nbreak \n", "a  b 　 c  d", "closed” then” it's we'll",
           "<|endoftext|> </s> <s> <unk> <0x41>", "a▁b is lost", "x ▁ y", "▁", "\x00 \x01 end", "x" * 3000, "é fi ﬁ ①",
           " lead", "same text", "same text", "trail   "]
    return odd + [words(rng.randrange(1, 60)) + "\n" + words(3) for _ in range(30)] + [words(900), words(901) + " "]


@pytest.mark.parametrize("part_bytes", [1 << 16, 700, 40])
def test_alignment_equals_a_plain_version(spark, texts, part_bytes):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_a int, block string").repartition(3)
    got = {r.doc_id: tuple(r[f] for f in FIELDS) for r in align_tokenizers(docs, part_bytes=part_bytes).collect()}
    assert got == dict(enumerate(_plain(texts)))


def test_repeated_rows_and_rows_without_an_id_are_counted(spark):
    rows = [(1, "one two"), (1, "one two"), (None, "one"), (None, None), (2, "three " * 30), (2, "three " * 30)]
    got = align_tokenizers(spark.createDataFrame(rows, "doc_id long, text string"), part_bytes=64).collect()
    expected = Counter((i, *x) for (i, _), x in zip(rows, _plain([t for _, t in rows])))
    assert Counter((r.doc_id, *(r[f] for f in FIELDS)) for r in got) == expected


def test_an_empty_table_gives_no_rows(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_no_file_holds_many_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(alignment, "new_work_dir", lambda spark, name: str(tmp_path / name))
    docs = spark.range(30, numPartitions=1).selectExpr("id as doc_id", "concat('pump ', id, ' is on') as text")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        assert align_tokenizers(docs).count() == 30
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    rows = spark.read.parquet(str(tmp_path / "alignment")).groupBy("_metadata.file_path").count()
    assert max(r["count"] for r in rows.collect()) <= alignment.BLOCKS_PER_FILE
