"""The filter audit against a plain Python version."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from gridsentry.llm.filter_audit import Trie, audit_filters, first_holders

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def _plain(rows, labels):
    """All figures by applying the filters to every document, order by order."""
    texts = [(i, t or "") for i, _, t in rows]
    fails = {}
    for at, (i, lang, text) in enumerate(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        fails[at] = {c for c, bad in zip("ABCDE", [
            len(words) < 100, 100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", text or "")) > 10 * len(text or ""), bool(re.search(r"[#$%&*|]", text or "")),
            i is not None and any(j is not None and j < i and t == (text or "") for j, t in texts)]) if bad}
    out, shapley = {}, Counter()
    for part in {lang or "" for _, lang, _ in rows}:
        own = [at for at, (_, lang, _) in enumerate(rows) if (lang or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = set(own)
            for step, c in enumerate(order, 1):
                failing = {at for at in own if c in fails[at]}
                removed = failing & left
                shapley[part, c] += len(removed)
                lost = [labels.get(rows[at][0], (0, 0)) for at in removed]
                left -= removed
                out[part, order, step] = [len(left), len(removed), len(failing) - len(removed),
                                          sum(fails[at] == {c} for at in own),
                                          sum(q == 1 for q, _ in lost), sum(t == 1 for _, t in lost)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


@pytest.mark.parametrize("crowded", [None, 2])
def test_audit_equals_a_plain_version(spark, crowded):
    rng = random.Random(2)

    def text(n, kinds):
        return " ".join(f"w{rng.randrange(kinds)}" for _ in range(n))

    start = "the same beginning of many texts " * 40
    some = [None, "", "", "ABC def", "# one", "É É É", text(120, 9000), text(120, 20), text(300, 9000) + " |",
            *[start + text(2, 99) for _ in range(6)], start, start[:-1], start + "x"]
    rows = [(i, rng.choice(["en", "de", None, ""]), t) for i, t in enumerate(some * 3)]
    rng.shuffle(rows)
    rows += [(None, "en", start), (None, None, None), rows[0]]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 50, 2)}
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, lang string, text string, mask int, part string")
    marks = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r[c] for c in COUNTS)
           for r in audit_filters(docs.repartition(3), marks, crowded=crowded).collect()}
    assert got == _plain(rows, labels)


def test_a_large_group_with_one_beginning_is_spread(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "concat(repeat('long beginning ', 30), id % 1500) as text")
    found = first_holders(docs, crowded=100)
    assert sorted(r.doc_id for r in found.collect()) == list(range(1500))
    assert found.groupBy("doc_id").count().filter("count > 1").count() == 0


def test_trie_keeps_the_smallest_value_of_each_text():
    rng = random.Random(4)
    words = ["".join(rng.choice("ab") for _ in range(rng.randrange(8))).encode() for _ in range(500)]
    trie, least = Trie(), {}
    for value, word in sorted(enumerate(words), key=lambda x: rng.random()):
        trie.add(word, value)
        least[word] = min(value, least.get(word, value))
    assert sorted(trie.values()) == sorted(least.values())


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
