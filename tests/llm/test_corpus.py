"""Corpus operators against plain Python versions, on small made-up texts."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row

from corpus_pipeline import remove_near_duplicates
from gridsentry.llm.decontamination import find_benchmark_passages
from gridsentry.llm.language import identify_language, train_profiles
from gridsentry.llm.line_runs import repeated_runs
from gridsentry.llm.lines import drop_lines
from gridsentry.llm.near_duplicates import near_duplicates
from gridsentry.llm.packing import pack, plan_windows
from gridsentry.llm.quality import FEATURES, fit_trees, score_quality, train_quality_model
from gridsentry.llm.sharding import assign_shards
from gridsentry.llm.substrings import _sampled_suffixes, remove_repeated_strings
from gridsentry.llm.tokens import token_pieces
from gridsentry.llm.url_lists import filter_urls

SCHEMA = "doc_id long, text string, n_words string, start string, kept string, host string"
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def _sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("abcdefghijklmnop") + str(rng.randrange(400)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Copies, near copies, shared passages, and odd texts."""
    rng = random.Random(5)
    passage = "\n".join(_sentence(rng, 25) for _ in range(4))
    out: list[str | None] = [None, "", " \n\t ", "one", "One", "émile ünd", "x" * 49, "x" * 50, "x" * 50, "a b c\n" * 30]
    for _ in range(12):
        out.append("\n".join(_sentence(rng, rng.randrange(1, 40)) for _ in range(5)))
    out += [out[-1], out[-1], out[-2] + " end", passage + "\n" + out[-3], out[-4] + "\n" + passage]
    out.append(" ".join(_sentence(rng, 1) for _ in range(30_000)))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash", "clash", "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_keep_groups_and_balance(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(300), rng.randrange(1, 50)) for _ in range(1000)] + [(None, None), (7, 0)]
    got = assign_shards(spark.createDataFrame(rows, "g long, size long"), "g", "size", 5).collect()
    assert len(got) == len(rows)
    assert max(Counter({(r.g, r.shard) for r in got}).values()) == 1
    assert len({r.g for r in got}) == len({(r.g, r.shard) for r in got})
    total, groups = Counter(), Counter()
    for r in got:
        total[r.shard] += r.size or 0
        groups[r.g] += r.size or 0
    assert max(total.values()) <= sum(total.values()) / 5 + max(groups.values())
    for s in total:
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))


def test_a_large_group_has_a_shard_to_itself(spark):
    rows = [(1, 10)] * 500 + [(i, 10) for i in range(2, 702)]
    got = assign_shards(spark.createDataFrame(rows, "g long, size long"), "g", "size", 4).collect()
    total = Counter(r.shard for r in got)
    assert sorted(total.values())[-1] == 500 and min(total.values()) >= 230


def test_benchmark_passages(spark, docs, texts, nothing):
    long_words = texts[-1].split(" ")
    items = [("a", " ".join(long_words[100:125])), ("b", "ONE"), ("c", None), ("d", "..."),
             ("e", " ".join(long_words[110:120])), ("f", "absent words here")]
    bench = spark.createDataFrame(items, "item_id string, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        w = word.findall((text or "").lower())
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(item)
    want = {}
    for i, text in enumerate(texts):
        w, hit, found = word.findall((text or "").lower()), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k:k + n])]
        want[i] = len(w), len(hit), sorted(found)
    for block in (1000, 4):
        got = find_benchmark_passages(docs, bench, block_windows=block).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in got} == want
    span = next(r for r in got if r.doc_id == len(texts) - 1).spans[0]
    assert texts[-1][span.start:span.end] == items[0][1]
    assert find_benchmark_passages(nothing, bench).count() == 0
    assert find_benchmark_passages(docs, bench.limit(0)).filter("n_hit > 0").count() == 0


def test_language_profiles(spark, docs, nothing):
    rng = random.Random(2)
    made = [(lang, " ".join(rng.choice(words) for _ in range(40)))
            for lang, words in (("xx", ["alpha", "beta", "gama"]), ("yy", ["zur", "wohl", "kurz"])) for _ in range(20)]
    table = spark.createDataFrame([*made, (None, "alpha"), ("xx", None)], "lang string, text string")
    profiles = train_profiles(table)
    assert sorted(profiles) == ["xx", "yy"]
    got = identify_language(table.filter("lang is not null and text is not null"), profiles).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in got)
    odd = {r.doc_id: r.lang_pred for r in identify_language(docs, profiles).collect()}
    assert [odd[i] for i in range(3)] == ["und"] * 3
    assert {r.lang_pred for r in identify_language(docs, {}).collect()} == {"und"}
    assert train_profiles(table.limit(0)) == {} and identify_language(nothing, profiles).count() == 0


def test_text_statistics(spark, docs, texts, nothing):
    for r in score_quality(docs, None).collect():
        text = texts[r.doc_id] or ""
        words = SPACED.findall(text)
        triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        counts = Counter(triples)
        repeat = {i + k for i, t in enumerate(triples) if counts[t] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if SPACED.search(x)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeat))
        assert r.kept != (len(words) < 50 or 2 * len(repeat) > len(words))
    no_labels = spark.createDataFrame([], "doc_id long, quality int")
    assert train_quality_model(docs, no_labels) is None
    assert score_quality(nothing, None).count() == 0


def test_trees_learn_and_stay_monotone():
    rng = np.random.default_rng(3)
    x = rng.random((3000, 3))
    y = ((x[:, 0] + 0.3 * np.sin(9 * x[:, 1]) + 0.1 * rng.random(3000)) < 0.5).astype(float)
    trees = fit_trees(x[:2000], y[:2000], [-1, 0, 0])
    assert ((trees.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.93
    line = np.repeat(x[:50], 40, axis=0)
    line[:, 0] = np.tile(np.linspace(0, 1, 40), 50)
    assert (np.diff(trees.score(line).reshape(50, 40), axis=1) <= 1e-12).all()
    assert len(FEATURES) == len(set(FEATURES))


def test_token_pieces_are_the_tokenizers_and_pack_tightly(docs, texts, nothing):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = pack(token_pieces(docs, 256), 256).collect()
    for i, text in enumerate(texts):
        mine = sorted((r for r in got if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in mine), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    places: dict[int, list] = {}
    for r in got:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in places.values():
        ends = [a + n for a, n in sorted(spans)]
        assert [a for a, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert pack(token_pieces(nothing, 256), 256).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_window_plan_places_every_piece_once(seed):
    counts = np.random.default_rng(seed).integers(0, 40, 129) * (np.arange(129) > 0)
    placed, used = Counter(), Counter()
    plan = plan_windows(counts, 128)
    for length in range(1, 129):
        rows = sorted(r for r in plan.tolist() if r[0] == length)
        for row, after in zip(rows, [*rows[1:], [0, counts[length]]]):
            for k in range(after[1] - row[1]):
                used[row[3] + k // row[2]] += length
                placed[length] += 1
    assert all(placed[n] == counts[n] for n in range(1, 129)) and max(used.values()) <= 128
    # No two pieces of more than half a window fit together.
    fewest = max(-(-sum(used.values()) // 128), counts[65:].sum())
    assert len(used) <= 1.04 * fewest


def _captures(spark):
    rows = [(1, "http://a.Spam.example/x", 5), (2, "https://spam.example:80", 10), (3, "http://spam.example", 20),
            (4, "http://notspam.example", 12), (5, None, 12), (6, "spam.example", 12), (7, "http://spam.example", None),
            (7, "http://u@spam.example./?q", 12)]
    return spark.createDataFrame([Row(id=a, url=b, s=c, host="clash") for a, b, c in rows]).selectExpr(
        "id", "url", "timestamp_seconds(s) fetched_at", "host")


def test_lists_hold_from_listing_to_removal(spark):
    entries = spark.createDataFrame(
        [("x", "spam.example", 10, True), ("x", "SPAM.example", 20, False), ("x", "spam.example", 10, False),
         ("y", "example", 12, True), ("y", None, 1, True)], "list string, domain string, s long, listed boolean"
    ).selectExpr("list", "domain", "timestamp_seconds(s) at", "listed")
    got = sorted((r.id, r.lists, r.blocked) for r in filter_urls(_captures(spark), entries).collect())
    assert got == [(1, [], False), (2, ["x"], True), (3, ["y"], True), (4, ["y"], True), (5, [], False),
                   (6, [], False), (7, [], False), (7, ["x", "y"], True)]
    assert filter_urls(_captures(spark).limit(0), entries).count() == 0


def test_repeated_line_runs(docs, texts, nothing):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        lines = [(n, x) for n, x in enumerate((text or "").split("\n")) if SPACED.search(x)]
        gone = set()
        for k in range(len(lines) - 2):
            run = tuple(x for _, x in lines[k:k + 3])
            gone |= {n for n, _ in lines[k:k + 3]} if run in seen else set()
            seen.add(run)
        want[i] = None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if n not in gone)
    marked = repeated_runs(docs)
    assert {r.doc_id: r.text for r in drop_lines(docs, marked).collect()} == want
    assert repeated_runs(nothing).count() == 0


def test_long_passages_on_few_lines_are_runs(spark):
    rng = random.Random(8)
    line, a, b, short = (_sentence(rng, n) for n in (50, 30, 20, 49))
    made = [f"{line}\n{a}\n{b}\n{short}", f"x\n{line}\ny", f"{a}\n \n{b}\nz", f"{a}\nz", f"u\n{short}",
            f"{line}\n{line}"]
    marked = repeated_runs(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"))
    assert sorted(map(tuple, marked.collect())) == [(1, 1), (2, 0), (2, 2), (5, 0), (5, 1)]


def test_near_duplicates_match_all_pairs(docs, texts, nothing):
    sets = []
    for text in texts:
        w = SPACED.findall((text or "").lower())
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for _ in sets:
        for a in range(len(sets)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}
    assert near_duplicates(nothing).count() == 0


def test_rows_without_id_stay_and_copies_of_a_row_go(spark):
    rng = random.Random(11)
    a, b, c = (_sentence(rng, 60) for _ in range(3))
    rows = [(1, a), (1, a), (2, a + " end"), (3, b), (None, c), (None, None)]
    left = remove_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert Counter(map(tuple, left.collect())) == Counter([(1, a), (3, b), (None, c), (None, None)])


def test_repeated_strings_match_all_positions(docs, texts, nothing):
    first, want = {}, {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            if first.setdefault(data[k:k + 50], i) < i:
                gone[k:k + 50] = True
        want[i] = int(gone.sum()), zlib.crc32(np.frombuffer(data, np.uint8)[~gone].tobytes())
    got = {r.doc_id: (r.n_removed, zlib.crc32(r.kept)) for r in remove_repeated_strings(docs).collect()}
    assert got == want
    assert remove_repeated_strings(nothing).count() == 0


def test_strings_just_long_enough_are_found_wherever_they_stand(spark):
    """Pairs of documents that share one string of 49 to 60 bytes (random letters, made
    up for the test); what is sent to find them takes no more room than the texts."""
    rng = random.Random(8)

    def letters(n):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))

    rows, want = [], {}
    for i in range(0, 600, 2):
        shared = letters(rng.randrange(49, 61))
        rows.append((i, letters(rng.randrange(900)) + "<" + shared + "<" + letters(rng.randrange(900))))
        rows.append((i + 1, letters(rng.randrange(60)) + ">" + shared + ">" + letters(rng.randrange(60))))
        want |= {i: 0, i + 1: len(shared) if len(shared) >= 50 else 0}
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.n_removed for r in remove_repeated_strings(docs).collect()} == want
    sent = _sampled_suffixes(docs).toArrow()
    size = sum(len(pa.compress(b, "lz4", asbytes=True)) for c in sent.columns for part in c.chunks
               for b in part.buffers() if b is not None)
    assert size < sum(len(text) for _, text in rows)


def test_a_large_group_of_edited_copies_matches_all_pairs(spark):
    """Copies whose similarity to each other lies around the threshold."""
    rng = random.Random(6)
    base = [f"w{i}" for i in range(160)]
    made = []
    for _ in range(150):
        words = base[:]
        for at in rng.sample(range(160), rng.choice([3, 4, 4, 4])):
            words[at] = f"x{rng.randrange(10**6)}"
        made.append(words)
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in made]
    root = list(range(len(made)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(made)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(made)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert got == {i: find(i) for i in range(len(made))}
    assert 1 < len(set(got.values())) < len(made)
