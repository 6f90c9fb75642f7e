"""Range-bucketed ordered scans against brute-force pandas on small made-up
frames with ties, nulls, NaN, infinities, repeated keys and many buckets."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridsentry.functions import columns as C
from gridsentry.operators import ordered


def _frame(spark, n, groups, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        v = rnd.choice([None, float("nan"), float("inf"), -1.5, 0.0]) if rnd.random() < 0.2 \
            else rnd.uniform(-5, 50)
        # Group 0 is hot: about half of the rows.
        g = 0 if rnd.random() < 0.5 else rnd.randrange(groups)
        rows.append((i * 7 + rnd.randrange(3), g, v, rnd.randrange(n // 3 + 1)))
    rows = list({r[0]: r for r in rows}.values())
    return spark.createDataFrame(rows, "seq long, g long, v double, t long"), rows


def _trailing(values, preceding, include_current):
    out = []
    for i in range(len(values)):
        lo = max(0, i - preceding)
        hi = i if include_current else i - 1
        win = [x for x in values[lo:hi + 1] if x is not None]
        out.append(sum(win) / len(win) if win else None)
    return out


def _finite(v):
    return None if v is None or math.isnan(v) or math.isinf(v) else v


@pytest.mark.parametrize("buckets", [1, 3, 17])
@pytest.mark.parametrize("include_current,preceding", [(True, 9), (False, 10), (True, 2)])
def test_trailing_mean_matches_brute_force(spark, buckets, include_current, preceding):
    df, rows = _frame(spark, 300, 4, seed=buckets * 31 + preceding)
    x = df.select("g", "seq", C.finite_or_null("v").alias("a"))
    for by in ([], ["g"]):
        got = ordered.trailing_mean(x, "a", "m", preceding=preceding,
                                    include_current=include_current, by=by, position="p",
                                    n_buckets=buckets, min_split_rows=0).collect()
        pdf = pd.DataFrame(rows, columns=["seq", "g", "v", "t"]).sort_values("seq")
        groups = [pdf] if not by else [d for _, d in pdf.groupby("g")]
        expected = {}
        for d in groups:
            vals = [_finite(v) for v in d["v"]]
            for pos, (s, m) in enumerate(zip(d["seq"], _trailing(vals, preceding,
                                                                 include_current))):
                expected[s] = (pos, m)
        assert len(got) == len(expected)
        for r in got:
            pos, m = expected[r["seq"]]
            assert r["p"] == pos
            if m is None:
                assert r["m"] is None
            else:
                assert r["m"] == pytest.approx(m, rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("buckets", [1, 4, 23])
def test_prior_max_running_count_and_neighbours(spark, buckets):
    df, rows = _frame(spark, 250, 3, seed=buckets)
    pdf = pd.DataFrame(rows, columns=["seq", "g", "v", "t"]).sort_values("seq")

    pm = {r["seq"]: r["pm"] for r in ordered.prior_max(
        df, "t", "pm", by=["g"], n_buckets=buckets, min_split_rows=0).collect()}
    rc = {r["seq"]: r["rc"] for r in ordered.running_count(
        df, F.col("t") % 2 == 0, "rc", n_buckets=buckets, min_split_rows=0).collect()}
    for _, d in pdf.groupby("g"):
        best = None
        for s, t in zip(d["seq"], d["t"]):
            assert pm[s] == best
            best = t if best is None else max(best, t)
    total = 0
    for s, t in zip(pdf["seq"], pdf["t"]):
        total += int(t % 2 == 0)
        assert rc[s] == total

    prev = ordered.previous_in_order(df.select("g", "t"), "t", "pt", by=["g"],
                                     n_buckets=buckets, min_split_rows=0).collect()
    for g, d in pdf.groupby("g"):
        ts = sorted(d["t"])
        want = sorted(zip(ts, [None] + ts[:-1]), key=lambda p: (p[0], p[1] is None, p[1] or 0))
        have = sorted(((r["t"], r["pt"]) for r in prev if r["g"] == g),
                      key=lambda p: (p[0], p[1] is None, p[1] or 0))
        assert have == want

    nxt = ordered.next_in_order(df, order=["t", "seq"], carry=["v"], prefix="n_", by=["g"],
                                n_buckets=buckets, min_split_rows=0).collect()
    by_seq = {r["seq"]: r for r in nxt}
    for _, d in pdf.groupby("g"):
        d = d.sort_values(["t", "seq"])
        seqs = list(d["seq"])
        for a, b in zip(seqs, seqs[1:] + [None]):
            assert by_seq[a]["n_seq"] == b


def test_null_group_key_is_one_group(spark):
    # Made-up rows: a null key and a reused key, with tied times.
    rows = [(1, None, 5), (2, None, 5), (3, "k", 1), (4, None, 2), (5, "k", 1)]
    df = spark.createDataFrame(rows, "seq long, k string, t long")
    out = ordered.next_in_order(df, order=["t", "seq"], carry=[], prefix="n_", by=["k"],
                                n_buckets=3, min_split_rows=0).collect()
    nxt = {r["seq"]: r["n_seq"] for r in out}
    assert nxt == {4: 1, 1: 2, 2: None, 3: 5, 5: None}


def test_range_search_finds_the_bucket_of_every_value(spark):
    """The number of bounds at or below a value, for many numbers of bounds."""
    import bisect

    from gridsentry.operators.ordered import _search

    values = [-(1 << 62), -7, 0, 1, 2, 50, 51, 999, 1 << 62]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    for n in (0, 1, 2, 3, 7, 8, 300):
        bounds = [3 * i - 9 for i in range(n)]
        got = {r.v: r.b for r in df.select("v", _search(df.v, bounds).alias("b")).collect()}
        assert got == {v: bisect.bisect_right(bounds, v) for v in values}
