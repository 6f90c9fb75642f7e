"""Property test: last-N retention equals brute force on random frames with
redelivered copies, null group keys and copies crowding the newest rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridsentry.operators.retention import retain_last

ROW = st.tuples(st.integers(0, 60), st.sampled_from([None, 1, 2, 3]))


@settings(max_examples=12, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=0, max_size=80), n=st.integers(1, 25),
       copies=st.integers(0, 40), grouped=st.booleans())
def test_retain_last_matches_brute_force(spark, rows, n, copies, grouped):
    # Copies repeat a packet exactly; the group key follows the packet.
    packets = {}
    for seq, g in rows:
        packets.setdefault(seq, g)
    table = [(s, g) for s, g in packets.items()]
    if table and copies:
        newest = max(packets)
        table += [(newest, packets[newest])] * copies
    df = spark.createDataFrame(table, "seq long, g long")
    by = ["g"] if grouped else []
    got = sorted(r["seq"] for r in retain_last(df, n, by=by).collect())
    if grouped:
        want = []
        for g in {g for g in packets.values()}:
            want += sorted((s for s, h in packets.items() if h == g), reverse=True)[:n]
        want = sorted(want)
    else:
        want = sorted(sorted(packets, reverse=True)[:n])
    assert got == want
