"""Attacks on several sites against a plain version, and exports with pseudonyms."""

from __future__ import annotations

import random
from ipaddress import IPv4Address

import pytest
from pyspark.sql import functions as F

from gridsentry.operators.activity import coordinated_attacks
from gridsentry.operators.pseudonyms import pseudonym, shared_capture
from gridsentry.plans import investigations as inv
from gridsentry.sources import tables


@pytest.mark.parametrize("min_sites", [1, 3])
def test_attacks_equal_a_plain_search_of_all_windows(spark, min_sites):
    rng = random.Random(min_sites)
    alerts = [(i, rng.randrange(7), rng.choice(["a", "a", "a", "b", "", None]), rng.randrange(300)) for i in range(150)]
    alerts += [(200, 0, "c", 10), (201, 1, "c", 19), (202, 2, "c", 20), (203, 3, "c", 29)]
    packets = spark.createDataFrame(alerts + alerts[:20], "seq long, feed_id long, source string, s long").selectExpr(
        "seq", "feed_id", "source", "timestamp_seconds(s) as ts", "1 as is_anomaly", "75 as confidence_score")
    feeds = spark.createDataFrame([(f, f % 5 if f < 6 else None) for f in range(7)], "feed_id long, site_id long")
    got = {r[0]: (r[1], r[2], r[3]) for r in coordinated_attacks(packets, feeds, seconds=10, min_sites=min_sites)
           .select("source", F.unix_seconds("window_start"), "alerts", "sites").collect()}
    expected = {}
    for source in "abc":
        own = [(s, f % 5) for _, f, x, s in alerts if x == source and f < 6]
        windows = [(start, [site for s, site in own if start <= s < start + 10]) for start, _ in own]
        start, sites = max(windows, key=lambda w: (len(set(w[1])), -w[0]))
        if len(set(sites)) >= min_sites:
            expected[source] = (start, len(sites), sorted(set(sites)))
    assert got == expected


def test_no_alerts_no_attacks(spark):
    packets = spark.range(5).selectExpr("id as seq", "id as feed_id", "'a' as source", "timestamp_seconds(id) as ts",
                                        "0 as is_anomaly", "99 as confidence_score")
    assert coordinated_attacks(packets, spark.range(5).selectExpr("id as feed_id", "id as site_id")).isEmpty()


def _shared_bits(a: str, b: str) -> int:
    return 32 - (int(IPv4Address(a)) ^ int(IPv4Address(b))).bit_length()


def test_pseudonyms_keep_networks_and_tell_other_text_apart(spark):
    plain = ["10.0.0.1", "10.0.0.2", "10.0.1.1", "10.128.0.1", "192.168.7.9", "0.0.0.0", "255.255.255.255"]
    other = ["fe80::1", "FE80::1", "010.0.0.1", "10.0.0.256", "10.0.0", "99999999999999999999.1.1.1", "plc-7"]
    df = spark.createDataFrame([(a,) for a in plain + other + [" 10.0.0.1\t", "", "  ", None]], "a string")
    got = [r[0] for r in df.select(pseudonym("a", "k1")).collect()]
    again = [r[0] for r in df.select(pseudonym("a", "k2")).collect()]
    hidden, texts = got[:len(plain)], got[len(plain):-4]
    for i, a in enumerate(plain):
        for j, b in enumerate(plain):
            assert _shared_bits(hidden[i], hidden[j]) == _shared_bits(a, b)
    assert len(set(texts)) == len(other) and all(t.startswith("host-") for t in texts)
    assert got[-4:] == [hidden[0], None, None, None]
    assert not set(x for x in got if x) & set(x for x in again if x)


def test_every_value_of_a_byte_has_its_own_pseudonym(spark):
    hosts = [f"10.{b}.7.{b}" for b in range(256)] + [f"10.3.7.{b}" for b in range(256) if b != 3]
    df = spark.createDataFrame([(a,) for a in hosts], "a string")
    hidden = [r[0] for r in df.select(pseudonym("a", "k1")).collect()]
    assert len(set(hidden)) == len(hosts)
    for i in range(0, len(hosts), 5):
        assert all(_shared_bits(hidden[i], h) == _shared_bits(hosts[i], a) for a, h in zip(hosts, hidden))


def test_export_has_every_packet_once_and_no_address(spark, odd_dir, tmp_path):
    out = inv.shared_capture_export(spark, odd_dir, str(tmp_path / "export"))
    packets = tables.packets(spark, odd_dir)
    assert out.count() == packets.select("seq").distinct().count()
    assert "info" not in out.columns
    hosts = packets.selectExpr("trim(source) as source").filter("source rlike '[a-z]'")
    assert out.join(hosts, "source").isEmpty()
    with pytest.raises(ValueError):
        shared_capture(packets, "")
