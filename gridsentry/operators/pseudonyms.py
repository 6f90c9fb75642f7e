"""Packet exports for outside readers: addresses become keyed pseudonyms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsentry.operators.retention import distinct_rows

NUMBER = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = rf"\A{NUMBER}(\.{NUMBER}){{3}}\z"
SPACE = r"\A\s+|\s+\z"
EXPORTED = ("feed_id", "ts", "protocol", "flags", "length", "response_time", "is_anomaly")


def _keyed(text: Column, key: str) -> Column:
    """A keyed hash.  The outer hash keeps anyone from extending a known one."""
    inner = F.sha2(F.concat(F.lit(f"{key}/"), text), 256)
    return F.sha2(F.concat(F.lit(f"{key}:"), inner), 256)


def pseudonym(address: str | Column, key: str) -> Column:
    """The pseudonym of an address under a secret ``key``; null for a blank one.

    Whether a bit of an IPv4 address is flipped depends on the key and the bits
    before it, so two pseudonyms share as many leading bits as their addresses:
    networks stay recognisable.  Any other text becomes a keyed hash.

    One hash of the bytes before a byte holds the flips for all its values: its 255
    last bits are a binary tree, in which each bit of the byte chooses a branch.
    """
    def hide(octet: Column) -> Column:
        def flip(made: Column, bit: Column) -> Column:
            node = F.call_function("shiftleft", F.lit(1), bit) + F.call_function("shiftright", octet["number"], 8 - bit)
            digit = F.ascii(F.substring(octet["flips"], F.shiftright(node, 2) + 1, F.lit(1)))
            value = digit.bitwiseAND(F.lit(15)) + F.shiftright(digit, 6) * 9
            return made * 2 + F.call_function("shiftright", value, node.bitwiseAND(F.lit(3))).bitwiseAND(F.lit(1))

        return octet["number"].bitwiseXOR(F.aggregate(F.sequence(F.lit(0), F.lit(7)), F.lit(0), flip)).cast("string")

    def hidden(parts: Column) -> Column:
        return F.array_join(F.transform(F.array(*[
            F.struct(parts[i].cast("int").alias("number"),
                     _keyed(F.concat_ws(".", F.lit(str(i)), *[parts[j] for j in range(i)]), key).alias("flips"))
            for i in range(4)]), hide), ".")

    def replaced(clean: Column) -> Column:
        return (F.when(clean.rlike(IPV4), F.transform(F.array(F.split(clean, r"\.")), hidden)[0])
                .when(clean != "", F.concat(F.lit("host-"), _keyed(clean, key))))

    # Each transform computes its input once, however often it is used.
    return F.transform(F.array(F.regexp_replace(address, SPACE, "")), replaced)[0]


def shared_capture(packets: DataFrame, key: str) -> DataFrame:
    """One row per packet with pseudonyms for ``source`` and ``destination``.

    ``info`` is left out, as it can name hosts.  The same key gives the same
    pseudonyms in every export.
    """
    if not key:
        raise ValueError("a secret key is needed")
    hidden = {c: pseudonym(c, key).alias(c) for c in ("source", "destination")}
    rows = distinct_rows(packets.select("seq", "source", "destination", *EXPORTED))
    return rows.select("seq", "feed_id", "ts", hidden["source"], hidden["destination"], *EXPORTED[2:])
