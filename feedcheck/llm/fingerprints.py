"""SimHash document fingerprints and the search for all fingerprints within a radius."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
_LANES = 0x0000000100000001  # two 32-bit counters in a long


def add_fingerprints(rows: DataFrame, key: str, texts: dict[str, str]) -> DataFrame:
    """``key`` and, for each text column, its 64-bit SimHash under the name ``texts`` gives.

    Terms are pairs of neighbouring words (and the last word), split at white space and in
    lower case. A term's weight is how often it occurs; its hash votes for or against every
    bit, and a bit is set if the votes for it are more than half. Equal texts so have equal
    fingerprints, and texts that share most terms differ in few bits. Null and empty texts
    have fingerprint 0. ``key`` must be unique. Each of the 32 sums counts two bits at once;
    no text has enough words for a counter to overflow.
    """

    def terms(text: str) -> Column:
        words = F.split(F.lower(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " "))), " ")
        pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.xxhash64(a, b))
        return F.when(words[0] != "", pairs)

    names = list(texts)
    each = F.explode(F.array(*(F.struct(F.lit(i).alias("which"), terms(name).alias("terms")) for i, name in enumerate(names))))
    votes = rows.select(key, each.alias("t")).select(key, "t.which", F.explode_outer("t.terms").alias("term"))
    counts = votes.groupBy(key, "which").agg(
        F.count("term").alias("n"),
        *(F.sum(F.shiftrightunsigned("term", i).bitwiseAND(F.lit(_LANES))).alias(f"c{i}") for i in range(BITS // 2)),
    )
    low = F.lit(0xFFFFFFFF)
    bits = [F.when(2 * F.col(f"c{i}").bitwiseAND(low) > F.col("n"), F.lit(1 << i)).otherwise(F.lit(0)) for i in range(32)]
    high = [F.when(2 * F.shiftrightunsigned(f"c{i}", 32) > F.col("n"), F.lit(1 << i)).otherwise(F.lit(0)) for i in range(32)]
    whole = F.shiftleft(sum(high[1:], high[0]).cast("long"), 32).bitwiseOR(sum(bits[1:], bits[0]).cast("long"))
    prints = counts.select(key, "which", whole.alias("fingerprint"))
    return prints.groupBy(key).agg(*(F.max(F.when(F.col("which") == i, F.col("fingerprint"))).alias(texts[name]) for i, name in enumerate(names)))


def likeness(a: str, b: str) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(F.col(a).bitwiseXOR(F.col(b))) / BITS


def within_radius(fingerprints: DataFrame, queries: DataFrame, radius: int = 3, spare: int = 2) -> DataFrame:
    """All pairs (``query``, ``fingerprint``, ``distance``) at most ``radius`` bits apart.

    Both tables have a long column ``fingerprint``; equal values count once, and nulls take
    no part. Fingerprints are cut into ``radius + spare`` blocks. Whatever ``radius`` bits
    differ, ``spare`` blocks agree, so one table per choice of ``spare`` blocks, keyed by
    them, finds every pair.
    """
    blocks = radius + spare
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    tables = [sum(chosen) for chosen in combinations(masks, spare)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in tables]

    def permuted(rows: DataFrame, name: str) -> DataFrame:
        keys = F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed)))
        distinct = rows.select("fingerprint").where("fingerprint is not null").distinct()
        return distinct.select(F.col("fingerprint").alias(name), keys.alias("table", "key"))

    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint")))
    found = permuted(queries, "query").join(permuted(fingerprints, "fingerprint"), ["table", "key"]).where(distance <= radius)
    return found.select("query", "fingerprint", distance.alias("distance")).distinct()
