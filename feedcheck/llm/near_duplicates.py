"""Near-duplicate documents: MinHash bands, odd sketches and exact confirmation."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcheck.llm.components import components
from feedcheck.runtime import materialize

WORDS = 5
BANDS, ROWS = 32, 4
SKETCH_WORDS = 8  # of 64 bits
LONGEST_WORD = 64  # bytes; longer words are replaced by a digest of themselves
CHUNK_WORDS = 16_384
BLOCK = 128  # shingle sets in a list

_random = np.random.default_rng(20_011)
_BYTES = _random.integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_STEP = int(_random.integers(1, 2**62)) * 2 + 1
_POWERS = np.ones(CHUNK_WORDS * (LONGEST_WORD + 1) + 1, np.uint64)
_POWERS[1:] = np.multiply.accumulate(np.full(len(_POWERS) - 1, _STEP, np.uint64))
_INVERSE = np.ones(len(_POWERS), np.uint64)
_INVERSE[1:] = np.multiply.accumulate(np.full(len(_POWERS) - 1, pow(_STEP, -1, 2**64), np.uint64))
_FACTORS = _random.integers(0, 2**31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, BANDS * ROWS, np.uint32)
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of five words.

    Words are separated by ASCII white space; A-Z count as lower case. A text of fewer
    words gives one hash of all of them, a text without words none. A run's hash is a
    polynomial over its bytes, taken from prefix sums over the text.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    if max(map(len, words)) > LONGEST_WORD:
        words = [w if len(w) <= LONGEST_WORD else hashlib.blake2b(w, digest_size=24).hexdigest().encode() for w in words]
    size, found = min(WORDS, len(words)), []
    for first in range(0, len(words) - size + 1, CHUNK_WORDS - size + 1):
        data = np.frombuffer(b" ".join(words[first : first + CHUNK_WORDS]), np.uint8)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * _POWERS[: len(data)], out=sums[1:])
        gaps = np.flatnonzero(data == 32)
        starts = np.concatenate([[0], gaps + 1])
        ends = np.concatenate([gaps, [len(data)]])
        starts, ends = starts[: len(starts) - size + 1], ends[size - 1 :]
        found.append(_mix((sums[ends] - sums[starts]) * _INVERSE[starts]))
    return np.unique(np.concatenate(found))


def signature(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketch of a non-empty shingle set.

    The MinHash samples (one minimum per hash function) are cut into bands; each sample also
    flips one bit of the sketch, which so holds the parity of the samples falling on it.
    """
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for first in range(0, len(short), 2048):
        np.minimum(least, (short[first : first + 2048, None] * _FACTORS + _SHIFTS).min(0), out=least)
    tagged = _mix(least.astype(np.uint64) | (np.arange(len(least), dtype=np.uint64) << np.uint64(32)))
    keys = np.bitwise_xor.reduce(tagged.reshape(BANDS, ROWS) * np.array([1, 3, 5, 7], np.uint64), axis=1)
    bits = np.bincount((tagged >> np.uint64(40)) % np.uint64(64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS) & 1
    return _mix(keys).view(np.int64), np.packbits(bits.astype(np.uint8), bitorder="little").view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 2000):
            sizes, digests, bands, sketches = [], [], [], []
            for text in batch.column("text").slice(first, 2000):
                hashes = shingles(text.as_py())
                keys, sketch = signature(hashes) if len(hashes) else (None, None)
                sizes.append(len(hashes))
                digests.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
                bands.append(keys)
                sketches.append(sketch)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, 2000), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "digest", "bands", "sketch"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            sets = [shingles(text.as_py()).view(np.int64) for text in batch.column("text").slice(first, 500)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, 500), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "hashes"]
            )


def _likely(percent: int) -> Column:
    """Whether two odd sketches allow a similarity of ``percent``, with a wide margin.

    The samples of two sets differ in about ``2 * samples * (1 - similarity)`` sketch entries;
    the share of odd bits in the XOR of the sketches tells how many. Five standard errors are
    granted, so that a pair at the limit is lost with a chance of less than one in a million.
    """
    samples, bits = BANDS * ROWS, 64 * SKETCH_WORDS
    s = percent / 100
    differing = 2 * samples * min(1.0, 1 - s + 5 * (s * (1 - s) / samples) ** 0.5)
    share = (1 - (1 - 2 / bits) ** differing) / 2
    limit = bits * share + 2 * (bits * share * (1 - share)) ** 0.5
    odd = sum((F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    return odd <= int(limit)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("hashes").alias("hashes_a"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("hashes").alias("hashes_b"))
    both = pairs.join(one, "a").join(two, "b").select(
        "a", "b", F.size(F.array_intersect("hashes_a", "hashes_b")).alias("shared"),
        (F.size("hashes_a") + F.size("hashes_b")).alias("total"),
    )
    return both.where(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("a", "b")


def _open_blocks(entries: DataFrame, groups: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lists of documents that share band buckets with other components, and which lists to compare.

    Only buckets that still hold several components count. A document's home is the least
    pivot of its buckets, so that bucket mates mostly share a home; homes are dealt into lists
    of about BLOCK documents with their components and shingle sets.
    """
    bucket = ["band", "key"]
    members = entries.where("n > 2").select(*bucket, "doc", "p").join(groups, "doc", "left")
    members = members.withColumn("component", F.coalesce("component", "doc"))
    mixed = members.groupBy(bucket).agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    members = materialize(members.join(mixed.select(bucket), bucket, "left_semi"), "members")
    homes = members.groupBy("doc", "component").agg(F.min("p").alias("home"))
    sizes = homes.groupBy("home").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    block = F.struct("home", F.pmod(F.xxhash64("doc"), "blocks").alias("part")).alias("block")
    homes = materialize(homes.join(sizes, "home").select("doc", "component", block), "homes")
    lists = homes.join(sets.withColumnRenamed("doc_id", "doc"), "doc").groupBy("block").agg(
        F.collect_list(F.struct("doc", "component", "hashes")).alias("members")
    )
    held = members.join(homes.select("doc", "block"), "doc").select(*bucket, "block").distinct()
    pairs = held.withColumnRenamed("block", "one").join(held.withColumnRenamed("block", "two"), bucket).where("one <= two")
    return lists, pairs.select("one", "two").distinct()


def _block_links(percent: int):
    """Links between documents of two lists, one for each document and other component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in range(batch.num_rows):
                docs, parts, sets = batch.column("members")[row].values.flatten()
                docs, parts, sizes = docs.to_numpy(), parts.to_numpy(), np.diff(sets.offsets.to_numpy())
                order = np.argsort(values := sets.flatten().to_numpy(), kind="stable")
                values, owner = values[order], np.repeat(np.arange(len(sizes)), sizes)[order]
                others, own_parts, own_sets = batch.column("others")[row].values.flatten()
                for doc, part, own in zip(others.to_pylist(), own_parts.to_pylist(), own_sets, strict=True):
                    own = own.values.to_numpy()
                    low, high = np.searchsorted(values, own), np.searchsorted(values, own, side="right")
                    width = high - low
                    at = np.arange(width.sum()) + np.repeat(low - np.cumsum(width) + width, width)
                    shared = np.bincount(owner[at], minlength=len(sizes))
                    linked = np.flatnonzero((100 * shared >= percent * (sizes + len(own) - shared)) & (parts != part))
                    found += [(doc, docs[i]) for i in linked[np.unique(parts[linked], return_index=True)[1]]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found, strict=True) if found else ([], []))], names=["a", "b"])

    return run


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents that are linked by near-duplicate texts.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Two documents are linked
    if at least ``percent`` of the union of their shingle sets is shared. Returns per row
    ``doc_id``, ``n_shingles``, ``component_id`` (the least ``doc_id`` that links lead to) and
    ``kept`` (it is that document). Texts without words, null ones included, have no shingles
    and stand alone; rows repeated with one ``doc_id`` get equal results; an empty table gives
    no rows.

    Equal sets are represented by one document, so copies cost nothing further. In each band
    bucket every document is compared with two pivots; each comparison passes the odd
    sketches first and is confirmed on the full sets. Documents whose buckets still hold
    several components are dealt into short lists; lists that share a bucket are compared
    exactly and give one link for each document and other component. So no link between
    bucket mates is lost, and large groups never turn into rows of pairs.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = materialize(
        docs.mapInArrow(_signatures, "doc_id long, n_shingles long, digest binary, bands array<long>, sketch array<long>"),
        "signatures",
    )
    classes = found.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("doc"))
    heads = materialize(found.withColumnRenamed("doc_id", "doc").join(classes, ["digest", "doc"], "left_semi"), "heads")
    entries = heads.select("doc", F.posexplode("bands").alias("band", "key"))
    sketches = heads.select("doc", "sketch")

    order = F.struct(F.xxhash64("doc"), F.col("doc"))
    buckets = entries.groupBy("band", "key").agg(F.count("*").alias("n"), F.min("doc").alias("p"), F.min(order)["doc"].alias("q"))
    entries = materialize(entries.join(buckets.where("n > 1"), ["band", "key"]), "buckets")
    pivots = entries.select("doc", F.explode(F.array("p", "q")).alias("pivot")).where("doc <> pivot")
    pairs = pivots.select(F.least("doc", "pivot").alias("a"), F.greatest("doc", "pivot").alias("b")).distinct()
    one = sketches.select(F.col("doc").alias("a"), F.col("sketch").alias("sketch_a"))
    two = sketches.select(F.col("doc").alias("b"), F.col("sketch").alias("sketch_b"))
    pairs = materialize(pairs.join(one, "a").join(two, "b").where(_likely(percent)).select("a", "b"), "pairs")

    used = entries.select(F.col("doc").alias("doc_id")).distinct()
    sets = materialize(docs.join(used, "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, hashes array<long>"), "shingles")
    links = materialize(_confirmed(pairs, sets, percent), "links")
    groups = components(links).select(F.col("node").alias("doc"), "component")
    lists, open_pairs = _open_blocks(entries, groups, sets)
    open_pairs = materialize(open_pairs, "open-pairs")
    if not open_pairs.isEmpty():
        lists = materialize(lists, "lists")
        one = open_pairs.join(lists.select(F.col("block").alias("one"), "members"), "one")
        both = one.join(lists.select(F.col("block").alias("two"), F.col("members").alias("others")), "two")
        stars = groups.select(F.col("doc").alias("a"), F.col("component").alias("b"))
        groups = components(stars.unionByName(both.select("members", "others").mapInArrow(_block_links(percent), "a long, b long")))
        groups = groups.select(F.col("node").alias("doc"), "component")
    of_class = classes.join(groups, "doc", "left").select("digest", F.coalesce("component", "doc").alias("component"))
    joined = found.select("doc_id", "n_shingles", "digest").join(of_class, "digest", "left")
    component = F.coalesce("component", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
