"""Near-duplicate texts by SimHash, with pigeonring filtering of candidates.

A 64-bit fingerprint is a ring of eight segments.  If two fingerprints differ in
at most ``most_bits`` bits, then from some segment on, every chain of
consecutive segments differs in no more than its share of that budget.  Chains
therefore find candidates, prune them, and leave few for the full comparison.
Copies share a fingerprint and are compared once; within a group of similar
fingerprints only the links that connect it are kept.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from typing import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanmove.llm.memory import given_back_when_idle
from urbanmove.workspace import materialize

SEGMENTS = 8
SEGMENT_BITS = 64 // SEGMENTS
SEED = 42
HASHES_AT_ONCE = 1 << 16
# Fingerprints with one key that a task compares at once; more are dealt out in blocks.
BLOCK_ROWS = 4_000
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of the word shingles of a UTF-8 text, as a signed 64-bit number.

    A to Z count as lower case and repeated shingles as often as they occur.  A
    text of fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    total, ones = 0, np.zeros(64, np.int64)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), ">u8")
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at:at + HASHES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(ones * 2 > total).view(">i8")[0])


def budgets(most_bits: int) -> list[int]:
    """Bits in which the first 1, 2, ... segments of a chain may differ."""
    return [most_bits * n // SEGMENTS for n in range(1, SEGMENTS + 1)]


def chain_keys(bits: Column, most_bits: int) -> Column:
    """Keys of which two fingerprints within ``most_bits`` share at least one.

    A chain starts with segments that may not differ.  Of the segments after
    them that may differ in one bit together, all but one are equal.
    """
    limits = budgets(most_bits)
    equal, nearly = limits.count(0), limits.count(1)
    if not equal:
        raise ValueError(f"at most {SEGMENTS - 1} differing bits can be searched for")
    keys = []
    for start in range(SEGMENTS):
        for chosen in combinations(range(equal, equal + nearly), max(0, nearly - 1)):
            places = [(start + s) % SEGMENTS for s in (*range(equal), *chosen)]
            mask = reduce(int.__or__, (0xFF << SEGMENT_BITS * p for p in places))
            signed = mask - (1 << 64) if mask >> 63 else mask
            keys.append(F.struct(F.lit(len(keys)).alias("kind"), bits.bitwiseAND(F.lit(signed)).alias("key")))
    return F.array(*keys)


def within_chain(differing: np.ndarray, most_bits: int) -> np.ndarray:
    """Whether some chain of segments keeps to its budgets all along."""
    segments = np.bitwise_count(differing.view(np.uint8).reshape(-1, 8)).astype(np.int16)
    ring = np.cumsum(np.concatenate([np.zeros((len(segments), 1), np.int16), segments, segments], axis=1), axis=1)
    found = np.zeros(len(segments), bool)
    for start in range(SEGMENTS):
        sums = ring[:, start + 1:start + SEGMENTS + 1] - ring[:, [start]]
        found |= (sums <= np.array(budgets(most_bits))).all(axis=1)
    return found


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For rows 0 to n - 1, the smallest row that the links ``a``-``b`` lead to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        for side in (a, b, label[a], label[b]):
            np.minimum.at(after, side, low)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def connecting_links(groups: np.ndarray, prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what fingerprints within ``most_bits`` connect in each group.

    Rows of a group follow each other.  Rows are compared with those 1, 2, ...
    places later while any are in the same group; found links are reduced to one
    per row whenever many have gathered.
    """
    n, a, b, held = len(prints), [], [], 0

    def reduced() -> np.ndarray:
        return smallest_linked(n, np.concatenate(a), np.concatenate(b))

    first, step = np.arange(n), 1
    while True:
        first = first[first + step < n]
        first = first[groups[first] == groups[first + step]]
        if not len(first):
            break
        differing = prints[first] ^ prints[first + step]
        candidate = np.flatnonzero(within_chain(differing, most_bits))
        # Of a signed number, the bits of its absolute value would be counted.
        close = candidate[np.bitwise_count(differing[candidate].view(np.uint64)) <= most_bits]
        a.append(first[close])
        b.append(first[close] + step)
        held, step = held + len(close), step + 1
        if held > PAIRS_AT_ONCE + n:
            label = reduced()
            a, b, held = [np.flatnonzero(label != np.arange(n))], [label[label != np.arange(n)]], 0
    if not a:
        return prints[:0], prints[:0]
    label = reduced()
    linked = np.flatnonzero(label != np.arange(n))
    return prints[linked], prints[label[linked]]


def find_links(prints: DataFrame, most_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``most_bits``."""
    keyed = prints.select("bits", F.inline(chain_keys(F.col("bits"), most_bits)))
    # A key with too many fingerprints is cut into blocks, and each pair of blocks compared.
    crowded = materialize(keyed.groupBy("kind", "key").count().where(F.col("count") > BLOCK_ROWS)
                          .select("kind", "key", F.ceil(F.col("count") / BLOCK_ROWS * 2).cast("int").alias("blocks")),
                          "crowded-keys")
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0)))
                      .otherwise(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = (keyed.join(crowded, ["kind", "key"], "left").withColumn("own", F.coalesce(own, F.lit(0)))
             .withColumn("other", other)
             .select("kind", "key", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high"), "bits"))
    group = ["kind", "key", "low", "high"]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        with given_back_when_idle():
            for batch in batches:
                rows = pa.Table.from_batches([*(kept.to_batches() if kept else []), batch])
                last = _group_starts(rows)[-1]
                kept = rows.slice(last)
                yield _links_of(rows.slice(0, last), most_bits)
            if kept:
                yield _links_of(kept, most_bits)

    return (dealt.repartition(*group).sortWithinPartitions(*group)
            .select(F.xxhash64(*group).alias("group"), "bits").mapInArrow(links, "a long, b long"))


def _group_starts(rows: pa.Table) -> np.ndarray:
    groups = rows.column("group").to_numpy()
    return np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))


def _links_of(rows: pa.Table, most_bits: int) -> pa.RecordBatch:
    groups, prints = (rows.column(c).to_numpy() for c in ("group", "bits"))
    a, b = connecting_links(groups, prints.astype(np.int64), most_bits)
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def linked_groups(links: DataFrame) -> DataFrame:
    """For each linked ``node`` but the smallest of its group, that smallest node as ``root``.

    Alternates two steps: every node passes its smallest neighbour to its larger
    neighbours, then to its smaller ones, until all links lead to the root.
    """
    def smallest_first(pairs: DataFrame) -> DataFrame:
        return (pairs.where("a != b").select(F.greatest("a", "b").alias("node"),
                                             F.least("a", "b").alias("root")).distinct())

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())

    pairs = materialize(smallest_first(links), "links")
    before, now = None, state(pairs)
    while before != now:
        both = pairs.union(pairs.select("root", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
        larger = smallest_first(both.join(least, "node").where("near > node")
                                .select(F.col("near").alias("a"), F.col("least").alias("b")))
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node")
        pairs = materialize(smallest_first(
            smaller.select(F.col("root").alias("a"), F.col("least").alias("b"))
            .union(least.select("node", "least"))), "links")
        before, now = now, state(pairs)
    return pairs


def group_near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of each row.

    Documents are linked if their fingerprints differ in at most ``most_bits``
    bits; ``component_id`` is the smallest ``doc_id`` that links lead to.  Texts
    without words, NULL among them, have fingerprint 0 and are linked like any
    other.  Repeated rows stay.  Other columns are not read.
    """
    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        with given_back_when_idle():
            return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    rows = materialize(docs.select("doc_id", prints(F.col("text").cast("binary")).alias("bits")), "fingerprints")
    distinct = materialize(rows.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = linked_groups(find_links(distinct, most_bits))
    rooted = (distinct.join(groups.withColumnRenamed("node", "bits"), "bits", "left")
              .withColumn("root", F.coalesce("root", "bits")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    components = rooted.join(smallest, "root").select("bits", "component_id")
    return rows.join(components, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
