"""Benchmark passages in documents, found by Wu-Manber search over words.

The patterns are all windows of consecutive words of the benchmark items.  The
search looks at the last two words of the window that ends at its position.  A
shift table says how far the nearest pattern end can be; where it says zero,
the checksum of those two words selects a bucket of patterns, that of the whole
window selects among them, and their words are compared with the text.

The tables are arrays that point into the benchmark's words.  They are built
once and take about four times the benchmark's size in each worker.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanmove.llm.columns import unused
from urbanmove.workspace import materialize

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# Most benchmark bytes searched for in one pass; parts are half as large on average.
PASS_BYTES = 64 << 20
MOST_SHIFT = 255


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text with A to Z in lower case."""
    return WORD.findall(text.lower()) if text else []


def _ending(words: list[bytes], end: int, length: int) -> int:
    """Checksum of the last two words of a window, or of its only one."""
    return crc32(words[end - 1], crc32(words[end - 2]) if length > 1 else 0)


class Patterns:
    """Windows of one length: a shift table, and their places ordered by checksums."""

    def __init__(self, length: int):
        self.length, self.farthest = length, min(MOST_SHIFT, max(1, length - 1))
        self.endings, self.shifts = array("I"), array("B")
        self.codes, self.places = array("Q"), array("Q")

    def add(self, words: list[bytes], places: list[int]) -> None:
        """Add all windows of an item whose words lie at ``places``."""
        length = self.length
        for end in range(min(2, length), len(words) + 1):
            ending = _ending(words, end, length)
            self.endings.append(ending)
            self.shifts.append(min(MOST_SHIFT, max(0, length - end)))
            if end >= length:
                self.codes.append(ending << 32 | crc32(b" ".join(words[end - length:end])))
                self.places.append(places[end - length])

    def finish(self) -> None:
        endings = np.frombuffer(self.endings, np.uint32)
        self.mask = (1 << (8 * len(np.unique(endings))).bit_length()) - 1
        shift = np.full(self.mask + 1, self.farthest, np.uint8)
        np.minimum.at(shift, endings & self.mask, np.frombuffer(self.shifts, np.uint8))
        self.shift = shift.tobytes()
        codes = np.frombuffer(self.codes, np.uint64)
        order = np.argsort(codes, kind="stable")
        self.codes, self.places = codes[order], np.frombuffer(self.places, np.uint64)[order]
        del self.endings, self.shifts

    def search(self, words: list[bytes]) -> Iterator[tuple[int, np.ndarray]]:
        """Start of each window whose checksums occur, with the places to compare."""
        shift, mask, length = self.shift, self.mask, self.length
        ends, codes, end, total = [], [], length, len(words)
        while end <= total:
            ending = _ending(words, end, length)
            step = shift[ending & mask]
            if not step:
                ends.append(end)
                codes.append(ending << 32 | crc32(b" ".join(words[end - length:end])))
                step = 1
            end += step
        if ends:
            wanted = np.array(codes, np.uint64)
            first, last = (np.searchsorted(self.codes, wanted, side) for side in ("left", "right"))
            for n in np.flatnonzero(first < last).tolist():
                yield ends[n] - length, self.places[first[n]:last[n]]


class Passages:
    """All windows of ``window`` words of some items; shorter items are one window."""

    def __init__(self, items: Iterable[tuple[str, bytes | None]], window: int):
        by_length: dict[int, Patterns] = {}
        said, self.ids, starts = bytearray(), [], array("Q")
        for item, text in items:
            if words := words_of(text):
                length = min(window, len(words))
                places = list(accumulate((len(w) + 1 for w in words), initial=len(said)))
                by_length.setdefault(length, Patterns(length)).add(words, places)
                self.ids.append(item)
                starts.append(len(said))
                said += b" ".join(words) + b" "
        self.said, self.starts = bytes(said), np.array(starts, np.uint64)
        self.patterns = list(by_length.values())
        for p in self.patterns:
            p.finish()
        # Items of the windows met so far; a common passage is compared once.
        self.met: dict[bytes, frozenset[str]] = {}

    def items_with(self, window: bytes, places: np.ndarray) -> frozenset[str]:
        """Items that have exactly these words at one of the places."""
        if window not in self.met:
            same = [p for p in places.tolist() if self.said.startswith(window, p)]
            numbers = np.searchsorted(self.starts, np.array(same, np.uint64), "right") - 1
            self.met[window] = frozenset(self.ids[n] for n in numbers)
        return self.met[window]

    def find(self, words: list[bytes], ranges: list[int], items: set[str]) -> list[int]:
        """``ranges`` (start, end, start, end, ...) joined with those of all occurrences,
        whose items are added to ``items``."""
        found = list(zip(ranges[::2], ranges[1::2]))
        for p in self.patterns:
            for start, places in p.search(words):
                end = start + p.length
                if of := self.items_with(b" ".join(words[start:end]) + b" ", places):
                    found.append((start, end))
                    items |= of
        joined: list[int] = []
        for start, end in sorted(found):
            if joined and start <= joined[-1]:
                joined[-1] = max(joined[-1], end)
            else:
                joined += start, end
        return joined


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                  pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Add the benchmark passages of each document.

    New columns, replacing those with their names: ``n_words``, ``hit_ranges``
    (word positions inside any occurrence, as start, end, start, end, ...) and
    ``items`` (sorted ids, as strings, of the items with an occurring window).
    An item shorter than ``window`` words is one window.  Texts without words,
    NULL among them, match nothing.  Items without an id match as the item
    ``""``.  Repeated rows stay; other columns pass through.

    A benchmark of more than half of ``pass_bytes`` is searched for in parts, each in
    a pass of its own.  The documents are then written once, and passes hand on
    only the rows with hits.
    """
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + total * 2 // pass_bytes

    def part(k: int) -> Passages:
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).select(
            F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text").cast("binary"))
        return Passages(((r[0], r[1]) for r in rows.collect()), window)

    none = F.array().cast("array<long>"), F.array().cast("array<string>")
    if passes == 1:
        return _search(docs, part(0), *none)
    row, before = unused(docs, "row"), unused(docs, "before")
    docs = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    hits = [materialize(_search(docs.select(row, "text"), part(k), *none).where(F.size("hit_ranges") > 0)
                        .select(row, "hit_ranges", "items"), "passages") for k in range(1, passes)]
    earlier = reduce(DataFrame.unionByName, hits).groupBy(row).agg(F.struct(
        F.flatten(F.collect_list("hit_ranges")).alias("hit_ranges"),
        F.flatten(F.collect_list("items")).alias("items")).alias(before))
    found = _search(docs.join(earlier, row, "left"), part(0), *(
        F.coalesce(F.col(f"{before}.{name}"), empty) for name, empty in zip(("hit_ranges", "items"), none)))
    return found.drop(row, before)


def _search(docs: DataFrame, passages: Passages, ranges: Column, items: Column) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(passages)
    kind = pa.struct([("n_words", pa.int64()), ("hit_ranges", pa.list_(pa.int64())),
                      ("items", pa.list_(pa.string()))])

    @F.arrow_udf("struct<n_words long, hit_ranges array<long>, items array<string>>")
    def search(texts: pa.Array, earlier: pa.Array, named: pa.Array) -> pa.Array:
        out = []
        for text, before, ids in zip(texts, earlier, named):
            words, ids = words_of(text.as_py()), set(ids.as_py())
            hits = shared.value.find(words, before.as_py(), ids)
            out.append({"n_words": len(words), "hit_ranges": hits, "items": sorted(ids)})
        return pa.array(out, kind)

    found = unused(docs, "found")
    return docs.withColumn(found, search(F.col("text").cast("binary"), ranges, items)).withColumns(
        {c: F.col(f"{found}.{c}") for c in ("n_words", "hit_ranges", "items")}).drop(found)


def n_hit_words() -> Column:
    """Number of words inside the ranges of ``find_passages``."""
    signed = F.transform("hit_ranges", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda a, x: a + x)


def is_contaminated(least_share: int = 20) -> Column:
    """Whether at least one word in ``least_share`` lies in a benchmark passage."""
    return (n_hit_words() > 0) & (n_hit_words() * least_share >= F.col("n_words"))
