"""Passages that occur more than once, found by sorting suffixes.

A string of ``length`` bytes is judged by the suffix that starts with it: in
sorted order, equal strings are neighbours.  Sorting all suffixes would move
every byte ``length`` times, so texts are first cut into blocks.

* Each string has a lead, the 50 bytes in it with the smallest hash, where bytes
  found in many texts come last.  Equal strings have equal leads, so strings whose
  lead occurs once are unique.  The strings that share an occurrence of a lead lie
  in one block of text.
* Blocks that are equal as a whole are counted, and one of them is kept.
* Sampled splitters deal the kept blocks to ranges by their leads.  Each range
  sorts the suffixes of its blocks by multikey quicksort.  A lead at the end of
  a range may go on in the next one, so its strings are compared across ranges.
"""

from __future__ import annotations

from functools import lru_cache
from typing import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanmove.llm.memory import given_back_when_idle
from urbanmove.llm.spreading import join_spread, most_frequent
from urbanmove.workspace import materialize, written_once

LEAD = 50
# Odd, so that its powers have inverses modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BYTES_AT_ONCE = 1 << 18
STRINGS_AT_ONCE = 1 << 16
# Bytes that multikey quicksort compares at once.
CHARACTER = 8
# Leads are sorted into this many slots to find out which are common.
SLOT_BITS = 22
SAMPLED_TEXTS = 4096


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def lead_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``LEAD`` bytes from each place on."""
    # Powers are kept for the usual number of bytes and computed for very long texts.
    n = max(len(data), 2 * BYTES_AT_ONCE)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _powers(BASE, n)[:len(data)], out=sums[1:])
    hashes = (sums[LEAD:] - sums[:-LEAD]) * _powers(pow(BASE, -1, 1 << 64), n)[:len(data) - LEAD + 1]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ hashes >> np.uint64(32)


def common_slots(texts: DataFrame) -> np.ndarray:
    """For each slot whether its leads occur again and again in a sample of ``text``.

    Only the choice of leads depends on it, and with it the size of groups with
    the same lead, not what is found.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                data = np.frombuffer(text.as_py(), np.uint8)
                if len(data) >= LEAD:
                    times += np.bincount(slots_of(lead_hashes(data)), minlength=len(times))
        common = np.packbits(times > 16 + 4 * times.mean())
        yield pa.RecordBatch.from_arrays([pa.array([common.tobytes()])], ["common"])

    share = min(1.0, SAMPLED_TEXTS / max(1, texts.count()))
    sample = texts.select("text").sample(share, seed=1).repartition(1)
    rows = sample.mapInArrow(count, "common binary").collect()
    bits = np.frombuffer(rows[0]["common"], np.uint8) if rows else np.zeros(1 << SLOT_BITS - 3, np.uint8)
    return np.unpackbits(bits)


def slots_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)


def common_last(hashes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """``hashes`` changed so that those in ``common`` slots are larger than all others."""
    return hashes >> np.uint64(1) | common[slots_of(hashes)].astype(np.uint64) << np.uint64(63)


def smallest_from(hashes: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest of the ``width`` hashes from each place on.

    Only their upper halves are compared; of equal ones the first counts.
    """
    half = np.uint64(32)
    least, reach = hashes >> half << half | np.arange(len(hashes), dtype=np.uint64), 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[step:], least[:-step])
        reach += step
    return (least & np.uint64((1 << 32) - 1)).astype(np.int64)


BLOCKS = "array<struct<at int, strings int, lead_at int, lead long, whole long>>"
BLOCK = {"at": pa.int32(), "strings": pa.int32(), "lead_at": pa.int32(), "lead": pa.int64(), "whole": pa.int64()}


def cut_blocks(texts: list[bytes], length: int, common: np.ndarray) -> pa.ListArray:
    """The blocks of each text: place, number of strings, place and hash of the
    lead, and hash of the whole block."""
    joined = b"".join(texts)
    starts = np.cumsum([0, *map(len, texts)])
    first = last = of = np.zeros(0, np.int64)
    if len(joined) >= length:
        hashes = common_last(lead_hashes(np.frombuffer(joined, np.uint8)), common)
        lead = smallest_from(hashes, length - LEAD + 1)
        new = np.diff(lead, prepend=-1) > 0
        new[starts[starts < len(new)]] = True
        first = np.flatnonzero(new)
        of = np.searchsorted(starts, first, "right") - 1
        # Strings do not reach into the next text.
        last = np.minimum(np.append(first[1:], len(lead)), starts[of + 1] - length + 1)
        inside = last > first
        first, last, of = first[inside], last[inside], of[inside]
        lead = lead[first]
    if not len(first):
        return pa.array([[] for _ in texts], pa.list_(pa.struct(list(BLOCK.items()))))
    whole = np.fromiter((xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in zip(
        first.tolist(), (last + length - 1).tolist())), np.uint64, len(first))
    values = (first - starts[of], last - first, lead - starts[of], hashes[lead].view(np.int64), whole.view(np.int64))
    blocks = pa.StructArray.from_arrays(
        [pa.array(v, kind) for v, kind in zip(values, BLOCK.values())], fields=[pa.field(*f) for f in BLOCK.items()])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(texts) + 1)), pa.int32()), blocks)


def _blocks(text: Column, length: int, common: Broadcast[np.ndarray]) -> Column:
    @F.arrow_udf(BLOCKS)
    def blocks(texts: pa.Array) -> pa.Array:
        found, held, size = [], [], 0
        with given_back_when_idle():
            for text in texts:
                held.append(text.as_py() or b"")
                size += len(held[-1])
                if size >= BYTES_AT_ONCE:
                    found.append(cut_blocks(held, length, common.value))
                    held, size = [], 0
            return pa.concat_arrays([*found, cut_blocks(held, length, common.value)])

    return blocks(text)


def equal_strings(data: bytes, starts: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Numbers of those ``starts`` in ``data`` whose ``length`` bytes occur at another one.

    Multikey quicksort: suffixes are parted by their next character, here of 8
    bytes, and only those that are still equal to others go on to the next.
    """
    characters = np.ndarray(len(data) - CHARACTER + 1, ">u8", data, strides=(1,))
    order, part = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in (*range(0, length - CHARACTER, CHARACTER), length - CHARACTER):
        if not len(order):
            break
        character = characters[starts[order] + depth].astype(np.uint64)
        new = np.ones(len(order), bool)
        new[1:] = part[1:] != part[:-1]
        if (character[1:] != character[:-1])[~new[1:]].any():
            sort = np.lexsort((character, part))
            order, part, character = order[sort], part[sort], character[sort]
            new[1:] = (part[1:] != part[:-1]) | (character[1:] != character[:-1])
        single = new & np.append(new[1:], True)
        part = np.cumsum(new)[~single]
        order = order[~single]
    return order


FOUND = pa.schema([("lead", pa.int64()), ("whole", pa.int64()), ("first", pa.int32()), ("last", pa.int32()),
                   ("string", pa.binary())])


def search_range(blocks: pa.Table, length: int, begun: bool, goes_on: bool) -> Iterator[pa.RecordBatch]:
    """Strings of sorted blocks that occur again: numbers ``first`` to ``last`` - 1 of a block.

    Where the first lead may have ``begun`` before these blocks, or the last one
    ``goes_on`` after them, its strings are given one by one with a digest as ``string``.
    """
    texts = blocks.column("text").to_pylist()
    data, sizes = b"".join(texts), np.array(list(map(len, texts)))
    strings = sizes - length + 1
    block = np.repeat(np.arange(len(texts)), strings)
    number = np.arange(len(block)) - np.repeat(np.cumsum(strings) - strings, strings)
    starts = np.repeat(np.cumsum(sizes) - sizes, strings) + number
    lead, whole = (blocks.column(c).to_numpy() for c in ("lead", "whole"))
    outer = (begun & (lead == lead[0]) | goes_on & (lead == lead[-1]))[block]
    inner = np.flatnonzero(~outer)
    again = np.sort(inner[equal_strings(data, starts[inner], length)])
    # Successive strings of a block make one row.
    begins = np.ones(len(again), bool)
    begins[1:] = (np.diff(again) > 1) | (np.diff(block[again]) > 0)
    ends = np.append(begins[1:], True)[:len(again)]
    own = block[again[begins]]
    yield pa.RecordBatch.from_arrays(
        [pa.array(lead[own]), pa.array(whole[own]), pa.array(number[again[begins]], pa.int32()),
         pa.array(number[again[ends]] + 1, pa.int32()), pa.nulls(len(own), pa.binary())], schema=FOUND)
    outer = np.flatnonzero(outer)
    for at in range(0, len(outer), STRINGS_AT_ONCE):
        part = outer[at:at + STRINGS_AT_ONCE]
        digests = [xxhash.xxh3_128_digest(data[s:s + length]) for s in starts[part].tolist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(lead[block[part]]), pa.array(whole[block[part]]), pa.array(number[part], pa.int32()),
             pa.array(number[part] + 1, pa.int32()), pa.array(digests, pa.binary())], schema=FOUND)


def find_repeats(blocks: DataFrame, length: int) -> DataFrame:
    """Strings that occur again in distinct blocks (``lead``, ``whole``, ``lead_at``, ``text``)."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, begun = [], 0, True
        with given_back_when_idle():
            for batch in filter(len, batches):
                held.append(batch)
                size += batch.nbytes
                if size >= BYTES_AT_ONCE:
                    blocks = pa.Table.from_batches(held)
                    lead = blocks.column("lead").to_numpy()
                    # The last lead waits for its other blocks, unless it fills the table.
                    last = len(lead) - int(np.argmin(np.append(lead[::-1] == lead[-1], False)))
                    yield from search_range(blocks[:last or len(lead)], length, begun, last == 0)
                    begun, held = last == 0, blocks[last:].to_batches() if last else []
                    size = sum(b.nbytes for b in held)
            if held:
                yield from search_range(pa.Table.from_batches(held), length, begun, True)

    leading = F.expr(f"substring(text, lead_at + 1, {LEAD})")
    ranges = (blocks.withColumn("leading", leading).repartitionByRange("leading", "whole")
              .sortWithinPartitions("leading", "whole").select("lead", "whole", "text"))
    found = materialize(ranges.mapInArrow(search, "lead long, whole long, first int, last int, string binary"),
                        "repeated-strings")
    across = found.where("string IS NOT NULL")
    again = across.groupBy("string").count().where("count > 1").select("string")
    return (found.where("string IS NULL").drop("string")
            .unionByName(across.join(again, "string", "left_semi").drop("string")))


def pack(text: Column) -> Column:
    """The text compressed, for its way through a shuffle."""
    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=1).compress
        return pa.array([compress(t.as_py() or b"") for t in texts], pa.binary())

    return packed(text)


def repeated_strings(docs: DataFrame, length: int) -> DataFrame:
    """For each ``text_id`` the places ``first`` to ``last`` - 1 at which repeated strings start."""
    long = docs.where(F.octet_length("text") >= length)
    common = docs.sparkSession.sparkContext.broadcast(common_slots(docs))
    cut = long.select("text_id", _blocks(F.col("text"), length, common).alias("blocks"))
    with written_once(cut, "text-blocks") as cut:
        blocks = cut.select("text_id", F.inline("blocks"))
        leads = materialize(blocks.groupBy("lead").count().where("count > 1"), "shared-leads")
        blocks = materialize(join_spread(blocks, leads, ["lead"], most_frequent(leads, "count"), "left_semi"),
                             "blocks-with-shared-leads")
    distinct = materialize(blocks.groupBy("lead", "whole").agg(
        F.count(F.lit(1)).alias("copies"), F.max("strings").alias("strings"),
        F.min(F.struct("text_id", "at", "lead_at")).alias("place")), "distinct-blocks")
    # Where all blocks of a lead are copies of others, nothing is left to find.
    unsure = distinct.groupBy("lead").agg(F.count(F.lit(1)).alias("blocks"), F.min("copies").alias("copies"))
    unsure = unsure.where("blocks > 1 AND copies = 1").select("lead")
    wanted = distinct.join(unsure, "lead", "left_semi").select(
        "place.text_id", "lead", "whole", F.struct("place.at", "strings", "place.lead_at", "lead", "whole").alias("block"))
    wanted = wanted.groupBy("text_id").agg(F.collect_list("block").alias("blocks"))
    schema = "lead long, whole long, lead_at int, text binary"

    def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        with given_back_when_idle():
            for packed, blocks in (row for batch in batches for row in zip(*batch.columns)):
                text, rows = unpack(packed.as_py()), []
                for b in blocks.as_py():
                    rows.append({"lead": b["lead"], "whole": b["whole"], "lead_at": b["lead_at"] - b["at"],
                                 "text": text[b["at"]:b["at"] + b["strings"] + length - 1]})
                yield pa.RecordBatch.from_pylist(rows, pa.schema(
                    [("lead", pa.int64()), ("whole", pa.int64()), ("lead_at", pa.int32()), ("text", pa.binary())]))

    texts = (long.select("text_id", pack(F.col("text")).alias("packed")).join(wanted, "text_id")
             .select("packed", "blocks").mapInArrow(texts_of, schema).dropDuplicates(["lead", "whole"]))
    found = find_repeats(materialize(texts, "block-texts"), length)
    copied = distinct.where("copies > 1").select("lead", "whole", F.lit(0).alias("first"), F.col("strings").alias("last"))
    return (join_spread(blocks, found.unionByName(copied), ["lead", "whole"], most_frequent(distinct, "copies"))
            .select("text_id", (F.col("at") + F.col("first")).alias("first"), (F.col("at") + F.col("last")).alias("last")))


def covered(first_last: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """Ranges of bytes inside the strings that start at ``first`` to ``last`` - 1, joined."""
    joined: list[list[int]] = []
    for first, last in sorted(first_last):
        if joined and first <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], last + length - 1)
        else:
            joined.append([first, last + length - 1])
    return joined


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte inside a string of ``length`` bytes that also starts elsewhere.

    Texts count as UTF-8; elsewhere is any other place of any text, the same one
    included.  All strings are judged before anything is removed.  Instead of
    ``text``, rows get ``kept`` (the other bytes, which may cut a character),
    ``n_removed`` and ``n_spans`` (removed bytes and runs of them).  A NULL or
    empty text keeps nothing and loses nothing.  A repeated row is a copy of the
    other, and long texts in both are removed whole.  An empty table stays empty;
    other columns pass through, those with the new names are replaced.
    """
    if length < LEAD + CHARACTER:
        raise ValueError(f"strings have at least {LEAD + CHARACTER} bytes")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    keyed = docs.select(F.unhex(F.md5(text)).alias("text_id"), text.alias("text"))
    places = repeated_strings(keyed, length).groupBy("text_id").agg(
        F.collect_set(F.struct("first", "last")).alias("places"))

    kind = pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])

    @F.arrow_udf("struct<kept binary, n_removed long, n_spans long>")
    def remove(texts: pa.Array, places: pa.Array) -> pa.Array:
        unpack, out = zstandard.ZstdDecompressor().decompress, []
        with given_back_when_idle():
            for packed, found in zip(texts, places):
                text, at, kept = unpack(packed.as_py()), 0, []
                spans = covered([(p["first"], p["last"]) for p in found.as_py() or []], length)
                for start, end in spans:
                    kept.append(text[at:start])
                    at = end
                left = b"".join((*kept, text[at:]))
                out.append({"kept": left, "n_removed": len(text) - len(left), "n_spans": len(spans)})
            return pa.array(out, kind)

    others = [c for c in docs.columns if c not in ("text", "kept", "n_removed", "n_spans")]
    rows = docs.select(F.struct(F.lit(0), *(F.col(f"`{c}`") for c in others)).alias("row"),
                       F.unhex(F.md5(text)).alias("text_id"), pack(text).alias("packed"))
    cleaned = rows.join(places, "text_id", "left").select("row", remove("packed", "places").alias("left"))
    return cleaned.select(*(F.col("row")[c].alias(c) for c in others), "left.kept", "left.n_removed", "left.n_spans")
