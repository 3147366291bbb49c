"""Packing of token sequences by minimum bin slack.

Each document's ids are cut into whole windows and a remainder.  Remainders
are packed by length alone: their counts per length are the whole problem, of
a size bounded by the window.  The longest remainder left opens a window, and a
subset-sum over bitsets finds the multiset of other remainders that fills it
closest to capacity; the pattern is repeated as often as the counts allow.
Remainders that no multiset fills closely are laid end to end and cut at the
window's edge.
"""

from __future__ import annotations

import zlib
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanmove.llm.memory import given_back_when_idle
from urbanmove.llm.ranks import number_within
from urbanmove.llm.vocabulary import encoder, load_vocabulary
from urbanmove.workspace import new_run_folder

ID_BYTES = 4


class Run(NamedTuple):
    """Where the pieces of one length with ranks ``first`` to ``last - 1`` go:
    ``per_window`` of them to each window from ``sequence`` on, the first at
    ``offset``; or end to end from ``offset`` of ``sequence`` on if that is 0."""

    length: int
    first: int
    last: int
    sequence: int
    per_window: int
    offset: int


def closest_fill(counts: dict[int, int], room: int) -> Counter:
    """The multiset of lengths, at most ``counts`` of each, whose sum is the
    largest up to ``room``."""
    reach, steps = 1, []
    for length in sorted((n for n, c in counts.items() if c and n <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left and not reach >> room & 1:
            times = min(times, left)
            steps.append((length, times, reach))
            reach |= reach << length * times & (1 << room + 1) - 1
            left, times = left - times, times * 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, Counter()
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += times
            total -= length * times
    return chosen


def plan_windows(counts: dict[int, int], window: int, slack: int) -> list[Run]:
    """Runs that place every piece; a window filled by whole pieces wastes at
    most ``slack`` ids, and only the very last window may waste more."""
    left = {n: c for n, c in counts.items() if c}
    used, runs, sequence, loose = Counter(), [], 0, []
    while left:
        longest = max(left)
        left[longest] -= 1
        fill = closest_fill(left, window - longest)
        left[longest] += 1
        fill[longest] += 1
        if window - sum(n * c for n, c in fill.items()) > slack:
            loose.append((longest, left.pop(longest)))
            continue
        times, offset = min(left[n] // c for n, c in fill.items()), 0
        for n, c in sorted(fill.items(), reverse=True):
            runs.append(Run(n, used[n], used[n] + c * times, sequence, c, offset))
            used[n] += c * times
            offset += n * c
            left[n] -= c * times
            if not left[n]:
                del left[n]
        sequence += times
    at = 0
    for n, c in loose:
        runs.append(Run(n, used[n], used[n] + c, sequence + at // window, 0, at % window))
        at += n * c
    return runs


PIECE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                   ("ids", pa.binary())])


def cut_ids(ids: bytes, window: int) -> list[dict]:
    """Whole windows and the remainder of a document's ids.  Only the remainder
    keeps its ids, since it may be cut once more."""
    size, pieces = window * ID_BYTES, []
    for at in range(0, len(ids), size):
        piece = ids[at:at + size]
        pieces.append({"start": at // ID_BYTES, "length": len(piece) // ID_BYTES,
                       "ids_crc32": zlib.crc32(piece), "ids": piece if len(piece) < size else None})
    return pieces


def encode_pieces(docs: DataFrame, vocabulary_path: str | None, window: int, end_id: int) -> DataFrame:
    """One row per whole window or remainder of each document's ids, which are
    those of its text (NULL: none) and ``end_id``."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary_path))

    @F.arrow_udf("array<struct<start long, length long, ids_crc32 long, ids binary>>")
    def pieces(texts: pa.Array) -> pa.Array:
        with given_back_when_idle():
            encode, end = encoder(vocabulary.value).encode, end_id.to_bytes(ID_BYTES, "little")
            return pa.array([cut_ids(encode(t.as_py() or "") + end, window) for t in texts], pa.list_(PIECE))

    last = F.element_at("pieces", -1)
    return (docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                        pieces(F.col("text")).alias("pieces"))
            .withColumn("doc_tokens", last["start"] + last["length"])
            .select("doc_id", "row", "doc_tokens", F.inline("pieces")))


def pack_documents(docs: DataFrame, vocabulary_path: str | None = None, window: int = 1024,
                   slack: int = 4, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` ids.

    One row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids_crc32`` (of its little-endian 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  Each id of each document
    lies in exactly one piece.  A NULL or empty text still gives its end id; an
    empty table gives no rows.  Rows that repeat a ``doc_id`` are documents of
    their own.  Columns other than ``doc_id`` and ``text`` are not read.
    """
    spark = docs.sparkSession
    saved = new_run_folder(spark, "token-pieces")
    (encode_pieces(docs, vocabulary_path, window, end_id)
     .write.option("compression", "zstd").parquet(saved))
    pieces = spark.read.parquet(saved)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    # At most a few runs for each of the ``window`` lengths, whatever the input.
    runs = spark.createDataFrame(
        plan_windows(counts, window, slack),
        "run_length long, first long, last long, sequence long, per_window long, at long")
    ranked = number_within(pieces, "length", ["row", "start"], "rank")
    placed = ranked.join(F.broadcast(runs), (F.col("length") == F.col("run_length"))
                         & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")))
    loose, nth = F.col("per_window") == 0, F.col("rank") - F.col("first")
    stream = F.col("at") + nth * F.col("length")
    placed = (placed.withColumn("sequence_id", F.col("sequence") + F.when(
        loose, F.floor(stream / window)).otherwise(F.floor(nth / F.col("per_window"))))
        .withColumn("offset", F.when(loose, stream % window).otherwise(
            F.col("at") + nth % F.col("per_window") * F.col("length"))))
    # A loose piece that crosses the window's edge continues in the next one.
    inside = window - F.col("offset")

    def part(skip, length, sequence, offset):
        ids = F.substring("ids", (skip * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int"))
        return F.struct((F.col("start") + skip).alias("start"), length.alias("length"),
                        F.crc32(ids).alias("ids_crc32"), sequence.alias("sequence_id"),
                        offset.alias("offset"))

    whole = F.struct("start", "length", "ids_crc32", "sequence_id", "offset")
    none = F.lit(0).cast("long")
    parts = F.when(F.col("length") <= inside, F.array(whole)).otherwise(F.array(
        part(none, inside, F.col("sequence_id"), F.col("offset")),
        part(inside, F.col("length") - inside, F.col("sequence_id") + 1, none)))
    return (placed.select("doc_id", "doc_tokens", F.inline(parts))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))
