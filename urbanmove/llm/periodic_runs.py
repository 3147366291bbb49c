"""Periodic runs of words, found with the dictionary of basic factors.

The dictionary names every stretch of 1, 2, 4, 8, ... words so that equal
stretches share a name.  A run with period q repeats each of its stretches q
words later.  For each length of stretch, occurrences that follow one at a
regular place within four times that length propose periods: close occurrences
form an arithmetic progression, which proposes its difference once.  Proposals
are extended both ways by the names of longer stretches, and equal runs found
several times are kept once.
"""

from __future__ import annotations

from itertools import accumulate, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanmove.llm.memory import given_back_when_idle

# Words of several texts that are searched together.
WORDS_AT_ONCE = 1 << 19
SHORTEST = 2


class Runs(NamedTuple):
    """Runs by start: words ``start`` to ``end`` - 1 repeat every ``period`` words."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def next_names(names: np.ndarray, length: int) -> np.ndarray:
    """Names of stretches of twice ``length`` words; -1 where a stretch occurs once."""
    after = np.full(len(names), -1, names.dtype)
    first, second = names[:-length], names[length:]
    places = np.flatnonzero((first >= 0) & (second >= 0))
    if len(places):
        pairs = first[places].astype(np.int64) * (int(names.max()) + 1) + second[places]
        _, name, times = np.unique(pairs, return_inverse=True, return_counts=True)
        after[places] = np.where(times[name] > 1, name, -1)
    return after


def propose(names: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods at which stretches of ``length`` words occur again.

    Every run with a period from twice to four times ``length`` (or below, for
    the shortest stretches) is proposed from a place divisible by ``length``.
    """
    n = len(names)
    places = np.flatnonzero(names >= 0)
    keys = names[places].astype(np.int64) * (n + 4 * length) + places
    order = np.argsort(keys)
    keys, places = keys[order], places[order]
    close = np.diff(keys, prepend=-n) <= length // 2
    progression = np.cumsum(~close)
    own = np.flatnonzero(places % length == 0)
    nearest = 1 if length == SHORTEST else 2 * length
    first = np.searchsorted(keys, keys[own] + nearest)
    count = np.searchsorted(keys, keys[own] + 4 * length) - first
    own = np.repeat(own, count)
    later = np.arange(len(own)) + np.repeat(first - np.cumsum(count) + count, count)
    # Further members of the own progression are multiples of its difference.
    new = (progression[own] != progression[later]) | (later == own + 1)
    own, later = own[new], later[new]
    return places[own], places[later] - places[own]


def common_length(factors: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """How many words from ``a`` and from ``b`` on are equal, or before them if ``back``."""
    total = np.zeros(len(a), np.int64)
    for level in reversed(range(len(factors))):
        names, length = factors[level], 1 << level
        x, y = (a - total - length, b - total - length) if back else (a + total, b + total)
        inside = (x >= 0) & (y < len(names))
        x, y = names[np.where(inside, x, 0)], names[np.where(inside, y, 0)]
        total += length * (inside & (x >= 0) & (x == y))
    return total


def find_runs(words: np.ndarray, least_words: int = 12) -> Runs:
    """All runs of ``words`` (numbers from 0) that hold their smallest period at
    least twice and have at least ``least_words`` words, 5 or more."""
    _, name, times = np.unique(words, return_inverse=True, return_counts=True)
    factors = [np.where(times[name] > 1, name, -1).astype(np.int32)]
    found = []
    while (factors[-1] >= 0).any():
        length = 1 << len(factors) - 1
        if length >= SHORTEST:
            found.append(propose(factors[-1], length))
        if 2 * length > len(words):
            break
        factors.append(next_names(factors[-1], length))
    if not found:
        return Runs(*(np.zeros(0, np.int64) for _ in range(3)))
    place, period = (np.concatenate(x) for x in zip(*found))
    start = place - common_length(factors, place, place + period, back=True)
    end = place + period + common_length(factors, place, place + period, back=False)
    kept = end - start >= np.maximum(least_words, 2 * period)
    start, end, period = start[kept], end[kept], period[kept]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return Runs(start[order], end[order], period[order])


def first_rounds(n: int, runs: Runs) -> np.ndarray:
    """Which of ``n`` words no run holds after its first round."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, runs.start + runs.period, 1)
    np.add.at(steps, runs.end, -1)
    return np.cumsum(steps[:-1]) == 0


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = pa.struct([("runs", pa.list_(RUN)), ("collapsed", pa.string())])


def search_texts(texts: list[list[bytes]], least_words: int) -> list[dict]:
    """Runs and collapsed text of each list of words, all searched together."""
    words = pa.array([w for text in texts for w in text], pa.binary()).dictionary_encode()
    # A number of its own after each text keeps runs from crossing into the next.
    starts = np.array([0, *accumulate(len(text) + 1 for text in texts)])
    numbers = np.insert(words.indices.to_numpy().astype(np.int64), starts[1:] - np.arange(1, len(starts)),
                        len(words.dictionary) + np.arange(len(texts)))
    runs = find_runs(numbers, least_words)
    kept = first_rounds(len(numbers), runs)
    bounds = np.searchsorted(runs.start, starts)
    out = []
    for k, text in enumerate(texts):
        at = int(starts[k])
        own = slice(bounds[k], bounds[k + 1])
        listed = [{"start": s - at, "length": e - s, "period": p}
                  for s, e, p in zip(*(x[own].tolist() for x in runs))]
        left = compress(text, kept[at:at + len(text)].tolist()) if listed else text
        out.append({"runs": listed, "collapsed": b" ".join(left).decode()})
    return out


def add_runs(docs: DataFrame, least_words: int = 12) -> DataFrame:
    """Add the periodic runs of each text and the text without their repeats.

    ``runs`` lists ``start`` (word number from 0), ``length`` and ``period`` of
    every stretch of at least ``least_words`` words (5 or more) that holds its
    smallest period at least twice and can't be extended, by start and period.
    ``collapsed`` holds the words that no run has after its first round, with
    one space between them.  NULL and empty texts have no runs and collapse to
    an empty text.  Rows may repeat and all stay; an empty table stays empty;
    other columns pass through, and those with the new names are replaced.
    """
    if least_words < 5:
        raise ValueError("runs have at least 5 words")

    @F.arrow_udf("struct<runs array<struct<start long, length long, period long>>, collapsed string>")
    def search(texts: pa.Array) -> pa.Array:
        found, held, size = [], [], 0
        with given_back_when_idle():
            for text in texts:
                held.append((text.as_py() or b"").split())
                size += len(held[-1]) + 1
                if size >= WORDS_AT_ONCE:
                    found += search_texts(held, least_words)
                    held, size = [], 0
            return pa.array(found + search_texts(held, least_words), FOUND)

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                       search(F.col("text").cast("binary")).alias("found"))
    return rows.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in ("runs", "collapsed")),
                       "found.runs", "found.collapsed")


def run_digests(docs: DataFrame) -> DataFrame:
    """Longest run, digest of all runs and digest of the collapsed text of each document.

    Of equally long runs the one that starts first counts, then the one with
    the smallest period; a text without runs has NULLs in its place.
    """
    found = add_runs(docs.select("doc_id", "text"))
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return (found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.shorter")).alias("length"), F.col("longest.period").alias("period"),
        F.expr("-longest.shorter * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
