"""Periodic runs against a search that tries every period at every place."""

import random

import numpy as np
import pytest

from urbanmove.llm.periodic_runs import add_runs, find_runs, run_digests
from urbanmove.sources.tables import read_table


def all_runs(words: list, least: int = 12) -> list[tuple]:
    """(start, length, period) of each run, by start and period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i + q == len(words) or words[i] != words[i + q]:
                if i + q - start >= max(least, 2 * q):
                    found.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def collapsed(words: list, runs: list[tuple]) -> list:
    repeats = {i for s, n, q in runs for i in range(s + q, s + n)}
    return [w for i, w in enumerate(words) if i not in repeats]


def sequences():
    """Random words, repeated pieces and the Fibonacci word, which is full of runs."""
    pick = random.Random(8)
    a, b = [0], [0, 1]
    while len(b) < 200:
        a, b = b, b + a
    yield from ([], [0], b[:200], [0] * 40, [0, 1] * 20 + [1, 0] * 9)
    for _ in range(1500):
        kinds, words = pick.choice((1, 2, 3, 5)), []
        for _ in range(pick.randint(1, 6)):
            piece = [pick.randrange(kinds) for _ in range(pick.randint(1, 12))]
            words += (piece * 5)[:pick.randint(1, 5 * len(piece))]
        yield words


@pytest.mark.parametrize("least", [5, 12])
def test_every_run_is_found(least):
    for words in sequences():
        runs = find_runs(np.array(words, np.int64), least)
        assert list(zip(runs.start.tolist(), (runs.end - runs.start).tolist(), runs.period.tolist())) == all_runs(
            words, least)


def test_texts_of_a_table(spark):
    """Runs never cross from one text into the next, and other columns stay."""
    texts = [" ".join("ab"[w % 2] + "é" * (w // 2) for w in words) for words in list(sequences())[:200]]
    texts += [None, "", " \n", "x y " * 6, "x\ty\n" * 6, "x y " * 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "runs long, text string").withColumnRenamed("runs", "found")
    rows = add_runs(docs.withColumn("runs", docs["found"])).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = (texts[r["found"]] or "").split()
        expected = all_runs(words)
        assert r["text"] == texts[r["found"]]
        assert [tuple(x) for x in r["runs"]] == expected
        assert r["collapsed"] == " ".join(collapsed(words, expected))


def test_longest_run(spark):
    docs = spark.createDataFrame([(1, "a " * 12 + "b " + "c d " * 6 + "c"), (2, "a b"), (3, None)],
                                 "doc_id long, text string")
    rows = {r[0]: tuple(r[1:6]) for r in run_digests(docs).collect()}
    assert rows == {1: (2, 13, 13, 2, 6500), 2: (0, None, None, None, None), 3: (0, None, None, None, None)}


def test_an_empty_table_stays_empty(spark, empty_folder):
    assert run_digests(read_table(spark, empty_folder, "documents")).collect() == []
