"""Repeated passages against a count of every string of every text."""

import random
from collections import Counter

import numpy as np

from urbanmove.llm import queries
from urbanmove.llm.repeated_passages import equal_strings, find_repeats, remove_repeats

LENGTH = 200


def without_repeats(texts: list[bytes]) -> list[tuple]:
    """What is kept of each text, and its removed bytes and spans."""
    times = Counter(t[i:i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 1, int)
        for i in range(len(t) - LENGTH + 1):
            if times[t[i:i + LENGTH]] > 1:
                gone[i] += 1
                gone[i + LENGTH] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        kept = bytes(b for b, x in zip(t, gone) if not x)
        out.append((kept, int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum())))
    return out


def made_up_texts() -> list[str]:
    """Texts put together from shared pieces, with copies, periodic texts and short ones."""
    pick = random.Random(4)

    def letters(alphabet, n):
        return "".join(pick.choice(alphabet) for _ in range(n))

    pieces = [letters("ab", 500), letters("é🙂x", 400), *(letters("abcdefgh ", pick.randint(150, 900)) for _ in range(9))]
    texts = ["", "x" * 3000, "x" * 199, "x" * 200, "abcdefghij" * 22, "1" * 215]
    for _ in range(120):
        text = ""
        for _ in range(pick.randint(0, 5)):
            piece = pick.choice(pieces)
            at = pick.randrange(len(piece))
            text += piece[at:at + pick.randint(1, 700)] + letters("klmnop", pick.choice((0, 1, 30)))
        texts.append(text)
    return [*texts, texts[-1], texts[-1], texts[-2]]


def test_repeats_are_removed(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(n, t or None, "row") for n, t in enumerate(texts)],
                                 "text_id long, text string, packed string").repartition(5)
    cleaned = remove_repeats(docs)
    assert cleaned.columns == ["text_id", "packed", "kept", "n_removed", "n_spans"]
    found = {r["text_id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in cleaned.collect()}
    assert found == dict(enumerate(without_repeats([t.encode() for t in texts])))


def test_a_lead_may_cross_ranges(spark):
    """Blocks with one lead in many ranges still meet those in the others."""
    lead, shared = "the same fifty bytes " * 3, "z" * 160
    texts = [f"{n:03}{lead}{shared if n % 9 else n}{n:0200}" for n in range(200)]
    blocks = spark.createDataFrame([(1, n, 3, t.encode()) for n, t in enumerate(texts)],
                                   "lead long, whole long, lead_at int, text binary").repartition(7)
    found = {(r["whole"], i) for r in find_repeats(blocks, LENGTH).collect() for i in range(r["first"], r["last"])}
    times = Counter(t[i:i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    assert found == {(n, i) for n, t in enumerate(texts) for i in range(len(t) - LENGTH + 1)
                     if times[t[i:i + LENGTH]] > 1}
    assert found


def test_equal_strings():
    data = b"abcdefghijklm" * 3 + b"n"
    assert sorted(equal_strings(data, np.arange(20), 13)) == [*range(7), *range(13, 20)]


def test_documents(spark, folder, empty_folder, texts):
    rows = queries.without_repeated_passages(spark, folder).collect()
    expected = dict(zip(texts, without_repeats([(t or "").encode() for t in texts.values()])))
    assert {r[0]: (r["n_bytes"], r["n_removed"], r["n_spans"]) for r in rows} == {
        doc: (len((texts[doc] or "").encode()), gone, spans) for doc, (_, gone, spans) in expected.items()}
    assert queries.without_repeated_passages(spark, empty_folder).collect() == []
