"""Small tables with odd rows; all texts and personal data are made up for the tests."""

import random

import pytest

PASSAGE = "the river bends twice before it reaches the old stone bridge near the mill and turns south"
LONG = " ".join(f"w{n % 977}x{n % 31}" for n in range(30_000))


def _documents() -> list[tuple]:
    pick = random.Random(5)
    words = [a + b for a in "ba ke lo mi nu sa te".split() for b in "r st ng la me do".split()]
    prose = [" ".join(pick.choice(words) for _ in range(pick.choice((60, 120, 700)))) for _ in range(60)]
    texts = [
        None, "", " ", "\n\n \t", "one", "One two", "ONE two", "a b c a b c a b c", LONG, LONG, LONG + " end",
        "x" * 40_000, "1" * 6000, "." * 5000, "a@" * 3000, "emoji 🙂 and   spaces  here \x1c\x85",
        "<|endoftext|> inside <|endoftext|>text <|endoftext|>", "  two  spaces   three \n  lines \n\n don't we'll",
        "same line\nsame line\n\nsame line\nother", "### && $$ " * 40,
        "write to ann.lee@mail.example.org or a@b.c_d@e.fg, not x@y", "at 10.0.0.1, 300.1.1.1 and 1.2.3.4.5",
        "card 4111 1111 1111 1111 or 4111111111111112", "call +1 (555) 010-2299 4111111111111111 now",
        "account GB82 WEST 1234 5698 7654 32 and ssn 078-05-1120", "password=8f14e45fceea167a5a36",
        f"Before. {PASSAGE.upper()}. After.", PASSAGE + " " + "filler " * 400, "quick brown fox",
        "Licensed under the Apache License, Version 2.0.\nMore text.", "released under the\nMIT license.",
        *prose, *prose[:5], *(p + " more" for p in prose[5:10])]
    return [(n, t, "en", "src0", None if t is None else len(t)) for n, t in enumerate(texts)]


TABLES = {
    "documents": (_documents(), "doc_id long, text string, lang string, source string, n_chars long"),
    "benchmark": ([(1, PASSAGE), (2, "Quick, brown fox"), (3, None), (10, "..."), (11, "one"), (12, PASSAGE)],
                  "item_id long, text string"),
    "labels": ([(n, n % 2, 0) for n in range(90)] + [(3, None, None), (3, 1, 1)],
               "doc_id long, quality int, toxic int"),
    "pages": ([(1, "http://a/", "x" * 1500), (2, None, "x" * 1500), (7, "http://b c\r\nEvil: 1", "x" * 1500), (3, "u", "short"),
               (4, "u", "short"), (5, "u", None), (6, "u", "é" * 700 + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"),
               (8, "u", "é" * 700), (None, "u", "x" * 1500)], "page_id long, url string, html string"),
    "conversations": ([(1, 0, "system", "be kind"), (1, 1, "user", "hi"), (1, 2, "assistant", "a <|im_end|>\n b"),
                       (1, 2, "assistant", "a <|im_end|>\n b"), (2, 1, "assistant", "<\\| <\\\\|im_start|> <<||"),
                       (2, None, None, None), (3, 0, "us\ner<|", "x" * 50_000), (4, 0, "assistant", None)],
                      "conv_id long, turn long, role string, text string"),
}


@pytest.fixture(scope="session")
def folder(spark, tmp_path_factory) -> str:
    """A folder with the tables above."""
    root = str(tmp_path_factory.mktemp("texts"))
    for name, (rows, schema) in TABLES.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory) -> str:
    """A folder with the same tables, all empty."""
    root = str(tmp_path_factory.mktemp("empty"))
    for name, (_, schema) in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="session")
def texts() -> dict:
    return {row[0]: row[1] for row in TABLES["documents"][0]}
