"""Parts of the operators that whole-table results do not show."""

import random
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from urbanmove.llm import (chat, decontamination, licenses, near_duplicates, packing, personal_data, quality,
                           sharding, token_counts)
from urbanmove.llm.ranks import number_within


def test_shard_weights_and_movement(spark):
    tree = [*sharding.balanced_tree(8)[:-1], sharding.Shard(0, 1, 7, 3.0)]
    heavier = [s._replace(weight=5.0) if s.shard == 7 else s for s in tree]
    rows = sharding.assign_shards(spark.range(40_000), "id", tree)
    rows = sharding.assign_shards(rows, "id", heavier, "after")
    counts = Counter((r["shard"], r["after"]) for r in rows.collect())
    share = sum(n for (a, _), n in counts.items() if a == 7) / 40_000
    assert abs(share - 0.3) < 0.02
    # The heavier rack only gains, and within it only the heavier shard does.
    assert not any(a // 4 == 1 and b // 4 == 0 for a, b in counts)
    assert not any(a == 7 and b != 7 for a, b in counts)


def test_other_columns_pass_through(spark):
    """Columns named like working columns keep their values."""
    names = ["region", "rack", "_start", "_bucket", "_inside", "_size", "judged"]
    rows = spark.range(50).select("id", F.col("id").alias("doc_id"), F.lit("some words").alias("text"),
                                  *(F.col("id").alias(n) for n in names))
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for done in (sharding.assign_shards(rows, "id", sharding.balanced_tree(4)),
                 number_within(rows, "text", ["id"], "n"), quality.judge_quality(rows, labels)):
        assert done.where(" AND ".join(f"{n} = id" for n in names)).count() == 50


def test_numbering_with_one_large_group(spark):
    rows = spark.range(5000).selectExpr("id", "IF(id % 3 = 0, id, -1) AS g")
    numbered = number_within(rows, "g", ["id"], "n").collect()
    assert sorted(r["n"] for r in numbered if r["g"] == -1) == list(range(3333))
    assert all(r["n"] == 0 for r in numbered if r["g"] != -1)


@pytest.mark.parametrize("counts", [
    {}, {1: 1}, {700: 1000}, {1024: 3, 1023: 5, 1: 2}, {n: n % 7 for n in range(1, 1025)}, {513: 10, 511: 4, 3: 9}])
def test_plan_places_each_piece_once(counts):
    runs = packing.plan_windows(counts, 1024, 4)
    seen, fill = Counter(), Counter()
    for r in runs:
        assert r.first == seen[r.length]
        seen[r.length] = r.last
        for n in range(r.last - r.first):
            if r.per_window:
                fill[r.sequence + n // r.per_window] += r.length
    assert seen == Counter({n: c for n, c in counts.items() if c})
    assert all(1020 <= f <= 1024 for f in fill.values())


def test_closest_fill_is_the_best():
    # 3 x 7 + 9 = 30 is the only way to 30; 31 can't be reached.
    assert packing.closest_fill({7: 3, 9: 2, 20: 0}, 31) == Counter({7: 3, 9: 1})


def test_whole_tokens_are_proved():
    counter = token_counts.TokenCounter(token_counts.load_vocabulary())
    assert "Ġthe" in counter.whole and counter.count("the the") == 2
    assert "<|endoftext|>" not in counter.whole


def test_masking_and_context():
    # All names, numbers and keys below are made up for this test.
    text = "Mail ann@mail.example.org, IBAN GB82 WEST 1234 5698 7654 32 OK, ssn 078-05-1120, id 078-05-1120."
    # The second number lies near the context word too.
    assert personal_data.masked(text) == "Mail <EMAIL>, IBAN <IBAN> OK, ssn <NATIONAL_ID>, id <NATIONAL_ID>."
    assert personal_data.masked("nothing here, version 1.2.3") == "nothing here, version 1.2.3"
    assert personal_data.masked("token = \"0641917ea4e9feb9\" set") == "token = \"<SECRET>\" set"
    assert personal_data.masked(f"token={'0641917ea4e9feb9' * 20} set") == "token=<SECRET> set"
    assert personal_data.masked(None) is None


def test_benchmark_in_several_passes(spark):
    items = spark.createDataFrame([(n, f"alpha{n} beta{n} gamma{n}") for n in range(40)], "item_id int, text string")
    docs = spark.createDataFrame([(1, " ".join(f"alpha{n} beta{n} gamma{n} pause" for n in range(40)), "kept")],
                                 "doc_id long, text string, items string")
    once = decontamination.find_passages(docs, items).collect()
    assert decontamination.find_passages(docs, items, pass_bytes=600).collect() == once
    assert once[0]["n_words"] == 160 and len(once[0]["items"]) == 40


def test_passages_equal_a_plain_search(spark):
    """Few distinct words, so that windows overlap, repeat and share their last words."""
    pick = random.Random(4)

    def text(most: int) -> str:
        return " ".join(pick.choice("abcd") for _ in range(pick.randrange(most)))

    items = [(n, text(9)) for n in range(30)] + [(3, None), (None, "d d d d d d")]
    rows = [(n, text(60), n, "kept") for n in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long, found string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    named = [("" if item is None else item, of) for item, of in items]
    for pass_bytes in (1 << 20, 100):
        found = decontamination.find_passages(docs, benchmark, 5, pass_bytes)
        assert found.columns[:4] == docs.columns and found.where("found = 'kept' AND row = doc_id").count() == 150
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.withColumn(
            "n_hit", decontamination.n_hit_words()).collect()} == {
            n: plain.passages(of, named, 5) for n, of, *_ in rows}


def test_licence_notices_in_order():
    notice = "\n\n".join(licenses.SENTENCES[s] for s in licenses.RULES[0][1])
    found = licenses.find_licences(f"Intro text here. {notice}\n\nReleased under the MIT License.")
    assert [(f.licence, f.rule) for f in found] == [("Apache-2.0", 0), ("MIT", 5)]
    assert licenses.find_licences("We compare the MIT License with others.") == []


@pytest.mark.parametrize("first, mark, last", [
    ("", "", ""), ("", "# ", ""), ("", "// ", ""), ("/*\n", " * ", "\n */"), ("", ";; ", ""), ("", "-- ", "")])
@pytest.mark.parametrize("between", ["\n", "\n\n"])
def test_licence_notices_in_comments(first, mark, last, between):
    """Wrapped notices are found below a copyright line and above code."""
    for number, (licence, names) in enumerate(licenses.RULES):
        if len(names) > 1:
            notice = between.join(textwrap.fill(licenses.SENTENCES[s], 70) for s in names)
            lines = f"Copyright 2020 Somebody\n{notice}".split("\n")
            text = first + "\n".join((mark + line).rstrip() for line in lines) + last + "\nimport os\n"
            assert [(f.licence, f.rule) for f in licenses.find_licences(text)] == [(licence, number)]


@pytest.mark.parametrize("mark", ["", "# ", "// ", " * ", " " * 400])
def test_foundation_header(mark):
    """The header as it stands in files, wrapped and with the address set apart."""
    s = licenses.SENTENCES
    header = [textwrap.fill("  ".join(s[n] for n in ("asf-contributed", "asf-notice", "asf-grant", "apache-copy")), 72),
              "", "    " + s["apache-address"], "",
              textwrap.fill("  ".join((s["apache-disclaimer"], s["apache-see"])), 72)]
    text = "\n".join((mark + line).rstrip() for line in "\n".join(header).split("\n"))
    found = licenses.find_licences(f"{text}\n\nimport os\n")
    assert [f.licence for f in found] == ["Apache-2.0"] and len(licenses.RULES[found[0].rule][1]) == 7


@pytest.mark.parametrize("line, licence", [
    ("# SPDX-License-Identifier: MIT", "MIT"), ("/* SPDX-License-Identifier: GPL-2.0-only */", "GPL-2.0-only"),
    ("<!-- SPDX-License-Identifier: (MIT OR Apache-2.0) -->", "(MIT OR Apache-2.0)"),
    ("// SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note", "GPL-2.0 WITH Linux-syscall-note")])
def test_stated_licences(line, licence):
    found = licenses.find_licences(f"#!/bin/sh\n{line}\n\nReleased under the MIT License.\n")
    assert [(f.licence, f.rule) for f in found] == [(licence, licenses.STATED_RULE), ("MIT", 5)]
    assert licenses.find_licences("SPDX-License-Identifier: \n") == []


def test_every_licence_rule_finds_its_notice():
    for number, (licence, names) in enumerate(licenses.RULES):
        text = "Some text.\n" + "\n".join(licenses.SENTENCES[s] for s in names) + "\nMore text."
        assert [(f.licence, f.rule) for f in licenses.find_licences(text)] == [(licence, number)]
    assert {"LGPL-2.1-or-later", "AGPL-3.0-or-later", "MPL-2.0", "ISC", "Unlicense"} <= {r[0] for r in licenses.RULES}


def test_all_rights_reserved():
    def found(text: str) -> list[str]:
        return [f.licence for f in licenses.find_licences(text)]

    assert found("Some text\nAll rights reserved.\nmore text") == [licenses.RESERVED]
    assert found("Copyright 2020 Somebody. All rights reserved.\nLicensed under the MIT License.") == ["MIT"]
    assert found("All rights reserved. Other text. Licensed under the MIT License.") == [licenses.RESERVED, "MIT"]


def test_roles_out_of_order_are_reported(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c"), (2, 0, "assistant", "d")],
                                  "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.format_conversations(turns).collect()}
    assert (found[1]["wrong_turns"], found[2]["wrong_turns"]) == (1, 1)
    assert found[2]["text"] == "<|im_start|>assistant\nd<|im_end|>\n"
    assert [(s["text"], s["loss"]) for s in found[2]["segments"]][1] == ("d", True)


def test_learned_rules_on_held_out_rows():
    pick = np.random.default_rng(3)
    x = pick.random((6000, 6))
    bad = (x[:, 0] > 0.8) & (x[:, 3] < 0.5) | (x[:, 4] > 0.95)
    rules = quality.learn_rules(x[:3000], bad[:3000])
    said = np.any([quality.covers(r, x[3000:]) for r in rules], axis=0)
    assert (said == bad[3000:]).mean() > 0.97
    assert quality.learn_rules(x, np.zeros(len(x), bool)) == []


@pytest.mark.parametrize("most_bits", [1, 3, 5])
def test_chains_keep_every_close_pair(spark, most_bits):
    """No pair within the limit lacks a common key or fails the chain test."""
    pick = np.random.default_rng(most_bits)
    a = pick.integers(-2**63, 2**63 - 1, 2000)
    flips = np.array([sum(1 << int(b) for b in pick.choice(64, most_bits, replace=False)) for _ in a], np.uint64)
    b = (a.view(np.uint64) ^ flips).view(np.int64)
    assert near_duplicates.within_chain(a ^ b, most_bits).all()
    pairs = spark.createDataFrame(list(zip(a.tolist(), b.tolist())), "a long, b long")
    shared = pairs.select(*(near_duplicates.chain_keys(pairs[c], most_bits).alias(c) for c in "ab"))
    assert shared.where("NOT arrays_overlap(a, b)").count() == 0


@pytest.mark.parametrize("others", [1, 2])
def test_links_across_the_top_bit(spark, others):
    """Fingerprints that differ in the sign bit and in one or two others are linked."""
    pick = np.random.default_rng(others)
    a = pick.integers(-2**63, 2**63 - 1, 300)
    flips = np.array([1 << 63 | sum(1 << int(b) for b in pick.choice(63, others, replace=False)) for _ in a], np.uint64)
    b = (a.view(np.uint64) ^ flips).view(np.int64)
    prints = spark.createDataFrame([(p,) for p in [*a.tolist(), *b.tolist()]], "bits long")
    found = {frozenset(r) for r in near_duplicates.find_links(prints, 3).collect()}
    assert found == {frozenset(p) for p in zip(a.tolist(), b.tolist())}


def test_crowded_keys_are_compared_in_blocks(spark, monkeypatch):
    """A dense cluster, a chain and single prints give the same groups in small blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 20)
    pick = np.random.default_rng(1)
    dense = {(1 << int(a)) | (1 << int(b)) for a, b in pick.integers(0, 40, (300, 2))}
    chain = {sum(0b111 << 3 * k for k in range(n)) | 0x5A5A << 48 for n in range(12)}
    prints = sorted(dense | chain)
    rows = spark.createDataFrame([(p,) for p in prints], "bits long")
    found = near_duplicates.linked_groups(near_duplicates.find_links(rows, 3)).collect()
    roots = {p: p for p in prints} | {r["node"]: r["root"] for r in found}
    expected = plain.components({n: p for n, p in enumerate(prints)})
    assert {prints.index(p): prints.index(r) for p, r in roots.items()} == expected
