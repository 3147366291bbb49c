"""Whole-table results against plain Python on tables with odd rows."""

import random
import zlib
from collections import defaultdict

import pytest

import corpus_pipeline
from tests.llm import plain
from tests.llm.conftest import TABLES
from urbanmove.llm import archives, chat, queries
from urbanmove.sources.tables import read_table


def by_id(df, columns: int) -> dict:
    rows = df.collect()
    out = {r[0]: tuple(r[1:1 + columns]) for r in rows}
    assert len(out) == len(rows)
    return out


def test_shards(spark, folder, texts):
    rows = queries.shard_placement(spark, folder).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 24)
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
    assert len(rows) == len(texts)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_token_counts(spark, folder, texts):
    encode = plain.tokenizer().encode
    expected = {}
    for doc, text in texts.items():
        n = len(encode(text or "", add_special_tokens=False).ids)
        expected[doc] = len((text or "").encode()), n, n > 512
    assert by_id(queries.document_token_counts(spark, folder), 3) == expected


def test_packing(spark, folder, texts):
    assert plain.check_packing(texts, queries.packed_sequences(spark, folder).collect()) < 2048


def test_personal_data(spark, folder, texts):
    assert by_id(queries.personal_data_spans(spark, folder), 5) == {
        doc: plain.personal_data(text) for doc, text in texts.items()}


def test_archives(spark, folder):
    pages = [(page, html) for page, _, html in TABLES["pages"][0]]
    assert by_id(queries.archived_pages(spark, folder), 4) == plain.archive(pages)


def test_pages_without_an_id_keep_their_payload(spark, tmp_path):
    pages = spark.createDataFrame([(None, "u", "y" * 1500)] * 2 + [(None, None, None)],
                                  "page_id long, url string, html string")
    archives.write_archives(pages, str(tmp_path / "archive"), "2024-05-01T00:00:00Z")
    found = archives.read_archives(spark, str(tmp_path / "archive")).collect()
    assert sorted((r["page_id"], r["record_type"], bytes(r["payload"])) for r in found) == [
        (None, "response", b""), *[(None, "response", b"y" * 1500)] * 2]


def test_large_pages_and_their_revisits(spark, tmp_path, monkeypatch):
    """Files stay within their size, each record is a gzip member, and revisits get their payload back."""
    monkeypatch.setattr(archives, "REVISITS_PER_COPY", 2)
    pick = random.Random(2)
    large = [pick.randbytes(n).hex() for n in (400_000, 300_000, 9_000_000)]
    rows = [(n, "u", large[n % 2]) for n in range(12)] + [(20, "u", large[2]), (21, "u", "short"), (22, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = str(tmp_path / "archive")
    archives.write_archives(pages.coalesce(1), folder, "2024-05-01T00:00:00Z", file_bytes=500_000)
    files = [f.read_bytes() for f in (tmp_path / "archive").rglob("part-*")]
    assert sorted(len(f) > 500_000 for f in files) == [False] * (len(files) - 1) + [True] and len(files) > 2
    for content in files:
        while content:
            member = zlib.decompressobj(31)
            record = member.decompress(content)
            assert member.eof and (record.startswith(b"WARC/1.1\r\n") and record.count(b"WARC-Type") == 1 or not record)
            content = member.unused_data
    records = archives.read_archives(spark, folder)
    assert records.where("record_type = 'revisit'").count() == 10
    whole = archives.with_payloads(records).collect()
    assert {r["page_id"]: bytes(r["payload"]).decode() for r in whole} == {n: html or "" for n, _, html in rows}
    assert len(whole) == len(rows)
    alone = archives.with_payloads(records.where("record_type = 'revisit'")).collect()
    assert [r["payload"] for r in alone] == [None] * 10


def test_benchmark_passages(spark, folder, texts):
    assert by_id(queries.benchmark_passages(spark, folder), 5) == {
        doc: plain.benchmark_hits(text, TABLES["benchmark"][0]) for doc, text in texts.items()}


def test_conversations(spark, folder):
    found = by_id(chat.conversation_digests(read_table(spark, folder, "conversations")), 4)
    assert found == plain.conversations(TABLES["conversations"][0])


def test_quality_statistics(spark, folder, texts):
    found = by_id(queries.document_quality(spark, folder), 7)
    assert {doc: r[:6] for doc, r in found.items()} == {doc: plain.quality(text) for doc, text in texts.items()}
    assert not any(r[5] and r[6] for r in found.values())


def test_near_duplicates(spark, folder, texts):
    prints = {doc: plain.fingerprint(text) for doc, text in texts.items()}
    groups = plain.components(prints)
    assert by_id(queries.near_duplicate_groups(spark, folder), 2) == {
        doc: (f"{p:016x}", groups[doc]) for doc, p in prints.items()}


def test_licences(spark, folder, texts):
    found = by_id(queries.document_licences(spark, folder), 2)
    named = {texts[doc]: r[1] for doc, r in found.items() if r[0]}
    assert named == {"Licensed under the Apache License, Version 2.0.\nMore text.": "Apache-2.0",
                     "released under the\nMIT license.": "MIT"}


@pytest.mark.parametrize("query", [
    queries.shard_placement, queries.document_token_counts, queries.packed_sequences, queries.personal_data_spans,
    queries.archived_pages, queries.benchmark_passages, queries.document_licences, queries.document_quality,
    queries.near_duplicate_groups, corpus_pipeline.run])
def test_empty_tables_give_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


def test_pipeline(spark, folder, texts):
    """Each stage keeps the documents' columns and does what it is for."""
    docs, kept = read_table(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == list(corpus_pipeline.COLUMNS)
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert all(len((t or "").split()) >= 50 for t in kept["quality_rules"].values())
    assert len(set(kept["near_duplicates"].values())) == len(kept["near_duplicates"])
    assert set(kept["personal_data"]) == set(kept["decontamination"]) <= set(kept["near_duplicates"])
    packed = corpus_pipeline.run(spark, folder).collect()
    plain.check_packing(kept["personal_data"], packed)


def test_one_row_of_each_group_is_kept(spark):
    """Also where rows repeat an id or have none."""
    texts = [(None, "one text"), (None, "one text"), (1, "one text"), (1, "one text"), (2, "one text"),
             (None, "quite another"), (None, "quite another"), (1, "a third of them")]
    rows = [(doc, text, "en", "a", len(text)) for doc, text in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == [
        ("a third of them", 1), ("one text", 1), ("quite another", None)]
