"""The operators over whole tables of a folder, each taking (spark, folder)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.llm import (archives, decontamination, licenses, near_duplicates, packing, personal_data,
                           quality, repeated_passages, sharding, token_counts)
from urbanmove.llm.ranks import number_within
from urbanmove.sources.tables import read_table
from urbanmove.workspace import new_run_folder

SHARDS = 24
TOKEN_LIMIT = 512


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, and its shard once one more is there."""
    tree = sharding.balanced_tree(SHARDS)
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = sharding.assign_shards(docs, "doc_id", tree)
    placed = sharding.assign_shards(placed, "doc_id", sharding.with_new_region(tree), "grown_shard")
    return number_within(placed, "shard", ["doc_id"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the limit."""
    docs = token_counts.count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the spans of personal data in every document."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", personal_data.personal_data(F.col("text")).alias("spans"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return docs.select("doc_id", *(count(k).alias(f"n_{k}") for k in personal_data.BASE_KINDS),
                       F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                       listed("spans").alias("spans"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and list the records read back from them."""
    archive = new_run_folder(spark, "archives")
    archives.write_archives(read_table(spark, folder, "pages"), archive,
                            datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    records = archives.read_archives(spark, archive)
    own = F.col("record_type") == "response"
    return records.select(
        "page_id",
        F.when(own, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(own, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the verdict."""
    found = decontamination.find_passages(read_table(spark, folder, "documents").select("doc_id", "text"),
                                          read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", decontamination.n_hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document's sentences state, in order of appearance."""
    found = licenses.scan_licences(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("licences").cast("long").alias("n_notices"),
                        F.array_join(F.array_distinct("licences.licence"), ",").alias("licences"),
                        F.col("licences").alias("notices"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and the verdict of the quality rules."""
    judged = quality.judge_quality(read_table(spark, folder, "documents").select("doc_id", "text"),
                                   read_table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return near_duplicates.group_near_duplicates(read_table(spark, folder, "documents"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when strings of 200 bytes found elsewhere are removed."""
    cleaned = repeated_passages.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed",
                          "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
