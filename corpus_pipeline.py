"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder), where ``folder`` holds the side tables,
and returns what the next stage reads.  ``run`` applies all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.llm import decontamination, near_duplicates, packing, personal_data, quality
from urbanmove.sources.tables import read_table
from urbanmove.workspace import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.judge_quality(docs, read_table(spark, folder, "labels")).where("kept").select(*COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates, one with the smallest id.

    Ids may repeat or be NULL; a row without an id is kept only where its whole
    group has none.
    """
    # Written, since row numbers may differ when they are computed again.
    rows = materialize(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("_row")), "numbered-documents")
    key = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "_row")
    groups = near_duplicates.group_near_duplicates(rows.select(key.alias("doc_id"), "text"))
    firsts = groups.where("doc_id = component_id").select("doc_id._row")
    return rows.join(firsts, "_row", "left_semi").select(*COLUMNS)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents contaminated with benchmark passages."""
    found = decontamination.find_passages(docs, read_table(spark, folder, "benchmark"))
    return found.where(~decontamination.is_contaminated()).select(*COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in texts by markers."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the texts' tokens into sequences of 1024."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_texts),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, writing each one's result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
