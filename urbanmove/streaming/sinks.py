"""Exactly-once micro-batch output and stream sources over staged tables.

A ``foreachBatch`` writer puts batch ``n`` into ``{table}/batch_id={n}`` with
overwrite, so a batch replayed after a failure replaces its own earlier
attempt instead of adding to it; together with the query checkpoint every
batch lands exactly once.

Upserts keep a table by day: a batch reads and rewrites only the days it has
rows of, into its own folder, and then lists those days.  A day's rows are those
of the last batch that listed it, so readers never see half a batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from urbanmove.operators.dedup import latest_per_key
from urbanmove.plans.warehouse import path_missing

NO_DAY = "none"


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(f"{table}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All committed batch rows of ``table``; empty when none were written."""
    try:
        return spark.read.schema(f"{schema}, batch_id bigint").parquet(table)
    except AnalysisException as error:
        if not path_missing(error):
            raise
        return spark.createDataFrame([], f"{schema}, batch_id bigint")


def day_text(time: Column) -> Column:
    """The day that a row is stored under; rows without a readable time share one."""
    return F.coalesce(time.cast("date").cast("string"), F.lit(NO_DAY))


def days_of(rows: DataFrame) -> list[str]:
    """The distinct values of ``day``, of which a calendar bounds the number."""
    return [r["day"] for r in rows.select("day").distinct().collect()]


def merge_days(rows: DataFrame, table: str, batch_id: int, keys: list[str], order: str) -> None:
    """Merge a batch into a table kept by ``day``: of each key, which must include
    ``day``, the row with the highest ``order`` stays."""
    spark = rows.sparkSession
    stored = (read_days(spark, table, _ddl(rows), before=batch_id)
              .where(F.col("day").isin(days_of(rows))))
    write_batch(latest_per_key(stored.unionByName(rows), keys, order), f"{table}/rows", batch_id,
                partition_by="day")
    written = spark.read.schema("day string").parquet(f"{table}/rows/batch_id={batch_id}")
    write_batch(written.distinct().coalesce(1), f"{table}/days", batch_id)


def read_days(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """Current rows of a table kept by day, or those before batch ``before``."""
    listed = read_batches(spark, f"{table}/days", "day string")
    if before is not None:
        listed = listed.where(F.col("batch_id") < before)
    # One row per calendar day.
    newest = F.broadcast(listed.groupBy("day").agg(F.max("batch_id").alias("batch_id")))
    return read_batches(spark, f"{table}/rows", schema).join(newest, ["day", "batch_id"]).drop("batch_id")


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)


def staged_stream(spark: SparkSession, folder: str, name: str, schema,
                  files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of staged table ``name`` kept in ``folder``.

    A staged table is either a folder of Parquet files or one file
    ``{name}.parquet``; files are taken oldest first.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Written as a pattern, the path may lead to a folder or to a file.
    return reader.load(f"{folder.rstrip('/')}/{name}.parque[t]")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
