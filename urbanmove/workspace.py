"""Shared working folders for written tables and lineage cuts.

Jobs that write (landing, staging, warehouse loads) and plans that cut
lineage use the folder the cluster names in ``spark.checkpoint.dir``, a
location every executor can reach.  Only a local-mode session without that
setting gets a fresh temporary folder, which is then set as the session's
checkpoint folder.  (``spark.checkpoint.dir`` is fixed when the session
starts; clusters set it there.)
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions."""
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="urbanmove-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder path under the shared root that no earlier run used."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Cut lineage by writing ``df`` as Parquet under the shared folder and
    reading it back.

    Used for derived tables (such as the station history) that several later
    joins read and whose size is checked before broadcasting.  The plan runs
    once, the copy survives executor loss, unlike a cache, and the read-back
    carries exact size statistics for the planner.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def written_once(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """``df`` written and read back for the steps of a ``with`` block, which ends
    with the removal of the written folder."""
    spark = df.sparkSession
    path = new_run_folder(spark, label)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    try:
        df.write.parquet(path)
        yield spark.read.parquet(path)
    finally:
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
