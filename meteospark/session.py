"""Session-level helpers: shared scratch folders and lineage cuts.

Jobs that write outputs or cut lineage use the folder the cluster names in
``spark.checkpoint.dir``. Only a local master may go without that setting: the library then
picks a local folder and records the choice in the session, so later calls agree. On a
cluster a missing setting is an error, since executors do not share local folders.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``). With a local
    master and no such setting, a local folder is chosen and registered as the context's
    checkpoint folder; with any other master that is a ``ValueError``."""
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(f"{_CHECKPOINT_KEY} must name a folder that all executors share (master: {sc.master})")
        root = tempfile.mkdtemp(prefix="meteospark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as a Parquet table in a fresh folder under the shared checkpoint
    folder and return the table read back.

    The copy survives the loss of executors, unlike cached or local copies, and is computed
    by a single job (an eager RDD checkpoint would compute an unpersisted plan twice);
    later readers get Parquet's column pruning and filter pushdown.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    df.write.parquet(path)
    table = spark.read.parquet(path)
    table.cut_path = path
    return table


def release(table: DataFrame) -> None:
    """Delete the files of a table that :func:`cut_lineage` wrote and nothing reads any more."""
    delete_folder(table.sparkSession, table.cut_path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder made by this run, on whatever file system holds it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
