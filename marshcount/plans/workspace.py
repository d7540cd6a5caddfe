"""Where jobs keep the tables they write between stages.

Intermediate tables go under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so they survive the loss of any executor, each
in a folder of its own.  Outputs that a caller names keep their path and are
replaced by a rerun.  Only a local session without that setting
gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Partitions that one task writes side by side; only a task with more sorts its rows by partition.
OPEN_FILES = 100


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if conf_dir:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="marshcount-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/") if sc.getCheckpointDir() else folder
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A folder of its own for one intermediate table, under the shared work folder.

    Every call gets another folder, so no job can replace a table that an
    earlier, still lazy result reads.
    """
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def session_setting(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """Sets a session setting for the block and then puts the earlier value back."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Writes ``df`` as Parquet at ``path``, replacing the whole earlier copy, and reads it back.

    The overwrite is static whatever the session says, so partitions absent
    from ``df`` do not survive from an earlier run.  With ``partition_by``, a
    task keeps one file open per partition instead of sorting its rows.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        with session_setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES):
            writer.partitionBy(partition_by).parquet(path)
    else:
        writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a scratch folder of its own and reads it back.

    Cuts the lineage, so later stages that read the table several times
    start from the written copy instead of recomputing it.
    """
    return write_table(df, scratch_path(df.sparkSession, name))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` hashed by ``keys`` over enough tasks for every core, for few bytes that take much work.

    Adaptive execution sizes tasks by bytes and would leave such rows in one or two tasks.
    """
    spark = df.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(tasks, *keys)


def cut_lineage(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of ``df`` in the shared work folder.

    For small intermediate results that several jobs read: the plan above
    them runs once, and a lost executor re-reads the checkpoint files
    instead of recomputing it.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
