"""Intermediate tables that give their disk back.

Operators here work in several passes over large tables.  A pass is written to
the shared work folder, and the shuffle files it needed are dropped as soon as it
is written; the table itself can go once nothing reads it any more.  So disk use is
that of the largest pass and not of all together.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from marshcount.plans.workspace import scratch_path, write_table

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def staged(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a scratch folder of its own, frees its shuffle files and reads it back."""
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP, "false")
    conf.set(_CLEANUP, "true")
    try:
        path = scratch_path(df.sparkSession, name)
        table = write_table(df, path)
        _folders[table] = path
        return table
    finally:
        conf.set(_CLEANUP, before)


def discard(table: DataFrame) -> None:
    """Deletes the files of a table that :func:`staged` wrote; results still to be computed must not read it."""
    spark = table.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Inside, tables of large rows are read and handed to Python ``rows`` at a time, which bounds the memory of a task."""
    names = ("spark.sql.parquet.columnarReaderBatchSize", "spark.sql.execution.arrow.maxRecordsPerBatch")
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, rows)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
