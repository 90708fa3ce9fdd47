"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused path under spark.checkpoint.dir, or under the warehouse where that is unset."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/stepflow-{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df once and read it back, so that later steps and lost executors never recompute it."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    back._scratch_path = path
    return back


def discard(df: DataFrame) -> None:
    """Remove the files of a table that `stored` wrote in this run; anything else is left alone."""
    path = df.__dict__.pop("_scratch_path", None)
    if path:
        jvm = df.sparkSession._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(df.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(target, True)


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int):
    """Read at most this many rows at once, and send no more to Python, in jobs started inside.

    Meant for tables with long rows: a batch is held several times over, and otherwise has thousands of rows.
    """
    names = ("spark.sql.parquet.columnarReaderBatchSize", "spark.sql.execution.arrow.maxRecordsPerBatch")
    before = [spark.conf.get(name) for name in names]
    try:
        for name in names:
            spark.conf.set(name, str(rows))
        yield
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
