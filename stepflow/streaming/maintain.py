"""Structured Streaming jobs that keep derived tables current as rows arrive.

Rows may arrive in any order and days late, and a late row changes segments
of its series that were computed long before. Two patterns cover all jobs:

* **Per-series recomputation** (timelines and volumes). A first query lands
  the incoming rows in a Parquet store through Spark's file sink, which is
  exactly-once: its metadata log records the files of each committed batch,
  so a restarted query neither loses nor duplicates rows. A second query
  reads that store as a stream; for every micro-batch it recomputes the
  series touched by the batch from their stored rows and swaps the result
  partitions (series-hash buckets) that hold them, each atomically.
  Replaying a batch recomputes the same series from the same rows, so the
  result is idempotent.
* **Streaming aggregation** (totals and counts). Spark keeps the running
  aggregate in its checkpointed state store; each batch's complete result
  replaces the stored table atomically.

Progress lives in checkpoint directories given by the caller, which should be
on shared storage (for example under ``spark.checkpoint.dir``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stepflow.operators.prefix import series_struct
from stepflow.operators.timeline import SERIES_KEYS
from stepflow.sources.tables import (
    materialize_partitioned,
    replace_partitions,
    replace_table,
    set_table_property,
    table_exists,
)

LAST_BATCH = "stepflow.last_batch"
BUCKET = "_bucket"

# Series buckets of the landed rows and of maintained results. A batch reads
# and rewrites only the buckets holding series it touches.
DEFAULT_BUCKETS = 64

# Touched series are marked in so many 64-bit words, which every task can hold.
MARK_WORDS = 1 << 17


def series_bucket(keys=SERIES_KEYS, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Hash bucket of a series: a small, stable number shared by all its rows."""
    return F.pmod(F.xxhash64(series_struct(keys)), F.lit(buckets))


def _mark(keys) -> tuple[Column, Column]:
    """The word that marks a series, and its bit in there. Few series share both."""
    hashed = F.xxhash64(series_struct(keys))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(hashed, F.lit(64)).cast("int"))
    return F.pmod(F.shiftright(hashed, 6), F.lit(MARK_WORDS)), bit


def touched_marks(batch: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """The marks of all series in a batch: at most MARK_WORDS rows, however many series there are."""
    word, bit = _mark(keys)
    return batch.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))


def land_rows(
    source: DataFrame,
    store_path: str,
    checkpoint: str,
    keys=SERIES_KEYS,
    buckets: int = DEFAULT_BUCKETS,
    available_now: bool = True,
) -> StreamingQuery:
    """Append a stream of rows to a Parquet store, exactly once, bucketed by series.

    A batch writes one file per bucket, whatever its size. A reader that takes a fixed number of
    files at a time therefore needs no more steps for larger input.
    """
    writer = (
        source.withColumn(BUCKET, series_bucket(keys, buckets))
        .repartition(buckets, BUCKET)
        .writeStream.format("parquet")
        .partitionBy(BUCKET)
        .option("path", store_path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def recompute_touched_series(
    spark: SparkSession,
    store_path: str,
    schema: T.StructType,
    result_table: str,
    build: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    keys=SERIES_KEYS,
    buckets: int = DEFAULT_BUCKETS,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``result_table`` equal to ``build(all stored rows)``, batch by batch.

    ``build`` maps rows to result rows and must treat every series (the
    ``keys``) independently, as the timeline jobs do. The store (written by
    :func:`land_rows`) and the result are both partitioned by series bucket:
    a batch reads only the stored rows of the buckets it touches, rebuilds
    only the series it touches, and re-points only those buckets' partitions
    of the result table. Other buckets are neither read nor rewritten.

    Touched series are told by marks of bounded size, so stored rows and
    results are picked where they are read, without a shuffle. A series that
    shares its mark with a touched one is rebuilt too, which changes nothing.
    """
    stored_schema = T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())])
    if not table_exists(spark, result_table):
        empty = build(spark.createDataFrame([], schema)).withColumn(BUCKET, F.lit(None).cast("int"))
        materialize_partitioned(empty, result_table, BUCKET)
    reader = spark.readStream.schema(stored_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arriving = reader.parquet(store_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        # At most ``buckets`` small integers reach the Spark driver.
        hit = sorted(r[0] for r in batch.select(BUCKET).distinct().collect())
        if not hit:
            return
        in_hit = F.col(BUCKET).isin(hit)
        word, bit = _mark(keys)
        marks = F.broadcast(touched_marks(batch, keys))
        touched = (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bit) != 0)
        rows = spark.read.schema(stored_schema).parquet(store_path).filter(in_hit).join(marks, touched, "left_semi")
        fresh = build(rows.drop(BUCKET)).withColumn(BUCKET, series_bucket(keys, buckets).cast("int"))
        kept = spark.table(result_table).filter(in_hit).join(marks, touched, "left_anti")
        replace_partitions(kept.unionByName(fresh), result_table, BUCKET, hit)
        set_table_property(spark, result_table, LAST_BATCH, str(batch_id))

    writer = arriving.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_result(spark: SparkSession, result_table: str) -> DataFrame:
    """A maintained result table without its bucket column."""
    return spark.table(result_table).drop(BUCKET)


def maintain_aggregate(
    aggregated: DataFrame, result_table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run a streaming aggregation and store its complete result after each batch."""
    spark = aggregated.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, result_table)
        set_table_property(spark, result_table, LAST_BATCH, str(batch_id))

    writer = (
        aggregated.writeStream.outputMode("complete")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
