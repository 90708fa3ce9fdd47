"""Streaming versions of the timeline, volume, output and late-charting jobs.

Each job consumes a folder that receives Parquet files of new rows (for
example one file per charting interval, in storetime order), keeps a stored
result table current, and after the available input is consumed returns the
stored table. ``work_dir`` holds the landed rows and the checkpoints; reusing
it resumes from the saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepflow.plans import quality as Q
from stepflow.plans.balance import with_output_ml
from stepflow.plans.rates import amounts_from_rates, fluid_rates
from stepflow.plans.reports import stay_category_volumes
from stepflow.sources.events import INPUT_EVENTS_SCHEMA, OUTPUT_EVENTS_SCHEMA, TIMELINE_INPUT_COLUMNS, TIMELINE_INPUT_SCHEMA
from stepflow.streaming.maintain import (
    DEFAULT_BUCKETS,
    land_rows,
    maintain_aggregate,
    read_result,
    recompute_touched_series,
)
from stepflow.operators.timeline import SERIES_KEYS


def _arriving(spark: SparkSession, source_dir: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _per_series_job(spark, source_dir, work_dir, table, build, files_per_batch, buckets) -> DataFrame:
    store = f"{work_dir}/received"
    # Only what ``build`` needs is kept for later steps: the timeline's columns.
    arriving = _arriving(spark, source_dir, INPUT_EVENTS_SCHEMA, files_per_batch).select(*TIMELINE_INPUT_COLUMNS)
    land_rows(arriving, store, f"{work_dir}/landing", buckets=buckets).awaitTermination()
    recompute_touched_series(
        spark,
        store,
        TIMELINE_INPUT_SCHEMA,
        table,
        build,
        f"{work_dir}/maintain-{table.rpartition('.')[2]}",
        buckets=buckets,
        # A landed batch writes up to one file per bucket, so each step takes one such batch or little more.
        max_files_per_trigger=buckets if files_per_batch else None,
    ).awaitTermination()
    return read_result(spark, table)


def stream_fluid_rates(
    spark, source_dir: str, work_dir: str, table: str, files_per_batch: int | None = 1, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Keep ``table`` equal to the rates timeline of all rows received so far."""
    return _per_series_job(
        spark, source_dir, work_dir, table, fluid_rates, files_per_batch, buckets
    )


def stream_fluid_amounts(
    spark, source_dir: str, work_dir: str, table: str, files_per_batch: int | None = 1, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Keep ``table`` equal to the amounts timeline of all rows received so far."""
    return _per_series_job(
        spark,
        source_dir,
        work_dir,
        table,
        lambda rows: amounts_from_rates(fluid_rates(rows)),
        files_per_batch,
        buckets,
    )


def stream_stay_volumes(
    spark, source_dir: str, work_dir: str, table: str, files_per_batch: int | None = 1, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Keep per-series, per-category volumes current."""
    return _per_series_job(
        spark,
        source_dir,
        work_dir,
        table,
        lambda rows: stay_category_volumes(amounts_from_rates(fluid_rates(rows))),
        files_per_batch,
        buckets,
    )


def stream_output_totals(spark, source_dir: str, work_dir: str, table: str, files_per_batch: int | None = 1) -> DataFrame:
    """Running output volume per series from the charted output stream."""
    arriving = with_output_ml(_arriving(spark, source_dir, OUTPUT_EVENTS_SCHEMA, files_per_batch))
    totals = arriving.groupBy(*SERIES_KEYS).agg(
        F.coalesce(F.sum("_ml"), F.lit(0.0)).alias("output_volume"), F.count("_ml").alias("n_rows")
    )
    maintain_aggregate(totals, table, f"{work_dir}/output-totals").awaitTermination()
    return spark.table(table)


def stream_late_rows(spark, source_dir: str, work_dir: str, table: str, files_per_batch: int | None = 1) -> DataFrame:
    """Late-charting counts per day; any earlier day may still change."""
    arriving = _arriving(spark, source_dir, INPUT_EVENTS_SCHEMA, files_per_batch)
    audit = Q.late_charting_audit(arriving)
    maintain_aggregate(audit, table, f"{work_dir}/late-rows").awaitTermination()
    return spark.table(table)
