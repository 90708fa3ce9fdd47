"""Streaming jobs: late rows, and a stop and restart from saved progress."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

import worked_examples as W
from stepflow.plans import rates as R
from stepflow.plans.reports import stay_category_volumes
from stepflow.sources.events import INPUT_EVENTS_SCHEMA, TIMELINE_INPUT_COLUMNS
from stepflow.streaming import jobs as S
from stepflow.streaming import maintain
from stepflow.streaming.maintain import land_rows


def _full_rows(spark):
    """The worked examples in the full 26-column layout, charted over two days.

    Stay 1's rows are charted last, days after they ended (made-up late rows).
    """
    base = W.input_frame(spark)
    late = F.when(F.col("stay_id") == 1, F.expr("TIMESTAMP_NTZ'2150-01-03 00:00:00'"))
    stored = F.coalesce(late, F.expr("TIMESTAMP_NTZ'2150-01-01 12:00:00'"))
    cols = []
    for f in INPUT_EVENTS_SCHEMA.fields:
        if f.name in base.columns:
            cols.append(F.col(f.name))
        elif f.name == "storetime":
            cols.append(stored.alias("storetime"))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return base.select(*cols)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_restart_resumes_without_loss_or_double_counting(spark, tmp_path):
    rows = _full_rows(spark)
    source = str(tmp_path / "source")
    work = str(tmp_path / "work")
    ns = f"s_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE NAMESPACE {ns}")
    cut = F.expr("TIMESTAMP_NTZ'2150-01-02 00:00:00'")
    rows.filter(F.col("storetime") < cut).write.mode("append").parquet(source)
    first = S.stream_fluid_rates(spark, source, work, f"{ns}.rates")
    assert _rows(first) == _rows(R.fluid_rates(W.input_frame(spark).filter("stay_id <> 1 OR stay_id IS NULL")))
    # The job stops here; late rows arrive; the job restarts from its checkpoints.
    rows.filter(F.col("storetime") >= cut).write.mode("append").parquet(source)
    second = S.stream_fluid_rates(spark, source, work, f"{ns}.rates")
    assert _rows(second) == _rows(R.fluid_rates(W.input_frame(spark)))
    # A third start with nothing new changes nothing.
    assert _rows(S.stream_fluid_rates(spark, source, work, f"{ns}.rates")) == _rows(R.fluid_rates(W.input_frame(spark)))


def test_streamed_volumes_and_late_counts_equal_batch(spark, tmp_path):
    rows = _full_rows(spark)
    source = str(tmp_path / "source")
    rows.repartition(3).write.parquet(source)
    ns = f"s_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE NAMESPACE {ns}")
    vols = S.stream_stay_volumes(spark, source, str(tmp_path / "w1"), f"{ns}.vols")
    assert _rows(vols.select("subject_id", "hadm_id", "stay_id", "category", F.round("volume", 6))) == _rows(
        stay_category_volumes(R.fluid_amounts(W.input_frame(spark))).select(
            "subject_id", "hadm_id", "stay_id", "category", F.round("volume", 6)
        )
    )
    late = {r.day: r.n_late for r in S.stream_late_rows(spark, source, str(tmp_path / "w2"), f"{ns}.late").collect()}
    assert late[dt.date(2150, 1, 1)] == 9


def test_a_landed_batch_has_one_file_per_bucket(spark, tmp_path):
    source, store = str(tmp_path / "source"), tmp_path / "store"
    _full_rows(spark).crossJoin(spark.range(50)).drop("id").repartition(6).write.parquet(source)
    arriving = spark.readStream.schema(INPUT_EVENTS_SCHEMA).parquet(source)
    land_rows(arriving, str(store), str(tmp_path / "landing"), buckets=2).awaitTermination()
    assert [len(list(bucket.glob("*.parquet"))) for bucket in store.glob("_bucket=*")] == [1, 1]
    assert spark.read.parquet(str(store)).count() == 50 * _full_rows(spark).count()


def test_marks_of_touched_series_stay_small_and_lose_none(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(maintain, "MARK_WORDS", 2)
    many = spark.range(5000).select(F.col("id").alias("subject_id"), F.lit(1).alias("hadm_id"), F.lit(None).cast("long").alias("stay_id"))
    assert maintain.touched_marks(many).count() == 2
    # With so few marks, series that share one are rebuilt together; the table is the same.
    source, ns = str(tmp_path / "source"), f"s_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE NAMESPACE {ns}")
    _full_rows(spark).repartitionByRange(3, "storetime").write.parquet(source)
    found = S.stream_fluid_rates(spark, source, str(tmp_path / "work"), f"{ns}.rates", buckets=2)
    assert _rows(found) == _rows(R.fluid_rates(W.input_frame(spark)))


def test_landed_rows_hold_only_the_columns_of_the_timeline(spark, tmp_path):
    source, work, ns = str(tmp_path / "source"), str(tmp_path / "work"), f"s_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE NAMESPACE {ns}")
    _full_rows(spark).write.parquet(source)
    S.stream_fluid_rates(spark, source, work, f"{ns}.rates", buckets=2)
    assert set(spark.read.parquet(f"{work}/received").columns) == {*TIMELINE_INPUT_COLUMNS, maintain.BUCKET}
