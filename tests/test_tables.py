import uuid

import pytest
from pyspark.sql import functions as F

import worked_examples as W
from stepflow.plans import derived as D
from stepflow.plans import rates as R
from stepflow.sources.tables import TableExists, materialize_table, namespace_location, preview_table


def _ns():
    return f"t_{uuid.uuid4().hex[:10]}"


def _rows(df):
    return sorted(map(str, df.collect()))


def test_materialize_round_trip_and_refuses_overwrite(spark):
    events = W.input_frame(spark)
    name = f"{_ns()}.scan"
    spark.sql(f"CREATE NAMESPACE {name.split('.')[0]}")
    back = materialize_table(events, name)
    assert back.schema == events.schema
    assert _rows(back) == _rows(events)
    with pytest.raises(TableExists):
        materialize_table(events.limit(1), name)
    assert back.count() == events.count()


def test_build_writes_both_tables_and_fails_on_second_run(spark):
    events = W.input_frame(spark)
    ns = _ns()
    counts = {r.table_name: r.row_count for r in D.build_derived_tables(spark, events, ns).collect()}
    assert counts == {"fluid_rates": len(W.EXPECTED), "fluid_amounts": len(W.EXPECTED)}
    assert _rows(spark.table(f"{ns}.fluid_amounts")) == _rows(R.fluid_amounts(events))
    assert spark.table(f"{ns}.fluid_rates").columns == list(R.RATE_COLUMNS)
    with pytest.raises(TableExists):
        D.build_derived_tables(spark, events, ns)
    assert spark.table(f"{ns}.fluid_rates").count() == len(W.EXPECTED)


def test_empty_build_gives_empty_tables_with_schemas(spark):
    ns = _ns()
    empty = spark.createDataFrame([], W.EMPTY_SCHEMA)
    counts = {r.table_name: r.row_count for r in D.build_derived_tables(spark, empty, ns).collect()}
    assert counts == {"fluid_rates": 0, "fluid_amounts": 0}
    assert spark.table(f"{ns}.fluid_amounts").columns == list(R.AMOUNT_COLUMNS)


def test_resume_after_stop_keeps_complete_table_and_ignores_partial_output(spark):
    events = W.input_frame(spark)
    ns = _ns()
    spark.sql(f"CREATE NAMESPACE {ns}")
    materialize_table(R.fluid_rates(events), f"{ns}.fluid_rates")
    # A stopped write leaves files that were never registered as a table.
    R.fluid_amounts(events).limit(3).write.parquet(f"{namespace_location(spark, ns)}/fluid_amounts/attempt-stopped")
    out = {r.table_name: (r.row_count, r.action) for r in D.resume_derived_build(spark, events, ns).collect()}
    assert out == {"fluid_rates": (len(W.EXPECTED), "kept"), "fluid_amounts": (len(W.EXPECTED), "written")}
    assert _rows(spark.table(f"{ns}.fluid_amounts")) == _rows(R.fluid_amounts(events))
    again = {r.table_name: r.action for r in D.resume_derived_build(spark, events, ns).collect()}
    assert again == {"fluid_rates": "kept", "fluid_amounts": "kept"}


def test_refresh_replaces_old_rows(spark):
    events = W.input_frame(spark)
    ns = _ns()
    D.build_derived_tables(spark, events.filter("stay_id = 1"), ns)
    D.refresh_derived_tables(spark, events, ns)
    assert _rows(spark.table(f"{ns}.fluid_rates")) == _rows(R.fluid_rates(events))
    D.refresh_derived_tables(spark, events, ns)
    assert _rows(spark.table(f"{ns}.fluid_amounts")) == _rows(R.fluid_amounts(events))


def test_merge_late_rows_rewrites_only_touched_series_and_is_idempotent(spark):
    base = W.input_frame(spark)
    stored_at = F.expr("TIMESTAMP_NTZ'2150-01-02 00:00:00'")
    late_at = F.expr("TIMESTAMP_NTZ'2150-01-05 00:00:00'")
    # Rows of stays 1 and 5 arrive late; everything else was charted before the cutoff.
    events = base.withColumn("storetime", F.when(F.col("stay_id").isin(1, 5) & (F.col("amount") >= 40), late_at).otherwise(stored_at))
    ns = _ns()
    D.build_derived_tables(spark, events.filter(F.col("storetime") <= stored_at).drop("storetime"), ns)
    before = spark.table(f"{ns}.fluid_rates").filter("stay_id = 10").collect()
    merged = D.merge_late_rows(spark, events, ns, "2150-01-02 00:00:00")
    assert _rows(merged) == _rows(R.fluid_rates(base))
    assert _rows(spark.table(f"{ns}.fluid_amounts")) == _rows(R.fluid_amounts(base))
    assert sorted(map(str, before)) == sorted(map(str, spark.table(f"{ns}.fluid_rates").filter("stay_id = 10").collect()))
    snapshot = _rows(spark.table(f"{ns}.fluid_rates"))
    D.merge_late_rows(spark, events, ns, "2150-01-02 00:00:00")
    assert _rows(spark.table(f"{ns}.fluid_rates")) == snapshot


def test_merge_finds_rows_that_arrive_before_the_last_merged_time_or_after_a_refresh(spark):
    base = W.input_frame(spark)
    day = F.when(F.col("stay_id") == 1, 5).when(F.col("stay_id") == 5, 3).otherwise(1)
    events = base.withColumn("storetime", F.expr("TIMESTAMP_NTZ'2150-01-01 00:00:00'") + F.make_dt_interval(day))
    early = events.filter(F.col("stay_id").isNull() | (F.col("stay_id") != 5))
    known = events.filter("storetime <= TIMESTAMP_NTZ'2150-01-02 00:00:00'")
    ns = _ns()
    D.build_derived_tables(spark, known, ns)
    D.merge_late_rows(spark, early, ns, "2150-01-02 00:00:00")
    D.merge_late_rows(spark, events, ns, "2150-01-02 00:00:00")
    assert _rows(spark.table(f"{ns}.fluid_rates")) == _rows(R.fluid_rates(base))
    D.refresh_derived_tables(spark, known, ns)
    D.merge_late_rows(spark, events, ns, "2150-01-02 00:00:00")
    assert _rows(spark.table(f"{ns}.fluid_rates")) == _rows(R.fluid_rates(base))


def test_preview_returns_a_bounded_sub_multiset(spark):
    events = W.input_frame(spark)
    ns = _ns()
    D.build_derived_tables(spark, events, ns)
    stored = _rows(spark.table(f"{ns}.fluid_amounts"))
    shown = _rows(preview_table(spark, f"{ns}.fluid_amounts", 5))
    assert len(shown) == 5 and all(r in stored for r in shown)
    assert len(preview_table(spark, f"{ns}.fluid_amounts", 1000).collect()) == len(stored)
