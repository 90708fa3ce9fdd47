import pytest
from pyspark.sql import functions as F

import worked_examples as W
from stepflow.sources.events import SchemaMismatch, TIMELINE_INPUT_COLUMNS, conform, scan_input_events, TIMELINE_INPUT_SCHEMA


def test_scan_keeps_rows_and_declared_types(spark, data_dir):
    df = scan_input_events(spark, f"{data_dir}/odd/inputevents.parquet")
    assert tuple(df.columns) == TIMELINE_INPUT_COLUMNS
    assert [f.dataType for f in df.schema.fields] == [f.dataType for f in TIMELINE_INPUT_SCHEMA.fields]
    assert df.count() == spark.read.parquet(f"{data_dir}/odd/inputevents.parquet").count()


def test_missing_column_fails_before_reading(spark):
    events = W.input_frame(spark).drop("rateuom")
    with pytest.raises(SchemaMismatch, match="missing column rateuom"):
        conform(events, TIMELINE_INPUT_SCHEMA)


def test_uncastable_type_fails(spark):
    events = W.input_frame(spark).withColumn("stay_id", F.col("stay_id").cast("string"))
    with pytest.raises(SchemaMismatch, match="stay_id is string"):
        conform(events, TIMELINE_INPUT_SCHEMA)


def test_narrow_integers_are_widened(spark):
    events = W.input_frame(spark).withColumn("itemid", F.col("itemid").cast("int"))
    assert dict(conform(events, TIMELINE_INPUT_SCHEMA).dtypes)["itemid"] == "bigint"
