import os

import pytest
from pyspark.sql import functions as F

import worked_examples as W
from oracle import assert_same_rows, duckdb_result
from stepflow.functions import CATEGORIES
from stepflow.plans import rates as R
from stepflow.sources.events import scan_input_events


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
@pytest.mark.parametrize("chunk_minutes", [1440, 30])
def test_worked_examples(spark, zone, chunk_minutes):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        events = W.input_frame(spark)
        rates = R.fluid_rates(events, chunk_minutes=chunk_minutes).collect()
        amounts = R.fluid_amounts(events, chunk_minutes=chunk_minutes).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(rates) == len(W.EXPECTED) == len(amounts)

    def key(stay, start, end):
        return (stay if stay is not None else -1, start.isoformat() if start else "", end.isoformat() if end else "")

    got_rates = sorted((key(r.stay_id, r.starttime, r.endtime), r) for r in rates)
    got_amounts = sorted((key(r.stay_id, r.starttime, r.endtime), r) for r in amounts)
    want = sorted((key(s, a, b), (nz, tot, mins, amt)) for s, a, b, nz, tot, mins, amt in W.EXPECTED)
    for (k1, r), (k2, a), (k3, (nz, tot, mins, amt)) in zip(got_rates, got_amounts, want):
        assert k1 == k3 == k2
        for c in CATEGORIES:
            assert r[c] == pytest.approx(nz.get(c, 0.0), abs=1e-9)
            if mins is None:
                assert a[c] is None
            else:
                assert a[c] == pytest.approx(nz.get(c, 0.0) * (mins / 60), abs=1e-9)
        assert r.total_rate == pytest.approx(tot, abs=1e-9)
        if amt is None:
            assert a.total_amount is None
        else:
            assert a.total_amount == pytest.approx(amt, abs=1e-9)


def test_operation_order_of_amounts(spark):
    amounts = R.fluid_amounts(W.input_frame(spark)).filter("stay_id = 11 AND endtime IS NOT NULL").collect()
    assert amounts[0].blood_products == 7 * (20 / 60)
    assert amounts[0].total_amount == 0.0 + 0.0 + 0.0 + 0.0 + 0.0 + 0.0 + 0.0 + 0.0 + 7 * (20 / 60)


def test_empty_input_keeps_schema(spark):
    empty = spark.createDataFrame([], W.EMPTY_SCHEMA)
    rates = R.fluid_rates(empty)
    amounts = R.fluid_amounts(empty)
    assert rates.count() == 0 and amounts.count() == 0
    assert rates.columns == list(R.RATE_COLUMNS)
    assert amounts.columns == list(R.AMOUNT_COLUMNS)
    assert dict(rates.dtypes)["starttime"] == "timestamp_ntz"


def test_input_order_and_partitioning_do_not_matter(spark):
    events = W.input_frame(spark)
    a = R.fluid_rates(events.repartition(7)).collect()
    b = R.fluid_rates(events.orderBy(F.rand(3)).coalesce(1)).collect()
    assert sorted(map(str, a)) == sorted(map(str, b))


@pytest.mark.parametrize("name", ["fluid_rates", "fluid_amounts", "running_rates"])
def test_matches_reference_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.01")
    events = scan_input_events(spark, os.path.join(folder, "inputevents.parquet"))
    job = {"fluid_rates": R.fluid_rates, "fluid_amounts": R.fluid_amounts, "running_rates": R.running_rates}[name]
    sql = {"fluid_rates": R.FLUID_RATES_SQL, "fluid_amounts": R.FLUID_AMOUNTS_SQL, "running_rates": R.RUNNING_RATES_SQL}[name]
    assert_same_rows(job(events), duckdb_result(sql, folder))


def test_odd_rows_match_reference_sql(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    events = scan_input_events(spark, os.path.join(folder, "inputevents.parquet"))
    assert_same_rows(R.fluid_amounts(events, chunk_minutes=60), duckdb_result(R.FLUID_AMOUNTS_SQL, folder))


def test_plan_pushes_filters_and_stays_in_the_jvm(spark, data_dir):
    events = scan_input_events(spark, os.path.join(data_dir, "sf0.001", "inputevents.parquet"))
    df = R.fluid_amounts(events)
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "EqualTo(amountuom,ml)" in plan
    assert "Not(EqualTo(ordercategoryname,16-Pre Admission/Non-ICU))" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_far_future_minutes_round_trip(spark):
    from stepflow.functions import from_minute_index, minute_index

    row = spark.sql("SELECT TIMESTAMP_NTZ'9999-12-31 23:59:00' AS t, TIMESTAMP_NTZ'1960-02-29 10:07:00' AS u").select(
        from_minute_index(minute_index(F.col("t"))).alias("t"), from_minute_index(minute_index(F.col("u"))).alias("u")
    ).first()
    assert str(row.t) == "9999-12-31 23:59:00" and str(row.u) == "1960-02-29 10:07:00"


def test_timeline_scans_its_input_once(spark, data_dir):
    events = scan_input_events(spark, os.path.join(data_dir, "sf0.001", "inputevents.parquet"))
    df = R.fluid_rates(events)
    df.collect()
    final = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")
    final = final.split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
    assert "ReusedExchange" in final
