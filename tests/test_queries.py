"""Each job against a plain DuckDB query that states what it returns."""

import math
import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duckdb_result
from stepflow import jobs
from stepflow.operators import intake as I
from stepflow.plans import balance as B
from stepflow.plans import overload as O
from stepflow.plans import quality as Q
from stepflow.plans import rates as R
from stepflow.plans import reconciliation as REC
from stepflow.plans import reports as P
from stepflow.plans import together as T
from stepflow.plans import turning as TP
from stepflow.plans import versions as V

CASES = {
    "scan_input_events": (jobs.scan_input_events, Q.SCAN_INPUT_EVENTS_SQL),
    "filter_volume_unit": (jobs.filter_volume_unit, I.FILTER_VOLUME_UNIT_SQL),
    "exclude_category": (jobs.exclude_category, I.EXCLUDE_CATEGORY_SQL),
    "spread_bolus": (jobs.spread_bolus, I.SPREAD_BOLUS_SQL),
    "drop_null_rates": (jobs.drop_null_rates, R.DROP_NULL_RATES_SQL),
    "map_categories": (jobs.map_categories, R.MAP_CATEGORIES_SQL),
    "intervals_to_deltas": (jobs.intervals_to_deltas_job, R.INTERVALS_TO_DELTAS_SQL),
    "net_deltas": (jobs.net_deltas_job, R.NET_DELTAS_SQL),
    "pivot_categories": (jobs.pivot_categories_job, R.PIVOT_CATEGORIES_SQL),
    "fluid_rates_deduplicated": (jobs.fluid_rates_deduplicated, R.FLUID_RATES_DEDUPLICATED_SQL),
    "fluid_rates_unit_normalized": (jobs.fluid_rates_unit_normalized, R.FLUID_RATES_UNIT_NORMALIZED_SQL),
    "single_stay_timeline": (jobs.single_stay_timeline, R.SINGLE_STAY_TIMELINE_SQL),
    "tied_unit_changes": (jobs.tied_unit_changes, R.TIED_UNIT_CHANGES_SQL),
    "bolus_summary": (jobs.bolus_summary, R.BOLUS_SUMMARY_SQL),
    "validate_input_events": (jobs.validate_input_events, Q.VALIDATE_INPUT_EVENTS_SQL),
    "dedupe_input_events": (jobs.dedupe_input_events, Q.DEDUPE_INPUT_EVENTS_SQL),
    "unit_profile": (jobs.unit_profile, Q.UNIT_PROFILE_SQL),
    "late_charting_audit": (jobs.late_charting_audit, Q.LATE_CHARTING_AUDIT_SQL),
    "events_outside_stay": (jobs.events_outside_stay, Q.EVENTS_OUTSIDE_STAY_SQL),
    "orphan_input_events": (jobs.orphan_input_events, Q.ORPHAN_INPUT_EVENTS_SQL),
    "top_stays_by_volume": (jobs.top_stays_by_volume, P.TOP_STAYS_BY_VOLUME_SQL),
    "stay_category_volumes": (jobs.stay_category_volumes, P.STAY_CATEGORY_VOLUMES_SQL),
    "careunit_category_volumes": (jobs.careunit_category_volumes, P.CAREUNIT_CATEGORY_VOLUMES_SQL),
    "first_day_intake": (jobs.first_day_intake, P.FIRST_DAY_INTAKE_SQL),
    "stays_without_intake": (jobs.stays_without_intake, P.STAYS_WITHOUT_INTAKE_SQL),
    "intake_per_kg": (jobs.intake_per_kg, P.INTAKE_PER_KG_SQL),
    "peak_total_rate": (jobs.peak_total_rate, P.PEAK_TOTAL_RATE_SQL),
    "negative_rate_segments": (jobs.negative_rate_segments, P.NEGATIVE_RATE_SEGMENTS_SQL),
    "long_rate_segments": (jobs.long_rate_segments, P.LONG_RATE_SEGMENTS_SQL),
    "rates_in_period": (jobs.rates_in_period, P.RATES_IN_PERIOD_SQL),
    "hourly_intake": (jobs.hourly_intake, P.HOURLY_INTAKE_SQL),
    "daily_intake": (jobs.daily_intake, P.DAILY_INTAKE_SQL),
    "cumulative_intake": (jobs.cumulative_intake, P.CUMULATIVE_INTAKE_SQL),
    "merged_rate_segments": (jobs.merged_rate_segments, P.MERGED_RATE_SEGMENTS_SQL),
    "infusion_episodes": (jobs.infusion_episodes, P.INFUSION_EPISODES_SQL),
    "max_concurrent_infusions": (jobs.max_concurrent_infusions, P.MAX_CONCURRENT_INFUSIONS_SQL),
    "hourly_rate_grid": (jobs.hourly_rate_grid, P.HOURLY_RATE_GRID_SQL),
    "rate_at_output_charts": (jobs.rate_at_output_charts, P.RATE_AT_OUTPUT_CHARTS_SQL),
    "order_chains": (jobs.order_chains, P.ORDER_CHAINS_SQL),
    "item_usage": (jobs.item_usage, P.ITEM_USAGE_SQL),
    "output_totals": (jobs.output_totals, B.OUTPUT_TOTALS_SQL),
    "stay_net_balance": (jobs.stay_net_balance, B.STAY_NET_BALANCE_SQL),
    "daily_net_balance": (jobs.daily_net_balance, B.DAILY_NET_BALANCE_SQL),
    "net_balance_timeline": (jobs.net_balance_timeline, B.NET_BALANCE_TIMELINE_SQL),
    "output_rate_timeline": (jobs.output_rate_timeline, B.OUTPUT_RATE_TIMELINE_SQL),
    "weight_based_rate_timeline": (jobs.weight_based_rate_timeline, P.WEIGHT_BASED_RATES_SQL),
    "compare_rate_tables": (jobs.compare_rate_tables, V.COMPARE_RATE_TABLES_SQL),
    "fluid_overload": (jobs.fluid_overload, O.FLUID_OVERLOAD_SQL),
    "cohort_balance_by_icu_day": (jobs.cohort_balance_by_icu_day, O.COHORT_BALANCE_SQL),
    "balance_turning_points": (jobs.balance_turning_points, TP.BALANCE_TURNING_POINTS_SQL),
    "concurrent_item_pairs": (jobs.concurrent_item_pairs, T.CONCURRENT_ITEM_PAIRS_SQL),
    "charted_volume_reconciliation": (jobs.charted_volume_reconciliation, REC.CHARTED_VOLUME_RECONCILIATION_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    job, sql = CASES[name]
    path = os.path.join(data_dir, folder)
    assert_same_rows(job(spark, path), duckdb_result(sql, path))


def test_quarantine_splits_every_row_once(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    events = jobs.timeline_events(spark, path)
    clean, held = Q.split_quarantine(events)
    assert clean.count() + held.count() == events.count()
    assert_same_rows(held, duckdb_result(Q.QUARANTINE_INPUT_EVENTS_SQL, path))
    stored = jobs.quarantine_input_events(spark, path)
    assert stored.count() == held.count()


def test_approximate_distinct_stays_within_bound(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    got = {r.itemid: r.approx_stays for r in jobs.approx_distinct_stays_per_item(spark, path).collect()}
    want = duckdb_result(P.APPROX_DISTINCT_STAYS_PER_ITEM_SQL, path)
    assert len(got) == len(want)
    for itemid, exact in zip(want.itemid, want.approx_stays):
        assert abs(got[itemid] - exact) <= max(1, 0.05 * exact)


def test_approximate_quantiles_are_population_values_near_exact_rank(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    rates = jobs.fluid_rates(spark, path)
    got = {r.category: r for r in P.approx_rate_quantiles(rates).collect()}
    segs = rates.filter(F.col("starttime").isNotNull() & (F.col("endtime") > F.col("starttime")))
    for cat, row in got.items():
        values = sorted(r[0] for r in segs.select(cat).filter(F.col(cat) > 1e-9).collect())
        n = len(values)
        assert row.n_segments == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{cat} p{q}: {v} is not a population value"
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_sampled_timelines_keep_whole_series(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    full = jobs.fluid_rates(spark, path)
    keys = ["subject_id", "hadm_id", "stay_id"]
    sample = jobs.sampled_stay_timelines(spark, path, fraction=0.3, seed=7)
    again = jobs.sampled_stay_timelines(spark, path, fraction=0.3, seed=7)
    assert sorted(map(str, sample.collect())) == sorted(map(str, again.collect()))
    chosen = sample.select(*keys).distinct()
    n_all = full.select(*keys).distinct().count()
    n = chosen.count()
    assert abs(n - 0.3 * n_all) <= 4 * math.sqrt(n_all * 0.3 * 0.7)
    full_rows = {str(r) for r in full.collect()}
    assert all(str(r) in full_rows for r in sample.collect())
    per_series_full = full.groupBy(*keys).count().withColumnRenamed("count", "n_full")
    per_series = sample.groupBy(*keys).count().join(per_series_full, keys, "left")
    assert per_series.filter("count != n_full").count() == 0


def test_output_rate_timeline_worked_example(spark):
    import datetime as dt

    from stepflow.sources.events import OUTPUT_EVENTS_SCHEMA

    def at(h, m=0):
        return dt.datetime(2150, 1, 1, h, m)

    def chart(keys, item, t, value, unit="mL"):
        return (*keys, 7, t, t, item, value, unit)

    stay, nameless = (1, 10, 100), (2, 20, None)
    rows = [
        chart(stay, 1, at(8), 100.0, "ml"),  # first chart of item 1: opens its first interval only
        chart(stay, 1, at(10), 200.0),  # 200 mL over 08:00-10:00
        chart(stay, 1, at(11), 0.5, "L"),  # 500 mL over 10:00-11:00
        chart(stay, 2, at(9), 50.0),
        chart(stay, 2, at(9), 50.0),  # repeated row at the same instant
        chart(stay, 2, at(11), 60.0),  # 60 mL over 09:00-11:00
        chart(stay, 2, None, 80.0),  # no time
        chart(stay, 2, at(12), 80.0, "oz"),  # unknown unit
        chart(stay, 2, at(12), None),  # no value
        chart(nameless, 1, at(0), 30.0),
        chart(nameless, 1, at(0, 30), 30.0),  # 30 mL over half an hour
    ]
    got = B.output_rate_timeline(spark.createDataFrame(rows, OUTPUT_EVENTS_SCHEMA))
    want = [
        (1, 10, 100, at(8), at(9), 100.0),
        (1, 10, 100, at(9), at(10), 130.0),
        (1, 10, 100, at(10), at(11), 530.0),
        (1, 10, 100, at(11), None, 0.0),
        (2, 20, None, at(0), at(0, 30), 60.0),
        (2, 20, None, at(0, 30), None, 0.0),
    ]
    rows_got = sorted((tuple(r) for r in got.collect()), key=lambda r: (r[0], r[3]))
    assert [r[:5] for r in rows_got] == [r[:5] for r in want]
    for g, w in zip(rows_got, want):
        assert math.isclose(g[5], w[5], abs_tol=1e-9)
