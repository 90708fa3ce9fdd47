"""Hand-worked stays for items that run together and for falls of the fluid balance."""

from datetime import datetime, timedelta

from stepflow.plans.together import concurrent_item_pairs
from stepflow.plans.turning import balance_turning_points

T0 = datetime(2150, 1, 1, 23, 0)


def at(minutes):
    return None if minutes is None else T0 + timedelta(minutes=minutes)


def pairs(spark, *rows):
    data = [(stay, item, at(lo), at(hi), category) for stay, item, lo, hi, category in rows]
    schema = "stay_id long, itemid long, starttime timestamp_ntz, endtime timestamp_ntz, ordercategoryname string"
    found = concurrent_item_pairs(spark.createDataFrame(data, schema)).collect()
    return {(r.stay_id, r.item_a, r.item_b): (r.minutes_together, r.longest_minutes, (r.first_time - T0) // timedelta(minutes=1)) for r in found}


def test_items_that_run_together(spark):
    whole = pairs(spark, (1, 5, 0, 300, "a"), (1, 3, 30, 90, "a"), (1, 3, 200, 400, "a"), (1, 4, 300, 310, "a"))
    assert whole == {(1, 3, 5): (160, 100, 30), (1, 3, 4): (10, 10, 300)}
    cut = pairs(spark, (1, 5, 0, 100, "a"), (1, 5, 100, 300, "a"), (1, 5, 50, 120, "a"), (1, 3, 30, 90, "a"), (1, 3, 30, 90, "a"), (1, 3, 200, 400, "a"), (1, 4, 300, 310, "a"))
    assert cut == whole


def test_runs_over_months_and_rows_that_never_run(spark):
    year = 525_600
    rows = [(1, 9, 0, 3000 * year, "a"), (1, 2, year, 900 * year, "a"), (1, 5, 2 * year, 2 * year + 3000, "a"), (1, 7, 50, 50, "a"), (1, 8, 90, 10, "a"), (1, 6, None, 10, "a"), (None, 1, 0, 10, "a"), (2, 1, 0, 10, "a"), (1, 4, 0, 10, None)]
    assert pairs(spark, *rows) == {(1, 2, 9): (899 * year, 899 * year, year), (1, 5, 9): (3000, 3000, 2 * year), (1, 2, 5): (3000, 3000, 2 * year)}


def turning_points(spark, rates, outputs, stays):
    return balance_turning_points(
        spark.createDataFrame(rates, "stay_id long, starttime timestamp_ntz, endtime timestamp_ntz, total_rate double"),
        spark.createDataFrame(outputs, "stay_id long, charttime timestamp_ntz, value double, valueuom string"),
        spark.createDataFrame(stays, "stay_id long, subject_id long, hadm_id long, intime timestamp_ntz, outtime timestamp_ntz"),
    )


def test_largest_fall_of_the_balance(spark):
    rates = [(1, at(0), at(60), 600.0), (1, at(60), at(1500), 0.0), (1, at(1500), at(1560), 60.0), (2, at(0), at(60), 60.0)]
    outputs = [(1, at(100), 250.0, "mL"), (1, at(1499), 100.0, "ml"), (1, at(1570), 60.0, "mL"), (1, at(3000), 9000.0, "mL"), (3, at(5), 1.0, "L")]
    stays = [(1, 10, 100, at(0), at(2000)), (2, 20, 200, at(0), at(600)), (3, 30, 300, at(0), None), (4, 40, 400, at(9), at(0))]
    found = turning_points(spark, rates, outputs, stays)
    rows = {r.stay_id: tuple(r)[3:] for r in found.collect()}
    # The rise of 60 mL after the first trough is undone by the last output, so the earlier trough counts.
    assert rows[1] == (350.0, at(100), 600.0, at(1500), 250.0)
    # Output charted at the very end of a stay comes after it.
    assert rows[2] == rows[3] == rows[4] == (0.0, None, None, None, None)


def test_a_fall_over_days_without_changes(spark):
    day = 1440
    rates = [(1, at(0), at(4 * day + 30), 60.0), (1, at(9 * day), at(9 * day + 60), 30.0)]
    outputs = [(1, at(4 * day + 100), 1000.0, "ml"), (1, at(8 * day), 500.0, "ml"), (1, at(9 * day + 90), 20.0, "ml")]
    found = turning_points(spark, rates, outputs, [(1, 10, 100, at(0), at(12 * day))])
    row = found.first()
    assert tuple(row)[3:] == (1500.0, at(4 * day + 100), 5790.0, at(8 * day + 1), 4290.0)


def test_a_stay_is_searched_for_falls_with_one_shuffle_of_its_changes(spark):
    plan = turning_points(spark, [(1, at(0), at(60), 60.0)], [(1, at(9), 1.0, "ml")], [(1, 10, 100, at(0), at(99))])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_COL") == 1
