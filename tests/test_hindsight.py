"""The balance known at each day's end against a plain recomputation for every day."""

import datetime as dt
import os
import random

import duckdb
import pandas as pd
import pytest
from oracle import assert_same_rows

from stepflow import jobs
from stepflow.plans.balance import DAILY_NET_BALANCE_SQL
from stepflow.plans.hindsight import balance_known_at_day_end
from stepflow.sources.events import INPUT_EVENTS_SCHEMA, OUTPUT_EVENTS_SCHEMA

KEYS = ["subject_id", "hadm_id", "stay_id", "day"]


def recomputed(inputevents: pd.DataFrame, outputevents: pd.DataFrame) -> pd.DataFrame:
    """Run the daily balance once for each day, on the rows charted before that day ended."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")

    def balance(before):
        for name, rows in (("inputevents", inputevents), ("outputevents", outputevents)):
            con.register(f"{name}_all", rows)
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {name}_all" + (f" WHERE storetime < '{before}'" if before else ""))
        return con.execute(DAILY_NET_BALANCE_SQL).fetchdf()

    final, known = balance(None), []
    for day in final["day"].drop_duplicates():
        rows = balance(day + pd.Timedelta(days=1))
        known.append(rows[rows["day"] == day])
    both = final.merge(pd.concat(known), on=KEYS, how="left", suffixes=("", "_known")).fillna({f"{c}_known": 0.0 for c in ("intake_volume", "output_volume", "net_balance")})
    both["revision"] = both["net_balance"] - both["net_balance_known"]
    order = ["intake_volume_known", "output_volume_known", "net_balance_known", "intake_volume", "output_volume", "net_balance", "revision"]
    names = ["known_intake", "known_output", "known_balance", "final_intake", "final_output", "final_balance", "revision"]
    return both[[*KEYS, *order]].set_axis([*KEYS, *names], axis=1)


def test_late_rows_and_missing_bounds(spark):
    """Made-up rows of two stays over a week; some lack a bound, end before they start, or are charted days late."""
    draw, given, put_out = random.Random(8), [], []

    def time():
        return dt.datetime(2150, 1, 1) + dt.timedelta(minutes=draw.randrange(7 * 1440))

    for k in range(150):
        start, end = time(), time()
        stored = max(start, end) + dt.timedelta(hours=draw.choice([0, 0, 1, 30, 80]))
        row = dict.fromkeys(INPUT_EVENTS_SCHEMA.names) | {"subject_id": 1, "hadm_id": 1, "stay_id": draw.choice([7, 8, None])}
        row |= {"starttime": start, "endtime": end, "storetime": stored, "rate": draw.randrange(1, 99) / 4, "amountuom": "ml", "ordercategoryname": "01-Drips"}
        row[draw.choice(["starttime", "endtime", "amount", "amount", "amount"])] = None
        given.append(row)
        chart = time()
        row = dict.fromkeys(OUTPUT_EVENTS_SCHEMA.names) | {"subject_id": 1, "hadm_id": 1, "stay_id": row["stay_id"], "charttime": chart}
        put_out.append(row | {"storetime": chart + dt.timedelta(hours=draw.choice([0, 20, 60])), "value": 50.0, "valueuom": draw.choice(["ml", "L", None])})
    events, outputs = spark.createDataFrame(given, INPUT_EVENTS_SCHEMA), spark.createDataFrame(put_out, OUTPUT_EVENTS_SCHEMA)
    assert_same_rows(balance_known_at_day_end(events, outputs), recomputed(events.toPandas(), outputs.toPandas()))


@pytest.mark.parametrize("folder", ["odd"])
def test_busiest_stays_of_stored_tables(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    events, outputs = jobs.all_events(spark, path), jobs.outputs(spark, path)
    chosen = [r.stay_id for r in events.groupBy("stay_id").count().orderBy("count", "stay_id").where("stay_id is not null").tail(6)[:5]]
    events, outputs = (rows.where(rows.stay_id.isin(chosen)) for rows in (events, outputs))
    assert_same_rows(balance_known_at_day_end(events, outputs), recomputed(events.toPandas(), outputs.toPandas()))
