"""Fluid balance hour by hour from the start of each intensive-care stay.

Intake and output are first added up per stay and hour, which leaves at most
one row per hour of a stay however many rows were charted. Between hours with
an event the balance changes by a constant amount per hour, so hours without
one need no row: peaks and thresholds are worked out from the ends and slope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepflow.functions import from_minute_index, minute_index
from stepflow.operators.quantiles import group_quantiles
from stepflow.plans.balance import with_output_ml
from stepflow.plans.rates import FLUID_RATES_SQL

# Overload that counts as clinically relevant, in percent of body weight.
ONSET_PERCENT = 10.0

# Allowed shortfall in mL when a balance is compared with a threshold.
EPS_ML = 1e-6

# Balances of a day are ranked in slices of this many mL.
SLICE_ML = 100.0


def stay_hours(rates: DataFrame, outputs: DataFrame, stays: DataFrame) -> DataFrame:
    """Stays with ``_start`` (a minute index), ``_minutes`` up to the end, and the full ``_hours`` among them.

    A stay without an end lasts until its last charted output or timeline row.
    """
    ends = rates.select("stay_id", F.col("endtime").alias("_t")).union(outputs.select("stay_id", "charttime"))
    last = ends.filter(F.col("stay_id").isNotNull()).groupBy("stay_id").agg(F.max("_t").alias("_last"))
    start = minute_index(F.col("intime"))
    minutes = F.greatest(F.coalesce(minute_index(F.coalesce("outtime", "_last")) - start, F.lit(0)), F.lit(0))
    joined = stays.join(last, "stay_id", "left")
    return joined.withColumns({"_start": start, "_minutes": minutes, "_hours": F.floor(minutes / 60)}).drop("_last")


def balance_steps(rates: DataFrame, outputs: DataFrame, bounds: DataFrame) -> DataFrame:
    """The balance of each stay at its first hour, every 24th, its last, and each hour with an event.

    ``balance`` is intake minus output from the start of the stay to the full
    ``hour``. ``after_hour`` is the balance one hour later; from there it grows by ``slope``
    an hour until the ``next`` row (NULL for a stay's last hour).
    """
    span = bounds.select("stay_id", "_start", "_hours")
    running = rates.filter(F.col("starttime").isNotNull() & F.col("endtime").isNotNull() & (F.col("total_rate") != 0))
    lo = F.greatest(minute_index(F.col("starttime")) - F.col("_start"), F.lit(0))
    hi = F.least(minute_index(F.col("endtime")) - F.col("_start"), F.col("_hours") * 60)
    clipped = running.join(span, "stay_id").select("stay_id", "total_rate", lo.alias("_lo"), hi.alias("_hi")).filter("_hi > _lo")
    change = F.inline(F.array(F.struct(F.col("_lo").alias("_m"), F.col("total_rate").alias("_r")), F.struct(F.col("_hi").alias("_m"), (-F.col("total_rate")).alias("_r"))))
    changes = clipped.select("stay_id", change).withColumn("hour", F.floor(F.col("_m") / 60))
    # A change of rate counts for the rest of its hour here, and for all later hours through the running sum.
    intake = changes.select("stay_id", "hour", (F.col("_r") * ((F.col("hour") + 1) * 60 - F.col("_m")) / 60).alias("_volume"), F.col("_r").alias("_rate"))

    minute = minute_index(F.col("charttime")) - F.col("_start")
    output = (
        with_output_ml(outputs)
        .filter(F.col("_ml").isNotNull())
        .join(span, "stay_id")
        .filter((minute >= 0) & (minute < F.col("_hours") * 60))
        .select("stay_id", F.floor(minute / 60).alias("hour"), (-F.col("_ml")).alias("_volume"), F.lit(0.0).alias("_rate"))
    )
    days = F.explode(F.array_union(F.sequence(F.lit(0).cast("long"), F.col("_hours"), F.lit(24).cast("long")), F.array("_hours")))
    marks = span.select("stay_id", days.alias("hour"), F.lit(0.0).alias("_volume"), F.lit(0.0).alias("_rate"))

    hourly = intake.union(output).union(marks).groupBy("stay_id", "hour").agg(F.sum("_volume").alias("_volume"), F.sum("_rate").alias("_rate"))
    order = Window.partitionBy("stay_id").orderBy("hour")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    steps = hourly.withColumns({"_before": F.coalesce(F.sum("_rate").over(before), F.lit(0.0)), "next": F.lead("hour").over(order)})
    steps = steps.withColumns({"_first": F.col("_volume") + F.col("_before"), "slope": F.col("_before") + F.col("_rate")})
    gain = F.col("_first") + F.col("slope") * (F.col("next") - F.col("hour") - 1)
    steps = steps.withColumn("balance", F.coalesce(F.sum(gain).over(before), F.lit(0.0)))
    return steps.select("stay_id", "hour", "balance", (F.col("balance") + F.col("_first")).alias("after_hour"), "slope", "next")


def fluid_overload(rates: DataFrame, outputs: DataFrame, stays: DataFrame, events: DataFrame) -> DataFrame:
    """Per stay: the highest hourly balance, also in percent of body weight, and when it reached 10 percent.

    Weight is the first positive one charted in the stay (the smallest among
    ties). Without one, the percentage and the onset are NULL.
    """
    bounds = stay_hours(rates, outputs, stays)
    weighed = events.filter(F.col("stay_id").isNotNull() & F.col("starttime").isNotNull() & (F.col("patientweight") > 0))
    weights = weighed.groupBy("stay_id").agg(F.min(F.struct("starttime", "patientweight"))["patientweight"].alias("weight_kg"))

    steps = balance_steps(rates, outputs, bounds).join(weights, "stay_id", "left")
    limit = F.col("weight_kg") * F.lit(10 * ONSET_PERCENT) - F.lit(EPS_ML)
    later = F.col("hour") + 1 + F.ceil((limit - F.col("after_hour")) / F.col("slope"))
    onset = (
        F.when(F.col("balance") >= limit, F.col("hour"))
        .when(F.col("next").isNull(), F.lit(None))
        .when(F.col("after_hour") >= limit, F.col("hour") + 1)
        .when((F.col("slope") > EPS_ML) & (F.col("next") > F.col("hour") + 1) & (limit - F.col("after_hour") <= F.col("slope") * (F.col("next") - F.col("hour") - 1)), later)
    )
    highest = F.greatest("balance", F.when(F.col("next").isNotNull(), F.col("after_hour")))
    found = steps.groupBy("stay_id").agg(F.max(highest).alias("peak_balance"), F.min(onset).alias("_onset"))
    return bounds.join(found, "stay_id").join(weights, "stay_id", "left").select(
        "stay_id",
        "subject_id",
        "hadm_id",
        "weight_kg",
        "peak_balance",
        (F.col("peak_balance") / (F.col("weight_kg") * 10)).alias("peak_percent"),
        from_minute_index(F.col("_start") + F.col("_onset") * 60).alias("onset_time"),
    )


def cohort_balance_by_icu_day(rates: DataFrame, outputs: DataFrame, stays: DataFrame) -> DataFrame:
    """Per first care unit and full day in intensive care: stays still present, mean and quartiles of their balance."""
    bounds = stay_hours(rates, outputs, stays)
    daily = balance_steps(rates, outputs, bounds).filter((F.col("hour") > 0) & (F.col("hour") % 24 == 0))
    placed = daily.join(stays.select("stay_id", "first_careunit"), "stay_id").withColumn("icu_day", (F.col("hour") / 24).cast("int"))
    out = group_quantiles(placed, ["first_careunit", "icu_day"], "balance", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, SLICE_ML)
    return out.select("first_careunit", "icu_day", F.col("n").alias("n_stays"), F.col("mean").alias("mean_balance"), "p25", "p50", "p75")


# Reference SQL (DuckDB, over views named like the tables): segments, outputs, and where a stay without an end stops.
STAY_ENDS_SQL = f"""
WITH rates AS ({FLUID_RATES_SQL}),
outputs AS (
  SELECT stay_id, date_trunc('minute', charttime) AS charttime,
         CASE WHEN valueuom IN ('ml', 'mL') THEN value WHEN valueuom = 'L' THEN value * 1000 END AS ml
  FROM outputevents
),
segments AS (
  SELECT stay_id, date_trunc('minute', starttime) AS lo, date_trunc('minute', endtime) AS hi, total_rate
  FROM rates WHERE starttime IS NOT NULL AND endtime IS NOT NULL
),
ends AS (
  SELECT stay_id, max(t) AS t
  FROM (SELECT stay_id, endtime AS t FROM rates UNION ALL SELECT stay_id, charttime AS t FROM outputs) AS e GROUP BY stay_id
)
"""
# The balance at every hour of every stay.
_HOURLY_BALANCES = f"""{STAY_ENDS_SQL},
bounds AS (
  SELECT i.*, date_trunc('minute', intime) AS t0,
         greatest(0, coalesce(floor(date_diff('minute', intime, coalesce(outtime, ends.t)) / 60), 0))::BIGINT AS hours
  FROM icustays AS i LEFT JOIN ends USING (stay_id)
),
grid AS (SELECT stay_id, t0, k, t0 + k * INTERVAL 1 HOUR AS t FROM (SELECT stay_id, t0, unnest(range(0, hours + 1)) AS k FROM bounds) AS g),
intake AS (
  SELECT g.stay_id, g.k, sum(total_rate * date_diff('minute', greatest(lo, t0), least(hi, t)) / 60) AS v
  FROM grid AS g JOIN segments AS s ON s.stay_id = g.stay_id AND s.hi > g.t0 AND s.lo < g.t GROUP BY g.stay_id, g.k
),
output AS (
  SELECT g.stay_id, g.k, sum(ml) AS v
  FROM grid AS g JOIN outputs AS o ON o.stay_id = g.stay_id AND o.charttime >= g.t0 AND o.charttime < g.t GROUP BY g.stay_id, g.k
),
balances AS (
  SELECT g.stay_id, g.k, g.t, coalesce(i.v, 0) - coalesce(o.v, 0) AS balance
  FROM grid AS g LEFT JOIN intake AS i USING (stay_id, k) LEFT JOIN output AS o USING (stay_id, k)
)
"""
FLUID_OVERLOAD_SQL = f"""{_HOURLY_BALANCES},
weights AS (
  SELECT stay_id, arg_min(patientweight, (starttime, patientweight)) AS weight_kg
  FROM inputevents WHERE patientweight > 0 AND starttime IS NOT NULL GROUP BY stay_id
)
SELECT b.stay_id, b.subject_id, b.hadm_id, any_value(w.weight_kg) AS weight_kg, max(balance) AS peak_balance,
       max(balance) / (10 * any_value(w.weight_kg)) AS peak_percent,
       min(t) FILTER (WHERE balance >= 100 * w.weight_kg - 0.000001) AS onset_time
FROM bounds AS b JOIN balances USING (stay_id) LEFT JOIN weights AS w USING (stay_id)
GROUP BY b.stay_id, b.subject_id, b.hadm_id
"""
COHORT_BALANCE_SQL = f"""{_HOURLY_BALANCES}
SELECT first_careunit, (k // 24)::INTEGER AS icu_day, count(*) AS n_stays, avg(balance) AS mean_balance,
       quantile_cont(balance, 0.25) AS p25, quantile_cont(balance, 0.5) AS p50, quantile_cont(balance, 0.75) AS p75
FROM balances JOIN icustays USING (stay_id) WHERE k > 0 AND k % 24 = 0
GROUP BY first_careunit, k // 24
"""
