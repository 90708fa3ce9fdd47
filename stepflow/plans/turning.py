"""The largest fall of the fluid balance in each intensive-care stay, to study fluid removal.

Between charted changes the balance is a straight line, so peaks and troughs only occur at the minute
of a change. Each day of a stay is worked out by itself, which spreads a long stay over many tasks: it
begins with the rate and balance that the days before leave behind. What a day adds to the search is
one row: its highest and lowest balance and the largest fall inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepflow.functions import from_minute_index, minute_index
from stepflow.operators.prefix import SERIES, series_struct
from stepflow.plans.balance import with_output_ml
from stepflow.plans.overload import STAY_ENDS_SQL, stay_hours

# Balances are compared to this many decimals of a mL.
DECIMALS = 6

DAY = 1440


def _day_starts(changes: DataFrame) -> DataFrame:
    """For each day with changes but a stay's first: the rate and balance it begins with, as one more change."""
    rest = F.col("_ml") + F.col("_rate") * ((F.col("day") + 1) * DAY - F.col("minute")) / 60
    # A key of its own: Spark takes a union of tables dealt by stay_id for dealt alike, and would add up its parts one by one.
    days = changes.groupBy(series_struct(["stay_id"]).alias(SERIES), "day").agg(F.sum("_rate").alias("_rate"), F.sum(rest).alias("_volume"))
    order = Window.partitionBy(SERIES).orderBy("day")
    days = days.withColumns({"_running": F.sum("_rate").over(order), "_next": F.lead("day").over(order)})
    # The rate that ran before lasts all day, and the last one until the next day with changes.
    gain = F.col("_volume") + ((F.col("_running") - F.col("_rate")) + F.col("_running") * (F.col("_next") - F.col("day") - 1)) * DAY / 60
    started = days.withColumn("_balance", F.sum(gain).over(order)).filter(F.col("_next").isNotNull())
    return started.select(f"{SERIES}.stay_id", (F.col("_next") * DAY).alias("minute"), F.col("_running").alias("_rate"), F.col("_balance").alias("_ml"), F.col("_next").alias("day"))


def balance_points(rates: DataFrame, outputs: DataFrame, bounds: DataFrame) -> DataFrame:
    """The balance at a stay's first and last minute and wherever its course changes: stay_id, day, minute, balance.

    ``minute`` counts from the start of the stay, as do its days. Output lowers the balance from the minute
    after it was charted. A minute with several changes has several equal rows.
    """
    span = bounds.select("stay_id", "_start", "_minutes")

    def points(*rows):
        return F.inline(F.array(*[F.struct(m.cast("long").alias("minute"), r.cast("double").alias("_rate"), v.cast("double").alias("_ml")) for m, r, v in rows]))

    none, rate = F.lit(0.0), F.col("total_rate")
    running = rates.filter(F.col("starttime").isNotNull() & F.col("endtime").isNotNull() & (rate != 0)).join(span, "stay_id")
    lo = F.greatest(minute_index(F.col("starttime")) - F.col("_start"), F.lit(0))
    hi = F.least(minute_index(F.col("endtime")) - F.col("_start"), F.col("_minutes"))
    intake = running.filter(lo < hi).select("stay_id", points((lo, rate, none), (hi, -rate, none)))
    at = minute_index(F.col("charttime")) - F.col("_start")
    charted = with_output_ml(outputs).filter(F.col("_ml").isNotNull()).join(span, "stay_id").filter((at >= 0) & (at < F.col("_minutes")))
    output = charted.select("stay_id", points((at, none, none), (at + 1, none, -F.col("_ml"))))
    ends = span.select("stay_id", points((F.lit(0), none, none), (F.col("_minutes"), none, none)))

    changes = intake.union(output).union(ends).withColumn("day", F.floor(F.col("minute") / DAY))
    so_far = Window.partitionBy("stay_id", "day").orderBy("minute")
    into = F.col("minute") - F.col("day") * DAY
    flowed = into * F.sum("_rate").over(so_far) - F.sum(F.col("_rate") * into).over(so_far)
    dealt = changes.union(_day_starts(changes)).repartition("stay_id", "day")
    return dealt.select("stay_id", "day", "minute", (F.sum("_ml").over(so_far) + flowed / 60).alias("balance"))


def _fall(peak: Column, minute: Column, balance: Column) -> Column:
    """A fall from a peak to the balance at a minute; the largest of these structs is the one that counts."""
    fall = F.round(peak["balance"] - balance, DECIMALS)
    return F.struct(fall.alias("fall"), (-minute).alias("before"), peak.alias("peak"), balance.alias("trough"))


def balance_turning_points(rates: DataFrame, outputs: DataFrame, stays: DataFrame) -> DataFrame:
    """Per stay: the largest fall of the balance from a peak to a later trough, with both times and balances.

    Among equal falls the earliest trough counts, with the latest peak before it. A stay whose balance
    never falls has a fall of 0 and NULL for the rest.
    """
    bounds = stay_hours(rates, outputs, stays)
    here = F.struct(F.round("balance", DECIMALS).alias("level"), "minute", "balance")
    points = balance_points(rates, outputs, bounds).withColumn("_here", here)
    points = points.withColumn("_peak", F.max("_here").over(Window.partitionBy("stay_id", "day").orderBy("minute")))
    inside = _fall(F.col("_peak"), F.col("minute"), F.col("balance"))
    days = points.groupBy("stay_id", "day").agg(F.max("_here").alias("_high"), F.min("_here").alias("_low"), F.max(inside).alias("_inside"))
    earlier = Window.partitionBy("stay_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_earlier", F.max("_high").over(earlier))
    across = F.when(F.col("_earlier").isNotNull(), _fall(F.col("_earlier"), F.col("_low.minute"), F.col("_low.balance")))
    found = days.groupBy("stay_id").agg(F.max(F.greatest("_inside", across)).alias("_f"))
    fell = F.col("_f.fall") > 0
    return bounds.join(found, "stay_id").select(
        "stay_id",
        "subject_id",
        "hadm_id",
        F.when(fell, F.col("_f.peak.balance") - F.col("_f.trough")).otherwise(0.0).alias("largest_fall"),
        F.when(fell, from_minute_index(F.col("_start") + F.col("_f.peak.minute"))).alias("peak_time"),
        F.when(fell, F.col("_f.peak.balance")).alias("peak_balance"),
        F.when(fell, from_minute_index(F.col("_start") - F.col("_f.before"))).alias("trough_time"),
        F.when(fell, F.col("_f.trough")).alias("trough_balance"),
    )


# Reference SQL (DuckDB): the balance at every minute of every stay.
BALANCE_TURNING_POINTS_SQL = f"""{STAY_ENDS_SQL},
spans AS (
  SELECT i.stay_id, i.subject_id, i.hadm_id, date_trunc('minute', intime) AS t0,
         greatest(0, coalesce(date_diff('minute', intime, coalesce(outtime, ends.t)), 0)) AS n
  FROM icustays AS i LEFT JOIN ends USING (stay_id)
),
clipped AS (
  SELECT stay_id, greatest(date_diff('minute', t0, lo), 0) AS a, least(date_diff('minute', t0, hi), n) AS b, total_rate AS r
  FROM segments JOIN spans USING (stay_id)
),
changes AS (
  SELECT stay_id, a AS m, r, 0 AS v FROM clipped WHERE a < b
  UNION ALL SELECT stay_id, b, -r, 0 FROM clipped WHERE a < b
  UNION ALL SELECT stay_id, date_diff('minute', t0, charttime), 0, ml FROM outputs JOIN spans USING (stay_id)
  WHERE ml IS NOT NULL AND charttime >= t0 AND date_diff('minute', t0, charttime) < n
),
netted AS (SELECT stay_id, m, sum(r) AS r, sum(v) AS v FROM changes GROUP BY stay_id, m),
minutes AS (SELECT stay_id, unnest(range(0, n + 1)) AS m FROM spans),
flows AS (
  SELECT stay_id, m, coalesce(sum(r) OVER (PARTITION BY stay_id ORDER BY m), 0) / 60 - coalesce(v, 0) AS flow
  FROM minutes LEFT JOIN netted USING (stay_id, m)
),
balances AS (
  SELECT stay_id, m, coalesce(sum(flow) OVER (PARTITION BY stay_id ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b FROM flows
),
peaks AS (
  SELECT *, max({{'level': round(b, 6), 'm': m, 'b': b}}) OVER (PARTITION BY stay_id ORDER BY m) AS p FROM balances
),
falls AS (
  SELECT *, round(p.b - b, 6) AS fall, row_number() OVER (PARTITION BY stay_id ORDER BY round(p.b - b, 6) DESC, m) AS k FROM peaks
)
SELECT stay_id, subject_id, hadm_id, CASE WHEN fall > 0 THEN p.b - b ELSE 0 END AS largest_fall,
       CASE WHEN fall > 0 THEN t0 + p.m * INTERVAL 1 MINUTE END AS peak_time, CASE WHEN fall > 0 THEN p.b END AS peak_balance,
       CASE WHEN fall > 0 THEN t0 + f.m * INTERVAL 1 MINUTE END AS trough_time, CASE WHEN fall > 0 THEN b END AS trough_balance
FROM falls AS f JOIN spans USING (stay_id) WHERE k = 1
"""
