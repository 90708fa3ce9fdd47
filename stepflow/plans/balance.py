"""Fluid output and net balance: intake from the timeline minus charted output.

Output is read from the output-events table; volumes are taken in mL, litres
are scaled, and rows in any other unit are left out. Intake follows the
timeline rules exactly (rate units unconverted, repeated rows counted).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepflow.functions import hours_between, output_volume_ml
from stepflow.operators.prefix import CHUNK, SERIES, running_aggregate, series_struct, time_chunk
from stepflow.operators.timeline import SERIES_KEYS, step_function, zero_fill
from stepflow.plans.reports import daily_intake, series_intake


def with_output_ml(outputs: DataFrame) -> DataFrame:
    return outputs.withColumn("_ml", output_volume_ml(F.col("value"), F.col("valueuom")))


def output_totals(outputs: DataFrame) -> DataFrame:
    """Per series: total output in mL and the number of rows that counted."""
    return with_output_ml(outputs).groupBy(*SERIES_KEYS).agg(
        F.coalesce(F.sum("_ml"), F.lit(0.0)).alias("output_volume"),
        F.count("_ml").alias("n_rows"),
    )


def _full_outer_on_series(left: DataFrame, right: DataFrame) -> DataFrame:
    """Full outer join on the (NULL-safe) series key, keys coalesced from both sides."""
    lk = left.select(series_struct(SERIES_KEYS).alias(SERIES), *[c for c in left.columns if c not in SERIES_KEYS])
    rk = right.select(series_struct(SERIES_KEYS).alias(SERIES), *[c for c in right.columns if c not in SERIES_KEYS])
    return lk.join(rk, SERIES, "full_outer")


def stay_net_balance(amounts: DataFrame, outputs: DataFrame) -> DataFrame:
    """Per series: volume given, volume put out and their difference."""
    intake = series_intake(amounts)
    out = output_totals(outputs).select(*SERIES_KEYS, "output_volume")
    joined = _full_outer_on_series(intake, out)
    iv = F.coalesce(F.col("intake_volume"), F.lit(0.0))
    ov = F.coalesce(F.col("output_volume"), F.lit(0.0))
    return joined.select(
        *[F.col(f"{SERIES}.{k}").alias(k) for k in SERIES_KEYS],
        iv.alias("intake_volume"),
        ov.alias("output_volume"),
        (iv - ov).alias("net_balance"),
    )


def daily_net_balance(rates: DataFrame, outputs: DataFrame) -> DataFrame:
    """Per series and calendar day: volume given, volume put out and their difference."""
    intake = daily_intake(rates).select(*SERIES_KEYS, "day", F.col("total_amount").alias("intake_volume"))
    out = (
        with_output_ml(outputs)
        .filter(F.col("charttime").isNotNull())
        .groupBy(*SERIES_KEYS, F.to_date("charttime").alias("day"))
        .agg(F.coalesce(F.sum("_ml"), F.lit(0.0)).alias("output_volume"))
    )
    li = intake.select(series_struct(SERIES_KEYS).alias(SERIES), "day", "intake_volume")
    ro = out.select(series_struct(SERIES_KEYS).alias(SERIES), "day", "output_volume")
    joined = li.join(ro, [SERIES, "day"], "full_outer")
    iv = F.coalesce(F.col("intake_volume"), F.lit(0.0))
    ov = F.coalesce(F.col("output_volume"), F.lit(0.0))
    return joined.select(
        *[F.col(f"{SERIES}.{k}").alias(k) for k in SERIES_KEYS],
        "day",
        iv.alias("intake_volume"),
        ov.alias("output_volume"),
        (iv - ov).alias("net_balance"),
    )


# Reference SQL (DuckDB, over views named like the tables) for output and balance.
_ML = "CASE WHEN valueuom IN ('ml', 'mL') THEN value WHEN valueuom = 'L' THEN value * 1000 END"
_K = "subject_id, hadm_id, stay_id"
_SAME = " AND ".join(f"i.{k} IS NOT DISTINCT FROM o.{k}" for k in SERIES_KEYS)

OUTPUT_TOTALS_SQL = f"""
SELECT {_K}, coalesce(sum({_ML}), 0) AS output_volume, count({_ML}) AS n_rows
FROM outputevents GROUP BY {_K}
"""


def _net_sql(intake: str, output: str, extra: str = "") -> str:
    keys = ", ".join(f"coalesce(i.{k}, o.{k}) AS {k}" for k in SERIES_KEYS)
    extra_key = f", coalesce(i.{extra}, o.{extra}) AS {extra}" if extra else ""
    extra_on = f" AND i.{extra} = o.{extra}" if extra else ""
    return f"""
SELECT {keys}{extra_key},
       coalesce(i.intake_volume, 0) AS intake_volume, coalesce(o.output_volume, 0) AS output_volume,
       coalesce(i.intake_volume, 0) - coalesce(o.output_volume, 0) AS net_balance
FROM ({intake}) i FULL OUTER JOIN ({output}) o ON {_SAME}{extra_on}
"""


def _stay_net_sql() -> str:
    from stepflow.plans.rates import FLUID_AMOUNTS_SQL

    intake = f"SELECT {_K}, sum(total_amount) AS intake_volume FROM ({FLUID_AMOUNTS_SQL}) a GROUP BY {_K}"
    output = f"SELECT {_K}, output_volume FROM ({OUTPUT_TOTALS_SQL}) t"
    return _net_sql(intake, output)


def _daily_net_sql() -> str:
    from stepflow.plans.reports import DAILY_INTAKE_SQL

    intake = f"SELECT {_K}, day, total_amount AS intake_volume FROM ({DAILY_INTAKE_SQL}) d"
    output = (
        f"SELECT {_K}, CAST(charttime AS DATE) AS day, coalesce(sum({_ML}), 0) AS output_volume "
        f"FROM outputevents WHERE charttime IS NOT NULL GROUP BY {_K}, CAST(charttime AS DATE)"
    )
    return _net_sql(intake, output, "day")


STAY_NET_BALANCE_SQL = _stay_net_sql()
DAILY_NET_BALANCE_SQL = _daily_net_sql()


def net_balance_timeline(amounts: DataFrame, outputs: DataFrame) -> DataFrame:
    """Running fluid balance per series at every instant where intake or output changes.

    Intake counts when its segment ends (the segment's whole volume at its
    ``endtime``); output counts at its ``charttime``. One row per series and
    instant: cumulative intake, cumulative output and their difference, each
    over everything at or before the instant. Built on the skew-safe prefix
    scan, so the longest stay is spread over as many tasks as it has days.
    """
    intake = amounts.filter(F.col("endtime").isNotNull() & F.col("total_amount").isNotNull()).select(
        series_struct(SERIES_KEYS).alias(SERIES),
        F.col("endtime").alias("charttime"),
        F.col("total_amount").alias("_in"),
        F.lit(0.0).alias("_out"),
    )
    output = (
        with_output_ml(outputs)
        .filter(F.col("charttime").isNotNull() & F.col("_ml").isNotNull())
        .select(series_struct(SERIES_KEYS).alias(SERIES), "charttime", F.lit(0.0).alias("_in"), F.col("_ml").alias("_out"))
    )
    points = (
        intake.unionByName(output)
        .withColumn(CHUNK, time_chunk(F.col("charttime")))
        .groupBy(SERIES, CHUNK, "charttime")
        .agg(F.sum("_in").alias("_in"), F.sum("_out").alias("_out"))
    )
    running = running_aggregate(
        points,
        order="charttime",
        measures={"intake_volume": ("_in", "sum"), "output_volume": ("_out", "sum")},
    )
    return running.select(
        *[F.col(f"{SERIES}.{k}").alias(k) for k in SERIES_KEYS],
        "charttime",
        "intake_volume",
        "output_volume",
        (F.col("intake_volume") - F.col("output_volume")).alias("net_balance"),
    )


def _net_balance_timeline_sql() -> str:
    from stepflow.plans.rates import FLUID_AMOUNTS_SQL

    return f"""
WITH points AS (
  SELECT {_K}, endtime AS charttime, total_amount AS v_in, 0.0 AS v_out
  FROM ({FLUID_AMOUNTS_SQL}) a WHERE endtime IS NOT NULL AND total_amount IS NOT NULL
  UNION ALL
  SELECT {_K}, charttime, 0.0 AS v_in, {_ML} AS v_out
  FROM outputevents WHERE charttime IS NOT NULL AND ({_ML}) IS NOT NULL
),
net AS (SELECT {_K}, charttime, sum(v_in) AS v_in, sum(v_out) AS v_out FROM points GROUP BY {_K}, charttime)
SELECT {_K}, charttime, intake_volume, output_volume, intake_volume - output_volume AS net_balance
FROM (SELECT {_K}, charttime,
             sum(v_in) OVER (PARTITION BY {_K} ORDER BY charttime) AS intake_volume,
             sum(v_out) OVER (PARTITION BY {_K} ORDER BY charttime) AS output_volume
      FROM net) r
"""


NET_BALANCE_TIMELINE_SQL = _net_balance_timeline_sql()


OUTPUT_RATE = "output_rate"


def output_rate_timeline(outputs: DataFrame) -> DataFrame:
    """Gap-free timeline of the charted output rate (mL/hour) per series.

    A chart of an output item reports the volume collected since the previous
    chart of the same item in the same series, so that volume is spread evenly
    over the interval between the two charting instants. The first chart of an
    item only opens its first interval, because when its collection started is
    unknown. Rows at the same instant and item are summed, as are the rates of
    different items. Rows without a time or a volume in a known unit are left
    out.

    The previous chart comes from the skew-safe prefix scan (keyed by series
    and item, chunked by day), so each chart row carries both ends of the
    interval it closes and no join is needed. The intervals then go through
    the same change-point step function as the intake timeline: one row per
    instant where the rate can change, the last one open ended with its rate
    back at (about) zero.
    """
    item_series = F.struct(*[F.col(k) for k in SERIES_KEYS], F.col("itemid"))
    charts = (
        with_output_ml(outputs)
        .filter(F.col("charttime").isNotNull() & F.col("_ml").isNotNull())
        .select(item_series.alias(SERIES), "charttime", "_ml")
        .withColumn(CHUNK, time_chunk(F.col("charttime")))
        .groupBy(SERIES, CHUNK, "charttime")
        .agg(F.sum("_ml").alias("_ml"))
    )
    intervals = running_aggregate(charts, order="charttime", measures={}, prev_order="_prev").filter(
        F.col("_prev").isNotNull()
    )
    rated = intervals.select(
        *[F.col(f"{SERIES}.{k}").alias(k) for k in SERIES_KEYS],
        F.col("_prev").alias("starttime"),
        F.col("charttime").alias("endtime"),
        (F.col("_ml") / hours_between(F.col("_prev"), F.col("charttime"))).alias("rate"),
        F.lit(OUTPUT_RATE).alias("category"),
        F.lit("mL/hour").alias("rateuom"),
    )
    timeline = zero_fill(step_function(rated, categories=(OUTPUT_RATE,)), categories=(OUTPUT_RATE,))
    return timeline.select(*SERIES_KEYS, "starttime", "endtime", OUTPUT_RATE)


OUTPUT_RATE_TIMELINE_SQL = f"""
WITH charts AS (
  SELECT {_K}, itemid, charttime, sum({_ML}) AS ml
  FROM outputevents WHERE charttime IS NOT NULL AND ({_ML}) IS NOT NULL
  GROUP BY {_K}, itemid, charttime
),
intervals AS (
  SELECT {_K}, lag(charttime) OVER (PARTITION BY {_K}, itemid ORDER BY charttime) AS s, charttime AS e, ml
  FROM charts
),
rated AS (
  SELECT {_K}, s, e, ml / ((epoch_us(e) - epoch_us(s)) / 3600000000.0) AS rate
  FROM intervals WHERE s IS NOT NULL
),
changes AS (
  SELECT {_K}, s AS t, rate AS d FROM rated
  UNION ALL
  SELECT {_K}, e AS t, -rate AS d FROM rated
),
net AS (SELECT {_K}, t, sum(d) AS d FROM changes GROUP BY {_K}, t)
SELECT {_K}, t AS starttime,
       lead(t) OVER (PARTITION BY {_K} ORDER BY t) AS endtime,
       coalesce(sum(d) OVER (PARTITION BY {_K} ORDER BY t), 0.0) AS output_rate
FROM net
"""
