"""The rate and amount timelines of intensive-care fluid intake.

``fluid_rates``: per stay, a gap-free timeline of segments with the summed
infusion rate in each of nine intake categories and their total.
``fluid_amounts``: the same segments with the volume given in each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepflow.functions import CATEGORIES, HOURLY_RATE_UNIT
from stepflow.operators.intake import contributing_intervals, map_categories
from stepflow.operators.prefix import DEFAULT_CHUNK_MINUTES
from stepflow.operators.timeline import SERIES_KEYS, integrate, step_function, with_total, zero_fill

RATE_COLUMNS = (*SERIES_KEYS, "starttime", "endtime", *CATEGORIES, "total_rate")
AMOUNT_COLUMNS = (*SERIES_KEYS, "starttime", "endtime", *CATEGORIES, "total_amount")


def running_rates(events: DataFrame, chunk_minutes: int = DEFAULT_CHUNK_MINUTES) -> DataFrame:
    """Step function before zero-filling: category rates are NULL until they start."""
    intervals = map_categories(contributing_intervals(events))
    return step_function(intervals, chunk_minutes=chunk_minutes)


def rates_from_intervals(intervals: DataFrame, chunk_minutes: int = DEFAULT_CHUNK_MINUTES) -> DataFrame:
    """The rate timeline of already filtered, bolus-corrected intervals."""
    levels = step_function(map_categories(intervals), chunk_minutes=chunk_minutes)
    return with_total(zero_fill(levels)).select(*RATE_COLUMNS)


def fluid_rates(events: DataFrame, chunk_minutes: int = DEFAULT_CHUNK_MINUTES) -> DataFrame:
    """The rate timeline of charted administrations (the twelve timeline columns)."""
    return rates_from_intervals(contributing_intervals(events), chunk_minutes)


def amounts_from_rates(rates: DataFrame) -> DataFrame:
    """Volumes per segment of a rate timeline: a row-by-row projection, no shuffle."""
    return integrate(rates.drop("total_rate")).select(*AMOUNT_COLUMNS)


def fluid_amounts(events: DataFrame, chunk_minutes: int = DEFAULT_CHUNK_MINUTES) -> DataFrame:
    """The volume timeline of charted administrations."""
    return amounts_from_rates(fluid_rates(events, chunk_minutes))


def normalize_rate_unit(intervals: DataFrame) -> DataFrame:
    """Keep mL/hour rates, convert mL/min to mL/hour and drop every other unit."""
    per_minute = F.col("rateuom") == F.lit("mL/min")
    return intervals.filter(F.col("rateuom").isin(HOURLY_RATE_UNIT, "mL/min")).withColumns(
        {
            "rate": F.when(per_minute, F.col("rate") * F.lit(60.0)).otherwise(F.col("rate")),
            "rateuom": F.lit(HOURLY_RATE_UNIT),
        }
    )


def fluid_rates_unit_normalized(events: DataFrame, chunk_minutes: int = DEFAULT_CHUNK_MINUTES) -> DataFrame:
    """Rate timeline with every rate in mL/hour, so instants are unique per series."""
    return rates_from_intervals(normalize_rate_unit(contributing_intervals(events)), chunk_minutes)


# Reference SQL (DuckDB, over views named like the tables) for the timelines.
# Written as one plain window query so that it shares no logic with the
# chunked prefix scan used above.
_BOLUS = "ordercategorydescription = 'Bolus'"
_CATEGORY_CASE = """CASE ordercategoryname
         WHEN '01-Drips' THEN 'drips'
         WHEN '02-Fluids (Crystalloids)' THEN 'crystalloids'
         WHEN '03-IV Fluid Bolus' THEN 'bolus'
         WHEN '04-Fluids (Colloids)' THEN 'colloids'
         WHEN '07-Blood Products' THEN 'blood_products'
         WHEN '12-Parenteral Nutrition' THEN 'parenteral_nutrition'
         WHEN '14-Oral/Gastric Intake' THEN 'oral_gastric_intake'
         WHEN '15-Supplements' THEN 'supplements'
         ELSE 'enteral_nutrition' END"""


def contributing_intervals_sql(source: str = "inputevents") -> str:
    return f"""
SELECT subject_id, hadm_id, stay_id, starttime,
       CASE WHEN {_BOLUS} THEN starttime + INTERVAL 1 HOUR ELSE endtime END AS endtime,
       itemid, amount, amountuom,
       CASE WHEN {_BOLUS} THEN amount ELSE rate END AS rate,
       CASE WHEN {_BOLUS} THEN 'mL/hour' ELSE rateuom END AS rateuom,
       ordercategoryname, ordercategorydescription,
       {_CATEGORY_CASE} AS category
FROM {source}
WHERE amountuom = 'ml' AND ordercategoryname <> '16-Pre Admission/Non-ICU'
  AND (CASE WHEN {_BOLUS} THEN amount ELSE rate END) IS NOT NULL
"""


_PIVOT = ",\n       ".join(f"sum(v) FILTER (WHERE category = '{c}') AS {c}" for c in CATEGORIES)
_RUNNING = ",\n       ".join(f"sum({c}) OVER w AS {c}" for c in CATEGORIES)
_FILLED = ",\n       ".join(f"coalesce({c}, 0) AS {c}" for c in CATEGORIES)
_TOTAL = " + ".join(f"coalesce({c}, 0)" for c in CATEGORIES)


def running_rates_sql(intervals: str) -> str:
    return f"""
WITH intervals AS ({intervals}),
points AS (
  SELECT subject_id, hadm_id, stay_id, starttime AS t, rate AS v, rateuom, category FROM intervals
  UNION ALL
  SELECT subject_id, hadm_id, stay_id, endtime AS t, -rate AS v, rateuom, category FROM intervals
),
wide AS (
  SELECT subject_id, hadm_id, stay_id, t, rateuom,
       {_PIVOT}
  FROM points GROUP BY subject_id, hadm_id, stay_id, t, rateuom
)
SELECT subject_id, hadm_id, stay_id, t AS starttime, lead(t) OVER w AS endtime,
       {_RUNNING}
FROM wide
WINDOW w AS (PARTITION BY subject_id, hadm_id, stay_id ORDER BY t ASC NULLS FIRST)
"""


def rates_sql(intervals: str) -> str:
    return f"""
SELECT subject_id, hadm_id, stay_id, starttime, endtime,
       {_FILLED},
       {_TOTAL} AS total_rate
FROM ({running_rates_sql(intervals)}) AS levels
"""


_VOLUMES = ",\n       ".join(f"{c} * (date_diff('minute', starttime, endtime) / 60) AS {c}" for c in CATEGORIES)
_VOLUME_TOTAL = " + ".join(f"{c} * (date_diff('minute', starttime, endtime) / 60)" for c in CATEGORIES)


def amounts_sql(rates: str) -> str:
    return f"""
SELECT subject_id, hadm_id, stay_id, starttime, endtime,
       {_VOLUMES},
       {_VOLUME_TOTAL} AS total_amount
FROM ({rates}) AS rates
"""


CONTRIBUTING_INTERVALS_SQL = contributing_intervals_sql()
RUNNING_RATES_SQL = running_rates_sql(CONTRIBUTING_INTERVALS_SQL)
FLUID_RATES_SQL = rates_sql(CONTRIBUTING_INTERVALS_SQL)
FLUID_AMOUNTS_SQL = amounts_sql(FLUID_RATES_SQL)
FLUID_RATES_DEDUPLICATED_SQL = rates_sql(contributing_intervals_sql("(SELECT DISTINCT * FROM inputevents) AS distinct_rows"))
FLUID_RATES_UNIT_NORMALIZED_SQL = rates_sql(
    f"""
SELECT * REPLACE (CASE WHEN rateuom = 'mL/min' THEN rate * 60 ELSE rate END AS rate, 'mL/hour' AS rateuom)
FROM ({CONTRIBUTING_INTERVALS_SQL}) AS c
WHERE rateuom IN ('mL/hour', 'mL/min')
"""
)
SINGLE_STAY_TIMELINE_SQL = f"""
SELECT * FROM ({FLUID_RATES_SQL}) AS r
WHERE stay_id = (SELECT stay_id FROM inputevents WHERE stay_id IS NOT NULL
                 GROUP BY stay_id ORDER BY count(*) DESC, stay_id LIMIT 1)
"""

_TWELVE = (
    "subject_id, hadm_id, stay_id, starttime, endtime, itemid, amount, amountuom, "
    "rate, rateuom, ordercategoryname, ordercategorydescription"
)
DROP_NULL_RATES_SQL = f"SELECT {_TWELVE} FROM ({CONTRIBUTING_INTERVALS_SQL}) AS c"
MAP_CATEGORIES_SQL = f"SELECT {_TWELVE}, category FROM ({CONTRIBUTING_INTERVALS_SQL}) AS c"
INTERVALS_TO_DELTAS_SQL = f"""
SELECT subject_id, hadm_id, stay_id, starttime AS charttime, rate, rateuom, itemid, ordercategoryname
FROM ({CONTRIBUTING_INTERVALS_SQL}) AS c
UNION ALL
SELECT subject_id, hadm_id, stay_id, endtime AS charttime, -rate AS rate, rateuom, itemid, ordercategoryname
FROM ({CONTRIBUTING_INTERVALS_SQL}) AS c
"""
_MAPPED_DELTAS = f"""
SELECT subject_id, hadm_id, stay_id, starttime AS charttime, rate, rateuom, category FROM ({CONTRIBUTING_INTERVALS_SQL}) AS c
UNION ALL
SELECT subject_id, hadm_id, stay_id, endtime AS charttime, -rate AS rate, rateuom, category FROM ({CONTRIBUTING_INTERVALS_SQL}) AS c
"""
NET_DELTAS_SQL = f"""
SELECT subject_id, hadm_id, stay_id, charttime, category, rateuom, sum(rate) AS rate
FROM ({_MAPPED_DELTAS}) AS d
GROUP BY subject_id, hadm_id, stay_id, charttime, category, rateuom
"""
PIVOT_CATEGORIES_SQL = f"""
SELECT subject_id, hadm_id, stay_id, charttime, rateuom,
       {", ".join(f"sum(rate) FILTER (WHERE category = '{c}') AS {c}" for c in CATEGORIES)}
FROM ({_MAPPED_DELTAS}) AS d
GROUP BY subject_id, hadm_id, stay_id, charttime, rateuom
"""
TIED_UNIT_CHANGES_SQL = f"""
SELECT subject_id, hadm_id, stay_id, charttime, count(DISTINCT coalesce(rateuom, chr(0))) AS n_units
FROM ({INTERVALS_TO_DELTAS_SQL}) AS d
GROUP BY subject_id, hadm_id, stay_id, charttime
HAVING count(DISTINCT coalesce(rateuom, chr(0))) >= 2
"""
BOLUS_SUMMARY_SQL = f"""
SELECT subject_id, hadm_id, stay_id, count(*) AS n_boluses, sum(amount) AS bolus_volume
FROM ({CONTRIBUTING_INTERVALS_SQL}) AS c WHERE ordercategorydescription = 'Bolus'
GROUP BY subject_id, hadm_id, stay_id
"""
