"""Compare the volume that the timeline derives from rates with the volume that staff charted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepflow.functions import HOURLY_RATE_UNIT
from stepflow.operators.intake import exclude_category, filter_volume_unit, map_categories, spread_bolus
from stepflow.operators.prefix import SERIES, series_struct
from stepflow.operators.timeline import SERIES_KEYS
from stepflow.plans.rates import CONTRIBUTING_INTERVALS_SQL, fluid_amounts
from stepflow.plans.reports import STAY_CATEGORY_VOLUMES_SQL, stay_category_volumes


def charted_volume_reconciliation(events: DataFrame) -> DataFrame:
    """Per series and category: both volumes, their difference, and what can cause it.

    ``no_rate_volume`` was charted on rows without a rate, which never reach the timeline.
    Of the rows that do, ``n_other_unit`` have a rate in a unit other than mL/hour
    and ``n_bad_time`` lack a bound or end before they start. One-off
    doses count as the one-hour infusions that the timeline makes of them.
    """
    counted = map_categories(spread_bolus(exclude_category(filter_volume_unit(events))))
    has_rate = F.col("rate").isNotNull()
    other_unit = ~F.col("rateuom").eqNullSafe(F.lit(HOURLY_RATE_UNIT))
    bad_time = F.coalesce(F.col("endtime") < F.col("starttime"), F.lit(True))
    charted = counted.groupBy(series_struct(SERIES_KEYS).alias(SERIES), "category").agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("charted_volume"),
        F.coalesce(F.sum(F.when(~has_rate, F.col("amount"))), F.lit(0.0)).alias("no_rate_volume"),
        F.count_if(has_rate & other_unit).alias("n_other_unit"),
        F.count_if(has_rate & bad_time).alias("n_bad_time"),
    )
    derived = stay_category_volumes(fluid_amounts(events)).select(series_struct(SERIES_KEYS).alias(SERIES), "category", "volume")
    volume = F.coalesce(F.col("volume"), F.lit(0.0))
    return charted.join(derived, [SERIES, "category"], "left").select(
        *[F.col(f"{SERIES}.{k}").alias(k) for k in SERIES_KEYS],
        "category",
        volume.alias("timeline_volume"),
        "charted_volume",
        (volume - F.col("charted_volume")).alias("difference"),
        "no_rate_volume",
        "n_other_unit",
        "n_bad_time",
    )


# Reference SQL (DuckDB): the same columns from a full outer view of kept and dropped rows.
_K = ", ".join(SERIES_KEYS)
_KEPT = CONTRIBUTING_INTERVALS_SQL.rpartition("AND (CASE")[0]
CHARTED_VOLUME_RECONCILIATION_SQL = f"""
SELECT c.subject_id, c.hadm_id, c.stay_id, c.category, coalesce(v.volume, 0) AS timeline_volume, c.charted_volume,
       coalesce(v.volume, 0) - c.charted_volume AS difference, c.no_rate_volume, c.n_other_unit, c.n_bad_time
FROM (
  SELECT {_K}, category, coalesce(sum(amount), 0) AS charted_volume,
         coalesce(sum(amount) FILTER (WHERE rate IS NULL), 0) AS no_rate_volume,
         count(*) FILTER (WHERE rate IS NOT NULL AND rateuom IS DISTINCT FROM '{HOURLY_RATE_UNIT}') AS n_other_unit,
         count(*) FILTER (WHERE rate IS NOT NULL AND (starttime IS NULL OR endtime IS NULL OR endtime < starttime)) AS n_bad_time
  FROM ({_KEPT}) AS k GROUP BY {_K}, category
) AS c LEFT JOIN ({STAY_CATEGORY_VOLUMES_SQL}) AS v
  ON {" AND ".join(f"c.{k} IS NOT DISTINCT FROM v.{k}" for k in SERIES_KEYS)} AND c.category = v.category
"""
