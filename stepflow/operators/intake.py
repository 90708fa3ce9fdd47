"""Row-level steps that turn charted administrations into contributing intervals.

All of these are narrow transformations (no shuffle). The two filters are plain
comparisons, so Spark pushes them into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepflow.functions import (
    BOLUS_DESCRIPTION,
    CATEGORY_BY_ORDER_CATEGORY,
    DEFAULT_CATEGORY,
    EXCLUDED_ORDER_CATEGORY,
    HOURLY_RATE_UNIT,
    VOLUME_UNIT,
    add_hours,
    category_of,
)


def filter_volume_unit(events: DataFrame, unit: str = VOLUME_UNIT) -> DataFrame:
    """Keep rows whose ``amountuom`` equals ``unit`` exactly (NULL is dropped)."""
    return events.filter(F.col("amountuom") == F.lit(unit))


def exclude_category(events: DataFrame, name: str = EXCLUDED_ORDER_CATEGORY) -> DataFrame:
    """Drop rows of the excluded order category and rows with no category."""
    return events.filter(F.col("ordercategoryname") != F.lit(name))


def is_bolus(description_col: str = "ordercategorydescription"):
    """True exactly where the description marks a one-off dose; never NULL."""
    return F.coalesce(F.col(description_col) == F.lit(BOLUS_DESCRIPTION), F.lit(False))


def spread_bolus(events: DataFrame) -> DataFrame:
    """Rewrite each one-off dose as a one-hour infusion of its amount.

    Rate becomes the amount, the rate unit becomes mL/hour and the end becomes
    start plus one hour. Other rows pass through unchanged; columns keep their
    positions.
    """
    bolus = is_bolus()
    return events.withColumns(
        {
            "rate": F.when(bolus, F.col("amount")).otherwise(F.col("rate")),
            "rateuom": F.when(bolus, F.lit(HOURLY_RATE_UNIT)).otherwise(F.col("rateuom")),
            "endtime": F.when(bolus, add_hours(F.col("starttime"), 1)).otherwise(F.col("endtime")),
        }
    )


def drop_null_rates(intervals: DataFrame) -> DataFrame:
    """Drop intervals with no rate (after the bolus rewrite)."""
    return intervals.filter(F.col("rate").isNotNull())


def map_categories(
    intervals: DataFrame,
    mapping: Mapping[str, str] = CATEGORY_BY_ORDER_CATEGORY,
    default: str = DEFAULT_CATEGORY,
    source: str = "ordercategoryname",
    target: str = "category",
) -> DataFrame:
    """Add ``target``: the intake category of each row's order category."""
    return intervals.withColumn(target, category_of(F.col(source), mapping, default))


def contributing_intervals(events: DataFrame) -> DataFrame:
    """Filters, bolus rewrite and rate check: the intervals that shape the timeline."""
    return drop_null_rates(spread_bolus(exclude_category(filter_volume_unit(events))))


# Reference SQL (DuckDB, over a view named inputevents) for the row steps.
_TWELVE = (
    "subject_id, hadm_id, stay_id, starttime, endtime, itemid, amount, amountuom, "
    "rate, rateuom, ordercategoryname, ordercategorydescription"
)
FILTER_VOLUME_UNIT_SQL = f"SELECT {_TWELVE} FROM inputevents WHERE amountuom = 'ml'"
EXCLUDE_CATEGORY_SQL = f"SELECT {_TWELVE} FROM inputevents WHERE ordercategoryname <> '16-Pre Admission/Non-ICU'"
SPREAD_BOLUS_SQL = """
SELECT subject_id, hadm_id, stay_id, starttime,
       CASE WHEN ordercategorydescription = 'Bolus' THEN starttime + INTERVAL 1 HOUR ELSE endtime END AS endtime,
       itemid, amount, amountuom,
       CASE WHEN ordercategorydescription = 'Bolus' THEN amount ELSE rate END AS rate,
       CASE WHEN ordercategorydescription = 'Bolus' THEN 'mL/hour' ELSE rateuom END AS rateuom,
       ordercategoryname, ordercategorydescription
FROM inputevents
"""
