"""Data-quality audits of the charted administrations.

They explain why rows are dropped, rewritten or mis-handled by the timeline
jobs, without changing what the timeline does. Counting repeated rows uses an
aggregate per distinct row joined back on a struct of all columns: a group of
copies, however large, is combined map-side, and a skewed join key is split
by adaptive execution instead of landing in one window task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepflow.functions import (
    BOLUS_DESCRIPTION,
    EXCLUDED_ORDER_CATEGORY,
    VOLUME_UNIT,
    day_of,
    hours_between,
)
from stepflow.operators.intake import contributing_intervals, is_bolus
from stepflow.operators.timeline import SERIES_KEYS, intervals_to_deltas
from stepflow.sources.events import INPUT_EVENTS_SCHEMA, TIMELINE_INPUT_COLUMNS

FLAGS = (
    "bad_unit",
    "bad_category",
    "is_bolus",
    "no_rate",
    "null_time",
    "reversed",
    "zero_length",
    "null_key",
)

# Order in which quarantine reasons are checked; the first that holds is kept.
QUARANTINE_REASONS = ("bad_unit", "bad_category", "no_rate", "null_time", "reversed", "null_key")

ALL_COLUMNS = tuple(f.name for f in INPUT_EVENTS_SCHEMA.fields)


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def row_flags(events: DataFrame) -> dict[str, Column]:
    """One never-NULL boolean per condition the timeline jobs treat specially."""
    bolus = is_bolus()
    start, end = F.col("starttime"), F.col("endtime")
    return {
        "bad_unit": ~_true(F.col("amountuom") == F.lit(VOLUME_UNIT)),
        "bad_category": F.col("ordercategoryname").isNull()
        | _true(F.col("ordercategoryname") == F.lit(EXCLUDED_ORDER_CATEGORY)),
        "is_bolus": bolus,
        "no_rate": (bolus & F.col("amount").isNull()) | (~bolus & F.col("rate").isNull()),
        "null_time": start.isNull() | (end.isNull() & ~bolus),
        "reversed": ~bolus & _true(end < start),
        "zero_length": ~bolus & _true(end == start),
        "null_key": F.col("subject_id").isNull() | F.col("hadm_id").isNull() | F.col("stay_id").isNull(),
    }


def copy_counts(events: DataFrame, columns=ALL_COLUMNS) -> DataFrame:
    """One row per distinct row (NULL equal to NULL) with its number of copies."""
    return events.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_copies"))


def dedupe_input_events(events: DataFrame) -> DataFrame:
    """Distinct administrations over all columns, with how many copies each had."""
    return copy_counts(events).select(*ALL_COLUMNS, "n_copies")


def distinct_input_events(events: DataFrame) -> DataFrame:
    """Distinct administrations over all columns."""
    return events.select(*ALL_COLUMNS).distinct()


def validate_input_events(events: DataFrame) -> DataFrame:
    """Per source row: its timeline columns and one flag per special condition.

    ``repeated`` is true when another row equal in every column exists.
    """
    row = F.struct(*[F.col(c) for c in ALL_COLUMNS])
    copies = events.groupBy(row.alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    keyed = events.select("*", row.alias("_row"))
    joined = keyed.join(copies, "_row", "inner")
    flags = row_flags(joined)
    return joined.select(
        *TIMELINE_INPUT_COLUMNS,
        *[flags[f].alias(f) for f in FLAGS],
        (F.col("_n") > 1).alias("repeated"),
    )


def quarantine_reason(events: DataFrame) -> Column:
    flags = row_flags(events)
    reason = None
    for name in QUARANTINE_REASONS:
        reason = F.when(flags[name], F.lit(name)) if reason is None else reason.when(flags[name], F.lit(name))
    return reason


def split_quarantine(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with a reason), both over the timeline columns."""
    tagged = events.select(*TIMELINE_INPUT_COLUMNS, quarantine_reason(events).alias("reason"))
    clean = tagged.filter(F.col("reason").isNull()).drop("reason")
    held = tagged.filter(F.col("reason").isNotNull())
    return clean, held


def unit_profile(events: DataFrame) -> DataFrame:
    """Rows per (amount unit, rate unit) and whether the pair reaches the timeline."""
    counts = events.groupBy("amountuom", "rateuom").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.withColumn("counted", _true(F.col("amountuom") == F.lit(VOLUME_UNIT)))


def tied_unit_changes(events: DataFrame) -> DataFrame:
    """Instants where changes in two or more rate units coincide within a series."""
    deltas = intervals_to_deltas(contributing_intervals(events))
    per_unit = deltas.groupBy(*SERIES_KEYS, "charttime", "rateuom").agg(F.lit(1).alias("_one"))
    return (
        per_unit.groupBy(*SERIES_KEYS, "charttime")
        .agg(F.count(F.lit(1)).alias("n_units"))
        .filter(F.col("n_units") >= 2)
    )


def late_charting_audit(events: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per day of the row's end (or start), rows charted more than a day late."""
    ref = F.coalesce(F.col("endtime"), F.col("starttime"))
    delay = hours_between(ref, F.col("storetime"))
    rows = events.filter(ref.isNotNull()).select(day_of(ref).alias("day"), delay.alias("_delay"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_delay") > F.lit(late_hours), F.lit(1))).alias("n_late"),
        F.max("_delay").alias("max_delay_hours"),
    )


def events_outside_stay(events: DataFrame, stays: DataFrame) -> DataFrame:
    """Administrations of a known stay that start before it or run past its end."""
    bounds = stays.select("stay_id", "intime", "outtime")
    joined = events.join(bounds, "stay_id", "inner")
    outside = (
        _true(F.col("starttime") < F.col("intime"))
        | _true(F.col("starttime") > F.col("outtime"))
        | _true(F.col("endtime") > F.col("outtime"))
    )
    return joined.filter(outside).select(*TIMELINE_INPUT_COLUMNS, "intime", "outtime")


def orphan_input_events(events: DataFrame, stays: DataFrame) -> DataFrame:
    """Administrations with no stay, an unknown stay, or keys that disagree with it."""
    known = stays.select(
        F.col("stay_id").alias("_stay"),
        F.col("subject_id").alias("_subject"),
        F.col("hadm_id").alias("_hadm"),
        F.lit(True).alias("_known"),
    )
    joined = events.join(known, events["stay_id"] == known["_stay"], "left")
    mismatch = (
        F.col("subject_id").isNull()
        | F.col("hadm_id").isNull()
        | (F.col("subject_id") != F.col("_subject"))
        | (F.col("hadm_id") != F.col("_hadm"))
    )
    reason = (
        F.when(F.col("stay_id").isNull(), F.lit("null_stay"))
        .when(F.col("_known").isNull(), F.lit("unknown_stay"))
        .when(mismatch, F.lit("key_mismatch"))
    )
    return joined.select(*TIMELINE_INPUT_COLUMNS, reason.alias("reason")).filter(F.col("reason").isNotNull())


def bolus_rows(events: DataFrame) -> DataFrame:
    """Contributing intervals that came from one-off doses."""
    return contributing_intervals(events).filter(F.col("ordercategorydescription") == F.lit(BOLUS_DESCRIPTION))


def bolus_summary(events: DataFrame) -> DataFrame:
    """Per series: how many one-off doses reach the timeline and their volume."""
    return bolus_rows(events).groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n_boluses"), F.sum("amount").alias("bolus_volume")
    )


# Reference SQL (DuckDB, over views named like the tables) for the audits.
_TWELVE = ", ".join(TIMELINE_INPUT_COLUMNS)
_ALL = ", ".join(ALL_COLUMNS)
_IS_BOLUS = "coalesce(ordercategorydescription = 'Bolus', false)"
_FLAGS_SQL = f"""
       NOT coalesce(amountuom = 'ml', false) AS bad_unit,
       (ordercategoryname IS NULL OR coalesce(ordercategoryname = '16-Pre Admission/Non-ICU', false)) AS bad_category,
       {_IS_BOLUS} AS is_bolus,
       (({_IS_BOLUS} AND amount IS NULL) OR (NOT {_IS_BOLUS} AND rate IS NULL)) AS no_rate,
       (starttime IS NULL OR (endtime IS NULL AND NOT {_IS_BOLUS})) AS null_time,
       (NOT {_IS_BOLUS} AND coalesce(endtime < starttime, false)) AS reversed,
       (NOT {_IS_BOLUS} AND coalesce(endtime = starttime, false)) AS zero_length,
       (subject_id IS NULL OR hadm_id IS NULL OR stay_id IS NULL) AS null_key"""

SCAN_INPUT_EVENTS_SQL = f"SELECT {_TWELVE} FROM inputevents"

VALIDATE_INPUT_EVENTS_SQL = f"""
SELECT {_TWELVE},{_FLAGS_SQL},
       count(*) OVER (PARTITION BY {_ALL}) > 1 AS repeated
FROM inputevents
"""

QUARANTINE_INPUT_EVENTS_SQL = f"""
SELECT {_TWELVE},
       CASE WHEN bad_unit THEN 'bad_unit' WHEN bad_category THEN 'bad_category'
            WHEN no_rate THEN 'no_rate' WHEN null_time THEN 'null_time'
            WHEN reversed THEN 'reversed' WHEN null_key THEN 'null_key' END AS reason
FROM (SELECT {_TWELVE},{_FLAGS_SQL} FROM inputevents) AS flagged
WHERE bad_unit OR bad_category OR no_rate OR null_time OR reversed OR null_key
"""

DEDUPE_INPUT_EVENTS_SQL = f"SELECT {_ALL}, count(*) AS n_copies FROM inputevents GROUP BY {_ALL}"

UNIT_PROFILE_SQL = """
SELECT amountuom, rateuom, count(*) AS n_rows, coalesce(amountuom = 'ml', false) AS counted
FROM inputevents GROUP BY amountuom, rateuom
"""

LATE_CHARTING_AUDIT_SQL = """
SELECT CAST(r AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE delay > 24) AS n_late, max(delay) AS max_delay_hours
FROM (SELECT coalesce(endtime, starttime) AS r,
             epoch(storetime - coalesce(endtime, starttime)) / 3600 AS delay
      FROM inputevents WHERE coalesce(endtime, starttime) IS NOT NULL) AS d
GROUP BY CAST(r AS DATE)
"""

EVENTS_OUTSIDE_STAY_SQL = f"""
SELECT {", ".join("e." + c for c in TIMELINE_INPUT_COLUMNS)}, s.intime, s.outtime
FROM inputevents e JOIN icustays s ON e.stay_id = s.stay_id
WHERE coalesce(e.starttime < s.intime, false) OR coalesce(e.starttime > s.outtime, false)
   OR coalesce(e.endtime > s.outtime, false)
"""

ORPHAN_INPUT_EVENTS_SQL = f"""
SELECT * FROM (
  SELECT {", ".join("e." + c for c in TIMELINE_INPUT_COLUMNS)},
         CASE WHEN e.stay_id IS NULL THEN 'null_stay'
              WHEN s.stay_id IS NULL THEN 'unknown_stay'
              WHEN e.subject_id IS NULL OR e.hadm_id IS NULL
                   OR e.subject_id <> s.subject_id OR e.hadm_id <> s.hadm_id THEN 'key_mismatch' END AS reason
  FROM inputevents e LEFT JOIN icustays s ON e.stay_id = s.stay_id
) AS o WHERE reason IS NOT NULL
"""
