"""Ready-to-run jobs over a folder of Parquet tables, one table per file.

Every job takes a ``SparkSession`` and the folder holding ``inputevents``,
``outputevents``, ``icustays`` and ``d_items`` (as ``<name>.parquet``), and
returns a lazy DataFrame. Jobs that store tables write them into a namespace
of their own for the run, created under the session's checkpoint directory
(the cluster's shared storage) or, when that is unset, the warehouse.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepflow.operators import intake as I
from stepflow.operators.timeline import intervals_to_deltas, net_deltas, pivot_categories
from stepflow.plans import balance as BAL
from stepflow.plans import derived as D
from stepflow.plans import hindsight as H
from stepflow.plans import overload as O
from stepflow.plans import quality as Q
from stepflow.plans import rates as R
from stepflow.plans import reconciliation as REC
from stepflow.plans import reports as REP
from stepflow.plans import together as T
from stepflow.plans import turning as TP
from stepflow.plans import versions as V
from stepflow.sources import events as E
from stepflow.sources.tables import create_namespace, materialize_table, preview_table

# Period of the clipped timeline report unless one is given.
DEFAULT_PERIOD = REP.DEFAULT_PERIOD


def _path(folder: str, table: str) -> str:
    return os.path.join(folder, f"{table}.parquet")


def timeline_events(spark: SparkSession, folder: str) -> DataFrame:
    return E.scan_input_events(spark, _path(folder, "inputevents"))


def all_events(spark: SparkSession, folder: str) -> DataFrame:
    return E.read_input_events(spark, _path(folder, "inputevents"))


def outputs(spark: SparkSession, folder: str) -> DataFrame:
    return E.read_output_events(spark, _path(folder, "outputevents"))


def stays(spark: SparkSession, folder: str) -> DataFrame:
    return E.read_icu_stays(spark, _path(folder, "icustays"))


def items(spark: SparkSession, folder: str) -> DataFrame:
    return E.read_items(spark, _path(folder, "d_items"))


def run_namespace(spark: SparkSession, prefix: str = "stepflow_run") -> tuple[str, str | None]:
    """A fresh namespace name for one run and a location on shared storage."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    base = spark.sparkContext.getCheckpointDir()
    location = f"{base.rstrip('/')}/{name}" if base else None
    return name, location


def new_run_namespace(spark: SparkSession, prefix: str = "stepflow_run") -> str:
    name, location = run_namespace(spark, prefix)
    create_namespace(spark, name, location)
    return name


# --- source and row steps ----------------------------------------------------

def scan_input_events(spark, folder):
    return timeline_events(spark, folder)


def filter_volume_unit(spark, folder):
    return I.filter_volume_unit(timeline_events(spark, folder))


def exclude_category(spark, folder):
    return I.exclude_category(timeline_events(spark, folder))


def spread_bolus(spark, folder):
    return I.spread_bolus(timeline_events(spark, folder))


def drop_null_rates(spark, folder):
    return I.contributing_intervals(timeline_events(spark, folder))


def map_categories(spark, folder):
    return I.map_categories(I.contributing_intervals(timeline_events(spark, folder)))


def intervals_to_deltas_job(spark, folder):
    return intervals_to_deltas(I.contributing_intervals(timeline_events(spark, folder)))


def _mapped_deltas(spark, folder):
    intervals = I.map_categories(I.contributing_intervals(timeline_events(spark, folder)))
    return intervals_to_deltas(intervals, carry=("rateuom", "category"))


def net_deltas_job(spark, folder):
    return net_deltas(_mapped_deltas(spark, folder)).select(
        "subject_id", "hadm_id", "stay_id", "charttime", "category", "rateuom", "rate"
    )


def pivot_categories_job(spark, folder):
    return pivot_categories(_mapped_deltas(spark, folder))


def running_rates(spark, folder):
    return R.running_rates(timeline_events(spark, folder))


# --- timelines ---------------------------------------------------------------

def fluid_rates(spark, folder):
    return R.fluid_rates(timeline_events(spark, folder))


def fluid_amounts(spark, folder):
    return R.fluid_amounts(timeline_events(spark, folder))


def fluid_rates_deduplicated(spark, folder):
    return R.fluid_rates(Q.distinct_input_events(all_events(spark, folder)).select(*E.TIMELINE_INPUT_COLUMNS))


def fluid_rates_unit_normalized(spark, folder):
    return R.fluid_rates_unit_normalized(timeline_events(spark, folder))


def single_stay_timeline(spark, folder, stay_id: int | None = None):
    """The timeline of one stay; by default the stay with the most charted rows."""
    events = timeline_events(spark, folder)
    if stay_id is None:
        busiest = (
            events.filter(F.col("stay_id").isNotNull())
            .groupBy("stay_id")
            .count()
            .orderBy(F.col("count").desc(), F.col("stay_id"))
            .first()
        )
        stay_id = busiest["stay_id"] if busiest else None
    return R.fluid_rates(events.filter(F.col("stay_id") == F.lit(stay_id)))


def sampled_stay_timelines(spark, folder, fraction: float = 0.01, seed: int = 0):
    return R.fluid_rates(REP.sampled_series(timeline_events(spark, folder), fraction, seed))


def rates_in_period(spark, folder, period_start=DEFAULT_PERIOD[0], period_end=DEFAULT_PERIOD[1]):
    return REP.rates_in_period(fluid_rates(spark, folder), period_start, period_end)


def long_rate_segments(spark, folder):
    return REP.long_rate_segments(fluid_rates(spark, folder))


def negative_rate_segments(spark, folder):
    return REP.negative_rate_segments(fluid_rates(spark, folder))


def merged_rate_segments(spark, folder):
    return REP.merged_rate_segments(fluid_rates(spark, folder))


def infusion_episodes(spark, folder):
    return REP.infusion_episodes(fluid_rates(spark, folder))


def cumulative_intake(spark, folder):
    return REP.cumulative_intake(fluid_amounts(spark, folder))


def peak_total_rate(spark, folder):
    return REP.peak_total_rate(fluid_rates(spark, folder))


def max_concurrent_infusions(spark, folder):
    return REP.max_concurrent_infusions(timeline_events(spark, folder))


def hourly_intake(spark, folder):
    return REP.hourly_intake(fluid_rates(spark, folder))


def daily_intake(spark, folder):
    return REP.daily_intake(fluid_rates(spark, folder))


def stay_category_volumes(spark, folder):
    return REP.stay_category_volumes(fluid_amounts(spark, folder))


def top_stays_by_volume(spark, folder):
    return REP.top_stays_by_volume(fluid_amounts(spark, folder))


def approx_rate_quantiles(spark, folder):
    return REP.approx_rate_quantiles(fluid_rates(spark, folder))


def approx_distinct_stays_per_item(spark, folder):
    return REP.approx_distinct_stays_per_item(timeline_events(spark, folder))


def bolus_summary(spark, folder):
    return Q.bolus_summary(timeline_events(spark, folder))


def weight_based_rate_timeline(spark, folder):
    return REP.weight_based_rates(fluid_rates(spark, folder), all_events(spark, folder))


def intake_per_kg(spark, folder):
    return REP.intake_per_kg(fluid_amounts(spark, folder), all_events(spark, folder))


# --- stays, items, orders ----------------------------------------------------

def hourly_rate_grid(spark, folder):
    return REP.hourly_rate_grid(timeline_events(spark, folder), stays(spark, folder))


def first_day_intake(spark, folder):
    return REP.first_day_intake(fluid_rates(spark, folder), stays(spark, folder))


def stays_without_intake(spark, folder):
    return REP.stays_without_intake(timeline_events(spark, folder), stays(spark, folder))


def careunit_category_volumes(spark, folder):
    return REP.careunit_category_volumes(fluid_amounts(spark, folder), stays(spark, folder))


def events_outside_stay(spark, folder):
    return Q.events_outside_stay(timeline_events(spark, folder), stays(spark, folder))


def orphan_input_events(spark, folder):
    return Q.orphan_input_events(timeline_events(spark, folder), stays(spark, folder))


def item_usage(spark, folder):
    return REP.item_usage(timeline_events(spark, folder), items(spark, folder))


def order_chains(spark, folder):
    return REP.order_chains(all_events(spark, folder))


# --- output and balance ------------------------------------------------------

def output_totals(spark, folder):
    return BAL.output_totals(outputs(spark, folder))


def stay_net_balance(spark, folder):
    return BAL.stay_net_balance(fluid_amounts(spark, folder), outputs(spark, folder))


def daily_net_balance(spark, folder):
    return BAL.daily_net_balance(fluid_rates(spark, folder), outputs(spark, folder))


def net_balance_timeline(spark, folder):
    return BAL.net_balance_timeline(fluid_amounts(spark, folder), outputs(spark, folder))


def output_rate_timeline(spark, folder):
    return BAL.output_rate_timeline(outputs(spark, folder))


def rate_at_output_charts(spark, folder):
    return REP.rate_at_output_charts(timeline_events(spark, folder), outputs(spark, folder))


# --- audits ------------------------------------------------------------------

def validate_input_events(spark, folder):
    return Q.validate_input_events(all_events(spark, folder))


def dedupe_input_events(spark, folder):
    return Q.dedupe_input_events(all_events(spark, folder))


def unit_profile(spark, folder):
    return Q.unit_profile(timeline_events(spark, folder))


def tied_unit_changes(spark, folder):
    return Q.tied_unit_changes(timeline_events(spark, folder))


def late_charting_audit(spark, folder):
    return Q.late_charting_audit(all_events(spark, folder))


def quarantine_input_events(spark, folder, namespace: str | None = None):
    """Store clean and quarantined rows; return the quarantined rows as stored."""
    namespace = namespace or new_run_namespace(spark)
    clean, held = Q.split_quarantine(timeline_events(spark, folder))
    materialize_table(clean, f"{namespace}.inputevents_clean")
    return materialize_table(held, f"{namespace}.inputevents_quarantine")


# --- stored tables -----------------------------------------------------------

def materialize_scan(spark, folder, name: str | None = None):
    """Store the scanned administrations as a new table and read them back."""
    name = name or f"{new_run_namespace(spark)}.inputevents_scan"
    return materialize_table(timeline_events(spark, folder), name)


def build_derived_tables(spark, folder, namespace: str | None = None, location: str | None = None):
    if namespace is None:
        namespace, location = run_namespace(spark)
    return D.build_derived_tables(spark, timeline_events(spark, folder), namespace, location)


def resume_derived_build(spark, folder, namespace: str | None = None, location: str | None = None):
    if namespace is None:
        namespace, location = run_namespace(spark)
    return D.resume_derived_build(spark, timeline_events(spark, folder), namespace, location)


def refresh_derived_tables(spark, folder, namespace: str | None = None, location: str | None = None):
    if namespace is None:
        namespace, location = run_namespace(spark)
    return D.refresh_derived_tables(spark, timeline_events(spark, folder), namespace, location)


def _built_namespace(spark, folder) -> str:
    namespace, location = run_namespace(spark)
    D.build_derived_tables(spark, timeline_events(spark, folder), namespace, location)
    return namespace


def preview_derived_table(spark, folder, n: int = 1000, table: str = D.AMOUNTS_TABLE):
    """Build the derived tables for this run and show up to ``n`` stored rows."""
    return preview_table(spark, f"{_built_namespace(spark, folder)}.{table}", n)


def amounts_from_rates_table(spark, folder):
    """Store the rates table for this run, then derive amounts from the stored rows."""
    name = f"{new_run_namespace(spark)}.{D.RATES_TABLE}"
    materialize_table(R.fluid_rates(timeline_events(spark, folder)), name)
    return D.amounts_from_rates_table(spark, name)


def compare_rate_tables(spark, folder):
    """Store the rate timeline as charted and with converted units, then report where the stored tables disagree."""
    namespace, events = new_run_namespace(spark), timeline_events(spark, folder)
    charted = materialize_table(R.fluid_rates(events), f"{namespace}.rates_as_charted")
    converted = materialize_table(R.fluid_rates_unit_normalized(events), f"{namespace}.rates_unit_normalized")
    return V.disagreements(materialize_table(V.rate_differences(charted, converted), f"{namespace}.rate_differences"))


def balance_known_at_day_end(spark, folder):
    return H.balance_known_at_day_end(all_events(spark, folder), outputs(spark, folder))


def fluid_overload(spark, folder):
    rates = R.fluid_rates(timeline_events(spark, folder))
    return O.fluid_overload(rates, outputs(spark, folder), stays(spark, folder), all_events(spark, folder))


def cohort_balance_by_icu_day(spark, folder):
    return O.cohort_balance_by_icu_day(R.fluid_rates(timeline_events(spark, folder)), outputs(spark, folder), stays(spark, folder))


def balance_turning_points(spark, folder):
    return TP.balance_turning_points(R.fluid_rates(timeline_events(spark, folder)), outputs(spark, folder), stays(spark, folder))


def concurrent_item_pairs(spark, folder):
    return T.concurrent_item_pairs(all_events(spark, folder))


def charted_volume_reconciliation(spark, folder):
    return REC.charted_volume_reconciliation(timeline_events(spark, folder))
