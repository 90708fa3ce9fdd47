"""Reports over the rate and amount timelines.

Everything here starts from the timelines (or the contributing intervals)
and uses map-side-combined aggregates, narrow projections, the skew-safe
prefix scan, or equi-joins whose keys include time, so no single series,
however long, is processed by one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepflow.functions import (
    CATEGORIES,
    from_minute_index,
    left_fold_sum,
    minute_index,
    ntz_literal,
)
from stepflow.operators.intake import contributing_intervals, map_categories
from stepflow.operators.prefix import CHUNK, DEFAULT_CHUNK_MINUTES, SERIES, running_aggregate, series_struct, time_chunk
from stepflow.operators.timeline import SERIES_KEYS, change_points
from stepflow.plans.rates import CONTRIBUTING_INTERVALS_SQL as _C
from stepflow.plans.rates import FLUID_AMOUNTS_SQL as _A
from stepflow.plans.rates import FLUID_RATES_SQL as _R
from stepflow.plans.rates import RATE_COLUMNS

EPS = 1e-9

# Far-future instant that sorts after every real time.
END_OF_TIME = dt.datetime(9999, 12, 31, 0, 0)

# Default period of the clipped timeline report.
DEFAULT_PERIOD = (dt.datetime(2150, 1, 1), dt.datetime(2151, 1, 1))


def _keys() -> list[Column]:
    return [F.col(k) for k in SERIES_KEYS]


def _unpack_series() -> list[Column]:
    return [F.col(f"{SERIES}.{k}").alias(k) for k in SERIES_KEYS]


def _positive_length(df: DataFrame) -> DataFrame:
    return df.filter(F.col("starttime").isNotNull() & (F.col("endtime") > F.col("starttime")))


def _stack(df: DataFrame, names, keep, name_col: str = "category", value_col: str = "value") -> DataFrame:
    """Wide-to-long: one row per input row and column in ``names``."""
    pairs = F.array(*[F.struct(F.lit(n).alias(name_col), F.col(n).alias(value_col)) for n in names])
    return df.select(*keep, F.inline(pairs))


# --- per-series totals -------------------------------------------------------

def series_intake(amounts: DataFrame) -> DataFrame:
    """Per series: total volume given (sum of ``total_amount``, NULLs skipped)."""
    return amounts.groupBy(*SERIES_KEYS).agg(F.sum("total_amount").alias("intake_volume"))


def top_stays_by_volume(amounts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` stays with the largest total intake, ranked 1..n."""
    totals = (
        amounts.filter(F.col("stay_id").isNotNull())
        .groupBy(*SERIES_KEYS)
        .agg(F.sum("total_amount").alias("total_volume"))
    )
    top = totals.orderBy(F.col("total_volume").desc_nulls_last(), *[F.col(k).asc() for k in SERIES_KEYS]).limit(n)
    # ``top`` has at most n rows, so ranking it in one partition is bounded.
    w = Window.orderBy(F.col("total_volume").desc_nulls_last(), *[F.col(k).asc() for k in SERIES_KEYS])
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def stay_category_volumes(amounts: DataFrame) -> DataFrame:
    """Nine rows per series: each category's total volume (0.0 when all NULL)."""
    sums = amounts.groupBy(*SERIES_KEYS).agg(*[F.sum(c).alias(c) for c in CATEGORIES])
    long = _stack(sums, CATEGORIES, _keys(), value_col="volume")
    return long.withColumn("volume", F.coalesce(F.col("volume"), F.lit(0.0)))


def careunit_category_volumes(amounts: DataFrame, stays: DataFrame) -> DataFrame:
    """Volume per first care unit and category, over all stays matched by stay_id."""
    sums = (
        amounts.filter(F.col("stay_id").isNotNull())
        .groupBy(*SERIES_KEYS)
        .agg(*[F.sum(c).alias(c) for c in CATEGORIES])
    )
    per_stay = sums.groupBy("stay_id").agg(*[F.sum(F.coalesce(F.col(c), F.lit(0.0))).alias(c) for c in CATEGORIES])
    matched = per_stay.join(stays.select("stay_id", "first_careunit"), "stay_id", "inner")
    per_unit = matched.groupBy("first_careunit").agg(
        *[F.sum(c).alias(c) for c in CATEGORIES], F.count(F.lit(1)).alias("n_stays")
    )
    units = stays.select("first_careunit").distinct()
    grid = units.select("first_careunit", F.explode(F.array(*[F.lit(c) for c in CATEGORIES])).alias("category"))
    long = _stack(per_unit, CATEGORIES, [F.col("first_careunit"), F.col("n_stays")], value_col="volume")
    out = grid.join(long, ["first_careunit", "category"], "left")
    return out.select(
        "first_careunit",
        "category",
        F.coalesce(F.col("volume"), F.lit(0.0)).alias("volume"),
        F.coalesce(F.col("n_stays"), F.lit(0)).cast("long").alias("n_stays"),
    )


def intake_per_kg(amounts: DataFrame, events: DataFrame) -> DataFrame:
    """Total intake per series divided by the earliest charted positive weight."""
    intake = series_intake(amounts).withColumn(SERIES, series_struct(SERIES_KEYS))
    weights = (
        events.filter((F.col("patientweight") > 0) & F.col("starttime").isNotNull())
        .groupBy(series_struct(SERIES_KEYS).alias(SERIES))
        .agg(F.min_by("patientweight", F.struct("starttime", "patientweight")).alias("weight_kg"))
    )
    joined = intake.join(weights, SERIES, "left")
    return joined.select(
        *SERIES_KEYS,
        "weight_kg",
        "intake_volume",
        (F.col("intake_volume") / F.col("weight_kg")).alias("ml_per_kg"),
    )


def peak_total_rate(rates: DataFrame) -> DataFrame:
    """Highest total rate per series and the earliest start where it is reached.

    Segments meet their series' peak per (series, day chunk), and only in chunks that reach it, so
    that a long series is spread over many tasks.
    """
    segs = _positive_length(rates).select(series_struct(SERIES_KEYS).alias(SERIES), "starttime", "total_rate")
    segs = segs.withColumn(CHUNK, time_chunk(F.col("starttime")))
    highest = segs.groupBy(SERIES, CHUNK).agg(F.max("total_rate").alias("_highest"))
    peaks = highest.groupBy(SERIES).agg(F.max("_highest").alias("_peak"))
    reached = highest.join(peaks, SERIES, "inner").filter(F.col("_highest") >= F.col("_peak") - F.lit(EPS))
    near = segs.join(reached, [SERIES, CHUNK], "inner").filter(F.col("total_rate") >= F.col("_peak") - F.lit(EPS))
    first = near.groupBy(SERIES).agg(F.max("_peak").alias("peak_total_rate"), F.min("starttime").alias("peak_start"))
    return first.select(*_unpack_series(), "peak_total_rate", "peak_start")


def negative_rate_segments(rates: DataFrame) -> DataFrame:
    """Segments where some category's rate is below zero, with those categories."""
    names = F.array_compact(
        F.array(*[F.when(F.col(c) < F.lit(-EPS), F.lit(c)) for c in CATEGORIES])
    )
    return (
        rates.select(*SERIES_KEYS, "starttime", "endtime", "total_rate", names.alias("negative_categories"))
        .filter(F.size("negative_categories") > 0)
    )


def long_rate_segments(rates: DataFrame) -> DataFrame:
    """One row per segment and category whose rate is not within 1e-9 of zero."""
    long = _stack(rates, CATEGORIES, [*_keys(), F.col("starttime"), F.col("endtime")], value_col="rate")
    return long.filter(F.abs(F.col("rate")) > F.lit(EPS))


def rates_in_period(rates: DataFrame, period_start, period_end) -> DataFrame:
    """Rate timeline clipped to ``[period_start, period_end)``."""
    p1, p2 = ntz_literal(period_start), ntz_literal(period_end)
    start, end = F.col("starttime"), F.col("endtime")
    overlaps = start.isNotNull() & (start < p2) & (end.isNull() | (end > p1))
    zero_inside = start.isNotNull() & (end == start) & (start >= p1) & (start < p2)
    kept = rates.filter(overlaps | zero_inside)
    clipped = kept.withColumns(
        {
            "starttime": F.greatest(start, p1),
            "endtime": F.when(end.isNull(), p2).otherwise(F.least(end, p2)),
        }
    )
    return clipped.select(*RATE_COLUMNS)


def sampled_series(events: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Events of a seeded pseudo-random sample of series, each series kept whole.

    A series is chosen when a hash of its keys and the seed falls below
    ``fraction``, independently of every other series, so sampling happens
    before the timeline is built and whole series are kept.
    """
    h = F.xxhash64(F.lit(seed), series_struct(SERIES_KEYS))
    u = (F.pmod(h, F.lit(1 << 52)).cast("double")) / F.lit(float(1 << 52))
    return events.filter(u < F.lit(fraction))


# --- running totals and islands ----------------------------------------------

def cumulative_intake(amounts: DataFrame) -> DataFrame:
    """Running total volume per series up to each segment's end."""
    order = F.coalesce(F.col("endtime"), ntz_literal(END_OF_TIME))
    rows = amounts.select(
        series_struct(SERIES_KEYS).alias(SERIES), "starttime", "endtime", "total_amount", order.alias("_o")
    ).withColumn(CHUNK, time_chunk(F.col("_o")))
    scanned = running_aggregate(rows, order="_o", measures={"cumulative_amount": ("total_amount", "sum")})
    return scanned.select(*_unpack_series(), "starttime", "endtime", "total_amount", "cumulative_amount")


def _runs(rows: DataFrame, continues: Column) -> DataFrame:
    """Label maximal runs of abutting segments.

    ``rows`` has ``_series``, ``starttime``, ``endtime`` and ``p_*`` payload
    columns; within a series its segments must not overlap. ``continues`` is
    evaluated with the previous segment's payload available as ``prev_*``
    (the segment of the same series ending where this one starts, found with
    an equi-join on (series, time)). Adds ``_run``: the start of each row's run.
    """
    prev = rows.select(
        F.col(SERIES).alias("_prev_series"),
        F.col("endtime").alias("_join_t"),
        *[F.col(c).alias("prev_" + c[2:]) for c in rows.columns if c.startswith("p_")],
        F.lit(True).alias("_has_prev"),
    )
    linked = rows.join(
        prev, (F.col(SERIES) == F.col("_prev_series")) & (F.col("starttime") == F.col("_join_t")), "left"
    ).drop("_prev_series", "_join_t")
    starts = linked.withColumn(
        "_start_mark", F.when(F.col("_has_prev").isNull() | ~continues, F.col("starttime"))
    ).withColumn(CHUNK, time_chunk(F.col("starttime")))
    scanned = running_aggregate(starts, order="starttime", measures={"_run": ("_start_mark", "max")})
    return scanned


def merged_rate_segments(rates: DataFrame) -> DataFrame:
    """Adjacent positive-length segments with equal category rates merged into one."""
    rows = _positive_length(rates).select(
        series_struct(SERIES_KEYS).alias(SERIES),
        "starttime",
        "endtime",
        *[F.col(c).alias("p_" + c) for c in CATEGORIES],
        F.col("total_rate").alias("p_total_rate"),
    )
    same = None
    for c in CATEGORIES:
        cond = F.abs(F.col("p_" + c) - F.col("prev_" + c)) <= F.lit(EPS)
        same = cond if same is None else same & cond
    runs = _runs(rows, same)
    first = F.struct(*[F.col("p_" + c).alias(c) for c in CATEGORIES], F.col("p_total_rate").alias("total_rate"))
    merged = runs.groupBy(SERIES, "_run").agg(
        F.min("starttime").alias("starttime"),
        F.max("endtime").alias("endtime"),
        F.min_by(first, F.col("starttime")).alias("_first"),
    )
    return merged.select(
        *_unpack_series(),
        "starttime",
        "endtime",
        *[F.col(f"_first.{c}").alias(c) for c in CATEGORIES],
        F.col("_first.total_rate").alias("total_rate"),
    )


def infusion_episodes(rates: DataFrame) -> DataFrame:
    """Periods of uninterrupted positive intake per series, with their volume."""
    segs = _positive_length(_with_amount(rates)).filter(F.col("total_rate") > F.lit(EPS))
    rows = segs.select(
        series_struct(SERIES_KEYS).alias(SERIES),
        "starttime",
        "endtime",
        F.col("total_amount").alias("p_amount"),
    )
    runs = _runs(rows, F.lit(True))
    episodes = runs.groupBy(SERIES, "_run").agg(
        F.min("starttime").alias("episode_start"),
        F.max("endtime").alias("episode_end"),
        F.sum("p_amount").alias("episode_volume"),
    )
    return episodes.select(*_unpack_series(), "episode_start", "episode_end", "episode_volume")


def _with_amount(rates: DataFrame) -> DataFrame:
    """Rate rows with the segment's total volume added (same row, no join)."""
    hours = (minute_index(F.col("endtime")) - minute_index(F.col("starttime"))) / F.lit(60)
    return rates.withColumn("total_amount", left_fold_sum([F.col(c) * hours for c in CATEGORIES]))


def max_concurrent_infusions(events: DataFrame) -> DataFrame:
    """Most contributing intervals running at one instant per series, and when first."""
    intervals = contributing_intervals(events).filter(
        F.col("starttime").isNotNull() & (F.col("starttime") < F.col("endtime"))
    )
    points = intervals.select(
        series_struct(SERIES_KEYS).alias(SERIES),
        F.inline(
            F.array(
                F.struct(F.col("starttime").alias("_t"), F.lit(1).alias("_d")),
                F.struct(F.col("endtime").alias("_t"), F.lit(-1).alias("_d")),
            )
        ),
    )
    net = points.groupBy(SERIES, "_t").agg(F.sum("_d").cast("long").alias("_d")).withColumn(
        CHUNK, time_chunk(F.col("_t"))
    )
    active = running_aggregate(net, order="_t", measures={"_active": ("_d", "sum")})
    best = active.groupBy(SERIES).agg(
        F.max("_active").alias("max_active"),
        F.min_by(F.col("_t"), F.struct(-F.col("_active"), F.col("_t"))).alias("first_time"),
    )
    return best.select(*_unpack_series(), F.col("max_active").cast("long"), "first_time")


# --- calendar splits ---------------------------------------------------------

def _minute_slices(rates: DataFrame, slice_minutes: int) -> DataFrame:
    """Split each bounded segment at multiples of ``slice_minutes``.

    One row per segment and slice it has at least one minute in, with
    ``_slice`` (slice start as a minute index) and ``_m`` (minutes inside).
    A segment spanning k slices gives k rows; segments of a series never
    overlap, so the total is bounded by segments plus slices the series spans.
    """
    bounded = rates.filter(F.col("starttime").isNotNull() & F.col("endtime").isNotNull())
    lo = minute_index(F.col("starttime"))
    hi = minute_index(F.col("endtime"))
    with_idx = bounded.withColumns({"_lo": lo, "_hi": hi}).filter(F.col("_hi") > F.col("_lo"))
    first = F.floor(F.col("_lo") / slice_minutes)
    last = F.floor((F.col("_hi") - 1) / slice_minutes)
    sliced = with_idx.withColumn("_k", F.explode(F.sequence(first, last)))
    s0 = F.col("_k") * slice_minutes
    inside = F.least(F.col("_hi"), s0 + slice_minutes) - F.greatest(F.col("_lo"), s0)
    return sliced.withColumns({"_slice": s0, "_m": inside})


def hourly_intake(rates: DataFrame) -> DataFrame:
    """Volume per series and clock hour, splitting segments at hour boundaries."""
    sliced = _minute_slices(rates, 60)
    part = F.col("total_rate") * F.col("_m") / F.lit(60)
    hourly = sliced.groupBy(*SERIES_KEYS, "_slice").agg(F.sum(part).alias("total_amount"))
    return hourly.select(*SERIES_KEYS, from_minute_index(F.col("_slice")).alias("hour_start"), "total_amount")


def daily_intake(rates: DataFrame) -> DataFrame:
    """Volume per series, calendar day and category, splitting segments at midnight."""
    sliced = _minute_slices(rates, 1440)
    daily = sliced.groupBy(*SERIES_KEYS, "_slice").agg(
        *[F.sum(F.col(c) * F.col("_m") / F.lit(60)).alias(c) for c in CATEGORIES]
    )
    return daily.select(
        *SERIES_KEYS,
        F.to_date(from_minute_index(F.col("_slice"))).alias("day"),
        *CATEGORIES,
        left_fold_sum([F.col(c) for c in CATEGORIES]).alias("total_amount"),
    )


# --- stays -------------------------------------------------------------------

def first_day_intake(rates: DataFrame, stays: DataFrame, hours: int = 24) -> DataFrame:
    """Volume given in the first ``hours`` hours of each stay (by stay_id)."""
    window_start = minute_index(F.col("intime"))
    segs = rates.filter(
        F.col("stay_id").isNotNull() & F.col("starttime").isNotNull() & F.col("endtime").isNotNull()
    ).select("stay_id", "starttime", "endtime", "total_rate")
    bounds = stays.select("stay_id", window_start.alias("_w0"))
    joined = segs.join(bounds, "stay_id", "inner")
    lo = F.greatest(minute_index(F.col("starttime")), F.col("_w0"))
    hi = F.least(minute_index(F.col("endtime")), F.col("_w0") + F.lit(hours * 60))
    part = F.when(hi > lo, F.col("total_rate") * (hi - lo) / F.lit(60))
    per_stay = joined.groupBy("stay_id").agg(F.sum(part).alias("_v"))
    out = stays.select("stay_id", "subject_id", "hadm_id", "intime").join(per_stay, "stay_id", "left")
    return out.select(
        "stay_id", "subject_id", "hadm_id", "intime", F.coalesce(F.col("_v"), F.lit(0.0)).alias("first_day_volume")
    )


def stays_without_intake(events: DataFrame, stays: DataFrame) -> DataFrame:
    """Stays that appear in no rate timeline row, which are those without a contributing interval."""
    with_rows = contributing_intervals(events).filter(F.col("stay_id").isNotNull()).select("stay_id").distinct()
    return stays.join(with_rows, "stay_id", "left_anti").select(
        "stay_id", "subject_id", "hadm_id", "first_careunit", "intime"
    )


def _rates_at(changes: DataFrame, probes: DataFrame, chunk_minutes: int) -> DataFrame:
    """Total intake rate running at each probe, read from the timeline's own prefix scan.

    ``changes`` are the netted change points of :func:`change_points`;
    ``probes`` has ``_series``, a non-NULL instant ``_t`` and a struct
    ``_probe``. The rate running at ``t`` is the running sum of the changes at
    instants up to ``t``, which is what the prefix scan computes for the
    change points, so the probes join them as rows without changes and one
    scan serves both. A probe before the first timed change point of its
    series reads 0: changes at unknown instants count only from then on, as
    in the timeline. Returns ``_probe`` and ``total_rate``.
    """
    probe_rows = probes.select(
        SERIES,
        time_chunk(F.col("_t"), chunk_minutes).alias(CHUNK),
        "_t",
        F.lit(None).cast("string").alias("rateuom"),
        *[F.lit(None).cast("double").alias(c) for c in CATEGORIES],
        F.lit(None).cast("timestamp_ntz").alias("_timed"),
        "_probe",
    )
    stream = changes.select(
        "*", F.col("_t").alias("_timed"), F.lit(None).cast(probes.schema["_probe"].dataType).alias("_probe")
    ).unionByName(probe_rows)
    measures = {c: (c, "sum") for c in CATEGORIES}
    measures["_timed"] = ("_timed", "max")
    levels = running_aggregate(stream, order="_t", measures=measures).filter(F.col("_probe").isNotNull())
    total = left_fold_sum([F.coalesce(F.col(c), F.lit(0.0)) for c in CATEGORIES])
    return levels.select("_probe", F.when(F.col("_timed").isNotNull(), total).otherwise(F.lit(0.0)).alias("total_rate"))


def _change_points_of(events: DataFrame, chunk_minutes: int) -> DataFrame:
    return change_points(map_categories(contributing_intervals(events)), chunk_minutes=chunk_minutes)


def hourly_rate_grid(events: DataFrame, stays: DataFrame, chunk_minutes: int = DEFAULT_CHUNK_MINUTES) -> DataFrame:
    """Total rate on every hour of each closed stay, summed over its series.

    The grid instants of a stay are sent to every series with that stay id and
    read from the timeline's own prefix scan (see :func:`_rates_at`).
    """
    start_hour = F.floor(minute_index(F.col("intime")) / 60) * 60
    end_hour = F.floor(minute_index(F.col("outtime")) / 60) * 60
    grid = stays.filter(F.col("outtime").isNotNull() & (end_hour >= start_hour)).select(
        "stay_id",
        F.explode(
            F.sequence(start_hour, end_hour, F.lit(60).cast("long"))
        ).alias("_mi"),
        F.col("outtime"),
    )
    grid = grid.select("stay_id", from_minute_index(F.col("_mi")).alias("grid_time"), "outtime").filter(
        F.col("grid_time") <= F.col("outtime")
    ).drop("outtime")

    changes = _change_points_of(events, chunk_minutes)
    series_of_stay = (
        changes.select(SERIES, F.col(f"{SERIES}.stay_id").alias("stay_id"))
        .filter(F.col("stay_id").isNotNull())
        .distinct()
    )
    probes = grid.join(series_of_stay, "stay_id", "inner").select(
        SERIES, F.col("grid_time").alias("_t"), F.struct("stay_id", "grid_time").alias("_probe")
    )
    looked = _rates_at(changes, probes, chunk_minutes)
    summed = looked.groupBy(F.col("_probe.stay_id").alias("stay_id"), F.col("_probe.grid_time").alias("grid_time")).agg(
        F.sum("total_rate").alias("_r")
    )
    out = grid.join(summed, ["stay_id", "grid_time"], "left")
    return out.select("stay_id", "grid_time", F.coalesce(F.col("_r"), F.lit(0.0)).alias("total_rate"))


def rate_at_output_charts(
    events: DataFrame, outputs: DataFrame, chunk_minutes: int = DEFAULT_CHUNK_MINUTES
) -> DataFrame:
    """Each charted output with the total intake rate running at that moment.

    The chart instants are read from the timeline's own prefix scan (see
    :func:`_rates_at`), so no second pass over the finished timeline is
    needed. A chart without a full stay key or time reads 0.
    """
    cols = [*SERIES_KEYS, "charttime", "itemid", "value"]
    probe_ok = F.col("subject_id").isNotNull() & F.col("hadm_id").isNotNull() & F.col("stay_id").isNotNull() & F.col(
        "charttime"
    ).isNotNull()
    probes = outputs.filter(probe_ok).select(
        series_struct(SERIES_KEYS).alias(SERIES), F.col("charttime").alias("_t"), F.struct(*cols).alias("_probe")
    )
    looked = _rates_at(_change_points_of(events, chunk_minutes), probes, chunk_minutes).select(
        *[F.col(f"_probe.{c}").alias(c) for c in cols], "total_rate"
    )
    rest = outputs.filter(~probe_ok).select(*cols, F.lit(0.0).alias("total_rate"))
    return looked.unionByName(rest)


def weight_based_rates(rates: DataFrame, events: DataFrame) -> DataFrame:
    """Rate timeline in mL/kg/hour, using the weight in force at each segment's start.

    The weight in force at ``t`` is the positive ``patientweight`` of the
    series' latest row starting at or before ``t`` (the smallest weight when
    several rows start then); NULL before the first charted weight. Weights
    and segments are merged into one stream and the latest weight is carried
    forward with the skew-safe prefix scan: no join on the series key alone.
    """
    weights = events.filter((F.col("patientweight") > 0) & F.col("starttime").isNotNull()).select(
        series_struct(SERIES_KEYS).alias(SERIES),
        F.col("starttime").alias("_t"),
        F.struct(F.col("starttime").alias("t"), (-F.col("patientweight")).alias("neg"), F.col("patientweight").alias("w")).alias("_w"),
    )
    rate_cols = [c for c in RATE_COLUMNS if c not in SERIES_KEYS]
    segs = rates.filter(F.col("starttime").isNotNull()).select(
        series_struct(SERIES_KEYS).alias(SERIES), F.col("starttime").alias("_t"), F.struct(*rate_cols).alias("_seg")
    )
    union = weights.withColumn("_seg", F.lit(None).cast(segs.schema["_seg"].dataType)).unionByName(
        segs.withColumn("_w", F.lit(None).cast(weights.schema["_w"].dataType))
    ).withColumn(CHUNK, time_chunk(F.col("_t")))
    scanned = running_aggregate(union, order="_t", measures={"_cur": ("_w", "max")}).filter(F.col("_seg").isNotNull())
    weight = F.col("_cur.w")
    timed = scanned.select(*_unpack_series(), *[F.col(f"_seg.{c}").alias(c) for c in rate_cols], weight.alias("weight_kg"))
    unweighed = rates.filter(F.col("starttime").isNull()).withColumn("weight_kg", F.lit(None).cast("double"))
    both = timed.unionByName(unweighed.select(*timed.columns))
    per_kg = [(F.col(c) / F.col("weight_kg")).alias(c) for c in [*CATEGORIES, "total_rate"]]
    return both.select(*SERIES_KEYS, "starttime", "endtime", "weight_kg", *per_kg)


# --- approximate summaries ---------------------------------------------------

def approx_rate_quantiles(rates: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of each category's positive segment rates."""
    long = _stack(_positive_length(rates), CATEGORIES, [], value_col="rate").filter(F.col("rate") > F.lit(EPS))
    q = F.percentile_approx("rate", [0.5, 0.9, 0.99], accuracy)
    out = long.groupBy("category").agg(F.count(F.lit(1)).alias("n_segments"), q.alias("_q"))
    return out.select(
        "category",
        "n_segments",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_distinct_stays_per_item(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct stays per item."""
    return events.groupBy("itemid").agg(F.approx_count_distinct("stay_id", rsd).cast("long").alias("approx_stays"))


# --- items and orders ---------------------------------------------------------

def order_chains(events: DataFrame) -> DataFrame:
    """Per (first order, stay, item): rows, span and volume charted in ml."""
    ml = F.when(F.col("amountuom") == F.lit("ml"), F.col("amount"))
    return events.groupBy("linkorderid", "stay_id", "itemid").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("starttime").alias("first_start"),
        F.max("endtime").alias("last_end"),
        F.sum(ml).alias("ml_amount"),
    )


def item_usage(events: DataFrame, items: DataFrame) -> DataFrame:
    """Per input item: rows charted, distinct stays and volume charted in ml."""
    ml = F.when(F.col("amountuom") == F.lit("ml"), F.col("amount"))
    usage = events.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("stay_id").alias("n_stays"),
        F.sum(ml).alias("ml_amount"),
    )
    inputs = items.filter(F.col("linksto") == F.lit("inputevents")).select("itemid", "label")
    out = inputs.join(usage, "itemid", "left")
    return out.select(
        "itemid",
        "label",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.col("n_stays"), F.lit(0)).cast("long").alias("n_stays"),
        "ml_amount",
    )


# Reference SQL (DuckDB, over views named like the tables) for the reports.
_K = "subject_id, hadm_id, stay_id"
_SAME_SERIES = " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in SERIES_KEYS)
_CATS = ", ".join(CATEGORIES)


def _ts(value: dt.datetime) -> str:
    return f"TIMESTAMP '{value.isoformat(sep=' ')}'"


TOP_STAYS_BY_VOLUME_SQL = f"""
SELECT * FROM (
  SELECT {_K}, total_volume,
         CAST(row_number() OVER (ORDER BY total_volume DESC NULLS LAST, {_K}) AS INTEGER) AS rank
  FROM (SELECT {_K}, sum(total_amount) AS total_volume FROM ({_A}) a
        WHERE stay_id IS NOT NULL GROUP BY {_K}) t
) r WHERE rank <= 100
"""

_SERIES_SUMS = f"SELECT {_K}, {', '.join(f'sum({c}) AS {c}' for c in CATEGORIES)} FROM ({_A}) a GROUP BY {_K}"
STAY_CATEGORY_VOLUMES_SQL = "\nUNION ALL\n".join(
    f"SELECT {_K}, '{c}' AS category, coalesce({c}, 0) AS volume FROM ({_SERIES_SUMS}) s" for c in CATEGORIES
)

_PER_STAY = (
    f"SELECT stay_id, {', '.join(f'sum(coalesce({c}, 0)) AS {c}' for c in CATEGORIES)} "
    f"FROM ({_A}) a WHERE stay_id IS NOT NULL GROUP BY stay_id"
)
CAREUNIT_CATEGORY_VOLUMES_SQL = f"""
WITH matched AS (SELECT s.first_careunit, p.* FROM ({_PER_STAY}) p JOIN icustays s ON p.stay_id = s.stay_id),
long AS ({" UNION ALL ".join(f"SELECT first_careunit, '{c}' AS category, sum({c}) AS volume, count(*) AS n_stays FROM matched GROUP BY first_careunit" for c in CATEGORIES)}),
units AS (SELECT DISTINCT first_careunit FROM icustays),
cats AS (SELECT * FROM (VALUES {", ".join(f"('{c}')" for c in CATEGORIES)}) v(category))
SELECT u.first_careunit, c.category, coalesce(l.volume, 0) AS volume, CAST(coalesce(l.n_stays, 0) AS BIGINT) AS n_stays
FROM units u CROSS JOIN cats c
LEFT JOIN long l ON l.first_careunit = u.first_careunit AND l.category = c.category
"""

FIRST_DAY_INTAKE_SQL = f"""
SELECT s.stay_id, s.subject_id, s.hadm_id, s.intime, coalesce(v.vol, 0) AS first_day_volume
FROM icustays s LEFT JOIN (
  SELECT stay_id, sum(CASE WHEN hi > lo THEN total_rate * date_diff('minute', lo, hi) / 60 END) AS vol
  FROM (SELECT r.stay_id, r.total_rate,
               greatest(date_trunc('minute', r.starttime), date_trunc('minute', s.intime)) AS lo,
               least(date_trunc('minute', r.endtime), date_trunc('minute', s.intime) + INTERVAL 24 HOUR) AS hi
        FROM ({_R}) r JOIN icustays s ON r.stay_id = s.stay_id
        WHERE r.starttime IS NOT NULL AND r.endtime IS NOT NULL) o
  GROUP BY stay_id) v ON s.stay_id = v.stay_id
"""

STAYS_WITHOUT_INTAKE_SQL = f"""
SELECT stay_id, subject_id, hadm_id, first_careunit, intime FROM icustays
WHERE stay_id NOT IN (SELECT stay_id FROM ({_R}) r WHERE stay_id IS NOT NULL)
"""

INTAKE_PER_KG_SQL = f"""
WITH intake AS (SELECT {_K}, sum(total_amount) AS intake_volume FROM ({_A}) a GROUP BY {_K}),
firsts AS (SELECT {_K}, min(starttime) AS t0 FROM inputevents
           WHERE patientweight > 0 AND starttime IS NOT NULL GROUP BY {_K}),
w AS (SELECT a.subject_id, a.hadm_id, a.stay_id, min(a.patientweight) AS weight_kg
      FROM inputevents a JOIN firsts b ON {_SAME_SERIES} AND a.starttime = b.t0
      WHERE a.patientweight > 0 GROUP BY a.subject_id, a.hadm_id, a.stay_id)
SELECT a.subject_id, a.hadm_id, a.stay_id, b.weight_kg, a.intake_volume, a.intake_volume / b.weight_kg AS ml_per_kg
FROM intake a LEFT JOIN w b ON {_SAME_SERIES}
"""

PEAK_TOTAL_RATE_SQL = f"""
WITH s AS (SELECT {_K}, starttime, total_rate FROM ({_R}) r WHERE starttime IS NOT NULL AND endtime > starttime),
p AS (SELECT {_K}, max(total_rate) AS peak FROM s GROUP BY {_K})
SELECT a.subject_id, a.hadm_id, a.stay_id, a.peak AS peak_total_rate, min(b.starttime) AS peak_start
FROM p a JOIN s b ON {_SAME_SERIES} AND b.total_rate >= a.peak - 1e-9
GROUP BY a.subject_id, a.hadm_id, a.stay_id, a.peak
"""

NEGATIVE_RATE_SEGMENTS_SQL = f"""
SELECT * FROM (
  SELECT {_K}, starttime, endtime, total_rate,
         list_filter([{", ".join(f"CASE WHEN {c} < -1e-9 THEN '{c}' END" for c in CATEGORIES)}], lambda x: x IS NOT NULL)
           AS negative_categories
  FROM ({_R}) r
) n WHERE len(negative_categories) > 0
"""

LONG_RATE_SEGMENTS_SQL = "\nUNION ALL\n".join(
    f"SELECT {_K}, starttime, endtime, '{c}' AS category, {c} AS rate FROM ({_R}) r WHERE abs({c}) > 1e-9"
    for c in CATEGORIES
)

_P1, _P2 = _ts(DEFAULT_PERIOD[0]), _ts(DEFAULT_PERIOD[1])
RATES_IN_PERIOD_SQL = f"""
SELECT {_K}, greatest(starttime, {_P1}) AS starttime,
       CASE WHEN endtime IS NULL THEN {_P2} ELSE least(endtime, {_P2}) END AS endtime,
       {_CATS}, total_rate
FROM ({_R}) r
WHERE starttime IS NOT NULL
  AND ((starttime < {_P2} AND (endtime IS NULL OR endtime > {_P1}))
       OR (endtime = starttime AND starttime >= {_P1} AND starttime < {_P2}))
"""


def _sliced_sql(unit: str) -> str:
    step = "INTERVAL 1 HOUR" if unit == "hour" else "INTERVAL 1 DAY"
    return f"""
SELECT *, unnest(generate_series(date_trunc('{unit}', lo), date_trunc('{unit}', hi - INTERVAL 1 MINUTE), {step})) AS slice
FROM (SELECT *, date_trunc('minute', starttime) AS lo, date_trunc('minute', endtime) AS hi
      FROM ({_R}) r WHERE starttime IS NOT NULL AND endtime IS NOT NULL) b
WHERE hi > lo
"""


_M_HOUR = "date_diff('minute', greatest(lo, slice), least(hi, slice + INTERVAL 1 HOUR))"
_M_DAY = "date_diff('minute', greatest(lo, slice), least(hi, slice + INTERVAL 1 DAY))"
HOURLY_INTAKE_SQL = f"""
SELECT {_K}, slice AS hour_start, sum(total_rate * {_M_HOUR} / 60) AS total_amount
FROM ({_sliced_sql("hour")}) h GROUP BY {_K}, slice
"""
DAILY_INTAKE_SQL = f"""
SELECT {_K}, day, {_CATS}, {" + ".join(CATEGORIES)} AS total_amount FROM (
  SELECT {_K}, CAST(slice AS DATE) AS day, {", ".join(f"sum({c} * {_M_DAY} / 60) AS {c}" for c in CATEGORIES)}
  FROM ({_sliced_sql("day")}) d GROUP BY {_K}, slice
) t
"""

CUMULATIVE_INTAKE_SQL = f"""
SELECT {_K}, starttime, endtime, total_amount,
       sum(total_amount) OVER (PARTITION BY {_K} ORDER BY coalesce(endtime, {_ts(END_OF_TIME)})
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_amount
FROM ({_A}) a
"""

_SAME_AS_PREV = " AND ".join(f"abs({c} - lag({c}) OVER w) <= 1e-9" for c in CATEGORIES)
MERGED_RATE_SEGMENTS_SQL = f"""
WITH s AS (SELECT * FROM ({_R}) r WHERE starttime IS NOT NULL AND endtime > starttime),
f AS (SELECT *, CASE WHEN lag(endtime) OVER w = starttime AND {_SAME_AS_PREV} THEN 0 ELSE 1 END AS brk
      FROM s WINDOW w AS (PARTITION BY {_K} ORDER BY starttime)),
g AS (SELECT *, sum(brk) OVER (PARTITION BY {_K} ORDER BY starttime ROWS UNBOUNDED PRECEDING) AS grp FROM f)
SELECT {_K}, min(starttime) AS starttime, max(endtime) AS endtime,
       {", ".join(f"arg_min({c}, starttime) AS {c}" for c in CATEGORIES)}, arg_min(total_rate, starttime) AS total_rate
FROM g GROUP BY {_K}, grp
"""

_SEG_TOTAL = " + ".join(f"{c} * (date_diff('minute', starttime, endtime) / 60)" for c in CATEGORIES)
INFUSION_EPISODES_SQL = f"""
WITH s AS (SELECT {_K}, starttime, endtime, total_rate, {_SEG_TOTAL} AS total_amount
           FROM ({_R}) r WHERE starttime IS NOT NULL AND endtime > starttime AND total_rate > 1e-9),
l AS (SELECT *, lag(endtime) OVER (PARTITION BY {_K} ORDER BY starttime) AS pe FROM s),
g AS (SELECT *, sum(CASE WHEN pe = starttime THEN 0 ELSE 1 END)
                  OVER (PARTITION BY {_K} ORDER BY starttime ROWS UNBOUNDED PRECEDING) AS grp FROM l)
SELECT {_K}, min(starttime) AS episode_start, max(endtime) AS episode_end, sum(total_amount) AS episode_volume
FROM g GROUP BY {_K}, grp
"""

MAX_CONCURRENT_INFUSIONS_SQL = f"""
WITH iv AS (SELECT * FROM ({_C}) c WHERE starttime IS NOT NULL AND starttime < endtime),
pts AS (SELECT {_K}, starttime AS t, 1 AS d FROM iv UNION ALL SELECT {_K}, endtime AS t, -1 AS d FROM iv),
net AS (SELECT {_K}, t, sum(d) AS d FROM pts GROUP BY {_K}, t),
act AS (SELECT {_K}, t, sum(d) OVER (PARTITION BY {_K} ORDER BY t) AS a FROM net),
top AS (SELECT *, max(a) OVER (PARTITION BY {_K}) AS m FROM act)
SELECT {_K}, CAST(max(m) AS BIGINT) AS max_active, min(t) FILTER (WHERE a = m) AS first_time
FROM top GROUP BY {_K}
"""

HOURLY_RATE_GRID_SQL = f"""
WITH grid AS (SELECT stay_id, unnest(generate_series(date_trunc('hour', intime), outtime, INTERVAL 1 HOUR)) AS grid_time
              FROM icustays WHERE outtime IS NOT NULL)
SELECT g.stay_id, g.grid_time, coalesce(sum(r.total_rate), 0) AS total_rate
FROM grid g LEFT JOIN ({_R}) r
  ON r.stay_id = g.stay_id AND r.starttime <= g.grid_time AND (g.grid_time < r.endtime OR r.endtime IS NULL)
GROUP BY g.stay_id, g.grid_time
"""

RATE_AT_OUTPUT_CHARTS_SQL = f"""
SELECT o.subject_id, o.hadm_id, o.stay_id, o.charttime, o.itemid, o.value, coalesce(r.total_rate, 0) AS total_rate
FROM outputevents o LEFT JOIN ({_R}) r
  ON r.subject_id = o.subject_id AND r.hadm_id = o.hadm_id AND r.stay_id = o.stay_id
 AND r.starttime <= o.charttime AND (o.charttime < r.endtime OR r.endtime IS NULL)
"""

APPROX_DISTINCT_STAYS_PER_ITEM_SQL = "SELECT itemid, count(DISTINCT stay_id) AS approx_stays FROM inputevents GROUP BY itemid"

ORDER_CHAINS_SQL = """
SELECT linkorderid, stay_id, itemid, count(*) AS n_rows, min(starttime) AS first_start, max(endtime) AS last_end,
       sum(amount) FILTER (WHERE amountuom = 'ml') AS ml_amount
FROM inputevents GROUP BY linkorderid, stay_id, itemid
"""

ITEM_USAGE_SQL = """
SELECT d.itemid, d.label, count(e.itemid) AS n_rows, count(DISTINCT e.stay_id) AS n_stays,
       sum(e.amount) FILTER (WHERE e.amountuom = 'ml') AS ml_amount
FROM d_items d LEFT JOIN inputevents e ON e.itemid = d.itemid
WHERE d.linksto = 'inputevents'
GROUP BY d.itemid, d.label
"""

_PER_KG = ", ".join(f"{c} / weight_kg AS {c}" for c in [*CATEGORIES, "total_rate"])
WEIGHT_BASED_RATES_SQL = f"""
SELECT {_K}, starttime, endtime, weight_kg, {_PER_KG}
FROM (
  SELECT r.*, (SELECT w.patientweight FROM inputevents w
               WHERE w.subject_id IS NOT DISTINCT FROM r.subject_id AND w.hadm_id IS NOT DISTINCT FROM r.hadm_id
                 AND w.stay_id IS NOT DISTINCT FROM r.stay_id AND w.patientweight > 0
                 AND w.starttime IS NOT NULL AND w.starttime <= r.starttime
               ORDER BY w.starttime DESC, w.patientweight ASC LIMIT 1) AS weight_kg
  FROM ({_R}) r
) k
"""
