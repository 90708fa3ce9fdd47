"""Generic step-function timelines over overlapping intervals.

An interval ``[start, end)`` carrying a rate is turned into two signed change
points; change points are netted per series, instant, category and unit; a
running sum turns the changes back into the rate active in every segment
between consecutive instants. Series keys, time columns, measure and category
vocabulary are parameters, so the same steps serve any keyed interval data.

The fused pipeline (:func:`step_function`) needs two shuffles of event data,
both balanced whatever the key skew: one on the full grouping key of the
netting (which includes the instant, and combines map-side), and one on
``(series, chunk)`` for the running sums (see :mod:`stepflow.operators.prefix`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepflow.functions import CATEGORIES, left_fold_sum, minutes_between
from stepflow.operators.prefix import (
    CHUNK,
    DEFAULT_CHUNK_MINUTES,
    SERIES,
    running_aggregate,
    series_struct,
    time_chunk,
)

SERIES_KEYS: tuple[str, ...] = ("subject_id", "hadm_id", "stay_id")


def intervals_to_deltas(
    intervals: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    start: str = "starttime",
    end: str = "endtime",
    measure: str = "rate",
    carry: Sequence[str] = ("rateuom", "itemid", "ordercategoryname"),
    time_col: str = "charttime",
) -> DataFrame:
    """Two rows per interval: ``+measure`` at its start, ``-measure`` at its end.

    Generated with ``inline`` from one scan of the input (a self-union would
    read it twice). NULL times stay NULL; nothing is validated.
    """
    def point(ts: str, value: Column) -> Column:
        return F.struct(F.col(ts).alias(time_col), value.alias(measure))

    exploded = intervals.select(
        *[F.col(k) for k in keys],
        *[F.col(c) for c in carry],
        F.inline(F.array(point(start, F.col(measure)), point(end, -F.col(measure)))),
    )
    return exploded.select(*keys, time_col, measure, *carry)


def net_deltas(
    deltas: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    time_col: str = "charttime",
    category: str = "category",
    unit: str = "rateuom",
    measure: str = "rate",
) -> DataFrame:
    """Net change per series, instant, category and unit; zero nets are kept."""
    return deltas.groupBy(*keys, time_col, category, unit).agg(F.sum(measure).alias(measure))


def _pivot_sums(category: str, measure: str, categories: Sequence[str]) -> list[Column]:
    return [F.sum(F.when(F.col(category) == F.lit(c), F.col(measure))).alias(c) for c in categories]


def pivot_categories(
    deltas: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    time_col: str = "charttime",
    category: str = "category",
    unit: str = "rateuom",
    measure: str = "rate",
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """One row per series, instant and unit with one net-change column per category.

    A category with no change in the group is NULL; one whose changes cancel is
    0. The category list is fixed, so no extra job discovers pivot values, and
    netting plus pivoting is a single conditional aggregate.
    """
    return deltas.groupBy(*keys, time_col, unit).agg(*_pivot_sums(category, measure, categories))


def change_points(
    intervals: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    start: str = "starttime",
    end: str = "endtime",
    measure: str = "rate",
    category: str = "category",
    unit: str = "rateuom",
    categories: Sequence[str] = CATEGORIES,
    chunk_minutes: int = DEFAULT_CHUNK_MINUTES,
) -> DataFrame:
    """Netted, pivoted change points: one row per (series, instant, unit).

    Columns: ``_series``, ``_chunk``, the instant ``_t``, ``unit`` and one
    net-change column per category (NULL where the category has no change).
    """
    points = intervals.select(
        series_struct(keys).alias(SERIES),
        F.col(category),
        F.col(unit),
        F.inline(
            F.array(
                F.struct(F.col(start).alias("_t"), F.col(measure).alias("_v")),
                F.struct(F.col(end).alias("_t"), (-F.col(measure)).alias("_v")),
            )
        ),
    ).withColumn(CHUNK, time_chunk(F.col("_t"), chunk_minutes))
    return points.groupBy(SERIES, CHUNK, "_t", unit).agg(*_pivot_sums(category, "_v", categories))


def step_function(
    intervals: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    start: str = "starttime",
    end: str = "endtime",
    measure: str = "rate",
    category: str = "category",
    unit: str = "rateuom",
    categories: Sequence[str] = CATEGORIES,
    chunk_minutes: int = DEFAULT_CHUNK_MINUTES,
) -> DataFrame:
    """Segments with each category's running rate, NULL until it first appears.

    One row per distinct (series, instant, unit): ``starttime`` is the
    instant, ``endtime`` the next larger instant of the series (tied rows of
    other units end where they start; the last row ends at NULL), and each
    category column is the sum of its changes at instants up to ``starttime``.
    """
    wide = change_points(intervals, keys, start, end, measure, category, unit, categories, chunk_minutes)
    levels = running_aggregate(
        wide,
        order="_t",
        measures={c: (c, "sum") for c in categories},
        next_order="_next",
    )
    return levels.select(
        *[F.col(f"{SERIES}.{k}").alias(k) for k in keys],
        F.col("_t").alias("starttime"),
        F.col("_next").alias("endtime"),
        *[F.col(c) for c in sorted(categories)],
    )


def zero_fill(segments: DataFrame, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Replace each NULL category rate (not yet started) with 0."""
    return segments.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in categories})


def with_total(
    segments: DataFrame, categories: Sequence[str] = CATEGORIES, name: str = "total_rate"
) -> DataFrame:
    """Add the left-to-right sum of the category columns."""
    return segments.withColumn(name, left_fold_sum([F.col(c) for c in categories]))


def integrate(
    segments: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    start: str = "starttime",
    end: str = "endtime",
    total: str = "total_amount",
) -> DataFrame:
    """Volume per segment: each rate times (minutes / 60), then their sum.

    Minutes count the minute boundaries crossed; a NULL bound makes every
    volume NULL. The rate columns are replaced by volumes in place.
    """
    hours = minutes_between(F.col(start), F.col(end)) / F.lit(60)
    amounts = segments.withColumns({c: F.col(c) * hours for c in categories})
    return amounts.withColumn(total, left_fold_sum([F.col(c) for c in categories]))
