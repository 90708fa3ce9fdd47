"""What the charts already said when a day ended, beside what they say now.

Every row has two times: when it happened and when it was charted. Each day
has its own cutoff on the second, so one timeline can't serve all days, and one
timeline per day would repeat the work for every day of a stay. Volumes add up
over administrations, though: each one's share of a day counts if it was
charted before that day ended. Only administrations without one of their
bounds depend on others, as they run from the first instant known by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepflow.functions import minute_index
from stepflow.operators.intake import contributing_intervals
from stepflow.operators.prefix import SERIES, series_struct
from stepflow.operators.timeline import SERIES_KEYS
from stepflow.plans.balance import daily_net_balance, with_output_ml
from stepflow.plans.rates import rates_from_intervals

DAY = 1440


def _day(minute: Column) -> Column:
    return F.floor(minute / F.lit(DAY))


def _shares(spans: DataFrame) -> DataFrame:
    """Split spans (``_lo``, ``_hi``, ``_rate``) by day and keep the volumes charted before the day ended."""
    days = spans.filter("_hi > _lo").withColumn("_day", F.explode(F.sequence(F.greatest(_day(F.col("_lo")), F.col("_charted")), F.greatest(_day(F.col("_hi") - 1), F.col("_charted")))))
    minutes = F.least(F.col("_hi"), (F.col("_day") + 1) * DAY) - F.greatest(F.col("_lo"), F.col("_day") * DAY)
    return days.filter(minutes > 0).select(SERIES, "_day", (F.col("_rate") * minutes / F.lit(60)).alias("_volume"))


def _known_intake(intervals: DataFrame) -> DataFrame:
    """Volume per series and day from the intervals charted before that day ended."""
    timed = intervals.select(
        series_struct(SERIES_KEYS).alias(SERIES),
        F.col("rate").alias("_rate"),
        minute_index(F.col("starttime")).alias("_a"),
        minute_index(F.col("endtime")).alias("_b"),
        _day(minute_index(F.col("storetime"))).alias("_charted"),
    ).filter(F.col("_charted").isNotNull())
    sign = F.when(F.col("_b") < F.col("_a"), -F.col("_rate")).otherwise(F.col("_rate"))
    whole = timed.filter(F.col("_a").isNotNull() & F.col("_b").isNotNull())
    closed = _shares(whole.select(SERIES, "_charted", sign.alias("_rate"), F.least("_a", "_b").alias("_lo"), F.greatest("_a", "_b").alias("_hi")))

    # The first instant known at the end of each day, in stretches of days between which it doesn't change.
    by_day = timed.groupBy(SERIES, "_charted").agg(F.min(F.least("_a", "_b")).alias("_first"), F.max(F.greatest("_a", "_b")).alias("_last"))
    order = Window.partitionBy(SERIES).orderBy("_charted")
    known = by_day.select(
        SERIES,
        F.col("_charted").alias("_from"),
        (F.lead("_charted").over(order) - 1).alias("_to"),
        F.min("_first").over(order).alias("_first"),
        _day(F.max("_last").over(Window.partitionBy(SERIES))).alias("_end"),
    )
    start = F.greatest("_from", _day(F.col("_first")))
    stop = F.least(F.coalesce("_to", "_end"), F.col("_end"))
    firsts = known.filter(start <= stop).select(SERIES, F.explode(F.sequence(start, stop)).alias("_day"), "_first")

    # Without a start the rate runs from that instant to the end; without an end it is taken off until the start.
    half = timed.filter(F.col("_a").isNull() != F.col("_b").isNull()).select(
        SERIES, "_charted", F.coalesce("_a", "_b").alias("_until"), F.when(F.col("_a").isNull(), F.col("_rate")).otherwise(-F.col("_rate")).alias("_rate")
    )
    reach = known.groupBy(SERIES).agg(_day(F.min("_first")).alias("_begin"))
    first_day = F.greatest("_begin", "_charted")
    spread = half.join(reach, SERIES).filter(first_day <= _day(F.col("_until"))).withColumn("_day", F.explode(F.sequence(first_day, _day(F.col("_until")))))
    minutes = F.least(F.col("_until"), (F.col("_day") + 1) * DAY) - F.greatest(F.col("_first"), F.col("_day") * DAY)
    opened = spread.join(firsts, [SERIES, "_day"]).filter(minutes > 0).select(SERIES, "_day", (F.col("_rate") * minutes / F.lit(60)).alias("_volume"))
    return closed.union(opened)


def balance_known_at_day_end(events: DataFrame, outputs: DataFrame) -> DataFrame:
    """Per series and day: the balance as charted when the day ended, the final one, and the revision between them.

    ``events`` needs ``storetime`` besides the timeline columns. Final values
    are those of :func:`stepflow.plans.balance.daily_net_balance`; known values
    are what it would give from rows charted before the next day began, 0
    where there were none.
    """
    intervals = contributing_intervals(events)
    final = daily_net_balance(rates_from_intervals(intervals), outputs)
    final = final.withColumns({SERIES: series_struct(SERIES_KEYS), "_day": _day(minute_index(F.col("day").cast("timestamp_ntz")))})

    charted = with_output_ml(outputs).filter(F.col("_ml").isNotNull() & (F.to_date("storetime") <= F.to_date("charttime")))
    put_out = charted.select(series_struct(SERIES_KEYS).alias(SERIES), _day(minute_index(F.col("charttime"))).alias("_day"), F.lit(0.0).alias("_in"), F.col("_ml").alias("_out"))
    given = _known_intake(intervals).select(SERIES, "_day", F.col("_volume").alias("_in"), F.lit(0.0).alias("_out"))
    known = given.union(put_out).groupBy(SERIES, "_day").agg(F.sum("_in").alias("known_intake"), F.sum("_out").alias("known_output"))

    both = final.join(known, [SERIES, "_day"], "left").na.fill(0.0, ["known_intake", "known_output"])
    balance = F.col("known_intake") - F.col("known_output")
    return both.select(
        *SERIES_KEYS,
        "day",
        "known_intake",
        "known_output",
        balance.alias("known_balance"),
        F.col("intake_volume").alias("final_intake"),
        F.col("output_volume").alias("final_output"),
        F.col("net_balance").alias("final_balance"),
        (F.col("net_balance") - balance).alias("revision"),
    )
