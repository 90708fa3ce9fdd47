"""Which items ran at the same time in a stay, to check drugs and fluids for compatibility.

Each item's intervals are first merged into runs that neither overlap nor touch. Runs meet by the
calendar days they cover, so a stay is spread over as many keys as it has days. The few runs longer
than a month meet all others by periods of 1,024 days instead, so that a mistyped year costs no
more than a few thousand rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepflow.functions import EXCLUDED_ORDER_CATEGORY, from_minute_index, minute_index
from stepflow.operators.intake import exclude_category
from stepflow.operators.prefix import CHUNK, SERIES, running_aggregate

DAY = 1440
PERIOD = 1024 * DAY

# Runs of more minutes than this meet others by period, not by day.
LONGEST_BY_DAY = 31 * DAY


def item_runs(events: DataFrame) -> DataFrame:
    """Unbroken runs of each item of a stay: (stay_id, itemid, lo, hi), in minutes since 1970, hi excluded.

    Rows without a stay or a time, and those that end no later than they start, never run.
    """
    times = events.select("stay_id", "itemid", minute_index(F.col("starttime")).alias("_lo"), minute_index(F.col("endtime")).alias("_hi"))
    times = times.filter(F.col("stay_id").isNotNull() & (F.col("_lo") < F.col("_hi")))
    ends = F.inline(F.array(F.struct(F.col("_lo").alias("lo"), F.lit(1).alias("_n")), F.struct(F.col("_hi").alias("lo"), F.lit(-1).alias("_n"))))
    changes = times.select("stay_id", "itemid", ends).groupBy("stay_id", "itemid", "lo").agg(F.sum("_n").alias("_n")).filter("_n != 0")
    changes = changes.withColumns({SERIES: F.struct("stay_id", "itemid"), CHUNK: F.floor(F.col("lo") / DAY)})
    running = running_aggregate(changes, "lo", {"_running": ("_n", "sum")})
    bounds = running.filter((F.col("_running") == 0) | (F.col("_running") == F.col("_n")))
    return running_aggregate(bounds, "lo", {}, next_order="hi").filter("_running > 0").select("stay_id", "itemid", "lo", "hi")


def concurrent_item_pairs(events: DataFrame) -> DataFrame:
    """Per stay and pair of items: minutes in which both ran, the longest unbroken stretch and the first minute."""
    runs = item_runs(exclude_category(events)).withColumn("long", F.col("hi") - F.col("lo") > LONGEST_BY_DAY)

    def cells(width: int):
        return F.transform(F.sequence(F.floor(F.col("lo") / width), F.floor((F.col("hi") - 1) / width)), lambda c: F.struct(F.lit(width).alias("width"), c.alias("cell")))

    one = runs.select("*", F.inline(F.when(F.col("long"), cells(PERIOD)).otherwise(cells(DAY))))
    two = runs.select("*", F.inline(F.when(F.col("long"), cells(PERIOD)).otherwise(F.concat(cells(DAY), cells(PERIOD)))))
    two = two.withColumnsRenamed({"itemid": "other", "lo": "other_lo", "hi": "other_hi", "long": "other_long"})
    met = one.join(two, ["stay_id", "width", "cell"]).withColumns({"from": F.greatest("lo", "other_lo"), "to": F.least("hi", "other_hi")})
    # Two runs may share several cells; they count in the one where their overlap begins.
    met = met.filter((F.col("from") < F.col("to")) & (F.col("cell") == F.floor(F.col("from") / F.col("width"))))
    met = met.filter((F.col("itemid") < F.col("other")) | (F.col("long") & ~F.col("other_long") & (F.col("itemid") != F.col("other"))))
    minutes = F.col("to") - F.col("from")
    pairs = met.groupBy("stay_id", F.least("itemid", "other").alias("item_a"), F.greatest("itemid", "other").alias("item_b"))
    pairs = pairs.agg(F.sum(minutes).alias("minutes_together"), F.max(minutes).alias("longest_minutes"), F.min("from").alias("_first"))
    return pairs.withColumn("first_time", from_minute_index(F.col("_first"))).drop("_first")


# Reference SQL (DuckDB): merge each item's intervals by the latest end so far, then compare all runs of a stay.
CONCURRENT_ITEM_PAIRS_SQL = f"""
WITH times AS (
  SELECT DISTINCT stay_id, itemid, date_trunc('minute', starttime) AS lo, date_trunc('minute', endtime) AS hi
  FROM inputevents WHERE ordercategoryname <> '{EXCLUDED_ORDER_CATEGORY}' AND stay_id IS NOT NULL
),
marked AS (
  SELECT *, max(hi) OVER (PARTITION BY stay_id, itemid ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM times WHERE lo < hi
),
numbered AS (
  SELECT *, sum(CASE WHEN latest >= lo THEN 0 ELSE 1 END) OVER (PARTITION BY stay_id, itemid ORDER BY lo, hi) AS run FROM marked
),
runs AS (SELECT stay_id, itemid, min(lo) AS lo, max(hi) AS hi FROM numbered GROUP BY stay_id, itemid, run),
met AS (
  SELECT a.stay_id, a.itemid AS item_a, b.itemid AS item_b, greatest(a.lo, b.lo) AS t, date_diff('minute', greatest(a.lo, b.lo), least(a.hi, b.hi)) AS n
  FROM runs AS a JOIN runs AS b ON a.stay_id = b.stay_id AND a.itemid < b.itemid AND a.lo < b.hi AND b.lo < a.hi
)
SELECT stay_id, item_a, item_b, sum(n)::BIGINT AS minutes_together, max(n) AS longest_minutes, min(t) AS first_time
FROM met GROUP BY stay_id, item_a, item_b
"""
