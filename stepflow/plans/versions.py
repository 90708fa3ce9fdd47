"""Compare two stored versions of the rate timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepflow.functions import CATEGORIES, minutes_between
from stepflow.operators.prefix import CHUNK, DEFAULT_CHUNK_MINUTES, SERIES, running_aggregate, series_struct, time_chunk
from stepflow.operators.timeline import SERIES_KEYS
from stepflow.plans.rates import FLUID_RATES_SQL, FLUID_RATES_UNIT_NORMALIZED_SQL

# Rates (mL/hour) this close are the same.
TOLERANCE = 1e-6


def _changes(rates: DataFrame, side: str) -> DataFrame:
    """Changes of one table's rates: in category columns, table b counts negatively, so sums are differences."""
    sign = 1.0 if side == "a" else -1.0
    bounded = rates.filter(F.col("starttime").isNotNull() & (F.col("endtime") > F.col("starttime")))
    points = bounded.select(
        series_struct(SERIES_KEYS).alias(SERIES),
        "total_rate",
        *CATEGORIES,
        F.inline(F.array(F.struct(F.col("starttime").alias("_t"), F.lit(1.0).alias("_s")), F.struct(F.col("endtime").alias("_t"), F.lit(-1.0).alias("_s")))),
    )
    return points.select(
        SERIES,
        "_t",
        *[(F.col(c) * F.col("_s") * sign).alias(c) for c in CATEGORIES],
        *[(F.col("total_rate") * F.col("_s") if side == name else F.lit(0.0)).alias(f"_{name}") for name in ("a", "b")],
    )


def rate_differences(a: DataFrame, b: DataFrame, chunk_minutes: int = DEFAULT_CHUNK_MINUTES) -> DataFrame:
    """Both timelines in one: at each instant of either, a's category rates minus b's, and both total rates.

    The tables are step functions per series, 0 where they have no row; rows
    without bounds don't count. Their changes are merged into one sweep, so the
    tables are never joined on time.
    """
    names = [*CATEGORIES, "_a", "_b"]
    merged = _changes(a, "a").union(_changes(b, "b")).withColumn(CHUNK, time_chunk(F.col("_t"), chunk_minutes))
    netted = merged.groupBy(SERIES, CHUNK, "_t").agg(*[F.sum(c).alias(c) for c in names])
    return running_aggregate(netted, order="_t", measures={c: (c, "sum") for c in names}, next_order="_next")


def disagreements(differences: DataFrame) -> DataFrame:
    """Every longest period in which two rate timelines disagree, with the volume each gives in it.

    ``differences`` comes from :func:`rate_differences`. It is read twice, so store it
    first. Each stretch is labelled with the last instant at which the tables agreed.
    """
    differs = F.greatest(*[F.abs(F.col(c)) for c in CATEGORIES]) > TOLERANCE
    marked = differences.withColumns({"_differs": differs, "_agreed_at": F.when(~differs, F.col("_t"))})
    labelled = running_aggregate(marked, order="_t", measures={"_run": ("_agreed_at", "max")})

    hours = minutes_between(F.col("_t"), F.col("_next")) / F.lit(60)
    flagged = F.array(*[F.when(F.max(F.abs(F.col(c))) > TOLERANCE, F.lit(c)) for c in sorted(CATEGORIES)])
    periods = labelled.filter(F.col("_differs")).groupBy(SERIES, "_run").agg(
        F.min("_t").alias("starttime"),
        F.max("_next").alias("endtime"),
        F.array_compact(flagged).alias("categories"),
        F.sum(F.col("_a") * hours).alias("volume_a"),
        F.sum(F.col("_b") * hours).alias("volume_b"),
    )
    return periods.select(*[F.col(f"{SERIES}.{k}").alias(k) for k in SERIES_KEYS], "starttime", "endtime", "categories", "volume_a", "volume_b")


# Reference SQL (DuckDB): look up both tables at every instant where either has a bound.
_K = ", ".join(SERIES_KEYS)


def _same(x: str, y: str) -> str:
    return " AND ".join(f"{x}.{k} IS NOT DISTINCT FROM {y}.{k}" for k in SERIES_KEYS)


_DIFFER = {c: f"abs(coalesce(a.{c}, 0) - coalesce(b.{c}, 0)) > 1e-6" for c in sorted(CATEGORIES)}
COMPARE_RATE_TABLES_SQL = f"""
WITH a AS (SELECT * FROM ({FLUID_RATES_SQL}) AS x WHERE starttime < endtime),
b AS (SELECT * FROM ({FLUID_RATES_UNIT_NORMALIZED_SQL}) AS x WHERE starttime < endtime),
instants AS (
  SELECT {_K}, starttime AS t FROM a UNION SELECT {_K}, endtime FROM a UNION SELECT {_K}, starttime FROM b UNION SELECT {_K}, endtime FROM b
),
pieces AS (SELECT *, lead(t) OVER (PARTITION BY {_K} ORDER BY t) AS u FROM instants),
looked_up AS (
  SELECT p.*, coalesce(a.total_rate, 0) AS rate_a, coalesce(b.total_rate, 0) AS rate_b,
         {", ".join(f"{sql} AS {c}" for c, sql in _DIFFER.items())}
  FROM pieces AS p
  LEFT JOIN a ON {_same("a", "p")} AND a.starttime <= p.t AND p.t < a.endtime
  LEFT JOIN b ON {_same("b", "p")} AND b.starttime <= p.t AND p.t < b.endtime
),
runs AS (
  SELECT *, {" OR ".join(_DIFFER)} AS differs,
         count(*) FILTER (WHERE NOT ({" OR ".join(_DIFFER)})) OVER (PARTITION BY {_K} ORDER BY t) AS run
  FROM looked_up
)
SELECT {_K}, min(t) AS starttime, max(u) AS endtime,
       list_filter([{", ".join(f"CASE WHEN bool_or({c}) THEN '{c}' END" for c in _DIFFER)}], lambda x: x IS NOT NULL) AS categories,
       sum(rate_a * date_diff('minute', t, u) / 60) AS volume_a, sum(rate_b * date_diff('minute', t, u) / 60) AS volume_b
FROM runs WHERE differs GROUP BY {_K}, run
"""
