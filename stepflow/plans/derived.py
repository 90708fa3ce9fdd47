"""Building and maintaining the two derived tables ``fluid_rates`` and ``fluid_amounts``.

The amounts table is always derived from the *stored* rates table, a
row-by-row projection, so the timeline (the only shuffle-heavy part) is
computed once per build instead of once per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stepflow.functions.time import ntz_literal
from stepflow.operators.prefix import series_struct
from stepflow.operators.timeline import SERIES_KEYS
from stepflow.plans.rates import amounts_from_rates, fluid_rates
from stepflow.sources.tables import (
    TableExists,
    create_namespace,
    materialize_table,
    namespace_exists,
    replace_table,
    table_exists,
)

RATES_TABLE = "fluid_rates"
AMOUNTS_TABLE = "fluid_amounts"
TABLES = (RATES_TABLE, AMOUNTS_TABLE)

_COUNTS = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
_ACTIONS = T.StructType(
    [*_COUNTS.fields, T.StructField("action", T.StringType())]
)


def _counts(spark: SparkSession, namespace: str, actions: dict[str, str] | None = None) -> DataFrame:
    rows = []
    for table in TABLES:
        n = spark.table(f"{namespace}.{table}").count()
        rows.append((table, n, actions[table]) if actions else (table, n))
    return spark.createDataFrame(rows, _ACTIONS if actions else _COUNTS)


def amounts_from_rates_table(spark: SparkSession, rates_table: str) -> DataFrame:
    """The amounts timeline computed from a stored rates table alone."""
    return amounts_from_rates(spark.table(rates_table))


def build_derived_tables(
    spark: SparkSession, events: DataFrame, namespace: str, location: str | None = None
) -> DataFrame:
    """Create ``namespace``, then store ``fluid_rates``, then ``fluid_amounts``.

    Fails without touching anything when the namespace exists. Returns the
    row count read back from each stored table.
    """
    create_namespace(spark, namespace, location)
    materialize_table(fluid_rates(events), f"{namespace}.{RATES_TABLE}")
    materialize_table(amounts_from_rates_table(spark, f"{namespace}.{RATES_TABLE}"), f"{namespace}.{AMOUNTS_TABLE}")
    return _counts(spark, namespace)


def resume_derived_build(
    spark: SparkSession, events: DataFrame, namespace: str, location: str | None = None
) -> DataFrame:
    """Finish a build that may have stopped part-way; complete tables are kept.

    A table is complete exactly when it is registered in the catalog, because
    registration happens only after its data is fully written. Output of a
    stopped write is never registered, so it is simply not used.
    """
    if not namespace_exists(spark, namespace):
        create_namespace(spark, namespace, location)
    actions = {}
    rates_name = f"{namespace}.{RATES_TABLE}"
    if table_exists(spark, rates_name):
        actions[RATES_TABLE] = "kept"
    else:
        materialize_table(fluid_rates(events), rates_name)
        actions[RATES_TABLE] = "written"
    amounts_name = f"{namespace}.{AMOUNTS_TABLE}"
    if table_exists(spark, amounts_name):
        actions[AMOUNTS_TABLE] = "kept"
    else:
        materialize_table(amounts_from_rates_table(spark, rates_name), amounts_name)
        actions[AMOUNTS_TABLE] = "written"
    return _counts(spark, namespace, actions)


def refresh_derived_tables(
    spark: SparkSession, events: DataFrame, namespace: str, location: str | None = None
) -> DataFrame:
    """Rebuild both tables from the current events, replacing earlier contents."""
    if not namespace_exists(spark, namespace):
        create_namespace(spark, namespace, location)
    rates_name = f"{namespace}.{RATES_TABLE}"
    replace_table(fluid_rates(events), rates_name)
    replace_table(amounts_from_rates_table(spark, rates_name), f"{namespace}.{AMOUNTS_TABLE}")
    return _counts(spark, namespace)


def _series_of(df: DataFrame) -> DataFrame:
    return df.select(series_struct(SERIES_KEYS).alias("_series")).distinct()


def merge_late_rows(
    spark: SparkSession,
    events: DataFrame,
    namespace: str,
    cutoff,
    storetime: str = "storetime",
) -> DataFrame:
    """Bring stored tables built from rows charted up to ``cutoff`` up to date.

    ``events`` holds all rows, with their ``storetime``. Every series with a
    row charted after the cutoff is recomputed from all of its rows; other
    series keep their stored rows. Both tables are replaced atomically.
    Recomputing a series gives the same rows each time, so a merge can be
    repeated, also after late rows or a refresh. Returns the stored rates table.
    """
    rates_name = f"{namespace}.{RATES_TABLE}"
    amounts_name = f"{namespace}.{AMOUNTS_TABLE}"
    for name in (rates_name, amounts_name):
        if not table_exists(spark, name):
            raise TableExists(f"table {name} is missing; build it first")

    new_rows = events.filter(F.col(storetime) > ntz_literal(cutoff))
    if new_rows.isEmpty():
        return spark.table(rates_name)

    touched = _series_of(new_rows)
    keyed = events.withColumn("_series", series_struct(SERIES_KEYS))
    affected_events = keyed.join(touched, "_series", "left_semi").drop("_series")
    fresh_rates = fluid_rates(affected_events)

    stored = spark.table(rates_name).withColumn("_series", series_struct(SERIES_KEYS))
    kept = stored.join(touched, "_series", "left_anti").drop("_series")
    new_rates = kept.unionByName(fresh_rates)
    replace_table(new_rates, rates_name)
    replace_table(amounts_from_rates_table(spark, rates_name), amounts_name)
    return spark.table(rates_name)


# Reference SQL (DuckDB, over a view named inputevents) for the build summaries:
# both stored tables hold exactly the rows of the rates timeline.
def _build_sql(action: str | None) -> str:
    from stepflow.plans.rates import FLUID_RATES_SQL

    extra = f", '{action}' AS action" if action else ""
    return f"""
SELECT 'fluid_rates' AS table_name, count(*) AS row_count{extra} FROM ({FLUID_RATES_SQL}) r
UNION ALL
SELECT 'fluid_amounts' AS table_name, count(*) AS row_count{extra} FROM ({FLUID_RATES_SQL}) r
"""


BUILD_DERIVED_TABLES_SQL = _build_sql(None)
RESUME_DERIVED_BUILD_SQL = _build_sql("written")
