"""Exact quantiles per group without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepflow.operators.prefix import CHUNK, SERIES, running_aggregate, series_struct


def group_quantiles(df: DataFrame, groups: Sequence[str], value: str, quantiles: Mapping[str, float], width: float) -> DataFrame:
    """One row per group: ``n`` (its rows with a value), ``mean``, and one column per quantile.

    A quantile ``q`` is read at position ``1 + q * (n - 1)`` of the ascending
    values, interpolating between neighbours. Equal values are counted together
    first. The counts are then added up along the values by the prefix scan, in
    slices of ``width``, so a large group is spread over as many tasks as its
    values span slices. Rows without a value are left out.
    """
    counted = (
        df.filter(F.col(value).isNotNull())
        .groupBy(series_struct(groups).alias(SERIES), F.col(value).cast("double").alias("_v"))
        .agg(F.count("*").alias("_n"))
        .withColumn(CHUNK, F.floor(F.col("_v") / F.lit(width)))
    )
    ranked = running_aggregate(counted, order="_v", measures={"_upto": ("_n", "sum")})
    sizes = counted.groupBy(SERIES).agg(F.sum("_n").alias("n"), (F.sum(F.col("_v") * F.col("_n")) / F.sum("_n")).alias("mean"))
    joined = ranked.join(sizes, SERIES)

    def at(rank):
        return F.max(F.when((F.col("_upto") >= rank) & (F.col("_upto") - F.col("_n") < rank), F.col("_v")))

    columns = []
    for name, q in quantiles.items():
        position = F.lit(1) + F.lit(q) * (F.col("n") - 1)
        low, high = at(F.floor(position)), at(F.ceil(position))
        part = F.max(position - F.floor(position))
        columns.append((low + part * (high - low)).alias(name))
    out = joined.groupBy(SERIES, "n", "mean").agg(*columns)
    return out.select(*[F.col(f"{SERIES}.{g}").alias(g) for g in groups], "n", "mean", *quantiles)
