"""Unit handling for charted volumes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output volume units (exact text) and the factor that turns them into mL.
OUTPUT_ML_FACTORS = {"ml": 1.0, "mL": 1.0, "L": 1000.0}


def output_volume_ml(value: Column, unit: Column) -> Column:
    """Charted output in mL; NULL for a NULL value or an unknown or NULL unit."""
    expr = None
    for name, factor in OUTPUT_ML_FACTORS.items():
        scaled = value if factor == 1.0 else value * F.lit(factor)
        cond = unit == F.lit(name)
        expr = F.when(cond, scaled) if expr is None else expr.when(cond, scaled)
    return expr
