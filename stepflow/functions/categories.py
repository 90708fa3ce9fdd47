"""Intake categories and the order-category vocabulary that feeds them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order category names (exact text) and the intake category each one counts as.
CATEGORY_BY_ORDER_CATEGORY: Mapping[str, str] = {
    "01-Drips": "drips",
    "02-Fluids (Crystalloids)": "crystalloids",
    "03-IV Fluid Bolus": "bolus",
    "04-Fluids (Colloids)": "colloids",
    "07-Blood Products": "blood_products",
    "12-Parenteral Nutrition": "parenteral_nutrition",
    "14-Oral/Gastric Intake": "oral_gastric_intake",
    "15-Supplements": "supplements",
}

# Intake category for every other order category that reaches the timeline.
DEFAULT_CATEGORY = "enteral_nutrition"

# The nine intake categories in output column order (alphabetical).
CATEGORIES: tuple[str, ...] = tuple(
    sorted({*CATEGORY_BY_ORDER_CATEGORY.values(), DEFAULT_CATEGORY})
)

# Order category left out of the timeline.
EXCLUDED_ORDER_CATEGORY = "16-Pre Admission/Non-ICU"

# Description that marks a one-off dose.
BOLUS_DESCRIPTION = "Bolus"

# Volume unit the timeline counts.
VOLUME_UNIT = "ml"

# Rate unit a one-off dose gets once it is spread over an hour.
HOURLY_RATE_UNIT = "mL/hour"


def category_of(
    order_category: Column,
    mapping: Mapping[str, str] = CATEGORY_BY_ORDER_CATEGORY,
    default: str = DEFAULT_CATEGORY,
) -> Column:
    """Recode an order category by exact match; anything else is ``default``.

    Compiles to one flat ``CASE WHEN``; a NULL input falls through to the default.
    """
    expr = None
    for name, category in mapping.items():
        cond = order_category == F.lit(name)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def left_fold_sum(columns: list[Column]) -> Column:
    """``c1 + c2 + ... + cn`` evaluated left to right (a fixed float order)."""
    total = columns[0]
    for c in columns[1:]:
        total = total + c
    return total
