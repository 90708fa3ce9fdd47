"""Column-level helpers: zone-free time arithmetic, category recoding, units."""

from stepflow.functions.categories import (
    BOLUS_DESCRIPTION,
    CATEGORIES,
    CATEGORY_BY_ORDER_CATEGORY,
    DEFAULT_CATEGORY,
    EXCLUDED_ORDER_CATEGORY,
    HOURLY_RATE_UNIT,
    VOLUME_UNIT,
    category_of,
    left_fold_sum,
)
from stepflow.functions.time import (
    add_hours,
    day_of,
    epoch_ntz,
    from_minute_index,
    hours_between,
    minute_index,
    minutes_between,
    ntz_literal,
    truncate_to_hour,
    truncate_to_minute,
)
from stepflow.functions.units import OUTPUT_ML_FACTORS, output_volume_ml

__all__ = [
    "BOLUS_DESCRIPTION",
    "CATEGORIES",
    "CATEGORY_BY_ORDER_CATEGORY",
    "DEFAULT_CATEGORY",
    "EXCLUDED_ORDER_CATEGORY",
    "HOURLY_RATE_UNIT",
    "OUTPUT_ML_FACTORS",
    "VOLUME_UNIT",
    "add_hours",
    "category_of",
    "day_of",
    "epoch_ntz",
    "from_minute_index",
    "hours_between",
    "left_fold_sum",
    "minute_index",
    "minutes_between",
    "ntz_literal",
    "output_volume_ml",
    "truncate_to_hour",
    "truncate_to_minute",
]
