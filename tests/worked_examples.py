"""Small hand-made administrations and the timelines they must give.

Every row is invented for the tests. All rows have subject_id 1, hadm_id 1 and
itemid 1; all times are on 2150-01-01.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from stepflow.sources.events import TIMELINE_INPUT_SCHEMA


def t(hh: int, mm: int, ss: int = 0) -> dt.datetime:
    return dt.datetime(2150, 1, 1, hh, mm, ss)


C, B = "Continuous", "Bolus"
CRY, DRI, BOL, COL = "02-Fluids (Crystalloids)", "01-Drips", "03-IV Fluid Bolus", "04-Fluids (Colloids)"

# stay, start, end, description, category, amount, amountuom, rate, rateuom
_ROWS = [
    (1, t(8, 0), t(12, 0), C, CRY, 400.0, "ml", 100.0, "mL/hour"),
    (1, t(9, 0), t(10, 30), C, DRI, 30.0, "ml", 20.0, "mL/hour"),
    (1, t(9, 30), t(9, 31), B, BOL, 500.0, "ml", None, None),
    (1, t(13, 0), t(14, 0), C, "90-Unlisted A", 40.0, "ml", 40.0, "mL/hour"),
    (1, t(7, 0), t(7, 10), C, DRI, 5.0, "mg", 30.0, "mg/hour"),
    (1, t(7, 10), t(7, 20), C, DRI, 5.0, "mL", 30.0, "mL/hour"),
    (1, t(7, 20), t(7, 21), B, "16-Pre Admission/Non-ICU", 900.0, "ml", None, None),
    (1, t(7, 30), t(7, 40), C, None, 5.0, "ml", 30.0, "mL/hour"),
    (1, t(7, 40), t(7, 50), C, DRI, 5.0, "ml", None, None),
    (2, t(8, 0), t(8, 1), B, "14-Oral/Gastric Intake", 240.0, "ml", 999.0, "mL/min"),
    (2, t(8, 0), t(8, 30), None, BOL, 1.0, "ml", 1000.0, "mL/hour"),
    (3, t(8, 0), t(9, 0), B, DRI, None, "ml", 50.0, "mL/hour"),
    (4, t(8, 0), t(10, 0), C, CRY, 200.0, "ml", 100.0, "mL/hour"),
    (4, t(8, 0), t(9, 0), C, DRI, 120.0, "ml", 2.0, "mL/min"),
    (5, t(8, 0), t(9, 0), C, COL, 25.0, "ml", 25.0, "mL/hour"),
    (5, t(8, 0), t(9, 0), C, COL, 25.0, "ml", 25.0, "mL/hour"),
    (5, t(9, 0), t(10, 0), C, COL, 50.0, "ml", 50.0, "mL/hour"),
    (6, t(8, 0), t(8, 0), C, DRI, 0.0, "ml", 50.0, "mL/hour"),
    (7, t(9, 0), t(8, 0), C, DRI, 50.0, "ml", 50.0, "mL/hour"),
    (8, t(8, 0), None, C, DRI, 50.0, "ml", 50.0, "mL/hour"),
    (9, t(8, 0, 50), t(8, 1, 10), C, "15-Supplements", 1.0, "ml", 60.0, "mL/hour"),
    (10, t(8, 0), t(10, 0), C, DRI, 0.2, "ml", 0.1, "mL/hour"),
    (10, t(9, 0), t(11, 0), C, DRI, 0.4, "ml", 0.2, "mL/hour"),
    (11, t(8, 0), t(8, 20), C, "07-Blood Products", 2.0, "ml", 7.0, "mL/hour"),
    (None, t(8, 0), t(9, 0), C, "12-Parenteral Nutrition", 80.0, "ml", 80.0, "mL/hour"),
]


def input_rows() -> list[tuple]:
    """Rows in the twelve-column timeline layout."""
    return [
        (1, 1, stay, start, end, 1, amount, auom, rate, ruom, cat, desc)
        for stay, start, end, desc, cat, amount, auom, rate, ruom in _ROWS
    ]


def input_frame(spark):
    return spark.createDataFrame(input_rows(), TIMELINE_INPUT_SCHEMA)


# stay, start, end, {category: rate}, total_rate, minutes, total_amount
EXPECTED = [
    (1, t(8, 0), t(9, 0), {"crystalloids": 100}, 100, 60, 100),
    (1, t(9, 0), t(9, 30), {"crystalloids": 100, "drips": 20}, 120, 30, 60),
    (1, t(9, 30), t(10, 30), {"bolus": 500, "crystalloids": 100, "drips": 20}, 620, 60, 620),
    (1, t(10, 30), t(12, 0), {"crystalloids": 100}, 100, 90, 150),
    (1, t(12, 0), t(13, 0), {}, 0, 60, 0),
    (1, t(13, 0), t(14, 0), {"enteral_nutrition": 40}, 40, 60, 40),
    (1, t(14, 0), None, {}, 0, None, None),
    (2, t(8, 0), t(8, 30), {"bolus": 1000, "oral_gastric_intake": 240}, 1240, 30, 620),
    (2, t(8, 30), t(9, 0), {"oral_gastric_intake": 240}, 240, 30, 120),
    (2, t(9, 0), None, {}, 0, None, None),
    (4, t(8, 0), t(8, 0), {"crystalloids": 100, "drips": 2}, 102, 0, 0),
    (4, t(8, 0), t(9, 0), {"crystalloids": 100, "drips": 2}, 102, 60, 102),
    (4, t(9, 0), t(10, 0), {"crystalloids": 100}, 100, 60, 100),
    (4, t(10, 0), None, {}, 0, None, None),
    (5, t(8, 0), t(9, 0), {"colloids": 50}, 50, 60, 50),
    (5, t(9, 0), t(10, 0), {"colloids": 50}, 50, 60, 50),
    (5, t(10, 0), None, {}, 0, None, None),
    (6, t(8, 0), None, {}, 0, None, None),
    (7, t(8, 0), t(9, 0), {"drips": -50}, -50, 60, -50),
    (7, t(9, 0), None, {}, 0, None, None),
    (8, None, t(8, 0), {"drips": -50}, -50, None, None),
    (8, t(8, 0), None, {}, 0, None, None),
    (9, t(8, 0, 50), t(8, 1, 10), {"supplements": 60}, 60, 1, 1),
    (9, t(8, 1, 10), None, {}, 0, None, None),
    (10, t(8, 0), t(9, 0), {"drips": 0.1}, 0.1, 60, 0.1),
    (10, t(9, 0), t(10, 0), {"drips": 0.3}, 0.3, 60, 0.3),
    (10, t(10, 0), t(11, 0), {"drips": 0.2}, 0.2, 60, 0.2),
    (10, t(11, 0), None, {}, 0, None, None),
    (11, t(8, 0), t(8, 20), {"blood_products": 7}, 7, 20, 2.333333333333333),
    (11, t(8, 20), None, {}, 0, None, None),
    (None, t(8, 0), t(9, 0), {"parenteral_nutrition": 80}, 80, 60, 80),
    (None, t(9, 0), None, {}, 0, None, None),
]

EMPTY_SCHEMA = T.StructType(list(TIMELINE_INPUT_SCHEMA.fields))
