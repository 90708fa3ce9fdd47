"""Load the charting tables from compressed text files into typed stored tables.

The dataset is handed out as comma-separated text. Spark's reader turns a field
that it can't read into NULL unless told otherwise, which would silently change
results later, so here every field is read as text and converted by rules that
fail with the column and the text in the message.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stepflow.sources.events import ICU_STAYS_SCHEMA, INPUT_EVENTS_SCHEMA, ITEMS_SCHEMA, OUTPUT_EVENTS_SCHEMA, SchemaMismatch
from stepflow.sources.tables import materialize_table

RELEASE_TABLES: Mapping[str, T.StructType] = {
    "inputevents": INPUT_EVENTS_SCHEMA,
    "outputevents": OUTPUT_EVENTS_SCHEMA,
    "icustays": ICU_STAYS_SCHEMA,
    "d_items": ITEMS_SCHEMA,
}

# What a field of each type looks like; anything else is an error, not a guess.
_FORMS = {
    T.LongType(): r"^-?\d+$",
    T.IntegerType(): r"^-?\d+$",
    T.DoubleType(): r"^-?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?$",
    T.TimestampNTZType(): r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?$",
}


def _typed(field: T.StructField, table: str) -> Column:
    text = F.col(f"`{field.name}`")
    if field.dataType == T.StringType():
        return text
    value = text.try_cast(field.dataType)
    message = F.concat(F.lit(f"{table}.{field.name} is no {field.dataType.simpleString()}: "), text)
    unreadable = text.isNotNull() & (~text.rlike(_FORMS[field.dataType]) | value.isNull())
    return F.when(unreadable, F.raise_error(message).cast(field.dataType)).otherwise(value).alias(field.name)


def read_text_table(spark: SparkSession, path: str, schema: T.StructType, table: str) -> DataFrame:
    """Typed rows of one table's text files (``path`` is a file or a folder of files with the same header).

    Files have a header, Unix line ends, and double quotes around text with
    commas, quotes (doubled) or line breaks. An empty field is NULL. Spaces are
    kept. Columns may be in any order and further ones are ignored. A missing
    column fails at once; a row with too many or too few fields, or a field that
    doesn't fit its type, fails the job that reads it.
    """
    options = {"header": True, "multiLine": True, "mode": "FAILFAST", "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
    # Without column pruning, every row's number of fields is checked.
    raw = spark.read.options(**options, columnPruning=False, maxCharsPerColumn=-1, emptyValue="").csv(path)
    missing = [name for name in schema.names if name not in raw.columns]
    if missing:
        raise SchemaMismatch(f"{path}: missing column {', '.join(missing)}")
    return raw.select(*[_typed(field, table) for field in schema.fields])


def load_text_release(spark: SparkSession, paths: Mapping[str, str], namespace: str) -> dict[str, DataFrame]:
    """Store all four charting tables from their text files in ``namespace`` and return the stored rows.

    Each table appears only once it is complete, and an existing one is an error.
    """
    tables = {name: read_text_table(spark, paths[name], schema, name) for name, schema in RELEASE_TABLES.items()}
    return {name: materialize_table(rows, f"{namespace}.{name}") for name, rows in tables.items()}
