"""Schema-checked readers for the charting tables.

Each reader inspects the stored schema first (a metadata-only step) and fails
before any data is read when a required column is missing or has a type that
cannot be widened losslessly to the declared one. Selecting the columns up
front lets Spark prune every other column at the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _D, _S, _I, _TS = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType(), T.TimestampNTZType()

# The twelve administration columns the timeline jobs use, in order.
TIMELINE_INPUT_SCHEMA = T.StructType(
    [
        T.StructField("subject_id", _L),
        T.StructField("hadm_id", _L),
        T.StructField("stay_id", _L),
        T.StructField("starttime", _TS),
        T.StructField("endtime", _TS),
        T.StructField("itemid", _L),
        T.StructField("amount", _D),
        T.StructField("amountuom", _S),
        T.StructField("rate", _D),
        T.StructField("rateuom", _S),
        T.StructField("ordercategoryname", _S),
        T.StructField("ordercategorydescription", _S),
    ]
)
TIMELINE_INPUT_COLUMNS = tuple(f.name for f in TIMELINE_INPUT_SCHEMA.fields)

# Every column of a charted administration, in stored order.
INPUT_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("subject_id", _L),
        T.StructField("hadm_id", _L),
        T.StructField("stay_id", _L),
        T.StructField("caregiver_id", _L),
        T.StructField("starttime", _TS),
        T.StructField("endtime", _TS),
        T.StructField("storetime", _TS),
        T.StructField("itemid", _L),
        T.StructField("amount", _D),
        T.StructField("amountuom", _S),
        T.StructField("rate", _D),
        T.StructField("rateuom", _S),
        T.StructField("orderid", _L),
        T.StructField("linkorderid", _L),
        T.StructField("ordercategoryname", _S),
        T.StructField("secondaryordercategoryname", _S),
        T.StructField("ordercomponenttypedescription", _S),
        T.StructField("ordercategorydescription", _S),
        T.StructField("patientweight", _D),
        T.StructField("totalamount", _D),
        T.StructField("totalamountuom", _S),
        T.StructField("isopenbag", _I),
        T.StructField("continueinnextdept", _I),
        T.StructField("statusdescription", _S),
        T.StructField("originalamount", _D),
        T.StructField("originalrate", _D),
    ]
)

OUTPUT_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("subject_id", _L),
        T.StructField("hadm_id", _L),
        T.StructField("stay_id", _L),
        T.StructField("caregiver_id", _L),
        T.StructField("charttime", _TS),
        T.StructField("storetime", _TS),
        T.StructField("itemid", _L),
        T.StructField("value", _D),
        T.StructField("valueuom", _S),
    ]
)

ICU_STAYS_SCHEMA = T.StructType(
    [
        T.StructField("stay_id", _L),
        T.StructField("subject_id", _L),
        T.StructField("hadm_id", _L),
        T.StructField("first_careunit", _S),
        T.StructField("last_careunit", _S),
        T.StructField("intime", _TS),
        T.StructField("outtime", _TS),
        T.StructField("los", _D),
    ]
)

ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("itemid", _L),
        T.StructField("label", _S),
        T.StructField("abbreviation", _S),
        T.StructField("linksto", _S),
        T.StructField("category", _S),
        T.StructField("unitname", _S),
        T.StructField("param_type", _S),
        T.StructField("lownormalvalue", _D),
        T.StructField("highnormalvalue", _D),
    ]
)

# Stored types that widen losslessly to a declared type.
_WIDENS_TO = {
    T.LongType(): (T.LongType(), T.IntegerType(), T.ShortType(), T.ByteType()),
    T.IntegerType(): (T.IntegerType(), T.ShortType(), T.ByteType()),
    T.DoubleType(): (T.DoubleType(), T.FloatType(), T.IntegerType(), T.ShortType(), T.ByteType()),
    T.StringType(): (T.StringType(),),
    T.TimestampNTZType(): (T.TimestampNTZType(),),
}


class SchemaMismatch(ValueError):
    """A source table lacks a column or stores it in an incompatible type."""


def conform(df: DataFrame, schema: T.StructType, source: str = "source") -> DataFrame:
    """Select ``schema``'s columns from ``df`` in order, cast to the declared types.

    Fails when a column is missing, or stored as a type that does not widen
    losslessly to the declared one (for example text where a number belongs,
    or a zoned timestamp where a zone-less one belongs).
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] not in _WIDENS_TO[field.dataType]:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))
    return df.select(
        [
            F.col(f.name) if stored[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table and conform it to ``schema``."""
    return conform(spark.read.parquet(path), schema, source=path)


def scan_input_events(spark: SparkSession, path: str) -> DataFrame:
    """The twelve timeline columns of the administrations table, typed as declared."""
    return read_table(spark, path, TIMELINE_INPUT_SCHEMA)


def read_input_events(spark: SparkSession, path: str) -> DataFrame:
    """All twenty-six columns of the administrations table."""
    return read_table(spark, path, INPUT_EVENTS_SCHEMA)


def read_output_events(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, OUTPUT_EVENTS_SCHEMA)


def read_icu_stays(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, ICU_STAYS_SCHEMA)


def read_items(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, ITEMS_SCHEMA)
