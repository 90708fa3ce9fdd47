"""Loading typed tables from text files: exact values, and failures instead of silent NULLs."""

import datetime as dt
import gzip

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import types as T

from stepflow.sources.events import SchemaMismatch
from stepflow.sources.text_release import read_text_table

SCHEMA = T.StructType().add("id", T.LongType()).add("rate", T.DoubleType()).add("unit", T.StringType()).add("at", T.TimestampNTZType()).add("flag", T.IntegerType())
HEADER = "unit,id,at,rate,flag,note\n"


def table(spark, folder, text, name="t.csv.gz"):
    with gzip.open(folder / name, "wt", newline="") as file:
        file.write(text)
    return read_text_table(spark, str(folder / name), SCHEMA, "t")


def test_fields_keep_their_exact_values(spark, tmp_path):
    text = HEADER + ' ml,1,2150-01-01 00:00:59,0.1,1,x\nml ,,2150-03-10 02:30:00.25,1e-07,,\n"a ""b"",\n c\r",-3,,,0,"x,y"\n,4,,-2,,\n,4,,-2,,\n'
    rows = sorted(map(tuple, table(spark, tmp_path, text).collect()), key=repr)
    assert rows == sorted(
        [
            (1, 0.1, " ml", dt.datetime(2150, 1, 1, 0, 0, 59), 1),
            (None, 1e-7, "ml ", dt.datetime(2150, 3, 10, 2, 30, 0, 250_000), None),
            (-3, None, 'a "b",\n c\r', None, 0),
            (4, -2.0, None, None, None),
            (4, -2.0, None, None, None),
        ],
        key=repr,
    )


@pytest.mark.parametrize(
    "row",
    ["ml,1.5,,,,", "ml,x,,,,", "ml,1,2150-01-01,,,", "ml,1,2150-02-30 00:00:00,,,", "ml,1,,1 000,,", "ml,1,,NaN,,", "ml,1,,,99999999999,", "ml,1,,", "ml,1,,,,,,"],
)
def test_unreadable_rows_fail_the_job(spark, tmp_path, row):
    with pytest.raises((PySparkException, Py4JJavaError)):
        table(spark, tmp_path, HEADER + "ml,1,,,,\n" + row + "\n").collect()


def test_a_missing_column_fails_at_once(spark, tmp_path):
    with pytest.raises(SchemaMismatch, match="missing column rate"):
        table(spark, tmp_path, "unit,id,at,flag\nml,1,,\n")
