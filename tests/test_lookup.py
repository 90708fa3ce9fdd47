"""The as-of segment lookup against a brute-force scan of the segments."""

import datetime as dt
import random

from pyspark.sql import types as T

from stepflow.operators.lookup import covering_value
from stepflow.operators.prefix import SERIES, series_struct

SEGMENTS = T.StructType(
    [
        T.StructField("k", T.LongType()),
        T.StructField("starttime", T.TimestampNTZType()),
        T.StructField("endtime", T.TimestampNTZType()),
        T.StructField("v", T.DoubleType()),
    ]
)
PROBES = T.StructType([T.StructField("k", T.LongType()), T.StructField("at", T.TimestampNTZType())])


def test_covering_value_matches_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2150, 5, 1)
    segments = []
    for k in (1, 2, None):
        t = base
        for i in range(30):
            # Non-overlapping segments over several days, with gaps, zero-length
            # segments and an open-ended last one.
            t += dt.timedelta(minutes=rng.choice([0, 0, 45, 300]))
            length = rng.choice([0, 30, 90, 600])
            end = None if i == 29 else t + dt.timedelta(minutes=length)
            segments.append((k, t, end, float(i)))
            t = end if end is not None else t
    probes = [(k, base + dt.timedelta(minutes=rng.randrange(-120, 6 * 1440, 15))) for k in (1, 2, None, 3) for _ in range(60)]
    seg_df = spark.createDataFrame(segments, SEGMENTS).withColumn(SERIES, series_struct(["k"]))
    probe_df = spark.createDataFrame(probes, PROBES).withColumn(SERIES, series_struct(["k"]))
    got = covering_value(seg_df, probe_df, "v", at="at", out="hit").select("k", "at", "hit").collect()

    def brute(k, at):
        hits = [v for kk, s, e, v in segments if kk == k and s <= at and (e is None or at < e) and (e is None or e > s)]
        assert len(hits) <= 1
        return hits[0] if hits else None

    want = sorted(((k, at, brute(k, at)) for k, at in probes), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    got_rows = sorted(((r.k, r.at, r.hit) for r in got), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert got_rows == want
