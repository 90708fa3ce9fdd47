"""The chunked prefix scan against a brute-force running aggregate per series."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stepflow.operators.prefix import CHUNK, SERIES, running_aggregate, series_struct, time_chunk

SCHEMA = T.StructType(
    [
        T.StructField("k", T.LongType()),
        T.StructField("t", T.TimestampNTZType()),
        T.StructField("x", T.DoubleType()),
    ]
)


def _rows(seed):
    rng = random.Random(seed)
    base = dt.datetime(2150, 3, 1)
    rows = []
    for k in (1, 2, None):
        for _ in range(rng.randint(1, 40)):
            # Minutes over three days, so a 6-hour chunk size gives many chunks;
            # a few NULL times and values, and many tied times.
            t = None if rng.random() < 0.05 else base + dt.timedelta(minutes=rng.randrange(0, 3 * 1440, 30))
            x = None if rng.random() < 0.1 else float(rng.randint(-5, 5))
            rows.append((k, t, x))
    return rows


def _brute(rows):
    """Per row: sum, max and count of x over rows of its series at or before t."""
    out = []
    for k, t, x in rows:
        same = [r for r in rows if r[0] == k]

        def at_or_before(r):
            return r[1] is None or (t is not None and r[1] <= t)

        xs = [r[2] for r in same if at_or_before(r) and r[2] is not None]
        out.append(
            {
                "k": k,
                "t": t,
                "x": x,
                "s": float(sum(xs)) if xs else None,
                "m": max(xs) if xs else None,
                "n": len(xs),
            }
        )
    return out


@pytest.mark.parametrize("seed", [0, 1, 2])
@pytest.mark.parametrize("chunk_minutes", [360, 1440])
def test_running_aggregate_matches_brute_force(spark, seed, chunk_minutes):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, SCHEMA).select(
        "*", series_struct(["k"]).alias(SERIES), time_chunk(F.col("t"), chunk_minutes).alias(CHUNK)
    )
    got = running_aggregate(
        df,
        order="t",
        measures={"s": ("x", "sum"), "m": ("x", "max"), "n": ("x", "count")},
        next_order="nxt",
        prev_order="prv",
        previous={"px": "x"},
    ).collect()
    assert len(got) == len(rows)
    want = _brute(rows)

    def key(r):
        return (r["k"] is None, r["k"] or 0, r["t"] is not None, r["t"] or dt.datetime.min, r["x"] is None, r["x"] or 0.0)

    got_rows = sorted((r.asDict() for r in got), key=key)
    want_rows = sorted(want, key=key)
    for g, w in zip(got_rows, want_rows):
        assert (g["k"], g["t"], g["x"]) == (w["k"], w["t"], w["x"])
        assert g["n"] == w["n"]
        assert g["m"] == w["m"]
        assert (g["s"] is None) == (w["s"] is None)
        if w["s"] is not None:
            assert abs(g["s"] - w["s"]) < 1e-9
    # Neighbour times: each distinct time of a series points to the next and previous
    # distinct times; among tied rows, all but one see the tied time instead.
    for k in (1, 2, None):
        # The carried value comes from the same row as the previous time.
        pairs = {(r["t"], r["x"]) for r in got_rows if r["k"] == k}
        for r in got_rows:
            if r["k"] == k and r["prv"] is not None:
                assert (r["prv"], r["px"]) in pairs
        mine = [(r["t"], r["nxt"], r["prv"]) for r in got_rows if r["k"] == k]
        times = sorted({t for t, _, _ in mine if t is not None})
        for t in times:
            tied = [(n, p) for u, n, p in mine if u == t]
            later = [u for u in times if u > t]
            earlier = [u for u in times if u < t]
            nexts = sorted((n for n, _ in tied), key=lambda v: (v is not None, v or dt.datetime.min))
            prevs = sorted((p for _, p in tied), key=lambda v: (v is not None, v or dt.datetime.min))
            assert nexts.count(t) == len(tied) - 1
            assert [n for n in nexts if n != t] == [later[0] if later else None]
            assert prevs.count(t) == len(tied) - 1
            # The first time of a series follows only NULL-time rows, if any, so it sees NULL.
            assert [p for p in prevs if p != t] == [earlier[-1] if earlier else None]


def test_one_long_series_is_spread_over_tasks(spark):
    # One series holds almost every row, over 40 days; a second one is tiny.
    base = dt.datetime(2150, 3, 1)
    rows = [(1, base + dt.timedelta(minutes=37 * i), 1.0) for i in range(1600)] + [(2, base, 1.0)]
    df = spark.createDataFrame(rows, SCHEMA).select(
        "*", series_struct(["k"]).alias(SERIES), time_chunk(F.col("t")).alias(CHUNK)
    )
    # A static plan with a sort-merge join keeps the output partitioned as the
    # local windows ran, so the partition id names the task of each row.
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    previous = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        out = running_aggregate(df, order="t", measures={"n": ("x", "count")}).select(
            "k", "t", "n", F.spark_partition_id().alias("task")
        )
        got = out.collect()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    hot = [r for r in got if r.k == 1]
    assert sorted(r.n for r in hot) == list(range(1, 1601))
    per_task = {}
    for r in hot:
        per_task[r.task] = per_task.get(r.task, 0) + 1
    # With 8 shuffle partitions the 40 day-chunks land in several tasks; no task gets them all.
    assert len(per_task) > 1
    assert max(per_task.values()) < len(hot)
