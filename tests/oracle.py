"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd

from pyspark.sql import DataFrame


def duckdb_result(sql: str, table_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(table_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _canonical(df: pd.DataFrame, columns: list[str], digits: int) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_float_dtype(s):
            out[c] = s.round(digits) + 0.0
        elif len(s) and any(isinstance(v, dt.date) and not isinstance(v, dt.datetime) for v in s):
            out[c] = pd.Series([pd.Timestamp(v) if v is not None else None for v in s], dtype=object)
        elif pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype("datetime64[us]")
            out[c] = s.astype(object).where(s.notna(), None)
        else:
            values = [tuple(v) if isinstance(v, (list, tuple, np.ndarray)) else v for v in s.astype(object)]
            out[c] = pd.Series(values, dtype=object).where(s.notna().to_numpy(), None)
    return out


def assert_same_rows(
    actual: DataFrame | pd.DataFrame,
    expected: pd.DataFrame,
    abs_tol: float = 1e-6,
    rel_tol: float = 1e-9,
    digits: int = 5,
) -> None:
    """Multiset equality; floats compared with a tolerance after a rounded sort."""
    if isinstance(actual, DataFrame):
        actual = actual.toPandas()
    columns = list(actual.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = _canonical(actual, columns, digits)
    e = _canonical(expected, columns, digits)
    key = [c for c in columns]
    a_sorted = a.assign(_raw=range(len(a))).sort_values(key, na_position="first", kind="mergesort")
    e_sorted = e.assign(_raw=range(len(e))).sort_values(key, na_position="first", kind="mergesort")
    raw_a = actual.reset_index(drop=True).iloc[a_sorted["_raw"].to_numpy()].reset_index(drop=True)
    raw_e = expected.reset_index(drop=True).iloc[e_sorted["_raw"].to_numpy()].reset_index(drop=True)
    for c in columns:
        x, y = raw_a[c], raw_e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = x.astype(float).to_numpy()
            yv = y.astype(float).to_numpy()
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, atol=abs_tol, rtol=rel_tol) | both_nan
            bad = np.where(~close)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} rows differ, first {raw_a.iloc[bad[0]].to_dict()} vs {raw_e.iloc[bad[0]].to_dict()}"
        else:
            xs = a_sorted[c].tolist()
            ys = e_sorted[c].tolist()
            for i, (p, q) in enumerate(zip(xs, ys)):
                same = (p is None and q is None) or (
                    p is not None and q is not None and (p == q or (isinstance(p, float) and math.isclose(p, q)))
                )
                assert same, f"column {c} row {i}: {p!r} vs {q!r}"
