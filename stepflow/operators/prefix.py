"""Skew-safe running aggregates over ordered series.

A plain ``Window.partitionBy(series).orderBy(t)`` sends every row of a series
to one task, so one very long series (a stay holding a tenth of all rows, say)
becomes a straggler that no amount of cluster size can fix. The running
aggregate here is a two-level prefix scan instead:

1. Rows are grouped into *chunks*: consecutive slices of a series (by default
   one calendar day of the order column). The window runs per
   ``(series, chunk)``, so a long series is spread over as many tasks as it
   has chunks.
2. One summary row per chunk is scanned per series to give each chunk the
   aggregate of all earlier chunks. The summary has one row per chunk, not
   per event, so even the longest series has only a few thousand.
3. The offsets are joined back on ``(series, chunk)``.

The rows are hash-partitioned once on ``(series, chunk)``; the local window,
the chunk summary and the join back all reuse that one exchange, so only the
small summary moves again (adaptive execution broadcasts it when its measured
size is under the threshold).

The result equals a single running window with a ``RANGE UNBOUNDED PRECEDING``
frame: rows with equal order values see each other, and an aggregate is NULL
until the first non-NULL input. Sums may differ from a single window in the
last bits, because the additions are grouped differently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepflow.functions import minute_index

SERIES = "_series"
CHUNK = "_chunk"

# Sentinel chunk for NULL order values, which sort before every other value.
NULL_CHUNK = -(2**62)

DEFAULT_CHUNK_MINUTES = 1440


def series_struct(keys: Sequence[str]) -> Column:
    """A non-NULL struct of the series keys.

    Struct equality treats NULL fields as equal, so this one column groups,
    partitions and joins series with NULL keys the same way ``GROUP BY``
    does, while keeping join and window partitioning identical.
    """
    return F.struct(*[F.col(k) for k in keys])


def time_chunk(ts: Column, chunk_minutes: int = DEFAULT_CHUNK_MINUTES) -> Column:
    """Chunk number of a zone-less time: whole ``chunk_minutes`` slices since 1970.

    Monotone in ``ts``; NULL times get :data:`NULL_CHUNK`, which sorts first
    just as NULL times do.
    """
    return F.coalesce(F.floor(minute_index(ts) / F.lit(chunk_minutes)), F.lit(NULL_CHUNK))


_COMBINE = {
    "sum": lambda off, loc: F.when(off.isNull() & loc.isNull(), F.lit(None)).otherwise(
        F.coalesce(off, F.lit(0.0)) + F.coalesce(loc, F.lit(0.0))
    ),
    "max": lambda off, loc: F.greatest(off, loc),
    "count": lambda off, loc: F.coalesce(off, F.lit(0)) + F.coalesce(loc, F.lit(0)),
}

_AGG = {"sum": F.sum, "max": F.max, "count": F.count}


def running_aggregate(
    df: DataFrame,
    order: str,
    measures: Mapping[str, tuple[str, str]],
    *,
    series: str = SERIES,
    chunk: str = CHUNK,
    next_order: str | None = None,
    prev_order: str | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running aggregates per series, ordered by ``order`` (NULLs first).

    ``measures`` maps an output column to ``(input column, how)`` with ``how``
    one of ``sum``, ``max`` or ``count``. Each output is the aggregate over the
    rows of the same series whose ``order`` is at most this row's, ties
    included. ``series`` and ``chunk`` must be non-NULL; ``chunk`` must not
    decrease as ``order`` grows within a series.

    If ``next_order`` is given, it names a column holding the ``order`` value
    of the next row of the series (the next larger value, or the same value
    for all but one of a group of tied rows), NULL for the last row.
    ``prev_order`` likewise names a column for the ``order`` value of the
    previous row: the next smaller value (or a tied one), NULL for the first.
    ``previous`` maps output columns to input columns whose values are taken
    from that same previous row (the last one of the previous non-empty chunk
    for the first row of a chunk); among tied rows the order is arbitrary.
    """
    previous = dict(previous or {})
    if prev_order is not None:
        previous[prev_order] = order
    # One exchange on (series, chunk) serves the local window, the chunk
    # summary and the join back, so the rows are shuffled once here.
    df = df.repartition(series, chunk)
    w_local = Window.partitionBy(series, chunk).orderBy(F.col(order).asc_nulls_first())
    frame = w_local.rangeBetween(Window.unboundedPreceding, Window.currentRow)

    local_cols = [_AGG[how](F.col(src)).over(frame).alias(f"__loc_{out}") for out, (src, how) in measures.items()]
    if next_order is not None:
        local_cols += [
            F.lead(F.col(order)).over(w_local).alias("__lead"),
            F.lead(F.lit(True), 1, False).over(w_local).alias("__has_next"),
        ]
    if previous:
        local_cols += [F.lag(F.col(src)).over(w_local).alias(f"__lag_{out}") for out, src in previous.items()]
        local_cols.append(F.lag(F.lit(True), 1, False).over(w_local).alias("__has_prev"))
    local = df.select("*", *local_cols)

    chunk_cols = [_AGG[how](F.col(src)).alias(f"__tot_{out}") for out, (src, how) in measures.items()]
    if next_order is not None:
        chunk_cols.append(F.min(F.col(order)).alias("__first"))
    if previous:
        last_row = F.struct(*[F.col(src).alias(out) for out, src in previous.items()])
        chunk_cols.append(F.max_by(last_row, F.struct(F.col(order))).alias("__last"))
    chunks = df.groupBy(series, chunk).agg(*chunk_cols)

    w_chunks = Window.partitionBy(series).orderBy(F.col(chunk))
    earlier = w_chunks.rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [
        (_AGG["sum"] if how in ("sum", "count") else _AGG[how])(F.col(f"__tot_{out}")).over(earlier).alias(f"__off_{out}")
        for out, (src, how) in measures.items()
    ]
    if next_order is not None:
        offset_cols.append(F.lead(F.col("__first")).over(w_chunks).alias("__next_first"))
    if previous:
        offset_cols.append(F.lag(F.col("__last")).over(w_chunks).alias("__prev_last"))
    offsets = chunks.select(series, chunk, *offset_cols)

    joined = local.join(offsets, on=[series, chunk], how="inner")
    out_cols = {
        out: _COMBINE[how](F.col(f"__off_{out}"), F.col(f"__loc_{out}")) for out, (src, how) in measures.items()
    }
    if next_order is not None:
        out_cols[next_order] = F.when(F.col("__has_next"), F.col("__lead")).otherwise(F.col("__next_first"))
    for out in previous:
        out_cols[out] = F.when(F.col("__has_prev"), F.col(f"__lag_{out}")).otherwise(F.col(f"__prev_last.{out}"))
    helper = [c for c in joined.columns if c.startswith("__")]
    return joined.withColumns(out_cols).drop(*helper)
