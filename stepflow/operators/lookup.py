"""Point-in-segment lookup: which segment of a series covers a given instant.

Spark has no as-of or range join. A band join on a time bucket would compare
every probe with every segment of the bucket; instead the probes are unioned
into the segment rows and a running ``max`` of ``struct(start, end, payload)``
(the skew-safe prefix scan) carries the latest segment started at or before
each probe. Segments of a series must not overlap (zero-length ones are
dropped first), so that segment is the only candidate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepflow.operators.prefix import CHUNK, DEFAULT_CHUNK_MINUTES, SERIES, running_aggregate, time_chunk


def covering_value(
    segments: DataFrame,
    probes: DataFrame,
    value: str,
    *,
    start: str = "starttime",
    end: str = "endtime",
    at: str = "_at",
    out: str = "covering",
    chunk_minutes: int = DEFAULT_CHUNK_MINUTES,
) -> DataFrame:
    """Add ``out`` to every probe: ``value`` of the segment covering ``at``.

    ``segments`` has columns ``_series``, ``start``, ``end`` (NULL means open
    ended) and ``value``; a segment covers ``t`` when ``start <= t < end``.
    ``probes`` has ``_series``, a non-NULL ``at`` and any other columns, which
    are kept. ``out`` is NULL when no segment covers the instant.
    """
    seg = segments.filter(
        F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) > F.col(start)))
    ).select(
        F.col(SERIES),
        F.col(start).alias("_t"),
        F.struct(F.col(start).alias("s"), F.col(end).alias("e"), F.col(value).alias("v")).alias("_seg"),
    )
    probe_cols = [c for c in probes.columns if c not in (SERIES,)]
    probe_rows = probes.select(F.col(SERIES), F.col(at).alias("_t"), F.struct(*probe_cols).alias("_probe"))
    union = seg.withColumn("_probe", F.lit(None).cast(probe_rows.schema["_probe"].dataType)).unionByName(
        probe_rows.withColumn("_seg", F.lit(None).cast(seg.schema["_seg"].dataType))
    )
    union = union.withColumn(CHUNK, time_chunk(F.col("_t"), chunk_minutes))
    scanned = running_aggregate(union, order="_t", measures={"_last": ("_seg", "max")})
    hit = scanned.filter(F.col("_probe").isNotNull())
    last = F.col("_last")
    covers = last.isNotNull() & (last["e"].isNull() | (F.col("_t") < last["e"]))
    return hit.select(
        F.col(SERIES),
        *[F.col(f"_probe.{c}").alias(c) for c in probe_cols],
        F.when(covers, last["v"]).alias(out),
    )
