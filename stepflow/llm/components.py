"""Connected components of a link table, by shuffles only."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stepflow.llm.scratch import discard, stored


def _toward_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among it and them.

    Pairs are (a, b) with a > b. With larger_only, only neighbours above the node move; else only
    the node and its smaller neighbours do. Alternating both keeps components and ends in stars.
    """
    if larger_only:
        sides = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = links
    least = sides.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = sides.join(least, "a")
    if larger_only:
        pairs = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        pairs = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", F.col("low").alias("b")))
    return pairs.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every node in links (a, b), where component is the smallest id reachable.

    Self-links and links with a NULL end are ignored. The links may hold repeats and come in any
    direction. Every pass costs a few shuffles of the link table, and the number of passes grows
    with the logarithm of the longest chain.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("ok"))
    now = stored(pairs.where("ok").select("a", "b").distinct(), "links")
    mark = F.expr("struct(count(*), bit_xor(xxhash64(a, b)), bit_xor(xxhash64(b, a, 1)))").alias("mark")
    seen = now.select(mark).first()
    while True:
        after = stored(_toward_smallest(_toward_smallest(now, True), False), "links")
        discard(now)
        now, found = after, after.select(mark).first()
        if found == seen:
            break
        seen = found
    roots = now.select(F.col("b").alias("id")).distinct()
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots.select("id", F.col("id").alias("component")))
