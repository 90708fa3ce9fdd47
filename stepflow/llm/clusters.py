"""Confirm links inside clusters of candidates, in tasks of bounded size.

A cluster is a set of rows that may be linked with each other but with no row outside it. Small
clusters are compared whole. A large one is first compared within two random divisions into blocks,
which joins most of it; then every row outside its main component is compared with all of the cluster.
So no two rows of a cluster stay uncompared unless links already connect them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stepflow.llm.components import connected_components
from stepflow.llm.scratch import stored

BLOCK = 256


def key_runs(batches, key: str):
    """Runs of rows with one key, as tables, from batches that are sorted by it."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = table.column(key).to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for a, b in zip([0, *cuts[:-1]], cuts):
            yield table.slice(a, b - a)
        rest = table.slice(cuts[-1] if len(cuts) else 0)
    if rest is not None and rest.num_rows:
        yield rest


def links_inside(clusters: DataFrame, sketches: DataFrame, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links that connect all rows that are connected by links of their cluster.

    clusters has (id, cluster id), sketches (id, sketch). compare gets a table of task, side, id, sketch
    and component, and returns links (a, b) between rows of one task. It compares side 0 with itself
    and side 1 with side 2; components say what is connected already.
    """
    clusters = clusters.toDF("id", "cluster")
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("long")
    members = stored(clusters.join(sizes, "cluster").join(sketches, "id").withColumn("blocks", blocks), "clusters")
    turns = F.explode(F.when(F.col("blocks") > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
    dealt = members.withColumn("turn", turns).withColumn("block", F.pmod(F.xxhash64("id", "turn"), "blocks"))
    tasks = dealt.select(F.xxhash64("cluster", "turn", "block").alias("task"), F.lit(0).alias("side"), "id", "sketch", F.col("id").alias("component"))
    links = stored(compare(tasks), "links")

    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    joined = large.join(connected_components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    joined = stored(joined.withColumn("block", F.pmod(F.xxhash64("id"), "blocks")), "clusters")
    main = joined.groupBy("cluster", "component").count().groupBy("cluster").agg(F.max(F.struct("count", "component")).alias("main"))
    marked = joined.join(main, "cluster").withColumn("stray", F.col("component") != F.col("main.component"))
    strays = marked.where("stray").groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("long").alias("groups"))
    marked = marked.join(strays, "cluster")
    own = marked.where("stray").withColumn("group", F.pmod(F.xxhash64("id", F.lit(2)), "groups")).withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)")))
    every = marked.withColumn("group", F.explode(F.expr("sequence(0L, groups - 1)")))
    task = F.xxhash64("cluster", "group", "block").alias("task")
    tasks = own.select(task, F.lit(1).alias("side"), "id", "sketch", "component").union(every.select(task, F.lit(2).alias("side"), "id", "sketch", "component"))
    return links.union(compare(stored(tasks, "tasks")))
