"""Connected components of a link table, by union-find in each task and star contraction between tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.session import work_dir


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that a lost executor costs no recomputation."""
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a task's links by one link from each node to the smallest node that it can reach."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = parent[x]
        return x

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if root(x) != x]
    yield pa.RecordBatch.from_arrays(
        [pa.array(nodes, pa.int64()), pa.array([root(x) for x in nodes], pa.int64())], ["node", "low"]
    )


def _nearest_low(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("low").alias("least"))


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of the two-column integer link table; component is its smallest node.

    Each round hangs the neighbours of a node on the smallest of them, first from above, then from below,
    until every node hangs directly on the smallest node of its component. The number of rounds grows
    with the logarithm of the longest chain. Nodes without a link do not appear; an empty table gives none.
    """
    a, b = links.columns
    edges = links.select(F.col(a).cast("long").alias("node"), F.col(b).cast("long").alias("low")).dropna()
    edges = stored(spark, edges.mapInArrow(_forest, "node long, low long"), "links")
    while True:
        both = edges.union(edges.select("low", "node"))
        above = both.join(_nearest_low(both), "node").select(
            F.col("low").alias("node"), F.least("node", "least").alias("low"), F.col("node").alias("via")
        ).filter("node > via").select("node", "low").distinct()
        below = above.join(_nearest_low(above), "node")
        hung = below.select(F.explode(F.array(
            F.struct("node", F.col("least").alias("low")), F.struct(F.col("low").alias("node"), F.col("least").alias("low"))
        )).alias("e")).select("e.*").filter("node > low").distinct()
        hung = stored(spark, hung, "links")
        loose = hung.groupBy("node").count().filter("count > 1").select("node").union(
            hung.select("node").join(hung.select(F.col("low").alias("node")), "node", "left_semi")
        )
        edges = hung
        if loose.isEmpty():
            break
    return edges.select("node", F.col("low").alias("component")).union(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
