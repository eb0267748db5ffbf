"""Balanced shards of documents whose equal texts stay together, by longest-processing-time scheduling."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlake.llm.components import stored

BUNDLES_PER_SHARD = 256
ROW_OVERHEAD = 16
ROWS_PER_CELL = 100_000


def schedule(loads: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Shard of each (unit, size): the largest unit first, always to the least-loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for unit, size in sorted(loads, key=lambda u: (-u[1], u[0])):
        load, shard = heapq.heappop(heap)
        placed[unit] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def assign_shards(
    spark: SparkSession, docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: id, size (UTF-8 bytes and a row's overhead), text_crc32, shard and slot.

    Documents of equal text form a group that stays in one shard; a null text counts as an empty one. Groups
    larger than a 256th of a shard are scheduled one by one; smaller ones are first dealt into 256
    bundles per shard by the hash of their text. So the scheduler sees at most 512 units per shard,
    however many documents there are, and shard sizes differ by little more than a bundle unless a
    single group outweighs a shard. Slots number the rows of a shard from 0 without gaps, in an order
    that the ids and texts decide; each window sorts a small cell of a shard, never a whole one.
    An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = stored(spark, docs.select(
        F.col(id_column).cast("long").alias("id"),
        (F.octet_length(text).cast("long") + ROW_OVERHEAD).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_a"),
        F.xxhash64(F.lit(1), text).alias("text_b"),
    ), "sizes")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    bundles = shards * BUNDLES_PER_SHARD
    groups = rows.groupBy("text_a", "text_b").agg(F.sum("size").alias("size"))
    large = groups.filter(F.col("size") * bundles > total).select("text_a", "text_b", "size").collect()
    large_units = spark.createDataFrame(
        [(r.text_a, r.text_b, bundles + i) for i, r in enumerate(sorted(large))],
        "text_a long, text_b long, large_unit long",
    )
    unit = F.coalesce("large_unit", F.pmod("text_a", F.lit(bundles)))
    units = rows.join(F.broadcast(large_units), ["text_a", "text_b"], "left").withColumn("unit", unit)
    loads = units.groupBy("unit").agg(F.sum("size").alias("size")).collect()
    placed = spark.createDataFrame(
        list(schedule([(r.unit, r.size) for r in loads], shards).items()), "unit long, shard int"
    )
    cells = count // (shards * ROWS_PER_CELL) + 8
    in_shards = units.join(F.broadcast(placed), "unit").withColumn(
        "cell", F.pmod(F.xxhash64("id", "text_a"), F.lit(cells))
    )
    return _with_slots(in_shards).select(F.col("id").alias(id_column), "size", "text_crc32", "shard", "slot")


def _with_slots(rows: DataFrame) -> DataFrame:
    counts = rows.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "cell").orderBy("id", "text_a", "text_b")
    numbered = rows.withColumn("place", F.row_number().over(within))
    return numbered.join(starts, ["shard", "cell"]).withColumn(
        "slot", (F.col("start") + F.col("place") - 1).cast("long")
    )

