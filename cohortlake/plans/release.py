"""Releasing loader tables without dangling links: a row goes out only when its whole chain of parents does."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.plans.harmonize import blank_to_null, c
from cohortlake.sinks import delimited

HELD = "held_reason"
NO_KEY, NO_PARENT = "no_key", "no_parent"


def link_of(columns: list[str], tables: list[str]) -> tuple[str, str, str] | None:
    """(column, parent table, parent's key) of the column named '<parent>.<key>', if a table has one."""
    for column in columns:
        parent, dot, key = column.partition(".")
        if dot and parent in tables:
            return column, parent, key
    return None


def judge(rows: DataFrame, link: str, parent_keys: DataFrame) -> DataFrame:
    """Rows with why they are held back: no link, no released parent of that key, or null when they go out."""
    matched = rows.join(parent_keys.select(F.col(parent_keys.columns[0]).alias("_parent")).distinct(), c(link) == F.col("_parent"), "left")
    reason = F.when(c(link).isNull(), NO_KEY).when(F.col("_parent").isNull(), NO_PARENT)
    return matched.withColumn(HELD, reason).drop("_parent")


def release_tables(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write ``<out>/released/<table>.tsv`` and the held rows, and count both per table.

    ``tables`` lists parents before their children. Tables without a parent among them are released whole.
    Every table is judged once and written; its children then read the released keys from there. Held rows
    lie under ``<out>/held``, one folder per table, with the reason and the row as JSON.
    """
    counts = []
    for table, frame in tables.items():
        rows, link = blank_to_null(frame), link_of(frame.columns, list(tables))
        if link is None:
            judged = rows.withColumn(HELD, F.lit(None).cast("string"))
        else:
            column, parent, key = link
            released = spark.read.parquet(f"{out}/judged/{parent}").filter(F.col(HELD).isNull())
            judged = judge(rows, column, released.select(c(key).alias("key")))
        judged.write.mode("errorifexists").parquet(f"{out}/judged/{table}")
        judged = spark.read.parquet(f"{out}/judged/{table}")
        delimited.write_table(judged.filter(F.col(HELD).isNull()), f"{out}/released/{table}.tsv", "\t", frame.columns)
        judged.filter(F.col(HELD).isNotNull()).select(
            F.col(HELD).alias("reason"), F.to_json(F.struct(*[c(name) for name in frame.columns])).alias("row")
        ).write.mode("errorifexists").parquet(f"{out}/held/table={table}")
        counts.append(judged.agg(
            F.count("*").alias("rows"),
            F.count_if(F.col(HELD).isNull()).alias("released"),
            F.count_if(F.col(HELD) == NO_KEY).alias("held_no_key"),
            F.count_if(F.col(HELD) == NO_PARENT).alias("held_no_parent"),
        ).select(F.lit(table).alias("table"), "*"))
    return reduce(DataFrame.unionByName, counts)
