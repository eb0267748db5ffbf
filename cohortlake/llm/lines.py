"""Removal of boilerplate lines: lines that spread over many sites.

Everything runs on Spark's own expressions. HyperLogLog sketches of the sites per line hash say how far a
line spreads; only lines whose estimate lies near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.components import stored

MIN_SITES = 5
#: Estimates within this share of the threshold are replaced by exact counts.
NEAR = 0.25
SKETCH_BITS = 10
#: A text of which widespread lines make up more says nothing about where boilerplate occurs.
MAX_SHARED = 0.5
#: A line's rows are dealt to so many tasks before its sketches merge.
SALTS = 16


def trimmed(line: Column) -> Column:
    """A line without the white space around it."""
    return F.btrim(line, F.lit(" \t\r\x0b\x0c"))


def _lines(texts: DataFrame) -> DataFrame:
    """(key, site, line, share): the distinct lines of every text as hashes, with their share of its characters.

    Lines are cut, hashed and measured once per text. An inner explode would do it again to skip texts without lines.
    """
    lines = F.array_remove(F.array_distinct(F.transform(F.split("text", "\n"), trimmed)), "")
    hashed = F.transform("lines", lambda t: F.struct(F.xxhash64(t).alias("line"), F.length(t).alias("chars")))
    return texts.select("key", "site", lines.alias("lines")).select(
        "key", "site", F.length(F.array_join("lines", "")).alias("chars"), hashed.alias("lines")
    ).select("key", "site", "chars", F.explode_outer("lines").alias("t")).filter("t is not null").select(
        "key", "site", "t.line", (F.col("t.chars") / F.col("chars")).cast("float").alias("share")
    )


def widespread_lines(spark: SparkSession, carried: DataFrame, min_sites: int) -> DataFrame:
    """(line, sites) of all lines in the table (line, site) that are on at least ``min_sites`` sites."""
    estimates = stored(spark, carried.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites")
    ).filter(F.col("sites") >= min_sites * (1 - NEAR)), "spread")
    clear = estimates.filter(F.col("sites") > min_sites * (1 + NEAR))
    near = estimates.filter(F.col("sites") <= min_sites * (1 + NEAR)).select("line")
    exact = carried.groupBy("line", "site").agg(F.count("*").alias("n")).join(near, "line", "left_semi").groupBy(
        "line"
    ).agg(F.count("*").alias("sites"))
    return clear.union(exact.filter(F.col("sites") >= min_sites))


def without_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, min_sites: int = MIN_SITES, text_column: str = "text",
    site_column: str = "source", count_column: str | None = "removed_lines",
) -> DataFrame:
    """The documents without the lines that at least ``min_sites`` sites carry beside text of their own.

    All columns stay, and ``count_column``, if one is named, says how many lines a text lost; a column of that
    name is replaced. Lines are compared without the white space around them, and empty lines stay. Copies of
    one text on many sites make all of its lines widespread, so texts that consist of such lines by more than half do
    not count as carriers. What the others show to be boilerplate leaves every text, whatever is left of
    it. Rows without a site count as one site together. Null texts stay null, repeated rows are treated
    alike, and an empty table gives no rows.

    Lines of a single site, the vast majority, leave after a plain aggregation. The rest are dealt out with
    a salt, so a line that a third of all texts share reaches the merge as a few sketches.
    """
    key = F.xxhash64(site_column, text_column)
    lines = _lines(docs.select(key.alias("key"), F.xxhash64(site_column).alias("site"), F.col(text_column).alias("text")))
    several = stored(spark, lines.groupBy("line").agg(
        F.min("site").alias("low"), F.max("site").alias("high")
    ).filter("low < high").select("line"), "lines")
    salted = several.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    carried = stored(spark, lines.withColumn("salt", F.pmod("key", F.lit(SALTS)).cast("int")).join(
        salted, ["line", "salt"], "left_semi"
    ).drop("salt"), "lines")

    spread = widespread_lines(spark, carried, min_sites).select("line")
    shared = stored(spark, carried.join(spread, "line", "left_semi").distinct(), "lines")
    carriers = shared.groupBy("key").agg(F.sum("share").alias("share")).filter(F.col("share") <= MAX_SHARED)
    beside_own = stored(spark, shared.join(carriers.select("key"), "key", "left_semi"), "lines")
    boilerplate = widespread_lines(spark, beside_own, min_sites).select("line")
    per_text = shared.join(boilerplate, "line", "left_semi").groupBy("key").agg(F.collect_set("line").alias("drop"))

    text = F.col(f"d.{text_column}")
    kept = F.filter(F.split(text, "\n"), lambda t: ~F.array_contains(F.col("p.drop"), F.xxhash64(trimmed(t))))
    changed = F.col("p.drop").isNotNull()
    marked = docs.withColumn("text_key_", key).alias("d").join(per_text.alias("p"), F.col("d.text_key_") == F.col("p.key"), "left")
    rest = marked.select(*[F.col(f"d.`{c}`") for c in docs.columns], F.when(changed, kept).alias("kept_lines_"))
    if count_column:
        lost = F.size(F.split(text_column, "\n")) - F.size("kept_lines_")
        rest = rest.withColumn(count_column, F.when(F.col("kept_lines_").isNotNull(), lost).otherwise(0))
    return rest.withColumn(
        text_column, F.coalesce(F.array_join("kept_lines_", "\n"), text_column)
    ).drop("kept_lines_")
