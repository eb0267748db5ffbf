"""Checks before a release: patients whom a few attributes single out, and raw patient numbers that slipped through."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake.plans.extract import NODE_PATIENT
from cohortlake.schemas import quote
from cohortlake.sinks.delimited import write_tables

ATTRIBUTES = ["gender", "race", "ethnicity", "disease", "prior_drugs"]


def attribute_sets(patients: DataFrame) -> DataFrame:
    """One row per patient and non-empty set of attributes, with a digest of the patient's values in them.

    Digests are short whatever the values are, and don't compress. So the size by which Spark judges whether a table can be
    sent to every task is also about what that table takes in memory.
    """
    # Each value begins with its length, so joined values can't be mistaken for others.
    values = [F.coalesce(F.concat(F.length(a).cast("string"), F.lit("="), F.col(a)), F.lit("-")) for a in ATTRIBUTES]
    sets = F.array(*[
        F.struct(
            F.lit(chosen).alias("chosen"),
            F.unhex(F.md5(F.concat(*[v for i, v in enumerate(values) if chosen >> i & 1]))).alias("shared"),
        )
        for chosen in range(1, 1 << len(ATTRIBUTES))
    ])
    return patients.select("source_id", F.xxhash64(*values).alias("row"), F.explode(sets).alias("s")).select("source_id", "row", "s.*")


def flag_identifying_cases(cases: DataFrame, k: int = 5) -> DataFrame:
    """Patients whom fewer than ``k`` patients resemble, with the smallest sets of attributes that show it.

    ``cases`` has source_id and the attributes. Rows equal in all of these are one patient, however many arms list it.
    Values compare as exact text, and two nulls are equal. A set is reported if no smaller part of it is; ``patients``
    counts those who share its values, the patient included.
    """
    shown = attribute_sets(cases.select("source_id", *ATTRIBUTES).distinct())
    few = shown.groupBy("chosen", "shared").agg(F.count("*").alias("patients")).filter(F.col("patients") < k)
    found = shown.join(few, ["chosen", "shared"]).groupBy("source_id", "row").agg(F.collect_list(F.struct("chosen", "patients")).alias("found"))
    smallest = F.filter("found", lambda s: ~F.exists(
        "found", lambda part: (part["chosen"] != s["chosen"]) & (part["chosen"].bitwiseAND(s["chosen"]) == part["chosen"])
    ))
    names = F.array_compact(F.array(*[F.when(F.col("s.chosen").bitwiseAND(F.lit(1 << i)) != 0, a) for i, a in enumerate(ATTRIBUTES)]))
    return found.select("source_id", F.explode(smallest).alias("s")).select(
        "source_id", F.array_join(names, ", ").alias("attributes"), "s.patients"
    )


def leaks(value: Column, number: Column) -> Column:
    """Whether one of the longest unbroken runs of digits in a value is the number. Null never leaks."""
    return F.coalesce(F.array_contains(F.split(value.cast("string"), "[^0-9]+"), number), F.lit(False))


def _sorted_out(frame: DataFrame, path: str) -> None:
    """Write rows to release below ``held=false`` and leaking ones, with the number and the columns, below ``held=true``."""
    columns = [c for c in frame.columns if c != NODE_PATIENT]
    where = F.array_compact(F.array(*[F.when(leaks(F.col(quote(c)), F.col(NODE_PATIENT)), F.lit(c)) for c in columns]))
    marked = frame.withColumn("_leaks", where).withColumn("held", F.size("_leaks") > 0)
    marked.withColumn(NODE_PATIENT, F.when(F.col("held"), F.col(NODE_PATIENT))).write.partitionBy("held").parquet(path)


def screen_release(spark: SparkSession, tables: dict[str, DataFrame], out: str, concurrent: int = 4) -> DataFrame:
    """Look in every value of the tables for the number of the patient that its row is about, and set such rows aside.

    Each table carries that number in an extra column. Rows go to ``<out>/<table>/held=false`` without it, and leaking ones
    to ``held=true``, which is for internal use. Returns per table and column the rows, the leaking rows and their patients,
    also where nothing leaks.
    """
    write_tables({table: partial(_sorted_out, frame, f"{out}/{table}") for table, frame in tables.items()}, concurrent)
    parts = []
    for table, frame in tables.items():
        columns = [(c,) for c in frame.columns if c != NODE_PATIENT]
        added = [T.StructField("_leaks", T.ArrayType(T.StringType())), T.StructField("held", T.BooleanType())]
        schema = T.StructType([*frame.schema.fields, *added])
        rows = spark.read.schema(schema).parquet(f"{out}/{table}")
        found = rows.filter("held").select(NODE_PATIENT, F.explode("_leaks").alias("column_name")).groupBy("column_name").agg(
            F.count("*").alias("leaking_rows"), F.countDistinct(NODE_PATIENT).alias("patients")
        )
        every = spark.createDataFrame(columns, "column_name string").crossJoin(rows.agg(F.count("*").alias("rows")))
        parts.append(every.join(found, "column_name", "left").select(
            F.lit(table).alias("table"), "column_name", "rows",
            *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("leaking_rows", "patients")],
        ))
    return reduce(DataFrame.unionByName, parts)
