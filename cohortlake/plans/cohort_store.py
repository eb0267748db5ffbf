"""A stored cohort of extractable patients, and its upkeep as enrolments, documents and mappings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake import session
from cohortlake.plans.cohort import kept_pairs
from cohortlake.stores import BucketStore

PSN = "patientSequenceNumber"
KEY = ["entry_index", "arm_pos", PSN]
COHORT = T.StructType().add("entry_index", "integer").add("arm_pos", "integer").add(PSN, "string").add("outcome", "string")


def cohort_store(spark: SparkSession, path: str, buckets: int = 64) -> BucketStore:
    """The stored cohort below a folder: one row per listing and patient, with the outcome. For internal use."""
    return BucketStore(spark, path, COHORT, [PSN], buckets)


def cohort_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pairs that differ between two cohorts: 'added', 'removed' (outcome null) or 'changed', with the new outcome."""
    before = old.select(*KEY, F.struct("outcome").alias("old"))
    after = new.select(*KEY, F.struct("outcome").alias("new"))
    action = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.col("old") != F.col("new"), "changed")
    return before.join(after, KEY, "full_outer").select(*KEY, action.alias("action"), F.col("new.outcome").alias("outcome")).filter(
        "action is not null"
    )


def refresh_cohort(pairs: DataFrame, store: BucketStore) -> DataFrame:
    """Make the stored cohort equal to the kept ones of ``pairs``, and tell which pairs that added, removed or changed.

    Only the buckets of patients in those pairs are rewritten. A run that stops before the end leaves the stored cohort
    as it was; one that follows without new data reports and writes nothing.
    """
    spark, old = pairs.sparkSession, store.read()
    with session.private_folder(spark) as private:
        kept_pairs(pairs).select(COHORT.names).write.parquet(f"{private}/current")
        current = spark.read.schema(COHORT).parquet(f"{private}/current")
        touched = store.touched(cohort_changes(old, current))
        before = store.read(touched)
        if touched:
            store.replace(current, touched)
    return cohort_changes(before, store.read(touched))
