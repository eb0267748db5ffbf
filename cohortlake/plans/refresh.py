"""Incremental extraction: replace only changed patients' rows in stored node tables.

Per-patient node tables are stored as Parquet with a hash of each row's patient, partitioned by a bucket of
it. A refresh lists the kept patients whose current document arrived at or after a cutoff, extracts those
patients alone, and writes a new store version: the base without their rows, and their new rows. The base is
never modified, so a refresh that stops half-way is simply run again into the same target and ends with the
same tables.
"""

from __future__ import annotations

import datetime as _dt
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake import schemas, session
from cohortlake.plans import cohort, extract, jobs
from cohortlake.plans.documents import refresh_changed_patients, split_at
from cohortlake.settings import DEFAULT, Settings
from cohortlake.sinks.delimited import write_tables
from cohortlake.sources.projection import NODE_PATHS

PSN = "patientSequenceNumber"
NODE_BUCKET, NODE_PATIENT = extract.NODE_BUCKET, extract.NODE_PATIENT
PER_PATIENT_TABLES = list(NODE_PATHS)


def _patient_hash(psn: Column) -> Column:
    return F.xxhash64(psn)


def _stored_pairs(spark: SparkSession, inputs: jobs.Inputs, s: Settings, buckets: int, private: str) -> DataFrame:
    """Cohort pairs with the store columns, decided once and read back."""
    pairs = cohort.cohort_pairs(
        inputs.arm_config, inputs.arm_docs, inputs.enrolment_records, inputs.patient_docs, inputs.id_mapping,
        s.cipher_key,
    ).withColumn(NODE_PATIENT, _patient_hash(F.col(PSN)))
    pairs = pairs.withColumn(NODE_BUCKET, F.pmod(NODE_PATIENT, F.lit(buckets)).cast("int"))
    pairs.write.mode("errorifexists").parquet(f"{private}/cohort")
    return spark.read.parquet(f"{private}/cohort")


def _node_frames(spark: SparkSession, inputs: jobs.Inputs, docs: DataFrame, pairs: DataFrame, s: Settings,
                 private: str) -> dict[str, DataFrame]:
    """Node tables of the kept pairs given; their patients' current documents are written once for all tables."""
    patients = cohort.kept_pairs(pairs).select(PSN).distinct()
    documents = jobs.write_current_documents(spark, docs, patients, private)
    frames = jobs.node_frames(jobs.stored_documents(spark, pairs, documents), inputs, s)
    return {t: frames[t] for t in PER_PATIENT_TABLES}


def _write(frames: dict[str, DataFrame], path: str, s: Settings) -> None:
    write_tables({
        table: partial(frame.write.mode("overwrite").partitionBy(NODE_BUCKET).parquet, f"{path.rstrip('/')}/{table}")
        for table, frame in frames.items()
    }, s.concurrent_writes)


def write_node_store(spark: SparkSession, inputs: jobs.Inputs, path: str, s: Settings = DEFAULT,
                     buckets: int = 64) -> None:
    """Write every per-patient node table under ``path/<table>``, partitioned by patient bucket."""
    private = session.work_dir(spark, "private")
    try:
        pairs = _stored_pairs(spark, inputs, s, buckets, private)
        _write(_node_frames(spark, inputs, inputs.patient_docs, pairs, s, private), path, s)
    finally:
        session.remove_own(spark, private)


def read_node_store(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The stored tables; one without any row has no data file, so all are read with their declared columns."""
    return {
        t: spark.read.schema(schemas.node_schema(t).add(NODE_PATIENT, "long").add(NODE_BUCKET, "integer")).parquet(f"{path.rstrip('/')}/{t}")
        for t in PER_PATIENT_TABLES
    }


def refresh_node_store(spark: SparkSession, inputs: jobs.Inputs, base: str, target: str, cutoff: _dt.datetime,
                       s: Settings = DEFAULT, buckets: int = 64) -> DataFrame:
    """Write ``target``: ``base`` with the node rows of patients changed since ``cutoff`` replaced.

    Returns the changed patients (as refresh_changed_patients lists them).
    """
    changed_path = session.work_dir(spark, "changed-patients")
    private = session.work_dir(spark, "private")
    try:
        pairs = _stored_pairs(spark, inputs, s, buckets, private)
        refresh_changed_patients(
            cohort.kept_pairs(pairs), inputs.patient_docs.select(PSN, "fetched_at"), cutoff
        ).write.mode("errorifexists").parquet(changed_path)
        changed = spark.read.parquet(changed_path)
        hashes = changed.select(_patient_hash(F.col(PSN)).alias(NODE_PATIENT)).distinct()
        # What a changed patient has now was fetched since the cutoff, so older documents need no reading.
        _, recent = split_at(inputs.patient_docs, cutoff)
        fresh = _node_frames(spark, inputs, recent, pairs.join(hashes, NODE_PATIENT, "left_semi"), s, private)
        stored = read_node_store(spark, base)
        _write({t: stored[t].join(hashes, NODE_PATIENT, "left_anti").unionByName(fresh[t]) for t in fresh}, target, s)
    finally:
        session.remove_own(spark, private)
    return changed
