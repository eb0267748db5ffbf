"""Current documents: the latest fetch per patient, incremental merges and changed-patient detection."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.operators.shape import count_of, latest_per_key

PSN = "patientSequenceNumber"


def current_documents(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per patient, the fetch with the greatest fetched_at, with the number of deliveries.

    columns selects the document columns to carry (all by default). Arrival order, late rows and
    repeated rows do not change the result.
    """
    if columns is None:
        columns = [c for c in docs.columns if c not in (PSN, "fetched_at")]
    return latest_per_key(docs, PSN, "fetched_at", columns)


def newest_fetches(docs: DataFrame, patients: DataFrame) -> DataFrame:
    """When the current document of each of these patients was fetched: null if none of its documents has a time."""
    return docs.groupBy(PSN).agg(F.max("fetched_at").alias("fetched_at")).join(patients, PSN, "left_semi")


def fetched_then(docs: DataFrame, fetches: DataFrame) -> DataFrame:
    """The documents of exactly these fetches (patient and time), with all their copies."""
    then = fetches.select(F.col(PSN).alias("_patient"), F.col("fetched_at").alias("_time"))
    same = (F.col(PSN) == F.col("_patient")) & F.col("fetched_at").eqNullSafe(F.col("_time"))
    return docs.join(then, same, "left_semi")


def unusable_reason() -> Column:
    """What a document lacks to be kept: a patient number or a time of fetching. Null when it has both."""
    return F.when(F.col(PSN).isNull(), "no_patient_number").when(F.col("fetched_at").isNull(), "no_fetch_time")


def split_usable(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents that name a patient and a time of fetching, and those that do not, with the reason."""
    reason = unusable_reason()
    return docs.filter(reason.isNull()), docs.withColumn("reason", reason).filter("reason is not null")


def latest_patient_documents(patient_docs: DataFrame) -> DataFrame:
    """Per patient: fetched_at of the current document, deliveries, and number of biopsies in it."""
    return describe_current(current_documents(patient_docs, ["biopsies"]))


def describe_current(current: DataFrame) -> DataFrame:
    """fetched_at, deliveries and number of biopsies of each document in a current-document table."""
    return current.select(
        PSN, "fetched_at", "deliveries", count_of(F.col("biopsies")).cast("bigint").alias("biopsies")
    )


def latest_assignment_documents(assignment_docs: DataFrame) -> DataFrame:
    """Per patient: fetched_at of the current assignment history, deliveries, number of assignments."""
    return current_documents(assignment_docs, ["patientAssignments"]).select(
        PSN,
        "fetched_at",
        "deliveries",
        count_of(F.col("patientAssignments")).cast("bigint").alias("assignments"),
    )


def merge_documents(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of fetched documents into a current-document table, newest fetch winning.

    stored holds one document per patient (without a deliveries column); the batch may hold several
    fetches per patient and repeats. The result has the stored columns plus action: 'inserted' (new
    patient), 'replaced' (patient present before and in the batch) or 'kept'. Re-applying a batch
    gives the same documents.
    """
    columns = [c for c in stored.columns if c not in (PSN, "fetched_at")]
    incoming = current_documents(batch.select(PSN, "fetched_at", *columns), columns).drop("deliveries")
    old = stored.select(PSN, F.struct("fetched_at", *columns).alias("old"))
    new = incoming.select(PSN, F.struct("fetched_at", *columns).alias("new"))
    merged = old.join(new, PSN, "full_outer")
    take_new = F.col("new").isNotNull() & (F.col("old").isNull() | (F.col("new.fetched_at") >= F.col("old.fetched_at")))
    action = (
        F.when(F.col("old").isNull(), F.lit("inserted"))
        .when(F.col("new").isNotNull(), F.lit("replaced"))
        .otherwise(F.lit("kept"))
    )
    chosen = F.when(take_new, F.col("new")).otherwise(F.col("old"))
    return merged.select(PSN, chosen.alias("doc"), action.alias("action")).select(PSN, "doc.*", "action")


def split_at(docs: DataFrame, cutoff: _dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Rows fetched before the cutoff and rows fetched at or after it."""
    boundary = F.lit(cutoff)
    return docs.filter(F.col("fetched_at") < boundary), docs.filter(F.col("fetched_at") >= boundary)


def merge_actions(stored: DataFrame, batch: DataFrame, merged: DataFrame) -> DataFrame:
    """What a merge did to each patient's document: 'inserted', 'replaced' or 'kept'."""
    old = stored.select(PSN, F.lit(True).alias("was_stored"))
    new = batch.select(PSN, F.lit(True).alias("was_fetched")).distinct()
    action = F.when(F.col("was_stored").isNull(), "inserted").when(F.col("was_fetched"), "replaced").otherwise("kept")
    return merged.select(PSN, "fetched_at").join(old, PSN, "left").join(new, PSN, "left").select(
        PSN, "fetched_at", action.alias("action")
    )


def status_history(docs: DataFrame) -> DataFrame:
    """Per patient, the runs of consecutive fetches with the same status and step, in order.

    Rows equal in patient and fetched_at are copies and count once, before the windows see them.
    """
    state = [F.col("currentPatientStatus").alias("status"), F.col("currentStepNumber").alias("step")]
    fetches = docs.groupBy(PSN, "fetched_at").agg(F.first(F.struct(*state)).alias("state"))
    in_time = Window.partitionBy(PSN).orderBy("fetched_at")
    changed = ~F.lag("state").over(in_time).eqNullSafe(F.col("state"))
    periods = fetches.withColumn("changed", changed.cast("bigint")).withColumn("period", F.sum("changed").over(in_time))
    return periods.groupBy(PSN, "period").agg(
        F.first("state").alias("state"), F.min("fetched_at").alias("valid_from"), F.count("*").alias("fetches")
    ).select(
        PSN, "period", "state.status", "state.step", "valid_from",
        F.lead("valid_from").over(Window.partitionBy(PSN).orderBy("period")).alias("valid_to"), "fetches",
    )


def upsert_patient_documents(patient_docs: DataFrame, cutoff: _dt.datetime, columns: list[str] | None = None) -> DataFrame:
    """The merge of the fetches at or after the cutoff into the current documents from before it."""
    before, batch = split_at(patient_docs, cutoff)
    stored = current_documents(before, columns).drop("deliveries")
    return merge_documents(stored, batch)


def refresh_changed_patients(kept_psns: DataFrame, patient_docs: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """Kept patients whose current document was fetched at or after the cutoff.

    action is 'insert' when the patient had no document before the cutoff, else 'replace'.
    """
    boundary = F.lit(cutoff)
    docs = patient_docs.select(PSN, "fetched_at").join(kept_psns.select(PSN).distinct(), PSN, "left_semi")
    fetches = docs.groupBy(PSN).agg(
        F.max(F.when(F.col("fetched_at") < boundary, F.col("fetched_at"))).alias("previous_fetch"),
        F.max("fetched_at").alias("current_fetch"),
    )
    return fetches.filter(F.col("current_fetch") >= boundary).select(
        PSN,
        "previous_fetch",
        "current_fetch",
        F.when(F.col("previous_fetch").isNull(), F.lit("insert")).otherwise(F.lit("replace")).alias("action"),
    )
