"""Keeping the current-document table up to date while documents land continuously.

Each micro-batch keeps, per patient, its newest fetch in the batch and merges it into the stored table (newest
fetch wins). Only the buckets of the batch's patients are rewritten. The batch's number is that of the update. After
a stop the query replays the batch that Spark's checkpoint does not list; if the table already has its update,
nothing happens, so nothing is lost or applied twice. Late rows are never dropped: a row older than the stored fetch
simply loses the merge. No watermark is needed because the state is the table itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortlake.plans.documents import merge_documents, split_usable, unusable_reason
from cohortlake.stores import BucketStore

PSN = "patientSequenceNumber"


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored documents, one per patient. They name patients by number, so the table is for internal use."""
    return BucketStore(spark, store).read()


def apply_batch(batch: DataFrame, batch_id: int, store: str, columns: list[str], buckets: int = 64) -> None:
    """Merge one micro-batch into the store as update ``batch_id``.

    Records without a patient number or a time of fetching are set aside below ``<store>/quarantine``, with the reason.
    """
    spark, incoming = batch.sparkSession, batch.select(PSN, "fetched_at", *columns)
    table = BucketStore(spark, store, incoming.schema, [PSN], buckets)
    if batch_id <= table.version:
        return
    usable, unusable = split_usable(incoming)
    # One pass over the keys finds the buckets and whether there is anything to set aside.
    touched = table.touched(incoming, unusable_reason().isNull())
    if None in touched:
        touched.remove(None)
        unusable.write.parquet(f"{table.path}/quarantine/{batch_id:012d}-{uuid.uuid4().hex[:8]}")
    table.replace(merge_documents(table.read(touched), usable).drop("action"), touched, batch_id)


def keep_current(stream: DataFrame, store: str, checkpoint: str, columns: list[str] | None = None,
                 trigger_once: bool = False) -> StreamingQuery:
    """Start a streaming query that keeps ``store`` equal to the newest fetch per patient seen so far."""
    if columns is None:
        columns = [c for c in stream.columns if c not in (PSN, "fetched_at")]
    writer = (
        stream.writeStream.foreachBatch(lambda df, batch_id: apply_batch(df, batch_id, store, columns))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_pairs(spark: SparkSession, store: str) -> DataFrame:
    """(patientSequenceNumber, fetched_at) of the stored documents."""
    return read_store(spark, store).select(PSN, "fetched_at")


def stream_documents(spark: SparkSession, landing: str, ddl: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of Parquet document files landing in a folder, in arrival order, a few files per batch."""
    from cohortlake import schemas

    return (
        spark.readStream.schema(schemas.struct_type(ddl)).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    )


def apply_document_batch(spark: SparkSession, store: str, batch: DataFrame, batch_id: int,
                         columns: list[str] | None = None) -> DataFrame:
    """Merge one landed batch of fetches into the store outside a stream (same versioning rules).

    The batch id numbers the update, so re-applying a batch after a stop never duplicates or rolls back documents.
    """
    if columns is None:
        columns = [c for c in batch.columns if c not in (PSN, "fetched_at")]
    apply_batch(batch, batch_id, store, columns)
    return read_store(spark, store)
