"""Current-document store (batch and streaming, with restarts) and the text-format readers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter
from cohortlake.plans.documents import current_documents
from cohortlake.session import work_dir
from cohortlake.stores import BucketStore
from cohortlake.streaming import current_documents as store

UTC = dt.timezone.utc
DDL = "patientSequenceNumber string, fetched_at timestamp, doc string"


def fetches(spark, rows):
    return spark.createDataFrame(rows, DDL)


def pairs(df):
    return Counter((r["patientSequenceNumber"], r["fetched_at"], r["doc"]) for r in df.collect())


def test_reapplying_a_batch_changes_nothing(spark):
    t0 = dt.datetime(2025, 1, 1, tzinfo=UTC)
    first = fetches(spark, [("a", t0, "a1"), ("b", t0, "b1")])
    second = fetches(spark, [("a", t0 + dt.timedelta(days=2), "a2"), ("a", t0 + dt.timedelta(days=1), "late"),
                             ("c", t0, "c1"), ("c", t0, "c1")])
    path = work_dir(spark, "test-store")
    store.apply_document_batch(spark, path, first, 0)
    after = pairs(store.apply_document_batch(spark, path, second, 1))
    again = pairs(store.apply_document_batch(spark, path, second, 1))
    assert after == again
    expected = pairs(current_documents(first.unionByName(second), ["doc"]).drop("deliveries"))
    assert after == expected
    # A late, older fetch never replaces a newer stored one.
    stale = fetches(spark, [("a", t0, "a-stale")])
    assert pairs(store.apply_document_batch(spark, path, stale, 2)) == expected


def test_whole_documents_by_bucket_and_a_quarantine(spark):
    t0 = dt.datetime(2025, 1, 1, tzinfo=UTC)
    path = work_dir(spark, "test-store")
    everyone = fetches(spark, [(f"p{i}", t0, f"doc{i}") for i in range(200)] + [(None, t0, "nobody"), ("p1", None, "never")])
    store.apply_document_batch(spark, path, everyone, 0)
    before = dict(BucketStore(spark, path).folders)
    store.apply_document_batch(spark, path, fetches(spark, [("p7", t0 + dt.timedelta(days=1), "new")]), 1)
    after = BucketStore(spark, path).folders
    assert len(before) > 1 and sum(after[b] != before[b] for b in before) == 1
    assert {r["doc"] for r in store.read_store(spark, path).collect()} == {f"doc{i}" for i in range(200) if i != 7} | {"new"}
    set_aside = spark.read.option("recursiveFileLookup", "true").parquet(f"{path}/quarantine").collect()
    assert {(r["doc"], r["reason"]) for r in set_aside} == {("nobody", "no_patient_number"), ("never", "no_fetch_time")}


def test_a_batch_is_read_once_for_its_keys_and_once_for_its_documents(spark):
    t0 = dt.datetime(2025, 1, 1, tzinfo=UTC)
    read, path = spark.sparkContext.accumulator(0), work_dir(spark, "test-store")

    def counted(row):
        read.add(1)
        return row

    rows = [(f"p{i}", t0, f"doc{i}") for i in range(50)]
    batch = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4).map(counted), DDL)
    store.apply_batch(batch, 0, path, ["doc"])
    assert read.value == 2 * len(rows)
    assert pairs(store.read_store(spark, path)) == pairs(fetches(spark, rows))


def test_batches_without_usable_rows_leave_the_documents_as_they_are(spark):
    t0 = dt.datetime(2025, 1, 1, tzinfo=UTC)
    path = work_dir(spark, "test-store")
    store.apply_document_batch(spark, path, fetches(spark, [("a", t0, "a1")]), 0)
    no_partitions = spark.createDataFrame(spark.sparkContext.emptyRDD(), DDL)
    for number, batch in enumerate([fetches(spark, []), no_partitions, fetches(spark, [(None, None, "nobody")])], 1):
        assert pairs(store.apply_document_batch(spark, path, batch, number)) == pairs(fetches(spark, [("a", t0, "a1")]))
        assert BucketStore(spark, path).version == number
    set_aside = spark.read.option("recursiveFileLookup", "true").parquet(f"{path}/quarantine").collect()
    assert [(r["doc"], r["reason"]) for r in set_aside] == [("nobody", "no_patient_number")]


def test_stream_restarts_from_checkpoint(spark):
    t0 = dt.datetime(2025, 1, 1, tzinfo=UTC)
    base = work_dir(spark, "test-stream")
    landing, path, checkpoint = f"{base}/landing", f"{base}/store", f"{base}/checkpoint"
    batches = [
        [("a", t0 + dt.timedelta(days=3), "a3"), ("b", t0, "b0")],
        [("a", t0 + dt.timedelta(days=1), "a1-late"), ("b", t0, "b0")],
        [("c", t0, "c0"), ("b", t0 + dt.timedelta(days=5), "b5")],
    ]
    everything = []
    for i, rows in enumerate(batches):
        everything += rows
        fetches(spark, rows).coalesce(1).write.parquet(f"{landing}/batch{i}")
        # Each run stops after the files present now; the next run resumes from the checkpoint.
        query = store.keep_current(
            spark.readStream.schema(DDL).option("recursiveFileLookup", "true").parquet(landing),
            path, checkpoint, ["doc"], trigger_once=True,
        )
        query.awaitTermination()
    expected = pairs(current_documents(fetches(spark, everything), ["doc"]).drop("deliveries"))
    assert pairs(store.read_store(spark, path)) == expected
