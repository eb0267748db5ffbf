"""The bucket store: updates, repeated updates, stopped updates and readers of an earlier state."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from cohortlake import session
from cohortlake.stores import BucketStore

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.LongType())])


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def path(spark):
    return session.work_dir(spark, "test-bucket-store")


def test_only_touched_buckets_are_replaced(spark, path):
    store = BucketStore(spark, path, SCHEMA, ["id"], buckets=8)
    assert rows_of(store.read()) == []
    first = spark.createDataFrame([(f"k{i}", i) for i in range(100)] + [(None, 7)], SCHEMA)
    store.replace(first, list(range(8)))
    before = store.read()
    change = spark.createDataFrame([("k5", -5)], SCHEMA)
    touched = store.touched(change)
    others = {b: f for b, f in store.folders.items() if int(b) not in touched}
    store.replace(store.read(touched).filter("id <> 'k5' or id is null").union(change), touched)
    assert len(touched) == 1 and others.items() <= store.folders.items()
    again = BucketStore(spark, path, SCHEMA, ["id"], buckets=3)
    assert again.buckets == 8 and again.version == 1
    assert rows_of(again.read()) == sorted([(f"k{i}", -5 if i == 5 else i) for i in range(100)] + [(None, 7)], key=repr)
    assert rows_of(before) == rows_of(first)


def test_repeated_and_stopped_updates_change_nothing(spark, path):
    store = BucketStore(spark, path, SCHEMA, ["id"], buckets=2)
    store.replace(spark.createDataFrame([("a", 1)], SCHEMA), [0, 1], version=4)
    store.replace(spark.createDataFrame([("a", 2)], SCHEMA), [0, 1], version=4)
    # What an update leaves that stopped before its listing was written.
    spark.createDataFrame([("a", 3)], SCHEMA).write.parquet(f"{path}/rows-000000000005-stopped/_bucket=0")
    assert rows_of(BucketStore(spark, path, SCHEMA, ["id"]).read()) == [("a", 1)]
    store.replace(store.read().limit(0), [0, 1])
    assert rows_of(BucketStore(spark, path, SCHEMA, ["id"]).read()) == []


def test_two_writers_of_one_version_cannot_both_win(spark, path):
    one, other = (BucketStore(spark, path, SCHEMA, ["id"], buckets=2) for _ in range(2))
    one.replace(spark.createDataFrame([("a", 1)], SCHEMA), [0, 1])
    with pytest.raises(FileExistsError):
        other.replace(spark.createDataFrame([("a", 2)], SCHEMA), [0, 1])
    assert rows_of(BucketStore(spark, path, SCHEMA, ["id"]).read()) == [("a", 1)]
