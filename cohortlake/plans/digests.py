"""Checksums of sequencing files: hash only files that documents name, and only once.

File contents are by far the largest data of a release, so they are hashed where they lie and never shuffled. An
index keeps the checksums of earlier runs. A file is read again only if its time or length has changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake import session
from cohortlake.plans.files import file_digests
from cohortlake.stores import BucketStore

INDEX = (
    T.StructType().add("path", "string").add("modified_at", "timestamp").add("length", "long").add("md5", "string").add("sha512", "string")
)
#: Wanted files up to this number are looked up by a broadcast table of 8-byte hashes (some 100 MB in memory).
BROADCAST_FILES = 2_000_000


def wanted_paths(files: DataFrame) -> DataFrame:
    """Distinct stored paths of named files: what stands before the first '?'."""
    return files.select(F.substring_index("path", "?", 1).alias("path")).distinct()


def only_wanted(seq_files: DataFrame, wanted: DataFrame) -> DataFrame:
    """The stored objects whose path is wanted, without moving any content.

    Hashes of the wanted paths are written first and counted. Beyond ``BROADCAST_FILES`` all objects are returned: it
    costs less to hash some in vain than to shuffle their contents. Either way, join the result by path.
    """
    spark = seq_files.sparkSession
    path = session.work_dir(spark, "wanted-files")
    wanted.select(F.xxhash64("path").alias("_wanted")).distinct().write.parquet(path)
    keys = spark.read.schema("_wanted long").parquet(path)
    if keys.count() > BROADCAST_FILES:
        return seq_files
    return seq_files.join(F.broadcast(keys), F.xxhash64("path") == F.col("_wanted"), "left_semi")


def digest_index(spark: SparkSession, path: str, buckets: int = 64) -> BucketStore:
    """The stored index of checksums below a folder; it is empty at first. It names paths, so it is for internal use."""
    return BucketStore(spark, path, INDEX, ["path"], buckets)


def hashed(seq_files: DataFrame) -> DataFrame:
    """Index rows of stored objects, from their present content."""
    return file_digests(seq_files, "modified_at").select(INDEX.names)


def refresh_file_digests(seq_files: DataFrame, wanted: DataFrame, index: BucketStore) -> DataFrame:
    """Bring the index up to date for the wanted paths, and tell per path what that took.

    Returns path, md5, sha512 and action for each wanted path that is stored: 'reused' if the index has it with the
    same time and length, else 'rehashed', or 'hashed' if it is new to the index. Index rows of other paths stay. A
    run that stops before the index is written is simply run again; one that follows without new files reuses all.
    """
    spark = seq_files.sparkSession
    old = index.read()
    known = old.select("path", F.struct("modified_at", "length").alias("old"))
    stored = seq_files.select("path", F.struct("modified_at", "length").alias("new"))
    judged = stored.join(wanted, "path", "left_semi").join(known, "path", "left").select(
        "path", F.when(F.col("old").isNull(), "hashed").when(F.col("old") == F.col("new"), "reused").otherwise("rehashed").alias("action"),
        F.col("new.modified_at").alias("modified_at"),
    )
    path = session.work_dir(spark, "digest-actions")
    judged.write.parquet(path)
    judged = spark.read.schema("path string, action string, modified_at timestamp").parquet(path)
    todo = judged.filter("action <> 'reused'")
    first, last = todo.agg(F.min("modified_at"), F.max("modified_at")).first()
    if first is not None:
        # The bounds reach the scan, so row groups that hold only older files are not read at all.
        recent = seq_files.filter(F.col("modified_at").between(F.lit(first), F.lit(last)))
        fresh = hashed(only_wanted(recent, todo)).join(todo, "path", "left_semi")
        work = session.work_dir(spark, "fresh-digests")
        fresh.write.parquet(work)
        fresh = spark.read.schema(INDEX).parquet(work)
        touched = index.touched(fresh)
        index.replace(index.read(touched).join(fresh, "path", "left_anti").unionByName(fresh), touched)
    return judged.join(index.read(), "path").select("path", "md5", "sha512", "action")
