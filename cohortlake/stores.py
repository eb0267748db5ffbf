"""Stored tables whose rows are replaced bucket by bucket.

Rows belong to a bucket by a hash of their key. An update writes the touched buckets into a new folder and then
one small listing, which names the folder of every bucket. The newest listing is the table. Nothing is ever
overwritten: an update that stops half-way leaves a folder that no listing names, and readers of the table as it was
go on undisturbed. Listings are numbered, and the number of an update that was already made is refused, so that a
repeated update changes nothing.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake import session

BUCKET = "_bucket"


class BucketStore:
    """A table below ``path`` with the given schema, keyed by ``key``.

    Schema, key and number of buckets count when the store is new; later those that it was made with do. Choose the number so that
    one bucket is a few gigabytes: that is what the smallest update rewrites.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None, key: list[str] | None = None,
                 buckets: int = 64) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        found = session.glob_files(spark, f"{self.path}/listing-*.json")
        if found:
            listing = json.loads(session.read_text(spark, found[-1]))
            self.version = int(found[-1].rsplit("listing-", 1)[1].removesuffix(".json"))
            self.schema, self.key = T.StructType.fromJson(listing["schema"]), listing["key"]
            self.buckets, self.folders = listing["buckets"], listing["folders"]
        elif schema is None or key is None:
            raise FileNotFoundError(f"there is no store at {path}")
        else:
            self.version, self.schema, self.key, self.buckets, self.folders = -1, schema, key, buckets, {}

    def bucket(self) -> Column:
        """The bucket of a row that has the key columns."""
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame, usable: Column | None = None) -> list[int | None]:
        """The buckets that rows with the key columns belong to: at most as many as the store has.

        With a condition ``usable``, rows that don't meet it belong to no bucket: None stands for them in the list.
        """
        bucket = self.bucket() if usable is None else F.when(usable, self.bucket())
        return [r[0] for r in rows.select(bucket).distinct().collect()]

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The stored rows, of some buckets or of all. A later update does not change what this reads."""
        wanted = [folder for b, folder in self.folders.items() if buckets is None or int(b) in buckets]
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{folder}" for folder in wanted])

    def replace(self, rows: DataFrame, buckets: list[int], version: int | None = None) -> None:
        """Make ``rows`` all that the given buckets hold; the other buckets stay as they are.

        ``version`` numbers the update, by default the next one. If it was already made, nothing happens.
        """
        version = self.version + 1 if version is None else version
        if version <= self.version:
            return
        folder = f"rows-{version:012d}-{uuid.uuid4().hex[:8]}"
        rows.select(*self.schema.names, self.bucket().alias(BUCKET)).filter(F.col(BUCKET).isin(buckets)).hint(
            "rebalance", BUCKET
        ).write.partitionBy(BUCKET).parquet(f"{self.path}/{folder}")
        written = {p.rsplit(f"{BUCKET}=", 1)[1].split("/")[0] for p in session.glob_files(self.spark, f"{self.path}/{folder}/*/part-*")}
        kept = {b: place for b, place in self.folders.items() if int(b) not in buckets}
        folders = kept | {b: f"{folder}/{BUCKET}={b}" for b in written}
        listing = {"schema": self.schema.jsonValue(), "key": self.key, "buckets": self.buckets, "folders": folders}
        session.write_text(self.spark, f"{self.path}/listing-{version:012d}.json", json.dumps(listing))
        self.version, self.folders = version, folders
