"""Numbers summed by key over all texts, where every part of the texts learns the sums of its own keys.

A part sends each of its distinct keys once, packed and sorted, and gets back only numbers, in the same order. So a key
crosses the network once for each part that has it, not once for each place where it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.components import stored

#: Bytes of text in a part, about. Texts are never split.
PART_BYTES = 4 << 20
#: Parts of text for each bucket of keys.
PARTS_A_BUCKET = 2
#: ``part`` is null in rows that hold the sums for all parts. ``gain`` is null for kinds that only have counts.
SCHEMA = "part int, kind int, bucket int, keys binary, n binary, gain binary"
_FIELDS = pa.schema([
    ("part", pa.int32()), ("kind", pa.int32()), ("bucket", pa.int32()),
    ("keys", pa.binary()), ("n", pa.binary()), ("gain", pa.binary()),
])


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Have Spark drop the shuffle files of a query as soon as it ends, not when the driver next collects garbage."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


def in_parts(spark: SparkSession, texts: DataFrame) -> tuple[DataFrame, int]:
    """Deal out (id, text, ...) rows by their content, so that a row is in the same part whenever it is read.

    The second result is the number of buckets for the keys.
    """
    size = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    least, parts = int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES)
    part = F.pmod(F.xxhash64("id", "text"), F.lit(max(least, parts))).cast("int")
    return texts.withColumn("part", part), max(least, parts // PARTS_A_BUCKET)


def packed(n: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest one needs."""
    return n.astype(np.min_scalar_type(int(n.max(initial=0)))).tobytes()


def unpacked(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(data, dtype=f"u{len(data) // size}")


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them, all first bytes before all second ones: the highest are 0 and compress."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked_keys(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T)
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64)


def summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, and the sum for each."""
    keys, at = np.unique(keys, return_inverse=True)
    return keys, np.bincount(at, weights=n, minlength=len(keys))


def table_of(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _FIELDS)], schema=_FIELDS)


def edges(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins among sorted 64-bit keys."""
    return np.searchsorted((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64))


def sent(part: int, kind: int, buckets: int, keys: np.ndarray, n: np.ndarray, gain: np.ndarray | None = None) -> Iterator[tuple]:
    """Rows for ``totals``: a part's numbers for sorted, distinct keys."""
    at = edges(keys, buckets)
    for bucket in np.flatnonzero(np.diff(at)):
        here = slice(at[bucket], at[bucket + 1])
        yield part, kind, int(bucket), packed_keys(keys[here]), packed(n[here]), None if gain is None else gain[here].tobytes()


def received(rows: pa.Table, kind: int, buckets: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sums of n and gain for the keys that the part has sent."""
    n, gain, at = np.zeros(len(keys)), np.zeros(len(keys)), edges(keys, buckets)
    rows = rows.filter(pc.equal(rows["kind"], kind))
    for bucket, counts, gains in zip(*(rows[c].to_pylist() for c in ("bucket", "n", "gain"))):
        here = slice(at[bucket], at[bucket + 1])
        n[here] = unpacked(counts, here.stop - here.start)
        if gains is not None:
            gain[here] = np.frombuffer(gains)
    return n, gain


def totals(spark: SparkSession, rows: DataFrame, answered: tuple[int, ...], name: str) -> DataFrame:
    """Sum what all parts have sent.

    For the kinds in ``answered`` every part gets the sums of its keys, and one row without keys has how many
    occurrences, keys and keys with a single occurrence there are. Other kinds give one row of keys and sums a bucket.
    """
    def add(table: pa.Table) -> pa.Table:
        out = []
        for kind in pc.unique(table["kind"]).to_pylist():
            rows = table.filter(pc.equal(table["kind"], kind))
            part, bucket, held, n, gain = (rows[c].to_pylist() for c in ("part", "bucket", "keys", "n", "gain"))
            ends = np.cumsum([len(k) // 8 for k in held])
            keys, at = np.unique(np.concatenate([unpacked_keys(k) for k in held]), return_inverse=True)
            counts = np.concatenate([unpacked(x, len(k) // 8) for x, k in zip(n, held)])
            counts = np.bincount(at, weights=counts).astype(np.int64)
            gains = None if gain[0] is None else np.bincount(at, weights=np.frombuffer(b"".join(gain)))
            if kind not in answered:
                out.append((None, kind, bucket[0], keys.tobytes(), counts.tobytes(), None if gains is None else gains.tobytes()))
                continue
            seen = np.array([counts.sum(), (counts > 0).sum(), (counts == 1).sum()])
            out.append((None, kind, bucket[0], None, seen.tobytes(), None))
            for p, here in zip(part, np.split(at, ends[:-1])):
                out.append((p, kind, bucket[0], None, packed(counts[here]), None if gains is None else gains[here].tobytes()))
        return table_of(out)

    with shuffles_freed(spark):
        return stored(spark, rows.groupBy("bucket").applyInArrow(add, SCHEMA), name)
