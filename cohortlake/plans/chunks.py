"""Checksums of files that landed in chunks, hashed as one file however large it is."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(path, size, md5, sha512) of each file, from its chunks in order; memory holds one batch of chunks."""
    path, size, hashes, done = None, 0, None, []
    for batch in batches:
        for name, content in zip(batch.column(0), batch.column(1)):
            if (name := name.as_py()) != path:
                if path is not None:
                    done.append((path, size, *(h.hexdigest() for h in hashes)))
                path, size, hashes = name, 0, (hashlib.md5(), hashlib.sha512())
            data = content.as_buffer()
            size += data.size
            for h in hashes:
                h.update(data)
    if path is not None:
        done.append((path, size, *(h.hexdigest() for h in hashes)))
    columns = list(zip(*done)) or [()] * 4
    kinds = [pa.string(), pa.int64(), pa.string(), pa.string()]
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["path", "size", "md5", "sha512"])


def verify_chunked_files(files: DataFrame, chunks: DataFrame) -> DataFrame:
    """One row per listed file: size and digests of its joined chunks, and whether it is whole.

    status is 'incomplete' when a chunk is missing, 'corrupt' when the size or the recorded checksum differs
    or none was recorded, else 'verified'. Chunks that landed twice count once; chunks beyond the listed
    number or of unlisted files are ignored. Hashing is sequential by nature, so a file is one task's work.
    """
    listed = files.select("path", "chunks")
    inside = chunks.join(listed, "path").filter(F.col("chunk_index").between(0, F.col("chunks") - 1))
    whole = inside.groupBy("path", "chunks").agg(F.countDistinct("chunk_index").alias("n")).filter("n = chunks")
    ordered = (
        inside.join(whole.select("path"), "path", "left_semi")
        .dropDuplicates(["path", "chunk_index"])
        .repartition("path")
        .sortWithinPartitions("path", "chunk_index")
    )
    digests = ordered.select("path", "content").mapInArrow(_digests, "path string, size long, md5 string, sha512 string")
    sound = (F.col("size") == F.col("length")) & (F.col("md5") == F.col("stored_md5"))
    empty = F.col("chunks") <= 0
    return files.join(digests, "path", "left").select(
        "path",
        F.when(empty, F.lit(0)).otherwise(F.col("size")).alias("size"),
        F.when(empty, F.md5(F.lit(""))).otherwise(F.col("md5")).alias("md5"),
        F.when(empty, F.sha2(F.lit(""), 512)).otherwise(F.col("sha512")).alias("sha512"),
    ).join(files.select("path", "length", "stored_md5"), "path").select(
        "path", "size", "md5", "sha512",
        F.when(F.col("size").isNull(), "incomplete").when(sound, "verified").otherwise("corrupt").alias("status"),
    )
