"""Sequencing files: which files documents name, where they land, whether they verify, what is left to publish.

The reference downloads, re-uploads and checksums each file in a loop. Here the landing store and
the release listing are tables: digests are computed where the bytes are (one task per stored
object batch), and every decision is a join on path or location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.keys import file_format_of, file_name_of, file_namespace, release_location, uuid5
from cohortlake.plans.extract import store_columns

PSN = "patientSequenceNumber"

# File kinds named by a sequencing run, in the order they are listed, with the path field of each.
FILE_KINDS = [
    ("DNABam", "dnaBamFilePath"),
    ("RNABam", "rnaBamFilePath"),
    ("VCF", "vcfFilePath"),
    ("DNABai", "dnaBaiFilePath"),
    ("RNABai", "rnaBaiFilePath"),
]

FILE_NODE_TYPE = "file"
FILE_STATUS_UPLOADED = "uploaded"


def named_files(confirmed: DataFrame) -> DataFrame:
    """One row per present path of each confirmed sequence (ion results as column `ion`), kinds in fixed order."""
    kinds = F.array(*[
        F.struct(F.lit(pos).alias("kind_pos"), F.lit(kind).alias("file_type"), F.col(f"ion.{field}").alias("path"))
        for pos, (kind, field) in enumerate(FILE_KINDS)
    ])
    carry = [c for c in confirmed.columns if c != "ion"]
    exploded = confirmed.select(
        *carry, F.col("ion.molecularSequenceNumber").alias("molecularSequenceNumber"), F.explode(kinds).alias("k")
    )
    return exploded.filter(F.col("k.path").isNotNull()).select(*carry, "molecularSequenceNumber", "k.*")


def unpivot_file_paths(files: DataFrame) -> DataFrame:
    return files.select(
        "entry_index", "arm_pos", PSN, "biopsy_pos", "sequence_pos", "kind_pos", "file_type",
        "molecularSequenceNumber", "path",
    )


def with_locations(files: DataFrame) -> DataFrame:
    """Add file_name, key (<MSN>/<name>), location in the pair's release bucket and file_format."""
    name = file_name_of(F.col("path"))
    key = F.concat(F.col("molecularSequenceNumber"), F.lit("/"), name)
    return files.select(
        "*",
        name.alias("file_name"),
        key.alias("key"),
        release_location(F.col("bucketName"), key).alias("location"),
        file_format_of(name).alias("file_format"),
    )


def derive_file_locations(located: DataFrame) -> DataFrame:
    return located.select("entry_index", "arm_pos", PSN, "path", "file_name", "key", "location", "file_format")


def file_digests(seq_files: DataFrame, *carried: str) -> DataFrame:
    """Size, MD5 and SHA-512 of each stored object's bytes, and whether the stored checksum agrees."""
    md5 = F.md5(F.col("content"))
    return seq_files.select(
        "path",
        F.length("content").cast("bigint").alias("size"),
        md5.alias("md5"),
        F.sha2(F.col("content"), 512).alias("sha512"),
        (F.col("stored_md5").isNotNull() & (F.col("stored_md5") == md5)).alias("stored_ok"),
        "length",
        *carried,
    )


def content_uuids(digests: DataFrame, domain: str, guid_prefix: str) -> DataFrame:
    """Name-based (version 5) UUID of each file's SHA-512 and its GUID; equal content gets equal ids."""
    uid = uuid5(file_namespace(domain), F.col("sha512"))
    return digests.select("path", uid.alias("uuid"), F.concat(F.lit(guid_prefix), uid).alias("GUID"))


def reconcile(located: DataFrame, digests: DataFrame, published: DataFrame) -> DataFrame:
    """Transfer status of every named file: its source object, checksum and release copy.

    Status is 'missing_source', 'corrupt_source' (stored checksum null or wrong), 'ok' (release copy
    with the same MD5 and size), 'mismatch' (a different release copy) or 'not_published'.
    """
    source = digests.select(
        F.col("path").alias("source_path"), F.col("length").alias("source_size"), F.col("md5").alias("source_md5"),
        "sha512", "stored_ok",
    )
    release = published.select(
        "location", F.col("md5").alias("release_md5"), F.col("size").alias("release_size"), F.lit(True).alias("released")
    )
    joined = (
        located.withColumn("source_path", F.substring_index(F.col("path"), "?", 1))
        .join(source, "source_path", "left")
        .join(release, "location", "left")
    )
    same_copy = (F.col("release_md5") == F.col("source_md5")) & (F.col("release_size") == F.col("source_size"))
    status = (
        F.when(F.col("source_md5").isNull(), F.lit("missing_source"))
        .when(~F.col("stored_ok"), F.lit("corrupt_source"))
        .when(F.col("released").isNull(), F.lit("not_published"))
        .when(F.coalesce(same_copy, F.lit(False)), F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.withColumn("status", status)


def reconcile_checksums(reconciled: DataFrame) -> DataFrame:
    return reconciled.select(PSN, "file_type", "path", "location", "status")


def verified(reconciled: DataFrame) -> DataFrame:
    return reconciled.filter(~F.col("status").isin("missing_source", "corrupt_source"))


def sequencing_file_manifest(reconciled: DataFrame, domain: str, guid_prefix: str) -> DataFrame:
    """Manifest rows of verified files: ids, checksums, access list, release location and kind.

    The patient column carries the pseudonym of the blind id, never the raw PSN.
    """
    rows = verified(reconciled)
    uid = uuid5(file_namespace(domain), F.col("sha512"))
    return rows.select(
        F.col("ciphered").alias(PSN),
        F.concat(F.lit(guid_prefix), uid).alias("GUID"),
        uid.alias("uuid"),
        F.col("source_md5").alias("md5"),
        F.col("source_md5").alias("md5sum"),
        F.lit(FILE_NODE_TYPE).alias("type"),
        F.col("source_size").alias("size"),
        F.concat(F.lit("['"), F.col("phsId"), F.lit("']")).alias("acl"),
        F.col("location").alias("url"),
        F.col("location").alias("file_location"),
        "file_name",
        F.lit(FILE_STATUS_UPLOADED).alias("file_status"),
        "file_format",
        "file_type",
        F.col("molecularSequenceNumber").alias("sequencing_assay.molecularSequenceNumber"),
        "source_path",
        "status",
        *store_columns(rows),
    )


def all_named_keys(current_docs: DataFrame) -> DataFrame:
    """Distinct release keys of the files that any sequence of any document names, whatever its status."""
    biopsies = current_docs.select(F.explode("biopsies").alias("b"))
    sequences = biopsies.select(F.explode("b.nextGenerationSequences").alias("s"))
    named = named_files(sequences.select(F.col("s.ionReporterResults").alias("ion"), F.lit(None).cast("string").alias("bucketName")))
    return with_locations(named).select("key").distinct()


def withdraw_published_files(published: DataFrame, located: DataFrame, all_keys: DataFrame) -> DataFrame:
    """Published files whose location no located file has, with the first reason that applies.

    'wrong_store': the file belongs to another location; 'not_releasable': documents name it, but not for
    release; 'unknown': no document names it. Once they are deleted, nothing is left to withdraw.
    """
    known = all_keys.select("key", F.lit(False).alias("releasable")).unionByName(
        located.select("key", F.lit(True).alias("releasable"))
    ).groupBy("key").agg(F.max("releasable").alias("releasable"))
    reason = F.when(F.col("releasable"), "wrong_store").when(~F.col("releasable"), "not_releasable").otherwise("unknown")
    unbacked = published.join(located.select("location").distinct(), "location", "left_anti")
    return unbacked.join(known, "key", "left").select("location", "size", reason.alias("reason"))


def plan_incremental_publish(manifest: DataFrame) -> DataFrame:
    """Verified files whose release location lacks an identical copy: what a restarted run still sends.

    One row per target location; already published identical copies are skipped, stale ones listed
    again. Running it twice without publishing gives the same rows.
    """
    todo = manifest.filter(F.col("status") != "ok")
    return todo.groupBy(F.col("url").alias("location")).agg(
        F.min(F.struct("source_path", "md5", "size")).alias("f")
    ).select("location", "f.source_path", "f.md5", "f.size")
