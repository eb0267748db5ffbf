"""Narrowed read schemas for nested documents.

Spark prunes unused top-level and outer struct fields on its own, but not leaves below two levels of
arrays. Reading with a schema cut down to the dotted paths a plan uses makes the Parquet (or JSON)
reader skip everything else, however deep.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake import schemas


def _prune(data_type: T.DataType, tree: dict) -> T.DataType:
    if isinstance(data_type, T.ArrayType):
        return T.ArrayType(_prune(data_type.elementType, tree), data_type.containsNull)
    if isinstance(data_type, T.StructType):
        if not tree:
            return data_type
        fields = []
        for field in data_type.fields:
            if field.name in tree:
                fields.append(T.StructField(field.name, _prune(field.dataType, tree[field.name]), field.nullable))
        return T.StructType(fields)
    return data_type


def prune_schema(schema: T.StructType, paths: Iterable[str]) -> T.StructType:
    """The schema restricted to dotted paths; arrays are walked through. A path to a struct keeps all of it."""
    tree: dict = {}
    for path in paths:
        node = tree
        for part in path.split("."):
            node = node.setdefault(part, {})
    unknown = set(tree) - set(schema.fieldNames())
    if unknown:
        raise ValueError(f"unknown columns: {sorted(unknown)}")
    return _prune(schema, tree)


def read_projected(spark: SparkSession, folder: str, name: str, paths: Iterable[str]) -> DataFrame:
    """Read a landed Parquet table keeping only the listed nested paths."""
    schema = prune_schema(schemas.struct_type(schemas.INPUTS[name]), paths)
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


# Paths of the patient documents read by each extraction step.
SEQUENCE_PATHS = [
    "biopsies.biopsySequenceNumber",
    "biopsies.nextGenerationSequences.status",
    "biopsies.nextGenerationSequences.ionReporterResults.jobName",
    "biopsies.nextGenerationSequences.ionReporterResults.molecularSequenceNumber",
]
FILE_PATHS = SEQUENCE_PATHS + [
    f"biopsies.nextGenerationSequences.ionReporterResults.{p}"
    for p in ("dnaBamFilePath", "rnaBamFilePath", "vcfFilePath", "dnaBaiFilePath", "rnaBaiFilePath")
]
REPORT_PATHS = SEQUENCE_PATHS + [
    "biopsies.nextGenerationSequences.ionReporterResults.copyNumberReport",
    "biopsies.nextGenerationSequences.ionReporterResults.oncomineControlPanel",
]
SMALL_VARIANT_PATHS = SEQUENCE_PATHS + [
    "biopsies.nextGenerationSequences.ionReporterResults.variantReport.singleNucleotideVariants",
    "biopsies.nextGenerationSequences.ionReporterResults.variantReport.indels",
]
COPY_NUMBER_PATHS = SEQUENCE_PATHS + [
    "biopsies.nextGenerationSequences.ionReporterResults.variantReport.copyNumberVariants",
]
FUSION_PATHS = SEQUENCE_PATHS + [
    "biopsies.nextGenerationSequences.ionReporterResults.variantReport.unifiedGeneFusions",
]
LAB_MESSAGE_PATHS = ["biopsies.mdAndersonMessages"]
ASSAY_PATHS = ["biopsies.assayMessages"]
CASE_PATHS = [
    "gender", "races", "ethnicity", "currentPatientStatus", "currentStepNumber", "diseases", "priorDrugs",
]


# Paths that each per-patient node table reads.
NODE_PATHS = {
    "case": CASE_PATHS,
    "specimen": LAB_MESSAGE_PATHS,
    "nucleic_acid": LAB_MESSAGE_PATHS,
    "ihc_assay_report": ASSAY_PATHS,
    "sequencing_assay": REPORT_PATHS,
    "variant_report": REPORT_PATHS,
    "snv_variant": SMALL_VARIANT_PATHS,
    "indel_variant": SMALL_VARIANT_PATHS,
    "delins_variant": SMALL_VARIANT_PATHS,
    "copy_number_variant": COPY_NUMBER_PATHS,
    "gene_fusion_variant": FUSION_PATHS,
}


def read_narrowed(spark: SparkSession, path: str, columns: list[str], paths: Iterable[str]) -> DataFrame:
    """Read a written document table: whole columns (those it has), and of the nested ones only the listed paths."""
    schema = spark.read.parquet(path).schema
    present = [name for name in columns if name in schema.fieldNames()]
    return spark.read.schema(prune_schema(schema, [*present, *paths])).parquet(path)


PROJECTED_SEQUENCE_FIELDS = ["molecularSequenceNumber"] + [
    "dnaBamFilePath", "rnaBamFilePath", "vcfFilePath", "dnaBaiFilePath", "rnaBaiFilePath",
]


def sequence_file_listing(docs: DataFrame) -> DataFrame:
    """Every sequence of every document with its status, MSN and five file paths, positions kept.

    ``docs`` should be read with ``FILE_LISTING_PATHS`` so the scan touches only those leaves.
    """
    biopsies = docs.select("patientSequenceNumber", "fetched_at", F.posexplode("biopsies").alias("biopsy_pos", "b"))
    sequences = biopsies.select(
        "patientSequenceNumber", "fetched_at", "biopsy_pos",
        F.posexplode("b.nextGenerationSequences").alias("sequence_pos", "s"),
    )
    return sequences.select(
        "patientSequenceNumber",
        "fetched_at",
        F.col("biopsy_pos").cast("int").alias("biopsy_pos"),
        F.col("sequence_pos").cast("int").alias("sequence_pos"),
        F.col("s.status").alias("status"),
        *[F.col(f"s.ionReporterResults.{f}").alias(f) for f in PROJECTED_SEQUENCE_FIELDS],
    )


FILE_LISTING_PATHS = ["patientSequenceNumber", "fetched_at", "biopsies.nextGenerationSequences.status"] + [
    f"biopsies.nextGenerationSequences.ionReporterResults.{f}" for f in PROJECTED_SEQUENCE_FIELDS
]
