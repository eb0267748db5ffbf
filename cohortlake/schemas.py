"""Declared schemas of the landed inputs and the column layouts of the node and loader tables.

Inputs are always read with these schemas, never inferred, so a changed upstream layout fails
loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

SMALL_VARIANT = (
    "struct<identifier:string, gene:string, chromosome:string, exon:string, position:bigint, "
    "reference:string, alternative:string, alleleFrequency:double, transcript:string, hgvs:string, "
    "genomicHgvs:string, oncominevariantclass:string, function:string, protein:string>"
)

KEY_VALUE_LIST = "array<struct<key:string, value:string>>"

ION_REPORTER = (
    "struct<jobName:string, molecularSequenceNumber:string, dnaBamFilePath:string, rnaBamFilePath:string, "
    "vcfFilePath:string, dnaBaiFilePath:string, rnaBaiFilePath:string, "
    "copyNumberReport:struct<molecularSequenceNumber:string, mapd:string, cellularity:string, tvc_version:string>, "
    f"oncomineControlPanel:struct<molecularSequenceNumber:string, genes:{KEY_VALUE_LIST}>, "
    "variantReport:struct<"
    f"singleNucleotideVariants:array<{SMALL_VARIANT}>, indels:array<{SMALL_VARIANT}>, "
    "copyNumberVariants:array<struct<identifier:string, gene:string, chromosome:string, copyNumber:double, "
    "confidenceInterval5percent:double, confidenceInterval95percent:double, oncominevariantclass:string, "
    "cancerGeneType:string>>, "
    "unifiedGeneFusions:array<struct<identifier:string, partnerGene:string, partnerReadCount:bigint, "
    "driverGene:string, driverReadCount:bigint, oncominevariantclass:string>>>>"
)

LAB_MESSAGE = (
    "struct<message:string, status:string, patientSequenceNumber:string, biopsySequenceNumber:string, "
    "molecularSequenceNumber:string, dnaConcentration:string, dnaVolume:string>"
)

BIOPSY = (
    "struct<biopsySequenceNumber:string, "
    f"mdAndersonMessages:array<{LAB_MESSAGE}>, "
    f"assayMessages:array<{KEY_VALUE_LIST}>, "
    f"nextGenerationSequences:array<struct<status:string, ionReporterResults:{ION_REPORTER}>>>"
)

PATIENT_DOCS = (
    "patientSequenceNumber string, fetched_at timestamp, gender string, races array<string>, ethnicity string, "
    "currentPatientStatus string, currentStepNumber string, "
    "diseases array<struct<_id:string, ctepTerm:string, ctepCategory:string, ctepSubCategory:string>>, "
    "priorDrugs array<struct<drugs:array<struct<name:string>>>>, "
    f"biopsies array<{BIOPSY}>"
)

ASSIGNMENT = (
    "struct<patientAssignmentStatus:string, biopsySequenceNumber:string, stepNumber:string, "
    "treatmentArms:array<struct<treatmentArmId:string>>, "
    "patientAssignmentMessages:array<struct<stepNumber:string>>, "
    "patientAssignmentLogic:array<struct<treatmentArmId:string, reason:string>>>"
)

ASSIGNMENT_DOCS = f"patientSequenceNumber string, fetched_at timestamp, patientAssignments array<{ASSIGNMENT}>"

ARM_CONFIG = (
    "publicArmId string, entry_index int, matchArms array<string>, clinicalTrialID string, phsId string, "
    "pubmedId bigint, bucketName string"
)

ARM_DOCS = "arm_id string, versions array<struct<version:string, gene:string, treatmentArmDrugs:array<struct<name:string>>>>"

ENROLMENT_RECORDS = (
    "arm_id string, version_index int, record_seq bigint, patientSequenceNumber string, slot string, "
    "assignmentStatusOutcome string"
)

ID_MAPPING = "case_id bigint, deidentification_id string"

SEQ_FILES = "path string, modified_at timestamp, length bigint, content binary, stored_md5 string"

PUBLISHED_FILES = "location string, bucket string, key string, size bigint, md5 string, last_modified timestamp"

INPUTS = {
    "arm_config": ARM_CONFIG,
    "arm_docs": ARM_DOCS,
    "enrolment_records": ENROLMENT_RECORDS,
    "patient_docs": PATIENT_DOCS,
    "assignment_docs": ASSIGNMENT_DOCS,
    "id_mapping": ID_MAPPING,
    "seq_files": SEQ_FILES,
    "published_files": PUBLISHED_FILES,
}


def struct_type(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def quote(name: str) -> str:
    """Backtick-quote a column name that may hold dots or dollar signs."""
    return "`" + name.replace("`", "``") + "`"


# Node-table layouts: column name -> Spark type, in the order the node files are written.
_SMALL_VARIANT_NODE = [
    ("type", "string"), ("variant_report.jobName", "string"), ("identifier", "string"), ("gene", "string"),
    ("chromosome", "string"), ("exon", "string"), ("position", "bigint"), ("reference", "string"),
    ("alternative", "string"), ("{t}_of$alleleFrequency", "double"), ("transcript", "string"), ("hgvs", "string"),
    ("genomicHgvs", "string"), ("oncominevariantclass", "string"), ("function", "string"), ("protein", "string"),
]


def _small_variant(table: str) -> list[tuple[str, str]]:
    return [(name.format(t=table), kind) for name, kind in _SMALL_VARIANT_NODE]


NODE_LAYOUTS: dict[str, list[tuple[str, str]]] = {
    "case": [
        ("type", "string"), ("arm.arm_id", "string"), ("PSN", "string"), ("patientSequenceNumber", "string"),
        ("gender", "string"), ("races", "string"), ("ethnicity", "string"), ("currentPatientStatus", "string"),
        ("currentStepNumber", "string"), ("diseases", "string"), ("ctepCategory", "string"),
        ("ctepSubCategory", "string"), ("disease_id", "string"), ("priorDrugs", "string"),
    ],
    "specimen": [("type", "string"), ("case.patientSequenceNumber", "string"), ("biopsySequenceNumber", "string")],
    "nucleic_acid": [
        ("type", "string"), ("specimen.biopsySequenceNumber", "string"), ("molecularSequenceNumber", "string"),
        ("dnaConcentration", "string"), ("dnaVolume", "string"),
    ],
    "ihc_assay_report": [
        ("type", "string"), ("specimen.biopsySequenceNumber", "string"), ("biomarker", "string"), ("result", "string"),
    ],
    "snv_variant": _small_variant("snv_variant"),
    "delins_variant": _small_variant("delins_variant"),
    "indel_variant": _small_variant("indel_variant"),
    "copy_number_variant": [
        ("type", "string"), ("variant_report.jobName", "string"), ("identifier", "string"), ("gene", "string"),
        ("chromosome", "string"), ("copy_number_variant_of$copyNumber", "double"),
        ("copy_number_variant_of$confidenceInterval5percent", "double"),
        ("copy_number_variant_of$confidenceInterval95percent", "double"), ("oncominevariantclass", "string"),
        ("cancerGeneType", "string"),
    ],
    "gene_fusion_variant": [
        ("type", "string"), ("variant_report.jobName", "string"), ("identifier", "string"), ("partnerGene", "string"),
        ("gene_fusion_variant_of$partnerReadCount", "bigint"), ("driverGene", "string"),
        ("gene_fusion_variant_of$driverReadCount", "bigint"), ("oncominevariantclass", "string"),
    ],
    "variant_report": [
        ("type", "string"), ("sequencing_assay.molecularSequenceNumber", "string"), ("jobName", "string"),
        ("mapd", "string"), ("cellularity", "string"), ("tvc_version", "string"),
    ],
    "sequencing_assay": [("type", "string"), ("nucleic_acid.molecularSequenceNumber", "string"), ("qc_result", "string")],
    "arm": [
        ("arm_id", "string"), ("arm_target", "string"), ("arm_drug", "string"), ("pubmed_id", "bigint"),
        ("clinical_trial.clinical_trial_id", "string"),
    ],
    "assignment_report_file": [
        ("type", "string"), ("show_node", "string"), ("arm.arm_id", "string"), ("file_description", "string"),
        ("file_format", "string"), ("file_name", "string"), ("file_size", "bigint"), ("file_type", "string"),
        ("md5sum", "string"), ("acl", "string"),
    ],
}

NODE_TABLES = [
    "case", "specimen", "nucleic_acid", "ihc_assay_report", "sequencing_assay", "variant_report", "snv_variant",
    "indel_variant", "delins_variant", "copy_number_variant", "gene_fusion_variant", "arm", "assignment_report_file",
]

ASSIGNMENT_REPORT_COLUMNS = [
    "arm_id", "patientSequenceNumber", "biopsySequenceNumber", "jobName", "stepNumber", "patientAssignmentLogic",
    "assignmentStatusOutcome",
]


def node_schema(table: str) -> T.StructType:
    """Spark schema of a raw node table, used when reading its CSV files back."""
    return struct_type(", ".join(f"{quote(name)} {kind}" for name, kind in NODE_LAYOUTS[table]))


def node_columns(table: str) -> list[str]:
    return [name for name, _ in NODE_LAYOUTS[table]]
