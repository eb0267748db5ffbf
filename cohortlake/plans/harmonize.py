"""Harmonization: raw node tables become loader tables with minted keys, cleaned values and a fixed layout.

Each transform is one projection over its node table (no shuffle). Empty text is read as null first,
so a table coming straight from extraction and one read back from its CSV files give the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake.functions.keys import hashed_key, id_token, prefixed_key
from cohortlake.functions.text import (
    IHC_RESULT_RECODE,
    fill_missing,
    humanize_code,
    humanize_race,
    normalize_numeric_text,
    recode,
    round_half_even_2,
    strip_code_affixes,
    title_case,
)
from cohortlake.schemas import quote
from cohortlake.settings import DEFAULT, Settings

# Constant loader values.
SHOW_NODE = "TRUE"
SPECIMEN_TYPE = "Tumor"
NUCLEIC_ACID_TYPE = "Pooled DNA/cDNA"
PLATFORM = "Ion Torrent"
EXPERIMENTAL_METHOD = "Targeted NGS"
REFERENCE_GENOME = "GRCh37"


# Raw case column -> loader case column, for the columns the case loader table keeps under a new name.
CASE_RENAMES = [
    ("patientSequenceNumber", "source_id"),
    ("races", "race"),
    ("currentPatientStatus", "patient_status"),
    ("currentStepNumber", "current_step"),
    ("diseases", "disease"),
    ("ctepCategory", "ctep_category"),
    ("ctepSubCategory", "ctep_subcategory"),
    ("disease_id", "meddra_code"),
    ("priorDrugs", "prior_drugs"),
]

# Column layout of the case loader table.
CASE_LOADER_LAYOUT = [
    ("type", "string"), ("show_node", "string"), ("arm.arm_id", "string"), ("case_id", "string"),
    ("source_id", "string"), ("gender", "string"), ("race", "string"), ("ethnicity", "string"),
    ("patient_status", "string"), ("current_step", "string"), ("disease", "string"), ("ctep_category", "string"),
    ("ctep_subcategory", "string"), ("meddra_code", "string"), ("prior_drugs", "string"),
]


def c(name: str) -> Column:
    return F.col(quote(name))


def blank_to_null(df: DataFrame) -> DataFrame:
    """Empty text read as null in every string column."""
    return df.select(*[
        F.nullif(c(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else c(f.name)
        for f in df.schema.fields
    ])


def _head(table: str) -> list[Column]:
    return [F.lit(table).alias("type"), F.lit(SHOW_NODE).alias("show_node")]


def transform_arm(arm: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    arm = blank_to_null(arm)
    trial = c("clinical_trial.clinical_trial_id") if "clinical_trial.clinical_trial_id" in arm.columns else F.lit(s.default_trial_id)
    return arm.select(
        F.lit(SHOW_NODE).alias("show_node"),
        F.lit("arm").alias("type"),
        trial.alias("clinical_trial.clinical_trial_id"),
        id_token(c("arm_id"), 1).alias("arm_id"),
        c("arm_target").alias("arm_target"),
        c("arm_drug").alias("arm_drug"),
        c("pubmed_id").alias("pubmed_id"),
    )


def transform_case(case: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    case = blank_to_null(case)
    return case.select(
        *_head("case"),
        id_token(c("arm.arm_id"), 1).alias("arm.arm_id"),
        prefixed_key(f"{s.id_prefix}-", c("patientSequenceNumber")).alias("case_id"),
        c("patientSequenceNumber").alias("source_id"),
        title_case(c("gender")).alias("gender"),
        humanize_race(c("races")).alias("race"),
        humanize_code(c("ethnicity")).alias("ethnicity"),
        c("currentPatientStatus").alias("patient_status"),
        c("currentStepNumber").alias("current_step"),
        fill_missing(c("diseases")).alias("disease"),
        fill_missing(c("ctepCategory")).alias("ctep_category"),
        c("ctepSubCategory").alias("ctep_subcategory"),
        normalize_numeric_text(c("disease_id")).alias("meddra_code"),
        c("priorDrugs").alias("prior_drugs"),
    )


def transform_specimen(specimen: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    specimen = blank_to_null(specimen)
    return specimen.select(
        *_head("specimen"),
        prefixed_key(f"{s.id_prefix}-", c("case.patientSequenceNumber")).alias("case.case_id"),
        prefixed_key(f"{s.id_prefix}-SP-", c("biopsySequenceNumber")).alias("specimen_id"),
        c("biopsySequenceNumber").alias("biopsy_sequence_number"),
        F.lit(SPECIMEN_TYPE).alias("specimen_type"),
    )


def transform_nucleic_acid(nucleic_acid: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    nucleic_acid = blank_to_null(nucleic_acid)
    return nucleic_acid.select(
        *_head("nucleic_acid"),
        prefixed_key(f"{s.id_prefix}-SP-", c("specimen.biopsySequenceNumber")).alias("specimen.specimen_id"),
        prefixed_key(f"{s.id_prefix}-NA-", c("molecularSequenceNumber")).alias("aliquot_id"),
        c("molecularSequenceNumber").alias("molecular_sequence_number"),
        normalize_numeric_text(c("dnaConcentration")).alias("nucleic_acid_concentration"),
        normalize_numeric_text(c("dnaVolume")).alias("nucleic_acid_volume"),
        F.lit(NUCLEIC_ACID_TYPE).alias("nucleic_acid_type"),
    )


def transform_ihc_report(ihc: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    ihc = blank_to_null(ihc)
    gene = strip_code_affixes(c("biomarker"))
    return ihc.select(
        *_head("ihc_assay_report"),
        prefixed_key(f"{s.id_prefix}-SP-", c("specimen.biopsySequenceNumber")).alias("specimen.specimen_id"),
        prefixed_key(f"{s.id_prefix}-ASSAY-", c("specimen.biopsySequenceNumber"), gene).alias("ihc_assay_id"),
        gene.alias("ihc_test_gene"),
        recode(c("result"), IHC_RESULT_RECODE).alias("ihc_test_result"),
    )


def transform_sequencing_assay(assay: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    assay = blank_to_null(assay)
    msn = c("nucleic_acid.molecularSequenceNumber")
    return assay.select(
        *_head("sequencing_assay"),
        prefixed_key(f"{s.id_prefix}-NA-", msn).alias("nucleic_acid.aliquot_id"),
        prefixed_key(f"{s.id_prefix}-SEQ-", msn).alias("sequencing_assay_id"),
        c("qc_result").alias("qc_result"),
        F.lit(PLATFORM).alias("platform"),
        F.lit(EXPERIMENTAL_METHOD).alias("experimental_method"),
    )


def transform_variant_report(report: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    report = blank_to_null(report)
    return report.select(
        *_head("variant_report"),
        prefixed_key(f"{s.id_prefix}-SEQ-", c("sequencing_assay.molecularSequenceNumber")).alias(
            "sequencing_assay.sequencing_assay_id"
        ),
        prefixed_key(f"{s.id_prefix}-VAR-REP-", c("jobName")).alias("variant_report_id"),
        c("jobName").alias("analysis_id"),
        c("mapd").alias("mapd"),
        normalize_numeric_text(c("cellularity")).alias("cellularity"),
        c("tvc_version").alias("torrent_variant_caller_version"),
        F.lit(REFERENCE_GENOME).alias("reference_genome"),
    )


def _small_variant(df: DataFrame, table: str, filled: list[str], s: Settings) -> DataFrame:
    df = blank_to_null(df)
    value = {name: (fill_missing(c(name)) if name in filled else c(name)) for name in
             ("reference", "alternative", "transcript", "protein", "function")}
    variant_id = hashed_key(
        f"{s.id_prefix}-VAR-",
        c("chromosome"),
        c("position").cast("string"),
        value["reference"],
        value["alternative"],
        F.coalesce(c("hgvs"), F.lit("")),
    )
    return df.select(
        *_head(table),
        prefixed_key(f"{s.id_prefix}-VAR-REP-", c("variant_report.jobName")).alias("variant_report.variant_report_id"),
        variant_id.alias("variant_id"),
        c("identifier").alias("external_variant_id"),
        c("gene").alias("gene"),
        c("chromosome").alias("chromosome"),
        normalize_numeric_text(c("exon")).alias("exon"),
        c("position").alias("position"),
        value["reference"].alias("reference"),
        value["alternative"].alias("alternative"),
        round_half_even_2(c(f"{table}_of$alleleFrequency")).alias(f"{table}_of$allele_frequency"),
        value["transcript"].alias("transcript_id"),
        c("hgvs").alias("transcript_hgvs"),
        c("oncominevariantclass").alias("oncomine_variant_class"),
        value["function"].alias("variant_classification"),
        value["protein"].alias("amino_acid_change"),
        c("genomicHgvs").alias("genomic_hgvs"),
    )


def transform_snv(snv: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """SNV loader table; missing reference, alternative, transcript, protein and function become '-'."""
    return _small_variant(snv, "snv_variant", ["reference", "alternative", "transcript", "protein", "function"], s)


def transform_indel(indel: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Indel loader table; only missing reference and alternative become '-'."""
    return _small_variant(indel, "indel_variant", ["reference", "alternative"], s)


def transform_delins(delins: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Optional loader table for deletion-insertions, cleaned like indels."""
    return _small_variant(delins, "delins_variant", ["reference", "alternative"], s)


def transform_copy_number(cnv: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    cnv = blank_to_null(cnv)
    t = "copy_number_variant"
    return cnv.select(
        *_head(t),
        prefixed_key(f"{s.id_prefix}-VAR-REP-", c("variant_report.jobName")).alias("variant_report.variant_report_id"),
        hashed_key(f"{s.id_prefix}-VAR-", c("identifier")).alias("variant_id"),
        c("identifier").alias("external_variant_id"),
        c("gene").alias("gene"),
        c("chromosome").alias("chromosome"),
        round_half_even_2(c(f"{t}_of$copyNumber")).alias(f"{t}_of$copy_number"),
        round_half_even_2(c(f"{t}_of$confidenceInterval5percent")).alias(f"{t}_of$copy_number_ci_5"),
        round_half_even_2(c(f"{t}_of$confidenceInterval95percent")).alias(f"{t}_of$copy_number_ci_95"),
        c("oncominevariantclass").alias("oncomine_variant_class"),
        c("cancerGeneType").alias("tumor_suppressor"),
    )


def transform_gene_fusion(fusion: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    fusion = blank_to_null(fusion)
    t = "gene_fusion_variant"
    return fusion.select(
        *_head(t),
        prefixed_key(f"{s.id_prefix}-VAR-REP-", c("variant_report.jobName")).alias("variant_report.variant_report_id"),
        hashed_key(f"{s.id_prefix}-VAR-", c("partnerGene"), c("driverGene"), c("identifier")).alias("variant_id"),
        c("identifier").alias("external_variant_id"),
        c("partnerGene").alias("gene1"),
        c(f"{t}_of$partnerReadCount").alias(f"{t}_of$gene1_read_count"),
        c("driverGene").alias("gene2"),
        c(f"{t}_of$driverReadCount").alias(f"{t}_of$gene2_read_count"),
        c("oncominevariantclass").alias("oncomine_variant_class"),
    )


def transform_report_file(files: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Report-file loader table: show_node kept as it is, arm shortened, acl dropped."""
    files = blank_to_null(files)
    return files.select(
        c("type").alias("type"),
        c("show_node").alias("show_node"),
        id_token(c("arm.arm_id"), 1).alias("arm.arm_id"),
        c("file_description").alias("file_description"),
        c("file_format").alias("file_format"),
        c("file_name").alias("file_name"),
        c("file_size").alias("file_size"),
        c("file_type").alias("file_type"),
        c("md5sum").alias("md5sum"),
    )


# Loader table name -> (raw node table it reads, transform). The delins table has no loader table
# unless a caller adds transform_delins.
LOADER_TABLES: dict[str, tuple[str, Callable[[DataFrame, Settings], DataFrame]]] = {
    "arm": ("arm", transform_arm),
    "case": ("case", transform_case),
    "specimen": ("specimen", transform_specimen),
    "nucleic_acid": ("nucleic_acid", transform_nucleic_acid),
    "ihc_assay_report": ("ihc_assay_report", transform_ihc_report),
    "sequencing_assay": ("sequencing_assay", transform_sequencing_assay),
    "variant_report": ("variant_report", transform_variant_report),
    "snv_variant": ("snv_variant", transform_snv),
    "indel_variant": ("indel_variant", transform_indel),
    "copy_number_variant": ("copy_number_variant", transform_copy_number),
    "gene_fusion_variant": ("gene_fusion_variant", transform_gene_fusion),
    "assignment_report_file": ("assignment_report_file", transform_report_file),
}


def humanize_enums(case: DataFrame) -> DataFrame:
    """Readable gender, race and ethnicity of raw case rows ('' read as null)."""
    case = blank_to_null(case)
    return case.select(
        c("patientSequenceNumber").alias("patientSequenceNumber"),
        title_case(c("gender")).alias("gender"),
        humanize_race(c("races")).alias("race"),
        humanize_code(c("ethnicity")).alias("ethnicity"),
    )


def mint_prefixed_keys(report: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Sequencing-assay and variant-report keys of raw variant-report rows ('' read as null)."""
    report = blank_to_null(report)
    return report.select(
        c("jobName").alias("jobName"),
        prefixed_key(f"{s.id_prefix}-SEQ-", c("sequencing_assay.molecularSequenceNumber")).alias("sequencing_assay_id"),
        prefixed_key(f"{s.id_prefix}-VAR-REP-", c("jobName")).alias("variant_report_id"),
    )


def strip_biomarkers(ihc: DataFrame) -> DataFrame:
    """Biomarker codes of raw IHC rows and the gene each names."""
    return ihc.select(c("biomarker").alias("biomarker"), strip_code_affixes(c("biomarker")).alias("ihc_test_gene"))
