"""Extraction: kept cohort pairs and their current documents become pseudonymized node tables.

Inputs are ``pairs`` (from ``cohort.cohort_pairs``), the landed documents and the ID mapping. All
unnesting is narrow (posexplode keeps list positions for first/last rules); the only shuffles are
the current-document selection and the joins on patient keys, where each patient has one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.text import is_delins, join_first_names, join_texts, render_pairs
from cohortlake.operators.shape import count_of
from cohortlake.plans.cohort import kept_pairs, with_blind_id
from cohortlake.plans.documents import current_documents
from cohortlake.schemas import SMALL_VARIANT

PSN = "patientSequenceNumber"
PAIR_KEY = ["entry_index", "arm_pos", PSN]
SEQUENCE_KEY = PAIR_KEY + ["biopsy_pos", "sequence_pos"]
TAGGED_VARIANTS = f"array<struct<list:string, variant_pos:int, v:{SMALL_VARIANT}>>"

PAIR_CARRY = [
    "entry_index", "arm_pos", "source_arm", "public_arm", "listing_public_arm", PSN, "outcome", "phsId", "bucketName",
    "blind_id", "ciphered",
]

# Optional columns that, when present on the kept documents, every node row carries along: a hash of the
# row's patient and the bucket it falls into. Stored node tables have them, so changed patients can be replaced.
NODE_BUCKET = "node_bucket"
NODE_PATIENT = "node_patient"


def carried(df: DataFrame) -> list[str]:
    """Pair columns carried through unnesting (plus the store columns when present)."""
    return PAIR_CARRY + store_columns(df)


def store_columns(df: DataFrame) -> list[str]:
    return [name for name in (NODE_BUCKET, NODE_PATIENT) if name in df.columns]


def kept_documents(pairs: DataFrame, docs: DataFrame, columns: list[str]) -> DataFrame:
    """Kept pairs joined to their patient's current document (the listed document columns).

    The current documents are picked before the join: each task first reduces its fetches to one per
    patient, so a patient fetched very often never crosses the network as a whole.
    """
    current = current_documents(docs, columns).drop("deliveries", "fetched_at")
    return kept_pairs(pairs).select(*carried(pairs)).join(current, PSN, "inner")


def _sequences(kept_docs: DataFrame) -> DataFrame:
    """Every sequence of every biopsy, with positions (status not yet filtered)."""
    cols = carried(kept_docs)
    biopsies = kept_docs.select(*cols, F.posexplode("biopsies").alias("biopsy_pos", "b"))
    return biopsies.select(
        *cols,
        F.col("biopsy_pos").cast("int").alias("biopsy_pos"),
        F.col("b.biopsySequenceNumber").alias("biopsySequenceNumber"),
        F.posexplode("b.nextGenerationSequences").alias("sequence_pos", "s"),
    ).withColumn("sequence_pos", F.col("sequence_pos").cast("int"))


def confirmed_sequences(kept_docs: DataFrame) -> DataFrame:
    """Confirmed sequences (status exactly 'CONFIRMED') with pair carry columns and the ion results as `ion`."""
    return (
        _sequences(kept_docs)
        .filter(F.col("s.status") == "CONFIRMED")
        .select(
            *carried(kept_docs), "biopsy_pos", "sequence_pos", "biopsySequenceNumber",
            F.col("s.ionReporterResults").alias("ion"),
        )
    )


def unnest_confirmed_sequences(kept_docs: DataFrame) -> DataFrame:
    return confirmed_sequences(kept_docs).select(
        *PAIR_KEY[:2], PSN, "biopsy_pos", "sequence_pos", "biopsySequenceNumber",
        F.col("ion.jobName").alias("jobName"), F.col("ion.molecularSequenceNumber").alias("molecularSequenceNumber"),
    )


def lab_messages(kept_docs: DataFrame) -> DataFrame:
    """Kept lab messages routed to 'specimen' or 'nucleic_acid'; rejected ones and other kinds dropped."""
    cols = carried(kept_docs)
    biopsies = kept_docs.select(*cols, F.posexplode("biopsies").alias("biopsy_pos", "b"))
    messages = biopsies.select(
        *cols,
        F.col("biopsy_pos").cast("int").alias("biopsy_pos"),
        F.posexplode("b.mdAndersonMessages").alias("message_pos", "m"),
    )
    route = (
        F.when(F.col("m.message") == "SPECIMEN_RECEIVED", F.lit("specimen"))
        .when(F.col("m.message") == "NUCLEIC_ACID_SENDOUT", F.lit("nucleic_acid"))
    )
    return (
        messages.withColumn("route", route)
        .filter(F.col("route").isNotNull() & ~F.col("m.status").eqNullSafe("REJECTED"))
        .select(
            *cols,
            "biopsy_pos",
            F.col("message_pos").cast("int").alias("message_pos"),
            "route",
            F.col("m.patientSequenceNumber").alias("message_psn"),
            F.col("m.biopsySequenceNumber").alias("biopsySequenceNumber"),
            F.col("m.molecularSequenceNumber").alias("molecularSequenceNumber"),
            F.col("m.dnaConcentration").alias("dnaConcentration"),
            F.col("m.dnaVolume").alias("dnaVolume"),
        )
    )


def route_lab_messages(kept_docs: DataFrame) -> DataFrame:
    return lab_messages(kept_docs).select(
        "entry_index", "arm_pos", PSN, "biopsy_pos", "message_pos", "route", "message_psn", "biopsySequenceNumber",
        "molecularSequenceNumber", "dnaConcentration", "dnaVolume",
    )


def _entry_value(entries: Column, key: str) -> Column:
    """Value of the last entry with this key in an ordered key/value list (JSON object semantics)."""
    return F.try_element_at(F.filter(entries, lambda e: e["key"] == key), F.lit(-1))["value"]


def has_key(entries: Column, key: str) -> Column:
    """Whether an ordered key/value list has an entry with this key (False for a null list)."""
    return F.coalesce(F.exists(entries, lambda e: F.coalesce(e["key"] == key, F.lit(False))), F.lit(False))


def ihc_messages(kept_docs: DataFrame) -> DataFrame:
    """IHC assay messages with a 'result' key, flattened; has_date tells whether 'reportedDate' is present."""
    cols = carried(kept_docs)
    biopsies = kept_docs.select(*cols, F.explode("biopsies").alias("b"))
    messages = biopsies.select(*cols, F.explode("b.assayMessages").alias("m"))
    return messages.filter(has_key(F.col("m"), "result")).select(
        *cols,
        _entry_value(F.col("m"), "biopsySequenceNumber").alias("biopsySequenceNumber"),
        _entry_value(F.col("m"), "biomarker").alias("biomarker"),
        _entry_value(F.col("m"), "result").alias("result"),
        has_key(F.col("m"), "reportedDate").alias("has_date"),
    )


# ---- node tables -------------------------------------------------------------------------------


def extract_case(kept_docs: DataFrame) -> DataFrame:
    """case node: one row per kept pair; the listing's public arm, blind id and its pseudonym.

    Disease columns are filled only when the patient has exactly one disease.
    """
    one = count_of(F.col("diseases")) == 1
    disease = F.get(F.col("diseases"), 0)
    return kept_docs.select(
        F.lit("case").alias("type"),
        F.col("listing_public_arm").alias("arm.arm_id"),
        F.col("blind_id").alias("PSN"),
        F.col("ciphered").alias(PSN),
        "gender",
        join_texts(F.col("races")).alias("races"),
        "ethnicity",
        "currentPatientStatus",
        "currentStepNumber",
        F.when(one, disease["ctepTerm"]).alias("diseases"),
        F.when(one, disease["ctepCategory"]).alias("ctepCategory"),
        F.when(one, disease["ctepSubCategory"]).alias("ctepSubCategory"),
        F.when(one, disease["_id"]).alias("disease_id"),
        join_first_names(F.col("priorDrugs")).alias("priorDrugs"),
        *store_columns(kept_docs),
    )


def extract_specimen(kept_docs: DataFrame, id_mapping: DataFrame, cipher_key: int = 1) -> DataFrame:
    """specimen node: received specimens, keyed by the pseudonym of the message's patient.

    A message without a PSN belongs to the document's patient. A PSN without exactly one mapping
    row gives a null parent key (reported by the audit) instead of aborting the run.
    """
    specimens = lab_messages(kept_docs).filter(F.col("route") == "specimen")
    specimens = specimens.withColumn("_owner", F.coalesce(F.col("message_psn"), F.col(PSN)))
    owners = with_blind_id(
        specimens.select("_owner").distinct(), id_mapping, "_owner", cipher_key
    ).select("_owner", F.col("ciphered").alias("_owner_key"))
    return specimens.join(owners, "_owner", "left").select(
        F.lit("specimen").alias("type"),
        F.col("_owner_key").alias("case.patientSequenceNumber"),
        "biopsySequenceNumber",
        *store_columns(kept_docs),
    )


def extract_nucleic_acid(kept_docs: DataFrame) -> DataFrame:
    return lab_messages(kept_docs).filter(F.col("route") == "nucleic_acid").select(
        F.lit("nucleic_acid").alias("type"),
        F.col("biopsySequenceNumber").alias("specimen.biopsySequenceNumber"),
        "molecularSequenceNumber",
        "dnaConcentration",
        "dnaVolume",
        *store_columns(kept_docs),
    )


def extract_ihc_report(kept_docs: DataFrame) -> DataFrame:
    return ihc_messages(kept_docs).select(
        F.lit("ihc_assay_report").alias("type"),
        F.col("biopsySequenceNumber").alias("specimen.biopsySequenceNumber"),
        "biomarker",
        "result",
        *store_columns(kept_docs),
    )


def extract_variant_report(kept_docs: DataFrame) -> DataFrame:
    """variant_report node per confirmed sequence; the MSN comes from the copy-number report, else the run."""
    report = F.col("ion.copyNumberReport")
    return confirmed_sequences(kept_docs).select(
        F.lit("variant_report").alias("type"),
        F.coalesce(report["molecularSequenceNumber"], F.col("ion.molecularSequenceNumber")).alias(
            "sequencing_assay.molecularSequenceNumber"
        ),
        F.col("ion.jobName").alias("jobName"),
        report["mapd"].alias("mapd"),
        report["cellularity"].alias("cellularity"),
        report["tvc_version"].alias("tvc_version"),
        *store_columns(kept_docs),
    )


def extract_sequencing_assay(kept_docs: DataFrame) -> DataFrame:
    """sequencing_assay node per confirmed sequence; an empty control-panel MSN falls back to the run's."""
    panel = F.col("ion.oncomineControlPanel")
    return confirmed_sequences(kept_docs).select(
        F.lit("sequencing_assay").alias("type"),
        F.coalesce(F.nullif(panel["molecularSequenceNumber"], F.lit("")), F.col("ion.molecularSequenceNumber")).alias(
            "nucleic_acid.molecularSequenceNumber"
        ),
        render_pairs(panel["genes"]).alias("qc_result"),
        *store_columns(kept_docs),
    )


def small_variants(kept_docs: DataFrame) -> DataFrame:
    """SNV and indel entries of confirmed sequences in one pass, tagged with list, position and is_delins."""
    report = F.col("ion.variantReport")

    def tagged(arr: Column, name: str) -> Column:
        tagged_arr = F.transform(
            arr, lambda v, i: F.struct(F.lit(name).alias("list"), i.cast("int").alias("variant_pos"), v.alias("v"))
        )
        return F.coalesce(tagged_arr, F.array().cast(TAGGED_VARIANTS))

    entries = F.concat(
        tagged(report["singleNucleotideVariants"], "snv"),
        tagged(report["indels"], "indel"),
    )
    cols = carried(kept_docs)
    exploded = confirmed_sequences(kept_docs).select(
        *cols, "biopsy_pos", "sequence_pos", F.col("ion.jobName").alias("jobName"), F.explode(entries).alias("e")
    )
    return exploded.select(
        *cols, "biopsy_pos", "sequence_pos", "jobName", "e.list", "e.variant_pos", "e.v",
        is_delins(F.col("e.v.hgvs")).alias("is_delins"),
    )


def classify_variants(kept_docs: DataFrame) -> DataFrame:
    return small_variants(kept_docs).select(
        "entry_index", "arm_pos", PSN, "biopsy_pos", "sequence_pos", "list", "variant_pos",
        F.col("v.hgvs").alias("hgvs"), "is_delins",
    )


def _small_variant_node(variants: DataFrame, table: str) -> DataFrame:
    v = F.col("v")
    return variants.select(
        F.lit(table).alias("type"),
        F.col("jobName").alias("variant_report.jobName"),
        v["identifier"].alias("identifier"),
        v["gene"].alias("gene"),
        v["chromosome"].alias("chromosome"),
        v["exon"].alias("exon"),
        v["position"].alias("position"),
        v["reference"].alias("reference"),
        v["alternative"].alias("alternative"),
        v["alleleFrequency"].alias(f"{table}_of$alleleFrequency"),
        v["transcript"].alias("transcript"),
        F.coalesce(v["hgvs"], F.lit("")).alias("hgvs"),
        F.coalesce(v["genomicHgvs"], F.lit("")).alias("genomicHgvs"),
        v["oncominevariantclass"].alias("oncominevariantclass"),
        v["function"].alias("function"),
        v["protein"].alias("protein"),
        *store_columns(variants),
    )


def extract_snv(kept_docs: DataFrame) -> DataFrame:
    """snv_variant node: SNV entries that are not deletion-insertions."""
    variants = small_variants(kept_docs).filter((F.col("list") == "snv") & ~F.col("is_delins"))
    return _small_variant_node(variants, "snv_variant")


def extract_indel(kept_docs: DataFrame) -> DataFrame:
    """indel_variant node: indel entries that are not deletion-insertions."""
    variants = small_variants(kept_docs).filter((F.col("list") == "indel") & ~F.col("is_delins"))
    return _small_variant_node(variants, "indel_variant")


def union_delins(kept_docs: DataFrame) -> DataFrame:
    """delins_variant node: SNV and indel entries whose notation is a deletion-insertion."""
    return _small_variant_node(small_variants(kept_docs).filter(F.col("is_delins")), "delins_variant")


def extract_copy_number(kept_docs: DataFrame) -> DataFrame:
    seqs = confirmed_sequences(kept_docs).select(
        F.col("ion.jobName").alias("jobName"), *store_columns(kept_docs),
        F.explode("ion.variantReport.copyNumberVariants").alias("v"),
    )
    t = "copy_number_variant"
    return seqs.select(
        F.lit(t).alias("type"),
        F.col("jobName").alias("variant_report.jobName"),
        "v.identifier", "v.gene", "v.chromosome",
        F.col("v.copyNumber").alias(f"{t}_of$copyNumber"),
        F.col("v.confidenceInterval5percent").alias(f"{t}_of$confidenceInterval5percent"),
        F.col("v.confidenceInterval95percent").alias(f"{t}_of$confidenceInterval95percent"),
        "v.oncominevariantclass", "v.cancerGeneType",
        *store_columns(kept_docs),
    )


def extract_gene_fusion(kept_docs: DataFrame) -> DataFrame:
    seqs = confirmed_sequences(kept_docs).select(
        F.col("ion.jobName").alias("jobName"), *store_columns(kept_docs),
        F.explode("ion.variantReport.unifiedGeneFusions").alias("v"),
    )
    t = "gene_fusion_variant"
    return seqs.select(
        F.lit(t).alias("type"),
        F.col("jobName").alias("variant_report.jobName"),
        "v.identifier", "v.partnerGene",
        F.col("v.partnerReadCount").alias(f"{t}_of$partnerReadCount"),
        "v.driverGene",
        F.col("v.driverReadCount").alias(f"{t}_of$driverReadCount"),
        "v.oncominevariantclass",
        *store_columns(kept_docs),
    )


def extract_arm(dimension: DataFrame, current_versions: DataFrame) -> DataFrame:
    """arm node: one row per distinct (public arm, target, drug, publication, trial) of configured arms.

    Arms whose current version does not list exactly one drug are left out (quarantined).
    """
    arms = dimension.filter(F.col("arm_id").isNotNull()).join(current_versions, "arm_id", "inner")
    return (
        arms.filter(F.col("drugs") == 1)
        .select(
            F.col("publicArmId").alias("arm_id"),
            F.col("gene").alias("arm_target"),
            F.col("drug").alias("arm_drug"),
            F.col("pubmedId").alias("pubmed_id"),
            F.col("clinicalTrialID").alias("clinical_trial.clinical_trial_id"),
        )
        .distinct()
    )


def arm_quarantine(dimension: DataFrame, current_versions: DataFrame) -> DataFrame:
    """Configured source arms left out of the arm node: no arm document, or not exactly one drug."""
    arms = dimension.filter(F.col("arm_id").isNotNull()).join(current_versions, "arm_id", "left")
    reason = F.when(F.col("drugs").isNull(), F.lit("arm_document_missing")).otherwise(F.lit("arm_drug_count"))
    return arms.filter(F.col("drugs").isNull() | (F.col("drugs") != 1)).select(
        "entry_index", "arm_pos", F.col("arm_id").alias("source_arm"), reason.alias("reason"), "drugs"
    )


# ---- assignments -------------------------------------------------------------------------------


def own_arm_assignments(kept_assignment_docs: DataFrame) -> DataFrame:
    """Assignments of kept pairs to the pair's own source arm, judged by the first listed arm.

    Carries step (last message step, else its own), reason (last logic entry for the arm) and the
    pair columns needed by the report.
    """
    exploded = kept_assignment_docs.select(
        *carried(kept_assignment_docs), F.posexplode("patientAssignments").alias("assignment_pos", "a")
    )
    first_arm = F.get(F.col("a.treatmentArms"), 0)["treatmentArmId"]
    kept = exploded.filter(
        ~F.col("a.patientAssignmentStatus").eqNullSafe("NO_ARM_ASSIGNED")
        & first_arm.isNotNull()
        & (first_arm != "")
        & (first_arm == F.col("source_arm"))
    )
    message_steps = F.filter(F.col("a.patientAssignmentMessages.stepNumber"), lambda s: s.isNotNull())
    logic = F.filter(F.col("a.patientAssignmentLogic"), lambda e: e["treatmentArmId"] == F.col("source_arm"))
    return kept.select(
        *carried(kept_assignment_docs),
        F.col("assignment_pos").cast("int").alias("assignment_pos"),
        F.col("a.biopsySequenceNumber").alias("biopsySequenceNumber"),
        F.col("a.stepNumber").alias("stepNumber"),
        count_of(F.col("a.treatmentArms")).alias("arms"),
        F.coalesce(F.try_element_at(message_steps, F.lit(-1)), F.col("a.stepNumber")).alias("step"),
        F.try_element_at(logic, F.lit(-1))["reason"].alias("reason"),
    )


ASSIGNMENT_KEY = PAIR_KEY + ["assignment_pos"]


def filter_own_arm_assignments(own: DataFrame) -> DataFrame:
    return own.select(*ASSIGNMENT_KEY, "biopsySequenceNumber", "stepNumber", "arms")


def last_step_override(own: DataFrame) -> DataFrame:
    return own.select(*ASSIGNMENT_KEY, "step")


def lookup_assignment_reason(own: DataFrame) -> DataFrame:
    return own.select(*ASSIGNMENT_KEY, "reason")


def last_confirmed_jobs(sequences: DataFrame) -> DataFrame:
    """Per pair and biopsy number: the job of the last confirmed sequence by (biopsy_pos, sequence_pos)."""
    return (
        sequences.filter(F.col("biopsySequenceNumber").isNotNull())
        .groupBy(*PAIR_KEY, "biopsySequenceNumber")
        .agg(F.max_by("jobName", F.struct("biopsy_pos", "sequence_pos")).alias("jobName"))
    )


def with_assignment_job(own: DataFrame, sequences: DataFrame) -> DataFrame:
    """Own-arm assignments with the job of the last confirmed sequence on their biopsy (null if none)."""
    return own.join(last_confirmed_jobs(sequences), PAIR_KEY + ["biopsySequenceNumber"], "left")


def lookup_assignment_job(own_with_job: DataFrame) -> DataFrame:
    return own_with_job.select(*ASSIGNMENT_KEY, "jobName")


def extract_assignment_report(own_with_job: DataFrame) -> DataFrame:
    """Assignment-report rows: source arm, pseudonym, biopsy, job, step, reason and enrolment outcome."""
    return own_with_job.select(
        F.col("source_arm").alias("arm_id"),
        F.col("ciphered").alias(PSN),
        "biopsySequenceNumber",
        "jobName",
        F.col("step").alias("stepNumber"),
        F.col("reason").alias("patientAssignmentLogic"),
        F.col("outcome").alias("assignmentStatusOutcome"),
        *store_columns(own_with_job),
    )


def with_public_arm_of(reports: DataFrame, public: DataFrame) -> DataFrame:
    """Assignment-report rows keyed by source arm, with arm_id replaced by the first listing's public arm."""
    return reports.withColumnRenamed("arm_id", "source_arm").join(
        public.select(F.col("arm_id").alias("source_arm"), F.col("public_arm").alias("arm_id")), "source_arm", "left"
    )
