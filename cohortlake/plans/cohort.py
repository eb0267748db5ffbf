"""Cohort selection: current arm versions, enrolled patients, arm dimension, blind IDs and the cohort.

The reference behaviour is a set of per-arm and per-patient lookups; here each is one relational
step. Aggregations are keyed so that partial aggregation folds hot arms and patients on the map
side, and joins carry no hints: the planner broadcasts a side only when its measured size is under
the broadcast threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.keys import pseudonymize
from cohortlake.operators.shape import count_of, parse_integer

PSN = "patientSequenceNumber"


def latest_arm_version(arm_docs: DataFrame) -> DataFrame:
    """Each arm's current version: the greatest version text, the first listed winning ties.

    A null version ranks below every text. Returns arm_id, version_index, version, gene, drugs, drug
    (the only drug's name when there is exactly one).
    """
    versions = arm_docs.select("arm_id", F.posexplode("versions").alias("version_index", "v"))
    drugs = count_of(F.col("v.treatmentArmDrugs"))
    candidates = versions.select(
        "arm_id",
        F.struct(
            F.col("version_index").cast("int").alias("version_index"),
            F.col("v.version").alias("version"),
            F.col("v.gene").alias("gene"),
            drugs.alias("drugs"),
            F.when(drugs == 1, F.get(F.col("v.treatmentArmDrugs"), 0)["name"]).alias("drug"),
        ).alias("chosen"),
        F.struct(F.col("v.version").alias("version"), (-F.col("version_index")).alias("earlier")).alias("rank"),
    )
    best = candidates.groupBy("arm_id").agg(F.max_by("chosen", "rank").alias("chosen"))
    return best.select("arm_id", "chosen.*")


def enrolled_slot(slot) -> F.Column:
    """The parsed slot; null or unreadable text counts as -1."""
    return F.coalesce(parse_integer(slot), F.lit(-1).cast("bigint"))


def filter_enrolled(arm_docs: DataFrame, enrolment_records: DataFrame) -> DataFrame:
    """Enrolment records of each arm's current version whose slot is above 0."""
    current = latest_arm_version(arm_docs).select("arm_id", "version_index")
    passing = enrolment_records.withColumn("slot_value", enrolled_slot(F.col("slot"))).filter(F.col("slot_value") > 0)
    return passing.join(current, ["arm_id", "version_index"], "inner").select(
        "arm_id", "record_seq", PSN, "slot_value", "assignmentStatusOutcome"
    )


def last_enrolment_outcome(arm_docs: DataFrame, enrolment_records: DataFrame) -> DataFrame:
    """One outcome per (arm, patient): the outcome of the last passing record, even when null."""
    return (
        filter_enrolled(arm_docs, enrolment_records)
        .groupBy("arm_id", PSN)
        .agg(
            F.max_by("assignmentStatusOutcome", "record_seq").alias("outcome"),
            F.count(F.lit(1)).alias("records"),
        )
    )


def expand_arm_dimension(arm_config: DataFrame) -> DataFrame:
    """One row per listed source arm of each configuration entry, with the entry's attributes."""
    return arm_config.select(
        "entry_index",
        F.posexplode("matchArms").alias("arm_pos", "arm_id"),
        "publicArmId",
        "clinicalTrialID",
        "phsId",
        "pubmedId",
        "bucketName",
    ).select(
        "entry_index", F.col("arm_pos").cast("int").alias("arm_pos"), "arm_id", "publicArmId", "clinicalTrialID",
        "phsId", "pubmedId", "bucketName",
    )


def join_public_arm(arm_config: DataFrame) -> DataFrame:
    """Per source arm: public arm of the first listing, access id of the last, number of listings."""
    position = F.struct("entry_index", "arm_pos")
    return (
        expand_arm_dimension(arm_config)
        .filter(F.col("arm_id").isNotNull())
        .groupBy("arm_id")
        .agg(
            F.min_by("publicArmId", position).alias("public_arm"),
            F.max_by("phsId", position).alias("phsId"),
            F.count(F.lit(1)).alias("listings"),
        )
    )


def mapping_matches(id_mapping: DataFrame) -> DataFrame:
    """Per case id: number of mapping rows (repeats counted) and the blind id when there is one row."""
    return id_mapping.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.min("deidentification_id").alias("only_blind_id"),
    )


def with_blind_id(df: DataFrame, id_mapping: DataFrame, psn_col: str = PSN, cipher_key: int = 1) -> DataFrame:
    """Add matches, blind_id (only with exactly one mapping row) and its pseudonym (ciphered)."""
    matched = df.withColumn("_case_id", parse_integer(F.col(psn_col))).join(
        mapping_matches(id_mapping).withColumnRenamed("case_id", "_case_id"), "_case_id", "left"
    )
    matches = F.coalesce(F.col("matches"), F.lit(0).cast("bigint"))
    blind = F.when(matches == 1, F.col("only_blind_id"))
    return (
        matched.withColumn("matches", matches)
        .withColumn("blind_id", blind)
        .withColumn("ciphered", pseudonymize(F.col("blind_id"), cipher_key))
        .drop("_case_id", "only_blind_id")
    )


def document_keys(patient_docs: DataFrame) -> DataFrame:
    """Distinct PSNs that have at least one landed document."""
    return patient_docs.select(PSN).distinct().withColumn("has_document", F.lit(True))


def cohort_pairs(
    arm_config: DataFrame,
    arm_docs: DataFrame,
    enrolment_records: DataFrame,
    patient_docs: DataFrame,
    id_mapping: DataFrame,
    cipher_key: int = 1,
) -> DataFrame:
    """Every (listing, enrolled patient) pair with everything later steps need.

    Besides the cohort columns it carries the listing's own public arm (listing_public_arm) and the
    patient's blind-id match count, blind id and pseudonym.
    """
    dimension = expand_arm_dimension(arm_config).filter(F.col("arm_id").isNotNull())
    public = join_public_arm(arm_config).select("arm_id", "public_arm")
    outcomes = last_enrolment_outcome(arm_docs, enrolment_records).select("arm_id", PSN, "outcome")
    pairs = (
        dimension.join(outcomes, "arm_id", "inner")
        .join(public, "arm_id", "left")
        .join(document_keys(patient_docs), PSN, "left")
        .withColumn("has_document", F.coalesce(F.col("has_document"), F.lit(False)))
    )
    pairs = with_blind_id(pairs, id_mapping, PSN, cipher_key)
    return pairs.select(
        "entry_index",
        "arm_pos",
        F.col("arm_id").alias("source_arm"),
        "public_arm",
        PSN,
        "outcome",
        "phsId",
        "bucketName",
        "has_document",
        (F.col("has_document") & (F.col("matches") == 1)).alias("kept"),
        F.col("publicArmId").alias("listing_public_arm"),
        "matches",
        "blind_id",
        "ciphered",
    )


COHORT_COLUMNS = [
    "entry_index", "arm_pos", "source_arm", "public_arm", PSN, "outcome", "phsId", "bucketName", "has_document", "kept",
]


def join_cohort(pairs: DataFrame) -> DataFrame:
    """The cohort: one row per listing and enrolled patient, with whether it can be extracted."""
    return pairs.select(*COHORT_COLUMNS)


def join_blind_id(pairs: DataFrame) -> DataFrame:
    """One row per distinct cohort PSN: mapping matches, blind id (exactly one match) and pseudonym."""
    return pairs.select(PSN, "matches", "blind_id", "ciphered").distinct()


def cohort_quarantine(pairs: DataFrame) -> DataFrame:
    """Cohort rows that extraction holds back, with the reason."""
    reason = (
        F.when(~F.col("has_document"), F.lit("no_document"))
        .when(F.col("matches") == 0, F.lit("blind_id_missing"))
        .otherwise(F.lit("blind_id_ambiguous"))
    )
    return pairs.filter(~F.col("kept")).select(
        "entry_index", "arm_pos", "source_arm", PSN, reason.alias("reason")
    )


def kept_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.filter(F.col("kept"))


def validate_id_mapping(case_list: DataFrame, id_mapping: DataFrame, psn_col: str = PSN) -> DataFrame:
    """Listed patients without exactly one mapping row: problem 'missing' or 'duplicate' and the count.

    Mapping rows of unlisted patients are ignored, repeated or not. An empty result means the list
    passes.
    """
    listed = case_list.select(F.col(psn_col).alias(PSN)).distinct()
    checked = with_blind_id(listed, id_mapping, PSN)
    return checked.filter(F.col("matches") != 1).select(
        PSN,
        F.when(F.col("matches") == 0, F.lit("missing")).otherwise(F.lit("duplicate")).alias("problem"),
        "matches",
    )


def mapping_verdict(problems: DataFrame) -> bool:
    """Overall verdict of a mapping validation: True when no listed patient has a problem."""
    return problems.isEmpty()
