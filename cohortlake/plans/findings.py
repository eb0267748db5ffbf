"""Every data-quality finding of an extraction, with the place in the source where it occurs.

The rules are those that the audit counts. Findings name patients by their pseudonym only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.operators.shape import count_of
from cohortlake.plans import cohort, extract
from cohortlake.plans.jobs import AUDIT_RULES, Inputs, delins_in

PLACE = "array<struct<rule:string, biopsy_pos:int, item_pos:int>>"


def _found(rule: str, items: Column, times, biopsy: Column) -> Column:
    """An entry per issue: ``times`` gives how many issues of a rule one item of a list has."""
    def of_item(item: Column, place: Column) -> Column:
        entry = F.struct(F.lit(rule).alias("rule"), biopsy.cast("int").alias("biopsy_pos"), place.cast("int").alias("item_pos"))
        return F.array_repeat(entry, F.coalesce(times(item).cast("int"), F.lit(0)))

    return F.coalesce(F.flatten(F.transform(items, of_item)), F.array().cast(PLACE))


def _in_biopsy(b: Column, place: Column) -> Column:
    undated = lambda m: m.isNotNull() & extract.has_key(m, "result") & ~extract.has_key(m, "reportedDate")
    return F.concat(
        _found("ihc_without_date", b["assayMessages"], undated, place),
        _found("rejected_message", b["mdAndersonMessages"], lambda m: m["status"] == "REJECTED", place),
        _found("unconfirmed_sequence", b["nextGenerationSequences"], lambda s: ~s["status"].eqNullSafe("CONFIRMED"), place),
        _found("delins_reclassified", b["nextGenerationSequences"], delins_in, place),
    )


def _arm_findings(inputs: Inputs) -> DataFrame:
    versions = cohort.latest_arm_version(inputs.arm_docs).select("arm_id", "drugs")
    arms = cohort.expand_arm_dimension(inputs.arm_config).join(versions, "arm_id", "left")
    return arms.filter(F.coalesce("drugs", F.lit(-1)) != 1).select(F.lit("arm_drug_count").alias("rule"), "entry_index", "arm_pos")


def _cohort_findings(pairs: DataFrame) -> DataFrame:
    rules = F.array(
        F.when(F.col("matches") == 0, "blind_id_missing"), F.when(F.col("matches") >= 2, "blind_id_ambiguous"),
        F.when(~F.col("has_document"), "document_missing"),
    )
    return pairs.select(F.explode(F.array_compact(rules)).alias("rule"), "entry_index", "arm_pos", F.col("ciphered").alias("patient"))


def _document_findings(kept_docs: DataFrame) -> DataFrame:
    nowhere = F.array(F.struct(F.lit("disease_count").alias("rule"), F.lit(None).alias("biopsy_pos"), F.lit(None).alias("item_pos")))
    inside = F.coalesce(F.flatten(F.transform("biopsies", _in_biopsy)), F.array().cast(PLACE))
    places = F.concat(F.when(count_of(F.col("diseases")) != 1, nowhere.cast(PLACE)).otherwise(F.array().cast(PLACE)), inside)
    return kept_docs.select("entry_index", "arm_pos", F.col("ciphered").alias("patient"), F.explode(places).alias("f")).select(
        "f.rule", "entry_index", "arm_pos", "patient", "f.biopsy_pos", "f.item_pos"
    )


def _assignment_findings(kept_assignment_docs: DataFrame) -> DataFrame:
    given = kept_assignment_docs.select(
        "entry_index", "arm_pos", "source_arm", F.col("ciphered").alias("patient"), F.posexplode("patientAssignments").alias("item_pos", "a")
    ).filter(~F.col("a.patientAssignmentStatus").eqNullSafe("NO_ARM_ASSIGNED"))
    arms, first = count_of(F.col("a.treatmentArms")), F.get(F.col("a.treatmentArms"), 0)["treatmentArmId"]
    named = F.coalesce(first, F.lit("")) != ""
    rules = F.array(
        F.when(arms == 0, "assignment_no_arm"), F.when(arms > 1, "assignment_several_arms"),
        F.when((arms > 0) & ~named, "assigned_arm_without_id"), F.when(named & (first != F.col("source_arm")), "assignment_other_arm"),
    )
    return given.select(F.explode(F.array_compact(rules)).alias("rule"), "entry_index", "arm_pos", "patient", "item_pos")


def list_audit_findings(pairs: DataFrame, kept_docs: DataFrame, kept_assignment_docs: DataFrame, inputs: Inputs) -> DataFrame:
    """One row per issue that the audit counts: rule, severity, listing, patient's pseudonym and position.

    biopsy_pos and item_pos are positions in the patient's current document: of the biopsy, and in it of the assay
    message, lab message or sequence. For assignments, item_pos is the position in the patient's assignments. A patient
    in two listings has the findings in both. One without exactly one blind ID has no pseudonym.
    """
    parts = [
        _arm_findings(inputs), _cohort_findings(pairs), _document_findings(kept_docs), _assignment_findings(kept_assignment_docs),
    ]
    severity = F.create_map(*[F.lit(x) for rule in AUDIT_RULES for x in rule])
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(
        "rule", severity[F.col("rule")].alias("severity"), "entry_index", "arm_pos", "patient", F.col("biopsy_pos").cast("int").alias("biopsy_pos"),
        F.col("item_pos").cast("int").alias("item_pos"),
    )
