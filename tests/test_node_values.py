"""Node and loader tables of one small invented release, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from cohortlake import runs, schemas

PSN = "patientSequenceNumber"
# Everything below is made up for the test: patients 101 and 102 are enrolled in arm SRC-A, 103 only has documents.
TIME = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def variant(identifier, hgvs, **more):
    return {"identifier": identifier, "gene": "KRAS", "chromosome": "chr12", "exon": "2.0", "position": 25, "reference": "C",
            "alternative": "T", "alleleFrequency": 0.125, "hgvs": hgvs} | more


REPORT = {
    "singleNucleotideVariants": [
        variant("S1", "c.35G>A", transcript="NM_1", function="missense", protein="p.G12D", genomicHgvs="g.1"),
        variant("S2", "c.1delAinsGT"),
        variant("S3", None, reference=None, alternative=""),
    ],
    "indels": [variant("I1", "c.5del", alternative=None), variant("I2", "c.7delinsA")],
    "copyNumberVariants": [{
        "identifier": "C1", "gene": "MYC", "chromosome": "chr8", "copyNumber": 7.126, "confidenceInterval5percent": 6.0,
        "confidenceInterval95percent": 8.254, "oncominevariantclass": "Amplification", "cancerGeneType": "oncogene",
    }],
    "unifiedGeneFusions": [{
        "identifier": "F1", "partnerGene": "EML4", "partnerReadCount": 10, "driverGene": "ALK", "driverReadCount": 20,
        "oncominevariantclass": "Fusion",
    }],
}
SEQUENCES = [
    {"status": "CONFIRMED", "ionReporterResults": {
        "jobName": "job1", "molecularSequenceNumber": "M1", "dnaBamFilePath": "s3://in/a/x.BAM?v=1", "vcfFilePath": "s3://in/a/y.vcf",
        "copyNumberReport": {"molecularSequenceNumber": "M1c", "mapd": "0.250", "cellularity": "80.0", "tvc_version": "5.2"},
        "oncomineControlPanel": {"molecularSequenceNumber": "", "genes": [{"key": "g1", "value": "1"}, {"key": "g2", "value": None}]},
        "variantReport": REPORT,
    }},
    {"status": "PENDING", "ionReporterResults": {"jobName": "job2", "molecularSequenceNumber": "M2", "vcfFilePath": "s3://in/a/p.vcf",
                                                 "variantReport": REPORT}},
]
MESSAGES = [
    {"message": "SPECIMEN_RECEIVED", "biopsySequenceNumber": "B1"},
    {"message": "SPECIMEN_RECEIVED", "status": "REJECTED", "biopsySequenceNumber": "B0"},
    {"message": "SPECIMEN_RECEIVED", PSN: "102", "biopsySequenceNumber": "B2"},
    {"message": "NUCLEIC_ACID_SENDOUT", "biopsySequenceNumber": "B1", "molecularSequenceNumber": "M1", "dnaConcentration": "2.50",
     "dnaVolume": "1.2E1"},
    {"message": "OTHER", "biopsySequenceNumber": "B9"},
]
ASSAYS = [
    [{"key": "biopsySequenceNumber", "value": "B1"}, {"key": "biomarker", "value": "ICCPTENs"}, {"key": "result", "value": "NEGATIVE"}],
    [{"key": "biomarker", "value": "ICCMLH1s"}],
]
PATIENTS = [
    {PSN: "101", "fetched_at": TIME, "gender": "FEMALE", "races": ["WHITE", None, "ASIAN"], "ethnicity": "NOT_REPORTED",
     "currentPatientStatus": "ON_ARM", "currentStepNumber": "1",
     "diseases": [{"_id": "10.0", "ctepTerm": "Melanoma", "ctepCategory": None, "ctepSubCategory": "Skin"}],
     "priorDrugs": [{"drugs": [{"name": "d1"}, {"name": "d2"}]}, {"drugs": []}, {"drugs": [{"name": "d3"}]}],
     "biopsies": [{"biopsySequenceNumber": "B1", "mdAndersonMessages": MESSAGES, "assayMessages": ASSAYS,
                   "nextGenerationSequences": SEQUENCES}]},
    {PSN: "101", "fetched_at": TIME - dt.timedelta(days=90), "gender": "STALE"},
    {PSN: "102", "fetched_at": TIME - dt.timedelta(days=90), "diseases": [{"ctepTerm": "a"}, {"ctepTerm": "b"}]},
    {PSN: "103", "fetched_at": TIME, "biopsies": [{"nextGenerationSequences": [
        {"status": "CONFIRMED", "ionReporterResults": {
            "molecularSequenceNumber": "M3", "vcfFilePath": "s3://in/a/z.vcf", "variantReport": {
                "singleNucleotideVariants": [variant("S9", None), variant("S10", None, gene=None)],
                "unifiedGeneFusions": [{"partnerGene": "KRAS", "driverGene": "KRAS"}, {"partnerGene": "OLD", "driverGene": "KRAS"}]}}}]}]},
]
CONTENT = b"variants"
TABLES = {
    "arm_config": [("PUB-A1", 0, ["SRC-A"], "NCT1", "phs1", 7, "bucket")],
    "arm_docs": [("SRC-A", [("1", "OLD", [("x",)]), ("2", "KRAS", [("drug",)])])],
    "enrolment_records": [("SRC-A", 1, 1, "101", "1", "ON"), ("SRC-A", 1, 2, "102", "2", None)],
    "patient_docs": PATIENTS,
    "assignment_docs": [("101", TIME, [
        ("ASSIGNED", "B1", "0", [("SRC-A",)], [(None,), ("1",), ("2",), (None,)], [("SRC-A", "first"), ("SRC-B", "other"), ("SRC-A", "last")]),
        ("NO_ARM_ASSIGNED", "B1", "0", [], None, None),
        ("ASSIGNED", "B1", "0", [("SRC-B",), ("SRC-A",)], None, None),
        ("ASSIGNED", "B1", "0", None, None, None),
        (None, "B1", "0", [("",)], None, None),
    ]), ("101", TIME - dt.timedelta(days=1), None)],
    "id_mapping": [(101, "9001"), (102, "9002"), (103, "9003")],
    "seq_files": [("s3://in/a/y.vcf", TIME, len(CONTENT), CONTENT, hashlib.md5(CONTENT).hexdigest())],
    "published_files": [
        (f"s3://{bucket}/{key}", bucket, key, 5, "m", TIME)
        for bucket, key in [("bucket", "M1/y.vcf"), ("elsewhere", "M1/y.vcf"), ("bucket", "M2/p.vcf"), ("bucket", "M3/z.vcf"), ("bucket", "M9/q")]
    ] + [(None, "bucket", None, 1, None, None)],
}


@pytest.fixture(scope="module")
def release(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("invented-release"))
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, schemas.struct_type(schemas.INPUTS[name])).write.parquet(f"{folder}/{name}.parquet")
    return folder


def md5(text):
    return "KTX-VAR-" + hashlib.md5(text.encode()).hexdigest()


def small_node(table, identifier, hgvs, reference="C", alternative="T", **more):
    return (table, "job1", identifier, "KRAS", "chr12", "2.0", 25, reference, alternative, 0.125, more.get("transcript"), hgvs,
            more.get("genomic", ""), None, more.get("function"), more.get("protein"))


NOTED = {"transcript": "NM_1", "genomic": "g.1", "function": "missense", "protein": "p.G12D"}
# The keyed rotation by one turns blind ID 9001 into 0112, and 9002 into 0113.
EXPECTED = {
    "extract_arm": [("PUB-A1", "KRAS", "drug", 7, "NCT1")],
    "extract_case": [
        ("case", "PUB-A1", "9001", "0112", "FEMALE", "WHITE, ASIAN", "NOT_REPORTED", "ON_ARM", "1", "Melanoma", None, "Skin", "10.0", "d1, d3"),
        ("case", "PUB-A1", "9002", "0113", None, "", None, None, None, None, None, None, None, ""),
    ],
    "extract_specimen": [("specimen", "0112", "B1"), ("specimen", "0113", "B2")],
    "extract_nucleic_acid": [("nucleic_acid", "B1", "M1", "2.50", "1.2E1")],
    "extract_ihc_report": [("ihc_assay_report", "B1", "ICCPTENs", "NEGATIVE")],
    "extract_variant_report": [("variant_report", "M1c", "job1", "0.250", "80.0", "5.2")],
    "extract_sequencing_assay": [("sequencing_assay", "M1", "g1: 1; g2: None")],
    "extract_snv": [small_node("snv_variant", "S1", "c.35G>A", **NOTED), small_node("snv_variant", "S3", "", None, "")],
    "extract_indel": [small_node("indel_variant", "I1", "c.5del", alternative=None)],
    "union_delins": [small_node("delins_variant", "S2", "c.1delAinsGT"), small_node("delins_variant", "I2", "c.7delinsA")],
    "extract_copy_number": [("copy_number_variant", "job1", "C1", "MYC", "chr8", 7.126, 6.0, 8.254, "Amplification", "oncogene")],
    "extract_gene_fusion": [("gene_fusion_variant", "job1", "F1", "EML4", 10, "ALK", 20, "Fusion")],
    "transform_arm": [("TRUE", "arm", "NCT1", "A1", "KRAS", "drug", 7)],
    "transform_case": [
        ("case", "TRUE", "A1", "KTX-0112", "0112", "Female", "White, Asian", "Not reported", "ON_ARM", "1", "Melanoma", "-", "Skin", "10", "d1, d3"),
        ("case", "TRUE", "A1", "KTX-0113", "0113", None, None, None, None, None, "-", "-", None, None, None),
    ],
    "transform_specimen": [
        ("specimen", "TRUE", "KTX-0112", "KTX-SP-B1", "B1", "Tumor"), ("specimen", "TRUE", "KTX-0113", "KTX-SP-B2", "B2", "Tumor"),
    ],
    "transform_nucleic_acid": [("nucleic_acid", "TRUE", "KTX-SP-B1", "KTX-NA-M1", "M1", "2.5", "12", "Pooled DNA/cDNA")],
    "transform_ihc_report": [("ihc_assay_report", "TRUE", "KTX-SP-B1", "KTX-ASSAY-B1PTEN", "PTEN", "LOST")],
    "transform_sequencing_assay": [
        ("sequencing_assay", "TRUE", "KTX-NA-M1", "KTX-SEQ-M1", "g1: 1; g2: None", "Ion Torrent", "Targeted NGS"),
    ],
    "transform_variant_report": [("variant_report", "TRUE", "KTX-SEQ-M1c", "KTX-VAR-REP-job1", "job1", "0.250", "80", "5.2", "GRCh37")],
    "transform_snv": [
        ("snv_variant", "TRUE", "KTX-VAR-REP-job1", md5("chr1225CTc.35G>A"), "S1", "KRAS", "chr12", "2", 25, "C", "T", 0.12, "NM_1",
         "c.35G>A", None, "missense", "p.G12D", "g.1"),
        ("snv_variant", "TRUE", "KTX-VAR-REP-job1", md5("chr1225--"), "S3", "KRAS", "chr12", "2", 25, "-", "-", 0.12, "-", None, None, "-",
         "-", None),
    ],
    "transform_indel": [
        ("indel_variant", "TRUE", "KTX-VAR-REP-job1", md5("chr1225C-c.5del"), "I1", "KRAS", "chr12", "2", 25, "C", "-", 0.12, None, "c.5del",
         None, None, None, None),
    ],
    "transform_copy_number": [
        ("copy_number_variant", "TRUE", "KTX-VAR-REP-job1", md5("C1"), "C1", "MYC", "chr8", 7.13, 6.0, 8.25, "Amplification", "oncogene"),
    ],
    "transform_gene_fusion": [
        ("gene_fusion_variant", "TRUE", "KTX-VAR-REP-job1", md5("EML4ALKF1"), "F1", "EML4", 10, "ALK", 20, "Fusion"),
    ],
    "fill_missing": [("job1", "S1", "C", "T", "NM_1", "p.G12D", "missense"), ("job1", "S3", "-", "-", "-", "-", "-")],
    "mint_prefixed_keys": [("job1", "KTX-SEQ-M1c", "KTX-VAR-REP-job1")],
    "mint_hash_keys": [
        ("snv_variant", "KTX-VAR-REP-job1", "S1", md5("chr1225CTc.35G>A")), ("snv_variant", "KTX-VAR-REP-job1", "S3", md5("chr1225--")),
        ("indel_variant", "KTX-VAR-REP-job1", "I1", md5("chr1225C-c.5del")), ("copy_number_variant", "KTX-VAR-REP-job1", "C1", md5("C1")),
        ("gene_fusion_variant", "KTX-VAR-REP-job1", "F1", md5("EML4ALKF1")),
    ],
    "summarize_run": [
        ("arm", 1), ("case", 2), ("specimen", 2), ("nucleic_acid", 1), ("ihc_assay_report", 1), ("sequencing_assay", 1), ("variant_report", 1),
        ("snv_variant", 2), ("indel_variant", 1), ("delins_variant", 2), ("copy_number_variant", 1), ("gene_fusion_variant", 1),
        ("assignment_report_file", 1), ("cases_seen", 2), ("files_processed", 1), ("files_skipped", 1), ("patients_quarantined", 0),
    ],
    "refresh_changed_patients": [("101", (TIME - dt.timedelta(days=90)).replace(tzinfo=None), TIME.replace(tzinfo=None), "replace")],
    "withdraw_published_files": [
        ("s3://elsewhere/M1/y.vcf", 5, "wrong_store"), ("s3://bucket/M2/p.vcf", 5, "not_releasable"),
        ("s3://bucket/M3/z.vcf", 5, "not_releasable"), ("s3://bucket/M9/q", 5, "unknown"), (None, 1, "unknown"),
    ],
    # The variant report names the number of its copy-number report, which no sequencing assay has.
    "release_loader_tables": [
        ("arm", 1, 1, 0, 0), ("case", 2, 2, 0, 0), ("specimen", 2, 2, 0, 0), ("nucleic_acid", 1, 1, 0, 0), ("ihc_assay_report", 1, 1, 0, 0),
        ("sequencing_assay", 1, 1, 0, 0), ("variant_report", 1, 0, 0, 1), ("snv_variant", 2, 0, 0, 2), ("indel_variant", 1, 0, 0, 1),
        ("copy_number_variant", 1, 0, 0, 1), ("gene_fusion_variant", 1, 0, 0, 1), ("assignment_report_file", 1, 1, 0, 0),
    ],
    "join_cohort": [
        (0, 0, "SRC-A", "PUB-A1", "101", "ON", "phs1", "bucket", True, True), (0, 0, "SRC-A", "PUB-A1", "102", None, "phs1", "bucket", True, True),
    ],
    "route_lab_messages": [
        (0, 0, "101", 0, 0, "specimen", None, "B1", None, None, None), (0, 0, "101", 0, 2, "specimen", "102", "B2", None, None, None),
        (0, 0, "101", 0, 3, "nucleic_acid", None, "B1", "M1", "2.50", "1.2E1"),
    ],
    "find_arm_candidates": [("SRC-A", "103", "KRAS", 3)],
    "flag_identifying_cases": [
        ("0112", a, 1) for a in ("gender", "race", "ethnicity", "disease", "prior_drugs")
    ] + [("0113", a, 1) for a in ("gender", "race", "ethnicity", "disease", "prior_drugs")],
    "collapse_maps": [("101", 0, 0, "g1: 1; g2: None"), ("101", 0, 1, ""), ("103", 0, 0, "")],
    "filter_own_arm_assignments": [(0, 0, "101", 0, "B1", "0", 1)],
    "last_step_override": [(0, 0, "101", 0, "2")],
    "lookup_assignment_reason": [(0, 0, "101", 0, "last")],
    "lookup_assignment_job": [(0, 0, "101", 0, "job1")],
    "audit_records": [
        ("arm_drug_count", "fatal", 0), ("blind_id_missing", "error", 0), ("blind_id_ambiguous", "error", 0), ("document_missing", "fatal", 0),
        ("disease_count", "error", 1), ("ihc_without_date", "warning", 1), ("rejected_message", "info", 1), ("unconfirmed_sequence", "info", 1),
        ("delins_reclassified", "info", 2), ("assignment_no_arm", "warning", 1), ("assignment_several_arms", "warning", 1),
        ("assigned_arm_without_id", "error", 1), ("assignment_other_arm", "warning", 1),
    ],
    "list_audit_findings": [
        ("disease_count", "error", 0, 0, "0113", None, None), ("ihc_without_date", "warning", 0, 0, "0112", 0, 0),
        ("rejected_message", "info", 0, 0, "0112", 0, 1), ("unconfirmed_sequence", "info", 0, 0, "0112", 0, 1),
        ("delins_reclassified", "info", 0, 0, "0112", 0, 0), ("delins_reclassified", "info", 0, 0, "0112", 0, 0),
        ("assignment_no_arm", "warning", 0, 0, "0112", None, 3), ("assignment_several_arms", "warning", 0, 0, "0112", None, 2),
        ("assigned_arm_without_id", "error", 0, 0, "0112", None, 4), ("assignment_other_arm", "warning", 0, 0, "0112", None, 2),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_rows_are_those_worked_out_by_hand(spark, release, name):
    got = [tuple(r) for r in getattr(runs, name)(spark, release).collect()]
    assert sorted(got, key=repr) == sorted(EXPECTED[name], key=repr)


def test_written_node_tables_have_their_headers_and_counts(spark, release):
    got = {r.table: (r.header, r.rows) for r in runs.sink_node_csv(spark, release).collect()}
    counts = dict(EXPECTED["summarize_run"])
    assert got == {t: (",".join(schemas.node_columns(t)), counts[t]) for t in got} and len(got) == 12


def test_manifest_lists_the_one_verified_file(spark, release):
    [row] = runs.sequencing_file_manifest(spark, release).collect()
    assert (row[PSN], row.md5, row.size, row.acl, row.url, row.file_type, row.file_format) == (
        "0112", hashlib.md5(CONTENT).hexdigest(), len(CONTENT), "['phs1']", "s3://bucket/M1/y.vcf", "VCF", "vcf",
    )
