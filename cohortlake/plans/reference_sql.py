"""Reference SQL (DuckDB dialect) stating what the cohort, document and extraction queries return.

Each constant is an independent, flat restatement over the landed tables registered as views under
their names; the test suite runs it in DuckDB and compares the rows with the Spark query.
"""

from __future__ import annotations

import string

_DIGITS, _LOWER, _UPPER = string.digits, string.ascii_lowercase, string.ascii_uppercase
# Source and target alphabets of the key-1 rotation used for pseudonyms.
ROTATION_FROM = _DIGITS + _LOWER + _UPPER
ROTATION_TO = _DIGITS[1:] + _DIGITS[:1] + _LOWER[1:] + _LOWER[:1] + _UPPER[1:] + _UPPER[:1]


def _parsed_integer(col: str) -> str:
    stripped = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_full_match({stripped}, '[+-]?[0-9]+') THEN TRY_CAST({stripped} AS BIGINT) END)"


LATEST_ARM_VERSION_SQL = """
SELECT arm_id, version_index, version, gene, drugs, drug FROM (
  SELECT arm_id, version_index, v.version AS version, v.gene AS gene,
         CAST(coalesce(len(v.treatmentArmDrugs), 0) AS INTEGER) AS drugs,
         CASE WHEN len(v.treatmentArmDrugs) = 1 THEN v.treatmentArmDrugs[1].name END AS drug,
         row_number() OVER (PARTITION BY arm_id ORDER BY v.version DESC NULLS LAST, version_index) AS rn
  FROM (SELECT arm_id, unnest(versions) AS v, CAST(unnest(range(len(versions))) AS INTEGER) AS version_index
        FROM arm_docs)
) WHERE rn = 1
"""

FILTER_ENROLLED_SQL = f"""
SELECT arm_id, record_seq, patientSequenceNumber, slot_value, assignmentStatusOutcome FROM (
  SELECT e.arm_id, e.record_seq, e.patientSequenceNumber, e.assignmentStatusOutcome,
         coalesce({_parsed_integer('e.slot')}, -1) AS slot_value
  FROM enrolment_records e
  JOIN ({LATEST_ARM_VERSION_SQL}) c ON c.arm_id = e.arm_id AND c.version_index = e.version_index
) WHERE slot_value > 0
"""

LAST_ENROLMENT_OUTCOME_SQL = f"""
SELECT arm_id, patientSequenceNumber, outcome, records FROM (
  SELECT arm_id, patientSequenceNumber, assignmentStatusOutcome AS outcome,
         count(*) OVER (PARTITION BY arm_id, patientSequenceNumber) AS records,
         row_number() OVER (PARTITION BY arm_id, patientSequenceNumber ORDER BY record_seq DESC) AS rn
  FROM ({FILTER_ENROLLED_SQL})
) WHERE rn = 1
"""

EXPAND_ARM_DIMENSION_SQL = """
SELECT entry_index, CAST(unnest(range(len(matchArms))) AS INTEGER) AS arm_pos, unnest(matchArms) AS arm_id,
       publicArmId, clinicalTrialID, phsId, pubmedId, bucketName
FROM arm_config
"""

JOIN_PUBLIC_ARM_SQL = f"""
SELECT arm_id,
       max(CASE WHEN first_pos = 1 THEN publicArmId END) AS public_arm,
       max(CASE WHEN last_pos = 1 THEN phsId END) AS phsId,
       count(*) AS listings
FROM (
  SELECT *, row_number() OVER (PARTITION BY arm_id ORDER BY entry_index, arm_pos) AS first_pos,
            row_number() OVER (PARTITION BY arm_id ORDER BY entry_index DESC, arm_pos DESC) AS last_pos
  FROM ({EXPAND_ARM_DIMENSION_SQL}) WHERE arm_id IS NOT NULL
) GROUP BY arm_id
"""

_COHORT_PAIRS = f"""
SELECT d.entry_index, d.arm_pos, d.arm_id AS source_arm, p.public_arm, o.patientSequenceNumber, o.outcome,
       d.phsId, d.bucketName, (x.patientSequenceNumber IS NOT NULL) AS has_document,
       coalesce(m.matches, 0) AS matches, CASE WHEN m.matches = 1 THEN m.only_blind END AS blind_id,
       d.publicArmId AS listing_public_arm
FROM ({EXPAND_ARM_DIMENSION_SQL}) d
JOIN ({LAST_ENROLMENT_OUTCOME_SQL}) o ON o.arm_id = d.arm_id
LEFT JOIN ({JOIN_PUBLIC_ARM_SQL}) p ON p.arm_id = d.arm_id
LEFT JOIN (SELECT DISTINCT patientSequenceNumber FROM patient_docs) x
       ON x.patientSequenceNumber = o.patientSequenceNumber
LEFT JOIN (SELECT case_id, count(*) AS matches, min(deidentification_id) AS only_blind FROM id_mapping GROUP BY case_id) m
       ON m.case_id = {_parsed_integer('o.patientSequenceNumber')}
WHERE d.arm_id IS NOT NULL
"""

JOIN_COHORT_SQL = f"""
SELECT entry_index, arm_pos, source_arm, public_arm, patientSequenceNumber, outcome, phsId, bucketName,
       has_document, (has_document AND matches = 1) AS kept
FROM ({_COHORT_PAIRS})
"""

JOIN_BLIND_ID_SQL = f"""
SELECT DISTINCT patientSequenceNumber, matches, blind_id,
       translate(blind_id, '{ROTATION_FROM}', '{ROTATION_TO}') AS ciphered
FROM ({_COHORT_PAIRS})
"""

COHORT_QUARANTINE_SQL = f"""
SELECT entry_index, arm_pos, source_arm, patientSequenceNumber,
       CASE WHEN NOT has_document THEN 'no_document'
            WHEN matches = 0 THEN 'blind_id_missing' ELSE 'blind_id_ambiguous' END AS reason
FROM ({_COHORT_PAIRS})
WHERE NOT (has_document AND matches = 1)
"""

VALIDATE_ID_MAPPING_SQL = f"""
SELECT patientSequenceNumber, CASE WHEN matches = 0 THEN 'missing' ELSE 'duplicate' END AS problem, matches
FROM (
  SELECT l.patientSequenceNumber, coalesce(m.matches, 0) AS matches
  FROM (SELECT DISTINCT patientSequenceNumber FROM enrolment_records) l
  LEFT JOIN (SELECT case_id, count(*) AS matches FROM id_mapping GROUP BY case_id) m
         ON m.case_id = {_parsed_integer('l.patientSequenceNumber')}
) WHERE matches <> 1
"""

PSEUDONYMIZE_KEYS_SQL = f"""
SELECT case_id, deidentification_id, translate(deidentification_id, '{ROTATION_FROM}', '{ROTATION_TO}') AS pseudonym
FROM id_mapping
"""

SHORTEN_COMPOUND_IDS_SQL = """
SELECT arm_id, string_split(arm_id, '-')[2] AS second_token, string_split(arm_id, '-')[-1] AS last_token
FROM arm_docs
"""


def _latest(table: str) -> str:
    return f"""
SELECT * EXCLUDE (rn_latest) FROM (
  SELECT *, count(*) OVER (PARTITION BY patientSequenceNumber) AS deliveries,
         row_number() OVER (PARTITION BY patientSequenceNumber ORDER BY fetched_at DESC) AS rn_latest
  FROM {table}
) WHERE rn_latest = 1
"""


LATEST_PATIENT_DOCUMENTS_SQL = f"""
SELECT patientSequenceNumber, fetched_at, deliveries, CAST(coalesce(len(biopsies), 0) AS BIGINT) AS biopsies
FROM ({_latest('patient_docs')})
"""

LATEST_ASSIGNMENT_DOCUMENTS_SQL = f"""
SELECT patientSequenceNumber, fetched_at, deliveries,
       CAST(coalesce(len(patientAssignments), 0) AS BIGINT) AS assignments
FROM ({_latest('assignment_docs')})
"""

COLLAPSE_ARRAYS_SQL = f"""
SELECT patientSequenceNumber,
       coalesce(array_to_string(races, ', '), '') AS races_text,
       coalesce(array_to_string(list_transform(priorDrugs, lambda x: x.drugs[1].name), ', '), '') AS prior_drugs_text
FROM ({_latest('patient_docs')})
"""

_RENDER_GENES = (
    "coalesce(array_to_string(list_transform({g}, lambda e: coalesce(e.key, 'None') || ': ' || "
    "coalesce(e.value, 'None')), '; '), '')"
)

COLLAPSE_MAPS_SQL = f"""
WITH b AS (
  SELECT patientSequenceNumber, unnest(biopsies) AS b, CAST(unnest(range(len(biopsies))) AS INTEGER) AS biopsy_pos
  FROM ({_latest('patient_docs')})
), s AS (
  SELECT patientSequenceNumber, biopsy_pos, unnest(b.nextGenerationSequences) AS s,
         CAST(unnest(range(len(b.nextGenerationSequences))) AS INTEGER) AS sequence_pos
  FROM b
)
SELECT patientSequenceNumber, biopsy_pos, sequence_pos,
       {_RENDER_GENES.format(g='s.ionReporterResults.oncomineControlPanel.genes')} AS qc_result
FROM s
"""

# Kept pairs joined to their current document, then biopsies and sequences with positions.
_KEPT = f"SELECT * FROM ({_COHORT_PAIRS}) WHERE has_document AND matches = 1"
_KEPT_DOCS = f"""
SELECT k.*, c.* EXCLUDE (patientSequenceNumber, fetched_at, deliveries)
FROM ({_KEPT}) k JOIN ({_latest('patient_docs')}) c USING (patientSequenceNumber)
"""
_BIOPSIES = f"""
SELECT entry_index, arm_pos, patientSequenceNumber, unnest(biopsies) AS b,
       CAST(unnest(range(len(biopsies))) AS INTEGER) AS biopsy_pos
FROM ({_KEPT_DOCS})
"""
_SEQUENCES = f"""
SELECT entry_index, arm_pos, patientSequenceNumber, biopsy_pos, b.biopsySequenceNumber AS biopsySequenceNumber,
       unnest(b.nextGenerationSequences) AS s, CAST(unnest(range(len(b.nextGenerationSequences))) AS INTEGER) AS sequence_pos
FROM ({_BIOPSIES})
"""
_CONFIRMED = f"SELECT * FROM ({_SEQUENCES}) WHERE s.status = 'CONFIRMED'"

UNNEST_CONFIRMED_SEQUENCES_SQL = f"""
SELECT entry_index, arm_pos, patientSequenceNumber, biopsy_pos, sequence_pos, biopsySequenceNumber,
       s.ionReporterResults.jobName AS jobName, s.ionReporterResults.molecularSequenceNumber AS molecularSequenceNumber
FROM ({_CONFIRMED})
"""

ROUTE_LAB_MESSAGES_SQL = f"""
SELECT entry_index, arm_pos, patientSequenceNumber, biopsy_pos, message_pos,
       CASE WHEN m.message = 'SPECIMEN_RECEIVED' THEN 'specimen' ELSE 'nucleic_acid' END AS route,
       m.patientSequenceNumber AS message_psn, m.biopsySequenceNumber AS biopsySequenceNumber,
       m.molecularSequenceNumber AS molecularSequenceNumber, m.dnaConcentration AS dnaConcentration,
       m.dnaVolume AS dnaVolume
FROM (
  SELECT entry_index, arm_pos, patientSequenceNumber, biopsy_pos, unnest(b.mdAndersonMessages) AS m,
         CAST(unnest(range(len(b.mdAndersonMessages))) AS INTEGER) AS message_pos
  FROM ({_BIOPSIES})
) WHERE m.status IS DISTINCT FROM 'REJECTED' AND m.message IN ('SPECIMEN_RECEIVED', 'NUCLEIC_ACID_SENDOUT')
"""

CLASSIFY_VARIANTS_SQL = f"""
WITH v AS (
  SELECT entry_index, arm_pos, patientSequenceNumber, biopsy_pos, sequence_pos, 'snv' AS list,
         unnest(s.ionReporterResults.variantReport.singleNucleotideVariants) AS v,
         CAST(unnest(range(len(s.ionReporterResults.variantReport.singleNucleotideVariants))) AS INTEGER) AS variant_pos
  FROM ({_CONFIRMED})
  UNION ALL
  SELECT entry_index, arm_pos, patientSequenceNumber, biopsy_pos, sequence_pos, 'indel' AS list,
         unnest(s.ionReporterResults.variantReport.indels) AS v,
         CAST(unnest(range(len(s.ionReporterResults.variantReport.indels))) AS INTEGER) AS variant_pos
  FROM ({_CONFIRMED})
)
SELECT entry_index, arm_pos, patientSequenceNumber, biopsy_pos, sequence_pos, list, variant_pos, v.hgvs AS hgvs,
       regexp_matches(coalesce(v.hgvs, ''), 'del[ATGCN]*ins[ATGCN]+$') AS is_delins
FROM v
"""

_OWN_ASSIGNMENTS = f"""
SELECT * FROM (
  SELECT entry_index, arm_pos, patientSequenceNumber, source_arm, outcome, blind_id, unnest(patientAssignments) AS a,
         CAST(unnest(range(len(patientAssignments))) AS INTEGER) AS assignment_pos
  FROM (SELECT k.*, c.patientAssignments FROM ({_KEPT}) k
        JOIN ({_latest('assignment_docs')}) c USING (patientSequenceNumber))
) WHERE a.patientAssignmentStatus IS DISTINCT FROM 'NO_ARM_ASSIGNED'
    AND a.treatmentArms[1].treatmentArmId IS NOT NULL AND a.treatmentArms[1].treatmentArmId <> ''
    AND a.treatmentArms[1].treatmentArmId = source_arm
"""

FILTER_OWN_ARM_ASSIGNMENTS_SQL = f"""
SELECT entry_index, arm_pos, patientSequenceNumber, assignment_pos, a.biopsySequenceNumber AS biopsySequenceNumber,
       a.stepNumber AS stepNumber, CAST(coalesce(len(a.treatmentArms), 0) AS INTEGER) AS arms
FROM ({_OWN_ASSIGNMENTS})
"""

_STEP = "coalesce(list_filter(a.patientAssignmentMessages, lambda m: m.stepNumber IS NOT NULL)[-1].stepNumber, a.stepNumber)"
_REASON = "list_filter(a.patientAssignmentLogic, lambda l: l.treatmentArmId = source_arm)[-1].reason"

LAST_STEP_OVERRIDE_SQL = f"""
SELECT entry_index, arm_pos, patientSequenceNumber, assignment_pos, {_STEP} AS step FROM ({_OWN_ASSIGNMENTS})
"""

LOOKUP_ASSIGNMENT_REASON_SQL = f"""
SELECT entry_index, arm_pos, patientSequenceNumber, assignment_pos, {_REASON} AS reason FROM ({_OWN_ASSIGNMENTS})
"""

_JOBS = f"""
SELECT entry_index, arm_pos, patientSequenceNumber, biopsySequenceNumber, jobName FROM (
  SELECT *, row_number() OVER (PARTITION BY entry_index, arm_pos, patientSequenceNumber, biopsySequenceNumber
                               ORDER BY biopsy_pos DESC, sequence_pos DESC) AS rn
  FROM ({UNNEST_CONFIRMED_SEQUENCES_SQL}) WHERE biopsySequenceNumber IS NOT NULL
) WHERE rn = 1
"""

_OWN_WITH_JOB = f"""
SELECT o.*, j.jobName FROM ({_OWN_ASSIGNMENTS}) o
LEFT JOIN ({_JOBS}) j ON j.entry_index = o.entry_index AND j.arm_pos = o.arm_pos
     AND j.patientSequenceNumber = o.patientSequenceNumber AND j.biopsySequenceNumber = o.a.biopsySequenceNumber
"""

LOOKUP_ASSIGNMENT_JOB_SQL = f"""
SELECT entry_index, arm_pos, patientSequenceNumber, assignment_pos, jobName FROM ({_OWN_WITH_JOB})
"""

EXTRACT_ASSIGNMENT_REPORT_SQL = f"""
SELECT source_arm AS arm_id, translate(blind_id, '{ROTATION_FROM}', '{ROTATION_TO}') AS patientSequenceNumber,
       a.biopsySequenceNumber AS biopsySequenceNumber, jobName, {_STEP} AS stepNumber,
       {_REASON} AS patientAssignmentLogic, outcome AS assignmentStatusOutcome
FROM ({_OWN_WITH_JOB})
"""

_FILES = f"""
SELECT entry_index, arm_pos, patientSequenceNumber, biopsy_pos, sequence_pos, kind_pos, file_type,
       s.ionReporterResults.molecularSequenceNumber AS molecularSequenceNumber, path, bucketName, blind_id, phsId
FROM (
  SELECT c.*, k.bucketName, k.blind_id, k.phsId, f.kind_pos, f.file_type, f.path
  FROM ({_CONFIRMED}) c
  JOIN ({_KEPT}) k USING (entry_index, arm_pos, patientSequenceNumber)
  CROSS JOIN LATERAL (
    SELECT * FROM (VALUES
      (0, 'DNABam', c.s.ionReporterResults.dnaBamFilePath),
      (1, 'RNABam', c.s.ionReporterResults.rnaBamFilePath),
      (2, 'VCF', c.s.ionReporterResults.vcfFilePath),
      (3, 'DNABai', c.s.ionReporterResults.dnaBaiFilePath),
      (4, 'RNABai', c.s.ionReporterResults.rnaBaiFilePath)) AS t(kind_pos, file_type, path)
  ) f
) WHERE path IS NOT NULL
"""

UNPIVOT_FILE_PATHS_SQL = f"""
SELECT entry_index, arm_pos, patientSequenceNumber, biopsy_pos, sequence_pos, kind_pos, file_type,
       molecularSequenceNumber, path
FROM ({_FILES})
"""

_LOCATED = f"""
SELECT *, molecularSequenceNumber || '/' || file_name AS key,
       's3://' || bucketName || '/' || molecularSequenceNumber || '/' || file_name AS location,
       CASE WHEN strpos(file_name, '.') > 0 THEN lower(string_split(file_name, '.')[-1]) END AS file_format
FROM (SELECT *, string_split(string_split(path, '?')[1], '/')[-1] AS file_name FROM ({_FILES}))
"""

DERIVE_FILE_LOCATIONS_SQL = f"""
SELECT entry_index, arm_pos, patientSequenceNumber, path, file_name, key, location, file_format FROM ({_LOCATED})
"""

RECONCILE_CHECKSUMS_SQL = f"""
SELECT l.patientSequenceNumber, l.file_type, l.path, l.location,
       CASE WHEN f.path IS NULL THEN 'missing_source'
            WHEN f.stored_md5 IS NULL OR f.stored_md5 <> md5(f.content) THEN 'corrupt_source'
            WHEN p.location IS NULL THEN 'not_published'
            WHEN p.md5 = md5(f.content) AND p.size = f.length THEN 'ok'
            ELSE 'mismatch' END AS status
FROM ({_LOCATED}) l
LEFT JOIN seq_files f ON f.path = string_split(l.path, '?')[1]
LEFT JOIN published_files p ON p.location = l.location
"""

PLAN_INCREMENTAL_PUBLISH_SQL = f"""
SELECT location, min(source_path) AS source_path, arg_min(md5, source_path) AS md5, arg_min(size, source_path) AS size
FROM (
  SELECT l.location, f.path AS source_path, md5(f.content) AS md5, f.length AS size
  FROM ({_LOCATED}) l
  JOIN seq_files f ON f.path = string_split(l.path, '?')[1]
  LEFT JOIN published_files p ON p.location = l.location AND p.md5 = md5(f.content) AND p.size = f.length
  WHERE f.stored_md5 IS NOT NULL AND f.stored_md5 = md5(f.content) AND p.location IS NULL
) GROUP BY location
"""

_KEPT_ASSIGNMENTS = f"""
SELECT * FROM (
  SELECT source_arm, unnest(patientAssignments) AS a
  FROM (SELECT k.source_arm, c.patientAssignments FROM ({_KEPT}) k
        JOIN ({_latest('assignment_docs')}) c USING (patientSequenceNumber))
) WHERE a.patientAssignmentStatus IS DISTINCT FROM 'NO_ARM_ASSIGNED'
"""
_FIRST_ARM = "a.treatmentArms[1].treatmentArmId"
_ARMS = "coalesce(len(a.treatmentArms), 0)"

AUDIT_RECORDS_SQL = f"""
WITH counts AS (
  SELECT 'arm_drug_count' AS rule, (
    SELECT count(*) FROM ({EXPAND_ARM_DIMENSION_SQL}) d LEFT JOIN ({LATEST_ARM_VERSION_SQL}) v ON v.arm_id = d.arm_id
    WHERE coalesce(v.drugs, -1) <> 1) AS issues
  UNION ALL SELECT 'blind_id_missing', (SELECT count(*) FROM ({_COHORT_PAIRS}) WHERE matches = 0)
  UNION ALL SELECT 'blind_id_ambiguous', (SELECT count(*) FROM ({_COHORT_PAIRS}) WHERE matches >= 2)
  UNION ALL SELECT 'document_missing', (SELECT count(*) FROM ({_COHORT_PAIRS}) WHERE NOT has_document)
  UNION ALL SELECT 'disease_count', (SELECT count(*) FROM ({_KEPT_DOCS}) WHERE coalesce(len(diseases), 0) <> 1)
  UNION ALL SELECT 'ihc_without_date', (
    SELECT count(*) FROM (SELECT unnest(b.assayMessages) AS m FROM ({_BIOPSIES}))
    WHERE m IS NOT NULL AND list_contains(list_transform(m, lambda e: e.key), 'result')
      AND NOT coalesce(list_contains(list_transform(m, lambda e: e.key), 'reportedDate'), false))
  UNION ALL SELECT 'rejected_message', (
    SELECT count(*) FROM (SELECT unnest(b.mdAndersonMessages) AS m FROM ({_BIOPSIES})) WHERE m.status = 'REJECTED')
  UNION ALL SELECT 'unconfirmed_sequence', (
    SELECT count(*) FROM ({_SEQUENCES}) WHERE s.status IS DISTINCT FROM 'CONFIRMED')
  UNION ALL SELECT 'delins_reclassified', (SELECT count(*) FROM ({CLASSIFY_VARIANTS_SQL}) WHERE is_delins)
  UNION ALL SELECT 'assignment_no_arm', (SELECT count(*) FROM ({_KEPT_ASSIGNMENTS}) WHERE {_ARMS} = 0)
  UNION ALL SELECT 'assignment_several_arms', (SELECT count(*) FROM ({_KEPT_ASSIGNMENTS}) WHERE {_ARMS} > 1)
  UNION ALL SELECT 'assigned_arm_without_id', (
    SELECT count(*) FROM ({_KEPT_ASSIGNMENTS}) WHERE {_ARMS} > 0 AND ({_FIRST_ARM} IS NULL OR {_FIRST_ARM} = ''))
  UNION ALL SELECT 'assignment_other_arm', (
    SELECT count(*) FROM ({_KEPT_ASSIGNMENTS})
    WHERE {_FIRST_ARM} IS NOT NULL AND {_FIRST_ARM} <> '' AND {_FIRST_ARM} <> source_arm)
)
SELECT s.rule, s.severity, CAST(c.issues AS BIGINT) AS issues
FROM (VALUES ('arm_drug_count', 'fatal'), ('blind_id_missing', 'error'), ('blind_id_ambiguous', 'error'),
             ('document_missing', 'fatal'), ('disease_count', 'error'), ('ihc_without_date', 'warning'),
             ('rejected_message', 'info'), ('unconfirmed_sequence', 'info'), ('delins_reclassified', 'info'),
             ('assignment_no_arm', 'warning'), ('assignment_several_arms', 'warning'),
             ('assigned_arm_without_id', 'error'), ('assignment_other_arm', 'warning')) AS s(rule, severity)
JOIN counts c USING (rule)
"""

ORACLES = {
    "latest_arm_version": LATEST_ARM_VERSION_SQL,
    "filter_enrolled": FILTER_ENROLLED_SQL,
    "last_enrolment_outcome": LAST_ENROLMENT_OUTCOME_SQL,
    "expand_arm_dimension": EXPAND_ARM_DIMENSION_SQL,
    "join_public_arm": JOIN_PUBLIC_ARM_SQL,
    "join_cohort": JOIN_COHORT_SQL,
    "join_blind_id": JOIN_BLIND_ID_SQL,
    "cohort_quarantine": COHORT_QUARANTINE_SQL,
    "validate_id_mapping": VALIDATE_ID_MAPPING_SQL,
    "pseudonymize_keys": PSEUDONYMIZE_KEYS_SQL,
    "shorten_compound_ids": SHORTEN_COMPOUND_IDS_SQL,
    "latest_patient_documents": LATEST_PATIENT_DOCUMENTS_SQL,
    "latest_assignment_documents": LATEST_ASSIGNMENT_DOCUMENTS_SQL,
    "collapse_arrays": COLLAPSE_ARRAYS_SQL,
    "collapse_maps": COLLAPSE_MAPS_SQL,
    "unnest_confirmed_sequences": UNNEST_CONFIRMED_SEQUENCES_SQL,
    "route_lab_messages": ROUTE_LAB_MESSAGES_SQL,
    "classify_variants": CLASSIFY_VARIANTS_SQL,
    "filter_own_arm_assignments": FILTER_OWN_ARM_ASSIGNMENTS_SQL,
    "last_step_override": LAST_STEP_OVERRIDE_SQL,
    "lookup_assignment_reason": LOOKUP_ASSIGNMENT_REASON_SQL,
    "lookup_assignment_job": LOOKUP_ASSIGNMENT_JOB_SQL,
    "extract_assignment_report": EXTRACT_ASSIGNMENT_REPORT_SQL,
    "unpivot_file_paths": UNPIVOT_FILE_PATHS_SQL,
    "derive_file_locations": DERIVE_FILE_LOCATIONS_SQL,
    "reconcile_checksums": RECONCILE_CHECKSUMS_SQL,
    "plan_incremental_publish": PLAN_INCREMENTAL_PUBLISH_SQL,
    "audit_records": AUDIT_RECORDS_SQL,
}
