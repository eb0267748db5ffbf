"""Each query of the library as a function of (spark, folder of landed tables) -> DataFrame.

These are the entry points a scheduler or notebook calls: they read the landed tables with declared
(and, for nested documents, narrowed) schemas and compose the plans. Nothing here collects data.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake import settings as _settings
from cohortlake.plans import cohort, documents, extract
from cohortlake.sources import projection
from cohortlake.sources.tables import Landing

log = logging.getLogger(__name__)
S = _settings.DEFAULT
PSN = "patientSequenceNumber"
DOC_KEYS = [PSN, "fetched_at"]


def _pairs(t: Landing) -> DataFrame:
    patient_keys = projection.read_projected(t.spark, t.folder, "patient_docs", DOC_KEYS)
    return cohort.cohort_pairs(
        t.arm_config, t.arm_docs, t.enrolment_records, patient_keys, t.id_mapping, S.cipher_key
    )


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate that several branches of one query read, and read it back.

    Without this, every branch re-plans the intermediate from the landed tables (the branches prune
    different columns, so Spark cannot reuse one exchange for all of them). The copy is parquet in a
    fresh folder below the shared checkpoint folder: branches read only the columns they need, and
    the lineage is cut, so a lost executor does not recompute the cohort.
    """
    from cohortlake.session import work_dir

    path = work_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _stored_pairs(t: Landing, private: str) -> DataFrame:
    """Cohort pairs for a query that reads them in several branches: decided once, in a private folder."""
    _pairs(t).write.parquet(f"{private}/cohort")
    return t.spark.read.parquet(f"{private}/cohort")


def _few_rows(df: DataFrame) -> DataFrame:
    """The rows of a fixed, short list of results, computed now, so that the tables behind them can go."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def _docs(t: Landing, paths: list[str]) -> DataFrame:
    return projection.read_projected(t.spark, t.folder, "patient_docs", DOC_KEYS + paths)


def _kept_docs(t: Landing, paths: list[str], pairs: DataFrame | None = None) -> DataFrame:
    pairs = _pairs(t) if pairs is None else pairs
    columns = sorted({p.split(".")[0] for p in paths})
    return extract.kept_documents(pairs, _docs(t, paths), columns)


def _stored_docs(t: Landing, pairs: DataFrame, private: str):
    """The current documents of kept patients, written once for a query that reads them for many tables."""
    from cohortlake.plans import jobs

    path = f"{private}/documents"
    kept = cohort.kept_pairs(pairs).select(PSN).distinct()
    documents.current_documents(t.patient_docs).join(kept, PSN, "left_semi").write.parquet(path)
    return jobs.stored_documents(t.spark, pairs, path)


def _own_assignments(t: Landing) -> DataFrame:
    pairs = _pairs(t)
    return extract.own_arm_assignments(extract.kept_documents(pairs, t.assignment_docs, ["patientAssignments"]))


def _own_with_job(t: Landing) -> DataFrame:
    pairs = _pairs(t)
    own = extract.own_arm_assignments(extract.kept_documents(pairs, t.assignment_docs, ["patientAssignments"]))
    sequences = extract.unnest_confirmed_sequences(_kept_docs(t, projection.SEQUENCE_PATHS, pairs))
    return extract.with_assignment_job(own, sequences)


# ---- cohort ------------------------------------------------------------------------------------


def latest_arm_version(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.latest_arm_version(Landing(spark, folder).arm_docs)


def filter_enrolled(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing(spark, folder)
    return cohort.filter_enrolled(t.arm_docs, t.enrolment_records)


def last_enrolment_outcome(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing(spark, folder)
    return cohort.last_enrolment_outcome(t.arm_docs, t.enrolment_records)


def expand_arm_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.expand_arm_dimension(Landing(spark, folder).arm_config).select(
        "entry_index", "arm_pos", "arm_id", "publicArmId", "clinicalTrialID", "phsId", "pubmedId", "bucketName"
    )


def join_public_arm(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.join_public_arm(Landing(spark, folder).arm_config)


def join_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.join_cohort(_pairs(Landing(spark, folder)))


def join_blind_id(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.join_blind_id(_pairs(Landing(spark, folder)))


def cohort_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.cohort_quarantine(_pairs(Landing(spark, folder)))


def validate_id_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Patients without exactly one blind ID; the overall verdict is written beside them and logged."""
    t = Landing(spark, folder)
    problems = _written(cohort.validate_id_mapping(t.enrolment_records.select(PSN), t.id_mapping), "mapping-problems")
    passed = cohort.mapping_verdict(problems)
    _written(spark.range(1).select(F.lit(passed).alias("passed")), "mapping-verdict")
    log.info("the ID mapping %s", "passes" if passed else "has problems")
    return problems


def pseudonymize_keys(spark: SparkSession, folder: str) -> DataFrame:
    from cohortlake.functions.keys import pseudonymize

    t = Landing(spark, folder)
    return t.id_mapping.select(
        "case_id", "deidentification_id", pseudonymize(F.col("deidentification_id"), S.cipher_key).alias("pseudonym")
    )


def shorten_compound_ids(spark: SparkSession, folder: str) -> DataFrame:
    from cohortlake.functions.keys import id_token, last_id_token

    return Landing(spark, folder).arm_docs.select(
        "arm_id", id_token(F.col("arm_id"), 1).alias("second_token"), last_id_token(F.col("arm_id")).alias("last_token")
    )


# ---- documents ---------------------------------------------------------------------------------


def latest_patient_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current-document table and the quarantine of unusable records; describe the current documents."""
    usable, unusable = documents.split_usable(Landing(spark, folder).patient_docs)
    _written(unusable, "document-quarantine")
    current = _written(documents.current_documents(usable), "current-documents")
    return documents.describe_current(current)


def latest_assignment_documents(spark: SparkSession, folder: str) -> DataFrame:
    return documents.latest_assignment_documents(Landing(spark, folder).assignment_docs)


def upsert_patient_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Store the documents from before the cutoff, merge the later batch into them, and tell what it did."""
    from cohortlake.session import work_dir
    from cohortlake.streaming.current_documents import apply_document_batch

    before, batch = documents.split_at(Landing(spark, folder).patient_docs, S.cutoff)
    store = work_dir(spark, "document-store")
    stored = apply_document_batch(spark, store, before, 0)
    merged = apply_document_batch(spark, store, batch, 1)
    return documents.merge_actions(stored, batch, merged)


def refresh_changed_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Store the node tables as of the cutoff, replace the rows of patients fetched since, and list those patients."""
    from cohortlake.plans import refresh
    from cohortlake.session import work_dir

    t = Landing(spark, folder)
    store = work_dir(spark, "node-store")
    refresh.write_node_store(spark, _inputs(t, S.cutoff), f"{store}/before", S)
    return refresh.refresh_node_store(spark, _inputs(t), f"{store}/before", f"{store}/after", S.cutoff, S)


def collapse_arrays(spark: SparkSession, folder: str) -> DataFrame:
    from cohortlake.functions.text import join_first_names, join_texts

    docs = projection.read_projected(spark, folder, "patient_docs", DOC_KEYS + ["races", "priorDrugs"])
    current = documents.current_documents(docs, ["races", "priorDrugs"])
    return current.select(
        PSN, join_texts(F.col("races")).alias("races_text"), join_first_names(F.col("priorDrugs")).alias("prior_drugs_text")
    )


def collapse_maps(spark: SparkSession, folder: str) -> DataFrame:
    from cohortlake.functions.text import render_pairs

    panel = "biopsies.nextGenerationSequences.ionReporterResults.oncomineControlPanel.genes"
    docs = projection.read_projected(spark, folder, "patient_docs", DOC_KEYS + [panel])
    current = documents.current_documents(docs, ["biopsies"])
    biopsies = current.select(PSN, F.posexplode("biopsies").alias("biopsy_pos", "b"))
    sequences = biopsies.select(PSN, "biopsy_pos", F.posexplode("b.nextGenerationSequences").alias("sequence_pos", "s"))
    return sequences.select(
        PSN,
        F.col("biopsy_pos").cast("int").alias("biopsy_pos"),
        F.col("sequence_pos").cast("int").alias("sequence_pos"),
        render_pairs(F.col("s.ionReporterResults.oncomineControlPanel.genes")).alias("qc_result"),
    )


# ---- extraction --------------------------------------------------------------------------------


def unnest_confirmed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return extract.unnest_confirmed_sequences(_kept_docs(Landing(spark, folder), projection.SEQUENCE_PATHS))


def route_lab_messages(spark: SparkSession, folder: str) -> DataFrame:
    return extract.route_lab_messages(_kept_docs(Landing(spark, folder), projection.LAB_MESSAGE_PATHS))


def classify_variants(spark: SparkSession, folder: str) -> DataFrame:
    return extract.classify_variants(_kept_docs(Landing(spark, folder), projection.SMALL_VARIANT_PATHS))


def filter_own_arm_assignments(spark: SparkSession, folder: str) -> DataFrame:
    return extract.filter_own_arm_assignments(_own_assignments(Landing(spark, folder)))


def last_step_override(spark: SparkSession, folder: str) -> DataFrame:
    return extract.last_step_override(_own_assignments(Landing(spark, folder)))


def lookup_assignment_reason(spark: SparkSession, folder: str) -> DataFrame:
    return extract.lookup_assignment_reason(_own_assignments(Landing(spark, folder)))


def lookup_assignment_job(spark: SparkSession, folder: str) -> DataFrame:
    return extract.lookup_assignment_job(_own_with_job(Landing(spark, folder)))


def extract_assignment_report(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_assignment_report(_own_with_job(Landing(spark, folder)))


def extract_case(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_case(_kept_docs(Landing(spark, folder), projection.CASE_PATHS))


def extract_specimen(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing(spark, folder)
    return extract.extract_specimen(_kept_docs(t, projection.LAB_MESSAGE_PATHS), t.id_mapping, S.cipher_key)


def extract_nucleic_acid(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_nucleic_acid(_kept_docs(Landing(spark, folder), projection.LAB_MESSAGE_PATHS))


def extract_ihc_report(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_ihc_report(_kept_docs(Landing(spark, folder), projection.ASSAY_PATHS))


def extract_variant_report(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_variant_report(_kept_docs(Landing(spark, folder), projection.REPORT_PATHS))


def extract_sequencing_assay(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_sequencing_assay(_kept_docs(Landing(spark, folder), projection.REPORT_PATHS))


def extract_snv(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_snv(_kept_docs(Landing(spark, folder), projection.SMALL_VARIANT_PATHS))


def extract_indel(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_indel(_kept_docs(Landing(spark, folder), projection.SMALL_VARIANT_PATHS))


def union_delins(spark: SparkSession, folder: str) -> DataFrame:
    return extract.union_delins(_kept_docs(Landing(spark, folder), projection.SMALL_VARIANT_PATHS))


def extract_copy_number(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_copy_number(_kept_docs(Landing(spark, folder), projection.COPY_NUMBER_PATHS))


def extract_gene_fusion(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_gene_fusion(_kept_docs(Landing(spark, folder), projection.FUSION_PATHS))


def extract_arm(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing(spark, folder)
    return extract.extract_arm(cohort.expand_arm_dimension(t.arm_config), cohort.latest_arm_version(t.arm_docs))


# ---- sequencing files --------------------------------------------------------------------------


def _located_files(t: Landing) -> DataFrame:
    from cohortlake.plans import files

    kept_docs = _kept_docs(t, projection.FILE_PATHS)
    return files.with_locations(files.named_files(extract.confirmed_sequences(kept_docs)))


def _reconciled(t: Landing) -> DataFrame:
    from cohortlake.plans import digests, files

    located = _located_files(t)
    named = digests.only_wanted(t.seq_files, digests.wanted_paths(located))
    return files.reconcile(located, files.file_digests(named), t.published_files)


def unpivot_file_paths(spark: SparkSession, folder: str) -> DataFrame:
    from cohortlake.plans import files

    kept_docs = _kept_docs(Landing(spark, folder), projection.FILE_PATHS)
    return files.unpivot_file_paths(files.named_files(extract.confirmed_sequences(kept_docs)))


def derive_file_locations(spark: SparkSession, folder: str) -> DataFrame:
    from cohortlake.plans import files

    return files.derive_file_locations(_located_files(Landing(spark, folder)))


def scan_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    from cohortlake.plans import files

    return files.file_digests(Landing(spark, folder).seq_files).select("path", "size", "md5", "sha512", "stored_ok")


def mint_content_uuids(spark: SparkSession, folder: str) -> DataFrame:
    from cohortlake.plans import files

    digests = files.file_digests(Landing(spark, folder).seq_files)
    return files.content_uuids(digests, S.uuid_domain, S.guid_prefix)


def reconcile_checksums(spark: SparkSession, folder: str) -> DataFrame:
    from cohortlake.plans import files

    return files.reconcile_checksums(_reconciled(Landing(spark, folder)))


def sequencing_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    from cohortlake.plans import files

    return files.sequencing_file_manifest(_reconciled(Landing(spark, folder)), S.uuid_domain, S.guid_prefix).drop(
        "source_path", "status"
    )


def plan_incremental_publish(spark: SparkSession, folder: str) -> DataFrame:
    from cohortlake.plans import files

    manifest = files.sequencing_file_manifest(_reconciled(Landing(spark, folder)), S.uuid_domain, S.guid_prefix)
    return files.plan_incremental_publish(manifest)


# ---- jobs --------------------------------------------------------------------------------------


def _inputs(t: Landing, before=None) -> "jobs.Inputs":
    from cohortlake.plans import jobs

    patient_docs, assignment_docs = t.patient_docs, t.assignment_docs
    if before is not None:
        patient_docs = patient_docs.filter(F.col("fetched_at") < F.lit(before))
        assignment_docs = assignment_docs.filter(F.col("fetched_at") < F.lit(before))
    return jobs.Inputs(t.arm_config, t.arm_docs, t.enrolment_records, patient_docs, assignment_docs, t.id_mapping)


def extract_all_nodes(spark: SparkSession, folder: str) -> DataFrame:
    from cohortlake.plans import jobs
    from cohortlake.session import work_dir

    return jobs.extract_all_nodes(spark, _inputs(Landing(spark, folder)), work_dir(spark, "extract"), S)


def transform_all_nodes(spark: SparkSession, folder: str) -> DataFrame:
    from cohortlake.plans import jobs
    from cohortlake.session import work_dir

    out = work_dir(spark, "release")
    jobs.extract_all_nodes(spark, _inputs(Landing(spark, folder)), f"{out}/extract", S)
    return jobs.transform_all_nodes(spark, f"{out}/extract/nodes", f"{out}/loader", S)


def sink_csv_per_group(spark: SparkSession, folder: str) -> DataFrame:
    from cohortlake.plans import jobs
    from cohortlake.sinks import delimited
    from cohortlake.session import glob_files, work_dir
    from cohortlake import schemas
    from pyspark.sql import types as T

    t = Landing(spark, folder)
    pairs = _pairs(t)
    kept_docs = _kept_docs(t, projection.SEQUENCE_PATHS, pairs)
    out = work_dir(spark, "reports")
    jobs.write_report_files(
        jobs.assignment_reports(pairs, t.assignment_docs, kept_docs), cohort.join_public_arm(t.arm_config), out
    )
    schema = T.StructType([T.StructField(c, T.StringType()) for c in schemas.ASSIGNMENT_REPORT_COLUMNS])
    if not glob_files(spark, f"{out}/*{jobs.REPORT_SUFFIX}"):
        return spark.createDataFrame([], schema).select(F.lit("").alias("file_name"), *schemas.ASSIGNMENT_REPORT_COLUMNS)
    back = delimited.read_table(spark, f"{out}/*{jobs.REPORT_SUFFIX}", schema)
    # Spark names the file as a URI; a plus sign in a URI is no blank.
    written = F.replace(F.substring_index(F.input_file_name(), "/", -1), F.lit("+"), F.lit("%2B"))
    return back.select(F.url_decode(written).alias("file_name"), *schemas.ASSIGNMENT_REPORT_COLUMNS)


def compare_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    from cohortlake.plans import jobs, snapshots
    from cohortlake.session import work_dir

    t = Landing(spark, folder)
    out = work_dir(spark, "snapshots")
    jobs.extract_all_nodes(spark, _inputs(t, S.cutoff), f"{out}/old", S)
    jobs.extract_all_nodes(spark, _inputs(t), f"{out}/new", S)
    return snapshots.compare_snapshots(jobs.read_nodes(spark, f"{out}/old/nodes"), jobs.read_nodes(spark, f"{out}/new/nodes"))


def _case_loader(t: Landing, before=None) -> DataFrame:
    from cohortlake.plans import harmonize

    docs = _docs(t, projection.CASE_PATHS)
    if before is not None:
        docs = docs.filter(F.col("fetched_at") < F.lit(before))
    pairs = _pairs(t)
    kept_docs = extract.kept_documents(pairs, docs, sorted({p.split(".")[0] for p in projection.CASE_PATHS}))
    return harmonize.transform_case(extract.extract_case(kept_docs), S)


def diff_table_cells(spark: SparkSession, folder: str) -> DataFrame:
    from cohortlake.plans import jobs

    t = Landing(spark, folder)
    diff = jobs.diff_table_cells(_case_loader(t, S.cutoff), _case_loader(t), ["case_id", "arm.arm_id"])
    return diff.withColumnRenamed("arm.arm_id", "arm_id")


AUDITED_PATHS = projection.LAB_MESSAGE_PATHS + projection.ASSAY_PATHS + projection.SMALL_VARIANT_PATHS + ["diseases"]


def audit_records(spark: SparkSession, folder: str) -> DataFrame:
    from cohortlake.plans import jobs
    from cohortlake.session import private_folder

    t = Landing(spark, folder)
    with private_folder(spark) as private:
        pairs = _stored_pairs(t, private)
        kept_docs = _kept_docs(t, AUDITED_PATHS, pairs)
        kept_assignments = extract.kept_documents(pairs, t.assignment_docs, ["patientAssignments"])
        return _few_rows(jobs.audit_records(pairs, kept_docs, kept_assignments, _inputs(t)))


def list_audit_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every issue that audit_records counts, with the place where it occurs."""
    from cohortlake.plans import findings
    from cohortlake.session import private_folder

    t = Landing(spark, folder)
    with private_folder(spark) as private:
        pairs = _stored_pairs(t, private)
        kept_assignments = extract.kept_documents(pairs, t.assignment_docs, ["patientAssignments"])
        return _written(findings.list_audit_findings(pairs, _kept_docs(t, AUDITED_PATHS, pairs), kept_assignments, _inputs(t)), "findings")


def scan_projected_paths(spark: SparkSession, folder: str) -> DataFrame:
    docs = projection.read_projected(spark, folder, "patient_docs", projection.FILE_LISTING_PATHS)
    return projection.sequence_file_listing(docs)


def humanize_enums(spark: SparkSession, folder: str) -> DataFrame:
    from cohortlake.plans import harmonize

    return harmonize.humanize_enums(extract_case(spark, folder))


def strip_code_affixes(spark: SparkSession, folder: str) -> DataFrame:
    from cohortlake.plans import harmonize

    return harmonize.strip_biomarkers(extract_ihc_report(spark, folder))


def mint_prefixed_keys(spark: SparkSession, folder: str) -> DataFrame:
    from cohortlake.plans import harmonize

    return harmonize.mint_prefixed_keys(extract_variant_report(spark, folder), S)


def summarize_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run metrics: rows per node table, cases seen, files processed and skipped, patients quarantined."""
    from cohortlake.session import private_folder

    with private_folder(spark) as private:
        return _few_rows(_run_metrics(Landing(spark, folder), private))


def _run_metrics(t: Landing, private: str) -> DataFrame:
    from functools import reduce

    from cohortlake import schemas
    from cohortlake.plans import digests, files, jobs

    pairs = _stored_pairs(t, private)
    kept_docs = _stored_docs(t, pairs, private)
    frames = jobs.node_frames(kept_docs, _inputs(t), S)
    reports = jobs.assignment_reports(pairs, t.assignment_docs, kept_docs(projection.SEQUENCE_PATHS))
    frames["assignment_report_file"] = reports.select("arm_id").distinct()

    def metric(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(name).alias("metric"), "value")

    located = files.with_locations(files.named_files(extract.confirmed_sequences(kept_docs(projection.FILE_PATHS))))
    named = digests.only_wanted(t.seq_files, digests.wanted_paths(located))
    processed = files.verified(files.reconcile(located, files.file_digests(named), t.published_files))
    transfers = located.agg(F.count("*").alias("named")).crossJoin(processed.agg(F.count("*").alias("done")))
    parts = [metric(name, frames[name]) for name in schemas.NODE_TABLES]
    parts.append(metric("cases_seen", cohort.kept_pairs(pairs).select(PSN).distinct()))
    parts.append(transfers.select(F.expr("stack(2, 'files_processed', done, 'files_skipped', named - done) AS (metric, value)")))
    parts.append(metric("patients_quarantined", pairs.filter(~F.col("kept")).select(PSN).distinct()))
    return reduce(DataFrame.unionByName, parts)


# ---- harmonization of single node tables -------------------------------------------------------


def _loader(node_query, transform_name: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        from cohortlake.plans import harmonize

        return getattr(harmonize, transform_name)(node_query(spark, folder), S)

    run.__name__ = transform_name
    run.__doc__ = f"Loader rows of {transform_name.removeprefix('transform_')} from the extraction of the folder."
    return run


transform_arm = _loader(extract_arm, "transform_arm")
transform_case = _loader(extract_case, "transform_case")
transform_specimen = _loader(extract_specimen, "transform_specimen")
transform_nucleic_acid = _loader(extract_nucleic_acid, "transform_nucleic_acid")
transform_ihc_report = _loader(extract_ihc_report, "transform_ihc_report")
transform_sequencing_assay = _loader(extract_sequencing_assay, "transform_sequencing_assay")
transform_variant_report = _loader(extract_variant_report, "transform_variant_report")
transform_snv = _loader(extract_snv, "transform_snv")
transform_indel = _loader(extract_indel, "transform_indel")
transform_copy_number = _loader(extract_copy_number, "transform_copy_number")
transform_gene_fusion = _loader(extract_gene_fusion, "transform_gene_fusion")


def report_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """assignment_report_file node rows: the per-arm report files written, with size and MD5."""
    from cohortlake.plans import jobs
    from cohortlake.session import work_dir

    t = Landing(spark, folder)
    pairs = _pairs(t)
    kept_docs = _kept_docs(t, projection.SEQUENCE_PATHS, pairs)
    out = work_dir(spark, "reports")
    public = cohort.join_public_arm(t.arm_config)
    jobs.write_report_files(jobs.assignment_reports(pairs, t.assignment_docs, kept_docs), public, out)
    return jobs.report_file_manifest(spark, out, public)


def transform_report_file(spark: SparkSession, folder: str) -> DataFrame:
    from cohortlake.plans import harmonize

    return harmonize.transform_report_file(report_file_manifest(spark, folder), S)


# ---- table shaping and column jobs over extracted node tables ----------------------------------


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Case node rows with the loader names applied in sequence; names the table lacks are skipped."""
    from cohortlake.operators.shape import rename_columns as rename
    from cohortlake.plans import harmonize

    return rename(extract_case(spark, folder), harmonize.CASE_RENAMES + [("not_a_case_column", "ignored")])


def add_default_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Arm node rows with the loader's constant columns, and the trial id only where the column is absent."""
    from cohortlake.operators.shape import add_default_columns as add

    arm = add(extract_arm(spark, folder), {"show_node": "TRUE", "type": "arm"})
    return add(arm, {"clinical_trial.clinical_trial_id": S.default_trial_id}, only_if_absent=True)


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Renamed case node rows projected onto the case loader layout; loader-only columns are null."""
    from cohortlake.operators.shape import conform_columns as conform
    from cohortlake.plans import harmonize

    return conform(rename_columns(spark, folder), harmonize.CASE_LOADER_LAYOUT)


def distinct_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct arm node rows, each with the configuration position of its last copy."""
    from cohortlake.operators.shape import distinct_keep_last as keep_last

    t = Landing(spark, folder)
    arms = cohort.expand_arm_dimension(t.arm_config).filter(F.col("arm_id").isNotNull())
    versions = cohort.latest_arm_version(t.arm_docs)
    rows = arms.join(versions, "arm_id", "inner").filter(F.col("drugs") == 1).select(
        F.col("publicArmId").alias("arm_id"),
        F.col("gene").alias("arm_target"),
        F.col("drug").alias("arm_drug"),
        F.col("pubmedId").alias("pubmed_id"),
        F.col("clinicalTrialID").alias("clinical_trial.clinical_trial_id"),
        F.struct("entry_index", "arm_pos").alias("last_copy"),
    )
    return keep_last(rows, "last_copy").select(
        "*", F.col("last_copy.entry_index").alias("entry_index"), F.col("last_copy.arm_pos").alias("arm_pos")
    ).drop("last_copy")


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """SNV node rows with missing reference, alternative, transcript, protein and function set to '-'."""
    from cohortlake.functions.text import fill_missing as fill
    from cohortlake.plans import harmonize

    snv = harmonize.blank_to_null(extract_snv(spark, folder))
    filled = ["reference", "alternative", "transcript", "protein", "function"]
    return snv.select(
        F.col("`variant_report.jobName`").alias("jobName"), "identifier", *[fill(F.col(name)).alias(name) for name in filled]
    )


def normalize_numeric_text(spark: SparkSession, folder: str) -> DataFrame:
    """Nucleic-acid node measures as written (raw) and in canonical decimal text."""
    from cohortlake.functions.text import normalize_numeric_text as normalize

    na = extract_nucleic_acid(spark, folder)
    return na.select(
        F.col("`specimen.biopsySequenceNumber`").alias("biopsySequenceNumber"),
        "molecularSequenceNumber",
        F.col("dnaConcentration").alias("raw_concentration"),
        normalize(F.nullif(F.col("dnaConcentration"), F.lit(""))).alias("concentration"),
        F.col("dnaVolume").alias("raw_volume"),
        normalize(F.nullif(F.col("dnaVolume"), F.lit(""))).alias("volume"),
    )


def round_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Copy numbers and their confidence bounds of copy-number node rows, raw and rounded to two decimals."""
    from cohortlake.functions.text import round_half_even_2

    t = "copy_number_variant"
    measures = {
        "copy_number": f"{t}_of$copyNumber",
        "copy_number_ci_5": f"{t}_of$confidenceInterval5percent",
        "copy_number_ci_95": f"{t}_of$confidenceInterval95percent",
    }
    cnv = extract_copy_number(spark, folder)
    cols = [F.col("`variant_report.jobName`").alias("jobName"), "identifier"]
    for short, name in measures.items():
        cols.append(F.col(f"`{name}`").alias(f"raw_{short}"))
        cols.append(round_half_even_2(F.col(f"`{name}`")).alias(short))
    return cnv.select(*cols)


def recode_values(spark: SparkSession, folder: str) -> DataFrame:
    """IHC node results with the loader's dictionary recode (NEGATIVE -> LOST, POSITIVE -> EXPRESSED)."""
    from cohortlake.functions.text import IHC_RESULT_RECODE, recode

    ihc = extract_ihc_report(spark, folder)
    return ihc.select(
        F.col("`specimen.biopsySequenceNumber`").alias("biopsySequenceNumber"),
        "biomarker",
        "result",
        recode(F.nullif(F.col("result"), F.lit("")), IHC_RESULT_RECODE).alias("ihc_test_result"),
    )


def mint_hash_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed variant ids of every variant loader table, with the table and the source identifier."""
    from cohortlake.session import private_folder

    with private_folder(spark) as private:
        return _written(_hashed_keys(Landing(spark, folder), private), "variant-ids")


def _hashed_keys(t: Landing, private: str) -> DataFrame:
    from functools import reduce

    from cohortlake.plans import harmonize, jobs

    nodes = jobs.node_frames(_stored_docs(t, _stored_pairs(t, private), private), _inputs(t), S)
    variant_tables = ["snv_variant", "indel_variant", "copy_number_variant", "gene_fusion_variant"]
    parts = [(name, harmonize.LOADER_TABLES[name][1](nodes[name], S)) for name in variant_tables]
    return reduce(
        DataFrame.unionByName,
        [
            df.select(
                F.lit(name).alias("table"),
                F.col("`variant_report.variant_report_id`").alias("variant_report_id"),
                "external_variant_id",
                "variant_id",
            )
            for name, df in parts
        ],
    )


def release_loader_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the loader rows whose parents are all released, set the others aside, and count both per table."""
    from cohortlake.plans import harmonize, jobs, release
    from cohortlake.session import work_dir

    out = work_dir(spark, "release")
    jobs.extract_all_nodes(spark, _inputs(Landing(spark, folder)), f"{out}/extract", S)
    raw = jobs.read_nodes(spark, f"{out}/extract/nodes")
    loader = {table: transform(raw[source], S) for table, (source, transform) in harmonize.LOADER_TABLES.items()}
    return release.release_tables(spark, loader, f"{out}/loader")


def withdraw_published_files(spark: SparkSession, folder: str) -> DataFrame:
    """Published files that no confirmed sequence of the current cohort names any more, with the reason."""
    from cohortlake.plans import files

    t = Landing(spark, folder)
    current = documents.current_documents(_docs(t, projection.FILE_PATHS), ["biopsies"])
    return files.withdraw_published_files(t.published_files, _located_files(t), files.all_named_keys(current))


# ---- delimited sinks and sources ---------------------------------------------------------------


def sink_node_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write every raw node table as CSV in its declared column order; report each table's header and rows.

    The header is read back from the written files, so a table with no rows shows its header too.
    """
    from functools import partial

    from cohortlake import schemas
    from cohortlake.plans import jobs
    from cohortlake.session import private_folder, work_dir
    from cohortlake.sinks import delimited

    t, out = Landing(spark, folder), work_dir(spark, "node-csv")
    with private_folder(spark) as private:
        kept_docs = _stored_docs(t, _stored_pairs(t, private), private)
        counts = delimited.write_tables({
            table: partial(delimited.write_table, frame, f"{out}/{table}.csv", ",", schemas.node_columns(table))
            for table, frame in jobs.node_frames(kept_docs, _inputs(t), S).items()
        }, S.concurrent_writes)
    rows = [
        (table, ",".join(spark.read.options(header="true", sep=",").csv(f"{out}/{table}.csv").columns), count)
        for table, count in counts.items()
    ]
    return spark.createDataFrame(rows, "table string, header string, rows bigint")


def scan_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Case node rows written as CSV and scanned back with declared types and pandas' null tokens."""
    from cohortlake import schemas
    from cohortlake.session import work_dir
    from cohortlake.sinks import delimited

    path = f"{work_dir(spark, 'case-csv')}/case.csv"
    delimited.write_table(extract_case(spark, folder), path, ",", schemas.node_columns("case"))
    return delimited.scan_delimited(spark, path, schemas.node_schema("case"), ",", delimited.PANDAS_NULL_TOKENS)


def sink_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """The sequencing-file manifest written below Manifest<run stamp>.tsv and read back (manifest_file names it).

    It has a row per released file, so it is a folder of part files, each with a header.
    """
    import datetime as dt

    from cohortlake.session import work_dir
    from cohortlake.sinks import delimited

    manifest, name = sequencing_file_manifest(spark, folder), delimited.manifest_file_name(dt.datetime.now(dt.timezone.utc))
    path = f"{work_dir(spark, 'manifest')}/{name}"
    delimited.write_table(manifest, path, "\t")
    return delimited.read_table(spark, path, manifest.schema, "\t").select(
        F.lit(name).alias("manifest_file"), *[F.col(f"`{column}`") for column in manifest.columns]
    )


# ---- reports over the landed tables ------------------------------------------------------------


def patient_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each patient's periods of equal trial status and step."""
    paths = DOC_KEYS + ["currentPatientStatus", "currentStepNumber"]
    return documents.status_history(projection.read_projected(spark, folder, "patient_docs", paths))


def gene_alteration_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per public arm, the share of sequenced patients in whom a gene is altered, by kind of alteration."""
    from cohortlake.plans import reports

    t = Landing(spark, folder)
    report = "biopsies.nextGenerationSequences.ionReporterResults.variantReport"
    paths = ["biopsies.biopsySequenceNumber", "biopsies.nextGenerationSequences.status", report]
    return reports.gene_alteration_rates(extract.confirmed_sequences(_kept_docs(t, paths)))


def find_arm_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Patients who could join an arm, because their tumour is altered in the gene that it targets."""
    from cohortlake.plans import reports

    t = Landing(spark, folder)
    report = "biopsies.nextGenerationSequences.ionReporterResults.variantReport"
    genes = [f"{report}.{name}.gene" for name in ("singleNucleotideVariants", "indels", "copyNumberVariants")]
    paths = ["biopsies.nextGenerationSequences.status", *genes, *[f"{report}.unifiedGeneFusions.{side}Gene" for side in ("partner", "driver")]]
    current = documents.current_documents(_docs(t, paths), ["biopsies"])
    return reports.find_arm_candidates(
        cohort.latest_arm_version(t.arm_docs), cohort.filter_enrolled(t.arm_docs, t.enrolment_records), current
    )


def flag_identifying_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Patients in the case loader table whom a few attributes single out, and those attributes."""
    from cohortlake.plans import privacy

    return privacy.flag_identifying_cases(transform_case(spark, folder))


def traced_release(t: Landing, private: str) -> dict[str, DataFrame]:
    """Every table about patients that a release holds, each row with the raw number of its patient beside it."""
    from cohortlake.plans import digests, files, jobs

    _pairs(t).withColumn(extract.NODE_PATIENT, F.col(PSN)).write.parquet(f"{private}/cohort")
    pairs = t.spark.read.parquet(f"{private}/cohort")
    kept_docs = _stored_docs(t, pairs, private)
    tables = {name: df for name, df in jobs.node_frames(kept_docs, _inputs(t), S).items() if name in projection.NODE_PATHS}
    tables["assignment_report"] = jobs.assignment_reports(pairs, t.assignment_docs, kept_docs(projection.SEQUENCE_PATHS))
    located = files.with_locations(files.named_files(extract.confirmed_sequences(kept_docs(projection.FILE_PATHS))))
    named = files.file_digests(digests.only_wanted(t.seq_files, digests.wanted_paths(located)))
    manifest = files.sequencing_file_manifest(files.reconcile(located, named, t.published_files), S.uuid_domain, S.guid_prefix)
    return tables | {"file": manifest.drop("source_path", "status")}


def verify_chunked_files(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each file that landed in chunks is complete and has its recorded checksum."""
    from cohortlake.plans import chunks

    return chunks.verify_chunked_files(
        spark.read.parquet(f"{folder}/large_files.parquet"), spark.read.parquet(f"{folder}/file_chunks.parquet")
    )
