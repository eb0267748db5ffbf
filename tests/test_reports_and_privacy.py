"""Reports over landed documents, chunked files, workbooks of one name, and what an extraction leaves behind."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pytest

from cohortlake import runs
from cohortlake.plans import chunks, documents, extract, jobs, reports
from cohortlake.session import ensure_checkpoint_dir, local_fs_path, remove_own, work_dir
from cohortlake.sources.tables import Landing


def day(n):
    return dt.datetime(2025, 1, n)


def test_history_has_one_row_per_run_of_equal_states(spark):
    rows = [("1", day(3), "B", "0"), ("1", day(1), "A", None), ("1", day(2), "A", None), ("1", day(2), "A", None), ("1", day(4), "A", None), ("2", day(1), None, None)]
    docs = spark.createDataFrame(rows, "patientSequenceNumber string, fetched_at timestamp, currentPatientStatus string, currentStepNumber string")
    assert sorted(tuple(r) for r in documents.status_history(docs).collect()) == [
        ("1", 1, "A", None, day(1), day(3), 2), ("1", 2, "B", "0", day(3), day(4), 1), ("1", 3, "A", None, day(4), None, 1),
        ("2", 1, None, None, day(1), None, 1),
    ]


def test_chunks_are_hashed_as_one_file(spark):
    whole = b"abcdefgh"
    md5 = hashlib.md5(whole).hexdigest()
    files = spark.createDataFrame([("a", 3, 8, md5), ("b", 2, 8, md5), ("c", 2, 8, None), ("d", 1, 9, md5)], "path string, chunks long, length long, stored_md5 string")
    landed = [("a", 2, b"gh"), ("a", 0, b"abc"), ("a", 1, b"def"), ("a", 1, b"def"), ("a", 3, b"x"), ("b", 1, b"x"), ("c", 0, b"abcd"), ("c", 1, b"efgh"), ("d", 0, whole), ("e", 0, b"")]
    got = {r.path: r for r in chunks.verify_chunked_files(files, spark.createDataFrame(landed, "path string, chunk_index long, content binary")).collect()}
    assert {k: r.status for k, r in got.items()} == {"a": "verified", "b": "incomplete", "c": "corrupt", "d": "corrupt"}
    assert (got["c"].size, got["c"].md5, got["c"].sha512) == (8, md5, hashlib.sha512(whole).hexdigest())
    assert got["b"].md5 is None


def test_alteration_rates_count_patients_once(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    t = Landing(spark, folder)
    pairs = runs._pairs(t)
    confirmed = extract.confirmed_sequences(extract.kept_documents(pairs, t.patient_docs, ["biopsies"])).select("listing_public_arm", "patientSequenceNumber", "ion")
    sequenced, altered = {}, {}
    for r in confirmed.collect():
        sequenced.setdefault(r[0], set()).add(r[1])
        report = r.ion and r.ion.variantReport
        for v in (report and report.copyNumberVariants) or []:
            if v.gene is not None:
                altered.setdefault((r[0], v.gene), set()).add(r[1])
    got = reports.gene_alteration_rates(confirmed).filter("kind = 'copy_number_variant'").collect()
    assert {(r.public_arm, r.gene): (r.patients, r.sequenced) for r in got} == {k: (len(v), len(sequenced[k[0]])) for k, v in altered.items()}


def test_extraction_leaves_raw_patient_numbers_in_the_quarantine_only(spark, data_dir):
    t = Landing(spark, os.path.join(data_dir, "sf0.001"))
    out = work_dir(spark, "release")
    jobs.extract_all_nodes(spark, runs._inputs(t), out).collect()
    assert sorted(os.listdir(local_fs_path(out))) == ["assignment_reports", "nodes", "quarantine"]


@pytest.mark.parametrize("query", [runs.audit_records, runs.summarize_run, runs.mint_hash_keys, runs.sink_node_csv])
def test_no_raw_patient_number_stays_behind(spark, data_dir, query):
    """No value that a query leaves below the checkpoint folder is the number of an enrolled patient."""
    folder, root = os.path.join(data_dir, "sf0.001"), local_fs_path(ensure_checkpoint_dir(spark))
    patients = {r[0] for r in Landing(spark, folder).enrolment_records.select("patientSequenceNumber").distinct().collect()}
    before = set(os.listdir(root))
    assert query(spark, folder).count()
    for name in set(os.listdir(root)) - before:
        for path, _, files in os.walk(os.path.join(root, name)):
            parts = {f.rsplit(".", 1)[1] for f in files if f.startswith("part-")}
            for kind in parts:
                rows = (spark.read.parquet(path) if kind == "parquet" else spark.read.csv(path)).collect()
                assert not patients & {str(value) for row in rows for value in row}, path


def test_only_own_folders_can_be_removed(spark, tmp_path):
    with pytest.raises(ValueError, match="no work folder"):
        remove_own(spark, str(tmp_path))


def test_current_documents_are_picked_before_any_join(spark, data_dir):
    t = Landing(spark, os.path.join(data_dir, "sf0.001"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = extract.kept_documents(runs._pairs(t), t.patient_docs, ["biopsies"])
        plan = kept._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scan = next(i for i, line in enumerate(plan.split("\n")) if "Relation" in line and "biopsies" in line)
    above = [line for line in plan.split("\n")[:scan] if "Aggregate" in line or "Join" in line]
    assert "Aggregate" in above[-1]
