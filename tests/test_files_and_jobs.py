"""Digests, UUIDs, the publish plan and the writing jobs, checked against plain Python and their own queries."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortlake import runs, schemas
from cohortlake.functions.keys import file_namespace
from cohortlake.plans import files, jobs
from cohortlake.session import local_fs_path, work_dir
from cohortlake.settings import DEFAULT
from cohortlake.sources.tables import Landing
from tests.compare import rows_of_spark


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_digests_and_uuids_match_hashlib(spark, folder):
    stored = {r["path"]: (bytes(r["content"]), r["stored_md5"]) for r in Landing(spark, folder).seq_files.collect()}
    digests = {r["path"]: r for r in runs.scan_file_digests(spark, folder).collect()}
    uuids = {r["path"]: r for r in runs.mint_content_uuids(spark, folder).collect()}
    assert set(digests) == set(stored) == set(uuids)
    namespace = file_namespace(DEFAULT.uuid_domain)
    for path, (content, stored_md5) in stored.items():
        md5 = hashlib.md5(content).hexdigest()
        sha = hashlib.sha512(content).hexdigest()
        row = digests[path]
        assert (row["size"], row["md5"], row["sha512"]) == (len(content), md5, sha)
        assert row["stored_ok"] == (stored_md5 is not None and stored_md5 == md5)
        assert uuids[path]["uuid"] == str(uuid.uuid5(namespace, sha))
        assert uuids[path]["GUID"] == DEFAULT.guid_prefix + str(uuid.uuid5(namespace, sha))


def test_publish_plan_is_empty_after_publishing(spark, folder):
    t = Landing(spark, folder)
    kept_docs = runs._kept_docs(t, runs.projection.FILE_PATHS)
    located = files.with_locations(files.named_files(runs.extract.confirmed_sequences(kept_docs)))
    digests = files.file_digests(t.seq_files)

    def plan(published):
        manifest = files.sequencing_file_manifest(files.reconcile(located, digests, published), "d", "g/")
        return files.plan_incremental_publish(manifest)

    first = plan(t.published_files)
    assert first.count() > 0
    assert rows_of_spark(first) == rows_of_spark(plan(t.published_files))
    published = t.published_files.join(first.select("location"), "location", "left_anti").unionByName(
        first.select(
            "location", F.lit("b").alias("bucket"), F.lit("k").alias("key"), "size", "md5",
            F.current_timestamp().alias("last_modified"),
        )
    )
    assert plan(published).count() == 0


def test_report_files_one_per_arm_and_repeatable(spark, folder):
    t = Landing(spark, folder)
    pairs = runs._pairs(t)
    kept_docs = runs._kept_docs(t, runs.projection.SEQUENCE_PATHS, pairs)
    reports = jobs.assignment_reports(pairs, t.assignment_docs, kept_docs)
    public = runs.cohort.join_public_arm(t.arm_config)
    digests = []
    for _ in range(2):
        out = work_dir(spark, "test-reports")
        jobs.write_report_files(reports, public, out)
        manifest = jobs.report_file_manifest(spark, out, public)
        digests.append(sorted((r["file_name"], r["md5sum"], r["file_size"]) for r in manifest.collect()))
    arms = {r[0] for r in reports.select("arm_id").distinct().collect()}
    assert [d[0] for d in digests[0]] == sorted(f"{a}{jobs.REPORT_SUFFIX}" for a in arms)
    assert digests[0] == digests[1]


def _as_text(df):
    """Every column as text with '' read as null, the way a CSV round trip sees values."""
    return df.select(*[F.nullif(F.col(schemas.quote(c)).cast("string"), F.lit("")).alias(c) for c in df.columns])


def test_extraction_job_writes_what_the_queries_return(spark, folder):
    t = Landing(spark, folder)
    out = work_dir(spark, "test-extract")
    inputs = runs._inputs(t)
    counts = {r["table"]: r["rows"] for r in jobs.extract_all_nodes(spark, inputs, out, DEFAULT).collect()}
    assert set(counts) == set(schemas.NODE_TABLES)
    written = jobs.read_nodes(spark, f"{out}/nodes")
    for table, query in [("case", runs.extract_case), ("snv_variant", runs.extract_snv), ("arm", runs.extract_arm),
                         ("delins_variant", runs.union_delins), ("specimen", runs.extract_specimen)]:
        expected = query(spark, folder)
        assert counts[table] == expected.count()
        assert rows_of_spark(_as_text(written[table])) == rows_of_spark(_as_text(expected))
    loader = jobs.transform_all_nodes(spark, f"{out}/nodes", f"{out}/loader", DEFAULT)
    loader_counts = {r["table"]: r["rows"] for r in loader.collect()}
    assert "delins_variant" not in loader_counts
    for name, rows in loader_counts.items():
        assert rows == counts[name]
    case_dir = os.path.join(local_fs_path(out), "loader", "case.tsv")
    part = sorted(p for p in os.listdir(case_dir) if p.endswith(".csv"))[0]
    with open(os.path.join(case_dir, part)) as handle:
        header = handle.readline().rstrip("\n").split("\t")
    assert header[:5] == ["type", "show_node", "arm.arm_id", "case_id", "source_id"]


def test_upsert_matches_latest_for_any_cutoff(spark, folder):
    import datetime as dt

    from cohortlake.plans import documents

    docs = runs.projection.read_projected(spark, folder, "patient_docs", runs.DOC_KEYS)
    latest = Counter((r[0], r[1]) for r in runs.latest_patient_documents(spark, folder).select(runs.PSN, "fetched_at").collect())
    for cutoff in [dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)]:
        merged = documents.upsert_patient_documents(docs, cutoff, [])
        assert Counter((r[0], r[1]) for r in merged.select(runs.PSN, "fetched_at").collect()) == latest


def test_projected_scan_equals_full_read(spark, folder):
    narrow = runs.scan_projected_paths(spark, folder)
    full = runs.projection.sequence_file_listing(Landing(spark, folder).patient_docs)
    assert rows_of_spark(narrow) == rows_of_spark(full)
    assert "variantReport" not in str(runs.projection.prune_schema(
        schemas.struct_type(schemas.PATIENT_DOCS), runs.projection.FILE_LISTING_PATHS
    ))


@pytest.fixture
def sorted_documents(monkeypatch):
    """How many documents a job hands over to be sorted by patient, one number per call."""
    given, choose = [], jobs.current_documents

    def counted(docs):
        given.append(docs.count())
        return choose(docs)

    monkeypatch.setattr(jobs, "current_documents", counted)
    return given


def _current_of_kept(spark, folder):
    """The number of documents, copies included, that are the newest of a patient of the cohort."""
    kept = {r[0] for r in runs.join_cohort(spark, folder).filter("kept").select(runs.PSN).collect()}
    fetches = [tuple(r) for r in Landing(spark, folder).patient_docs.select(runs.PSN, "fetched_at").collect()]
    newest = {psn: at for psn, at in sorted(fetches)}
    return sum(psn in kept and at == newest[psn] for psn, at in fetches)


def test_a_node_store_sorts_only_current_documents(spark, folder, sorted_documents):
    from cohortlake.plans import refresh

    refresh.write_node_store(spark, runs._inputs(Landing(spark, folder)), work_dir(spark, "test-store"), DEFAULT, buckets=4)
    assert sorted_documents == [_current_of_kept(spark, folder)]


def test_the_extraction_job_sorts_only_current_documents(spark, folder, sorted_documents):
    jobs.extract_all_nodes(spark, runs._inputs(Landing(spark, folder)), work_dir(spark, "test-extract"))
    assert sorted_documents == [_current_of_kept(spark, folder)]


def test_current_documents_of_odd_patients(spark):
    import datetime as dt

    from cohortlake.plans.documents import current_documents

    early, late = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    docs = spark.createDataFrame(
        [("a", early, "a1"), ("a", late, "a2"), ("a", late, "a2"), ("a", None, "a3"), ("untimed", None, "u1"), ("untimed", None, "u2"),
         ("other", late, "o1"), (None, late, "n1"), ("empty", late, None)],
        "patientSequenceNumber string, fetched_at timestamp, doc string",
    )
    patients = spark.createDataFrame([("a",), ("untimed",), (None,), ("empty",), ("absent",)], "patientSequenceNumber string")
    written = spark.read.parquet(jobs.write_current_documents(spark, docs, patients, work_dir(spark, "test-current")))
    assert rows_of_spark(written) == rows_of_spark(current_documents(docs).join(patients, runs.PSN, "left_semi").drop("deliveries"))
    assert {tuple(r) for r in written.collect()} == {("a", late, "a2"), ("untimed", None, None), ("empty", late, None)}
    none = spark.read.parquet(jobs.write_current_documents(spark, docs.limit(0), patients, work_dir(spark, "test-current")))
    assert none.columns == written.columns and none.count() == 0


def test_refresh_replaces_only_changed_patients(spark, folder):
    from cohortlake.plans import refresh

    t = Landing(spark, folder)
    base, target, whole = (work_dir(spark, f"test-store-{n}") for n in ("base", "target", "whole"))
    refresh.write_node_store(spark, runs._inputs(t, DEFAULT.cutoff), base, DEFAULT, buckets=16)
    refresh.write_node_store(spark, runs._inputs(t), whole, DEFAULT, buckets=16)
    changed = refresh.refresh_node_store(spark, runs._inputs(t), base, target, DEFAULT.cutoff, DEFAULT, buckets=16)
    assert changed.count() > 0
    # Running the same refresh again (as after a stop) ends in the same tables.
    refresh.refresh_node_store(spark, runs._inputs(t), base, target, DEFAULT.cutoff, DEFAULT, buckets=16)
    got, want = refresh.read_node_store(spark, target), refresh.read_node_store(spark, whole)
    for table in refresh.PER_PATIENT_TABLES:
        cols = [F.col(schemas.quote(c)) for c in want[table].columns]
        assert rows_of_spark(got[table].select(*cols)) == rows_of_spark(want[table]), table
