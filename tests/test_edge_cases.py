"""Hand-built inputs for the first/last, cardinality and merge rules of the cohort and document plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortlake import schemas
from cohortlake.operators.shape import latest_per_key
from cohortlake.plans import cohort, documents, jobs

UTC = dt.timezone.utc


def arm_docs(spark, rows):
    return spark.createDataFrame(rows, schemas.ARM_DOCS)


def test_latest_version_first_listed_wins_ties_and_null_ranks_lowest(spark):
    docs = arm_docs(spark, [
        ("A-1", [("2021-06-01", "G1", [("d1",)]), ("2021-06-01", "G2", [("d2",)]), ("2020-01-01", "G3", [])]),
        ("B-1", [(None, "N", None), ("10", "T", [("x",), ("y",)]), ("2", "U", [("z",)])]),
        ("C-1", []),
        ("D-1", None),
    ])
    got = {r["arm_id"]: r for r in cohort.latest_arm_version(docs).collect()}
    assert set(got) == {"A-1", "B-1"}
    assert (got["A-1"]["version_index"], got["A-1"]["gene"], got["A-1"]["drug"]) == (0, "G1", "d1")
    # Versions compare as text, so '2' is greater than '10'.
    assert (got["B-1"]["version_index"], got["B-1"]["version"], got["B-1"]["drugs"]) == (2, "2", 1)


def test_last_passing_record_outcome_even_when_null(spark):
    docs = arm_docs(spark, [("A-1", [("1", "G", [("d",)])])])
    records = spark.createDataFrame(
        [
            ("A-1", 0, 1, "p1", "2", "FIRST"),
            ("A-1", 0, 2, "p1", "1", "SECOND"),
            ("A-1", 0, 3, "p1", "0", "THIRD"),
            ("A-1", 0, 4, "p2", " 3 ", "KEPT"),
            ("A-1", 0, 5, "p2", "+2", None),
            ("A-1", 0, 6, "p3", "x", "DROPPED"),
            ("A-1", 0, 7, "p3", None, "DROPPED"),
            ("A-1", 1, 8, "p4", "5", "OLD VERSION"),
        ],
        schemas.ENROLMENT_RECORDS,
    )
    got = {r["patientSequenceNumber"]: (r["outcome"], r["records"]) for r in cohort.last_enrolment_outcome(docs, records).collect()}
    assert got == {"p1": ("SECOND", 2), "p2": (None, 2)}


def test_validate_mapping_counts_repeats_and_ignores_unlisted(spark):
    listed = spark.createDataFrame([("1",), ("2",), ("3",), ("abc",), ("1",)], "patientSequenceNumber string")
    mapping = spark.createDataFrame(
        [(1, "001"), (2, "002"), (2, "002"), (9, "009"), (9, "009")], schemas.ID_MAPPING
    )
    got = {tuple(r) for r in cohort.validate_id_mapping(listed, mapping).collect()}
    assert got == {("2", "duplicate", 2), ("3", "missing", 0), ("abc", "missing", 0)}
    clean = spark.createDataFrame([("1",)], "patientSequenceNumber string")
    assert cohort.mapping_verdict(cohort.validate_id_mapping(clean, mapping))


def test_latest_per_key_with_hot_key_and_copies(spark):
    t0 = dt.datetime(2025, 1, 1, tzinfo=UTC)
    rows = [("hot", t0 + dt.timedelta(days=i), f"v{i}") for i in range(300)]
    rows += [("hot", t0 + dt.timedelta(days=299), "v299")]  # an identical repeated fetch
    rows += [("cold", t0, "c0"), ("cold", t0 - dt.timedelta(days=3), "late")]
    df = spark.createDataFrame(rows, "patientSequenceNumber string, fetched_at timestamp, doc string").repartition(7)
    got = {r["patientSequenceNumber"]: (r["doc"], r["deliveries"]) for r in
           latest_per_key(df, "patientSequenceNumber", "fetched_at", ["doc"]).collect()}
    assert got == {"hot": ("v299", 301), "cold": ("c0", 2)}


def test_merge_is_idempotent_and_matches_latest(spark):
    t0 = dt.datetime(2025, 12, 1, tzinfo=UTC)
    cutoff = dt.datetime(2026, 1, 1, tzinfo=UTC)
    docs = spark.createDataFrame(
        [
            ("a", t0, "a-old"), ("a", cutoff + dt.timedelta(days=1), "a-new"),
            ("b", t0, "b-only"),
            ("c", cutoff, "c-new"), ("c", cutoff, "c-new"),
        ],
        "patientSequenceNumber string, fetched_at timestamp, doc string",
    )
    merged = documents.upsert_patient_documents(docs, cutoff, ["doc"])
    got = {r["patientSequenceNumber"]: (r["doc"], r["action"]) for r in merged.collect()}
    assert got == {"a": ("a-new", "replaced"), "b": ("b-only", "kept"), "c": ("c-new", "inserted")}
    _, batch = documents.split_at(docs, cutoff)
    again = documents.merge_documents(merged.drop("action"), batch)
    assert sorted((r[0], r[2]) for r in again.collect()) == sorted((k, v[0]) for k, v in got.items())


def test_diff_cells_by_key(spark):
    old = spark.createDataFrame([("k1", "a", "x", None), ("k2", "a", "y", "z")], "id string, arm string, v string, w string")
    new = spark.createDataFrame([("k1", "a", "X", None), ("k3", "a", "q", None)], "id string, arm string, v string, w string")
    got = {tuple(r) for r in jobs.diff_table_cells(old, new, ["id", "arm"]).collect()}
    assert got == {
        ("k1", "a", "v", "x", "X"),
        ("k2", "a", "v", "y", None), ("k2", "a", "w", "z", None),
        ("k3", "a", "v", None, "q"), ("k3", "a", "w", None, None),
    }


def test_blind_id_needs_exactly_one_row(spark):
    pairs = spark.createDataFrame([("10",), ("11",), ("12",), ("x",)], "patientSequenceNumber string")
    mapping = spark.createDataFrame([(10, "0090"), (11, "1"), (11, "1"), (13, "3")], schemas.ID_MAPPING)
    got = {r[0]: (r["matches"], r["blind_id"], r["ciphered"]) for r in cohort.with_blind_id(pairs, mapping).collect()}
    assert got == {"10": (1, "0090", "1101"), "11": (2, None, None), "12": (0, None, None), "x": (0, None, None)}
    assert F is not None
