"""Upkeep of the stored cohort on small invented cohorts: every kind of change, and only their buckets rewritten."""

from __future__ import annotations

from cohortlake import session
from cohortlake.plans.cohort_store import COHORT, cohort_store, refresh_cohort


def cohort_of(spark, rows):
    """Invented pairs; the last value tells whether a pair is kept."""
    return spark.createDataFrame(rows, "entry_index int, arm_pos int, patientSequenceNumber string, outcome string, kept boolean")


def test_each_change_is_reported_and_stored(spark):
    store = cohort_store(spark, session.work_dir(spark, "test-cohort"), buckets=16)
    first = [(0, 0, f"p{i}", "ON" if i % 2 else None, True) for i in range(6)] + [(0, 0, "held", "ON", False)]
    assert {tuple(r)[3] for r in refresh_cohort(cohort_of(spark, first), store).collect()} == {"added"}
    second = [*first[2:5], (0, 0, "p5", None, True), (1, 2, "p5", "ON", True), (0, 0, "p1", "ON", False), (0, 0, "p0", "ON", True), (0, 0, "held", None, True)]
    before = dict(store.folders)
    changes = refresh_cohort(cohort_of(spark, second), store)
    assert {tuple(r) for r in changes.collect()} == {
        (0, 0, "p5", "changed", None), (1, 2, "p5", "added", "ON"), (0, 0, "p1", "removed", None), (0, 0, "p0", "changed", "ON"),
        (0, 0, "held", "added", None),
    }
    assert {tuple(r) for r in store.read().collect()} == {r[:4] for r in second if r[4]}
    untouched = {str(b) for b in range(16)} - {str(b) for b in store.touched(changes)}
    assert all(store.folders.get(b) == before.get(b) for b in untouched)
    assert refresh_cohort(cohort_of(spark, second), store).collect() == []


def test_an_emptied_cohort(spark):
    store = cohort_store(spark, session.work_dir(spark, "test-cohort"), buckets=2)
    refresh_cohort(cohort_of(spark, [(0, 0, "a", None, True)]), store)
    assert [r["action"] for r in refresh_cohort(cohort_of(spark, []), store).collect()] == ["removed"]
    assert store.read().collect() == [] and store.read().schema == COHORT
