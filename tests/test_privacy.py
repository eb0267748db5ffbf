"""Checks before a release, on invented patients: singled-out ones by brute force, and leaking numbers."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from cohortlake import session
from cohortlake.plans.extract import NODE_PATIENT
from cohortlake.plans.privacy import ATTRIBUTES, attribute_sets, flag_identifying_cases, screen_release


def test_smallest_sets_that_single_patients_out(spark):
    draw = random.Random(6)
    rows = [(f"s{i}", *(draw.choices(["a", "b", "", None], [6, 2, 1, 1])[0] for _ in ATTRIBUTES), "arm") for i in range(60)]
    rows += [(*r[:-1], "other arm") for r in rows[:20]]
    patients = {r[:-1] for r in rows}
    want = Counter()
    for source, *values in patients:
        found = []
        for size in range(1, 6):
            for chosen in combinations(range(5), size):
                n = sum(all(other[1 + i] == values[i] for i in chosen) for other in patients)
                if n < 4 and not any(set(f) <= set(chosen) for f in found):
                    found.append(chosen)
                    want[source, ", ".join(ATTRIBUTES[i] for i in chosen), n] += 1
    cases = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["source_id", *ATTRIBUTES, "arm"]))
    assert Counter(map(tuple, flag_identifying_cases(cases, k=4).collect())) == want and len(want) > 20


def test_leaking_rows_are_set_aside(spark):
    # Invented patient numbers, some of which slipped into values.
    notes = [("10023", "x/10023_a", 1), ("10023", "110023", 10023), ("10023", None, 2), ("7", "see 10023", 5), ("7", "7.7", 7), (None, "7", 7)]
    tables = {
        "notes": spark.createDataFrame(notes, f"{NODE_PATIENT} string, `a.note` string, n long"),
        "empty": spark.createDataFrame([], f"note string, {NODE_PATIENT} string"),
    }
    out = session.work_dir(spark, "test-screened")
    got = {tuple(r) for r in screen_release(spark, tables, out).collect()}
    assert got == {("notes", "a.note", 6, 2, 2), ("notes", "n", 6, 2, 2), ("empty", "note", 0, 0, 0)}
    released = spark.read.parquet(f"{out}/notes/held=false").collect()
    assert {r["a.note"] for r in released} == {None, "see 10023", "7"} and {r[NODE_PATIENT] for r in released} == {None}


def test_compared_values_are_short_whatever_their_text(spark):
    rows = [("a", "x" * 5000, None, "", "1", "2"), ("b", "x" * 5000, "", None, "1=1", "2")]
    sets = attribute_sets(spark.createDataFrame(rows, "source_id string, gender string, race string, ethnicity string, disease string, prior_drugs string"))
    found = sets.groupBy("chosen", "shared").count().collect()
    assert {len(r.shared) for r in found} == {16}
    # Only gender, prior drugs and the two together are equal.
    assert {r.chosen for r in found if r["count"] == 2} == {1, 16, 17} and len(found) == 2 * 31 - 3
