"""Listed findings: as many as the audit counts, and without raw patient numbers."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from cohortlake import runs
from cohortlake.sources.tables import Landing


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_findings_are_those_that_the_audit_counts(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    rows = runs.list_audit_findings(spark, folder).collect()
    counted = {(r.rule, r.severity): r.issues for r in runs.audit_records(spark, folder).collect()}
    assert Counter((r.rule, r.severity) for r in rows) == Counter({k: n for k, n in counted.items() if n})
    patients = {r[0] for r in Landing(spark, folder).enrolment_records.select("patientSequenceNumber").distinct().collect()}
    assert not patients & {r.patient for r in rows}
