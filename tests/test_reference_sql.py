"""Every query with reference SQL returns the same multiset of rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from cohortlake import runs
from cohortlake.oracles import oracle_queries, run_oracle
from tests.compare import assert_same_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_reference_sql(spark, data_dir, name, folder):
    path = os.path.join(data_dir, folder)
    expected = run_oracle(path, oracle_queries()[name])
    assert_same_rows(getattr(runs, name)(spark, path), expected)
