"""The index of file checksums: what is hashed, what is reused, and what the index holds afterwards."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from cohortlake import schemas, session
from cohortlake.plans import digests

DAY = dt.datetime(2026, 1, 1)


def stored_files(spark, rows):
    """Invented stored objects: (path, day, content)."""
    return spark.createDataFrame(
        [(p, DAY + dt.timedelta(days=d), len(c), c, None) for p, d, c in rows], schemas.struct_type(schemas.INPUTS["seq_files"])
    )


def told(df):
    return {r["path"]: (r["action"], r["md5"], r["sha512"]) for r in df.collect()}


@pytest.mark.parametrize("broadcast", [2_000_000, 0])
def test_only_new_and_changed_files_are_hashed(spark, monkeypatch, broadcast):
    monkeypatch.setattr(digests, "BROADCAST_FILES", broadcast)
    index = digests.digest_index(spark, session.work_dir(spark, "test-index"), buckets=4)
    wanted = digests.wanted_paths(spark.createDataFrame([("a?v=1",), ("a",), ("b",), ("c",), ("gone",), (None,)], "path string"))
    first = told(digests.refresh_file_digests(stored_files(spark, [("a", 0, b"1"), ("b", 0, b"2"), ("x", 0, b"9")]), wanted, index))
    assert {p: r[0] for p, r in first.items()} == {"a": "hashed", "b": "hashed"}
    later = stored_files(spark, [("a", 0, b"!"), ("b", 1, b"3"), ("c", 2, b""), ("x", 5, b"8")])
    second = told(digests.refresh_file_digests(later, wanted, index))
    # The content of "a" is made to differ without a new time or length: an index that is trusted does not notice.
    for path, action, content in [("a", "reused", b"1"), ("b", "rehashed", b"3"), ("c", "hashed", b"")]:
        assert second[path] == (action, hashlib.md5(content).hexdigest(), hashlib.sha512(content).hexdigest())
    assert {r[0] for r in told(digests.refresh_file_digests(later, wanted, index)).values()} == {"reused"}
    held = {r["path"]: r["md5"] for r in digests.digest_index(spark, index.path).read().collect()}
    assert held == {p: r[1] for p, r in second.items()}


def test_contents_are_filtered_before_they_are_hashed(spark):
    files = stored_files(spark, [("a", 0, b"1"), ("b", 0, b"2")])
    found = digests.hashed(digests.only_wanted(files, spark.createDataFrame([("a",)], "path string")))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("md5(") < plan.index("LeftSemi")
    assert [r["path"] for r in found.collect()] == ["a"]
