"""Table-shaping operators and delimited sinks/sources, checked on small built rows with odd values."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake.operators import shape
from cohortlake.session import work_dir


def test_rename_applies_in_sequence_and_skips_absent(spark):
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    out = shape.rename_columns(df, [("x", "z"), ("missing", "never"), ("z", "w")])
    assert out.columns == ["w", "y"]
    assert out.collect()[0]["w"] == 1


def test_defaults_overwrite_unless_only_if_absent(spark):
    df = spark.createDataFrame([("kept",), (None,)], "trial string")
    overwritten = shape.add_default_columns(df, {"trial": "T-1", "show": "TRUE"})
    assert [r["trial"] for r in overwritten.collect()] == ["T-1", "T-1"]
    kept = shape.add_default_columns(df, {"trial": "T-1", "show": "TRUE"}, only_if_absent=True)
    assert Counter((r["trial"], r["show"]) for r in kept.collect()) == Counter({("kept", "TRUE"): 1, (None, "TRUE"): 1})
    assert shape.add_default_columns(df, {"trial": "T-1"}, only_if_absent=True).columns == ["trial"]


def test_conform_orders_casts_and_null_pads(spark):
    df = spark.createDataFrame([(7, "x", "dropped")], "`a.b` int, c string, extra string")
    out = shape.conform_columns(df, [("c", "string"), ("a.b", "string"), ("new", "bigint")])
    assert out.columns == ["c", "a.b", "new"]
    assert [f.dataType for f in out.schema.fields] == [T.StringType(), T.StringType(), T.LongType()]
    assert tuple(out.collect()[0]) == ("x", "7", None)


def test_distinct_keep_last_matches_pandas(spark):
    rows = [("a", 1, 0), ("a", 1, 5), ("b", None, 2), ("b", None, 3), ("a", 2, 1), ("a", 1, 4)]
    df = spark.createDataFrame(rows, "k string, v int, pos int")
    got = Counter(tuple(r) for r in shape.distinct_keep_last(df, "pos").collect())
    frame = pd.DataFrame(rows, columns=["k", "v", "pos"])
    frame["v"] = frame["v"].astype("object")
    want = Counter(
        (k, None if pd.isna(v) else int(v), int(p))
        for (k, v), p in frame.groupby(["k", "v"], dropna=False)["pos"].max().items()
    )
    assert got == want
    assert shape.distinct_keep_last(df.drop("pos")).count() == 3


def test_parse_integer_and_count_of(spark):
    values = [" 12 ", "+3", "-0", "1.5", "", None, "99999999999999999999", "0x10"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(shape.parse_integer(F.col("v"))).collect()]
    assert got == [12, 3, 0, None, None, None, None, None]
    arrays = spark.createDataFrame([([1, 2],), ([],), (None,)], "a array<int>")
    assert [r[0] for r in arrays.select(shape.count_of(F.col("a"))).collect()] == [2, 0, 0]
