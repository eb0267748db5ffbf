"""Order-insensitive comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (bool,)):
        return bool(value)
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, int):
        return int(value)
    if value is pd.NaT:
        return None
    return value


def rows_of_pandas(frame: pd.DataFrame) -> Counter:
    out = Counter()
    for rec in frame.itertuples(index=False, name=None):
        out[tuple(_norm(None if (v is pd.NA or v is pd.NaT) else v) for v in rec)] += 1
    return out


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    assert list(spark_df.columns) == list(expected.columns), (spark_df.columns, list(expected.columns))
    got, want = rows_of_spark(spark_df), rows_of_pandas(expected)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"
