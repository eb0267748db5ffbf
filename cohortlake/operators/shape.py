"""Generic, trial-agnostic DataFrame operators: renaming, defaults, layouts, counts and parsing."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake.schemas import quote


def rename_columns(df: DataFrame, renames: Iterable[tuple[str, str]]) -> DataFrame:
    """Apply old -> new renames in sequence; names that are absent are ignored."""
    for old, new in renames:
        if old in df.columns:
            df = df.withColumnRenamed(old, new)
    return df


def add_default_columns(df: DataFrame, values: Mapping[str, object], only_if_absent: bool = False) -> DataFrame:
    """Add (or overwrite) constant columns; with only_if_absent, existing columns are left alone."""
    todo = {k: F.lit(v) for k, v in values.items() if not (only_if_absent and k in df.columns)}
    return df.withColumns(todo) if todo else df


def conform_columns(df: DataFrame, layout: list[tuple[str, str]]) -> DataFrame:
    """One projection to a target layout: drops other columns, orders, casts and null-pads missing ones."""
    cols = []
    for name, kind in layout:
        if name in df.columns:
            cols.append(F.col(quote(name)).cast(kind).alias(name))
        else:
            cols.append(F.lit(None).cast(kind).alias(name))
    return df.select(*cols)


def count_of(arr: Column) -> Column:
    """Number of elements of an array, 0 when it is null."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def parse_integer(text: Column) -> Column:
    """Text with surrounding white space removed, read as a base-10 integer with an optional sign.

    Null, unreadable or out-of-range text gives null.
    """
    stripped = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(stripped.rlike(r"^[+-]?[0-9]+$"), stripped.try_cast(T.LongType()))


def distinct_keep_last(df: DataFrame, order: str | None = None) -> DataFrame:
    """Whole-row distinct. With an order column, each distinct row keeps its last position."""
    if order is None:
        return df.distinct()
    cols = [c for c in df.columns if c != order]
    return df.groupBy(*[quote(c) for c in cols]).agg(F.max(order).alias(order))


def latest_per_key(
    df: DataFrame, key: str, order: str, columns: Iterable[str] = (), count_as: str = "deliveries"
) -> DataFrame:
    """Per key, the row with the greatest order value, plus the number of rows with that key.

    Rows equal in (key, order) must be copies of each other, so which copy wins does not matter.
    One scan and one shuffle: the aggregation is partial, so every map task first reduces its rows
    to one per key and a hot key crosses the network once per task, never as all of its rows; no
    row is joined back, so the full input is never shuffled whatever the number of keys.
    """
    columns = [c for c in columns if c not in (key, order)]
    picked = df.groupBy(key).agg(
        F.max_by(F.struct(order, *columns), order).alias("_latest"),
        F.count(F.lit(1)).alias(count_as),
    )
    return picked.select(key, "_latest.*", count_as)
