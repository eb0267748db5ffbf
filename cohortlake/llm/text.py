"""Column expressions over whole texts, built on Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), "")


def letters_of(text: Column, pattern: str) -> Column:
    """Number of characters that match a character class, given as the inside of its brackets."""
    return F.length(F.regexp_replace(text, f"[^{pattern}]+", "")).cast("long")
