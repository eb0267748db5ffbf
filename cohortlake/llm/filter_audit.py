"""Filter interaction audit: what each quality filter removes, in every order in which filters can be applied.

Texts are read once, to decide which filters each document fails. Documents are then cut into id ranges, and
each range keeps one sorted posting list of failing documents per part and filter. What a filter removes after
others is the difference between its list and the union of theirs. The sizes add up over the ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.components import stored

#: Letter of each filter; its place is its bit in a set of filters.
FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT = 100, 80, 10
_CAPITALS, _SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
_COUNTS = ["removed", "good_lost", "toxic_lost"]


def _failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filters that each text fails on its own, as a set of bits."""
    for batch in batches:
        fails = np.zeros(batch.num_rows, np.int32)
        sizes = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_pylist()
        for row, (value, size) in enumerate(zip(batch.column("text"), sizes)):
            text = (value.as_py() or "").encode()
            words = text.split()
            capitals = len(text) - len(text.translate(None, _CAPITALS))
            symbols = len(text) - len(text.translate(None, _SYMBOLS))
            fails[row] = (
                (len(words) < MIN_WORDS)
                + 2 * (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words))
                + 4 * (100 * capitals > MAX_CAPITAL_PERCENT * size)
                + 8 * (symbols > 0)
            )
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "part", "digest")), pa.array(fails)], ["doc_id", "part", "digest", "fails"]
        )


def without(ids: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Members of a sorted list that are in none of the other sorted lists.

    The lists are walked together by galloping: each id is looked up from where the one before it was found, so
    a long list costs the logarithm of its length per id of the short one.
    """
    for other in others:
        if len(ids) and len(other):
            at = np.searchsorted(other, ids)
            ids = ids[other[np.minimum(at, len(other) - 1)] != ids]
    return ids


def _range_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per id range and part: for each filter and each set of filters applied before it, what it removes."""
    for batch in batches:
        parts = batch.column("part").dictionary_encode()
        codes, fails = np.asarray(parts.indices), np.asarray(batch.column("fails"))
        marks = [np.asarray(batch.column(c)) for c in ("good", "toxic")]
        rows = []
        for code, part in enumerate(parts.dictionary.to_pylist()):
            own = np.flatnonzero(codes == code)
            postings = [own[fails[own] >> f & 1 == 1] for f in range(len(FILTERS))]
            rows.append((part, -1, 0, len(own), 0, 0))
            for f, ids in enumerate(postings):
                for before in range(1 << len(FILTERS)):
                    if not before >> f & 1:
                        lost = without(ids, [p for g, p in enumerate(postings) if before >> g & 1])
                        rows.append((part, f, before, len(lost), *(int(m[lost].sum()) for m in marks)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in zip(*rows)] if rows else [pa.array([], t) for t in (pa.string(), *[pa.int64()] * 5)],
            ["part", "filter", "before", *_COUNTS],
        )


def _orders(spark: SparkSession) -> DataFrame:
    """Every order of the filters, step by step: the filter of the step and those applied before it."""
    steps = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, f in enumerate(order, 1):
            steps.append(("".join(FILTERS[g] for g in order), step, f, before))
            before |= 1 << f
    return spark.createDataFrame(steps, "filter_order string, step int, filter long, before long")


def audit_filters(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per language, order of filters and step: documents kept and removed, and what removing them costs.

    ``docs`` has doc_id, text and lang; ``labels`` has doc_id, quality and toxic. Null texts count as empty, a null
    language as the part ''. A document repeats an earlier one (filter E) if a smaller doc_id has the same
    text anywhere in the table; one without doc_id repeats nothing and has no labels. Repeated rows count each, and a
    document labelled repeatedly has a label if any of its rows does. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    judged = stored(spark, docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"), "text",
    ).mapInArrow(_failures, "doc_id long, part string, digest binary, fails int"), "failures")
    repeated = judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    marked = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"),
    )
    repeats = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    known = judged.join(repeated, "digest", "left").join(marked, "doc_id", "left").select(
        "part", "doc_id", (F.col("fails") + F.when(repeats, 1 << FILTERS.index("E")).otherwise(0)).alias("fails"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")],
    )
    sizes = known.repartitionByRange("part", "doc_id").sortWithinPartitions("part", "doc_id").mapInArrow(
        _range_sizes, "part string, filter long, before long, removed long, good_lost long, toxic_lost long"
    ).groupBy("part", "filter", "before").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    sizes = stored(spark, sizes, "filter-sizes")

    filters = len(FILTERS)
    orders_with = F.element_at(F.array(*[F.lit(factorial(k) * factorial(filters - 1 - k)) for k in range(filters)]),
                               F.bit_count("before") + 1)
    totals = sizes.filter("filter < 0").select("part", F.col("removed").alias("documents"))
    alone = sizes.filter("filter >= 0").groupBy("part", "filter").agg(
        F.sum(F.col("removed") * orders_with).alias("shapley"),
        F.max(F.when(F.col("before") == 0, F.col("removed"))).alias("failing"),
        F.min("removed").alias("unique_fails"),
    )
    steps = _orders(spark).join(sizes, ["filter", "before"]).join(alone, ["part", "filter"]).join(totals, "part")
    so_far = F.array_sort(F.collect_list(F.struct("step", "removed", "failing", "unique_fails", "good_lost", "toxic_lost", "shapley")))
    per_order = steps.groupBy("part", "documents", "filter_order").agg(so_far.alias("steps"))
    gone = F.aggregate(F.slice("steps", 1, F.col("s.step")), F.lit(0).cast("long"), lambda n, s: n + s["removed"])
    return per_order.select("*", F.explode("steps").alias("s")).select(
        "part", "filter_order", "s.step", (F.col("documents") - gone).alias("kept"), "s.removed",
        (F.col("s.failing") - F.col("s.removed")).alias("redundant"), "s.unique_fails", "s.good_lost", "s.toxic_lost",
        "s.shapley",
    )
