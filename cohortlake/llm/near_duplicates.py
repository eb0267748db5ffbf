"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification and components.

Two documents are linked when the Jaccard similarity of their sets of word shingles reaches a threshold.
Signatures only propose pairs; every link is confirmed on the full sets. Documents with equal sets are one
node from the start, so thousands of copies cost no more than one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.components import components, stored
from cohortlake.llm.hashing import hashed_words, mix, window_hashes
from cohortlake.llm.superminhash import signatures

BAND_SLOTS = 5
MISSED = 1e-7
#: Sets are compared only within classes of size, each so many times as large as the one before.
SIZE_STEP = 1.05


def band_count(similarity: float) -> int:
    """Bands that let a pair at the threshold go unseen with a probability of at most ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log(1 - similarity**BAND_SLOTS))


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64), pa.int64()))


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, distinct shingle hashes, bounds per text) for consecutive texts."""
    for words in hashed_words(texts):
        sets = [
            np.unique(window_hashes(words.hashes[words.bounds[i] : words.bounds[i + 1]], size))
            for i in range(words.texts)
        ]
        yield words.first, np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def _sketch(size: int, bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, elements, bounds in _shingle_sets(batch.column(1), size):
                n = len(bounds) - 1
                sums = [np.append(np.cumsum(x), np.uint64(0)) for x in (elements, mix(elements + np.uint64(1)))]
                keys = [(s[bounds[1:] - 1] - s[bounds[:-1] - 1]).view(np.int64) for s in sums]
                rows = signatures(elements, bounds, bands * BAND_SLOTS).reshape(n, bands, BAND_SLOTS)
                hashes = np.broadcast_to(np.arange(bands, dtype=np.uint64), (n, bands))
                for k in range(BAND_SLOTS):
                    hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, n),
                        pa.array(np.diff(bounds), pa.int64()),
                        *(pa.array(k, pa.int64()) for k in keys),
                        _lists(hashes.reshape(-1), np.arange(n + 1) * bands),
                    ],
                    ["id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, elements, bounds in _shingle_sets(batch.column(1), size):
                ids = batch.column(0).slice(first, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays([ids, _lists(elements, bounds)], ["id", "shingles"])

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets have 100 * intersection >= percent * union."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b"
    )
    common = F.size(F.array_intersect("set_a", "set_b"))
    sizes = both.select("a", "b", common.alias("n"), (F.size("set_a") + F.size("set_b")).alias("total"))
    return sizes.filter(100 * F.col("n") >= percent * (F.col("total") - F.col("n"))).select("a", "b")


def _pairs_between_components(spark: SparkSession, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of different components that can reach the threshold, from (id, component, shingles).

    Sets that reach it share a shingle among the first of either, in any common order, where "the first" are
    all but a threshold's share and one. Shingles that no other component has come first in the order
    and match nothing, then rare ones. From the first shared shingle on, both sets must also have enough
    left to match, which bounds the size of a partner. Pages of one template that differ too much to have a link thus
    propose nothing, however many they are, and components meet before their members do.
    """
    shingles = stored(spark, sets.select("id", "component", F.explode("shingles").alias("shingle")), "shingles")
    shared = shingles.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")
    ).filter("low < high").select("shingle", "n")
    known = shingles.join(shared, "shingle").groupBy("id", "component").agg(
        F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("known")
    ).join(sets.select("id", F.size("shingles").alias("size")), "id")
    first = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1 - (F.col("size") - F.size("known"))
    proposed = stored(spark, known.filter(first > 0).select(
        "id", "component", "size", F.size("known").alias("n"),
        F.posexplode(F.slice("known", F.lit(1), first.cast("int"))["shingle"]).alias("at", "shingle"),
    ).select("id", "component", "size", "shingle", (F.col("n") - F.col("at")).alias("left")), "shingles")

    def size_class(size: Column) -> Column:
        return F.floor(F.log(size) / math.log(SIZE_STEP))

    # A pair needs this share of both sizes in common, so the smaller set alone must have twice its own share left.
    largest = F.floor(F.col("left") * (100 + percent) / percent) - F.col("size")
    smaller = proposed.filter(largest >= F.col("size")).withColumn(
        "class", F.explode(F.sequence(size_class(F.col("size")), size_class(largest)))
    )
    larger = proposed.withColumn("class", size_class(F.col("size"))).select(
        "shingle", "class", *[F.col(c).alias(f"other_{c}") for c in ("id", "component", "size", "left")]
    )

    def enough(left: str, other_left: str, size: str, other_size: str) -> Column:
        return F.least(left, other_left) * (100 + percent) >= percent * (F.col(size) + F.col(other_size))

    # What holds for no pair of two components' best members holds for none of their pairs.
    apart = smaller.groupBy("shingle", "class", "component").agg(
        F.min("size").alias("min_size"), F.max("left").alias("max_left")
    ).join(larger.groupBy("shingle", "class", "other_component").agg(
        F.min("other_size").alias("other_min_size"), F.max("other_left").alias("other_max_left")
    ), ["shingle", "class"]).filter(
        (F.col("component") != F.col("other_component")) & enough("max_left", "other_max_left", "min_size", "other_min_size")
    )
    joined = apart.join(smaller, ["shingle", "class", "component"]).filter(
        enough("left", "other_max_left", "size", "other_min_size")
    ).join(larger, ["shingle", "class", "other_component"]).filter(
        (F.col("size") <= F.col("other_size")) & enough("left", "other_left", "size", "other_size")
    )
    return joined.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()


def near_duplicates(
    spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    shingle_words: int = 5, percent: int = 80,
) -> DataFrame:
    """One row per document: id, n_shingles, component_id (the smallest id that links lead to) and kept.

    Letters A-Z count as lower case; a text of fewer words than a shingle is one shingle. Texts without words
    have no shingles and no links: they are kept and are their own component. A document with a null id
    joins the component of documents with an equal set but is no node itself; its component is null when
    no such document has an id. Repeated rows give repeated result rows.

    The work in a bucket of similar documents is linear first: all are compared with the one of the
    smallest id. Where that leaves several components in a bucket, the pairs between them that can still be
    links are found by shared shingles, so no link is lost and no bucket is paired with itself.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    bands = band_count(percent / 100)
    sketches = stored(spark, texts.mapInArrow(
        _sketch(shingle_words, bands), "id long, n_shingles long, set_a long, set_b long, bands array<long>"
    ), "sketches")
    nodes = sketches.filter("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("id").alias("node"))
    nodes = stored(spark, nodes.dropna(), "nodes")

    banded = sketches.join(nodes.select(F.col("node").alias("id")), "id", "left_semi").select(
        "id", F.explode("bands").alias("bucket")
    )
    shared = banded.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    members = stored(spark, banded.join(shared.select("bucket", "low"), "bucket").distinct(), "buckets")

    wanted = members.select("id").distinct()
    sets = stored(spark, texts.join(wanted, "id", "left_semi").mapInArrow(
        _full_sets(shingle_words), "id long, shingles array<long>"
    ).dropDuplicates(["id"]), "shingles")

    to_lowest = members.filter("id > low").select(F.col("low").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(spark, _confirmed(to_lowest, sets, percent), "links")
    found = components(spark, links)

    placed = members.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("component")
    )
    divided = placed.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high")
    ).filter("low < high").select("bucket")
    open_ids = placed.join(divided, "bucket", "left_semi").select("id", "component").distinct()
    across = _pairs_between_components(spark, sets.join(open_ids, "id"), percent)
    more = stored(spark, _confirmed(across, sets, percent), "links")
    if not more.isEmpty():
        found = components(spark, links.union(more))

    grouped = nodes.join(found, "node", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "node").alias("component_id")
    )
    rows = sketches.drop("bands").join(grouped, ["set_a", "set_b", "n_shingles"], "left")
    component = F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id"))
    return rows.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col(id_column).eqNullSafe(F.col("component_id"))
    )


def without_near_duplicates(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """The documents with one kept per component, all columns as they were.

    The row of the smallest id stays, or one without an id if no other has one. Rows are told apart by a key of their
    own, so repeated rows and copies without an id leave, too.
    """
    keyed = stored(spark, docs.withColumn("row_key_", F.monotonically_increasing_id()), "documents")
    grouped = near_duplicates(spark, keyed, id_column="row_key_", **options).select("row_key_", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key_"))
    kept = grouped.join(keyed.select("row_key_", "doc_id"), "row_key_").groupBy("component_id").agg(first.alias("first"))
    return keyed.join(kept.select("first.row_key_"), "row_key_", "left_semi").select(*docs.columns)
