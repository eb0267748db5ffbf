"""From raw documents to a tokenized training corpus, as a chain of stages over the documents table.

Every stage reads what the one before it kept, and its result is written before the next one starts, so a lost
executor costs no work of earlier stages. A new run starts from the first stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.components import stored
from cohortlake.llm.latent import without_benchmark_passages
from cohortlake.llm.lines import without_boilerplate_lines
from cohortlake.llm.near_duplicates import without_near_duplicates
from cohortlake.llm.pieces import decode_pieces, encode_pieces, read_model
from cohortlake.llm.quality import without_low_quality


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and unusual texts."""
    return without_low_quality(spark, docs)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that spread over many sources out of the texts."""
    cleaned = without_boilerplate_lines(spark, docs, count_column=None)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(spark, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without_benchmark_passages(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts, and keep the text that the pieces decode to.

    The encoded table is written first, so that a task runs one Python process at a time.
    """
    model = read_model(spark)
    return decode_pieces(stored(spark, encode_pieces(docs, model), "pieces"), model)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("piece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table of a folder, taken through all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name)
    return docs
