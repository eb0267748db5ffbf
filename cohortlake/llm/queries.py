"""The operators applied to whole tables, with production settings: functions of (spark, folder of tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.components import stored
from cohortlake.llm.filter_audit import audit_filters
from cohortlake.llm.latent import find_benchmark_passages
from cohortlake.llm.lines import without_boilerplate_lines
from cohortlake.llm.near_duplicates import near_duplicates
from cohortlake.llm.personal_data import find_personal_data
from cohortlake.llm.pieces import decode_pieces, encode_pieces, read_model
from cohortlake.llm.quality import quality_verdicts
from cohortlake.llm.sharding import assign_shards
from cohortlake.llm.toxicity import learn_lexicon, score_toxicity
from cohortlake.llm.warc import scan_archives, write_pages


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as web archives and read back: how each is stored, and what it refers to."""
    archives = write_pages(spark, _table(spark, folder, "pages"))
    scanned = stored(spark, scan_archives(spark, archives, with_payload=False).drop("payload"), "scan")

    def page(column: str):
        return F.nullif(F.regexp_extract(column, r"<urn:page:(-?\d*)>", 1), F.lit("")).cast("long")

    return scanned.filter("problem is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "archive", "position",
    )


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, histogram distances and the verdict for every document."""
    return quality_verdicts(spark, _table(spark, folder, "documents"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text, as they do without the sign U+2581."""
    model = read_model(spark)
    encoded = encode_pieces(_table(spark, folder, "documents").select("doc_id", "text"), model)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decode_pieces(encoded, model).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), same.alias("restored"), "piece_ids"
    )


def balance_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near equal size, equal texts together."""
    placed = assign_shards(spark, _table(spark, folder, "documents"), 40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it stands for the group."""
    return near_duplicates(spark, _table(spark, folder, "documents"), shingle_words=3, percent=85)


def remove_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that spread over many sources."""
    return without_boilerplate_lines(spark, _table(spark, folder, "documents"))


def mark_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers in every document."""
    return find_personal_data(spark, _table(spark, folder, "documents"))


def find_leaked_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, as copies or paraphrases."""
    return find_benchmark_passages(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def compare_filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language's documents, in every order."""
    return audit_filters(spark, _table(spark, folder, "documents"), _table(spark, folder, "labels"))


def rate_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; a fifth of the documents is held out of the training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lexicon = learn_lexicon(spark, docs, _table(spark, folder, "labels").filter(~held_out))
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
