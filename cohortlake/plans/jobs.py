"""End-to-end jobs: extraction to node tables, harmonization to loader tables, audits and comparisons.

Jobs take the landed tables as DataFrames and an output folder; they write with Spark writers and
return small DataFrames describing what they wrote. Rows are counted while they are written.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake import schemas, session
from cohortlake.operators.shape import count_of
from cohortlake.plans import cohort, extract, files, harmonize
from cohortlake.plans.documents import current_documents, fetched_then, newest_fetches
from cohortlake.settings import DEFAULT, Settings
from cohortlake.sinks import delimited
from cohortlake.sources.projection import NODE_PATHS, SEQUENCE_PATHS, read_narrowed

PSN = "patientSequenceNumber"
REPORT_SUFFIX = "_assignment_reports.csv"
REPORT_FILE_TYPE = "Assignment report"


@dataclass
class Inputs:
    """The landed tables one extraction reads."""

    arm_config: DataFrame
    arm_docs: DataFrame
    enrolment_records: DataFrame
    patient_docs: DataFrame
    assignment_docs: DataFrame
    id_mapping: DataFrame


def write_current_documents(spark: SparkSession, docs: DataFrame, patients: DataFrame, private: str) -> str:
    """Write the current documents of these patients below ``private`` and return their folder.

    Documents are large and most are outdated. So the newest fetches are found from the keys alone and written first: their
    measured size lets the planner broadcast them, and then only current documents are sorted and shuffled.
    """
    newest_fetches(docs, patients).write.mode("errorifexists").parquet(f"{private}/newest_fetches")
    current = fetched_then(docs, spark.read.parquet(f"{private}/newest_fetches"))
    path = f"{private}/current_documents"
    # Only copies of the current document are left to count, so the number of deliveries is dropped.
    current_documents(current).drop("deliveries").write.mode("errorifexists").parquet(path)
    return path


def stored_documents(spark: SparkSession, pairs: DataFrame, path: str) -> Callable[[list[str]], DataFrame]:
    """Kept pairs joined to a written table of current documents, as a function of the nested paths wanted.

    Every node table reads its own paths, so one that needs lab messages does not read variant lists.
    """
    kept = cohort.kept_pairs(pairs).select(*extract.carried(pairs))
    return lambda paths: kept.join(read_narrowed(spark, path, [PSN], paths), PSN, "inner")


def node_frames(kept_docs: Callable[[list[str]], DataFrame], inputs: Inputs, s: Settings) -> dict[str, DataFrame]:
    """Every node table except the report-file manifest, from ``stored_documents``."""
    dimension = cohort.expand_arm_dimension(inputs.arm_config)
    versions = cohort.latest_arm_version(inputs.arm_docs)
    extractors = {
        "case": extract.extract_case,
        "specimen": partial(extract.extract_specimen, id_mapping=inputs.id_mapping, cipher_key=s.cipher_key),
        "nucleic_acid": extract.extract_nucleic_acid,
        "ihc_assay_report": extract.extract_ihc_report,
        "sequencing_assay": extract.extract_sequencing_assay,
        "variant_report": extract.extract_variant_report,
        "snv_variant": extract.extract_snv,
        "indel_variant": extract.extract_indel,
        "delins_variant": extract.union_delins,
        "copy_number_variant": extract.extract_copy_number,
        "gene_fusion_variant": extract.extract_gene_fusion,
    }
    frames = {table: extractor(kept_docs(NODE_PATHS[table])) for table, extractor in extractors.items()}
    return frames | {"arm": extract.extract_arm(dimension, versions)}


def assignment_reports(pairs: DataFrame, assignment_docs: DataFrame, kept_docs: DataFrame) -> DataFrame:
    """Assignment-report rows of all kept pairs, keyed by source arm (column arm_id)."""
    own = extract.own_arm_assignments(extract.kept_documents(pairs, assignment_docs, ["patientAssignments"]))
    sequences = extract.unnest_confirmed_sequences(kept_docs)
    return extract.extract_assignment_report(extract.with_assignment_job(own, sequences))


def write_report_files(reports: DataFrame, public: DataFrame, folder: str) -> None:
    """One CSV per source arm with rows, named <source arm>_assignment_reports.csv; arm_id inside is public."""
    keyed = extract.with_public_arm_of(reports, public)
    delimited.write_file_per_group(keyed, folder, "source_arm", REPORT_SUFFIX, schemas.ASSIGNMENT_REPORT_COLUMNS)


def report_file_manifest(spark: SparkSession, folder: str, public: DataFrame) -> DataFrame:
    """assignment_report_file node: one row per written report file, with size and MD5 of its bytes."""
    listing = spark.read.format("binaryFile").option("pathGlobFilter", f"*{REPORT_SUFFIX}").load(folder)
    name = F.substring_index(F.col("path"), "/", -1)
    described = listing.select(
        name.alias("file_name"),
        F.expr(f"substring(substring_index(path, '/', -1), 1, length(substring_index(path, '/', -1)) - {len(REPORT_SUFFIX)})").alias("arm_id"),
        F.col("length").alias("file_size"),
        F.md5("content").alias("md5sum"),
    )
    return described.join(public, "arm_id", "left").select(
        F.lit(files.FILE_NODE_TYPE).alias("type"),
        F.lit("True").alias("show_node"),
        F.col("public_arm").alias("arm.arm_id"),
        F.lit("").alias("file_description"),
        F.lower(F.substring_index(F.col("file_name"), ".", -1)).alias("file_format"),
        "file_name",
        "file_size",
        F.lit(REPORT_FILE_TYPE).alias("file_type"),
        "md5sum",
        F.concat(F.lit("['"), F.col("phsId"), F.lit("']")).alias("acl"),
    )


def extract_all_nodes(spark: SparkSession, inputs: Inputs, out: str, s: Settings = DEFAULT) -> DataFrame:
    """Run the extraction and write its outputs below ``out``; return (table, rows) per node table.

    Order of work: the cohort and its quarantine (patients without exactly one blind id or without a
    document, arms without exactly one drug) are decided and written before anything else; then the
    current documents of kept patients are written once, and every node table reads that table. Both hold
    raw patient numbers, so they lie in a private work folder that goes when the job ends. Below ``out`` only
    the quarantine, which is for internal use, names patients.
    """
    out = out.rstrip("/")
    with session.private_folder(spark) as private:
        return _extract_all_nodes(spark, inputs, out, private, s)


def _extract_all_nodes(spark: SparkSession, inputs: Inputs, out: str, private: str, s: Settings) -> DataFrame:
    pairs = cohort.cohort_pairs(
        inputs.arm_config, inputs.arm_docs, inputs.enrolment_records, inputs.patient_docs, inputs.id_mapping, s.cipher_key
    )
    pairs.write.mode("errorifexists").parquet(f"{private}/cohort")
    pairs = spark.read.parquet(f"{private}/cohort")
    dimension = cohort.expand_arm_dimension(inputs.arm_config)
    versions = cohort.latest_arm_version(inputs.arm_docs)
    quarantine = cohort.cohort_quarantine(pairs).select(
        "entry_index", "arm_pos", "source_arm", PSN, "reason"
    ).unionByName(
        extract.arm_quarantine(dimension, versions).select(
            "entry_index", "arm_pos", "source_arm", F.lit(None).cast("string").alias(PSN), "reason"
        )
    )
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")

    kept_psns = cohort.kept_pairs(pairs).select(PSN).distinct()
    kept_docs = stored_documents(spark, pairs, write_current_documents(spark, inputs.patient_docs, kept_psns, private))

    nodes = f"{out}/nodes"
    public = cohort.join_public_arm(inputs.arm_config)
    writes = {
        table: partial(delimited.write_table, frame, f"{nodes}/{table}.csv", ",", schemas.node_columns(table))
        for table, frame in node_frames(kept_docs, inputs, s).items()
    }
    writes["assignment_reports"] = partial(
        write_report_files,
        assignment_reports(pairs, inputs.assignment_docs, kept_docs(SEQUENCE_PATHS)), public, f"{out}/assignment_reports",
    )
    rows = delimited.write_tables(writes, s.concurrent_writes)
    manifest = report_file_manifest(spark, f"{out}/assignment_reports", public)
    rows["assignment_report_file"] = delimited.write_table(
        manifest, f"{nodes}/assignment_report_file.csv", ",", schemas.node_columns("assignment_report_file")
    )
    return spark.createDataFrame([(t, rows[t]) for t in schemas.NODE_TABLES], "table string, rows bigint")


def read_nodes(spark: SparkSession, nodes: str) -> dict[str, DataFrame]:
    """Raw node tables written by extract_all_nodes, read back with their explicit types."""
    return {
        t: delimited.read_table(spark, f"{nodes.rstrip('/')}/{t}.csv", schemas.node_schema(t), ",")
        for t in schemas.NODE_TABLES
    }


def transform_all_nodes(spark: SparkSession, nodes: str, out: str, s: Settings = DEFAULT) -> DataFrame:
    """Harmonize raw node tables into tab-separated loader tables; return (table, rows) per loader table.

    Each loader table is written under ``<out>/<input stem>.tsv`` with a header and its fixed column
    order, even when empty.
    """
    raw = read_nodes(spark, nodes)
    out = out.rstrip("/")
    writes = {
        loader: partial(delimited.write_table, transform(raw[source], s), f"{out}/{source}.tsv", "\t")
        for loader, (source, transform) in harmonize.LOADER_TABLES.items()
    }
    rows = delimited.write_tables(writes, s.concurrent_writes)
    return spark.createDataFrame(list(rows.items()), "table string, rows bigint")


def diff_table_cells(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Every cell that differs between two versions of a keyed table, values as text.

    Rows repeated within a version count once. A key on one side only yields one row per non-key
    column with the other side null. Two nulls are equal.
    """
    values = [c for c in old.columns if c not in key]
    renamed_key = [f"_k{i}" for i in range(len(key))]

    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.select(
            *[F.col(schemas.quote(k)).alias(r) for k, r in zip(key, renamed_key)],
            F.struct(*[F.col(schemas.quote(v)).cast("string").alias(f"c{i}") for i, v in enumerate(values)]).alias(tag),
        ).distinct()

    cond = reduce(lambda a, b: a & b, [F.col(f"o.{r}").eqNullSafe(F.col(f"n.{r}")) for r in renamed_key])
    joined = side(old, "ov").alias("o").join(side(new, "nv").alias("n"), cond, "full_outer")
    cells = F.array(*[
        F.struct(F.lit(v).alias("column_name"), F.col(f"o.ov.c{i}").alias("old_value"), F.col(f"n.nv.c{i}").alias("new_value"))
        for i, v in enumerate(values)
    ])
    one_sided = F.col("o.ov").isNull() | F.col("n.nv").isNull()
    exploded = joined.select(
        *[F.coalesce(F.col(f"o.{r}"), F.col(f"n.{r}")).alias(k) for r, k in zip(renamed_key, key)],
        one_sided.alias("_one_sided"),
        F.explode(cells).alias("cell"),
    )
    return exploded.filter(
        F.col("_one_sided") | ~F.col("cell.old_value").eqNullSafe(F.col("cell.new_value"))
    ).select(*[F.col(schemas.quote(k)) for k in key], "cell.column_name", "cell.old_value", "cell.new_value")


# ---- audit and summary -------------------------------------------------------------------------

AUDIT_RULES = [
    ("arm_drug_count", "fatal"),
    ("blind_id_missing", "error"),
    ("blind_id_ambiguous", "error"),
    ("document_missing", "fatal"),
    ("disease_count", "error"),
    ("ihc_without_date", "warning"),
    ("rejected_message", "info"),
    ("unconfirmed_sequence", "info"),
    ("delins_reclassified", "info"),
    ("assignment_no_arm", "warning"),
    ("assignment_several_arms", "warning"),
    ("assigned_arm_without_id", "error"),
    ("assignment_other_arm", "warning"),
]


def _stack(counts: DataFrame) -> DataFrame:
    """One-row frame of rule counts -> one row per rule."""
    names = counts.columns
    entries = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("bigint").alias("issues")) for n in names])
    return counts.select(F.explode(entries).alias("e")).select("e.*")


def _matching(arr: Column, keep) -> Column:
    """Number of elements of an array that satisfy ``keep`` (0 for a null array)."""
    return count_of(F.filter(arr, lambda e: F.coalesce(keep(e), F.lit(False))))


def _over_biopsies(per_biopsy) -> Column:
    """Sum over a document's biopsies of a per-biopsy count (0 without biopsies)."""
    return F.coalesce(F.aggregate(F.col("biopsies"), F.lit(0).cast("bigint"), lambda acc, b: acc + per_biopsy(b)), F.lit(0))


def delins_in(s: Column) -> Column:
    """Number of deletion-insertions that a sequence's report lists as other variants; 0 unless it is confirmed."""
    report = s["ionReporterResults"]["variantReport"]
    found = _matching(report["singleNucleotideVariants"], lambda v: extract.is_delins(v["hgvs"])) + _matching(
        report["indels"], lambda v: extract.is_delins(v["hgvs"])
    )
    return F.when(s["status"] == "CONFIRMED", found).otherwise(0)


def _document_findings() -> dict[str, Column]:
    """Per-document finding counts, computed inside each row with array functions (no explode, one pass)."""
    return {
        "ihc_without_date": _over_biopsies(lambda b: _matching(
            b["assayMessages"],
            lambda m: m.isNotNull() & extract.has_key(m, "result") & ~extract.has_key(m, "reportedDate"),
        )),
        "rejected_message": _over_biopsies(lambda b: _matching(b["mdAndersonMessages"], lambda m: m["status"] == "REJECTED")),
        "unconfirmed_sequence": _over_biopsies(
            lambda b: _matching(b["nextGenerationSequences"], lambda q: ~q["status"].eqNullSafe("CONFIRMED"))
        ),
        "delins_reclassified": _over_biopsies(lambda b: F.coalesce(F.aggregate(
            b["nextGenerationSequences"], F.lit(0).cast("bigint"), lambda acc, q: acc + delins_in(q)
        ), F.lit(0))),
    }


def audit_records(pairs: DataFrame, kept_docs: DataFrame, kept_assignment_docs: DataFrame, inputs: Inputs) -> DataFrame:
    """Data-quality findings of an extraction counted per rule, with severity; zero counts included."""
    dimension = cohort.expand_arm_dimension(inputs.arm_config)
    versions = cohort.latest_arm_version(inputs.arm_docs).select("arm_id", "drugs")
    arms = dimension.join(versions, "arm_id", "left").agg(
        F.count_if(F.coalesce(F.col("drugs"), F.lit(-1)) != 1).alias("arm_drug_count")
    )
    cohort_counts = pairs.agg(
        F.count_if(F.col("matches") == 0).alias("blind_id_missing"),
        F.count_if(F.col("matches") >= 2).alias("blind_id_ambiguous"),
        F.count_if(~F.col("has_document")).alias("document_missing"),
    )
    docs = kept_docs.select(
        F.when(count_of(F.col("diseases")) != 1, 1).otherwise(0).alias("disease_count"),
        *[total.alias(rule) for rule, total in _document_findings().items()],
    ).agg(*[F.sum(rule).cast("bigint").alias(rule) for rule in ["disease_count", *_document_findings()]])
    assignments = kept_assignment_docs.select("source_arm", F.explode("patientAssignments").alias("a")).filter(
        ~F.col("a.patientAssignmentStatus").eqNullSafe("NO_ARM_ASSIGNED")
    )
    first_id = F.get(F.col("a.treatmentArms"), 0)["treatmentArmId"]
    n_arms = count_of(F.col("a.treatmentArms"))
    assignment_counts = assignments.agg(
        F.count_if(n_arms == 0).alias("assignment_no_arm"),
        F.count_if(n_arms > 1).alias("assignment_several_arms"),
        F.count_if((n_arms > 0) & (first_id.isNull() | (first_id == ""))).alias("assigned_arm_without_id"),
        F.count_if(first_id.isNotNull() & (first_id != "") & (first_id != F.col("source_arm"))).alias("assignment_other_arm"),
    )
    stacked = reduce(
        DataFrame.unionByName,
        [_stack(f) for f in (arms, cohort_counts, docs, assignment_counts)],
    )
    severities = pairs.sparkSession.createDataFrame(AUDIT_RULES, "rule string, severity string")
    return severities.join(stacked, "rule", "left").select(
        "rule", "severity", F.coalesce(F.col("issues"), F.lit(0).cast("bigint")).alias("issues")
    )
