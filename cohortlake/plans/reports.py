"""Reports over the confirmed sequences of released patients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.text import is_delins

PSN = "patientSequenceNumber"


def find_arm_candidates(versions: DataFrame, enrolled: DataFrame, current_docs: DataFrame) -> DataFrame:
    """Patients with an alteration in the gene that an arm's current version targets and who are not enrolled in it.

    Alterations are entries of confirmed sequences in the patient's current document; a fusion counts once for a gene,
    also if it has it on both sides. They are counted per patient and gene before arms are joined, so that only counts
    are shuffled. Patients are named by number: the result is for internal use.
    """
    def genes(report: Column) -> Column:
        none = F.array().cast("array<string>")
        fusions = F.flatten(F.transform(report["unifiedGeneFusions"], lambda v: F.array_distinct(F.array(v["partnerGene"], v["driverGene"]))))
        lists = [report[name]["gene"] for name in ("singleNucleotideVariants", "indels", "copyNumberVariants")]
        return F.concat(*[F.coalesce(x, none) for x in [*lists, fusions]])

    sequences = current_docs.select(PSN, F.explode("biopsies").alias("b")).select(PSN, F.explode("b.nextGenerationSequences").alias("s"))
    altered = sequences.filter("s.status = 'CONFIRMED'").select(PSN, F.explode(genes(F.col("s.ionReporterResults.variantReport"))).alias("gene"))
    counts = altered.filter("gene is not null").groupBy(PSN, "gene").agg(F.count("*").alias("alterations"))
    return versions.select("arm_id", "gene").join(counts, "gene").join(enrolled, ["arm_id", PSN], "left_anti").select(
        "arm_id", PSN, "gene", "alterations"
    )


def _alterations(report: Column) -> Column:
    """array<struct<gene, kind>> of everything that a variant report lists."""
    def entry(gene: Column, kind: Column) -> Column:
        return F.struct(gene.alias("gene"), kind.alias("kind"))

    def small(name: str, kind: str) -> Column:
        return F.transform(
            report[name], lambda v: entry(v["gene"], F.when(is_delins(v["hgvs"]), "delins_variant").otherwise(kind))
        )

    fusions = report["unifiedGeneFusions"]
    lists = [
        small("singleNucleotideVariants", "snv_variant"),
        small("indels", "indel_variant"),
        F.transform(report["copyNumberVariants"], lambda v: entry(v["gene"], F.lit("copy_number_variant"))),
        F.transform(fusions, lambda v: entry(v["partnerGene"], F.lit("gene_fusion_variant"))),
        F.transform(fusions, lambda v: entry(v["driverGene"], F.lit("gene_fusion_variant"))),
    ]
    none = F.array().cast("array<struct<gene:string,kind:string>>")
    return F.concat(*[F.coalesce(x, none) for x in lists])


def gene_alteration_rates(confirmed: DataFrame) -> DataFrame:
    """Per public arm, gene and kind of alteration: distinct patients, and their share of the arm's sequenced ones.

    A patient counts once per arm, however many listings, biopsies, sequences or variants there are.
    """
    arm = F.col("listing_public_arm").alias("public_arm")
    sequenced = confirmed.groupBy(arm).agg(F.countDistinct(PSN).alias("sequenced"))
    altered = confirmed.select(arm, PSN, F.inline(_alterations(F.col("ion.variantReport")))).filter("gene is not null")
    counts = altered.groupBy("public_arm", "gene", "kind").agg(F.countDistinct(PSN).alias("patients"))
    return counts.join(sequenced, "public_arm").select(
        "public_arm", "gene", "kind", "patients", "sequenced", (F.col("patients") / F.col("sequenced")).alias("rate")
    )
