"""Quality rules: simple counts, and the divergence of a text's histograms from those of its language.

Everything runs on Spark's own expressions. Texts are read once; the verdict comes from the narrow table
of counts that this leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.components import stored
from cohortlake.llm.text import let, letters_of, words

#: Frequent words of each language; they also count with a capital first letter.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "on", "was"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
}
#: Character classes of the histogram, as the inside of a regular expression's brackets, beside white space; the
#: rest is lower case.
CHARACTER_CLASSES = {
    "upper": "A-Z",
    "digit": "0-9",
    "sentence": ".,;:?'\"()\\-",
    "symbol": "!#$%&*+/<=>@\\[\\\\\\]^_`{|}~",
    "beyond_ascii": "^\\x00-\\x7F",
}
MIN_WORDS = 50
REPEATED_PERCENT = 50
#: Shorter texts have histograms too rough to judge.
MIN_WORDS_FOR_DIVERGENCE = 75
#: Largest sum of both distances; texts of n words are allowed 1/sqrt(n) more, for the noise in their counts.
MAX_DISTANCE = 0.32
#: Texts that a language needs for a reference of its own, whatever else the table holds.
MIN_TEXTS = 10
#: Largest distance between the shares of letters, digits, signs and white space for a language without a reference.
MAX_CLASS_DISTANCE = 0.15


def repeated_window_words(w: Column, size: int = 3) -> Column:
    """Number of words that lie in a run of ``size`` words found twice or more in the array.

    Runs are sorted by hash, so that equal ones are neighbours and long texts stay cheap.
    """
    runs = F.when(F.size(w) >= size, F.transform(
        F.sequence(F.lit(0), F.size(w) - size),
        lambda i: F.struct(F.xxhash64(*[F.get(w, i + k) for k in range(size)]).alias("run"), i.alias("at")),
    )).otherwise(F.array().cast("array<struct<run:bigint,at:int>>"))
    again = let(F.sort_array(runs), lambda s: F.filter(
        s, lambda x, k: (x["run"] == F.get(s, k - 1)["run"]) | (x["run"] == F.get(s, k + 1)["run"])
    ))
    return let(F.sort_array(F.transform(again, lambda x: x["at"])), lambda p: F.aggregate(
        F.transform(p, lambda at, k: F.least(F.lit(size), F.coalesce(F.get(p, k + 1) - at, F.lit(size)))),
        F.lit(0).cast("long"), lambda total, x: total + x,
    ))


def _vocabulary() -> list[str]:
    return sorted({word for listed in COMMON_WORDS.values() for word in listed})


def text_profiles(docs: DataFrame, id_column: str, text_column: str, language_column: str) -> DataFrame:
    """Counts and histograms of every text: one narrow row per document."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    listed = _vocabulary()

    def of_words(w: Column) -> Column:
        common = F.transform(F.filter(w, lambda x: x.isin(listed + [x.capitalize() for x in listed])), F.lower)
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_window_words(w).alias("n_repeat_words"),
            let(common, lambda c: F.array(*[F.size(c) - F.size(F.array_remove(c, x)) for x in listed])).alias("common"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return docs.select(
        F.col(id_column).alias("id"),
        F.col(language_column).cast("string").alias("language"),
        F.length(text).cast("long").alias("chars"),
        let(words(text), of_words).alias("w"),
        letters_of(text, "#*$%&|<>").alias("n_symbols"),
        let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
        F.array(*[letters_of(text, inside) if inside[0] != "^" else
                  F.length(F.regexp_replace(text, f"[{inside[1:]}]+", "")).cast("long")
                  for inside in CHARACTER_CLASSES.values()]).alias("classes"),
    ).select(
        "id", "language", "chars", "w.*", "n_symbols", "n_dup_lines",
        F.array_append("classes", F.col("chars") - F.col("w.word_chars")).alias("classes"),
    )


def _shares(counts: Column, total: Column) -> Column:
    """Shares of the counted bins and, last, of everything else."""
    counted = F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x)
    return F.transform(
        F.concat(F.transform(counts, lambda x: x.cast("long")), F.array(total - counted)),
        lambda x: x / F.greatest(total, F.lit(1)),
    )


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two distributions given as arrays: 0 for equal ones, 1 for disjoint ones."""
    def gain(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(F.lit(0.0))

    terms = F.zip_with(p, q, lambda x, y: gain(x, y) + gain(y, x))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def _typical(column: str, bins: int) -> Column:
    """The median share of every bin, scaled to sum to one, so that odd texts among the many do not count.

    Shares are rounded first: that bounds the values to count, and the result is the same however rows are dealt.
    """
    medians = F.array(*[F.percentile(F.round(F.col(column)[k], 4), F.lit(0.5)) for k in range(bins)])
    total = F.aggregate(medians, F.lit(0.0), lambda a, x: a + x)
    return F.transform(medians, lambda x: x / total).alias(column)


def _letters_alike(shares: Column) -> Column:
    """A character histogram with all letters in one bin, which suits any language."""
    bins = [*CHARACTER_CLASSES, "space", "lower"]
    letters = ("upper", "beyond_ascii", "lower")
    return F.array(
        *[shares[i] for i, name in enumerate(bins) if name not in letters],
        sum(shares[i] for i, name in enumerate(bins) if name in letters),
    )


def quality_verdicts(
    spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """One row per document with its counts, ``base_failed``, both distances and ``kept``.

    The references are the typical histograms of each language over all documents that pass the simple
    rules; ``MIN_TEXTS`` of these give a language its reference, so other languages' documents never
    change a verdict. A text without a language is measured by the nearest reference among the languages whose common
    words are listed. So is one of a language without a reference, but it fails only where even its shares of letters,
    digits, signs and white space are far from all of them; without any reference distances are null and reject
    nothing. Texts of fewer than 50 words fail, as do those where runs of three words found before make up over half of
    the words. Null texts have no words. Repeated rows are judged alike; an empty table gives no rows.
    """
    profiles = text_profiles(docs, id_column, text_column, language_column)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    profiles = stored(spark, profiles.select(
        "id", "language", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        _shares(F.col("classes"), F.col("chars")).alias("characters"),
        _shares(F.col("common"), F.col("n_words")).alias("common"),
    ), "profiles")
    passed = profiles.filter("not base_failed")
    typical = [_typical("characters", len(CHARACTER_CLASSES) + 2), _typical("common", len(_vocabulary()) + 1)]
    references = stored(spark, passed.dropna(subset="language").groupBy("language").agg(
        F.count("*").alias("n"), *typical
    ).filter(F.col("n") >= MIN_TEXTS).select("language", F.struct("characters", "common").alias("own")), "references")
    listed = references.filter(F.col("language").isin(*COMMON_WORDS)).agg(F.collect_list("own").alias("listed"))

    def distances(reference: Column) -> Column:
        characters = jensen_shannon(F.col("characters"), reference["characters"])
        common = jensen_shannon(F.col("common"), reference["common"])
        return let(F.struct(characters.alias("characters"), common.alias("words")), lambda d: F.struct(
            (d["characters"] + d["words"]).alias("both"), d["characters"], d["words"]
        ))

    compared = F.when(F.col("own").isNotNull(), F.array("own")).otherwise(F.col("listed"))
    measured = profiles.join(references, "language", "left").crossJoin(F.broadcast(listed)).withColumn(
        "nearest", F.array_min(F.transform(compared, distances))
    )
    classes = F.array_min(F.transform("listed", lambda r: jensen_shannon(
        _letters_alike(F.col("characters")), _letters_alike(r["characters"])
    )))
    foreign = F.col("language").isNotNull() & F.col("own").isNull()
    excess = F.when(foreign, classes - MAX_CLASS_DISTANCE).otherwise(F.col("nearest.both") - MAX_DISTANCE)
    diverges = (F.col("n_words") >= MIN_WORDS_FOR_DIVERGENCE) & (
        F.coalesce(excess, F.lit(0.0)) > 1 / F.sqrt("n_words")
    )
    return measured.select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & ~diverges).alias("kept"),
        F.col("nearest.characters").alias("character_distance"), F.col("nearest.words").alias("word_distance"),
    )


def without_low_quality(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, all columns as they were.

    Rows are told apart by language and text, all that a verdict depends on, so ids may repeat or be missing.
    """
    key = F.xxhash64("lang", "text")
    judged = quality_verdicts(spark, docs.select(key.alias("key"), "text", "lang"), id_column="key")
    rejected = judged.filter("not kept").select(F.col("key").alias("text_key_")).distinct()
    return docs.withColumn("text_key_", key).join(rejected, "text_key_", "left_anti").select(*docs.columns)
