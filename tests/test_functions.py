"""Column functions checked against known vectors and against plain-Python equivalents."""

from __future__ import annotations

import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlake.functions import keys, text


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def apply(spark, values, fn, ddl="v string"):
    df = one_column(spark, values, ddl)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@pytest.mark.parametrize(
    "key, pairs",
    [
        (1, [("012", "123"), ("999", "000"), ("019", "120")]),
        (2, [("019", "231"), ("abc", "cde"), ("xyz", "zab"), ("ABC", "CDE"), ("XYZ", "ZAB")]),
        (3, [("999", "222")]),
    ],
)
def test_pseudonymize_vectors(spark, key, pairs):
    got = apply(spark, [p[0] for p in pairs], lambda c: keys.pseudonymize(c, key))
    assert got == [p[1] for p in pairs]


def test_pseudonymize_keeps_other_characters_and_null(spark):
    # Made-up identifiers with punctuation and a non-ASCII letter.
    got = apply(spark, ["a-9_Z", "é1", None, ""], lambda c: keys.pseudonymize(c, 1))
    assert got == ["b-0_A", "é2", None, ""]


DELINS_TRUE = ["c.1000_1001delGGinsCT", "delGGinsN", "NM_001127500.1:c.3055_3082+2delinsAAGGG", "c.21_34delinsC"]
DELINS_FALSE = ["c.1000_1001GGinsCT", "c.1000_1001delGGins", "delGGins", "delGGinsF", "delgginsct", None, ""]


def test_delins_classification(spark):
    assert apply(spark, DELINS_TRUE, text.is_delins) == [True] * len(DELINS_TRUE)
    assert apply(spark, DELINS_FALSE, text.is_delins) == [False] * len(DELINS_FALSE)


def test_delins_requires_end_of_text(spark):
    assert apply(spark, ["c.1delAinsC\n", "c.1delAinsC x"], text.is_delins) == [False, False]


def test_id_tokens(spark):
    ids = ["TRL900-Q", "TRL900-Z1D", "A-B-C", "ABC", None]
    assert apply(spark, ids, keys.last_id_token) == ["Q", "Z1D", "C", "ABC", None]
    assert apply(spark, ids, lambda c: keys.id_token(c, 1)) == ["Q", "Z1D", "B", None, None]


def test_normalize_numeric_text(spark):
    values = ["12.0", "2.50", "100", None, "3.0006E7", "10009951.0", "1.000619E7", "abc", "0.0", "15.00", "-2.50",
              "1E-20", "0.1234567890123456789", "0.0000001", "-0.0", "+1.50", ".5", "5.", "007.10", "1e2", " 2.0 ", ".", "E5", "1E9999"]
    expected = ["12", "2.5", "100", None, "30006000", "10009951", "10006190", "abc", "0", "15", "-2.5",
                "0.00000000000000000001", "0.1234567890123456789", "0.0000001", "0", "1.5", "0.5", "5", "7.1", "100", "2", ".", "E5", "1E9999"]
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            assert apply(spark, values, text.normalize_numeric_text) == expected
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")


def test_round_matches_numpy(spark):
    values = [i / 1000 for i in range(0, 5000)] + [0.125, 0.545, 0.575, 1.015, 2.675]
    got = apply(spark, values, text.round_half_even_2, "v double")
    assert got == [float(np.round(np.float64(v), 2)) for v in values]


def test_round_vectors(spark):
    got = apply(spark, [0.125, 0.545, 0.575, 1.015, 2.675, None], text.round_half_even_2, "v double")
    assert got == [0.12, 0.55, 0.57, 1.01, 2.68, None]


def test_title_case_matches_python(spark):
    values = ["NOT_REPORTED", "non-binary", "ASIAN, WHITE", "a1b", "o'neil", "", "MIXED case words", "x__y"]
    assert apply(spark, values, text.title_case) == [v.lower().title() for v in values]


def test_humanize_vectors(spark):
    codes = ["NOT_HISPANIC_OR_LATINO", "NOT_REPORTED", "ASIAN, WHITE", "NOT_REPORTED, WHITE", None]
    assert apply(spark, codes, text.humanize_code) == [
        "Not Hispanic or Latino", "Not reported", "Asian, White", "Not Reported, White", None,
    ]
    races = ["AMERICAN_INDIAN_OR_ALASKA_NATIVE, WHITE", "WHITE, AMERICAN_INDIAN_OR_ALASKA_NATIVE"]
    assert apply(spark, races, text.humanize_race) == ["Multirace", "White, American Indian or Alaska Native"]
    assert apply(spark, ["NOT_REPORTED"], text.title_case) == ["Not_Reported"]


def test_strip_code_affixes(spark):
    assert apply(spark, ["ICCPTENs", "abc", "abcd", "abcde", None], text.strip_code_affixes) == ["PTEN", "", "", "d", None]


def test_recode(spark):
    got = apply(spark, ["NEGATIVE", "POSITIVE", "INDETERMINATE", None], lambda c: text.recode(c, text.IHC_RESULT_RECODE))
    assert got == ["LOST", "EXPRESSED", "INDETERMINATE", None]


def test_file_name_and_format(spark):
    paths = ["x/y/S.bam.BAI?sig=1", "s3://b/k/noext", "s3://b/k/a.vcf?versionId=1/2", "s3://b/k/a%20b.VCF"]
    assert apply(spark, paths, keys.file_name_of) == ["S.bam.BAI", "noext", "a.vcf", "a%20b.VCF"]
    assert apply(spark, paths, lambda c: keys.file_format_of(keys.file_name_of(c))) == ["bai", None, "vcf", "vcf"]


def test_uuid5_matches_python(spark):
    namespace = keys.file_namespace("ktx.example.org")
    names = ["", "abc", "f" * 128, "é-ü", "0123456789abcdef" * 8]
    got = apply(spark, names, lambda c: keys.uuid5(namespace, c))
    assert got == [str(uuid.uuid5(namespace, n)) for n in names]
    assert namespace == uuid.uuid5(uuid.uuid5(uuid.NAMESPACE_URL, "ktx.example.org"), "file")


def test_render_pairs(spark):
    df = spark.createDataFrame(
        [([("a", "1"), ("b", None), ("a", "2")],), ([],), (None,)], "g array<struct<key:string, value:string>>"
    )
    got = [r[0] for r in df.select(text.render_pairs("g")).collect()]
    assert got == ["a: 1; b: None; a: 2", "", ""]


def test_join_texts_and_first_names(spark):
    df = spark.createDataFrame(
        [(["A", None, "B"], [([("d1",), ("d2",)],), ([],), (None,), ([(None,)],), ([("d3",)],)]), (None, None), ([], [])],
        "races array<string>, prior array<struct<drugs:array<struct<name:string>>>>",
    )
    rows = df.select(text.join_texts("races"), text.join_first_names("prior")).collect()
    assert [tuple(r) for r in rows] == [("A, B", "d1, d3"), ("", ""), ("", "")]
