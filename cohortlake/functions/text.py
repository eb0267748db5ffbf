"""Column expressions that clean and render text values.

All are built-in Spark expressions, so they run inside whole-stage code generation with no Python
on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A deletion-insertion in coding notation: 'del', optional deleted bases, 'ins', inserted bases,
# then the end of the text. Case-sensitive, as the notation is.
DELINS_PATTERN = r"del[ATGCN]*ins[ATGCN]+\z"

# Enum pieces that stay lower-case when codes are turned into words.
LOWER_CASE_PIECES = ["OR", "REPORTED"]

# The one multi-race code that is reported as a single word.
MULTIRACE_CODE = "AMERICAN_INDIAN_OR_ALASKA_NATIVE, WHITE"
MULTIRACE_LABEL = "Multirace"

# IHC results recoded to loader vocabulary; other values pass through unchanged.
IHC_RESULT_RECODE = {"NEGATIVE": "LOST", "POSITIVE": "EXPRESSED"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_delins(hgvs: Column | str) -> Column:
    """True when a coding notation (null read as '') is a deletion-insertion."""
    return F.coalesce(_col(hgvs), F.lit("")).rlike(DELINS_PATTERN)


def join_texts(values: Column | str, sep: str = ", ") -> Column:
    """Elements of a string array joined with sep, nulls skipped; '' for a null or empty array."""
    return F.coalesce(F.array_join(_col(values), sep), F.lit(""))


def join_first_names(entries: Column | str, inner: str = "drugs", field: str = "name", sep: str = ", ") -> Column:
    """For each entry, the field of the first element of its inner list, joined with sep.

    Entries whose inner list is null or empty, or whose first value is null, are skipped.
    """
    firsts = F.transform(_col(entries), lambda e: F.get(e[inner], 0)[field])
    return join_texts(firsts, sep)


def render_pairs(pairs: Column | str, sep: str = "; ", null_text: str = "None") -> Column:
    """Ordered key/value entries rendered as 'key: value' joined with sep; '' when there are none.

    A null value (or key) prints as null_text. Repeated keys are each written, in list order.
    """
    rendered = F.transform(
        _col(pairs),
        lambda e: F.concat(F.coalesce(e["key"], F.lit(null_text)), F.lit(": "), F.coalesce(e["value"], F.lit(null_text))),
    )
    return join_texts(rendered, sep)


def fill_missing(c: Column | str, filler: str = "-") -> Column:
    """Null text becomes the filler ('-')."""
    return F.coalesce(_col(c), F.lit(filler))


def empty_as_null(c: Column | str) -> Column:
    return F.nullif(_col(c), F.lit(""))


def normalize_numeric_text(c: Column | str) -> Column:
    """Numeric text in canonical decimal form: '12.0' -> '12', '2.50' -> '2.5', '3.0006E7' -> '30006000'.

    Only text that is a number with a decimal point or an exponent is rewritten; integers and other
    text are kept as they are, and null stays null. The digits are moved as text, so none is lost
    however many there are. Exponents of four or more digits are beyond any measure and stay as written.
    """
    c = _col(c)
    number = r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]{1,3}))?$"
    trimmed = F.trim(c)
    sign, whole, fraction, power = (F.regexp_extract(trimmed, number, i) for i in range(1, 5))
    rewritten = trimmed.rlike(number) & trimmed.rlike(r"[.eE]") & trimmed.rlike(r"^[+-]?\.?[0-9]")
    parts = F.struct(
        sign.alias("sign"), F.concat(whole, fraction).alias("digits"),
        (F.length(whole) + F.coalesce(power.try_cast("int"), F.lit(0))).alias("point"),
    )
    return F.when(rewritten, _bound(_bound(parts, _split_at_point), _written_out)).otherwise(c)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def _split_at_point(parts: Column) -> Column:
    """The digits before and after the decimal point, without zeros that say nothing."""
    digits, point = parts["digits"], parts["point"]
    left, zero = F.greatest(point, F.lit(0)), F.lit("0")
    padded = F.concat(F.repeat(zero, F.greatest(-point, F.lit(0))), digits, F.repeat(zero, F.greatest(point - F.length(digits), F.lit(0))))
    return F.struct(
        parts["sign"].alias("sign"),
        F.regexp_replace(F.substring(padded, F.lit(1), left), r"^0+(?=[0-9])", "").alias("before"),
        F.regexp_replace(F.substring(padded, left + 1, F.length(padded)), "0+$", "").alias("after"),
    )


def _written_out(number: Column) -> Column:
    before = F.when(number["before"] == "", "0").otherwise(number["before"])
    fraction = F.when(number["after"] != "", F.concat(F.lit("."), number["after"])).otherwise("")
    zero = (before == "0") & (number["after"] == "")
    return F.concat(F.when((number["sign"] == "-") & ~zero, "-").otherwise(""), before, fraction)


def round_half_even_2(c: Column | str) -> Column:
    """Round to two decimals the way binary floats round: scale by 100, round half to even, rescale."""
    return F.rint(_col(c) * F.lit(100.0)) / F.lit(100.0)


def title_case(c: Column | str) -> Column:
    """Lower-case the text, then upper-case every letter that starts the text or follows a non-letter."""
    pieces = F.split(_col(c), r"(?<=[^\p{L}])")
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def humanize_code(c: Column | str) -> Column:
    """An upper-case enum code as words: split on '_', 'OR' and 'REPORTED' lower-cased, others title-cased."""
    pieces = F.split(_col(c), "_")
    words = F.transform(
        pieces,
        lambda p: F.when(p.isin(*LOWER_CASE_PIECES), F.lower(p)).otherwise(title_case(p)),
    )
    return F.when(_col(c).isNotNull(), F.array_join(words, " "))


def humanize_race(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c == MULTIRACE_CODE, F.lit(MULTIRACE_LABEL)).otherwise(humanize_code(c))


def recode(c: Column | str, mapping: dict[str, str]) -> Column:
    """Dictionary recode; values outside the mapping pass through."""
    c = _col(c)
    expr = None
    for old, new in mapping.items():
        expr = (F.when(c == old, F.lit(new)) if expr is None else expr.when(c == old, F.lit(new)))
    return c if expr is None else expr.otherwise(c)


def strip_code_affixes(c: Column | str, prefix: int = 3, suffix: int = 1) -> Column:
    """Drop a fixed number of leading and trailing characters: 'ICCPTENs' -> 'PTEN'."""
    c = _col(c)
    return c.substr(F.lit(prefix + 1), F.greatest(F.length(c) - (prefix + suffix), F.lit(0)))
