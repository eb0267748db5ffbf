"""Column expressions for identifiers: pseudonyms, shortened arm ids, minted keys and content UUIDs."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlake.functions.text import _col


def rotation_alphabets(key: int) -> tuple[str, str]:
    """Source and target alphabets of the keyed rotation: digits mod 10, letters mod 26 in their case."""
    digits, lower, upper = string.digits, string.ascii_lowercase, string.ascii_uppercase

    def rotate(chars: str) -> str:
        shift = key % len(chars)
        return chars[shift:] + chars[:shift]

    return digits + lower + upper, rotate(digits) + rotate(lower) + rotate(upper)


def pseudonymize(c: Column | str, key: int = 1) -> Column:
    """Keyed character rotation of an identifier; other characters are kept and null stays null.

    The same key gives the same output in every table, so pseudonymized keys still join. It is a
    reversible rotation, not encryption.
    """
    source, target = rotation_alphabets(key)
    return F.translate(_col(c), source, target)


def id_token(c: Column | str, index: int) -> Column:
    """One '-'-separated token of a compound id (0-based); null when the id has too few tokens."""
    return F.get(F.split(_col(c), "-", -1), index)


def last_id_token(c: Column | str) -> Column:
    """The last '-'-separated token of a compound id, the whole id when it has no '-'."""
    return F.substring_index(_col(c), "-", -1)


def prefixed_key(prefix: str, c: Column | str, *more: Column | str) -> Column:
    """prefix + natural key (several parts are concatenated with no separator); null when a part is null."""
    return F.concat(F.lit(prefix), _col(c), *[_col(m) for m in more])


def hashed_key(prefix: str, *parts: Column | str) -> Column:
    """prefix + hex MD5 of the parts concatenated with no separator; null when a part is null."""
    return F.concat(F.lit(prefix), F.md5(F.concat(*[_col(p) for p in parts])))


def file_namespace(domain: str, kind: str = "file") -> uuid.UUID:
    """Namespace of content UUIDs: the name-based UUID of ``kind`` under the URL-namespace UUID of ``domain``."""
    return uuid.uuid5(uuid.uuid5(uuid.NAMESPACE_URL, domain), kind)


def uuid5(namespace: uuid.UUID, name: Column | str) -> Column:
    """RFC 4122 version-5 UUID of a UTF-8 name in a namespace, as lower-case hyphenated text."""
    digest = F.sha1(F.concat(F.unhex(F.lit(namespace.hex)), F.encode(_col(name), "UTF-8")))
    variant = F.element_at(
        F.array(*[F.lit(v) for v in "89ab"]),
        (F.conv(F.substring(digest, 17, 1), 16, 10).cast("int") % 4) + 1,
    )
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("5"), F.substring(digest, 14, 3)),
        F.concat(variant, F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    )


def file_name_of(path: Column | str) -> Column:
    """The text after the last '/' of a path cut before its first '?'. Percent escapes are kept."""
    return F.substring_index(F.substring_index(_col(path), "?", 1), "/", -1)


def file_format_of(file_name: Column | str) -> Column:
    """Lower-cased text after the last '.', null when the name has no '.'."""
    name = _col(file_name)
    return F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1)))


def release_location(bucket: Column | str, key: Column | str) -> Column:
    return F.concat(F.lit("s3://"), _col(bucket), F.lit("/"), _col(key))
