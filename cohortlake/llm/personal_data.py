"""Personal data in texts: patterns with checks, and a conditional random field for what they can't describe.

The field learns from the shapes of words and the words before them in a small labelled table. It finds numbers that
are grouped or punctuated otherwise, and access keys, which only the words around them tell from checksums. What it
finds must pass checks like those for the patterns' matches.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.crf import ChainCrf
from cohortlake.llm.labelled_lines import labelled_lines

KINDS = ("email", "ip", "card", "phone")
#: What the field tells apart: the kinds of the patterns, and access keys.
FIELD_KINDS = (*KINDS, "secret")
TAGS = ("O", *(f"{place}-{kind}" for kind in FIELD_KINDS for place in "BI"))
#: Lines of the labelled table that trains the field.
LABELLED_LINES = 1500
FEATURES = 1 << 14
MIN_SECRET = 20
#: Words on each side of a word with a digit or an at sign that the field sees.
AROUND = 2
BATCH_WORDS = 20_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]++(?:[\x20-][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")

Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


def is_sound(kind: str, text: str) -> bool:
    """Whether a text of the given kind holds what the kind requires."""
    digits = re.sub(r"[^0-9]", "", text)
    if kind == "ip":
        parts = re.findall(r"[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts)
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "secret":
        return len(text) >= MIN_SECRET and bool(digits) and text.isascii() and re.search("[A-Za-z]", text) is not None
    return "@" in text


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        at = text.find("@", max(done, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """Leftmost matches of each kind that do not overlap, as (start, end, kind); failing ones are dropped."""
    spans = [(a, b, "email") for a, b in _emails(text)]
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        for m in pattern.finditer(text):
            if is_sound(kind, m[0]):
                spans.append((m.start(), m.end(), kind))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def marked_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of words around those with a digit or an at sign, as (start, end); other words never matter."""
    position = 0
    while mark := _MARK.search(text, position):
        begin = text.rfind("\n", 0, mark.start()) + 1
        end = text.find("\n", mark.start())
        end = len(text) if end < 0 else end
        words = [(m.start(), m.end()) for m in _WORD.finditer(text, begin, end)]
        run: list[tuple[int, int]] = []
        last = None
        for i, (a, b) in enumerate(words):
            if _MARK.search(text, a, b):
                first = max(0, i - AROUND)
                if last is not None and first > last + AROUND:
                    yield words[run_start : last + AROUND + 1]
                    last = None
                run_start = first if last is None else run_start
                last = i
        if last is not None:
            yield words[run_start : last + AROUND + 1]
        position = end + 1


def _shapes(word: str) -> tuple[str, str, str]:
    """A word with its digits and letters alike, the same with runs as one, and its plain letters if it is short."""
    exact = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "0", word[:64]))
    rough = re.sub(r"0+", "0", exact)
    if len(rough) > 12:  # a key, whose digits and letters change places often
        rough = exact = f"key{min(len(word), 64) // 8}"
    return exact, rough, word.lower() if len(word) <= 12 and "0" not in rough else ""


def features(text: str, run: list[tuple[int, int]]) -> np.ndarray:
    """Hashed features of each word: its shapes, the rough shapes beside it, and the words before it."""
    shapes = [("", "<", "<")] * 2 + [_shapes(text[a:b]) for a, b in run] + [("", ">", ">")]
    rows = [
        (f"0{exact}", f"1{rough}", f"2{shapes[i - 1][1]}", f"3{shapes[i + 1][1]}",
         f"4{shapes[i - 1][1]} {rough} {shapes[i + 1][1]}", f"5{rough} {shapes[i - 1][2]}", f"6{rough} {shapes[i - 2][2]}", "7")
        for i, (exact, rough, _) in enumerate(shapes[2:-1], 2)
    ]
    return np.array([[zlib.crc32(f.encode()) % FEATURES for f in row] for row in rows], dtype=np.int32)


def label(run: list[tuple[int, int]], spans: list[Span]) -> np.ndarray:
    """Tags of a run's words; a word belongs to the first span that it overlaps."""
    tags, before = np.zeros(len(run), dtype=np.int64), None
    for i, (a, b) in enumerate(run):
        span = next((s for s in spans if s[0] < b and s[1] > a), None)
        if span:
            tags[i] = TAGS.index(("I-" if span == before else "B-") + span[2])
        before = span
    return tags


def train(labelled: DataFrame) -> ChainCrf | None:
    """Fit the field to a small labelled table (text, spans); None if no text has a word to learn from."""
    sequences, tags = [], []
    for row in labelled.collect():
        spans = [(s["start"], s["end"], s["kind"]) for s in row["spans"]]
        for run in marked_runs(row["text"]):
            for at in range(0, len(run), 50):
                part = run[at : at + 50]
                sequences.append(features(row["text"], part))
                tags.append(label(part, spans))
    return ChainCrf.fit(sequences, tags, FEATURES, len(TAGS)) if sequences else None


def _tagged_spans(text: str, run: list[tuple[int, int]], tags: np.ndarray) -> Iterator[Span]:
    """Sound spans that the tags mark, without the punctuation around them."""
    i = 0
    while i < len(run):
        name, end = TAGS[tags[i]], i + 1
        if name != "O":
            while end < len(run) and TAGS[tags[end]] == f"I-{name[2:]}":
                end += 1
            a, b = run[i][0], run[end - 1][1]
            while a < b and not (text[a].isalnum() or text[a] in "+("):
                a += 1
            while b > a and not text[b - 1].isalnum():
                b -= 1
            written = text[a:b]
            if (name[2:] in ("email", "secret") or not re.search(r"[^\W\d_]", written)) and is_sound(name[2:], written):
                yield a, b, name[2:]
        i = end


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def _find(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field: ChainCrf | None = model.value
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(1)]
            base = [pattern_spans(t) for t in texts]
            spans = [list(s) for s in base]

            def settle(waiting: list[tuple[int, list[tuple[int, int]]]]) -> None:
                decoded = field.decode([features(texts[i], r) for i, r in waiting])
                for (i, r), tags in zip(waiting, decoded):
                    taken = spans[i]
                    for a, b, kind in _tagged_spans(texts[i], r, tags):
                        if all(b <= s[0] or a >= s[1] for s in taken):
                            taken.append((a, b, kind))

            if field:
                waiting, held = [], 0
                for i, run_ in sorted(
                    ((i, r) for i, t in enumerate(texts) for r in marked_runs(t)), key=lambda x: len(x[1])
                ):
                    if waiting and held + len(run_) > BATCH_WORDS:
                        settle(waiting)
                        waiting, held = [], 0
                    waiting.append((i, run_))
                    held += len(run_)
                if waiting:
                    settle(waiting)
            counts = [pa.array([sum(s[2] == kind for s in b) for b in base], pa.int64()) for kind in KINDS]
            order = [sorted(s, key=lambda x: (x[0], FIELD_KINDS.index(x[2]))) for s in spans]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), *counts,
                pa.array([hashlib.sha256(joined(b).encode()).hexdigest() for b in base], pa.string()),
                pa.array([joined(s) for s in order], pa.string()),
                pa.array([len(s) - len(b) for s, b in zip(spans, base)], pa.int64()),
            ], ["id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_added"])

    return run


def find_personal_data(
    spark: SparkSession, docs: DataFrame, labelled: DataFrame | None = None, id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: counts of the patterns' spans, their digest, and all spans as kind:start:end.

    Positions count code points, ends are exclusive. ``n_added`` spans come from the field, which is trained on the
    small table ``labelled`` (text, spans), by default one of invented lines. Added spans never overlap others.
    Null texts count as empty. Repeated rows give equal results.
    """
    field = spark.sparkContext.broadcast(train(labelled or labelled_lines(spark, LABELLED_LINES)))
    schema = ", ".join(["id long", *(f"n_{k} long" for k in KINDS), "base_sha256 string, spans string, n_added long"])
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(_find(field), schema).withColumnRenamed("id", id_column)
