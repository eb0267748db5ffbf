"""Toxicity: a weighted lexicon of word beginnings, learned from labelled texts and matched by an Aho-Corasick automaton.

Texts are folded first, so that look-alike letters, digits in place of letters and punctuation hide nothing.
An entry weighs as much as its word beginning speaks for toxic texts. Exception phrases are longer matches that
clean texts use, too; they cancel the entries inside them. The weights found in a text, normalised by its length,
give a probability.
"""

from __future__ import annotations

import string
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.components import stored

#: Cyrillic and Greek letters that look like Latin ones, each above its double.
_LOOKALIKES = str.maketrans("авекмнорстухіјѕԁԛԝһαεικνορτυχ", "abekmhopctyxijsdqwhaeiknoptux")
#: Characters written in place of letters. 1, l, i and ! are one letter, because each can stand for the others.
_STANDINS = str.maketrans("013457@$!|l", "oieastasiii")
_BREAKS = str.maketrans(dict.fromkeys(set(string.punctuation) - set("@$!|"), " "))
_FOLD = {**_LOOKALIKES, **_BREAKS, **_STANDINS}

#: Texts that the lexicon and its calibration are learned from, at most, by label; and the longest of them.
TRAINING_TEXTS = {1: 4_000, 0: 8_000}
TRAINING_CHARS = 50_000
LONGEST_BEGINNING = 16
#: Toxic texts that must have an entry, clean texts that must have an exception, and the least weight of an entry.
MIN_TOXIC, MIN_CLEAN, MIN_WEIGHT = 5, 3, 1.5


def fold(text: str | None) -> list[str]:
    """The words of a text in lower case, each character replaced by the letter that it looks like."""
    return unicodedata.normalize("NFKC", text or "").lower().translate(_FOLD).split()


def _marked(words: Iterable[str]) -> str:
    return "".join(f"<{w}>" for w in words)


def beginnings(words: Iterable[str]) -> set[str]:
    """Marked beginnings of three and more letters of the words, and the whole words."""
    found = set()
    for word in set(words):
        word = f"<{word}>"
        found.update(word[:k] for k in range(4, min(len(word), LONGEST_BEGINNING) + 1))
    return found


@dataclass
class Lexicon:
    """Entries with their weights, exceptions, and the coefficients that turn features into a probability."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    coefficients: np.ndarray | None = None

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in {**self.weights, **dict.fromkeys(self.exceptions, 0.0)}.items():
            found.add_word(entry, (len(entry), weight, entry in self.exceptions))
        found.make_automaton()
        return found


def hits(automaton: ahocorasick.Automaton, text: str) -> Iterator[tuple[int, float]]:
    """(place, weight) of the longest entry at each place of a marked text, without those inside an exception."""
    if not len(automaton):
        return
    longest = {}
    for end, (size, weight, exempt) in automaton.iter(text):
        longest[end + 1 - size] = (size, weight, exempt)
    covered = 0
    for start in sorted(longest):
        size, weight, exempt = longest[start]
        if start >= covered and not exempt:
            yield start, weight
        elif exempt:
            covered = max(covered, start + size)


FEATURES = 5


def features(weights: list[float], words: int) -> list[float]:
    """A constant, the weight found, the same by length, the strongest entry, and the length."""
    total = sum(weights)
    return [1.0, np.log1p(total), np.log1p(100 * total / (words + 10)), max(weights, default=0.0), np.log1p(words)]


def _counted(texts: DataFrame, found_in: Callable[[list[str]], Iterable[str]], least: int) -> dict[str, int]:
    """Number of texts in which a function of their words finds a string, for the strings that enough texts have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                yield pa.RecordBatch.from_arrays([pa.array(list(found_in(fold(text.as_py()))), pa.string())], ["entry"])

    counts = texts.select("text").mapInArrow(run, "entry string").groupBy("entry").count().filter(F.col("count") >= least)
    return dict(map(tuple, counts.collect()))


def _weight(toxic: int, clean: int, texts: dict[int, int]) -> float:
    """Logarithm of how much more frequent something is in toxic than in clean texts."""
    return float(np.log((toxic + 0.5) / (texts[1] + 1)) - np.log((clean + 0.5) / (texts[0] + 1)))


def chosen_entries(toxic: dict[str, int], clean: dict[str, int], texts: dict[int, int]) -> dict[str, float]:
    """Beginnings that speak for toxic texts, with their weights.

    Of beginnings that the same texts have, the longest stays. One that says little more than a shorter entry goes.
    """
    longer = Counter()
    for entry, n in toxic.items():
        longer[entry[:-1]] = max(longer[entry[:-1]], n)
    kept = {}
    for entry in sorted((e for e, n in toxic.items() if longer[e] < n), key=lambda e: (len(e), e)):
        weight = _weight(toxic[entry], clean.get(entry, 0), texts)
        known = next((kept[entry[:k]] for k in range(len(entry) - 1, 3, -1) if entry[:k] in kept), MIN_WEIGHT - 0.5)
        if weight >= known + 0.5:
            kept[entry] = weight
    return kept


def _surroundings(lexicon: Lexicon) -> Callable[[list[str]], set[str]]:
    """A function that gives the words of a text that begin with an entry, alone and with either neighbour."""
    starts = frozenset(lexicon.weights)

    def found_in(words: list[str]) -> set[str]:
        marked, found = [f"<{w}>" for w in words], set()
        begins = {m: any(m[:k] in starts for k in range(4, min(len(m), LONGEST_BEGINNING) + 1)) for m in set(marked)}
        for before, word, after in zip(["", *marked], marked, [*marked[1:], ""]):
            if begins[word]:
                found |= {word, before + word, word + after}
        return found

    return found_in


def fitted(rows: np.ndarray, toxic: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Coefficients of a logistic regression with a small penalty on their squares, by Newton's method."""
    found = np.zeros(rows.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ found, -30, 30)))
        slope = rows.T @ (toxic - p) - penalty * found
        found += np.linalg.solve(rows.T @ (rows * (p * (1 - p))[:, None]) + penalty * np.eye(len(found)), slope)
    return found


def _described(lexicon: Lexicon, keep: str, finish: Callable[[np.ndarray], pa.Array], name: str):
    """A function over Arrow batches that adds what ``finish`` makes of the features of each text to one column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words = fold(text.as_py())
                rows.append(features([w for _, w in hits(automaton, _marked(words))], len(words)))
            yield pa.RecordBatch.from_arrays([batch.column(keep), finish(np.array(rows).reshape(-1, FEATURES))], [keep, name])

    return run


def training_texts(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic, half): labelled texts, drawn by a hash of their id down to about ``TRAINING_TEXTS`` of each label.

    That bounds the drawn ids, so they are broadcast and no other text is shuffled.
    """
    known = labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = dict(map(tuple, known.groupBy("toxic").count().collect()))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    share = F.lit(0.0)
    for label, n in sizes.items():
        share = F.when(F.col("toxic") == label, TRAINING_TEXTS[label] / n).otherwise(share)
    drawn = known.filter(draw < share * 1_000_000).select("doc_id", "toxic", (draw % 2).alias("half"))
    texts = docs.select("doc_id", "text").filter(F.length("text") <= TRAINING_CHARS).join(F.broadcast(drawn), "doc_id")
    return stored(spark, texts.repartition(24, "doc_id").select("text", "toxic", "half"), "labelled-texts")


def _entries_of(texts: DataFrame) -> Lexicon:
    """Entries and exceptions of a bounded table of labelled texts."""
    sizes = {0: 0, 1: 0} | dict(map(tuple, texts.groupBy("toxic").count().collect()))
    toxic, clean = texts.filter("toxic = 1"), texts.filter("toxic = 0")
    candidates = _counted(toxic, beginnings, MIN_TOXIC)
    elsewhere = _counted(clean, lambda words: beginnings(words) & candidates.keys(), 1) if candidates else {}
    lexicon = Lexicon(chosen_entries(candidates, elsewhere, sizes))
    if lexicon.weights:
        harmless = _counted(clean, _surroundings(lexicon), MIN_CLEAN)
        harmful = _counted(toxic, _surroundings(lexicon), 1)
        lexicon.exceptions = frozenset(
            phrase for phrase, n in harmless.items()
            if phrase not in lexicon.weights and _weight(harmful.get(phrase, 0), n, sizes) < 0
        )
    return lexicon


def learn_lexicon(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> Lexicon:
    """The lexicon of labelled texts.

    How weights become a probability is learned from texts that the entries did not come from: entries of one half
    of the texts are calibrated on the other. The entries that stay are those of all. Without toxic texts there are
    none, and every text scores 0.
    """
    texts = training_texts(spark, docs, labels)
    as_lists = _described(
        _entries_of(texts.filter("half = 0")), "toxic", lambda rows: pa.array(rows.tolist(), pa.list_(pa.float64())), "row"
    )
    rows = texts.filter("half = 1").select("toxic", "text").mapInArrow(as_lists, "toxic int, row array<double>").collect()
    lexicon = _entries_of(texts)
    if lexicon.weights and rows:
        lexicon.coefficients = fitted(np.array([r["row"] for r in rows]), np.array([r["toxic"] for r in rows]))
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(doc_id, score): the probability that each text is toxic, from its words alone.

    Whole texts are read, however long. Null and empty texts score like a text without entries. Repeated rows
    score alike and all stay.
    """
    def probability(rows: np.ndarray) -> pa.Array:
        if lexicon.coefficients is None:
            return pa.array(np.zeros(len(rows)))
        return pa.array(1 / (1 + np.exp(-np.clip(rows @ lexicon.coefficients, -30, 30))))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_described(lexicon, "doc_id", probability, "score"), f"doc_id {kind}, score double")
