"""The toxicity lexicon on made-up texts: folding, exceptions, held-out accuracy and odd rows."""

from __future__ import annotations

import random

import pytest

from cohortlake.llm.toxicity import Lexicon, _marked, fold, hits, learn_lexicon, score_toxicity

DOCS = "doc_id long, text string, toxic string, score string"
LABELS = "doc_id long, toxic int, text string"


def test_folding_sees_through_disguises():
    # Invented disguises of two harmless words.
    assert fold("Tr0uble, TR0UBLE! ｔｒｏｕｂｌｅ тrоublе") == [*fold("trouble"), *fold("trouble!"), *fold("trouble"), *fold("trouble")]
    assert fold("1emon (l3mon)") == fold("lemon lemon")
    assert fold(None) == fold(" \n") == []


def test_exceptions_cancel_what_they_cover():
    found = Lexicon({"<bad": 2.0, "<badger": 1.0}, frozenset({_marked(["bad", "weather"])})).automaton()
    weights = lambda text: [w for _, w in hits(found, _marked(text.split()))]
    assert weights("bad day") == [2.0]
    assert weights("a badger and bads") == [1.0, 2.0]
    assert weights("bad weather bad") == [2.0]
    assert list(hits(Lexicon({}).automaton(), "<x>")) == []


@pytest.fixture(scope="module")
def labelled():
    """Invented texts; those with made-up insults are toxic, some of them disguised."""
    draw = random.Random(2)
    syllables = ["ka", "lo", "mi", "ru", "te", "so", "va", "ne"]
    insults = ["gronkish", "blurfing", "zwackel"]
    rows = []
    for i in range(1200):
        words = ["".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(draw.choice([5, 50, 400]))]
        toxic = i % 4 == 0
        for _ in range(3 * toxic):
            insult = draw.choice(insults)
            words.insert(draw.randrange(len(words)), insult.replace("o", "0").replace("i", "1") if i % 8 else insult.upper() + "!")
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_texts_are_told_apart(spark, labelled):
    docs = spark.createDataFrame([(i, text, "x", "y") for i, text, _ in labelled], DOCS)
    labels = spark.createDataFrame([(i, toxic, "z") for i, _, toxic in labelled if i % 5] + [(None, 1, ""), (1, None, "")], LABELS)
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, learn_lexicon(spark, docs, labels)).collect()}
    held_out = [(scores[i] >= 0.5) == toxic for i, _, toxic in labelled if i % 5 == 0]
    assert sum(held_out) / len(held_out) > 0.97
    assert all(0 <= s <= 1 for s in scores.values())


def test_odd_rows_have_scores(spark, labelled):
    texts = [None, "", " ", "gronkish " * 200_000, "é", "gronkish", "gronkish"]
    docs = spark.createDataFrame([(i if i else None, text, "", "") for i, text in enumerate(texts)], DOCS)
    rows = score_toxicity(docs, Lexicon({"<gronk": 3.0})).collect()
    assert len(rows) == len(texts) and {r["score"] for r in rows} == {0.0}
    none = spark.createDataFrame([], LABELS)
    assert learn_lexicon(spark, docs, none).weights == {}
    assert score_toxicity(docs.limit(0), learn_lexicon(spark, docs.limit(0), none)).collect() == []
