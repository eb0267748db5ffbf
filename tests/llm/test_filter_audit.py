"""The filter audit against applying every order of the filters to made-up rows, one after the other."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np

from cohortlake.llm.filter_audit import audit_filters, without

DOCS = "doc_id long, text string, lang string, part string, fails string, digest string"
LABELS = "doc_id long, quality int, toxic int"


def failures(text, repeats):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": repeats,
    }


def test_every_order_step_by_step(spark):
    draw = random.Random(5)
    texts = [None, "", "é" * 9, " ".join(f"w{k}" for k in range(120)), " ".join(f"W{k}" for k in range(120)), "a\x85b " * 150,
             "A# b" * 40, " ".join(f"v{k}" for k in range(3000)), "same words " * 80]
    rows = [(k, draw.choice(texts), draw.choice(["en", "de", None, ""])) for k in range(400)]
    rows += [rows[3], rows[3], (None, texts[3], "en")]
    labels = [(k, k % 3 and 1, draw.choice([0, 1, None])) for k in range(0, 400, 2)] + [(0, 1, 1), (None, 1, 1)]
    good, toxic = ({i for i, *marks in labels if i is not None and marks[m] == 1} for m in (0, 1))
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    judged = [(i, lang or "", failures(text or "", i is not None and first[text or ""] < i)) for i, text, lang in rows]
    want = {}
    for part in {lang for _, lang, _ in judged}:
        own = [(i, fails) for i, lang, fails in judged if lang == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [i for i, fails in left if fails[f]]
                left = [x for x in left if not x[1][f]]
                shapley[f] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(fails[f] for _, fails in own) - len(gone),
                    sum(fails[f] and sum(fails.values()) == 1 for _, fails in own),
                    sum(i in good for i in gone), sum(i in toxic for i in gone),
                ]
        for (p, order, step), counts in want.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], DOCS)
    got = {tuple(r)[:3]: list(r)[3:] for r in audit_filters(spark, docs, spark.createDataFrame(labels, LABELS)).collect()}
    assert got == want


def test_no_documents_no_rows(spark):
    assert audit_filters(spark, spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).collect() == []


def test_lists_without_others():
    draw = np.random.default_rng(1)
    for _ in range(50):
        ids, *others = (np.unique(draw.integers(0, 60, draw.integers(0, 40))) for _ in range(4))
        assert without(ids, others).tolist() == sorted(set(ids.tolist()) - set(np.concatenate(others).tolist()))
