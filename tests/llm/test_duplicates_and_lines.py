"""Near duplicates, line removal, sharding and quality rules against plain Python on small made-up rows."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlake.llm.lines import _lines, without_boilerplate_lines
from cohortlake.llm.near_duplicates import near_duplicates, without_near_duplicates
from cohortlake.llm.quality import jensen_shannon, quality_verdicts, without_low_quality
from cohortlake.llm.sharding import assign_shards, schedule

SCHEMA = "doc_id long, text string, lang string, source string, id string, shard string, bucket string"


def made_up_docs(spark, texts):
    """Rows of invented text; the last columns have names that the operators also use inside."""
    rows = [
        (i, t, "en" if k % 3 else None, f"site{k % 7}" if k % 5 else None, "x", "y", "z") for k, (i, t) in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    base = [f"w{i * 7 % 101}" for i in range(120)]
    near = [" ".join(base[:k] + [f"new{k}"] + base[k + 1 :]) for k in range(0, 120, 10)]
    chain = [" ".join(base[k * 4 :] + [f"tail{j}" for j in range(k * 4)]) for k in range(12)]
    odd = [None, "", " \n\t", "one", "ONE", "one two", "É é", "é É", " ".join(base * 60), "same words " * 40]
    return list(enumerate([*near, *chain, *odd, *near[:3], *odd]))


def components(texts, size, percent):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return set(zip(*(w[k:] for k in range(size)))) if len(w) >= size else {tuple(w)} - {()}

    sets, parent = {i: shingles(t) for i, t in texts}, {i: i for i, _ in texts}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, texts, size, percent):
    got = near_duplicates(spark, made_up_docs(spark, texts), shingle_words=size, percent=percent).collect()
    want = components(texts, size, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert len(got) == len(texts)


def test_pages_of_one_template_are_linked_like_all_pairs(spark):
    def page(i):
        own = random.Random(i).randint(40, 70)  # the sum of two pages' own words decides about their link
        return " ".join([f"t{k}" for k in range(400)] + [f"p{i}w{k}" for k in range(own)])

    pages = [(i, page(i)) for i in range(150)]
    got = near_duplicates(spark, made_up_docs(spark, pages)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == components(pages, 5, 80)
    assert 1 < len({r.component_id for r in got}) < 150


def test_one_document_of_each_group_stays_with_its_columns(spark, texts):
    docs = made_up_docs(spark, [*texts, (None, "no id at all")])
    kept = without_near_duplicates(spark, docs)
    want = {i for i, (_, c) in components(texts, 5, 80).items() if i == c} | {None}
    assert {r.doc_id for r in kept.collect()} == want
    assert kept.columns == docs.columns
    assert without_near_duplicates(spark, docs.limit(0)).count() == 0


def test_repeated_rows_and_copies_without_an_id_leave(spark, texts):
    named = [(i, t) for i, t in texts if words_of(t)]
    unnamed = [(None, named[0][1]), (None, "found twice without an id"), (None, "found twice without an id")]
    kept = without_near_duplicates(spark, made_up_docs(spark, [*unnamed, *reversed(named), *named])).collect()
    want = [i for i, (_, c) in components(named, 5, 80).items() if i == c]
    assert Counter(r.doc_id for r in kept) == Counter([*want, None])


def test_lines_on_many_sites_go_and_copies_stay_whole(spark):
    body = "a sentence of its own, number {}, which no other text has"
    texts = [(i, f"{body.format(i)}\n  all rights reserved \n\n{body.format(-i - 1)}") for i in range(30)]
    texts += [(100 + i, "copied line one\ncopied line two") for i in range(30)] + [(200, None), (201, "")]
    got = {r.doc_id: r for r in without_boilerplate_lines(spark, made_up_docs(spark, texts)).collect()}
    assert all(got[i].text == f"{body.format(i)}\n\n{body.format(-i - 1)}" and got[i].removed_lines == 1 for i in range(30))
    assert all(got[100 + i].text == "copied line one\ncopied line two" for i in range(30))
    assert got[200].text is None and got[201].text == "" and len(got) == len(texts)
    assert without_boilerplate_lines(spark, made_up_docs(spark, texts).limit(0)).count() == 0


def test_boilerplate_leaves_thin_texts_and_unnamed_rows_alike(spark):
    notice = "this notice stands below every page of the network and is far longer than a short page"
    rows = [(i, f"{' '.join(f'own{i}w{k}' for k in range(40))}\n{notice}", f"site{i}", 7) for i in range(6)]
    rows += [(50, f"a short page\n{notice}", "site1", 7), (None, f"no id\n{notice}", "site2", 7), (50, notice, "site3", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, removed_lines int")
    got = without_boilerplate_lines(spark, docs, count_column=None)
    assert got.columns == docs.columns
    want = Counter((i, t.replace(f"\n{notice}", "").replace(notice, ""), 7) for i, t, _, _ in rows)
    assert Counter((r.doc_id, r.text, r.removed_lines) for r in got.collect()) == want


def test_removed_lines_match_plain_python(spark):
    draw = random.Random(5)
    texts = []
    for i in range(300):
        shared = [f"shared line {k}" for k in range(8) if draw.random() < 0.02 * (k + 1)]
        texts.append((i, "\n".join([f"line {j} of text {i} alone, with a few words more" for j in range(8)] + shared), f"s{draw.randrange(9)}"))
    sites = defaultdict(set)
    for _, text, site in texts:
        for line in text.split("\n"):
            sites[line].add(site)
    want = {i: "\n".join(x for x in text.split("\n") if len(sites[x]) < 5) for i, text, _ in texts}
    got = without_boilerplate_lines(spark, spark.createDataFrame(texts, "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in got.collect()} == want


def test_lines_are_cut_and_measured_once_per_text(spark):
    texts = made_up_docs(spark, [(1, "one\ntwo")]).selectExpr("doc_id AS key", "xxhash64(source) AS site", "text")
    per_line, per_text = _lines(texts)._jdf.queryExecution().optimizedPlan().toString().split("Generate", 1)
    assert per_text.count("split(") == 1 and "array_join(" not in per_line


def test_largest_units_go_to_the_least_loaded_shard():
    assert schedule([(1, 5), (2, 4), (3, 3), (4, 3), (5, 3)], 2) == {1: 0, 2: 1, 3: 1, 4: 0, 5: 1}


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark, texts):
    short = [t for _, t in texts if len(t or "") < 1000]  # no group may outweigh a shard here
    many = [(i, t) for i, t in enumerate(short * 20)] + [(5000 + i, f"text {i}" * (i % 50)) for i in range(3000)]
    got = assign_shards(spark, made_up_docs(spark, many), 4).collect()
    text, slots, loads, places = dict(many), defaultdict(list), Counter(), defaultdict(set)
    for r in got:
        data = (text[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        slots[r.shard].append(r.slot)
        loads[r.shard] += r.size
        places[data].add(r.shard)
    assert len(got) == len(many) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for p in places.values())
    assert max(loads.values()) < 1.01 * min(loads.values())
    assert assign_shards(spark, made_up_docs(spark, many).limit(0), 4).count() == 0


def test_quality_counts_match_plain_python(spark, texts):
    prose = "the cat and the dog went to the shop of a friend in town . "
    junk = "#|$%{0} {0}@@ ~~{0}|| "
    texts = [*texts, *[(100 + i, "".join(f"{prose}n{i}k{j} " for j in range(12))) for i in range(40)],
             (200, "".join(junk.format(j) for j in range(60)))]
    got = {r.doc_id: r for r in quality_verdicts(spark, made_up_docs(spark, texts)).collect()}
    for i, text in texts:
        w = words_of(text)
        runs = list(zip(w, w[1:], w[2:]))
        seen = Counter(runs)
        repeated = {k + d for k, run in enumerate(runs) if seen[run] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
    assert not got[200].kept and not got[200].base_failed
    assert quality_verdicts(spark, made_up_docs(spark, texts).limit(0)).count() == 0


def test_texts_without_a_reference_of_their_language_are_not_held_against_the_main_one(spark):
    prose = {
        "en": "the cat and the dog went to the shop of a friend in town",
        "fr": "le chat et la souris de la maison que les enfants du village ont vue est un jouet",
        "it": "il gatto che dorme sulla sedia non vuole uscire perché fuori piove ancora molto forte",
    }

    def text(language, i):
        return " ".join(random.Random(i).choices(prose[language].split(), k=150))

    junk = " ".join(f"#|$%{j} {j}@@ ~~{j}||" for j in range(60))
    few = [(3000 + i, text("fr", i), "fr") for i in range(40)] + [(4000, text("fr", 1), None), (4001, text("it", 1), "it")]
    few += [(4002, junk, None), (4003, junk, "en"), (4004, junk, "it"), (4005, junk, "fr")]
    verdicts = []
    for english in (100, 2000):  # more texts of one language change nothing for the others
        rows = [(i, text("en", i), "en") for i in range(english)] + few
        got = {r.doc_id: r for r in quality_verdicts(
            spark, spark.createDataFrame(rows, "doc_id long, text string, lang string")
        ).collect()}
        assert len(got) == len(rows) and not any(got[i].base_failed for i, *_ in few)
        verdicts.append([got[i].kept for i, *_ in few])
    assert verdicts[0] == verdicts[1] == [True] * 42 + [False] * 4


def test_rejected_texts_leave_without_others_of_their_id(spark):
    good = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, good, "en"), (1, "short", "en"), (None, "short", None)], "doc_id long, text string, lang string")
    assert [(r.doc_id, r.text) for r in without_low_quality(spark, docs).collect()] == [(1, good)]


def test_divergence_matches_numpy(spark):
    draw = np.random.default_rng(3)
    rows = [(p.tolist(), q.tolist()) for p, q in (draw.dirichlet(np.ones(6), 2) for _ in range(50))]
    got = spark.createDataFrame(rows, "p array<double>, q array<double>").select("p", "q", jensen_shannon(F.col("p"), F.col("q"))).collect()
    for p, q, distance in got:
        p, q = np.array(p), np.array(q)
        m = (p + q) / 2
        assert distance == pytest.approx(np.sqrt((p * np.log2(p / m) + q * np.log2(q / m)).sum() / 2))


def test_jensen_shannon_distance_at_its_bounds(spark):
    rows = spark.sql("select array(0.5D, 0.5D, 0D) as p, array(0D, 0D, 1D) as q")
    apart, same = rows.select(jensen_shannon(F.col("p"), F.col("q")), jensen_shannon(F.col("p"), F.col("p"))).first()
    assert apart == pytest.approx(1.0) and same == pytest.approx(0.0)
