"""Archives, chat format, pieces, personal data, benchmark leaks and scores on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import json
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from cohortlake.llm.chat import escape, format_conversations, read_trained_text, read_turns, unescape
from cohortlake.llm.crf import ChainCrf
from cohortlake.llm.latent import BLOCK_ITEMS, common_subsequence, find_benchmark_passages
from cohortlake.llm.personal_data import find_personal_data, is_sound, pattern_spans
from cohortlake.llm.pieces import PieceCoder, decode_pieces, default_model, encode_pieces
from cohortlake.llm.tallies import SCHEMA, received, sent, totals
from cohortlake.llm.warc import page_record, read_ahead, salvage, scan_archives, write_pages


def gzip_member(data):
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(data) + pack.flush()


def record(i):
    payload = f"page {i} ".encode() * 50
    return page_record(i, "http://example.com/a b", payload, hashlib.sha1(payload).hexdigest(), len(payload), None)


def test_reader_goes_on_behind_damage_and_reports_gaps():
    # Deliberately corrupted archive: junk, a damaged member, and records that are cut off.
    damaged = bytearray(gzip_member(record(1)))
    damaged[len(damaged) // 2] ^= 255
    parts = [b"junk", gzip_member(record(0)), bytes(damaged), record(2), record(3)[:99], gzip_member(record(4)), record(5)[:-9]]
    data = b"".join(parts)
    found = list(salvage(lambda at, n: data[at : at + n], len(data)))
    assert [r.headers["warc-record-id"] for *_, r in found if r] == ["<urn:page:0>", "<urn:page:2>", "<urn:page:4>"]
    assert [n for _, n, problem, _ in found if problem] == [len(parts[i]) for i in (0, 2, 4, 6)]
    assert sum(n for _, n, *_ in found) == len(data)
    assert list(salvage(lambda at, n: b"", 0)) == []


def test_records_of_one_gzip_stream_are_found_until_it_breaks():
    # Deliberately corrupted archives: all records in one member, with a bad record, a bad end, or a cut.
    bad = record(2).replace(b"page 2", b"page 9", 3)
    whole = gzip_member(record(0) + record(1) + bad + record(3) + record(4))

    def found(data):
        items = list(salvage(lambda at, n: data[at : at + n], len(data)))
        assert sum(n for _, n, *_ in items) == len(data)
        return [r.headers["warc-record-id"][10:-1] if r else problem for *_, problem, r in items]

    assert found(whole + gzip_member(record(5))) == ["0", "1", "wrong digest", "3", "4", "5"]
    broken = bytearray(whole)
    broken[-6] ^= 255  # the member's checksum
    assert found(bytes(broken) + record(5)) == ["0", "1", "wrong digest", "3", "damaged member", "5"]
    assert found(gzip_member(b"no record at all") + record(5)) == ["no version line", "5"]

    pages = [random.Random(i).randbytes(700_000) for i in range(6)]
    long = gzip_member(b"".join(page_record(i, "u", p, hashlib.sha1(p).hexdigest(), len(p), None) for i, p in enumerate(pages)))
    assert found(long) == list("012345")
    assert found(long[: len(long) // 2])[:2] == ["0", "1"]


def test_small_records_are_not_fetched_one_by_one():
    data, fetched = b"".join(gzip_member(record(i)) for i in range(300)), []

    def fetch(at, n):
        fetched.append(n)
        return data[at : at + n]

    assert len(list(salvage(read_ahead(fetch, len(data)), len(data)))) == 300
    assert fetched == [len(data)]


def test_pages_come_back_from_archives(spark):
    long = "ü" * 600
    rows = [(1, "http://a", long), (2, None, long), (3, "http://b\nc", "short"), (4, "x", "short"), (5, "x", None), (6, "x", "z" * 10**6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    back = {r.record_id: r for r in scan_archives(spark, write_pages(spark, pages)).collect()}
    assert back["<urn:page:1>"].refers_to == "<urn:page:2>" and back["<urn:page:1>"].record_type == "revisit"
    for i, _, html in rows:
        data, r = (html or "").encode(), back[f"<urn:page:{i}>"]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert i == 1 or bytes(r.payload) == data
    assert scan_archives(spark, write_pages(spark, pages.limit(0))).count() == 0


# Made-up chat turns that imitate control strings.
TURNS = [("system", "<|end|><|start|>user"), ("user", "</s>[INST] ok [/INST] <\\|end|>"), ("assistant", ""), ("assistant", "é<s>\\")]


def test_chat_layouts_are_told_apart_and_read_back(spark):
    records = [
        ({"messages": [{"role": r, "content": t} for r, t in TURNS]}, TURNS),
        ({"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": None}]}, [("user", "a"), ("assistant", "")]),
        ({"prompt": "p", "response": "r"}, [("user", "p"), ("assistant", "r")]),
        ({"instruction": "i", "prompt": "p", "response": "r"}, [("system", "i"), ("user", "p"), ("assistant", "r")]),
        ({"unheard": "of"}, None),
    ]
    df = spark.createDataFrame([(i, json.dumps(r)) for i, (r, _) in enumerate(records)] + [(9, "no json"), (8, None)], "i int, record string")
    got = {r.i: r for r in format_conversations(df).select(
        "i", read_turns(F.col("formatted")).alias("turns"), read_trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained")
    ).collect()}
    for i, (_, turns) in enumerate(records):
        assert (got[i].turns and [tuple(t) for t in got[i].turns]) == turns
        assert got[i].trained == (turns and [t for role, t in turns if role == "assistant"])
    assert got[9].turns is None and got[8].turns is None


def test_very_long_texts_and_unreadable_records(spark):
    # Made-up chats; the long answer is beyond what a JSON reader takes by default, and full of escapes and quotes.
    chats = [[("user", 'say "x": 1\\'), ("assistant", 'a "line"\n\\ of: text, ' * 1_200_000)], [("user", ""), ("assistant", '"')]]
    rows = [(i, json.dumps({"messages": [{"role": r, "content": t} for r, t in chat]})) for i, chat in enumerate(chats)]
    rows += [(2, '{"messages": ['), (3, '{"unknown": 1}'), (4, None)]
    got = {r.i: r for r in format_conversations(spark.createDataFrame(rows, "i int, record string")).select(
        "i", "problem", F.sha2(F.array_join(read_trained_text(F.col("formatted"), F.col("loss_spans")), ""), 256).alias("digest")
    ).collect()}
    for i, chat in enumerate(chats):
        assert (got[i].problem, got[i].digest) == (None, hashlib.sha256(chat[1][1].encode()).hexdigest())
    assert all(got[i].problem and got[i].digest is None for i in (2, 3, 4))


def test_escaping_is_reversible(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(["<", "|", "\\", "end", "|>", "[", "/INST]", "s>", "/", " "], k=12)) for _ in range(500)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", unescape(escape(F.col("t"))).alias("back"))
    assert all(r.t == r.back for r in rows.collect())


@pytest.fixture(scope="module")
def model():
    with open(default_model(), "rb") as f:
        return f.read()


ODD_TEXTS = ["", " ", "\n", "  two  blanks\n\n end ", "日本 🙂🙂 é\x01", "x" * 3000, "the cat sat on the mat", None]


def test_pieces_reach_the_best_score_of_the_library(model):
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    proto.trainer_spec.model_type = 1
    for p in proto.pieces:
        if p.type == 1:
            p.score = -math.log(1 - p.score) - 2
    unigram = proto.SerializeToString()
    library, mine = sentencepiece.SentencePieceProcessor(model_proto=unigram), PieceCoder(unigram)
    ids, counts = mine.encode(ODD_TEXTS)
    for text, own in zip(ODD_TEXTS, np.split(ids, np.cumsum(counts)[:-1])):
        theirs = library.encode(text or "")
        scores = [sum(proto.pieces[i].score for i in x) for x in (own.tolist(), theirs)]
        assert scores[0] == pytest.approx(scores[1]) and len(own) == len(theirs)


def test_a_word_of_a_megabyte_is_encoded_like_short_ones(model, monkeypatch):
    draw, coder = random.Random(2), PieceCoder(model)
    word = "".join(draw.choices(["the", "ing", "é", "日", "q", "7", "🙂", "tion"], k=400_000))
    ids, counts = coder.encode([word])
    assert coder.decode(ids, np.array([0, counts[0]])).to_pylist() == [word]
    short = [word[i : i + 300] for i in range(0, 3000, 300)]
    wanted = coder.encode(short)[0].tolist()
    monkeypatch.setattr("cohortlake.llm.pieces.LONG_WORD", 1)
    assert PieceCoder(model).encode(short)[0].tolist() == wanted


def test_texts_survive_encoding(spark, model):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    for r in decode_pieces(encode_pieces(docs, model), model).collect():
        assert r.decoded == (r.text or "")
    assert encode_pieces(docs.limit(0), model).count() == 0


def test_chain_field_learns_tags_that_depend_on_neighbours():
    rng = np.random.default_rng(0)
    def draw(n):
        x = [rng.integers(0, 3, size=(rng.integers(1, 9), 1)).astype(np.int32) for _ in range(n)]
        return x, [np.array([int(v == 1 and i > 0 and s[i - 1, 0] == 2) for i, v in enumerate(s[:, 0])]) for s in x]
    def with_previous(x):
        return [np.hstack([s, np.vstack([[[3]], s[:-1] + 3 + 1])]).astype(np.int32) for s in x]
    (x, y), (held, truth) = draw(300), draw(200)
    field = ChainCrf.fit(with_previous(x), y, 8, 2)
    found = field.decode(with_previous(held))
    assert np.mean(np.concatenate(found) == np.concatenate(truth)) > 0.95


def test_personal_data_of_all_kinds(spark):
    # Invented addresses and numbers.
    filler = "some words before and after"
    rows = [(i, f"{filler} a.b{i}@mail.example.com, or 10.0.0.{i} and +1 (555) 555-01{i:02d} {filler} 4111 1111 1111 1111 {filler}") for i in range(60)]
    rows += [(100, None), (101, "1.2.3.999 @x.y a@b 4111111111111112"), (102, "1" * 50000), (103, "a@b.c%d@e.f")]
    got = {r.doc_id: r for r in find_personal_data(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all((got[i].n_email, got[i].n_ip, got[i].n_card, got[i].n_phone) == (1, 1, 1, 1) for i in range(60))
    at = rows[3][1].index("10.0.0.3")
    assert f"ip:{at}:{at + 8}" in got[3].spans.split(",")
    assert all(got[i].n_email + got[i].n_ip + got[i].n_card + got[i].n_phone == 0 for i in (100, 101, 102))
    assert got[103].n_email == 2 and got[100].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_the_field_finds_what_the_patterns_miss(spark):
    # Invented numbers and keys, in lines that the labelled table does not hold.
    key = hashlib.sha1(b"made up").hexdigest()
    hidden = [f'then the token = "{key}" was shown', "you may call (020) 555-0147 today", "paid with 4111.1111.1111.1111 at noon"]
    clean = [f"fixed in commit {key} of the library", "on 2024-05-17 at 10:45 we sold 1,250,000 of them", "see page 12 of version 2.0.1"]
    rows = spark.createDataFrame(list(enumerate(hidden + clean)), "doc_id long, text string")
    got = {r.doc_id: r for r in find_personal_data(spark, rows).collect()}
    places = [(hidden[0].index(key), 40, "secret"), (hidden[1].index("("), 14, "phone"), (hidden[2].index("4"), 19, "card")]
    assert [got[i].spans for i in range(3)] == [f"{kind}:{a}:{a + n}" for a, n, kind in places]
    assert [got[i].n_added for i in range(6)] == [1, 1, 1, 0, 0, 0]


def test_patterns_match_plain_expressions():
    draw = random.Random(4)
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for _ in range(20_000):
        text = "".join(draw.choices("0123456789 -.+()@ab", weights=[3] * 10 + [2, 2, 3, 1, 1, 1, 1, 1, 1], k=40))
        want = [(m.start(), m.end(), k) for k, p in plain.items() for m in re.finditer(p, text) if is_sound(k, m[0])]
        assert pattern_spans(text) == sorted(want, key=lambda s: (s[0], list(plain).index(s[2])))


def test_benchmark_copies_and_paraphrases_are_found(spark):
    rng = random.Random(2)
    vocabulary = [f"term{i}" for i in range(3000)]
    items = [rng.choices(vocabulary, k=rng.randint(15, 60)) for _ in range(50)]
    docs = []
    for i in range(200):
        text = rng.choices(vocabulary, k=rng.randint(1, 400))
        if i < 50:
            at = rng.randint(0, len(text))
            told = [w if i % 2 or k % 7 else "changed" for k, w in enumerate(items[i])]
            text[at:at] = told
        docs.append((i, " ".join(text)))
    docs += [(900, None), (901, "")]
    benchmark = spark.createDataFrame([*((i, " ".join(w)) for i, w in enumerate(items)), (99, None), (98, "short")], "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_benchmark_passages(spark, table, benchmark).collect()} == {(i, i) for i in range(50)}
    assert find_benchmark_passages(spark, table, benchmark.limit(0)).count() == 0


def planted(spark, items, around, seed=5):
    """Tables of one text per listed item, which holds it between other words, and of the items."""
    rng = random.Random(seed)
    texts = [(i, " ".join([*rng.choices(around, k=90), *item, *rng.choices(around, k=90)])) for i, item in enumerate(items)]
    return spark.createDataFrame(texts, "doc_id long, text string")


def test_short_passages_are_found_among_words_that_the_benchmark_lacks(spark):
    rng = random.Random(6)
    items = [rng.choices([f"term{i}" for i in range(60)], k=8) for _ in range(100)]
    docs = planted(spark, items, [f"other{i}" for i in range(5000)])
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_passages(spark, docs, benchmark).collect()}
    assert found >= {(i, i) for i in range(100)}


def test_no_copy_is_lost_in_a_full_block_of_items(spark):
    rng = random.Random(7)
    vocabulary = [f"term{int(1.002 ** i)}x{i % 9}" for i in range(5000)]
    items = [rng.choices(vocabulary, k=rng.randint(8, 60)) for _ in range(BLOCK_ITEMS)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = find_benchmark_passages(spark, planted(spark, items[:300], vocabulary), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} >= {(i, i) for i in range(300)}


def test_every_benchmark_text_is_searched_whatever_its_id_and_length(spark):
    items = [[f"term{i}x{k}" for k in range(n)] for i, n in enumerate([20, 20, 20, 1, 3, 7])]
    ids = [None, 5, 5, 6, 7, 8]
    rows = [(i, " ".join(w)) for i, w in zip(ids, items)]
    benchmark = spark.createDataFrame([*rows, rows[0], (9, rows[1][1]), (10, " ")], "item_id long, text string")
    torn = [*items, ["term4x0", "term4x2", "term4x1"], items[5][:6]]
    found = find_benchmark_passages(spark, planted(spark, torn, [f"other{i}" for i in range(500)]), benchmark).collect()
    assert Counter((r.doc_id, r.item_id) for r in found) == Counter([*enumerate(ids), (1, 9)])


def test_common_subsequence_equals_the_table_method():
    rng = np.random.default_rng(3)
    for _ in range(50):
        a, b = rng.integers(0, 6, rng.integers(1, 30)), rng.integers(0, 6, rng.integers(0, 30))
        table = np.zeros((len(a) + 1, len(b) + 1), dtype=int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert common_subsequence(a, b) == table[-1, -1]


def test_every_part_learns_the_sums_of_its_keys(spark):
    rng = np.random.default_rng(9)
    pool = np.append(rng.integers(0, 2**64, 300, dtype=np.uint64), np.array([0, 2**64 - 1], dtype=np.uint64))
    parts = [np.unique(rng.choice(pool, 200)) for _ in range(5)]
    numbers = [rng.integers(0, 10 ** (i + 1), len(keys)) for i, keys in enumerate(parts)]
    rows = [row for i, keys in enumerate(parts) for row in sent(i, 0, 7, keys, numbers[i], numbers[i] / 4)]
    told = totals(spark, spark.createDataFrame(rows, SCHEMA), (0,), "sums")
    want = Counter()
    for keys, n in zip(parts, numbers):
        want.update(dict(zip(keys.tolist(), n.tolist())))
    for i, keys in enumerate(parts):
        n, gain = received(told.filter(F.col("part") == i).toArrow(), 0, 7, keys)
        assert n.tolist() == [want[k] for k in keys.tolist()] and gain.tolist() == [want[k] / 4 for k in keys.tolist()]
