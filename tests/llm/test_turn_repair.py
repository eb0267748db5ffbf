"""Repair of conversations against a search over all edits, on made-up chats and with very short chunks."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from cohortlake.llm import turn_repair
from cohortlake.llm.turn_repair import repair_conversations

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
SCHEMA = "conv_id long, turn int, role string, text string, digest string, chunk string"


def cheapest(rows):
    """(faults, cost, audit, repaired text) of one conversation by trying every edit in order of cost."""
    seen, faults = set(), []
    for role, text in rows:
        shown = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("b" if not shown else "d" if (role, text) in seen else "t" if shown[-1] not in ".!?" else " ")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, lines = heapq.heappop(queue)
        if i == len(rows) and last in ("", "a"):
            return faults, cost, audit, "\n".join(lines)
        if (i, last) in done:
            continue
        done.add((i, last))
        users = [r for r in ("user", "assistant") if r[0] in FOLLOWS[last]]
        queue_up = [(cost + 2, audit + "I", i, r[0], (*lines, f"{r}:")) for r in users]
        if i < len(rows):
            role, text = rows[i]
            queue_up.append((cost + 3, audit + "D", i + 1, last, lines))
            if faults[i] not in "bd":
                paid = cost + (faults[i] == "t")
                queue_up += [(paid + 2, audit + "R", i + 1, r[0], (*lines, f"{r}:{text}")) for r in users]
                if role[:1] and role[:1] in FOLLOWS[last]:
                    queue_up.append((paid, audit + "K", i + 1, role[0], (*lines, f"{role}:{text}")))
        for step in queue_up:
            heapq.heappush(queue, step)


def made_up_turns(seed):
    """Invented conversations with all kinds of faults, some long, some of one role only."""
    draw = random.Random(seed)
    rows = []
    for conversation in range(120):
        roles = draw.choice([["user", "assistant"], ["user"], ["assistant"], ["user", "assistant", "system", "tool", None]])
        for k in range(draw.choice([1, 2, 5, 9, 40])):
            turn = draw.choice([None, k, k, k, k, k, k + 1])
            text = draw.choice(["Yes.", "No", " ", "", None, f"Turn {k}.", f"Turn {k}!", f"Text {k}? \n", f"Cut {k}"])
            rows.append((conversation, turn, draw.choice(roles), text, "x", "y"))
    return rows


@pytest.mark.parametrize("chunk_bits, piece_bytes", [(12, 1 << 20), (2, 10)])
def test_repairs_are_the_cheapest(spark, monkeypatch, chunk_bits, piece_bytes):
    monkeypatch.setattr(turn_repair, "CHUNK_BITS", chunk_bits)
    monkeypatch.setattr(turn_repair, "PIECE_BYTES", piece_bytes)
    rows = made_up_turns(chunk_bits)
    chats = defaultdict(list)
    for conversation, turn, role, text, *_ in rows:
        chats[conversation].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    want = {}
    for conversation, turns in chats.items():
        turns.sort()
        faults, cost, audit, repaired = cheapest([t[2:] for t in turns])
        numbers = {t[1] for t in turns if t[0]}
        want[conversation] = (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in "bdt"),
            sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
            cost, audit, hashlib.sha256(repaired.encode()).hexdigest(),
        )
    got = {r[0]: tuple(r)[1:] for r in repair_conversations(spark, spark.createDataFrame([*rows, (None, 1, "user", "Hi.", "", "")], SCHEMA)).collect()}
    assert got == want


def test_many_copies_and_no_rows(spark):
    copies = [(1, 3, "user", "Again.", "", "")] * 500 + [(1, 4, "assistant", "Fine." + " " * 100_000, "", "")]
    row = repair_conversations(spark, spark.createDataFrame(copies, SCHEMA)).first()
    assert (row["duplicate"], row["audit"], row["cost"]) == (499, "K" + "D" * 499 + "K", 3 * 499)
    assert repair_conversations(spark, spark.createDataFrame([], SCHEMA)).collect() == []


def test_chunks_agree_with_one_run():
    """Crossing tables of the parts of a long conversation lead to the same edits as the whole."""
    draw = random.Random(3)
    codes = "".join(draw.choice(turn_repair.CODES) for _ in range(300))
    after, state, edits, sides = 0, turn_repair.NOTHING, "", []
    parts = [codes[k : k + 7] for k in range(0, 300, 7)]
    for part in reversed(parts):
        sides.append(after)
        after = turn_repair.crossing(part)[5 * after]
    for part, side in zip(parts, reversed(sides)):
        found, to = turn_repair.chunk_edits(part, side, state)
        assert to == turn_repair.crossing(part)[5 * side + 1 + state]
        edits, state = edits + found, to
    assert (edits, state) == turn_repair.chunk_edits(codes, 0, turn_repair.NOTHING)
