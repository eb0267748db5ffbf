"""Repair of conversation structure: the cheapest edits that leave a conversation of well-formed, alternating turns.

A conversation is sound when it is empty, or an optional system turn is followed by one or more pairs of a user
and an assistant turn. Finding the cheapest edits is a shortest path over the turns, from the last to the first,
with one cost for each role that may come before. The turns are cut into chunks that are worked on in parallel:
each starts from all cost vectors that can come out of the chunk after it. Two vectors that differ by a
constant lead to the same edits, so these runs soon become one. What is left per chunk is a small table, and
stitching the tables tells every chunk which run was the right one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.components import stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: Turns per chunk, and bytes of repaired text that are joined before they are passed on.
CHUNK_BITS, PIECE_BYTES = 12, 1 << 20
SPACE = " \t\n\x0b\f\r"

# What the repaired turns so far end with.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = (USER, USER, ASSISTANT, USER)
_KEPT = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "-": {}}
_ROLE = {USER: "user", ASSISTANT: "assistant"}
#: A turn is coded by its role's initial and its fault.
INITIALS, FAULTS = "sua-", " bdt"
CODES = "ABCDEFGHIJKLMNOP"
#: Edits of one turn; small letters insert a turn before it, the last two follow the last turn.
AUDIT = str.maketrans({"K": "K", "U": "R", "A": "R", "D": "D", "k": "IK", "u": "IR", "a": "IR", "v": "I", "w": "I"})
_END = ("", "vw", "w", "")


def _options(code: str, after: tuple[int, ...], state: int) -> list[tuple[int, str, int]]:
    """(cost to the end, edit, next state) of a turn's edits other than deletion, without an insertion before it."""
    initial, fault = INITIALS[CODES.index(code) % 4], FAULTS[CODES.index(code) // 4]
    if fault in "bd":
        return []
    extra, found = TRUNCATED * (fault == "t"), []
    if state in _KEPT[initial]:
        found.append((KEEP + extra + after[_KEPT[initial][state]], "K", _KEPT[initial][state]))
    role = _NEXT[state]
    return [*found, (REROLE + extra + after[role], _ROLE[role][0].upper(), role)]


def _edits(code: str, after: tuple[int, ...], state: int) -> tuple[int, str, int]:
    """The cheapest edits of a turn, of equally cheap ones those whose letters come first: D, I, K, R."""
    ways = [(DELETE + after[state], "D", "D", state)]
    ways += [(cost, edit.translate(AUDIT), edit, to) for cost, edit, to in _options(code, after, state)]
    ways += [
        (INSERT + cost, edit.lower().translate(AUDIT), edit.lower(), to)
        for cost, edit, to in _options(code, after, _NEXT[state])
    ]
    cost, _, edit, to = min(ways)
    return cost, edit, to


def _table() -> tuple[list[dict[str, int]], list[dict[str, tuple[tuple[str, int], ...]]]]:
    """For every cost vector that can occur, up to a constant, and every code: the vector before the turn, and the edits.

    The first vector is that after the last turn.
    """
    vectors, before, edits = [tuple(INSERT * len(_END[s]) for s in range(4))], [], []
    for vector in vectors:
        steps, chosen = {}, {}
        for code in CODES:
            found = [_edits(code, vector, state) for state in range(4)]
            least = min(cost for cost, _, _ in found)
            reached = tuple(cost - least for cost, _, _ in found)
            if reached not in vectors:
                vectors.append(reached)
            steps[code], chosen[code] = vectors.index(reached), tuple((edit, to) for _, edit, to in found)
        before.append(steps)
        edits.append(chosen)
    return before, edits


BEFORE, EDITS = _table()


@lru_cache(maxsize=100_000)
def crossing(codes: str) -> bytes:
    """For each cost vector after a chunk: the vector before it, and what each of the four states becomes in it.

    All vectors are followed backwards until they are the same, which is the case after a few turns. From there on
    one run serves for all.
    """
    runs, open_turns, at = list(range(len(BEFORE))), [], len(codes)
    while at and len(set(runs)) > 1:
        at -= 1
        open_turns.append(runs)
        runs = [BEFORE[v][codes[at]] for v in runs]
    settled, shared = runs[0], []
    for code in reversed(codes[:at]):
        shared.append(settled)
        settled = BEFORE[settled][code]
    states = list(range(4))
    for code, vector in zip(codes, reversed(shared)):
        states = [EDITS[vector][code][s][1] for s in states]
    found = bytearray()
    for after in range(len(BEFORE)):
        own = states
        for code, vectors in zip(codes[at:], reversed(open_turns)):
            own = [EDITS[vectors[after]][code][s][1] for s in own]
        found += bytes([settled if at else runs[after], *own])
    return bytes(found)


@lru_cache(maxsize=100_000)
def chunk_edits(codes: str, after: int, state: int) -> tuple[str, int]:
    """The edits of a chunk's turns, one letter each, and the state after them, given what lies on either side."""
    vectors = []
    for code in reversed(codes):
        vectors.append(after)
        after = BEFORE[after][code]
    found = []
    for code, vector in zip(codes, reversed(vectors)):
        edit, state = EDITS[vector][code][state]
        found.append(edit)
    return "".join(found), state


def _illegal(codes: str) -> int:
    """Neighbours whose roles may not follow each other."""
    initials = [INITIALS[CODES.index(c) % 4] for c in codes]
    return sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(initials, initials[1:]))


def _cross(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = batch.column("codes").to_pylist()
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([crossing(c) for c in codes], pa.binary())], [*batch.schema.names, "crossing"]
        )


def _stitch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk over a conversation's chunks: from the last to the first for the costs, and back for the states."""
    for batch in batches:
        found = []
        for conversation, chunks in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            after, sides = 0, []
            for c in reversed(chunks):
                sides.append(after)
                after = c["crossing"][5 * after]
            state, before = NOTHING, ""
            for c, side in zip(chunks, reversed(sides)):
                found.append((conversation, c["chunk"], side, state, before, c is chunks[-1], len(chunks) == 1))
                state, before = c["crossing"][5 * side + 1 + state], c["last"]
        yield pa.RecordBatch.from_pylist([dict(zip(_STITCHED.names, row)) for row in found], _STITCHED)


_STITCHED = pa.schema([
    ("conv_id", pa.int64()), ("chunk", pa.int64()), ("after", pa.int32()), ("state", pa.int32()), ("before", pa.string()),
    ("closes", pa.bool_()), ("whole", pa.bool_()),
])


def _decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of every chunk, with the closing insertions after the last one, and what they amount to."""
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            codes = row["codes"]
            edits, state = chunk_edits(codes, row["after"], row["state"])
            left = sum(e != "D" and FAULTS[CODES.index(c) // 4] == "t" for c, e in zip(codes, edits))
            edits += _END[state] if row["closes"] else ""
            audit = edits.translate(AUDIT)
            faults = [sum(FAULTS[CODES.index(c) // 4] == kind for c in codes) for kind in "bdt"]
            cost = DELETE * audit.count("D") + REROLE * audit.count("R") + INSERT * audit.count("I") + TRUNCATED * left
            found.append((row["conv_id"], row["chunk"], edits, row["whole"], *faults, _illegal(row["before"] + codes), cost, audit))
        yield pa.RecordBatch.from_pylist([dict(zip(_DECIDED.names, row)) for row in found], _DECIDED)


_COUNTS = ["blank", "duplicate", "truncated", "illegal", "cost"]
_DECIDED = pa.schema([
    ("conv_id", pa.int64()), ("chunk", pa.int64()), ("edits", pa.string()), ("whole", pa.bool_()),
    *[(c, pa.int64()) for c in _COUNTS], ("audit", pa.string()),
])
_DECIDED_SPARK = f"conv_id long, chunk long, edits string, whole boolean, {', '.join(f'{c} long' for c in _COUNTS)}, audit string"


def _repaired_lines(edit: str, role: str | None, text: str | None) -> list[str]:
    """The lines that a turn becomes: perhaps one for a turn inserted before it, and its own."""
    own = {"u": "user", "a": "assistant"}.get(edit.lower(), role)
    inserted = "assistant:" if own.startswith("u") else "user:"
    return [*([inserted] if edit.islower() else []), f"{own}:{text}"]


def _write_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired text of chunks that arrive in order, each led by its edits: a digest where the chunk is all, else pieces.

    One conversation's text is hashed from start to end, so only its pieces can be made in parallel.
    """
    chunk, edits, whole, number, lines, size = None, iter(""), True, 0, [], 0

    def passed_on(last: bool) -> Iterator[pa.RecordBatch]:
        data = "\n".join(lines).encode()
        digest = hashlib.sha256(data).hexdigest() if whole and last and not number else None
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": chunk[0], "chunk": chunk[1], "piece": number, "data": None if digest else data, "digest": digest}], _PIECES
        )

    def closed() -> Iterator[pa.RecordBatch]:
        if chunk is not None:
            lines.extend({"v": "user:", "w": "assistant:"}[e] for e in edits)
            yield from passed_on(True)

    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            for row in batch.slice(at, 500).to_pylist():
                if row["edits"] is not None:
                    yield from closed()
                    chunk, edits, whole = (row["conv_id"], row["chunk"]), iter(row["edits"]), row["whole"]
                    number, size = 0, 0
                    lines.clear()
                    continue
                if (edit := next(edits)) != "D":
                    lines.extend(_repaired_lines(edit, row["role"], row["text"]))
                    size += len(row["text"])
                if size > PIECE_BYTES:
                    yield from passed_on(False)
                    number, size = number + 1, 0
                    lines.clear()
    yield from closed()


_PIECES = pa.schema([("conv_id", pa.int64()), ("chunk", pa.int64()), ("piece", pa.int64()), ("data", pa.binary()), ("digest", pa.string())])


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's pieces, which arrive in order and are read one at a time."""
    conversation, digest, begun = None, hashlib.sha256(), False
    for batch in batches:
        for one, data in zip(batch.column("conv_id").to_pylist(), batch.column("data")):
            if one != conversation:
                if conversation is not None:
                    yield pa.RecordBatch.from_pydict({"conv_id": [conversation], "digest": [digest.hexdigest()]})
                conversation, digest, begun = one, hashlib.sha256(), False
            if data := data.as_py():
                digest.update(b"\n" * begun + data)
                begun = True
    if conversation is not None:
        yield pa.RecordBatch.from_pydict({"conv_id": [conversation], "digest": [digest.hexdigest()]})


def _code(repeated: Column) -> Column:
    """The code of a turn; its first fault counts."""
    seen = F.rtrim("text", F.lit(SPACE))
    fault = F.when(seen == "", 1).when(repeated, 2).when(F.right(seen, F.lit(1)).isin(".", "!", "?"), 0).otherwise(3)
    initial = F.substring("role", 1, 1)
    place = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return F.substring(F.lit(CODES), fault * 4 + place + 1, F.lit(1))


def repair_conversations(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cheapest edits that repair it, their cost and a digest of the result.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by number, those without one first; turns with the
    same number by role and text. A turn's first fault counts: blank, duplicate (role and text seen earlier in
    the conversation) or truncated (no full stop, exclamation or question mark at the end). Blank and duplicate turns
    must go (cost 3); others can be kept, be given the role user or assistant (2), or go, and an empty turn can be
    inserted (2). A truncated turn that stays costs 1 more. Of equally cheap repairs the one whose ``audit``, a
    letter per edit, sorts first is taken. ``gaps`` counts the missing turn numbers and ``illegal`` the neighbours
    whose roles may not follow each other. A null role or text counts as one blank. Rows without conv_id belong to no
    conversation. No conversation is ever held in one task, however long: only its repaired text is hashed in one.
    """
    known = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")],
    ).withColumn("arrival", F.monotonically_increasing_id())
    # Copies of one turn are told apart by their arrival, so that many of them need not share a task.
    order = ["conv_id", "turn", "role", F.substring("text", 1, 64), F.xxhash64("text"), "arrival"]
    placed = stored(spark, known.repartitionByRange(*order).sortWithinPartitions(*order).drop("arrival").withColumn(
        "place", F.monotonically_increasing_id()
    ).withColumn("chunk", F.shiftright("place", CHUNK_BITS)), "turns")

    first = placed.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    coded = placed.join(first, "place", "left").select("conv_id", "chunk", "place", _code(F.col("first").isNull()).alias("code"))
    chunks = coded.groupBy("conv_id", "chunk").agg(F.array_sort(F.collect_list(F.struct("place", "code")))["code"].alias("codes"))
    crossed = stored(spark, chunks.select("conv_id", "chunk", F.array_join("codes", "").alias("codes")).mapInArrow(
        _cross, "conv_id long, chunk long, codes string, crossing binary"
    ), "crossings")
    sides = crossed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("chunk", "crossing", F.right("codes", F.lit(1)).alias("last")))).alias("chunks")
    ).mapInArrow(_stitch, "conv_id long, chunk long, after int, state int, before string, closes boolean, whole boolean")
    decided = stored(spark, crossed.drop("crossing").join(sides, ["conv_id", "chunk"]).mapInArrow(_decide, _DECIDED_SPARK), "edits")

    leads = decided.select("conv_id", "chunk", F.lit(-1).cast("long").alias("place"), "edits", "whole")
    pieces = stored(spark, placed.select("conv_id", "chunk", "place", "role", "text").unionByName(leads, True).repartition(
        "conv_id", "chunk"
    ).sortWithinPartitions("conv_id", "chunk", "place").mapInArrow(
        _write_out, "conv_id long, chunk long, piece long, data binary, digest string"
    ), "repaired")
    digests = pieces.filter("digest is not null").select("conv_id", "digest").union(
        pieces.filter("digest is null").repartition("conv_id").sortWithinPartitions("conv_id", "chunk", "piece").select(
            "conv_id", "data"
        ).mapInArrow(_hash_pieces, "conv_id long, digest string")
    )
    gaps = placed.groupBy("conv_id", "turn").agg(F.count("*")).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")
    )
    totals = decided.groupBy("conv_id").agg(
        *[F.sum(c).alias(c) for c in _COUNTS],
        F.array_join(F.array_sort(F.collect_list(F.struct("chunk", "audit")))["audit"], "").alias("audit"),
    )
    return totals.join(gaps, "conv_id").join(digests, "conv_id").select(
        "conv_id", "gaps", *_COUNTS, "audit", F.col("digest").alias("repaired_sha256")
    )
