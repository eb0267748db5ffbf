"""Encoding texts into the pieces of a SentencePiece model, and decoding them.

An Aho-Corasick automaton over the pieces reads every distinct word once; at each position its output links
name the pieces that end there, and each relaxes the best score of that position (Viterbi). All words of a
batch advance together in numpy.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁".encode()
NORMAL, BYTE = 1, 6
UNIGRAM = 1
UNKNOWN = -1
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 200_000
#: Longer words, in bytes, are encoded one by one.
LONG_WORD = 500
#: Bytes of text, or piece ids, that are worked on at a time.
SLICE = 1 << 19


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` of every run, one run after the other."""
    total = np.cumsum(lengths)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(starts - total + lengths, lengths)


class PieceCoder:
    """Encoder and decoder of one model, given as the bytes of its file.

    The model must take texts as they are (identity normalisation, blanks kept) and have a piece for every
    byte. Unigram models are scored by their log probabilities. Models of merges hold ranks instead,
    from which Zipf's law gives the probabilities.
    """

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.prefix = b" " if proto.normalizer_spec.add_dummy_prefix else b""
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("the model rewrites texts before it encodes them")
        pieces = [p.piece.encode().replace(MARK, b" ") for p in proto.pieces]
        kinds = np.array([p.type for p in proto.pieces])
        if (kinds == BYTE).sum() != 256:
            raise ValueError("the model has no piece for every byte")
        scores = np.array([p.score for p in proto.pieces], dtype=np.float32)
        if proto.trainer_spec.model_type != UNIGRAM:
            scores = -np.log(1 - scores) - np.log(np.log(len(scores)))
        self.byte_ids = np.flatnonzero(kinds == BYTE).astype(np.int32)
        written = [b"" if k not in (NORMAL, BYTE) else p for p, k in zip(pieces, kinds)]
        for value, i in enumerate(self.byte_ids):
            written[i] = bytes([value])
        self.written = np.frombuffer(b"".join(written), dtype=np.uint8)
        self.written_sizes = np.array([len(w) for w in written])
        self.written_starts = np.cumsum(self.written_sizes) - self.written_sizes
        normal = {pieces[i]: int(i) for i in np.flatnonzero(kinds == NORMAL)}
        self.unknown_score = np.float32(min(scores[i] for i in normal.values()) - UNKNOWN_PENALTY)
        self._build(normal, scores)
        self.segments = re.compile(rb"\n| *[^ \n]+| +" if not any(b"\n" in p for p in normal) else rb" *[^ ]+| +")
        if any(re.search(rb"[^ ] ", p) for p in normal):
            self.segments = re.compile(rb"(?s).+")
        self._forget()

    def _build(self, normal: dict[bytes, int], scores: np.ndarray) -> None:
        children: list[dict[int, int]] = [{}]
        piece, depth = [UNKNOWN], [0]
        for text, i in normal.items():
            state = 0
            for value in text:
                if value not in children[state]:
                    children[state][value] = len(children)
                    children.append({})
                    piece.append(UNKNOWN)
                    depth.append(depth[state] + 1)
                state = children[state][value]
            piece[state] = i
        self.step = np.zeros((len(children), 256), dtype=np.int32)
        fail, link = [0] * len(children), [0] * len(children)
        queue = deque([0])
        while queue:
            state = queue.popleft()
            if state:
                self.step[state] = self.step[fail[state]]
            for value, child in children[state].items():
                fail[child] = int(self.step[fail[state], value]) if state else 0
                link[child] = fail[child] if piece[fail[child]] != UNKNOWN else link[fail[child]]
                queue.append(child)
            for value, child in children[state].items():
                self.step[state, value] = child
        self.piece, self.depth = np.array(piece, dtype=np.int32), np.array(depth, dtype=np.int32)
        self.link = np.array(link, dtype=np.int32)
        self.first = np.where(self.piece != UNKNOWN, np.arange(len(piece)), self.link).astype(np.int32)
        self.state_score = np.where(self.piece != UNKNOWN, scores[self.piece], 0).astype(np.float32)

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.starts = self.sizes = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.int32)

    def _best(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the best pieces of words of similar length, longest word first, and the ids per word."""
        sizes = np.array([len(w) for w in words])
        begins = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        longest, n = int(sizes[0]), len(words)
        best = np.full((longest + 1, n), -np.inf, dtype=np.float32)
        best[0] = 0
        taken = np.full((longest + 1, n), UNKNOWN, dtype=np.int32)
        width = np.ones((longest + 1, n), dtype=np.int32)
        state = np.zeros(n, dtype=np.int32)
        opened = np.zeros(n, dtype=np.int64)
        active = np.searchsorted(-sizes, -np.arange(longest), side="left")
        for t in range(longest):
            m = active[t]
            at = begins[:m] + t
            values = data[at]
            opened[:m] = np.where((values & 0xC0) != 0x80, t, opened[:m])
            state[:m] = self.step[state[:m], values]
            last = (at + 1 == begins[:m] + sizes[:m]) | ((data[np.minimum(at + 1, len(data) - 1)] & 0xC0) != 0x80)
            lone = last.copy()
            rows, out = np.arange(m), self.first[state[:m]]
            while len(rows := rows[out > 0]):
                out = out[out > 0]
                size = self.depth[out]
                score = best[t + 1 - size, rows] + self.state_score[out]
                better = score > best[t + 1, rows]
                best[t + 1, rows[better]] = score[better]
                taken[t + 1, rows[better]] = self.piece[out[better]]
                width[t + 1, rows[better]] = size[better]
                lone[rows[size == t + 1 - opened[rows]]] = False
                out = self.link[out]
            rows = np.flatnonzero(lone)
            score = best[opened[rows], rows] + self.unknown_score
            rows, score = rows[score > best[t + 1, rows]], score[score > best[t + 1, rows]]
            best[t + 1, rows] = score
            taken[t + 1, rows] = UNKNOWN
            width[t + 1, rows] = 1
        places, found, position = [], [], sizes.copy()
        rows = np.arange(n)
        while len(rows := rows[position[rows] > 0]):
            here = position[rows]
            ids = taken[here, rows]
            spelled = self.byte_ids[data[begins[rows] + here - 1]]
            found.append(np.where(ids == UNKNOWN, spelled, ids))
            places.append(rows)
            position[rows] = here - width[here, rows]
        order = np.argsort(np.concatenate(places[::-1]), kind="stable")
        return np.concatenate(found[::-1])[order], np.bincount(np.concatenate(places), minlength=n)

    def _best_of_long(self, word: bytes) -> np.ndarray:
        """Ids of the best pieces of one long word, for which a step over an array of words would not pay."""
        n, state, opened = len(word), 0, 0
        best, taken, width = [0.0] + [-np.inf] * n, [UNKNOWN] * (n + 1), [1] * (n + 1)
        step, first, link, depth, score_of = (
            x.item for x in (self.step, self.first, self.link, self.depth, self.state_score)
        )
        unknown = float(self.unknown_score)
        for end, value in enumerate(word, 1):
            if value & 0xC0 != 0x80:
                opened = end - 1
            state = step(state, value)
            lone = end == n or word[end] & 0xC0 != 0x80
            out = first(state)
            while out > 0:
                size = depth(out)
                score = best[end - size] + score_of(out)
                if score > best[end]:
                    best[end], taken[end], width[end] = score, out, size
                lone = lone and size != end - opened
                out = link(out)
            if lone and best[opened] + unknown > best[end]:
                best[end], taken[end], width[end] = best[opened] + unknown, UNKNOWN, 1
        ids, at = [], n
        while at:
            ids.append(self.byte_ids.item(word[at - 1]) if taken[at] == UNKNOWN else self.piece.item(taken[at]))
            at -= width[at]
        return np.array(ids[::-1], dtype=np.int32)

    def _learn(self, words: list[bytes]) -> None:
        """Encode words that were not seen before, in groups whose lengths differ by a factor of two at most."""
        words.sort(key=len, reverse=True)
        ids, sizes, begin = [self.ids], [self.sizes], 0
        while begin < len(words) and len(words[begin]) > LONG_WORD:
            ids.append(self._best_of_long(words[begin]))
            sizes.append(np.array([len(ids[-1])]))
            begin += 1
        while begin < len(words):
            longest, end = len(words[begin]), begin
            while end < len(words) and 2 * len(words[end]) >= longest and (end - begin) * longest < 1_000_000:
                end += 1
            found, counts = self._best(words[begin:end])
            ids.append(found)
            sizes.append(counts)
            begin = end
        for word in words:
            self.known[word] = len(self.known)
        self.ids, self.sizes = np.concatenate(ids), np.concatenate(sizes)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids per text; empty and null texts have none."""
        split = [self.segments.findall(self.prefix + t.encode().replace(MARK, b" ")) if t else [] for t in texts]
        if len(self.known) > CACHED_WORDS:
            self._forget()
        if new := {w for words in split for w in words} - self.known.keys():
            self._learn(list(new))
        known = self.known
        at = np.array([known[w] for words in split for w in words], dtype=np.int64)
        sizes = self.sizes[at]
        owner = np.repeat(np.arange(len(texts)), [len(words) for words in split])
        return self.ids[ragged(self.starts[at], sizes)], np.bincount(owner, weights=sizes, minlength=len(texts)).astype(np.int64)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts of consecutive runs of ids."""
        sizes = self.written_sizes[ids]
        data = self.written[ragged(self.written_starts[ids], sizes)]
        edges = np.concatenate([[0], np.cumsum(sizes)])[bounds]
        skip = len(self.prefix) * (np.diff(edges) > 0)
        return pa.array([data[a + s : b].tobytes().decode(errors="replace") for a, b, s in zip(edges, edges[1:], skip)])


_coders: dict[bytes, PieceCoder] = {}


def _coder(model: bytes) -> PieceCoder:
    if model not in _coders:
        _coders.clear()
        _coders[model] = PieceCoder(model)
    return _coders[model]


def _slices(column: pa.Array, sizes: np.ndarray, limit: int = SLICE) -> Iterator[slice]:
    """Runs of rows whose sizes add up to about ``limit``, at least one row each."""
    ends, row = np.cumsum(sizes), 0
    while row < len(column):
        done = ends[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield slice(row, end)
        row = end


def _mapped(docs: DataFrame, column: str, added: str, kind: str, work) -> DataFrame:
    """``docs`` with one more column, which ``work`` makes from batches of another one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, values in work(batch.column(at)):
                yield pa.RecordBatch.from_arrays([*(c[rows] for c in batch.columns), values], schema.names)

    at = docs.columns.index(column)
    schema = docs.withColumn(added, F.lit(None).cast(kind)).schema
    return docs.mapInArrow(run, schema)


def encode_pieces(docs: DataFrame, model: bytes, text_column: str = "text", ids_column: str = "piece_ids") -> DataFrame:
    """The rows with the piece ids of their text; empty and null texts get an empty list.

    Texts are encoded whole. A word of any length takes memory in proportion to its length.
    """
    def work(texts: pa.Array):
        sizes = np.array(pa.compute.fill_null(pa.compute.binary_length(texts), 0))
        for rows in _slices(texts, sizes):
            ids, counts = _coder(model).encode(texts[rows].to_pylist())
            bounds = np.concatenate([[0], np.cumsum(counts)])
            yield rows, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))

    return _mapped(docs, text_column, ids_column, "array<int>", work)


def decode_pieces(docs: DataFrame, model: bytes, ids_column: str = "piece_ids", text_column: str = "decoded") -> DataFrame:
    """The rows with the text that their piece ids stand for; a null list gives an empty text.

    Decoding an encoded text gives it back, except that U+2581, the model's own sign for a blank, becomes one.
    """
    def work(lists: pa.Array):
        sizes = np.array(pa.compute.fill_null(pa.compute.list_value_length(lists), 0))
        for rows in _slices(lists, sizes):
            ids = pa.compute.list_flatten(lists[rows]).to_numpy(zero_copy_only=False)
            yield rows, _coder(model).decode(ids, np.concatenate([[0], np.cumsum(sizes[rows])]))

    return _mapped(docs, ids_column, text_column, "string", work)


def read_model(spark: SparkSession, path: str | None = None) -> bytes:
    """The bytes of a model file in any store that Spark reads; by default the driver's own in TOKENIZER_DIR."""
    if path is None:
        with open(default_model(), "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])
