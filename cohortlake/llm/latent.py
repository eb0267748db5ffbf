"""Benchmark passages in documents: retrieval in latent space and by rare words, then an ordered comparison.

A randomised singular value decomposition of the benchmark's TF-IDF passages gives every word a place in a small
latent space. Windows of a document that lie close to a passage there are compared with its item by the longest
common subsequence of words; that finds items told in other words. A copy has most of an item's words, so
it must have some of the rarest of them close together, and every such place is compared, too. Thus no copy is
lost, whatever the size of corpus and benchmark.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.components import stored
from cohortlake.llm.hashing import hashed_words

#: Words of a window, and from one window to the next.
WINDOW, STRIDE = 32, 16
DIMENSIONS = 256
OVERSAMPLED = 32
#: Items compared at a time; a larger benchmark takes several passes over the documents.
BLOCK_ITEMS = 4096
#: Shorter items are found only whole, word by word.
MIN_ITEM_WORDS = 8
#: Share of an item's words found in order that proves a copy, and that suffices if the answer is there too.
COPIED, PARAPHRASED = 0.8, 0.5
#: Share that suffices near a window as close as ``MIN_COSINE`` to the item in latent space.
RETOLD, MIN_COSINE = 0.6, 0.7
ANSWER_WORDS = 6
#: Words that a document may have between those of an item.
INSERTED = 16
#: Rare words that must lie close together before a place is compared.
TOGETHER = 3
#: Words that occur in a larger share of the documents say nothing about a topic, and have no place in latent space.
COMMON = 0.1
#: Rare words and windows looked at together in a task, which bounds its memory.
HITS, WINDOWS = 1 << 20, 1 << 11


def passages(words: np.ndarray) -> list[np.ndarray]:
    """Windows of a text's words that cover it; the last one ends with the text."""
    starts = [*range(0, max(1, len(words) - WINDOW), STRIDE), max(0, len(words) - WINDOW)]
    return [words[s : s + WINDOW] for s in dict.fromkeys(starts)]


@dataclass
class Keys:
    """Rare words by which items are found: group g belongs to item ``owners[g]`` and needs ``needed[g]`` of its words.

    Key i is the word ``words[i]`` of the vocabulary in group ``groups[i]``; groups ascend.
    """

    words: np.ndarray
    groups: np.ndarray
    owners: np.ndarray
    needed: np.ndarray
    spans: np.ndarray


@dataclass
class Index:
    """A block of items, the keys to find them, and their place in latent space.

    Word i of ``vocabulary`` lies at ``places[i]``, weighted, if it is ``placed``. Item k is called ``names[k]``.
    """

    items: list[np.ndarray]
    names: list[list[int | None]]
    vocabulary: np.ndarray
    placed: np.ndarray
    places: np.ndarray
    passages: np.ndarray
    owners: np.ndarray
    keys: Keys


def least_common(words: int, share: float) -> int:
    """Smallest number of words that is at least a share of all."""
    return next(n for n in range(int(share * words), words + 1) if n >= share * words)


def rare_keys(items: list[np.ndarray], vocabulary: np.ndarray, seen: np.ndarray) -> Keys:
    """Keys that no copy or paraphrase can do without.

    A match that has m of n words has at least k of any n - m + k of them; the rarest make the fewest proposals.
    """
    words, groups, owners, needed, spans = [], [], [], [], []
    for item, hashes in enumerate(items):
        at = np.searchsorted(vocabulary, hashes)
        if len(at) < MIN_ITEM_WORDS:
            parts = [(at, len(at), 1)]
        else:
            answer = at[-ANSWER_WORDS:]
            parts = [(x, least_common(len(x), COPIED), TOGETHER) for x in (at, answer)]
        for part, common, together in parts:
            rarest = part[np.argsort(seen[part], kind="stable")][: len(part) - common + together]
            keys = np.unique(rarest)
            words.append(keys)
            groups.append(np.full(len(keys), len(owners)))
            owners.append(item)
            needed.append(together)
            spans.append(len(at) + INSERTED)
    return Keys(np.concatenate(words), np.concatenate(groups), *map(np.array, (owners, needed, spans)))


def _frequencies(vocabulary) -> object:
    """(word, n): in how many of a task's texts each word of the vocabulary occurs; word -1 counts the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary.value
        seen, texts = np.zeros(len(words), dtype=np.int64), 0
        for batch in batches:
            for w in hashed_words(batch.column(0)):
                at = np.minimum(np.searchsorted(words, w.hashes), len(words) - 1)
                hit = words[at] == w.hashes
                owner = np.repeat(np.arange(w.texts), np.diff(w.bounds))
                seen += np.bincount(np.unique(owner[hit] * len(words) + at[hit]) % len(words), minlength=len(words))
                texts += w.texts
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(np.arange(len(words)), -1)), pa.array(np.append(seen, texts))], ["word", "n"]
        )

    return run


def _product(basis) -> object:
    """A task's share of A'(A basis), for its rows of the TF-IDF matrix A, as (word, vector)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        b = basis.value
        total = np.zeros_like(b)
        for batch in batches:
            for at, tfidf in zip(batch.column(0), batch.column(1)):
                at, tfidf = at.values.to_numpy(), tfidf.values.to_numpy()
                total[at] += np.outer(tfidf, tfidf @ b[at])
        used = np.flatnonzero(total.any(axis=1))
        flat = pa.array(total[used].reshape(-1))
        bounds = pa.array(np.arange(len(used) + 1) * b.shape[1], pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.ListArray.from_arrays(bounds, flat)], ["word", "vector"])

    return run


def latent_basis(spark: SparkSession, matrix: DataFrame, n_words: int, rounds: int = 2, seed: int = 1) -> np.ndarray:
    """Leading right singular vectors of a sparse matrix with rows (at array<long>, tfidf array<double>).

    A random start is multiplied by A'A where the rows lie, and made orthogonal on the driver, which holds no
    more than a vocabulary's vectors.
    """
    size = min(DIMENSIONS + OVERSAMPLED, n_words)
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((n_words, size)))[0]
    for _ in range(rounds):
        parts = matrix.mapInArrow(_product(spark.sparkContext.broadcast(basis)), "word long, vector array<double>")
        summed = parts.groupBy("word").agg(
            F.array(*[F.sum(F.col("vector")[i]) for i in range(size)]).alias("vector")
        ).toArrow()
        product = np.zeros_like(basis)
        if len(summed):
            product[summed["word"].to_numpy()] = np.array(summed["vector"].combine_chunks().flatten()).reshape(-1, size)
        basis, strengths, _ = np.linalg.svd(product, full_matrices=False)
    return basis[:, strengths > 1e-9 * strengths[0]][:, :DIMENSIONS]


def build_index(
    spark: SparkSession, texts: DataFrame, items: list[np.ndarray], names: list[list[int | None]]
) -> Index:
    """Find the keys of a block of items and place it in latent space; word weights come from all documents."""
    vocabulary = np.unique(np.concatenate(items))
    counted = texts.mapInArrow(_frequencies(spark.sparkContext.broadcast(vocabulary)), "word long, n long").groupBy(
        "word"
    ).agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(len(vocabulary) + 1)
    seen[counted["word"].to_numpy()] = counted["n"].to_numpy()
    weights = np.log((seen[-1] + 1) / (seen[:-1] + 0.5))
    placed = seen[:-1] <= max(1, COMMON * seen[-1])
    weights[~placed] = 0
    rows, owners = [], []
    for item, words in enumerate(items):
        for passage in passages(words):
            at, n = np.unique(np.searchsorted(vocabulary, passage), return_counts=True)
            tfidf = n * weights[at]
            if tfidf.any():
                rows.append((at.tolist(), (tfidf / np.linalg.norm(tfidf)).tolist()))
                owners.append(item)
    matrix = spark.createDataFrame(rows, "at array<long>, tfidf array<double>")
    basis = latent_basis(spark, matrix, len(vocabulary))
    near = np.array([np.array(t) @ basis[at] for at, t in rows]).reshape(len(rows), basis.shape[1])
    near /= np.maximum(np.linalg.norm(near, axis=1), 1e-9)[:, None]
    return Index(
        items, names, vocabulary, placed, (weights[:, None] * basis).astype(np.float32), near.astype(np.float32),
        np.array(owners, dtype=int), rare_keys(items, vocabulary, seen),
    )


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with the rows of its table as bits of one integer."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        if hit := row & places.get(word, 0):
            row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def _around(at: int, item_words: int) -> slice:
    """The words of a text that can belong to an item around word ``at``."""
    reach = item_words + INSERTED
    return slice(max(0, at - reach), at + reach)


def confirmed_overlap(item: np.ndarray, words: np.ndarray, at: int, close: bool = False) -> float:
    """Share of the item's words that a document has in order around a word, or 0 if that proves nothing.

    Less proves a match where the words are ``close`` to the item in latent space.
    """
    near = words[_around(at, len(item))]
    if len(item) < MIN_ITEM_WORDS:
        whole = np.lib.stride_tricks.sliding_window_view(near, len(item)) if len(near) >= len(item) else near[:0, None]
        return float((whole == item).all(axis=1).any())
    share = common_subsequence(item, near) / len(item)
    if share >= (RETOLD if close else COPIED):
        return share
    answer = item[-ANSWER_WORDS:]
    found = share >= PARAPHRASED and common_subsequence(answer, near) >= COPIED * len(answer)
    return share if found else 0.0


def _search(index) -> object:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x: Index = index.value
        distinct = [frozenset(item.tolist()) for item in x.items]
        for batch in batches:
            ids = batch.column(0)
            for w in hashed_words(batch.column(1)):
                found: dict[tuple[int, int], tuple[float, int]] = {}
                entries = np.minimum(np.searchsorted(x.vocabulary, w.hashes), len(x.vocabulary) - 1)
                known = x.vocabulary[entries] == w.hashes
                places = chain(_proposed(x, entries, known, w.bounds), _retrieved(x, entries, known, w.bounds))
                for text, at, item, close in places:
                    best = found.get((text, item), (0.0,))[0]
                    words = w.hashes[w.bounds[text] : w.bounds[text + 1]]
                    missing = distinct[item].difference(words[_around(at, len(x.items[item]))].tolist())
                    if best < 1 and len(x.items[item]) - len(missing) >= PARAPHRASED * len(x.items[item]):
                        share = confirmed_overlap(x.items[item], words, at, close)
                        if share > best:
                            found[text, item] = (share, at)
                rows = [
                    (ids[w.first + t].as_py(), name, share, _cosine(x, i, w.hashes[w.bounds[t] : w.bounds[t + 1]], at), at)
                    for (t, i), (share, at) in found.items() for name in x.names[i]
                ]
                columns = list(zip(*rows)) or [()] * 5
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)], ["id", "item_id", "overlap", "cosine", "word"]
                )

    return run


Place = tuple[int, int, int, bool]


def _retrieved(x: Index, at: np.ndarray, known: np.ndarray, bounds: np.ndarray) -> Iterator[Place]:
    """(text, word, item, True) for every window of words that lies close to one of the item's passages.

    Word i is number ``at[i]`` of the vocabulary if it is ``known``.
    A window needs at least ``TOGETHER`` words that have a place. Windows may reach from one text into the
    next; the comparison that follows keeps to one text.
    """
    placed = np.flatnonzero(known & x.placed[at])
    n = np.bincount(placed // STRIDE, minlength=len(at) // STRIDE + 2)
    ends = np.cumsum(n)
    windows = np.flatnonzero(n[:-1] + n[1:] >= TOGETHER)
    for these in np.split(windows, range(WINDOWS, len(windows), WINDOWS)):
        if not len(these):
            continue
        sums = np.zeros((these[-1] - these[0] + 2, x.places.shape[1]), dtype=np.float32)
        blocks = np.union1d(these, these + 1)
        for size in range(1, STRIDE + 1):
            alike = blocks[n[blocks] == size]
            inside = placed[(ends[alike] - size)[:, None] + np.arange(size)]
            sums[alike - these[0]] = x.places[at[inside]].sum(axis=1)
        places = sums[these - these[0]] + sums[these - these[0] + 1]
        places /= np.maximum(np.linalg.norm(places, axis=1), 1e-9)[:, None]
        row, passage = np.nonzero(places @ x.passages.T >= MIN_COSINE)
        middle = np.minimum(these[row] * STRIDE + WINDOW // 2, len(at) - 1)
        text = np.searchsorted(bounds, middle, side="right") - 1
        yield from zip(text.tolist(), (middle - bounds[text]).tolist(), x.owners[passage].tolist(), repeat(True))


def _proposed(x: Index, at: np.ndarray, known: np.ndarray, bounds: np.ndarray) -> Iterator[Place]:
    """(text, word, item, False) wherever a text has enough of an item's rare words close together."""
    keys = x.keys
    wanted = np.zeros(len(x.vocabulary), dtype=bool)
    wanted[keys.words] = True
    places = np.flatnonzero(known & wanted[at])
    places = places[np.argsort(at[places], kind="stable")]
    first = np.searchsorted(at[places], np.arange(len(x.vocabulary) + 1))
    sizes = np.diff(first)[keys.words]
    per_group = np.bincount(keys.groups, weights=sizes, minlength=len(keys.owners))
    part = (np.cumsum(per_group) // HITS)[keys.groups]
    for these in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
        n = sizes[these]
        inside = np.repeat(first[keys.words[these]] - np.cumsum(n) + n, n) + np.arange(n.sum())
        hits = np.sort(np.repeat(keys.groups[these], n) * len(at) + places[inside])
        group, word = np.divmod(hits, max(len(at), 1))
        text = np.searchsorted(bounds, word, side="right") - 1
        last = np.arange(len(hits)) + keys.needed[group] - 1
        close = np.flatnonzero(last < len(hits))
        last = last[close]
        close = close[
            (group[last] == group[close]) & (text[last] == text[close]) & (word[last] - word[close] < keys.spans[group[close]])
        ]
        yield from zip(text[close].tolist(), (word - bounds[text])[close].tolist(), keys.owners[group[close]].tolist(), repeat(False))


def _cosine(x: Index, item: int, words: np.ndarray, at: int) -> float:
    """How close the words around a place lie to the nearest passage of an item in latent space; 0 if none has a place."""
    near = words[max(0, at - WINDOW // 2) : at + WINDOW // 2]
    known = np.searchsorted(x.vocabulary, near[np.isin(near, x.vocabulary)])
    place = x.places[known].sum(axis=0)
    return float((x.passages[x.owners == item] @ place).max(initial=0) / max(np.linalg.norm(place), 1e-9))


def find_benchmark_passages(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, item_id, overlap, cosine, word): each document with a benchmark item in it, once per item.

    ``overlap`` is the share of the item's words that the document has in order, near its word number ``word``.
    Items of fewer than 8 words are found only whole, so an item of one word is found wherever that word is. Items
    with equal texts are found together; different texts under one item_id, or under none, are searched and
    reported each. Null texts hold nothing; an empty benchmark gives no rows.
    The benchmark is taken in blocks, so memory stays bounded; each block is compared with all documents.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    items = benchmark.select(F.struct(F.col("item_id").cast("long").alias("item_id")).alias("name"), F.col("text").cast("string"))
    items = stored(spark, items.dropna(subset="text").groupBy("text").agg(F.collect_set("name").alias("names")), "benchmark")
    blocks = math.ceil(items.count() / BLOCK_ITEMS)
    found = spark.createDataFrame([], "id long, item_id long, overlap double, cosine double, word long")
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        names = [[name["item_id"] for name in listed] for listed in rows["names"].to_pylist()]
        listed = [
            (w.hashes[w.bounds[i] : w.bounds[i + 1]], names[w.first + i])
            for w in hashed_words(rows["text"].combine_chunks()) for i in range(w.texts) if w.bounds[i] < w.bounds[i + 1]
        ]
        if listed:
            index = spark.sparkContext.broadcast(build_index(spark, texts.select("text"), *map(list, zip(*listed))))
            found = found.union(texts.mapInArrow(_search(index), found.schema))
    return found.withColumnRenamed("id", id_column)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, all columns as they were; rows without an id stay."""
    leaked = find_benchmark_passages(spark, docs, benchmark).select("doc_id").dropna().distinct()
    return docs.join(leaked, "doc_id", "left_anti")
