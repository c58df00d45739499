"""Benchmark passages that found their way into documents, verbatim or paraphrased.

Candidates come by two ways.  A run of words that a document shares with an
item leads straight to it, which finds verbatim copies.  Paraphrases are found
in latent spaces: the benchmark's passages, weighted by how rare their words
are in the documents, are projected by a randomised SVD to fewer dimensions
than there are passages, from sums that tasks compute apart.  Every 64-word
window of every document that reaches enough of a passage's length there is a
candidate, whatever else the window holds.  The longest common subsequence of
words decides on all of them; a looser match counts only if enough of the
passage's rarer words and of its answer stand there too.

The corpus gives the word statistics, not the space: its variance lies in
frequent words, and a space fitted to it would lose the rare words that tell
passages apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .pieces import pieces
from .words import word_lists

BLOCK = 32
# Rows that a task holds at once: of words' latent vectors, and of windows compared with the passages.
GATHERED, COMPARED = 1 << 14, 1 << 11
# The most frequent words are counted by place, which is cheaper than adding up their vectors.
COUNTED = 128
_MARKS = ".,;:!?\"'()[]"


def _coded(texts: pa.Array, vocabulary: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """The vocabulary's number of each word, -1 for others, and each text's offsets; lone marks are no words."""
    words, offsets = word_lists(texts)
    coded = words.dictionary_encode()
    bare = pc.ascii_trim(coded.dictionary, _MARKS)
    numbers = pc.fill_null(pc.index_in(bare, pa.array(list(vocabulary), pa.string())), -1)  # the vocabulary is in order of its numbers
    codes = np.where(pc.equal(bare, "").to_numpy(zero_copy_only=False), -2, numbers.to_numpy())[coded.indices.to_numpy()]
    real = codes != -2
    return codes[real], np.concatenate([[0], np.cumsum(real)])[offsets]


def _document_counts(texts: DataFrame, vocabulary: dict[str, int]) -> np.ndarray:
    """In how many texts each word of the vocabulary occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(vocabulary), "i8")
        for batch in pieces(batches, 500):
            codes, offsets = _coded(batch.column("text"), vocabulary)
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            pairs = np.unique((text * len(vocabulary) + codes)[codes >= 0])
            sums += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["word", "n"])

    rows = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(vocabulary))
    counts[rows["word"]] = rows["n"]
    return counts


def latent_space(passages: DataFrame, vocabulary: dict[str, int], weights: np.ndarray, rank: int, passes: int = 3) -> np.ndarray:
    """The leading right singular vectors of the weighted passages (column text), by randomised SVD.

    Each pass sends the basis to the tasks and sums their share of A'A times it."""
    rank = min(rank, len(vocabulary))
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((len(vocabulary), rank)))[0]
    for _ in range(passes):
        def share(batches: Iterator[pa.RecordBatch], basis=basis) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                codes, offsets = _coded(batch.column("text"), vocabulary)
                for a, b in zip(offsets[:-1], offsets[1:]):
                    words = codes[a:b]
                    row = weights[words] @ basis[words]
                    np.add.at(total, words, weights[words][:, None] * row)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])
        total = sum(np.frombuffer(r.total).reshape(basis.shape) for r in passages.mapInArrow(share, "total binary").toLocalIterator())
        basis = np.linalg.qr(total)[0]
    return basis


def common_length(left: np.ndarray, right: np.ndarray) -> int:
    """The length of the longest common subsequence; negative items match nothing."""
    places: dict[int, int] = {}
    for k, x in enumerate(left.tolist()):
        if x >= 0:
            places[x] = places.get(x, 0) | 1 << k
    full = (1 << len(left)) - 1
    state = full
    for x in right.tolist():
        hit = state & places.get(x, 0)
        state = ((state + hit) | (state - hit)) & full
    return len(left) - state.bit_count()


def _runs(codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where `length` words of the vocabulary stand in a row, and a hash of each such run."""
    known = np.concatenate([[0], np.cumsum(codes >= 0)])
    starts = np.flatnonzero(known[length:] - known[:-length] == length) if len(codes) >= length else np.zeros(0, "i8")
    hashes = np.zeros(len(starts), "u8")
    for k in range(length):
        hashes = hashes * np.uint64(0x100000001B3) + codes[starts + k].astype("u8") + np.uint64(1)
    return starts, hashes


def _seeds(items: list[np.ndarray], length: int) -> dict[int, tuple[np.ndarray, ...]]:
    """The items' runs of `length` words, or of all words of shorter items: by length, their hashes in order, items and places."""
    found: dict[int, list[tuple[np.ndarray, ...]]] = {}
    for item, words in enumerate(items):
        places, hashes = _runs(words, min(length, len(words)))
        found.setdefault(min(length, len(words)), []).append((hashes, np.full(len(places), item), places))
    joined = {n: [np.concatenate(c) for c in zip(*parts)] for n, parts in found.items()}
    return {n: tuple(c[np.argsort(columns[0], kind="stable")] for c in columns) for n, columns in joined.items()}


def _seeded(codes: np.ndarray, seeds: dict[int, tuple[np.ndarray, ...]]) -> Iterator[tuple[int, int, int]]:
    """(start of the run, item, where the item would start) for the runs that the words share with items."""
    for length, (known, items, places) in seeds.items():
        starts, hashes = _runs(codes, length)
        low, high = np.searchsorted(known, hashes), np.searchsorted(known, hashes, "right")
        n = high - low
        which = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        start = np.repeat(starts, n)
        # One run stands for all that put the item at the same place.
        once = np.unique(np.stack([items[which], start - places[which]]), axis=1, return_index=True)[1]
        yield from zip(start[once].tolist(), items[which][once].tolist(), (start - places[which])[once].tolist())


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", rank: int = 256, reach: float = 0.4,
               same: float = 0.8, alike: float = 0.5, answer_words: int = 5, part_share: float = 0.4,
               least_words: int = 8, detail: float = 0.75, block_items: int = 2000) -> DataFrame:
    """(id, item, share): documents that hold a benchmark item, and the share of its words found there in order.

    Compared word by word are places that share `least_words` words in a row
    with an item, and windows that reach the share `reach` of a passage's length
    in its latent space.  A share of `same` words counts; one of `alike` counts
    if `part_share` of the rarer half of the item's words, and of its last
    `answer_words` words, its answer, stand there in order too.  Items of fewer than `least_words` words count only where
    all of them stand in a row.  Null and empty texts match nothing.  A space has
    `detail` dimensions per passage, and `rank` at most.  Each pass over the
    documents searches about `block_items` items, so what tasks are sent stays
    bounded.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).dropna(subset=["text"]).distinct()
    blocks = max(1, -(-items.count() // block_items))
    kind, item_kind = texts.schema["id"].dataType.simpleString(), items.schema["item"].dataType.simpleString()
    schema = f"id {kind}, item {item_kind}, share double"
    found = [_search(texts, items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block), schema,
                     rank, reach, same, alike, answer_words, part_share, least_words, detail) for block in range(blocks)]
    return reduce(DataFrame.union, found).toDF(id_col, item_col, "share")


def _space(spark: SparkSession, parts: list[tuple[int, np.ndarray]], words: list[str], weights: np.ndarray,
           detail: float) -> tuple[np.ndarray, ...]:
    """A space with `detail` dimensions for each of some passages (item, words).

    Returns each word's row among the latent vectors (-1 for words of other
    passages), the vectors, the passages' own vectors, their norms and items."""
    used = np.unique(np.concatenate([c for _, c in parts]))
    row = np.full(len(words), -1, "i4")
    row[used] = np.arange(len(used))
    passages = spark.createDataFrame(pa.table({"text": [" ".join(words[i] for i in c) for _, c in parts]}))
    basis = latent_space(passages, {words[i]: k for k, i in enumerate(used)}, weights[used], math.ceil(detail * len(parts)))
    latent = (weights[used, None] * basis).astype("f4")
    targets = np.stack([latent[row[c]].sum(axis=0) for _, c in parts])
    return row, latent, targets, np.maximum(1e-6, np.linalg.norm(targets, axis=1)), np.array([k for k, _ in parts])


def _search(texts: DataFrame, items: DataFrame, schema: str, rank: int, reach: float, same: float, alike: float,
            answer_words: int, part_share: float, least_words: int, detail: float) -> DataFrame:
    held = [(r.item, r.text) for r in items.orderBy("item", "text").collect()]
    lists = [[w for w in (w.strip(_MARKS) for w in words) if w] for words in
             (word_lists(pa.array([t], pa.string()))[0].to_pylist() for _, t in held)]
    names = [item for (item, _), words in zip(held, lists) if words]
    lists = [words for words in lists if words]
    if not lists:
        return texts.where("false").select(F.from_json(F.lit("{}"), schema).alias("none")).select("none.*")
    vocabulary = {w: k for k, w in enumerate(sorted({w for words in lists for w in words}))}
    coded = [np.array([vocabulary[w] for w in words], "i4") for words in lists]
    seeds = _seeds(coded, least_words)
    counts, total = _document_counts(texts, vocabulary), max(1, texts.count())
    # No word weighs nothing: those of a passage that most documents hold are frequent too.
    weights = np.maximum(0.1, np.log((total + 1) / (counts + 1)))

    rarer = [c[weights[c] >= np.median(weights[c])] for c in coded]
    # No match lacks more of the rarer words than this leaves; most candidates do.
    marks = [frozenset(c.tolist()) for c in rarer]
    fewest = [len(m) - max((1 - part_share) * len(r), (1 - same) * len(c)) - 1e-9 for m, r, c in zip(marks, rarer, coded)]

    # Long items are compared by passages of a window's length.
    parts = [(k, c[s:s + 2 * BLOCK]) for k, c in enumerate(coded) if len(c) >= least_words
             for s in range(0, max(1, len(c) - BLOCK), 2 * BLOCK)]
    words = sorted(vocabulary)
    held_passages = int(rank / detail)
    spaces = [_space(texts.sparkSession, parts[s:s + held_passages], words, weights, detail) for s in range(0, len(parts), held_passages)]
    common = np.argsort(-counts)[:COUNTED]
    slot = np.full(len(vocabulary), -1, "i4")
    slot[common] = np.arange(len(common))
    energy = weights ** 2
    least = reach * min(energy[c].sum() / np.bincount(c).max() for _, c in parts) if parts else math.inf

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 500):
            ids = batch.column("id")
            out = [(ids[k].as_py(), names[item], share) for k, item, share in _matches(*_coded(batch.column("text"), vocabulary))]
            columns = list(zip(*out)) if out else [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], batch.schema.field("id").type),
                                              pa.array(columns[1], item_type), pa.array(columns[2], pa.float64())], ["id", "item", "share"])

    def _share(item: int, region: np.ndarray) -> float:
        """The share of the item's words that the region holds in order, 0 if that is no match."""
        if len(marks[item].intersection(region.tolist())) < fewest[item]:
            return 0.0
        target = coded[item]
        share = common_length(target, region) / len(target)
        if share >= same:
            return share
        rare = rarer[item]
        enough = share >= alike and all(common_length(part, region) >= part_share * len(part) for part in (rare, target[-answer_words:]))
        return share if enough else 0.0

    def _matches(codes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(text, item, share) of the texts of a batch that hold an item."""
        best: dict[tuple[int, int], float] = {}
        for run, item, start in _seeded(codes, seeds):
            k, size = int(np.searchsorted(offsets, run, "right")) - 1, len(coded[item])
            if best.get((k, item)) == 1.0:
                continue
            around = size // 2 if size >= least_words else 0
            region = codes[max(offsets[k], start - around):max(0, min(offsets[k + 1], start + size + around))]
            share = _share(item, region) if around else float(np.array_equal(region, coded[item]))
            if share:
                best[k, item] = max(share, best.get((k, item), 0.0))
        for k, item, region in _near(codes, offsets):
            if best.get((k, item)) != 1.0 and (share := _share(item, region)):
                best[k, item] = max(share, best.get((k, item), 0.0))
        yield from ((k, item, share) for (k, item), share in best.items())

    def _near(codes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """(text, item, words around) of the windows that lie near an item in its latent space."""
        per_text = -(-np.diff(offsets) // BLOCK)
        first = np.cumsum(per_text) - per_text
        text = np.repeat(np.arange(len(per_text)), per_text)
        position = np.arange(len(codes)) - np.repeat(offsets[:-1], np.diff(offsets))
        place = np.repeat(first, np.diff(offsets)) + position // BLOCK
        mass = np.bincount(place, np.where(codes >= 0, energy[codes], 0), len(text) + 1)
        follows = np.append(text[1:] == text[:-1], False) if len(text) else np.zeros(0, bool)
        heavy = np.flatnonzero(mass[:-1] + np.where(follows, mass[1:], 0) >= least)
        if not len(heavy):
            return
        wanted = np.zeros(len(text) + 1, bool)
        wanted[heavy] = True
        wanted[heavy[follows[heavy]] + 1] = True
        near_words = np.flatnonzero(wanted[place] & (codes >= 0))
        slots = slot[codes[near_words]]
        counted = place[near_words[slots >= 0]] * len(common) + slots[slots >= 0]
        tally = np.bincount(counted, minlength=(len(text) + 1) * len(common)).astype("f4").reshape(-1, len(common))
        hits = near_words[slots < 0]
        for row, latent, targets, norms, owner in spaces:
            own = hits[row[codes[hits]] >= 0]
            sums = tally @ np.where(row[common, None] >= 0, latent[row[common]], 0)
            for start in range(0, len(own), GATHERED):
                some = own[start:start + GATHERED]
                starts = np.flatnonzero(np.diff(place[some], prepend=-1))
                sums[place[some][starts]] += np.add.reduceat(latent[row[codes[some]]], starts, axis=0)
            for start in range(0, len(heavy), COMPARED):
                windows = heavy[start:start + COMPARED]
                near = sums[windows] + np.where(follows[windows, None], sums[windows + 1], 0)
                dots = near @ targets.T / norms
                rows, columns = np.nonzero(dots >= reach * norms)
                for block, column in zip(windows[rows].tolist(), columns.tolist()):
                    k, item = int(text[block]), int(owner[column])
                    middle, size = offsets[k] + (block - first[k]) * BLOCK, len(coded[item])
                    yield k, item, codes[max(offsets[k], middle - size):min(offsets[k + 1], middle + 2 * BLOCK + size)]

    item_type = items.limit(0).toArrow().schema.field("item").type
    return texts.mapInArrow(search, schema)
