"""Benchmark passages in documents, found by fingerprints of item-sized windows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quantfold.llm.spans import Texts, packs, window_texts, windows

SHINGLE = 5
BLOCKS, BLOCK_RADIUS = 8, 2
# Two fingerprints this close agree within BLOCK_RADIUS bits in one of their eight bytes.
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
# Long texts are searched in overlapping parts of this many words, which bounds memory.
PART_WORDS = 100_000
SCHEMA = "doc_id long, item_id long, similarity double, first_word long, n_words long"


def fingerprints(shingles: np.ndarray, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """SimHash of runs of ``counts`` shingles from ``at``: each bit is the majority of that bit over the run's hashes."""
    sums = np.zeros((len(shingles) + 1, 64), np.int32)
    np.cumsum(np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1), axis=0, out=sums[1:])
    return np.packbits(2 * (sums[at + counts] - sums[at]) > counts[:, None], axis=1).view(np.uint64).ravel()


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard of two lists of shingles, each shingle weighing its number of occurrences."""
    x, n = np.unique(a, return_counts=True)
    y, m = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    both = np.minimum(n[i], m[j]).sum()
    return both / (len(a) + len(b) - both)


class Items:
    """Benchmark items by word count, with a multi-index over the bytes of their fingerprints."""

    def __init__(self, items: list[tuple[int, str]]):
        t = Texts([(text or "").encode() for _, text in items], lower=True)
        starts, ends, first = t.words()
        words = t.hashes(t.prefix(), starts, ends)
        self.ids, self.shingles, self.words = [], [], []
        for (item_id, _), a, b in zip(items, first[:-1], first[1:]):
            if b > a:
                self.ids.append(item_id)
                self.words.append(b - a)
                self.shingles.append(windows(words[a:b], min(SHINGLE, b - a)))
        self.words = np.array(self.words, np.int64)
        self.marks = np.array([fingerprints(s, np.zeros(1, np.int64), np.array([len(s)]))[0] for s in self.shingles], np.uint64)
        known = np.unique(np.concatenate(self.shingles)) if self.ids else np.zeros(0, np.uint64)
        self.known = known
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(known >> np.uint64(44)).astype(np.int64)] = True
        near = np.array([sum(1 << b for b in c) for r in range(BLOCK_RADIUS + 1) for c in combinations(range(8), r)])
        keys = (self.keys(self.marks, self.words)[:, :, None] ^ near).ravel()
        order = np.argsort(keys, kind="stable")
        self.index, self.members = keys[order], order // (BLOCKS * len(near))

    @staticmethod
    def keys(marks: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """The index keys of fingerprints: word count, block and the block's byte."""
        return n_words[:, None] << 11 | np.arange(BLOCKS) << 8 | marks.view(np.uint8).reshape(-1, BLOCKS)

    def holds(self, shingles: np.ndarray) -> np.ndarray:
        """Which shingles occur in some item."""
        out = self.maybe[(shingles >> np.uint64(44)).astype(np.int64)]
        at = np.flatnonzero(out)
        out[at] = np.isin(shingles[at], self.known)
        return out

    def near(self, marks: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """All pairs (fingerprint, item of as many words) within RADIUS bits, in order."""
        keys = self.keys(marks, n_words).ravel()
        first = np.searchsorted(self.index, keys)
        found = np.searchsorted(self.index, keys, "right") - first
        mark = np.repeat(np.arange(len(keys)) // BLOCKS, found)
        item = self.members[np.arange(found.sum()) + np.repeat(first - np.cumsum(found) + found, found)]
        close = np.bitwise_count(self.marks[item] ^ marks[mark]) <= RADIUS
        return np.unique(np.stack([mark[close], item[close]], 1), axis=0)

    def search(self, words: np.ndarray, threshold: float) -> list[tuple[int, float, int, int]]:
        """Best window of a text for each item that is similar enough."""
        best: dict[int, tuple[float, int, int]] = {}
        longest = int(self.words.max(initial=0))
        for start in range(0, len(words), PART_WORDS):
            part = words[start:start + PART_WORDS + longest - 1]
            for size in {x for x in np.minimum(self.words, SHINGLE).tolist() if x <= len(part)}:
                self._search_part(part, start, size, threshold, best)
        return [(self.ids[k], *x) for k, x in best.items()]

    def _search_part(self, words: np.ndarray, start: int, size: int, threshold: float,
                     best: dict[int, tuple[float, int, int]]) -> None:
        shingles = windows(words, size)
        hits = np.concatenate([[0], np.cumsum(self.holds(shingles))])
        at, n_words, counts = [], [], []
        for n in np.unique(self.words[np.minimum(self.words, SHINGLE) == size]).tolist():
            count = n - size + 1
            # a window this similar shares at least so many of its shingles with the item
            least = 2 * threshold / (1 + threshold) * count
            if n <= len(words):
                at.append(np.flatnonzero(hits[count:] - hits[:-count] >= least - 1e-9))
                counts.append(np.full(len(at[-1]), count))
            elif start == 0 and len(shingles) >= threshold * count and (
                    hits[-1] >= threshold / (1 + threshold) * (len(shingles) + count) - 1e-9):
                # a text shorter than the item is one window
                at.append(np.zeros(1, np.int64))
                counts.append(np.full(1, len(shingles)))
            else:
                continue
            n_words.append(np.full(len(at[-1]), n))
        if not sum(map(len, at)):
            return
        at, n_words, counts = map(np.concatenate, (at, n_words, counts))
        for w, k in self.near(fingerprints(shingles, at, counts), n_words).tolist():
            s = similarity(shingles[at[w]:at[w] + counts[w]], self.shingles[k])
            if s >= threshold and s > best.get(k, (0,))[0]:
                best[k] = (s, start + int(at[w]), int(counts[w]) + size - 1)


def _blocks(benchmark: DataFrame, item_bytes: int) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.selectExpr("cast(item_id as long)", "cast(text as string)").toLocalIterator():
        block.append(tuple(row))
        size += len(row[1] or "")
        if size >= item_bytes:
            yield block
            block, size = [], 0
    yield block


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8,
                      item_bytes: int = 4_000_000) -> DataFrame:
    """Documents that hold a benchmark item, with the most similar window of words.

    Words are lower-cased (A-Z) and compared by five-word shingles; an item of
    fewer words is one shingle.  A document shorter than an item is compared whole.  Every window as long as the item that shares
    enough shingles with the benchmark is fingerprinted; a multi-index finds all items within 23 of
    64 bits, and the weighted Jaccard similarity of the shingles decides.
    The benchmark is the query set: it is searched in blocks of ``item_bytes``,
    each in one pass over the documents.  Items and documents that are null or have no
    words match nothing; other columns are not read.
    """
    rows = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")

    def searched(block: list[tuple[int, str]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Items(block)
            smallest = {min(SHINGLE, n) for n in items.words.tolist()}
            for batch, texts in packs(batches):
                t = Texts(texts, lower=True)
                starts, ends, first = t.words()
                words = t.hashes(t.prefix(), starts, ends)
                hit: set[int] = set()
                for size in smallest:
                    at, owner = window_texts(first, size)
                    if len(at):
                        hit |= set(np.unique(owner[items.holds(windows(words, size)[at])]).tolist())
                found = [(batch.column("doc_id")[k].as_py(), *x) for k in sorted(hit)
                         for x in items.search(words[first[k]:first[k + 1]], threshold)]
                if found:
                    kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)],
                                                     ["doc_id", "item_id", "similarity", "first_word", "n_words"])

        return rows.mapInArrow(run, SCHEMA)

    return reduce(DataFrame.union, map(searched, _blocks(benchmark, item_bytes)))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, and where."""
    return benchmark_matches(spark.read.parquet(f"{data_dir}/documents.parquet"),
                             spark.read.parquet(f"{data_dir}/benchmark.parquet"))
