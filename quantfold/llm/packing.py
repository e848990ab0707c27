"""Training sequences of equal length, packed from whole documents by multiway differencing."""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CAPACITY = 2048
GROUP = 128  # windows balanced together
END_ID = 1
KNOWN_WORDS = 1 << 19  # words whose ids a process remembers before it starts anew
MARKS = ".,;:!?#$%&*"  # what often follows a word
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordIds:
    """Token ids of texts, each distinct word encoded once.

    For tokenizers that drop white space and never join letters with other characters or what white space parts, such as BPE
    with word ends: the ids of a text are those of its words in a row, and a word's those of its letters and of the
    marks behind them.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens that end a word
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.first = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def remember(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        self.ids = np.concatenate([self.ids, ids])
        self.first = np.append(self.first, self.first[-1] + np.cumsum(sizes))

    def known(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of remembered words in a row, and how many each has."""
        at = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        sizes = self.first[at + 1] - self.first[at]
        ends = np.cumsum(sizes)
        return self.ids[np.arange(ends[-1]) + np.repeat(self.first[at] - ends + sizes, sizes)], sizes

    def learn(self, words: list[str]) -> None:
        marked = []
        for word in words:
            letters = word.rstrip(MARKS)
            if letters != word and letters[-1:].isalpha():
                marked.append((word, letters, word[len(letters):]))
        plain = dict.fromkeys(words)
        for word, letters, marks in marked:
            del plain[word]
            plain[letters] = plain[marks] = None
        new = [word for word in plain if word not in self.number]
        letters = [word for word in new if word.isalpha()]
        new = [word for word in new if not word.isalpha()]
        done, ids_of, sizes_of = [], [], []
        for at in range(0, len(letters), 1000):
            # in one text, as each word of letters ends with the one token that closes it
            some = letters[at:at + 1000]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(self.closes[ids])
            if len(ends) == len(some):
                done += some
                ids_of.append(ids)
                sizes_of.append(np.diff(ends, prepend=-1))
            else:  # rare letters that the tokenizer takes apart
                new += some
        found = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        sizes = list(map(len, found))
        ids_of.append(np.fromiter(chain.from_iterable(found), np.uint32, sum(sizes)))
        self.remember(done + new, np.concatenate(ids_of), np.concatenate([*sizes_of, np.array(sizes, np.int64)]))
        if marked:
            ids, sizes = self.known([part for _, *parts in marked for part in parts])
            self.remember([word for word, *_ in marked], ids, sizes.reshape(-1, 2).sum(1))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.number) > KNOWN_WORDS:
            self.forget()
        by_text = [text.replace("\n", " ").split(" ") for text in texts]
        new = set().union(*by_text).difference(self.number)
        if new:
            self.learn(list(new))
        ids, sizes = self.known(list(chain.from_iterable(by_text)))
        ends = np.append(0, np.cumsum(sizes))[np.cumsum(list(map(len, by_text)))]
        return np.split(ids, ends[:-1])


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The words that tasks of this process have met, so that each task needn't load and learn anew.

    Spark runs a task per core, so the tokenizer starts no threads of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(path)


def differencing(sizes: list[int], windows: int) -> np.ndarray:
    """The window of each size, so that all windows get nearly the same sum (Karmarkar and Karp, multiway).

    Each size starts as a partition of its own. The two partitions that are least even are merged, the fullest window of
    one with the emptiest of the other, until one is left.
    """
    heap, merges = [], []
    for item, size in enumerate(sizes):
        loads = np.zeros(windows, np.int64)
        loads[0] = size
        heap.append((-size, item, loads))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, fuller = heapq.heappop(heap)
        _, b, other = heapq.heappop(heap)
        loads = fuller + other[::-1]
        order = np.argsort(-loads, kind="stable")
        loads = loads[order] - loads[order[-1]]
        merges.append((a, b, order))
        heapq.heappush(heap, (-int(loads[0]), len(sizes) + len(merges) - 1, loads))
    places = {len(sizes) + len(merges) - 1: np.arange(windows)}
    for k in range(len(merges) - 1, -1, -1):
        a, b, order = merges[k]
        at = np.empty(windows, np.int64)
        at[order] = places.pop(len(sizes) + k)
        places[a], places[b] = at, at[::-1]
    return np.array([places[item][0] for item in range(len(sizes))])


Piece = tuple[int, int, int]  # document, start, length


def take(pieces: list[Piece], tokens: int) -> list[Piece]:
    """Remove ``tokens`` from the end of a list of pieces, cutting one where needed."""
    out = []
    while tokens:
        doc, start, length = pieces.pop()
        part = min(length, tokens)
        if part < length:
            pieces.append((doc, start, length - part))
        out.append((doc, start + length - part, part))
        tokens -= part
    return out


def balanced(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Full windows of pieces whose tokens are a multiple of the capacity.

    Differencing leaves windows within a few tokens of the capacity. What is over is cut off and fills the others.
    """
    windows: list[list[Piece]] = [[] for _ in range(sum(p[2] for p in pieces) // capacity)]
    for piece, window in zip(pieces, differencing([p[2] for p in pieces], len(windows))):
        windows[window].append(piece)
    over: list[Piece] = []
    room = []
    for window in windows:
        left = capacity - sum(p[2] for p in window)
        if left < 0:
            window.sort(key=lambda p: p[2])
            over += take(window, -left)
        elif left:
            room.append((window, left))
    for window, left in room:
        window += take(over, left)
    return windows


def pack(lengths: Iterator[tuple[int, int]], capacity: int = CAPACITY, group: int = GROUP) -> Iterator[list[Piece]]:
    """Windows for a stream of documents, given as (document, tokens), each a list of (document, start, length).

    Long documents fill windows of their own; their ends and short documents are balanced ``group`` windows at a time. When
    more tokens are left than the windows hold, their number rises: tokens wait for the next group, and at the end
    go to shorter windows whose sizes are powers of two. So no window needs padding.
    """
    waiting: list[Piece] = []
    tokens = 0
    for doc, length in lengths:
        whole = length - length % capacity
        for start in range(0, whole, capacity):
            yield [(doc, start, capacity)]
        if length > whole:
            waiting.append((doc, whole, length - whole))
            tokens += length - whole
        if tokens >= group * capacity:
            later = take(waiting, tokens % capacity)
            yield from balanced(waiting, capacity)
            waiting, tokens = later, tokens % capacity
    rest = take(waiting, tokens % capacity)
    if waiting:
        yield from balanced(waiting, capacity)
    left = tokens % capacity
    while left:
        size = 1 << (left.bit_length() - 1)
        yield take(rest, size)
        left -= size


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, group: int = GROUP,
                     end_id: int = END_ID) -> DataFrame:
    """Cut and pack the token ids of all documents into sequences of at most ``capacity`` ids.

    ``docs`` has doc_id and text; other columns are ignored. Each text, a null one as an empty one, gives its ids and ``end_id``.
    Returns one row per piece: doc_id, start (ids of the document before it), length, ids (little-endian unsigned
    32-bit), doc_tokens (with the end), sequence_id and offset in that sequence. Sequences are full, but for at most one of each
    smaller power of two per partition of ``docs``. ``capacity`` is a power of two. Repeated rows are packed each; an
    empty table gives no rows.

    Each partition packs its own documents, so nothing is shuffled and a lost task is just run again. ``tokenizer``
    is the path of a tokenizer file that every executor can read; see :class:`WordIds` for the kind.
    """
    def partition(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer)
        known: dict[int, tuple[int | None, np.ndarray]] = {}
        base = 0

        def documents() -> Iterator[tuple[int, int]]:
            nonlocal base
            number = 0
            for part in parts:
                for at in range(0, part.num_rows, 256):
                    some = part.slice(at, 256)
                    base = some["part"][0].as_py() << 33
                    texts = [text or "" for text in some["text"].to_pylist()]
                    for doc_id, ids in zip(some["doc_id"].to_pylist(), words.encode(texts)):
                        known[number] = doc_id, np.append(ids, np.uint32(end_id)).astype("<u4")
                        yield number, len(ids) + 1
                        number += 1

        rows: list[tuple] = []
        left: dict[int, int] = {}
        for sequence, window in enumerate(pack(documents(), capacity, group)):
            offset = 0
            for number, start, length in window:
                doc_id, ids = known[number]
                rows.append((doc_id, start, length, ids[start:start + length].tobytes(), len(ids), base + sequence, offset))
                offset += length
                left[number] = left.get(number, len(ids)) - length
                if not left[number]:
                    del left[number], known[number]
            if len(rows) >= 4096:
                yield batch(rows)
                rows = []
        if rows:
            yield batch(rows)

    return docs.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(partition, PIECES)


def batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      [field.split()[0] for field in PIECES.split(", ")])


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packed_sequences(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
