"""Suffix sorting by induction, with queues that move to disk when they outgrow memory."""

from __future__ import annotations

import tempfile
from collections import defaultdict

import numpy as np

QUEUE_BYTES = 256_000_000
IN_MEMORY = 1 << 23
DIGIT = 1 << 10


class SymbolQueue:
    """A priority queue of suffix positions with common-prefix lengths, by first symbol, in order of arrival.

    Induction only ever adds to symbols that are still to come, so each symbol
    is one run and is read back once.  Runs beyond ``limit`` bytes lie in an unnamed
    scratch file of the task, which ends with it.
    """

    def __init__(self, limit: int = QUEUE_BYTES):
        self.limit, self.held, self.file = limit, 0, None
        self.runs: dict[int, list] = defaultdict(list)

    def push(self, symbol: int, positions: np.ndarray, common: np.ndarray) -> None:
        block = np.stack([positions, common]).astype(np.int32)
        self.held += block.nbytes
        self.runs[symbol].append(block)
        if self.held > self.limit:
            self.file = self.file or tempfile.TemporaryFile()
            for run in self.runs.values():
                for k, x in enumerate(run):
                    if isinstance(x, np.ndarray):
                        run[k] = (self.file.seek(0, 2), x.shape[1])
                        self.file.write(x.tobytes())
            self.held = 0

    def pop(self, symbol: int) -> tuple[np.ndarray, np.ndarray]:
        blocks = []
        for x in self.runs.pop(symbol, []):
            if isinstance(x, np.ndarray):
                self.held -= x.nbytes
            else:
                self.file.seek(x[0])
                x = np.frombuffer(self.file.read(8 * x[1]), np.int32).reshape(2, -1)
            blocks.append(x)
        return tuple(np.concatenate(blocks, 1)) if blocks else (np.zeros(0, np.int32), np.zeros(0, np.int32))


def _spread(queue: SymbolQueue, text: np.ndarray, positions: np.ndarray, common: np.ndarray, keep: np.ndarray, started: set[int]) -> None:
    """Queue the suffixes one symbol longer than those to ``keep``, with the prefix each shares with the one before it.

    Two suffixes induced by neighbours share one symbol more than the least
    common prefix between these neighbours.
    """
    marks = np.flatnonzero(keep)
    symbols = text[positions[marks] - 1]
    order = np.argsort(symbols, kind="stable")
    marks, symbols = marks[order], symbols[order]
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(symbols)) + 1, [len(marks)]]) if len(marks) else []
    for a, b in zip(cuts[:-1], cuts[1:]):
        own, symbol = marks[a:b], int(symbols[a])
        shared = np.empty(b - a, np.int32)
        shared[0] = symbol in started
        if b - a > 1:
            shared[1:] = np.minimum.reduceat(common[:own[-1] + 1], own[:-1] + 1) + 1
        started.add(symbol)
        queue.push(symbol, positions[own] - 1, shared)


def _waves(text: np.ndarray, symbol: int, positions: np.ndarray, common: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A symbol's queue with the suffixes that start with more and more repeats of the symbol."""
    out, prefixes, turn = [positions], [common], 1
    while len(positions):
        before = np.maximum(positions - 1, 0)
        marks = np.flatnonzero((positions > 0) & (text[before] == symbol) & wanted[before])
        if not len(marks):
            break
        shared = np.full(len(marks), turn, np.int32)
        if len(marks) > 1:
            shared[1:] = np.minimum.reduceat(common[:marks[-1] + 1], marks[:-1] + 1) + 1
        positions, common, turn = positions[marks] - 1, shared, turn + 1
        out.append(positions)
        prefixes.append(common)
    return np.concatenate(out), np.concatenate(prefixes)


def packed(text: np.ndarray) -> np.ndarray:
    """Four symbols below 65,536 from every place on as one number; zeros follow the end."""
    long = np.concatenate([text, np.zeros(3, text.dtype)]).astype(np.uint64)
    n = len(text)
    return long[:n] | long[1:n + 1] << np.uint64(16) | long[2:n + 2] << np.uint64(32) | long[3:n + 3] << np.uint64(48)


def common_prefix(fours: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Length of the common prefix of two different suffixes each, up to about ``most``; the text is ``packed``."""
    out, live, n = np.zeros(len(a), np.int32), np.arange(len(a)), len(fours)
    x, y, done = a.astype(np.int64), b.astype(np.int64), 0
    while len(live) and done <= most:
        # past the end of the shorter suffix nothing is equal
        left = n - np.maximum(x, y)
        differ = fours[np.minimum(x, n - 1)] ^ fours[np.minimum(y, n - 1)]
        equal = (differ == 0) & (left > 4)
        stop = ~equal
        d = differ[stop]
        zeros = np.where(d == 0, 4, ((d & np.uint64(0xFFFF)) == 0).astype(np.int32)
                         * (1 + ((d & np.uint64(0xFFFFFFFF)) == 0) + ((d & np.uint64(0xFFFFFFFFFFFF)) == 0)))
        out[live[stop]] = done + np.minimum(zeros, np.maximum(left[stop], 0))
        live, x, y, done = live[equal], x[equal] + 4, y[equal] + 4, done + 4
    out[live] = done
    return out


def induce(text: np.ndarray, fours: np.ndarray, rises: np.ndarray, seeds: np.ndarray, seed_common: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order with common prefixes, from its sorted seeds.

    ``rises`` tells the suffixes that are smaller than the next one; seeds are those
    whose predecessor is not.  The first pass goes up through the symbols and
    places the suffixes that fall, the second goes down and places those that rise.
    """
    symbols = np.unique(text).tolist()
    seed_cuts = np.searchsorted(text[seeds], symbols + [symbols[-1] + 1])
    queue, started, falling = SymbolQueue(limit), set(), SymbolQueue(limit)

    def joined(a, x, b, y):
        if not len(a) or not len(b):
            return np.concatenate([a, b]), np.concatenate([x, y])
        y = y.copy()
        y[0] = common_prefix(fours, a[-1:], b[:1], 1 << 12)[0]
        return np.concatenate([a, b]), np.concatenate([x, y])

    for k, symbol in enumerate(symbols):
        positions, common = _waves(text, symbol, *queue.pop(symbol), ~rises)
        falling.push(symbol, positions, common)
        own = slice(seed_cuts[k], seed_cuts[k + 1])
        positions, common = joined(positions, common, seeds[own].astype(np.int32), seed_common[own].astype(np.int32))
        _spread(queue, text, positions, common, (positions > 0) & (text[positions - 1] > symbol), started)
    queue, started, out = SymbolQueue(limit), set(), []
    last = np.array([len(text) - 1], np.int32)
    for symbol in reversed(symbols):
        up, common = _waves(text, symbol, *queue.pop(symbol), rises)
        if text[-1] == symbol:
            up, common = np.append(up, last), np.append(common, common_prefix(fours, up[-1:], last, 1)[:1] if len(up) else 0)
        down, down_common = falling.pop(symbol)
        # the falling suffixes from the largest to the smallest
        turned = np.append(0, down_common[:0:-1]).astype(np.int32)[:len(down)]
        positions, common = joined(up, common.astype(np.int32), down[::-1], turned)
        _spread(queue, text, positions, common, (positions > 0) & (text[positions - 1] < symbol), started)
        out.append((positions, common))
    order = np.concatenate([p for p, _ in out])[::-1]
    common = np.concatenate([c for _, c in out])[::-1]
    return order, np.append(0, common[:-1]).astype(np.int32)


def _doubled(names: np.ndarray) -> np.ndarray:
    """Suffix order of a short string, by ranks of ever longer prefixes."""
    rank, size = names.astype(np.int64), 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-size] = rank[size:] + 1
        keys = rank * (int(rank.max()) + 2) + after
        order = np.argsort(keys, kind="stable")
        new = np.cumsum(np.append(0, keys[order][1:] != keys[order][:-1]))
        rank[order] = new
        size *= 2
        if new[-1] == len(rank) - 1 or size >= len(rank):
            return order


def suffix_array(text: np.ndarray, depth: int, limit: int = QUEUE_BYTES, in_memory: int = IN_MEMORY) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of ``text`` and the common prefix of neighbours, exact up to ``depth``.

    ``text`` ends with its only-at-ends smallest symbol.  Substrings between seeds
    are named in order by one induction; the string of names is sorted by the same method, written in digits so that its
    alphabet stays small, until it has at most ``in_memory`` names; then a
    last induction places every suffix.
    """
    turns = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    up = np.append(text[turns[1:]] > text[turns[:-1]], True)
    fours = packed(text)
    rises = np.repeat(up, np.diff(np.append(turns, len(text))))
    seeds = np.flatnonzero(rises[1:] & ~rises[:-1]) + 1
    if not len(seeds):
        order = _doubled(text)
        return order, np.append(0, common_prefix(fours, order[:-1], order[1:], depth)).astype(np.int32)
    first = seeds[np.argsort(text[seeds], kind="stable")]
    order, _ = induce(text, fours, rises, first, np.zeros(len(first), np.int32), limit)
    is_seed = np.zeros(len(text), bool)
    is_seed[seeds] = True
    order = order[is_seed[order]]
    # equal substrings get one name
    place = np.searchsorted(seeds, order)
    length = np.append(np.diff(seeds), 0)[place] + 1
    same = np.flatnonzero(length[1:] == length[:-1])
    for k in range(int(length.max())):
        live = length[same] > k
        if not live.any():
            break
        ok = ~live
        ok[live] = text[order[same[live]] + k] == text[order[same[live] + 1] + k]
        same = same[ok]
    new = np.ones(len(order), np.int64)
    new[same + 1] = 0
    names = np.empty(len(order), np.int64)
    names[place] = np.cumsum(new) - 1
    if new.sum() < len(names):
        if len(names) <= in_memory:
            order = seeds[_doubled(names)]
        else:
            digits = 1
            while DIGIT ** digits <= names.max() + 1:
                digits += 1
            spelled = np.stack([names // DIGIT ** k % DIGIT for k in reversed(range(digits))], 1).ravel()
            inner, _ = suffix_array(np.append(spelled + 1, 0), 1, limit, in_memory)
            order = seeds[inner[(inner % digits == 0) & (inner < len(spelled))] // digits]
    common = np.append(0, common_prefix(fours, order[:-1], order[1:], depth))
    return induce(text, fours, rises, order, common, limit)
