"""Words, lines and rolling hashes of many texts at once, as NumPy arrays.

Texts of an Arrow batch are laid end to end, each followed by a line feed, so
one vectorised pass finds the words and hashes of all of them.  Batches are cut
into packs of a few megabytes to keep the arrays small; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PACK_BYTES = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)

# White space is the space and the control characters from tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: np.uint64, bits: int) -> np.ndarray:
    table = np.full(1 << bits, base, np.uint64)
    table[0] = 1
    return np.cumprod(table, dtype=np.uint64)


class Texts:
    """Some texts laid end to end: ``data[starts[i]:ends[i]]`` are the bytes of text ``i``."""

    def __init__(self, texts: list[bytes], lower: bool = False):
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(sizes + 1) - 1
        self.starts = self.ends - sizes
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        if lower:
            self.data = _LOWER[self.data]
        self.n = len(texts)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and the position of each text's first word (one more at the end)."""
        space = np.concatenate([[True], IS_SPACE[self.data]])
        edges = np.flatnonzero(space[1:] != space[:-1])
        starts, ends = edges[::2], edges[1::2]
        return starts, ends, np.append(np.searchsorted(starts, self.starts), len(starts))

    def prefix(self) -> np.ndarray:
        """Running polynomial sums, from which ``hashes`` takes the hash of any span."""
        n = len(self.data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * _powers(_BASE, max(21, n.bit_length()))[:n], out=sums[1:])
        return sums

    def hashes(self, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each span; equal bytes have equal hashes wherever they stand."""
        back = _powers(_BASE_INVERSE, max(21, len(self.data).bit_length()))
        return mix((prefix[ends] - prefix[starts]) * back[starts])


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` word hashes, by the run's first word; runs may cross texts."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    n = len(words) - size + 1
    out = words[:n].copy()
    for k in range(1, size):
        out *= _BASE
        out += words[k:n + k]
    return mix(out)


def window_texts(first_word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the runs that stay inside one text, and that text's number."""
    counts = np.maximum(np.diff(first_word) - size + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) - before[owner] + first_word[:-1][owner], owner


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring bounds; 0 where a text has none."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(sums[bounds])


def packs(batches: Iterator[pa.RecordBatch], column: str = "text",
          pack_bytes: int = PACK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with about ``pack_bytes`` of text each, and those texts (null: empty)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]
        ends = np.cumsum([len(t) for t in texts])
        at = 0
        while at < len(texts):
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + pack_bytes, "right")))
            yield batch.slice(at, to - at), texts[at:to]
            at = to


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:]] |= same
    out[order[:-1]] |= same
    return out


def salted(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Keys made distinct between texts."""
    return keys + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
