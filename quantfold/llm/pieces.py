"""SentencePiece encoding and decoding of whole batches by suffix-array matching."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from quantfold.llm.spans import Texts, packs

MARK = "▁".encode()  # how the vocabulary writes a space


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one after the other."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)


class Pieces:
    """The pieces of a merge-based model, ranked by when they are merged."""

    def __init__(self, model_file: str):
        with open(model_file, "rb") as file:
            self.model = file.read()
        p = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        n = p.get_piece_size()
        names = [p.id_to_piece(i) for i in range(n)]
        self.byte_ids = np.zeros(256, np.int32)
        self.bytes = [b""] * n
        ordinary = {}
        for i, name in enumerate(names):
            if p.is_byte(i):
                self.byte_ids[int(name[3:5], 16)] = i
                self.bytes[i] = bytes([int(name[3:5], 16)])
            elif not (p.is_control(i) or p.is_unknown(i) or p.is_unused(i)):
                ordinary[name] = i
                self.bytes[i] = name.encode().replace(MARK, b" ")
        # single characters come first, then pieces in the order of their merges
        order = sorted(ordinary, key=lambda x: (len(x) > 1, -p.get_score(ordinary[x]), ordinary[x]))
        rank = {name: k for k, name in enumerate(order)}
        self.ids = np.array([ordinary[x] for x in order], np.int32)
        left, right, joins = np.arange(len(order)), np.arange(len(order)), []
        reached = np.ones(len(order), bool)
        for name, k in rank.items():
            if len(name) > 1:
                joins += [(rank[name[:c]], rank[name[c:]], k) for c in range(1, len(name)) if name[:c] in rank and name[c:] in rank]
                parts = list(name)
                while len(parts) > 1:
                    best = min((rank.get(a + b, len(rank)), c) for c, (a, b) in enumerate(zip(parts, parts[1:])))
                    if best[0] == len(rank):
                        break
                    if len(parts) == 2:
                        left[k], right[k] = rank[parts[0]], rank[parts[1]]
                    parts[best[1]:best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]
                reached[k] = len(parts) == 1
        joins = np.array(sorted(joins), np.int64).reshape(-1, 3)
        self.join_keys, self.joined = joins[:, 0] * len(order) + joins[:, 1], joins[:, 2]
        self.left, self.right = left, right
        spaces = np.array([not x.strip("▁") and len(x) > 1 for x in order])  # runs of spaces are merged directly
        self.ranks = np.flatnonzero(reached & ~spaces).astype(np.int32)
        self.texts = [self.bytes[self.ids[k]] for k in self.ranks]
        self.depth = -(-max(map(len, self.texts)) // 8)

    def stays(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves pieces ``a`` and ``b`` side by side, as their own merges come before any across them."""
        a, b, n = a.astype(np.int64), b.astype(np.int64), len(self.ids)
        limit = np.full(len(a), n + 1)
        out, live = np.ones(len(a), bool), np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            at = np.minimum(np.searchsorted(self.join_keys, x * n + y), len(self.join_keys) - 1)
            merged = (self.join_keys[at] == x * n + y) & (self.joined[at] < limit[live])
            out[live[merged]] = False
            live, x, y = live[~merged], x[~merged], y[~merged]
            whole_x, whole_y = self.left[x] == x, self.left[y] == y
            split_x = (x > y) & ~whole_x | whole_y & ~whole_x
            limit[live] = np.where(split_x, x, y + 1)
            a[live], b[live] = np.where(split_x, self.right[x], x), np.where(split_x, y, self.left[y])
            live = live[~(whole_x & whole_y)]
        return out


def suffix_keys(data: np.ndarray, depth: int) -> list[np.ndarray]:
    """The first ``depth`` times eight bytes of every suffix, as big-endian numbers."""
    padded = np.concatenate([data, np.zeros(8 * depth + 8, np.uint8)])
    word = np.zeros(len(data) + 8 * depth, np.uint64)
    for k in range(8):
        word = (word << np.uint64(8)) | padded[k:k + len(word)]
    return [word[8 * k:8 * k + len(data)] for k in range(depth)]


def occurrences(data: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence of every piece: its position and the piece's place in ``pieces.ranks``.

    Suffixes are sorted by 16 bytes; the few longer pieces are compared in full where these match.
    """
    depth = min(pieces.depth, 2)
    keys = suffix_keys(data, depth)
    order = np.lexsort(keys[::-1]).astype(np.int32)
    keys = [k[order] for k in keys]

    def bound(fill: bytes, after: bool) -> np.ndarray:
        wanted = np.frombuffer(b"".join(t[:8 * depth].ljust(8 * depth, fill) for t in pieces.texts), ">u8").reshape(-1, depth).astype(np.uint64)
        lo, hi = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(order))
        while (open_ := lo < hi).any():
            mid = np.minimum((lo + hi) // 2, len(order) - 1)
            less, equal = np.zeros(len(wanted), bool), np.ones(len(wanted), bool)
            for k, key in enumerate(keys):
                less |= equal & (key[mid] < wanted[:, k])
                equal &= key[mid] == wanted[:, k]
            less |= equal & after
            lo, hi = np.where(open_ & less, mid + 1, lo), np.where(open_ & ~less, mid, hi)
        return lo

    first, last = bound(b"\x00", False), bound(b"\xff", True)
    at, piece = order[ragged(first, last - first)], np.repeat(np.arange(len(pieces.texts), dtype=np.int32), last - first)
    long = np.flatnonzero(np.fromiter((len(t) > 8 * depth for t in pieces.texts), bool)[piece])
    raw, keep = data.tobytes(), np.ones(len(at), bool)
    keep[long] = [raw.startswith(pieces.texts[p], a) for p, a in zip(piece[long].tolist(), at[long].tolist())]
    return at[keep], piece[keep]


def encode_units(units: list[bytes], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all units one after the other, and how many each has."""
    sizes = np.fromiter(map(len, units), np.int64, len(units))
    data = np.frombuffer(b"".join(units), np.uint8)
    ends = np.cumsum(sizes)
    begin, end = np.repeat((ends - sizes).astype(np.int32), sizes), np.repeat(ends.astype(np.int32), sizes)
    at, piece = occurrences(data, pieces)
    length = np.fromiter(map(len, pieces.texts), np.int32)[piece]
    inside = at + length <= end[at]
    at, length, rank = at[inside], length[inside], pieces.ranks[piece[inside]]
    # a character without a piece is an edge of its own, written as bytes later
    heads = np.flatnonzero((data & 0xC0) != 0x80)
    widths = np.diff(np.append(heads, len(data))).astype(np.int32)
    width, known = np.zeros(len(data), np.int32), np.zeros(len(data), bool)
    width[heads] = widths
    known[at[length == width[at]]] = True
    missing = ~known[heads]
    at, length = np.concatenate([at, heads[missing].astype(np.int32)]), np.concatenate([length, widths[missing]])
    rank = np.concatenate([rank, np.full(missing.sum(), -1, np.int32)])
    # relax edges by the place in the unit where they end; one piece can end a merged prefix there
    stop = at + length
    place = stop - begin[at]
    order = np.argsort(place.astype(np.int16) if len(sizes) and sizes.max() < 1 << 15 else place, kind="stable")
    at, stop, rank, place = at[order], stop[order], rank[order], place[order]
    last, back = np.full(len(data) + 1, -2, np.int32), np.zeros(len(data) + 1, np.int32)
    cuts = np.searchsorted(place, np.arange(1, (sizes.max() if len(sizes) else 0) + 2))
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        a, r = at[lo:hi], rank[lo:hi]
        first = a == begin[a]
        before = np.where(first, -1, last[a])
        good = first | (before == -1) | (before >= 0) & (r == -1)
        check = np.flatnonzero(~good & (before >= 0))
        good[check] = pieces.stays(before[check], r[check])
        last[stop[lo:hi][good]], back[stop[lo:hi][good]] = r[good], a[good]
    ids = np.full(len(data), -1, np.int32)
    head, tail = (ends - sizes)[sizes > 0], ends[sizes > 0]
    while len(tail):
        start, r = back[tail], last[tail]
        plain = r >= 0
        ids[start[plain]] = pieces.ids[r[plain]]
        raw = ragged(start[~plain], (tail - start)[~plain])
        ids[raw] = pieces.byte_ids[data[raw]]
        more = start > head
        head, tail = head[more], start[more]
    used = np.concatenate([[0], np.cumsum(ids >= 0)])
    return ids[ids >= 0], used[ends] - used[ends - sizes]


def encode(texts: list[bytes], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts one after the other, and how many each has.

    No piece joins a letter to a following space or a line feed to anything, so
    texts fall into units there, and each distinct unit is encoded once.
    """
    t = Texts([b" " + x.replace(MARK, b" ") if x else x for x in texts])
    data = t.data
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (data[1:] == 32) & (data[:-1] != 32) | (data[1:] == 10) | (data[:-1] == 10)
    cut[[0, -1]] = True
    edges = np.flatnonzero(cut)
    starts, ends = edges[:-1], edges[1:]
    keys, where, which = np.unique(t.hashes(t.prefix(), starts, ends), return_index=True, return_inverse=True)
    raw = data.tobytes()
    units = [raw[a:b] for a, b in zip(starts[where].tolist(), ends[where].tolist())]
    # runs of spaces have equal scores and are merged from the left, which only a direct merge can follow
    spaced = [k for k, u in enumerate(units) if u.startswith(b"  ")]
    ids, counts = encode_units([b"" if u.startswith(b"  ") else u for u in units], pieces)
    if spaced:
        direct = sentencepiece.SentencePieceProcessor(model_proto=pieces.model)
        parts = np.split(ids, np.cumsum(counts)[:-1])
        for k in spaced:
            parts[k] = np.array(direct.encode(units[k][1:].decode()), np.int32)
        ids, counts = np.concatenate(parts), np.fromiter(map(len, parts), np.int64)
    offsets = np.cumsum(counts) - counts
    # the line feed that ends each text is not part of it
    closing = np.zeros(len(starts), bool)
    closing[np.searchsorted(starts, t.ends)] = True
    n = np.where(closing, 0, counts[which])
    text = np.searchsorted(t.starts, starts, "right") - 1
    return ids[ragged(offsets[which], n)], np.bincount(text, weights=n, minlength=t.n).astype(np.int64)


def decode(ids: np.ndarray, counts: np.ndarray, pieces: Pieces) -> list[bytes]:
    """The texts of consecutive runs of piece ids."""
    sizes = np.fromiter(map(len, pieces.bytes), np.int64)
    table = np.frombuffer(b"".join(pieces.bytes), np.uint8)
    data = table[ragged((np.cumsum(sizes) - sizes)[ids], sizes[ids])].tobytes()
    ends = np.concatenate([[0], np.cumsum(sizes[ids])])[np.concatenate([[0], np.cumsum(counts)])].tolist()
    return [data[a + 1:b] for a, b in zip(ends[:-1], ends[1:])]


def with_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, the piece ids of each text, their number, and whether decoding them gives the text back.

    The ids equal those of the SentencePiece library for merge-based models
    that keep the text as it is and put one space before it.  Null and
    empty texts have no pieces.  The vocabulary's mark for a space
    decodes to a space, so a text that holds the mark itself does not come back.
    Every input row gives one row; other columns are not read.
    """
    pieces = Pieces(model_file)
    shared = docs.sparkSession.sparkContext.broadcast(pieces)  # as large as the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in packs(batches, pack_bytes=4_000_000):
            ids, counts = encode(texts, shared.value)
            same = [a == b for a, b in zip(decode(ids, counts, shared.value), texts)]
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())), pa.array(counts), pa.array(same)],
                ["doc_id", "pieces", "n_pieces", "round_trip"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        run, "doc_id long, pieces array<int>, n_pieces long, round_trip boolean")


def default_model() -> str:
    """The merge-based model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return with_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), default_model())
