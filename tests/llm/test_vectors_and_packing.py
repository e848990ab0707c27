"""Clustering, code compression and packing against plain loops over small tables."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quantfold.llm.clusters import cluster_vectors, expired, vector_clusters
from quantfold.llm.codes import compress_vectors, displacements, vector_codes
from quantfold.llm.packing import differencing, document_sequences, pack, packed_sequences
from quantfold.llm.vectors import squared_distances

VECTORS = "vec_id long, embedding array<float>, label int, v string, cluster string, codes int"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def vector_rows(n: int = 300, dims: int = 64) -> list[tuple]:
    """Vectors around a few centres, with copies, ties, unusable ones and one far away."""
    rng = np.random.default_rng(7)
    centres = rng.normal(0, 0.3, (5, dims))
    rows = [(i, (centres[i % 5] + rng.normal(0, 0.1, dims)).astype(np.float32).tolist(), i % 3 if i % 7 else None) for i in range(n)]
    rows += [(n + i, rows[0][1], 1) for i in range(40)]
    rows += [(n + 50, None, 1), (n + 51, [float("nan")] + [0.0] * (dims - 1), 1), (n + 52, [float("inf")] * dims, None),
             (n + 53, [None] + [0.0] * (dims - 1), 2), (n + 54, [], 2), (n + 55, [0.0] * dims, 2), (n + 56, [-40000.0] * dims, 2)]
    return [(i, v, label, "x", None, i) for i, v, label in rows]


def kept(rows: list[tuple], scale: int) -> tuple[list[tuple], np.ndarray]:
    rows = [r for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all()]
    return rows, np.floor(np.array([r[1] for r in rows], np.float32).astype(np.float64) * scale).astype(np.int64)


def folder(spark, scratch: str, name: str, rows: list[tuple], schema: str) -> str:
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def plain_squares(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((vectors[:, None] - centres[None]) ** 2).sum(2)


def move(centres: np.ndarray, vectors: np.ndarray, of: np.ndarray) -> None:
    for k in set(of.tolist()):
        centres[k] = vectors[of == k].sum(0) // (of == k).sum()


def joined_digest(values: np.ndarray) -> str:
    return hashlib.sha256(",".join(str(x) for x in values.ravel()).encode()).hexdigest()


def test_clusters_equal_plain_rounds(spark, scratch):
    rows, v = kept(vector_rows(), 64)
    ids = [r[0] for r in rows]
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())
    centroids = v[order[:16]].copy()
    for _ in range(3):
        move(centroids, v, plain_squares(v, centroids).argmin(1))
    squares = plain_squares(v, centroids)
    of, distance = squares.argmin(1), squares.min(1)
    want = {i: (c, d, distance[of == c].sum(), distance.sum(), joined_digest(centroids[c])) for i, c, d in zip(ids, of, distance)}
    got = vector_clusters(spark, folder(spark, scratch, "embeddings", vector_rows(), VECTORS)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(want)


def test_codes_equal_plain_rounds(spark, scratch):
    rows, v = kept(vector_rows(), 256)
    pieces = v.reshape(len(v), 16, 4)
    books = pieces[:64].transpose(1, 0, 2).copy()
    for _ in range(2):
        for p in range(16):
            move(books[p], pieces[:, p], plain_squares(pieces[:, p], books[p]).argmin(1))
    squares = np.stack([plain_squares(pieces[:, p], books[p]) for p in range(16)])
    code, error = squares.argmin(2).T, squares.min(2).sum(0)
    total = {label: sum(int(e) for e, r in zip(error, rows) if r[2] == label) for label in (None, 0, 1, 2)}
    want = {r[0]: ("".join(f"{c:02x}" for c in cs), e, total[r[2]], joined_digest(books)) for r, cs, e in zip(rows, code, error)}
    got = vector_codes(spark, folder(spark, scratch, "embeddings", vector_rows(), VECTORS)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(want)


def test_more_rounds_use_bounds_of_several_ages(spark):
    """After many rounds most bounds are old; the codes must still be the nearest entries."""
    rows = vector_rows(400)
    coded, books = compress_vectors(spark.createDataFrame(rows, VECTORS), parts=8, entries=10, rounds=7)
    of = {r[0]: v.reshape(8, 8) for r, v in zip(*kept(rows, 256))}
    for r in coded.collect():
        squares = [plain_squares(of[r.vec_id][p][None], books[p])[0] for p in range(8)]
        assert r.codes == [int(s.argmin()) for s in squares] and r.error == sum(s.min() for s in squares)


def test_net_displacement_is_tighter_than_drift():
    there = np.zeros((1, 2, 2), np.int64)
    away = there + np.array([[[30, 40], [3, 4]]])
    own, others = displacements([there, away, there])
    assert own[0].max() == 0 and others[0].max() == 0  # back where it was: nothing to add to the first bounds
    assert own[1][0] == pytest.approx([50, 5]) and others[1][0] == pytest.approx([5, 50])


def test_only_expired_gaps_leave_the_heaps():
    gaps, clusters = np.array([5.0, 1.0, 3.0, 2.0, 9.0]), np.array([0, 0, 1, 1, 1])
    assert sorted(expired(gaps, clusters, np.array([1.0, 2.5]))) == [1, 3]


def test_distances_of_huge_components_are_exact():
    vectors, centres = np.array([[1 << 27] * 64, [-(1 << 27)] * 64, [3] * 64]), np.array([[-(1 << 27)] * 64, [1] * 64])
    want = [[sum((int(a) - int(b)) ** 2 for a, b in zip(x, c)) for c in centres] for x in vectors]
    assert squared_distances(vectors, centres).tolist() == want


def test_vector_tables_without_usable_rows(spark):
    few = spark.createDataFrame([(1, [1.0] * 64, None, "", "", 1), (1, [1.0] * 64, None, "", "", 1), (None, [2.0] * 64, 3, "", "", 1)], VECTORS)
    assert sorted(r.distance for r in cluster_vectors(few)[0].collect()) == [0, 0, 0]
    assert [r.error for r in compress_vectors(few)[0].collect()] == [0, 0, 0]
    assert cluster_vectors(few.where("false"))[0].count() == 0 and compress_vectors(few.where("false"))[0].count() == 0


def test_differencing_is_nearly_even():
    sizes = np.random.default_rng(3).integers(1, 900, 600).tolist()
    loads = np.bincount(differencing(sizes, 64), sizes, 64)
    assert loads.sum() == sum(sizes) and loads.max() - loads.min() <= 0.01 * loads.mean()


@pytest.mark.parametrize("lengths", [[1], [2048], [5000, 1, 1], [1500, 1500, 1096], [1] * 5000, [2047] * 9, list(range(1, 700))])
def test_windows_are_full_or_powers_of_two(lengths):
    seen = {d: [] for d in range(len(lengths))}
    for window in pack(iter(enumerate(lengths)), 2048, 4):
        size = sum(p[2] for p in window)
        assert size <= 2048 and size & (size - 1) == 0
        for doc, start, length in window:
            seen[doc].append((start, length))
    for doc, parts in seen.items():
        ends = [0] + [start + length for start, length in sorted(parts)]
        assert [start for start, _ in sorted(parts)] == ends[:-1] and ends[-1] == lengths[doc]


def test_pieces_hold_the_tokenizers_ids(spark, scratch):
    texts = [None, "", "  \n\n ", "One two  three\tfour. FIVE's İΣ é <|endoftext|> x<|endoftext|>y", "a b ́c \x1c d",
             "same text", "same text", "word " * 9000, "中文" * 500] + [f"text {i} " * (i % 60) for i in range(200)]
    rows = [(i if i != 5 else None, t, "x", 0) for i, t in enumerate(texts)]
    base = folder(spark, scratch, "documents", rows, "doc_id long, text string, ids string, part int")
    got = document_sequences(spark, base).toPandas()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for doc_id, text, *_ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        mine = got[got.doc_id.isna() if doc_id is None else got.doc_id == doc_id].sort_values("start")
        assert mine.length.sum() == len(ids) and set(mine.doc_tokens) == {len(ids)}
        assert [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(mine.start, mine.length)] == mine.ids_crc32.tolist()
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 2048
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packed_sequences(empty, TOKENIZER).count() == 0
