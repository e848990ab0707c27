"""Document quality by a factorisation machine over words and structure."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.llm.spans import Texts, packs, per_text, repeated, salted, window_texts, windows

BUCKETS, RANK = 1 << 11, 8
STATISTICS = 16
WORD_SCALE = 4.0  # the words of a text weigh this much together
TRUE_FROM = 0.7


def statistics(t: Texts, words: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sizes, shares of kinds of characters, and repetition of each text, all about 0 to 1."""
    data, n = t.data, np.maximum(np.diff(first), 1)
    bounds = np.append(t.starts, len(data))
    size = np.maximum(np.diff(bounds) - 1, 1)
    kinds = np.zeros((8, 256), bool)
    for k, chars in enumerate((b"#*$%&<>", b"|", b"!", b".,;:?", b"0123456789", bytes(range(65, 91)), bytes(range(97, 123)), b"\n")):
        kinds[k, list(chars)] = True
    counts = [per_text(kind[data], bounds) for kind in kinds]
    letters = np.maximum(counts[5] + counts[6], 1)
    owner = np.repeat(np.arange(t.n), np.diff(first))
    next_same = np.append((words[1:] == words[:-1]) & (owner[1:] == owner[:-1]), False)[:len(words)]
    at, text = window_texts(first, 3)
    again = text[repeated(salted(windows(words, 3)[at], text))] if len(at) else text
    return np.stack([
        np.minimum(counts[0] / n, 3) / 3, np.minimum(counts[1] / n, 1), np.minimum(counts[2] / n, 2) / 2,
        np.minimum(counts[3] / n, 1), counts[4] / size, counts[5] / letters, (counts[7] - 1) / n,
        np.log1p(n) / 10, np.log1p(size) / 14, np.minimum(size / n / 20, 1),
        per_text(next_same, first) / n, np.bincount(again, minlength=t.n) / n, np.diff(first) == 0, np.diff(first) < 10,
        np.minimum(per_text(ends - starts > 25, first) / n, 1), np.ones(t.n)], 1).astype(np.float32)


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every word, where each text's words begin, and the statistics of each text."""
    t = Texts(texts, lower=False)
    starts, ends, first = t.words()
    words = t.hashes(t.prefix(), starts, ends)
    return (words >> np.uint64(53)).astype(np.int32), first, statistics(t, words, starts, ends, first)


def score(model: dict[str, np.ndarray], buckets: np.ndarray, first: np.ndarray, stats: np.ndarray) -> np.ndarray:
    """Probability of good quality, in time linear in the number of words.

    The sum over all pairs of features of <v_i, v_j> x_i x_j is half of the
    square of the sum of v_i x_i less the sum of the squares.
    """
    x = WORD_SCALE / np.maximum(np.diff(first), 1)[:, None]

    def summed(table: np.ndarray) -> np.ndarray:
        rows = np.vstack([table[buckets], np.zeros((1, table.shape[1]), np.float32)])
        return np.add.reduceat(rows, first[:-1], 0) * (np.diff(first) > 0)[:, None]

    v, squares = model["words"][:, 1:], model["words"][:, 1:] ** 2
    both = summed(np.hstack([model["words"][:, :1], v, squares.sum(1, keepdims=True)]))
    linear = both[:, :1] * x + stats @ model["stats"][:, :1]
    vector = both[:, 1:-1] * x + stats @ model["stats"][:, 1:]
    own = both[:, -1] * x[:, 0] ** 2 + stats ** 2 @ (model["stats"][:, 1:] ** 2).sum(1)
    z = linear[:, 0] + 0.5 * ((vector ** 2).sum(1) - own)
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(x: np.ndarray, squares: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 200, rate: float = 0.05,
        decay: float = 0.02, seed: int = 7) -> np.ndarray:
    """Weights (linear term first, then factors) that minimise the weighted log loss by Adam steps.

    ``squares`` holds each feature's sum of squared values; every occurrence of a
    word is a feature value of its own, as in ``score``.
    """
    w = np.random.default_rng(seed).normal(0, 0.05, (x.shape[1], 1 + RANK)).astype(np.float32)
    w[:, 0] = 0
    m, s = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        sums = x @ w
        z = sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(1) - squares @ (w[:, 1:] ** 2).sum(1))
        error = (weight * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y))[:, None].astype(np.float32)
        g = x.T @ np.hstack([error, error * sums[:, 1:]])
        g[:, 1:] -= w[:, 1:] * (squares.T @ error)
        g += decay * w
        m, s = 0.9 * m + 0.1 * g, 0.99 * s + 0.01 * g ** 2
        w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return w


def train(docs: DataFrame, labels: DataFrame, sample_per_label: int = 1500) -> dict[str, np.ndarray] | None:
    """Fit the machine on at most ``sample_per_label`` documents of each label.

    The sample is the labelled rows with the smallest hashed doc_id, so it is the
    same in every run.  Returns None when a label has no documents.
    """
    labelled = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    shares = dict(labelled.groupBy("quality").count().collect())
    if len(shares) < 2:
        return None
    sample = reduce(DataFrame.union, [labelled.where(F.col("quality") == y).orderBy(F.xxhash64("doc_id"), "doc_id")
                                      .limit(sample_per_label) for y in (0, 1)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in packs(batches):
            buckets, first, stats = features(texts)
            pairs = [np.unique(buckets[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.array([p[0] for p in pairs], pa.list_(pa.int32())),
                 pa.array([p[1] for p in pairs], pa.list_(pa.int64())), pa.array(list(stats), pa.list_(pa.float32()))],
                ["doc_id", "quality", "buckets", "counts", "stats"])

    # the sample is bounded by its parameter, so it may be broadcast and gathered
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").mapInArrow(
        run, "doc_id long, quality int, buckets array<int>, counts array<long>, stats array<float>").toArrow().sort_by("doc_id"))
    y = rows["quality"].to_numpy()
    if len(set(y)) < 2:
        return None
    x = np.zeros((len(y), BUCKETS + STATISTICS), np.float32)
    squares = np.zeros_like(x)
    for k, (b, c) in enumerate(zip(rows["buckets"], rows["counts"])):
        c = np.array(c.as_py(), np.float32)
        x[k, b.as_py()] = WORD_SCALE * c / max(c.sum(), 1)
        squares[k, b.as_py()] = c * (WORD_SCALE / max(c.sum(), 1)) ** 2
    x[:, BUCKETS:] = np.array(rows["stats"].to_pylist())
    squares[:, BUCKETS:] = x[:, BUCKETS:] ** 2
    weight = np.where(y == 1, shares[1] / (y == 1).sum(), shares[0] / (y == 0).sum())
    w = fit(x, squares, y, weight / weight.sum() * 100)
    return {"words": w[:BUCKETS], "stats": w[BUCKETS:]}


def with_scores(docs: DataFrame, model: dict[str, np.ndarray] | None) -> DataFrame:
    """``docs`` with its quality score; without a model every document scores 1.

    A null text is scored as an empty one.  ``docs`` needs the columns doc_id
    and text; all its columns are passed on, and one named quality_score is replaced.
    """
    docs = docs.drop("quality_score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in packs(batches):
            scores = score(model, *features(texts)) if model else np.ones(len(texts))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "quality_score"])

    return docs.mapInArrow(run, docs.withColumn("quality_score", F.lit(0.0)).schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def trained_model(spark: SparkSession, data_dir: str) -> dict[str, np.ndarray] | None:
    """The model of the labelled documents that are not held out."""
    return train(spark.read.parquet(f"{data_dir}/documents.parquet"),
                 spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it counts as good."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = with_scores(docs, trained_model(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= TRUE_FROM).cast("int").alias("predicted"))
