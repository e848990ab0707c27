"""Vector code compression: a few bytes per vector, learned with norm-of-sum bounds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.functions.joins import salted_join
from quantfold.llm.vectors import Working, digest, floor_means, lists, matrix, scaled, squared_distances, usable

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
STATE = ("vec_id long, label string, v array<int>, codes array<smallint>, stamps array<tinyint>, "
         "upper array<double>, lower array<double>, error long")
SAFETY = 1e-9  # share of a distance by which bounds give way, far above rounding errors


def displacements(history: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """How far entries lie from where they were in each earlier round.

    ``history`` holds the codebooks (part, entry, component) of all rounds so far. The first result is the net way of each
    entry by round, part and entry: the norm of the sum of its moves, never more than the sum of their norms.
    The second is the longest way of any other entry of the same part.
    """
    now = history[-1]
    own = np.stack([np.sqrt(((now - then).astype(float) ** 2).sum(2)) for then in history]) * (1 + SAFETY)
    others = np.zeros_like(own)
    if own.shape[2] > 1:
        ranked = np.sort(own, axis=2)
        others = np.where(own == ranked[:, :, -1:], ranked[:, :, -2:-1], ranked[:, :, -1:])
        several = (own == ranked[:, :, -1:]).sum(2, keepdims=True) > 1
        others = np.where(several, ranked[:, :, -1:], others)
    return own, others


def encode(state: DataFrame, history: list[np.ndarray], last: bool) -> DataFrame:
    """Give each part of each vector the code of its nearest entry.

    A part keeps its code while the distance to its entry, as of the round its bounds are from, plus that entry's
    displacement since then stays below the distance to all others less theirs. Otherwise all entries are compared.
    """
    books, stamp = history[-1], len(history) - 1
    parts, entries, width = books.shape
    own, others = displacements(history)
    names = state.columns

    def batches(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups:
            n = group.num_rows
            if not n:
                continue
            v = matrix(group["v"], n)
            codes, stamps, upper, lower = (matrix(group[c], n).copy() for c in ("codes", "stamps", "upper", "lower"))
            error = np.zeros(n, np.int64)
            for p in range(parts):
                piece = v[:, p * width:(p + 1) * width]
                code, since = codes[:, p], stamps[:, p]
                far = upper[:, p] + own[since, p, code]
                rows = np.flatnonzero(~(far < lower[:, p] - others[since, p, code]))
                if len(rows):
                    squares = squared_distances(piece[rows], books[p])
                    best, at = squares.argmin(1), np.arange(len(rows))
                    upper[rows, p] = np.sqrt(squares[at, best]) * (1 + SAFETY) + SAFETY
                    squares[at, best] = np.iinfo(np.int64).max
                    lower[rows, p] = np.sqrt(squares.min(1)) * (1 - SAFETY) if entries > 1 else np.inf
                    codes[rows, p], stamps[rows, p] = best, stamp
                if last:
                    apart = piece.astype(np.int64) - books[p][codes[:, p]]
                    error += (apart * apart).sum(1)
            yield pa.RecordBatch.from_arrays(
                [group["vec_id"], group["label"], lists(v, pa.int32()), lists(codes, pa.int16()), lists(stamps, pa.int8()),
                 lists(upper, pa.float64()), lists(lower, pa.float64()), pa.array(error)], names)

    return state.mapInArrow(batches, STATE)


def moved_books(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry at the floor of the mean of the vector parts it stands for."""
    parts, entries, width = books.shape
    pieces = state.select("v", F.posexplode("codes").alias("part", "code"))
    sums = pieces.groupBy("part", "code").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.get("v", F.col("part") * width + i).cast("long")).alias(f"s{i}") for i in range(width)]).collect()
    counts = {r.part * entries + r.code: r.n for r in sums}
    flat = floor_means(books.reshape(parts * entries, width), ((r.part * entries + r.code, r[3:]) for r in sums), counts)
    return flat.reshape(books.shape)


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Replace each vector by one code per part; returns vec_id, label, codes and squared error, and the codebooks.

    ``vectors`` has vec_id, embedding and label; other columns are ignored. Vectors that are null, empty or hold null or
    non-finite components are left out; each component becomes floor(scale * x). All vectors must be as long as the one with
    the smallest vec_id and ``parts`` must divide that length, otherwise they are left out too. Each part has a codebook,
    which starts with that part of the first ``entries`` vectors by vec_id (all, if there are fewer; null ids last).
    Each round gives every part its nearest entry (ties: the first) and moves entries to the floor of the mean of their parts;
    a last assignment follows. Codebooks have the shape (part, entry, component). Repeated rows each count; an empty table
    gives an empty result.

    A round is one pass over the vectors where they lie; only sums per entry move. ``rounds`` may be up to 126.
    """
    spark = vectors.sparkSession
    work = Working(spark, "codes")
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                          "embedding").where(usable(F.col("embedding")) & (F.size("embedding") % parts == 0)).select(
        "vec_id", "label", scaled(F.col("embedding"), scale).alias("v"))
    by_id = F.col("vec_id").asc_nulls_last()
    first = kept.orderBy(by_id, "v").limit(entries).collect()
    if not first:
        return (spark.createDataFrame([], "vec_id long, label string, codes array<smallint>, error long"),
                np.empty((parts, 0, 0), np.int64))
    dims = len(first[0].v)
    kept = kept.where(F.size("v") == dims)
    if any(len(r.v) != dims for r in first):
        first = kept.orderBy(by_id, "v").limit(entries).collect()
    books = np.array([r.v for r in first], dtype=np.int64).reshape(len(first), parts, dims // parts).transpose(1, 0, 2)
    history = [books]

    def start(value, kind: str):
        return F.array_repeat(F.lit(value).cast(kind), parts)

    state = kept.select("*", start(0, "smallint").alias("codes"), start(0, "tinyint").alias("stamps"),
                        start(float("inf"), "double").alias("upper"), start(0.0, "double").alias("lower"),
                        F.lit(0).cast("long").alias("error"))
    for _ in range(rounds):
        state = work.store(encode(state, history, last=False))
        history.append(moved_books(state, history[-1]))
    state = work.store(encode(state, history, last=True).select("vec_id", "label", "codes", "error"))
    return state, history[-1]


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's code of 16 bytes, its squared error, that of all with its label, and a digest of the codebooks."""
    coded, books = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    keyed = coded.select("vec_id", "codes", "error", F.col("label").isNull().alias("unlabelled"),
                         F.coalesce("label", F.lit("")).alias("label"))
    totals = keyed.groupBy("unlabelled", "label").agg(F.sum("error").alias("label_error"))
    digits = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c.cast("int"))), 2, "0")), "")
    return salted_join(keyed, totals, ["unlabelled", "label"], salt_of="vec_id").select(
        "vec_id", digits.alias("code"), "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))
