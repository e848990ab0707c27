"""Centroid clustering with heap-ordered bounds."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.llm.vectors import Working, digest, floor_means, lists, matrix, scaled, squared_distances, usable

STATE = "vec_id long, v array<int>, cluster int, gap double, distance long"
LONGEST = (1 << 63) - 1
SAFETY = 1e-9  # share of a distance by which bounds give way, far above rounding errors


def expired(gaps: np.ndarray, clusters: np.ndarray, drift: np.ndarray) -> np.ndarray:
    """Rows whose gap the drift of their cluster has used up.

    Each cluster has a heap of its rows by gap. Only expired rows leave it: the first that holds ends the search.
    """
    out = []
    for c in np.unique(clusters):
        rows = np.flatnonzero(clusters == c)
        heap = list(zip(gaps[rows].tolist(), rows.tolist()))
        heapq.heapify(heap)
        while heap and heap[0][0] <= drift[c]:
            out.append(heapq.heappop(heap)[1])
    return np.array(out, dtype=np.int64)


def nearest(v: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector (ties: the first) and how much nearer it is than the next."""
    squares = squared_distances(v, centroids)
    best = squares.argmin(1)
    at = np.arange(len(v))
    upper = np.sqrt(squares[at, best])
    squares[at, best] = np.iinfo(np.int64).max
    lower = np.sqrt(squares.min(1)) if squares.shape[1] > 1 else np.full(len(v), np.inf)
    return best, lower * (1 - SAFETY) - upper * (1 + SAFETY) - SAFETY


def assign(state: DataFrame, centroids: np.ndarray, drift: np.ndarray, last: bool) -> DataFrame:
    """Assign every vector to its nearest centroid; only those whose gap has expired are compared with all.

    ``drift`` is how far each centroid may have come closer to or away from its vectors since the start. A row
    stores its gap plus the drift at that time, so gaps need no update while they hold.
    """
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            n = part.num_rows
            if not n:
                continue
            v = matrix(part["v"], n)
            cluster = part["cluster"].to_numpy(zero_copy_only=False).copy()
            gap = part["gap"].to_numpy(zero_copy_only=False).copy()
            rows = expired(gap, cluster, drift)
            if len(rows):
                best, free = nearest(v[rows], centroids)
                cluster[rows], gap[rows] = best, free + drift[best]
            distance = np.zeros(n, np.int64)
            if last:
                apart = v.astype(np.int64) - centroids[cluster]
                distance = (apart * apart).sum(1)
            yield pa.RecordBatch.from_arrays(
                [part["vec_id"], lists(v, pa.int32()), pa.array(cluster, pa.int32()), pa.array(gap), pa.array(distance)],
                ["vec_id", "v", "cluster", "gap", "distance"])

    return state.mapInArrow(batches, STATE)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64,
                    seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Group vectors around centroids; returns vec_id, cluster and squared distance, and the centroids.

    ``vectors`` has vec_id and embedding; other columns are ignored. Vectors count if they have ``dims``
    components, all finite numbers; each becomes floor(scale * x). The first centroids are the vectors with the
    smallest SHA-256 of ``seed:vec_id``. Each round assigns all vectors to the nearest centroid (ties: the smaller
    number) and moves the centroids to the floor of their vectors' mean; a last assignment follows. With fewer
    vectors than ``clusters`` there is a centroid for each; an empty table gives an empty result. Equal vectors
    and repeated rows each count. Null ids come last among the first centroids.

    Vectors stay where they are read: a round is one pass without a shuffle, and only sums per centroid move.
    """
    spark = vectors.sparkSession
    work = Working(spark, "clusters")
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(
        usable(F.col("embedding")) & (F.size("embedding") == dims)).select("vec_id", scaled(F.col("embedding"), scale).alias("v"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(draw.asc_nulls_last(), "v").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), np.empty((0, dims), np.int64)
    centroids = np.array([r.v for r in first], dtype=np.int64)
    drift = np.zeros(len(centroids))
    state = kept.select("*", F.lit(0).alias("cluster"), F.lit(float("-inf")).alias("gap"), F.lit(0).cast("long").alias("distance"))
    for _ in range(rounds):
        state = work.store(assign(state, centroids, drift, last=False))
        sums = state.groupBy("cluster").agg(
            F.count(F.lit(1)).alias("n"), *[F.sum(F.col("v")[i].cast("long")).alias(f"s{i}") for i in range(dims)]).collect()
        counts = {r.cluster: r.n for r in sums}
        moved = floor_means(centroids, ((r.cluster, r[2:]) for r in sums), counts)
        steps = np.sqrt(((moved - centroids).astype(float) ** 2).sum(1)) * (1 + SAFETY)
        others = np.array([np.delete(steps, c).max(initial=0.0) for c in range(len(steps))])
        drift, centroids = drift + steps + others, moved
    state = work.store(assign(state, centroids, drift, last=True).select("vec_id", "cluster", "distance"))
    return state, centroids


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's cluster of 16, its squared distance, the sums of distances, and a digest of its centroid."""
    assigned, centroids = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    inertia = {r.cluster: min(int(r.total), LONGEST) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    of_cluster = F.array(*[F.lit(inertia.get(c, 0)).cast("long") for c in range(len(centroids))]).cast("array<long>")
    digests = F.array(*[F.lit(digest(c)) for c in centroids]).cast("array<string>")
    return assigned.select(
        "vec_id", "cluster", "distance", F.get(of_cluster, F.col("cluster")).alias("cluster_inertia"),
        F.lit(min(sum(inertia.values()), LONGEST)).cast("long").alias("inertia"), F.get(digests, F.col("cluster")).alias("centroid_sha256"))
