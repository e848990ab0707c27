"""Integer vectors and the steps that clustering and code compression share."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.session import fresh_dir

LARGEST = 1 << 27  # scaled components stay within this, so that squared distances fit a long
EXACT_IN_DOUBLES = 1 << 21


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def scaled(vector: Column, scale: int) -> Column:
    """Components as whole numbers, floor(scale * x), within +-LARGEST."""
    return F.transform(vector, lambda x: F.floor(
        F.least(F.greatest(x.cast("double") * scale, F.lit(float(-LARGEST))), F.lit(float(LARGEST)))).cast("int"))


def matrix(column: pa.Array | pa.ChunkedArray, rows: int, dtype: type | None = None) -> np.ndarray:
    """A list column whose lists are equally long, as a matrix with one row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)
    return values if dtype is None else values.astype(dtype)


def lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The rows of a matrix as a list column."""
    n, width = rows.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * width), pa.array(rows.ravel(), kind))


def squared_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distances from each vector to each centre, both whole numbers."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(centres).max(initial=0))
    exact = largest * np.sqrt(vectors.shape[1] / 64) <= EXACT_IN_DOUBLES
    kind = np.float64 if exact else np.int64
    v, c = vectors.astype(kind), centres.astype(kind)
    out = (v * v).sum(1)[:, None] - 2 * (v @ c.T) + (c * c).sum(1)
    return out.astype(np.int64)


def floor_means(centres: np.ndarray, sums: Iterable, counts: np.ndarray) -> np.ndarray:
    """Centres moved to floor(sum / count) in each component; those without vectors stay."""
    moved = centres.copy()
    for centre, total in sums:
        moved[centre] = [int(t) // int(counts[centre]) for t in total]
    return moved


def digest(values: np.ndarray) -> str:
    """SHA-256 of the numbers in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, values.ravel().tolist())).encode()).hexdigest()


class Working:
    """The working table of a repeated step: each turn replaces the one before.

    Turns are written below the shared checkpoint folder, so a lost executor costs only tasks of the turn under
    way. Once a turn is stored, the previous one, made by the same run, is deleted.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.base, self.turn = spark, fresh_dir(spark, label), 0

    def store(self, table: DataFrame) -> DataFrame:
        path = f"{self.base}/{self.turn}"
        table.write.parquet(path)
        if self.turn:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.base}/{self.turn - 1}")
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)
        self.turn += 1
        return self.spark.read.schema(table.schema).parquet(path)
