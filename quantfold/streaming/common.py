"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def stream_source(path: str) -> str:
    """A stream path for a table stored as one file or as a folder of parts."""
    return path if path.endswith("/") else f"{path}*"


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source(path))


def batch_path(root: str, batch_id: int) -> str:
    """Folder of one micro-batch's output; rewriting it on replay is idempotent."""
    return f"{root}/batch_id={batch_id}"


def read_log(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batches of a log folder written with :func:`batch_path` (empty if none)."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(root)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], full)
        raise


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
