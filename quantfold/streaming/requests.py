"""Validate forecast requests continuously as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.operators import catalogue as cat
from quantfold.session import fresh_dir
from quantfold.sources.tables import FORECAST_REQUESTS, read_table, table_path
from quantfold.streaming.common import read_stream, run_to_end


def request_statuses(requests: DataFrame, symbols: DataFrame) -> DataFrame:
    """The streaming form of request validation (stream-static join)."""
    return cat.check_requests(requests, symbols)


def start_request_checks(spark: SparkSession, requests_path: str, symbols: DataFrame,
                         out_path: str, checkpoint: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None):
    """Append each arriving request's status to a Parquet table.

    No watermark is involved: every request is validated on arrival, so a
    log line that arrives late is handled like any other.  The file sink
    records committed batches in its metadata log, so a restart from the
    checkpoint neither loses nor repeats a request.
    """
    stream = read_stream(spark, requests_path, FORECAST_REQUESTS, max_files_per_trigger)
    writer = (request_statuses(stream, symbols).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start(out_path)


def stream_check_requests(spark: SparkSession, data_dir: str,
                          work_dir: str | None = None) -> DataFrame:
    """Run request validation over all arrived requests; return the status table."""
    work_dir = work_dir or fresh_dir(spark, "request-status")
    symbols = read_table(spark, data_dir, "symbols")
    query = start_request_checks(spark, table_path(data_dir, "forecast_requests"), symbols,
                                 f"{work_dir}/status", f"{work_dir}/checkpoint")
    run_to_end(query)
    return spark.read.parquet(f"{work_dir}/status").select(
        "request_id", "ticker", F.col("n_days").cast("int").alias("n_days"), "status")
