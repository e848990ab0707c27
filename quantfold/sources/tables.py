"""Declared schemas of the service's raw tables and a reader for them.

Tables are read with explicit schemas so that a drifting upstream file fails
loudly instead of silently changing types, and so that column pruning and
filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SYMBOLS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("asset_class", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
])

DOWNLOADS = T.StructType([
    T.StructField("download_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("auto_adjust", T.BooleanType()),
    T.StructField("source", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
])

BAR_FEED = T.StructType([
    T.StructField("download_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("price_date", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

_STR_MAP = T.MapType(T.StringType(), T.StringType())

RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("experiment", T.StringType()),
    T.StructField("parent_run_id", T.StringType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("params", _STR_MAP),
    T.StructField("tags", _STR_MAP),
])

RUN_METRICS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("step", T.LongType()),
    T.StructField("ts", T.TimestampType()),
])

WEIGHTS = T.MapType(T.StringType(), T.ArrayType(T.FloatType()))

MODEL_STORE = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("artifact_path", T.StringType()),
    T.StructField("input_size", T.IntegerType()),
    T.StructField("hidden_size", T.IntegerType()),
    T.StructField("num_layers", T.IntegerType()),
    T.StructField("weights", WEIGHTS),
    T.StructField("logged_at", T.TimestampType()),
])

MODEL_SCALERS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("lo", T.DoubleType()),
    T.StructField("hi", T.DoubleType()),
])

FORECAST_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("n_days", T.IntegerType()),
    T.StructField("client_id", T.StringType()),
])

SCHEMAS = {
    "symbols": SYMBOLS,
    "downloads": DOWNLOADS,
    "bar_feed": BAR_FEED,
    "runs": RUNS,
    "run_metrics": RUN_METRICS,
    "model_store": MODEL_STORE,
    "model_scalers": MODEL_SCALERS,
    "forecast_requests": FORECAST_REQUESTS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder; declared schema when one is known."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
