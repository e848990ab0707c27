"""Reading daily bars from files and giving them the standard shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantfold.functions.columns import nan_to_null

BARS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])


def read_bars(spark: SparkSession, path: str, fmt: str = "parquet",
              schema: T.StructType = BARS) -> DataFrame:
    """Daily bars from Parquet, CSV (with header) or JSON lines, declared schema."""
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    if fmt == "json":
        return reader.json(path)
    raise ValueError(f"unsupported format {fmt!r}")


def normalize_bars(frame: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename source columns to the bar shape and type them; NaN prices become NULL.

    ``mapping`` maps each bar column (ticker, date, open, high, low, close,
    volume) to a source column name, e.g. a flattened ``"Close_MSFT"`` or
    the former date index ``"Date"``.
    """
    cols = []
    for field in BARS.fields:
        src = F.col(f"`{mapping.get(field.name, field.name)}`")
        if isinstance(field.dataType, T.DoubleType):
            cols.append(nan_to_null(src.cast("double")).alias(field.name))
        else:
            cols.append(src.cast(field.dataType).alias(field.name))
    return frame.select(*cols)


def drop_incomplete(frame: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with any NULL or NaN among ``cols`` removed."""
    cond = F.lit(True)
    for c in cols:
        dtype = frame.schema[c].dataType
        ok = F.col(c).isNotNull()
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            ok = ok & ~F.isnan(c)
        cond = cond & ok
    return frame.where(cond)


def require_history(frame: DataFrame, min_rows: int) -> DataFrame:
    """Only series with more than ``min_rows`` rows (a window count, no join)."""
    n = F.count(F.lit(1)).over(Window.partitionBy("ticker"))
    return frame.withColumn("_n", n).where(F.col("_n") > min_rows).drop("_n")
