"""Data profiles of raw and clean bars, per series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantfold.functions.columns import norm_ticker

RAW_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]
DESCRIBE_COLUMNS = ["open", "high", "low", "close", "volume"]


def _unpivot(frame: DataFrame, ids: list[str], cols: list[str]) -> DataFrame:
    return frame.unpivot(ids, [F.col(c).cast("double").alias(c) for c in cols],
                         "column", "value")


def null_counts(feed: DataFrame) -> DataFrame:
    """Rows and missing (NULL or NaN) values per series and raw column.

    A single grouped pass with conditional counts, so every column's count
    comes from one partial aggregate per ticker and task.
    """
    def missing(c: str):
        col = F.col(c)
        bad = col.isNull() | F.isnan(col) if c != "volume" else col.isNull()
        return F.count_if(bad).alias(c)

    counts = (feed.select(norm_ticker("ticker").alias("ticker"), *RAW_COLUMNS)
              .groupBy("ticker")
              .agg(F.count(F.lit(1)).alias("rows"), *[missing(c) for c in RAW_COLUMNS]))
    return counts.unpivot(["ticker", "rows"], RAW_COLUMNS, "column", "missing").select(
        "ticker", "column", "rows", "missing")


def describe(bars: DataFrame, cols: list[str] = DESCRIBE_COLUMNS) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per series and column.

    Quartiles use exact linear interpolation at position (count - 1) * p.
    A group is one series' values of one column, bounded by its history.
    """
    long = _unpivot(bars.select("ticker", *cols), ["ticker"], cols).where(
        F.col("value").isNotNull())
    return (long.groupBy("ticker", "column")
            .agg(F.count("value").alias("count"),
                 F.avg("value").alias("mean"),
                 F.stddev_samp("value").alias("std"),
                 F.min("value").alias("min"),
                 F.percentile("value", [0.25, 0.5, 0.75]).alias("q"),
                 F.max("value").alias("max"))
            .select("ticker", "column", "count", "mean",
                    F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
                    F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75"), "max"))


def return_histogram(returns: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of each series' returns between its min and max.

    The bounds come from a per-ticker window over the already ticker-
    partitioned returns, so no join is needed before counting.
    """
    w = Window.partitionBy("ticker")
    r = returns.where(F.col("ret").isNotNull()).select(
        "ticker", "ret", F.min("ret").over(w).alias("lo"), F.max("ret").over(w).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    bucket = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("ret") - F.col("lo")) / width).cast("int") + 1, F.lit(bins)))
    width_of = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return (r.select("ticker", "lo", "hi", bucket.alias("bucket"))
            .groupBy("ticker", "bucket")
            .agg(F.count(F.lit(1)).alias("count"), F.first("lo").alias("lo"),
                 F.first("hi").alias("hi"))
            .select("ticker", "bucket",
                    (F.col("lo") + (F.col("bucket") - 1) * width_of).alias("left"),
                    (F.col("lo") + F.col("bucket") * width_of).alias("right"),
                    "count"))


QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_quantiles(returns: DataFrame, probs: list[float] = QUANTILES,
                     accuracy: int = 1000) -> DataFrame:
    """Approximate return quantiles per series from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per group and merges partial
    summaries across tasks, so cost grows with the number of series, not
    with sorting their values.  The rank error is at most n / accuracy.
    """
    q = (returns.where(F.col("ret").isNotNull())
         .groupBy("ticker")
         .agg(F.percentile_approx("ret", probs, accuracy).alias("qs")))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
                         F.col("qs").alias("q"))
    return q.select("ticker", F.inline(pairs))


def head(bars: DataFrame, n: int = 5) -> DataFrame:
    """The first n bars of every series with their rank in date order."""
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy("date"))
    return (bars.select("ticker", rank.alias("rank"), "date", "open", "high", "low",
                        "close", "volume")
            .where(F.col("rank") <= n))
