"""Technical indicators per series.

All windows share ``partitionBy(ticker).orderBy(date)``, so one exchange and
one sort serve every indicator of a frame.  After de-duplication a series
holds at most one row per calendar day, so a per-ticker window partition is
bounded by the length of the history (about 7,800 rows for 30 years), not
by the volume of raw data; the number of series is what scales.

Windows count rows, not days, and a trailing statistic is NULL until its
window is full (no partial windows).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURES = ["close", "day_of_week", "month", "volume", "ret", "ma20", "ma50",
            "volatility", "rsi"]

SQRT_252 = math.sqrt(252.0)


def series_window(key: str = "ticker", order: str = "date"):
    return Window.partitionBy(key).orderBy(order)


def trailing(n: int, key: str = "ticker", order: str = "date"):
    return series_window(key, order).rowsBetween(-(n - 1), Window.currentRow)


def full_window(agg: Column, col: str | Column, n: int, key: str = "ticker",
                order: str = "date") -> Column:
    """``agg`` over the last n rows, NULL unless all n rows hold a value."""
    w = trailing(n, key, order)
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.count(c).over(w) == n, agg.over(w))


def returns_col(col: str = "close", key: str = "ticker", order: str = "date") -> Column:
    """Simple return against the previous row of the series; NULL on the first."""
    prev = F.lag(col).over(series_window(key, order))
    return F.try_divide(F.col(col), prev) - F.lit(1.0)


def daily_returns(bars: DataFrame, col: str = "close") -> DataFrame:
    return bars.select("ticker", "date", col, returns_col(col).alias("ret"))


def moving_average(n: int, col: str = "close") -> Column:
    return full_window(F.avg(col), col, n)


def moving_averages(bars: DataFrame, lengths: tuple[int, ...] = (20, 50)) -> DataFrame:
    return bars.select("ticker", "date",
                       *[moving_average(n).alias(f"ma{n}") for n in lengths])


def rolling_std(n: int, col: str = "close") -> Column:
    """Sample standard deviation over the last n rows (divisor n - 1)."""
    return full_window(F.stddev_samp(col), col, n)


def return_volatility(bars: DataFrame, n: int = 20) -> DataFrame:
    with_ret = bars.select("ticker", "date", returns_col().alias("ret"))
    vol = rolling_std(n, "ret")
    return with_ret.select("ticker", "date", vol.alias("volatility"),
                           (vol * F.lit(SQRT_252)).alias("annualized"))


def bollinger(bars: DataFrame, n: int = 20, k: float = 2.0) -> DataFrame:
    """Middle band = n-row mean; upper/lower = middle +- k sample deviations."""
    mid = moving_average(n)
    std = rolling_std(n)
    return (bars.select("ticker", "date", "close", mid.alias("middle"),
                        std.alias(f"std{n}"))
            .withColumn("upper", F.col("middle") + F.lit(k) * F.col(f"std{n}"))
            .withColumn("lower", F.col("middle") - F.lit(k) * F.col(f"std{n}")))


def calendar(bars: DataFrame) -> DataFrame:
    """Weekday number (Monday = 0), month and English weekday name."""
    return bars.select("ticker", "date",
                       F.weekday("date").alias("day_of_week"),
                       F.month("date").alias("month"),
                       F.date_format("date", "EEEE").alias("day_name"))


def candles(bars: DataFrame) -> DataFrame:
    """OHLCV with a direction colour: green when close >= open, else red."""
    return bars.select("ticker", "date", "open", "high", "low", "close", "volume",
                       F.when(F.col("close") >= F.col("open"), "green")
                       .otherwise("red").alias("direction"))


# --- Wilder RSI -----------------------------------------------------------
#
# The smoothing s_t = (1 - 1/n) s_{t-1} + x_t / n runs over the whole history
# of a series; a trailing window only approximates it and long flat stretches
# defeat any cut.  It is linear, so it is computed exactly in blocks of rows:
# inside a block a discounted running sum (weights stay within r^-63), across
# blocks a carry recursion over the block ends, which a series holds a few
# hundred of at most.  The grouped pandas form below gives the same values and
# serves as a cross-check.

RSI_BLOCK = 64


def with_rsi(frame: DataFrame, n: int = 14, col: str = "close", out: str = "rsi",
             block: int = RSI_BLOCK) -> DataFrame:
    """Append the exact Wilder RSI of ``col`` per ticker, keeping all columns.

    NULL on the first n - 1 rows of a series; 100 when the smoothed losses
    are 0.  Everything runs in the JVM over the ticker partitioning: a
    running sum per block, the block-end sums of the series gathered once by
    a whole-partition frame, and per row a fold of the carry over the
    preceding blocks.  No join, no extra exchange.
    """
    a = 1.0 / n
    r = 1.0 - a
    w = series_window()
    base = frame.select(
        "*", (F.row_number().over(w) - 1).alias("_rn"),
        F.coalesce(F.col(col) - F.lag(col).over(w), F.lit(0.0)).alias("_d"))
    base = base.withColumn("_blk", F.floor(F.col("_rn") / block).cast("int")).withColumn(
        "_pos", (F.col("_rn") % block).cast("int"))
    wb = (Window.partitionBy("ticker", "_blk").orderBy("_rn")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    grow = F.pow(F.lit(r), -F.col("_pos"))
    decay = F.lit(a) * F.pow(F.lit(r), F.col("_pos"))
    local = base.select(
        "*",
        (decay * F.sum(F.greatest(F.col("_d"), F.lit(0.0)) * grow).over(wb)).alias("_lu"),
        (decay * F.sum(F.greatest(-F.col("_d"), F.lit(0.0)) * grow).over(wb)).alias("_ld"))
    whole = Window.partitionBy("ticker").rowsBetween(Window.unboundedPreceding,
                                                     Window.unboundedFollowing)
    is_end = F.col("_pos") == block - 1
    ends = local.withColumn("_e", F.sort_array(F.collect_list(
        F.when(is_end, F.struct("_blk", "_lu", "_ld"))).over(whole)))
    r_block = r ** block
    # the carry into a block: a fold over the earlier blocks' end sums, done
    # on the block's first row and spread over the block by the block window
    first_row = F.col("_pos") == 0
    done = F.slice("_e", 1, F.col("_blk"))
    def fold(field: str):
        return lambda acc, e: acc * F.lit(r_block) + e[field]

    carries = ends.select(
        *[c for c in ends.columns if c != "_e"],
        *[F.when(first_row, F.aggregate(done, F.lit(0.0), fold(k))).alias(f"_c{k}")
          for k in ("_lu", "_ld")])
    spread = carries.select(
        *[c for c in carries.columns if not c.startswith("_c")],
        *[F.first(f"_c{k}", ignorenulls=True).over(wb).alias(f"_c{k}") for k in ("_lu", "_ld")])

    def smoothed(kind: str, loc: str):
        return F.pow(F.lit(r), F.col("_pos") + 1) * F.col(f"_c{kind}") + F.col(loc)

    up_s, down_s = smoothed("_lu", "_lu"), smoothed("_ld", "_ld")
    value = (F.when(F.col("_rn") < n - 1, F.lit(None).cast("double"))
             .when(down_s == 0, F.lit(100.0))
             .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + up_s / down_s)))
    return spread.select(*frame.columns, value.alias(out))


def _wilder_rsi(close: np.ndarray, n: int) -> np.ndarray:
    d = np.diff(close, prepend=close[:1]) if len(close) else close
    up = pd.Series(np.maximum(d, 0.0))
    down = pd.Series(np.maximum(-d, 0.0))
    a = 1.0 / n
    up_s = up.ewm(alpha=a, adjust=False).mean().to_numpy()
    down_s = down.ewm(alpha=a, adjust=False).mean().to_numpy()
    with np.errstate(divide="ignore", invalid="ignore"):
        rsi = 100.0 - 100.0 / (1.0 + up_s / down_s)
    rsi = np.where(down_s == 0.0, 100.0, rsi)
    rsi[: n - 1] = np.nan
    return rsi


def with_rsi_grouped(frame: DataFrame, n: int = 14, col: str = "close",
                     out: str = "rsi") -> DataFrame:
    """The same RSI by a grouped pandas recursion, one Arrow batch per series."""
    schema = T.StructType(frame.schema.fields + [T.StructField(out, T.DoubleType())])

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="stable")
        values = _wilder_rsi(pdf[col].to_numpy(dtype="float64"), n)
        pdf[out] = pd.Series(values, index=pdf.index).astype("float64")
        pdf.loc[pdf[out].isna(), out] = None
        return pdf

    return frame.groupBy("ticker").applyInPandas(per_series, schema)


def rsi(bars: DataFrame, n: int = 14) -> DataFrame:
    return with_rsi(bars.select("ticker", "date", "close"), n).select("ticker", "date", "rsi")


# --- model features -------------------------------------------------------

def indicator_frame(bars: DataFrame, annualize: bool = False) -> DataFrame:
    """All nine features per bar before warm-up rows are removed.

    Every window shares the ticker partitioning, so features cost two
    exchanges in all (the newest-row aggregate of the clean table and the
    windows' one).
    """
    step1 = bars.select(
        "ticker", "date", "close",
        F.weekday("date").alias("day_of_week"),
        F.month("date").alias("month"),
        "volume",
        returns_col().alias("ret"),
        moving_average(20).alias("ma20"),
        moving_average(50).alias("ma50"))
    vol = rolling_std(20, "ret")
    if annualize:
        vol = vol * F.lit(SQRT_252)
    step2 = step1.select("ticker", "date", "close", "day_of_week", "month", "volume",
                         "ret", "ma20", "ma50", vol.alias("volatility"))
    return with_rsi(step2)


def build_features(bars: DataFrame, annualize: bool = False) -> DataFrame:
    """The nine model features per clean bar, rows with any NULL dropped.

    Indicators are computed over the whole series first and not recomputed
    after dropping, so N bars without NULL volume give N - 49 rows.
    """
    return indicator_frame(bars, annualize).na.drop(subset=FEATURES)


def latest_row(frame: DataFrame, order: str = "date", key: str = "ticker") -> DataFrame:
    """The row with the greatest ``order`` value of each key."""
    cols = [c for c in frame.columns if c != key]
    return (frame.groupBy(key)
            .agg(F.max_by(F.struct(*cols), F.col(order)).alias("r"))
            .select(key, *[F.col(f"r.{c}").alias(c) for c in cols]))


def latest_indicators(features: DataFrame) -> DataFrame:
    """Latest close, return, averages, volatility and RSI of each series."""
    return latest_row(features.select("ticker", "date", "close", "ret", "ma20",
                                      "ma50", "volatility", "rsi"))


def next_close_target(features: DataFrame, k: int = 1) -> DataFrame:
    """Label each feature row with the close k rows later; rows without one dropped."""
    target = F.lead("close", k).over(series_window())
    return (features.select("ticker", "date", "close", target.alias("target"))
            .where(F.col("target").isNotNull()))
