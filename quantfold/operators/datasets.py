"""Training datasets: scalers, scaled rows, sliding windows, splits, batches.

Scaling statistics are per series, computed with unbounded per-ticker
windows on the frame that is already partitioned by ticker, so scaling
needs no join and no extra exchange.  Sliding windows are built by a
bounded ``collect_list`` frame; the window length (60) bounds every row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantfold.functions.calendar import add_business_days
from quantfold.operators.indicators import FEATURES, series_window

WINDOW_SIZE = 60
TASK_SEQUENCES = 20_000  # built by one task: about 40 MB of windows


def _ticker_all():
    return Window.partitionBy("ticker")


def with_position(frame: DataFrame) -> DataFrame:
    """Row number i (0-based, date order) and row count n of each series."""
    return frame.select("*",
                        (F.row_number().over(series_window()) - 1).alias("i"),
                        F.count(F.lit(1)).over(_ticker_all()).alias("n"))


def train_rows_limit(n: Column, size: int = WINDOW_SIZE, test_size: float = 0.1) -> Column:
    """Last row index touched by training windows and targets."""
    m = F.greatest(n - F.lit(size), F.lit(0))
    return F.lit(size - 1) + F.floor(m * F.lit(1.0 - test_size))


def fit_scalers(features: DataFrame, scope: str = "all",
                cols: list[str] = FEATURES) -> DataFrame:
    """Per series min and max of each feature: the min-max scaling state.

    ``scope='train'`` uses only the rows that training windows and targets
    touch, so validation data does not leak into the scaling.
    """
    frame = features
    if scope == "train":
        frame = with_position(features).where(F.col("i") <= train_rows_limit(F.col("n")))
    elif scope != "all":
        raise ValueError(f"unknown scope {scope!r}")
    stats = frame.groupBy("ticker").agg(
        *[F.min(F.col(c).cast("double")).alias(f"{c}__lo") for c in cols],
        *[F.max(F.col(c).cast("double")).alias(f"{c}__hi") for c in cols])
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"{c}__lo").alias("lo"),
                               F.col(f"{c}__hi").alias("hi")) for c in cols])
    return stats.select("ticker", F.inline(pairs))


def _range(lo: Column, hi: Column) -> Column:
    return F.when(hi == lo, F.lit(1.0)).otherwise(hi - lo)


def scale_features(features: DataFrame, cols: list[str] = FEATURES,
                   close_range: bool = False, ranges: bool = False) -> DataFrame:
    """Min-max scale each feature with its own series' min and max (scope 'all').

    With ``close_range`` the close scaler (``close_lo``, ``close_hi``) is
    kept on every row, so later stages can return to price units without
    joining the scalers back; with ``ranges`` every scaler is kept that way
    (``{column}__lo``, ``{column}__hi``), as :func:`unscale` expects.
    """
    w = _ticker_all()
    out = []
    for c in cols:
        x = F.col(c).cast("double")
        lo, hi = F.min(x).over(w), F.max(x).over(w)
        out.append(((x - lo) / _range(lo, hi)).alias(c))
        if ranges:
            out += [lo.alias(f"{c}__lo"), hi.alias(f"{c}__hi")]
    if close_range:
        out += [F.min("close").over(w).alias("close_lo"), F.max("close").over(w).alias("close_hi")]
    return features.select("ticker", "date", *out)


def _scaler_columns(scalers: DataFrame, cols: list[str]) -> DataFrame:
    """Long scalers (ticker, column, lo, hi) to one wide row per ticker."""
    return scalers.groupBy("ticker").agg(
        *[F.max(F.when(F.col("column") == c, F.col("lo"))).alias(f"{c}__lo") for c in cols],
        *[F.max(F.when(F.col("column") == c, F.col("hi"))).alias(f"{c}__hi") for c in cols])


def unscale(frame: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    """Map scaled columns back to feature units by the ranges kept beside them."""
    out = [(F.col(c) * _range(F.col(f"{c}__lo"), F.col(f"{c}__hi")) + F.col(f"{c}__lo")).alias(c) for c in cols]
    ranges = {f"{c}__{end}" for c in cols for end in ("lo", "hi")}
    return frame.select(*[c for c in frame.columns if c not in cols and c not in ranges], *out)


def apply_scalers(frame: DataFrame, scalers: DataFrame, cols: list[str] = FEATURES,
                  inverse: bool = False) -> DataFrame:
    """Scale (or, with ``inverse``, unscale) columns with stored per-series scalers.

    Stored scalers are one wide row per series; the join is an equi-join on
    ticker whose strategy (broadcast or sort-merge) adaptive execution picks
    from the measured size of the scalers.
    """
    wide = _scaler_columns(scalers, cols)
    joined = frame.join(wide, "ticker")
    out = []
    for c in cols:
        lo, hi = F.col(f"{c}__lo"), F.col(f"{c}__hi")
        x = F.col(c).cast("double")
        val = x * _range(lo, hi) + lo if inverse else (x - lo) / _range(lo, hi)
        out.append(val.alias(c))
    keep = [c for c in frame.columns if c not in cols]
    return joined.select(*keep, *out)


def feature_vector(cols: list[str] = FEATURES) -> Column:
    return F.array(*[F.col(c).cast("float") for c in cols])


def make_sequences(scaled: DataFrame, size: int = WINDOW_SIZE, horizon: int = 1,
                   cols: list[str] = FEATURES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Sliding windows of scaled rows with the scaled close ``horizon`` rows later.

    For target row t: x = rows t-horizon-size+1 .. t-horizon (oldest first),
    y = close of row t, idx = t - size - horizon + 1.  ``keep`` names further columns of row t.
    """
    w = series_window()
    frame = w.rowsBetween(-(size + horizon - 1), -horizon)
    seq = scaled.select(
        "ticker", "date",
        (F.row_number().over(w) - 1 - (size + horizon - 1)).cast("long").alias("idx"),
        F.collect_list(feature_vector(cols)).over(frame).alias("x"),
        F.col("close").cast("float").alias("y"), *keep)
    return seq.where(F.col("idx") >= 0).select("ticker", "idx", "date", "x", "y", *keep)


def chronological_split(sequences: DataFrame, test_size: float = 0.1, total: Column | None = None) -> DataFrame:
    """Leading sequences of each series train, the trailing ``test_size`` validate.

    ``total`` is the number of the series' sequences, if the rows know it.
    """
    m = F.count(F.lit(1)).over(_ticker_all()) if total is None else total
    cut = F.floor(m * F.lit(1.0 - test_size))
    return sequences.withColumn(
        "split", F.when(F.col("idx") < cut, F.lit("train")).otherwise(F.lit("validation")))


def spread_series(features: DataFrame) -> DataFrame:
    """Feature rows in as many tasks as their windows need, which hold 60 times the rows; sized by the rows, tasks would be few and long."""
    return features.repartition(max(1, math.ceil(features.count() / TASK_SEQUENCES)), "ticker")


def split_sequences(scaled: DataFrame) -> DataFrame:
    """Sequences of scaled rows with their split.

    Rows are counted before the windows are built: counting the sequences would hold a whole series of them, 60 times its rows.
    """
    counted = scaled.withColumn("n", F.count(F.lit(1)).over(_ticker_all()))
    sequences = make_sequences(counted, keep=("n",))
    return chronological_split(sequences, total=F.col("n") - F.lit(WINDOW_SIZE)).drop("n")


def split_counts(split: DataFrame) -> DataFrame:
    return (split.groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(F.col("split") == "train").alias("train"),
                 F.count_if(F.col("split") == "validation").alias("validation")))


def assign_batches(split: DataFrame, batch_size: int = 32, shuffle: bool = False,
                   seed: int = 0) -> DataFrame:
    """Mini-batch number per sequence within its series and split.

    With ``shuffle`` the training rows are ordered by a seeded hash of
    (seed, ticker, idx), which gives the same batches for the same seed under
    any partitioning; validation rows always keep idx order.
    """
    order = F.col("idx")
    if shuffle:
        order = F.when(F.col("split") == "train",
                       F.xxhash64(F.lit(seed), F.col("ticker"), F.col("idx"))
                       ).otherwise(F.col("idx"))
    w = Window.partitionBy("ticker", "split").orderBy(order, F.col("idx"))
    pos = F.row_number().over(w) - 1
    return split.select("ticker", "split", "idx",
                        F.floor(pos / F.lit(batch_size)).cast("int").alias("batch"))


def last_window(scaled: DataFrame, include_last: bool = False,
                size: int = WINDOW_SIZE, cols: list[str] = FEATURES, keep: tuple[str, ...] = ()) -> DataFrame:
    """The seed window of each series' forecast, for series with a sequence.

    Default: rows n-61 .. n-2, the window of the last sequence, leaving the
    newest row out; ``include_last``: rows n-60 .. n-1.  Only the last
    size + 1 rows of each series are collected.  ``keep`` names columns that are the same on all rows of a series.
    """
    pos = with_position(scaled)
    last = F.col("n") - 1
    lo = last - size + (1 if include_last else 0)
    hi = last - (0 if include_last else 1)
    rows = pos.where((F.col("n") > size) & (F.col("i") >= last - size))
    return (rows.groupBy("ticker")
            .agg(F.max("date").alias("last_date"), *[F.max(c).alias(c) for c in keep],
                 F.sort_array(F.collect_list(
                     F.struct(F.col("i"), feature_vector(cols).alias("v"),
                              F.col("i").between(lo, hi).alias("keep")))).alias("rows"))
            .select("ticker", "last_date", *keep,
                    F.transform(F.filter("rows", lambda r: r["keep"]), lambda r: r["v"])
                    .alias("x")))


def future_business_dates(last_dates: DataFrame, n: int = 5) -> DataFrame:
    """The next n Monday-to-Friday dates after each series' last date."""
    if not 1 <= n <= 40:
        raise ValueError("n must be between 1 and 40")
    return (last_dates.select("ticker", "last_date",
                              F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))
            .select("ticker", "step",
                    add_business_days(F.col("last_date"), F.col("step")).alias("date")))
