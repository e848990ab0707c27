"""Jobs over raw and clean daily bars: ingestion, audits, indicators, profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantfold.functions.calendar import PERIOD_MONTHS
from quantfold.operators import adjusted
from quantfold.operators import indicators as ind
from quantfold.operators import profile
from quantfold.session import fresh_dir
from quantfold.sources import feed as feedlib
from quantfold.sources.lineitem import bars_from_lines
from quantfold.sources.tables import Tables, read_table

PERIOD_BARS = {"1d": 1, "5d": 5}
AS_OF = "2024-12-31"  # where trailing periods end unless told otherwise


OHLCV = ["ticker", "date", "open", "high", "low", "close", "volume"]
CLOSE_VOLUME = ["ticker", "date", "close", "volume"]


def of_tickers(rows: DataFrame, tickers: list[str] | DataFrame | None) -> DataFrame:
    """The rows of some tickers, given as a list or as a DataFrame with a column ticker; None keeps all."""
    if tickers is None:
        return rows
    if isinstance(tickers, DataFrame):
        return rows.join(tickers.select("ticker"), "ticker", "left_semi")
    return rows.where(F.col("ticker").isin([t.strip().upper() for t in tickers]))


def clean(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
          tickers: list[str] | DataFrame | None = None, period: str | None = None,
          as_of: dt.date | str | None = None) -> DataFrame:
    """The clean bars of a data folder (newest valid fetch per ticker and day).

    ``tickers`` and ``period`` (see :func:`trailing_period_of`) limit the bars; by
    default all are kept.  With ``as_of`` alone, those up to that day are kept.  A list of tickers and a period of months reach the
    scan of the feed.  A DataFrame of tickers is joined to the newest rows, where it shares
    its shuffle with the windows per ticker instead of moving the whole feed.
    """
    t = Tables(spark, data_dir)
    bars = of_tickers(feedlib.clean_bars(t.bar_feed, t.downloads, columns), tickers)
    return bars if period is None and as_of is None else trailing_period_of(bars, period or "max", as_of or AS_OF)


def features(spark: SparkSession, data_dir: str, annualize: bool = False, **chosen) -> DataFrame:
    """The feature rows of a data folder (clean bars through the nine features).

    ``chosen`` may name the tickers, period and as_of of :func:`clean`.
    """
    return ind.build_features(clean(spark, data_dir, CLOSE_VOLUME, **chosen), annualize)


def ingest_bar_downloads(spark: SparkSession, data_dir: str,
                         bars_path: str | None = None,
                         quarantine_path: str | None = None) -> DataFrame:
    """Validate the feed, write the quarantine table and merge into the bars table.

    Without explicit paths both tables go to a new folder below the
    session's checkpoint folder.  Returns the bars table as written.
    """
    t = Tables(spark, data_dir)
    if bars_path is None or quarantine_path is None:
        base = fresh_dir(spark, "ingest")
        bars_path = bars_path or f"{base}/bars"
        quarantine_path = quarantine_path or f"{base}/quarantine"
    return feedlib.run_ingest(spark, t.bar_feed, t.downloads, bars_path, quarantine_path)


def normalize_bar_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows typed and flat: normalized ticker, UTC date, NaN as NULL; none dropped."""
    return feedlib.normalize_bar_feed(read_table(spark, data_dir, "bar_feed"))


def quarantine_bad_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows failing validation, with the first failed rule and the number of copies."""
    t = Tables(spark, data_dir)
    return feedlib.quarantine(t.bar_feed, t.downloads)


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days whose close differs between downloads, with first and final close."""
    t = Tables(spark, data_dir)
    return feedlib.bar_revisions(t.bar_feed, t.downloads)


def adjusted_history(spark: SparkSession, data_dir: str, tickers: list[str] | None = None) -> DataFrame:
    """One dividend-adjusted price history per series, as of its last day, with the factor of each day."""
    t = Tables(spark, data_dir)
    return adjusted.adjusted_history(of_tickers(feedlib.usable_rows(feedlib.checked_feed(t.bar_feed, t.downloads)), tickers))


def bars_from_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in daily OHLCV bars per supplier from order lines."""
    return bars_from_lines(spark.read.parquet(f"{data_dir.rstrip('/')}/lineitem.parquet"))


def trailing_period_of(bars: DataFrame, period: str = "max",
                       as_of: dt.date | str = AS_OF) -> DataFrame:
    """Keep each series' bars within a named trailing period ending at ``as_of``.

    1d and 5d keep the last 1 or 5 bars; 1mo, 1y, 5y, 20y keep dates after
    ``as_of`` minus 1, 12, 60 or 240 months (month-end clamped); max keeps all.
    """
    as_of_col = F.lit(as_of).cast("date")
    upto = bars.where(F.col("date") <= as_of_col)
    if period in PERIOD_BARS:
        rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.col("date").desc()))
        return upto.withColumn("_r", rank).where(F.col("_r") <= PERIOD_BARS[period]).drop("_r")
    if period in PERIOD_MONTHS:
        return upto.where(F.col("date") > F.add_months(as_of_col, -PERIOD_MONTHS[period]))
    if period == "max":
        return upto
    raise ValueError(f"unknown period {period!r}")


def period_name(period: Column) -> Column:
    """A recorded period, or max where it isn't the name of one."""
    return F.when(period.isin(*PERIOD_BARS, *PERIOD_MONTHS), period).otherwise("max")


def trailing_periods_of(bars: DataFrame, periods: DataFrame, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Like :func:`trailing_period_of`, with a period of its own for each series.

    ``periods`` has ticker and period; a period without a known name counts as max.  Series it does not list are left out.
    """
    def lookup(lengths: dict[str, int]) -> Column:
        return F.create_map(*[F.lit(x) for item in lengths.items() for x in item])[F.col("_period")]

    day = F.lit(as_of).cast("date")
    newest_first = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    limited = (bars.where(F.col("date") <= day)
               .join(periods.select("ticker", F.coalesce("period", F.lit("max")).alias("_period")), "ticker")
               .withColumn("_rank", F.row_number().over(newest_first)))
    inside = F.coalesce(F.col("date") > F.add_months(day, -lookup(PERIOD_MONTHS)), F.col("_rank") <= lookup(PERIOD_BARS), F.lit(True))
    return limited.where(inside).select(*bars.columns)


def trailing_period(spark: SparkSession, data_dir: str, period: str = "max",
                    as_of: str = AS_OF) -> DataFrame:
    """Each series' clean bars within a named trailing period ending at ``as_of``."""
    return trailing_period_of(clean(spark, data_dir), period, as_of).select(
        "ticker", "date", "open", "high", "low", "close", "adj_close", "volume")


def head_bars(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n clean bars of every series, ranked in date order."""
    return profile.head(clean(spark, data_dir, OHLCV), n)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday number (Monday 0), month and weekday name of each clean bar."""
    return ind.calendar(clean(spark, data_dir, ["ticker", "date"]))


def candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candlestick rows with a green/red direction per clean bar."""
    return ind.candles(clean(spark, data_dir, OHLCV))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple return of each clean bar against the previous bar of its series."""
    return ind.daily_returns(clean(spark, data_dir, CLOSE_VOLUME))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 20- and 50-row moving averages of the close (full windows only)."""
    return ind.moving_averages(clean(spark, data_dir, CLOSE_VOLUME))


def return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 20-row sample deviation of returns, raw and annualized."""
    return ind.return_volatility(clean(spark, data_dir, CLOSE_VOLUME))


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-row Bollinger bands of the close, two sample deviations wide."""
    return ind.bollinger(clean(spark, data_dir, CLOSE_VOLUME))


def rsi_wilder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Wilder RSI (window 14) of the close per series."""
    return ind.rsi(clean(spark, data_dir, CLOSE_VOLUME))


def build_features(spark: SparkSession, data_dir: str, annualize: bool = False, **chosen) -> DataFrame:
    """The nine model features per clean bar (of the ``chosen`` tickers and period), warm-up and incomplete rows removed."""
    return features(spark, data_dir, annualize, **chosen)


def latest_indicators(spark: SparkSession, data_dir: str, **chosen) -> DataFrame:
    """Latest close, return, averages, volatility and RSI of every series, or of the ``chosen`` tickers and period."""
    return ind.latest_indicators(features(spark, data_dir, **chosen))


def next_close_target(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Feature rows labelled with the close k rows later."""
    return ind.next_close_target(features(spark, data_dir), k)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per raw column and series, over all feed rows."""
    return profile.null_counts(read_table(spark, data_dir, "bar_feed"))


def describe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, exact quartiles and max per series and column."""
    return profile.describe(clean(spark, data_dir, OHLCV))


def return_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of each series' daily returns."""
    return profile.return_histogram(ind.daily_returns(clean(spark, data_dir, CLOSE_VOLUME)), bins)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate return quantiles per series from a mergeable sketch."""
    return profile.approx_quantiles(ind.daily_returns(clean(spark, data_dir, CLOSE_VOLUME)))


def explore_series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration notebook for every series in one table per ticker.

    Per ticker: raw rows and missing closes in the feed, clean bars, first and
    last date, green-candle share, return mean, deviation and extremes,
    latest close with its Bollinger bands and latest raw and annualized
    volatility.  Every statistic is a grouped aggregate or a window over the
    ticker-partitioned clean bars, so the table scales with the number of
    series.
    """
    t = Tables(spark, data_dir)
    raw = (profile.null_counts(t.bar_feed).where(F.col("column") == "close")
           .select("ticker", F.col("rows").alias("raw_rows"),
                   F.col("missing").alias("raw_missing_close")))
    bars = feedlib.clean_bars(t.bar_feed, t.downloads, ["ticker", "date", "open", "close"])
    vol = ind.rolling_std(20, "ret")
    enriched = (bars.select("ticker", "date", "open", "close",
                            ind.returns_col().alias("ret"),
                            ind.moving_average(20).alias("middle"),
                            ind.rolling_std(20).alias("std20"))
                .select("*", vol.alias("volatility")))
    stats = enriched.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.avg((F.col("close") >= F.col("open")).cast("double")).alias("green_share"),
        F.avg("ret").alias("ret_mean"),
        F.stddev_samp("ret").alias("ret_std"),
        F.min("ret").alias("ret_min"),
        F.max("ret").alias("ret_max"),
        F.max_by(F.struct("close", "middle", "std20", "volatility"), "date").alias("last"))
    return (stats.join(raw, "ticker", "full_outer")
            .select("ticker", F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"),
                    F.coalesce("raw_missing_close", F.lit(0)).alias("raw_missing_close"),
                    F.coalesce("bars", F.lit(0)).alias("bars"), "first_date", "last_date",
                    "green_share", "ret_mean", "ret_std", "ret_min", "ret_max",
                    F.col("last.close").alias("last_close"),
                    F.col("last.middle").alias("bollinger_middle"),
                    (F.col("last.middle") + 2 * F.col("last.std20")).alias("bollinger_upper"),
                    (F.col("last.middle") - 2 * F.col("last.std20")).alias("bollinger_lower"),
                    F.col("last.volatility").alias("volatility"),
                    (F.col("last.volatility") * F.lit(ind.SQRT_252)).alias("annualized_volatility")))
