"""Vendor downloads to the clean daily bars table.

A download returns the whole requested history, so the same ticker and day
arrives many times; the hot ticker may hold a third of all feed rows.  The
clean table keeps, per ticker and trading date, the valid row of the newest
``ok``, unadjusted download.  "Newest wins" is a max over
``(fetched_at, download_id)``, which is associative, commutative and
idempotent: merging an existing clean table with new feed rows, in any
order and any number of times, gives the same table.  The max is computed
with a map-side partial aggregate, so the duplicated hot-ticker rows shrink
before the shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.functions.columns import nan_to_null, norm_ticker, utc_date
from quantfold.session import checkpoint_root

BAR_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]
CLEAN_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "adj_close",
                 "volume", "download_id", "fetched_at"]

# Validation rules in the order they are checked; the first failure names
# the reason a feed row is quarantined.
RULES = ["unknown_download", "missing_price", "bad_close", "high_below_low",
         "negative_volume"]


def normalize_bar_feed(feed: DataFrame) -> DataFrame:
    """Typed, flat bar rows: normalized ticker, UTC trading date, NaN as null.

    Nothing is removed or merged; repeats stay.
    """
    return feed.select(
        "download_id",
        F.col("ticker").alias("raw_ticker"),
        norm_ticker("ticker").alias("ticker"),
        utc_date("price_date").alias("date"),
        *[nan_to_null(c).alias(c) for c in ["open", "high", "low", "close", "adj_close"]],
        "volume",
    )


def failure_reason(known: Column) -> Column:
    """First failed validation rule of a feed row, NULL when it is valid."""
    close = F.col("close")
    return (F.when(~known, F.lit("unknown_download"))
            .when(F.col("open").isNull() | F.col("high").isNull()
                  | F.col("low").isNull() | close.isNull(), F.lit("missing_price"))
            .when(F.isnan(close) | (close <= 0), F.lit("bad_close"))
            .when(F.col("high") < F.col("low"), F.lit("high_below_low"))
            .when(F.col("volume") < 0, F.lit("negative_volume")))


def checked_feed(feed: DataFrame, downloads: DataFrame) -> DataFrame:
    """Feed rows with their download's attributes and validation reason.

    A left join keeps rows of unknown downloads so they can be reported.
    Whether the downloads side is broadcast is left to adaptive execution,
    which decides from its measured size at run time.
    """
    dl = downloads.select(
        "download_id", "fetched_at", "status", "auto_adjust",
        F.lit(True).alias("_known"))
    joined = feed.join(dl, "download_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    return joined.withColumn("reason", failure_reason(known)).drop("_known")


def usable_rows(checked: DataFrame) -> DataFrame:
    """Valid rows of successful, unadjusted downloads, ticker and date normalized."""
    return (checked
            .where(F.col("reason").isNull()
                   & (F.col("status") == "ok") & ~F.col("auto_adjust"))
            .select(norm_ticker("ticker").alias("ticker"),
                    utc_date("price_date").alias("date"),
                    "price_date", *BAR_COLUMNS, "download_id", "fetched_at"))


def newest_order() -> Column:
    """Fetch time and download id as one number: the newest fetch is the greatest, ties go to the larger id."""
    return (F.unix_micros("fetched_at").cast("decimal(18,0)") * F.lit(f"{10 ** 19}").cast("decimal(20,0)")
            + F.col("download_id")).cast("decimal(38,0)")


def newest_per_day(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (ticker, date): the newest fetch, ties to the larger download.

    ``rows`` may mix new candidates with an existing clean table (whose rows
    carry their own ``download_id`` and ``fetched_at``); the result is the
    same either way.  Rows of one download and day are copies.  ``columns`` limits the
    carried values to what the caller needs, which keeps unused columns out
    of the scan (column pruning does not reach through the aggregate).

    Fetch time and download id form one number, and each column has a
    ``max_by`` of its own: such fixed-width buffers allow a hash aggregate,
    where a struct would have the whole feed sorted first.
    """
    keep = [c for c in (columns or CLEAN_COLUMNS) if c not in ("ticker", "date")]
    newest = [F.max_by(c, "_order").alias(c) for c in keep] or [F.lit(True).alias("_any")]
    return (rows.withColumn("_order", newest_order()).groupBy("ticker", "date").agg(*newest)
            .select("ticker", "date", *keep))


def clean_bars(feed: DataFrame, downloads: DataFrame,
               columns: list[str] | None = None) -> DataFrame:
    """The clean daily bars table from raw feed rows and the download log.

    ``columns`` (default: all clean columns) selects the output columns.
    """
    cols = columns or CLEAN_COLUMNS
    return newest_per_day(usable_rows(checked_feed(feed, downloads)), cols).select(*cols)


def quarantine(feed: DataFrame, downloads: DataFrame) -> DataFrame:
    """Feed rows failing validation: first failed rule and number of copies.

    Rows of one ``(download_id, price_date)`` are copies of each other, so
    one output row stands for all of them.
    """
    checked = checked_feed(feed, downloads).where(F.col("reason").isNotNull())
    return (checked.groupBy("download_id", "price_date")
            .agg(F.min("ticker").alias("ticker"), F.min("reason").alias("reason"),
                 F.count(F.lit(1)).alias("copies")))


def bar_revisions(feed: DataFrame, downloads: DataFrame) -> DataFrame:
    """Trading days whose close differs between downloads: first and final close."""
    rows = usable_rows(checked_feed(feed, downloads))
    per_download = (rows.groupBy("ticker", "date", "download_id")
                    .agg(F.max_by("close", "price_date").alias("close"),
                         F.max("fetched_at").alias("fetched_at")))
    return (per_download.groupBy("ticker", "date")
            .agg(F.count_distinct("close").alias("versions"),
                 F.count(F.lit(1)).alias("downloads"),
                 F.min_by("close", F.struct(F.col("fetched_at"), -F.col("download_id")))
                 .alias("first_close"),
                 F.max_by("close", F.struct("fetched_at", "download_id")).alias("final_close"),
                 (F.max("close") - F.min("close")).alias("spread"))
            .where(F.col("versions") >= 2))


def run_ingest(spark: SparkSession, feed: DataFrame, downloads: DataFrame,
               bars_path: str, quarantine_path: str) -> DataFrame:
    """Validate a feed, add to its quarantine and merge it into the bars table.

    The bars table is partitioned by year and only years that the feed
    touches are replaced.  Their merged rows are first written to a folder
    beside the years, which readers of the table do not see, and then
    published.  A run that stops in between leaves them there and the next
    run merges them again; as the merge is an idempotent max, any number of
    stops and repeats gives the same table.
    """
    update_quarantine(spark, feed, downloads, quarantine_path)

    candidates = _with_year(clean_bars(feed, downloads))
    unpublished = f"{bars_path}/_unpublished"
    left_over = _read_if_exists(spark, unpublished)
    if left_over is not None:
        candidates = candidates.unionByName(_with_year(left_over))
    existing = _read_if_exists(spark, bars_path)
    if existing is not None:
        touched = candidates.select("year").distinct()
        candidates = candidates.unionByName(existing.join(touched, "year", "left_semi").select(*candidates.columns))
    merged = f"{unpublished}/run={uuid.uuid4().hex}"
    newest_per_day(candidates).write.parquet(merged)
    publish(spark, merged, bars_path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(merged)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return read_bars_table(spark, bars_path)


def update_quarantine(spark: SparkSession, feed: DataFrame, downloads: DataFrame, path: str) -> None:
    """Add the rejected rows of a feed to the quarantine table, and drop those that can be judged by now.

    The table is partitioned by reason.  Only rows of an unknown download can ever turn out valid: their download may arrive later.  So only
    that partition is replaced; it keeps the rows that this feed did not bring again.
    """
    key = ["download_id", "price_date"]
    rejected = quarantine(feed, downloads).select(*key, "ticker", "copies", "reason")
    earlier = _read_if_exists(spark, path)
    if earlier is None:
        rejected.write.partitionBy("reason").parquet(path)
        return
    checkpoint_root(spark)
    rejected = rejected.checkpoint(eager=True)
    unknown = F.col("reason") == "unknown_download"
    waiting = earlier.where(unknown).select(*rejected.columns)
    again = feed.join(waiting.select(*key), key, "left_semi").select(*key).distinct()
    still = waiting.join(again, key, "left_anti").unionByName(rejected.where(unknown)).checkpoint(eager=True)
    still.drop("reason").write.mode("overwrite").parquet(f"{path}/reason=unknown_download")
    (rejected.where(~unknown).join(earlier.where(~unknown).select(*key), key, "left_anti")
     .write.mode("append").partitionBy("reason").parquet(path))


def publish(spark: SparkSession, merged: str, bars_path: str) -> None:
    """Replace the years of the bars table that ``merged`` holds."""
    (_with_year(spark.read.parquet(merged)).hint("rebalance", "year")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year").parquet(bars_path))


def read_bars_table(spark: SparkSession, bars_path: str) -> DataFrame:
    """The clean bars written by :func:`run_ingest`."""
    return spark.read.parquet(bars_path).select(*CLEAN_COLUMNS)


def _with_year(bars: DataFrame) -> DataFrame:
    return bars.select(*CLEAN_COLUMNS, F.year("date").alias("year"))


def _read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # the first run has no table yet
        if any(sign in str(exc) for sign in ("PATH_NOT_FOUND", "does not exist", "UNABLE_TO_INFER_SCHEMA")):
            return None
        raise
