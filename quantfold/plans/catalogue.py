"""Jobs over the instrument catalogue, the run store and forecast requests."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.functions.columns import norm_ticker, utc_date
from quantfold.operators import audit, gaps
from quantfold.operators import catalogue as cat
from quantfold.operators import indicators as ind
from quantfold.operators import tracking
from quantfold.operators.datasets import WINDOW_SIZE
from quantfold.plans.bars import AS_OF, CLOSE_VOLUME, clean
from quantfold.sources.feed import checked_feed
from quantfold.sources.tables import Tables


def list_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The instrument catalogue offered to forecast clients."""
    return cat.list_instruments(Tables(spark, data_dir).symbols)


def unmatched_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers present only in the feed or only in the catalogue."""
    t = Tables(spark, data_dir)
    return cat.unmatched_tickers(t.symbols, clean(spark, data_dir, ["ticker", "date"]))


def safe_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """File-safe ticker names and whether two tickers share one."""
    return cat.safe_names(Tables(spark, data_dir).symbols)


def experiment_names(spark: SparkSession, data_dir: str, base: str = "price_lstm") -> DataFrame:
    """Each catalogue ticker's experiment name and whether it exists yet."""
    t = Tables(spark, data_dir)
    return tracking.experiment_names(t.symbols, t.runs, base)


def check_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every logged forecast request (unknown ticker, horizon limits)."""
    t = Tables(spark, data_dir)
    return cat.check_requests(t.forecast_requests, t.symbols)


def bars_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest indicators with the catalogue name and a catalogue flag."""
    t = Tables(spark, data_dir)
    latest = ind.latest_indicators(ind.build_features(clean(spark, data_dir, CLOSE_VOLUME)))
    return cat.bars_with_names(latest, t.symbols)


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which catalogue tickers still need a search after a stopped job."""
    t = Tables(spark, data_dir)
    return tracking.resume_plan(t.symbols, t.runs)


def runs_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tracked run with its params and latest standard metrics."""
    t = Tables(spark, data_dir)
    return tracking.runs_wide(t.runs, t.run_metrics)


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search, the finished trial with the lowest last-epoch validation loss."""
    t = Tables(spark, data_dir)
    return tracking.best_trial(t.runs, t.run_metrics)


def best_parent_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue ticker, the search whose model is served."""
    t = Tables(spark, data_dir)
    return tracking.best_parent_run(t.symbols, t.runs, t.run_metrics)


def best_params(spark: SparkSession, data_dir: str, pick: str = "latest") -> DataFrame:
    """Typed best hyper-parameters and recorded scores of one search per ticker."""
    t = Tables(spark, data_dir)
    return tracking.best_params(t.symbols, t.runs, t.run_metrics, pick)


def loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation loss per run and epoch."""
    return tracking.loss_curves(Tables(spark, data_dir).run_metrics)


def training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last train and validation loss of each ticker's served search, or FAILED."""
    t = Tables(spark, data_dir)
    return tracking.training_summary(t.symbols, t.runs, t.run_metrics)


def trial_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wall time of every finished run with its size parameters."""
    t = Tables(spark, data_dir)
    return tracking.trial_durations(t.runs, t.run_metrics)


def median_prune(spark: SparkSession, data_dir: str, warmup: int = 5,
                 startup: int = 5) -> DataFrame:
    """Replay of median early stopping over the logged trial curves."""
    t = Tables(spark, data_dir)
    return tracking.median_prune(t.runs, t.run_metrics, warmup, startup)


def series_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each catalogue ticker can be trained and served, and why not.

    Counts come from grouped aggregates over clean bars and features; the
    reasons are checked in order: no data, too short, no finished search,
    no stored model for the served search, else ready.
    """
    t = Tables(spark, data_dir)
    complete = reduce(and_, [F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) for c in ind.FEATURES])
    counts = (ind.indicator_frame(clean(spark, data_dir, CLOSE_VOLUME)).groupBy("ticker")
              .agg(F.count(F.lit(1)).alias("bars"), F.count_if(complete).alias("feature_rows")))
    finished = (t.runs.where((tracking.run_type() == "parent")
                             & (F.col("status") == "FINISHED"))
                .select(tracking.run_ticker().alias("ticker")).distinct()
                .withColumn("has_run", F.lit(True)))
    served = tracking.best_parent_run(t.symbols, t.runs, t.run_metrics).select("ticker", "run_id")
    stored = t.model_store.select("run_id").distinct().withColumn("has_model", F.lit(True))
    with_model = served.join(stored, "run_id", "left").select(
        "ticker", F.coalesce("has_model", F.lit(False)).alias("has_model"))
    base = (t.symbols.select("ticker")
            .join(counts, "ticker", "left")
            .join(finished, "ticker", "left")
            .join(with_model, "ticker", "left"))
    bars_n = F.coalesce("bars", F.lit(0)).cast("long")
    feats_n = F.coalesce("feature_rows", F.lit(0)).cast("long")
    seqs = F.greatest(feats_n - F.lit(WINDOW_SIZE), F.lit(0)).cast("long")
    status = (F.when(bars_n == 0, "no_data")
              .when((feats_n <= WINDOW_SIZE) | (F.floor(seqs * F.lit(0.9)) == 0), "too_short")
              .when(F.col("has_run").isNull(), "no_run")
              .when(~F.coalesce("has_model", F.lit(False)), "no_model")
              .otherwise("ready"))
    return base.select("ticker", bars_n.alias("bars"), feats_n.alias("feature_rows"),
                       seqs.alias("sequences"), status.alias("status"))


def data_freshness(spark: SparkSession, data_dir: str, as_of: str = "2024-12-31",
                   max_bar_age_days: int = 5) -> DataFrame:
    """How current each catalogue ticker's data is, as of a date.

    Per catalogue ticker: the newest successful unadjusted download (its
    ticker normalized), the newest clean bar, their ages in days at
    ``as_of``, and ``stale`` when there is no bar or the newest bar is older
    than ``max_bar_age_days`` (or the series is delisted by then).  Downloads
    and bars after ``as_of`` do not count.  Serving should
    refresh stale series before answering requests.
    """
    t = Tables(spark, data_dir)
    day = F.lit(as_of).cast("date")
    fetches = (t.downloads.where((F.col("status") == "ok") & ~F.col("auto_adjust")
                                 & (utc_date("fetched_at") <= day))
               .groupBy(norm_ticker("ticker").alias("ticker"))
               .agg(F.max("fetched_at").alias("last_fetch")))
    last_bar = (clean(spark, data_dir, ["ticker", "date"]).where(F.col("date") <= day).groupBy("ticker")
                .agg(F.max("date").alias("last_bar")))
    bar_age = F.datediff(day, F.col("last_bar"))
    fetch_day = utc_date("last_fetch")
    return (t.symbols.select("ticker", "delisted_on")
            .join(fetches, "ticker", "left").join(last_bar, "ticker", "left")
            .select("ticker", "last_fetch", "last_bar",
                    F.datediff(day, fetch_day).alias("fetch_age_days"),
                    bar_age.alias("bar_age_days"),
                    (F.col("last_bar").isNull() | (bar_age > max_bar_age_days)
                     | F.coalesce(F.col("delisted_on") <= day, F.lit(False))).alias("stale")))


def audit_run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags, params, metrics, parents and models that searches should have recorded but did not."""
    t = Tables(spark, data_dir)
    return audit.missing_records(t.runs, t.run_metrics, t.model_store)


def plan_backfill(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Trading days that each catalogue series lacks up to ``as_of``, and the shortest download that covers each gap."""
    t = Tables(spark, data_dir)
    return gaps.missing_days(gaps.returned_days(checked_feed(t.bar_feed, t.downloads)), t.symbols, as_of)
