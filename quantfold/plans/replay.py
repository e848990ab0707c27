"""Past forecasts, as they were or would have been given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.functions.calendar import add_business_days
from quantfold.functions.joins import asof_join, salted_join
from quantfold.operators import knowledge
from quantfold.operators import models as mdl
from quantfold.operators.catalogue import check_requests
from quantfold.operators.datasets import last_window, scale_features
from quantfold.operators.indicators import build_features
from quantfold.plans.bars import of_tickers
from quantfold.session import checkpoint_root
from quantfold.sources.feed import checked_feed, usable_rows
from quantfold.sources.tables import Tables


def replay_served_forecasts(spark: SparkSession, data_dir: str, tickers: list[str] | None = None) -> DataFrame:
    """Each logged forecast request answered with what was known when it was asked, beside the closes that followed.

    Bars, searches, metrics and models count once they were fetched, ended or logged by the time of the request; downloads and
    runs of later days change no forecast.  Each distinct state of a series' bars is scored once, however many requests met it.
    ``actual`` is today's clean close of the date, NULL where there is none.
    """
    t = Tables(spark, data_dir)
    checkpoint_root(spark)
    asked = of_tickers(check_requests(t.forecast_requests, t.symbols, keep=("requested_at",))
                       .where(F.col("status").isin("ok", "ok_low_reliability")).drop("status"), tickers)
    served = asof_join(asked, knowledge.served_searches(t.symbols, t.runs, t.run_metrics), "ticker", "requested_at", "since")
    models = mdl.check_models(t.model_store).where("valid")
    requests = (salted_join(served.where("run_id IS NOT NULL"), models.select("run_id", "logged_at"), ["run_id"], salt_of="request_id")
                .where("logged_at <= requested_at").select("request_id", "ticker", "n_days", "requested_at", "run_id")
                .checkpoint(eager=True))
    # without requests any time will do; the result is empty
    first = F.coalesce(F.min("requested_at"), F.timestamp_micros(F.lit(0)))
    since = requests.agg(F.unix_micros(first)).first()[0]
    bars = of_tickers(usable_rows(checked_feed(t.bar_feed, t.downloads)), tickers)
    versions = of_tickers(knowledge.bar_versions(bars, F.timestamp_micros(F.lit(since))),
                          requests.select("ticker").distinct()).checkpoint(eager=True)

    changes = versions.select("ticker", F.col("known_from").alias("known_at")).distinct()
    series = F.concat_ws("\x1f", "ticker", F.unix_micros("known_at").cast("string"))
    placed = (asof_join(requests, changes, "ticker", "requested_at", "known_at").where("known_at IS NOT NULL")
              .withColumn("series", series).withColumn("state", F.concat_ws("\x1f", "series", "run_id")))
    wanted = placed.groupBy("state", "series", "ticker", "known_at", "run_id").agg(F.max("n_days").alias("steps"))
    known = knowledge.series_as_of(versions, wanted.select("series", "ticker", "known_at").distinct())
    seeds = (last_window(scale_features(build_features(known), close_range=True), keep=("close_lo", "close_hi"))
             .withColumnRenamed("ticker", "series").join(wanted, "series").checkpoint(eager=True))

    date = add_business_days(F.col("last_date"), F.col("step")).alias("date")
    steps = (mdl.forecast_windows(seeds, models)
             .join(seeds.select("state", "ticker", "run_id", "last_date", F.col("close_lo").alias("lo"), F.col("close_hi").alias("hi")), "state")
             .select("state", "step", "ticker", "run_id", date, mdl.unscale_close("scaled_pred").alias("predicted")))
    today = versions.where("known_until IS NULL").select("ticker", "date", F.col("close").alias("actual"))
    answers = steps.join(today, ["ticker", "date"], "left")
    each = placed.select("request_id", "state", F.explode(F.sequence(F.lit(1), F.col("n_days"))).alias("step"))
    return salted_join(each, answers, ["state", "step"], salt_of="request_id").select(
        "request_id", "step", "ticker", "run_id", "date", "predicted", "actual")
