"""Serving jobs: the served model per ticker, back-tests, forecasts, responses.

The served model of a ticker is the stored model of its best search.  All
requests are answered in one batch: models are scored once per ticker (up
to the longest horizon asked for it) and the rows are then joined to the
requests, so the hot ticker's many requests cost a join, not many model runs.
Those joins are salted by request id, so the hot ticker's share of requests
spreads over many join partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantfold.functions.joins import salted_join
from quantfold.operators import catalogue as cat
from quantfold.operators import evaluation as ev
from quantfold.operators import models as mdl
from quantfold.operators import tracking
from quantfold.operators.datasets import scale_features
from quantfold.operators.indicators import build_features
from quantfold.plans.bars import CLOSE_VOLUME, clean, of_tickers
from quantfold.session import checkpoint_root, fresh_dir
from quantfold.sources.tables import Tables


def served_models(t: Tables) -> DataFrame:
    """Best search of each catalogue ticker joined to its stored model, checked."""
    best = tracking.best_parent_run(t.symbols, t.runs, t.run_metrics).select("ticker", "run_id")
    stored = t.model_store.select("run_id", "input_size", "hidden_size", "num_layers", "weights")
    return mdl.check_models(best.join(stored, "run_id"))


def load_best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The served model of every catalogue ticker and whether its weights are well formed."""
    return served_models(Tables(spark, data_dir)).select(
        "ticker", "run_id", "hidden_size", "num_layers", "valid")


def _scores(spark: SparkSession, data_dir: str, splits=("validation",),
            steps: DataFrame | None = None, tickers: list[str] | None = None, **period) -> DataFrame:
    """Served-model outputs in price units for sequences and forecast steps.

    Series without a model, or that nobody asked for, are left out before their features are built.
    """
    models = of_tickers(served_models(Tables(spark, data_dir)).where("valid"), tickers)
    feats = build_features(clean(spark, data_dir, CLOSE_VOLUME, models if steps is None else steps, **period))
    rows = mdl.scoring_rows(scale_features(feats, close_range=True))
    scores = mdl.score_series(rows, models, splits, steps)
    return mdl.forecast_dates(mdl.to_prices(scores))


def predict_validation(spark: SparkSession, data_dir: str, **chosen) -> DataFrame:
    """Dated actual and predicted closes of each served model on validation.

    ``chosen`` may name tickers, period and as_of, here and in the other jobs that take it.
    """
    return (_scores(spark, data_dir, **chosen).where(F.col("kind") == "sequence")
            .select("ticker", "date", "actual", "predicted"))


def score_splits(spark: SparkSession, data_dir: str, **chosen) -> DataFrame:
    """Actual, predicted and previous closes of each served model on training and validation."""
    return _scores(spark, data_dir, ("train", "validation"), **chosen).where(F.col("kind") == "sequence")


def regression_metrics(spark: SparkSession, data_dir: str, **chosen) -> DataFrame:
    """MSE, RMSE, MAE and R-squared of each served model per split."""
    return ev.regression_metrics(score_splits(spark, data_dir, **chosen), ["ticker", "split"])


def directional_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of validation rows whose predicted and actual signs agree."""
    scores = _scores(spark, data_dir).where(F.col("kind") == "sequence")
    return ev.directional_accuracy(scores)


def validation_epoch_loss(spark: SparkSession, data_dir: str,
                          batch_size: int | None = None) -> DataFrame:
    """Unweighted mean of per-batch validation MSE (scaled) of each served model."""
    t = Tables(spark, data_dir)
    scores = _scores(spark, data_dir).where(F.col("kind") == "sequence")
    if batch_size is None:
        parents = tracking.best_parent_run(t.symbols, t.runs, t.run_metrics).select(
            "ticker", "run_id")
        sizes = (parents.join(t.runs.select("run_id", "params"), "run_id")
                 .select("ticker", F.coalesce(
                     F.col("params").getItem("best_batch_size").try_cast("int"),
                     F.lit(32)).alias("batch_size")))
    else:
        sizes = scores.select("ticker").distinct().withColumn("batch_size", F.lit(batch_size))
    return ev.epoch_loss(scores.join(sizes, "ticker"))


def forecast_n_days(spark: SparkSession, data_dir: str, n: int = 5, tickers: list[str] | None = None,
                    **period) -> DataFrame:
    """n business-day recursive forecasts of every served model."""
    if not 1 <= n <= cat.MAX_HORIZON:
        raise ValueError("n must be between 1 and 40")
    t = Tables(spark, data_dir)
    steps = of_tickers(served_models(t).where("valid"), tickers).select("ticker", F.lit(n).alias("steps"))
    return (_scores(spark, data_dir, (), steps, **period).where(F.col("kind") == "forecast")
            .select("ticker", F.col("idx").cast("int").alias("step"), "date", "predicted"))


def answerable_requests(t: Tables) -> DataFrame:
    """Predict requests that pass validation (status ok or ok_low_reliability)."""
    checked = cat.check_requests(t.forecast_requests, t.symbols)
    return checked.where(F.col("status").isin("ok", "ok_low_reliability")).select(
        "request_id", "ticker", "n_days")


def _answered(spark: SparkSession, data_dir: str, tickers: list[str] | None = None, **period):
    """Requests that can be answered and the served-model outputs they need.

    Forecasts run once per ticker, up to the longest horizon requested for it.
    """
    t = Tables(spark, data_dir)
    requests = of_tickers(answerable_requests(t), tickers)
    steps = (requests.groupBy("ticker").agg(F.max("n_days").alias("steps"))
             .join(served_models(t).where("valid").select("ticker"), "ticker"))
    # one scoring pass serves every answer and document; it is small (per ticker)
    checkpoint_root(spark)
    scores = _scores(spark, data_dir, ("validation",), steps, **period).checkpoint(eager=True)
    # answered: the ticker's model produced a forecast (it has a seed window)
    forecast_tickers = scores.where(F.col("kind") == "forecast").select("ticker").distinct()
    answered = salted_join(requests, forecast_tickers, ["ticker"], salt_of="request_id")
    return t, answered, scores


def _expand_steps(requests: DataFrame) -> DataFrame:
    """One row per request and forecast step 1..n_days."""
    return requests.select("request_id", "ticker", "n_days",
                           F.explode(F.sequence(F.lit(1), F.col("n_days"))).alias("step"))


def _forecast_rows(scores: DataFrame) -> DataFrame:
    return scores.where(F.col("kind") == "forecast").select(
        "ticker", F.col("idx").cast("int").alias("step"), "date", "predicted")


def serve_forecasts(spark: SparkSession, data_dir: str,
                    documents_path: str | None = None, **chosen) -> DataFrame:
    """Forecast rows of every valid request with a served model; documents written.

    Requests are validated before any model work; each needed model is run
    once per ticker.  One response document per answered request is written
    as JSON lines to ``documents_path`` (default: a new folder below the
    checkpoint folder).
    """
    t, requests, scores = _answered(spark, data_dir, **chosen)
    documents = _documents(t, requests, scores)
    documents.write.mode("overwrite").json(documents_path or fresh_dir(spark, "responses"))
    return (salted_join(_expand_steps(requests), _forecast_rows(scores), ["ticker", "step"],
                        salt_of="request_id")
            .select("request_id", "ticker", "step", "date", "predicted"))


def visualize_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation actual and predicted closes for every chart request."""
    t = Tables(spark, data_dir)
    charts = salted_join(t.forecast_requests.where(F.col("endpoint") == "visualize")
                         .select("request_id", "ticker"),
                         t.symbols.select("ticker", "name"), ["ticker"], salt_of="request_id")
    val = (_scores(spark, data_dir).where(F.col("kind") == "sequence")
           .select("ticker", "date", "actual", "predicted"))
    return salted_join(charts, val, ["ticker"], salt_of="request_id").select(
        "request_id", "ticker", "name", "date", "actual", "predicted")


def _last_actual(scores: DataFrame) -> DataFrame:
    return (scores.where(F.col("kind") == "sequence").groupBy("ticker")
            .agg(F.max_by("actual", "date").alias("last_actual")))


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last actual price, horizon and last predicted price per answered request."""
    _, requests, scores = _answered(spark, data_dir)
    per_ticker = scores.groupBy("ticker").agg(
        F.max_by(F.when(F.col("kind") == "sequence", F.col("actual")),
                 F.when(F.col("kind") == "sequence", F.col("date"))).alias("last_actual"),
        F.map_from_entries(F.collect_list(F.when(
            F.col("kind") == "forecast",
            F.struct(F.col("idx").cast("int"), F.col("predicted"))))).alias("path"))
    return (salted_join(requests, per_ticker, ["ticker"], salt_of="request_id")
            .select("request_id", "ticker", "n_days", "last_actual",
                    F.col("path")[F.col("n_days")].alias("last_predicted"))
            .withColumn("change", F.col("last_predicted") - F.col("last_actual")))


def forecast_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart lines per answered request: actuals, fitted values and the forecast.

    One pass over the scores emits every line point; the forecast line
    starts at the last validation date with its actual close.
    """
    _, requests, scores = _answered(spark, data_dir)
    is_seq = F.col("kind") == "sequence"
    scores = scores.withColumn(
        "last_val", F.max(F.when(is_seq, F.col("date"))).over(Window.partitionBy("ticker")))
    last_val = F.col("last_val")

    def point(kind: str, step, value: str):
        return F.struct(F.lit(kind).alias("kind"), step.cast("int").alias("step"),
                        F.col("date").alias("date"), F.col(value).alias("value"))

    points = F.when(is_seq, F.array(point("actual", F.lit(0), "actual"),
                                    point("fitted", F.lit(0), "predicted"))).otherwise(
        F.array(point("forecast", F.col("idx"), "predicted")))
    anchor = F.when(is_seq & (F.col("date") == last_val),
                    F.array(point("forecast", F.lit(0), "actual"))).otherwise(
        F.array().cast("array<struct<kind:string,step:int,date:date,value:double>>"))
    lines = scores.select("ticker", F.inline(F.concat(points, anchor)))
    return (salted_join(requests, lines, ["ticker"], salt_of="request_id")
            .where(F.col("step") <= F.col("n_days"))
            .select("request_id", "kind", "date", "value"))


def forecast_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One response document per answered request with date-aligned arrays."""
    return _documents(*_answered(spark, data_dir))


def _documents(t: Tables, requests: DataFrame, scores: DataFrame) -> DataFrame:
    per_ticker = scores.groupBy("ticker").agg(
        F.sort_array(F.collect_list(F.when(
            F.col("kind") == "sequence",
            F.struct("date", "actual", "predicted")))).alias("val"),
        F.sort_array(F.collect_list(F.when(
            F.col("kind") == "forecast",
            F.struct(F.col("idx").cast("int").alias("step"), "date", "predicted")))).alias("fc"))
    names = t.symbols.select("ticker", "name")
    iso = "yyyy-MM-dd"
    fc = F.filter("fc", lambda r: r["step"] <= F.col("n_days"))
    per_ticker = per_ticker.join(names, "ticker", "left")
    return (salted_join(requests, per_ticker, ["ticker"], salt_of="request_id")
            .select("request_id", "ticker", "name", "n_days",
                    F.try_element_at(F.col("val"), F.lit(-1))["actual"].alias("last_actual_price"),
                    F.transform(fc, lambda r: r["predicted"]).alias("future_predictions"),
                    F.transform(fc, lambda r: F.date_format(r["date"], iso)).alias("future_dates"),
                    F.transform("val", lambda r: r["actual"]).alias("val_actuals"),
                    F.transform("val", lambda r: r["predicted"]).alias("val_predictions"),
                    F.transform("val", lambda r: F.date_format(r["date"], iso)).alias("val_dates")))


def export_forecast_documents(spark: SparkSession, data_dir: str,
                              out_path: str | None = None) -> DataFrame:
    """Write the response documents as JSON lines (one document per line).

    Without ``out_path`` they go to a new folder below the session's
    checkpoint folder.  Returns the documents as written.
    """
    docs = forecast_documents(spark, data_dir)
    out_path = out_path or fresh_dir(spark, "forecast-documents")
    docs.write.mode("overwrite").json(out_path)
    return spark.read.schema(docs.schema).json(out_path)


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human-readable dollar and percentage fields of the forecast summaries."""
    return ev.format_report(forecast_summary(spark, data_dir))


def horizon_backtest(spark: SparkSession, data_dir: str, max_steps: int = 40) -> DataFrame:
    """Error of k-step recursive forecasts per served model and step k.

    Every validation window is rolled forward up to ``max_steps`` steps the
    way requests are answered, and each step is compared with the close
    that followed.  Per ticker and step: n, RMSE and MAE in price units and
    the mean absolute percentage error; this is the evidence behind the
    low-reliability flag for long horizons.
    """
    t = Tables(spark, data_dir)
    feats = build_features(clean(spark, data_dir, CLOSE_VOLUME))
    rows = mdl.scoring_rows(scale_features(feats, close_range=True))
    paths = mdl.to_prices(mdl.recursive_backtest(rows, served_models(t).where("valid"),
                                                 max_steps))
    e = F.col("predicted") - F.col("actual")
    return (paths.groupBy("ticker", "step")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sqrt(F.avg(e * e)).alias("rmse"),
                 F.avg(F.abs(e)).alias("mae"),
                 F.avg(F.abs(F.try_divide(e, F.col("actual")))).alias("mape")))
