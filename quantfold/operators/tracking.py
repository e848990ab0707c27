"""Queries over the run store: runs, metric history, searches and their winners.

Every tracked value is a string in ``params`` and ``tags`` maps; typed
values come from ``try_cast`` so a malformed entry becomes NULL instead of
failing a job.  "Latest value" of a metric is the row with the greatest
(step, ts), ties to the greater value, NaN above every number; that is one
``max`` over a struct, computed with partial aggregation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

STANDARD_METRICS = ["train_loss", "val_loss", "final_mse", "final_rmse", "final_mae",
                    "final_r2", "best_val_loss", "best_model_mse", "best_model_rmse",
                    "best_model_mae", "best_model_r2"]


def run_type() -> Column:
    return F.col("tags").getItem("run_type")


def run_ticker() -> Column:
    return F.col("tags").getItem("stock_ticker")


def seconds_between(start: str, end: str) -> Column:
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(1e6)


def trial_number() -> Column:
    return F.regexp_extract(F.col("run_name"), r"^trial_(\d+)$", 1).try_cast("int")


def latest_metrics(metrics: DataFrame, keys: list[str] = STANDARD_METRICS) -> DataFrame:
    """One row per run: the latest value of each listed metric key."""
    latest = (metrics.where(F.col("key").isin(keys))
              .groupBy("run_id", "key")
              .agg(F.max(F.struct("step", "ts", "value")).alias("m")))
    return (latest.groupBy("run_id")
            .agg(*[F.max(F.when(F.col("key") == k, F.col("m.value"))).alias(k) for k in keys]))


def runs_wide(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row per run with its type, ticker, duration, params and latest metrics."""
    wide = latest_metrics(metrics)
    return (runs.join(wide, "run_id", "left")
            .select("run_id", "experiment", "parent_run_id", "run_name", "status",
                    run_type().alias("run_type"), run_ticker().alias("ticker"),
                    "start_time", "end_time",
                    seconds_between("start_time", "end_time").alias("seconds"),
                    "params", *STANDARD_METRICS))


def loss_curves(metrics: DataFrame) -> DataFrame:
    """Train and validation loss per run and step; greatest ts wins, NaN kept."""
    def pick(key: str) -> Column:
        return F.max(F.when(F.col("key") == key, F.struct("ts", "value")))["value"].alias(key)

    return (metrics.where(F.col("key").isin("train_loss", "val_loss"))
            .groupBy("run_id", "step")
            .agg(pick("train_loss"), pick("val_loss")))


def best_trial(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per search, the finished trial with the lowest last-epoch validation loss.

    Ties go to the lower trial number, then run id.  NaN objectives are not
    eligible.
    """
    objective = (latest_metrics(metrics, ["val_loss"])
                 .select("run_id", F.col("val_loss").alias("objective")))
    trials = (runs.where((run_type() == "trial") & (F.col("status") == "FINISHED")
                         & F.col("parent_run_id").isNotNull())
              .join(objective, "run_id")
              .where(F.col("objective").isNotNull() & ~F.isnan("objective")))
    p = F.col("params")
    cand = trials.select(
        "parent_run_id", run_ticker().alias("ticker"),
        F.col("run_id").alias("trial_run_id"), trial_number().alias("trial_number"),
        "objective",
        p.getItem("hidden_size").try_cast("int").alias("hidden_size"),
        p.getItem("num_layers").try_cast("int").alias("num_layers"),
        p.getItem("lr").try_cast("double").alias("lr"),
        p.getItem("batch_size").try_cast("int").alias("batch_size"))
    order = F.struct(F.col("objective"), F.col("trial_number").isNull(),
                     F.col("trial_number"), F.col("trial_run_id"))
    cols = [c for c in cand.columns if c != "parent_run_id"]
    return (cand.groupBy("parent_run_id")
            .agg(F.min_by(F.struct(*cols), order).alias("b"))
            .select("parent_run_id", *[F.col(f"b.{c}").alias(c) for c in cols]))


def experiment_names(symbols: DataFrame, runs: DataFrame,
                     base: str = "price_lstm") -> DataFrame:
    """Each catalogue ticker's experiment name and whether it already exists.

    The name is ``{base}/{ticker}_{name with spaces as _}`` or
    ``{base}/{ticker}`` without a name; matching is exact.
    """
    name = F.col("name")
    exp = F.when(name.isNull() | (name == ""),
                 F.concat(F.lit(base + "/"), F.col("ticker"))).otherwise(
        F.concat(F.lit(base + "/"), F.col("ticker"), F.lit("_"),
                 F.replace(name, F.lit(" "), F.lit("_"))))
    known = runs.select("experiment").distinct().withColumn("exists", F.lit(True))
    return (symbols.select("ticker", exp.alias("experiment"))
            .join(known, "experiment", "left")
            .select("ticker", "experiment",
                    F.coalesce(F.col("exists"), F.lit(False)).alias("exists")))


def parent_candidates(symbols: DataFrame, runs: DataFrame, metrics: DataFrame,
                      base: str = "price_lstm") -> DataFrame:
    """Parent runs in each catalogue ticker's experiment, any status."""
    names = experiment_names(symbols, runs, base).select("ticker", "experiment")
    bvl = latest_metrics(metrics, ["best_val_loss"]).select(
        "run_id", F.nanvl("best_val_loss", F.lit(None).cast("double")).alias("best_val_loss"))
    parents = runs.where(run_type() == "parent").select(
        "experiment", "run_id", "status", "start_time", "params")
    return names.join(parents, "experiment").join(bvl, "run_id", "left")


def _first_per_ticker(frame: DataFrame, *order: Column) -> DataFrame:
    w = Window.partitionBy("ticker").orderBy(*order)
    return frame.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def best_parent_run(symbols: DataFrame, runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per catalogue ticker, the search with the lowest best validation loss.

    Nulls last (a failed search sorts after every finished one), then the
    newest start, then run id.
    """
    cand = parent_candidates(symbols, runs, metrics)
    return _first_per_ticker(cand, F.col("best_val_loss").asc_nulls_last(),
                             F.col("start_time").desc(), F.col("run_id").asc()).select(
        "ticker", "experiment", "run_id", "status", "best_val_loss", "start_time")


def best_params(symbols: DataFrame, runs: DataFrame, metrics: DataFrame,
                pick: str = "latest") -> DataFrame:
    """Typed best hyper-parameters and recorded scores of one search per ticker."""
    if pick == "best":
        chosen = best_parent_run(symbols, runs, metrics).select("ticker", "run_id")
    elif pick == "latest":
        cand = parent_candidates(symbols, runs, metrics)
        chosen = _first_per_ticker(cand, F.col("start_time").desc(),
                                   F.col("run_id").asc()).select("ticker", "run_id")
    else:
        raise ValueError(f"unknown pick {pick!r}")
    scores = ["best_val_loss", "best_model_mse", "best_model_rmse", "best_model_mae",
              "best_model_r2"]
    p = F.col("params")
    return (chosen.join(runs.select("run_id", "params"), "run_id")
            .join(latest_metrics(metrics, scores), "run_id", "left")
            .select("ticker", "run_id",
                    p.getItem("best_hidden_size").try_cast("int").alias("hidden_size"),
                    p.getItem("best_num_layers").try_cast("int").alias("num_layers"),
                    p.getItem("best_lr").try_cast("double").alias("lr"),
                    p.getItem("best_batch_size").try_cast("int").alias("batch_size"),
                    *scores))


def training_summary(symbols: DataFrame, runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Last train and validation loss of each ticker's served search, or FAILED."""
    parent = best_parent_run(symbols, runs, metrics).select(
        "ticker", F.col("run_id").alias("parent_run_id"))
    trial = best_trial(runs, metrics).select("parent_run_id", "trial_run_id")
    losses = latest_metrics(metrics, ["train_loss", "val_loss"]).select(
        F.col("run_id").alias("trial_run_id"), "train_loss", "val_loss")
    ok = parent.join(trial, "parent_run_id").join(losses, "trial_run_id", "left")
    return (symbols.select("ticker").join(ok, "ticker", "left")
            .select("ticker",
                    F.when(F.col("trial_run_id").isNotNull(), "OK").otherwise("FAILED")
                    .alias("status"),
                    "trial_run_id",
                    F.col("train_loss").alias("last_train_loss"),
                    F.col("val_loss").alias("last_val_loss")))


def trial_durations(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Wall time of every finished run with its size parameters and epochs."""
    epochs = (metrics.where(F.col("key") == "val_loss")
              .groupBy("run_id").agg(F.count_distinct("step").alias("epochs")))
    p = F.col("params")
    is_parent = run_type() == "parent"

    def size(name: str) -> Column:
        raw = F.when(is_parent, p.getItem(f"best_{name}")).otherwise(p.getItem(name))
        return raw.try_cast("int").alias(name)

    return (runs.where((F.col("status") == "FINISHED") & F.col("end_time").isNotNull())
            .join(epochs, "run_id", "left")
            .select("run_id", run_type().alias("run_type"), run_ticker().alias("ticker"),
                    seconds_between("start_time", "end_time").alias("seconds"),
                    F.when(is_parent, F.lit(0)).otherwise(F.coalesce("epochs", F.lit(0)))
                    .cast("long").alias("epochs"),
                    size("hidden_size"), size("num_layers"), size("batch_size")))


def resume_plan(symbols: DataFrame, runs: DataFrame) -> DataFrame:
    """Which catalogue tickers still need a search after a stopped training job."""
    parents = runs.where(F.col("parent_run_id").isNull() & (run_type() == "parent")
                         & (F.col("experiment") != "Default"))
    done = F.col("status").eqNullSafe("FINISHED") & \
        F.col("params").getItem("best_hidden_size").isNotNull()
    per_ticker = (parents.groupBy(run_ticker().alias("ticker"))
                  .agg(F.count_if(done).alias("finished_parents"),
                       F.max(F.when(done, F.col("end_time"))).alias("last_finished_at"),
                       F.count_if(F.col("status") == "RUNNING").alias("stale_running")))
    return (symbols.select("ticker").join(per_ticker, "ticker", "left")
            .select("ticker",
                    F.when(F.coalesce("finished_parents", F.lit(0)) > 0, "skip")
                    .otherwise("train").alias("action"),
                    F.coalesce("finished_parents", F.lit(0)).cast("long")
                    .alias("finished_parents"),
                    "last_finished_at",
                    F.coalesce("stale_running", F.lit(0)).cast("long").alias("stale_running")))


# --- median early stopping ---------------------------------------------------

PRUNE_SCHEMA = T.StructType([
    T.StructField("parent_run_id", T.StringType()),
    T.StructField("trial_run_id", T.StringType()),
    T.StructField("trial_number", T.IntegerType()),
    T.StructField("pruned_at", T.LongType()),
])


def replay_median_rule(trials: pd.DataFrame, curves: dict[str, dict[int, float]],
                       warmup: int = 5, startup: int = 5) -> list[int | None]:
    """Pruning step of each trial under the median rule, trials in order.

    ``trials`` holds trial_run_id and status in trial order; ``curves`` maps a
    trial to its val_loss per step.  A trial is complete when finished and
    not pruned here; NaN values are ignored in the minimum and the median.
    """
    complete: list[str] = []
    out: list[int | None] = []
    for run_id, status in zip(trials["trial_run_id"], trials["status"]):
        curve = curves.get(run_id, {})
        pruned = None
        if len(complete) >= startup:
            best = np.inf
            for step in sorted(curve):
                v = curve[step]
                if v is not None and not np.isnan(v):
                    best = min(best, v)
                if step < warmup or best == np.inf:
                    continue
                peers = [curves.get(c, {}).get(step) for c in complete]
                peers = [p for p in peers if p is not None and not np.isnan(p)]
                if peers and best > float(np.median(peers)):
                    pruned = int(step)
                    break
        out.append(pruned)
        if status == "FINISHED" and pruned is None:
            complete.append(run_id)
    return out


def median_prune(runs: DataFrame, metrics: DataFrame, warmup: int = 5,
                 startup: int = 5) -> DataFrame:
    """Replay median early stopping over the logged trial curves of every search.

    The rule is sequential within a search (a pruned trial does not count as
    complete for later trials), so each search's curves go to one grouped
    pandas call; a search holds a configured, small number of trials.
    """
    curves = loss_curves(metrics).select("run_id", "step", "val_loss")
    trials = runs.where((run_type() == "trial") & F.col("parent_run_id").isNotNull()).select(
        "parent_run_id", F.col("run_id").alias("trial_run_id"),
        trial_number().alias("trial_number"), "status")
    rows = trials.join(curves.withColumnRenamed("run_id", "trial_run_id"), "trial_run_id",
                       "left")

    def per_parent(pdf: pd.DataFrame) -> pd.DataFrame:
        meta = (pdf[["trial_run_id", "trial_number", "status"]].drop_duplicates("trial_run_id")
                .sort_values(["trial_number", "trial_run_id"], na_position="last",
                             kind="stable"))
        curves_by_trial: dict[str, dict[int, float]] = {}
        for rid, step, val in zip(pdf["trial_run_id"], pdf["step"], pdf["val_loss"]):
            if step is None or pd.isna(step):
                continue
            curves_by_trial.setdefault(rid, {})[int(step)] = (
                None if val is None or pd.isna(val) else float(val))
        pruned = replay_median_rule(meta, curves_by_trial, warmup, startup)
        return pd.DataFrame({
            "parent_run_id": pdf["parent_run_id"].iloc[0],
            "trial_run_id": meta["trial_run_id"].to_numpy(),
            "trial_number": meta["trial_number"].astype("Int32").to_numpy(),
            "pruned_at": pd.array(pruned, dtype="Int64"),
        })

    return rows.groupBy("parent_run_id").applyInPandas(per_parent, PRUNE_SCHEMA)
