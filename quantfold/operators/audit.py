"""What a search must record, and what of it the run store lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantfold.operators.tracking import run_ticker, run_type

LOSSES = ["train_loss", "val_loss"]
LOSS_STEPS = 10

# Items by run type and kind; the second set is expected of finished runs only.
ALWAYS = {
    "parent": {"tag": ["stock_ticker", "stock_name"], "param": ["n_trials", "window_size", "period"]},
    "trial": {"tag": ["stock_ticker", "stock_name"],
              "param": ["hidden_size", "num_layers", "lr", "batch_size", "epochs", "window_size"], "run": ["parent"]},
}
FINISHED = {
    "parent": {"param": ["best_hidden_size", "best_num_layers", "best_lr", "best_batch_size"], "tag": ["best_trial_number"],
               "metric": ["best_val_loss", "best_model_mse", "best_model_rmse", "best_model_mae", "best_model_r2"],
               "model": ["best_model"]},
    "trial": {"metric": [*LOSSES, "final_mse", "final_rmse", "final_mae", "final_r2"]},
}


def _items(rules: dict[str, list[str]]) -> Column:
    return F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(name).alias("name"))
                     for kind, names in rules.items() for name in names])


def expected_items() -> Column:
    """The items that a run must have, by its type and status."""
    out = F.when(F.lit(False), _items(ALWAYS["parent"]))
    for kind in ALWAYS:
        is_kind = run_type() == kind
        out = (out.when(is_kind & (F.col("status") == "FINISHED"), F.concat(_items(ALWAYS[kind]), _items(FINISHED[kind])))
               .when(is_kind, _items(ALWAYS[kind])))
    return out


def recorded_items(runs: DataFrame, metrics: DataFrame, models: DataFrame) -> DataFrame:
    """Metrics, models and parents that are there; a loss counts once it has a value for every epoch."""
    names = [n for kinds in FINISHED.values() for n in kinds.get("metric", [])]
    steps = F.bit_or(F.when(F.col("step").between(0, LOSS_STEPS - 1), F.expr("shiftleft(1, cast(step AS int))")).otherwise(0))
    logged = (metrics.where(F.col("key").isin(names) & F.col("value").isNotNull())
              .groupBy("run_id", F.col("key").alias("name")).agg(steps.alias("steps"))
              .where(~F.col("name").isin(LOSSES) | (F.col("steps") == (1 << LOSS_STEPS) - 1)))
    parents = runs.where(run_type() == "parent").select(F.col("run_id").alias("parent_run_id"))
    return (logged.select("run_id", F.lit("metric").alias("kind"), "name")
            .unionByName(models.select("run_id", F.lit("model").alias("kind"), F.col("artifact_path").alias("name")))
            .unionByName(runs.join(parents, "parent_run_id", "left_semi")
                         .select("run_id", F.lit("run").alias("kind"), F.lit("parent").alias("name"))))


def missing_records(runs: DataFrame, metrics: DataFrame, models: DataFrame) -> DataFrame:
    """One row per item that a search or trial should have recorded but did not.

    Tags and params are looked up in the run itself; the rest is an anti-join.  A NULL value is missing, an empty text or NaN is not.
    """
    due = runs.select("run_id", run_ticker().alias("ticker"), "params", "tags", F.inline(expected_items()))
    own = F.when(F.col("kind") == "tag", F.col("tags")[F.col("name")]).when(F.col("kind") == "param", F.col("params")[F.col("name")])
    return (due.where(own.isNull()).select("run_id", "ticker", "kind", "name")
            .join(recorded_items(runs, metrics, models), ["run_id", "kind", "name"], "left_anti")
            .select("run_id", "ticker", "kind", "name"))
