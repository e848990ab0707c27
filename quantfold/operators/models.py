"""Stored models: shape checks, scoring of validation windows and forecasts.

Scoring runs one grouped pandas call per series: its scaled feature rows
(bounded by the length of the history) co-grouped with its single model
row.  Windows are strided views of the rows, so the 60-fold window copies
never travel through the shuffle.  Each model is loaded once per series,
however many requests ask for it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantfold.functions import lstm
from quantfold.functions.calendar import add_business_days
from quantfold.operators.datasets import WINDOW_SIZE, with_position
from quantfold.operators.indicators import FEATURES

# A weights map is valid when it holds exactly the keys of a stacked LSTM of
# the stored depth with the implied array lengths and no NULL element.
_EXPECTED_KEYS = """
  concat(
    flatten(transform(sequence(0, greatest(num_layers - 1, 0)), k -> array(
      concat('l', k, '.w_ih'), concat('l', k, '.w_hh'),
      concat('l', k, '.b_ih'), concat('l', k, '.b_hh')))),
    array('head.w', 'head.b'))
"""

_EXPECTED_SIZE = """
  CASE
    WHEN key = 'head.w' THEN hidden_size
    WHEN key = 'head.b' THEN 1
    WHEN key = 'l0.w_ih' THEN 4 * hidden_size * input_size
    WHEN key LIKE '%.w_ih' OR key LIKE '%.w_hh' THEN 4 * hidden_size * hidden_size
    ELSE 4 * hidden_size
  END
"""

VALID_WEIGHTS = f"""
  coalesce(
    num_layers >= 1 AND hidden_size >= 1 AND input_size >= 1
    AND size(map_keys(weights)) = 4 * num_layers + 2
    AND forall({_EXPECTED_KEYS}, key ->
          map_contains_key(weights, key)
          AND size(weights[key]) = {_EXPECTED_SIZE}
          AND forall(weights[key], v -> v IS NOT NULL)),
    false)
"""


def check_models(models: DataFrame) -> DataFrame:
    """Add ``valid``: the stored weights have exactly the right keys and shapes."""
    return models.withColumn("valid", F.expr(VALID_WEIGHTS))


SCORE_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("idx", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("split", T.StringType()),
    T.StructField("scaled_pred", T.DoubleType()),
    T.StructField("scaled_actual", T.DoubleType()),
    T.StructField("scaled_prev", T.DoubleType()),
    T.StructField("lo", T.DoubleType()),
    T.StructField("hi", T.DoubleType()),
])


def scoring_rows(scaled: DataFrame) -> DataFrame:
    """Scaled feature rows with their position, ready for a scoring stage.

    ``scaled`` comes from ``scale_features(..., close_range=True)``; the close
    range rides along so outputs return to price units without a join.
    """
    return with_position(scaled).select("ticker", "date", "i", "n", *FEATURES,
                                        "close_lo", "close_hi")


def _model_of(model_pdf: pd.DataFrame):
    if model_pdf.empty:
        return None
    row = model_pdf.iloc[0]
    return lstm.LSTM.from_flat(dict(row["weights"]), int(row["input_size"]),
                               int(row["hidden_size"]), int(row["num_layers"]))


def score_series(rows: DataFrame, models: DataFrame, splits: tuple[str, ...] = ("validation",),
                 forecast_steps: DataFrame | None = None, size: int = WINDOW_SIZE,
                 test_size: float = 0.1) -> DataFrame:
    """Model outputs in scaled units for sequences and/or forecast steps.

    ``rows`` come from :func:`scoring_rows`; ``models`` hold ticker,
    input_size, hidden_size, num_layers and weights (valid ones only).
    Sequence rows (kind 'sequence') carry the target date, split, scaled
    prediction and scaled actual.  With ``forecast_steps`` (ticker, steps),
    kind 'forecast' rows roll the model forward from the seed window (rows
    n-61 .. n-2), feeding each predicted close back in, idx being the step.
    """
    model_cols = models.select("ticker", "input_size", "hidden_size", "num_layers", "weights")
    if forecast_steps is not None:
        model_cols = model_cols.join(forecast_steps.select("ticker", "steps"), "ticker")
    else:
        model_cols = model_cols.withColumn("steps", F.lit(0))
    wanted = list(splits)

    def per_series(row_pdf: pd.DataFrame, model_pdf: pd.DataFrame) -> pd.DataFrame:
        model = _model_of(model_pdf)
        if model is None or row_pdf.empty:
            return pd.DataFrame(columns=[f.name for f in SCORE_SCHEMA.fields])
        row_pdf = row_pdf.sort_values("i", kind="stable")
        ticker = row_pdf["ticker"].iloc[0]
        feats = row_pdf[FEATURES].to_numpy(dtype=np.float32)
        dates = row_pdf["date"].to_numpy()
        out = []
        view, targets = lstm.windows(feats, size)
        m = len(targets)
        if m and wanted:
            cut = int(np.floor(m * (1.0 - test_size)))
            idx = np.arange(m)
            split = np.where(idx < cut, "train", "validation")
            keep = np.isin(split, wanted)
            sel = idx[keep]
            if len(sel):
                pred = lstm.predict(model, view[sel])
                out.append(pd.DataFrame({
                    "ticker": ticker, "kind": "sequence", "idx": sel.astype("int64"),
                    "date": dates[targets[sel]], "split": split[sel],
                    "scaled_pred": pred,
                    "scaled_actual": feats[targets[sel], 0].astype("float64"),
                    "scaled_prev": feats[targets[sel] - 1, 0].astype("float64")}))
        steps = int(model_pdf["steps"].iloc[0] or 0)
        if steps > 0 and m > 0:
            window = np.array(view[m - 1], dtype=np.float32)
            preds = []
            for _ in range(steps):
                s = float(lstm.predict(model, window[None])[0])
                preds.append(s)
                new_row = window[-1].copy()
                new_row[0] = s
                window = np.vstack([window[1:], new_row[None]])
            out.append(pd.DataFrame({
                "ticker": ticker, "kind": "forecast", "idx": np.arange(1, steps + 1, dtype="int64"),
                "date": dates[-1], "split": None,
                "scaled_pred": np.asarray(preds, dtype="float64"), "scaled_actual": np.nan,
                "scaled_prev": np.nan}))
        if not out:
            return pd.DataFrame(columns=[f.name for f in SCORE_SCHEMA.fields])
        frame = pd.concat(out, ignore_index=True)
        frame["lo"] = float(row_pdf["close_lo"].iloc[0])
        frame["hi"] = float(row_pdf["close_hi"].iloc[0])
        return frame

    return (rows.groupBy("ticker")
            .cogroup(model_cols.groupBy("ticker"))
            .applyInPandas(per_series, SCORE_SCHEMA))


def unscale_close(col: str) -> F.Column:
    rng = F.when(F.col("hi") == F.col("lo"), F.lit(1.0)).otherwise(F.col("hi") - F.col("lo"))
    return F.col(col) * rng + F.col("lo")


def to_prices(scores: DataFrame) -> DataFrame:
    """Scaled outputs to price units with each series' close scaler."""
    out = (scores
           .withColumn("predicted", unscale_close("scaled_pred"))
           .withColumn("actual", unscale_close("scaled_actual")))
    if "scaled_prev" in scores.columns:
        out = out.withColumn("prev", unscale_close("scaled_prev"))
    return out


def forecast_dates(frame: DataFrame) -> DataFrame:
    """Forecast rows carry the last date; map step k to its business date.

    Sequence rows already carry the date of their target row and keep it.
    """
    return frame.withColumn("date", F.when(F.col("kind") == "sequence", F.col("date")).otherwise(
        add_business_days(F.col("date"), F.col("idx").cast("int"))))


BACKTEST_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("origin", T.LongType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("scaled_pred", T.DoubleType()),
    T.StructField("scaled_actual", T.DoubleType()),
    T.StructField("lo", T.DoubleType()),
    T.StructField("hi", T.DoubleType()),
])


def recursive_backtest(rows: DataFrame, models: DataFrame, max_steps: int = 40,
                       size: int = WINDOW_SIZE, test_size: float = 0.1) -> DataFrame:
    """k-step recursive forecasts from every validation window, with the actuals.

    From the window of validation sequence ``origin`` (rows origin ..
    origin+59) the model is rolled forward as in serving: each prediction
    replaces the close of a copy of the last row.  Step k predicts row
    origin + 59 + k; steps past the end of the series are left out.  All
    origins of a series advance together, one batched forward pass per step.
    """
    model_cols = models.select("ticker", "input_size", "hidden_size", "num_layers", "weights")

    def per_series(row_pdf: pd.DataFrame, model_pdf: pd.DataFrame) -> pd.DataFrame:
        model = _model_of(model_pdf)
        empty = pd.DataFrame(columns=[f.name for f in BACKTEST_SCHEMA.fields])
        if model is None or row_pdf.empty:
            return empty
        row_pdf = row_pdf.sort_values("i", kind="stable")
        feats = row_pdf[FEATURES].to_numpy(dtype=np.float32)
        view, targets = lstm.windows(feats, size)
        m = len(targets)
        cut = int(np.floor(m * (1.0 - test_size)))
        origins = np.arange(cut, m)
        if len(origins) == 0:
            return empty
        window = np.array(view[origins], dtype=np.float32)
        out = []
        n = len(feats)
        for step in range(1, max_steps + 1):
            pred = lstm.predict(model, window)
            target = origins + size - 1 + step
            ok = target < n
            if not ok.any():
                break
            out.append(pd.DataFrame({
                "ticker": row_pdf["ticker"].iloc[0], "origin": origins[ok].astype("int64"),
                "step": step, "scaled_pred": pred[ok],
                "scaled_actual": feats[target[ok], 0].astype("float64")}))
            new_row = window[:, -1].copy()
            new_row[:, 0] = pred
            window = np.concatenate([window[:, 1:], new_row[:, None]], axis=1)
        frame = pd.concat(out, ignore_index=True)
        frame["lo"] = float(row_pdf["close_lo"].iloc[0])
        frame["hi"] = float(row_pdf["close_hi"].iloc[0])
        frame["step"] = frame["step"].astype("int32")
        return frame

    return (rows.groupBy("ticker")
            .cogroup(model_cols.groupBy("ticker"))
            .applyInPandas(per_series, BACKTEST_SCHEMA))


FORECAST_SCHEMA = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("scaled_pred", T.DoubleType()),
])


def forecast_windows(windows: DataFrame, models: DataFrame, batch: int = 256) -> DataFrame:
    """Roll stored models forward from many seed windows each.

    ``windows`` has state (a unique name), run_id, steps and x, a scaled window; ``models`` has run_id, shapes and weights.  The
    windows of a model advance together, one batched forward pass per step.  About ``batch`` windows make a task's group,
    so a model asked for very often spreads over tasks.
    """
    rows = windows.select("state", "run_id", "steps", "x")
    groups = rows.groupBy("run_id").agg(F.ceil(F.count(F.lit(1)) / batch).alias("groups"))
    placed = rows.join(groups, "run_id").select(*rows.columns, F.pmod(F.xxhash64("state"), F.col("groups")).alias("part"))
    shapes = ["run_id", "input_size", "hidden_size", "num_layers", "weights"]
    loaded = (models.select(*shapes).join(groups, "run_id")
              .select(*shapes, F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("part")))

    def per_model(window_pdf: pd.DataFrame, model_pdf: pd.DataFrame) -> pd.DataFrame:
        model = _model_of(model_pdf)
        if model is None or window_pdf.empty:
            return pd.DataFrame(columns=[f.name for f in FORECAST_SCHEMA.fields])
        window = np.array([np.stack(x) for x in window_pdf["x"]], dtype=np.float32)
        steps = window_pdf["steps"].to_numpy()
        out = []
        for step in range(1, int(steps.max()) + 1):
            pred = lstm.predict(model, window)
            asked = steps >= step
            out.append(pd.DataFrame({"state": window_pdf["state"][asked], "step": np.int32(step), "scaled_pred": pred[asked]}))
            new_row = window[:, -1].copy()
            new_row[:, 0] = pred
            window = np.concatenate([window[:, 1:], new_row[:, None]], axis=1)
        return pd.concat(out, ignore_index=True)

    return (placed.groupBy("run_id", "part").cogroup(loaded.groupBy("run_id", "part"))
            .applyInPandas(per_model, FORECAST_SCHEMA))
