"""Serving queries against an independent forward pass and pandas arithmetic."""

import math

import numpy as np
import pandas as pd
import pytest

from quantfold.operators.indicators import FEATURES
from quantfold.plans import bars as bar_jobs
from quantfold.plans import catalogue, serving


def _sig(z):
    return 1.0 / (1.0 + np.exp(-z))


def independent_forward(weights: dict, hidden: int, layers: int, window: np.ndarray) -> float:
    """One window through the stacked LSTM, step by step, in float64."""
    seq = window.astype(np.float64)
    for k in range(layers):
        w_ih = np.asarray(weights[f"l{k}.w_ih"], np.float64).reshape(4 * hidden, -1)
        w_hh = np.asarray(weights[f"l{k}.w_hh"], np.float64).reshape(4 * hidden, hidden)
        b = np.asarray(weights[f"l{k}.b_ih"], np.float64) + np.asarray(weights[f"l{k}.b_hh"])
        h = np.zeros(hidden)
        c = np.zeros(hidden)
        outs = []
        for v in seq:
            z = w_ih @ v + w_hh @ h + b
            i, f, g, o = np.split(z, 4)
            c = _sig(f) * c + _sig(i) * np.tanh(g)
            h = _sig(o) * np.tanh(c)
            outs.append(h)
        seq = np.array(outs)
    return float(np.asarray(weights["head.w"], np.float64) @ seq[-1] + weights["head.b"][0])


@pytest.fixture(scope="module")
def expected(spark, sf01):
    return by_hand(spark, sf01)


def by_hand(spark, data_dir):
    """Validation predictions and 5-step forecasts of every served model, by hand."""
    models = serving.served_models(serving.Tables(spark, data_dir)).where("valid").toPandas()
    feats = bar_jobs.build_features(spark, data_dir).toPandas().sort_values(["ticker", "date"])
    val_rows, fc_rows = [], []
    for m in models.itertuples():
        f = feats[feats.ticker == m.ticker]
        raw = f[FEATURES].to_numpy(np.float64)
        lo, hi = raw.min(axis=0), raw.max(axis=0)
        scaled = ((raw - lo) / np.where(hi == lo, 1.0, hi - lo)).astype(np.float32)
        span = hi[0] - lo[0] if hi[0] != lo[0] else 1.0
        n = len(scaled)
        mseq = n - 60
        cut = math.floor(mseq * 0.9)
        w = dict(m.weights)
        for idx in range(cut, mseq):
            s = independent_forward(w, m.hidden_size, m.num_layers, scaled[idx:idx + 60])
            t = idx + 60
            val_rows.append((m.ticker, f["date"].iloc[t], raw[t, 0], s * span + lo[0],
                             raw[t - 1, 0], float(scaled[t, 0]), s))
        window = scaled[n - 61:n - 1].copy()
        for step in range(1, 6):
            s = independent_forward(w, m.hidden_size, m.num_layers, window)
            fc_rows.append((m.ticker, step, s * span + lo[0]))
            row = window[-1].copy()
            row[0] = s
            window = np.vstack([window[1:], row])
    val = pd.DataFrame(val_rows, columns=["ticker", "date", "actual", "predicted", "prev",
                                          "y", "s"])
    fc = pd.DataFrame(fc_rows, columns=["ticker", "step", "predicted"])
    return val, fc


def test_predict_validation(spark, sf01, expected):
    val, _ = expected
    got = serving.predict_validation(spark, sf01).toPandas().sort_values(["ticker", "date"])
    assert len(got) == len(val) > 0
    assert (pd.to_datetime(got["date"]).to_numpy() == pd.to_datetime(val["date"]).to_numpy()).all()
    # actual is the float32 scaled target mapped back, as the scaled windows hold it
    assert np.allclose(got["actual"], val["actual"], rtol=1e-6)
    assert np.allclose(got["predicted"], val["predicted"], rtol=1e-4, atol=1e-4)


def test_forecast_n_days(spark, sf01, expected):
    _, fc = expected
    got = serving.forecast_n_days(spark, sf01, 5).toPandas().sort_values(["ticker", "step"])
    assert np.allclose(got["predicted"].to_numpy(), fc["predicted"].to_numpy(), rtol=1e-4)
    dates = serving.forecast_n_days(spark, sf01, 5).toPandas()
    assert (pd.to_datetime(dates["date"]).dt.weekday < 5).all()


def test_metrics_from_predictions(spark, sf01, expected):
    val, _ = expected
    got = {r["ticker"]: r for r in serving.regression_metrics(spark, sf01)
           .where("split = 'validation'").collect()}
    for t, g in val.groupby("ticker"):
        e = g["predicted"] - g["actual"]
        r = got[t]
        assert r["n"] == len(g)
        assert math.isclose(r["mse"], float((e ** 2).mean()), rel_tol=1e-3)
        assert math.isclose(r["mae"], float(e.abs().mean()), rel_tol=1e-3)
        sst = float(((g["actual"] - g["actual"].mean()) ** 2).sum())
        assert math.isclose(r["r2"], 1 - float((e ** 2).sum()) / sst, rel_tol=1e-3, abs_tol=1e-6)
    acc = {(r["ticker"], r["mode"]): r["accuracy"]
           for r in serving.directional_accuracy(spark, sf01).collect()}
    for t, g in val.groupby("ticker"):
        level = (np.sign(g["predicted"]) == np.sign(g["actual"])).mean()
        change = (np.sign(g["predicted"] - g["prev"]) == np.sign(g["actual"] - g["prev"])).mean()
        assert math.isclose(acc[(t, "level")], level)
        assert math.isclose(acc[(t, "change")], change, abs_tol=1.0 / len(g) + 1e-12)


def test_epoch_loss_from_predictions(spark, sf01, expected):
    val, _ = expected
    got = {r["ticker"]: r for r in serving.validation_epoch_loss(spark, sf01, 32).collect()}
    for t, g in val.groupby("ticker"):
        err = (g["s"] - g["y"]).to_numpy() ** 2
        batches = [err[i:i + 32].mean() for i in range(0, len(err), 32)]
        assert got[t]["batches"] == len(batches)
        assert math.isclose(got[t]["loss"], float(np.mean(batches)), rel_tol=1e-3)


def test_request_answers(spark, sf01, expected):
    val, fc_small = expected
    checked = catalogue.check_requests(spark, sf01).toPandas()
    ok = checked[checked.status.isin(["ok", "ok_low_reliability"])
                 & checked.ticker.isin(set(val.ticker))]
    served = serving.serve_forecasts(spark, sf01).toPandas()
    assert set(served.request_id) == set(ok.request_id)
    counts = served.groupby("request_id").size()
    assert (counts.loc[ok.request_id].to_numpy() == ok.n_days.to_numpy()).all()
    # steps 1..5 of every answer agree with the 5-day forecast of its ticker
    head = served[served.step <= 5].merge(fc_small, on=["ticker", "step"])
    assert np.allclose(head["predicted_x"], head["predicted_y"], rtol=1e-4)
    summary = serving.forecast_summary(spark, sf01).toPandas().set_index("request_id")
    last_actual = val.sort_values("date").groupby("ticker")["actual"].last()
    for r in served.groupby("request_id").agg(ticker=("ticker", "first"),
                                              last=("step", "max")).itertuples():
        s = summary.loc[r.Index]
        assert math.isclose(s["last_actual"], last_actual[r.ticker], rel_tol=1e-6)
        want = served[(served.request_id == r.Index) & (served.step == r.last)]["predicted"]
        assert math.isclose(s["last_predicted"], float(want.iloc[0]), rel_tol=1e-9)
    timeline = serving.forecast_timeline(spark, sf01).toPandas()
    one = int(ok.request_id.iloc[0])
    lines = timeline[timeline.request_id == one]
    ticker = ok.set_index("request_id").loc[one, "ticker"]
    nval = int((val.ticker == ticker).sum())
    n_days = int(ok.set_index("request_id").loc[one, "n_days"])
    assert (lines.kind == "actual").sum() == nval and (lines.kind == "fitted").sum() == nval
    assert (lines.kind == "forecast").sum() == n_days + 1
    docs = serving.forecast_documents(spark, sf01).toPandas().set_index("request_id")
    d = docs.loc[one]
    assert len(d["future_predictions"]) == n_days == len(d["future_dates"])
    assert len(d["val_actuals"]) == len(d["val_predictions"]) == len(d["val_dates"]) == nval
    assert list(d["val_dates"]) == sorted(d["val_dates"])


def test_format_report_fields(spark, sf01):
    rep = serving.format_report(spark, sf01).toPandas()
    summ = serving.forecast_summary(spark, sf01).toPandas().set_index("request_id")
    for r in rep.itertuples():
        s = summ.loc[r.request_id]
        assert r.last_actual_text.startswith("$")
        assert math.isclose(float(r.last_actual_text[1:]), s["last_actual"], abs_tol=0.005001)
        pct = 100 * s["change"] / s["last_actual"]
        assert r.change_pct_text.endswith("%")
        assert math.isclose(float(r.change_pct_text[:-1]), pct, abs_tol=0.005001)


def test_horizon_backtest_step_one_is_the_validation_error(spark, sf01, expected):
    val, _ = expected
    bt = serving.horizon_backtest(spark, sf01, max_steps=3).toPandas()
    one = bt[bt.step == 1].set_index("ticker")
    for t, g in val.groupby("ticker"):
        e = g["predicted"] - g["actual"]
        assert one.loc[t, "n"] == len(g)
        assert math.isclose(one.loc[t, "mae"], float(e.abs().mean()), rel_tol=1e-3)
        assert math.isclose(one.loc[t, "rmse"], float(np.sqrt((e ** 2).mean())), rel_tol=1e-3)
    # each later step has one origin fewer (its target runs past the series end)
    for t, g in bt.groupby("ticker"):
        assert list(g.sort_values("step")["n"]) == [len(val[val.ticker == t]) - k for k in range(3)]


def test_scores_on_dirty_input(spark, odd):
    val, fc = by_hand(spark, odd)
    got = serving.predict_validation(spark, odd).toPandas().sort_values(["ticker", "date"])
    assert len(got) == len(val)
    assert np.allclose(got["predicted"], val["predicted"], rtol=1e-4, atol=1e-4)
    fgot = serving.forecast_n_days(spark, odd, 5).toPandas().sort_values(["ticker", "step"])
    assert np.allclose(fgot["predicted"].to_numpy(), fc["predicted"].to_numpy(), rtol=1e-4)
