"""Scoring stored models: brute-force forward passes, forecasts, weight checks."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantfold.functions import lstm
from quantfold.operators import datasets as ds
from quantfold.operators import indicators as ind
from quantfold.operators import models as mdl
from quantfold.sources.tables import WEIGHTS
from tests.frames import bars

MODEL_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("input_size", T.IntegerType()),
    T.StructField("hidden_size", T.IntegerType()), T.StructField("num_layers", T.IntegerType()),
    T.StructField("weights", WEIGHTS)])


def _setup(spark, n=200):
    # price series and model weights made up for the test
    rng = np.random.default_rng(11)
    bar = bars(spark, {"A": list(np.cumsum(rng.normal(0, 1, n)) + 100),
                       "B": list(np.cumsum(rng.normal(0, 1, n + 30)) + 50)})
    feats = ind.build_features(bar)
    scaled = ds.scale_features(feats, close_range=True)
    models = {t: lstm.LSTM.init(9, 6, 2, np.random.default_rng(i)) for i, t in enumerate("AB")}
    mdf = spark.createDataFrame([(t, 9, 6, 2, m.flat()) for t, m in models.items()], MODEL_SCHEMA)
    return feats, scaled, models, mdf


def test_validation_scores_match_numpy(spark):
    feats, scaled, models, mdf = _setup(spark)
    scores = mdl.score_series(mdl.scoring_rows(scaled), mdf, ("train", "validation"))
    priced = mdl.to_prices(scores).toPandas()
    rows = scaled.orderBy("ticker", "date").toPandas()
    raw = feats.orderBy("ticker", "date").toPandas()
    for t, grp in rows.groupby("ticker"):
        x = grp[ind.FEATURES].to_numpy(dtype=np.float32)
        view, targets = lstm.windows(x, 60)
        want = models[t].forward(np.ascontiguousarray(view)).astype(float)
        close = raw[raw.ticker == t]["close"].to_numpy()
        lo, hi = close.min(), close.max()
        got = priced[priced.ticker == t].sort_values("idx")
        assert np.allclose(got["scaled_pred"], want, rtol=1e-5, atol=1e-6)
        assert np.allclose(got["predicted"], want * (hi - lo) + lo, rtol=1e-5)
        assert np.allclose(got["actual"], close[targets], rtol=1e-6)
        m = len(targets)
        assert (got["split"] == "train").sum() == int(np.floor(0.9 * m))


def test_forecast_prefix_and_recursion(spark):
    feats, scaled, models, mdf = _setup(spark)
    rows = mdl.scoring_rows(scaled)
    out = {}
    for n in (3, 6):
        steps = mdf.select("ticker", F.lit(n).alias("steps"))
        sc = mdl.score_series(rows, mdf, (), steps).where("kind = 'forecast'")
        out[n] = sc.orderBy("ticker", "idx").toPandas()
    a = out[3]
    b = out[6][out[6]["idx"] <= 3]
    assert np.allclose(a["scaled_pred"].to_numpy(), b["scaled_pred"].to_numpy())
    # brute force for ticker A
    x = scaled.where("ticker = 'A'").orderBy("date").toPandas()[ind.FEATURES].to_numpy(np.float32)
    n = len(x)
    w = x[n - 61:n - 1].copy()
    want = []
    for _ in range(6):
        s = float(models["A"].forward(w[None])[0])
        want.append(s)
        row = w[-1].copy()
        row[0] = s
        w = np.vstack([w[1:], row])
    got = out[6][out[6].ticker == "A"]["scaled_pred"].to_numpy()
    assert np.allclose(got, want, rtol=1e-5)


def test_weight_shape_check(spark):
    good = lstm.LSTM.init(9, 4, 2, np.random.default_rng(0)).flat()
    short = dict(good, **{"l1.w_hh": good["l1.w_hh"][:-1]})
    extra = dict(good, **{"l2.w_ih": [0.0]})
    missing = {k: v for k, v in good.items() if k != "head.b"}
    with_null = dict(good, **{"head.w": [None] + good["head.w"][1:]})
    rows = [("good", 9, 4, 2, good), ("short", 9, 4, 2, short), ("extra", 9, 4, 2, extra),
            ("missing", 9, 4, 2, missing), ("null", 9, 4, 2, with_null),
            ("depth", 9, 4, 3, good), ("zero", 9, 4, 0, good)]
    df = spark.createDataFrame(rows, MODEL_SCHEMA)
    got = {r["ticker"]: r["valid"] for r in mdl.check_models(df).collect()}
    assert got == {"good": True, "short": False, "extra": False, "missing": False,
                   "null": False, "depth": False, "zero": False}
