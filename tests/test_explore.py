"""The exploration profile against pandas; the notebook training variant's outputs."""

import math
import os

import numpy as np
import pandas as pd
from quantfold.plans import bars as bar_jobs


def test_profile_matches_pandas(spark, odd):
    prof = bar_jobs.explore_series_profile(spark, odd).toPandas().set_index("ticker")
    clean = bar_jobs.clean(spark, odd).toPandas().sort_values(["ticker", "date"])
    feed = pd.read_parquet(os.path.join(odd, "bar_feed.parquet"))
    feed["t"] = feed["ticker"].str.strip().str.upper()
    for t, g in clean.groupby("ticker"):
        p = prof.loc[t]
        assert p["bars"] == len(g)
        assert p["raw_rows"] == (feed.t == t).sum()
        assert p["raw_missing_close"] == feed[feed.t == t]["close"].isna().sum()
        ret = g["close"] / g["close"].shift() - 1
        assert math.isclose(p["ret_mean"], ret.mean(), rel_tol=1e-9)
        assert math.isclose(p["ret_std"], ret.std(), rel_tol=1e-9)
        assert math.isclose(p["green_share"], (g["close"] >= g["open"]).mean(), rel_tol=1e-12)
        mid = g["close"].rolling(20).mean().iloc[-1]
        sd = g["close"].rolling(20).std().iloc[-1]
        assert math.isclose(p["bollinger_middle"], mid, rel_tol=1e-9)
        assert math.isclose(p["bollinger_upper"], mid + 2 * sd, rel_tol=1e-9)
        vol = ret.rolling(20).std().iloc[-1]
        assert math.isclose(p["volatility"], vol, rel_tol=1e-9)
        assert math.isclose(p["annualized_volatility"], vol * math.sqrt(252), rel_tol=1e-9)
