"""Indicators against a worked example, pandas, and their properties."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quantfold.functions.calendar import add_business_days
from quantfold.operators import indicators as ind
from tests.frames import bars

CLOSES = [10.0, 11.0, 10.5, 12.0, 12.0, 11.0, 13.0, 14.0]
# Worked example with window 3: ret, ma, rolling_std, volatility, rsi per row.
EXAMPLE = [
    (None, None, None, None, None),
    (0.100000, None, None, None, None),
    (-0.045455, 10.500000, 0.500000, None, 57.142857),
    (0.142857, 11.166667, 0.763763, 0.098704, 85.365854),
    (0.000000, 11.500000, 0.866025, 0.098265, 85.365854),
    (-0.083333, 11.666667, 0.577350, 0.114393, 42.944785),
    (0.181818, 12.000000, 1.000000, 0.135590, 77.093596),
    (0.076923, 12.666667, 1.527525, 0.133536, 84.190395),
]


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, abs_tol=5e-7)


def test_window_three_example(spark):
    df = bars(spark, {"A": CLOSES})
    out = (ind.with_rsi(df.select("ticker", "date", "close", ind.returns_col().alias("ret"),
                                  ind.moving_average(3).alias("ma"),
                                  ind.rolling_std(3).alias("sd")), n=3)
           .select("ticker", "date", "ret", "ma", "sd", "rsi",
                   ind.rolling_std(3, "ret").alias("vol"))
           .orderBy("date").collect())
    for row, (ret, ma, sd, vol, rsi) in zip(out, EXAMPLE):
        assert _close(row["ret"], ret) and _close(row["ma"], ma) and _close(row["sd"], sd)
        assert _close(row["vol"], vol) and _close(row["rsi"], rsi)


def test_rsi_matches_pandas_ewm_and_bounds(spark):
    rng = np.random.default_rng(0)
    closes = list(np.cumsum(rng.normal(0, 1, 600)) + 200)
    # a long flat stretch, where truncated smoothing would break
    closes[300:500] = [closes[299]] * 200
    out = ind.rsi(bars(spark, {"A": closes})).orderBy("date").toPandas()
    s = pd.Series(closes)
    d = s.diff().fillna(0.0)
    up = d.clip(lower=0).ewm(alpha=1 / 14, adjust=False).mean()
    down = (-d).clip(lower=0).ewm(alpha=1 / 14, adjust=False).mean()
    want = 100 - 100 / (1 + up / down)
    want[down == 0] = 100.0
    want[:13] = np.nan
    got = out["rsi"].to_numpy(dtype=float)
    assert np.allclose(got, want.to_numpy(), equal_nan=True, rtol=1e-10, atol=1e-10)
    grouped = (ind.with_rsi_grouped(bars(spark, {"A": closes}).select("ticker", "date", "close"))
               .orderBy("date").toPandas()["rsi"].to_numpy(dtype=float))
    assert np.allclose(got, grouped, equal_nan=True, rtol=1e-10, atol=1e-10)
    valid = got[~np.isnan(got)]
    assert valid.min() >= 0 and valid.max() <= 100


def test_constant_close(spark):
    df = bars(spark, {"C": [5.0] * 80})
    feats = ind.build_features(df).collect()
    assert len(feats) == 80 - 49
    assert all(r["ret"] == 0 and r["volatility"] == 0 and r["rsi"] == 100 for r in feats)


def test_later_bars_never_change_earlier_rows(spark):
    rng = np.random.default_rng(1)
    closes = list(np.cumsum(rng.normal(0, 1, 200)) + 100)
    full = ind.build_features(bars(spark, {"A": closes})).orderBy("date").toPandas()
    part = ind.build_features(bars(spark, {"A": closes[:150]})).orderBy("date").toPandas()
    merged = part.merge(full, on=["ticker", "date"], suffixes=("_p", "_f"))
    assert len(merged) == len(part)
    for c in ind.FEATURES:
        assert np.allclose(merged[f"{c}_p"].astype(float), merged[f"{c}_f"].astype(float))


@pytest.mark.parametrize("n,rows", [(109, 60), (110, 61), (1259, 1210)])
def test_warm_up_rows(spark, n, rows):
    df = bars(spark, {"A": list(np.linspace(10, 20, n))})
    assert ind.build_features(df).count() == rows


def test_business_days_match_pandas(spark):
    starts = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(7)]
    df = spark.createDataFrame([(d,) for d in starts], "d date").select(
        "d", F.explode(F.sequence(F.lit(1), F.lit(40))).alias("k"))
    got = {(r["d"], r["k"]): r["x"] for r in
           df.select("d", "k", add_business_days(F.col("d"), F.col("k")).alias("x")).collect()}
    for d in starts:
        want = pd.bdate_range(pd.Timestamp(d) + pd.Timedelta(days=1), periods=40)
        for k in range(1, 41):
            assert got[(d, k)] == want[k - 1].date()
    friday = dt.date(2024, 1, 5)
    assert [got[(friday, 1)], got[(friday, 2)]] == [dt.date(2024, 1, 8), dt.date(2024, 1, 9)]


def test_candles_and_calendar(spark):
    df = spark.createDataFrame(
        [("A", dt.date(2024, 1, 5), 1.0, 2.0, 0.5, 1.0, 10),
         ("A", dt.date(2024, 1, 6), 1.0, 2.0, 0.5, 0.9, 10)],
        "ticker string, date date, open double, high double, low double, close double, volume long")
    c = {r["date"]: r["direction"] for r in ind.candles(df).collect()}
    assert c == {dt.date(2024, 1, 5): "green", dt.date(2024, 1, 6): "red"}
    cal = {r["date"]: (r["day_of_week"], r["day_name"]) for r in ind.calendar(df).collect()}
    assert cal[dt.date(2024, 1, 6)] == (5, "Saturday")


def test_shuffled_input_gives_identical_features(spark, sf01):
    from quantfold.sources import feed as feedlib
    from quantfold.sources.tables import Tables
    t = Tables(spark, sf01)
    base = ind.build_features(feedlib.clean_bars(t.bar_feed, t.downloads))
    shuffled_feed = t.bar_feed.orderBy(F.rand(seed=11)).repartition(7)
    shuffled_dl = t.downloads.orderBy(F.rand(seed=12)).repartition(3)
    other = ind.build_features(feedlib.clean_bars(shuffled_feed, shuffled_dl))
    a = sorted(tuple(r) for r in base.collect())
    b = sorted(tuple(r) for r in other.collect())
    assert a == b


@pytest.mark.parametrize("period", ["1d", "5d", "1mo", "1y", "5y", "max"])
def test_trailing_periods(spark, sf01, period):
    from quantfold.plans import bars as bar_jobs
    as_of = "2024-03-31"
    got = bar_jobs.trailing_period(spark, sf01, period, as_of).toPandas()
    clean = bar_jobs.clean(spark, sf01).toPandas()
    clean = clean[clean.date <= dt.date(2024, 3, 31)]
    if period in ("1d", "5d"):
        k = int(period[0])
        want = clean.sort_values("date").groupby("ticker").tail(k)
    elif period == "max":
        want = clean
    else:
        months = {"1mo": 1, "1y": 12, "5y": 60}[period]
        start = (pd.Timestamp(as_of) - pd.DateOffset(months=months)).date()
        want = clean[clean.date > start]
    key = ["ticker", "date"]
    assert got.sort_values(key)[key].values.tolist() == want.sort_values(key)[key].values.tolist()
