"""Training windows, splits and batches against NumPy brute force."""

import numpy as np
import pytest

from quantfold.operators import datasets as ds
from quantfold.operators import indicators as ind
from tests.frames import bars


def _series(spark, n, seed=0, tickers=("A", "B")):
    rng = np.random.default_rng(seed)
    return bars(spark, {t: list(np.cumsum(rng.normal(0, 1, n + 7 * i)) + 100)
                        for i, t in enumerate(tickers)})


def test_sequences_match_brute_force(spark):
    feats = ind.build_features(_series(spark, 160))
    scaled = ds.scale_features(feats)
    for horizon in (1, 2):
        seqs = ds.make_sequences(scaled, horizon=horizon).orderBy("ticker", "idx").toPandas()
        rows = scaled.orderBy("ticker", "date").toPandas()
        for ticker, grp in rows.groupby("ticker"):
            x = grp[ind.FEATURES].to_numpy(dtype=np.float32)
            got = seqs[seqs.ticker == ticker]
            n = len(x)
            assert len(got) == max(n - 60 - horizon + 1, 0)
            for _, r in got.iterrows():
                t = r["idx"] + 60 + horizon - 1
                want = x[t - horizon - 59:t - horizon + 1]
                assert np.allclose(np.array([list(v) for v in r["x"]]), want)
                assert np.isclose(r["y"], x[t, 0])
                assert r["date"] == grp["date"].iloc[t]


def test_scaled_range_and_round_trip(spark):
    feats = ind.build_features(_series(spark, 120))
    scaled = ds.scale_features(feats)
    stats = scaled.agg(*[f(c) for c in ind.FEATURES for f in (ind.F.min, ind.F.max)]).first()
    assert all(0.0 <= v <= 1.0 for v in stats)
    back = ds.apply_scalers(scaled, ds.fit_scalers(feats), inverse=True)
    a = feats.orderBy("ticker", "date").toPandas()
    b = back.orderBy("ticker", "date").toPandas()
    for c in ind.FEATURES:
        assert np.allclose(a[c].astype(float), b[c].astype(float), rtol=1e-9)


@pytest.mark.parametrize("m,train", [(1150, 1035), (1, 0), (10, 9)])
def test_split_sizes(spark, m, train):
    seqs = spark.range(m).selectExpr("'A' as ticker", "id as idx")
    split = ds.chronological_split(seqs)
    counts = ds.split_counts(split).first()
    assert (counts["total"], counts["train"], counts["validation"]) == (m, train, m - train)


def test_windows_are_built_in_tasks_of_their_own_size(spark, monkeypatch):
    feats = ind.build_features(_series(spark, 160)).cache()
    want = ds.chronological_split(ds.make_sequences(ds.scale_features(feats)))
    monkeypatch.setattr(ds, "TASK_SEQUENCES", 20)
    spread = ds.spread_series(feats)
    assert spread.rdd.getNumPartitions() == -(-feats.count() // 20)
    got = ds.split_sequences(ds.scale_features(spread))
    assert got.columns == want.columns and got.count() == want.count() > 0
    assert got.exceptAll(want).isEmpty()


def test_batches_in_order_and_shuffled(spark):
    seqs = spark.range(100).selectExpr("'A' as ticker", "id as idx")
    split = ds.chronological_split(seqs)
    fixed = ds.assign_batches(split, 32).toPandas()
    tr = fixed[fixed.split == "train"].sort_values("idx")
    assert list(tr["batch"]) == [i // 32 for i in range(90)]
    a = ds.assign_batches(split, 32, shuffle=True, seed=7).toPandas()
    b = ds.assign_batches(split.repartition(5), 32, shuffle=True, seed=7).toPandas()
    key = ["ticker", "idx"]
    assert a.sort_values(key)["batch"].tolist() == b.sort_values(key)["batch"].tolist()
    sizes = a[a.split == "train"].groupby("batch").size().tolist()
    assert sizes == [32, 32, 26]
    val = a[a.split == "validation"].sort_values("idx")
    assert val["batch"].tolist() == [0] * 10


def test_last_window_modes(spark):
    feats = ind.build_features(_series(spark, 130, tickers=("A",)))
    scaled = ds.scale_features(feats)
    rows = scaled.orderBy("date").toPandas()
    x = rows[ind.FEATURES].to_numpy(dtype=np.float32)
    n = len(x)
    default = ds.last_window(scaled).first()
    assert np.allclose(np.array([list(v) for v in default["x"]]), x[n - 61:n - 1])
    incl = ds.last_window(scaled, include_last=True).first()
    assert np.allclose(np.array([list(v) for v in incl["x"]]), x[n - 60:n])
    assert default["last_date"] == rows["date"].iloc[-1]


def test_scope_train_scalers_use_training_rows(spark):
    feats = ind.build_features(_series(spark, 200, tickers=("A",)))
    rows = feats.orderBy("date").toPandas()
    n = len(rows)
    limit = 59 + int(np.floor(0.9 * max(n - 60, 0)))
    got = {r["column"]: (r["lo"], r["hi"]) for r in ds.fit_scalers(feats, "train").collect()}
    assert np.isclose(got["close"][1], rows["close"].iloc[:limit + 1].max())
    assert np.isclose(got["close"][0], rows["close"].iloc[:limit + 1].min())
