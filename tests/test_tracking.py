"""Run-store queries without a SQL statement: replayed pruning, sampling, quantiles."""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd

from quantfold.operators import indicators as ind
from quantfold.operators import profile
from quantfold.operators import tracking
from quantfold.plans import bars as bar_jobs
from quantfold.plans import catalogue
from quantfold.sources.tables import RUN_METRICS, RUNS


def _independent_prune(runs: pd.DataFrame, metrics: pd.DataFrame, warmup=5, startup=5):
    """Straightforward replay of median stopping from the raw tables."""
    vals = metrics[metrics.key == "val_loss"].copy()
    vals = vals.sort_values(["ts", "value"], na_position="first")
    vals["rank_value"] = vals["value"].fillna(np.inf)
    best = {}
    for r in vals.itertuples():
        k = (r.run_id, r.step)
        cur = best.get(k)
        cand = (r.ts, np.inf if math.isnan(r.value) else r.value)
        if cur is None or cand >= cur[0]:
            best[k] = (cand, r.value)
    curve = {}
    for (rid, step), (_, v) in best.items():
        curve.setdefault(rid, {})[step] = v
    trials = runs[runs.tags.map(lambda t: dict(t).get("run_type") == "trial")
                  & runs.parent_run_id.notna()].copy()
    trials["num"] = trials.run_name.str.extract(r"^trial_(\d+)$")[0].astype(float)
    out = {}
    for parent, grp in trials.groupby("parent_run_id"):
        complete = []
        for r in grp.sort_values(["num", "run_id"]).itertuples():
            c = curve.get(r.run_id, {})
            pruned = None
            if len(complete) >= startup:
                seen = []
                for s in sorted(c):
                    if not math.isnan(c[s]):
                        seen.append(c[s])
                    if s < warmup or not seen:
                        continue
                    peers = [curve[p][s] for p in complete
                             if s in curve.get(p, {}) and not math.isnan(curve[p][s])]
                    if peers and min(seen) > float(np.median(peers)):
                        pruned = s
                        break
            out[r.run_id] = pruned
            if r.status == "FINISHED" and pruned is None:
                complete.append(r.run_id)
    return out


def test_median_prune_matches_independent_replay(spark, sf01, odd):
    for folder in (sf01, odd):
        runs = pd.read_parquet(os.path.join(folder, "runs.parquet"))
        metrics = pd.read_parquet(os.path.join(folder, "run_metrics.parquet"))
        want = _independent_prune(runs, metrics)
        got = {r["trial_run_id"]: r["pruned_at"]
               for r in catalogue.median_prune(spark, folder).collect()}
        assert got == want


def test_median_prune_fires_on_a_bad_trial(spark):
    # run records made up for the test
    t0 = dt.datetime(2024, 1, 1)
    runs, metrics = [], []
    for k in range(7):
        rid = f"t{k}"
        runs.append((rid, "e", "p", f"trial_{k}", "FINISHED", "u", t0, t0, {},
                     {"run_type": "trial"}))
        for s in range(10):
            loss = 1.0 / (s + 1) if k != 6 else 5.0   # trial 6 never improves
            metrics.append((rid, "val_loss", loss, s, t0 + dt.timedelta(seconds=s)))
    rdf = spark.createDataFrame(runs, RUNS)
    mdf = spark.createDataFrame(metrics, RUN_METRICS)
    got = {r["trial_run_id"]: r["pruned_at"] for r in tracking.median_prune(rdf, mdf).collect()}
    assert got["t6"] == 5 and all(got[f"t{k}"] is None for k in range(6))


def test_approx_quantiles_rank_guarantee(spark, sf01):
    rets = ind.daily_returns(bar_jobs.clean(spark, sf01))
    got = profile.approx_quantiles(rets).toPandas()
    values = rets.where("ret is not null").toPandas()
    for t, grp in values.groupby("ticker"):
        r = np.sort(grp["ret"].to_numpy())
        n = len(r)
        qs = got[got.ticker == t].sort_values("p")
        assert list(qs["q"]) == sorted(qs["q"])
        for p, q in zip(qs["p"], qs["q"]):
            assert q in set(r)
            below = np.sum(r < q)
            at_or_below = np.sum(r <= q)
            assert below <= (p + 0.01) * n and at_or_below >= (p - 0.01) * n
