"""Audit of run records, gaps in series and chained adjustments, on small tables made up for the tests."""

import datetime as dt

from quantfold.operators.adjusted import adjusted_history
from quantfold.operators.audit import missing_records
from quantfold.operators.gaps import missing_days
from quantfold.sources.tables import MODEL_STORE, RUN_METRICS, RUNS, SYMBOLS
from tests.frames import weekdays

T0 = dt.datetime(2024, 1, 1)
PARENT_TAGS = {"run_type": "parent", "stock_ticker": "AAA", "stock_name": "", "best_trial_number": "0"}
PARENT_PARAMS = dict.fromkeys(["n_trials", "window_size", "period", "best_hidden_size", "best_num_layers", "best_lr", "best_batch_size"], "1")
PARENT_METRICS = ["best_val_loss", "best_model_mse", "best_model_rmse", "best_model_mae", "best_model_r2"]
TRIAL_PARAMS = dict.fromkeys(["hidden_size", "num_layers", "lr", "batch_size", "epochs", "window_size"], "1")


def run(run_id, status, params, tags, parent=None):
    return run_id, "price_lstm/AAA", parent, run_id, status, "me", T0, None, params, tags


def test_each_kind_of_missing_record(spark):
    trial_tags = {"run_type": "trial", "stock_ticker": "AAA", "stock_name": "Name"}
    runs = [run("whole", "FINISHED", PARENT_PARAMS, PARENT_TAGS),
            run("bare", "FINISHED", {**PARENT_PARAMS, "best_lr": None}, {**PARENT_TAGS, "best_trial_number": None}),
            run("failed", "FAILED", {"n_trials": "3", "window_size": "60"}, {"run_type": "parent", "stock_name": "Name"}),
            run("trial", "FINISHED", TRIAL_PARAMS, trial_tags, "whole"),
            run("orphan", "RUNNING", TRIAL_PARAMS, trial_tags, "trial"),
            run("other", "FINISHED", {}, {})]
    logged = [("whole", k, 0) for k in PARENT_METRICS] + [("bare", k, 0) for k in PARENT_METRICS[1:]]
    logged += [("trial", k, 0) for k in ("final_mse", "final_rmse", "final_mae", "final_r2")]
    logged += [("trial", "train_loss", s) for s in range(10)] + [("trial", "val_loss", s) for s in [*range(9), 8, 12]]
    metrics = spark.createDataFrame([(r, k, float("nan"), s, T0) for r, k, s in logged], RUN_METRICS)
    models = spark.createDataFrame([("whole", "AAA", "best_model", 9, 1, 1, {}, T0), ("bare", "AAA", "other", 9, 1, 1, {}, T0)], MODEL_STORE)
    got = {tuple(r) for r in missing_records(spark.createDataFrame(runs, RUNS), metrics, models).collect()}
    assert got == {
        ("bare", "AAA", "param", "best_lr"), ("bare", "AAA", "tag", "best_trial_number"), ("bare", "AAA", "metric", "best_val_loss"),
        ("bare", "AAA", "model", "best_model"), ("failed", None, "tag", "stock_ticker"), ("failed", None, "param", "period"),
        ("trial", "AAA", "metric", "val_loss"), ("orphan", "AAA", "run", "parent")}


def test_gaps_follow_the_exchange_calendar(spark):
    days = weekdays(dt.date(2024, 1, 1), 12)
    symbols = spark.createDataFrame(
        [(t, None, x, "equity", "USD", None, end) for t, x, end in
         [("AAA", "X", None), ("BBB", "X", None), ("CCC", "X", days[7]), ("DDD", "Y", None), ("EEE", "X", None)]], SYMBOLS)
    rows = [("AAA", d, True) for i, d in enumerate(days) if i != 5]  # day 5 is a holiday of the exchange
    rows += [("BBB", days[i], i != 3) for i in (1, 2, 3, 7)] + [("BBB", days[5], False)]
    rows += [("CCC", days[i], True) for i in (0, 1, 2, 3, 4, 6)] + [("DDD", days[0], True), ("DDD", days[2], True)]
    got = missing_days(spark.createDataFrame(rows, "ticker string, date date, valid boolean"), symbols, days[-1])
    assert {tuple(r) for r in got.collect()} == {
        ("BBB", days[3], days[6], 3, 1, "1mo"), ("BBB", days[8], days[11], 4, 0, "1mo"), ("CCC", days[7], days[7], 1, 0, "1mo")}


def test_factors_chain_over_downloads(spark):
    """The older download knows days 1 to 3, the newer one days 3 to 5; the copy and the row without adjustment add nothing."""
    d = weekdays(dt.date(2024, 1, 1), 6)
    fetched = {1: T0, 2: T0 + dt.timedelta(days=9)}
    rows = [(1, d[1], 5.0), (1, d[2], 10.0), (1, d[2], 10.0), (1, d[3], 10.0), (2, d[3], 8.0), (2, d[4], None), (2, d[5], 10.0)]
    usable = spark.createDataFrame([("A", day, k, fetched[k], 10.0, 12.0, 8.0, 10.0, None, adj) for k, day, adj in rows],
                                   "ticker string, date date, download_id long, fetched_at timestamp, open double, high double, "
                                   "low double, close double, volume long, adj_close double")
    got = {r.date: (r.factor, r.high) for r in adjusted_history(usable).collect()}
    assert got == {d[5]: (1.0, 12.0), d[4]: (1.0, 12.0), d[3]: (1.0, 12.0), d[2]: (1.0, 12.0), d[1]: (0.5, 6.0)}
