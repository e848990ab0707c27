"""Replayed forecasts against the serving job on tables cut at the time of the request."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quantfold.functions.joins import asof_join
from quantfold.operators.knowledge import bar_versions, served_searches
from quantfold.plans.replay import replay_served_forecasts
from quantfold.plans.serving import serve_forecasts
from quantfold.sources.tables import RUN_METRICS, RUNS, SYMBOLS, Tables
from tests.helpers import assert_same_rows

T0 = dt.datetime(2024, 1, 1)


def tables_at(spark, data_dir: str, out: str, moment) -> str:
    """A copy of the tables with only what was known at a moment."""
    t, at = Tables(spark, data_dir), F.lit(moment)
    downloads = t.downloads.where(F.col("fetched_at") <= at)
    kept = {"symbols": t.symbols, "forecast_requests": t.forecast_requests.where(F.col("requested_at") == at), "downloads": downloads,
            "bar_feed": t.bar_feed.join(downloads.select("download_id"), "download_id", "left_semi").select(*t.bar_feed.columns),
            "runs": t.runs.where(F.col("end_time") <= at), "run_metrics": t.run_metrics.where(F.col("ts") <= at),
            "model_store": t.model_store.where(F.col("logged_at") <= at)}
    for name, table in kept.items():
        table.write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_equals_serving_from_the_tables_of_that_time(spark, request, scratch, folder):
    data_dir = request.getfixturevalue(folder)
    got = replay_served_forecasts(spark, data_dir).toPandas()
    assert len(got) and not got.duplicated(["request_id", "step"]).any()
    times = {r.request_id: r.requested_at for r in Tables(spark, data_dir).forecast_requests.collect()}
    answered = sorted(got.request_id.unique(), key=times.get)
    for n, request_id in enumerate([answered[0], answered[len(answered) // 2], answered[-1]]):
        served = serve_forecasts(spark, tables_at(spark, data_dir, f"{scratch}/{n}", times[request_id])).where(F.col("request_id") == int(request_id))
        mine = got[got.request_id == request_id]
        assert_same_rows([tuple(r) for r in mine[["request_id", "ticker", "step", "date", "predicted"]].itertuples(index=False)],
                         [tuple(r) for r in served.collect()], rel=1e-5, abs_=1e-6, key_cols=3)


def test_asof_join_equals_a_plain_search(spark):
    seconds = [0, 10, 3599, 3600, 3601, 9000, 9001, 200000]
    rows = [(i, k, T0 + dt.timedelta(seconds=s)) for i, (k, s) in enumerate((k, s) for k in "ab" for s in seconds)]
    events = [("a", T0 + dt.timedelta(seconds=s), s) for s in (10, 3600, 9001)] + [("c", T0, 0)]
    got = asof_join(spark.createDataFrame(rows, "id int, key string, at timestamp"),
                    spark.createDataFrame(events, "key string, since timestamp, value int"), "key", "at", "since")
    want = {i: max((v for k2, e, v in events if k2 == k and e <= at), default=None) for i, k, at in rows}
    assert {r.id: r.value for r in got.collect()} == want


def test_bars_keep_only_changes(spark):
    day = dt.date(2023, 5, 1)
    rows = [("A", day, k, T0 + dt.timedelta(days=d), c, None) for k, d, c in [(1, -9, 1.0), (2, -5, 2.0), (3, 1, 2.0), (4, 2, 3.0), (5, 2, 4.0), (6, 3, 3.0)]]
    usable = spark.createDataFrame(rows, "ticker string, date date, download_id long, fetched_at timestamp, close double, volume long")
    got = sorted((r.known_from, r.close, r.known_until) for r in bar_versions(usable, F.lit(T0)).collect())
    after = [T0 + dt.timedelta(days=d) for d in (0, 2, 3)]
    assert got == [(after[0], 2.0, after[1]), (after[1], 4.0, after[2]), (after[2], 3.0, None)]


def test_served_search_changes_with_what_is_logged(spark):
    def at(hours):
        return T0 + dt.timedelta(hours=hours)

    symbols = spark.createDataFrame([("A", None, "X", "equity", "USD", None, None)], SYMBOLS)
    runs = [(r, "price_lstm/A", None, r, "FINISHED", "me", at(s), None if e is None else at(e), {}, {"run_type": "parent"})
            for r, s, e in [("r1", 0, 1), ("r2", 2, 3), ("r3", 4, 5), ("r4", 6, None)]]
    # r2 is better until its loss is corrected, r3 never has one, r4 never ends
    metrics = [("r1", "best_val_loss", 0.5, 0, at(0.5)), ("r2", "best_val_loss", 0.1, 0, at(2.5)), ("r2", "best_val_loss", 0.9, 1, at(8)),
               ("r3", "best_val_loss", float("nan"), 0, at(4.5)), ("r4", "best_val_loss", 0.0, 0, at(6.5))]
    got = served_searches(symbols, spark.createDataFrame(runs, RUNS), spark.createDataFrame(metrics, RUN_METRICS))
    assert sorted((r.since, r.run_id) for r in got.collect()) == [(at(1), "r1"), (at(3), "r2"), (at(8), "r1")]
