"""Jobs limited to some tickers or to a trailing period."""

from pyspark.sql import functions as F

from quantfold.functions.columns import norm_ticker
from quantfold.operators.indicators import build_features
from quantfold.plans import bars, serving


def rows_of(frame):
    return sorted(map(tuple, frame.collect()))


def test_tickers_and_period_limit_the_bars(spark, sf01):
    every = bars.build_features(spark, sf01)
    some = [r[0] for r in every.select("ticker").distinct().orderBy("ticker").limit(2).collect()]
    assert rows_of(bars.build_features(spark, sf01, tickers=[f" {t.lower()}" for t in some])) == rows_of(
        every.where(F.col("ticker").isin(some)))
    year = bars.build_features(spark, sf01, period="1y", as_of="2023-06-30")
    assert rows_of(year) == rows_of(build_features(bars.trailing_period(spark, sf01, "1y", "2023-06-30")))
    assert year.count() > 0


def test_served_tickers(spark, sf01):
    every = serving.predict_validation(spark, sf01).cache()
    one = every.agg(F.min("ticker")).first()[0]
    assert rows_of(serving.predict_validation(spark, sf01, tickers=[one])) == rows_of(every.where(F.col("ticker") == one))
    ahead = serving.forecast_n_days(spark, sf01, 3, tickers=[one])
    assert [r.ticker for r in ahead.collect()] == [one] * 3


def test_white_space_around_tickers(spark):
    rows = spark.createDataFrame([("\tabc \n",), (" x y",), (None,)], "ticker string")  # made up for the test
    assert [r[0] for r in rows.select(norm_ticker("ticker")).collect()] == ["ABC", "X Y", None]
