"""Small bar frames built inside tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

BAR_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])


def weekdays(start: dt.date, n: int) -> list[dt.date]:
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def bars(spark, series: dict[str, list[float]], start=dt.date(2020, 1, 6), volume=1000):
    rows = []
    for ticker, closes in series.items():
        for d, c in zip(weekdays(start, len(closes)), closes):
            c = float(c)
            rows.append((ticker, d, c, c * 1.01, c * 0.99, c, volume))
    return spark.createDataFrame(rows, BAR_SCHEMA)
