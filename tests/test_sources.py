"""File readers and generic bar shaping."""

import datetime as dt
from quantfold.sources import bars_io


def test_read_bars_formats_round_trip(spark, scratch):
    rows = [("A", dt.date(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 10),
            ("A", dt.date(2024, 1, 3), 1.5, 2.5, 1.0, None, None)]
    df = spark.createDataFrame(rows, bars_io.BARS)
    for fmt in ("parquet", "csv", "json"):
        path = f"{scratch}/{fmt}"
        writer = df.write.mode("overwrite")
        (writer.option("header", True).csv(path) if fmt == "csv"
         else getattr(writer, fmt)(path))
        back = sorted(tuple(r) for r in bars_io.read_bars(spark, path, fmt).collect())
        assert back == sorted(rows)


def test_normalize_and_drop_incomplete(spark):
    raw = spark.createDataFrame(
        [("2024-01-02", "MSFT", 1.0, 2.0, 0.5, float("nan"), 7.0),
         ("2024-01-03", "MSFT", 1.0, 2.0, 0.5, 1.2, 8.0)],
        "Date string, Ticker string, Open_MSFT double, High_MSFT double, Low_MSFT double, "
        "Close_MSFT double, Volume_MSFT double")
    mapping = {"ticker": "Ticker", "date": "Date", "open": "Open_MSFT", "high": "High_MSFT",
               "low": "Low_MSFT", "close": "Close_MSFT", "volume": "Volume_MSFT"}
    bars = bars_io.normalize_bars(raw, mapping)
    assert bars.schema == bars_io.BARS
    assert [r["close"] for r in bars.orderBy("date").collect()] == [None, 1.2]
    assert bars_io.drop_incomplete(bars, ["close"]).count() == 1
    assert bars_io.require_history(bars, 1).count() == 2
    assert bars_io.require_history(bars, 2).count() == 0
