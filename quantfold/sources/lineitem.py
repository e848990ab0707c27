"""Daily bars per supplier from order lines, a stand-in price series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bars_from_lines(lines: DataFrame, key: str = "l_suppkey", ts: str = "l_shipdate",
                    price: str = "l_extendedprice", qty: str = "l_quantity",
                    order: tuple[str, ...] = ("l_orderkey", "l_linenumber", "l_extendedprice"),
                    ) -> DataFrame:
    """OHLCV bars per key and weekday from priced lines.

    Open and close are the prices of the first and last line of the day in
    ``order``; volume is the truncated sum of quantities (NULL when all are
    NULL).  Weekend days are left out.  One partial aggregate per key and day,
    so the shuffle carries one row per key, day and map task.
    """
    day = F.to_date(F.col(ts))
    ordering = F.struct(*[F.col(c) for c in order])
    return (lines
            .where(F.col(key).isNotNull() & F.col(ts).isNotNull() & F.col(price).isNotNull())
            .select(F.col(key).cast("string").alias("ticker"), day.alias("date"),
                    F.col(price).alias("price"), F.col(qty).alias("qty"),
                    ordering.alias("o"))
            .where(F.weekday("date") < 5)
            .groupBy("ticker", "date")
            .agg(F.min_by("price", "o").alias("open"),
                 F.max("price").alias("high"),
                 F.min("price").alias("low"),
                 F.max_by("price", "o").alias("close"),
                 F.sum("qty").alias("qty"))
            .select("ticker", "date", "open", "high", "low", "close",
                    F.col("qty").cast("long").alias("volume")))
