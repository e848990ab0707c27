"""Trading days that a series lacks.

Indicator and training windows count rows, so they silently bridge a missing day.
Gaps are found from positions in the exchange's calendar, without listing each lacking day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantfold.functions.calendar import PERIOD_MONTHS
from quantfold.functions.columns import norm_ticker, utc_date
from quantfold.operators.indicators import series_window


def returned_days(checked: DataFrame) -> DataFrame:
    """Days that successful, unadjusted downloads returned for each series, and whether a row of that day is valid."""
    return (checked.where((F.col("status") == "ok") & ~F.col("auto_adjust"))
            .groupBy(norm_ticker("ticker").alias("ticker"), utc_date("price_date").alias("date"))
            .agg(F.bool_or(F.col("reason").isNull()).alias("valid")))


def exchange_calendar(days: DataFrame, until: Column) -> DataFrame:
    """Every date of each exchange up to ``until``: the trading days around it and how many came before.

    ``days`` has exchange and date, one row per trading day.
    """
    span = days.groupBy("exchange").agg(F.min("date").alias("lo"), F.greatest(F.max("date"), until).alias("hi"))
    dates = span.select("exchange", F.explode(F.sequence("lo", "hi")).alias("date"))
    day = F.when(F.col("trading"), F.col("date"))
    before = series_window("exchange").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("exchange").orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (dates.join(days.withColumn("trading", F.lit(True)), ["exchange", "date"], "left")
            .select("exchange", "date", F.coalesce("trading", F.lit(False)).alias("trading"),
                    F.count(day).over(before).alias("before"),
                    F.max(day).over(before).alias("last_day"),
                    F.min(day).over(after).alias("next_day")))


def shortest_period(day: Column, as_of: Column) -> Column:
    """The shortest trailing period that reaches back from ``as_of`` to ``day``."""
    out = F.when(F.lit(False), F.lit(""))
    for name, months in PERIOD_MONTHS.items():
        out = out.when(day > F.add_months(as_of, -months), name)
    return out.otherwise("max")


def missing_days(returned: DataFrame, symbols: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Gaps of each catalogue series among its exchange's trading days, up to ``as_of`` or its delisting.

    A trading day is one for which any series of the exchange has a valid row.  Per gap: first and last lacking day, their number,
    for how many a download did return a row but no valid one, and the shortest period to download again.
    """
    day = F.lit(as_of).cast("date")
    end = F.date_add(F.least(day, "delisted_on"), 1)
    listed = symbols.select("ticker", "exchange", end.alias("end"))
    rows = returned.join(listed, "ticker")
    calendar = exchange_calendar(rows.where("valid").select("exchange", "date").distinct(), F.date_add(day, 1))
    # a series' own days, those with rejected rows only, and the day after its end as a last own day
    own = rows.where(F.col("date") < F.col("end")).select("ticker", "exchange", "date", "valid")
    ends = (rows.where("valid").groupBy("ticker", "exchange", "end").agg(F.min("date").alias("first"))
            .where(F.col("first") < F.col("end")).select("ticker", "exchange", F.col("end").alias("date"), F.lit(True).alias("valid")))
    placed = own.unionByName(ends).join(calendar, ["exchange", "date"])
    w = series_window()
    rejected = F.count_if(~F.col("valid") & F.col("trading")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    held = placed.withColumn("rejected", rejected).where("valid")
    gaps = held.select("ticker", F.col("next_day").alias("from_date"), F.lead("last_day").over(w).alias("to_date"),
                       (F.lead("before").over(w) - F.col("before") - 1).alias("days"),
                       (F.lead("rejected").over(w) - F.col("rejected")).alias("rejected_days"))
    return gaps.where(F.col("days") > 0).withColumn("period", shortest_period(F.col("from_date"), day))
