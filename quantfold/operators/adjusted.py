"""Dividend-adjusted prices pieced together from overlapping downloads.

The vendor adjusts old closes to the day of the download, so adjusted values of
two downloads do not fit together; only the ratio of two days within one download
does.  Chaining those ratios back from the newest day gives one consistent history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantfold.operators.indicators import series_window
from quantfold.sources.feed import newest_order

PRICES = ["open", "high", "low", "close"]


def with_day_steps(rows: DataFrame) -> DataFrame:
    """Add, to rows of downloads, the day before in the same download and how the adjustment differs from it.

    ``previous`` is the nearest earlier day for which the download has an adjusted close; ``step`` is that
    day's share of adjusted to raw close over this row's.  Both are NULL without one.  Copies of a row change nothing.
    """
    adjusted = (F.col("adj_close") > 0) & ~F.isnan("adj_close")
    share = F.when(adjusted, F.col("adj_close") / F.col("close"))
    before = (Window.partitionBy("download_id", "ticker").orderBy("date")
              .rowsBetween(Window.unboundedPreceding, -1))
    steps = rows.withColumn("_share", share).select(
        "*", F.last(F.when(F.col("_share").isNotNull(), F.col("date")), ignorenulls=True).over(before).alias("_day"),
        F.last("_share", ignorenulls=True).over(before).alias("_before"))
    usable = F.col("_share").isNotNull() & (F.col("_day") < F.col("date"))
    return steps.select(*rows.columns, F.when(usable, F.col("_day")).alias("previous"),
                        F.when(usable, F.col("_before") / F.col("_share")).alias("step"))


def adjusted_history(usable: DataFrame) -> DataFrame:
    """Clean bars in prices adjusted as of each series' last day, and the factor applied to each.

    ``usable`` are the valid rows of all downloads.  The factor is 1 on the last day.  Going back, it changes
    by the step of the newest download that holds both neighbouring days; where none does, it stays.

    The windows run per download, so the many downloads of one ticker spread over tasks.  They then shrink to a row per
    day and previous day before they move again.
    """
    rows = with_day_steps(usable.select("ticker", "date", "download_id", "fetched_at", *PRICES, "volume", "adj_close"))
    carried = [*PRICES, "volume"]
    pairs = (rows.withColumn("_order", newest_order()).groupBy("ticker", "date", "previous")
             .agg(*[F.max_by(c, "_order").alias(c) for c in carried], F.max_by("step", "_order").alias("step"),
                  F.max("_order").alias("_order")))
    days = pairs.groupBy("ticker", "date").agg(
        *[F.max_by(c, "_order").alias(c) for c in carried],
        F.max_by("step", "previous").alias("step"), F.max("previous").alias("previous"))
    neighbours = F.col("previous") == F.lag("date").over(series_window())
    steps = days.select("ticker", "date", *carried, F.when(neighbours, F.col("step")).otherwise(1.0).alias("step"))
    later = Window.partitionBy("ticker").orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    factor = F.coalesce(F.product("step").over(later), F.lit(1.0))
    return steps.withColumn("factor", factor).select(
        "ticker", "date", *[(F.col(c) * F.col("factor")).alias(c) for c in PRICES], "volume", "factor")
