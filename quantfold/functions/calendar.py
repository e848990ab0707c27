"""Business-day arithmetic as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Months that the named trailing periods of the vendor reach back.
PERIOD_MONTHS = {"1mo": 1, "1y": 12, "5y": 60, "20y": 240}


def add_business_days(day: Column, k: Column) -> Column:
    """The k-th Monday-to-Friday date strictly after ``day`` (k >= 1).

    With w = weekday (Monday 0) and b = min(w, 4), it is
    day + (b - w) + k + 2 * floor((b + k) / 5); a weekend day first steps
    back to its Friday, then every five business days add a weekend.
    """
    w = F.weekday(day)
    b = F.least(w, F.lit(4))
    offset = (b - w) + k + F.lit(2) * F.floor((b + k) / F.lit(5)).cast("int")
    return F.date_add(day, offset.cast("int"))
