"""What was known when: bars and served searches as of any moment.

Both change only now and then.  They are kept as changes with the time from which
each holds, so a question about the past costs a lookup, not a copy of the tables as they were.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantfold.operators.tracking import experiment_names, run_type
from quantfold.sources.feed import newest_order

STATES_AT_ONCE = 64


def bar_versions(usable: DataFrame, since: Column) -> DataFrame:
    """Close and volume of each clean bar over time: a row per change, ``known_from`` until before ``known_until``.

    ``usable`` are the valid rows of all downloads.  What was known by ``since`` counts as known from then, so that older downloads
    shrink to one row per day before they move.  The last version has no ``known_until``.
    """
    known = F.greatest("fetched_at", since).alias("known_from")
    newest = (usable.withColumn("_order", newest_order()).groupBy("ticker", "date", known)
              .agg(F.max_by("close", "_order").alias("close"), F.max_by("volume", "_order").alias("volume")))
    w = Window.partitionBy("ticker", "date").orderBy("known_from")
    value = F.struct("close", "volume")
    changes = newest.withColumn("_same", F.lag(value).over(w).eqNullSafe(value)).where(~F.col("_same")).drop("_same")
    return changes.withColumn("known_until", F.lead("known_from").over(w))


def series_as_of(versions: DataFrame, states: DataFrame) -> DataFrame:
    """The bars of each state (series, ticker, known_at) as they were known then, with the series' name as ticker.

    A ticker's states are taken 64 at a time, so one with very many of them spreads over tasks.
    """
    number = F.row_number().over(Window.partitionBy("ticker").orderBy("known_at")) - 1
    lots = (states.select("ticker", F.struct("series", "known_at").alias("state"), F.floor(number / STATES_AT_ONCE).alias("lot"))
            .groupBy("ticker", "lot").agg(F.collect_list("state").alias("states")))
    known = F.filter("states", lambda s: (s["known_at"] >= F.col("known_from"))
                     & (F.col("known_until").isNull() | (s["known_at"] < F.col("known_until"))))
    return (versions.join(lots, "ticker").select("date", "close", "volume", F.explode(known).alias("state"))
            .select(F.col("state.series").alias("ticker"), "date", "close", "volume"))


def _served(changes: pd.DataFrame) -> pd.DataFrame:
    """The best search of one ticker after each change, where it differs from the one before."""
    current, heap, out = {}, [], []
    for since, group in changes.sort_values("since", kind="stable").groupby("since"):
        for run_id, loss, start in zip(group["run_id"], group["loss"], group["start"]):
            current[run_id] = (pd.isna(loss), 0.0 if pd.isna(loss) else loss, -start, run_id)
            heapq.heappush(heap, current[run_id])
        while heap[0] != current[heap[0][3]]:
            heapq.heappop(heap)
        if not out or out[-1][1] != heap[0][3]:
            out.append((since, heap[0][3]))
    return pd.DataFrame({"ticker": changes["ticker"].iloc[0], "since": [s for s, _ in out], "run_id": [r for _, r in out]})


def served_searches(symbols: DataFrame, runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Which search each catalogue ticker was served from: ticker, since, run_id.

    A search is known from its end, and its best validation loss from the time it was logged, if that is later.  The lowest loss is
    served (without one last), then the newest start, then the run id.  Each ticker's searches, a few numbers each, pass one task.
    """
    names = experiment_names(symbols, runs).select("ticker", "experiment")
    parents = (runs.where((run_type() == "parent") & F.col("end_time").isNotNull())
               .select("experiment", "run_id", "end_time", F.unix_micros("start_time").alias("start")).join(names, "experiment"))
    by_time = Window.partitionBy("run_id").orderBy("ts")
    losses = metrics.where(F.col("key") == "best_val_loss").select(
        "run_id", "ts", F.max(F.struct("step", "ts", "value")).over(by_time)["value"].alias("loss"))
    told = parents.join(losses, "run_id").select(*parents.columns, "ts", "loss")
    first = parents.select("*", F.timestamp_micros(F.lit(0)).alias("ts"), F.lit(None).cast("double").alias("loss"))
    changes = (told.unionByName(first).groupBy("ticker", "run_id", "start", F.greatest("end_time", "ts").alias("since"))
               .agg(F.max_by("loss", "ts").alias("loss")))
    return changes.groupBy("ticker").applyInPandas(_served, "ticker string, since timestamp, run_id string")
