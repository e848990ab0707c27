"""Keep the clean bars table current while downloads and their bars stream in.

Feed rows and download rows arrive as two unbounded streams, in any order:
a download may arrive before or after its bars, and bars of a day may come
from downloads fetched days later.  Both streams are unioned and grouped by
download.  The state of a download is a few values once it is known, and until
then the bars that wait for it, however late it comes.  So a batch costs what it
brings, not what came before it.

Each feed row leaves the state once, judged by its download.  ``foreachBatch`` writes the rows to
logs by batch id (a replayed batch rewrites the same folder, so it has no second effect):

* ``candidates`` - valid rows of ok, unadjusted downloads, normalized;
* ``quarantine`` - rows of known downloads that failed validation;
* ``pending``    - rows that arrived before their download, for the record;
* ``downloads``  - ids of the downloads seen.

No batch reads them.  The bars table is the newest candidate per (ticker, date); "newest wins" is an
idempotent max, so it is resolved when the table is read, and the result equals the batch ingestion over the same input.

The state store keeps a row per download.  With very many of them, set ``spark.sql.streaming.stateStore.providerClass``
to the RocksDB provider, which holds them on disk.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quantfold.session import fresh_dir
from quantfold.sources import feed as feedlib
from quantfold.sources.tables import BAR_FEED, DOWNLOADS, table_path
from quantfold.streaming.common import batch_path, read_log, read_stream, run_to_end

CANDIDATE = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("price_date", T.TimestampType()),
    *[T.StructField(c, T.DoubleType()) for c in ["open", "high", "low", "close", "adj_close"]],
    T.StructField("volume", T.LongType()),
    T.StructField("download_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

DOWNLOAD_ID = T.StructType([T.StructField("download_id", T.LongType())])
QUARANTINE = T.StructType(BAR_FEED.fields + [T.StructField("reason", T.StringType())])


JUDGED = "download_id long, bar string, fetched_at long, status string, auto_adjust boolean, kind string"
HELD = "fetched_at long, status string, auto_adjust boolean, waiting array<string>"


def _tagged(feed: DataFrame, downloads: DataFrame) -> DataFrame:
    """One stream of both kinds of rows.

    A bar travels as text, so that pandas cannot turn a NULL into NaN or a whole number into a float.
    """
    bar = F.struct(*[F.unix_micros(f.name).alias(f.name) if f.name == "price_date" else F.col(f.name) for f in BAR_FEED.fields])
    bars = feed.select("download_id", F.to_json(bar).alias("bar"), F.lit(0).cast("long").alias("fetched_at"),
                       F.lit("").alias("status"), F.lit(False).alias("auto_adjust"), F.lit("bar").alias("kind"))
    known = downloads.select("download_id", F.lit(None).cast("string").alias("bar"), F.unix_micros("fetched_at").alias("fetched_at"),
                             "status", "auto_adjust", F.lit("download").alias("kind"))
    return bars.unionByName(known)


def judge(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Pass on the bars of one download with its attributes, or hold them until it is known."""
    fetched_at, status, auto_adjust, waiting = state.get if state.exists else (None, None, None, None)
    rows = pd.concat(list(parts), ignore_index=True)
    arrived = rows[rows["kind"] == "download"]
    bars = rows.loc[rows["kind"] == "bar", "bar"].tolist()
    if fetched_at is None and len(arrived):
        first = arrived.iloc[0]
        fetched_at, status, auto_adjust = int(first["fetched_at"]), first["status"], bool(first["auto_adjust"])
        yield arrived.iloc[:1]
    held = [] if waiting is None else list(waiting)
    known = fetched_at is not None
    state.update((fetched_at, status, auto_adjust, None if known else held + bars))
    if known:
        bars = held + bars
    if bars:
        yield pd.DataFrame({"download_id": key[0], "bar": bars, "fetched_at": fetched_at if known else 0, "status": status if known else "",
                            "auto_adjust": auto_adjust if known else False, "kind": "bar" if known else "waiting"})


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state: str) -> None:
    """Write one micro-batch of judged rows to the logs."""
    numbers = ", ".join(f"{f.name} {'long' if f.name == 'price_date' else f.dataType.simpleString()}" for f in BAR_FEED.fields)
    typed = (batch.select("download_id", F.from_json("bar", numbers).alias("bar"), F.timestamp_micros("fetched_at").alias("fetched_at"),
                          "status", "auto_adjust", "kind")
             .select("bar.*", F.col("download_id").alias("id"), "fetched_at", "status", "auto_adjust", "kind")
             .withColumns({"price_date": F.timestamp_micros("price_date"), "download_id": F.col("id")}).persist())

    def log(rows: DataFrame, name: str, schema: T.StructType) -> None:
        rows.select(*[f.name for f in schema.fields]).write.mode("overwrite").parquet(batch_path(f"{state}/{name}", batch_id))

    bars = typed.where("kind = 'bar'").withColumn("reason", feedlib.failure_reason(F.lit(True)))
    log(feedlib.usable_rows(bars), "candidates", CANDIDATE)
    log(bars.where("reason IS NOT NULL"), "quarantine", QUARANTINE)
    log(typed.where("kind = 'waiting'"), "pending", BAR_FEED)
    log(typed.where("kind = 'download'"), "downloads", DOWNLOAD_ID)
    typed.unpersist()


def start_bar_ingest(spark: SparkSession, feed_path: str, downloads_path: str, state: str,
                     checkpoint: str, available_now: bool = True,
                     max_files_per_trigger: int | None = None):
    feed = read_stream(spark, feed_path, BAR_FEED, max_files_per_trigger)
    downloads = read_stream(spark, downloads_path, DOWNLOADS, max_files_per_trigger)
    judged = _tagged(feed, downloads).groupBy("download_id").applyInPandasWithState(
        judge, JUDGED, HELD, "append", GroupStateTimeout.NoTimeout)
    writer = (judged.writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: merge_batch(spark, df, bid, state)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def read_bars(spark: SparkSession, state: str) -> DataFrame:
    """The clean bars table: newest valid candidate per ticker and date."""
    cands = read_log(spark, f"{state}/candidates", CANDIDATE).drop("batch_id")
    return feedlib.newest_per_day(cands).select(*feedlib.CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, state: str) -> DataFrame:
    """Rejected rows so far, with rows still waiting for their download as unknown."""
    bad = read_log(spark, f"{state}/quarantine", QUARANTINE).drop("batch_id")
    dl = read_log(spark, f"{state}/downloads", DOWNLOAD_ID).select("download_id")
    unknown = (read_log(spark, f"{state}/pending", BAR_FEED).drop("batch_id")
               .join(dl, "download_id", "left_anti")
               .withColumn("reason", F.lit("unknown_download")))
    rows = bad.unionByName(unknown)
    return (rows.groupBy("download_id", "price_date")
            .agg(F.min("ticker").alias("ticker"), F.min("reason").alias("reason"),
                 F.count(F.lit(1)).alias("copies")))


def compact(spark: SparkSession, state: str, out_path: str) -> DataFrame:
    """Write the resolved bars table once, e.g. for readers outside the job."""
    read_bars(spark, state).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def stream_ingest_bars(spark: SparkSession, data_dir: str,
                       work_dir: str | None = None) -> DataFrame:
    """Run the stream over all input so far and publish the bars table in ``work_dir``."""
    work_dir = work_dir or fresh_dir(spark, "bar-stream")
    query = start_bar_ingest(spark, table_path(data_dir, "bar_feed"),
                             table_path(data_dir, "downloads"), f"{work_dir}/state",
                             f"{work_dir}/checkpoint")
    run_to_end(query)
    return compact(spark, f"{work_dir}/state", f"{work_dir}/bars-{uuid.uuid4().hex}")
