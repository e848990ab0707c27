"""Live loss curves while training jobs append metric rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantfold.session import fresh_dir
from quantfold.sources.tables import RUN_METRICS, table_path
from quantfold.streaming.common import batch_path, read_log, read_stream, run_to_end

_POINT = T.StructType([T.StructField("ts", T.TimestampType()),
                       T.StructField("value", T.DoubleType())])

CURVE_STATE = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("step", T.LongType()),
    T.StructField("train", _POINT),
    T.StructField("val", _POINT),
])


def curve_updates(metrics: DataFrame) -> DataFrame:
    """Streaming aggregate: per (run_id, step) the greatest (ts, value) of each loss.

    The state holds one row per run and step, the size of the curves table
    itself; a late row with a greater ts replaces the earlier value.
    """
    def pick(key: str):
        return F.max(F.when(F.col("key") == key, F.struct("ts", "value")))

    return (metrics.where(F.col("key").isin("train_loss", "val_loss"))
            .groupBy("run_id", "step")
            .agg(pick("train_loss").alias("train"), pick("val_loss").alias("val")))


def start_curves(spark: SparkSession, metrics_path: str, out_dir: str, checkpoint: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None):
    """Upsert changed curve points: each batch writes the keys it updated."""
    stream = read_stream(spark, metrics_path, RUN_METRICS, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(f"{out_dir}/updates", batch_id))

    writer = (curve_updates(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def read_curves(spark: SparkSession, out_dir: str) -> DataFrame:
    """The curves table: for each key the row of its most recent update."""
    log = read_log(spark, f"{out_dir}/updates", CURVE_STATE)
    return (log.groupBy("run_id", "step")
            .agg(F.max_by(F.struct("train", "val"), "batch_id").alias("c"))
            .select("run_id", "step", F.col("c.train.value").alias("train_loss"),
                    F.col("c.val.value").alias("val_loss")))


def stream_loss_curves(spark: SparkSession, data_dir: str,
                       work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or fresh_dir(spark, "loss-curves")
    query = start_curves(spark, table_path(data_dir, "run_metrics"), f"{work_dir}/table",
                         f"{work_dir}/checkpoint")
    run_to_end(query)
    return read_curves(spark, f"{work_dir}/table")
