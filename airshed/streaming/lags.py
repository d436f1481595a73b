"""Streaming monitor of how late readings arrive, which the lookback of the feature stream must cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.schemas import TABLES
from airshed.session import ensure_checkpoint_dir, new_run_dir
from airshed.sources.tables import table_path
from airshed.streaming.common import file_glob, read_batches, read_stream, write_batch


def landing_lags(readings: DataFrame) -> DataFrame:
    """Per arrival date, rows landed and the largest delay in seconds."""
    delay = F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("ingested_at")) / F.lit(1e6)
    return (readings.groupBy(F.to_date("ingested_at").alias("arrival_date"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.max(delay).alias("max_delay_s")))


def lag_stream(spark: SparkSession, source: str, table: str, out_dir: str, checkpoint: str,
               files_per_batch: int | None = None) -> DataFrame:
    """Consume what has landed of one reading table and return the figures of all its dates.

    The running figures are the stream's state, one row per date. Every micro-batch writes them
    whole under its id, so a restart or replay neither loses nor repeats a row."""
    lags = landing_lags(read_stream(spark, source, TABLES[table], files_per_batch))
    (lags.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).foreachBatch(lambda batch, batch_id: write_batch(batch, out_dir, batch_id))
     .start().awaitTermination())
    written = read_batches(spark, out_dir)
    if written is None:
        return spark.createDataFrame([], "table_name string, arrival_date date, n_rows long, max_delay_s double")
    last = written.agg(F.max("batch_id")).first()[0]
    return written.where(F.col("batch_id") == last).select(
        F.lit(table).alias("table_name"), "arrival_date", "n_rows", "max_delay_s")


def stream_landing_lag_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delays of both reading tables, read as streams."""
    ensure_checkpoint_dir(spark)
    run = new_run_dir(spark, "stream-lags")
    air, weather = (lag_stream(spark, file_glob(table_path(data_dir, table)), table, f"{run}/{table}", f"{run}/checkpoint-{table}")
                    for table in ("air_readings", "weather_readings"))
    return air.unionByName(weather)
