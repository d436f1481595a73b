"""Streaming alerts: each city's spells of bad air, kept up to date as readings arrive.

A micro-batch lands its readings by day and works out the hourly index of those days
anew. Spells follow from the hourly table, which has at most 24 rows per city and day, so
late readings can start, extend, join, split or remove them. The spells depend only on
what has landed, not on its order or on batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions.calendar import hour_start
from airshed.schemas import AIR_READINGS
from airshed.session import ensure_checkpoint_dir, new_run_dir
from airshed.sources.tables import table_path
from airshed.streaming.common import file_glob, newest_batch, read_stream, run_batches, write_batch

BAD_LEVEL = 4
MAX_GAP_HOURS = 6
LANDED = "reading_id long, city string, timestamp timestamp_ntz, aqi long, date date, batch_id long"
HOURS = "city string, hour timestamp_ntz, index double, date date"
EPISODES = "city string, episode_start timestamp_ntz, episode_end timestamp_ntz, n_hours long, peak_aqi double, mean_aqi double"


def hourly_index(readings: DataFrame) -> DataFrame:
    """Mean index of every city and clock hour that has one; rows with one ``reading_id`` count once."""
    unique = readings.select("reading_id", "city", "timestamp", "aqi").dropDuplicates(["reading_id"])
    return unique.where("aqi IS NOT NULL").groupBy("city", hour_start(F.col("timestamp")).alias("hour")).agg(
        F.avg("aqi").alias("index"))


def bad_air_episodes(hours: DataFrame, level: float = BAD_LEVEL, max_gap_h: int = MAX_GAP_HOURS) -> DataFrame:
    """Longest runs of hours at or above ``level``, at most ``max_gap_h`` hours apart with no better hour between."""
    order = Window.partitionBy("city").orderBy("hour")
    bad, before = F.col("index") >= level, F.lag("hour").over(order)
    goes_on = F.lag(bad).over(order) & (F.timestamp_diff("HOUR", before, F.col("hour")) <= max_gap_h)
    starts = F.when(bad & ~F.coalesce(goes_on, F.lit(False)), 1).otherwise(0)
    runs = hours.withColumn("starts", starts).withColumn("run", F.sum("starts").over(order)).where(bad)
    return runs.groupBy("city", "run").agg(
        F.min("hour").alias("episode_start"), (F.max("hour") + F.expr("INTERVAL 1 HOUR")).alias("episode_end"),
        F.count(F.lit(1)).alias("n_hours"), F.max("index").alias("peak_aqi"), F.avg("index").alias("mean_aqi")).drop("run")


def _replace_days(rows: DataFrame, table: str, parts: list[str]) -> None:
    (rows.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(table))


def alert_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str, level: float = BAD_LEVEL,
                 max_gap_h: int = MAX_GAP_HOURS, files_per_batch: int | None = 1, until_done: bool = True):
    """Keep the episodes table below ``out_dir`` (see ``current_episodes``) current after every micro-batch.

    Only the days that new readings fall on are read again. A replayed batch replaces
    what it wrote before.
    """
    ensure_checkpoint_dir(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.select("reading_id", "city", "timestamp", "aqi", F.to_date("timestamp").alias("date"),
                           F.lit(batch_id).cast("long").alias("batch_id")).checkpoint()
        dates = [row[0] for row in new.select("date").distinct().collect()]
        if not dates:
            return
        _replace_days(new, f"{out_dir}/readings", ["date", "batch_id"])
        landed = spark.read.schema(LANDED).parquet(f"{out_dir}/readings").where(F.col("date").isin(dates))
        _replace_days(hourly_index(landed).withColumn("date", F.to_date("hour")), f"{out_dir}/hours", ["date"])
        hours = spark.read.schema(HOURS).parquet(f"{out_dir}/hours")
        write_batch(bad_air_episodes(hours, level, max_gap_h), f"{out_dir}/episodes", batch_id)

    return run_batches(read_stream(spark, source, AIR_READINGS, files_per_batch), handle, checkpoint, until_done)


def current_episodes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The episodes after the newest complete micro-batch."""
    return spark.read.schema(EPISODES).parquet(f"{out_dir}/episodes/batch_id={newest_batch(spark, f'{out_dir}/episodes')}")


def stream_pollution_alerts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert stream over the pollution readings and return all spells of bad air."""
    run = new_run_dir(spark, "stream-alerts")
    alert_stream(spark, file_glob(table_path(data_dir, "air_readings")), f"{run}/out", f"{run}/checkpoint")
    return current_episodes(spark, f"{run}/out")
