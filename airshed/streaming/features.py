"""Streaming feature ingest: live polls and readings with history.

Each micro-batch first lands its raw rows by day, then works out which stored days
they can change (``reach``), rebuilds those from the readings they depend on and
replaces them. A late reading costs the few days around it, however long the
history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from airshed.plans import features as feat
from airshed.plans.ingest import live_features
from airshed.schemas import AIR_READINGS, FEATURE_COLUMNS, PAYLOADS, WEATHER_READINGS
from airshed.session import ensure_checkpoint_dir, new_run_dir
from airshed.sources import payloads as pl
from airshed.streaming.common import file_glob, read_stream, run_batches
from airshed.streaming.reach import Landing, changed_days, replace_parts, touched_days, whole_parts

POLL_POLLUTION = StructType([
    StructField("payload_id", LongType()), StructField("city", StringType()),
    StructField("timestamp", TimestampNTZType()), StructField("aqi", LongType()),
    StructField("pm2_5", DoubleType()), StructField("pm10", DoubleType())])
POLL_WEATHER = StructType([
    StructField("payload_id", LongType()), StructField("city", StringType()),
    StructField("timestamp", TimestampNTZType()), StructField("temperature", DoubleType()),
    StructField("humidity", DoubleType())])
CONTEXT_ROWS = 11  # earlier readings that a trend looks at
AIR_COLS = ["reading_id", "city", "timestamp", "aqi", "pm2_5", "pm10"]
WEATHER_COLS = ["reading_id", "city", "timestamp", "temperature", "humidity"]


def _schema(full: StructType, cols: list[str]) -> StructType:
    return StructType([full[c] for c in cols])


def _reached(landing: Landing, air_new: DataFrame, weather_new: DataFrame, context: int) -> DataFrame:
    """City days to rebuild after a micro-batch: all in the stored parts that it can change."""
    counts = landing.day_counts()
    touched = touched_days(air_new, weather_new, landing.read("air"), landing.read("weather")).checkpoint()
    own = counts.join(touched.select("city").distinct(), "city", "left_semi")
    return whole_parts(changed_days(own, touched, context).checkpoint(), counts)


def _reading_streams(spark: SparkSession, air_source: str, weather_source: str,
                     files_per_batch: int | None) -> DataFrame:
    air = read_stream(spark, air_source, AIR_READINGS, files_per_batch)
    wx = read_stream(spark, weather_source, WEATHER_READINGS, files_per_batch)
    return (air.select(F.lit("air").alias("side"), *AIR_COLS, F.lit(None).cast("double").alias("temperature"),
                       F.lit(None).cast("double").alias("humidity"))
            .unionByName(wx.select(F.lit("weather").alias("side"), "reading_id", "city", "timestamp",
                                   F.lit(None).cast("long").alias("aqi"), F.lit(None).cast("double").alias("pm2_5"),
                                   F.lit(None).cast("double").alias("pm10"),
                                   F.when(~F.isnan("temperature"), F.col("temperature")).alias("temperature"),
                                   F.when(~F.isnan("humidity"), F.col("humidity")).alias("humidity"))))


def _split(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (batch.filter(F.col("side") == "air").select(*AIR_COLS),
            batch.filter(F.col("side") == "weather").select(*WEATHER_COLS))


def ingest_stream(spark: SparkSession, air_source: str, weather_source: str, out_dir: str, checkpoint: str,
                  files_per_batch: int | None = 1, until_done: bool = True):
    """Readings with history: keep ``<out_dir>/features`` equal to the batch feature build
    over everything landed so far, whatever the arrival order."""
    landing = Landing(spark, f"{out_dir}/raw", _schema(AIR_READINGS, AIR_COLS), _schema(WEATHER_READINGS, WEATHER_COLS))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            air_new, weather_new = _split(batch)
            landing.add(air_new, weather_new, batch_id)
            changed = _reached(landing, air_new, weather_new, CONTEXT_ROWS).checkpoint()
        finally:
            batch.unpersist()
        if changed.isEmpty():
            return
        air, weather, days = landing.history_for(changed, CONTEXT_ROWS)
        rows = feat.build_features(air.select(*AIR_COLS), weather.select(*WEATHER_COLS))
        rows = rows.withColumn("date", F.to_date("timestamp")).join(days, ["city", "date"], "left_semi")
        replace_parts(rows.select("reading_id", *FEATURE_COLUMNS), f"{out_dir}/features")

    stream = _reading_streams(spark, air_source, weather_source, files_per_batch)
    return run_batches(stream, handle, checkpoint, until_done)


def append_only_stream(spark: SparkSession, air_source: str, weather_source: str, out_dir: str,
                       checkpoint: str, files_per_batch: int | None = 1, until_done: bool = True):
    """Each micro-batch appends features of its new pollution rows, computed from the
    history landed so far; stored rows are never rewritten, even for late readings."""
    landing = Landing(spark, f"{out_dir}/raw", _schema(AIR_READINGS, AIR_COLS), _schema(WEATHER_READINGS, WEATHER_COLS))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            air_new, weather_new = _split(batch)
            landing.add(air_new, weather_new, batch_id)
            new_days = air_new.select("city", F.to_date("timestamp").alias("date")).distinct().checkpoint()
        finally:
            batch.unpersist()
        air, weather, _ = landing.history_for(new_days, CONTEXT_ROWS)
        rows = feat.build_features_keyed(air.select(*AIR_COLS, "batch_id"), weather.select(*WEATHER_COLS),
                                         ["reading_id"], ["reading_id"])
        new_rows = rows.filter(F.col("batch_id") == batch_id).select("reading_id", *FEATURE_COLUMNS)
        (new_rows.withColumn("date", F.to_date("timestamp")).hint("rebalance", "date").write.mode("overwrite")
         .partitionBy("date").parquet(f"{out_dir}/features/batch_id={batch_id}"))

    stream = _reading_streams(spark, air_source, weather_source, files_per_batch)
    return run_batches(stream, handle, checkpoint, until_done)


def live_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                files_per_batch: int | None = 1, until_done: bool = True):
    """Live ingest over landing payloads: history-free features per pollution poll; a
    weather poll that lands later replaces the weather columns it now wins."""
    landing = Landing(spark, f"{out_dir}/polls", POLL_POLLUTION, POLL_WEATHER)

    def handle(batch: DataFrame, batch_id: int) -> None:
        current = batch.filter(F.col("kind").isin(pl.POLLUTION_CURRENT, pl.WEATHER_CURRENT))
        verdicts = pl.decode_payloads(current).persist()
        try:
            polls = pl.pollution_rows(verdicts).drop("pos"), pl.weather_rows(verdicts).drop("pos")
            landing.add(*polls, batch_id)
            changed = _reached(landing, *polls, context=0).checkpoint()
        finally:
            verdicts.unpersist()
        if changed.isEmpty():
            return
        pollution, weather, days = landing.history_for(changed, context=0)
        rows = live_features(pollution.drop("date", "batch_id"), weather.drop("date", "batch_id"))
        rows = rows.withColumn("date", F.to_date("timestamp")).join(days, ["city", "date"], "left_semi")
        replace_parts(rows.drop("date"), f"{out_dir}/features")

    return run_batches(read_stream(spark, source, PAYLOADS, files_per_batch), handle, checkpoint, until_done)


def stored_stream_features(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    """The feature rows a stream wrote (partition columns dropped)."""
    return spark.read.parquet(table).select(*columns)


# Queries -------------------------------------------------------------------------

def stream_ingest_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature stream over the reading tables and return the stored features."""
    ensure_checkpoint_dir(spark)
    run = new_run_dir(spark, "stream-features")
    d = data_dir.rstrip("/")
    ingest_stream(spark, file_glob(f"{d}/air_readings.parquet"), file_glob(f"{d}/weather_readings.parquet"),
                  f"{run}/out", f"{run}/checkpoint", files_per_batch=None)
    return stored_stream_features(spark, f"{run}/out/features", ["reading_id", *FEATURE_COLUMNS])


def stream_ingest_append_only_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the append-only feature stream over the reading tables; return what it appended."""
    ensure_checkpoint_dir(spark)
    run = new_run_dir(spark, "stream-append")
    d = data_dir.rstrip("/")
    append_only_stream(spark, file_glob(f"{d}/air_readings.parquet"), file_glob(f"{d}/weather_readings.parquet"),
                       f"{run}/out", f"{run}/checkpoint", files_per_batch=None)
    return stored_stream_features(spark, f"{run}/out/features", ["reading_id", *FEATURE_COLUMNS])


def stream_live_ingest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live ingest stream over the payload table and return the final rows."""
    ensure_checkpoint_dir(spark)
    run = new_run_dir(spark, "stream-live")
    live_stream(spark, file_glob(f"{data_dir.rstrip('/')}/payloads.parquet"), f"{run}/out", f"{run}/checkpoint", files_per_batch=None)
    return stored_stream_features(spark, f"{run}/out/features",
                                  ["payload_id", "weather_payload_id", *FEATURE_COLUMNS])
