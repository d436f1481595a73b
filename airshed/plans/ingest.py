"""Ingest jobs: land payloads, backfill history, ingest live polls, rebuild late cities.

Parsed payloads that feed several writes inside one job are kept in memory
(spilling to disk) for that job only; results a job returns after writing
are cut from their lineage with a reliable ``checkpoint`` in the shared
``spark.checkpoint.dir`` or read back from the table written, so no step is
computed twice and a lost executor recomputes from durable inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.calendar import day_of_week, utc_to_local
from airshed.operators.series import DEFAULT_ROWS_PER_BUCKET, bounded_broadcast
from airshed.plans import features as feat
from airshed.plans import read_sql
from airshed.plans.store import append_features, record_ids, replace_cities
from airshed.schemas import FEATURE_COLUMNS
from airshed.session import ensure_checkpoint_dir, new_run_dir
from airshed.sources import payloads as pl
from airshed.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2024, 12, 30)
DEFAULT_DAYS = 90
DEFAULT_CUTOFF = dt.datetime(2024, 12, 15)


def _late_city_features_sql() -> str:
    late = "ingested_at > TIMESTAMP '2024-12-15 00:00:00' AND timestamp <= TIMESTAMP '2024-12-15 00:00:00'"
    return (
        "-- Feature rows of cities with readings that arrived after the default cutoff\n"
        "-- for times at or before it, over all of those cities' readings.\n"
        f"WITH affected AS (SELECT city FROM air_readings WHERE {late}\n"
        f"                  UNION SELECT city FROM weather_readings WHERE {late})\n"
        f"SELECT * FROM ({read_sql('feature_rows')}) b WHERE city IN (SELECT city FROM affected)\n")


LATE_CITY_FEATURES_SQL = _late_city_features_sql()


def _ts(value: dt.datetime):
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


# Landing -------------------------------------------------------------------------

def land_payloads(payloads: DataFrame, out_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Decode every payload into ``pollution`` and ``weather`` tables, a ``quarantine``
    and a per-payload ``report`` under ``out_dir``; return the written report.

    Each body is parsed once: the verdicts are kept (memory, then disk) for the
    four writes and released afterwards.
    """
    spark = payloads.sparkSession
    verdicts = pl.decode_payloads(payloads).persist(StorageLevel.MEMORY_AND_DISK)
    for name, rows in (("pollution", pl.pollution_rows(verdicts)), ("weather", pl.weather_rows(verdicts)),
                       ("quarantine", pl.rejected(verdicts)), ("report", pl.landing_report(verdicts))):
        rows.write.mode(mode).parquet(f"{out_dir}/{name}")
    verdicts.unpersist()
    return spark.read.parquet(f"{out_dir}/report")


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payloads")


def decode_current_pollution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed reading of every accepted current pollution poll."""
    return pl.decode_current_pollution(_payloads(spark, data_dir))


def decode_current_weather_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed reading of every accepted current weather poll (humidity = wind speed)."""
    return pl.decode_current_weather(_payloads(spark, data_dir))


def decode_pollution_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of every accepted pollution history payload."""
    return pl.decode_pollution_history(_payloads(spark, data_dir))


def decode_weather_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of every accepted weather history payload."""
    return pl.decode_weather_history(_payloads(spark, data_dir))


def quarantine(payloads: DataFrame, path: str) -> DataFrame:
    """Write the rejected payloads and their reasons to the new table ``path``; return them as written."""
    pl.rejected(pl.decode_payloads(payloads)).write.mode("errorifexists").parquet(path)
    return payloads.sparkSession.read.parquet(path)


def payload_rejects_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every payload the decoders reject, with the first reason that applies, to a quarantine table."""
    return quarantine(_payloads(spark, data_dir), f"{new_run_dir(spark, 'rejects')}/quarantine")


def decode_all_payloads_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing job over all payloads; returns the per-payload report."""
    return land_payloads(_payloads(spark, data_dir), new_run_dir(spark, "landing"))


# Backfill ------------------------------------------------------------------------

def backfill_window(pollution: DataFrame, weather: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                    days: int = DEFAULT_DAYS) -> tuple[DataFrame, DataFrame]:
    """Trailing window: pollution by exact instants, weather by whole calendar dates."""
    start = as_of - dt.timedelta(days=days)
    pol = pollution.filter(F.col("timestamp").between(_ts(start), _ts(as_of)))
    wx = weather.filter(F.to_date("timestamp").between(F.lit(start.date()), F.lit(as_of.date())))
    return pol, wx


def backfill_window_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings inside the default trailing backfill window, tagged by side."""
    pol, wx = backfill_window(read_table(spark, data_dir, "air_readings"),
                              read_table(spark, data_dir, "weather_readings"))
    cols = ["reading_id", "city", "timestamp"]
    return (pol.select(F.lit("pollution").alias("side"), *cols)
            .unionByName(wx.select(F.lit("weather").alias("side"), *cols)))


def backfill_rows(verdicts: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS,
                  rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Feature rows from decoded history payloads inside the window, keyed by (payload_id, pos).

    Cities without rows on both sides give nothing (their pollution rows find
    no weather row and are dropped).
    """
    history = verdicts.filter(F.col("kind").isin(pl.POLLUTION_HISTORY, pl.WEATHER_HISTORY))
    pol, wx = backfill_window(pl.pollution_rows(history), pl.weather_rows(history), as_of, days)
    pol = pol.select("payload_id", "pos", "city", "timestamp", "aqi", "pm2_5", "pm10")
    wx = wx.select("payload_id", "pos", "city", "timestamp", "temperature", "humidity",
                   F.lit(True).alias("_matched"))
    built = feat.build_features_keyed(
        pol, wx, ["payload_id", "pos"], ["payload_id", "pos"], rows_per_bucket=rows_per_bucket,
        weather_cols={"temperature": "temperature", "humidity": "humidity", "_matched": "_matched"})
    return built.filter(F.col("_matched")).select("payload_id", "pos", *FEATURE_COLUMNS)


def backfill(payloads: DataFrame, features_path: str, quarantine_path: str,
             as_of: dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS,
             rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Backfill job: quarantine rejected history payloads, append the window's feature
    rows to the date-partitioned feature table; return the appended rows."""
    ensure_checkpoint_dir(payloads.sparkSession)
    history = payloads.filter(F.col("kind").isin(pl.POLLUTION_HISTORY, pl.WEATHER_HISTORY))
    verdicts = pl.decode_payloads(history).persist(StorageLevel.MEMORY_AND_DISK)
    pl.rejected(verdicts).write.mode("append").parquet(quarantine_path)
    rows = backfill_rows(verdicts, as_of, days, rows_per_bucket).checkpoint(eager=True)
    verdicts.unpersist()
    append_features(record_ids(rows), features_path)
    return rows


def backfill_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill job over the landed payloads with the default window."""
    run = new_run_dir(spark, "backfill")
    return backfill(_payloads(spark, data_dir), f"{run}/aqi_features", f"{run}/quarantine")


# Live ingest ---------------------------------------------------------------------

def live_features(pollution: DataFrame, weather: DataFrame,
                  rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """History-free feature rows for decoded current polls: each pollution poll takes the
    nearest weather poll of its city (payload_id orders equal times); cities without
    weather polls give nothing. The trend columns repeat the current index."""
    wx = weather.withColumn("weather_payload_id", F.col("payload_id"))
    pairs = feat.with_nearest_weather(
        pollution, wx, ["payload_id"],
        {"weather_payload_id": "weather_payload_id", "temperature": "temperature", "humidity": "humidity"},
        rows_per_bucket=rows_per_bucket)
    rows = feat.derive_row_features(feat.coerce_measures(pairs.filter(F.col("weather_payload_id").isNotNull())))
    aqi = F.col("aqi").cast("double")
    rows = rows.withColumns({"aqi_change": F.lit(0.0), "aqi_3h_avg": aqi, "aqi_12h_avg": aqi})
    return rows.select("payload_id", "weather_payload_id", *FEATURE_COLUMNS)


def live_rows(payloads: DataFrame, rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Live feature rows from the current polls among ``payloads``.

    The decoded polls (one small row per poll) are checkpointed once, so the
    per-city statistics pass and the join do not parse the documents again.
    """
    ensure_checkpoint_dir(payloads.sparkSession)
    return _live_from_polls(_current_polls(payloads).checkpoint(eager=True), rows_per_bucket)


def _current_polls(payloads: DataFrame) -> DataFrame:
    current = payloads.filter(F.col("kind").isin(pl.POLLUTION_CURRENT, pl.WEATHER_CURRENT))
    return pl.decode_payloads(current).filter(F.col("reason").isNull())


def _live_from_polls(polls: DataFrame, rows_per_bucket: int | None) -> DataFrame:
    return live_features(pl.pollution_rows(polls).drop("pos"), pl.weather_rows(polls).drop("pos"),
                         rows_per_bucket)


def live_ingest(payloads: DataFrame, features_path: str,
                rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Live ingest job: append history-free features of current polls; return them."""
    ensure_checkpoint_dir(payloads.sparkSession)
    polls = _current_polls(payloads).persist(StorageLevel.MEMORY_AND_DISK)
    rows = _live_from_polls(polls, rows_per_bucket).checkpoint(eager=True)
    polls.unpersist()
    append_features(record_ids(rows), features_path)
    return rows


def live_ingest_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live ingest job over every landed current poll."""
    run = new_run_dir(spark, "live")
    return live_ingest(_payloads(spark, data_dir), f"{run}/aqi_features")


# Late readings -------------------------------------------------------------------

def late_cities(pollution: DataFrame, weather: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Cities with a reading that arrived after ``cutoff`` for a time at or before it."""
    late = (F.col("ingested_at") > _ts(cutoff)) & (F.col("timestamp") <= _ts(cutoff))
    return (pollution.filter(late).select("city")
            .unionByName(weather.filter(late).select("city")).distinct())


def rebuild_late_cities(spark: SparkSession, pollution: DataFrame, weather: DataFrame, stored: DataFrame,
                        new_path: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                        rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Rebuild the features of cities with late readings over all their readings, write to
    ``new_path`` the ``stored`` feature table with them in place of those cities' rows, and return them."""
    ensure_checkpoint_dir(spark)
    affected = bounded_broadcast(late_cities(pollution, weather, cutoff))
    pol = pollution.join(affected, "city", "left_semi").select(
        "reading_id", "city", "timestamp", "aqi", "pm2_5", "pm10")
    wx = weather.join(affected, "city", "left_semi").select(
        "reading_id", "city", "timestamp", "temperature", "humidity")
    rows = feat.build_features(pol, wx, rows_per_bucket=rows_per_bucket).checkpoint(eager=True)
    replace_cities(stored, record_ids(rows), affected, new_path)
    return rows


def late_readings_rebuild_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild cities with late readings and write the feature table that holds their new rows."""
    return rebuild_late_cities(spark, read_table(spark, data_dir, "air_readings"), feat.weather_series(spark, data_dir),
                               read_table(spark, data_dir, "aqi_features"),
                               f"{new_run_dir(spark, 'late-rebuild')}/aqi_features")


# Local time ----------------------------------------------------------------------

def with_local_time(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Reading times converted from UTC to the wall-clock time of the city's zone."""
    zones = cities.select("city", "timezone").dropDuplicates(["city"])
    local = F.col("local_timestamp")
    return (readings.join(bounded_broadcast(zones), "city", "left")
            .withColumn("local_timestamp", utc_to_local(F.col("timestamp"), F.col("timezone")))
            .withColumns({"local_date": F.to_date(local), "local_hour": F.hour(local),
                          "local_day_of_week": day_of_week(local)}))


def epoch_local_time_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pollution reading with its city's local time and local calendar parts."""
    readings = read_table(spark, data_dir, "air_readings").select("reading_id", "city", "timestamp")
    out = with_local_time(readings, read_table(spark, data_dir, "cities"))
    return out.select("reading_id", "city", "timestamp", "timezone", "local_timestamp",
                      "local_date", "local_hour", "local_day_of_week")

