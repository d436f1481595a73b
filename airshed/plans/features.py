"""Feature construction: nearest weather, coercions, calendar parts, trends, bands.

``build_features`` turns pollution readings and weather readings into the
17-column feature rows the trainers and the forecaster read. The steps are
also exposed one by one, each as a query over the reading tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.calendar import calendar_columns
from airshed.functions.measures import nan_to_null, pm_ratio, temperature_band, truncated, zero_filled
from airshed.operators.series import (
    BUCKET, DEFAULT_ROWS_PER_BUCKET, add_trailing_trends, assign_buckets, nearest_asof,
    nearest_asof_bucketed, trend_context, with_context,
)
from airshed.schemas import FEATURE_COLUMNS
from airshed.sources.tables import read_table

KEYS = ["city"]
TREND_MEANS = {3: "aqi_3h_avg", 12: "aqi_12h_avg"}
WEATHER_COLS = {
    "weather_reading_id": "reading_id",
    "weather_timestamp": "timestamp",
    "temperature": "temperature",
    "humidity": "humidity",
}


def pollution_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "air_readings").select(
        "reading_id", "city", "timestamp", "aqi", "pm2_5", "pm10")


def weather_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_readings").select(
        "reading_id", "city", "timestamp",
        nan_to_null(F.col("temperature")).alias("temperature"),
        nan_to_null(F.col("humidity")).alias("humidity"))


def with_nearest_weather(pollution: DataFrame, weather: DataFrame, weather_order: list[str],
                         weather_cols: dict[str, str] | None = None, keys: list[str] = KEYS,
                         rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET,
                         keep_bucket: bool = False) -> DataFrame:
    """Every pollution row with the columns of its nearest weather row (same key)."""
    return nearest_asof(pollution, weather, keys, "timestamp", weather_order,
                        weather_cols or WEATHER_COLS, rows_per_bucket, keep_bucket)


def coerce_measures(df: DataFrame) -> DataFrame:
    """NULL/NaN measures become 0; aqi, pm2_5, pm10 and temperature are truncated toward zero."""
    cols = {
        "aqi": F.coalesce(F.col("aqi").cast("bigint"), F.lit(0).cast("bigint")),
        "pm2_5": truncated(F.col("pm2_5")),
        "pm10": truncated(F.col("pm10")),
    }
    if "temperature" in df.columns:
        cols["temperature"] = truncated(F.col("temperature"))
    if "humidity" in df.columns:
        cols["humidity"] = zero_filled(F.col("humidity"))
    return df.withColumns(cols)


def derive_row_features(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Calendar parts, particle ratio and temperature band of coerced rows."""
    return (df.withColumns(calendar_columns(F.col(ts)))
            .withColumns({"pm_ratio": pm_ratio(F.col("pm2_5"), F.col("pm10")),
                          "temp_band": temperature_band(F.col("temperature"))}))


def add_trends(df: DataFrame, tiebreak: list[str], keys: list[str] = KEYS,
               bucketed: bool = True) -> DataFrame:
    """aqi_change, aqi_3h_avg and aqi_12h_avg per key in (timestamp, tiebreak) order."""
    return add_trailing_trends(df, keys, "timestamp", tiebreak, "aqi", "aqi_change", TREND_MEANS, bucketed)


def features_from_pairs(pairs: DataFrame, tiebreak: list[str], keys: list[str] = KEYS,
                        bucketed: bool = True) -> DataFrame:
    """Feature rows from pollution rows already joined to their weather columns.

    ``pairs`` carries aqi, pm2_5, pm10, temperature, humidity, the timestamp, the
    keys and ``_bucket``; the trend windows reuse its ``(key, _bucket)`` partitioning.
    """
    return add_trends(derive_row_features(coerce_measures(pairs)), tiebreak, keys, bucketed)


def build_features_keyed(pollution: DataFrame, weather: DataFrame, tiebreak: list[str],
                         weather_order: list[str], keys: list[str] = KEYS,
                         rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET,
                         weather_cols: dict[str, str] | None = None) -> DataFrame:
    """Feature rows for pollution rows identified by ``tiebreak`` columns.

    The nearest weather row is chosen among weather rows ordered by
    ``weather_order``; trends follow (timestamp, tiebreak) order per key. The
    as-of join and the trend windows share one ``(key, _bucket)`` partitioning.
    """
    (left_b, right_b), split = assign_buckets([pollution, weather], keys, "timestamp", rows_per_bucket,
                                              [tiebreak[0], weather_order[0]])
    if split:
        left_b = with_context(left_b, keys, "timestamp", tiebreak, trend_context(TREND_MEANS))
    pairs = nearest_asof_bucketed(left_b, right_b, keys, "timestamp", weather_order,
                                  weather_cols or {"temperature": "temperature", "humidity": "humidity"}, split,
                                  keep_bucket=True, left_cols=[c for c in left_b.columns if c != BUCKET])
    return features_from_pairs(pairs, tiebreak, keys, bucketed=split).drop(BUCKET)


def build_features(pollution: DataFrame, weather: DataFrame, keys: list[str] = KEYS,
                   rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Feature rows (reading_id + the 17 stored columns), one per pollution row."""
    feats = build_features_keyed(pollution, weather, ["reading_id"], ["reading_id"], keys, rows_per_bucket)
    return feats.select("reading_id", *FEATURE_COLUMNS)


# Queries over the reading tables -------------------------------------------------

def nearest_weather_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pollution reading with the nearest-in-time weather reading of its city."""
    return with_nearest_weather(pollution_series(spark, data_dir), weather_series(spark, data_dir),
                                ["reading_id"])


def build_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17 feature columns (plus reading_id) for every pollution reading."""
    return build_features(pollution_series(spark, data_dir), weather_series(spark, data_dir))


def coerce_measures_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled, truncated pollution measures and their particle ratio."""
    df = coerce_measures(pollution_series(spark, data_dir))
    return df.select("reading_id", "city", "timestamp", "aqi", "pm2_5", "pm10",
                     pm_ratio(F.col("pm2_5"), F.col("pm10")).alias("pm_ratio"))


def calendar_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, day, month, weekday (Monday 0) and weekend flag of each pollution reading."""
    df = pollution_series(spark, data_dir)
    return df.select("reading_id", "city", "timestamp",
                     *[c.alias(n) for n, c in calendar_columns(F.col("timestamp")).items()])


def temperature_band_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated temperature of each weather reading and its band label."""
    df = read_table(spark, data_dir, "weather_readings")
    temp = truncated(F.col("temperature"))
    return df.select("reading_id", "city", "timestamp", temp.alias("temperature"),
                     temperature_band(temp).alias("temp_band"))


def _pollution_trends(spark: SparkSession, data_dir: str,
                      rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    df = pollution_series(spark, data_dir).select(
        "reading_id", "city", "timestamp",
        F.coalesce(F.col("aqi"), F.lit(0).cast("bigint")).alias("aqi"))
    (bucketed,), split = assign_buckets([df], KEYS, "timestamp", rows_per_bucket, ["reading_id"])
    return add_trends(bucketed, ["reading_id"], bucketed=split).drop(BUCKET)


def aqi_change_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, change of the index from the previous reading (0 on the first)."""
    return _pollution_trends(spark, data_dir).select(
        "reading_id", "city", "timestamp", "aqi", "aqi_change")


def rolling_means_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, mean index over the last 3 and the last 12 readings."""
    return _pollution_trends(spark, data_dir).select(
        "reading_id", "city", "timestamp", "aqi", "aqi_3h_avg", "aqi_12h_avg")
