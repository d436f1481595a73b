"""Fixed schemas of every table the library reads or writes.

Jobs never infer schemas: a fixed ``StructType`` makes reads cheap (no
sampling pass), keeps column types stable across files and lets Parquet
prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import types as T

CITIES = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("elevation_m", T.DoubleType()),
])

PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

AIR_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("aqi", T.LongType()),
    T.StructField("pm2_5", T.DoubleType()),
    T.StructField("pm10", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

WEATHER_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("windspeed", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

# The 17 feature columns, in stored order.
FEATURE_FIELDS = [
    T.StructField("city", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("aqi", T.LongType()),
    T.StructField("pm2_5", T.LongType()),
    T.StructField("pm10", T.LongType()),
    T.StructField("temperature", T.LongType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("is_weekend", T.IntegerType()),
    T.StructField("aqi_change", T.DoubleType()),
    T.StructField("aqi_3h_avg", T.DoubleType()),
    T.StructField("aqi_12h_avg", T.DoubleType()),
    T.StructField("pm_ratio", T.DoubleType()),
    T.StructField("temp_band", T.StringType()),
]
FEATURE_COLUMNS = [f.name for f in FEATURE_FIELDS]

AQI_FEATURES = T.StructType([T.StructField("_id", T.StringType())] + FEATURE_FIELDS)

# Model inputs. The full set feeds the trainers, the forecast set the
# forecaster; both are ordered as the models see them.
FULL_FEATURES = [
    "hour", "day", "month", "day_of_week", "is_weekend",
    "pm2_5", "pm10", "temperature", "humidity",
    "aqi_change", "aqi_3h_avg", "aqi_12h_avg", "pm_ratio",
]
FORECAST_FEATURES = ["hour", "day_of_week", "is_weekend", "pm2_5", "pm10", "temperature", "humidity"]
TARGET = "aqi"

METRICS = T.StructType([
    T.StructField("rmse", T.DoubleType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
    T.StructField("confusion_matrix", T.ArrayType(T.ArrayType(T.LongType()))),
])

REGISTRY = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("trained_at", T.StringType()),
    T.StructField("metrics", METRICS),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("n_training_samples", T.LongType()),
    T.StructField("n_test_samples", T.LongType()),
    T.StructField("model_path", T.StringType()),
])

# The registry as stored: rows numbered as they were appended.
MODEL_REGISTRY = T.StructType([T.StructField("registry_id", T.LongType()), *REGISTRY.fields])

TABLES = {
    "model_registry": MODEL_REGISTRY,
    "cities": CITIES,
    "payloads": PAYLOADS,
    "air_readings": AIR_READINGS,
    "weather_readings": WEATHER_READINGS,
    "aqi_features": AQI_FEATURES,
}
