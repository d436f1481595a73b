"""Monitoring queries over the reading tables.

``daily_city_aqi`` summarises observed air quality per city and calendar
date, counting each reading once even when its row was loaded twice, so it
can sit next to the daily forecasts. ``arrival_lag_profile`` measures how
late readings arrive per city and table, which is what the late-reading
rebuild cutoff and the streaming lookback must cover. ``daily_particle_index``
puts measured particles on the scale of the forecast labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.calendar import utc_to_local
from airshed.functions.measures import PM2_5_POINTS, PM10_POINTS, aqi_category, index_on_lines, round_half_even
from airshed.operators.series import bounded_broadcast
from airshed.sources.tables import clean_doubles, read_table

LATE_AFTER_HOURS = 24


def daily_city_aqi(air: DataFrame) -> DataFrame:
    """Per city and date: readings (copies counted once), mean and max index, mean particles."""
    unique = clean_doubles(air.select("reading_id", "city", "timestamp", "aqi", "pm2_5", "pm10")).dropDuplicates(
        ["reading_id"])
    return (unique.groupBy("city", F.to_date("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("n_readings"), F.avg("aqi").alias("mean_aqi"),
                 F.max("aqi").alias("max_aqi"), F.avg("pm2_5").alias("mean_pm2_5"),
                 F.avg("pm10").alias("mean_pm10")))


def daily_particle_index(air: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city and local date: mean particles, the greater of their two indexes (0 to 500), and its label.

    Readings stored twice count once; negative and missing values are left out. A city that
    ``cities`` does not list keeps UTC dates; of rows with one name the lowest ``city_id`` counts.
    """
    zones = cities.groupBy("city").agg(F.min_by("timezone", "city_id").alias("zone"))
    unique = clean_doubles(air.select("reading_id", "city", "timestamp", "pm2_5", "pm10")).dropDuplicates(["reading_id"])
    local = utc_to_local(F.col("timestamp"), F.coalesce("zone", F.lit("UTC")))
    days = (unique.join(bounded_broadcast(zones), "city", "left").groupBy("city", F.to_date(local).alias("date"))
            .agg(*[F.avg(F.when(F.col(c) >= 0, F.col(c))).alias(c) for c in ("pm2_5", "pm10")]))
    index = F.greatest(index_on_lines(F.col("pm2_5"), PM2_5_POINTS), index_on_lines(F.col("pm10"), PM10_POINTS))
    return days.withColumn("particle_index", index).withColumn(
        "aqi_label", aqi_category(round_half_even(F.col("particle_index"), 2)))


def arrival_lag_profile(air: DataFrame, weather: DataFrame) -> DataFrame:
    """Per table side and city: rows, rows arriving more than a day late, mean and max lag in hours."""
    def profile(df: DataFrame, side: str) -> DataFrame:
        lag_hours = F.timestamp_diff("SECOND", F.col("timestamp"), F.col("ingested_at")) / F.lit(3600.0)
        return (df.select("city", lag_hours.alias("lag")).groupBy("city")
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.count_if(F.col("lag") > LATE_AFTER_HOURS).alias("n_late"),
                     F.avg("lag").alias("mean_lag_hours"), F.max("lag").alias("max_lag_hours"))
                .select(F.lit(side).alias("side"), "*"))
    return profile(air, "pollution").unionByName(profile(weather, "weather"))


def daily_city_aqi_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed daily air quality per city."""
    return daily_city_aqi(read_table(spark, data_dir, "air_readings"))


def arrival_lag_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delays of pollution and weather readings per city."""
    return arrival_lag_profile(read_table(spark, data_dir, "air_readings"),
                               read_table(spark, data_dir, "weather_readings"))


def daily_particle_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured particle index of every city and local date."""
    return daily_particle_index(read_table(spark, data_dir, "air_readings"), read_table(spark, data_dir, "cities"))
