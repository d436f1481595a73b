"""One unbroken hourly series per city, merged from pollution and weather readings.

Readings arrive at uneven times, so trends over rows mean something else in every city.
Here each clock hour between a city's first and last reading has a row, and trends
look back over true hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions.calendar import hour_start
from airshed.session import ensure_checkpoint_dir, new_run_dir
from airshed.sources.tables import clean_doubles, read_table

AIR_MEASURES = ["aqi", "pm2_5", "pm10"]
WEATHER_MEASURES = ["temperature", "humidity"]
TREND_HOURS = {"aqi_3h_avg": 3, "aqi_12h_avg": 12}


def hourly_means(air: DataFrame, weather: DataFrame) -> DataFrame:
    """Per city and clock hour with readings: their number in each table and the means of their measures.

    Rows with one ``reading_id`` count once. NULL and NaN are left out of the means.
    """
    def side(readings: DataFrame, own: list[str], count: str) -> DataFrame:
        unique = clean_doubles(readings.select("reading_id", "city", "timestamp", *own)).dropDuplicates(["reading_id"])
        return unique.groupBy("city", hour_start(F.col("timestamp")).alias("hour")).agg(
            F.count(F.lit(1)).alias(count), *[F.avg(c).alias(c) for c in own])

    both = side(air, AIR_MEASURES, "n_air").join(side(weather, WEATHER_MEASURES, "n_weather"), ["city", "hour"], "full")
    return both.fillna(0, ["n_air", "n_weather"])


def unbroken(hours: DataFrame) -> DataFrame:
    """Add a row with counts of 0 for every hour missing between a city's first and last."""
    later = F.lead("hour").over(Window.partitionBy("city").orderBy("hour"))
    missing = F.timestamp_diff("HOUR", F.col("hour"), F.coalesce(later, F.expr("hour + INTERVAL 1 HOUR"))) - 1
    # Gaps are filled day by day, so that one badly dated reading makes no endless array.
    gaps = (hours.select("city", "hour", missing.alias("missing")).where("missing > 0")
            .select("city", "hour", "missing", F.explode(F.sequence(F.lit(0), F.expr("(missing - 1) div 24"))).alias("day"))
            .select("city", "hour", F.explode(F.sequence(
                F.col("day") * 24 + 1, F.least(F.col("day") * 24 + 24, "missing"))).alias("step")))
    filled = gaps.select("city", F.timestamp_add("HOUR", F.col("step"), F.col("hour")).alias("hour"),
                         F.lit(0).cast("long").alias("n_air"), F.lit(0).cast("long").alias("n_weather"))
    return hours.unionByName(filled, allowMissingColumns=True)


def hourly_series(air: DataFrame, weather: DataFrame) -> DataFrame:
    """The unbroken series with the change from the hour before and trailing means.

    A window holds a city's hours, at most 8,784 a year however many readings it has.
    """
    ensure_checkpoint_dir(air.sparkSession)
    series = unbroken(hourly_means(air, weather).checkpoint())
    by_hour = Window.partitionBy("city").orderBy("hour")
    means = {name: F.avg("aqi").over(by_hour.rowsBetween(1 - hours, 0)) for name, hours in TREND_HOURS.items()}
    return series.withColumns({"aqi_change": F.col("aqi") - F.lag("aqi").over(by_hour), **means}).select(
        "city", "hour", "n_air", "n_weather", *AIR_MEASURES, *WEATHER_MEASURES, "aqi_change", *TREND_HOURS)


def hourly_city_series_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly series of all cities as a table, each city's hours side by side; return it."""
    path = f"{new_run_dir(spark, 'hourly')}/city_hours"
    series = hourly_series(read_table(spark, data_dir, "air_readings"), read_table(spark, data_dir, "weather_readings"))
    series.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
