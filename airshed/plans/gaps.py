"""Plan the history requests that would fill holes in the stored reading series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.operators.series import bounded_broadcast
from airshed.plans.ingest import DEFAULT_AS_OF, DEFAULT_DAYS
from airshed.sources.tables import read_table


def missing_hours(cities: DataFrame, readings: DataFrame, series: str, as_of: dt.datetime = DEFAULT_AS_OF,
                  days: int = DEFAULT_DAYS) -> DataFrame:
    """Per city, every unbroken run of clock hours without a reading in the ``days`` before ``as_of``.

    Only the distinct hours of a city are compared, at most 24 a day however many rows it has.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    first, end = (F.lit(t.isoformat(" ")).cast("timestamp_ntz") for t in (as_of - dt.timedelta(days=days), as_of))
    present = (readings.where((F.col("timestamp") >= first) & (F.col("timestamp") < end))
               .select("city", F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("hour")).distinct())
    places = cities.select("city_id", "city", "latitude", "longitude")
    edges = places.withColumn("hour", F.explode(F.array(first - hour, end)))
    hours = edges.unionByName(present.join(bounded_broadcast(places), "city"))
    after = F.lead("hour").over(Window.partitionBy("city_id").orderBy("hour"))
    gap_start = F.col("hour") + hour
    return (hours.withColumn("gap_end", after).where(F.col("gap_end") > gap_start)
            .select("city_id", "city", "latitude", "longitude", F.lit(series).alias("series"),
                    gap_start.alias("gap_start"), "gap_end",
                    F.timestamp_diff("HOUR", gap_start, F.col("gap_end")).alias("n_hours")))


def backfill_gap_plan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The missing hours of both reading tables, with the coordinates a history request needs."""
    cities = read_table(spark, data_dir, "cities")
    return (missing_hours(cities, read_table(spark, data_dir, "air_readings"), "pollution")
            .unionByName(missing_hours(cities, read_table(spark, data_dir, "weather_readings"), "weather")))
