"""Feature queries against brute-force reference SQL, and the bucketed operators
against their single-bucket form."""

import pytest
from pyspark.sql import functions as F

from airshed.operators.series import assign_buckets, nearest_asof
from airshed.plans import features, read_sql
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (features.nearest_weather_query, "nearest_weather"),
    (features.build_features_query, "feature_rows"),
    (features.coerce_measures_query, "coerced_measures"),
    (features.calendar_features_query, "calendar_parts"),
    (features.temperature_band_query, "temperature_bands"),
    (features.aqi_change_query, "aqi_changes"),
    (features.rolling_means_query, "rolling_aqi_means"),
]


@pytest.mark.parametrize("query,sql_name", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, query, sql_name):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), duckdb_rows(read_sql(sql_name), data_dir))


def test_split_buckets_give_same_features(spark, odd_dir):
    pollution = features.pollution_series(spark, odd_dir)
    weather = features.weather_series(spark, odd_dir)
    whole = features.build_features(pollution, weather, rows_per_bucket=None)
    split = features.build_features(pollution, weather, rows_per_bucket=7)
    assert split.count() == pollution.count()
    assert whole.exceptAll(split).count() == 0
    assert split.exceptAll(whole).count() == 0


def test_edge_cases_of_nearest_join(spark):
    # Right rows (minute, value): (0,a) (0,b) (60,c) (60,d); left minutes below.
    base = "2024-10-01 00:00:00"
    right = spark.createDataFrame(
        [(1, "x", 0, "a"), (2, "x", 0, "b"), (3, "x", 60, "c"), (4, "x", 60, "d")],
        "reading_id long, city string, m int, v string")
    left = spark.createDataFrame(
        [(10 + i, "x", m) for i, m in enumerate([-600, 0, 30, 31, 60, 6000])] + [(99, "y", 5)],
        "reading_id long, city string, m int")

    def stamp(df):
        ts = F.timestamp_add("MINUTE", F.col("m"), F.lit(base).cast("timestamp_ntz"))
        return df.withColumn("timestamp", ts).drop("m")

    for rows in (None, 1):
        out = nearest_asof(stamp(left), stamp(right), ["city"], "timestamp", ["reading_id"],
                                    {"v": "v"}, rows_per_bucket=rows)
        got = [r.v for r in out.orderBy("reading_id").collect()]
        assert got == ["a", "b", "b", "c", "d", "d", None]


def test_city_with_one_crowded_minute_is_split(spark):
    """Made-up readings, most of them within one minute and many at one instant."""
    base = F.lit("2024-10-01 00:00:00").cast("timestamp_ntz")

    def readings(n, first_id):
        second = F.when(F.col("id") % 3 == 0, 30).when(F.col("id") % 10 == 1, F.col("id") * 60).otherwise(F.col("id") % 60)
        return spark.range(n).select((F.col("id") + first_id).alias("reading_id"), F.lit("x").alias("city"),
                                     F.timestamp_add("SECOND", second, base).alias("timestamp"), F.col("id"))

    pollution = readings(600, 0).select("reading_id", "city", "timestamp", (F.col("id") % 5 + 1).alias("aqi"),
                                        F.col("id").cast("double").alias("pm2_5"), F.lit(9.0).alias("pm10")).checkpoint()
    weather = readings(300, 150).select("reading_id", "city", "timestamp", (F.col("id") % 40).cast("double").alias("temperature"),
                                        F.lit(5.0).alias("humidity")).checkpoint()
    (rows, _), split = assign_buckets([pollution, weather], ["city"], "timestamp", 50, ["reading_id", "reading_id"])
    sizes = [r["count"] for r in rows.groupBy("_bucket").count().collect()]
    assert split and max(sizes) <= 100

    whole = features.build_features(pollution, weather, rows_per_bucket=None)
    for size in (50, 7):
        cut = features.build_features(pollution, weather, rows_per_bucket=size)
        assert whole.exceptAll(cut).count() == 0 and cut.count() == 600
    windows = [frame._jdf.queryExecution().optimizedPlan().toString().count("Window [") for frame in (whole, cut)]
    assert windows[0] > 0 and windows[1] <= windows[0] + 2  # two small ones pick the rows carried over for the nearest join
