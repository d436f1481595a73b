"""Physical plans: no cartesian products, row-at-a-time Python UDFs or single-partition windows."""

import pytest

from airshed.plans import features, forecast, ingest, monitoring, store, training

QUERIES = [
    features.nearest_weather_query, features.build_features_query, features.rolling_means_query,
    ingest.decode_current_pollution_query, ingest.payload_rejects_query, ingest.backfill_window_query,
    ingest.epoch_local_time_query, store.feature_store_dedup_query, store.feature_store_duplicates_query,
    training.holdout_split_query, training.stratified_split_query, training.latest_observation_query,
    forecast.ridge_per_city_query, forecast.batch_score_ridge_query, forecast.forecast_hourly_query,
    monitoring.daily_city_aqi_query,
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "SinglePartition"]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_has_no_unscalable_operator(spark, sf_small, query):
    plan = query(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    found = [name for name in FORBIDDEN if name in plan]
    assert not found, found


def test_broadcast_only_within_its_bound(spark):
    from airshed.operators.series import bounded_broadcast
    big = spark.range(0, 1000).withColumnRenamed("id", "k")
    small = spark.range(0, 3).withColumnRenamed("id", "k")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        within = big.join(bounded_broadcast(small, max_rows=10), "k")._jdf.queryExecution().executedPlan().toString()
        beyond = big.join(bounded_broadcast(small, max_rows=2), "k")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" in within
    assert "BroadcastHashJoin" not in beyond


def test_buckets_hold_even_row_counts_despite_one_misdated_row(spark):
    from pyspark.sql import functions as F

    from airshed.operators.series import assign_buckets

    rows = spark.range(10_000).select(
        F.lit("a").alias("city"), F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 60).alias("timestamp"))
    misdated = spark.sql("SELECT 'a' AS city, TIMESTAMP '1970-01-02 00:00:00' AS timestamp")
    quiet = spark.sql("SELECT 'b' AS city, TIMESTAMP '2024-01-02 00:00:00' AS timestamp")
    (bucketed,), split = assign_buckets([rows.union(misdated).union(quiet)], ["city"], "timestamp", 1000)
    sizes = [r["count"] for r in bucketed.groupBy("city", "_bucket").count().collect()]
    assert split and sum(sizes) == 10_002 and len(sizes) == 12 and max(sizes) <= 2000


def test_wide_tables_are_not_broadcast(spark):
    from pyspark.sql import functions as F

    from airshed.operators.series import bounded_broadcast

    wide = spark.range(10).select(F.col("id").alias("k"), F.repeat(F.lit("x"), 1000).alias("v"))
    hinted = [bounded_broadcast(wide, max_bytes=size)._jdf.queryExecution().analyzed().toString() for size in (5000, 50_000)]
    assert ["ResolvedHint" in plan for plan in hinted] == [False, True]
