"""Monitoring, planning and serving queries against reference SQL."""

import pytest

from airshed.plans import drift, gaps, hourly, monitoring, read_sql, registry
from airshed.schemas import TABLES
from airshed.streaming import alerts, lags
from tests.compare import assert_same_rows, duckdb_rows

CASES = [(monitoring.daily_city_aqi_query, "daily_city_aqi"),
         (monitoring.arrival_lag_profile_query, "arrival_lags"),
         (gaps.backfill_gap_plan_query, "missing_hours"),
         (registry.registry_latest_models_query, "latest_models"),
         (monitoring.daily_particle_index_query, "daily_particle_index"),
         (hourly.hourly_city_series_query, "hourly_city_series"),
         (drift.model_input_drift_query, "model_input_drift"),
         (alerts.stream_pollution_alerts_query, "bad_air_episodes"),
         (lags.stream_landing_lag_query, "landing_lags")]


@pytest.mark.parametrize("query,sql_name", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, query, sql_name):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), duckdb_rows(read_sql(sql_name), data_dir))


def test_lag_stream_goes_on_after_a_stop(spark, odd_dir, tmp_path):
    readings = spark.read.schema(TABLES["air_readings"]).parquet(f"{odd_dir}/air_readings.parquet")
    landed, out, checkpoint = (str(tmp_path / name) for name in ("landed", "out", "checkpoint"))
    for part in readings.randomSplit([0.5, 0.5], seed=1):
        part.repartition(3).write.mode("append").parquet(landed)
        for _ in range(2):  # the second start finds nothing new
            got = lags.lag_stream(spark, landed, "air_readings", out, checkpoint, files_per_batch=2)
    assert_same_rows(got.drop("table_name"), lags.landing_lags(readings).toPandas())
