"""Versioned tables, store repair, repeated jobs and the forecast backtest against plain recomputation."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from airshed.plans import features as feat
from airshed.plans import forecast, registry, store, training
from airshed.schemas import FEATURE_COLUMNS
from airshed.sources.tables import read_table
from tests.fixtures import feature_table


def test_repaired_store_equals_pandas_and_stays_repaired(spark, odd_dir, tmp_path):
    stored, weather = read_table(spark, odd_dir, "aqi_features"), feat.weather_series(spark, odd_dir)
    fixed = store.repair_features(stored, weather).checkpoint()
    got = fixed.toPandas().sort_values(["city", "timestamp"]).reset_index(drop=True)
    assert not got.isna().any().any()

    want = stored.toPandas().sort_values("_id").drop_duplicates(["city", "timestamp"], keep="last")
    readings = weather.toPandas().drop_duplicates().sort_values(["timestamp", "reading_id"], kind="stable")
    parts = []
    for city, own in want.groupby("city"):
        own = own.sort_values("timestamp")
        near = readings[readings["city"] == city][["timestamp", "humidity"]].rename(columns={"humidity": "measured"})
        own = pd.merge_asof(own, near, on="timestamp", direction="nearest") if len(near) else own.assign(measured=np.nan)
        aqi = own["aqi"].fillna(0).astype(float)
        parts.append(own.assign(aqi=aqi, humidity=own["measured"].fillna(own["humidity"]).fillna(0.0), aqi_change=aqi.diff().fillna(0),
                                aqi_3h_avg=aqi.rolling(3, min_periods=1).mean(), aqi_12h_avg=aqi.rolling(12, min_periods=1).mean()))
    want = pd.concat(parts).sort_values(["city", "timestamp"]).reset_index(drop=True)
    assert got["_id"].tolist() == want["_id"].tolist()
    for name in ("aqi", "humidity", "aqi_change", "aqi_3h_avg", "aqi_12h_avg"):
        np.testing.assert_allclose(got[name].astype(float), want[name].astype(float), err_msg=name)

    for again in (store.repair_features(fixed, weather), store.repair_features(stored, weather, rows_per_bucket=40)):
        assert again.exceptAll(fixed).count() == 0 and fixed.exceptAll(again).count() == 0


def test_repeated_training_run_registers_each_model_once(spark, tmp_path):
    feats = feature_table(spark, "linear", n=80, seed=21, city="a").unionByName(feature_table(spark, "linear", n=60, seed=22, city="b"))
    runs = [registry.Run(spark, "ridge", str(tmp_path), run_id="monday") for _ in range(2)]
    first, again = (sorted(map(str, registry.train_ridge(feats, run).collect())) for run in runs)
    assert len(first) == 2 and first == again
    assert sum(spark.read.json(folder).count() for folder in runs[0].registry.folders()) == 2


def test_backtest_equals_forecasts_made_at_each_cutoff(spark, sf_small):
    stored, readings = training.stored_features(spark, sf_small), read_table(spark, sf_small, "air_readings")
    cutoffs = [dt.datetime(2024, 10, 20), dt.datetime(2024, 11, 18), dt.datetime(2024, 11, 19, 12)]
    got = {(r.city, r.cutoff): r for r in forecast.backtest(stored, readings, cutoffs).collect()}
    seen = readings.dropDuplicates(["reading_id"]).toPandas()
    checked = 0
    for cutoff in cutoffs:
        known = stored.where(F.col("timestamp") <= F.lit(cutoff)).checkpoint()
        hourly = forecast.hourly_forecast(forecast.horizon_grid(known), forecast.fit_forecaster(known)).toPandas()
        seeds = {r.city: r.timestamp for r in training.latest_observation(known).collect()}
        assert {city for city, at in got if at == cutoff} == set(hourly["city"])
        for city, own in hourly.groupby("city"):
            after = seen[(seen["city"] == city) & (seen["timestamp"] > cutoff) & (seen["timestamp"] <= seeds[city] + dt.timedelta(hours=72))]
            errors = (own.groupby("date")["predicted_aqi"].mean() - after.groupby(after["timestamp"].dt.date)["aqi"].mean()).dropna()
            row = got[city, cutoff]
            assert row.n_days == len(errors)
            if len(errors):
                checked += 1
                assert [row.mae, row.rmse, row.bias] == pytest.approx(
                    [errors.abs().mean(), np.sqrt((errors ** 2).mean()), errors.mean()])
    assert checked > 5


def test_empty_tables(spark, sf_small):
    none = training.stored_features(spark, sf_small).where(F.lit(False))
    assert forecast.backtest(none, read_table(spark, sf_small, "air_readings")).count() == 0
    assert store.repair_features(none, feat.weather_series(spark, sf_small)).select(FEATURE_COLUMNS).count() == 0
