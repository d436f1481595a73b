"""Training preparation, store maintenance and the forecaster."""

import math

import numpy as np
import pandas as pd
import pytest

from airshed.plans import forecast, read_sql, store, training
from airshed.schemas import FORECAST_FEATURES
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (training.complete_training_rows_query, "complete_training_rows"),
    (training.training_eligibility_query, "training_eligibility"),
    (training.class_distribution_query, "class_counts"),
    (training.latest_observation_query, "latest_rows"),
    (training.split_counts_query, "split_sizes"),
    (training.scaler_stats_query, "scaler_statistics"),
    (training.balanced_class_weights_query, "balanced_weights"),
    (store.feature_store_duplicates_query, "stored_duplicates"),
    (store.feature_store_dedup_query, "newest_stored_rows"),
    (forecast.forecast_horizon_grid_query, "horizon_inputs"),
]


def test_holdout_split_is_exact_seeded_and_spread(spark, odd_dir):
    complete = training.complete_training_rows(training.stored_features(spark, odd_dir))
    first = training.holdout_split(complete).select("_id", "city", "split").toPandas()
    sizes = complete.groupBy("city").count().toPandas().set_index("city")["count"]
    got = first.groupby("city")["split"].apply(lambda s: (s == "test").sum())
    for city, n_test in got.items():
        assert n_test == math.ceil(sizes[city] / 5)
    assert set(got.index) == set(sizes[sizes >= 50].index)
    again = training.holdout_split(complete.repartition(7, "_id")).select("_id", "split").toPandas()
    assert first.set_index("_id")["split"].sort_index().equals(again.set_index("_id")["split"].sort_index())
    other_seed = training.holdout_split(complete, seed=7).select("_id", "split").toPandas()
    assert not first.set_index("_id")["split"].sort_index().equals(
        other_seed.set_index("_id")["split"].sort_index())


def test_stratified_split_keeps_class_shares(spark, odd_dir):
    complete = training.complete_training_rows(training.stored_features(spark, odd_dir))
    out = training.stratified_split(complete).toPandas()
    for city, rows in out.groupby("city"):
        n = len(rows)
        assert (rows["split"] == "test").sum() == math.ceil(n / 5)
        for _, cls in rows.groupby("aqi_class"):
            n_test = (cls["split"] == "test").sum()
            assert n_test in (len(cls) // 5, math.ceil(len(cls) / 5))
            assert len(cls) >= 2


def _numpy_ridge(x: np.ndarray, y: np.ndarray, alpha: float = 1.0):
    mean, scale = x.mean(axis=0), x.std(axis=0)
    scale[scale == 0] = 1.0
    z = (x - mean) / scale
    w = np.linalg.solve(z.T @ z + alpha * np.eye(x.shape[1]), z.T @ (y - y.mean()))
    return y.mean(), w, mean, scale


def test_ridge_matches_closed_form(spark, sf_small):
    feats = training.stored_features(spark, sf_small)
    model = forecast.model_table(forecast.fit_forecaster(feats)).toPandas().set_index("city")
    pdf = training.complete_forecast_rows(feats).toPandas()
    for city, rows in pdf.groupby("city"):
        if len(rows) < 10:
            assert city not in model.index
            continue
        x = rows[FORECAST_FEATURES].to_numpy(float)
        y = rows["aqi"].to_numpy(float)
        b, w, _, _ = _numpy_ridge(x, y)
        assert model.loc[city, "intercept"] == pytest.approx(b, abs=1e-9)
        got = model.loc[city, [f"w_{f}" for f in FORECAST_FEATURES]].to_numpy(float)
        np.testing.assert_allclose(got, w, atol=1e-7)


def test_fit_metrics_examples(spark):
    scored = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 2.0), ("a", 3, 5.0),
                                    ("b", 7, 7.0), ("b", 7, 7.0), ("c", 7, 7.0), ("c", 7, 8.0)],
                                   "city string, aqi long, predicted double")
    m = {r.city: r for r in forecast.fit_metrics(scored).collect()}
    assert m["a"].rmse == pytest.approx(math.sqrt(4 / 3)) and m["a"].mae == pytest.approx(2 / 3)
    assert m["a"].r2 == pytest.approx(-1.0)
    assert m["b"].r2 == 1.0 and m["c"].r2 == 0.0


def test_in_sample_r2_agrees(spark, sf_small):
    feats = training.stored_features(spark, sf_small)
    a = forecast.model_table(forecast.fit_forecaster(feats)).select("city", "r2").toPandas().set_index("city")
    b = forecast.ridge_fit_metrics_query(spark, sf_small).toPandas().set_index("city")
    assert (b["mae"] <= b["rmse"] + 1e-12).all()
    np.testing.assert_allclose(a.loc[b.index, "r2"], b["r2"], atol=1e-9)


def _label(v):
    if pd.isna(v):
        return None
    for bound, name in [(50, "Good"), (100, "Moderate"), (150, "Unhealthy for Sensitive"),
                        (200, "Unhealthy"), (300, "Very Unhealthy")]:
        if v <= bound:
            return name
    return "Hazardous"


def _expected_forecast(pdf: pd.DataFrame, id_col: str) -> pd.DataFrame:
    """Forecast recomputed step by step: per-city NumPy ridge, 72 hourly rows, daily means."""
    mask = pdf[["aqi", *FORECAST_FEATURES]].notna().all(axis=1)
    expected = []
    for city, rows in pdf[mask].groupby("city"):
        if len(rows) < 10:
            continue
        b, w, mean, scale = _numpy_ridge(rows[FORECAST_FEATURES].to_numpy(float), rows["aqi"].to_numpy(float))
        seed = pdf[pdf.city == city].sort_values(["timestamp", id_col]).iloc[-1]
        hours = []
        for i in range(1, 73):
            t = seed["timestamp"] + pd.Timedelta(hours=i)
            dow = t.dayofweek
            x = np.array([t.hour, dow, 1 if dow in (5, 6) else 0, seed["pm2_5"], seed["pm10"],
                          seed["temperature"], seed["humidity"]], dtype=float)
            hours.append((t.date(), max(0.0, b + ((x - mean) / scale) @ w)))
        daily = pd.DataFrame(hours, columns=["date", "v"]).groupby("date")["v"].mean().round(2)
        for d, v in daily.items():
            expected.append((city, pd.Timestamp(d), v, _label(v)))
    return pd.DataFrame(expected, columns=["city", "date", "predicted_aqi", "aqi_label"])


def test_forecast_matches_step_by_step_scoring(spark, sf_small):
    feats = training.stored_features(spark, sf_small)
    got = forecast.forecast_days(feats)
    assert_same_rows(got, _expected_forecast(feats.toPandas(), "_id"), digits=6)
    assert got.toPandas().groupby("city").size().isin([3, 4]).all()


def test_forecast_from_readings_matches_step_by_step(spark, sf_small):
    rows = duckdb_rows(read_sql("feature_rows"), sf_small)
    assert_same_rows(forecast.forecast_from_readings_query(spark, sf_small),
                     _expected_forecast(rows, "reading_id"), digits=6)
