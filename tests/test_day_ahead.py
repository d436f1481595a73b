"""Day-ahead models against a plain computation, row by row."""

import datetime as dt

import numpy as np
import pandas as pd

from airshed.plans import day_ahead
from airshed.plans.store import latest_per_key
from airshed.plans.training import stored_features
from airshed.schemas import FULL_FEATURES


def _expected(rows: pd.DataFrame, split_at: pd.Timestamp) -> list[tuple]:
    found = []
    for city, own in rows.sort_values("timestamp").groupby("city"):
        times, aqi = own["timestamp"].to_numpy(), own["aqi"].to_numpy(float)
        complete = own[["aqi", *FULL_FEATURES]].notna().all(axis=1).to_numpy()
        x = own[FULL_FEATURES].to_numpy(float)
        for day in (1, 2, 3):
            start, end = times + np.timedelta64(24 * (day - 1), "h"), times + np.timedelta64(24 * day, "h")
            inside = [(times > a) & (times <= b) & (aqi > 0) for a, b in zip(start, end)]
            target = np.array([aqi[rows].mean() if rows.any() else np.nan for rows in inside])
            usable = complete & (aqi != 0) & ~np.isnan(target)
            train, test = usable & (end <= split_at.to_datetime64()), usable & (times > split_at.to_datetime64())
            if train.sum() < 50 or not test.any():
                continue
            mean, scale = x[train].mean(0), x[train].std(0)
            scale[scale == 0] = 1
            z, middle = (x - mean) / scale, target[train].mean()
            weights = np.linalg.solve(z[train].T @ z[train] + np.eye(z.shape[1]), z[train].T @ (target[train] - middle))
            guess = z @ weights + middle
            error = guess[test] - target[test]
            found.append((city, day, train.sum(), test.sum(), np.sqrt((error ** 2).mean()), np.abs(error).mean(),
                          np.sqrt(((aqi - target)[test] ** 2).mean()), max(guess[complete][-1], 0)))
    return found


def test_models_match_a_plain_computation(spark, odd_dir, tmp_path):
    features = latest_per_key(stored_features(spark, odd_dir))
    got = day_ahead.train_day_ahead(features, str(tmp_path / "models")).toPandas().sort_values(["city", "day"])
    expected = _expected(features.toPandas(), pd.Timestamp(day_ahead.SPLIT_AT))
    assert len(expected) > 10 and [tuple(r) for r in got[["city", "day"]].to_numpy()] == [r[:2] for r in expected]
    np.testing.assert_allclose(got.iloc[:, 2:].to_numpy(float), np.array([r[2:] for r in expected], float), rtol=1e-6, atol=1e-6)
    saved = spark.read.parquet(str(tmp_path / "models"))
    assert saved.count() == len(expected) and {"coef", "mean", "scale"} <= set(saved.columns)


def test_future_means_cross_blocks_and_leave_out_missing_values(spark):
    start = dt.datetime(2024, 10, 1)
    rows = [("a", start + dt.timedelta(hours=7 * i), None if i % 11 == 3 else i % 5) for i in range(200)]
    got = day_ahead.with_future_means(spark.createDataFrame(rows, "city string, timestamp timestamp_ntz, aqi long"), [1, 3])
    found = {row["timestamp"]: [t["target"] for t in row["targets"]] for row in got.collect()}
    assert len(found) == 200
    for _, at, _ in rows:
        for day, mean in zip((1, 3), found[at]):
            first, last = at + dt.timedelta(days=day - 1), at + dt.timedelta(days=day)
            values = [aqi for _, t, aqi in rows if first < t <= last and aqi]
            assert mean is None if not values else abs(mean - sum(values) / len(values)) < 1e-12
