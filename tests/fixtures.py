"""Seeded synthetic feature tables (made up for the tests) in the stored layout."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from airshed.schemas import AQI_FEATURES, FULL_FEATURES


def feature_table(spark, kind: str, n: int = 400, seed: int = 0, city: str = "Testville"):
    rng = np.random.default_rng(seed)
    x = {f: rng.normal(size=n) for f in FULL_FEATURES}
    x["pm2_5"] = rng.normal(50, 20, n)
    x["pm10"] = rng.normal(300, 100, n)
    x["day"] = np.full(n, 7.0)
    if kind == "linear":
        y = 3 + 0.05 * x["pm2_5"] - 0.004 * x["pm10"] + 0.8 * x["humidity"] + rng.normal(0, 0.3, n)
        target = np.round(y * 10)
    elif kind == "classes":
        y = 0.05 * x["pm2_5"] + 0.8 * x["humidity"] + rng.normal(0, 0.3, n)
        cuts = np.quantile(y, [0.1, 0.3, 0.7, 0.95])
        target = 1 + np.searchsorted(cuts, y)
    elif kind == "nonlinear":
        y = np.sin(2 * x["humidity"]) + x["aqi_change"] ** 2 + rng.normal(0, 0.1, n)
        target = np.round(y * 10)
    else:
        raise ValueError(kind)
    start = dt.datetime(2024, 10, 1)
    pdf = pd.DataFrame({
        "_id": [f"{i:024x}" for i in range(n)],
        "city": city,
        "timestamp": [start + dt.timedelta(hours=i) for i in range(n)],
        "aqi": target.astype("int64"),
        "temp_band": "mild",
    })
    for f in FULL_FEATURES:
        pdf[f] = x[f]
    for f in ["pm2_5", "pm10", "temperature"]:
        pdf[f] = np.trunc(pdf[f]).astype("int64")
    for f in ["hour", "day", "month", "day_of_week", "is_weekend"]:
        pdf[f] = np.abs(np.trunc(pdf[f] * 3)).astype("int32")
    return spark.createDataFrame(pdf[[f.name for f in AQI_FEATURES.fields]], AQI_FEATURES)
