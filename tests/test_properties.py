"""Property tests: series operators against pandas on generated data."""

import datetime as dt

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airshed.functions.measures import temperature_band
from airshed.operators.series import BUCKET, add_trailing_trends, assign_buckets, nearest_asof

BASE = dt.datetime(2024, 10, 1)
minutes = st.integers(min_value=0, max_value=600)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


@SETTINGS
@given(left=st.lists(minutes, min_size=1, max_size=25),
       right=st.lists(st.tuples(minutes, st.one_of(st.none(), st.floats(-20, 40))), min_size=1, max_size=25),
       rows_per_bucket=st.sampled_from([None, 3]))
def test_nearest_matches_pandas_merge_asof(spark, left, right, rows_per_bucket):
    lrows = [(i, "c", BASE + dt.timedelta(minutes=m)) for i, m in enumerate(left)]
    rrows = [(100 + i, "c", BASE + dt.timedelta(minutes=m), v) for i, (m, v) in enumerate(right)]
    l_df = _frame(spark, lrows, "reading_id long, city string, timestamp timestamp_ntz")
    r_df = _frame(spark, rrows, "reading_id long, city string, timestamp timestamp_ntz, v double")
    got = (nearest_asof(l_df, r_df, ["city"], "timestamp", ["reading_id"], {"rid": "reading_id", "v": "v"},
                        rows_per_bucket=rows_per_bucket)
           .select("reading_id", "rid").toPandas().sort_values("reading_id"))
    lp = pd.DataFrame(lrows, columns=["reading_id", "city", "timestamp"]).sort_values("timestamp", kind="stable")
    rp = (pd.DataFrame(rrows, columns=["rid", "city", "timestamp", "v"])
          .sort_values(["timestamp", "rid"], kind="stable"))
    expected = pd.merge_asof(lp, rp.drop(columns="city"), on="timestamp", direction="nearest")
    expected = expected.sort_values("reading_id")
    assert got["rid"].tolist() == expected["rid"].tolist()


@SETTINGS
@given(values=st.lists(st.tuples(st.integers(0, 40), st.integers(0, 5)), min_size=1, max_size=40),
       rows_per_bucket=st.sampled_from([None, 4]))
def test_trends_match_pandas(spark, values, rows_per_bucket):
    rows = [(i, "c", BASE + dt.timedelta(hours=h, seconds=i), a) for i, (h, a) in enumerate(values)]
    df = _frame(spark, rows, "reading_id long, city string, timestamp timestamp_ntz, aqi long")
    (bucketed,), split = assign_buckets([df], ["city"], "timestamp", rows_per_bucket)
    got = (add_trailing_trends(bucketed, ["city"], "timestamp", ["reading_id"], "aqi", "chg",
                               {3: "m3", 12: "m12"}, bucketed=split)
           .toPandas().sort_values("reading_id"))
    p = pd.DataFrame(rows, columns=["reading_id", "city", "timestamp", "aqi"]).sort_values(["timestamp", "reading_id"])
    p["chg"] = p["aqi"].diff().fillna(0)
    p["m3"] = p["aqi"].rolling(3, min_periods=1).mean()
    p["m12"] = p["aqi"].rolling(12, min_periods=1).mean()
    p = p.sort_values("reading_id")
    for col in ["chg", "m3", "m12"]:
        np.testing.assert_allclose(got[col].to_numpy(float), p[col].to_numpy(float))


@SETTINGS
@given(temps=st.lists(st.integers(-80, 80), min_size=1, max_size=50))
def test_bands_match_pandas_cut(spark, temps):
    df = _frame(spark, [(t,) for t in temps], "t long")
    got = [r.b for r in df.select(temperature_band(F.col("t")).alias("b")).collect()]
    cut = pd.cut(pd.Series(temps), bins=[-50, 0, 15, 25, 35, 60],
                 labels=["cold", "cool", "mild", "warm", "hot"]).astype(str)
    assert got == cut.tolist()


def test_a_bucket_stays_small_enough_to_sort_in_memory(spark):
    rows = spark.range(1_200_000).selectExpr("'a' AS city", "id AS reading_id", "timestampadd(SECOND, id, TIMESTAMP_NTZ'2024-10-01') AS timestamp")
    (bucketed,), split = assign_buckets([rows], ["city"], "timestamp", ids=["reading_id"])
    assert split and max(r["count"] for r in bucketed.groupBy(BUCKET).count().collect()) <= 600_000
