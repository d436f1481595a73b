"""Forecast models that learn tomorrow's air from today's readings.

For every city and number of days ahead, a ridge model learns the mean index of that
day from the features of now. Models learn only from rows whose outcome was known at the
split time, and are judged on later rows beside the plain guess that nothing changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions.calendar import epoch_microseconds
from airshed.functions.measures import all_present, clamp_at_zero
from airshed.models.ridge import fit_ridge, linear_prediction, predict, with_model
from airshed.operators.series import bounded_broadcast
from airshed.plans.registry import RIDGE_ALPHA
from airshed.plans.store import latest_per_key
from airshed.plans.training import MIN_TRAIN_ROWS, stored_features
from airshed.schemas import FULL_FEATURES, TARGET
from airshed.session import ensure_checkpoint_dir, new_run_dir

DAYS_AHEAD = [1, 2, 3]
SPLIT_AT = dt.datetime(2024, 12, 12)
DAY = 24 * 3600 * 1_000_000  # in microseconds
KEYS = ["city", "ahead"]  # "day" is a feature, the day of the month


def with_future_means(rows: DataFrame, days: list[int]) -> DataFrame:
    """Add ``targets``: per day d, the mean index over the d-th 24 hours after the row, without NULL and 0.

    A city's rows are cut into blocks of time, each with copies of the rows that follow
    it closely. Differences of running totals give the means, so the cost of a row does
    not depend on how many rows its next days hold.
    """
    span = 2 * max(days) * DAY
    at = epoch_microseconds(F.col("timestamp"))
    into = F.pmod(at, F.lit(span))
    blocks = F.when(into <= max(days) * DAY, F.array(at - into, at - into - span)).otherwise(F.array(at - into))
    placed = rows.withColumns({"_at": at, "_own": at - into}).withColumn("_block", F.explode(blocks))
    order, known = Window.partitionBy("city", "_block").orderBy("_at"), F.when(F.col(TARGET) != 0, F.col(TARGET))
    totals = {}
    for day in sorted({d - back for d in days for back in (0, 1)}):
        until = order.rangeBetween(Window.unboundedPreceding, day * DAY)
        totals |= {f"_sum{day}": F.sum(known).over(until), f"_n{day}": F.count(known).over(until)}
    means = F.array(*[F.struct(F.lit(d).alias("ahead"), F.try_divide(
        F.col(f"_sum{d}") - F.coalesce(f"_sum{d - 1}", F.lit(0)), F.col(f"_n{d}") - F.col(f"_n{d - 1}")).alias("target")) for d in days])
    return placed.withColumns(totals).where("_block = _own").select(*rows.columns, means.alias("targets"))


def train_day_ahead(features: DataFrame, model_path: str, days: list[int] = DAYS_AHEAD,
                    split_at: dt.datetime = SPLIT_AT) -> DataFrame:
    """Fit, save and test one model per city and day ahead, and forecast from each city's latest row.

    ``features`` are stored rows without rerun duplicates. The models are written with their
    scalers to the new table ``model_path``. Cities and days with under 50 training rows or
    no test row are left out. Rows after ``split_at`` never change a model.
    """
    ensure_checkpoint_dir(features.sparkSession)
    complete = with_future_means(features, days).where(all_present(features, [TARGET, *FULL_FEATURES])).select(
        "city", "timestamp", TARGET, *FULL_FEATURES, "targets").checkpoint()
    cut, later = F.lit(split_at.isoformat(" ")).cast("timestamp_ntz"), F.make_interval(days=F.col("ahead"))
    split = F.when(F.col("timestamp") + later <= cut, "train").when(F.col("timestamp") > cut, "test")
    usable = complete.where(f"{TARGET} != 0").select("*", F.explode("targets").alias("_t")).select(
        "city", "timestamp", TARGET, *FULL_FEATURES, "_t.*").where("target IS NOT NULL").withColumn("split", split)
    train, test = usable.where("split = 'train'"), usable.where("split = 'test'")

    sizes = usable.groupBy(*KEYS).agg(F.count_if(F.col("split") == "train").alias("n_training_samples"),
                                      F.count_if(F.col("split") == "test").alias("n_test_samples"))
    sizes = sizes.where((F.col("n_training_samples") >= MIN_TRAIN_ROWS) & (F.col("n_test_samples") > 0)).checkpoint()
    fitted = fit_ridge(train, FULL_FEATURES, "target", KEYS, RIDGE_ALPHA, MIN_TRAIN_ROWS).join(sizes.select(*KEYS), KEYS, "left_semi")
    fitted.write.mode("errorifexists").parquet(model_path)
    model = features.sparkSession.read.schema(fitted.schema).parquet(model_path)

    error, unchanged = F.col("predicted") - F.col("target"), F.col(TARGET) - F.col("target")
    errors = predict(test, model, FULL_FEATURES, KEYS).groupBy(*KEYS).agg(
        F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(unchanged * unchanged)).alias("persistence_rmse"))
    latest = complete.groupBy("city").agg(F.max_by(F.struct(*FULL_FEATURES), "timestamp").alias("_row"))
    seeds = latest.select("city", "_row.*", F.explode(F.array(*map(F.lit, days))).alias("ahead"))
    forecast = with_model(seeds, model, KEYS).select(*KEYS, clamp_at_zero(linear_prediction(FULL_FEATURES)).alias("predicted_aqi"))
    return sizes.join(bounded_broadcast(errors), KEYS).join(bounded_broadcast(forecast), KEYS).select(
        "city", F.col("ahead").alias("day"), "n_training_samples", "n_test_samples", "rmse", "mae", "persistence_rmse", "predicted_aqi")


def train_day_ahead_models_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the models of one to three days ahead on the stored features."""
    return train_day_ahead(latest_per_key(stored_features(spark, data_dir)), f"{new_run_dir(spark, 'day-ahead')}/models")
