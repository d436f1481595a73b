"""The forecaster: per-city ridge on forecast features, hourly horizon, daily labels.

Per city the ridge model is refitted on every complete stored row, the latest
row seeds 72 hourly inputs whose calendar parts move while the measures stay
fixed, each hour is scored and floored at zero, and the hours are averaged
per calendar date, rounded and labelled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.calendar import day_of_week, is_weekend
from airshed.functions.measures import aqi_category, clamp_at_zero, round_half_even
from airshed.models.ridge import (
    fit_ridge, linear_prediction, predict, running_statistics, solve_statistics, sufficient_statistics, with_model,
)
from airshed.operators.series import bounded_broadcast
from airshed.plans import features as feat
from airshed.plans.training import MIN_FORECAST_ROWS, complete_forecast_rows, latest_observation, stored_features
from airshed.schemas import FORECAST_FEATURES, TARGET
from airshed.session import ensure_checkpoint_dir, store_root
from airshed.sources.tables import read_table

KEYS = ["city"]
HORIZON_HOURS = 72
ALPHA = 1.0
SEED_MEASURES = ["pm2_5", "pm10", "temperature", "humidity"]


def fit_forecaster(features: DataFrame, min_rows: int = MIN_FORECAST_ROWS) -> DataFrame:
    """Per city ridge model (alpha 1) on the 7 forecast features over all complete rows."""
    return fit_ridge(complete_forecast_rows(features), FORECAST_FEATURES, TARGET, KEYS, ALPHA, min_rows)


def model_table(model: DataFrame) -> DataFrame:
    """One row per city: n_rows, intercept, one weight per forecast feature, in-sample r2."""
    weights = [F.col("coef")[i].alias(f"w_{f}") for i, f in enumerate(FORECAST_FEATURES)]
    return model.select("city", "n_rows", "intercept", *weights, "r2")


def batch_scores(features: DataFrame, model: DataFrame) -> DataFrame:
    """Every complete forecast row scored by its city's model (no clamping)."""
    return predict(complete_forecast_rows(features), model, FORECAST_FEATURES, KEYS)


def fit_metrics(scored: DataFrame) -> DataFrame:
    """Per city RMSE, MAE and R^2 of ``predicted`` against ``aqi``.

    R^2 of a constant target is 1 when every error is 0, else 0.
    """
    e = F.col("predicted") - F.col(TARGET)
    agg = scored.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(e * e).alias("_sse"), F.sum(F.abs(e)).alias("_sae"),
        (F.var_pop(TARGET) * F.count(F.lit(1))).alias("_sst"))
    n = F.col("n_rows")
    r2 = (F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst"))
          .when(F.col("_sse") == 0, 1.0).otherwise(0.0))
    return agg.select("city", "n_rows", F.sqrt(F.col("_sse") / n).alias("rmse"),
                      (F.col("_sae") / n).alias("mae"), r2.alias("r2"))


def horizon_grid(features: DataFrame, tiebreak: str = "_id", hours: int = HORIZON_HOURS) -> DataFrame:
    """Per city, ``hours`` future hourly input rows seeded by the latest row."""
    return grid_from_seeds(latest_observation(features, tiebreak, [tiebreak, "timestamp", *SEED_MEASURES]), hours)


def grid_from_seeds(seeds: DataFrame, hours: int = HORIZON_HOURS, keys: list[str] = KEYS) -> DataFrame:
    """``hours`` hourly input rows after each seed row (keys, timestamp, measures)."""
    grid = seeds.select(*keys, "timestamp", *SEED_MEASURES,
                        F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("step"))
    target = F.timestamp_add("HOUR", F.col("step"), F.col("timestamp"))
    dow = day_of_week(F.col("target_time"))
    return (grid.withColumn("target_time", target)
            .select(*keys, F.col("step").cast("int").alias("step"), "target_time",
                    F.to_date("target_time").alias("date"), F.hour("target_time").alias("hour"),
                    dow.alias("day_of_week"), is_weekend(dow).alias("is_weekend"), *SEED_MEASURES))


def hourly_forecast(grid: DataFrame, model: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Clamped hourly predictions for the grid rows of keys with a model."""
    scored = with_model(grid, model, keys)
    return scored.select(*keys, "step", "target_time", "date",
                         clamp_at_zero(linear_prediction(FORECAST_FEATURES)).alias("predicted_aqi"))


def daily_forecast(hourly: DataFrame) -> DataFrame:
    """Mean of the hourly predictions per city and date, rounded half-even, labelled."""
    daily = hourly.groupBy("city", "date").agg(F.avg("predicted_aqi").alias("_mean"))
    value = round_half_even(F.col("_mean"), 2)
    return daily.select("city", "date", value.alias("predicted_aqi"),
                        aqi_category(value).alias("aqi_label"))


def forecast_days(features: DataFrame, tiebreak: str = "_id", model_path: str | None = None) -> DataFrame:
    """Forecast job: refit per city, score 72 hours from the latest row, average per date.

    The ridge statistics are a hash aggregate over the complete rows; the latest
    row per city is a separate small ``max_by`` aggregate (mixing the two would
    force every statistic into a sort-based aggregate). With ``model_path`` the
    fitted coefficients and scaler statistics replace the ones saved there before.
    """
    model = fit_forecaster(features)
    if model_path:
        model.write.mode("overwrite").parquet(model_path)
        model = features.sparkSession.read.parquet(model_path)
    return daily_forecast(hourly_forecast(horizon_grid(features, tiebreak), model))


# Backtest ------------------------------------------------------------------------

# Mondays at midnight, from the third week of the season on.
CUTOFFS = [dt.datetime(2024, 10, 14) + dt.timedelta(weeks=week) for week in range(11)]


def backtest(features: DataFrame, readings: DataFrame, cutoffs: list[dt.datetime] = CUTOFFS) -> DataFrame:
    """Replay the forecast job at past times and compare it with the readings that followed.

    One row per city and cutoff at which the city had enough complete rows: ``n_days``
    with a forecast and readings, and over these the mean absolute error, its root mean
    square and the bias. Features are aggregated once, by the stretch between cutoffs
    they fall in; running sums then give the model of every cutoff.
    """
    cutoffs = sorted(set(cutoffs))
    times = F.array(*[F.lit(c).cast("timestamp_ntz") for c in cutoffs])
    keys, last = ["city", "period"], len(cutoffs) - 1
    placed = features.withColumn("period", F.size(F.filter(times, lambda c: c < F.col("timestamp")))).where(F.col("period") <= last)
    stats = sufficient_statistics(complete_forecast_rows(placed), FORECAST_FEATURES, TARGET, keys)
    running = running_statistics(stats, FORECAST_FEATURES, KEYS, "period", len(cutoffs))
    model = solve_statistics(running, FORECAST_FEATURES, keys, ALPHA, MIN_FORECAST_ROWS).checkpoint()

    row = F.struct("timestamp", "_id", *SEED_MEASURES)
    latest = placed.groupBy(*keys).agg(F.max_by(row, F.struct("timestamp", "_id")).alias("row"))
    seeds = latest.select("city", "row", F.explode(F.sequence(F.col("period"), F.lit(last))).alias("period")).groupBy(*keys).agg(
        F.max_by("row", F.struct("row.timestamp", "row._id")).alias("row")).select(*keys, "row.*").checkpoint()
    hourly = hourly_forecast(grid_from_seeds(seeds, keys=keys), model, keys)
    daily = hourly.groupBy(*keys, "date").agg(F.avg("predicted_aqi").alias("predicted"))

    # A reading can follow several cutoffs that lie close together.
    horizon = F.expr(f"INTERVAL {HORIZON_HOURS} HOURS")
    following = F.filter(F.sequence(F.lit(0), F.lit(last)), lambda i: (F.get(times, i) < F.col("timestamp"))
                         & (F.col("timestamp") <= F.get(times, i) + horizon))
    seen = readings.select("reading_id", "city", "timestamp", TARGET).where(F.size(following) > 0).dropDuplicates(["reading_id"])
    ends = seeds.select(*keys, (F.col("timestamp") + horizon).alias("end"))
    observed = seen.withColumn("period", F.explode(following)).join(bounded_broadcast(ends), keys).where(
        F.col("timestamp") <= F.col("end")).groupBy(*keys, F.to_date("timestamp").alias("date")).agg(F.avg(TARGET).alias("observed"))
    error = F.col("predicted") - F.col("observed")
    return daily.join(observed, [*keys, "date"], "left").groupBy(*keys).agg(
        F.count(error).alias("n_days"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(error).alias("bias")).select("city", F.get(times, F.col("period")).alias("cutoff"), "n_days", "mae", "rmse", "bias")


# Queries -------------------------------------------------------------------------

def ridge_per_city_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city forecaster ridge weights and in-sample R^2."""
    return model_table(fit_forecaster(stored_features(spark, data_dir)))


def batch_score_ridge_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete stored row scored with its city's forecaster."""
    features = stored_features(spark, data_dir)
    return batch_scores(features, fit_forecaster(features)).select("_id", "city", "timestamp", TARGET, "predicted")


def ridge_fit_metrics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city in-sample error of the forecaster."""
    features = stored_features(spark, data_dir)
    return fit_metrics(batch_scores(features, fit_forecaster(features)))


def forecast_horizon_grid_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city the 72 hourly inputs seeded by the latest stored row."""
    return horizon_grid(read_table(spark, data_dir, "aqi_features"))


def forecast_hourly_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city 72 clamped hourly predictions."""
    features = stored_features(spark, data_dir)
    return hourly_forecast(horizon_grid(read_table(spark, data_dir, "aqi_features")), fit_forecaster(features))


def forecast_three_days_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast job over the stored table; the model is saved under the store root."""
    return forecast_days(stored_features(spark, data_dir), "_id",
                         f"{store_root(spark)}/forecaster/ridge_model")


def forecast_from_readings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from raw readings, then forecast three days per city."""
    ensure_checkpoint_dir(spark)
    rows = feat.build_features(feat.pollution_series(spark, data_dir), feat.weather_series(spark, data_dir))
    # Built once and read by both the model fit and the latest-row pass.
    return forecast_days(rows.checkpoint(eager=True), "reading_id")


def forecast_backtest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the three-day forecaster replayed from every Monday of the season."""
    ensure_checkpoint_dir(spark)
    return backtest(stored_features(spark, data_dir), read_table(spark, data_dir, "air_readings"))
