"""Training preparation over the stored feature table.

Completeness filters, per-city eligibility, class counts, the latest row that
seeds a forecast, exact seeded holdout and stratified splits, standardization
statistics and balanced class weights. All are grouped aggregates or
bounded windows, so they scale with the table and tolerate a hot city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.measures import all_present
from airshed.models.ridge import complete_rows
from airshed.operators.splits import holdout_quotas, select_first_k, stratified_quotas
from airshed.schemas import FORECAST_FEATURES, FULL_FEATURES, TARGET
from airshed.sources.tables import clean_doubles, read_table

KEYS = ["city"]
MIN_TRAIN_ROWS = 50
MIN_FORECAST_ROWS = 10
SEED = 42


def stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature table with its record id; NaN in doubles becomes NULL."""
    return clean_doubles(read_table(spark, data_dir, "aqi_features"))


def complete_training_rows(features: DataFrame) -> DataFrame:
    """Rows complete for the target and the 13 full-set features."""
    return complete_rows(features, [TARGET, *FULL_FEATURES]).select("_id", "city", TARGET, *FULL_FEATURES)


def complete_forecast_rows(features: DataFrame) -> DataFrame:
    """Rows complete for the target and the 7 forecast features."""
    return complete_rows(features, [TARGET, *FORECAST_FEATURES])


def training_eligibility(features: DataFrame) -> DataFrame:
    """Per city: stored rows, complete full-set rows, complete forecast rows and the
    resulting permissions to train (>= 50) and to forecast (>= 10)."""
    full = all_present(features, [TARGET, *FULL_FEATURES])
    fc = all_present(features, [TARGET, *FORECAST_FEATURES])
    out = features.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(full).alias("n_full"),
        F.count_if(fc).alias("n_forecast"))
    return out.withColumns({"can_train": F.col("n_full") >= MIN_TRAIN_ROWS,
                            "can_forecast": F.col("n_forecast") >= MIN_FORECAST_ROWS})


def class_distribution(features: DataFrame) -> DataFrame:
    """Rows per city and index class (NULL index is its own class)."""
    return (features.groupBy("city", F.col(TARGET).cast("int").alias("aqi_class"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def latest_observation(features: DataFrame, tiebreak: str = "_id",
                       columns: list[str] | None = None) -> DataFrame:
    """Per city, the row with the greatest timestamp, then the greatest ``tiebreak``."""
    columns = columns or [tiebreak, "timestamp", "aqi", "pm2_5", "pm10", "temperature", "humidity"]
    latest = F.max_by(F.struct(*columns), F.struct("timestamp", tiebreak))
    return features.groupBy("city").agg(latest.alias("_l")).select("city", "_l.*")


def holdout_split(complete: DataFrame, seed: int = SEED, min_rows: int = MIN_TRAIN_ROWS,
                  id_cols: list[str] | None = None) -> DataFrame:
    """Per city with >= ``min_rows`` rows: exactly ceil(n / 5) seeded test rows.

    Adds ``split`` ('train' / 'test'); rows of smaller cities are dropped.
    """
    id_cols = id_cols or ["_id"]
    sizes = complete.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_n"))
    quotas = holdout_quotas(sizes, KEYS, min_rows)
    flagged = select_first_k(complete, KEYS, quotas, id_cols, seed)
    return flagged.withColumn("split", F.when(F.col("_selected"), "test").otherwise("train")).drop("_selected")


def stratified_split(complete: DataFrame, seed: int = SEED, min_rows: int = MIN_TRAIN_ROWS,
                     id_cols: list[str] | None = None) -> DataFrame:
    """Per eligible city, ceil(n / 5) seeded test rows spread over classes by their shares.

    Adds ``aqi_class`` and ``split``; cities with fewer than ``min_rows`` rows or a
    class with a single row are dropped.
    """
    id_cols = id_cols or ["_id"]
    classed = complete.withColumn("aqi_class", F.col(TARGET).cast("int"))
    sizes = classed.groupBy(*KEYS, "aqi_class").agg(F.count(F.lit(1)).alias("_n"))
    quotas = stratified_quotas(sizes, KEYS, "aqi_class", min_rows, seed)
    flagged = select_first_k(classed, [*KEYS, "aqi_class"], quotas, id_cols, seed)
    return flagged.withColumn("split", F.when(F.col("_selected"), "test").otherwise("train")).drop("_selected")


def split_counts(complete: DataFrame, min_rows: int = MIN_TRAIN_ROWS) -> DataFrame:
    """Per city with >= ``min_rows`` rows: n_rows, n_train, n_test (= ceil(n / 5))."""
    sizes = complete.groupBy("city").agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") >= min_rows)
    n_test = ((F.col("n_rows") + 4) / 5).cast("long")
    return sizes.select("city", "n_rows", (F.col("n_rows") - n_test).alias("n_train"), n_test.alias("n_test"))


def scaler_stats(features: DataFrame, min_rows: int = MIN_FORECAST_ROWS) -> DataFrame:
    """Per city and forecast feature: position, n_rows, mean and population std (1 if 0)."""
    rows = complete_forecast_rows(features)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in enumerate(FORECAST_FEATURES):
        aggs += [F.avg(f).alias(f"m{i}"), F.stddev_pop(f).alias(f"s{i}")]
    wide = rows.groupBy("city").agg(*aggs).filter(F.col("n_rows") >= min_rows)
    entries = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(i).alias("position"), F.col(f"m{i}").alias("mean"),
                 F.when(F.col(f"s{i}") == 0, 1.0).otherwise(F.col(f"s{i}")).alias("scale"))
        for i, f in enumerate(FORECAST_FEATURES)])
    return (wide.select("city", "n_rows", F.inline(entries))
            .select("city", "feature", "position", "n_rows", "mean", "scale"))


def balanced_class_weights(complete: DataFrame) -> DataFrame:
    """Per city and class: n / (k * n_c), which equalises weighted class totals."""
    classes = (complete.groupBy("city", F.col(TARGET).cast("int").alias("aqi_class"))
               .agg(F.count(F.lit(1)).alias("n_rows")))
    per_city = classes.groupBy("city").agg(F.sum("n_rows").alias("_n"), F.count(F.lit(1)).alias("_k"))
    return (classes.join(per_city, "city")
            .withColumn("weight", F.col("_n") / (F.col("_k") * F.col("n_rows")))
            .select("city", "aqi_class", "n_rows", "weight"))


# Queries -------------------------------------------------------------------------

def complete_training_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows complete for the trainers' full feature set and target."""
    return complete_training_rows(stored_features(spark, data_dir))


def training_eligibility_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city row counts and whether training and forecasting may run."""
    return training_eligibility(stored_features(spark, data_dir))


def class_distribution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows per city and index class."""
    return class_distribution(stored_features(spark, data_dir))


def latest_observation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, the latest stored row (timestamp, then record id)."""
    raw = read_table(spark, data_dir, "aqi_features")
    return latest_observation(raw).select("city", "_id", "timestamp", "aqi", "pm2_5", "pm10",
                                          "temperature", "humidity")


def holdout_split_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded exact 20 percent holdout per city over complete stored rows."""
    return holdout_split(complete_training_rows(stored_features(spark, data_dir))).select("_id", "city", "split")


def split_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test set sizes per city."""
    return split_counts(complete_training_rows(stored_features(spark, data_dir)))


def stratified_split_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded class-preserving 20 percent holdout per city."""
    out = stratified_split(complete_training_rows(stored_features(spark, data_dir)))
    return out.select("_id", "city", "aqi_class", "split")


def scaler_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and forecast feature, the standardization mean and scale."""
    return scaler_stats(stored_features(spark, data_dir))


def balanced_class_weights_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and class, the balanced class weight."""
    return balanced_class_weights(complete_training_rows(stored_features(spark, data_dir)))

