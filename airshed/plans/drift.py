"""How far the inputs of registered models have moved since training.

For every current model and input the values measured up to its training are compared
with those measured since, by the greatest difference of their cumulative shares (the
two-sample Kolmogorov-Smirnov statistic). It needs no assumption about the values, and
a high one says that the model should be trained anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.measures import nan_to_null
from airshed.operators.running import running_totals
from airshed.operators.series import bounded_broadcast
from airshed.plans.registry import latest_models
from airshed.plans.store import latest_per_key
from airshed.session import ensure_checkpoint_dir
from airshed.sources.tables import read_table

WATCHED = ["aqi", "pm2_5", "pm10", "temperature", "humidity", "aqi_change", "aqi_3h_avg", "aqi_12h_avg", "pm_ratio"]


def input_drift(models: DataFrame, features: DataFrame, watched: list[str] = WATCHED) -> DataFrame:
    """Per model and watched column: values before and since training, and their greatest difference in share.

    ``models`` are registry rows, ``features`` stored rows without rerun duplicates. A model whose
    ``trained_at`` is no time gives no rows; ``drift`` is NULL where one side has no values.
    Values are counted before models are joined, so work grows with distinct values.
    """
    ensure_checkpoint_dir(features.sparkSession)
    models = models.select("city", "model_name", "trained_at", F.col("trained_at").try_cast("timestamp_ntz").alias("at")).where(
        "at IS NOT NULL").checkpoint()
    # A city's training times cut its rows into periods; rows of period p come after the first p times.
    times = bounded_broadcast(models.groupBy("city").agg(F.array_sort(F.collect_set("at")).alias("times")))
    period = F.size(F.filter("times", lambda t: t < F.col("timestamp")))
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), nan_to_null(F.col(c).cast("double")).alias("value"))
                                 for c in watched]))
    counts = (features.join(times, "city").select("city", period.alias("period"), values.alias("v"))
              .select("city", "period", "v.*").where("value IS NOT NULL")
              .groupBy("city", "feature", "value", "period").count())

    own_period = F.array_position("times", F.col("at"))
    placed = models.join(times, "city").select("city", "model_name", own_period.alias("trained_in"))
    since = F.col("period") >= F.col("trained_in")
    per_value = counts.join(bounded_broadcast(placed), "city").groupBy("city", "model_name", "feature", "value").agg(
        F.sum(F.when(since, 0).otherwise(F.col("count"))).alias("n_before"),
        F.sum(F.when(since, F.col("count")).otherwise(0)).alias("n_since"))

    keys = ["city", "model_name", "feature"]
    totals = running_totals(per_value, keys, "value", ["n_before", "n_since"]).checkpoint()
    sizes = totals.groupBy(*keys).agg(F.max("n_before").alias("all_before"), F.max("n_since").alias("all_since"))
    apart = F.abs(F.try_divide(F.col("n_before"), F.col("all_before")) - F.try_divide(F.col("n_since"), F.col("all_since")))
    drift = totals.join(bounded_broadcast(sizes), keys).groupBy(*keys).agg(
        F.first("all_before").alias("n_before"), F.first("all_since").alias("n_since"), F.max(apart).alias("drift"))
    every = models.select("city", "model_name", "trained_at", F.explode(F.array(*map(F.lit, watched))).alias("feature"))
    return every.join(drift, keys, "left").fillna(0, ["n_before", "n_since"]).select(
        *keys, "trained_at", "n_before", "n_since", "drift")


def model_input_drift_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the stored features for every current registered model."""
    return input_drift(latest_models(read_table(spark, data_dir, "model_registry")),
                       latest_per_key(read_table(spark, data_dir, "aqi_features")))
