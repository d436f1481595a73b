"""Trainer jobs: split, standardize, fit, evaluate on the holdout, save, register.

Every trainer reads the complete stored feature rows, keeps cities with at
least 50 of them, holds out an exact seeded 20 percent, standardizes with
training statistics, fits one model per city, scores the test rows and
appends one registry row per trained city. Every model is saved with its
scaler in a folder of its own, new per run (an existing folder is an error),
which its registry row names. Stored cities that gave no model are written to
an error report next to the registry.

* ridge: sufficient statistics per city in one grouped aggregate;
* kernel regression: random Fourier features, fitted by distributed Newton steps;
* random forest: trees of all cities grown together from histograms;
* multinomial logistic regression: Newton steps taken for all cities at once.

Every kind is saved as Parquet rows with its scaler, which ``serving`` loads.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable
from functools import reduce, wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.models import kernel
from airshed.models.forest import grow_forests
from airshed.models.ridge import fit_ridge, predict
from airshed.models.scaling import apply_scaler, fit_scaler
from airshed.models.softmax import fit_softmax
from airshed.operators.slices import Sliced
from airshed.plans import serving
from airshed.plans.forecast import fit_metrics
from airshed.plans.training import (
    MIN_TRAIN_ROWS, SEED, complete_training_rows, holdout_split, stored_features, stratified_split,
)
from airshed.plans.versions import VersionedTable
from airshed.schemas import FULL_FEATURES, REGISTRY, TARGET
from airshed.session import ensure_checkpoint_dir, new_run_dir, store_root
from airshed.sources.tables import read_table

log = logging.getLogger(__name__)

KEYS = ["city"]
Z_FEATURES = [f"z_{f}" for f in FULL_FEATURES]

# Registry names and folder prefixes of the trained models.
RIDGE = (serving.RIDGE, "ridge")
FOREST = (serving.FOREST, "random_forest")
KERNEL = (serving.KERNEL, "svr")
LOGISTIC = (serving.LOGISTIC, "logistic_multiclass")

# Model settings the trainers use.
RIDGE_ALPHA = 1.0
FOREST_TREES, FOREST_DEPTH = 100, 10
SVR_C, SVR_EPSILON = 100.0, 0.1
LOGISTIC_MAX_ITER = 500


class Run:
    """Names and paths of one training run.

    A run that is repeated under the same ``run_id``, after a failure or by mistake,
    registers each of its models once.
    """

    def __init__(self, spark: SparkSession, prefix: str, registry_dir: str | None = None, run_id: str | None = None):
        now = dt.datetime.now()
        self.spark = spark
        self.trained_at = now.isoformat()
        self.root = (registry_dir or f"{store_root(spark)}/model_registry").rstrip("/")
        self.model_dir = f"{self.root}/models/{prefix}_{now.strftime('%Y%m%d_%H%M%S')}_{uuid.uuid4().hex[:6]}"
        self.run_id = run_id or self.model_dir.rsplit("/", 1)[1]
        self.registry = VersionedTable(spark, f"{self.root}/registry")
        self.errors_path = f"{self.root}/errors"

    def city_path(self, key: str) -> str:
        return f"{self.model_dir}/model_key={key}"


def model_key(city: Column | str) -> Column:
    """A name for the folder of a city's model that no file system or URI has to escape."""
    return F.md5(F.encode(city, "UTF-8"))


def _save_models(run: Run, model: DataFrame) -> DataFrame:
    """Write one folder per city, each holding that city's row; return the rows as saved.

    Models are small and each is a file of its own, so they are dealt by number, not by size.
    """
    tasks = int(run.spark.conf.get("spark.sql.shuffle.partitions"))
    (model.withColumn("model_key", model_key("city")).repartition(tasks, "model_key").write.mode("errorifexists")
     .partitionBy("model_key").parquet(run.model_dir))
    return run.spark.read.schema(model.schema).parquet(run.model_dir)


def _report_skipped(run: Run, model_name: str, features: DataFrame, trained: DataFrame) -> None:
    """Append every stored city without a registered model to the error report, and log how many."""
    skipped = (features.select("city").distinct().join(trained.select("city"), "city", "left_anti")
               .select(F.lit(model_name).alias("model_name"), "city", F.lit(run.trained_at).alias("trained_at"),
                       F.lit(f"no model: fewer than {MIN_TRAIN_ROWS} complete rows, too few rows or classes to "
                             "split, or a fit that did not converge").alias("error")))
    own = f"{run.errors_path}/run={run.model_dir.rsplit('/', 1)[1]}"
    skipped.write.mode("errorifexists").json(own)
    n = run.spark.read.schema(skipped.schema).json(own).count()
    if n:
        log.error("%s: %d cities skipped, listed in %s", model_name, n, run.errors_path)


def _registry_frame(run: Run, model_name: str, metrics: DataFrame, sizes: DataFrame,
                    confusion: DataFrame | None = None) -> DataFrame:
    joined = metrics.join(sizes, "city")
    if confusion is not None:
        joined = joined.join(confusion, "city", "left")
    cm = F.col("confusion_matrix") if confusion is not None else F.lit(None).cast("array<array<bigint>>")
    model_path = F.concat(F.lit(run.city_path("")), model_key("city"))
    out = joined.select(
        F.lit(model_name).alias("model_name"), "city", F.lit(run.trained_at).alias("trained_at"),
        F.struct(F.col("rmse").cast("double").alias("rmse"), F.col("mae").cast("double").alias("mae"),
                 F.col("r2").cast("double").alias("r2"), cm.alias("confusion_matrix")).alias("metrics"),
        F.array(*[F.lit(f) for f in FULL_FEATURES]).alias("features"),
        F.col("n_training_samples").cast("long"), F.col("n_test_samples").cast("long"),
        model_path.alias("model_path"))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in REGISTRY.fields])


def _split_sizes(split: DataFrame) -> DataFrame:
    return split.groupBy("city").agg(F.count_if(F.col("split") == "train").alias("n_training_samples"),
                                     F.count_if(F.col("split") == "test").alias("n_test_samples"))


def _finish(run: Run, model_name: str, features: DataFrame, registry: DataFrame) -> DataFrame:
    """Register this run's models, report skipped cities, return the rows as written."""
    run.registry.commit(run.run_id, lambda folder: registry.write.json(folder))
    written = registered_by(run)
    _report_skipped(run, model_name, features, written)
    return written


def registered_by(run: Run) -> DataFrame | None:
    """The registry rows of a run, None if it has not registered any yet."""
    folder = run.registry.folder_of(run.run_id)
    return run.spark.read.schema(REGISTRY).json(folder) if folder else None


def once(train: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a trainer return what its run has registered before instead of training again."""
    @wraps(train)
    def trained(features: DataFrame, run: Run, *args, **options) -> DataFrame:
        before = registered_by(run)
        return train(features, run, *args, **options) if before is None else before
    return trained


def _prepared(features: DataFrame, stratified: bool = False, seed: int = SEED) -> DataFrame:
    """The complete rows of cities with enough of them, split once for all later steps."""
    ensure_checkpoint_dir(features.sparkSession)
    complete = complete_training_rows(features)
    split = stratified_split(complete, seed) if stratified else holdout_split(complete, seed)
    return split.checkpoint(eager=True)


# Ridge ---------------------------------------------------------------------------

@once
def train_ridge(features: DataFrame, run: Run, keys: list[str] = KEYS, seed: int = SEED) -> DataFrame:
    """Per-key standardized ridge (alpha 1) on the 13 features; returns registry rows."""
    split = _prepared(features, seed=seed)
    train = split.filter(F.col("split") == "train")
    model = fit_ridge(train, FULL_FEATURES, TARGET, keys, RIDGE_ALPHA, min_rows=1)
    model = _save_models(run, model)
    scored = predict(split.filter(F.col("split") == "test"), model, FULL_FEATURES, keys)
    registry = _registry_frame(run, RIDGE[0], fit_metrics(scored), _split_sizes(split))
    return _finish(run, RIDGE[0], features, registry)


def train_ridge_pooled(features: DataFrame, run: Run, label: str = "all", seed: int = SEED) -> DataFrame:
    """One ridge model over every city's complete rows, registered under ``label``."""
    pooled = features.withColumn("city", F.lit(label))
    return train_ridge(pooled, run, seed=seed)


# Kernel regression ---------------------------------------------------------------

@once
def train_kernel_svr(features: DataFrame, run: Run, seed: int = SEED,
                     components: int = kernel.DEFAULT_COMPONENTS,
                     max_passes: int = kernel.MAX_PASSES) -> DataFrame:
    """Per-city RBF epsilon-SVR (C 100, eps 0.1, gamma = 1 / (13 * var of the standardized
    training matrix)) on random Fourier features; returns registry rows.

    A city whose fit has not converged after ``max_passes`` is reported and not registered."""
    split = _prepared(features, seed=seed)
    train = split.filter(F.col("split") == "train")
    scaler = fit_scaler(train, FULL_FEATURES, KEYS)
    # Variance over all entries of the standardized training matrix: each column
    # contributes 1/13 unless it is constant (then it standardizes to all zeros).
    p = len(FULL_FEATURES)
    var_stats = train.groupBy("city").agg(*[F.var_pop(f).alias(f"_v{i}") for i, f in enumerate(FULL_FEATURES)])
    nonconstant = sum((F.when(F.col(f"_v{i}") > 0, 1.0).otherwise(0.0) for i in range(p)), F.lit(0.0))
    gamma = var_stats.select("city", (F.lit(1.0) / F.greatest(nonconstant, F.lit(1.0))).alias("gamma"))
    weights, phases = kernel.fourier_basis(p, components, seed)
    rows = apply_scaler(split, scaler, FULL_FEATURES, KEYS).join(gamma, "city")
    rows = rows.select("_id", "city", "split", *Z_FEATURES, "gamma", F.col(TARGET).alias("y")).checkpoint(eager=True)
    model = kernel.fit_epsilon_svr(rows.filter(F.col("split") == "train"), KEYS, Z_FEATURES, weights, phases,
                                   new_run_dir(run.spark, "kernel-fit"), SVR_C, SVR_EPSILON, max_passes)
    model = model.where("converged").drop("converged")
    model = model.join(gamma, "city").withColumns({"seed": F.lit(seed), "components": F.lit(components)})
    scored = _save_and_test(run, KERNEL[0], split, model, scaler)
    registry = _registry_frame(run, KERNEL[0], fit_metrics(scored), _split_sizes(split))
    return _finish(run, KERNEL[0], features, registry)


# Forests and classifiers ------------------------------------------------------------

def _standardized(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The training rows in standard units, and each city's scaler."""
    train = split.filter(F.col("split") == "train")
    scaler = fit_scaler(train, FULL_FEATURES, KEYS)
    return apply_scaler(train, scaler, FULL_FEATURES, KEYS), scaler


def _save_and_test(run: Run, kind: str, split: DataFrame, model: DataFrame, scaler: DataFrame) -> DataFrame:
    """Save the models with their scalers, then score the test rows with what was saved."""
    saved = _save_models(run, model.join(scaler, "city"))
    test = Sliced(split.filter(F.col("split") == "test"), KEYS, ["_id"])
    return serving.score_rows(test, saved.withColumn("model_path", F.lit(run.model_dir)), kind).checkpoint(eager=True)


def confusion_matrices(scored: DataFrame) -> DataFrame:
    """Per city, counts of actual (rows) against predicted classes (columns), both over the
    sorted union of the classes seen in either."""
    cells = scored.groupBy("city", F.col(TARGET).alias("a"), F.col("predicted").cast("long").alias("p")).count()
    name = lambda a, p: F.concat_ws(":", a.cast("string"), p.cast("string"))
    per_city = cells.groupBy("city").agg(
        F.array_sort(F.array_union(F.collect_set("a"), F.collect_set("p"))).alias("classes"),
        F.map_from_entries(F.collect_list(F.struct(name(F.col("a"), F.col("p")), "count"))).alias("cells"))
    count = lambda a, p: F.coalesce(F.try_element_at("cells", name(a, p)), F.lit(0).cast("long"))
    return per_city.select("city", F.transform(
        "classes", lambda a: F.transform("classes", lambda p: count(a, p))).alias("confusion_matrix"))


@once
def train_forest(features: DataFrame, run: Run, seed: int = SEED) -> DataFrame:
    """Per-city random forest (100 trees, depth 10, bootstrap, all features per split)."""
    split = _prepared(features, seed=seed)
    train, scaler = _standardized(split)
    forests = grow_forests(train, KEYS, Z_FEATURES, TARGET, ["_id"], FOREST_TREES, FOREST_DEPTH, seed)
    scored = _save_and_test(run, FOREST[0], split, forests, scaler)
    return _finish(run, FOREST[0], features, _registry_frame(run, FOREST[0], fit_metrics(scored), _split_sizes(split)))


@once
def train_logistic(features: DataFrame, run: Run, seed: int = SEED) -> DataFrame:
    """Per-city class-weighted multinomial logistic regression (C = 1, at most 500 steps)."""
    split = _prepared(features, stratified=True, seed=seed)
    train, scaler = _standardized(split)
    counts = train.groupBy("city", "aqi_class").agg(F.count(F.lit(1)).alias("_nc"))
    totals = counts.groupBy("city").agg(F.sum("_nc").alias("_n"), F.count(F.lit(1)).alias("_k")).where("_k >= 2")
    weights = counts.join(totals, "city").select(
        "city", "aqi_class", (F.col("_n") / (F.col("_k") * F.col("_nc"))).alias("weight"))
    labelled = train.join(weights, ["city", "aqi_class"]).withColumnRenamed("aqi_class", "label")
    model = fit_softmax(labelled, KEYS, Z_FEATURES, ["_id"], LOGISTIC_MAX_ITER)
    scored = _save_and_test(run, LOGISTIC[0], split, model, scaler)
    registry = _registry_frame(run, LOGISTIC[0], fit_metrics(scored), _split_sizes(split), confusion_matrices(scored))
    return _finish(run, LOGISTIC[0], features, registry)


# Serving --------------------------------------------------------------------------

def latest_models(registered: DataFrame) -> DataFrame:
    """Per city and model name, the row trained last; of equal times the one registered last."""
    newest = F.max_by(F.struct(*registered.columns), F.struct("trained_at", "registry_id"))
    return registered.groupBy("city", "model_name").agg(newest.alias("_newest")).select("_newest.*")


# Queries -------------------------------------------------------------------------

def train_ridge_registry_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge trainer over the stored features; returns this run's registry rows."""
    return train_ridge(stored_features(spark, data_dir), Run(spark, RIDGE[1]))


def train_ridge_pooled_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pooled ridge model over all cities."""
    return train_ridge_pooled(stored_features(spark, data_dir), Run(spark, RIDGE[1]))


def train_svr_registry_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel regression trainer over the stored features."""
    return train_kernel_svr(stored_features(spark, data_dir), Run(spark, KERNEL[1]))


def train_forest_registry_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest trainer over the stored features."""
    return train_forest(stored_features(spark, data_dir), Run(spark, FOREST[1]))


def train_logistic_registry_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial logistic trainer over the stored features."""
    return train_logistic(stored_features(spark, data_dir), Run(spark, LOGISTIC[1]))


def score_with_all_kinds(features: DataFrame) -> DataFrame:
    """Train and register all four kinds, then score every complete row with each city's registered models.

    Scoring knows the registry rows alone. ``split`` says how the trainer of the model used the row.
    """
    spark = features.sparkSession
    runs = {RIDGE: train_ridge, FOREST: train_forest, KERNEL: train_kernel_svr, LOGISTIC: train_logistic}
    registered = None
    for (_, prefix), train in runs.items():
        rows = train(features, Run(spark, prefix))
        registered = rows if registered is None else registered.unionByName(rows)
    complete = complete_training_rows(features).checkpoint()
    scored = serving.score_registered(complete, registered.checkpoint())
    kinds = [(F.lit(False), holdout_split(complete)), (F.lit(True), stratified_split(complete))]
    used = reduce(DataFrame.unionByName, [rows.select("_id", "city", "split", flag.alias("stratified")) for flag, rows in kinds])
    return scored.withColumn("stratified", F.col("model_name") == LOGISTIC[0]).join(used, ["_id", "city", "stratified"]).select(
        "_id", "city", "model_name", TARGET, "split", "predicted", "registered_rmse")


def registry_batch_score_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all four kinds over the stored features and score the rows with the saved models."""
    return score_with_all_kinds(stored_features(spark, data_dir))


def registry_latest_models_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current model of every city and kind as a table for serving jobs; return it."""
    path = f"{new_run_dir(spark, 'serving')}/current_models"
    latest_models(read_table(spark, data_dir, "model_registry")).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
