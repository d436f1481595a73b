"""Trainers on seeded synthetic tables: closed form, optimality, accuracy, reload."""

from functools import reduce
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from airshed.plans import registry, training
from airshed.schemas import FULL_FEATURES
from tests.fixtures import feature_table


def _run(spark, tmp_path, prefix):
    return registry.Run(spark, prefix, str(tmp_path / "registry"))


def _laws(rows, n_rows):
    assert len(rows) == 1
    r = rows[0]
    assert r.n_training_samples + r.n_test_samples == n_rows
    assert r.n_test_samples == -(-n_rows // 5)
    assert 0 <= r.metrics.mae <= r.metrics.rmse + 1e-12 and r.metrics.r2 <= 1
    assert r.features == FULL_FEATURES
    return r


def test_ridge_trainer_matches_closed_form(spark, tmp_path):
    feats = feature_table(spark, "linear", seed=1)
    run = _run(spark, tmp_path, "ridge")
    r = _laws(registry.train_ridge(feats, run).collect(), 400)
    assert r.model_name == "RidgeRegression" and r.metrics.confusion_matrix is None
    split = training.holdout_split(training.complete_training_rows(feats)).toPandas()
    train = split[split.split == "train"]
    x, y = train[FULL_FEATURES].to_numpy(float), train["aqi"].to_numpy(float)
    mean, scale = x.mean(0), x.std(0)
    scale[scale == 0] = 1
    z = (x - mean) / scale
    w = np.linalg.solve(z.T @ z + np.eye(z.shape[1]), z.T @ (y - y.mean()))
    saved = spark.read.parquet(run.model_dir).first()
    np.testing.assert_allclose(saved.coef, w, atol=1e-7)
    assert saved.intercept == pytest.approx(y.mean())
    assert r.metrics.r2 > 0.9
    with pytest.raises(Exception):
        feats.limit(1).write.mode("errorifexists").parquet(run.model_dir)


def test_pooled_ridge_and_too_few_rows(spark, tmp_path):
    feats = feature_table(spark, "linear", n=120, seed=2, city="a").unionByName(
        feature_table(spark, "linear", n=30, seed=3, city="b"))
    rows = registry.train_ridge_pooled(feats, _run(spark, tmp_path, "ridge")).collect()
    assert [r.city for r in rows] == ["all"] and rows[0].n_test_samples == 30
    run = _run(spark, tmp_path, "ridge")
    per_city = registry.train_ridge(feats, run).collect()
    assert [r.city for r in per_city] == ["a"]
    errors = spark.read.json(run.errors_path).collect()
    assert [e.city for e in errors] == ["b"]


def test_logistic_reaches_the_weighted_optimum(spark, tmp_path):
    feats = feature_table(spark, "classes", seed=4)
    run = _run(spark, tmp_path, "logistic_multiclass")
    r = _laws(registry.train_logistic(feats, run).collect(), 400)
    cm = np.array(r.metrics.confusion_matrix)
    assert cm.sum() == r.n_test_samples and cm.shape == (5, 5)
    saved = spark.read.parquet(r.model_path).first()
    split = training.stratified_split(training.complete_training_rows(feats)).toPandas()
    prepared = split[split.split == "train"]
    x = prepared[FULL_FEATURES].to_numpy(float)
    x = (x - x.mean(0)) / np.where(x.std(0) == 0, 1, x.std(0))
    labels, codes, counts = np.unique(prepared["aqi_class"], return_inverse=True, return_counts=True)
    y = np.eye(len(labels))[codes]
    w = (len(codes) / (len(labels) * counts))[codes]
    theta = np.array(saved.theta).reshape(len(labels), -1)
    coef = theta[:, :-1]
    logits = x @ coef.T + theta[:, -1]
    p = np.exp(logits - logits.max(1, keepdims=True))
    p /= p.sum(1, keepdims=True)
    grad = ((p - y) * w[:, None]).T @ x + coef
    assert saved.classes == labels.tolist()
    assert np.abs(grad).max() < 1e-3 * max(1.0, np.abs(coef).max())


def _rmse(rows) -> float:
    pdf = rows.select("aqi", "predicted").toPandas()
    return float(np.sqrt(np.mean((pdf["predicted"] - pdf["aqi"]) ** 2)))


def _test_rows(feats, stratified=False):
    complete = training.complete_training_rows(feats)
    split = training.stratified_split(complete) if stratified else training.holdout_split(complete)
    return split.filter(F.col("split") == "test")


def test_every_kind_reproduces_its_registered_errors(spark):
    feats = feature_table(spark, "classes", n=150, seed=11, city="p").unionByName(
        feature_table(spark, "classes", n=80, seed=12, city="q")).unionByName(feature_table(spark, "classes", n=20, seed=13, city="few"))
    scored = registry.score_with_all_kinds(feats).toPandas()
    assert len(scored) == 4 * 230 and set(scored["city"]) == {"p", "q"}
    for (kind, city), rows in scored.groupby(["model_name", "city"]):
        test = rows[rows["split"] == "test"]
        assert len(test) == {"p": 30, "q": 16}[city]
        assert _rmse_of(test) == pytest.approx(rows["registered_rmse"].iloc[0]), kind


def _rmse_of(rows):
    return float(np.sqrt(np.mean((rows["predicted"] - rows["aqi"]) ** 2)))


def _objective(x, y, theta, c=100.0, eps=0.1):
    return 0.5 * np.sum(theta[:-1] ** 2) + c * np.maximum(0, np.abs(y - x @ theta) - eps).sum()


def _long_reference_fit(x, y, c=100.0, eps=0.1, passes=3000):
    """Majorize-minimize: a weighted ridge fit per pass, each of which lowers the objective."""
    theta, penalty = np.zeros(x.shape[1]), np.eye(x.shape[1])
    penalty[-1, -1] = 0
    for _ in range(passes):
        u = y - x @ theta
        up, down = (c / 4 / np.maximum(np.abs(v), 1e-6) for v in (u - eps, u + eps))
        target = y - eps * (up - down) / (up + down)
        theta = np.linalg.solve(2 * (x * (up + down)[:, None]).T @ x + penalty, 2 * x.T @ ((up + down) * target))
    return theta


def _jobs(spark, name, action):
    spark.sparkContext.setJobGroup(name, "")
    action()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))


def _small_keys(spark):
    rng = np.random.default_rng(4)
    rows = [(f"k{k}", i, float(a), 0.5, float(np.round(a)), int(a > 0), 1.0) for k in range(4) for i, a in enumerate(rng.normal(size=40))]
    return spark.createDataFrame(rows, "key string, id long, a double, gamma double, y double, label long, weight double").checkpoint()


def test_every_saved_forest_is_one_row_and_models_are_written_by_many_tasks(spark, tmp_path):
    feats = reduce(DataFrame.unionByName, [feature_table(spark, "nonlinear", n=60, seed=i, city=f"c{i}") for i in range(8)])
    run = _run(spark, tmp_path, "random_forest")
    registry.train_forest(feats, run)
    assert spark.read.parquet(run.model_dir).count() == 8
    files = Path(run.model_dir).glob("model_key=*/part-*.parquet")
    assert len({file.name.split("-")[1] for file in files}) > 1
