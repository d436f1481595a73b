"""Standardized ridge regression fitted per key from sufficient statistics.

For each key one grouped aggregate gathers the row count, feature means and
population standard deviations, and the population covariances of features
and target. Spark combines these map-side, so a key with a third of all rows
costs no more than any other. The small p x p solve then runs per key in
``mapInPandas``, never on the driver:

    z = (x - mean) / scale          (scale = population std, 1 when 0)
    minimise  |y - b - Z w|^2 + alpha |w|^2,  b unpenalised
    =>  b = mean(y),  (Z'Z + alpha I) w = Z'(y - mean(y))

The in-sample R^2 follows from the same statistics.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.functions.measures import all_present
from airshed.operators.series import bounded_broadcast


def complete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose listed columns are all non-NULL and not NaN."""
    return df.filter(all_present(df, columns))


def _model_schema(keys: list[T.StructField]) -> T.StructType:
    return T.StructType(keys + [
        T.StructField("n_rows", T.LongType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("coef", T.ArrayType(T.DoubleType())),
        T.StructField("mean", T.ArrayType(T.DoubleType())),
        T.StructField("scale", T.ArrayType(T.DoubleType())),
        T.StructField("r2", T.DoubleType()),
    ])


def statistics_aggregates(features: list[str], target: str, where: Column | None = None) -> list[Column]:
    """Aggregate expressions of the sufficient statistics, over rows where ``where`` holds
    (all rows when None), so they can share one grouped pass with other aggregates."""
    def col(name: str) -> Column:
        return F.col(name) if where is None else F.when(where, F.col(name))

    count = F.count(F.lit(1)) if where is None else F.count_if(where)
    aggs = [count.alias("_n"), F.avg(col(target)).alias("_ym"), F.var_pop(col(target)).alias("_yv")]
    p = len(features)
    for i, f in enumerate(features):
        aggs.append(F.avg(col(f)).alias(f"_m{i}"))
        aggs.append(F.stddev_pop(col(f)).alias(f"_s{i}"))
        aggs.append(F.covar_pop(col(f), col(target)).alias(f"_cy{i}"))
        for j in range(i, p):
            aggs.append(F.covar_pop(col(f), col(features[j])).alias(f"_c{i}_{j}"))
    return aggs


def sufficient_statistics(df: DataFrame, features: list[str], target: str, keys: list[str]) -> DataFrame:
    """Per key: n, means, population stds, covariances (upper triangle) and target moments."""
    return df.groupBy(*keys).agg(*statistics_aggregates(features, target))


def _solver(keys: list[str], p: int, alpha: float):
    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                n = float(rec["_n"])
                mean = np.array([rec[f"_m{i}"] for i in range(p)], dtype=float)
                scale = np.array([rec[f"_s{i}"] for i in range(p)], dtype=float)
                scale = np.where(scale == 0.0, 1.0, scale)
                cov = np.empty((p, p))
                for i in range(p):
                    for j in range(i, p):
                        cov[i, j] = cov[j, i] = rec[f"_c{i}_{j}"]
                cy = np.array([rec[f"_cy{i}"] for i in range(p)], dtype=float)
                gram = n * cov / np.outer(scale, scale)
                rhs = n * cy / scale
                coef = np.linalg.solve(gram + alpha * np.eye(p), rhs)
                sst = n * float(rec["_yv"])
                sse = max(sst - 2.0 * coef @ rhs + coef @ gram @ coef, 0.0)
                if sst > 0:
                    r2 = 1.0 - sse / sst
                else:
                    r2 = 1.0 if sse == 0.0 else 0.0
                row = {k: rec[k] for k in keys}
                row.update(n_rows=int(rec["_n"]), intercept=float(rec["_ym"]), coef=coef.tolist(),
                           mean=mean.tolist(), scale=scale.tolist(), r2=float(r2))
                out.append(row)
            yield pd.DataFrame(out, columns=[*keys, "n_rows", "intercept", "coef", "mean", "scale", "r2"])
    return solve


def fit_ridge(df: DataFrame, features: list[str], target: str, keys: list[str],
              alpha: float = 1.0, min_rows: int = 1) -> DataFrame:
    """One standardized ridge model per key with at least ``min_rows`` rows.

    Result: keys, n_rows, intercept, coef (standardized scale), mean, scale, r2
    (in-sample; 1 for a constant target fitted exactly, else 0 when it is constant).
    """
    stats = sufficient_statistics(df, features, target, keys)
    return solve_statistics(stats, features, keys, alpha, min_rows)


def solve_statistics(stats: DataFrame, features: list[str], keys: list[str], alpha: float = 1.0,
                     min_rows: int = 1) -> DataFrame:
    """Ridge models from a table of sufficient statistics (see ``statistics_aggregates``)."""
    stats = stats.filter(F.col("_n") >= min_rows)
    stats = stats.select(*keys, *[c for c in stats.columns if c.startswith("_")])
    key_fields = [stats.schema[k] for k in keys]
    return stats.mapInPandas(_solver(keys, len(features), alpha), _model_schema(key_fields))


def running_statistics(stats: DataFrame, features: list[str], keys: list[str], period: str, periods: int) -> DataFrame:
    """Sufficient statistics of all rows up to and including each period, from those of single periods.

    ``period`` numbers them from 0 to ``periods`` - 1. Every period from a key's first
    one on has a row. Later rows never enter earlier statistics.
    """
    p = len(features)

    def run(own: pd.DataFrame) -> pd.DataFrame:
        n, mean, products, rows = 0, np.zeros(p + 1), np.zeros((p + 1, p + 1)), []
        parts = {int(rec[period]): rec for rec in own.to_dict("records")}
        for at in range(min(parts), periods):
            rec = parts.get(at)
            if rec is not None:
                new, n_new = np.array([*[rec[f"_m{i}"] for i in range(p)], rec["_ym"]], dtype=float), int(rec["_n"])
                spread = np.array([[rec[f"_c{min(i, j)}_{max(i, j)}"] for j in range(p)] + [rec[f"_cy{i}"]] for i in range(p)]
                                  + [[rec[f"_cy{i}"] for i in range(p)] + [rec["_yv"]]], dtype=float)
                apart = new - mean
                products = products + n_new * spread + np.outer(apart, apart) * (n * n_new / (n + n_new))
                n += n_new
                mean = mean + apart * (n_new / n)
            cov = products / n
            values = {"_n": n, "_ym": mean[p], "_yv": cov[p, p]}
            for i in range(p):
                values |= {f"_m{i}": mean[i], f"_s{i}": np.sqrt(max(cov[i, i], 0.0)), f"_cy{i}": cov[i, p]}
                values |= {f"_c{i}_{j}": cov[i, j] for j in range(i, p)}
            rows.append({**{k: rec0 for k, rec0 in zip(keys, own[keys].iloc[0])}, period: at, **values})
        return pd.DataFrame(rows, columns=own.columns)

    return stats.groupBy(*keys).applyInPandas(run, stats.schema)


def linear_prediction(features: list[str]) -> Column:
    """intercept + sum_j coef[j] * (x_j - mean[j]) / scale[j], on joined model columns."""
    total = F.col("intercept")
    for j, f in enumerate(features):
        z = (F.col(f).cast("double") - F.col("mean")[j]) / F.col("scale")[j]
        total = total + F.col("coef")[j] * z
    return total


def with_model(rows: DataFrame, model: DataFrame, keys: list[str]) -> DataFrame:
    """Attach each row's key model (one small row per key, broadcast when proven small)."""
    return rows.join(bounded_broadcast(model.drop("n_rows", "r2")), keys, "inner")


def predict(rows: DataFrame, model: DataFrame, features: list[str], keys: list[str],
            out: str = "predicted") -> DataFrame:
    """Score rows with their key's model; rows of keys without a model are dropped."""
    scored = with_model(rows, model, keys).withColumn(out, linear_prediction(features))
    return scored.drop("intercept", "coef", "mean", "scale")
