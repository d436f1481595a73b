"""Whiten embeddings: project them on their leading principal components, each scaled to unit variance.

The components are fitted on the distinct vectors, so copies carry no weight.
Tasks add up centred products; only sums as large as the covariance matrix reach
the driver, which takes its leading eigenpairs. Projecting needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.symmetric_eigen import leading_eigenpairs
from airshed.session import ensure_checkpoint_dir

NO_VARIANCE = 1e-12  # a component with less of the largest variance than this holds rounding errors only


@dataclass
class Whitening:
    """A fitted projection. ``sums`` are exact where the vectors hold integers."""

    count: int  # distinct vectors
    sums: np.ndarray
    components: np.ndarray  # unit eigenvectors as columns
    variances: np.ndarray  # their eigenvalues, falling
    total_variance: float
    identity_error: float = 0.0  # largest departure of the whitened covariance from the identity

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows less the mean. Its whole part goes first, so that a large mean costs no digits."""
        return centred(rows, self.sums, self.count)

    def project(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.components / np.sqrt(self.variances)


def centred(rows: np.ndarray, sums: np.ndarray, count: int) -> np.ndarray:
    whole = np.round(sums / count).astype(sums.dtype)
    return (rows - whole) - (sums - whole * count) / count


def is_whole(vector: Column) -> Column:
    """Whether a vector is not null and holds only finite numbers."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c.cast("double")) == float("inf")))
    return F.coalesce(~bad, F.lit(False))


def add_up(vectors: DataFrame, statistic: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum a ``statistic`` of blocks of rows over a one-column table of vectors.

    The statistic is a matrix with entries of the SQL type ``kind``. Each task sends
    one total, line by line, and the totals of each line are added up apart.
    """
    schema = f"line long, total array<{kind}>"

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                part = statistic(np.stack(batch.iloc[:, 0].to_numpy()))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"line": np.arange(len(total)), "total": list(total)})

    def add_lines(lines: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": lines["line"].iloc[:1], "total": [np.sum(lines["total"].to_list(), axis=0)]})

    added = vectors.mapInPandas(totals, schema).groupBy("line").applyInPandas(add_lines, schema).toPandas()
    return np.stack(added.sort_values("line")["total"].to_numpy())


def fit(vectors: DataFrame, column: str = "embedding", most: int = 16) -> Whitening | None:
    """Fit up to ``most`` components on the distinct vectors of a table.

    Null vectors and those with null or non-finite entries don't count, nor do those
    of another dimension than most have. Directions without variance give no
    component. Without any vector the result is None. The covariance matrix must fit
    the driver.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    whole = vectors.where(is_whole(F.col(column)) & (F.size(column) > 0)).select(F.col(column).alias("vector"))
    distinct = whole.distinct().checkpoint()
    sizes = distinct.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return None
    size, count = sizes
    distinct = distinct.where(F.size("vector") == size)
    whole_numbers = distinct.schema["vector"].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    sums = add_up(distinct, lambda rows: rows.sum(axis=0, keepdims=True), "long" if whole_numbers else "double")[0]

    def products(rows: np.ndarray) -> np.ndarray:
        apart = centred(rows, sums, count)
        return apart.T @ apart

    covariance = add_up(distinct, products, "double") / count
    variances, components = leading_eigenpairs((covariance + covariance.T) / 2, min(most, size))
    real = variances > NO_VARIANCE * variances[0]
    model = Whitening(count, sums, components[:, real], variances[real], float(np.trace(covariance)))
    if real.any():
        model.identity_error = departure_from_identity(distinct, model)
    return model


def departure_from_identity(distinct: DataFrame, model: Whitening) -> float:
    """Whiten all distinct vectors and compare their covariance with the identity matrix."""
    means = add_up(distinct, lambda rows: model.project(rows).sum(axis=0, keepdims=True), "double")[0] / model.count

    def products(rows: np.ndarray) -> np.ndarray:
        apart = model.project(rows) - means
        return apart.T @ apart

    found = add_up(distinct, products, "double") / model.count
    return float(np.abs(found - np.eye(len(means))).max())


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding", output: str = "whitened") -> DataFrame:
    """Add the whitened vector, an array with one double for each component; all rows and columns stay.

    It is null for vectors that fitting would not count. An existing column named
    like ``output`` is replaced.
    """
    @F.pandas_udf("array<double>")
    def projected(batch: pd.Series) -> pd.Series:
        result = pd.Series([None] * len(batch), index=batch.index, dtype=object)
        known = batch.notna()
        if known.any():
            result[known] = pd.Series(list(model.project(np.stack(batch[known].to_numpy()))), index=batch.index[known])
        return result

    usable = is_whole(F.col(column)) & (F.size(column) == len(model.sums))
    return vectors.withColumn(output, projected(F.when(usable, F.col(column))))
