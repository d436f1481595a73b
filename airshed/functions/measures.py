"""Scalar column expressions over measures (all JVM-side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.when(~F.isnan(col), col)


def zero_filled(col: Column) -> Column:
    """NULL or NaN becomes 0.0."""
    return F.coalesce(nan_to_null(col.cast("double")), F.lit(0.0))


def truncated(col: Column) -> Column:
    """Fill NULL/NaN with 0, then truncate toward zero to a 64-bit integer (-1.9 -> -1)."""
    return zero_filled(col).cast("bigint")


def pm_ratio(pm2_5: Column, pm10: Column) -> Column:
    """Fine-to-coarse particle ratio on the truncated integers."""
    return pm2_5.cast("double") / (pm10.cast("double") + F.lit(0.001))


# Temperature bands: (lower, upper] in degrees Celsius and their labels.
TEMPERATURE_BANDS = [(-50, 0, "cold"), (0, 15, "cool"), (15, 25, "mild"), (25, 35, "warm"), (35, 60, "hot")]


def temperature_band(temp: Column) -> Column:
    """Band label on half-open intervals closed on the right; out of range gives 'nan'."""
    expr = None
    for low, high, label in TEMPERATURE_BANDS:
        cond = (temp > F.lit(low)) & (temp <= F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("nan"))


# Daily forecast categories: inclusive upper bound and label; above the last bound is 'Hazardous'.
AQI_CATEGORIES = [(50, "Good"), (100, "Moderate"), (150, "Unhealthy for Sensitive"),
                  (200, "Unhealthy"), (300, "Very Unhealthy")]


def aqi_category(value: Column) -> Column:
    """Category label of a (rounded) daily index value; NULL stays NULL."""
    expr = None
    for bound, label in AQI_CATEGORIES:
        cond = value <= F.lit(float(bound))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(value.isNotNull(), expr.otherwise(F.lit("Hazardous")))


# Daily mean particle concentrations (micrograms per cubic metre) and the index values they stand for.
INDEX_POINTS = [0, 50, 100, 150, 200, 300, 500]
PM2_5_POINTS = [0, 9, 35.4, 55.4, 125.4, 225.4, 325.4]
PM10_POINTS = [0, 54, 154, 254, 354, 424, 604]


def index_on_lines(value: Column, points: list[float], index: list[float] = INDEX_POINTS) -> Column:
    """Index of a concentration on straight lines between ``points``; the last index beyond them."""
    expr = F.when(value.isNull(), F.lit(None).cast("double"))
    for low, high, start, end in zip(points, points[1:], index, index[1:]):
        expr = expr.when(value < F.lit(float(high)), start + (value - F.lit(float(low))) * ((end - start) / (high - low)))
    return expr.otherwise(F.lit(float(index[-1])))


def round_half_even(value: Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals, halves to even on the scaled value."""
    scale = float(10 ** digits)
    return F.rint(value * F.lit(scale)) / F.lit(scale)


def clamp_at_zero(value: Column) -> Column:
    """Floor a prediction at zero, keeping NULL."""
    return F.when(value.isNotNull(), F.greatest(F.lit(0.0), value))


def all_present(df: DataFrame, columns: list[str]) -> Column:
    """True when every listed column is non-NULL and, for floating columns, not NaN."""
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in columns:
        ok = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            ok = ok & ~F.isnan(F.col(c))
        cond = cond & ok
    return cond
