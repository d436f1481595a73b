"""Read the project's tables with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.measures import nan_to_null
from airshed.schemas import AQI_FEATURES, FEATURE_COLUMNS, TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table (``<data_dir>/<name>.parquet``) with its fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def clean_doubles(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every double column, so missing is missing."""
    return df.select(*[
        nan_to_null(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "double" else F.col(f.name)
        for f in df.schema.fields
    ])


def feature_scan(spark: SparkSession, features_path: str, keep_id: bool = False) -> DataFrame:
    """Full, unordered scan of a stored feature table.

    Rerun duplicates are kept; NaN in double columns becomes NULL; the store's
    record id is dropped unless ``keep_id`` is set.
    """
    df = clean_doubles(spark.read.schema(AQI_FEATURES).parquet(features_path))
    cols = (["_id"] if keep_id else []) + FEATURE_COLUMNS
    return df.select(*cols)


def feature_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature table of ``data_dir`` without its record id."""
    return feature_scan(spark, table_path(data_dir, "aqi_features"))
