"""The feature table: an append-only, date-partitioned Parquet table.

Appends add files. Replacing rows writes a new version of the table to a folder of its
own. Jobs that change a table commit to its manifest (``versions``), which readers
follow, so they see a whole table at any time and nothing stored is deleted.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.operators.partitioning import spread_by_key
from airshed.operators.series import (
    DEFAULT_ROWS_PER_BUCKET, assign_buckets, bounded_broadcast, nearest_asof_bucketed, trend_context, with_context,
)
from airshed.plans import features as feat
from airshed.plans import read_sql
from airshed.plans.versions import VersionedTable
from airshed.schemas import AQI_FEATURES, FEATURE_COLUMNS
from airshed.session import ensure_checkpoint_dir, new_run_dir
from airshed.sources.tables import clean_doubles, read_table, table_path

STORE_COLUMNS = ["_id", *FEATURE_COLUMNS]


def _new_key_rows_sql() -> str:
    return (
        "-- Freshly built feature rows for (city, timestamp) pairs the stored table lacks,\n"
        "-- one per pair: the smallest reading_id, of its copies the smallest trends.\n"
        f"SELECT * FROM ({read_sql('feature_rows')}) b\n"
        "WHERE NOT EXISTS (SELECT 1 FROM aqi_features f WHERE f.city = b.city AND f.timestamp = b.timestamp)\n"
        "QUALIFY row_number() OVER (PARTITION BY city, timestamp\n"
        "  ORDER BY reading_id, aqi_change, aqi_3h_avg, aqi_12h_avg) = 1\n")


NEW_KEY_ROWS_SQL = _new_key_rows_sql()


def record_ids(df: DataFrame, written_at: dt.datetime | None = None) -> DataFrame:
    """Add ``_id``: 8 hex digits of the write time (epoch seconds), so ids sort by it, then 16
    hex digits that no other row of this write has, copies of a reading included.

    ``df`` must be written or checkpointed rows: a task that runs again then gives the same ids.
    """
    written_at = written_at or dt.datetime.now(dt.timezone.utc)
    number = F.monotonically_increasing_id().bitwiseXOR(F.lit(secrets.randbits(63)))
    return df.withColumn("_id", F.concat(F.lit(f"{int(written_at.timestamp()):08x}"),
                                         F.lower(F.lpad(F.hex(number), 16, "0"))))


def append_features(df: DataFrame, path: str) -> None:
    """Append stored-schema rows (``_id`` + 17 columns), partitioned by date.

    Rows are first grouped by date (a busy date split into slices), so each
    date partition receives a few files rather than one per input task.
    """
    rows = df.select(*STORE_COLUMNS).withColumn("date", F.to_date("timestamp"))
    spread_by_key(rows, ["date"]).write.mode("append").partitionBy("date").parquet(path)


def read_features(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read a feature table spread over one or more locations (``_id`` + 17 columns)."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    parts = [spark.read.schema(AQI_FEATURES).parquet(p).select(*STORE_COLUMNS) for p in paths]
    df = parts[0]
    for part in parts[1:]:
        df = df.unionByName(part)
    return clean_doubles(df)


def replace_cities(stored: DataFrame, rows: DataFrame, affected: DataFrame, new_path: str) -> None:
    """Write to ``new_path`` a version of the ``stored`` table that holds ``rows`` in place of every
    row of the ``affected`` cities (one ``city`` column); other cities' rows stay as they are."""
    kept = stored.join(bounded_broadcast(affected.select("city").distinct()), "city", "left_anti")
    append_features(kept.select(*STORE_COLUMNS).unionByName(rows.select(*STORE_COLUMNS)), new_path)


# Store maintenance --------------------------------------------------------------

def stored_duplicates(raw: DataFrame) -> DataFrame:
    """(city, timestamp) pairs stored more than once: rows, distinct versions over the
    17 feature columns (NULL equals NULL, NaN equals NaN) and the newest record id."""
    versions = F.count_distinct(F.struct(*FEATURE_COLUMNS))
    return (raw.groupBy("city", "timestamp")
            .agg(F.count(F.lit(1)).alias("n_rows"), versions.alias("n_versions"), F.max("_id").alias("newest_id"))
            .filter(F.col("n_rows") > 1))


def latest_per_key(raw: DataFrame) -> DataFrame:
    """One stored row per (city, timestamp): the one with the greatest record id."""
    w = Window.partitionBy("city", "timestamp").orderBy(F.col("_id").desc())
    return raw.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def rows_for_new_keys(new_rows: DataFrame, stored: DataFrame, order_col: str = "reading_id") -> DataFrame:
    """Fresh rows whose (city, timestamp) the store lacks, one per pair: the smallest
    ``order_col``, and of its copies the one with the smallest trends, whatever the partitioning."""
    fresh = new_rows.join(stored.select("city", "timestamp"), ["city", "timestamp"], "left_anti")
    w = Window.partitionBy("city", "timestamp").orderBy(
        order_col, "aqi_change", "aqi_3h_avg", "aqi_12h_avg")
    picked = fresh.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1)
    return picked.select(*new_rows.columns)


def merge_new_keys(new_rows: DataFrame, stored: DataFrame, write_path: str,
                   order_col: str = "reading_id") -> DataFrame:
    """Idempotent append: write to ``write_path`` the fresh rows whose (city, timestamp)
    ``stored`` lacks (one per pair); return them. A rerun over the grown table adds nothing."""
    ensure_checkpoint_dir(new_rows.sparkSession)
    rows = rows_for_new_keys(new_rows, stored, order_col).checkpoint(eager=True)
    append_features(record_ids(rows), write_path)
    return rows


def read_current(table: VersionedTable) -> DataFrame:
    """The rows that the table's manifest names (``_id`` + 17 columns)."""
    return read_features(table.spark, table.folders())


def merge_into(table: VersionedTable, new_rows: DataFrame, job: str) -> DataFrame:
    """Append to a table the fresh rows whose (city, timestamp) it lacks, as one commit; return them.

    Neither the same job nor another one with the same rows adds anything again.
    """
    ensure_checkpoint_dir(new_rows.sparkSession)
    rows = rows_for_new_keys(new_rows, read_current(table)).checkpoint(eager=True)
    if not rows.isEmpty():
        table.commit(job, lambda folder: append_features(record_ids(rows), folder))
    return rows


def repair_features(stored: DataFrame, weather: DataFrame, rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The stored rows without rerun duplicates, with measured humidity and all derived columns anew.

    Of each (city, timestamp) the row written last stays. Its humidity, which live polls
    fill with wind speed, becomes that of the nearest weather reading if that has one.
    Missing measures become 0. Repairing repaired rows changes nothing.
    """
    kept = latest_per_key(clean_doubles(stored)).select("_id", "city", "timestamp", "aqi", "pm2_5", "pm10", "temperature", "humidity")
    (left, right), split = assign_buckets([kept, weather], feat.KEYS, "timestamp", rows_per_bucket, ["timestamp", "timestamp"])
    if split:
        left = with_context(left, feat.KEYS, "timestamp", ["_id"], trend_context(feat.TREND_MEANS))
    pairs = nearest_asof_bucketed(left, right, feat.KEYS, "timestamp", ["reading_id"], {"measured": "humidity"}, split,
                                  keep_bucket=True)
    measured = pairs.withColumn("humidity", F.coalesce("measured", "humidity")).drop("measured")
    return feat.features_from_pairs(measured, ["_id"], bucketed=split).select(*STORE_COLUMNS)


def feature_store_repair_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored feature table by its repaired rows, and return them as stored."""
    table = VersionedTable(spark, f"{new_run_dir(spark, 'repair')}/aqi_features")
    table.adopt("earlier rows", table_path(data_dir, "aqi_features"))
    rows = repair_features(read_table(spark, data_dir, "aqi_features"), feat.weather_series(spark, data_dir))
    table.commit("repair", lambda folder: append_features(rows, folder), replace=True)
    return read_current(table)


def feature_merge_new_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from the readings and append those whose (city, timestamp) is new."""
    built = feat.build_features(feat.pollution_series(spark, data_dir), feat.weather_series(spark, data_dir))
    table = VersionedTable(spark, f"{new_run_dir(spark, 'merge')}/aqi_features")
    table.adopt("earlier rows", table_path(data_dir, "aqi_features"))
    return merge_into(table, built, "readings")


def feature_store_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs the stored feature table holds more than once."""
    return stored_duplicates(read_table(spark, data_dir, "aqi_features"))


def feature_store_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature table with one row per (city, timestamp), the latest written."""
    return latest_per_key(read_table(spark, data_dir, "aqi_features"))
