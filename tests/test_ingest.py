"""Ingest jobs: backfill window, local time, backfill and live features, landing."""

import duckdb
import pytest
from pyspark.sql import functions as F

from airshed.plans import ingest, read_sql
from airshed.schemas import FEATURE_COLUMNS
from airshed.sources.tables import read_table
from tests.compare import TABLES, assert_same_rows, duckdb_rows

CASES = [
    (ingest.backfill_window_query, "backfill_window_rows"),
    (ingest.epoch_local_time_query, "local_reading_times"),
]


@pytest.mark.parametrize("query,sql_name", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, query, sql_name):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), duckdb_rows(read_sql(sql_name), data_dir))


def _decoded_as_readings(data_dir: str, pollution_sql: str, weather_sql: str, where_pol: str, where_wx: str):
    """DuckDB session whose air/weather reading views are decoded payload rows,
    with reading_id = payload_id * 100000 + pos (same order as (payload_id, pos))."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    con.execute(f"CREATE TABLE pol AS SELECT * FROM ({pollution_sql}) WHERE {where_pol}")
    con.execute(f"CREATE TABLE wx AS SELECT * FROM ({weather_sql}) WHERE {where_wx}")
    for table in ("pol", "wx"):
        if "pos" not in [r[0] for r in con.execute(f"DESCRIBE {table}").fetchall()]:
            con.execute(f"ALTER TABLE {table} ADD COLUMN pos INTEGER DEFAULT 0")
    con.execute("CREATE TABLE pol2 AS SELECT *, dense_rank() OVER (ORDER BY payload_id) * 100000 + pos AS rid "
                "FROM pol WHERE city IN (SELECT city FROM wx)")
    con.execute("CREATE TABLE wx2 AS SELECT *, dense_rank() OVER (ORDER BY payload_id) * 100000 + pos AS rid FROM wx")
    return con


def test_backfill_rows_equal_feature_sql_over_decoded_history(spark, odd_dir):
    con = _decoded_as_readings(
        odd_dir, read_sql("pollution_history_readings"), read_sql("weather_history_readings"),
        "timestamp BETWEEN TIMESTAMP '2024-10-01' AND TIMESTAMP '2024-12-30'",
        "CAST(timestamp AS DATE) BETWEEN DATE '2024-10-01' AND DATE '2024-12-30'")
    con.execute("CREATE OR REPLACE VIEW air_readings AS SELECT rid AS reading_id, "
                "city, timestamp, aqi, pm2_5, pm10 FROM pol2")
    con.execute("CREATE OR REPLACE VIEW weather_readings AS SELECT rid AS reading_id, "
                "city, timestamp, temperature, humidity FROM wx2")
    cols = ", ".join(f"f.{c}" for c in FEATURE_COLUMNS)
    expected = con.execute(f"SELECT p.payload_id, p.pos, {cols} FROM ({read_sql('feature_rows')}) f "
                           "JOIN pol2 p ON f.reading_id = p.rid").df()
    verdicts = ingest.pl.decode_payloads(read_table(spark, odd_dir, "payloads"))
    for rows_per_bucket in (None, 25):
        got = ingest.backfill_rows(verdicts, rows_per_bucket=rows_per_bucket)
        assert_same_rows(got, expected)


def test_live_rows_equal_history_free_features(spark, odd_dir):
    con = _decoded_as_readings(odd_dir, read_sql("current_pollution_readings"),
                               read_sql("current_weather_readings"), "TRUE", "TRUE")
    con.execute("CREATE OR REPLACE VIEW air_readings AS SELECT payload_id AS reading_id, "
                "city, timestamp, aqi, pm2_5, pm10 FROM pol2")
    con.execute("CREATE OR REPLACE VIEW weather_readings AS SELECT payload_id AS reading_id, "
                "city, timestamp, temperature, humidity FROM wx2")
    expected = con.execute(read_sql("feature_rows")).df()
    expected["aqi_change"] = 0.0
    expected["aqi_3h_avg"] = expected["aqi"].astype(float)
    expected["aqi_12h_avg"] = expected["aqi"].astype(float)
    expected = expected.rename(columns={"reading_id": "payload_id"})
    got = ingest.live_rows(read_table(spark, odd_dir, "payloads")).drop("weather_payload_id")
    assert_same_rows(got, expected[["payload_id", *FEATURE_COLUMNS]])


def test_landing_report_law(spark, odd_dir, tmp_path):
    report = ingest.land_payloads(read_table(spark, odd_dir, "payloads"), str(tmp_path / "landing"))
    assert report.count() == read_table(spark, odd_dir, "payloads").count()
    assert report.filter((F.col("rows_out") == 0) != F.col("reason").isNotNull()).count() == 0
    written = (spark.read.parquet(str(tmp_path / "landing" / "pollution")).count()
               + spark.read.parquet(str(tmp_path / "landing" / "weather")).count())
    assert report.agg(F.sum("rows_out")).first()[0] == written
    quarantine = spark.read.parquet(str(tmp_path / "landing" / "quarantine"))
    assert quarantine.count() == report.filter(F.col("reason").isNotNull()).count()


def test_late_rebuild_replaces_only_affected_cities(spark, odd_dir, tmp_path):
    from airshed.plans import features as feat
    from airshed.plans.store import read_features
    pollution = read_table(spark, odd_dir, "air_readings")
    weather = feat.weather_series(spark, odd_dir)
    affected = [r.city for r in ingest.late_cities(pollution, weather, ingest.DEFAULT_CUTOFF).collect()]
    base = read_table(spark, odd_dir, "aqi_features")
    # A row on a date that no rebuilt and no other row has must go as well.
    lone = base.limit(1).withColumns({"city": F.lit(affected[0]), "timestamp": F.lit("1999-01-01").cast("timestamp_ntz")})
    table = str(tmp_path / "aqi_features")
    rows = ingest.rebuild_late_cities(spark, pollution, weather, base.unionByName(lone), table)
    assert_same_rows(rows, duckdb_rows(ingest.LATE_CITY_FEATURES_SQL, odd_dir))
    after = read_features(spark, table)
    kept, others = (df.filter(~F.col("city").isin(*affected)).drop("humidity") for df in (after, base))
    assert kept.exceptAll(others).count() == 0 and kept.count() == others.count()
    rebuilt = after.filter(F.col("city").isin(*affected))
    assert rebuilt.count() == rows.count() == rebuilt.select("_id").distinct().count()


def test_jobs_write_what_they_return(spark, odd_dir, tmp_path):
    from airshed.plans.store import read_features
    payloads = read_table(spark, odd_dir, "payloads")
    rejects = ingest.quarantine(payloads, str(tmp_path / "rejects"))
    assert_same_rows(spark.read.parquet(str(tmp_path / "rejects")), duckdb_rows(read_sql("rejected_payloads"), odd_dir))
    history = ingest.backfill(payloads, str(tmp_path / "history"), str(tmp_path / "quarantine"))
    live = ingest.live_ingest(payloads, str(tmp_path / "live"))
    for rows, name in ((history, "history"), (live, "live")):
        stored = read_features(spark, str(tmp_path / name))
        assert_same_rows(stored.select(*FEATURE_COLUMNS), rows.select(*FEATURE_COLUMNS).toPandas())
        assert stored.select("_id").distinct().count() == rows.count() > 0
    of_history = rejects.filter(F.col("kind").isin("pollution_history", "weather_history"))
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == of_history.count()


def test_merge_new_keys_is_idempotent(spark, odd_dir, tmp_path):
    from airshed.plans import features as feat
    from airshed.plans.store import NEW_KEY_ROWS_SQL, merge_new_keys, read_features
    from airshed.sources.tables import table_path
    built = feat.build_features(feat.pollution_series(spark, odd_dir), feat.weather_series(spark, odd_dir))
    target = str(tmp_path / "new_rows")
    base = table_path(odd_dir, "aqi_features")
    first = merge_new_keys(built, read_features(spark, base), target)
    assert_same_rows(first, duckdb_rows(NEW_KEY_ROWS_SQL, odd_dir))
    second = merge_new_keys(built, read_features(spark, [base, target]), target)
    assert second.count() == 0
