"""Streaming jobs equal their batch forms, across restarts and replayed batches."""

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airshed.plans import features as feat
from airshed.plans import ingest
from airshed.schemas import AIR_READINGS, FEATURE_COLUMNS, WEATHER_READINGS
from airshed.sources.tables import read_table
from airshed.streaming import features as sf
from airshed.streaming.reach import Landing


def _land_files(src: str, folder, order_col: str, parts: int) -> list[str]:
    """Split a table into ``parts`` files in arrival order, with increasing modification times."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[(order_col, "ascending")]))
    os.makedirs(folder, exist_ok=True)
    paths = []
    size = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _drop_last_commit(checkpoint: str) -> None:
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


@pytest.fixture(scope="module")
def landed_payloads(odd_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("payload-landing")
    _land_files(os.path.join(odd_dir, "payloads.parquet"), folder / "all", "fetched_at", 5)
    return folder / "all"


def test_live_stream_equals_batch_live_ingest(spark, odd_dir, tmp_path):
    files = _land_files(os.path.join(odd_dir, "payloads.parquet"), tmp_path / "staging", "fetched_at", 4)
    source = tmp_path / "landing"
    source.mkdir()
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    for i, path in enumerate(files):
        os.link(path, source / os.path.basename(path))
        sf.live_stream(spark, str(source), out, cp)
        if i == 1:
            _drop_last_commit(cp)
    got = sf.stored_stream_features(spark, f"{out}/features", ["payload_id", "weather_payload_id", *FEATURE_COLUMNS])
    _same(got, ingest.live_rows(read_table(spark, odd_dir, "payloads")))


def test_feature_stream_equals_batch_build_with_late_rows(spark, odd_dir, tmp_path):
    air = _land_files(os.path.join(odd_dir, "air_readings.parquet"), tmp_path / "air_staging", "ingested_at", 4)
    wx = _land_files(os.path.join(odd_dir, "weather_readings.parquet"), tmp_path / "wx_staging", "ingested_at", 4)
    air_src, wx_src = tmp_path / "air", tmp_path / "wx"
    air_src.mkdir()
    wx_src.mkdir()
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    for i, (a, w) in enumerate(zip(air, wx)):
        os.link(a, air_src / os.path.basename(a))
        os.link(w, wx_src / os.path.basename(w))
        sf.ingest_stream(spark, str(air_src), str(wx_src), out, cp)
        if i == 2:
            _drop_last_commit(cp)
    got = sf.stored_stream_features(spark, f"{out}/features", ["reading_id", *FEATURE_COLUMNS])
    expected = feat.build_features(feat.pollution_series(spark, odd_dir), feat.weather_series(spark, odd_dir))
    _same(got, expected)


def test_append_only_stream_writes_each_reading_once(spark, odd_dir, tmp_path):
    air = _land_files(os.path.join(odd_dir, "air_readings.parquet"), tmp_path / "air", "ingested_at", 3)
    wx = _land_files(os.path.join(odd_dir, "weather_readings.parquet"), tmp_path / "wx", "ingested_at", 3)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    sf.append_only_stream(spark, str(tmp_path / "air"), str(tmp_path / "wx"), out, cp)
    _drop_last_commit(cp)
    sf.append_only_stream(spark, str(tmp_path / "air"), str(tmp_path / "wx"), out, cp)
    got = sf.stored_stream_features(spark, f"{out}/features", ["reading_id", *FEATURE_COLUMNS])
    _same(got.select("reading_id"), read_table(spark, odd_dir, "air_readings").select("reading_id"))
    assert len(air) == len(wx) == 3
    assert got.filter(F.col("aqi_12h_avg").isNull()).count() == 0


def _write_readings(spark, folder, name, rows, schema):
    """One landed file with hourly made-up readings."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder / name))


def _files_by_part(table) -> dict[str, set[str]]:
    return {str(part.relative_to(table)): {f.name for f in part.glob("*.parquet")} for part in table.glob("date=*/slot=*")}


def test_late_reading_rewrites_only_the_days_around_it(spark, tmp_path):
    start = dt.datetime(2024, 3, 1)
    air_schema = "reading_id long, city string, timestamp timestamp_ntz, aqi long, pm2_5 double, pm10 double, ingested_at timestamp_ntz"
    wx_schema = ("reading_id long, city string, timestamp timestamp_ntz, temperature double, humidity double, "
                 "windspeed double, ingested_at timestamp_ntz")

    def air(i, city, hours, aqi=2):
        return i, city, start + dt.timedelta(hours=hours), aqi, 5.0, 9.0, start

    def weather(i, city, hours):
        return i, city, start + dt.timedelta(hours=hours), 10.0 + i % 7, 50.0, 3.0, start

    hours, cities = range(0, 24 * 12), ["a", "b"]
    _write_readings(spark, tmp_path, "air", [air(2 * h + k, c, h, 1 + h % 5) for h in hours for k, c in enumerate(cities)], air_schema)
    _write_readings(spark, tmp_path, "wx", [weather(2 * h + k, c, h) for h in hours[::6] for k, c in enumerate(cities)], wx_schema)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    sf.ingest_stream(spark, str(tmp_path / "air"), str(tmp_path / "wx"), out, cp, None)
    before = _files_by_part(tmp_path / "out" / "features")

    # At 20:30 on day 3 only three readings follow on the day, so the trends of day 4 change too.
    _write_readings(spark, tmp_path, "air", [air(9001, "a", 3 * 24 + 20.5, 5)], air_schema)
    # At 7:00 on day 8 both neighbours in time lie on the same day.
    _write_readings(spark, tmp_path, "wx", [weather(9002, "a", 8 * 24 + 7)], wx_schema)
    sf.ingest_stream(spark, str(tmp_path / "air"), str(tmp_path / "wx"), out, cp, None)
    after = _files_by_part(tmp_path / "out" / "features")
    changed = {part.split("/")[0] for part in after if after[part] != before.get(part)}
    assert changed == {"date=2024-03-04", "date=2024-03-05", "date=2024-03-09"}
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached

    got = sf.stored_stream_features(spark, f"{out}/features", ["reading_id", *FEATURE_COLUMNS])
    _same(got, feat.build_features(spark.read.parquet(str(tmp_path / "air")).select(*sf.AIR_COLS),
                                   spark.read.parquet(str(tmp_path / "wx")).select(*sf.WEATHER_COLS)))
    landing_area = Landing(spark, f"{out}/raw", sf._schema(AIR_READINGS, sf.AIR_COLS), sf._schema(WEATHER_READINGS, sf.WEATHER_COLS))
    late_day = spark.createDataFrame([("a", dt.date(2024, 3, 9))], "city string, date date")
    for rows in landing_area.history_for(late_day, sf.CONTEXT_ROWS)[:2]:
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [" in plan and "date#" in plan.split("PartitionFilters: [")[1].split("]")[0]
        assert {row[0].day for row in rows.select("date").distinct().collect()} <= {8, 9, 10}
