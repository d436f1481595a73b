"""Payload decoders against reference SQL, plus hand-made bodies for each rule."""

import datetime as dt

import pytest

from airshed.plans import ingest, read_sql
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (ingest.decode_current_pollution_query, "current_pollution_readings"),
    (ingest.decode_current_weather_query, "current_weather_readings"),
    (ingest.decode_pollution_history_query, "pollution_history_readings"),
    (ingest.decode_weather_history_query, "weather_history_readings"),
    (ingest.payload_rejects_query, "rejected_payloads"),
]


@pytest.mark.parametrize("query,sql_name", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_decoders_match_reference_sql(spark, request, folder, query, sql_name):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), duckdb_rows(read_sql(sql_name), data_dir))


# Bodies below are made up for the test; they mimic provider responses.
T0 = dt.datetime(2024, 10, 1)
BODIES = [
    (1, "pollution_current", '{"list":[{"dt":1727740800,"main":{"aqi":3},"components":{"pm2_5":5.5}}]}'),
    (2, "pollution_current", '{"list":[{"dt":1727740800,"main":{"aqi":null},"components":{}}]}'),
    (3, "pollution_current", '{"list":[{"dt":1727740800}]}'),
    (4, "pollution_current", '{"list":[]}'),
    (5, "pollution_current", '{"cod":401,"message":"invalid key"}'),
    (6, "pollution_current", '{"list":[{"dt":"soon"}]}'),
    (7, "pollution_history", '{"list":[{"dt":1727740800,"main":{"aqi":1},"components":{"pm10":2}},'
                             '{"dt":1727744400,"main":{},"components":{"pm2_5":null}}]}'),
    (8, "pollution_history", '{"list":[{"dt":1727740800,"main":{"aqi":1},"components":{}},{"dt":1727744400}]}'),
    (9, "weather_current", '{"current_weather":{"time":"2024-10-01T00:15","temperature":7.9}}'),
    (10, "weather_current", '{"current_weather":{"time":"2024-10-01 00:15","temperature":7.9}}'),
    (11, "weather_history", '{"hourly":{"time":["2024-10-01T00:00","2024-10-01T01:00"],'
                            '"temperature_2m":[7.9,-0.4],"relativehumidity_2m":[71,null]}}'),
    (12, "weather_history", '{"hourly":{"time":["2024-10-01T00:00"],"temperature_2m":[1,2],'
                            '"relativehumidity_2m":[3]}}'),
    (13, "weather_history", '{"hourly":{"time":[],"temperature_2m":[],"relativehumidity_2m":[]}}'),
    (14, "weather_history", '{"hourly":{"time":["2024-10-01T00:00"'),
    (15, "air_quality_forecast", '{"list":[]}'),
    (16, "weather_history", '[1, 2]'),
    (17, "weather_current", '\n  {"current_weather":{"time":"2024-10-01T00:15","windspeed":null}}'),
]
