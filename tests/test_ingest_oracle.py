"""Ingest, route and plan queries against DuckDB over the same tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from airlake.plans import flight_ingest as FI
from airlake.plans import parking_ingest as PI
from airlake.plans import routes as R
from airlake.plans import weather_ingest as WI
from airlake.sources import json_pages as J
from tests.oracle import assert_same_rows, duck

CASES = [
    ("json_records", FI.json_records_job, FI.JSON_RECORDS_SQL),
    ("hub_fanout", FI.hub_fanout_job, FI.HUB_FANOUT_SQL),
    ("flight_crawl_status", FI.flight_crawl_status_job, FI.FLIGHT_CRAWL_STATUS_SQL),
    ("flight_landing", FI.flight_landing_job, FI.FLIGHT_LANDING_SQL),
    ("raw_flights", FI.raw_flights_job, FI.RAW_FLIGHTS_SQL),
    ("framed_text_records", WI.framed_text_records_job, WI.FRAMED_TEXT_RECORDS_SQL),
    ("weather_landing", WI.weather_landing_job, WI.WEATHER_LANDING_SQL),
    ("raw_weather", WI.raw_weather_job, WI.RAW_WEATHER_SQL),
    ("weather_request_plan", WI.weather_request_plan_job, WI.WEATHER_REQUEST_PLAN_SQL),
    ("weather_pull_gaps", WI.weather_pull_gaps_job, WI.WEATHER_PULL_GAPS_SQL),
    ("first_poll_per_hour", PI.first_poll_per_hour_job, PI.FIRST_POLL_PER_HOUR_SQL),
    ("unmatched_cities", R.unmatched_cities_job, R.UNMATCHED_CITIES_SQL),
    ("flight_map", R.flight_map_job, R.FLIGHT_MAP_SQL),
]


@pytest.mark.parametrize("data", ["sf01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, request, data, name, job, sql):
    data_dir = request.getfixturevalue(data)
    n = assert_same_rows(job(spark, data_dir), duck(data_dir), sql)
    if data == "sf01":
        assert n > 0


def test_json_records_can_be_written(spark, sf001, tmp_path):
    records = FI.json_records_job(spark, sf001)
    records.write.parquet(f"{tmp_path}/records")
    written = pq.read_table(f"{tmp_path}/records")
    assert written.column_names == J.JSON_RECORD_COLUMNS and written.num_rows == records.count() > 0
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
