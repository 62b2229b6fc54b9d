"""Raw tables from landed files, and tables under their published names."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from airlake import schemas
from airlake.plans import landed as LD
from airlake.plans.flight_ingest import FIELDS, flight_landing, raw_flight_rows, raw_flights_job
from airlake.plans.parking_ingest import raw_parking
from airlake.plans.publish import published_tables_job
from airlake.plans.weather_ingest import landed_weather_day, raw_weather, weather_day_load_job
from airlake.sources.tables import read_table
from airlake.warehouse import warehouse_for


def counted(df, *columns):
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_reload_gives_the_raw_tables(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    pages, pulls, polls = (read_table(spark, data_dir, t) for t in ("flight_pages", "weather_pulls", "parking_polls"))
    report = LD.landing_reload_job(spark, data_dir).collect()
    LD.reload_raw_tables(LD.read_landed(spark, data_dir), f"{tmp_path}/again")
    reloaded = {feed: spark.read.parquet(f"{tmp_path}/again/raw_data/{feed}") for feed in LD.FEEDS}
    names = schemas.RAW_FLIGHTS.fieldNames()
    assert counted(reloaded["flights"], *names) == counted(raw_flight_rows(pages), *names)
    assert counted(reloaded["weather"], *schemas.RAW_WEATHER.fieldNames()) == counted(raw_weather(pulls))
    keys = ["airportKor", "parkingAirportCodeName", "datetm"]
    assert counted(reloaded["parking"], *keys) == counted(raw_parking(polls), *keys)
    for feed in LD.FEEDS:
        assert sum(r.raw_rows for r in report if r.feed == feed) == reloaded[feed].count()
    assert sum(r.landed_rows for r in report if r.feed == "flights") == flight_landing(pages).count()


def made_up_pages(spark, days):
    """A complete crawl per day: one record whose text is hard on files, then the empty page."""
    remark = 'delayed, "fog"\nnew line \\ end '
    rows = []
    for k, (day, region) in enumerate(days):
        record = dict.fromkeys(FIELDS, "x") | {"BOARDING_KOR": "제주", "ARRIVED_KOR": "인천", "RMK_KOR": remark, "STD": "0605", "ETD": "605.0", "FLIGHT_DATE": day}
        for page, data in ((1, [record]), (2, [])):
            rows.append((10 * k + page, k, region, day, page, 50, dt.datetime(2024, 6, 9), 200, json.dumps({"data": data})))
    return spark.createDataFrame(rows, schemas.FLIGHT_PAGES)


def test_daily_load_replaces_one_day(spark, sf001, tmp_path):
    data_dir = str(tmp_path / "in")
    for name in ("weather_pulls", "parking_polls"):
        read_table(spark, sf001, name).write.parquet(f"{data_dir}/{name}.parquet")
    made_up_pages(spark, [("20240601", "A"), ("20240601", "B"), ("20240602", "A")]).write.parquet(f"{data_dir}/flight_pages.parquet")
    raw_flights_job(spark, data_dir)
    table = warehouse_for(spark, data_dir).raw("flight_data")
    before = counted(spark.read.parquet(table))
    for _ in range(2):
        report = {(r.feed, r.source): r.rows for r in LD.daily_raw_load_job(spark, data_dir, "20240601").collect()}
        assert report["flights", "A"] == report["flights", "B"] == 2 and len(report) == 8
        assert counted(spark.read.parquet(table)) == before
    want = raw_weather(read_table(spark, data_dir, "weather_pulls")).filter("TM like '20240601%'")
    assert counted(want, "S") == Counter({(s,): report["weather", str(s)] for s in schemas.HUB_STATIONS if report["weather", str(s)]})
    lots = raw_parking(read_table(spark, data_dir, "parking_polls")).filter(F.col("datetm").cast("string").startswith("20240601"))
    assert sum(n for (feed, _), n in report.items() if feed == "parking") == lots.count() > 0
    latest = {(r.feed, r.source): (r.run_date, r.rows) for r in LD.daily_raw_load_job(spark, data_dir).collect()}
    assert latest["flights", "A"] == (dt.date(2024, 6, 2), 2) and ("flights", "B") not in latest


def test_weather_of_a_day_comes_from_its_hours_alone(spark, sf01):
    pulls = read_table(spark, sf01, "weather_pulls")
    weather_day_load_job(spark, sf01)
    folder = warehouse_for(spark, sf01).landing("weather")
    days = [r[0] for r in raw_weather(pulls).select(F.substring("TM", 1, 8)).distinct().collect()]
    for day in days:
        got = landed_weather_day(spark, folder, dt.datetime.strptime(day, "%Y%m%d").date())
        assert counted(got) == counted(raw_weather(pulls).filter(F.substring("TM", 1, 8) == day))
        assert len(got.inputFiles()) <= 25
    assert len(days) > 1


def test_tables_have_their_names(spark, sf001):
    for _ in range(2):
        listed = {r.table_name: r for r in published_tables_job(spark, sf001, "2024-06-30").collect()}
        assert len(listed) == 14
        for name, row in listed.items():
            assert spark.table(name).columns == row.column_names and spark.table(name).count() == row.rows
    lots = [spark.table(f"raw_data.parking_data_{code}") for code in ("GMP", "CJU", "INT")]
    assert counted(lots[0].unionAll(lots[1]).unionAll(lots[2])) == counted(raw_parking(read_table(spark, sf001, "parking_polls")))
