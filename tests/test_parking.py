"""Parking polls of odd forms, and the hourly load from landed files."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from airlake import schemas
from airlake.plans.parking_ingest import LANDING_SCHEMA, POLL_NAME, hours_without_file, landed_polls, parking_hourly_load_job, parking_landing, parking_landing_job
from airlake.plans.publish import published_tables_job
from airlake.sinks import files
from airlake.sources.files import read_files
from airlake.sources.parking import parking_lots
from airlake.sources.tables import read_table
from airlake.warehouse import warehouse_for


def made_up_poll(request_id, items, minute=0, airport="INT", region="A_1", status=200):
    at = dt.datetime(2024, 6, 1, 0, 0, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
    return request_id, airport, region, at, status, f"<response><body><items>{items}</items></body></response>"


def lot(floor):
    return f"<item><floor>{floor}</floor><parking>5</parking><parkingarea>10</parkingarea><datetm>20240601090000.123</datetm></item>"


def test_items_in_comments_and_cdata_are_no_lots(spark):
    bodies = [
        f"<!-- {lot('old')} -->{lot('real')}<note><![CDATA[{lot('text')}]]></note>",
        lot("<![CDATA[P1 <east> & west]]>"),
        lot("P<!-- 9 -->2"),
        f"<?old {lot('instruction')}?><!---->{lot('P3')}",
    ]
    polls = spark.createDataFrame([made_up_poll(i, b) for i, b in enumerate(bodies)], schemas.PARKING_POLLS)
    rows = {(r.request_id, r.parkingAirportCodeName, r.datetm) for r in parking_lots(polls).collect()}
    assert rows == {(0, "real", 20240601090000), (1, "P1 <east> & west", 20240601090000), (2, "P2", 20240601090000), (3, "P3", 20240601090000)}


def test_first_landed_file_of_each_hour(spark, tmp_path):
    polls = [
        made_up_poll(9, lot("a"), 0, status=503), made_up_poll(8, "", 5), made_up_poll(12, lot("b") * 2, 10), made_up_poll(7, lot("c"), 10),
        made_up_poll(1, lot("d"), 50), made_up_poll(2, lot("e"), 190), made_up_poll(3, lot("f"), 200, region=""),
    ]
    data_dir = str(tmp_path / "in")
    spark.createDataFrame(polls, schemas.PARKING_POLLS).write.parquet(f"{data_dir}/parking_polls.parquet")
    for _ in range(2):
        rows = parking_hourly_load_job(spark, data_dir).collect()
        assert sorted((r.region, r.kst_hour.hour, r.request_id, r.parkingAirportCodeName) for r in rows) == [("", 12, 3, "f"), ("A_1", 9, 7, "c"), ("A_1", 12, 2, "e")]
    gaps = hours_without_file(landed_polls(spark, warehouse_for(spark, data_dir).landing("parking_polls"))).collect()
    assert sorted((r.airport_code, r.region, r.kst_hour.hour) for r in gaps) == [("INT", "A_1", 10), ("INT", "A_1", 11)]


def test_hourly_load_of_whole_table(spark, sf001):
    polls = read_table(spark, sf001, "parking_polls")
    hour_of = {r.request_id: (r.airport_code, r.region, (r.polled_at + dt.timedelta(hours=9)).strftime("%Y%m%d%H")) for r in polls.collect()}
    at = {r.request_id: (r.polled_at, r.request_id) for r in polls.collect()}
    landed = parking_landing(polls).collect()
    first = {}
    for request_id in {r.request_id for r in landed}:
        key = hour_of[request_id]
        first[key] = min(first.get(key, at[request_id]), at[request_id])
    chosen = {request_id for _, request_id in first.values()}
    got = parking_hourly_load_job(spark, sf001)
    assert Counter(map(tuple, got.drop("region", "kst_hour").collect())) == Counter(tuple(r) for r in landed if r.request_id in chosen)
    assert {(r.airport_code, r.region, r.kst_hour.strftime("%Y%m%d%H")) for r in got.collect()} == set(first)


def test_an_airport_without_polls_has_an_empty_table(spark, sf001, tmp_path):
    data_dir = str(tmp_path / "in")
    for name in schemas.TABLES:
        table = read_table(spark, sf001, name)
        (table.filter("airport_code != 'CJU'") if name == "parking_polls" else table).write.parquet(f"{data_dir}/{name}.parquet")
    listed = {r.table_name: r for r in published_tables_job(spark, data_dir, "2024-06-30").collect()}
    lots = listed["raw_data.parking_data_CJU"]
    assert len(listed) == 14 and lots.rows == 0 and spark.table(lots.table_name).columns == lots.column_names == schemas.PARKING_LOT.fieldNames()


@pytest.mark.parametrize("mounted", [True, False])
def test_landed_polls_share_a_folder_per_hour(spark, tmp_path, monkeypatch, mounted):
    if not mounted:  # as in a store that only Spark reaches
        monkeypatch.setattr(files, "mounted_folder", lambda *_: None)
    regions = ["A_1", "서울 +%2F/:*{b}", 'x"=y', ""]
    polls = [made_up_poll(i, lot(f'"P, {i}"\n ') + lot("b"), i, region=r) for i, r in enumerate(regions * 2)]
    data_dir = str(tmp_path / "in")
    spark.createDataFrame(polls, schemas.PARKING_POLLS).write.parquet(f"{data_dir}/parking_polls.parquet")
    folder = warehouse_for(spark, data_dir).landing("parking_polls")
    for _ in range(2):
        rows = parking_landing_job(spark, data_dir)
        listed = landed_polls(spark, folder).collect()
        assert sorted((r.request_id, r.region) for r in listed) == list(enumerate(regions * 2))
        assert {r.file.split("/poll=")[0].split("/")[-1] for r in listed} == {"hour=2024060109"}
        back = read_files(spark, [r.file for r in listed], LANDING_SCHEMA)
        assert Counter(map(tuple, back.select(*rows.columns).collect())) == Counter(map(tuple, rows.collect()))
        named = back.select("request_id", files.name_in_path(F.col("file"), "poll").alias("poll")).distinct().collect()
        assert sorted((r.request_id, re.match(POLL_NAME, r.poll)[2]) for r in named) == list(enumerate(regions * 2))
