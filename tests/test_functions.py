"""Hand-worked cases for the clock, parking and parsing expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airlake.functions import clocks as C
from airlake.functions import parking as P
from airlake.functions.timezones import to_kst
from airlake.operators.filters import hub_fanout
from airlake.schemas import HUBS_RAW


CLOCK_CASES = [
    # STD, ETD, sched-minus-est, minutes, packed diff, band
    (955, 1000, -5.0, 5, 45, "0~10"),
    (1000, 1010, -10.0, 10, 10, "0~10"),
    (1000, 1020, -20.0, 20, 20, "10~20"),
    (1000, 1030, -30.0, 30, 30, "20~30"),
    (1000, 1031, -31.0, 31, 31, "30~"),
    (1000, 950, 10.0, -10, -50, "~0"),
    (2350, 20, 1410.0, -1410, -2330, "~0"),
    (1000, 0, 0.0, -600, -1000, "~0"),
    (2400, 1000, 0.0 + (1440 - 600), None, -1400, "Unknown"),
    (1275, 1300, 795.0 - 780.0, None, 25, "Unknown"),
]


def test_clock_delays(spark):
    df = spark.createDataFrame([(c[0], c[1]) for c in CLOCK_CASES], "STD long, ETD long")
    dm = C.delay_minutes("STD", "ETD")
    got = df.select(
        C.delay_sched_minus_est("STD", "ETD"), dm, C.delay_hhmm_diff("STD", "ETD"), C.delay_category(dm)
    ).collect()
    assert [tuple(r) for r in got] == [c[2:] for c in CLOCK_CASES]


def test_coerce_clock(spark):
    df = spark.createDataFrame([("0605",), ("605.0",), ("",), ("abc",), (None,), ("06:05",), ("NaN",)], "t string")
    assert [r[0] for r in df.select(C.coerce_clock("t")).collect()] == [605, 605, 0, 0, 0, 0, 0]


def test_departure_and_route_times(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 6, 1), 0, "20240601X"), (dt.date(2024, 6, 1), 2400, "20240601X"),
         (dt.date(2024, 6, 1), 1259, "20240631X"), (dt.date(2024, 6, 2), 5, "2024060AX")],
        "d date, etd long, ufid string",
    )
    got = df.select(C.departure_datetime("d", "etd"), C.route_etd("ufid", "etd")).collect()
    assert got[0][0] == dt.datetime(2024, 6, 1, 0, 0)
    assert got[0][1] == dt.datetime(2024, 6, 1, 0, 0)
    assert got[1][0] is None and got[1][1] is None
    assert got[2][0] == dt.datetime(2024, 6, 1, 12, 59) and got[2][1] is None
    assert got[3][0] == dt.datetime(2024, 6, 2, 0, 5) and got[3][1] is None


def test_packed_minutes(spark):
    df = spark.createDataFrame([("202406011230",), ("20240601123000",), ("202406011260",), ("2024060",)], "tm string")
    got = [r[0] for r in df.select(C.packed_minute_ntz("tm")).collect()]
    assert got == [dt.datetime(2024, 6, 1, 12, 30), dt.datetime(2024, 6, 1, 12, 30), None, None]


CONGESTION = [(29, 100, 28, "원활"), (90, 100, 90, "원활"), (181, 200, 90, "혼잡"),
              (95, 100, 95, "혼잡"), (96, 100, 100, "만차"), (5, 0, None, None)]


def test_derived_congestion(spark):
    df = spark.createDataFrame([(o, c) for o, c, _, _ in CONGESTION], "o long, c long")
    d = P.occupancy_percent("o", "c")
    got = df.select(P.congestion_degree(d), P.congestion_label(d)).collect()
    assert [tuple(r) for r in got] == [(deg, lab) for _, _, deg, lab in CONGESTION]


def test_reported_degree(spark):
    df = spark.createDataFrame([("87.5%",), ("100%",), ("5%",), ("120%",), ("%",)], "t string")
    assert [r[0] for r in df.select(P.percent_degree("t")).collect()] == [87, 100, 5, 100, None]
    assert [r[0] for r in df.select(P.percent_degree("t", compat=True)).collect()] == [87, 10, None, 12, None]


def test_snapshot_time_and_slot(spark):
    df = spark.createDataFrame([("2024-06-01", "00:17:19"), ("2024-06-01", None)], "d string, t string")
    got = df.select(P.packed_snapshot_time("d", "t").alias("x")).collect()
    assert [r[0] for r in got] == [20240601001719, None]
    w = spark.createDataFrame([(20240601001719,), (20241301001719,)], "x long").select(P.snapshot_wall_clock("x").alias("w"))
    slots = [r[0] for r in w.select(P.five_minute_slot("w")).collect()]
    assert slots == [dt.datetime(2024, 6, 1, 0, 15), None]


def test_hub_fanout_counts(spark):
    df = spark.createDataFrame(
        [("서울/김포", "제주"), ("제주", "제주"), ("김포", "부산/김해"), (None, "인천")], "BOARDING_KOR string, ARRIVED_KOR string"
    )
    out = hub_fanout(df.withColumn("i", F.monotonically_increasing_id()), HUBS_RAW)
    counts = {}
    for r in out.collect():
        counts[(r.BOARDING_KOR, r.ARRIVED_KOR)] = counts.get((r.BOARDING_KOR, r.ARRIVED_KOR), 0) + 1
    assert counts == {("서울/김포", "제주"): 2, ("제주", "제주"): 1, (None, "인천"): 1}


@pytest.mark.parametrize("session_zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_korean_wall_clock_ignores_session_zone(spark, session_zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.sql("SELECT timestamp'2024-05-31 16:04:00 UTC' AS t")
        assert df.select(to_kst("t")).first()[0] == dt.datetime(2024, 6, 1, 1, 4)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_flight_date_text_is_strict(spark):
    df = spark.createDataFrame([("20240601",), ("20240601X",), ("20240631",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(C.date_text("t")).collect()]
    assert got == [dt.date(2024, 6, 1), None, None, None, None]
