"""Operations reports, delay risk and the log of full lots, against plain computations and hand-worked rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from airlake import schemas
from airlake.functions.parking import FULL
from airlake.plans import operations as O
from airlake.plans.delay_risk import FEATURES, delay_risk_job, fit_delay_model, score_flights
from airlake.plans.parking_ingest import raw_parking
from airlake.sources.tables import read_table
from airlake.streaming.full_lots import full_spells, runs_of_days


def real_time(datetm: int | None) -> dt.datetime | None:
    try:
        return dt.datetime.strptime(str(datetm), "%Y%m%d%H%M%S") if len(str(datetm)) == 14 else None
    except ValueError:
        return None


def lots_by_time(rows):
    """Labelled snapshots of each lot in order of time."""
    out = defaultdict(list)
    for r in rows:
        if r.parkingCongestion is not None and real_time(r.datetm):
            out[r.airportKor, r.parkingAirportCodeName].append((real_time(r.datetm), r.parkingCongestion == FULL))
    return {lot: sorted(taken) for lot, taken in out.items()}


def test_parking_peak_hours(spark, odd):
    lots = raw_parking(read_table(spark, odd, "parking_polls"))
    want = []
    for lot, taken in lots_by_time(lots.collect()).items():
        hours = defaultdict(list)
        for t, full in taken:
            hours[t.isoweekday(), t.hour].append(full)
        shares = {h: sum(f) / len(f) for h, f in hours.items() if any(f)}
        want += [(*lot, *h, len(hours[h]), sum(hours[h]), s, 1 + sum(o > s for o in shares.values())) for h, s in shares.items()]
    assert sorted(map(tuple, O.parking_peak_hours(lots).collect()), key=repr) == sorted(want, key=repr) and want


def test_full_spells(spark, odd):
    lots = raw_parking(read_table(spark, odd, "parking_polls"))
    want = []
    for lot, taken in lots_by_time(lots.collect()).items():
        spell = []
        for t, full in [*taken, (None, False)]:
            if full:
                spell.append(t)
            elif spell:
                want.append((*lot, spell[0], spell[-1], t, len(spell)))
                spell = []
    assert sorted(map(tuple, full_spells(runs_of_days(lots)).collect()), key=repr) == sorted(want, key=repr)
    assert any(w[2].date() != w[3].date() for w in want)  # some spells go on past midnight


DAY = dt.date(2024, 6, 1)


def flight(ufid, std, etd, **other):
    row = dict.fromkeys(schemas.FLIGHT_RECORDS.fieldNames()) | {"UFID": ufid, "STD": std, "ETD": etd, "FLIGHT_DATE": DAY, "AIRPORT": "GMP", "IO": "O", "AIRLINE_KOREAN": "가항공"}
    return tuple((row | other).values())


def test_airport_hourly_overview(spark):
    flights = spark.createDataFrame([
        flight("a", 605, 640), flight("a", 605, 610), flight("b", 659, 0), flight("c", 600, 615), flight("d", 0, 700), flight("e", 2460, 700),
        flight("f", 700, 800, AIRPORT="XXX"), flight("g", 700, 800, FLIGHT_DATE=None), flight(None, 700, 800),
    ], schemas.FLIGHT_RECORDS)
    seen = lambda s, tm, ta, rain: (s, tm, *(None if m not in ("TA", "RN") else {"TA": ta, "RN": rain}[m] for m in schemas.WEATHER_MEASURES))
    weather = spark.createDataFrame([
        seen(110, "202406010600", 100.0, 0.0), seen(110, "202406010600", 100.0, 0.0), seen(110, "20240601065900", 200.0, -999.0),
        seen(110, "202406010800", None, -999.0), seen(110, "2024060199", 9.0, 9.0), seen(999, "202406010600", 9.0, 9.0),
    ], schemas.WEATHER_OBS)
    stations = spark.createDataFrame([(110, "김포공항", "GMP"), (113, "인천공항", "ICN")], schemas.STATION_AIRPORTS)
    item = "<item><floor>{}</floor><parking>{}</parking><parkingarea>{}</parkingarea><datetm>{}.000</datetm></item>".format
    body = f"<response><body><items>{item('A', 30, 100, 20240601061500)}{item('B', 60, 200, 20240601061500)}{item('C', 5, 0, 20240601061500)}{item('D', 5, 9, 20240601069900)}</items></body></response>"
    polls = spark.createDataFrame([(1, "INT", "R0", dt.datetime(2024, 6, 1), 200, body)], schemas.PARKING_POLLS)
    got = sorted(map(tuple, O.airport_hourly_overview(flights, weather, stations, polls).collect()))
    six = dt.datetime(2024, 6, 1, 6)
    assert got == [("GMP", six, 3, 1, 15.0, None, 0.0, None), ("ICN", six, 0, 0, None, None, None, 0.3)]


def test_schedule_adherence(spark):
    plan = [("20240601", "가항공", "김포", "부산", "0605"), ("20240601", "가항공", "김포", "부산", "06:05"), ("20240601", None, "김포", "부산", "0605"), ("20240601", "가항공", " 김포", "부산", "0605")]
    schedule = spark.createDataFrame(plan + plan[:1], "sch_date string, airlineKorean string, startcity string, arrivalcity string, domesticStartTime string")
    route = {"BOARDING_KOR": "서울/김포", "ARRIVED_KOR": "부산/김해"}
    flights = spark.createDataFrame([
        flight("a", 605, 640, **route), flight("a", 605, 650, **route | {"BOARDING_KOR": "김포"}), flight("b", 605, 0, **route),
        flight("c", 605, 700, **route | {"IO": "I"}), flight("d", 606, 700, **route), flight("e", 605, 700, **route | {"ARRIVED_KOR": "부"}),
    ], schemas.FLIGHT_RECORDS)
    got = {tuple(r)[:5]: (r.flights, r.delay_minutes) for r in O.schedule_adherence(schedule, flights).collect()}
    assert got == {plan[0]: (2, 45), plan[1]: (0, None), plan[2]: (0, None), plan[3]: (0, None)}


def test_delay_risk(spark, sf001):
    rows = delay_risk_job(spark, sf001).toPandas()
    assert len(rows) > 1000 and rows["UFID"].is_unique and rows["probability"].between(0, 1).all()
    late = rows["late"].astype(float)
    assert ((rows["probability"] - late) ** 2).mean() <= 1.02 * late.var(ddof=0)


def test_delay_model_finds_effects(spark):
    """One made-up airline is late three times in four, the other once in four."""
    rows = [(a, *[""] * (len(FEATURES) - 1), late, n) for a, late, n in [("x", True, 750), ("x", False, 250), ("y", True, 250), ("y", False, 750)]]
    model = fit_delay_model(spark.createDataFrame(rows, [*FEATURES, "late", "flights"]))
    new = spark.createDataFrame([(a, *[""] * (len(FEATURES) - 1)) for a in ("x", "y", "unknown")], FEATURES)
    chances = {r.AIRLINE_KOREAN: r.probability for r in score_flights(model, new).collect()}
    assert chances == pytest.approx({"x": 0.75, "y": 0.25, "unknown": 0.5}, abs=0.05)
    nothing = fit_delay_model(spark.createDataFrame(rows, [*FEATURES, "late", "flights"]).limit(0))
    assert score_flights(nothing, new).first().probability == pytest.approx(0.5)
