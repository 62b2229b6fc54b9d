"""Data quality, disruptions and free parking against plain versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from airlake.plans import data_quality as Q
from airlake.plans import operations as O
from airlake.plans.parking_ingest import raw_parking
from airlake.sources.tables import read_table
from tests.oracle import assert_same_rows, duck


def day_of(text, form="%Y%m%d", length=8):
    text = text[:length]
    try:
        return dt.datetime.strptime(text, form) if text.isdigit() and len(text) == length else None
    except ValueError:
        return None


def plain_problems(name, row, codes, invalid):
    """Column and problem pairs of one row."""
    out = []
    for c, v in row.asDict().items():
        if v is None or isinstance(v, float) and math.isnan(v):
            out.append((c, "null"))
        else:
            out += [(c, "code")] * codes(c, v) + [(c, "invalid")] * invalid(c, v)
    return out


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_quality_report(spark, request, data):
    data_dir = request.getfixturevalue(data)
    flights, weather, polls = (read_table(spark, data_dir, t) for t in ("flight_records", "weather_obs", "parking_polls"))
    lots = raw_parking(polls)
    clock = lambda v: 0 <= v <= 2359 and v % 100 < 60
    rules = {
        "flights": (flights, lambda r: r.FLIGHT_DATE, lambda c, v: v == "nan" or c in ("STD", "ETD") and v == 0,
                    lambda c, v: c in ("STD", "ETD") and not clock(v) or c == "UFID" and day_of(v) is None),
        "weather": (weather, lambda r: day_of(r.TM or ""), lambda c, v: c not in ("S", "TM") and v in (-999.0, -99.9), lambda c, v: c == "TM" and day_of(v, "%Y%m%d%H%M", 12) is None),
        "parking": (lots, lambda r: day_of(str(r.datetm)), lambda c, v: False, lambda c, v: c == "datetm" and (len(str(v)) != 14 or day_of(str(v), "%Y%m%d%H%M%S", 14) is None)),
    }
    want, days = Counter(), Counter()
    for name, (table, day, codes, invalid) in rules.items():
        seen = set()
        for r in table.collect():
            d = day(r)
            key = (name, d.date() if isinstance(d, dt.datetime) else d)
            days[key] += 1
            found = plain_problems(name, r, codes, invalid) + [("*", "repeated")] * ((name, repr(tuple(r))) in seen)
            seen.add((name, repr(tuple(r))))
            want.update((*key, *f) for f in found)
    got = Q.raw_data_quality(flights, weather, lots).collect()
    assert {(r.table_name, r.day, r.column_name, r.problem): (r.affected, r.day_rows) for r in got} == {k: (n, days[k[:2]]) for k, n in want.items()}
    assert len(got) == len(want) > 5


@pytest.mark.parametrize("data", ["sf01", "odd"])
def test_disruptions(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert assert_same_rows(O.weather_disruptions_job(spark, data_dir), duck(data_dir), O.WEATHER_DISRUPTIONS_SQL) > 20


@pytest.mark.parametrize("lead", [120, 0])
def test_free_parking(spark, odd, lead):
    flights, stations, polls = (read_table(spark, odd, t) for t in ("flight_records", "station_airports", "parking_polls"))
    lots = defaultdict(list)
    for r in O.lot_snapshots(polls).collect():
        lots[r.AIRPORT].append(((r.airportKor, r.parkingAirportCodeName), r.taken, r.free))
    airports = {r.AIRPORT_CODE for r in stations.collect()}
    want = {}
    for r in flights.select("UFID", "AIRPORT", "FLIGHT_DATE", "STD", "IO").distinct().collect():
        if r.IO == "O" and r.AIRPORT in airports and r.STD and r.FLIGHT_DATE and 0 < r.STD <= 2359 and r.STD % 100 < 60:
            departure = dt.datetime.combine(r.FLIGHT_DATE, dt.time(r.STD // 100, r.STD % 100))
            want[r.UFID, r.AIRPORT, departure] = None
    answers = {}
    for key in want:
        asked = key[1], key[2] - dt.timedelta(minutes=lead)
        if asked not in answers:
            last = {}
            for lot, taken, free in lots[asked[0]]:
                if taken <= asked[1] and (lot not in last or taken > last[lot][0]):
                    last[lot] = taken, free
            answers[asked] = (len(last), sum(f for _, f in last.values()) if last else None, min((t for t, _ in last.values()), default=None))
        want[key] = answers[asked]
    got = O.parking_at_departure(flights, stations, polls, lead).collect()
    assert {(r.UFID, r.AIRPORT, r.departure): (r.lots, r.free_spaces, r.oldest_snapshot) for r in got} == want and len(got) == len(want) > 100
